"""Fuzzy matching of words against a lexicon, using Levenshtein automata intersected with a trie.

A word's automaton accepts all strings within a few edits of it. It is simulated with bit vectors (Wu and
Manber, 1992): level e has a bit set for each prefix of the word that is at most e edits from the letters read
so far. Only prefixes of similar length can qualify, so a five-bit window slides along the word, and words and
terms may be of any length. The automata of many words traverse the trie as a batch, and each prunes a branch
as soon as it has used more edits than any term in that subtree allows.

A trie is densest near its root, so the first half of a term is allowed one edit fewer. A word with all its
edits in that half has an exact suffix, so a trie of the reversed terms finds it (Mihov and Schulz, 2004).
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import count, islice

import numpy as np

from inventmap.llm import ragged

MAX_EDITS = 2

# After d letters of a term, bit j represents the word's prefix of length d - MAX_EDITS + j.
_WINDOW_BITS = 2 * MAX_EDITS + 1

# Leetspeak digits and the letters they replace. These substitutions do not count as edits.
LEET_SUBSTITUTIONS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t"}

_WORDS_PER_BATCH = 2048


def max_edits_for_term(term: str) -> int:
    """Return the maximum Levenshtein distance at which a term is still recognisable, based on its length."""
    return 0 if len(term) < 4 else 1 if len(term) < 8 else MAX_EDITS


class FuzzyTrie:
    """A fuzzy lookup index of lower-case terms, each with its own maximum edit distance."""

    def __init__(self, edits: Mapping[str, int]):
        if not all(term and 0 <= edits[term] <= MAX_EDITS for term in edits):
            raise ValueError(
                f"A term must have letters and allow 0 to {MAX_EDITS} edits"
            )
        self._count = len(edits)
        self._alphabet = np.array(sorted({0, *map(ord, "".join(edits))}), np.uint32)
        self._forward = _Trie(
            edits,
            self._alphabet,
            lambda depth, length, max_edits: max_edits - (2 * depth <= length),
        )
        self._backward = _Trie(
            {term[::-1]: max_edits for term, max_edits in edits.items()},
            self._alphabet,
            lambda depth, length, max_edits: max_edits * (2 * depth > length + 1),
        )

    def nearest(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term (-1 if none matches) and the edit distance to it.

        Words are given as ranges of lower-case code points. Ties go to the term listed first.
        """
        radix = self._count + 1
        no_match = (MAX_EDITS + 1) * radix
        best = np.full(len(starts), no_match)
        candidates = np.flatnonzero(self._forward.fits(lengths, node=0))
        for batch_start in range(0, len(candidates), _WORDS_PER_BATCH):
            batch = candidates[batch_start : batch_start + _WORDS_PER_BATCH]
            batch_lengths = lengths[batch]
            letter_ids = self._readings(
                code_points[ragged.concat_ranges(starts[batch], batch_lengths)]
            )
            for trie, direction in (
                (self._forward, slice(None)),
                (self._backward, slice(None, None, -1)),
            ):
                for word, term, edits in trie.walk(
                    letter_ids[direction], batch_lengths[direction]
                ):
                    np.minimum.at(best, batch[direction][word], edits * radix + term)
        return np.where(best < no_match, best % radix, -1), best // radix

    def _readings(self, code_points: np.ndarray) -> np.ndarray:
        """Map each character and its leetspeak substitutions to alphabet indices. 0 means no letter."""
        variants = np.zeros(
            (len(code_points), 1 + max(map(len, LEET_SUBSTITUTIONS.values()))),
            np.uint32,
        )
        variants[:, 0] = code_points
        for digit, letters in LEET_SUBSTITUTIONS.items():
            variants[code_points == ord(digit), 1 : 1 + len(letters)] = list(
                map(ord, letters)
            )
        letter_ids = np.searchsorted(self._alphabet, variants, side="right") - 1
        return np.where(self._alphabet[letter_ids] == variants, letter_ids, 0)


class _Trie:
    """An array-backed trie in breadth-first order. ``edit_budget`` gives the edits allowed at each depth of a term."""

    def __init__(
        self,
        edits: Mapping[str, int],
        alphabet: np.ndarray,
        edit_budget: Callable[[int, int, int], int],
    ):
        terms = list(edits)
        max_edits = list(edits.values())
        edges, visits = [(0, "\0")], [(0, term, 0) for term in range(len(terms))]
        term_nodes, pending, depth = (
            np.zeros(len(terms), np.int64),
            range(len(terms)),
            0,
        )
        while pending := [term for term in pending if len(terms[term]) > depth]:
            next_edges = [
                (int(term_nodes[term]), terms[term][depth]) for term in pending
            ]
            node_by_edge = {
                edge: node
                for node, edge in enumerate(sorted(set(next_edges)), len(edges))
            }
            edges += node_by_edge
            term_nodes[pending], depth = [
                node_by_edge[edge] for edge in next_edges
            ], depth + 1
            visits += [
                (node_by_edge[edge], term, depth)
                for edge, term in zip(next_edges, pending)
            ]

        node, term, depth = np.array(visits, np.int64).reshape(-1, 3).T
        self._term_edits = np.array(max_edits, np.int64)
        length = np.array(list(map(len, terms)), np.int64)[term]
        allowed_edits, (self._budget, self._longest) = self._term_edits[term], np.zeros(
            (2, len(edges)), np.int64
        )
        self._shortest = np.full(len(edges), np.iinfo(np.int64).max)
        np.maximum.at(self._budget, node, edit_budget(depth, length, allowed_edits))
        np.maximum.at(self._longest, node, length + allowed_edits)
        np.minimum.at(self._shortest, node, length - allowed_edits)

        parents, letters = zip(*edges)
        self._letter = np.searchsorted(alphabet, list(map(ord, letters)))
        self._alphabet_size = len(alphabet)
        self._children = np.bincount(
            np.array(parents[1:], np.int64), minlength=len(edges)
        )
        self._first_child = ragged.lengths_to_offsets(self._children) + 1
        self._term = np.full(len(edges), -1)
        self._term[term_nodes] = np.arange(len(terms))

    def fits(self, lengths: np.ndarray, node: np.ndarray | int) -> np.ndarray:
        """Return whether words of these lengths could match a term in the node's subtree."""
        return (lengths >= self._shortest[node]) & (lengths <= self._longest[node])

    def walk(
        self, letter_ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """At each depth, yield (word, term, edits) arrays for the terms that end there within their edit limit."""
        word, node = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        levels = [
            _low_bit_mask(np.minimum(lengths, edits) + 1) << MAX_EDITS
            for edits in range(MAX_EDITS + 1)
        ]
        for depth, masks in enumerate(
            islice(self._windows(letter_ids, lengths), MAX_EDITS, None), 1
        ):
            if not len(word):
                return
            parent = np.repeat(np.arange(len(word)), self._children[node])
            word, node = word[parent], ragged.concat_ranges(
                self._first_child[node], self._children[node]
            )
            accept_bit = lengths - depth + MAX_EDITS
            previous = [level[parent] for level in levels]
            valid_mask = _low_bit_mask(accept_bit + 1)[word]
            match_mask = masks.ravel()[word * self._alphabet_size + self._letter[node]]

            levels = [previous[0] & match_mask]
            for edits in range(1, MAX_EDITS + 1):
                edit_mask = (
                    previous[edits - 1] | previous[edits - 1] >> 1 | levels[-1] << 1
                )
                levels.append((previous[edits] & match_mask | edit_mask) & valid_mask)

            # Each level includes the ones before it, so the number of empty levels is the number of edits used.
            edits_used = sum((level == 0).view(np.int8) for level in levels)
            active = np.flatnonzero(edits_used <= self._budget[node])
            active = active[self.fits(lengths[word[active]], node[active])]
            word, node, levels = (
                word[active],
                node[active],
                [level[active] for level in levels],
            )

            terminals = np.flatnonzero(self._term[node] >= 0)
            term = self._term[node[terminals]]
            distance = sum(
                1 - (level[terminals] >> accept_bit[word[terminals]] & 1)
                for level in levels
            )
            is_match = distance <= self._term_edits[term]
            yield word[terminals][is_match], term[is_match], distance[is_match]

    def _windows(
        self, letter_ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Slide the window one character at a time, yielding a bitmask of positions for each word and letter."""
        starts = ragged.lengths_to_offsets(lengths)
        masks = np.zeros((len(lengths), self._alphabet_size), np.uint8)
        for position in count():
            active = np.flatnonzero(lengths > position)
            masks >>= 1
            masks[active[:, None], letter_ids[starts[active] + position]] |= (
                1 << _WINDOW_BITS - 1
            )
            yield masks


def _low_bit_mask(counts: np.ndarray) -> np.ndarray:
    return ((1 << counts.clip(0, _WINDOW_BITS)) - 1).astype(np.uint8)
