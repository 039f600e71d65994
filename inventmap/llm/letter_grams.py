"""Vectorized character n-gram extraction for batches of texts. Each distinct word is processed only once."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from inventmap.llm import ragged
from inventmap.llm.words import Words

# Pads both sides of every word, so that n-grams capture word starts and ends.
WORD_BOUNDARY = "_"

_GRAM_ID_BITS = 31

# By default, pandas sizes its hash table as if all keys were distinct. Start small and let it grow as needed.
_INITIAL_TABLE_SIZE = 1024


def _normalize_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


@dataclass(frozen=True)
class LetterGrams:
    """Character n-grams of the words in a batch of texts. A word is a case-insensitive run of letters and marks.

    N-gram ids are ordered by length and then by code points, which is also the tie-break order.
    A window is the longest n-gram starting at a given position in a word. Shorter n-grams at that position are
    its prefixes, so each position is looked up once, and only distinct windows are expanded into n-grams.
    """

    spellings: (
        np.ndarray
    )  # N-gram strings by id. Id 0 is an empty sentinel meaning no n-gram.
    prefixes: np.ndarray  # N-gram ids of each window's prefixes, one per length.
    windows: np.ndarray  # Window ids of each distinct word.
    window_offsets: np.ndarray
    words: np.ndarray  # Word ids of each text.
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str], max_length: int) -> "LetterGrams":
        """Extract n-grams of 1 to ``max_length`` characters from non-null texts, excluding a lone boundary marker."""
        tokens = Words.of(texts, _normalize_letter)
        word_ids, unique_indices = tokens.distinct()
        starts = tokens.starts[unique_indices]
        sizes = tokens.ends[unique_indices] - starts + 1
        offsets = ragged.lengths_to_offsets(sizes)
        # Include the position before each distinct word to hold the boundary marker it shares with the previous word.
        codes = np.pad(
            tokens.folded[ragged.concat_ranges(starts - 1, sizes)], (0, max_length)
        )
        codes[offsets] = ord(WORD_BOUNDARY)

        window_ids, window_codes = _windows(codes, max_length)
        return cls(
            *_build_prefixes(window_codes),
            window_ids,
            offsets,
            word_ids,
            tokens.offsets,
        )

    def tallies(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct n-gram ids, in no guaranteed order, and their counts."""
        sizes = np.diff(self.window_offsets)[self.words]
        window_ids = self.windows[
            ragged.concat_ranges(self.window_offsets[self.words], sizes)
        ]
        for start, end in pairwise(
            ragged.lengths_to_offsets(sizes)[self.word_offsets].tolist()
        ):
            gram_ids, counts = _count_prefixes(window_ids[start:end], self.prefixes)
            # Every word starts with a boundary marker, so the first entry is always the sentinel id 0.
            yield gram_ids[1:], counts[1:]


def _windows(codes: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window id at each position and the code points for each id, zero-padded past the end of the word.

    Ids are ordered by code points. ``codes`` holds words delimited by boundary markers, and no window starts in
    its last ``max_length`` positions.
    """
    n_positions = len(codes) - max_length
    base = int(codes.max()) + 1
    columns = [codes[:n_positions]]
    in_word = np.ones(n_positions, bool)
    for offset in range(1, max_length):
        columns.append(codes[offset : offset + n_positions] * in_word)
        in_word &= columns[-1] != ord(WORD_BOUNDARY)

    keys = np.zeros(n_positions, np.int64)
    for column in columns:
        # Replace the keys with their dense ranks if another character could overflow int64.
        if keys.max(initial=0) >= np.iinfo(np.int64).max // base:
            keys = pd.factorize(keys, sort=True, size_hint=_INITIAL_TABLE_SIZE)[0]
        keys *= base
        keys += column
    window_ids, unique_keys = pd.factorize(
        keys, sort=True, size_hint=_INITIAL_TABLE_SIZE
    )
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[window_ids] = np.arange(n_positions)
    return window_ids.astype(np.int32), np.column_stack(
        [column[unique_indices] for column in columns]
    )


def _build_prefixes(window_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build ``spellings`` and ``prefixes`` for :class:`LetterGrams` from the code points of its sorted windows."""
    n_windows, max_length = window_codes.shape
    gram_codes = [np.zeros((1, max_length), np.uint32)]
    prefixes = np.empty((n_windows, max_length), np.int32)
    is_new_prefix = np.zeros(n_windows, bool)
    for position, column in enumerate(window_codes.T):
        # Windows with the same prefix are adjacent.
        is_new_prefix |= np.diff(column, prepend=0) != 0
        is_gram = column != (0 if position else ord(WORD_BOUNDARY))
        is_first = is_new_prefix & is_gram
        prefixes[:, position] = np.where(
            is_gram, sum(map(len, gram_codes)) + np.cumsum(is_first) - 1, 0
        )
        gram_codes.append(window_codes.compress(is_first, axis=0))
        gram_codes[-1][:, position + 1 :] = 0
    return np.concatenate(gram_codes).view(f"U{max_length}").ravel(), prefixes


def _count_prefixes(
    window_ids: np.ndarray, prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram ids of the windows' prefixes in ascending order, and their counts."""
    if len(window_ids) > len(prefixes):
        # With this many windows there must be duplicates, so count them before expanding into prefixes.
        window_counts = np.bincount(window_ids, minlength=len(prefixes))
        totals = np.bincount(
            prefixes.ravel(), np.repeat(window_counts.astype(float), prefixes.shape[1])
        )
        gram_ids = np.flatnonzero(totals)
        return gram_ids, totals[gram_ids].astype(np.int64)
    gram_ids = prefixes.take(window_ids, axis=0).ravel()
    gram_ids.sort()
    is_boundary = np.ones(len(gram_ids) + 1, bool)
    is_boundary[1:-1] = gram_ids[1:] != gram_ids[:-1]
    run_offsets = is_boundary.nonzero()[0]
    return (
        gram_ids[run_offsets[:-1]].astype(np.int64),
        run_offsets[1:] - run_offsets[:-1],
    )


def most_frequent(gram_ids: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` n-gram ids by descending count, breaking ties by ascending id."""
    keys = -counts << _GRAM_ID_BITS | gram_ids
    return (
        np.sort(np.partition(keys, k)[:k] if len(keys) > k else keys)
        & (1 << _GRAM_ID_BITS) - 1
    )
