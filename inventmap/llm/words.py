"""Vectorized tokenization of text batches into 64-bit word and shingle hashes."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from inventmap.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def map_code_points(
    codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through ``func``, using a lookup table to call it only once per distinct character."""
    alphabet = np.concatenate((np.arange(256), np.unique(codes[codes > 255])))
    lookup = np.zeros(alphabet[-1] + 1, dtype)
    lookup[alphabet] = [func(chr(code)) for code in alphabet]
    return lookup[codes]


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. A word is a case-insensitive run of letters, marks and digits."""

    codes: np.ndarray  # Code points of all texts, with a line feed after each text.
    folded: np.ndarray  # Lowercased code points, with 0 for non-word characters.
    text_starts: np.ndarray  # Offset of each text in the code point arrays.
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray  # Offset of each text in the word arrays.

    @classmethod
    def of(
        cls, texts: list[str], normalize: Callable[[str], int] = _normalize_character
    ) -> "Words":
        """Tokenize non-null texts. ``normalize`` returns a character's normalized code point, or 0 for a separator."""
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        folded = map_code_points(codes, normalize, np.uint32)
        is_word_char = folded != 0
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        positions = ragged.concat_ranges(0, ends - starts).view(np.uint64)
        char_hashes = mix64(positions << np.uint64(32) | folded[is_word_char])
        hashes = mix64(
            np.add.reduceat(char_hashes, ragged.lengths_to_offsets(ends - starts)[:-1])
        )
        text_starts = ragged.lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(
            codes,
            folded,
            text_starts,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, text_starts),
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a vocabulary ID for each word, and the index of one occurrence of each ID."""
        word_ids, unique_hashes = pd.factorize(self.hashes)
        indices = np.empty(len(unique_hashes), np.int64)
        indices[word_ids] = np.arange(len(word_ids))
        return word_ids, indices

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Return the selected words as lowercase strings."""
        text = self.folded.astype("<u4", copy=False).tobytes().decode("utf-32-le")
        return [
            text[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every shingle of ``width`` words, and each text's offset into those hashes.

        A text with at least one but fewer than ``width`` words yields a single shingle. Its hash is the same
        as if ``width`` were equal to the text's word count.
        """
        counts = np.diff(self.offsets)
        padded_offsets = ragged.lengths_to_offsets(counts + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[ragged.concat_ranges(padded_offsets[:-1], counts)] = self.hashes
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        for position in reversed(range(width)):
            hashes *= GOLDEN_GAMMA
            hashes += padded[position : position + len(hashes)]
        counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return mix64(
            hashes[ragged.concat_ranges(padded_offsets[:-1], counts)]
        ), ragged.lengths_to_offsets(counts)


def count_values(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each list, their counts, and the new list offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )
