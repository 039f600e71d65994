"""Language-independent numeric features for each line in a batch of texts."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd

from inventmap.llm import ragged
from inventmap.llm.words import GOLDEN_GAMMA, Words, map_code_points

SENTENCE_TERMINATORS = ".?!…。！？"
PROSE_PUNCTUATION = ".,;:'\"()-’“”«»„–—¿¡，、。"

_SPACE, _LOWER, _UPPER, _DIGIT, _PROSE_MARK, _SYMBOL = _KINDS = range(6)

FEATURES = (
    "log_characters",
    "space_share",
    "upper_share",
    "digit_share",
    "prose_mark_share",
    "symbol_share",
    "log_word_length",
    "short_word_share",
    "repeated_word_share",
    "stutter_share",
    "starts_upper",
    "ends_sentence",
    "seen_before",
)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    return (
        _DIGIT
        if character.isdigit()
        else _PROSE_MARK if character in PROSE_PUNCTUATION else _SYMBOL
    )


@dataclass(frozen=True)
class Lines:
    """Spans and features of non-blank lines, with leading and trailing whitespace trimmed."""

    starts: np.ndarray  # Character offset of each line within its text.
    lengths: np.ndarray
    features: np.ndarray  # One row per line, one column for each of FEATURES.
    offsets: np.ndarray  # Offset of each text into the per-line arrays.

    @classmethod
    def of(cls, texts: list[str]) -> "Lines":
        """Split non-null texts on line feeds and compute the features of each line."""
        words = Words.of(texts)
        char_classes = map_code_points(words.codes, _classify_character, np.uint8)
        non_space = np.flatnonzero(char_classes != _SPACE)
        bounds = np.unique(
            np.searchsorted(
                non_space, np.flatnonzero(np.append(True, words.codes == ord("\n")))
            )
        )
        starts = non_space[bounds[:-1]]
        last_positions = non_space[bounds[1:] - 1]
        lengths = last_positions + 1 - starts
        offsets = np.searchsorted(starts, words.text_starts)

        flat_indices = ragged.owners(bounds) * len(_KINDS) + char_classes[non_space]
        counts = np.bincount(flat_indices, minlength=len(starts) * len(_KINDS)).reshape(
            -1, len(_KINDS)
        )
        counts[:, _SPACE] = lengths - np.diff(bounds)
        sqrt_fractions = np.sqrt(counts / lengths[:, None])

        word_offsets = np.append(
            np.searchsorted(words.starts, starts), len(words.starts)
        )
        line_ids = ragged.owners(word_offsets)
        word_lengths = words.ends - words.starts
        line_word_hashes = words.hashes + line_ids.view(np.uint64) * GOLDEN_GAMMA

        def mean_over_words(values: np.ndarray) -> np.ndarray:
            return np.bincount(line_ids, values, len(starts)) / np.maximum(
                np.diff(word_offsets), 1
            )

        text_ids = ragged.owners(offsets)
        line_hashes = text_ids.view(np.uint64) * GOLDEN_GAMMA + lengths.view(np.uint64)
        np.add.at(line_hashes, line_ids, words.hashes)
        features = (
            np.log(lengths) / 5,
            *sqrt_fractions[:, [_SPACE, _UPPER, _DIGIT, _PROSE_MARK, _SYMBOL]].T,
            np.log1p(mean_over_words(word_lengths)) / 2,
            mean_over_words(word_lengths <= 3),
            mean_over_words(pd.Index(line_word_hashes).duplicated()),
            mean_over_words(np.diff(line_word_hashes, prepend=np.uint64(0)) == 0),
            char_classes[starts] == _UPPER,
            np.isin(words.codes[last_positions], [*map(ord, SENTENCE_TERMINATORS)]),
            pd.Index(line_hashes).duplicated(),
        )
        return cls(
            starts - words.text_starts[text_ids],
            lengths,
            np.column_stack(features),
            offsets,
        )
