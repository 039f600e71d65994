"""Tests for tokenization, shingling and chunking against their reference definitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from inventmap.llm.documents import chunk_bounds
from inventmap.llm.words import Words, count_values
from tests.llm.support import reference_shingles, plain_words

TEXTS = st.lists(st.text("abABéÉ1漢 \n\u00a0.’_😀", max_size=40), max_size=5)


@settings(deadline=None)
@given(TEXTS)
def test_tokenizes_into_lowercase_alphanumeric_words(texts):
    words = Words.of(texts)
    tokens = words.spelled(np.arange(len(words.hashes)))
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == [*map(plain_words, texts)]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_map_one_to_one_to_shingles(texts, shingle_size):
    hashes, counts, offsets = count_values(*Words.of(texts).shingles(shingle_size))
    expected = [reference_shingles(text, shingle_size) for text in texts]
    for start, end, shingles in zip(offsets, offsets[1:], expected):
        assert sorted(counts[start:end]) == sorted(shingles.values())
    assert len(set(hashes)) == len(set().union(*expected))


def test_chunks_cover_each_text_once_and_long_text_starts_new_chunk():
    texts = pa.array(["a" * 4, "", "b" * 100, "c" * 4, "d" * 9, "e"])
    chunks = [texts[bounds].to_pylist() for bounds in chunk_bounds(texts, 10)]
    assert sum(chunks, []) == texts.to_pylist()
    assert chunks[0] == ["aaaa", ""] and chunks[1][0] == "b" * 100
    assert list(chunk_bounds(pa.array([], pa.string()))) == []
