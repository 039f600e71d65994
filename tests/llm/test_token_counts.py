"""Tests for token ids and cached token counts against the underlying tokenizer libraries."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, replace

from inventmap.llm import tokenizing
from inventmap.llm.jobs import document_token_counts
from inventmap.llm.token_counts import CACHE_TABLE, count_tokens
from inventmap.llm.tokenizing import FragmentEncoder, TokenizerFile
from tests.llm.support import documents, generate_text
from tests.support import input_rows, sorted_tuples

EDGE_CASE_FRAGMENTS = [
    "a",
    "Zé",
    "1",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "'s",
    "'",
    ".",
    "<",
    "|>",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "漢", "😀", "\x00"]


@pytest.fixture(scope="module")
def encode(tokenizer):
    return tokenizer.encoder()


def load_external_tokenizer(name: str) -> TokenizerFile:
    return TokenizerFile.read(str(Path(os.environ["TOKENIZER_DIR"], name)))


def encode_texts(encode, texts: list[str]) -> list[list[int]]:
    ids, offsets = encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=4,
    )
)
def test_fragment_encoding_matches_full_text_encoding(encode, plain_ids, texts):
    assert isinstance(encode, FragmentEncoder)
    assert encode_texts(encode, texts) == [plain_ids(text) for text in texts]


def test_encoding_matches_reference_for_first_1024_code_points(encode, plain_ids):
    texts = [
        f"a{chr(code_point)}b {chr(code_point)}{chr(code_point)} the{chr(code_point)}"
        for code_point in range(0x400)
    ]
    assert encode_texts(encode, texts) == [plain_ids(text) for text in texts]


def test_matches_added_token_inside_word(tokenizer):
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    hf_tokenizer.add_tokens(["zzq"])
    extended_tokenizer = TokenizerFile("tokenizers", hf_tokenizer.to_str().encode())
    assert encode_texts(extended_tokenizer.encoder(), ["a buzzquake"]) == [
        hf_tokenizer.encode("a buzzquake").ids
    ]


def test_identical_tokenizer_files_share_cached_encoder(tokenizer):
    assert TokenizerFile.read().encoder() is tokenizer.encoder()


def test_fragment_cache_eviction_does_not_change_token_ids(
    tokenizer, plain_ids, monkeypatch
):
    monkeypatch.setattr("inventmap.llm.tokenizing._REMEMBERED_FRAGMENTS", 10)
    encode = tokenizer.encoder()
    for seed in range(3):
        assert encode_texts(encode, [generate_text(seed, 400)]) == [
            plain_ids(generate_text(seed, 400))
        ]


def test_cached_fragments_are_not_reencoded(tokenizer, plain_ids, monkeypatch):
    encode = FragmentEncoder(tokenizers.Tokenizer.from_buffer(tokenizer.content))
    encoded_fragments = []
    encode_texts(encode, ["red green, blue"])

    def record_and_encode(
        hf_tokenizer, fragments, original=tokenizing._ids_of_fragments
    ):
        encoded_fragments.extend(fragments)
        return original(hf_tokenizer, fragments)

    monkeypatch.setattr(tokenizing, "_ids_of_fragments", record_and_encode)
    texts = ["red blue, green!", "", "amber green"]
    assert encode_texts(encode, texts) == [plain_ids(text) for text in texts]
    assert encoded_fragments == ["amber", "!"]


def test_other_tokenizer_types_encode_full_texts():
    texts = ["", "Two  Words.\n", generate_text(1, 50)]
    word_bpe = load_external_tokenizer("word_bpe_49k.json")
    piece_bpe = load_external_tokenizer("piece_bpe_32k.model")
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(word_bpe.content)
    assert encode_texts(word_bpe.encoder(), texts) == [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    processor = sentencepiece.SentencePieceProcessor(model_proto=piece_bpe.content)
    assert encode_texts(piece_bpe.encoder(), texts) == processor.encode(texts)
    with pytest.raises(ValueError, match="neither"):
        load_external_tokenizer("byte_bpe_50k.tiktoken")


def test_counts_edge_case_rows_and_caches_each_distinct_text_once(
    spark, warehouse, tokenizer, plain_ids
):
    rows = [
        (1, None),
        (2, ""),
        (3, "größer <|endoftext|>"),
        (None, "no id"),
        (4, generate_text(1, 60_000)),
        (4, "same id"),
    ]
    rows += [(5, "a repeated row")] * 3 + [
        (doc_id, "one hot text") for doc_id in range(10, 40)
    ]
    counts_df = count_tokens(
        documents(spark, rows, clashing=True), tokenizer, warehouse
    )
    expected = [
        (doc_id, len((text or "").encode()), len(plain_ids(text)), False)
        for doc_id, text in rows
    ]
    assert sorted_tuples(counts_df) == sorted_tuples(expected)
    assert warehouse.read(CACHE_TABLE).count() == 7


def test_only_cache_misses_are_encoded_and_appended(spark, warehouse, tokenizer):
    count_tokens(documents(spark, [(1, "old text")]), tokenizer, warehouse)
    # A sentinel count verifies that hits are read from the cache instead of being re-encoded.
    warehouse.write(
        CACHE_TABLE,
        warehouse.read(CACHE_TABLE).withColumn("n_tokens", lit(99).cast("long")),
    )
    next_batch_df = documents(spark, [(2, "old text"), (3, "new text")])
    assert sorted_tuples(count_tokens(next_batch_df, tokenizer, warehouse)) == [
        (2, 8, 99, True),
        (3, 8, 2, False),
    ]

    version = warehouse.version(CACHE_TABLE)
    assert sorted_tuples(count_tokens(next_batch_df, tokenizer, warehouse)) == [
        (2, 8, 99, True),
        (3, 8, 2, True),
    ]
    assert warehouse.version(CACHE_TABLE) == version

    recounted_df = count_tokens(
        next_batch_df, load_external_tokenizer("piece_bpe_32k.model"), warehouse
    )
    assert sorted_tuples(recounted_df) == [(2, 8, 2, False), (3, 8, 2, False)]


def test_texts_equal_after_normalization_share_cache_entry(spark, warehouse, tokenizer):
    input_df = documents(spark, [(1, "a\r\nb"), (2, "a\nb")])
    counts_df = count_tokens(
        input_df, tokenizer, warehouse, normalize=lambda text: replace(text, lit("\r"))
    )
    assert sorted_tuples(counts_df, "doc_id", "n_tokens") == [(1, 3), (2, 3)]
    assert warehouse.read(CACHE_TABLE).count() == 1


def test_empty_input_returns_no_counts(spark, warehouse, tokenizer):
    assert sorted_tuples(count_tokens(documents(spark, []), tokenizer, warehouse)) == []


def test_job_counts_tokens_for_every_document(spark, data_dir, plain_ids):
    rows = [
        (row["doc_id"], row["text"] or "") for row in input_rows(data_dir, "documents")
    ]
    expected_counts = [
        (doc_id, len(text.encode()), len(plain_ids(text))) for doc_id, text in rows
    ]
    actual = sorted_tuples(
        document_token_counts(spark, data_dir),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert actual == sorted_tuples([(*row, row[2] > 1024) for row in expected_counts])
