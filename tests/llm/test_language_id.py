"""Tests for rank-order language profiles: parity with a reference implementation and held-out accuracy."""

import pickle
import zlib
from collections import Counter, defaultdict
from functools import cache
from unittest import mock

import pandas as pd
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from inventmap.llm import language_id
from inventmap.llm.jobs import document_languages
from inventmap.llm.language_id import (
    ProfileConfig,
    fit_language_profiles,
    build_profile_table,
)
from inventmap.llm.letter_grams import LetterGrams, most_frequent
from tests.llm.support import get_executed_plan, with_extra_columns
from tests.support import assert_same_rows, input_rows, sorted_tuples

# Synthetic test sentences.
SAMPLES = [
    (
        "en",
        "The weather was fine, and the children were playing in the garden with their friends.",
    ),
    (
        "de",
        "Das Wetter war schön, und die Kinder spielten mit ihren Freunden im großen Garten.",
    ),
    ("ru", "Погода была хорошая, и дети играли в саду со своими друзьями."),
    ("hi", "मौसम अच्छा था और बच्चे बगीचे में खेल रहे थे।"),
    ("zh", "天气很好，孩子们和朋友们在花园里玩。"),
]


@cache
def word_grams(word: str, longest: int) -> list[str]:
    padded = f"_{word}_"
    ngrams = (
        padded[start : start + n]
        for n in range(1, longest + 1)
        for start in range(len(padded) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != "_"]


def reference_ngram_counts(text: str | None, longest: int) -> Counter:
    words = regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
    return Counter(ngram for word in words for ngram in word_grams(word, longest))


def reference_profile(counts: Counter, size: int) -> list[str]:
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_profiles(
    labelled_rows: list[tuple], config: ProfileConfig
) -> dict[str, dict[str, int]]:
    texts = defaultdict(list)
    for lang, text in (row for row in labelled_rows if None not in row):
        texts[lang].append(text)
    counts = {
        lang: reference_ngram_counts(" ".join(texts[lang]), config.longest)
        for lang in texts
    }
    profiles = {
        lang: reference_profile(counts[lang], config.language_size) for lang in texts
    }
    return {
        lang: {ngram: rank for rank, ngram in enumerate(ngrams, 1)}
        for lang, ngrams in profiles.items()
        if ngrams
    }


def reference_identify_language(
    text: str | None, profiles: dict, config: ProfileConfig
) -> tuple:
    if not (profiles and regex.search(r"\p{L}", text or "")):
        return "und", 0.0, None, None
    text_profile = reference_profile(
        reference_ngram_counts(text, config.longest), config.text_size
    )
    missing_penalty = config.language_size
    (distance, lang), *runners_up = sorted(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else missing_penalty
                for rank, ngram in enumerate(text_profile, 1)
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return (
        lang,
        1 - distance / (missing_penalty * len(text_profile)),
        distance,
        runners_up[0][1] if runners_up else None,
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("abAéß\u0301語𐐀 _1.\n\0", max_size=30), max_size=5),
    st.integers(1, 6),
    st.integers(1, 40),
)
def test_ngram_counts_and_profiles_match_reference(texts, longest, size):
    letter_grams = LetterGrams.of(texts, longest)
    for text, (ngram_ids, counts) in zip(texts, letter_grams.tallies(), strict=True):
        expected = reference_ngram_counts(text, longest)
        assert dict(zip(letter_grams.spellings[ngram_ids], counts)) == expected
        assert letter_grams.spellings[
            most_frequent(ngram_ids, counts, size)
        ].tolist() == reference_profile(expected, size)


@pytest.mark.parametrize("longest", [1, 5, 12])
def test_mixed_script_batch_with_short_and_repetitive_texts_matches_reference(longest):
    texts = [text for _, text in SAMPLES]
    texts += ["", "1 _ 2", "a", "𐐀𐐁" * 20, " ".join(texts * 3), texts[0]]
    letter_grams = LetterGrams.of(texts, longest)
    for text, (ngram_ids, counts) in zip(texts, letter_grams.tallies(), strict=True):
        expected = reference_ngram_counts(text, longest)
        assert dict(zip(letter_grams.spellings[ngram_ids], counts)) == expected
        assert letter_grams.spellings[
            most_frequent(ngram_ids, counts, 50)
        ].tolist() == reference_profile(expected, 50)


def test_words_are_factorized_once_across_ngram_lengths(monkeypatch):
    text = SAMPLES[1][1]
    factorize_spy = mock.Mock(wraps=pd.factorize)
    monkeypatch.setattr(pd, "factorize", factorize_spy)
    LetterGrams.of([text], 5)
    assert sum(len(call.args[0]) for call in factorize_spy.call_args_list) <= len(
        text
    ) + len(text.split())


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    config = ProfileConfig(longest=3, text_size=30, language_size=90)
    labelled_rows = [*SAMPLES, SAMPLES[0], ("en-GB", SAMPLES[0][1]), (None, "zzz")]
    labelled_rows += [("none", "1 2 3"), ("en", None), ("de", "")]
    train_df = with_extra_columns(
        spark.createDataFrame(labelled_rows, "lang string, text string"),
        "gram",
        "count",
        "lot",
        "meta.url",
    )
    profiles = reference_profiles(labelled_rows, config)
    expected_ranks = [
        (lang, ngram, rank)
        for lang in profiles
        for ngram, rank in profiles[lang].items()
    ]
    assert sorted_tuples(
        build_profile_table(train_df, config), "lang", "gram", "rank"
    ) == sorted_tuples(expected_ranks)

    german_with_english_prefix = (
        "the children " * 20_000 + "die Kinder spielten und " * 100_000
    )
    texts = [
        "They were THERE",
        german_with_english_prefix,
        "дети",
        "बच्चे",
        "花园",
        "ελληνικά",
    ]
    texts += [None, "", "12 %_", "\u0301", "дети"]
    input_df = spark.createDataFrame(
        list(enumerate([*texts, "x" * 300_000])), "doc_id bigint, body string"
    )
    predictions_df = input_df.select(
        "doc_id",
        fit_language_profiles(train_df, config).identify("body").alias("found"),
    )
    results = [tuple(row.found) for row in predictions_df.orderBy("doc_id").collect()]
    assert [lang for lang, *_ in results[:-1]] == [
        "en",
        "de",
        "ru",
        "hi",
        "zh",
        "de",
        *["und"] * 4,
        "ru",
    ]
    assert results == [
        reference_identify_language(text, profiles, config)
        for text in (*texts, "x" * 300_000)
    ]
    assert results[5][1] == 0 and "Exchange" not in get_executed_plan(predictions_df)


def test_handles_empty_training_data_and_empty_input(spark, tmp_path):
    unlabelled_df = spark.createDataFrame(
        [(1, "some text", None)], "doc_id bigint, text string, lang string"
    )
    assert sorted_tuples(
        unlabelled_df.select(fit_language_profiles(unlabelled_df).identify()["lang"])
    ) == [("und",)]
    unlabelled_df.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert document_languages(spark, str(tmp_path)).isEmpty()


def test_rejects_profiles_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_PROFILE_ENTRIES", 100)
    with pytest.raises(ValueError, match="too many"):
        fit_language_profiles(
            spark.createDataFrame(SAMPLES, "lang string, text string")
        )


def test_broadcast_profiles_do_not_require_package_on_executors(spark):
    profiles = fit_language_profiles(
        spark.createDataFrame(SAMPLES, "lang string, text string")
    )
    with mock.patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast_spy:
        profiles.identify()
    assert b"inventmap" not in pickle.dumps(broadcast_spy.call_args.args)


def test_job_matches_reference_and_meets_held_out_accuracy(spark, data_dir):
    rows = input_rows(data_dir, "documents")
    config = ProfileConfig()
    held_out = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    profiles = reference_profiles(
        [(row["lang"], row["text"]) for row in rows if row["doc_id"] not in held_out],
        config,
    )
    predictions = {
        row["doc_id"]: reference_identify_language(row["text"], profiles, config)
        for row in rows
    }
    expected = [
        (doc_id, doc_id in held_out, *prediction)
        for doc_id, prediction in predictions.items()
    ]
    result = document_languages(spark, data_dir)
    assert result.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    assert_same_rows(result, expected)
    for lang in profiles:
        predicted_langs = [row[2] for row in expected if held_out.get(row[0]) == lang]
        assert predicted_langs.count(lang) >= 0.85 * len(predicted_langs)
