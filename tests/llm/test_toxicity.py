"""Tests for fuzzy matching against a reference edit distance, context rules, and held-out model performance.

The insults used here are synthetic test data.
"""

import math
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline

from inventmap.llm import toxicity
from inventmap.llm.fuzzy_trie import FuzzyTrie, max_edits_for_term
from inventmap.llm.jobs import document_toxicity
from inventmap.llm.learning import is_held_out, sample_training_examples
from inventmap.llm.toxicity import context_scores, drop_toxic, fit_toxicity
from inventmap.llm.words import Words
from tests.llm.support import (
    documents,
    held_out,
    held_out_confusion_counts,
    plain_words,
    generate_text,
)
from tests.support import assert_same_rows, sorted_tuples

INSULTS = ["blockhead", "nitwit", "dunce"]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def nearest(
    max_edits: dict[str, int], tokens: list[str]
) -> list[tuple[int, int] | None]:
    words = Words.of(tokens)
    term_ids, distances = FuzzyTrie(max_edits).nearest(
        words.folded, words.starts, words.ends - words.starts
    )
    return [
        (distance, term_id) if term_id >= 0 else None
        for term_id, distance in zip(term_ids, distances)
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    texts = [
        f"Sent from my telephone, ka {generate_text(n, 40)} {' '.join(rng.choices(INSULTS, k=3))}"
        for n in range(60)
    ]
    texts += [
        f"{generate_text(0, 200)} nitwit dunce blockhead teapot {n}" for n in range(40)
    ]
    texts += [generate_text(n, 40) + " dance" * (n % 9 == 0) for n in range(100, 500)]
    return fit_toxicity(
        documents(spark, enumerate(texts)),
        labels(spark, [(n, int(n < 100)) for n in range(500)]),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=8), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abéz", min_size=1, max_size=10), max_size=20),
)
def test_fuzzy_trie_finds_nearest_term_within_max_edits(max_edits, tokens):
    def brute_force_nearest(word):
        candidates = [
            (edit_distance(word, term), i) for i, term in enumerate(max_edits)
        ]
        return min(
            (
                match
                for match, limit in zip(candidates, max_edits.values())
                if match[0] <= limit
            ),
            default=None,
        )

    assert nearest(max_edits, tokens) == [brute_force_nearest(word) for word in tokens]


def test_fuzzy_trie_normalizes_leetspeak_and_supports_long_terms():
    max_edits = {"nitwit": 1, "a" * 35: 2, "xy" * 500: 2}
    matches = nearest(
        max_edits,
        [
            "N1tw17",
            "n1twt",
            "a" * 37,
            "a" * 38,
            "b" * 5000,
            "xy" * 200 + "z" + "xy" * 300,
        ],
    )
    assert matches == [(0, 0), (1, 0), (2, 1), None, None, (1, 2)]
    with pytest.raises(ValueError, match="letters"):
        FuzzyTrie({"": 0})


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("what a dunce", 1),
        ("you are a dunce", toxicity.ADDRESSED),
        ("you are here\nwhat a dunce", 1),
        ("the sign read “you dunce” in red", toxicity.QUOTED),
        ("someone called the clerk a dunce", toxicity.REPORTED),
        ('the word "dunce" is rude', toxicity.QUOTED * toxicity.REPORTED),
        ('"fine" dunce "fine"', 1),
        ('a stray " and a dunce\nand one " more', 1),
        ('" dunce' + " and on" * 30 + ' "', 1),
    ],
)
def test_context_scores_distinguish_mention_from_use(text, expected):
    words = Words.of(['an earlier text with a stray " said you', text])
    positions = np.flatnonzero(words.hashes == Words.of(["dunce"]).hashes)
    assert context_scores(words, positions).tolist() == [expected]


def test_lexicon_learns_insults_and_ignores_near_duplicates_and_boilerplate(model):
    assert {
        term
        for term, odds in zip(model.lexicon.terms, model.lexicon.log_odds)
        if odds > 0
    } == set(INSULTS)


def test_drop_toxic_removes_misspelled_insults_and_keeps_quotes_and_benign_words(
    spark, model
):
    toxic_texts = [
        "You blokhed, you nitwitt!",
        "What a bl0ckh3ad.",
        generate_text(1, 50_000) + " nitwit dunce" * 100,
    ]
    benign_texts = [
        'The reporter wrote "blockhead" on the list.',
        "You dance, you dance well.",
        "",
        None,
        generate_text(2, 50_000),
    ]
    input_df = documents(
        spark, [(None, text) for text in toxic_texts + benign_texts * 2], clashing=True
    )
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert sorted_tuples(filtered_df, "text") == sorted_tuples(
        [(text,) for text in benign_texts * 2]
    )


def test_scores_match_brute_force_reference(spark, model):
    lexicon, rng = model.lexicon, random.Random(1)
    vocabulary = [
        *INSULTS,
        "blokhed",
        "nitwitt",
        "dunse",
        "dance",
        "you",
        "said",
        "teapot",
        *plain_words(generate_text(7, 30)),
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(40))) for _ in range(150)]

    def reference_weight(word: str) -> float:
        max_edits = (
            max_edits_for_term(term) * (odds > 0)
            for term, odds in zip(lexicon.terms, lexicon.log_odds)
        )
        candidates = (
            (edit_distance(word, term), i) for i, term in enumerate(lexicon.terms)
        )
        edits, term_id = min(
            (match for match, limit in zip(candidates, max_edits) if match[0] <= limit),
            default=(0, None),
        )
        if term_id is None or Words.of([word]).hashes[0] in lexicon.ordinary_words:
            return 0
        return (lexicon.misspelling_chance[term_id] if edits else 1) / (
            1 + math.exp(-lexicon.log_odds[term_id])
        )

    def reference_score(words: list[str]) -> float:
        evidence = 0
        for i, word in enumerate(words):
            before = words[max(i - 4, 0) : i]
            after = words[i : i + 5]
            context_weight = (
                toxicity.REPORTED
                if "said" in before
                else toxicity.ADDRESSED if "you" in before + after else 1
            )
            evidence += reference_weight(word) * context_weight
        features = (
            1,
            math.log1p(evidence),
            math.log1p(100 * evidence / (len(words) + 25)),
        )
        return 1 / (1 + math.exp(-model.coefficients @ features))

    scores_df = documents(spark, enumerate(texts)).select("doc_id", model.score())
    assert_same_rows(
        scores_df,
        [(doc_id, reference_score(text.split())) for doc_id, text in enumerate(texts)],
    )


def test_lexicon_supports_large_vocabulary_and_long_terms(spark):
    terms = ["z" * 35, *(f"term{i}x" for i in range(5200))]
    texts = [" ".join(random.Random(n).sample(terms, len(terms))) for n in range(12)]
    texts += [" ".join(f"word{n}y{i}" for i in range(5000)) for n in range(40)]
    labels_df = labels(spark, [(n, int(n < 12)) for n in range(len(texts))])
    lexicon = fit_toxicity(documents(spark, enumerate(texts)), labels_df).lexicon
    assert set(lexicon.terms) == set(terms) and len(
        lexicon.hits(Words.of(terms))[0]
    ) == len(terms)


def test_hits_report_matched_word_spans(spark, model):
    hits_df = documents(spark, [(1, "clean"), (2, "Ça, you Nitwitt!")]).select(
        "doc_id", inline(model.hits())
    )
    assert sorted_tuples(
        hits_df, "doc_id", "start", "length", "term", "edits", "context"
    ) == [(2, 8, 7, "nitwit", 1, 2.0)]


def test_lexicon_falls_back_to_seed_terms_without_labels(spark):
    docs_df = documents(spark, [(1, "you dunse"), (2, "good morning")])
    assert sorted_tuples(
        drop_toxic(docs_df, fit_toxicity(docs_df, labels(spark, []), terms=["Dunce"]))
    ) == [(2, "good morning")]
    empty_model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert (
        drop_toxic(docs_df, empty_model).count() == 2
        and drop_toxic(documents(spark, []), empty_model).count() == 0
    )


def test_training_sample_is_capped_and_excludes_held_out_rows_and_invalid_labels(spark):
    train_ids = [n for n in range(60) if not held_out(n)]
    label_rows = [(n, 1) for n in range(60) if n not in train_ids[:2]] + [
        (train_ids[0], None),
        (train_ids[1], 7),
        (train_ids[2], 0),
        (None, 1),
    ]
    docs_df = documents(
        spark,
        [(n, "b") for n in range(60)] + [(train_ids[3], "a"), (None, "c")],
        clashing=True,
    )
    examples_df = sample_training_examples(
        docs_df, labels(spark, label_rows * 2), "toxic", 100
    )
    assert sorted_tuples(examples_df, "doc_id", "text") == sorted_tuples(
        [(train_ids[3], "a"), *((n, "b") for n in train_ids[4:])]
    )
    assert (
        sample_training_examples(docs_df, labels(spark, label_rows), "toxic", 5).count()
        == 5
    )
    assert docs_df.filter(is_held_out(col("doc_id"))).count() == 60 - len(train_ids)


def test_job_meets_held_out_accuracy_threshold(spark, data_dir):
    confusion = held_out_confusion_counts(
        document_toxicity(spark, data_dir), data_dir, "toxic", threshold=0.5
    )
    assert confusion[0, 0] + confusion[1, 1] >= 0.93 * confusion.total()


def test_job_meets_held_out_precision_and_recall_thresholds(spark, data_dir):
    # Only the largest dataset has enough toxic documents to measure precision and recall.
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    confusion = held_out_confusion_counts(
        document_toxicity(spark, large_data_dir), large_data_dir, "toxic", threshold=0.5
    )
    tp = confusion[1, 1]
    fn = confusion[1, 0]
    fp = confusion[0, 1]
    assert tp >= 0.9 * (tp + fn) > 0 and tp >= 0.9 * (tp + fp)
