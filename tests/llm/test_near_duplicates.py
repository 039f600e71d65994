"""Tests for DartMinHash similarity estimates, and for near-duplicate clusters against an all-pairs comparison."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from inventmap.llm import crowded_buckets, dart_minhash, ragged
from inventmap.llm.jobs import document_classes
from inventmap.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from inventmap.runtime import materialize_and_count
from tests.brute_force.graphs import flood_fill
from tests.llm.support import (
    documents,
    replace_random_words,
    reference_shingles,
    generate_text,
    weighted_jaccard,
)
from tests.support import input_rows, sorted_tuples


def sign(weighted_sets: list[dict[int, float]], size: int) -> np.ndarray:
    elements = np.array(
        [element for weights in weighted_sets for element in weights], np.uint64
    )
    weights = np.array(
        [weight for weights in weighted_sets for weight in weights.values()], float
    )
    return dart_minhash.compute_signatures(
        elements,
        weights,
        ragged.lengths_to_offsets([len(weights) for weights in weighted_sets]),
        size,
    )


def brute_force_clusters(rows, threshold=0.8):
    shingles = [reference_shingles(text) for _, text in rows]
    adjacency = defaultdict(set)
    for a, b in itertools.combinations(range(len(rows)), 2):
        has_overlap = not shingles[a].keys().isdisjoint(shingles[b])
        if (
            (rows[a][1] or "") == (rows[b][1] or "")
            or has_overlap
            and weighted_jaccard(shingles[a], shingles[b]) >= threshold
        ):
            adjacency[a].add(b)
            adjacency[b].add(a)
    clusters = [
        [rows[index][0] for index in members]
        for members in flood_fill(range(len(rows)), adjacency.__getitem__)
    ]
    return sorted_tuples(
        [
            (doc_id, min(set(ids) - {None}, default=None), len(ids))
            for ids in clusters
            for doc_id in ids
        ]
    )


@pytest.mark.parametrize(
    ("first", "second", "similarity"),
    [
        ({1: 1}, {1: 4}, 1 / 4),
        ({1: 100, 2: 1}, {1: 60, 3: 1}, 60 / 102),
        ({1: 0.5, 2: 2.5}, {1: 1.5, 2: 0.25}, 0.75 / 4),
        (dict.fromkeys(range(9000), 1), dict.fromkeys(range(1000, 10_000), 1), 0.8),
        ({1: 3}, {2: 3}, 0),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second, similarity):
    signatures = sign([first, second], 4096)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.03
    )


def test_signature_is_independent_of_batch():
    weighted_sets = [{7: 1}, {}, dict.fromkeys(range(20_000), 2), {1: 5, 2: 1}]
    assert np.array_equal(
        sign(weighted_sets, 160),
        np.vstack([sign([weights], 160) for weights in weighted_sets]),
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(threshold=0.6, bands=48, band_rows=3)],
)
def test_clusters_match_brute_force_for_variants_edit_chains_and_shared_passages(
    spark, similarity
):
    original = generate_text(1, 150)
    passage = generate_text(2, 80)
    edit_chain = [generate_text(3, 120)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 500 + step, 2))
    variants = [replace_random_words(original, seed, seed % 9) for seed in range(150)]
    variants += [
        replace_random_words(variant, 900 + seed, 1)
        for seed, variant in enumerate(variants[:40])
    ]
    texts_with_passage = [
        f"{passage} {generate_text(100 + seed, 3 + seed % 30)}" for seed in range(80)
    ]
    rows = list(
        enumerate([*variants, *edit_chain, *texts_with_passage, *[original] * 100])
    )
    expected = brute_force_clusters(rows, similarity.threshold)
    assert len({cluster_id for _, cluster_id, _ in expected}) > 2
    assert (
        sorted_tuples(near_duplicate_classes(documents(spark, rows), similarity))
        == expected
    )


def test_templated_pages_cluster_exactly_with_few_candidate_pairs_per_page(
    spark, monkeypatch
):
    original_verify = crowded_buckets.verified
    pair_counts = Counter()

    def count_and_verify(pairs_df, *args):
        materialized_df, count = materialize_and_count(pairs_df)
        pair_counts[num_pages] += count
        return original_verify(materialized_df, *args)

    monkeypatch.setattr(crowded_buckets, "verified", count_and_verify)
    for num_pages in (2000, 4000):
        slot_values = np.random.default_rng(num_pages).integers(0, 4, (num_pages, 15))
        texts = [
            " ".join(f"w{n}v{row[n // 4] if n % 4 == 0 else ''}" for n in range(60))
            for row in slot_values
        ]
        # With unigram shingles, two pages are near-duplicates if at most 6 of their 60 words differ.
        adjacency = [
            np.flatnonzero((slot_values != row).sum(axis=1) <= 6).tolist()
            for row in slot_values
        ]
        clusters = flood_fill(range(num_pages), adjacency.__getitem__)
        actual = sorted_tuples(
            near_duplicate_classes(
                documents(spark, enumerate(texts)), SimilarityConfig(width=1)
            )
        )
        assert actual == sorted_tuples(
            [
                (page, min(members), len(members))
                for members in clusters
                for page in members
            ]
        )
    assert pair_counts[2000] < 10 * 2000 and pair_counts[4000] < 2.5 * pair_counts[2000]


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 40_000)
    words = generate_text(2, 13).split(" ")
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "..."),
        (5, "Two words"),
        (6, "two, WORDS!"),
        (7, "two other words"),
    ]
    rows += [
        (None, generate_text(3, 30)),
        (None, generate_text(4, 30)),
        (8, generate_text(4, 30)),
        (9, generate_text(5, 30)),
        (9, generate_text(5, 30)),
    ]
    rows += [
        (10, long_text),
        (11, replace_random_words(long_text, 1, 100)),
        (11, "another text under that id"),
    ]
    # Eight of ten shingles are shared, which is exactly the threshold.
    rows += [(12, " ".join(words)), (13, " ".join([*words[:-1], "end"]))]
    # Same shingles with different frequencies.
    rows += [(14, "a b c d e " * 10), (15, "a b c d e " * 30)]
    input_df = documents(spark, rows, clashing=True)
    assert sorted_tuples(near_duplicate_classes(input_df)) == brute_force_clusters(rows)

    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    dropped_indices = {1, 5, 8, 11, 13, 16}
    assert sorted_tuples(deduplicated_df, "doc_id", "text") == sorted_tuples(
        [row for index, row in enumerate(rows) if index not in dropped_indices]
    )


def test_empty_input_returns_no_rows(spark):
    assert sorted_tuples(drop_near_duplicates(documents(spark, []))) == []


def test_job_matches_brute_force_clusters(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in input_rows(data_dir, "documents")]
    assert sorted_tuples(document_classes(spark, data_dir)) == brute_force_clusters(
        rows
    )
