"""Tests for Strassen multiplication, bounded heaps and triplet mining against reference implementations."""

import math
import random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inventmap.llm import strassen
from inventmap.llm.hard_negatives import mine_hard_negatives
from inventmap.llm.heaps import BoundedHeaps
from inventmap.llm.jobs import training_triplets
from inventmap.llm.tables import read_corpus_table
from tests.llm.support import get_executed_plan, with_extra_columns
from tests.support import input_rows, sorted_tuples

sizes = st.integers(0, 23)


def make_labelled_vectors(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    )


def reference_triplets(
    anchors: list, candidates: list, positives=5, negatives=10, window=(30, 90)
) -> list[tuple]:
    def quantize_valid_rows(rows: list) -> set:
        valid_rows = (
            row
            for row in rows
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[1])
        )
        return {
            (vec_id, tuple(math.floor(256 * x) for x in vector), label)
            for vec_id, vector, label in valid_rows
        }

    triplets = []
    valid_candidates = quantize_valid_rows(candidates)
    for anchor_id, anchor_vector, anchor_label in quantize_valid_rows(anchors):
        scored = (
            (sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in valid_candidates
        )
        ranked = sorted(scored, key=lambda row: (-row[0], row[1]))
        same_label = [
            (vec_id, score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        for pos_rank, (pos_id, pos_score) in enumerate(same_label[:positives], 1):
            hard_negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and window[0] * pos_score <= 100 * row[0] <= window[1] * pos_score
            ]
            for neg_rank, (neg_score, neg_id, _) in enumerate(
                hard_negatives[:negatives], 1
            ):
                triplets.append(
                    (
                        anchor_id,
                        pos_id,
                        neg_rank,
                        neg_id,
                        pos_score,
                        neg_score,
                        pos_rank,
                    )
                )
    return sorted_tuples(triplets)


@settings(max_examples=80, deadline=None, derandomize=True, database=None)
@given(sizes, sizes, sizes, st.integers(2, 5))
def test_strassen_is_exact_for_any_shape(num_rows, inner_dim, num_cols, leaf_size):
    rng = np.random.default_rng(num_rows)
    left, right = (
        rng.integers(-(2**29), 2**29, shape)
        for shape in ((num_rows, inner_dim), (inner_dim, num_cols))
    )
    assert (
        strassen.multiply(left, right, leaf_size).tolist()
        == (left.astype(object) @ right.astype(object)).tolist()
    )


def test_strassen_tolerates_intermediate_overflow_and_uses_seven_products_per_level():
    large_values = np.random.default_rng(0).integers(2**62, 2**63, (8, 8))
    with mock.patch.object(np, "einsum", wraps=np.einsum) as einsum_spy:
        assert (
            strassen.multiply(large_values, np.eye(8, dtype=int), leaf_size=2)
            == large_values
        ).all()
    assert einsum_spy.call_count == 7 * 7


def test_heaps_keep_top_k_regardless_of_tile_order():
    rng = np.random.default_rng(2)
    scores = rng.integers(-3, 3, (9, 60))
    ids = np.arange(-30, 30)
    eligible = rng.random(scores.shape) < np.linspace(0, 1, 9)[:, None] ** 2
    heaps = BoundedHeaps(9, 4)
    for tile in map(np.sort, np.split(rng.permutation(60), [1, 4, 30])):
        heaps.merge_tile(scores[:, tile], eligible[:, tile], ids[tile])
    top_k_by_row = (
        (row, sorted(zip(-scores[row, eligible[row]], ids[eligible[row]]))[:4])
        for row in range(9)
    )
    assert sorted(heaps.entries().tolist()) == sorted(
        [row, -score, vec_id] for row, top_k in top_k_by_row for score, vec_id in top_k
    )


@pytest.mark.parametrize("block_values", [200, 1 << 21])
def test_triplets_match_reference_with_ties_label_skew_and_duplicate_vectors(
    spark, block_values
):
    rng = random.Random(5)
    vectors = (
        [rng.randint(-4, 4) / 256 for _ in range(3)] if n % 3 else [2 / 256] * 3
        for n in range(300)
    )
    rows = [
        (n - 50, vector, rng.choice([0, 0, 0, 1, 2]))
        for n, vector in enumerate(vectors)
    ]
    result = mine_hard_negatives(
        make_labelled_vectors(spark, rows[::4]),
        make_labelled_vectors(spark, rows),
        block_values=block_values,
    )
    assert sorted_tuples(result) == reference_triplets(rows[::4], rows)
    assert "CartesianProduct" not in get_executed_plan(
        result
    ) and "NestedLoop" not in get_executed_plan(result)


def test_score_window_bounds_are_inclusive(spark):
    rows = [(0, [1 / 256], 0), (1, [100 / 256], 0), (2, [0.0], 0), (3, [-100 / 256], 0)]
    rows += [(1000 + score, [score / 256], 1) for score in (-50, 0, 29, 30, 90, 91)]
    actual = sorted_tuples(
        mine_hard_negatives(
            make_labelled_vectors(spark, rows[:1]), make_labelled_vectors(spark, rows)
        )
    )
    assert actual == [
        (0, 1, 1, 1090, 100, 90, 1),
        (0, 1, 2, 1030, 100, 30, 1),
        (0, 2, 1, 1000, 0, 0, 2),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (1, [2.0, 0.5], 0),
        (2, [1.0, 0.9, 7.0], 0),
        (3, [1.0], 1),
    ]
    rows += [
        (2**63 - 1, [0.7, 0.7], 1),
        (-(2**63), [0.7, 0.7], 1),
        (5, [0.5, 0.5], 9),
        (None, [0.5, 0.5], 1),
    ]
    rows += [
        (6, None, 1),
        (7, [0.5, None], 1),
        (8, [math.nan, 0.5], 1),
        (9, [math.inf, 0.0], 0),
    ]
    rows += [(4, [], 1), (10, [0.5, 0.5], None)]
    input_df = with_extra_columns(
        make_labelled_vectors(spark, rows),
        "anchor",
        "vector",
        "pair",
        "slot",
        "score",
        "rank",
        "lows",
        "meta.url",
    )
    actual = sorted_tuples(
        mine_hard_negatives(
            input_df, input_df, positives=2, negatives=3, window_percent=(10, 150)
        )
    )
    assert (
        actual == reference_triplets(rows, rows, 2, 3, (10, 150)) and len(actual) > 10
    )


def test_empty_input_returns_no_triplets_and_int64_overflow_raises(spark):
    overflow_df = make_labelled_vectors(spark, [(1, [1e30], 0)])
    empty_df = make_labelled_vectors(spark, [])
    assert (
        mine_hard_negatives(overflow_df, empty_df).isEmpty()
        and mine_hard_negatives(empty_df, overflow_df).isEmpty()
    )
    with pytest.raises(OverflowError):
        mine_hard_negatives(overflow_df, overflow_df)


def test_job_matches_reference(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in input_rows(data_dir, "embeddings")
    ]
    expected = reference_triplets([row for row in rows if row[0] % 100 == 0], rows)
    assert (
        expected
        and sorted_tuples(
            training_triplets(read_corpus_table(spark, data_dir, "embeddings"))
        )
        == expected
    )
