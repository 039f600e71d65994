"""Tests for the permutation index against exact Spearman footrule distances and exact nearest neighbours."""

from collections import defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from inventmap.llm.jobs import nearest_embeddings
from inventmap.llm.permutation_index import PermutationIndex, build_index
from inventmap.llm.pivot_files import PivotFiles, nearest_pivots, rerank
from tests.support import input_rows, records, sorted_tuples


def embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


def compute_recall(result, vectors: dict[int, np.ndarray], k: int = 20) -> float:
    """Validate the result's query ids, ranks and scores, then return recall@k."""
    neighbours_by_query = defaultdict(list)
    for row in sorted(records(result), key=lambda row: row["rank"]):
        assert row["score"] == pytest.approx(
            vectors[row["query_id"]] @ vectors[row["vec_id"]], rel=1e-12
        )
        neighbours_by_query[row["query_id"]].append((-row["score"], row["vec_id"]))
        assert row["rank"] == len(neighbours_by_query[row["query_id"]])
    assert neighbours_by_query.keys() == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }

    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert len(neighbours) == k and neighbours == sorted(neighbours)
        ground_truth = [
            vec_id
            for vec_id in ids[
                np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))
            ]
            if vec_id != query_id
        ]
        hits += len(set(ground_truth[:k]) & {vec_id for _, vec_id in neighbours})
    return hits / (k * len(neighbours_by_query))


def test_pivot_files_compute_footrule_distance_of_truncated_permutations():
    vectors, pivots = np.random.default_rng(0).normal(size=(2, 40, 6))
    permutations = nearest_pivots(vectors, pivots, 5)
    query = nearest_pivots(-vectors[:1] + 1, pivots, 9)[0]
    assert np.array_equal(permutations, np.argsort(-vectors @ pivots.T)[:, :5])

    def get_pivot_ranks(permutation):
        return np.array(
            [
                list(permutation).index(pivot) if pivot in permutation else 9
                for pivot in range(40)
            ]
        )

    expected = [
        np.abs(get_pivot_ranks(permutation) - get_pivot_ranks(query)).sum()
        for permutation in permutations
    ]
    assert PivotFiles.post(permutations, 40).footrules(query, 40).tolist() == expected


def test_rerank_scans_in_footrule_order_until_no_improvement():
    scores = np.array([[1.0], [0], [2], [0], [3], [0], [0], [0], [9]])
    top_indices, _ = rerank(
        scores, np.ones(1), footrules=np.arange(9), wanted=1, tranche=2
    )
    assert top_indices.tolist() == [4]


@pytest.mark.parametrize(
    ("wanted", "tranche"), [(1, 1), (3, 2), (5, 7), (20, 4), (3, 500), (200, 9)]
)
def test_rerank_matches_reference_with_tied_footrules_and_scores(wanted, tranche):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (128, 2)).astype(float)
    footrules = rng.integers(0, 12, 128)
    scan_order = sorted(range(128), key=footrules.__getitem__)
    expected = []
    for start in range(0, 128, tranche):
        candidates = sorted(
            expected
            + [(-vectors[i].sum(), i) for i in scan_order[start : start + tranche]]
        )
        if candidates[:wanted] == expected:
            break
        expected = candidates[:wanted]
    top_indices, scores = rerank(vectors, np.ones(2), footrules, wanted, tranche)
    assert list(zip(-scores, top_indices)) == expected


def test_recall_with_multiple_shards_mixed_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 16))
    matrix *= rng.choice([1, 1.5, 3], (3000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    matrix[::3] = matrix[0]
    input_df = embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(input_df, pivot_count=256, posted_pivots=24, shard_vectors=800)
    shard_sizes = [
        size for (size,) in sorted_tuples(index.shards.select(F.size("vec_ids")))
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 900
    result = index.search(
        input_df.filter("vec_id % 20 = 0"),
        query_pivots=48,
        tranche=64,
        block_queries=60,
    )
    assert compute_recall(result, dict(enumerate(matrix))) >= 0.95


def test_search_probes_few_shards_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(30, 16))[rng.integers(0, 30, 4000)] + 0.2 * rng.normal(
        size=(4000, 16)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    input_df = embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(input_df, pivot_count=64, posted_pivots=8, shard_vectors=80)
    with mock.patch.object(
        PermutationIndex,
        "_visited",
        autospec=True,
        side_effect=PermutationIndex._visited,
    ) as probe_spy:
        assert (
            compute_recall(
                index.search(input_df.filter("vec_id % 20 = 0"), query_pivots=16),
                dict(enumerate(matrix)),
            )
            >= 0.95
        )
    assert (
        sum(call.args[1].count() for call in probe_spy.call_args_list)
        < 0.15 * 200 * index.shards.count()
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (4, [-1e300, 0.0]),
        (5, [1.0]),
    ]
    rows += [
        (6, None),
        (7, []),
        (8, [0.0, -0.0]),
        (9, [1.0, None]),
        (10, [float("nan"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(20, [float("inf"), 1.0])]
    input_df = embeddings(spark, rows).withColumns(
        {name: lit("extra") for name in ("shard", "rank", "band", "score")}
    )
    result = build_index(input_df).search(input_df.filter("vec_id % 20 = 0"))
    assert sorted_tuples(result) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 5, 1.0),
        (0, 4, 4, -1e300),
    ]


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(0, [1.0, 2.0])])
    assert sorted_tuples(build_index(empty_df).search(single_row_df)) == []
    index = build_index(single_row_df)
    assert (
        sorted_tuples(index.search(empty_df))
        == sorted_tuples(index.search(single_row_df))
        == []
    )


def test_job_meets_recall_threshold(spark, data_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in input_rows(data_dir, "embeddings")
    }
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if np.isfinite(vector).all() and vector.any()
    }
    assert compute_recall(nearest_embeddings(spark, data_dir), valid_vectors) >= 0.95
