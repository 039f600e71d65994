"""Tests for block-matrix whitening against an in-memory NumPy reference."""

import math
from itertools import product

import numpy as np
import pytest

from inventmap.llm import whitening
from inventmap.llm.jobs import whitened_embeddings
from inventmap.llm.whitening import fit_whitening, identity_error
from tests.llm.support import with_extra_columns
from tests.support import input_rows, records, sorted_tuples


def embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


def reference_whitening(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the mean, component variances and whitening matrix using SVD."""
    mean = vectors.mean(axis=0)
    _, singular_values, components = np.linalg.svd(
        (vectors - mean) / math.sqrt(len(vectors)), full_matrices=False
    )
    signs = [np.sign(max(component, key=abs)) for component in components]
    return mean, singular_values**2, components.T * signs / singular_values


def assert_job_result(rows: list[dict], source_rows: list[tuple]) -> None:
    valid_rows = [
        (key, vector)
        for key, vector in source_rows
        if vector and np.isfinite(np.array(vector, float)).all()
    ]
    quantized = {
        key: [math.floor(256 * x) for x in vector] for key, vector in valid_rows
    }
    unique_vectors = np.unique(list(quantized.values()), axis=0)
    (mean, variances, matrix), sums = (
        reference_whitening(unique_vectors),
        unique_vectors.sum(axis=0).tolist(),
    )
    assert sorted((row["vec_id"], row["component"]) for row in rows) == sorted(
        product(quantized, (1, 2, 3, 4))
    )
    for row in rows:
        vector, component_idx = quantized[row["vec_id"]], row["component"] - 1
        assert row["n"] == len(unique_vectors) and 0 <= row["identity_error"] < 1e-12
        assert row["deviation"] == sum(
            (len(unique_vectors) * x - total) ** 2 for x, total in zip(vector, sums)
        )
        assert row["whitened"] == pytest.approx(
            (vector - mean) @ matrix[:, component_idx], abs=1e-9
        )
        assert row["explained"] == pytest.approx(
            variances[component_idx] / variances.sum(), rel=1e-12
        )


def test_small_blocks_across_multiple_tasks_match_numpy_reference(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 4)
    rng = np.random.default_rng(4)
    # With an offset this large, centring after computing the scatter matrix would cause catastrophic cancellation.
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1e7
    with_duplicates = np.concatenate((vectors, vectors[[0] * 150]))
    df = embeddings(spark, enumerate(with_duplicates.tolist())).repartition(5)
    model = fit_whitening(df, block_values=66)
    result = model.transform(df, block_values=42).toArrow().sort_by("vec_id")

    mean, variances, matrix = reference_whitening(vectors)
    assert model.count == 300 and model.variances == pytest.approx(variances)
    assert model.explained.sum() == pytest.approx(1)
    assert result["embedding"].to_pylist() == with_duplicates.tolist()
    assert np.array(result["whitened"].to_pylist()) == pytest.approx(
        (with_duplicates - mean) @ matrix, abs=1e-5
    )


def test_handles_malformed_rows_and_column_name_collisions(spark):
    valid_rows = [
        (1, [3.0, 1.0, 0.0]),
        (1, [3.0, 1.0, 0.0]),
        (2, [3.0, 1.0]),
        (None, [-3.0, 1.0]),
    ]
    valid_rows += [(4, [0.0, -2.0]), (5, [])]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [1.0, -math.inf]),
    ]
    extra_cols = ["matrix_row", "index", "block", "vector", "values", "meta.url"]
    df = with_extra_columns(
        embeddings(spark, valid_rows + invalid_rows), *extra_cols, "whitened"
    )
    model = fit_whitening(df)
    assert (model.count, model.variances.tolist()) == (4, [4.5, 1.5])
    assert model.directions.tolist() == [[1, 0], [0, 1], [0, 0]]

    result_df = model.transform(df)
    assert result_df.columns == ["vec_id", "embedding", *extra_cols, "whitened"]
    actual = sorted_tuples(result_df)
    assert [row[:-1] for row in actual] == sorted_tuples(
        [(*row, *["extra"] * len(extra_cols)) for row in valid_rows]
    )
    for _, vector, *_, whitened in actual:
        assert whitened == pytest.approx((vector[:2] or [0, 0]) / np.sqrt([4.5, 1.5]))
    assert model.transform(df.limit(0)).isEmpty()


@pytest.mark.parametrize("vectors", [[], [[]], [[1.0, 2.0], [1.0, 2.0]]])
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, tmp_path, vectors):
    df = embeddings(spark, enumerate(vectors))
    assert sorted_tuples(fit_whitening(df).transform(df), "whitened") == [([],)] * len(
        vectors
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).isEmpty()


def test_identity_error_detects_non_unit_variance_and_correlation(spark):
    scaled_df = embeddings(
        spark, enumerate([[x + 5.0, 2.0 * y] for x in (-1, 1) for y in (-1, 1)])
    )
    assert identity_error(scaled_df, 2, "embedding") == pytest.approx(3)
    assert identity_error(
        embeddings(spark, enumerate([[1.0, -1.0], [-1.0, 1.0]])), 2, "embedding"
    ) == pytest.approx(1)


def test_deviation_is_null_on_int64_overflow(spark):
    model = whitening.Whitening(
        2**31, np.array([2.0**31]), np.ones((1, 1)), np.ones(1), 1.0
    )
    df = spark.createDataFrame([([2],), ([3],)], "embedding array<bigint>")
    assert sorted_tuples(df.select(model.deviation())) == [(2**62,), (None,)]


def test_job_deduplicates_quantized_vectors_before_fitting(spark, tmp_path):
    vectors = np.random.default_rng(1).integers(-300, 300, (40, 5)) / 256
    edge_cases = [None, [None] * 5, [0.0] * 5, [-0.0] * 5]
    source_rows = list(
        enumerate([*vectors.tolist(), *(vectors[:9] + 0.001).tolist(), *edge_cases])
    )
    embeddings(spark, source_rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = records(whitened_embeddings(spark, str(tmp_path)))
    assert rows[0]["n"] == 41
    assert_job_result(rows, source_rows)


def test_job_has_expected_schema_and_matches_reference(spark, data_dir):
    result_df = whitened_embeddings(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    source_rows = [
        (row["vec_id"], row["embedding"]) for row in input_rows(data_dir, "embeddings")
    ]
    assert_job_result(records(result_df), source_rows)
