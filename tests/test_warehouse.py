"""Tests for publishing, overwriting and merging warehouse tables."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from inventmap import runtime
from inventmap.operators.quality import DataQualityError, check_table
from inventmap.sources import keyed_table
from inventmap.sources import warehouse as warehouse_module
from tests.support import stopped_before_publishing, sorted_tuples


def numbers(spark, start, end):
    ids_df = spark.range(start, end, numPartitions=1)
    return ids_df.selectExpr("int(id % 3) AS part", "string(id) AS key", "id AS value")


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    original_df = warehouse.write("t", numbers(spark, 0, 3))
    (original_path,) = warehouse.paths("t")
    warehouse.write("t", original_df.withColumn("value", col("value") + 10))
    assert sorted_tuples(original_df, "value") == [(0,), (1,), (2,)]
    assert sorted_tuples(warehouse.read("t"), "value") == [(10,), (11,), (12,)]
    assert warehouse.superseded_paths("t") == [original_path]


def test_interrupted_or_invalid_write_is_not_published(spark, warehouse):
    warehouse.write("t", numbers(spark, 0, 1))
    with stopped_before_publishing("t"):
        warehouse.write("t", numbers(spark, 0, 5))
    with pytest.raises(DataQualityError, match="5 rows instead of 4"):
        warehouse.write(
            "t",
            numbers(spark, 0, 5),
            check=lambda df: check_table(df, "t", ["key"], expected_rows=4),
        )
    assert warehouse.read("t").count() == 1


def test_write_fails_when_concurrent_writer_commits_first(spark, warehouse):
    with pytest.raises(FileExistsError, match="another job"):
        warehouse.write(
            "t",
            numbers(spark, 0, 5),
            check=lambda _: warehouse.write("t", numbers(spark, 0, 1)),
        )
    assert warehouse.read("t").count() == 1


def test_check_table_rejects_duplicate_and_null_keys(spark):
    with pytest.raises(DataQualityError, match="2 rows that repeat part"):
        check_table(numbers(spark, 0, 5), "t", ["part"], unique=True)
    with pytest.raises(DataQualityError, match="1 rows with a null"):
        check_table(numbers(spark, 0, 5).replace("3", None), "t", ["part", "key"])


def test_reading_missing_table_raises_without_fallback_schema(warehouse):
    with pytest.raises(FileNotFoundError, match="absent"):
        warehouse.read("absent")
    assert warehouse.read("absent", or_empty="a int").dtypes == [("a", "int")]


def test_only_written_and_cleared_partitions_are_replaced(spark, warehouse):
    warehouse.write("t", numbers(spark, 0, 6), partition_by="part")
    warehouse.replace_partitions("t", numbers(spark, 9, 10), "part", clear=[1])
    assert sorted_tuples(warehouse.read("t")) == [(0, "9", 9), (2, "2", 2), (2, "5", 5)]
    warehouse.replace_partitions("t", numbers(spark, 0, 0), "part", clear=[0, 2])
    assert warehouse.read("t").isEmpty() and warehouse.read("t").columns == [
        "part",
        "key",
        "value",
    ]


def test_string_partition_values_round_trip(spark, warehouse):
    rows = [
        (code, 1) for code in ("060", "369.1", "369.10", "60", "a b/c", "x*", "{y,z}")
    ]
    stored_df = warehouse.write(
        "t", spark.createDataFrame(rows, "code string, n int"), partition_by="code"
    )
    assert sorted_tuples(stored_df) == rows


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, warehouse):
    for _ in range(2):
        warehouse.write("t", numbers(spark, 0, 3))
    table_dir = f"{warehouse.root}/t"
    readers = (
        lambda: spark.read.parquet(table_dir).count(),
        lambda: spark.read.schema("key string")
        .parquet(table_dir, recursiveFileLookup=True)
        .collect(),
        lambda: pq.read_table(table_dir),
    )
    for read in readers:
        with pytest.raises(Exception, match=warehouse_module.MARKER_FILE):
            read()
    assert (
        spark.read.parquet(*warehouse.paths("t")).count()
        == len(pq.read_table(*warehouse.paths("t")))
        == 3
    )


def test_overwrite_resets_version_notes(spark, warehouse):
    warehouse.write("t", numbers(spark, 0, 1), notes={"a": 1})
    warehouse.append("t", numbers(spark, 0, 1), notes={"b": 2})
    assert warehouse.version("t").notes == {"a": 1, "b": 2}
    warehouse.write("t", numbers(spark, 0, 1))
    assert warehouse.version("t").notes == {}


def test_appends_use_tiered_compaction_without_full_table_rewrite(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "FOLDERS_PER_MERGE", 2)
    row_counts = []
    for start in range(7):
        warehouse.append("t", numbers(spark, start, start + 1))
        row_counts.append([len(pq.read_table(path)) for path in warehouse.paths("t")])
    assert row_counts == [[1], [1, 1], [1, 2], [1, 2, 1], [1, 4], [1, 4, 1], [1, 4, 2]]
    assert sorted_tuples(warehouse.read("t")) == sorted_tuples(numbers(spark, 0, 7))


def test_upsert_writes_only_changed_rows(spark, warehouse):
    upsert = partial(keyed_table.upsert, warehouse, "t", keys=["key"])
    upsert(numbers(spark, 0, 100_000))
    (original_path,) = warehouse.paths("t")
    upsert(
        numbers(spark, 1, 21).withColumn("value", -col("value")),
        replacing=numbers(spark, 20, 25),
    )

    base_path, changes_path = warehouse.paths("t")
    assert (
        base_path == original_path
        and len(pq.read_table(changes_path)) == 25
        and not warehouse.superseded_paths("t")
    )
    assert sorted(warehouse.read("t").toArrow()["value"].to_pylist()) == [
        *range(-20, 1),
        *range(25, 100_000),
    ]


def test_changes_are_compacted_once_they_exceed_base_table_size(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MIN_CHANGES_PER_REWRITE", 2)
    upsert = partial(keyed_table.upsert, warehouse, "t", keys=["part"])
    upsert(numbers(spark, 0, 6))
    upsert(numbers(spark, 6, 7), replacing=numbers(spark, 0, 2))
    upsert(numbers(spark, 9, 10))
    assert sorted_tuples(warehouse.read("t"), "value") == [(2,), (5,), (9,)]

    upsert(numbers(spark, 7, 9))
    assert [len(pq.read_table(path)) for path in warehouse.paths("t")] == [3, 2]
    assert sorted_tuples(warehouse.read("t"), "value") == [(7,), (8,), (9,)]


def test_scratch_tables_are_written_to_shared_directory(spark):
    (file,) = runtime.materialize(numbers(spark, 0, 1)).inputFiles()
    assert (
        Path(file.removeprefix("file:"))
        .resolve()
        .is_relative_to(runtime.shared_folder(spark).removeprefix("file:"))
    )


def test_cluster_requires_configured_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert runtime.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


# Column names that require quoting or that the warehouse uses internally.
SPECIAL_COLUMN_NAMES = ["content-type", "crawl date", "meta.url", "a`b"]
SPECIAL_COLUMN_NAMES += [
    "write",
    "_change",
    "_is_deletion",
    "_newest",
    "_key_hash",
    "latest",
]


def make_special_columns_df(spark, *values: int):
    return spark.createDataFrame(
        [(value,) * len(SPECIAL_COLUMN_NAMES) for value in values], SPECIAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("partition_by", [None, "write", "meta.url", "_change"])
def test_special_column_names_round_trip(spark, warehouse, partition_by):
    df = make_special_columns_df(spark, 1, 2)
    for stored_df in (
        warehouse.write("table", df, partition_by),
        warehouse.read("table"),
    ):
        assert stored_df.columns == SPECIAL_COLUMN_NAMES and sorted_tuples(
            stored_df
        ) == sorted_tuples(df)


def test_append_partition_overwrite_and_upsert_preserve_special_column_names(
    spark, warehouse
):
    for df in (
        make_special_columns_df(spark, 1, 2),
        make_special_columns_df(spark, 2, 3),
    ):
        warehouse.append("appended", df)
        warehouse.replace_partitions("replaced", df, "crawl date")
        keyed_table.upsert(
            warehouse, "upserted", df, ["meta.url", "_change"], replacing=df
        )
        keyed_table.upsert_latest(
            warehouse,
            "latest",
            df,
            keys=["meta.url", "latest"],
            recency=["content-type"],
        )
    for table in ("appended", "replaced", "upserted", "latest"):
        expected_df = make_special_columns_df(
            spark, 1, 2, 3, *[2] * (table == "appended")
        )
        assert warehouse.read(table).columns == SPECIAL_COLUMN_NAMES and sorted_tuples(
            warehouse.read(table)
        ) == sorted_tuples(expected_df)


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    def get_input_files(df) -> list[Path]:
        return [Path(file.removeprefix("file://")) for file in df.inputFiles()]

    outer_files = get_input_files(runtime.materialize(spark.range(1)))
    with runtime.scratch_released(spark):
        (scoped_files,) = runtime.run_concurrently(
            spark, lambda: get_input_files(runtime.materialize(spark.range(1)))
        )
        assert scoped_files and all(map(Path.exists, scoped_files))
    assert all(map(Path.exists, outer_files)) and not any(
        map(Path.exists, scoped_files)
    )
