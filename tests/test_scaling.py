"""Tests for physical plan properties that matter on a cluster, run with broadcast joins disabled."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from inventmap import catalog, runtime
from inventmap.operators.joins import lookup_join
from inventmap.operators.ranking import latest, latest_wide_rows, top_k
from inventmap.sources.tables import read_table
from inventmap.streaming.batches import run_available_now
from tests.support import assert_same_rows, run_sql, session_settings, sorted_tuples


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BUSY_BYTES_PER_CORE", 0)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_settings(spark, settings):
        yield


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def max_partition_rows(df) -> int:
    return (
        df.select(spark_partition_id().alias("task"), "payload")
        .toPandas()
        .task.value_counts()
        .max()
    )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows share one key, with AQE skew thresholds lowered."""
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with session_settings(spark, skew_settings):
        ids_df = spark.range(90_000, numPartitions=16)
        yield ids_df.selectExpr(
            "if(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS payload"
        )


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(skewed):
    totals_df = skewed.groupBy("key").count()
    assert max_partition_rows(skewed.join(totals_df, "key")) >= 30_000
    assert max_partition_rows(lookup_join(skewed, totals_df, ["key"])) < 6_000


def test_skewed_key_is_split_in_micro_batch(spark, skewed, warehouse, tmp_path):
    source_dir = str(tmp_path / "arrivals")
    max_rows_per_batch = []
    skewed.write.parquet(source_dir)
    totals_df = skewed.groupBy("key").count()

    def join_batch(batch):
        max_rows_per_batch.append(
            max_partition_rows(lookup_join(batch.rows, totals_df, ["key"]))
        )

    run_available_now(
        spark.readStream.schema(skewed.schema).parquet(source_dir),
        warehouse,
        "joined",
        join_batch,
    )
    assert len(max_rows_per_batch) == 1 and max_rows_per_batch[0] < 6_000


def test_top_k_applies_group_limit_before_shuffle(spark):
    plan = final_plan(
        top_k(spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3)
    )
    assert "row_number(), 3, Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("limit", [0, 32 << 20])
def test_latest_wide_rows_matches_latest(spark, monkeypatch, limit):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", limit)
    expected = [
        (1, 2, "newer"),
        (2, 1, "repeated"),
        (3, None, "undated"),
        (None, 5, "no key"),
    ]
    superseded = [
        (1, 1, "older"),
        (1, None, "undated"),
        (2, 1, "repeated"),
        (None, 4, "older"),
    ]
    df = spark.createDataFrame(expected + superseded, "key int, day int, body string")
    assert (
        sorted_tuples(latest_wide_rows(df, ["key"], "day"))
        == sorted_tuples(latest(df, ["key"], "day"))
        == sorted_tuples(expected)
    )
    assert sorted_tuples(latest_wide_rows(df.limit(0), ["key"], "day")) == []


def test_wide_rows_without_ties_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 32 << 20)
    df = spark.range(100).selectExpr(
        "id % 10 AS key", "id AS day", "repeat(string(id), 1000) AS body"
    )
    unshuffled_plan, _, shuffled_plan = final_plan(
        latest_wide_rows(df, ["key"], "day")
    ).partition("Exchange hashpartitioning")
    # A branch found to be empty still shows its source in the plan, but without a codegen stage ID.
    assert unshuffled_plan.count(") Range (") == 1 and ") Range (" not in shuffled_plan


@pytest.mark.parametrize(
    "name",
    [
        "recent_area_totals",
        "attribution_funnel",
        "top_areas_by_metric",
        "head_to_head",
        "search_api_records",
    ],
)
def test_jobs_stay_in_the_jvm_and_use_only_partitioned_equi_joins(
    spark, data_dir, name
):
    plan = final_plan(catalog.jobs()[name](spark, data_dir))
    for forbidden in (
        "Python",
        "InArrow",
        "CartesianProduct",
        "NestedLoop",
        "Broadcast",
        "SinglePartition",
    ):
        assert forbidden not in plan


@pytest.mark.parametrize(
    "name",
    ["location_quotients", "shift_share_yearly", "lead_changes", "owner_concentration"],
)
def test_reused_aggregate_scans_source_once(spark, data_dir, name):
    assert final_plan(catalog.jobs()[name](spark, data_dir)).count("FileScan") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan_lines = final_plan(
        catalog.jobs()["whole_counts"](spark, data_dir)
    ).splitlines()
    patents_scan, cpc_scan, inventors_scan = (
        next(line for line in plan_lines if f"/{table}.parquet" in line)
        for table in ("patents", "cpc_current", "patent_inventors")
    )
    assert (
        "GreaterThanOrEqual(patent_date,2016)" in patents_scan
        and "(patent_type,utility)" in patents_scan
    )
    assert (
        "StringStartsWith(group_id,B64G)" in cpc_scan and "subgroup_id" not in cpc_scan
    )
    assert "inventor_id" not in inventors_scan


def test_year_range_is_pushed_down_to_feed_scan(spark, data_dir):
    plan = final_plan(
        catalog.jobs()["category_trend"](spark, data_dir, years=(2016, 2017))
    )
    assert (
        "And(GreaterThanOrEqual(grant_date,20160000),LessThanOrEqual(grant_date,20179999))"
        in plan
    )


@pytest.mark.parametrize("limit", [0, 32 << 20])
def test_grid_broadcast_respects_threshold_and_preserves_results(
    spark, data_dir, monkeypatch, limit
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", limit)
    located_df = catalog.jobs()["locate_points"](spark, data_dir)
    assert ("BroadcastHashJoin" in final_plan(located_df)) == (limit > 0)
    assert_same_rows(located_df, run_sql(data_dir, "locate_points"))


def test_large_input_is_not_repartitioned_for_parallelism(spark, data_dir):
    pages_df = read_table(spark, data_dir, "report_pages")
    assert runtime.spread(pages_df) is pages_df
    assert "REBALANCE" in final_plan(
        runtime.cluster_for_write(pages_df.select("http_status"), "http_status")
    )
