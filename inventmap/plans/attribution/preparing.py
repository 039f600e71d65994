"""Precompute the tables shared by all attribution jobs: location areas and records bucketed by patent."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from inventmap.operators.joins import lookup_join
from inventmap.plans.attribution.inputs import (
    BUCKETED,
    LARGE_TEAMS,
    LOCATION_AREAS,
    RECORD_COLUMNS,
    PatentRecords,
)
from inventmap.plans.attribution.recent import fractional_counts
from inventmap.plans.geography.grid import build_boundary_grid, has_current_grid
from inventmap.plans.prepared import INPUTS, is_current
from inventmap.runtime import (
    broadcast_if_small,
    run_concurrently,
    get_parallelism,
    scanned_bytes,
)
from inventmap.settings import ALL_YEARS, RECENT_YEARS, YearRange
from inventmap.sources.bucketed import write_bucketed
from inventmap.sources.warehouse import Warehouse

# Target input bytes per bucket, used when the number of buckets is not specified.
BUCKET_BYTES = 128 << 20


def build_location_areas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the areas of every domestic location to avoid repeating the spatial join.

    Attribution jobs reuse this prepared table, if available, until the locations or boundaries change.
    """
    return _publish_places(Warehouse(spark, output_dir), PatentRecords(spark, data_dir))


def build_patent_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
    max_team_rows: int = 100_000,
) -> DataFrame:
    """Publish co-bucketed patent, code and inventor tables, and count each aerospace patent's inventor rows from them.

    Attribution jobs join these prepared tables, if available, without a shuffle. To prevent bucket skew, each
    patent's codes are deduplicated by group, and if it has more than ``max_team_rows`` inventor rows, those are
    written to an unbucketed table whose joins Spark can split across tasks.
    """
    warehouse = Warehouse(spark, output_dir)
    records = PatentRecords(spark, data_dir, prepared=warehouse)
    records.check_columns()
    patents, codes, inventors = map(records.table, BUCKETED)
    buckets = buckets or max(
        sum(map(scanned_bytes, (patents, codes, inventors))) // BUCKET_BYTES,
        get_parallelism(patents),
    )
    metadata = {
        INPUTS: records.record_versions(),
        "buckets": buckets,
        "max_team_rows": max_team_rows,
    }

    team_sizes = inventors.groupBy("patent_id").count()
    skewed_keys = broadcast_if_small(
        team_sizes.filter(col("count") > max_team_rows).select("patent_id")
    )
    tables = (
        patents,
        codes.select(*RECORD_COLUMNS["cpc_current"]).distinct(),
        lookup_join(inventors, skewed_keys, ["patent_id"], "anti"),
    )
    skewed_rows = lookup_join(inventors, skewed_keys, ["patent_id"], "semi")
    write_table = partial(
        write_bucketed, warehouse, key="patent_id", buckets=buckets, notes=metadata
    )
    run_concurrently(
        spark,
        *(
            partial(write_table, name, df)
            for name, df in zip(BUCKETED.values(), tables)
        ),
        lambda: warehouse.write(
            LARGE_TEAMS,
            skewed_rows,
            notes=metadata | {"is_empty": skewed_keys.isEmpty()},
        ),
    )

    bucketed_records = PatentRecords(spark, data_dir, prepared=warehouse)
    df = bucketed_records.inventors_of(bucketed_records.aerospace_patents(ALL_YEARS))
    return df.groupBy("patent_id", "grant_year", "category").agg(
        count("*").alias("inventor_rows")
    )


def prepare_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: YearRange = RECENT_YEARS,
) -> DataFrame:
    """Refresh the boundary grid, location areas and patent buckets, and count aerospace patents from them.

    Only missing or stale tables are built, so reruns are cheap and an interrupted run can be resumed.
    Returns the fractional counts by area, year and category.
    """
    warehouse = Warehouse(spark, output_dir)
    records = PatentRecords(spark, data_dir, prepared=warehouse)

    def refresh_geography() -> None:
        if not has_current_grid(warehouse, data_dir):
            build_boundary_grid(spark, data_dir, warehouse.root)
        if not is_current(warehouse, LOCATION_AREAS, records.geography_versions):
            _publish_places(warehouse, records)

    def refresh_patent_buckets() -> None:
        if not records.is_bucketed:
            build_patent_buckets(spark, data_dir, warehouse.root)

    run_concurrently(spark, refresh_geography, refresh_patent_buckets)
    return fractional_counts(PatentRecords(spark, data_dir, prepared=warehouse), years)


def _publish_places(warehouse: Warehouse, records: PatentRecords) -> DataFrame:
    metadata = {INPUTS: records.geography_versions()}
    return warehouse.write(LOCATION_AREAS, records.places(), notes=metadata)


JOBS = (build_location_areas, build_patent_buckets, prepare_attribution)
