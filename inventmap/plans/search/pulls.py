"""Jobs that build a patent table and per-area counts from saved search API responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from inventmap.operators import attribution, search
from inventmap.operators.joins import lookup_join
from inventmap.operators.spatial_join import with_areas
from inventmap.plans.geography.grid import grid_or_shapes
from inventmap.runtime import run_concurrently, materialize
from inventmap.settings import RECENT_YEARS, YearRange
from inventmap.sources.keyed_table import upsert
from inventmap.sources.tables import read_table
from inventmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

API_PATENTS = "api_patents"
FAILED_PULLS = "broken_pulls"
API_AREA_COUNTS = "api_area_counts"
UNMATCHED_PLACES = "unknown_places"


def search_api_records(
    spark: SparkSession, data_dir: str, *, years: YearRange = RECENT_YEARS
) -> DataFrame:
    """Return the aerospace patents in a year range from all successful responses."""
    parsed = search.parse_responses(read_table(spark, data_dir, "api_pages"))
    return search.filter_requested_records(
        search.flatten_records(parsed, "response_id"), years
    )


def _replay_pulls(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Replay each pull's pagination and return the records and pull outcomes. Response bodies are parsed once."""
    pages = materialize(
        search.parse_latest_pages(read_table(spark, data_dir, "api_pages"))
    )
    outcomes = materialize(search.pull_outcomes(pages))
    return search.pulled_records(pages, outcomes), outcomes


def build_api_patents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay every saved pull, and publish the records as one flat patent table.

    Incomplete pulls are recorded so that they can be retried. If there are no records, any existing patent
    table is left unchanged and only the incomplete pulls, if any, are written.
    """
    warehouse = Warehouse(spark, output_dir)
    records, outcomes = _replay_pulls(spark, data_dir)
    failed_pulls = outcomes.filter(~search.is_pull_complete())
    if outcomes.filter(search.has_records()).isEmpty():
        log.warning(
            "No pull in %s holds a record, so no patent table is written", data_dir
        )
        if not failed_pulls.isEmpty():
            warehouse.write(FAILED_PULLS, failed_pulls)
        return records
    patents, _ = run_concurrently(
        spark,
        lambda: warehouse.write(API_PATENTS, records),
        lambda: warehouse.write(FAILED_PULLS, failed_pulls),
    )
    return patents


def pull_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each saved pull ended, with its record and distinct patent counts."""
    records, outcomes = _replay_pulls(spark, data_dir)
    pull_counts = records.groupBy("pull_id").agg(
        count("*").alias("records"), count_distinct("patent_id").alias("patents")
    )
    return (
        outcomes.join(pull_counts, "pull_id", "left")
        .fillna(0)
        .withColumn("complete", search.is_pull_complete())
    )


def merge_api_area_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: YearRange = RECENT_YEARS
) -> DataFrame:
    """Assign the pulled patents to areas by inventor city and state, and upsert their fractional counts.

    The counts are stored separately from the class panel. Existing rows within ``years`` that no longer have
    a count are deleted, and other years are unchanged. Places with no matching location are published for
    follow-up.
    """
    warehouse = Warehouse(spark, output_dir)
    records, _ = _replay_pulls(spark, data_dir)
    inventors = materialize(search.inventor_places(records, years))
    places = search.build_gazetteer(read_table(spark, data_dir, "locations"))
    unmatched = (
        inventors.groupBy(*search.PLACE_KEYS)
        .agg(count("*").alias("entries"))
        .join(places, list(search.PLACE_KEYS), "anti")
    )

    geocoded = lookup_join(
        inventors,
        with_areas(places, grid_or_shapes(spark, data_dir)),
        search.PLACE_KEYS,
    )
    shares = attribution.area_shares(
        attribution.count_by_areas(geocoded, "grant_year", "category")
    )
    merge_keys = ["cbsa_geoid", "grant_year", "category"]
    counts = shares.groupBy(*merge_keys).agg(
        F.sum(attribution.share()).alias("patent_count")
    )

    rows_to_replace = warehouse.read(API_AREA_COUNTS, or_empty=counts.schema).filter(
        col("grant_year").between(*years)
    )
    run_concurrently(
        spark,
        lambda: upsert(
            warehouse, API_AREA_COUNTS, counts, merge_keys, replacing=rows_to_replace
        ),
        lambda: warehouse.write(UNMATCHED_PLACES, unmatched),
    )
    return warehouse.read(API_AREA_COUNTS)


JOBS = (search_api_records, build_api_patents, pull_report, merge_api_area_counts)
