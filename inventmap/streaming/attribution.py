"""Fractional patent counts per area, updated incrementally as inventor rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventmap.operators import attribution
from inventmap.plans.attribution.inputs import PatentRecords
from inventmap.runtime import cached
from inventmap.settings import RECENT_YEARS
from inventmap.sources.tables import stream_table
from inventmap.sources.warehouse import Warehouse
from inventmap.streaming.batches import (
    FILES_PER_BATCH,
    MicroBatch,
    run_two_stage_stream,
    make_stateful_handler,
)

TEAM_ARRIVALS = "live_team_arrivals"
TEAM_COUNTS = "live_team_tallies"
AREA_COUNTS = "live_area_counts"

_TEAM_COUNT_KEYS = ("cbsa_geoid", "grant_year", "team_rows")


def stream_area_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain fractional aerospace counts per area and year, reweighting a patent as its inventor team grows."""
    warehouse = Warehouse(spark, output_dir)
    records = PatentRecords(spark, data_dir)
    inventors_df = stream_table(
        spark, data_dir, "patent_inventors", files_per_batch
    ).select("patent_id", "location_id")
    with cached(records.aerospace_patents(RECENT_YEARS)) as patents_df, cached(
        records.places()
    ) as locations_df:

        def aggregate_teams(batch_df: DataFrame) -> DataFrame:
            return attribution.count_by_areas(
                attribution.join_inventor_locations(batch_df, patents_df, locations_df),
                "grant_year",
            )

        handler = make_stateful_handler(
            warehouse,
            AREA_COUNTS,
            "patent_id",
            _count_team_inventors,
            _update_area_counts,
        )
        run_two_stage_stream(
            inventors_df, warehouse, TEAM_ARRIVALS, aggregate_teams, handler
        )
    schema = (
        "cbsa_geoid string, grant_year int, inventor_rows bigint, patent_count double"
    )
    return warehouse.read(AREA_COUNTS, or_empty=schema)


def _count_team_inventors(teams: DataFrame) -> DataFrame:
    return attribution.area_shares(teams).select(*_TEAM_COUNT_KEYS, "inventor_rows")


def _update_area_counts(corrections: MicroBatch) -> None:
    """Apply deltas that move each changed patent's rows to its new team size, then recompute the area counts.

    Counts per team size are integers, so repeated retractions do not accumulate rounding error.
    """
    corrections.add(TEAM_COUNTS, corrections.rows, _TEAM_COUNT_KEYS)
    area_counts_df = (
        corrections.warehouse.read(TEAM_COUNTS)
        .groupBy("cbsa_geoid", "grant_year")
        .agg(
            F.sum("inventor_rows").alias("inventor_rows"),
            F.sum(attribution.share()).alias("patent_count"),
        )
    )
    corrections.warehouse.write(AREA_COUNTS, area_counts_df)


JOBS = (stream_area_attribution,)
