"""Streaming aggregations over the publication feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, when

from inventmap.functions import codes, dates
from inventmap.operators import publications
from inventmap.settings import ALL_YEARS
from inventmap.sources.tables import stream_table
from inventmap.sources.warehouse import Warehouse
from inventmap.streaming.batches import (
    FILES_PER_BATCH,
    MicroBatch,
    run_available_now,
    run_two_stage_stream,
    make_stateful_handler,
)

LATEST_VERSIONS = "live_newest_versions"
CATEGORY_COUNTS = "live_category_counts"
DISTINCT_DELIVERIES = "live_distinct_deliveries"
WEEKLY_ARRIVALS = "live_weekly_arrivals"

LATE_AFTER_DAYS = 30


def stream_category_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain aviation and space counts per year, using the latest version of each publication.

    A revision retracts the previous version's contribution, so it can move a publication to another group or remove it.
    """
    warehouse = Warehouse(spark, output_dir)
    is_aerospace_grant = publications.is_aerospace_grant(ALL_YEARS)
    versions = stream_table(spark, data_dir, "publications", files_per_batch).select(
        "publication_number",
        "loaded_at",
        publications.grant_year().alias("grant_year"),
        when(
            is_aerospace_grant,
            codes.aerospace_category(codes.is_space(col("cpc.code"))),
        ).alias("category"),
    )
    handler = make_stateful_handler(
        warehouse,
        CATEGORY_COUNTS,
        "publication_number",
        _count_latest_versions,
        _update_category_counts,
    )
    run_two_stage_stream(
        versions, warehouse, LATEST_VERSIONS, publications.current_versions, handler
    )
    return warehouse.read(
        CATEGORY_COUNTS, or_empty="grant_year int, category string, patents bigint"
    )


def _count_latest_versions(versions: DataFrame) -> DataFrame:
    categorised_df = publications.current_versions(versions).dropna(subset="category")
    return publications.count_patents(categorised_df, "grant_year", "category")


def _update_category_counts(corrections: MicroBatch) -> None:
    corrections.add(CATEGORY_COUNTS, corrections.rows, ["grant_year", "category"])


def stream_weekly_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain counts of distinct deliveries, aerospace grants and late-arriving aerospace grants per load week."""
    warehouse = Warehouse(spark, output_dir)
    load_date = dates.utc_day(col("loaded_at"))
    is_aerospace_grant = publications.is_domestic_grant() & codes.is_aerospace(
        col("cpc.code")
    )
    is_late = is_aerospace_grant & (
        datediff(load_date, dates.packed_date(col("grant_date"))) > LATE_AFTER_DAYS
    )
    deliveries_df = stream_table(
        spark, data_dir, "publications", files_per_batch
    ).select(
        "publication_number",
        "loaded_at",
        is_aerospace_grant.alias("is_grant"),
        is_late.alias("is_late"),
    )

    def update_weekly_counts(batch: MicroBatch) -> None:
        if batch.has_reached(WEEKLY_ARRIVALS):
            # Spark commits the state of a replayed batch only if its rows are consumed.
            batch.rows.write.format("noop").mode("append").save()
            return
        weekly_counts_df = batch.rows.groupBy(
            dates.week_start(load_date).alias("week_start")
        ).agg(
            count("*").alias("deliveries"),
            count_if("is_grant").alias("aerospace_grants"),
            count_if("is_late").alias("late_grants"),
        )
        batch.add(WEEKLY_ARRIVALS, weekly_counts_df, ["week_start"])

    def deduplicate_and_count(staged_df: DataFrame, _batch_id: int) -> None:
        run_available_now(
            staged_df.dropDuplicates(deliveries_df.columns),
            warehouse,
            WEEKLY_ARRIVALS,
            update_weekly_counts,
        )

    # Deduplicate within each batch first, or ``dropDuplicates`` would shuffle every copy of a row to one task.
    run_two_stage_stream(
        deliveries_df,
        warehouse,
        DISTINCT_DELIVERIES,
        lambda batch_df: batch_df.distinct(),
        deduplicate_and_count,
    )
    schema = "week_start date, deliveries bigint, aerospace_grants bigint, late_grants bigint"
    return warehouse.read(WEEKLY_ARRIVALS, or_empty=schema)


JOBS = (stream_category_counts, stream_weekly_arrivals)
