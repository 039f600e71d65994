"""Incremental updates to the area panel as class reports are fetched."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from inventmap.operators import reports
from inventmap.plans.geography.inputs import read_boundaries
from inventmap.runtime import cached
from inventmap.sources.html_tables import extract_table_rows
from inventmap.sources.keyed_table import upsert
from inventmap.sources.tables import SCHEMAS, stream_table
from inventmap.sources.warehouse import Warehouse
from inventmap.streaming.batches import FILES_PER_BATCH, MicroBatch, run_available_now

LIVE_PANEL = "live_panel"
LIVE_PAGES = "live_panel_pages"
QUARANTINE = "live_page_quarantine"

_PAGE_SCHEMA = "class_code string, fetched_at timestamp, page_id bigint"


def stream_report_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the stored panel from the latest valid page of each class, and return a summary by class and area.

    Invalid pages go to a quarantine table. Pages older than a class's current page are ignored.
    """
    warehouse = Warehouse(spark, output_dir)
    replace_classes = partial(
        _replace_classes, boundaries=read_boundaries(spark, data_dir).areas
    )
    run_available_now(
        stream_table(spark, data_dir, "report_pages", files_per_batch),
        warehouse,
        LIVE_PANEL,
        replace_classes,
    )
    panel_df = warehouse.read(
        LIVE_PANEL, or_empty=f"{SCHEMAS['area_panel']}, page_id bigint"
    )
    return panel_df.groupBy("class_code", "cbsa_geoid", "page_id").agg(
        count("*").alias("panel_rows"), F.sum("patent_count").alias("patent_count")
    )


def _replace_classes(batch: MicroBatch, boundaries: DataFrame) -> None:
    """Quarantine invalid pages and replace the panel rows of each class that has a newer page.

    The current page is recorded after its rows are written, so a replay retries an incomplete replacement.
    It is tracked in a separate table because a page with no area rows does not appear in the panel.
    """
    batch.append(
        QUARANTINE,
        batch.rows.withColumn("fault", reports.page_error()).dropna(subset="fault"),
    )

    recency = struct("fetched_at", "page_id")
    current_pages_df = batch.warehouse.read(LIVE_PAGES, or_empty=_PAGE_SCHEMA).select(
        "class_code", recency.alias("in_use")
    )
    candidates_df = reports.latest_pages(batch.rows).join(
        current_pages_df, "class_code", "left"
    )
    with cached(
        candidates_df.filter(col("in_use").isNull() | (recency > col("in_use"))).drop(
            "in_use"
        )
    ) as newer_pages_df:
        counts_df = reports.resolved_counts(
            extract_table_rows(newer_pages_df.drop("fetched_at")), boundaries
        )
        upsert(
            batch.warehouse,
            LIVE_PANEL,
            reports.to_panel(counts_df, "page_id"),
            ["class_code"],
            replacing=newer_pages_df,
        )
        upsert(batch.warehouse, LIVE_PAGES, newer_pages_df.drop("html"), ["class_code"])


JOBS = (stream_report_ingest,)
