"""Jobs that ingest class reports from web archive captures into the raw directory."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from inventmap import settings
from inventmap.operators import archive
from inventmap.operators.joins import lookup_join
from inventmap.operators.ranking import latest
from inventmap.plans.status import record_status
from inventmap.runtime import spread
from inventmap.sources.html_tables import has_table_tag, extract_table_cells
from inventmap.sources.keyed_table import upsert
from inventmap.sources.tables import empty_table, read_table
from inventmap.sources.warehouse import Warehouse

RAW_REPORTS = "raw_reports"
LANDED_CLASSES = "landed_classes"
LANDING_LOG = "landing_log"

_LANDED_SCHEMA = "class_code string, folder string"
_RAW_REPORT_SCHEMA = "page_id bigint, capture_url string, fetched_at timestamp, html string, class_code string"

# Each class file holds one row, so dictionary encoding, statistics and a 1 MB page buffer only add overhead.
_SINGLE_ROW_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
    "parquet.page.size": 32 << 10,
}


def pending_sources(
    spark: SparkSession, data_dir: str, *, force: bool = False
) -> DataFrame:
    """List the class reports that still need to be fetched. ``force`` includes those already saved."""
    lookups = read_table(spark, data_dir, "archive_lookups")
    return archive.pending_classes(
        lookups, read_table(spark, data_dir, "report_pages"), force
    )


def land_class_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    classes: Sequence[str] = (),
    force: bool = False,
) -> DataFrame:
    """Resolve and validate each class report's archived capture, and save it under its class code.

    Returns the outcome for every class and URL, or for the given ``classes`` only. Classes that have already
    landed keep their files unless ``force`` is set. The job continues when individual classes fail, and
    records a failure only if the core class has no saved page.

    Each run writes one new directory, partitioned by class. A class is committed only once the landed classes
    table references that directory, so an interrupted run never exposes a partially written page.
    """
    warehouse = Warehouse(spark, output_dir)
    lookups, pages = (
        read_table(spark, data_dir, name)
        for name in ("archive_lookups", "report_pages")
    )
    if classes:
        lookups = lookups.filter(col("class_code").isin(*classes))
    outcomes = warehouse.write(
        LANDING_LOG, archive.fetch_outcomes(archive.resolve_captures(lookups), pages)
    )

    landed = warehouse.read(LANDED_CLASSES, or_empty=_LANDED_SCHEMA)
    saved = outcomes.filter(col("outcome") == archive.SAVED).select(
        "class_code", "page_id"
    )
    pending = saved if force else saved.join(landed, "class_code", "anti")
    if not pending.isEmpty():
        pending_pages = lookup_join(
            pending, pages.drop("class_code", "http_status"), ["page_id"]
        )
        run_dir = f"{RAW_REPORTS}/{uuid.uuid4().hex}"
        latest_pages = latest(pending_pages, ["class_code"], "fetched_at", "page_id")
        spread(latest_pages).write.options(**_SINGLE_ROW_WRITE_OPTIONS).parquet(
            f"{warehouse.root}/{run_dir}", partitionBy="class_code"
        )
        manifest_entries = pending.select(
            "class_code", lit(run_dir).alias("folder")
        ).distinct()
        upsert(warehouse, LANDED_CLASSES, manifest_entries, ["class_code"])

    core_entry = warehouse.read(LANDED_CLASSES, or_empty=_LANDED_SCHEMA).filter(
        col("class_code") == settings.CORE_CLASS
    )
    error_message = (
        f"The report of class {settings.CORE_CLASS} is not saved"
        if core_entry.isEmpty()
        else None
    )
    record_status(warehouse, "land_class_reports", error_message)
    return outcomes


def read_raw_report(warehouse: Warehouse, class_code: str) -> DataFrame:
    """Read a class's landed page as a single row, or return an empty DataFrame if it has not landed."""
    class_filter = col("class_code") == class_code
    entry = (
        warehouse.read(LANDED_CLASSES, or_empty=_LANDED_SCHEMA)
        .filter(class_filter)
        .first()
    )
    if entry is None:
        return empty_table(warehouse.spark, _RAW_REPORT_SCHEMA)
    return (
        warehouse.spark.read.schema(_RAW_REPORT_SCHEMA)
        .parquet(f"{warehouse.root}/{entry.folder}")
        .filter(class_filter)
    )


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the largest table of every saved page as text cells, regardless of HTTP status or columns."""
    pages = read_table(spark, data_dir, "report_pages").filter(
        has_table_tag(col("html"))
    )
    return extract_table_cells(pages.select("page_id", "class_code", "html"))


JOBS = (pending_sources, land_class_reports, html_table_cells)
