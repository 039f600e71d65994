"""Job that merges revised class reports into a stored panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from inventmap.operators import reports
from inventmap.operators.ranking import top_k
from inventmap.plans.geography.inputs import read_boundaries
from inventmap.runtime import materialize
from inventmap.sources.html_tables import extract_table_rows
from inventmap.sources.keyed_table import upsert
from inventmap.sources.tables import read_table
from inventmap.sources.warehouse import Warehouse

REVISED_PANEL = "revised_panel"

_CELL_KEYS = ["class_code", "cbsa_geoid", "grant_year"]


def merge_report_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each class's latest report into the stored panel, and return the changes since its previous report.

    The first run initializes the panel from the previous reports before merging. Later runs compare the latest
    reports with the stored panel, so they apply any missed revisions and are a no-op if there are none.
    Only changed rows are written.
    """
    comparison = materialize(_compare_latest_versions(spark, data_dir))
    changes = _detect_changes(comparison)
    warehouse = Warehouse(spark, output_dir)
    if warehouse.exists(REVISED_PANEL):
        existing = warehouse.read(REVISED_PANEL).withColumnRenamed(
            "patent_count", "old_count"
        )
        pending_changes = materialize(
            _detect_changes(
                existing.join(comparison.drop("old_count"), _CELL_KEYS, "full")
            )
        )
    else:
        upsert(warehouse, REVISED_PANEL, _to_panel(comparison, "old_count"), _CELL_KEYS)
        pending_changes = changes
    if not pending_changes.isEmpty():
        deleted = pending_changes.filter(col("new_count").isNull())
        upsert(
            warehouse,
            REVISED_PANEL,
            _to_panel(pending_changes, "new_count"),
            _CELL_KEYS,
            replacing=deleted,
        )
    return changes


def _compare_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old_count and new_count per class, area and year, from each class's two latest usable pages."""
    usable_pages = read_table(spark, data_dir, "report_pages").filter(
        reports.is_usable_page()
    )
    ranked_pages = top_k(
        usable_pages, ["class_code"], [desc("fetched_at"), desc("page_id")], 2, "age"
    )
    tables = extract_table_rows(ranked_pages.select("class_code", "age", "html"))
    counts = reports.resolved_counts(tables, read_boundaries(spark, data_dir).areas)
    return counts.groupBy(*_CELL_KEYS).agg(
        F.sum(when(col("age") == 2, col("patent_count"))).alias("old_count"),
        F.sum(when(col("age") == 1, col("patent_count"))).alias("new_count"),
    )


def _detect_changes(comparison: DataFrame) -> DataFrame:
    old_count = col("old_count")
    new_count = col("new_count")
    change_kind = (
        when(old_count.isNull(), "insert")
        .when(new_count.isNull(), "delete")
        .otherwise("update")
    )
    return comparison.filter(~old_count.eqNullSafe(new_count)).withColumn(
        "change_kind", change_kind
    )


def _to_panel(comparison: DataFrame, count_col: str) -> DataFrame:
    return comparison.filter(col(count_col).isNotNull()).select(
        *_CELL_KEYS, col(count_col).alias("patent_count")
    )


JOBS = (merge_report_revisions,)
