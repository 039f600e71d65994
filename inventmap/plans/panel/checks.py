"""Data quality checks run on the stored panel before it is published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inventmap import settings
from inventmap.operators import quality
from inventmap.plans.geography.inputs import read_boundaries
from inventmap.plans.panel.inputs import read_panel
from inventmap.runtime import run_concurrently
from inventmap.sources.tables import has_tables, read_downloads, require_columns
from inventmap.sources.warehouse import Warehouse

ACCEPTED_PANEL = "accepted_panel"
QUARANTINED_PANEL = "quarantined_panel"


def validate_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count invalid, duplicate, unmapped and missing rows per class.

    Rows with an out-of-range year or a missing name are written to a quarantine table with their rejection
    reasons. All other rows are written to the accepted table.
    """
    if has_tables(spark, data_dir, "area_panel"):
        require_columns(spark, data_dir, "area_panel")
    warehouse = Warehouse(spark, output_dir)
    panel = read_panel(spark, data_dir)
    accepted, rejected = quality.split_rejected(panel)
    rows_read, *rows_written = run_concurrently(
        spark,
        panel.count,
        lambda: warehouse.write(ACCEPTED_PANEL, accepted).count(),
        lambda: warehouse.write(QUARANTINED_PANEL, rejected).count(),
    )
    if sum(rows_written) != rows_read:
        raise quality.DataQualityError(
            f"{rows_read} panel rows were read, but {sum(rows_written)} accepted or quarantined"
        )
    return quality.summarize_panel_quality(
        panel, read_boundaries(spark, data_dir).areas
    )


def reconcile_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the core class's top areas with external control counts by rank. Mismatches do not raise errors."""
    return compare_with_control(read_panel(spark, data_dir), data_dir)


def compare_with_control(panel: DataFrame, data_dir: str) -> DataFrame:
    """Run the :func:`reconcile_control` comparison on any panel. Control columns are null without a control file."""
    year = settings.CONTROL_YEAR
    files = read_downloads(panel.sparkSession, data_dir, "control", required=False)
    control = quality.control_counts(
        files.filter(col("file_path") == f"control/counts_{year}.csv"), year
    )
    core_panel = panel.filter(
        (col("class_code") == settings.CORE_CLASS) & (col("grant_year") == year)
    )
    return quality.join_control_by_rank(core_panel, control)


JOBS = (validate_panel, reconcile_control)
