"""Job that reallocates report counts to current boundaries, weighted by inventor location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inventmap.functions.text import legacy_key
from inventmap.operators import flows, quality, reports
from inventmap.plans.attribution.audits import boundary_revision_flows
from inventmap.runtime import broadcast_if_small, run_concurrently, materialize
from inventmap.sources.tables import read_table
from inventmap.sources.warehouse import Warehouse

REBASED_COUNTS = "rebased_counts"

_CLASS_YEAR = ("class_code", "grant_year")


def rebase_report_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reallocate report counts from legacy areas to current boundaries, alongside the crosswalk counts.

    The crosswalk assigns a legacy area's full count to one current area. This job splits it by the inventor
    shares from :func:`boundary_revision_flows`, and assigns the share outside all areas to '(none)'. A legacy
    area without a geometry or inventors falls back to the crosswalk. The table is published only if the total
    of every class and year is preserved. The class panel is not modified.
    """
    warehouse = Warehouse(spark, output_dir)
    tables = reports.parse_latest_tables(read_table(spark, data_dir, "report_pages"))
    resolved_rows, shares = run_concurrently(
        spark,
        lambda: materialize(
            reports.resolved_rows(
                tables, read_table(spark, data_dir, "area_boundaries")
            )
        ),
        lambda: broadcast_if_small(
            boundary_revision_flows(spark, data_dir, warehouse.root)
        ),
    )
    counts = reports.unpivot_years(
        resolved_rows.withColumn("old_geoid", legacy_key(col("id_code")))
    )
    return warehouse.write(
        REBASED_COUNTS,
        flows.rebase_counts(counts, shares, _CLASS_YEAR),
        check=lambda df: quality.check_totals(
            df, _CLASS_YEAR, "rebased_count", "crosswalk_count"
        ),
    )


JOBS = (rebase_report_counts,)
