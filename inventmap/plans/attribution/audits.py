"""Audit jobs that track inventor rows and patent weights through the attribution pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from inventmap.operators import attribution, flows
from inventmap.operators.seam import compare_series
from inventmap.plans.attribution.inputs import PatentRecords
from inventmap.plans.attribution.recent import recent_area_totals
from inventmap.plans.geography.boundary_files import read_shapefiles
from inventmap.plans.geography.inputs import Boundaries
from inventmap.plans.panel.inputs import read_panel
from inventmap.settings import ALL_YEARS, CORE_CLASS, RECENT_YEARS, YearRange
from inventmap.sources.tables import require_columns


def attribution_funnel(
    spark: SparkSession, data_dir: str, *, years: YearRange = RECENT_YEARS
) -> DataFrame:
    """Count all inventor rows by status: attributed to an area, or the step at which they were filtered out."""
    records = PatentRecords(spark, data_dir)
    statuses = attribution.inventor_statuses(
        records.table("patent_inventors"),
        attribution.patent_statuses(records.patents(), records.codes(), years),
        attribution.location_statuses(
            records.table("locations"), records.grid_or_shapes()
        ),
    )
    return statuses.groupBy("fate").agg(
        count("*").alias("inventor_rows"), count_distinct("patent_id").alias("patents")
    )


def attribution_balance(
    spark: SparkSession, data_dir: str, *, years: YearRange = RECENT_YEARS
) -> DataFrame:
    """Reconcile fractional counts with national totals, reporting attributed, lost and double-counted weight."""
    records = PatentRecords(spark, data_dir)
    patents = records.aerospace_patents(years)
    return attribution.reconcile_weights(patents, records.counted_by_areas(patents))


def boundary_revision_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute how the inventor rows of each area in the older shapefiles are distributed across current areas.

    The shares are crosswalk weights for reallocating an old area's counts to current areas. As a side effect,
    this publishes the shapefiles and the list of unreadable ones.
    """
    require_columns(spark, data_dir, "area_boundaries", "geoid", "polygons")
    records = PatentRecords(spark, data_dir)
    old_boundaries = Boundaries.of_records(read_shapefiles(spark, data_dir, output_dir))
    location_counts = (
        records.table("patent_inventors")
        .groupBy("location_id")
        .agg(count("*").alias("inventor_rows"))
    )
    points = attribution.domestic_points(records.table("locations")).join(
        location_counts, "location_id"
    )
    return flows.compute_boundary_flows(
        points, old_boundaries.shapes, records.grid_or_shapes()
    )


def series_seam_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the core class and aerospace series by level, spatial distribution and ranking in overlapping years.

    This measures the series break that would result from appending one series to the other.
    """
    core_panel = read_panel(spark, data_dir).filter(col("class_code") == CORE_CLASS)
    return compare_series(
        core_panel, recent_area_totals(spark, data_dir, years=ALL_YEARS)
    )


JOBS = (
    attribution_funnel,
    attribution_balance,
    boundary_revision_flows,
    series_seam_audit,
)
