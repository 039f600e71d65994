"""Jobs that compute patent trends by class and area over time."""

from pyspark.sql import DataFrame, SparkSession

from inventmap import settings
from inventmap.operators import growth, metrics, trends
from inventmap.operators import shift_share as analysis
from inventmap.plans.panel.inputs import read_panel
from inventmap.sources.tables import read_table


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum patents by class and year across all areas."""
    return trends.yearly_totals(read_panel(spark, data_dir))


def combined_area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum patents by class, year and combined area, to capture clusters that span several areas."""
    return trends.combined_area_totals(
        read_panel(spark, data_dir), read_table(spark, data_dir, "area_boundaries")
    )


def concentration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's yearly geographic concentration as a Herfindahl index and top-five share."""
    return trends.yearly_concentration(read_panel(spark, data_dir))


def report_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each class: extent, total, peak year, and concentration in the first and last years."""
    return trends.class_profiles(read_panel(spark, data_dir))


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which the top-ranked area of a class changed."""
    return trends.leader_changes(read_panel(spark, data_dir))


def location_quotients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly location quotients, which compare each area's class mix with the national mix."""
    return metrics.location_quotients(read_panel(spark, data_dir))


def growth_table(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int | None = None,
    end_year: int | None = None,
    min_total: float = growth.MIN_TOTAL,
) -> DataFrame:
    """Rank the areas that meet ``min_total`` in each class by smoothed compound annual growth rate.

    The year range defaults to each class's first and last year.
    """
    return growth.area_growth(
        read_panel(spark, data_dir), start_year, end_year, min_total
    )


def growth_extremes(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int | None = None,
    end_year: int | None = None,
    areas: int = growth.TOP_BOTTOM_SIZE,
) -> DataFrame:
    """Select each class's fastest growing and fastest declining areas from the growth table."""
    return growth.select_top_and_bottom(
        growth_table(spark, data_dir, start_year=start_year, end_year=end_year), areas
    )


def shift_share(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int = settings.PANEL_FIRST_YEAR,
    end_year: int = settings.PANEL_LAST_YEAR,
    areas: int = analysis.TOP_AREAS,
) -> DataFrame:
    """Decompose the top areas' change in patents into national growth, industry mix and competitive shift."""
    return analysis.top_area_shifts(
        read_panel(spark, data_dir), start_year, end_year, areas
    )


def shift_share_yearly(
    spark: SparkSession,
    data_dir: str,
    *,
    start_year: int = settings.PANEL_FIRST_YEAR,
    end_year: int = settings.PANEL_LAST_YEAR,
) -> DataFrame:
    """Decompose each area's year-over-year change into shift-share components."""
    panel = read_panel(spark, data_dir)
    endpoint_counts = analysis.yearly_endpoint_counts(
        panel, ["cbsa_geoid", "class_code"], start_year, end_year
    )
    return analysis.decompose(
        endpoint_counts, ["cbsa_geoid"], "class_code", period=["grant_year"]
    ).select(
        "cbsa_geoid",
        "grant_year",
        *analysis.round_columns([*analysis.COMPONENTS, "actual_change"], 6),
    )


JOBS = (
    national_trend,
    combined_area_trend,
    concentration_trend,
    report_statistics,
    lead_changes,
    location_quotients,
    growth_table,
    growth_extremes,
    shift_share,
    shift_share_yearly,
)
