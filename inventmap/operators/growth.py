"""Compound annual growth rate (CAGR) of patent counts by area."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from inventmap.functions.numeric import round_half_even, sum_where
from inventmap.operators.joins import lookup_join
from inventmap.operators.ranking import with_rank
from inventmap.operators.shift_share import validate_year_range

MIN_TOTAL = 30
TOP_BOTTOM_SIZE = 12


def area_growth(
    panel: DataFrame,
    start_year: int | None = None,
    end_year: int | None = None,
    min_total: float = MIN_TOTAL,
) -> DataFrame:
    """Rank each class's named areas by CAGR between two years, defaulting to the class's first and last.

    Add-one smoothing is applied to both counts so the rate is defined for areas that start at zero. To qualify,
    an area needs a row in the start or end year and at least ``min_total`` patents across all years.
    """
    if start_year is not None and end_year is not None:
        validate_year_range(start_year, end_year)
    year = col("grant_year")
    start = col("start_year")
    end = col("end_year")
    year_ranges = panel.groupBy("class_code").agg(
        (F.min(year) if start_year is None else lit(start_year)).alias("start_year"),
        (F.max(year) if end_year is None else lit(end_year)).alias("end_year"),
    )
    eligible_areas = (
        lookup_join(
            panel.filter(col("cbsa_name").isNotNull()),
            year_ranges.filter(start < end),
            ["class_code"],
        )
        .groupBy("class_code", "cbsa_geoid", "cbsa_name", "start_year", "end_year")
        .agg(
            sum_where(year == start, "patent_count").alias("start_count"),
            sum_where(year == end, "patent_count").alias("end_count"),
            (
                bool_or(year.isin(start, end)) & (F.sum("patent_count") >= min_total)
            ).alias("established"),
        )
        .filter("established")
        .drop("established")
    )
    ratio = (col("end_count") + 1) / (col("start_count") + 1)
    rates = eligible_areas.withColumn(
        "cagr_pct", round_half_even(F.pow(ratio, 1 / (end - start)) * 100 - 100, 1)
    )
    return with_rank(
        rates, ["class_code"], [ratio.desc(), "cbsa_geoid", "cbsa_name"], "growth_rank"
    )


def select_top_and_bottom(growth: DataFrame, k: int = TOP_BOTTOM_SIZE) -> DataFrame:
    """Return each class's top and bottom ``k`` areas by growth rank, labelled in ``list_end``."""
    rank = col("growth_rank")
    is_top = rank <= k
    is_bottom = rank > F.max(rank).over(Window.partitionBy("class_code")) - k
    list_end = (
        when(is_top & is_bottom, "both").when(is_top, "top").when(is_bottom, "bottom")
    )
    return growth.withColumn("list_end", list_end).filter(col("list_end").isNotNull())
