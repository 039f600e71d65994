"""Shift-share analysis: decompose the change in an area's count between two years."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, try_divide

from inventmap.functions.numeric import round_half_even, sum_where
from inventmap.operators.joins import lookup_join, drop_null_keys

COMPONENTS = ("national_growth", "industry_mix", "competitive_shift", "residual")
TOP_AREAS = 12


def validate_year_range(start_year: int, end_year: int) -> None:
    """Raise ValueError unless ``end_year`` is after ``start_year``."""
    if end_year <= start_year:
        raise ValueError(
            f"The end year {end_year} must be after the start year {start_year}"
        )


def endpoint_counts(
    panel_df: DataFrame, keys: Sequence[str], start_year: int, end_year: int
) -> DataFrame:
    """Return ``start_count`` and ``end_count`` for each key present in either year, using 0 for a missing year."""
    validate_year_range(start_year, end_year)
    year = col("grant_year")
    return (
        panel_df.filter(year.isin(start_year, end_year))
        .groupBy(*keys)
        .agg(
            sum_where(year == start_year, "patent_count").alias("start_count"),
            sum_where(year == end_year, "patent_count").alias("end_count"),
        )
    )


def yearly_endpoint_counts(
    panel_df: DataFrame, keys: Sequence[str], start_year: int, end_year: int
) -> DataFrame:
    """Return :func:`endpoint_counts` for each pair of consecutive years, labelled with the later grant_year."""
    validate_year_range(start_year, end_year)
    year = col("grant_year")
    period_end = col("step")
    periods_df = panel_df.filter(year.between(start_year, end_year)).withColumn(
        "step", explode(array(year, year + 1))
    )
    return (
        periods_df.filter(period_end.between(start_year + 1, end_year))
        .groupBy(*keys, "step")
        .agg(
            sum_where(year < period_end, "patent_count").alias("start_count"),
            sum_where(year == period_end, "patent_count").alias("end_count"),
        )
        .withColumnRenamed("step", "grant_year")
    )


def decompose(
    counts_df: DataFrame,
    area_cols: Sequence[str],
    industry_col: str,
    period: Sequence[str] = (),
) -> DataFrame:
    """Split each area's ``actual_change`` into the four :data:`COMPONENTS`, separately for each ``period``.

    ``counts_df`` has a start_count and an end_count for each area and industry.

    * national_growth: the change if the area had grown at the overall national rate.
    * industry_mix: the additional change if each industry had grown at its own national rate.
    * competitive_shift: the remaining change in industries with a positive start count.
    * residual: the end count in industries without a positive start count, where no growth rate applies.
    """
    start_count = col("start_count")
    end_count = col("end_count")
    sum_exprs = [
        F.sum(start_count).alias("start_count"),
        F.sum(end_count).alias("end_count"),
    ]
    growth_rate = try_divide(end_count, start_count) - 1

    counts_df = drop_null_keys(counts_df, *period, industry_col)
    industry_totals_df = counts_df.groupBy(*period, industry_col).agg(*sum_exprs)
    national_df = (
        industry_totals_df.groupBy(*period)
        .agg(*sum_exprs)
        .select(*period, growth_rate.alias("national_rate"))
    )
    rates_df = industry_totals_df.select(
        *period, industry_col, growth_rate.alias("industry_rate")
    )
    rates_df = (
        lookup_join(rates_df, national_df, period)
        if period
        else rates_df.withColumn("national_rate", national_df.scalar())
    )

    national_rate = col("national_rate")
    industry_rate = col("industry_rate")
    return (
        lookup_join(counts_df, rates_df, [*period, industry_col])
        .groupBy(*area_cols, *period)
        .agg(
            *sum_exprs,
            sum_where(start_count > 0, start_count * national_rate).alias(
                "national_growth"
            ),
            sum_where(
                start_count > 0, start_count * (industry_rate - national_rate)
            ).alias("industry_mix"),
            sum_where(
                start_count > 0, end_count - start_count - start_count * industry_rate
            ).alias("competitive_shift"),
            sum_where(start_count <= 0, end_count).alias("residual"),
        )
        .withColumn("actual_change", end_count - start_count)
    )


def round_columns(columns: Sequence[str], decimals: int) -> list[Column]:
    """Round the given columns for presentation, preserving their names."""
    return [round_half_even(col(name), decimals).alias(name) for name in columns]


def top_area_shifts(
    panel_df: DataFrame, start_year: int, end_year: int, top_n: int = TOP_AREAS
) -> DataFrame:
    """Return the decomposition by class label for the ``top_n`` named areas by end_count, rounded to one decimal."""
    area_cols = ["cbsa_geoid", "cbsa_name"]
    counts_df = endpoint_counts(
        panel_df.filter(col("cbsa_name").isNotNull()),
        [*area_cols, "class_label"],
        start_year,
        end_year,
    )
    top_areas_df = (
        decompose(counts_df, area_cols, "class_label")
        .orderBy(desc("end_count"), *area_cols)
        .limit(top_n)
    )
    return top_areas_df.select(
        *area_cols,
        "start_count",
        "end_count",
        *round_columns([*COMPONENTS, "actual_change"], 1),
    )
