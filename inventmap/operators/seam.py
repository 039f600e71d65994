"""Compare two series of counts by area and year in terms of level, distribution and ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    rank,
    sqrt,
    try_divide,
)

from inventmap.functions.numeric import round_half_even

_COUNT_COLUMNS = ("class_count", "record_count")


def compare_series(class_df: DataFrame, record_df: DataFrame) -> DataFrame:
    """Return comparison metrics for each year with patents in both series, over areas with patents in either.

    ``share_gap`` is the total variation distance between the two distributions over areas, and
    ``rank_correlation`` is Spearman's. Rows are pre-aggregated by area, so the number of areas bounds the window size.
    """
    group_keys = ["grant_year", "cbsa_geoid"]
    zero = lit(0.0)
    combined_df = class_df.select(*group_keys, "patent_count", zero).union(
        record_df.select(*group_keys, zero, "patent_count")
    )
    area_counts_df = (
        combined_df.toDF(*group_keys, *_COUNT_COLUMNS)
        .groupBy(*group_keys)
        .agg(*(F.sum(column).alias(column) for column in _COUNT_COLUMNS))
    )

    shares = [
        try_divide(column, F.sum(column).over(Window.partitionBy("grant_year")))
        for column in _COUNT_COLUMNS
    ]
    ranked_df = area_counts_df.filter(greatest(*_COUNT_COLUMNS) > 0).withColumns(
        {
            "gap": F.abs(shares[0] - shares[1]),
            "x": _centred_rank(_COUNT_COLUMNS[0]),
            "y": _centred_rank(_COUNT_COLUMNS[1]),
        }
    )
    x, y, (class_total, record_total) = col("x"), col("y"), map(F.sum, _COUNT_COLUMNS)
    yearly_df = ranked_df.groupBy("grant_year").agg(
        class_total.alias("class_patents"),
        record_total.alias("record_patents"),
        try_divide(record_total, class_total).alias("level_ratio"),
        count("*").alias("areas"),
        count_if(least(*_COUNT_COLUMNS) > 0).alias("shared_areas"),
        round_half_even(F.sum("gap") / 2, 9).alias("share_gap"),
        round_half_even(
            try_divide(F.sum(x * y), sqrt(F.sum(x * x) * F.sum(y * y))), 9
        ).alias("rank_correlation"),
    )
    return yearly_df.filter(least("class_patents", "record_patents") > 0)


def _centred_rank(count_col: str) -> Column:
    """Return twice the centred average rank: the number of areas with a lower count minus those with a higher one."""
    rank_window = Window.partitionBy("grant_year").orderBy(
        round_half_even(col(count_col), 6)
    )
    num_higher = count("*").over(Window.partitionBy("grant_year")) - count("*").over(
        rank_window
    )
    return (rank().over(rank_window) - 1 - num_higher).cast("double")
