"""National year-over-year trends for each class."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_divide,
)

from inventmap.operators.concentration import concentration
from inventmap.operators.joins import lookup_join, force_shuffle_join, drop_null_keys
from inventmap.operators.metrics import area_year_sums
from inventmap.operators.ranking import top_k

_CLASS_YEAR = ["class_code", "grant_year"]


def yearly_totals(panel_df: DataFrame) -> DataFrame:
    """Sum ``patent_count`` by class and year across all areas."""
    return panel_df.groupBy(*_CLASS_YEAR).agg(
        F.sum("patent_count").alias("patent_count")
    )


def combined_area_totals(panel_df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the member count, patent total and largest member per class, combined area (csafp) and year.

    Areas that are not part of a combined area are excluded.
    """
    members_df = drop_null_keys(boundaries, "csafp").select(
        col("geoid").alias("cbsa_geoid"), "csafp"
    )
    patent_count = col("patent_count")
    return (
        lookup_join(area_year_sums(panel_df), members_df, ["cbsa_geoid"])
        .groupBy("class_code", "csafp", "grant_year")
        .agg(
            count("*").alias("areas"),
            F.sum(patent_count).alias("patent_count"),
            min_by("cbsa_geoid", struct(-patent_count, "cbsa_geoid")).alias(
                "largest_geoid"
            ),
            try_divide(F.max(patent_count), F.sum(patent_count)).alias("largest_share"),
        )
    )


def yearly_concentration(panel_df: DataFrame) -> DataFrame:
    """Compute ``hhi`` and ``top_five_share`` over the panel rows of each class and year with patents."""
    yearly_df = concentration(panel_df, _CLASS_YEAR, "patent_count")
    return yearly_df.filter(col("total") > 0).select(
        *_CLASS_YEAR, "hhi", "top_five_share"
    )


def class_profiles(panel_df: DataFrame) -> DataFrame:
    """Summarise each class's coverage, patent total, peak year, and concentration in its first and last year."""
    year = col("grant_year")
    class_stats_df = (
        concentration(panel_df, _CLASS_YEAR, "patent_count")
        .groupBy("class_code")
        .agg(
            F.sum("parts").alias("panel_rows"),
            sort_array(collect_list(year)).alias("year_list"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.sum("total").alias("total_patents"),
            max_by(year, struct("total", -year)).alias("peak_year"),
            F.max("total").alias("peak_patents"),
            min_by("hhi", year).alias("hhi_first"),
            max_by("hhi", year).alias("hhi_last"),
            min_by("top_five_share", year).alias("top_five_first"),
            max_by("top_five_share", year).alias("top_five_last"),
        )
    )
    area_counts_df = panel_df.groupBy("class_code").agg(
        count_distinct("cbsa_geoid").alias("areas")
    )
    leading_cols = ["class_code", "panel_rows", "areas"]
    return class_stats_df.join(area_counts_df, "class_code").select(
        *leading_cols, *class_stats_df.drop(*leading_cols).columns
    )


def leader_changes(panel_df: DataFrame) -> DataFrame:
    """Return the years in which a class's top area differs from that of its previous year with patents."""
    area_totals_df = area_year_sums(panel_df).filter(col("patent_count") > 0)
    year_window = Window.partitionBy("class_code").orderBy("grant_year")
    leaders_df = top_k(
        area_totals_df, _CLASS_YEAR, [desc("patent_count"), "cbsa_geoid"], 1
    ).select(
        *_CLASS_YEAR,
        lag("grant_year").over(year_window).alias("previous_year"),
        col("cbsa_geoid").alias("leader_geoid"),
        lag("cbsa_geoid").over(year_window).alias("previous_geoid"),
        col("patent_count").alias("leader_count"),
    )
    changes_df = leaders_df.filter(col("leader_geoid") != col("previous_geoid"))
    # Avoid a broadcast: the totals have nearly as many rows as the panel, even if its files are small.
    previous_leader_totals_df = force_shuffle_join(
        area_totals_df.withColumnRenamed("cbsa_geoid", "previous_geoid")
    )
    return changes_df.join(
        previous_leader_totals_df, [*_CLASS_YEAR, "previous_geoid"], "left"
    ).select(
        *changes_df.columns, coalesce("patent_count", lit(0.0)).alias("overtaken_count")
    )
