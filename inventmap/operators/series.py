"""Reshape the panel for charts and maps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from inventmap.operators.joins import lookup_join
from inventmap.operators.metrics import METRICS, ROW_KEYS


def _run_length() -> Column:
    """Count duplicate rows as ``copies``, so that they are shuffled and stored run-length encoded."""
    return count("*").alias("copies")


def _collect_sorted_runs(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns, "copies"))).alias("runs")


def _expand_runs(column: str) -> Column:
    return flatten(
        transform(
            "runs", lambda run: array_repeat(run[column], run["copies"].cast("int"))
        )
    )


def series_runs(panel_df: DataFrame) -> DataFrame:
    """Return the distinct points of each class and area's time series, with their row count in ``copies``."""
    return panel_df.groupBy(*ROW_KEYS, "patent_count").agg(_run_length())


def collect_series(runs_df: DataFrame) -> DataFrame:
    """Aggregate :func:`series_runs` by class and area into ``title`` (earliest name), year_list and count_list."""
    earliest = F.min(
        when(col("cbsa_name").isNotNull(), struct("grant_year", "cbsa_name"))
    )
    return (
        runs_df.groupBy("class_code", "cbsa_geoid")
        .agg(
            coalesce(earliest["cbsa_name"], "cbsa_geoid").alias("title"),
            _collect_sorted_runs("grant_year", "patent_count"),
        )
        .withColumns(
            {
                "year_list": _expand_runs("grant_year"),
                "count_list": _expand_runs("patent_count"),
            }
        )
        .drop("runs")
    )


def filter_with_boundary(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Keep the rows whose area has a boundary."""
    return lookup_join(
        df, boundaries.select(col("geoid").alias("cbsa_geoid")), ["cbsa_geoid"], "semi"
    )


def frame_runs(metrics_df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the distinct metric rows per class, year and area with a boundary, with their count in ``copies``."""
    return (
        filter_with_boundary(metrics_df, boundaries)
        .groupBy("class_code", "grant_year", "cbsa_geoid", *METRICS)
        .agg(_run_length())
    )


def collect_frames(runs_df: DataFrame) -> DataFrame:
    """Aggregate :func:`frame_runs` by class, metric and year into ``geoids`` and ``metric_values`` arrays.

    Within an area every metric increases with the count, so all metrics share one sorted array per class and year.
    """

    def build_frame(metric: str) -> Column:
        metric_runs = arrays_zip(
            "runs.cbsa_geoid", col(f"runs.{metric}").alias("value"), "runs.copies"
        )
        return struct(
            lit(metric), F.filter(metric_runs, lambda run: run["value"].isNotNull())
        )

    group_keys = ["class_code", "grant_year"]
    return (
        runs_df.groupBy(*group_keys)
        .agg(_collect_sorted_runs("cbsa_geoid", *METRICS))
        .select(
            *group_keys,
            inline(array(*map(build_frame, METRICS))).alias("metric", "runs"),
        )
        .filter(size("runs") > 0)
        .withColumns(
            {
                "geoids": _expand_runs("cbsa_geoid"),
                "metric_values": _expand_runs("value"),
            }
        )
        .select("class_code", "metric", "grant_year", "geoids", "metric_values")
    )


def build_comparison_grid(panel_df: DataFrame, pattern: str) -> DataFrame:
    """Build a dense name-by-year grid of ``mean_count`` per class, over matching names and their observed years."""
    matched_df = panel_df.filter(col("cbsa_name").rlike(pattern))
    means_df = matched_df.groupBy("class_code", "cbsa_name", "grant_year").agg(
        avg("patent_count").alias("mean_count")
    )
    years_df = means_df.groupBy("class_code").agg(
        collect_set("grant_year").alias("years")
    )
    means_by_name_df = means_df.groupBy("class_code", "cbsa_name").agg(
        map_from_entries(collect_list(struct("grant_year", "mean_count"))).alias(
            "by_year"
        )
    )
    grid_df = lookup_join(means_by_name_df, years_df, ["class_code"]).withColumn(
        "grant_year", explode("years")
    )
    return grid_df.select(
        "class_code",
        "grant_year",
        "cbsa_name",
        try_element_at("by_year", "grant_year").alias("mean_count"),
    )


def colour_breaks(panel_df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return the number of positive counts per year and their approximate quantiles (relative rank error 0.0005)."""
    quantiles = percentile_approx(
        "patent_count", [percentile / 100 for percentile in percentiles], 2000
    )
    yearly_df = (
        panel_df.filter(col("patent_count") > 0)
        .groupBy("grant_year")
        .agg(count("*").alias("value_count"), quantiles.alias("quantiles"))
    )
    breaks = inline(arrays_zip(lit(list(percentiles)), "quantiles")).alias(
        "pct", "break_value"
    )
    return yearly_df.select("*", breaks).select(
        "grant_year", "pct", "value_count", "break_value"
    )
