"""Panel metrics: patent count, national share and per-capita rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from inventmap.functions.numeric import rate
from inventmap.operators.joins import lookup_join, drop_null_keys
from inventmap.operators.population import with_population

METRICS = ("patent_count", "national_share", "per_100k")
ROW_KEYS = ("class_code", "cbsa_geoid", "cbsa_name", "grant_year")


def validate_metric(metric: str) -> None:
    """Raise :class:`ValueError` if ``metric`` is not one of :data:`METRICS`."""
    if metric not in METRICS:
        raise ValueError(
            f"Unknown metric {metric!r}: choose one of {', '.join(METRICS)}"
        )


def per_100k() -> Column:
    """Return patents per 100,000 residents, rounded to three decimals. Null unless the population is positive."""
    return rate(col("patent_count"), col("population"), 100_000, 3)


def with_metrics(panel: DataFrame, population: DataFrame | None) -> DataFrame:
    """Add each panel row's percentage of its class-year total, its population and its per-capita rate."""
    class_year_keys = ["class_code", "grant_year"]
    totals = panel.groupBy(*class_year_keys).agg(
        F.sum("patent_count").alias("national_total")
    )
    return with_population(
        lookup_join(panel, totals, class_year_keys, "left"), population
    ).select(
        *ROW_KEYS,
        "patent_count",
        rate(col("patent_count"), col("national_total"), 100, 3).alias(
            "national_share"
        ),
        "population",
        per_100k().alias("per_100k"),
    )


def unpivot_metrics(
    metrics: DataFrame, metric_names: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot the output of :func:`with_metrics` into ``metric`` and ``metric_value`` columns."""
    return metrics.unpivot(list(ROW_KEYS), list(metric_names), "metric", "metric_value")


def area_year_sums(panel: DataFrame) -> DataFrame:
    """Sum ``patent_count`` by class, area and year, dropping rows with null keys."""
    group_keys = ["class_code", "cbsa_geoid", "grant_year"]
    return (
        drop_null_keys(panel, *group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("patent_count").alias("patent_count"))
    )


def location_quotients(panel: DataFrame) -> DataFrame:
    """Compute yearly location quotients: a class's share of an area's patents divided by its national share."""
    area_counts = area_year_sums(panel)

    def with_total(df: DataFrame, total_col: str, *keys: str) -> DataFrame:
        return lookup_join(
            df,
            df.groupBy(*keys).agg(F.sum("patent_count").alias(total_col)),
            keys,
            "left",
        )

    class_totals = area_counts.groupBy("class_code", "grant_year").agg(
        F.sum("patent_count").alias("patent_count")
    )
    national_shares = with_total(class_totals, "year_total", "grant_year").select(
        "class_code",
        "grant_year",
        try_divide("patent_count", "year_total").alias("nation_share"),
    )
    area_shares = with_total(
        area_counts, "area_total", "cbsa_geoid", "grant_year"
    ).select(
        *area_counts.columns,
        try_divide("patent_count", "area_total").alias("area_share"),
    )
    shares = lookup_join(
        area_shares, national_shares, ["class_code", "grant_year"], "left"
    )
    return shares.withColumn("quotient", try_divide("area_share", "nation_share"))
