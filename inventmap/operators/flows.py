"""Compute flows between areas caused by inventor migration or boundary changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    greatest,
    lag,
    lit,
    min_by,
    size,
    struct,
)

from inventmap.operators.boundary_grid import BoundaryGrid
from inventmap.operators.joins import lookup_join, drop_null_keys
from inventmap.operators.spatial_join import explode_areas, with_areas

NO_AREA = "(none)"


def moves(inventor_areas: DataFrame) -> DataFrame:
    """Count ``moves`` and distinct ``inventors`` per (from_geoid, to_geoid) pair.

    An inventor's home area in a year is the one with the most rows, with ties broken by smallest geoid. Rows are
    first aggregated to one per inventor and year, so window partitions stay small even for prolific inventors.
    """
    inventor_year_keys = ["inventor_id", "grant_year"]
    home_areas = (
        drop_null_keys(inventor_areas, "inventor_id")
        .groupBy(*inventor_year_keys, "cbsa_geoid")
        .count()
        .groupBy(*inventor_year_keys)
        .agg(
            min_by("cbsa_geoid", struct(-col("count"), "cbsa_geoid")).alias("to_geoid")
        )
    )
    previous_geoid = lag("to_geoid").over(
        Window.partitionBy("inventor_id").orderBy("grant_year")
    )
    return (
        home_areas.withColumn("from_geoid", previous_geoid)
        .filter(col("from_geoid") != col("to_geoid"))
        .groupBy("from_geoid", "to_geoid")
        .agg(
            count("*").alias("moves"), count_distinct("inventor_id").alias("inventors")
        )
    )


def compute_boundary_flows(
    points: DataFrame,
    old_boundaries: DataFrame,
    new_boundaries: DataFrame | BoundaryGrid,
) -> DataFrame:
    """Sum ``inventor_rows`` per (old_geoid, new_geoid) pair and add each pair's ``share`` of the old area.

    new_geoid is '(none)' for points outside all current areas. A point in k current areas contributes 1/k of
    its rows to each, to avoid double counting. Shares sum to 1 for each old area.
    """
    old_area_points = explode_areas(with_areas(points, old_boundaries), "old_geoid")
    rows_per_area = col("inventor_rows") / greatest(size("geoids"), lit(1))
    pairs = (
        with_areas(old_area_points, new_boundaries)
        .withColumn("new_geoid", explode_outer("geoids"))
        .fillna({"new_geoid": NO_AREA})
        .groupBy("old_geoid", "new_geoid")
        .agg(F.sum(rows_per_area).alias("inventor_rows"))
    )
    old_total = F.sum("inventor_rows").over(Window.partitionBy("old_geoid"))
    return pairs.withColumn("share", col("inventor_rows") / old_total)


def rebase_counts(
    counts: DataFrame, shares: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Allocate each old_geoid's ``patent_count`` to current areas by two methods, and sum per key and area.

    ``crosswalk_count`` assigns the full count to the row's cbsa_geoid. ``rebased_count`` apportions it by the
    ``shares`` from :func:`compute_boundary_flows`, falling back to the crosswalk for old areas with no shares.
    ``fallback_count`` is the part of the rebased count that used this fallback.
    """
    targets = shares.groupBy("old_geoid").agg(
        collect_list(struct("new_geoid", "share")).alias("targets")
    )
    fallback = "if(targets IS NULL, patent_count, 0d)"
    entry_template = "struct({} AS cbsa_geoid, {} AS rebased_count, {} AS fallback_count, {} AS crosswalk_count)"
    crosswalk_entry = entry_template.format(
        "cbsa_geoid", fallback, fallback, "patent_count"
    )
    rebased_entry = entry_template.format(
        "target.new_geoid", "target.share * patent_count", "0d", "0d"
    )
    entries = f"inline(array_append(coalesce(transform(targets, target -> {rebased_entry}), array()), {crosswalk_entry}))"
    allocations = lookup_join(counts, targets, ["old_geoid"], "left").selectExpr(
        *keys, entries
    )
    measures = allocations.drop(*keys, "cbsa_geoid").columns
    return allocations.groupBy(*keys, "cbsa_geoid").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
