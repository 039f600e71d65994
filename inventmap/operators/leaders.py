"""Top-k area rankings per class. Ties are broken by ascending key, so rankings are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    floor,
    least,
    lit,
    log1p,
    sequence,
    signum,
)

from inventmap.functions.numeric import rate
from inventmap.operators.joins import lookup_join, drop_null_keys
from inventmap.operators.metrics import METRICS, unpivot_metrics, per_100k
from inventmap.operators.population import with_population
from inventmap.operators.ranking import top_k
from inventmap.runtime import get_parallelism

# Duplicate panel rows are ranked in blocks of this size so the work can be distributed across tasks.
COPIES_PER_BLOCK = 100_000

# Resolution of the log-scale ranking buckets: values in one bucket differ by about one part in this many.
_SLICES_PER_LOG_UNIT = 10_000


def area_rank_order(measure: str) -> list[Column]:
    """Return the sort order for ranking areas: measure descending, then GEOID and name, nulls last."""
    return [desc_nulls_last(measure), asc("cbsa_geoid"), asc_nulls_last("cbsa_name")]


def top_named_areas(panel: DataFrame, k: int) -> DataFrame:
    """Return each class's top ``k`` (GEOID, name) pairs across all years, with area_rank and total_patents."""
    named = drop_null_keys(panel, "cbsa_name")
    totals = named.groupBy("class_code", "cbsa_geoid", "cbsa_name").agg(
        F.sum("patent_count").alias("total_patents")
    )
    top_areas = top_k(
        totals, ["class_code"], area_rank_order("total_patents"), k, "area_rank"
    )
    return top_areas.select(
        "class_code", "area_rank", "cbsa_geoid", "cbsa_name", "total_patents"
    )


def filter_to_top_areas(panel: DataFrame, k: int) -> DataFrame:
    """Filter the panel to each class's top ``k`` GEOIDs by patents across all years, regardless of area name."""
    area_keys = ["class_code", "cbsa_geoid"]
    totals = panel.groupBy(*area_keys).agg(F.sum("patent_count").alias("total"))
    return lookup_join(
        panel,
        top_k(totals, ["class_code"], [desc("total"), "cbsa_geoid"], k),
        area_keys,
        "semi",
    )


def cohort_ranks(
    panel: DataFrame, k: int, copies_per_block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Compute ``year_rank`` for every row of each class's top ``k`` areas, ranking within that cohort only."""
    cohort = filter_to_top_areas(panel, k)
    ranked = rank_areas(
        cohort, ["class_code", "grant_year"], "patent_count", copies_per_block
    )
    return ranked.withColumnRenamed("area_rank", "year_rank")


def rank_areas(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    copies_per_block: int = COPIES_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``area_rank``, GEOID, name and measure, ranked per group by :func:`area_rank_order`.

    Avoids a window over all rows of a group. Duplicate rows are collapsed into runs with consecutive ranks.
    Runs are sorted within narrow buckets of the measure, and a second window computes each bucket's rank offset.
    """
    value_cols = ["cbsa_geoid", "cbsa_name", measure]
    signed_log = coalesce(signum(measure) * log1p(F.abs(measure)), lit(float("-inf")))
    runs = df.groupBy(*keys, *value_cols).agg(count("*").alias("copies"))
    runs = runs.withColumn("slice", floor(signed_log * _SLICES_PER_LOG_UNIT))

    buckets = runs.groupBy(*keys, "slice").agg(F.sum("copies").alias("rows"))
    bucket_offset = F.sum("rows").over(
        Window.partitionBy(*keys).orderBy(desc("slice"))
    ) - col("rows")
    running_count = F.sum("copies").over(
        Window.partitionBy(*keys, "slice").orderBy(*area_rank_order(measure))
    )
    runs = runs.withColumn("within", running_count).join(
        buckets.withColumn("ahead", bucket_offset), [*keys, "slice"]
    )

    start = col("first")
    end = col("ahead") + col("within")
    blocks = runs.withColumn(
        "first", explode(sequence(end - col("copies") + 1, end, lit(copies_per_block)))
    )
    ranks = sequence(start, least(start + copies_per_block - 1, end)).cast("array<int>")
    return blocks.repartition(get_parallelism(blocks)).select(
        *keys, explode(ranks).alias("area_rank"), *value_cols
    )


def summarize_top_areas(panel: DataFrame) -> DataFrame:
    """Return each class's top ten area names across all years, with their combined percentage of its patents."""
    named = drop_null_keys(panel, "cbsa_name")
    name_totals = named.groupBy("class_code", "cbsa_name").agg(
        F.sum("patent_count").alias("total_patents")
    )
    top_areas = top_k(
        name_totals,
        ["class_code"],
        [desc("total_patents"), "cbsa_name"],
        10,
        "area_rank",
    )
    class_totals = panel.groupBy("class_code").agg(
        F.sum("patent_count").alias("class_total")
    )
    top_ten_total = F.sum("total_patents").over(Window.partitionBy("class_code"))
    return top_areas.join(class_totals, "class_code").select(
        "class_code",
        "area_rank",
        "cbsa_name",
        "total_patents",
        rate(top_ten_total, col("class_total"), 100, 1).alias("top_ten_share"),
    )


def leaders_by_metric(
    metrics: DataFrame, k: int, metric_names: Sequence[str] = METRICS
) -> DataFrame:
    """Return the top ``k`` rows per class and year for each of the given metrics."""
    group_keys = ["class_code", "grant_year", "metric"]
    top_areas = top_k(
        unpivot_metrics(metrics, metric_names),
        group_keys,
        area_rank_order("metric_value"),
        k,
        "area_rank",
    )
    return top_areas.select(
        *group_keys, "area_rank", "cbsa_geoid", "cbsa_name", "metric_value"
    )


def top_areas_per_capita(
    panel: DataFrame,
    population: DataFrame | None,
    year: int,
    population_floor: int,
    k: int,
) -> DataFrame:
    """Return each class's top ``k`` rows by per-capita rate in ``year``, among areas above ``population_floor``."""
    eligible_areas = with_population(
        panel.filter(col("grant_year") == year), population
    ).filter(col("population") > population_floor)
    order_by = [*area_rank_order("per_100k"), desc("patent_count")]
    top_areas = top_k(
        eligible_areas.withColumn("per_100k", per_100k()),
        ["class_code"],
        order_by,
        k,
        "area_rank",
    )
    return top_areas.select(
        "class_code",
        "area_rank",
        "cbsa_geoid",
        "cbsa_name",
        "patent_count",
        "population",
        "per_100k",
    )
