"""Jobs that rank areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inventmap import settings
from inventmap.operators import leaders
from inventmap.operators.metrics import validate_metric, with_metrics
from inventmap.plans.panel.inputs import read_metrics, read_panel, read_population
from inventmap.sources.warehouse import Warehouse

COHORT_AREAS = 10
RANKED_AREAS = 15


def leading_areas(spark: SparkSession, data_dir: str, *, areas: int = 60) -> DataFrame:
    """List each class's top areas across all years, flagging those selected by default in comparisons."""
    top_areas = leaders.top_named_areas(read_panel(spark, data_dir), areas)
    return top_areas.withColumn(
        "is_default", col("area_rank") <= settings.DEFAULT_SELECTION_SIZE
    )


def pooled_top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names of each class's top ten areas, with their combined share of its patents."""
    return leaders.summarize_top_areas(read_panel(spark, data_dir))


def rank_mobility(
    spark: SparkSession, data_dir: str, *, areas: int = COHORT_AREAS
) -> DataFrame:
    """Compute yearly ranks within each class's cohort of top areas."""
    return leaders.cohort_ranks(read_panel(spark, data_dir), areas)


def top_areas_by_metric(
    spark: SparkSession, data_dir: str, *, areas: int = RANKED_AREAS
) -> DataFrame:
    """Rank the top areas of every class and year by count, national share and per-capita rate."""
    return leaders.leaders_by_metric(read_metrics(spark, data_dir), areas)


def area_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = settings.PANEL_LAST_YEAR,
    metric: str = "patent_count",
    areas: int = RANKED_AREAS,
    class_code: str = settings.CORE_CLASS,
) -> DataFrame:
    """Rank the top areas of one class by one metric in one year, reading only that class and year."""
    validate_metric(metric)
    panel = read_panel(spark, data_dir).filter(
        (col("class_code") == class_code) & (col("grant_year") == year)
    )
    metrics_df = (
        panel
        if metric in panel.columns
        else with_metrics(panel, read_population(spark, data_dir))
    )
    return leaders.leaders_by_metric(metrics_df, areas, [metric]).drop(
        "class_code", "grant_year", "metric"
    )


def per_capita_leaders(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = settings.PANEL_LAST_YEAR,
    population_floor: int = 250_000,
    areas: int = 8,
) -> DataFrame:
    """Find each class's top areas by patents per capita in one year. The floor stops tiny areas from dominating."""
    panel = read_panel(spark, data_dir)
    population = read_population(spark, data_dir)
    return leaders.top_areas_per_capita(
        panel, population, year, population_floor, areas
    )


def top_area_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    areas: int = settings.SAMPLE_AREA_COUNT,
) -> DataFrame:
    """Publish a small, shareable panel sample containing all rows for each class's top areas."""
    sample = leaders.filter_to_top_areas(read_panel(spark, data_dir), areas)
    return Warehouse(spark, output_dir).write("panel_sample", sample)


JOBS = (
    leading_areas,
    pooled_top_share,
    rank_mobility,
    top_areas_by_metric,
    area_ranking,
    per_capita_leaders,
    top_area_sample,
)
