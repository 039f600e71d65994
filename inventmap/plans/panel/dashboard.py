"""Datasets for the interactive panel dashboard: maps, comparisons and single-area drill-downs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from inventmap import settings
from inventmap.operators import leaders, metrics, series
from inventmap.operators.joins import lookup_join
from inventmap.plans.geography.inputs import read_boundaries
from inventmap.plans.geography.layer import read_layer, with_stored_shapes
from inventmap.plans.panel.inputs import read_metrics, read_panel
from inventmap.runtime import BUSY_BYTES_PER_CORE, cluster_for_write, scanned_bytes
from inventmap.sources.warehouse import Warehouse

AREA_METRICS = "area_metrics"
AREA_SERIES = "area_series"
MAP_FRAMES = "map_frames"

# There are about a thousand areas, so buckets beyond the maximum would mostly be empty.
MIN_SERIES_BUCKETS, MAX_SERIES_BUCKETS = 8, 4096


def load_warehouse_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every panel row with its national share and per-capita rate, partitioned by year.

    The panel is required. Without population estimates, the per-capita columns are null.
    """
    metrics_df = cluster_for_write(read_metrics(spark, data_dir), "grant_year")
    return Warehouse(spark, output_dir).write(
        AREA_METRICS, metrics_df, partition_by="grant_year"
    )


def map_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish map animation data partitioned by year, and return one frame of area values per class, metric and year.

    The stored table has no array columns, so row size stays bounded as the data grows.
    """
    runs = series.frame_runs(
        read_metrics(spark, data_dir), read_boundaries(spark, data_dir).areas
    )
    stored = Warehouse(spark, output_dir).write(
        MAP_FRAMES, cluster_for_write(runs, "grant_year"), partition_by="grant_year"
    )
    return series.collect_frames(stored)


def map_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = settings.PANEL_LAST_YEAR,
    metric: str = "per_100k",
    with_shapes: bool = False,
) -> DataFrame:
    """Return each class's static map data for one year and metric, keeping rows that have a value and a boundary.

    ``with_shapes`` joins the shapes and centroids from the map layer published in ``data_dir``.
    """
    metrics.validate_metric(metric)
    metrics_df = read_metrics(spark, data_dir).filter(
        (col("grant_year") == year) & col(metric).isNotNull()
    )
    mappable = series.filter_with_boundary(
        metrics_df, read_boundaries(spark, data_dir).areas
    )
    values = mappable.select(*metrics.ROW_KEYS, col(metric).alias("metric_value"))
    return (
        with_stored_shapes(values, read_layer(Warehouse(spark, data_dir)))
        if with_shapes
        else values
    )


def approx_map_breaks(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (15, 40, 70, 99)
) -> DataFrame:
    """Compute approximate quantiles of each year's positive counts, as colour breaks that are robust to outliers."""
    return series.colour_breaks(read_panel(spark, data_dir), percents)


def compare_areas(
    spark: SparkSession,
    data_dir: str,
    *,
    geoids: Sequence[str] = (),
    metric: str = "patent_count",
) -> DataFrame:
    """Return one metric's yearly time series for the given areas, defaulting to each class's top areas."""
    metrics.validate_metric(metric)
    panel = read_panel(spark, data_dir)
    metrics_df = (
        panel if metric in panel.columns else read_metrics(spark, data_dir)
    ).select(*metrics.ROW_KEYS, metric)
    if geoids:
        return metrics_df.filter(col("cbsa_geoid").isin(*geoids))
    top_areas = leaders.top_named_areas(panel, settings.DEFAULT_SELECTION_SIZE)
    return lookup_join(metrics_df, top_areas, ["class_code", "cbsa_geoid"], "semi")


def head_to_head(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = settings.COMPARISON_AREA_PATTERN,
) -> DataFrame:
    """Build a yearly comparison of the areas whose names match a regex, leaving missing values null."""
    return series.build_comparison_grid(read_panel(spark, data_dir), pattern)


def area_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every area's counts for :func:`read_area_series`, and return them as arrays sorted by year.

    The stored table has no array columns, so row size stays bounded as the data grows. It is hash-partitioned
    by area, and the number of buckets scales with the size of the panel.
    """
    runs = series.series_runs(read_panel(spark, data_dir))
    buckets = min(
        max(scanned_bytes(runs) // BUSY_BYTES_PER_CORE, MIN_SERIES_BUCKETS),
        MAX_SERIES_BUCKETS,
    )
    bucketed = cluster_for_write(
        runs.withColumn("bucket", _bucket(col("cbsa_geoid"), buckets)), "bucket"
    )
    stored = Warehouse(spark, output_dir).write(
        AREA_SERIES,
        bucketed.sortWithinPartitions("bucket", "cbsa_geoid"),
        "bucket",
        notes={"buckets": buckets},
    )
    return series.collect_series(stored)


def read_area_series(warehouse: Warehouse, geoid: str) -> DataFrame:
    """Read one area's published time series, scanning only its bucket. An unknown geoid returns no rows."""
    stored = warehouse.read(AREA_SERIES)
    bucket = _bucket(lit(geoid), warehouse.version(AREA_SERIES).notes["buckets"])
    return series.collect_series(
        stored.filter((col("bucket") == bucket) & (col("cbsa_geoid") == geoid))
    )


def _bucket(geoid: Column, buckets: int) -> Column:
    return pmod(xxhash64(geoid), lit(buckets)).cast("int")


def area_history(
    spark: SparkSession, data_dir: str, *, geoid: str | None = None
) -> DataFrame:
    """Return one area's time series per class from the stored panel, defaulting to the core class's top area.

    An unknown geoid returns no rows.
    """
    return series.collect_series(
        series.series_runs(_filter_to_area(read_panel(spark, data_dir), geoid))
    )


def area_class_mix(
    spark: SparkSession, data_dir: str, *, geoid: str | None = None
) -> DataFrame:
    """Return one area's counts by year and class, defaulting to the core class's top area."""
    area_df = _filter_to_area(read_panel(spark, data_dir), geoid)
    return area_df.select(
        "cbsa_geoid",
        "cbsa_name",
        "grant_year",
        "class_code",
        "class_label",
        "patent_count",
    )


def _filter_to_area(panel: DataFrame, geoid: str | None) -> DataFrame:
    if geoid is not None:
        return panel.filter(col("cbsa_geoid") == geoid)
    top_area = leaders.top_named_areas(
        panel.filter(col("class_code") == settings.CORE_CLASS), 1
    )
    return panel.filter(col("cbsa_geoid") == top_area.select("cbsa_geoid").scalar())


JOBS = (
    load_warehouse_metrics,
    map_frames,
    map_slice,
    approx_map_breaks,
    compare_areas,
    head_to_head,
    area_series,
    area_history,
    area_class_mix,
)
