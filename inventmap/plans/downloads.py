"""End-to-end pipelines from downloaded files to the report and maps. Stages share data only via published tables."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from inventmap import settings
from inventmap.operators.centroids import compute_centroids
from inventmap.operators.joins import lookup_join
from inventmap.operators.simplify import TOLERANCE_DEGREES
from inventmap.plans.attribution.inputs import RECORD_COLUMNS, PatentRecords
from inventmap.plans.attribution.recent import publish_recent_tables
from inventmap.plans.geography.boundary_files import read_shapefiles
from inventmap.plans.geography.inputs import Boundaries, publish_area_shapes
from inventmap.plans.geography.layer import publish_layer
from inventmap.plans.panel.inputs import filter_core_class, read_published_core_panel
from inventmap.plans.panel.report_data import PublishedSources, publish_report
from inventmap.plans.panel.stored_maps import read_maps
from inventmap.plans.publications.categories import build_category_tables
from inventmap.plans.reports.building import build_population, publish_panels
from inventmap.runtime import run_concurrently, scratch_released
from inventmap.sources.tables import has_tables, read_downloads
from inventmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_from_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build both series using the downloaded shapefiles as boundaries, and return a summary of the stored rows.

    The boundary table is published first, then read by both the class panel's crosswalk and the inventor
    spatial join. The recent series is skipped if the patent record tables are missing.
    """
    warehouse = Warehouse(spark, output_dir)
    boundaries = _publish_boundaries(warehouse, data_dir)
    panel, category_counts = run_concurrently(
        spark,
        partial(publish_panels, warehouse, data_dir, boundaries.areas),
        partial(_publish_recent_series, warehouse, data_dir, boundaries),
    )
    summary = _summarize_stored_rows(panel, "class", "class_code")
    if category_counts is not None:
        summary = summary.unionByName(
            _summarize_stored_rows(category_counts, "recent", "category")
        )
    shape_flags = boundaries.areas.select(col("geoid").alias("cbsa_geoid"), "has_shape")
    return lookup_join(summary, shape_flags, ["cbsa_geoid"], "left").fillna(
        {"has_shape": False}
    )


def map_layer_from_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: float = TOLERANCE_DEGREES,
) -> DataFrame:
    """Publish the map layer and its centroids using only downloaded files, and return a summary of each area.

    Shapefile records with the same key are dissolved into one shape, whose area is area_km2. The panels and the
    full shapes of all areas are also published, so :func:`build_map_layer` and the other geometry jobs can
    then run on the output directory.
    """
    warehouse = Warehouse(spark, output_dir)
    shapes, layer = _publish_map(
        warehouse, data_dir, _publish_boundaries(warehouse, data_dir), tolerance
    )
    layer_shapes = shapes.join(layer.select("geoid"), "geoid", "semi")
    stats = layer_shapes.select("geoid", "shape_records").join(
        compute_centroids(layer_shapes).drop("lon", "lat"), "geoid", "left"
    )
    summary = lookup_join(layer, stats, ["geoid"])
    return summary.select(
        "geoid", "area_name", "shape_records", "area_km2", "geometry_json", "lon", "lat"
    )


def maps_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    map_name: str | None = None,
    year: int | None = None,
    maps_only: bool = False,
) -> DataFrame:
    """Publish the tables and map layer from the downloads, then serve every map using only those outputs.

    Each row is a ranked value with its stored shape and centroid. ``map_name`` (a metric or a category) and
    ``year`` filter the result. With ``maps_only``, no raw input is read and ``data_dir`` is the directory of
    the published tables.
    """
    if maps_only:
        return read_maps(Warehouse(spark, data_dir), map_name, year)
    warehouse = Warehouse(spark, output_dir)
    # Run builds sequentially to limit memory used by plans and broadcasts. Each already writes several tables at once.
    with scratch_released(spark):
        boundaries = _publish_boundaries(warehouse, data_dir)
        _publish_map(warehouse, data_dir, boundaries, TOLERANCE_DEGREES)
        _publish_recent_series(warehouse, data_dir, boundaries)
        for build in _optional_builds(warehouse, data_dir):
            build()
    return read_maps(warehouse, map_name, year)


def report_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start_year: int | None = None,
    end_year: int | None = None,
    report_only: bool = False,
) -> DataFrame:
    """Publish the tables from the downloads, then build the report's figures using only those tables.

    Growth and shift-share compare the core class's first and last year by default. With
    ``report_only``, no raw input is read and ``data_dir`` is the directory of the published tables.
    """
    warehouse = Warehouse(spark, output_dir)
    if not report_only:
        build_area_tables = partial(
            build_from_downloads, spark, data_dir, warehouse.root
        )
        run_concurrently(
            spark, build_area_tables, *_optional_builds(warehouse, data_dir)
        )

    sources = PublishedSources(Warehouse(spark, data_dir) if report_only else warehouse)
    year_range = (
        filter_core_class(sources.panel())
        .agg(F.min("grant_year"), F.max("grant_year"))
        .first()
    )
    return publish_report(
        warehouse, sources, start_year, end_year, default_shift_years=tuple(year_range)
    )


def _publish_boundaries(warehouse: Warehouse, data_dir: str) -> Boundaries:
    return Boundaries.of_records(
        read_shapefiles(warehouse.spark, data_dir, warehouse.root)
    )


def _publish_recent_series(
    warehouse: Warehouse, data_dir: str, boundaries: Boundaries
) -> DataFrame | None:
    if not has_tables(warehouse.spark, data_dir, *RECORD_COLUMNS):
        log.warning(
            "Leaving out the recent series, which needs %s", ", ".join(RECORD_COLUMNS)
        )
        return None
    return publish_recent_tables(
        warehouse,
        PatentRecords(warehouse.spark, data_dir, boundaries),
        settings.RECENT_YEARS,
    )


def _publish_map(
    warehouse: Warehouse, data_dir: str, boundaries: Boundaries, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Publish the panels, the full shapes and the map layer derived from both. Returns (shapes, layer)."""
    build_panels = partial(publish_panels, warehouse, data_dir, boundaries.areas)
    shapes, _ = run_concurrently(
        warehouse.spark, partial(publish_area_shapes, warehouse), build_panels
    )
    return shapes, publish_layer(
        warehouse, shapes, read_published_core_panel(warehouse), tolerance
    )


def _optional_builds(
    warehouse: Warehouse, data_dir: str
) -> list[Callable[[], DataFrame]]:
    """Return callables that build the population and category tables, skipping those with missing inputs."""
    spark, builds = warehouse.spark, []
    if not read_downloads(spark, data_dir, "population", required=False).isEmpty():
        builds.append(build_population)
    if has_tables(spark, data_dir, "publications"):
        builds.append(build_category_tables)
    return [partial(build, spark, data_dir, warehouse.root) for build in builds]


def _summarize_stored_rows(
    df: DataFrame, series_name: str, segment_col: str
) -> DataFrame:
    group_keys = (
        lit(series_name).alias("series_name"),
        col(segment_col).alias("segment"),
        "cbsa_geoid",
        "grant_year",
    )
    return df.groupBy(*group_keys).agg(
        F.min("cbsa_name").alias("cbsa_name"),
        count("*").alias("stored_rows"),
        F.sum("patent_count").alias("patent_count"),
    )


JOBS = (
    build_from_downloads,
    map_layer_from_downloads,
    maps_from_warehouse,
    report_from_warehouse,
)
