"""Geometry jobs for areas and locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, size, when

from inventmap.functions.projection import is_valid_coordinate, unproject, project
from inventmap.operators.centroids import compute_centroids
from inventmap.operators.joins import lookup_join
from inventmap.operators.neighbours import morans_i, neighbour_pairs
from inventmap.operators.simplify import TOLERANCE_DEGREES, simplify
from inventmap.operators.spatial_join import explode_areas, with_areas
from inventmap.operators.union import union_shapes
from inventmap.plans.geography.grid import grid_or_shapes
from inventmap.plans.geography.inputs import read_area_shapes, read_boundaries
from inventmap.plans.geography.layer import publish_layer
from inventmap.plans.panel.inputs import read_core_panel, read_panel
from inventmap.runtime import materialize
from inventmap.sources.tables import read_table
from inventmap.sources.warehouse import Warehouse

COMBINED_AREAS = "combined_area_boundaries"


def locate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every location to the areas whose boundaries strictly contain it."""
    area_names = read_boundaries(spark, data_dir).areas.select("geoid", "area_name")
    matched = explode_areas(
        with_areas(
            read_table(spark, data_dir, "locations"), grid_or_shapes(spark, data_dir)
        ),
        "geoid",
    )
    return lookup_join(matched.select("location_id", "geoid"), area_names, ["geoid"])


def project_equal_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every location to equal-area coordinates and back. Invalid coordinates produce nulls."""
    longitude = col("longitude")
    latitude = col("latitude")
    x, y = (
        when(is_valid_coordinate(longitude, latitude), coord)
        for coord in project(longitude, latitude)
    )
    projected = read_table(spark, data_dir, "locations").select(
        "location_id", x.alias("x_m"), y.alias("y_m")
    )
    lon_back, lat_back = unproject(col("x_m"), col("y_m"))
    return projected.withColumns({"lon_back": lon_back, "lat_back": lat_back})


def area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's centroid and size from its full-resolution boundary."""
    return compute_centroids(read_area_shapes(spark, data_dir))


def simplify_boundaries(
    spark: SparkSession, data_dir: str, *, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify all boundaries for web maps, within a tolerance in degrees, keeping every shape valid."""
    return simplify(
        read_area_shapes(spark, data_dir).select("geoid", "polygons"), tolerance
    )


def build_map_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Publish the simplified boundaries of the core class's areas as GeoJSON, along with their centroids."""
    shapes = read_area_shapes(spark, data_dir)
    core_panel = read_core_panel(spark, data_dir)
    return publish_layer(Warehouse(spark, output_dir), shapes, core_panel, tolerance)


def dissolve_combined_areas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each combined area's dissolved boundary, size and centroid so that its totals can be mapped.

    The boundary is the union of the member areas' full-resolution shapes. Enclosed gaps become holes.
    """
    dissolved = materialize(
        union_shapes(read_table(spark, data_dir, "area_boundaries"), "csafp")
    )
    centroids = compute_centroids(
        dissolved.withColumnRenamed("csafp", "geoid")
    ).withColumnRenamed("geoid", "csafp")
    polygon_count = size("polygons").cast("long")
    ring_count = size(flatten("polygons"))
    count_cols = polygon_count.alias("polygon_count"), (
        ring_count - polygon_count
    ).alias("hole_count")
    joined = lookup_join(dissolved, centroids, ["csafp"], "left")
    combined_areas = joined.select(
        *dissolved.columns, *count_cols, "area_km2", "lon", "lat"
    )
    return Warehouse(spark, output_dir).write(COMBINED_AREAS, combined_areas)


def neighbour_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spatial autocorrelation (Moran's I) of patenting across adjacent areas, per class and year."""
    return morans_i(
        read_panel(spark, data_dir), neighbour_pairs(read_area_shapes(spark, data_dir))
    )


JOBS = (
    locate_points,
    project_equal_area,
    area_centroids,
    simplify_boundaries,
    build_map_layer,
    dissolve_combined_areas,
    neighbour_clustering,
)
