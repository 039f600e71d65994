"""Read and write the lightweight map layer: simplified shapes as GeoJSON files, plus a centroid table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from inventmap.operators.centroids import compute_centroids
from inventmap.operators.joins import lookup_join
from inventmap.operators.simplify import simplify
from inventmap.runtime import broadcast_if_small, run_concurrently, materialize
from inventmap.sources import geojson
from inventmap.sources.tables import read_folder
from inventmap.sources.warehouse import Warehouse

MAP_LAYER = "map_layer"
MAP_CENTROIDS = "map_centroids"


def publish_layer(
    warehouse: Warehouse, shapes: DataFrame, panel: DataFrame, tolerance: float
) -> DataFrame:
    """Overwrite the layer with the simplified ``shapes`` of the panel's areas; return it as :func:`read_layer` does."""
    panel_geoids = panel.select(col("cbsa_geoid").alias("geoid")).distinct()
    panel_shapes = shapes.select("geoid", "area_name", "polygons").join(
        panel_geoids, "geoid", "semi"
    )
    simplified = materialize(simplify(panel_shapes, tolerance))
    features = _to_geojson(simplified)
    collections = geojson.build_feature_collections(features)
    centroids, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            MAP_CENTROIDS, compute_centroids(simplified).drop("area_km2")
        ),
        lambda: warehouse.write_folder(
            MAP_LAYER, lambda folder: geojson.write_collections(collections, folder)
        ),
    )
    return features.join(centroids, "geoid", "left")


def read_layer(warehouse: Warehouse) -> DataFrame:
    """Return geoid, area_name, geometry_json, lon and lat for every stored shape.

    Raises if the GeoJSON output or the centroid table is absent, or if any file is missing or corrupt,
    because a map with missing areas could easily go unnoticed.
    """
    for name in (MAP_LAYER, MAP_CENTROIDS):
        if not warehouse.exists(name):
            hint = "run map_layer_from_downloads or build_map_layer first"
            raise FileNotFoundError(f"{warehouse.root} has no {name}: {hint}")
    files = read_folder(warehouse.spark, *warehouse.paths(MAP_LAYER)).filter(
        col("file_path").endswith(".geojson")
    )
    features = _to_geojson(geojson.parse_features(files).dropna(subset="feature_no"))
    layer = broadcast_if_small(
        features.withColumn("is_found", lit(True)).join(
            warehouse.read(MAP_CENTROIDS), "geoid", "full"
        )
    )
    if missing_area := layer.filter(col("is_found").isNull()).select("geoid").first():
        raise FileNotFoundError(
            f"The {MAP_LAYER} in {warehouse.root} lacks area {missing_area.geoid}: build it again"
        )
    return layer.drop("is_found")


def with_stored_shapes(df: DataFrame, layer: DataFrame) -> DataFrame:
    """Left join the layer on cbsa_geoid, adding geometry_json, lon, lat and a ``drawn`` flag marking matched rows."""
    shapes = layer.select(
        col("geoid").alias("cbsa_geoid"),
        lit(True).alias("drawn"),
        "geometry_json",
        "lon",
        "lat",
    )
    return lookup_join(df, shapes, ["cbsa_geoid"], "left").fillna({"drawn": False})


def _to_geojson(shapes: DataFrame) -> DataFrame:
    return shapes.select(
        "geoid",
        "area_name",
        geojson.geometry_json(col("polygons")).alias("geometry_json"),
    )
