"""Read and write GeoJSON feature collections of areas with GEOID and NAME properties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    from_json,
    get,
    inline,
    is_valid_utf8,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from inventmap.functions.json import parse_strict_json
from inventmap.runtime import repartition_file_chunks, spread
from inventmap.sources.csv_files import decode_text
from inventmap.sources.files import FileSystem

# Coordinates are first read as a string because their nesting depth depends on the geometry type.
_COLLECTION_SCHEMA = """struct<features:array<struct<
    properties:struct<GEOID:string,NAME:string>, geometry:struct<type:string,coordinates:string>>>>"""

BYTES_PER_COLLECTION = 16 << 20


def parse_features(files: DataFrame) -> DataFrame:
    """Return one row per feature: file_path, feature_no (one-based), geoid, area_name and polygons.

    A file that cannot be fully parsed produces a single row with a null feature_no. One task validates each
    file and splits it into features, leaving the coordinates as strings. The features are then repartitioned
    so that their geometries are parsed in parallel.
    """
    content = col("file_bytes")
    features = parse_strict_json(
        when(is_valid_utf8(content), decode_text(content)), _COLLECTION_SCHEMA
    )["features"]
    numbered = transform(
        features,
        lambda feature, i: struct((i + 1).alias("no"), feature.alias("feature")),
    )
    exploded = spread(files).select(
        "file_path", inline(coalesce(numbered, array(lit(None))))
    )
    return repartition_file_chunks(exploded).select(
        "file_path",
        col("no").alias("feature_no"),
        col("feature.properties.GEOID").alias("geoid"),
        col("feature.properties.NAME").alias("area_name"),
        _parse_polygons(col("feature.geometry")).alias("polygons"),
    )


def _parse_polygons(geometry: Column) -> Column:
    geometry_type = geometry["type"]
    coordinates = geometry["coordinates"]
    as_multipolygon = when(geometry_type == "MultiPolygon", coordinates).when(
        geometry_type == "Polygon", concat(lit("["), coordinates, lit("]"))
    )
    return _map_vertices(
        from_json(as_multipolygon, "array<array<array<array<double>>>>"),
        lambda position: struct(
            get(position, 0).alias("x"), get(position, 1).alias("y")
        ),
    )


def _map_vertices(polygons: Column, convert) -> Column:
    return transform(
        polygons, lambda rings: transform(rings, lambda ring: transform(ring, convert))
    )


def geometry_json(polygons: Column) -> Column:
    """Serialize a shape as a GeoJSON Polygon if it has exactly one part, or as a MultiPolygon otherwise."""
    positions = _map_vertices(polygons, lambda vertex: array(vertex["x"], vertex["y"]))

    def to_geojson(geometry_type: str, coordinates: Column) -> Column:
        return to_json(
            struct(lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
        )

    polygon_json = to_geojson("Polygon", get(positions, 0))
    return when(size(polygons) == 1, polygon_json).otherwise(
        to_geojson("MultiPolygon", coalesce(positions, array()))
    )


def build_feature_collections(
    areas: DataFrame, bytes_per_collection: int = BYTES_PER_COLLECTION
) -> DataFrame:
    """Group areas (geoid, area_name, geometry_json) into as many FeatureCollection documents as their size requires."""
    properties = to_json(
        struct(col("geoid").alias("GEOID"), col("area_name").alias("NAME"))
    )
    feature = format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}', properties, "geometry_json"
    )
    num_collections = areas.agg(
        ceil(F.sum(octet_length("geometry_json")) / bytes_per_collection)
    ).scalar()
    bucketed = areas.select(
        pmod(xxhash64("geoid"), num_collections).alias("collection"),
        feature.alias("feature"),
    )
    features = array_join(sort_array(collect_list("feature")), ",")
    document = format_string('{"type":"FeatureCollection","features":[%s]}', features)
    return (
        bucketed.groupBy("collection")
        .agg(document.alias("document"))
        .select("document")
    )


def write_collections(collections: DataFrame, output_dir: str) -> None:
    """Write each document from :func:`build_feature_collections` as a .geojson file. ``output_dir`` must not exist."""
    collections.write.option("maxRecordsPerFile", 1).text(output_dir)
    fs = FileSystem(collections.sparkSession, output_dir)
    for name in fs.names(output_dir):
        if name.endswith(".txt") and fs.size(f"{output_dir}/{name}"):
            fs.rename(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.geojson",
            )
