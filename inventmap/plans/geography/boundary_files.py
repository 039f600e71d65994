"""Load boundaries from downloaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inventmap.plans.geography.inputs import SHAPEFILE_BOUNDARIES
from inventmap.runtime import run_concurrently, materialize
from inventmap.sources import geojson
from inventmap.sources.shapefiles import decode_shapefiles
from inventmap.sources.tables import read_downloads
from inventmap.sources.warehouse import Warehouse

UNREADABLE_SHAPEFILES = "unreadable_shapefiles"
UNREADABLE_LAYERS = "unreadable_layers"


def read_shapefiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the shapefiles under boundaries/ as a boundary table, and write read errors to a separate table."""
    warehouse = Warehouse(spark, output_dir)
    records, errors = decode_shapefiles(read_downloads(spark, data_dir, "boundaries"))
    boundaries, _ = run_concurrently(
        spark,
        lambda: warehouse.write(SHAPEFILE_BOUNDARIES, records),
        lambda: warehouse.write(UNREADABLE_SHAPEFILES, errors),
    )
    return boundaries


def read_geojson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the GeoJSON files under layers/ as a boundary table, and publish the paths of unreadable files."""
    files = read_downloads(spark, data_dir, "layers").filter(
        col("file_path").endswith(".geojson")
    )
    features = materialize(geojson.parse_features(files))
    unreadable_files = features.filter(col("feature_no").isNull()).select("file_path")
    Warehouse(spark, output_dir).write(UNREADABLE_LAYERS, unreadable_files)
    return features.dropna(subset="feature_no")


JOBS = (read_shapefiles, read_geojson)
