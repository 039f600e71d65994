"""Readers for area boundaries. They prefer the input table and fall back to published shapefile data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, collect_set, max_by, struct

from inventmap.operators.joins import lookup_join
from inventmap.operators.union import union_shapes
from inventmap.sources.tables import has_tables, input_fingerprint, read_table
from inventmap.sources.warehouse import Warehouse

SHAPEFILE_BOUNDARIES = "shapefile_boundaries"
AREA_SHAPES = "area_shapes"

_SHAPE_COLUMNS = ("geoid", "area_name", "polygons")


@dataclass(frozen=True)
class Boundaries:
    """``areas`` has one row per geoid for crosswalk and name lookups; ``shapes`` is the spatial join input."""

    areas: DataFrame
    shapes: DataFrame

    @classmethod
    def of_records(cls, records: DataFrame) -> "Boundaries":
        """Group shapefile records into one area per geoid, taking the area name from the last record."""
        position = struct("file_path", "record_no")
        areas = records.groupBy("geoid").agg(
            max_by("area_name", position).alias("area_name"),
            collect_set("area_name").alias("aliases"),
            bool_or(col("polygons").isNotNull()).alias("has_shape"),
        )
        return cls(areas, records.select("geoid", position.alias("part"), "polygons"))

    def united(self) -> DataFrame:
        """Return geoid, area_name, the shape_records count and the dissolved polygons for each area with geometry."""
        dissolved = lookup_join(
            union_shapes(self.shapes),
            self.areas.select("geoid", "area_name"),
            ["geoid"],
        )
        return dissolved.select(
            "geoid", "area_name", col("members").alias("shape_records"), "polygons"
        )


def read_boundaries(spark: SparkSession, data_dir: str) -> Boundaries:
    """Read area_boundaries, falling back to the shapefile records or area shapes published in ``data_dir``."""
    warehouse = Warehouse(spark, data_dir)
    has_input_table = has_tables(spark, data_dir, "area_boundaries")
    if not has_input_table and warehouse.exists(SHAPEFILE_BOUNDARIES):
        return Boundaries.of_records(warehouse.read(SHAPEFILE_BOUNDARIES))
    use_published = not has_input_table and warehouse.exists(AREA_SHAPES)
    table = (
        warehouse.read(AREA_SHAPES)
        if use_published
        else read_table(spark, data_dir, "area_boundaries")
    )
    return Boundaries(table, table)


def read_area_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geoid, area_name and one valid shape for each area from :func:`read_boundaries` that has geometry.

    Shapefile records are dissolved on read unless the published shapes were built from their current version.
    """
    warehouse = Warehouse(spark, data_dir)
    boundaries = read_boundaries(spark, data_dir)
    if "part" not in boundaries.shapes.columns:
        return boundaries.shapes.select(*_SHAPE_COLUMNS)
    is_current = warehouse.version(AREA_SHAPES).notes == _shapefile_version(warehouse)
    return (warehouse.read(AREA_SHAPES) if is_current else boundaries.united()).select(
        *_SHAPE_COLUMNS
    )


def publish_area_shapes(warehouse: Warehouse) -> DataFrame:
    """Dissolve the warehouse's shapefile records with :meth:`Boundaries.united` and publish the result."""
    metadata = _shapefile_version(warehouse)
    shapes = Boundaries.of_records(warehouse.read(SHAPEFILE_BOUNDARIES)).united()
    return warehouse.write(AREA_SHAPES, shapes, notes=metadata)


def has_boundaries(spark: SparkSession, data_dir: str) -> bool:
    """Return whether any source table for :func:`read_boundaries` exists."""
    published_exists = map(
        Warehouse(spark, data_dir).exists, (SHAPEFILE_BOUNDARIES, AREA_SHAPES)
    )
    return has_tables(spark, data_dir, "area_boundaries") or any(published_exists)


def boundary_version(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint that changes whenever the source of :func:`read_boundaries` changes."""
    warehouse = Warehouse(spark, data_dir)
    published_folders = (
        warehouse.version(SHAPEFILE_BOUNDARIES).folders
        or warehouse.version(AREA_SHAPES).folders
    )
    return f"{input_fingerprint(spark, data_dir, 'area_boundaries')}, published {published_folders}"


def _shapefile_version(warehouse: Warehouse) -> dict:
    return {SHAPEFILE_BOUNDARIES: warehouse.version(SHAPEFILE_BOUNDARIES).number}
