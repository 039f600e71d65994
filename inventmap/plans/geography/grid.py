"""Spatial join grid index, persisted once per boundary version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, size

from inventmap.operators.boundary_grid import (
    CELL,
    CELL_DEGREES,
    MAX_LEAF_EDGES,
    BoundaryGrid,
    build_grid,
)
from inventmap.plans.geography.inputs import boundary_version, read_boundaries
from inventmap.plans.prepared import INPUTS, is_current, get_prepared_warehouse
from inventmap.sources.warehouse import Warehouse

BOUNDARY_GRID = "boundary_grid"


def build_boundary_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cell_degrees: float = CELL_DEGREES,
    max_edges: int = MAX_LEAF_EDGES,
) -> DataFrame:
    """Publish the point-in-polygon grid index and return its leaf cells with their shape and edge counts.

    Cells on detailed borders are subdivided until none has more than ``max_edges`` short edges. Jobs that
    find this grid among their prepared tables reuse it until the boundaries change.
    """
    version = boundary_version(spark, data_dir)
    grid = build_grid(read_boundaries(spark, data_dir).shapes, cell_degrees, max_edges)
    metadata = {INPUTS: version, "cell_degrees": grid.cell_degrees, "depth": grid.depth}
    cells = Warehouse(spark, output_dir).write(
        BOUNDARY_GRID, grid.cells, notes=metadata
    )
    count_cols = size("cell_areas").alias("shapes"), size(
        flatten("cell_areas.edges")
    ).alias("edges")
    return cells.filter(~col("is_divided")).select("cell_level", *CELL, *count_cols)


def grid_or_shapes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> BoundaryGrid | DataFrame:
    """Return the prepared spatial join grid if it is up to date, otherwise the boundary shapes in ``data_dir``."""
    warehouse = warehouse or get_prepared_warehouse(spark, data_dir)
    if not has_current_grid(warehouse, data_dir):
        return read_boundaries(spark, data_dir).shapes
    metadata = warehouse.version(BOUNDARY_GRID).notes
    return BoundaryGrid(
        warehouse.read(BOUNDARY_GRID), metadata["cell_degrees"], metadata["depth"]
    )


def has_current_grid(warehouse: Warehouse, data_dir: str) -> bool:
    """Return whether the warehouse has a grid built from the current boundaries in ``data_dir``."""
    return is_current(
        warehouse, BOUNDARY_GRID, lambda: boundary_version(warehouse.spark, data_dir)
    )


JOBS = (build_boundary_grid,)
