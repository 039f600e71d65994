"""Point-in-polygon as an equi-join on the cells of a :mod:`boundary_grid`, entirely in the JVM."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, floor, lit

from inventmap.operators.boundary_grid import (
    CELL,
    CELL_DEGREES,
    MAX_LEAF_EDGES,
    SUBDIVISIONS,
    BoundaryGrid,
    build_grid,
)
from inventmap.operators.joins import lookup_join
from inventmap.runtime import (
    broadcast_if_small,
    broadcast_stored_if_small,
    scanned_bytes,
)

# Subdividing cells costs one Spark job per level. For a single join, this pays off once the size of the points
# in bytes times a cell's edge count exceeds this threshold.
_SUBDIVISION_THRESHOLD = 1 << 34

_CELL_KEY = ["cell_level", *CELL]

# Edges run from south (x1, y1) to north (x2, y2). The cross product is positive for points west of the edge.
_CROSS_PRODUCT = "((edge.x2 - edge.x1) * (latitude - edge.y1) - (edge.y2 - edge.y1) * (longitude - edge.x1))"

# Null for a point on the edge. The null propagates to the crossing count, so the point is treated as outside.
_CROSSES_RAY = f"""
    CASE
        WHEN latitude < edge.y1 OR latitude > edge.y2 THEN false
        WHEN {_CROSS_PRODUCT} = 0 AND longitude >= least(edge.x1, edge.x2) AND longitude <= greatest(edge.x1, edge.x2) THEN NULL
        ELSE latitude < edge.y2 AND {_CROSS_PRODUCT} > 0
    END"""

_CONTAINING_AREAS = f"""
    filter(cell_areas, area -> aggregate(
        area.edges,
        area.ends_north,
        (crossings, edge) -> crossings + bigint(({_CROSSES_RAY}) != (edge.chain_end_y > latitude))
    ) % 2 = 1)"""


def with_areas(
    points_df: DataFrame,
    boundaries: DataFrame | BoundaryGrid,
    cell_degrees: float = CELL_DEGREES,
) -> DataFrame:
    """Add ``geoids``: the sorted keys of the areas that strictly contain each longitude and latitude.

    ``boundaries`` is a grid, or the shapes to build one from. Points on a boundary or in a hole are outside.
    Returns exactly one row per input row, with an empty array for unmatched points.
    """
    grid = boundaries
    if not isinstance(grid, BoundaryGrid):
        grid = build_grid(
            boundaries,
            cell_degrees,
            max(
                _SUBDIVISION_THRESHOLD // (scanned_bytes(points_df) + 1), MAX_LEAF_EDGES
            ),
        )
    matched_geoids_sql = f"sort_array(array_distinct({_CONTAINING_AREAS}.geoid))"
    geoids_sql = f"if(cell_areas IS NULL OR isnan(longitude + latitude), array(), {matched_geoids_sql})"
    return (
        with_cells(points_df, grid)
        .withColumn("geoids", expr(geoids_sql))
        .drop(*_CELL_KEY, "cell_areas")
    )


def with_cells(points_df: DataFrame, grid: BoundaryGrid) -> DataFrame:
    """Add the key and ``cell_areas`` of each point's leaf cell. ``cell_areas`` is null for cells outside all areas.

    Each point's level is resolved against the small set of subdivided cell keys; edges are attached only in the
    final join. The points are not shuffled unless the grid is too large to broadcast.
    """
    cell_degrees = lit(grid.cell_degrees) / F.pow(lit(SUBDIVISIONS), "cell_level")
    cell_cols = {
        axis: floor(col(coord_col) / cell_degrees)
        for axis, coord_col in zip(CELL, ("longitude", "latitude"))
    }
    indexed_df = points_df.withColumn("cell_level", lit(0)).withColumns(cell_cols)
    if grid.depth:
        subdivided_df = broadcast_if_small(
            grid.cells.filter("is_divided").select(*_CELL_KEY, "is_divided")
        )
        next_level = col("cell_level") + col("is_divided").isNotNull().cast("int")
        for _ in range(grid.depth):
            next_level_df = lookup_join(
                indexed_df, subdivided_df, _CELL_KEY, "left"
            ).withColumn("cell_level", next_level)
            indexed_df = next_level_df.drop("is_divided").withColumns(cell_cols)
    return lookup_join(
        indexed_df,
        broadcast_stored_if_small(grid.cells.drop("is_divided")),
        _CELL_KEY,
        "left",
    )


def explode_areas(df: DataFrame, output_col: str = "cbsa_geoid") -> DataFrame:
    """Explode ``geoids`` into one row per area."""
    # With a plain explode, Spark would infer a filter on the array and evaluate the point-in-polygon test twice.
    return (
        df.withColumn(output_col, explode_outer("geoids"))
        .dropna(subset=output_col)
        .drop("geoids")
    )
