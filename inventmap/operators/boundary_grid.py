"""A hierarchical grid index for point-in-polygon tests that use only the edges in the point's cell.

The test is ray casting: a point is inside a shape if an eastward ray crosses the boundary an odd number of times.

* Edges west of the cell cannot cross the ray.
* Edges east of the cell form chains. A chain crosses the ray an odd number of times if and only if exactly
  one of its endpoints is north of the point. Those endpoints belong to the edges that exit the cell's grid
  column to the east, so counting the endpoints north of the point gives the crossing parity of all chains.
* For edges that exit the grid column north of the cell, that count is constant across the cell.

Interior cells therefore store no edges, however detailed the boundary is. Cells on a detailed boundary are
subdivided recursively until each contains only a few edges.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from inventmap.runtime import materialize_and_count, spread

CELL_DEGREES = 0.125

# Child cells per axis. A power of two keeps child boundaries exactly aligned with the parent's.
SUBDIVISIONS = 4

# Cells at this level are about a centimetre wide and are not subdivided.
MAX_DEPTH = 10

# Up to this many edges, testing them all is cheaper than looking up a child cell.
MAX_LEAF_EDGES = 32

CELL = ["cell_x", "cell_y"]

# Edges are oriented from the southern endpoint (x1, y1) to the northern endpoint (x2, y2).
_EAST_ENDPOINT_Y = "if(x1 <= x2, y2, y1)"
_EDGE_STRUCT = f"struct(x1, y1, x2, y2, if(cell_x < east, {_EAST_ENDPOINT_Y}, double('-inf')) AS chain_end_y)"


@dataclass(frozen=True)
class BoundaryGrid:
    """A materialized table of ``cells``, with cell_level ranging from 0 (``cell_degrees`` wide) to ``depth``.

    If ``is_divided`` is set, lookups continue at the next level. Leaf cells have a ``cell_areas`` entry per
    overlapping shape: its geoid, its ``edges`` in the cell, and the ``ends_north`` count for all other edges.
    """

    cells: DataFrame
    cell_degrees: float
    depth: int


def build_grid(
    boundaries: DataFrame,
    cell_degrees: float = CELL_DEGREES,
    max_edges: int = MAX_LEAF_EDGES,
) -> BoundaryGrid:
    """Index geoids and their polygons, subdividing until no cell has more than ``max_edges`` short edges.

    An edge is short if it would fit in one child cell. Longer edges do not trigger subdivision, since they
    would only be replicated across children. An area may span several rows, even overlapping ones, if a
    ``part`` column distinguishes them.
    """
    levels = []
    cells = _coarsest_cells(boundaries, cell_degrees)
    while True:
        child_degrees = cell_degrees / SUBDIVISIONS ** (len(levels) + 1)
        short_edges = f"filter(flatten(cell_areas.edges), e -> greatest(abs(e.x2 - e.x1), e.y2 - e.y1) < {child_degrees}d)"
        is_divided = expr(f"size({short_edges}) > {max_edges}") & lit(
            len(levels) < MAX_DEPTH
        )
        flagged = cells.withColumns(
            {"cell_level": lit(len(levels)), "is_divided": is_divided}
        )
        materialized, num_divided = materialize_and_count(flagged, col("is_divided"))
        levels.append(
            materialized.withColumn(
                "cell_areas", when(~col("is_divided"), col("cell_areas"))
            )
        )
        if not num_divided:
            return BoundaryGrid(
                reduce(DataFrame.union, levels), cell_degrees, len(levels) - 1
            )
        cells = _subdivide_cells(materialized.filter("is_divided"), child_degrees)


def ring_edges(rings: DataFrame) -> DataFrame:
    """Explode the ``ring`` column into one row per edge, from vertex ``a`` to vertex ``b``."""
    edges = "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))) AS (a, b)"
    return rings.selectExpr("*", edges).drop("ring")


def _coarsest_cells(boundaries: DataFrame, degrees: float) -> DataFrame:
    shape_keys = [
        column for column in ("geoid", "part") if column in boundaries.columns
    ]
    rings = boundaries.selectExpr(
        *shape_keys, "explode(flatten(polygons)) AS ring"
    ).selectExpr("*", f"floor(array_min(ring.y) / {degrees}d) AS ring_south")
    edges = ring_edges(rings).selectExpr(
        *shape_keys,
        "ring_south",
        "if(a.y <= b.y, a.x, b.x) AS x1",
        "least(a.y, b.y) AS y1",
        "if(a.y <= b.y, b.x, a.x) AS x2",
        "greatest(a.y, b.y) AS y2",
    )
    column_edges = edges.selectExpr("*", *_cell_range_exprs(degrees)).selectExpr(
        "*", "explode(sequence(west, east)) AS cell_x"
    )
    # An edge that exits a grid column to the east is also counted, but not stored, in the cells south of it.
    cell_edges = column_edges.selectExpr(
        "*", "explode(sequence(if(cell_x < east, ring_south, south), north)) AS cell_y"
    )
    entry_exprs = (
        f"if(cell_y >= south, {_EDGE_STRUCT}, NULL) AS edge",
        "cell_y < south AS counts",
    )
    return _aggregate_cell_entries(
        cell_edges.selectExpr(*CELL, *shape_keys, *entry_exprs)
    )


def _subdivide_cells(cells: DataFrame, degrees: float) -> DataFrame:
    """Derive the next level of cells from their parents, without rereading the shapes.

    A child must give the same crossing parity as its parent for a point just below the child's northern side.
    It inherits the parent's ends_north and each edge's term for that point, minus the terms it evaluates itself.
    """
    areas = cells.selectExpr(*CELL, "posexplode(cell_areas) AS (part, area)").select(
        *CELL, "part", "area.*"
    )
    # A null sentinel edge carries the parent's count, even for a shape that covers the whole cell.
    edges = areas.selectExpr(
        *CELL, "geoid", "part", "ends_north", "inline(array_append(edges, NULL))"
    )
    child_edges = edges.selectExpr("*", *_cell_range_exprs(degrees))
    for axis in CELL:
        child_edges = child_edges.withColumn(
            axis,
            explode(
                sequence(col(axis) * SUBDIVISIONS, (col(axis) + 1) * SUBDIVISIONS - 1)
            ),
        )

    overlaps_cell = "cell_x BETWEEN west AND east AND cell_y BETWEEN south AND north"
    parent_end_north = f"floor(chain_end_y / {degrees}d) > cell_y"
    crosses_outside = "cell_x < west AND south <= cell_y AND cell_y < north"
    child_end_north = f"{overlaps_cell} AND cell_x < east AND floor({_EAST_ENDPOINT_Y} / {degrees}d) > cell_y"
    flips_parity = f"if(x1 IS NULL, ends_north % 2 = 1, ({parent_end_north}) != ({crosses_outside} OR {child_end_north}))"
    entry_exprs = (
        f"if({overlaps_cell}, {_EDGE_STRUCT}, NULL) AS edge",
        f"{flips_parity} AS counts",
    )
    return _aggregate_cell_entries(
        child_edges.selectExpr(*CELL, "geoid", "part", *entry_exprs).filter(
            "edge IS NOT NULL OR counts"
        )
    )


def _cell_range_exprs(degrees: float) -> list[str]:
    """Return SQL expressions for the range of cells covered by an edge's bounding box."""
    bounds = {
        "west": "least(x1, x2)",
        "east": "greatest(x1, x2)",
        "south": "y1",
        "north": "y2",
    }
    return [f"floor({bound} / {degrees}d) AS {name}" for name, bound in bounds.items()]


def _aggregate_cell_entries(entries: DataFrame) -> DataFrame:
    """Aggregate to one row per cell. Each entry stores an ``edge``, adds to ends_north via ``counts``, or both."""
    return (
        spread(entries, *CELL)
        .groupBy(*entries.drop("edge", "counts").columns)
        .agg(
            expr("collect_list(edge) AS edges"), expr("count_if(counts) AS ends_north")
        )
        .filter("size(edges) > 0 OR ends_north % 2 = 1")
        .groupBy(*CELL)
        .agg(expr("collect_list(struct(geoid, ends_north, edges)) AS cell_areas"))
    )
