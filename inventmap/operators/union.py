"""Distributed polygon union, implemented with joins and aggregations over edges.

Each edge is oriented with its shape's interior on the left. The signed count of edges crossed by a ray from a
point (the winding number) then equals the number of shapes covering that point. The union is the region with a
positive winding number, regardless of which shape each edge came from:

1. Aggregate identical edges into a net ``weight``. Shared borders have opposite directions and cancel out.
2. Split the remaining edges where they cross or touch and re-aggregate, until they meet only at endpoints.
3. Keep the boundary edges, which are those with exactly one covered side.
4. Send only the boundary edges of each output row to a single task, which assembles them into rings.

Edges are joined by grid cell, with a cell size close to the edge length. The work therefore scales with the
edge count, and skewed keys are spread across many tasks. All geometric predicates are exact. The only rounding
is that of intersection points to the nearest doubles.

Points are (y, x) structs in this module, so they sort south to north with ties broken west to east. This acts
as a symbolic perturbation under which no edge is horizontal. An edge runs from its smaller endpoint a to b.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from inventmap.functions.names import quoted
from inventmap.functions.outlines import edge_intersections, build_shape_from_edges
from inventmap.functions.rings import shapes_to_arrow, orientation_sign
from inventmap.operators.boundary_grid import ring_edges
from inventmap.operators.joins import lookup_join, force_shuffle_join
from inventmap.runtime import broadcast_if_small, materialize, materialize_and_count
from inventmap.sources.tables import POLYGONS_SCHEMA

# Rounding an intersection shifts both edges slightly, which may require another split. This converges quickly.
MAX_SPLIT_PASSES = 32

# Upper bound on Earth coordinates, in degrees or metres. Its inverse is a lower bound on survey resolution.
_MAX_COORDINATE = 1e9

# Edges are also assigned to cells within this fraction of a cell, which far exceeds any rounding error.
_CELL_MARGIN = 1e-3

_EDGE_COLUMNS = ["key", "cell_size", "a", "b"]
_CELL_KEYS = ["key", "cell_y", "cell_x"]

_DOUBLE_SIGNED_AREA = """
    aggregate(
        transform(slice(ring, 2, size(ring)), (head, i) ->
            (ring[i].x - ring[0].x) * (head.y - ring[0].y) - (ring[i].y - ring[0].y) * (head.x - ring[0].x)),
        0d,
        (total, term) -> total + term)"""


def union_shapes(shapes: DataFrame, key: str = "geoid") -> DataFrame:
    """Return the number of ``members`` and the union of their ``polygons`` for each ``key``.

    Overlaps are merged, shared borders are dissolved, and enclosed uncovered regions become holes. Parts that
    touch only at points are separate polygons, and no ring touches itself. All input vertices on the boundary
    are preserved, and only intersection points are added.

    Rows with a null key or null polygons are dropped. If all shapes for a key are identical, that shape is returned
    unchanged. Otherwise, open rings are treated as closed and rings with invalid coordinates are dropped.
    """
    members = shapes.select(col(quoted(key)).alias("key"), "polygons").dropna()
    fingerprint = xxhash64("polygons")
    key_stats = members.groupBy("key").agg(
        F.count("*").alias("members"),
        (F.min(fingerprint) == F.max(fingerprint)).alias("are_alike"),
    )
    key_stats = broadcast_if_small(key_stats)
    deduplicated = lookup_join(
        members, key_stats.filter("are_alike"), ["key"], "semi"
    ).dropDuplicates(["key"])
    to_merge = lookup_join(members, key_stats.filter("NOT are_alike"), ["key"], "semi")

    outline = _boundary_edges(_split_at_intersections(_weighted_edges(to_merge)))
    merged = outline.groupBy("key").applyInArrow(
        _trace_polygons, f"key {members.dtypes[0][1]}, polygons {POLYGONS_SCHEMA}"
    )
    unions = lookup_join(deduplicated.unionByName(merged), key_stats, ["key"])
    return unions.select(col("key").alias(key), "members", "polygons")


def _weighted_edges(members: DataFrame) -> DataFrame:
    """Return edges with nonzero net weight. Cell size is twice the key's mean edge extent, so few edges span many cells."""
    rings = members.select("key", explode("polygons").alias("rings"))
    rings = rings.selectExpr("key", "posexplode(rings) AS (ring_no, ring)")
    valid_rings = rings.filter(
        f"size(ring) > 2 AND forall(ring, v -> abs(v.x) + abs(v.y) < {_MAX_COORDINATE}d)"
    )
    closed_rings = valid_rings.selectExpr(
        "key",
        f"bigint(sign({_DOUBLE_SIGNED_AREA})) * if(ring_no = 0, 1, -1) AS weight",
        "transform(array_append(ring, ring[0]), v -> struct(v.y AS y, v.x AS x)) AS ring",
    )
    edges = materialize(_sum_edge_weights(ring_edges(closed_rings)))
    extent = greatest(col("b.y") - col("a.y"), F.abs(col("b.x") - col("a.x")))
    max_abs_coord = F.max(greatest(lit(1.0), *map(F.abs, ("a.x", "a.y", "b.x", "b.y"))))
    # Average as decimals so that the cell size is deterministic across recomputations.
    cell_size = greatest(
        2 * avg(extent.cast("decimal(22,12)")).cast("double"),
        max_abs_coord / _MAX_COORDINATE,
    )
    return lookup_join(
        edges, edges.groupBy("key").agg(cell_size.alias("cell_size")), ["key"]
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    """Aggregate duplicate edges into a net weight (northward minus southward), dropping those that cancel."""
    a = col("a")
    b = col("b")
    weight = col("weight")
    group_keys = [
        *edges.drop("a", "b", "weight").columns,
        least(a, b).alias("a"),
        greatest(a, b).alias("b"),
    ]
    net_weight = F.sum(when(a < b, weight).otherwise(-weight)).alias("weight")
    return edges.filter(a != b).groupBy(*group_keys).agg(net_weight).filter(weight != 0)


def _cell_index(coordinate: str) -> Column:
    return floor(col(coordinate) / col("cell_size"))


def _explode_cell_rows(edges: DataFrame) -> DataFrame:
    """Explode each edge into the grid rows it spans, with the first and last cell it may touch in each."""
    cell_y = col("cell_y")
    cell_size = col("cell_size")

    def edge_fraction_below(grid_y: Column) -> Column:
        return try_divide(grid_y * cell_size - col("a.y"), col("b.y") - col("a.y"))

    # Both fractions are null for a horizontal edge, so they default to 0 and 1 and span the whole edge.
    t_enter = greatest(edge_fraction_below(cell_y - _CELL_MARGIN), lit(0.0))
    t_exit = least(edge_fraction_below(cell_y + 1 + _CELL_MARGIN), lit(1.0))
    x_bounds = [
        (col("a.x") + t * (col("b.x") - col("a.x"))) / cell_size
        for t in (t_enter, t_exit)
    ]
    return edges.withColumn(
        "cell_y", explode(sequence(_cell_index("a.y"), _cell_index("b.y")))
    ).withColumns(
        {
            "first_x": floor(least(*x_bounds) - _CELL_MARGIN),
            "last_x": floor(greatest(*x_bounds) + _CELL_MARGIN),
        }
    )


def _explode_cells(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per grid cell it may touch."""
    cell_x = explode(sequence("first_x", "last_x")).alias("cell_x")
    return _explode_cell_rows(edges).select(*_EDGE_COLUMNS, "weight", "cell_y", cell_x)


def _join_edges_by_cell(cell_edges: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each of ``cell_edges`` to every edge (c, d, other_weight) in the same cell, including itself."""
    other_edges = _explode_cells(edges).selectExpr(
        *_CELL_KEYS, "a AS c", "b AS d", "weight AS other_weight"
    )
    return lookup_join(force_shuffle_join(cell_edges), other_edges, _CELL_KEYS)


def _split_at_intersections(edges: DataFrame) -> DataFrame:
    """Split edges until they meet only at endpoints, preserving the covered region.

    An edge is replaced by adding a ring through its split points, whose closing edge cancels the original.
    """
    projection = "(cut.x - a.x) * (b.x - a.x) + (cut.y - a.y) * (b.y - a.y)"
    sorted_points = f"array_sort(transform(cuts, cut -> struct({projection} AS along, cut AS cut))).cut"
    for _ in range(MAX_SPLIT_PASSES):
        edges_to_split, count = materialize_and_count(_find_split_points(edges))
        if not count:
            return edges
        rings = edges_to_split.withColumn(
            "ring", expr(f"concat(array(a), {sorted_points}, array(b, a))")
        )
        edges = materialize(
            _sum_edge_weights(
                edges.unionByName(ring_edges(rings.drop("a", "b", "cuts")))
            )
        )
    raise ArithmeticError(f"Edges still cross after being cut {MAX_SPLIT_PASSES} times")


def _find_split_points(edges: DataFrame) -> DataFrame:
    """Return the edges that other edges cross or end on, with those split points in ``cuts``.

    When two edges intersect, one starts within the other's y range. Pairs are generated in that order only.
    """
    boxes_intersect = "least(a.x, b.x) <= greatest(c.x, d.x) AND least(c.x, d.x) <= greatest(a.x, b.x)"
    pairs = _join_edges_by_cell(_explode_cells(edges), edges).filter(
        f"c <= a AND a < d AND (a != c OR b < d) AND {boxes_intersect}"
    )
    both_orders = (
        "stack(2, a, b, weight, c, d, c, d, other_weight, a, b) AS (a, b, weight, c, d)"
    )
    a, b, c, d = map(col, "abcd")
    endpoints_on_edge = (
        when((a < end) & (end < b) & (_orientation(a, b, end) == 0), end)
        for end in (c, d)
    )
    points = explode_outer(
        array(_intersection_point(a, b, c, d), *endpoints_on_edge)
    ).alias("cut")
    splits = (
        pairs.selectExpr("key", "cell_size", both_orders)
        .select(*_EDGE_COLUMNS, "weight", points)
        .dropna(subset="cut")
    )
    return splits.groupBy(*_EDGE_COLUMNS, "weight").agg(
        collect_set("cut").alias("cuts")
    )


def _with_winding_numbers(edges: DataFrame) -> DataFrame:
    """Add ``cover``, the winding number right of each edge: the total weight crossed by an eastward ray from its start.

    Only edges in the start point's cell are tested directly. Because rings are closed, the weight crossing the ray
    further east equals the weight entering that region south of the ray. It enters either from the grid row below,
    computed as one running total per row, or at the endpoints of the tested edges.
    """
    a, b, c, d = map(col, "abcd")

    def endpoint_correction(end: str) -> Column:
        is_further_east = (_cell_index(f"{end}.y") == col("cell_y")) & (
            _cell_index(f"{end}.x") > col("cell_x")
        )
        return (is_further_east & (col(end) <= a)).cast("int")

    start_cells = edges.withColumns(
        {"cell_y": _cell_index("a.y"), "cell_x": _cell_index("a.x")}
    )
    may_cross = (c <= a) & (a < d) & (greatest("c.x", "d.x") >= a["x"])
    correction = endpoint_correction("d") - endpoint_correction("c")
    pairs = _join_edges_by_cell(start_cells, edges).filter(
        may_cross | (correction != 0)
    )
    is_crossed = may_cross & (_orientation(c, d, when(a == c, b).otherwise(a)) > 0)
    crossings = pairs.withColumn(
        "crossed", col("other_weight") * (is_crossed.cast("int") + correction)
    )
    local_crossings = crossings.groupBy(*start_cells.columns).agg(
        F.sum("crossed").alias("crossed")
    )

    incoming_edges = (
        _explode_cell_rows(edges)
        .filter(_cell_index("a.y") < col("cell_y"))
        .withColumnRenamed("first_x", "cell_x")
    )
    inflows = (
        incoming_edges.groupBy(*_CELL_KEYS)
        .agg(F.sum("weight").alias("inflow"))
        .filter("inflow != 0")
    )
    grid_row_window = Window.partitionBy("key", "cell_y").orderBy(desc("cell_x"))
    cumulative_inflow = F.sum("inflow").over(
        grid_row_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    combined = local_crossings.unionByName(inflows, allowMissingColumns=True)
    winding_number = col("crossed") + coalesce(cumulative_inflow, lit(0))
    return combined.select(
        *_EDGE_COLUMNS, "weight", winding_number.alias("cover")
    ).dropna(subset="cover")


def _boundary_edges(edges: DataFrame) -> DataFrame:
    """Return edges covered on exactly one side, directed from ``tail`` to ``head`` with that side on the left."""
    a, b = col("a"), col("b")
    right_covered = col("cover") > 0
    left_covered = col("cover") + col("weight") > 0
    return (
        _with_winding_numbers(edges)
        .filter(left_covered != right_covered)
        .select(
            "key",
            when(left_covered, a).otherwise(b).alias("tail"),
            when(left_covered, b).otherwise(a).alias("head"),
        )
    )


def _orientation(tail: Column, head: Column, point: Column) -> Column:
    """Return 1 if the point is left of the line, -1 if it is right of it, and 0 only if it is exactly collinear."""

    @arrow_udf("int")
    def orientation_udf(a: pa.Array, b: pa.Array, c: pa.Array) -> pa.Array:
        return pa.array(orientation_sign(*map(_coordinates, (a, b, c))))

    return orientation_udf(tail, head, point)


def _intersection_point(*endpoints: Column) -> Column:
    """Return the intersection point of two edges, or null if they do not cross."""

    @arrow_udf("struct<y:double,x:double>")
    def intersection_udf(
        a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array
    ) -> pa.Array:
        x, y = edge_intersections(*map(_coordinates, (a, b, c, d))).T
        return pa.StructArray.from_arrays(
            [pa.array(y), pa.array(x)], ["y", "x"], mask=pa.array(np.isnan(x))
        )

    return intersection_udf(*endpoints)


def _trace_polygons(outline: pa.Table) -> pa.Table:
    shape = build_shape_from_edges(
        *(_coordinates(outline[end].combine_chunks()) for end in ("tail", "head"))
    )
    return pa.table({"key": outline["key"][:1], "polygons": shapes_to_arrow([shape])})


def _coordinates(points: pa.StructArray) -> np.ndarray:
    return np.column_stack(
        [points.field(axis).to_numpy(zero_copy_only=False) for axis in "xy"]
    )
