"""Collaboration links between areas, co-inventor networks and inventor density hotspots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    min_by,
    posexplode,
    size,
)

from inventmap.functions.projection import is_valid_coordinate
from inventmap.operators.attribution import domestic_points
from inventmap.operators.components import connected_components
from inventmap.operators.joins import lookup_join
from inventmap.runtime import materialize

# Edges are undirected, so only four of a cell's eight neighbours are needed.
_NEIGHBOUR_OFFSETS = ((1, -1), (1, 0), (1, 1), (0, 1))


def area_combinations(area_sets: DataFrame, group_col: str) -> DataFrame:
    """Count ``patents`` per group and distinct list of GEOIDs."""
    return area_sets.groupBy(group_col, "geoids").agg(count("*").alias("patents"))


def area_links(combinations: DataFrame, group_col: str) -> DataFrame:
    """Count ``shared_patents`` per group for each area pair with geoid_a < geoid_b.

    Pairs are generated from distinct area combinations rather than inventors or patents, so large teams and
    frequent combinations add no work, and no combination explodes into more rows than the result has.
    """
    exploded = combinations.select(
        "*", posexplode("geoids").alias("position", "geoid_a")
    )
    remaining_geoids = F.slice("geoids", col("position") + 2, size("geoids"))
    pairs = exploded.select(
        group_col, "geoid_a", explode(remaining_geoids).alias("geoid_b"), "patents"
    )
    return pairs.groupBy(group_col, "geoid_a", "geoid_b").agg(
        F.sum("patents").alias("shared_patents")
    )


def link_strengths(combinations: DataFrame, group_col: str) -> DataFrame:
    """Return :func:`area_links` with ``jaccard`` similarity: shared patents divided by patents in either area."""
    members = combinations.select(
        group_col, explode("geoids").alias("geoid"), "patents"
    )
    totals = members.groupBy(group_col, "geoid").agg(F.sum("patents"))
    links = pairs = area_links(combinations, group_col)
    for side in ("a", "b"):
        links = lookup_join(
            links,
            totals.toDF(group_col, f"geoid_{side}", f"patents_{side}"),
            [group_col, f"geoid_{side}"],
        )
    shared = col("shared_patents")
    return links.select(
        *pairs.columns,
        (shared / (col("patents_a") + col("patents_b") - shared)).alias("jaccard"),
    )


def _with_component_totals(
    nodes: DataFrame, edges: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Add connected-component aggregates to each ``node``. An isolated node forms its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    members = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    return lookup_join(
        members, members.groupBy("component").agg(*agg_exprs), ["component"]
    ).drop("component")


def co_inventor_networks(inventors: DataFrame) -> DataFrame:
    """Return each inventor's patent count, and the ID and size of their connected co-inventor network.

    Linking each inventor to the patent's smallest inventor ID connects the team with one edge per row, not per pair.
    """
    patent_inventors = inventors.select(
        "patent_id", col("inventor_id").alias("a")
    ).dropna(subset="a")
    edges = lookup_join(
        patent_inventors,
        patent_inventors.groupBy("patent_id").agg(F.min("a").alias("b")),
        ["patent_id"],
    )
    nodes = patent_inventors.groupBy(col("a").alias("node")).agg(
        count_distinct("patent_id").alias("patents")
    )
    networks = _with_component_totals(
        nodes,
        edges,
        F.min("node").alias("network_id"),
        count("*").alias("network_size"),
    )
    return networks.withColumnRenamed("node", "inventor_id")


def inventor_cells(
    inventors: DataFrame, locations: DataFrame, cells_per_degree: int
) -> DataFrame:
    """Count ``inventor_rows`` in each non-empty grid cell (cell_x, cell_y)."""
    longitude = col("longitude")
    latitude = col("latitude")
    points = domestic_points(locations).filter(is_valid_coordinate(longitude, latitude))
    return (
        inventors.groupBy("location_id")
        .count()
        .join(points, "location_id")
        .groupBy(
            floor(longitude * cells_per_degree).cast("int").alias("cell_x"),
            floor(latitude * cells_per_degree).cast("int").alias("cell_y"),
        )
        .agg(F.sum("count").alias("inventor_rows"))
    )


def find_hotspots(cells: DataFrame, density_factor: float) -> DataFrame:
    """Find cells with at least ``density_factor`` times the mean row count and cluster adjacent ones."""
    cells = materialize(cells)
    x, y = col("cell_x"), col("cell_y")

    def cell_id(dx: int, dy: int) -> Column:
        """Encode the cell at offset (dx, dy) as an integer ID that preserves coordinate order."""
        return (x.cast("long") + dx) * 2**32 + y + dy

    threshold = cells.agg(density_factor * F.sum("inventor_rows") / count("*")).scalar()
    dense_cells = cells.filter(col("inventor_rows") >= threshold).withColumn(
        "node", cell_id(0, 0)
    )
    neighbours = dense_cells.select(
        col("node").alias("a"),
        explode(array(*(cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS))).alias("b"),
    )
    return _with_component_totals(
        dense_cells,
        neighbours.join(dense_cells.select(col("node").alias("b")), "b"),
        min_by(x, "node").alias("hotspot_x"),
        min_by(y, "node").alias("hotspot_y"),
        count("*").alias("hotspot_cells"),
        F.sum("inventor_rows").alias("hotspot_rows"),
    ).drop("node")
