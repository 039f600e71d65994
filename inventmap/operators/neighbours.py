"""Area adjacency and spatial autocorrelation (Moran's I) of patent counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    sequence,
    transform,
    try_divide,
    when,
)

from inventmap.operators.boundary_grid import CELL_DEGREES, ring_edges
from inventmap.operators.joins import lookup_join, force_shuffle_join, drop_null_keys
from inventmap.operators.metrics import area_year_sums
from inventmap.operators.spatial_join import explode_areas, with_areas
from inventmap.runtime import (
    broadcast_stored_if_small,
    get_parallelism,
    materialize,
    materialize_and_count,
    spread,
)

_CLASS_YEAR = ["class_code", "grant_year"]

# The neighbour join fans out rows after the shuffle, so Spark cannot size those tasks from their input.
_TERMS_PER_TASK = 1 << 18


def neighbour_pairs(
    boundaries: DataFrame, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Return the (``geoid``, ``neighbour``) pairs whose geometries intersect, in both directions.

    Two geometries intersect if their boundaries do, which is tested on the edges within each grid cell. If the
    boundaries are disjoint, a polygon of one is either fully inside or fully outside the other, so a
    point-in-polygon test on any one vertex is enough.
    """

    def explode_cell_range(axis: str) -> Column:
        endpoints = col(f"a.{axis}"), col(f"b.{axis}")
        return explode(
            sequence(
                *(
                    floor(bound(*endpoints) / cell_degrees)
                    for bound in (least, greatest)
                )
            )
        )

    cell_keys = ["cell_x", "cell_y"]
    edges = ring_edges(
        boundaries.select("geoid", explode(flatten("polygons")).alias("ring"))
    )
    edges = spread(
        edges.withColumn("cell_x", explode_cell_range("x")).withColumn(
            "cell_y", explode_cell_range("y")
        ),
        *cell_keys,
    )
    candidates = force_shuffle_join(edges).join(
        edges.toDF("neighbour", "c", "d", *cell_keys), cell_keys
    )
    touching = candidates.filter(
        (col("geoid") < col("neighbour")) & _edges_intersect()
    ).select("geoid", "neighbour")

    vertices = inline(transform("polygons", lambda polygon: polygon[0][0])).alias(
        "longitude", "latitude"
    )
    contained = explode_areas(
        with_areas(boundaries.select("geoid", vertices), boundaries, cell_degrees),
        "neighbour",
    )

    pairs = touching.unionByName(contained.select("geoid", "neighbour")).filter(
        col("geoid") != col("neighbour")
    )
    return pairs.selectExpr(
        "stack(2, geoid, neighbour, neighbour, geoid) AS (geoid, neighbour)"
    ).distinct()


def _edges_intersect() -> Column:
    """Test if segments ab and cd intersect: bounding boxes overlap and each touches or crosses the other's line."""

    def orientation(start: str, end: str, point: str) -> str:
        return f"sign(({end}.x - {start}.x) * ({point}.y - {start}.y) - ({end}.y - {start}.y) * ({point}.x - {start}.x))"

    conditions = []
    for p, q, r, s in ("abcd", "cdab"):
        conditions += [
            f"least({p}.{axis}, {q}.{axis}) <= greatest({r}.{axis}, {s}.{axis})"
            for axis in "xy"
        ]
        conditions.append(f"{orientation(p, q, r)} * {orientation(p, q, s)} <= 0")
    return expr(" AND ".join(conditions))


def morans_i(panel: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute ``active_areas``, ``active_pairs`` and Moran's I (row-standardized weights) per class and year.

    Every area with a neighbour is included, and those without a panel row count as 0. Zeros can stay implicit:
    with y the counts and m their mean, the statistic is (y'Wy - m * 1'Wy) / (y'y - m * 1'y), and zeros add
    nothing to any of those sums. The statistic is shift- and scale-invariant, so the counts are first
    min-max scaled to [0, 1] to avoid precision loss in the subtractions.

    The counts, at most one per area, are partitioned by class and year. They are then joined to their
    neighbours without another shuffle, provided the pairs are small enough to broadcast.
    """
    pairs = materialize(pairs.toDF("cbsa_geoid", "neighbour"))
    row_weights = pairs.groupBy("cbsa_geoid").agg((1 / F.count("*")).alias("weight"))
    weights = materialize(lookup_join(pairs, row_weights, ["cbsa_geoid"]))
    areas = weights.groupBy(col("neighbour").alias("cbsa_geoid")).agg(
        F.sum("weight").alias("received_weight")
    )
    area_count = max(areas.count(), 1)

    count = col("patent_count")
    positive_counts = area_year_sums(panel.filter(count != 0)).filter(count > 0)
    active, active_count = materialize_and_count(
        lookup_join(positive_counts, areas.select("cbsa_geoid"), ["cbsa_geoid"])
    )
    terms, term_count = materialize_and_count(_spatial_weight_terms(weights, areas))
    num_partitions = max(
        get_parallelism(active),
        active_count * term_count // (area_count * _TERMS_PER_TASK),
    )

    joined = lookup_join(
        active.repartition(num_partitions, *_CLASS_YEAR),
        broadcast_stored_if_small(terms),
        ["cbsa_geoid"],
    )
    is_self_term = col("received_weight").isNotNull()
    host_count = F.max(when(is_self_term, count)).over(
        Window.partitionBy(*_CLASS_YEAR, "host")
    )
    active_terms = joined.withColumn("host_count", host_count).dropna(
        subset="host_count"
    )

    window = Window.partitionBy(*_CLASS_YEAR)
    min_count = when(
        count_if(is_self_term).over(window) == area_count, F.min(count).over(window)
    ).otherwise(0.0)
    with_bounds = active_terms.withColumns(
        {"lowest": min_count, "highest": F.max(count).over(window)}
    )
    y, host_y = (
        try_divide(col(name) - col("lowest"), col("highest") - col("lowest"))
        for name in ("patent_count", "host_count")
    )
    self_y = when(is_self_term, y)
    mean = F.sum(self_y) / area_count
    totals = with_bounds.groupBy(*_CLASS_YEAR).agg(
        count_if(is_self_term).alias("active_areas"),
        F.sum("pairs").alias("active_pairs"),
        F.sum(y * col("weight") * host_y).alias("observed"),
        (mean * F.sum(y * col("received_weight"))).alias("expected"),
        (F.sum(self_y * self_y) - mean * F.sum(self_y)).alias("spread"),
    )
    all_totals = panel.select(_CLASS_YEAR).distinct().join(totals, _CLASS_YEAR, "left")
    statistic = ((col("observed") - col("expected")) / col("spread")).alias("morans_i")
    filled_totals = all_totals.fillna(0, ["active_areas", "active_pairs", "observed"])
    return filled_totals.select(*_CLASS_YEAR, "active_areas", "active_pairs", statistic)


def _spatial_weight_terms(weights: DataFrame, areas: DataFrame) -> DataFrame:
    """Build the weight terms that an active ``cbsa_geoid`` contributes to the sums of a ``host`` area.

    Each neighbour pair appears once, with the smaller GEOID as ``host`` and ``weight`` summed over both directions.
    Each area also has a self term that holds its ``received_weight``.
    """
    pair_cols = "cbsa_geoid", "neighbour"
    by_pair = drop_null_keys(weights, *pair_cols).groupBy(
        greatest(*pair_cols).alias("cbsa_geoid"), least(*pair_cols).alias("host")
    )
    pair_terms = by_pair.agg(
        F.sum("weight").alias("weight"),
        expr("count_if(cbsa_geoid < neighbour) AS pairs"),
    )
    return pair_terms.unionByName(
        areas.withColumn("host", col("cbsa_geoid")), allowMissingColumns=True
    )
