"""Compute weighted geometric medians for groups of any size.

Iterating over the raw points would take hundreds of scans. Instead, each scan aggregates a group's points
into a polar grid around the current candidate, and one task finds the median of the bounded number of cell
centroids. Distance is convex, so the cost of that median is a lower bound on the true minimum. A candidate
within tolerance of the bound has converged; otherwise that median becomes the next candidate.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, floor, greatest, lit, log, sqrt

from inventmap.operators.joins import lookup_join
from inventmap.runtime import materialize, spread

# Relative tolerance between a result's mean distance and the true minimum.
RELATIVE_ERROR = 5e-5

# At this sector width, distances from the candidate are underestimated by less than half the tolerance. Each
# ring is about 10% wider than the previous one, and the innermost includes all points within a micrometre.
_SECTOR_RADIANS = 2 * math.pi / 512
_RINGS_PER_E_FOLD = 10
_MIN_RING_RADIUS = 1e-6

_MAX_SCANS = 30
_SOLVER_ERROR, _MAX_SOLVER_STEPS = 1e-7, 1000


def geometric_medians(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return total_weight, median_x, median_y and mean_distance to the median per group of points (x, y, weight)."""
    points = materialize(
        points.groupBy(*keys, "x", "y").agg(F.sum("weight").alias("weight"))
    )
    candidates = points.groupBy(*keys).agg(
        *(
            ((F.min(axis) + F.max(axis)) / 2).alias(f"median_{axis}")
            for axis in ("x", "y")
        )
    )
    results = []
    for _ in range(_MAX_SCANS):
        evaluated = materialize(_evaluate_candidates(points, candidates, keys))
        has_converged = (
            col("mean_distance")
            <= col("lower_bound") * (1 + RELATIVE_ERROR) + _MIN_RING_RADIUS
        )
        results.append(
            evaluated.filter(has_converged).drop("lower_bound", "next_x", "next_y")
        )
        candidates = (
            evaluated.filter(~has_converged)
            .select(*keys, "next_x", "next_y")
            .toDF(*candidates.columns)
        )
        if candidates.isEmpty():
            return reduce(DataFrame.unionByName, results)
    raise RuntimeError(f"The medians did not settle in {_MAX_SCANS} scans")


def _evaluate_candidates(
    points: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    dx = col("x") - col("median_x")
    dy = col("y") - col("median_y")
    weight = col("weight")
    distance = sqrt(dx * dx + dy * dy)
    ring = floor(log(greatest(distance, lit(_MIN_RING_RADIUS))) * _RINGS_PER_E_FOLD)
    sector = floor(atan2(dy, dx) / _SECTOR_RADIANS)
    cells = (
        lookup_join(points, candidates, keys)
        .groupBy(*candidates.columns, ring.alias("ring"), sector.alias("sector"))
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * dx).alias("moment_x"),
            F.sum(weight * dy).alias("moment_y"),
            F.sum(weight * distance).alias("cost"),
        )
    )
    result_cols = ("total_weight", "mean_distance", "lower_bound", "next_x", "next_y")
    schema = candidates.withColumns(
        dict.fromkeys(result_cols, lit(None).cast("double"))
    ).schema
    return spread(cells, *keys).groupBy(*keys).applyInArrow(_evaluate_candidate, schema)


def _evaluate_candidate(cells: pa.Table) -> pa.Table:
    weight = cells["weight"].to_numpy()
    centroids = (
        np.column_stack([cells["moment_x"].to_numpy(), cells["moment_y"].to_numpy()])
        / weight[:, None]
    )
    offset, lower_bound = _ellipsoid_search(centroids, weight / weight.sum())
    candidate = cells.drop_columns(
        ["ring", "sector", "weight", "moment_x", "moment_y", "cost"]
    ).slice(0, 1)
    result_cols = {
        "total_weight": [weight.sum()],
        "mean_distance": [cells["cost"].to_numpy().sum() / weight.sum()],
        "lower_bound": [lower_bound],
        "next_x": candidate["median_x"].to_numpy() + offset[0],
        "next_y": candidate["median_y"].to_numpy() + offset[1],
    }
    return pa.table(dict(zip(candidate.column_names, candidate.columns)) | result_cols)


def _ellipsoid_search(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the geometric median and a lower bound on its mean distance, using the ellipsoid method.

    Each step bisects an ellipse known to contain the median. Unlike Weiszfeld's algorithm, convergence does
    not slow down when the median coincides with a heavily weighted point.
    """
    best = centre = np.zeros(2)
    lower, upper = 0.0, weights @ np.hypot(*points.T)
    axes = np.eye(2) * 2 * upper
    for _ in range(_MAX_SOLVER_STEPS):
        offsets = centre - points
        distances = np.hypot(*offsets.T)
        cost = weights @ distances
        if cost < upper:
            best, upper = centre, cost
        gradient = (
            np.divide(
                weights, distances, out=np.zeros_like(weights), where=distances > 0
            )
            @ offsets
            @ axes
        )
        gradient_norm = math.hypot(*gradient)
        lower = max(lower, cost - gradient_norm)
        if upper - lower <= _SOLVER_ERROR * upper:
            break
        direction = gradient / gradient_norm
        step = axes @ direction
        centre = centre - step / 3
        axes = (
            (axes + (1 / math.sqrt(3) - 1) * np.outer(step, direction))
            * 2
            / math.sqrt(3)
        )
    return best, lower
