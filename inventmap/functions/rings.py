"""NumPy helpers for individual geometries, used inside tasks where column expressions are not enough.

A ring is an (n, 2) array whose last vertex repeats its first. A shape is a list of polygons, and a
polygon is a list of rings: its shell followed by its holes.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

Shape = list[list[np.ndarray]]

# Rounding cannot flip the sign of a determinant at least this large relative to its two products (Shewchuk, 1997).
_ORIENTATION_ERROR_BOUND = 4e-16


def orientation(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the orientation determinant: positive if ``c`` is left of the line from ``a`` to ``b``, zero if on it."""
    return (b[..., 0] - a[..., 0]) * (c[..., 1] - a[..., 1]) - (
        b[..., 1] - a[..., 1]
    ) * (c[..., 0] - a[..., 0])


def to_fractions(points: np.ndarray) -> np.ndarray:
    """Convert coordinates to fractions for exact arithmetic."""
    return np.frompyfunc(Fraction, 1, 1)(points)


def orientation_sign(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the exact sign of :func:`orientation` per row, using fractions only where rounding could flip it."""
    a, b, c = np.broadcast_arrays(a, b, c)
    left, right = ((b - a) * (c - a)[:, ::-1]).T
    signs = (left > right).astype(np.int32) - (left < right)
    uncertain = (
        np.abs(left - right) < _ORIENTATION_ERROR_BOUND * (np.abs(left) + np.abs(right))
    ) & (b != c).any(axis=1)
    if uncertain.any():
        signs[uncertain] = np.sign(
            orientation(
                to_fractions(a[uncertain]),
                to_fractions(b[uncertain]),
                to_fractions(c[uncertain]),
            )
        )
    return signs


def signed_area(ring: np.ndarray) -> float:
    """Return a ring's signed area, which is negative for a clockwise ring."""
    return orientation(ring[0], ring[:-1], ring[1:]).sum() / 2


def locate_point_in_ring(point: np.ndarray, ring: np.ndarray) -> int:
    """Return 1 if the point is inside the ring, -1 if it is outside, or 0 if it is on the boundary."""
    a, b = ring[:-1], ring[1:]
    signs = orientation_sign(a, b, point)
    if ((signs == 0) & (((a - point) * (b - point)).sum(axis=1) <= 0)).any():
        return 0
    ends_above = b[:, 1] > point[1]
    crossings = ((a[:, 1] > point[1]) != ends_above) & ((signs > 0) == ends_above)
    return 1 if crossings.sum() % 2 else -1


def locate_ring_in_ring(inner: np.ndarray, outer: np.ndarray) -> int:
    """Return 1 if ``inner`` is inside ``outer``, -1 if outside, or 0 if coincident. Rings may touch but not cross."""
    if (inner.min(axis=0) < outer.min(axis=0)).any() or (
        inner.max(axis=0) > outer.max(axis=0)
    ).any():
        return -1
    test_points = np.concatenate([inner[:-1], (inner[:-1] + inner[1:]) / 2])
    return next(
        filter(None, (locate_point_in_ring(point, outer) for point in test_points)), 0
    )


def assign_holes_to_shells(
    shells: Sequence[np.ndarray], holes: Sequence[np.ndarray]
) -> Shape:
    """Build one polygon per shell, in order. Assign each hole to its smallest enclosing shell, or drop it if none."""
    polygons = [[shell] for shell in shells]
    if shells and holes:
        area_order = np.argsort(
            [abs(signed_area(shell)) for shell in shells], kind="stable"
        )
        bbox_min, bbox_max = (
            np.array([bound(shells[i], axis=0) for i in area_order])
            for bound in (np.min, np.max)
        )
        for hole in holes:
            candidates = area_order[
                ((bbox_min <= hole[0]) & (hole[0] <= bbox_max)).all(axis=1)
            ]
            if parent := next(
                (
                    polygons[i]
                    for i in candidates
                    if locate_ring_in_ring(hole, shells[i]) >= 0
                ),
                None,
            ):
                parent.append(hole)
    return polygons


def shapes_from_arrow(column: pa.ListArray) -> list[Shape]:
    """Convert an Arrow polygons column to shapes. Nulls become empty shapes."""
    polygons = column.flatten()
    rings = polygons.flatten()
    nested = np.column_stack(
        [axis.to_numpy(zero_copy_only=False) for axis in rings.flatten().flatten()]
    )
    for level in (rings, polygons, column):
        offsets = accumulate(level.value_lengths().fill_null(0).to_pylist(), initial=0)
        nested = [nested[start:end] for start, end in pairwise(offsets)]
    return nested


def shapes_to_arrow(shapes: Sequence[Shape | None]) -> pa.ListArray:
    """Convert shapes to an Arrow polygons column."""
    polygons = [polygon for shape in shapes for polygon in shape or ()]
    rings = [ring for polygon in polygons for ring in polygon]
    vertices = np.concatenate([np.empty((0, 2)), *rings])
    nested = pa.StructArray.from_arrays(
        [pa.array(axis) for axis in vertices.T], ["x", "y"]
    )
    for level in (rings, polygons):
        nested = pa.ListArray.from_arrays(_offsets(level), nested)
    null_mask = pa.array([shape is None for shape in shapes], pa.bool_())
    return pa.ListArray.from_arrays(
        _offsets([shape or () for shape in shapes]), nested, mask=null_mask
    )


def _offsets(lists: Sequence) -> pa.Array:
    return pa.array(accumulate(map(len, lists), initial=0), pa.int32())
