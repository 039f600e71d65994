"""Boundary simplification that keeps every shape valid.

Spark distributes the shapes across tasks, and NumPy simplifies each one with the Douglas-Peucker algorithm
(1973). Vertices are restored wherever a simplified edge intersects another edge or changes ring containment.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import flatten, size

from inventmap.functions.rings import (
    Shape,
    locate_ring_in_ring,
    shapes_from_arrow,
    shapes_to_arrow,
    orientation,
)
from inventmap.runtime import spread

TOLERANCE_DEGREES = 0.01

# One boolean mask per ring of a shape, indexed by vertex or by edge.
RingMasks = list[np.ndarray]


def simplify(boundaries: DataFrame, tolerance: float = TOLERANCE_DEGREES) -> DataFrame:
    """Simplify ``polygons`` so that every dropped vertex is within ``tolerance`` of its simplified ring.

    Preserves all polygons and holes, and their order. Adds vertices_before and vertices_after.
    """
    vertex_count = size(flatten(flatten("polygons"))).cast("long")
    input_df = spread(boundaries).withColumn("vertices_before", vertex_count)
    simplified_df = input_df.mapInArrow(
        partial(_simplify_batches, tolerance=tolerance), input_df.schema
    )
    return simplified_df.withColumn("vertices_after", vertex_count)


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = [
            simplify_shape(shape, tolerance) if shape else None
            for shape in shapes_from_arrow(batch["polygons"])
        ]
        yield batch.set_column(
            batch.schema.get_field_index("polygons"),
            "polygons",
            shapes_to_arrow(shapes),
        )


def simplify_shape(shape: Shape, tolerance: float) -> Shape:
    """Simplify one valid shape. In the worst case every vertex is restored, so the result is always valid."""
    rings = [ring for polygon in shape for ring in polygon]
    keep_masks = [_starting_triangle(ring) for ring in rings]
    force_masks = [np.zeros(len(ring), bool) for ring in rings]
    while force_masks:
        for ring, keep_mask, force_mask in zip(rings, keep_masks, force_masks):
            _refine(ring, keep_mask, tolerance, force_mask)
        force_masks = _mark_skipped_vertices(
            _mark_intersecting_edges(rings, keep_masks), keep_masks
        ) or _mark_skipped_vertices(
            _mark_containment_changes(rings, keep_masks), keep_masks
        )
    simplified_rings = (ring[keep_mask] for ring, keep_mask in zip(rings, keep_masks))
    return [[next(simplified_rings) for _ in polygon] for polygon in shape]


def _segment_distances(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the distance of each point from its segment ``a`` to ``b``."""
    direction = b - a
    squared_length = np.maximum(
        (direction * direction).sum(axis=-1), np.finfo(float).tiny
    )
    projection = np.clip(((points - a) * direction).sum(axis=-1) / squared_length, 0, 1)
    return np.hypot(*(points - a - projection[:, None] * direction).T)


def _starting_triangle(ring: np.ndarray) -> np.ndarray:
    """Mark three widely spaced vertices, so that even a ring smaller than the tolerance keeps a nonzero area."""
    furthest_idx = _segment_distances(ring, ring[0], ring[0]).argmax()
    keep_mask = np.zeros(len(ring), bool)
    keep_mask[
        [
            0,
            furthest_idx,
            np.abs(orientation(ring[0], ring[furthest_idx], ring)).argmax(),
            -1,
        ]
    ] = True
    return keep_mask


def _refine(
    ring: np.ndarray, keep_mask: np.ndarray, tolerance: float, force_mask: np.ndarray
) -> None:
    """Split simplified edges at their furthest vertex until all skipped vertices are within ``tolerance``.

    Edges that skip a vertex in ``force_mask`` are split at least once. Updates ``keep_mask`` in place.
    """
    while True:
        kept_idx = np.flatnonzero(keep_mask)
        skipped_idx = np.flatnonzero(~keep_mask)
        edge_idx = np.searchsorted(kept_idx, skipped_idx)
        distances = _segment_distances(
            ring[skipped_idx], ring[kept_idx[edge_idx - 1]], ring[kept_idx[edge_idx]]
        )
        candidates = np.flatnonzero((distances > tolerance) | force_mask[skipped_idx])
        if not len(candidates):
            return
        sorted_candidates = candidates[
            np.argsort(-distances[candidates], kind="stable")
        ]
        _, furthest_per_edge = np.unique(edge_idx[sorted_candidates], return_index=True)
        keep_mask[skipped_idx[sorted_candidates[furthest_per_edge]]] = True
        force_mask = np.zeros_like(force_mask)


def _mark_skipped_vertices(
    edge_masks: RingMasks, keep_masks: RingMasks
) -> RingMasks | None:
    """Mark the original vertices skipped by the simplified edges in ``edge_masks``. Return None if there are none."""
    skipped_masks = [
        np.append(np.repeat(edge_mask, np.diff(np.flatnonzero(keep_mask))), False)
        & ~keep_mask
        for edge_mask, keep_mask in zip(edge_masks, keep_masks)
    ]
    return skipped_masks if any(mask.any() for mask in skipped_masks) else None


def _mark_intersecting_edges(
    rings: list[np.ndarray], keep_masks: RingMasks
) -> RingMasks:
    """Mark the simplified edges that touch or cross another edge, ignoring the vertex shared by adjacent edges."""
    simplified_rings = [ring[keep_mask] for ring, keep_mask in zip(rings, keep_masks)]
    a = np.concatenate([ring[:-1] for ring in simplified_rings])
    b = np.concatenate([ring[1:] for ring in simplified_rings])
    ring_ends = np.cumsum([len(ring) - 1 for ring in simplified_rings])
    next_edge = np.arange(1, len(a) + 1)
    next_edge[ring_ends - 1] = np.append(0, ring_ends[:-1])

    edge_mask = (orientation(a, b, b[next_edge]) == 0) & (
        ((a - b) * (b[next_edge] - b)).sum(axis=1) > 0
    )
    edge_mask[next_edge[edge_mask]] = True
    for i, j in _overlapping_boxes(np.minimum(a, b), np.maximum(a, b)):
        intersects = (
            (next_edge[i] != j)
            & (next_edge[j] != i)
            & (orientation(a[i], b[i], a[j]) * orientation(a[i], b[i], b[j]) <= 0)
            & (orientation(a[j], b[j], a[i]) * orientation(a[j], b[j], b[i]) <= 0)
        )
        edge_mask[i[intersects]] = edge_mask[j[intersects]] = True
    return np.split(edge_mask, ring_ends[:-1])


def _mark_containment_changes(
    rings: list[np.ndarray], keep_masks: RingMasks
) -> RingMasks:
    """Mark the simplified edges that change whether their ring contains another ring."""
    edge_masks = [np.zeros(keep_mask.sum() - 1, bool) for keep_mask in keep_masks]
    bbox_min = np.array([ring.min(axis=0) for ring in rings])
    bbox_max = np.array([ring.max(axis=0) for ring in rings])
    for i, j in _overlapping_boxes(bbox_min, bbox_max):
        for ring_idx, other_idx in zip(np.append(i, j), np.append(j, i)):
            ring, other_simplified = (
                rings[ring_idx],
                rings[other_idx][keep_masks[other_idx]],
            )
            if locate_ring_in_ring(rings[other_idx], ring) != locate_ring_in_ring(
                other_simplified, ring[keep_masks[ring_idx]]
            ):
                polylines = (
                    ring[start : end + 1]
                    for start, end in pairwise(np.flatnonzero(keep_masks[ring_idx]))
                )
                edge_masks[ring_idx] |= [
                    _bbox_overlaps(polyline, bbox_min[other_idx], bbox_max[other_idx])
                    for polyline in polylines
                ]
    return edge_masks


def _bbox_overlaps(
    points: np.ndarray, bbox_min: np.ndarray, bbox_max: np.ndarray
) -> bool:
    return (points.min(axis=0) <= bbox_max).all() and (
        bbox_min <= points.max(axis=0)
    ).all()


def _overlapping_boxes(
    bbox_min: np.ndarray, bbox_max: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for overlapping bounding boxes, using a west-to-east sweep line."""
    order = np.argsort(bbox_min[:, 0])
    offset_limits = np.searchsorted(
        bbox_min[order, 0], bbox_max[order, 0], side="right"
    ) - np.arange(len(order))
    active = np.arange(len(order))
    for offset in range(1, offset_limits.max()):
        active = active[offset_limits[active] > offset]
        i, j = order[active], order[active + offset]
        overlaps = (bbox_min[i, 1] <= bbox_max[j, 1]) & (
            bbox_min[j, 1] <= bbox_max[i, 1]
        )
        if overlaps.any():
            yield i[overlaps], j[overlaps]
