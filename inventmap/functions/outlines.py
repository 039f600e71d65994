"""Exact geometry operations on edges and boundaries, used inside polygon union tasks."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from inventmap.functions.rings import (
    Shape,
    to_fractions,
    assign_holes_to_shells,
    orientation,
    orientation_sign,
)

Point = tuple[float, float]


def edge_intersections(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return the row-wise intersections of edges a-b and c-d as the nearest doubles, or NaN if they do not cross."""
    crosses = (orientation_sign(a, b, c) * orientation_sign(a, b, d) < 0) & (
        orientation_sign(c, d, a) * orientation_sign(c, d, b) < 0
    )
    points = np.full(a.shape, np.nan)
    a, b, c, d = (to_fractions(endpoint[crosses]) for endpoint in (a, b, c, d))
    orientation_a = orientation(c, d, a)
    orientation_b = orientation(c, d, b)
    points[crosses] = (
        a + (b - a) * (orientation_a / (orientation_a - orientation_b))[:, None]
    )
    return points


def build_shape_from_edges(tails: np.ndarray, heads: np.ndarray) -> Shape:
    """Build the shape to the left of these directed edges, which may be in any order and meet only at endpoints.

    Shells are oriented anticlockwise and holes clockwise, each starting at its westernmost vertex.
    """
    shells, holes = [], []
    for vertices in sorted(
        _trace_rings(
            sorted(zip(map(tuple, tails.tolist()), map(tuple, heads.tolist())))
        )
    ):
        ring = np.array([*vertices, vertices[0]])
        (
            shells if orientation_sign(ring[-2:-1], ring[0], ring[1])[0] > 0 else holes
        ).append(ring)
    return assign_holes_to_shells(shells, holes)


def _trace_rings(edges: list[tuple[Point, Point]]) -> Iterator[list[Point]]:
    """Traverse each polygon's boundary, yielding a ring whenever a vertex is revisited."""
    successors = defaultdict(list)
    unvisited = set(edges)
    for tail, head in edges:
        successors[tail].append(head)
    for tail, head in edges:
        path = {tail: 0}
        while (tail, head) in unvisited:
            unvisited.remove((tail, head))
            if head in path:
                cycle = [
                    head,
                    *reversed(
                        [path.popitem()[0] for _ in range(len(path) - path[head] - 1)]
                    ),
                ]
                start = cycle.index(min(cycle))
                yield cycle[start:] + cycle[:start]
            else:
                path[head] = len(path)
            tail, head = head, _sharpest_left_turn(tail, head, successors[head])


def _sharpest_left_turn(tail: Point, vertex: Point, successors: list[Point]) -> Point:
    """Return the successor that keeps the traversal on the same polygon where several share a vertex."""
    if len(successors) == 1:
        return successors[0]
    tail, vertex, heads = (
        to_fractions(np.array(points)) for points in (tail, vertex, successors)
    )
    cross = orientation(tail, vertex, heads)
    dot = ((vertex - tail) * (heads - vertex)).sum(axis=1)
    # The pseudo-angle increases monotonically with the turn angle and needs no trigonometry.
    pseudo_angle = np.sign(cross) * (1 - dot / (np.abs(dot) + np.abs(cross)))
    return successors[np.argmax(pseudo_angle)]
