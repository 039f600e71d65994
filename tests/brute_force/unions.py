"""Check the invariants of a polygon union without computing a reference union. Points are (x, y) tuples."""

from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from tests.brute_force import planar


def edges_of(shape: list) -> list[tuple]:
    return [
        (a, b)
        for polygon in shape
        for ring in polygon
        for a, b in pairwise(ring)
        if a != b
    ]


def candidate_edge_pairs(edges: list[tuple]):
    """Yield all edge pairs whose bounding boxes intersect, with coordinates as exact fractions."""
    endpoints = np.array(edges).reshape(-1, 2, 2)
    bbox_min = endpoints.min(axis=1).T.copy()
    bbox_max = endpoints.max(axis=1).T.copy()
    exact_edges = [[tuple(map(Fraction, point)) for point in edge] for edge in edges]
    for i in range(len(edges)):
        overlaps = (
            (bbox_min[:, :i] <= bbox_max[:, i, None])
            & (bbox_min[:, i, None] <= bbox_max[:, :i])
        ).all(axis=0)
        yield from (
            (*exact_edges[i], *exact_edges[j]) for j in np.flatnonzero(overlaps)
        )


def crossing_points(edges: list[tuple]) -> set[tuple]:
    points = set()
    for a, b, c, d in candidate_edge_pairs(edges):
        if not {a, b} & {c, d}:
            cross_a, cross_b = planar.cross(c, d, a), planar.cross(c, d, b)
            if (
                cross_a * cross_b < 0
                and planar.cross(a, b, c) * planar.cross(a, b, d) < 0
            ):
                points.add(
                    tuple(
                        float(p + (q - p) * cross_a / (cross_a - cross_b))
                        for p, q in zip(a, b)
                    )
                )
    return points


def covered_area(shapes: list, crossings: set[tuple]) -> float:
    """Compute the union's area with a sweep line. Its width is linear between consecutive vertices or crossings."""
    endpoints = [np.array(edges_of(shape)).reshape(-1, 4).T.copy() for shape in shapes]
    y_levels = sorted(
        {y for _, y in crossings}.union(*(y1.tolist() for _, y1, _, _ in endpoints))
    )
    area = 0.0
    for south, north in pairwise(y_levels):
        intervals, max_east = [], -np.inf
        for x1, y1, x2, y2 in endpoints:
            active = np.flatnonzero((y1 <= south) != (y2 <= south))
            x_crossings = sorted(
                x1[active]
                + ((south + north) / 2 - y1[active])
                * (x2 - x1)[active]
                / (y2 - y1)[active]
            )
            intervals += zip(x_crossings[::2], x_crossings[1::2])
        for west, east in sorted(intervals):
            area += max(east - max(west, max_east), 0) * (north - south)
            max_east = max(max_east, east)
    return area


def ring_area(ring: list) -> float:
    return abs(sum(planar.cross(ring[0], a, b) for a, b in pairwise(ring))) / 2


def assert_valid_shape(shape: list) -> None:
    """Assert that rings are closed, simple and touch only at shared vertices, and each polygon's interior is connected."""
    for a, b, c, d in candidate_edge_pairs(edges_of(shape)):
        endpoints_and_edges = (a, c, d), (b, c, d), (c, a, b), (d, a, b)
        assert {a, b} != {c, d}
        assert not any(
            planar.on_segment(point, *edge)
            for point, *edge in endpoints_and_edges
            if point not in edge
        )
    assert not crossing_points(edges_of(shape))
    for shell, *holes in shape:
        components, rings_by_vertex = list(range(1 + len(holes))), defaultdict(list)
        for ring_index, ring in enumerate([shell, *holes]):
            assert (
                len(ring) >= 4
                and ring[0] == ring[-1]
                and len(set(ring)) == len(ring) - 1
            )
            for point in ring[1:]:
                rings_by_vertex[point].append(ring_index)
        # A cycle of touching rings would disconnect the interior.
        for first, second in (
            pair for rings in rings_by_vertex.values() for pair in pairwise(rings)
        ):
            assert components[first] != components[second]
            components = [
                components[first] if label == components[second] else label
                for label in components
            ]
        exact_shell = holes and [tuple(map(Fraction, point)) for point in shell]
        for hole in holes:
            assert planar.encloses(
                exact_shell, tuple(map(Fraction, min(set(hole) - set(shell))))
            )


def assert_is_union(members: list, union: list) -> None:
    """Assert that the union is valid, covers exactly the members, and has just their boundary vertices and crossings."""
    assert_valid_shape(union)
    edges = list(
        {tuple(sorted(edge)) for member in members for edge in edges_of(member)}
    )
    crossings = crossing_points(edges)
    input_vertices = {point for edge in edges for point in edge}
    union_area = sum(
        ring_area(shell) - sum(map(ring_area, holes)) for shell, *holes in union
    )
    assert covered_area(members, crossings) == pytest.approx(union_area, rel=1e-9)
    assert covered_area([*members, union], crossings) == pytest.approx(
        union_area, rel=1e-9
    )

    union_edges = edges_of(union)
    union_vertices = {a for a, _ in union_edges}
    endpoints = np.array(union_edges)
    assert union_vertices <= input_vertices | crossings
    bbox_min = endpoints.min(axis=1)
    bbox_max = endpoints.max(axis=1)
    for point in input_vertices - union_vertices:
        for edge_index in np.flatnonzero(
            ((bbox_min <= point) & (point <= bbox_max)).all(axis=1)
        ):
            assert not planar.on_segment(
                *(tuple(map(Fraction, p)) for p in (point, *union_edges[edge_index]))
            )
