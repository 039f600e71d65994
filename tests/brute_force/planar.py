"""Planar geometry in pure Python, with points represented as (x, y) tuples."""

import math
from fractions import Fraction
from itertools import combinations, pairwise, product


def ring_points(ring: list[dict]) -> list[tuple]:
    return [(vertex["x"], vertex["y"]) for vertex in ring]


def shape(polygons: list) -> list:
    return [[ring_points(ring) for ring in polygon] for polygon in polygons]


def cross(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def on_segment(p, a, b) -> bool:
    return cross(a, b, p) == 0 and min(a, b) <= p <= max(a, b)


def encloses(ring: list, p) -> bool:
    crossing_edges = (
        (a, b) for a, b in pairwise(ring) if (a[1] < p[1]) != (b[1] < p[1])
    )
    crossing_xs = (
        a[0] + (p[1] - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in crossing_edges
    )
    return sum(x < p[0] for x in crossing_xs) % 2 == 1


def strictly_inside(polygons: list, p) -> bool:
    if any(
        on_segment(p, a, b)
        for polygon in polygons
        for ring in polygon
        for a, b in pairwise(ring)
    ):
        return False
    return any(
        encloses(shell, p) and not any(encloses(hole, p) for hole in holes)
        for shell, *holes in polygons
    )


def bounds(points: list) -> tuple:
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def boxes_intersect(left: tuple, right: tuple) -> bool:
    return (
        left[0] <= right[2]
        and right[0] <= left[2]
        and left[1] <= right[3]
        and right[1] <= left[3]
    )


def shapes_intersect(left: list, right: list) -> bool:
    """Return whether two shapes share a point. Boundaries are compared using exact rational arithmetic."""

    def find_candidate_edges(polygons: list, target: list) -> list:
        target_bbox = bounds([p for shell, *_ in target for p in shell])
        edges = (
            (edge, bounds(edge))
            for polygon in polygons
            for ring in polygon
            for edge in pairwise(ring)
        )
        return [
            (edge, edge_bbox)
            for edge, edge_bbox in edges
            if boxes_intersect(edge_bbox, target_bbox)
        ]

    for (left_edge, left_bbox), (right_edge, right_bbox) in product(
        find_candidate_edges(left, right), find_candidate_edges(right, left)
    ):
        if boxes_intersect(left_bbox, right_bbox):
            a, b, c, d = (tuple(map(Fraction, p)) for p in (*left_edge, *right_edge))
            edges_cross = (
                cross(a, b, c) * cross(a, b, d) < 0
                and cross(c, d, a) * cross(c, d, b) < 0
            )
            if edges_cross or any(
                on_segment(*args)
                for args in ((a, c, d), (b, c, d), (c, a, b), (d, a, b))
            ):
                return True
    return any(
        strictly_inside(outer, shell[0])
        for outer, inner in ((left, right), (right, left))
        for shell, *_ in inner
    )


def segment_distance(p, a, b) -> float:
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = (
        min(max(((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy), 0), 1)
        if a != b
        else 0
    )
    return math.dist(p, (a[0] + t * dx, a[1] + t * dy))


def douglas_peucker(line: list, tolerance: float) -> list:
    max_distance, split_index = max(
        ((segment_distance(p, line[0], line[-1]), i) for i, p in enumerate(line))
    )
    if max_distance <= tolerance:
        return [line[0], line[-1]]
    return douglas_peucker(line[: split_index + 1], tolerance)[:-1] + douglas_peucker(
        line[split_index:], tolerance
    )


def assert_valid_simplification(
    original: list, simplified: list, tolerance: float
) -> None:
    assert [len(polygon) for polygon in simplified] == [
        len(polygon) for polygon in original
    ]
    old_rings, new_rings = (
        [ring for polygon in polygons for ring in polygon]
        for polygons in (original, simplified)
    )
    for old_ring, new_ring in zip(old_rings, new_rings):
        assert len(new_ring) >= 4 and new_ring[0] == new_ring[-1]
        assert sum(cross(new_ring[0], a, b) for a, b in pairwise(new_ring)) != 0
        indices = [old_ring.index(p) for p in new_ring[:-1]] + [len(old_ring) - 1]
        assert indices == sorted(indices) and indices[0] == 0
        for start, end in pairwise(indices):
            assert all(
                segment_distance(p, old_ring[start], old_ring[end]) <= tolerance + 1e-12
                for p in old_ring[start:end]
            )
    for (a, b), (c, d) in combinations(
        [edge for ring in new_rings for edge in pairwise(ring)], 2
    ):
        assert not (
            cross(a, b, c) * cross(a, b, d) < 0 and cross(c, d, a) * cross(c, d, b) < 0
        )
    for i, (old_ring, new_ring) in enumerate(zip(old_rings, new_rings)):
        for p in (
            p for j, other_ring in enumerate(new_rings) if j != i for p in other_ring
        ):
            if not any(on_segment(p, a, b) for a, b in pairwise(old_ring)):
                assert encloses(new_ring, p) == encloses(old_ring, p)


def albers(longitude: float, latitude: float) -> tuple[float, float]:
    """Project a point to EPSG:5070 using the textbook logarithmic form of the Albers equations."""
    a, e = 6378137.0, 0.0818191910428158

    def m(degrees):
        return math.cos(math.radians(degrees)) / math.sqrt(
            1 - (e * math.sin(math.radians(degrees))) ** 2
        )

    def q(degrees):
        s = math.sin(math.radians(degrees))
        return (1 - e * e) * (
            s / (1 - (e * s) ** 2) - math.log((1 - e * s) / (1 + e * s)) / (2 * e)
        )

    n = (m(29.5) ** 2 - m(45.5) ** 2) / (q(45.5) - q(29.5))
    rho, rho_origin = (
        a * math.sqrt(m(29.5) ** 2 + n * q(29.5) - n * q(degrees)) / n
        for degrees in (latitude, 23)
    )
    theta = n * math.radians(longitude + 96 - (360 if longitude > 84 else 0))
    return rho * math.sin(theta), rho_origin - rho * math.cos(theta)


def projected_centroid(polygons: list) -> tuple[float, float, float]:
    """Return the centroid's x and y in metres and the area in square kilometres, using the trapezoid rule."""
    area = moment_x = moment_y = 0.0
    for polygon in polygons:
        for index, ring in enumerate(polygon):
            edges = list(pairwise(albers(*p) for p in ring))
            signed_area = math.fsum((a[0] + b[0]) * (b[1] - a[1]) for a, b in edges) / 2
            sign = math.copysign(1, signed_area) * (-1 if index else 1)
            area += sign * signed_area
            moment_x += (
                sign
                * math.fsum(
                    (a[0] ** 2 + a[0] * b[0] + b[0] ** 2) * (b[1] - a[1])
                    for a, b in edges
                )
                / 6
            )
            moment_y -= (
                sign
                * math.fsum(
                    (a[1] ** 2 + a[1] * b[1] + b[1] ** 2) * (b[0] - a[0])
                    for a, b in edges
                )
                / 6
            )
    return moment_x / area, moment_y / area, area / 1e6
