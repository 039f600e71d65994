"""Tests for point-in-polygon joins, simplification and centroids on edge-case geometries."""

import json
import math
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inventmap.operators.simplify import simplify_shape
from inventmap.operators.spatial_join import with_areas
from inventmap.plans.geography.shapes import (
    area_centroids,
    build_map_layer,
    project_equal_area,
    simplify_boundaries,
)
from inventmap.sources.tables import read_table
from tests.brute_force import planar
from tests.support import (
    assert_same_rows,
    boundary_row,
    box,
    panel_row,
    ring,
    sorted_tuples,
)


def star_ring(radii: list[float], x: float = 0, y: float = 0) -> list[tuple]:
    step = 2 * math.pi / len(radii)
    return [
        (x + radius * math.cos(i * step), y + radius * math.sin(i * step))
        for i, radius in enumerate(radii)
    ]


def edge_case_areas() -> list[dict]:
    rng = random.Random(7)
    comb = ring(
        (-6, -6),
        (0, -6),
        (0, -1),
        (-1, -5),
        (-2, -1),
        (-3, -5),
        (-3, -1),
        (-6, -1),
        (-4, -3),
    )
    return [
        boundary_row(
            "A",
            "hole and island",
            [box(0, 0, 6, 6), box(1, 1, 5, 5)[::-1]],
            [box(2, 2, 3, 3)],
        ),
        boundary_row("B", "shares a border", [box(6, 0, 8, 6)[::-1]]),
        boundary_row("C", "overlaps both", [ring((4, -2), (8, 2), (4, 6), (0, 2))]),
        boundary_row("D", "comb", [comb]),
        boundary_row(
            "E",
            "jagged",
            [ring(*star_ring([rng.uniform(0.5, 4) for _ in range(150)], -3, 3))],
        ),
    ]


@pytest.mark.parametrize("cell_degrees", [0.25, 0.7, 2.0, 100.0])
def test_spatial_join_is_independent_of_grid_cell_size(spark, data, cell_degrees):
    areas, rng = edge_case_areas(), random.Random(1)
    points = [(x / 4, y / 4) for x in range(-28, 36) for y in range(-28, 28)]
    points += [(rng.uniform(-7, 9), rng.uniform(-7, 7)) for _ in range(1000)]
    points += planar.ring_points(areas[-1]["polygons"][0][0])
    expected = [
        [
            a["geoid"]
            for a in areas
            if planar.strictly_inside(planar.shape(a["polygons"]), p)
        ]
        for p in points
    ]
    invalid_points = [
        (None, 0.5),
        (math.nan, 0.1),
        (0.1, math.nan),
        (math.inf, 0.5),
        (-1e300, 1e300),
    ]

    locations = [
        {"location_id": f"{i:05d}", "longitude": x, "latitude": y}
        for i, (x, y) in enumerate(points + invalid_points)
    ]
    data.add("locations", locations).add("area_boundaries", areas)
    locations_df, boundaries_df = (
        read_table(spark, data.path, name) for name in ("locations", "area_boundaries")
    )
    joined_df = with_areas(locations_df, boundaries_df, cell_degrees)
    assert [
        geoids for _, geoids in sorted_tuples(joined_df, "location_id", "geoids")
    ] == expected + [[]] * len(invalid_points)


def run_simplification(polygons: list, tolerance: float) -> list:
    closed = [
        [[*vertices, vertices[0]] for vertices in polygon] for polygon in polygons
    ]
    simplified = simplify_shape(
        [[np.array(vertices, float) for vertices in polygon] for polygon in closed],
        tolerance,
    )
    result = [
        [list(map(tuple, vertices.tolist())) for vertices in polygon]
        for polygon in simplified
    ]
    planar.assert_valid_simplification(closed, result, tolerance)
    return result


def radii_strategy(low: float, high: float):
    return st.lists(st.floats(low, high), min_size=24, max_size=60)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    radii_strategy(1.02, 1.5),
    radii_strategy(0.62, 1.0),
    radii_strategy(0.2, 0.6),
    st.floats(0.01, 3),
)
def test_nested_rings_stay_valid_at_any_tolerance(shell, hole, island, tolerance):
    run_simplification(
        [[star_ring(shell), star_ring(hole)], [star_ring(island)]], tolerance
    )


def test_simplification_removes_protrusion_unless_it_contains_a_hole():
    shell = [(0, 0), (10, 0), (10, 10), (6, 10), (5, 10.9), (4, 10), (0, 10)]
    assert len(run_simplification([[shell]], 1)[0][0]) == 5
    assert (5, 10.9) in run_simplification([[shell, star_ring([0.1] * 8, 5, 10.4)]], 1)[
        0
    ][0]


def test_simplification_preserves_concavity_containing_another_polygon():
    shell = [(0, 0), (10, 0), (10, 10), (6, 10), (5, 9.1), (4, 10), (0, 10)]
    mainland, island = run_simplification([[shell], [star_ring([0.1] * 8, 5, 9.6)]], 1)
    assert (5, 9.1) in mainland[0] and len(island[0]) == 4


@pytest.mark.parametrize("seed", range(10))
def test_simplification_retains_few_extra_vertices_for_nearby_islands(seed):
    rng = random.Random(seed)
    coast = [
        (step * 0.003, y)
        for step, y in enumerate(accumulate(rng.gauss(0, 0.004) for _ in range(600)))
    ]
    islands = [
        [star_ring([1e-5] * 3, x, y + 0.001)] for x, y in rng.sample(coast[1:-1], 4)
    ]
    mainland = [*coast, (2, -2), (0, -2)]
    simplified_shell = run_simplification([[mainland], *islands], 0.01)[0][0]
    assert len(simplified_shell) <= 1.5 * len(
        planar.douglas_peucker([*mainland, mainland[0]], 0.01)
    )


@pytest.mark.parametrize("width", [0.002, 0.005, 0.01])
def test_simplified_narrow_spiral_does_not_self_intersect(width):
    def make_spiral(offset):
        polar = ((0.03 + offset + step / 5000, step / 20) for step in range(300))
        return [
            (radius * math.cos(angle), radius * math.sin(angle))
            for radius, angle in polar
        ]

    assert (
        len(
            run_simplification([[make_spiral(0) + make_spiral(width)[::-1]]], 0.01)[0][
                0
            ]
        )
        < 100
    )


def test_simplification_allows_hole_touching_its_shell():
    shell = [(0, 0), (5, -0.5), (10, 0), (10, 10), (5, 10.1), (0, 10)]
    assert len(run_simplification([[shell, [(5, -0.5), (6, 2), (4, 2)]]], 1)[0][0]) == 6


def test_simplification_removes_duplicate_and_collinear_vertices_but_keeps_tiny_polygons(
    spark, data
):
    redundant_ring = ring(
        (0, 0), (0, 0), (0.5, 0), (1, 0), (1, 0), (1, 1), (0.5, 1.001), (0, 1)
    )
    data.add(
        "area_boundaries",
        [boundary_row("1", "", [redundant_ring], [box(2, 2, 2.001, 2.001)])],
    )
    ((_, (mainland, island), count_before, count_after),) = sorted_tuples(
        simplify_boundaries(spark, data.path)
    )
    assert (mainland, len(island[0]), count_before, count_after) == (
        [box(0, 0, 1, 1)],
        4,
        14,
        9,
    )


def test_invalid_coordinates_are_not_projected(spark, data):
    invalid_points = [(None, 40.0), (-96.0, math.nan), (40.0, -96.0), (181.0, 0.0)]
    data.add(
        "locations",
        [
            {"location_id": str(x), "longitude": x, "latitude": y}
            for x, y in invalid_points
        ],
    )
    assert sorted_tuples(project_equal_area(spark, data.path).drop("location_id")) == [
        (None,) * 4
    ] * len(invalid_points)


def test_centroids_are_independent_of_winding_start_vertex_and_polygon_order(
    spark, data
):
    shell = box(-100, 30, -98, 32)
    hole = box(-99.9, 30.1, -99, 31)
    island = box(-90, 40, -89, 41)
    reordered_shell = [*shell[2:], *shell[1:3]][::-1]
    data.add("area_boundaries", [boundary_row("1", "", [shell, hole], [island])])
    data.add(
        "area_boundaries",
        [boundary_row("2", "", [island[::-1]], [reordered_shell, hole])],
    )
    first, second = sorted_tuples(
        area_centroids(spark, data.path), "lon", "lat", "area_km2"
    )
    assert_same_rows([first], [second])
    expected = planar.projected_centroid(planar.shape([[shell, hole], [island]]))
    assert (*planar.albers(*first[:2]), first[2]) == pytest.approx(expected, rel=1e-9)


def test_map_layer_contains_core_areas_and_is_overwritten_on_rerun(
    spark, data, warehouse
):
    data.add(
        "area_boundaries",
        [
            boundary_row(geoid, f"Area {geoid}", [box(-100, 30, -99, 31)])
            for geoid in "123"
        ],
    )
    data.add(
        "area_panel",
        [panel_row("1", "x", 2000, 0)] * 2 + [panel_row("2", "x", 2000, 1, "060")],
    )
    build_map_layer(spark, data.path, warehouse.root)
    build_map_layer(
        spark,
        data.add("area_panel", [panel_row("3", None, 2001, 1)]).path,
        warehouse.root,
    )

    (layer_path,) = Path(warehouse.paths("map_layer")[0]).glob("*.geojson")
    properties = [
        feature["properties"]
        for feature in json.loads(layer_path.read_text())["features"]
    ]
    assert properties == [
        {"GEOID": "1", "NAME": "Area 1"},
        {"GEOID": "3", "NAME": "Area 3"},
    ]
    assert sorted_tuples(warehouse.read("map_centroids"), "geoid") == [("1",), ("3",)]
