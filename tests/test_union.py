"""Tests for polygon union: hand-computed cases, random cases checked by brute force, and partitioning of large keys."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from inventmap.functions.rings import orientation, orientation_sign
from inventmap.operators import union
from inventmap.plans.geography.shapes import dissolve_combined_areas
from inventmap.sources.tables import POLYGONS_SCHEMA
from tests.brute_force import planar, unions
from tests.support import boundary_row, box, records, ring, sorted_tuples
from tests.test_geometry import star_ring

SQUARE = [[box(0, 0, 2, 2)]]
FRAME = [[box(0, 0, 6, 6), box(2, 2, 4, 4)]]


def cells(*corners: tuple) -> list:
    return [[[box(x, y, x + 1, y + 1)]] for x, y in corners]


# Each case holds the input shapes and the expected vertex count per ring of each polygon in their union.
UNION_CASES = {
    "overlap": ([SQUARE, [[box(1, 1, 3, 3)]]], [[8]]),
    "shared border": ([SQUARE, [[box(2, 0, 4, 2)[::-1]]]], [[6]]),
    "border shared in part": ([SQUARE, [[box(2, 0.5, 3, 1.5)]]], [[8]]),
    "common outer edge": ([SQUARE, [[box(1, 0, 3, 2)]]], [[8]]),
    "apart": ([SQUARE, [[box(5, 5, 6, 6)]]], [[4], [4]]),
    "corner to corner": (cells((0, 0), (1, 1)), [[4], [4]]),
    "corner on an edge": ([SQUARE, [[ring((2, 1), (3, 0), (3, 2))]]], [[5], [3]]),
    "swallowed": ([SQUARE, [[box(0.5, 0.5, 1, 1)]]], [[4]]),
    "swallowed but for a vertex": (
        [SQUARE, [[ring((1, 0), (1.5, 1), (0.5, 1))]]],
        [[5]],
    ),
    "cross": ([[[box(0, 1, 3, 2)]], [[box(1, 0, 2, 3)]]], [[12]]),
    "enclave": ([FRAME, [[box(2, 2, 4, 4)]]], [[4]]),
    "bridged lake": ([FRAME, [[box(2.5, 1, 3.5, 5)]]], [[4, 4, 4]]),
    "island with a pond": (
        [FRAME, [[box(2.2, 2.2, 3.8, 3.8), box(2.5, 2.5, 3, 3)]]],
        [[4, 4], [4, 4]],
    ),
    "courtyard": (cells(*set(product(range(3), repeat=2)) - {(1, 1)}), [[12, 4]]),
    "courtyard with a gate": (
        cells(*set(product(range(3), repeat=2)) - {(1, 1), (0, 0)}),
        [[12, 4]],
    ),
    "ring of corners": (cells((1, 0), (0, 1), (2, 1), (1, 2)), [[4]] * 4),
    "repeated vertices": (
        [[[ring((0, 0), (0, 0), (2, 0), (2, 2), (2, 2), (0, 2))]], [[box(1, 1, 3, 3)]]],
        [[8]],
    ),
}


def united(spark, cases: dict) -> dict:
    rows = [(key, shape) for key, members in cases.items() for shape in members]
    result = records(
        union.union_shapes(
            spark.createDataFrame(rows, f"geoid string, polygons {POLYGONS_SCHEMA}")
        )
    )
    assert {row["geoid"]: row["members"] for row in result} == {
        key: len(members) for key, members in cases.items()
    }
    return {row["geoid"]: planar.shape(row["polygons"]) for row in result}


def reorient_and_duplicate(members: list) -> list:
    reoriented = [
        [[[*coords[1:], coords[1]][::-1] for coords in polygon] for polygon in shape]
        for shape in reversed(members)
    ]
    return [*reoriented, members[0]]


def triangles(rng: random.Random, step: float) -> list:
    """Generate random triangles on a small lattice, where overlapping edges, T-junctions and triple crossings are common."""
    candidates = (
        [(rng.randrange(6), rng.randrange(6)) for _ in range(3)] for _ in range(9)
    )
    return [
        [[ring(*((x * step, y * step) for x, y in corners))]]
        for corners in candidates
        if planar.cross(*corners)
    ]


def connected_square_groups(squares: set) -> list[set]:
    """Return the connected components of grid squares, treating squares that share an edge as adjacent."""
    components, unvisited = [], set(squares)
    while unvisited:
        component = [unvisited.pop()]
        for x, y in component:
            neighbors = unvisited & {(x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)}
            component += neighbors
            unvisited -= neighbors
        components.append(set(component))
    return components


def edge_pairing_stats(edges_df) -> tuple[int, int, int]:
    """Return the number of grid cells with edge pairs, the total pair count and the maximum pairs per cell."""
    pair_counts_df = (
        union._join_edges_by_cell(union._explode_cells(edges_df), edges_df)
        .groupBy("cell_y", "cell_x")
        .count()
    )
    return tuple(pair_counts_df.agg(count("*"), F.sum("count"), F.max("count")).first())


def make_densified_shape(corners: list, edges_per_side: int) -> list:
    """Build a shape from the given corners, subdividing each side into `edges_per_side` edges."""
    sides = zip(corners, [*corners[1:], corners[0]])
    return [
        [
            ring(
                *(
                    tuple(point)
                    for side in sides
                    for point in np.linspace(
                        *side, edges_per_side, endpoint=False
                    ).tolist()
                )
            )
        ]
    ]


@pytest.fixture(scope="module")
def cases() -> dict:
    rng = random.Random(3)
    shapes_by_case = {name: members for name, (members, _) in UNION_CASES.items()}
    shapes_by_case |= {
        f"turned {name}": reorient_and_duplicate(members)
        for name, members in shapes_by_case.items()
    }
    for i in range(25):
        shapes_by_case[f"mosaic {i}"] = cells(
            *(cell for cell in product(range(7), repeat=2) if rng.random() < 0.65)
        )
        shapes_by_case[f"triangles {i}"] = triangles(rng, 1)
        # Doubles cannot represent 0.1 exactly, so points that are collinear in decimal end up slightly off the line.
        shapes_by_case[f"slivers {i}"] = triangles(rng, 0.1)
        star_radii = ([rng.uniform(0.3, 2) for _ in range(12)] for _ in range(4))
        shapes_by_case[f"stars {i}"] = [
            [[ring(*star_ring(radii, rng.uniform(-100, -98), 40))]]
            for radii in star_radii
        ]
    return shapes_by_case


@pytest.fixture(scope="module")
def results(spark, cases) -> dict:
    return united(spark, cases)


@pytest.mark.parametrize("name", UNION_CASES)
def test_union_matches_hand_computed_cases(results, name):
    members, ring_sizes = UNION_CASES[name]
    assert [
        [len(coords) - 1 for coords in polygon] for polygon in results[name]
    ] == ring_sizes
    unions.assert_is_union(list(map(planar.shape, members)), results[name])


@pytest.mark.parametrize("name", UNION_CASES)
def test_union_is_invariant_to_order_orientation_and_duplicates(results, name):
    assert results[f"turned {name}"] == results[name]


@pytest.mark.parametrize("kind", ["mosaic", "triangles", "stars"])
def test_union_of_random_shapes_matches_brute_force(cases, results, kind):
    for key in (key for key in cases if key.startswith(kind)):
        unions.assert_is_union(list(map(planar.shape, cases[key])), results[key])


def test_mosaic_polygon_and_hole_counts_match_flood_fill(cases, results):
    for key in (key for key in cases if key.startswith("mosaic")):
        components = connected_square_groups(
            {planar.shape(cell)[0][0][0] for cell in cases[key]}
        )
        ring_counts = [
            len(
                connected_square_groups(
                    set(product(range(-1, 8), repeat=2)) - component
                )
            )
            for component in components
        ]
        assert sorted(map(len, results[key])) == sorted(ring_counts)


def test_nearly_coincident_edges_produce_valid_shape(cases, results):
    for key in (key for key in cases if key.startswith("slivers")):
        members = list(map(planar.shape, cases[key]))
        crossings = unions.crossing_points(
            [edge for member in members for edge in unions.edges_of(member)]
        )
        unions.assert_valid_shape(results[key])
        assert unions.covered_area([results[key]], set()) == pytest.approx(
            unions.covered_area(members, crossings)
        )


def test_orientation_sign_is_exact_for_nearly_collinear_points():
    offsets = np.array(list(product(range(64), repeat=2)))
    points = 0.5 + offsets * 2.0**-53
    a = np.array([12.0, 12.0])
    b = np.array([24.0, 24.0])
    expected = np.sign(offsets[:, 1] - offsets[:, 0])
    assert (orientation_sign(points, a, b) == expected).all()
    assert (np.sign(orientation(points, a, b)) != expected).any()


def test_union_handles_duplicate_null_and_malformed_shapes(spark):
    # The malformed rings are synthetic.
    unclosed_ring = box(1, 1, 3, 3)[:-1]
    invalid_ring = ring((0, 0), (math.nan, 1), (1e300, 1))
    rows = [
        (1, FRAME),
        (1, FRAME),
        (1, None),
        (2, None),
        (None, SQUARE),
        (3, SQUARE),
        (3, [[unclosed_ring], [invalid_ring]]),
    ]
    shapes_df = spark.createDataFrame(
        rows, f"`area.key` int, polygons {POLYGONS_SCHEMA}"
    )
    frame_row, (key, member_count, [[shell]]) = sorted_tuples(
        union.union_shapes(shapes_df, "area.key")
    )
    assert frame_row == (1, 2, FRAME) and (key, member_count, len(shell)) == (3, 2, 9)
    assert union.union_shapes(shapes_df.limit(0), "area.key").isEmpty()


def test_interior_edges_of_large_key_cancel_before_edge_join(spark):
    grid_size = 120
    corner_template = (
        "struct(double(id % {0} + {1}) AS x, double(id DIV {0} + {2}) AS y)"
    )
    square_sql = ", ".join(
        corner_template.format(grid_size, *offset)
        for offset in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    )
    shapes_df = spark.range(grid_size**2).selectExpr(
        "'all' AS key", f"array(array(array({square_sql}))) AS polygons"
    )
    edges_df = union._weighted_edges(shapes_df)
    cell_count, _, max_pairs_per_cell = edge_pairing_stats(edges_df)
    # A corner cell has the most pairs: it contains three horizontal edges and two vertical edges.
    assert (
        edges_df.count() == 4 * grid_size
        and cell_count >= grid_size
        and max_pairs_per_cell == 5 * 5
    )

    ((_, member_count, [[shell]]),) = sorted_tuples(
        union.union_shapes(shapes_df, "key")
    )
    assert (member_count, len(shell)) == (grid_size**2, 4 * grid_size + 1)


def test_edge_pairs_scale_linearly_on_long_horizontal_borders(spark):
    def make_strips_df(edges_per_side: int):
        rectangles = [(0, 0), (64, 0), (64, 8), (0, 8)], [
            (32, 4),
            (96, 4),
            (96, 12),
            (32, 12),
        ]
        rows = [
            ("all", make_densified_shape(corners, edges_per_side))
            for corners in rectangles
        ]
        return spark.createDataFrame(rows, f"key string, polygons {POLYGONS_SCHEMA}")

    (_, coarse_pairs, coarse_max_per_cell), (_, fine_pairs, fine_max_per_cell) = (
        edge_pairing_stats(union._weighted_edges(make_strips_df(edges_per_side)))
        for edges_per_side in (1024, 4096)
    )
    assert (
        fine_pairs <= 4.1 * coarse_pairs
        and fine_max_per_cell <= 1.1 * coarse_max_per_cell
    )

    ((_, _, [[shell]]),) = sorted_tuples(
        union.union_shapes(make_strips_df(4096), "key")
    )
    assert len(shell) == 6 * 4096 + 1


def test_coverage_propagates_across_many_grid_cells(spark):
    rng = random.Random(11)

    def make_densified_star() -> list:
        corners = star_ring(
            [rng.uniform(0.3, 2) for _ in range(7)],
            rng.uniform(-100, -98),
            rng.uniform(-1, 1),
        )
        return make_densified_shape(list(corners), rng.choice([1, 5, 12]))

    stars_by_key = {str(i): [make_densified_star() for _ in range(3)] for i in range(8)}
    for key, result in united(spark, stars_by_key).items():
        unions.assert_is_union(list(map(planar.shape, stars_by_key[key])), result)


def test_dissolve_counts_overlaps_once_and_overwrites_previous_output(
    spark, data, warehouse
):
    west = [box(-100, 30, -98, 32), box(-99.8, 30.2, -99.4, 30.6)]
    east = [box(-99, 30, -97, 32)]
    areas = [
        boundary_row("1", "", west) | {"csafp": "010"},
        boundary_row("2", "", east) | {"csafp": "010"},
        boundary_row("3", ""),
    ]
    data.add(
        "area_boundaries",
        [*areas, boundary_row("4", "", east, [box(0, 0, 1, 1)]) | {"csafp": "10"}],
    )
    warehouse.write("combined_area_boundaries", spark.range(5))
    dissolve_combined_areas(spark, data.path, warehouse.root)

    merged_row, single_member_row = sorted_tuples(
        warehouse.read("combined_area_boundaries")
    )
    assert single_member_row[:5] == ("10", 1, [east, [box(0, 0, 1, 1)]], 2, 0)
    assert merged_row[:2] + merged_row[3:5] == ("010", 2, 1, 1)
    shell = ring(
        *((x, 30) for x in range(-100, -96)), *((x, 32) for x in range(-97, -101, -1))
    )
    expected = planar.projected_centroid(planar.shape([[shell, west[1]]]))
    assert (*planar.albers(*merged_row[6:]), merged_row[5]) == pytest.approx(
        expected, rel=1e-9
    )
