"""Tests comparing the iterative operators with reference implementations."""

import math
import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from inventmap.operators import components
from inventmap.operators.components import connected_components
from inventmap.operators.geometric_median import geometric_medians
from inventmap.operators.networks import find_hotspots
from inventmap.operators.pagerank import pagerank
from inventmap.plans.networks.centres import inventor_hotspots
from inventmap.plans.networks.collaboration import inventor_networks
from inventmap.runtime import materialize
from tests.brute_force.graphs import flood_fill, min_mean_distance, solve_pagerank
from tests.support import assert_same_rows, records, session_settings, sorted_tuples
from tests.test_scaling import final_plan


@pytest.mark.parametrize("edges_per_lot", [10, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_per_lot):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(5000, 5000), (1, 0)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2300, 2400)) for _ in range(150)
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)

    edges_df = spark.createDataFrame(edges, "a long, b long")
    nodes_by_component = defaultdict(list)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        for node, component in sorted_tuples(
            connected_components(edges_df, edges_per_lot)
        ):
            nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        flood_fill(neighbours.keys() - {5000}, neighbours.get)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("edges", [[], [(1, 1), (2, None)]])
def test_graph_without_valid_edges_has_no_components(spark, edges):
    assert (
        sorted_tuples(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == []
    )


def test_merge_task_bounds_input_and_output_bytes_with_long_ids(spark):
    edges_df = spark.range(40_000).selectExpr(
        "lpad(id, 1000, '0') AS a", "lpad(id + 1, 1000, '0') AS b"
    )
    with mock.patch.object(
        type(edges_df), "mapInArrow", autospec=True
    ) as mock_map_in_arrow:
        components._choose_merges(edges_df, components.EDGES_PER_CHUNK, 0)
    input_df, map_func, _ = mock_map_in_arrow.call_args.args
    consumed_batch_sizes = []

    def iter_batches():
        for batch in input_df.toArrow().to_batches(1000):
            consumed_batch_sizes.append(batch.nbytes)
            yield batch

    first_output_batch = next(map_func(iter_batches()))
    assert sum(consumed_batch_sizes) < 40 << 20 and first_output_batch.nbytes < 20 << 20


def test_hash_collisions_do_not_merge_distinct_nodes(monkeypatch):
    monkeypatch.setattr(components, "_NODES_PER_SLICE", 2)
    proposals = sorted_tuples(
        pa.Table.from_batches(
            components._propose_merges(pa.array([7] * 8), pa.array("abxybcyz"))
        )
    )
    assert {node for node, _, _ in proposals} == set("abcxyz")
    assert all((node in "abc") == (target in "abc") for node, target, _ in proposals)


def test_pagerank_is_computed_per_graph(spark):
    graphs = {
        1: {("a", "b"): 5, ("b", "c"): 1, ("b", "d"): 2, ("x", "y"): 1},
        2: {("a", "b"): 1},
    }
    graphs[3] = {(str(n), str(n + 1)): 1 + n for n in range(60)} | {
        ("hub", f"spoke {n}"): 1 for n in range(200)
    }
    rows = [
        (graph_id, *edge, weight)
        for graph_id, weights in graphs.items()
        for edge, weight in weights.items()
    ]
    edges_df = spark.createDataFrame(rows, "graph int, a string, b string, weight long")
    expected = [
        (graph_id, *node)
        for graph_id, weights in graphs.items()
        for node in solve_pagerank(weights)
    ]
    assert_same_rows(pagerank(edges_df, "graph"), expected, tolerance=1e-10)


def test_pagerank_iterations_do_not_use_broadcast_joins(spark):
    edges_df = spark.range(5).selectExpr(
        "1 AS graph", "id AS a", "(id + 1) % 5 AS b", "1L AS weight"
    )
    with mock.patch(
        "inventmap.operators.pagerank.materialize", wraps=materialize
    ) as mock_materialize:
        assert_same_rows(
            pagerank(edges_df, "graph"), [(1, node, 2, 2, 0.2) for node in range(5)]
        )
    plan = final_plan(mock_materialize.call_args.args[0])
    assert "Join" in plan and "Broadcast" not in plan


def test_hotspot_cells_connect_diagonally_and_across_axes(spark):
    dense = [(-1, 1, 6), (0, 0, 6), (1, -1, 6), (3, -1, 6)]
    sparse = [(2, y, 1) for y in range(-3, 3)]
    cells_df = spark.createDataFrame(
        dense + sparse, "cell_x int, cell_y int, inventor_rows long"
    )
    assert_same_rows(
        find_hotspots(cells_df, 2.0),
        [(*cell, -1, 1, 3, 18) for cell in dense[:3]] + [(3, -1, 6, 3, -1, 1, 6)],
    )


def test_geometric_medians_of_edge_case_groups(spark):
    rng = random.Random(4)
    groups = {
        "coincident": [(0.1, 1e6 / 3, 1 / 3)] * 3,
        "pair": [(0, 0, 1), (10, 10, 1)],
        "on a line": [(x, 2 * x, 1) for x in (0, 1, 5, 6, 1000)],
        "heavy point": [(7e5, 7e5, 1000), (0, 0, 0.001), (-1e6, 5, 0.002)],
        "barely heavy point": [(0, 0, 1.415), (1e6, 0, 1), (0, 1e6, 1)],
        "tight cluster": [(rng.gauss(1e6, 1), rng.gauss(1e6, 1), 1) for _ in range(200)]
        + [(0, 0, 1e-4)],
        "cloud": [
            (rng.gauss(0, 1e6), rng.expovariate(1e-5), rng.random())
            for _ in range(3000)
        ],
    }
    rows = [
        (name, *map(float, point))
        for name, points in groups.items()
        for point in points
    ]
    points_df = spark.createDataFrame(
        rows, "name string, x double, y double, weight double"
    )
    medians_by_group = {
        row["name"]: row for row in records(geometric_medians(points_df, ["name"]))
    }
    assert medians_by_group.keys() == groups.keys()
    for name, row in medians_by_group.items():
        x, y, weight = np.array(groups[name], float).T
        mean_distance = np.average(
            np.hypot(x - row["median_x"], y - row["median_y"]), weights=weight
        )
        assert row["mean_distance"] == pytest.approx(mean_distance, rel=1e-9)
        assert mean_distance <= min_mean_distance(x, y, weight) * 1.0001, name


def test_null_inventor_ids_do_not_connect_networks(spark, data):
    teams = {
        "1": ["b", "c", "c", None],
        "2": ["c", "Z"],
        "3": ["alone", None],
        "4": [None],
        "5": ["alone"],
    }
    data.add(
        "patent_inventors",
        [
            {"patent_id": patent_id, "inventor_id": inventor_id}
            for patent_id in teams
            for inventor_id in teams[patent_id]
        ],
    )
    expected = [
        ("Z", 1, "Z", 3),
        ("alone", 2, "alone", 1),
        ("b", 1, "Z", 3),
        ("c", 2, "Z", 3),
    ]
    assert sorted_tuples(inventor_networks(spark, data.path)) == expected


def test_hotspots_include_cells_at_density_threshold_and_ignore_invalid_coordinates(
    spark, data
):
    counts_by_longitude = {-0.01: 4, 0.0: 1, 180.0: 1, 180.5: 9, math.nan: 9, None: 9}
    data.add(
        "locations",
        [
            {"location_id": str(x), "country": "US", "longitude": x, "latitude": 1.0}
            for x in counts_by_longitude
        ],
    )
    data.add(
        "patent_inventors",
        [
            {"patent_id": "1", "location_id": str(x)}
            for x in Counter(counts_by_longitude).elements()
        ],
    )
    assert sorted_tuples(inventor_hotspots(spark, data.path)) == [
        (-1, 16, 4, -1, 16, 1, 4)
    ]
