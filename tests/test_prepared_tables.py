"""Tests that the persisted grid and bucketed tables avoid recomputation and shuffles without changing results."""

import math
import random
import re
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, size

from inventmap import runtime
from inventmap.cli import main
from inventmap.operators import boundary_grid
from inventmap.operators.spatial_join import with_areas, with_cells
from inventmap.plans.attribution import audits, recent, technologies
from inventmap.plans.attribution.inputs import BUCKETED, PatentRecords
from inventmap.plans.attribution.preparing import (
    build_patent_buckets,
    prepare_attribution,
)
from inventmap.plans.geography.grid import build_boundary_grid
from inventmap.plans.geography.shapes import locate_points
from inventmap.plans.prepared import PREPARED_SETTING
from inventmap.settings import ALL_YEARS
from inventmap.sources.bucketed import read_bucketed, write_bucketed
from inventmap.sources.tables import read_table
from inventmap.sources.warehouse import Warehouse
from tests.brute_force import planar
from tests.support import (
    assert_same_rows,
    boundary_row,
    box,
    ring,
    run_sql,
    session_settings,
    stopped_before_publishing,
    sorted_tuples,
)
from tests.test_attribution import inventor_rows, patent
from tests.test_geometry import edge_case_areas, star_ring
from tests.test_scaling import final_plan


def forbid_grid_build():
    return mock.patch.object(
        boundary_grid, "_coarsest_cells", side_effect=AssertionError("a grid was built")
    )


def add_points(data, points: list[tuple]):
    location_rows = [
        {"location_id": f"{i:05d}", "longitude": x, "latitude": y}
        for i, (x, y) in enumerate(points)
    ]
    return data.add("locations", location_rows)


@pytest.mark.parametrize(("cell_degrees", "limit"), [(64.0, 32 << 20), (11.2, 0)])
def test_subdivided_grid_matches_brute_force_point_in_polygon(
    spark, data, monkeypatch, cell_degrees, limit
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", limit)
    wavy_ring = ring(
        *star_ring([0.9 + 0.05 * math.sin(step / 2) for step in range(377)], 3, 2)
    )
    areas = [
        *edge_case_areas(),
        boundary_row("F", "inside others", [wavy_ring]),
        boundary_row("G", "", [box(-99, -99, 99, 99)]),
    ]
    rng = random.Random(2)
    points = [
        (x / 4, y / 4) for x in range(-28, 36, 2) for y in range(-28, 28)
    ] + planar.ring_points(wavy_ring)
    points += [(rng.uniform(1.9, 4.1), rng.uniform(0.9, 3.1)) for _ in range(600)]
    shapes = {area["geoid"]: planar.shape(area["polygons"]) for area in areas}
    expected = [
        [geoid for geoid in shapes if planar.strictly_inside(shapes[geoid], point)]
        for point in points
    ]

    add_points(data, points).add("area_boundaries", areas)
    grid = boundary_grid.build_grid(
        read_table(spark, data.path, "area_boundaries"), cell_degrees, max_edges=2
    )
    located_df = with_areas(read_table(spark, data.path, "locations"), grid)
    assert grid.depth >= 3
    assert [
        geoids for _, geoids in sorted_tuples(located_df, "location_id", "geoids")
    ] == expected


def test_grid_limits_candidate_edges_for_points_near_detailed_boundary(spark, data):
    def compute_radii(angles: np.ndarray) -> np.ndarray:
        return 0.05 + 0.002 * np.sin(40 * angles)

    num_vertices = 30_000
    centre = np.array([-99.94, 40.06])
    boundary_ring = ring(
        *star_ring(
            compute_radii(np.arange(num_vertices) * 2 * math.pi / num_vertices), *centre
        )
    )
    rng = np.random.default_rng(1)
    angles = rng.uniform(0, 2 * math.pi, 2000)
    offsets = rng.choice([-1e-4, -1e-6, 1e-6, 1e-4], 2000)
    points = centre + (compute_radii(angles) + offsets)[:, None] * np.column_stack(
        (np.cos(angles), np.sin(angles))
    )
    add_points(data, points.tolist()).add(
        "area_boundaries", [boundary_row("A", "", [boundary_ring])]
    )
    locations_df, boundaries_df = (
        read_table(spark, data.path, name) for name in ("locations", "area_boundaries")
    )

    grid = boundary_grid.build_grid(boundaries_df, max_edges=32)
    edge_count = size(flatten("cell_areas.edges"))
    assert with_cells(locations_df, grid).agg(F.max(edge_count)).first()[0] <= 32
    assert grid.cells.agg(F.sum(edge_count)).first()[0] < 1.2 * num_vertices
    assert [
        bool(row[1])
        for row in sorted_tuples(
            with_areas(locations_df, grid), "location_id", "geoids"
        )
    ] == list(offsets < 0)


def test_persisted_grid_is_reused_until_boundaries_change(
    spark, data, warehouse, tmp_path
):
    add_points(data, [(0.5, 0.5), (5.5, 5.5)]).add(
        "area_boundaries", [boundary_row("A", "First")]
    )
    assert build_boundary_grid(
        spark, data.path, warehouse.root, cell_degrees=4.0
    ).collect() == [(0, 0, 0, 1, 4)]
    with session_settings(spark, {PREPARED_SETTING: ""}):
        with forbid_grid_build():
            main(
                [
                    "locate_points",
                    data.path,
                    "--prepared-dir",
                    warehouse.root,
                    "--save-to",
                    str(tmp_path / "found"),
                ]
            )
        assert sorted_tuples(spark.read.parquet(str(tmp_path / "found"))) == [
            ("00000", "A", "First")
        ]
        data.add("area_boundaries", [boundary_row("B", "Second", [box(5, 5, 6, 6)])])
        assert sorted_tuples(locate_points(spark, data.path), "geoid") == [
            ("A",),
            ("B",),
        ]


@pytest.fixture(scope="module")
def prepared(spark, data_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("prepared")))
    prepare_attribution(spark, data_dir, warehouse.root)
    return warehouse


@pytest.mark.parametrize(
    "job",
    [
        locate_points,
        recent.inventor_points,
        audits.attribution_funnel,
        technologies.all_technology_panel,
    ],
)
def test_jobs_on_prepared_tables_match_reference_sql(spark, data_dir, prepared, job):
    with session_settings(
        spark, {PREPARED_SETTING: prepared.root}
    ), forbid_grid_build():
        assert_same_rows(job(spark, data_dir), run_sql(data_dir, job.__name__))


def test_bucketed_tables_join_and_aggregate_without_shuffle(spark, data_dir, prepared):
    def count_inventors(records: PatentRecords):
        return (
            records.inventors_of(records.aerospace_patents(ALL_YEARS))
            .groupBy("patent_id", "category")
            .count()
        )

    bucketed_df, unbucketed_df = (
        count_inventors(PatentRecords(spark, data_dir, prepared=tables))
        for tables in (prepared, None)
    )
    plan = final_plan(bucketed_df)
    assert (
        plan.count("SortMergeJoin") == 2
        and plan.count("Bucketed: true") == 3
        and "Exchange" not in plan
    )
    assert "Exchange" in final_plan(unbucketed_df) and sorted_tuples(
        bucketed_df
    ) == sorted_tuples(unbucketed_df)


def test_rerunning_preparation_writes_no_tables(spark, data_dir, prepared):
    with mock.patch.object(
        Warehouse, "_publish", side_effect=AssertionError("a table was written")
    ):
        prepare_attribution(spark, data_dir, prepared.root)


@pytest.fixture
def lopsided(data):
    """Build a skewed dataset in which patent 0 has most of the inventor and CPC rows."""
    cpc_rows = [
        {"patent_id": patent_id, "subsection_id": "B64", "group_id": "B64C"}
        for patent_id in "0" * 50 + "123"
    ]
    data.add("patents", [patent(patent_id) for patent_id in "0123"]).add(
        "cpc_current", cpc_rows
    ).add("locations", [])
    return data.add(
        "patent_inventors",
        inventor_rows({"0": ["a"] * 60, "1": ["a", None], "2": ["b"], "9": ["a"]}),
    )


def test_hot_key_inventors_are_excluded_from_buckets_but_included_in_results(
    spark, lopsided, warehouse
):
    team_sizes_df = build_patent_buckets(
        spark, lopsided.path, warehouse.root, buckets=5, max_team_rows=10
    )
    assert sorted_tuples(team_sizes_df, "patent_id", "inventor_rows") == [
        ("0", 60),
        ("1", 2),
        ("2", 1),
    ]
    assert [
        warehouse.read(name).count() for name in (*BUCKETED.values(), "crowded_teams")
    ] == [4, 4, 4, 60]


def test_stale_and_partially_rebuilt_buckets_are_ignored(spark, lopsided, warehouse):
    def is_bucketed() -> bool:
        return PatentRecords(spark, lopsided.path, prepared=warehouse).is_bucketed

    build_patent_buckets(spark, lopsided.path, warehouse.root)
    assert is_bucketed()
    with stopped_before_publishing("crowded_teams"):
        build_patent_buckets(spark, lopsided.path, warehouse.root, max_team_rows=10)
    assert not is_bucketed()
    build_patent_buckets(spark, lopsided.path, warehouse.root)
    lopsided.add("patents", [patent("9")])
    assert not is_bucketed()


def test_bucketing_persists_across_sessions_without_permanent_catalog_tables(
    spark, tmp_path
):
    root = str(tmp_path / "o'clock 100%")
    write_bucketed(
        Warehouse(spark, root),
        "numbers",
        spark.range(20).selectExpr("id % 4 AS `the key`"),
        "the key",
        3,
    )
    counts_df = (
        read_bucketed(Warehouse(spark.newSession(), root), "numbers")
        .groupBy("the key")
        .count()
    )
    assert "Exchange" not in final_plan(counts_df) and sorted_tuples(counts_df) == [
        (key, 5) for key in range(4)
    ]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    assert all(
        re.search(r"_0000[0-2]\.", file)
        for file in Warehouse(spark, root).read("numbers").inputFiles()
    )
