"""Tests for the patent counting methods on a small geography with hand-computed expected results.

Area A is a square with a hole. Area B shares a border with it, and has an island that area C overlaps.
"""

import random
from fractions import Fraction

import pytest

from inventmap.operators import flows
from inventmap.operators.attribution import sum_shares_exactly
from inventmap.plans.attribution import audits, preparing, recent, technologies
from inventmap.plans.attribution.inputs import PatentRecords
from inventmap.plans.geography.inputs import Boundaries
from inventmap.plans.networks.centres import median_centres
from inventmap.plans.networks.collaboration import (
    area_centrality,
    area_collaboration,
    inventor_moves,
)
from inventmap.settings import ALL_YEARS
from inventmap.sources.tables import POLYGONS_SCHEMA, read_table
from inventmap.streaming.attribution import stream_area_attribution
from tests.brute_force.planar import albers
from tests.support import (
    assert_same_rows,
    boundary_row,
    box,
    publication_row,
    state_reports,
    stopped_before_publishing,
    sorted_tuples,
)
from tests.test_scaling import final_plan

POINTS = {
    "a": (1, 1),
    "b": (15, 5),
    "hole": (5, 5),
    "border": (10, 5),
    "island": (31, 1),
    "unknown": (None, 1),
}
TEAMS = {
    "1": ["a", "a", "b"],
    "2": ["a", "hole", "unknown"],
    "3": ["border"],
    "4": ["island", "abroad", None],
}


def inventor_rows(teams: dict) -> list[dict]:
    return [
        {"patent_id": patent_id, "location_id": location}
        for patent_id, locations in teams.items()
        for location in locations
    ]


def patent(patent_id: str, date: str = "2020-01-07", kind: str = "utility") -> dict:
    return {
        "patent_id": patent_id,
        "country": "US",
        "patent_date": date,
        "patent_type": kind,
    }


@pytest.fixture
def geography(spark, data):
    areas = [
        boundary_row("A", "Area A", [box(0, 0, 10, 10), box(4, 4, 6, 6)]),
        boundary_row("B", "Area B", [box(10, 0, 20, 10)], [box(30, 0, 32, 2)]),
        boundary_row("C", "Area C", [box(29, 0, 33, 3)]),
    ]
    locations = [
        {"location_id": key, "country": "US", "longitude": x, "latitude": y}
        for key, (x, y) in POINTS.items()
    ]
    locations.append(
        {"location_id": "abroad", "country": "us", "longitude": 1, "latitude": 1}
    )
    patents = [
        *map(patent, "123456"),
        patent("7", kind="Utility"),
        patent("8", "2015-12-31"),
        patent("9", "202"),
    ]
    cpc_rows = [
        {"patent_id": key, "subsection_id": "B64", "group_id": "B64C"}
        for key in "112345789"
    ]
    return (
        data.add("area_boundaries", areas)
        .add("locations", locations)
        .add("patents", patents)
        .add("cpc_current", cpc_rows)
    )


@pytest.fixture
def teams(geography):
    return geography.add(
        "patent_inventors", inventor_rows(TEAMS | dict.fromkeys("67890", ["a"]))
    )


def test_per_inventor_distinct_area_and_whole_counts(spark, teams, warehouse):
    def collect_by_area(df, measure="patent_count"):
        return dict(sorted_tuples(df, "cbsa_geoid", measure))

    per_inventor = {"A": 1.167, "B": 1.333, "C": 1}
    assert (
        collect_by_area(
            recent.build_recent_area_tables(spark, teams.path, warehouse.root)
        )
        == per_inventor
    )
    assert collect_by_area(warehouse.read("recent_area_totals")) == per_inventor
    assert collect_by_area(recent.distinct_area_counts(spark, teams.path)) == {
        "A": 1.5,
        "B": 1,
        "C": 0.5,
    }
    assert collect_by_area(recent.whole_counts(spark, teams.path), "patents") == {
        "A": 2,
        "B": 2,
        "C": 1,
    }


def test_nothing_is_written_if_no_inventor_row_qualifies(spark, teams, warehouse):
    assert recent.build_recent_area_tables(
        spark, teams.path, warehouse.root, years=(1990, 1999)
    ).isEmpty()
    assert not warehouse.exists("recent_area_categories") and not warehouse.exists(
        "recent_area_totals"
    )


def test_audits_reconcile_row_counts_and_weights(spark, teams):
    single_row_outcomes = (
        "no_coordinates",
        "no_location",
        "no_patent",
        "not_aerospace",
        "not_us_location",
        "not_us_utility",
    )
    other_rows = [("out_of_range", 2, 2), ("outside_areas", 2, 2), ("placed", 5, 3)]
    assert (
        sorted_tuples(audits.attribution_funnel(spark, teams.path))
        == [(outcome, 1, 1) for outcome in single_row_outcomes] + other_rows
    )
    assert_same_rows(
        audits.attribution_balance(spark, teams.path),
        [(2020, "Aviation", 5, 4, 2.5, 1.5, 1.0)],
    )


def test_single_inventor_in_overlapping_areas_creates_collaboration_edge(spark, teams):
    expected = [("Aviation", "A", "B", 1, 1 / 3), ("Aviation", "B", "C", 1, 0.5)]
    assert_same_rows(area_collaboration(spark, teams.path), expected)


def test_middle_area_of_path_graph_has_highest_centrality(spark, teams):
    expected = [
        (2020, "A", 1, 1, 19 / 74),
        (2020, "B", 2, 2, 36 / 74),
        (2020, "C", 1, 1, 19 / 74),
    ]
    assert_same_rows(area_centrality(spark, teams.path), expected)


@pytest.mark.parametrize(
    "chosen", [PatentRecords.utility_patents, PatentRecords.aerospace_patents]
)
def test_patents_are_not_broadcast_regardless_of_file_size(spark, teams, chosen):
    records = PatentRecords(spark, teams.path)
    plan = final_plan(records.area_sets(chosen(records, ALL_YEARS)))
    joins = [
        line for line in plan.splitlines() if "Join" in line and "patent_id" in line
    ]
    assert joins and not any("Broadcast" in line for line in joins)


def test_inventors_are_deduplicated_per_area_and_moves_use_most_frequent_area(
    spark, geography
):
    rows = [
        ("8", "x", "b"),
        ("1", "x", "a"),
        ("1", "x", "a"),
        ("2", "x", "b"),
        ("1", "", "a"),
        ("1", None, "island"),
    ]
    geography.add(
        "patent_inventors",
        [dict(zip(("patent_id", "inventor_id", "location_id"), row)) for row in rows],
    )
    estimates = sorted_tuples(technologies.approx_area_inventors(spark, geography.path))
    assert estimates == [
        ("A", "2020", 2),
        ("A", "all", 2),
        ("B", "2015", 1),
        ("B", "2020", 1),
        ("B", "all", 1),
    ]
    assert sorted_tuples(inventor_moves(spark, geography.path)) == [("B", "A", 1, 1)]


def test_non_mainland_points_receive_weight_but_are_excluded_from_median_centre(
    spark, geography
):
    geography.add(
        "locations",
        [{"location_id": "plains", "country": "US", "longitude": -96, "latitude": 40}],
    )
    geography.add(
        "patent_inventors",
        inventor_rows({"1": ["plains", "plains", "a", "abroad"], "8": ["a"]}),
    )
    assert_same_rows(
        median_centres(spark, geography.path),
        [(2020, "Aviation", 2 / 3, *albers(-96, 40), 0.0)],
        1e-6,
    )


def test_boundary_flows_count_point_once_across_overlapping_old_area_records(
    spark, geography
):
    shapes = [
        ("old", "f", 1, [[box(0, 0, 16, 9)]]),
        ("old", "f", 2, [[box(0, 0, 2, 2)]]),
        ("void", "f", 3, None),
    ]
    old_areas_df = spark.createDataFrame(
        shapes,
        f"geoid string, file_path string, record_no int, polygons {POLYGONS_SCHEMA}",
    )
    old_areas_df = old_areas_df.selectExpr("*", "'' AS area_name")
    points_df = read_table(spark, geography.path, "locations").selectExpr(
        "*", "1 AS inventor_rows"
    )
    current_areas_df = read_table(spark, geography.path, "area_boundaries")
    flows_df = flows.compute_boundary_flows(
        points_df, Boundaries.of_records(old_areas_df).shapes, current_areas_df
    )
    assert sorted_tuples(flows_df) == [
        ("old", "(none)", 2, 0.4),
        ("old", "A", 2, 0.4),
        ("old", "B", 1, 0.2),
    ]


def test_boundary_flows_split_point_weight_across_overlapping_current_areas(
    spark, geography
):
    old_areas_df = spark.createDataFrame(
        [("old", [[box(0, 0, 40, 2)]])], f"geoid string, polygons {POLYGONS_SCHEMA}"
    )
    us_locations_df = read_table(spark, geography.path, "locations").filter(
        "country = 'US'"
    )
    points_df = us_locations_df.selectExpr("*", "1 AS inventor_rows")
    flows_df = flows.compute_boundary_flows(
        points_df, old_areas_df, read_table(spark, geography.path, "area_boundaries")
    )
    assert sorted_tuples(flows_df, "new_geoid", "share") == [
        ("A", 0.5),
        ("B", 0.25),
        ("C", 0.25),
    ]


def test_space_flag_requires_patent_to_have_aerospace_subsection(spark, data):
    cpc_rows = [
        ("1", "B64", "B64C"),
        ("1", "H04", "B64G"),
        ("2", None, "B64G"),
        ("3", "B64", None),
        ("4", "b64", "B64C"),
    ]
    data.add(
        "cpc_current",
        [
            dict(zip(("patent_id", "subsection_id", "group_id"), row))
            for row in cpc_rows * 2
        ],
    )
    assert sorted_tuples(recent.flag_patents(spark, data.path)) == [
        ("1", True),
        ("3", False),
    ]


def test_inventor_points_split_patent_weight_across_geocoded_us_rows(spark, teams):
    points_df = recent.inventor_points(spark, teams.path).select(
        "patent_id", "longitude", "weight"
    )
    first_patent_rows = [("1", 1.0, 1 / 3), ("1", 1.0, 1 / 3), ("1", 15.0, 1 / 3)]
    assert_same_rows(
        points_df,
        [
            *first_patent_rows,
            ("2", 1.0, 0.5),
            ("2", 5.0, 0.5),
            ("3", 10.0, 1.0),
            ("4", 31.0, 1.0),
        ],
    )


def test_map_layers_and_owner_rankings_break_ties_by_key_and_name(spark, teams):
    teams.add(
        "cpc_current", [{"patent_id": "4", "subsection_id": "B64", "group_id": "B64G"}]
    )
    layers_df = recent.recent_category_maps(spark, teams.path)
    assert sorted_tuples(
        layers_df, "category", "area_rank", "cbsa_geoid", "patent_count"
    ) == [
        ("Aviation + Space", 1, "B", 1.333),
        ("Aviation + Space", 2, "A", 1.167),
        ("Aviation + Space", 3, "C", 1.0),
        ("Aviation", 1, "A", 1.167),
        ("Aviation", 2, "B", 0.333),
        ("Space", 1, "B", 1.0),
        ("Space", 2, "C", 1.0),
    ]
    teams.add("patent_inventors", inventor_rows({"5": ["a", "a", "border"]}))
    owners = [
        ("1", "Zed", 0),
        ("2", "Bolt", 0),
        ("5", "Acme", 1),
        ("5", "Earlier owner", 0),
        ("4", "", 0),
    ]
    teams.add(
        "publications",
        [
            publication_row(f"US-{key}-B2", [], [name], loaded)
            for key, name, loaded in owners
        ],
    )
    top_owners_df = recent.area_top_owners(spark, teams.path, owners=1)
    assert sorted_tuples(top_owners_df) == [
        ("A", "Aviation", 1, "Acme", 0.667),
        ("B", "Aviation", 1, "Zed", 0.333),
    ]


def test_published_location_areas_are_used_until_their_inputs_change(spark, geography):
    def reads_published_table() -> bool:
        return all(
            "location_areas/" in file
            for file in PatentRecords(spark, geography.path).places().inputFiles()
        )

    published = dict(
        sorted_tuples(
            preparing.build_location_areas(spark, geography.path, geography.path)
        )
    )
    assert published == {
        "a": ["A"],
        "b": ["B"],
        "border": [],
        "hole": [],
        "island": ["B", "C"],
    }
    assert reads_published_table()
    geography.add("area_boundaries", [boundary_row("D", "Enclave", [box(4, 4, 6, 6)])])
    assert not reads_published_table()


def test_counts_are_rounded_as_exact_fractions(spark):
    rng = random.Random(5)
    cases = [
        [(1, 3), (1, 6), (1, 16)],
        [(1, 80)],
        [(3, 80)],
        [(1, 2000)],
        [(10**11 + 1, 16), (7, 10**9)],
    ]
    cases += [
        [(rng.randint(1, 40), rng.choice((3, 6, 7, 16, 48, 80))) for _ in range(3)]
        for _ in range(500)
    ]
    rows = [(key, *term) for key, terms in enumerate(cases) for term in terms]
    result_df = sum_shares_exactly(
        spark.createDataFrame(rows, "key int, inventor_rows long, team_rows long"),
        ["key"],
    )
    expected = [
        float(round(sum(Fraction(*term) for term in terms), 3)) for terms in cases
    ]
    assert dict(sorted_tuples(result_df)) == dict(enumerate(expected))


def test_technology_panel_rerun_overwrites_only_requested_years(
    spark, teams, warehouse
):
    def build_panel(**options):
        panel_df = technologies.all_technology_panel(
            spark, teams.path, warehouse.root, **options
        )
        return sorted_tuples(
            panel_df.filter("cbsa_geoid = 'A'"), "grant_year", "patent_count", "patents"
        )

    assert_same_rows(build_panel(), [(2015, 1.0, 1), (2020, 7 / 6, 2)])
    teams.add("patent_inventors", inventor_rows({"8": ["b"], "1": ["b"]}))
    with stopped_before_publishing("technology_panel"):
        build_panel(years=(2010, 2015))
    assert_same_rows(
        build_panel(years=(2010, 2015)), [(2015, 0.5, 1), (2020, 7 / 6, 2)]
    )


def test_late_arriving_inventors_reduce_existing_weights(spark, geography, warehouse):
    def ingest_batch(teams):
        geography.add("patent_inventors", inventor_rows(teams))
        return stream_area_attribution(spark, geography.path, warehouse.root).drop(
            "grant_year"
        )

    assert sorted_tuples(ingest_batch({"1": ["a"], "2": ["a"]})) == [("A", 2, 2)]
    with stopped_before_publishing("live_area_counts"):
        ingest_batch({"1": ["b"], "2": ["hole", "abroad"]})
    assert_same_rows(
        ingest_batch({"1": ["a"], "4": ["island"]}),
        [("A", 3, 7 / 6), ("B", 2, 4 / 3), ("C", 1, 1.0)],
    )
    with state_reports() as reports:
        assert_same_rows(
            ingest_batch({"4": ["b"] * 3}),
            [("A", 3, 7 / 6), ("B", 5, 4 / 3), ("C", 1, 0.25)],
        )
    assert [(report.numRowsUpdated, report.numRowsTotal) for report in reports] == [
        (1, 3)
    ]
