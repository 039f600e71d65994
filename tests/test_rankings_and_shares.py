"""Tests for ties, nulls and zero totals in rankings, shares and comparisons, using hand-calculated expected values."""

import math
import re

import pytest

from inventmap import runtime
from inventmap.operators.neighbours import morans_i, neighbour_pairs
from inventmap.operators.seam import compare_series
from inventmap.plans.attribution.technologies import technology_shift_share
from inventmap.plans.panel import dashboard, rankings, trends
from inventmap.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    boundary_row,
    box,
    population_estimate_row,
    panel_row,
    ring,
    session_settings,
    sorted_tuples,
)
from tests.test_attribution import inventor_rows, patent


@pytest.fixture
def tied(spark, data):
    """Build a dataset of ranking edge cases.

    Areas 1 and 2 tie, area 3 has a null name, area 4 has the same name as area 1 and a duplicate row,
    and area 9 has no boundary.
    """
    rows = [
        ("00002", "Beta", 6),
        ("00001", "Zeta", 6),
        ("00003", None, 20),
        ("00009", "Gone", 2),
    ]
    rows += [("00004", "Zeta", 3)] * 2
    data.add(
        "area_panel",
        [panel_row(geoid, name, 2015, count) for geoid, name, count in rows],
    )
    data.add(
        "population_estimates",
        [
            population_estimate_row("2", 200_000),
            population_estimate_row("3", 0),
            population_estimate_row("9", 100_000),
        ],
    )
    areas = [
        boundary_row(f"0000{n}", "") | {"csafp": None if n == 3 else "X"}
        for n in range(5)
    ]
    return data.add("area_boundaries", areas)


def test_top_n_breaks_ties_by_lowest_geoid_and_only_sample_includes_unnamed_areas(
    spark, tied
):
    top_areas_df = rankings.leading_areas(spark, tied.path, areas=2)
    assert sorted_tuples(top_areas_df) == [
        ("244", 1, "00001", "Zeta", 6, True),
        ("244", 2, "00002", "Beta", 6, True),
    ]
    sample_df = rankings.top_area_sample(spark, tied.path, areas=2)
    assert sorted_tuples(sample_df, "cbsa_geoid", "patent_count") == [
        ("00001", 6),
        ("00003", 20),
    ]


def test_pooled_share_groups_by_name_and_counts_unnamed_rows_only_in_total(spark, tied):
    tied.add("area_panel", [panel_row("00001", "Zeta", 2015, 0, "empty")])
    assert sorted_tuples(rankings.pooled_top_share(spark, tied.path)) == [
        ("244", 1, "Zeta", 12, 50),
        ("244", 2, "Beta", 6, 50),
        ("244", 3, "Gone", 2, 50),
        ("empty", 1, "Zeta", 0, None),
    ]


def test_null_metrics_rank_last_and_are_excluded_from_map(spark, tied):
    ranked_df = rankings.top_areas_by_metric(spark, tied.path, areas=3)
    assert [
        row[2:]
        for row in sorted_tuples(
            ranked_df, "metric", "area_rank", "cbsa_geoid", "metric_value"
        )
    ] == [
        *[("00003", 50), ("00001", 15), ("00002", 15)],
        *[("00003", 20), ("00001", 6), ("00002", 6)],
        *[("00002", 3), ("00009", 2), ("00001", None)],
    ]
    assert sorted_tuples(
        dashboard.map_slice(spark, tied.path), "cbsa_geoid", "metric_value"
    ) == [("00002", 3)]


def test_combined_area_sums_members_and_breaks_largest_member_tie_by_geoid(spark, tied):
    assert_same_rows(
        trends.combined_area_trend(spark, tied.path),
        [("244", "X", 2015, 3, 18.0, "00001", 1 / 3)],
    )


def test_location_quotients_are_null_for_area_or_class_without_patents(spark, data):
    rows = [
        ("x", "1", 2),
        ("x", "1", 1),
        ("y", "1", 1),
        ("y", "2", 4),
        ("y", "3", 0),
        ("z", "2", 0),
    ]
    data.add(
        "area_panel",
        [panel_row(geoid, None, 2000, count, code) for code, geoid, count in rows],
    )
    quotients_df = trends.location_quotients(spark, data.path).select(
        "class_code", "cbsa_geoid", "area_share", "quotient"
    )
    expected = [("x", "1", 0.75, 2.0), ("y", "1", 0.25, 0.4), ("y", "2", 1.0, 1.6)]
    assert_same_rows(
        quotients_df, [*expected, ("y", "3", None, None), ("z", "2", 0.0, None)]
    )


# Class x grows from 2 to 6, class y falls from 2 to 1, and class z is new, so the national total doubles from 4 to 8.
TWO_YEARS = {
    ("A", "x"): (1, 4),
    ("A", "y"): (2, 1),
    ("B", "x"): (1, 2),
    ("B", "z"): (0, 1),
}
COMPONENTS = [("A", 3.0, -2.0, 1.0, 0.0), ("B", 1.0, 1.0, -1.0, 1.0)]


def components(shift_share_df):
    return shift_share_df.select(
        "cbsa_geoid", "national_growth", "industry_mix", "competitive_shift", "residual"
    )


def test_yearly_shift_share_computes_components_and_treats_missing_year_as_zero(
    spark, data
):
    rows = [
        (*area_class, *year_and_count)
        for area_class, counts in TWO_YEARS.items()
        for year_and_count in enumerate(counts, 2000)
    ]
    data.add(
        "area_panel",
        [
            panel_row(geoid, None, year, count, code)
            for geoid, code, year, count in rows
        ],
    )
    shift_share_df = trends.shift_share_yearly(spark, data.path)
    assert_same_rows(
        components(shift_share_df),
        [*COMPONENTS, ("A", -5.0, 0.0, 0.0, 0.0), ("B", -3.0, 0.0, 0.0, 0.0)],
    )


def test_shift_share_from_patent_records_matches_panel_components(spark, data):
    dated_counts = (
        (area_class, zip(("2016-01-05", "2024-01-02"), counts))
        for area_class, counts in TWO_YEARS.items()
    )
    grants = dict(
        enumerate(
            (*area_class, date)
            for area_class, series in dated_counts
            for date, count in series
            for _ in range(count)
        )
    )
    data.add("patents", [patent(str(n), date) for n, (_, _, date) in grants.items()])
    data.add(
        "cpc_current",
        [
            {"patent_id": str(n), "subsection_id": code}
            for n, (_, code, _) in grants.items()
        ],
    )
    data.add(
        "patent_inventors",
        inventor_rows({str(n): [area] for n, (area, _, _) in grants.items()}),
    )
    for x, area in enumerate("AB"):
        data.add(
            "locations",
            [
                {
                    "location_id": area,
                    "country": "US",
                    "longitude": x + 0.5,
                    "latitude": 0.5,
                }
            ],
        )
        data.add("area_boundaries", [boundary_row(area, "", [box(x, 0, x + 1, 1)])])
    assert_same_rows(components(technology_shift_share(spark, data.path)), COMPONENTS)


@pytest.mark.parametrize("cell_degrees", [0.5, 64.0])
def test_neighbour_pairs_include_intersecting_and_exclude_disjoint_polygons(
    spark, data, cell_degrees
):
    shapes = {
        "main": [box(0, 0, 10, 10), box(2, 2, 6, 6)],
        "corner": [box(10, 10, 11, 11)],
        "part of an edge": [box(-1, 4, 0, 5)[::-1]],
        "tip on an edge": [ring((5, 10), (6, 12), (4, 12))],
        "crossing": [box(-3, 8, 13, 9)],
        "inside": [box(7, 1, 8, 2)],
        "on the shore of the hole": [box(2, 2.5, 3, 3)],
        "afloat in the hole": [box(4, 4, 5, 5)],
        "in line but apart": [box(10.25, 0, 11, 1)],
    }
    data.add(
        "area_boundaries",
        [boundary_row(name, "", polygon) for name, polygon in shapes.items()],
    )
    pairs_df = neighbour_pairs(
        read_table(spark, data.path, "area_boundaries"), cell_degrees
    )
    assert sorted_tuples(pairs_df) == sorted_tuples(
        [
            pair
            for name in list(shapes)[1:7]
            for pair in (("main", name), (name, "main"))
        ]
    )


def test_morans_i_for_chain_of_four_areas(spark, data):
    pairs_df = spark.createDataFrame(
        list(zip("abbccd", "bacbdc")), "geoid string, neighbour string"
    )
    counts_by_year = {
        1: (1, 1),
        2: (1, 0, 1),
        3: (3, 3, 3, 3),
        4: (1e9 + 1, 1e9 + 1, 1e9, 1e9),
        5: (0, 0, 0, 0, 7),
    }
    data.add(
        "area_panel",
        [
            panel_row(geoid, "", year, n)
            for year, counts in counts_by_year.items()
            for geoid, n in zip("abcde", counts)
        ],
    )
    result_df = morans_i(read_table(spark, data.path, "area_panel"), pairs_df).drop(
        "class_code"
    )
    assert_same_rows(
        result_df,
        [
            (1, 2, 1, 0.5),
            (2, 2, 0, -1.0),
            (3, 4, 3, None),
            (4, 4, 3, 0.5),
            (5, 0, 0, None),
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 32 << 20])
def test_morans_i_handles_nulls_duplicates_and_counts_summing_to_zero(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    pairs_df = spark.createDataFrame(
        list(zip("abbccd", "bacbdc")), "geoid string, neighbour string"
    )
    rows = [
        ("244", 1, geoid, n)
        for geoid, n in zip("aabccdd", (0.5, 0.5, 1.0, 2.0, -2.0, None, 0.0))
    ]
    rows += [
        ("244", 1, None, 9.0),
        ("244", 2, "a", 0.0),
        ("244", 3, "a", None),
        ("060", 1, "d", 4.0),
    ]
    rows += [(None, 1, "a", 1.0), (None, 1, "b", 1.0), ("244", None, "a", 1.0)]
    panel_df = spark.createDataFrame(
        rows,
        "class_code string, grant_year int, cbsa_geoid string, patent_count double",
    )
    expected_inactive = [
        (*key, 0, 0, None) for key in (("244", 2), ("244", 3), (None, 1), ("244", None))
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            morans_i(panel_df, pairs_df),
            [("244", 1, 2, 1, 0.5), ("060", 1, 1, 0, -1 / 6), *expected_inactive],
        )
    assert morans_i(panel_df.limit(0), pairs_df).isEmpty()
    assert set(
        sorted_tuples(
            morans_i(panel_df, pairs_df.limit(0)),
            "active_areas",
            "active_pairs",
            "morans_i",
        )
    ) == {(0, 0, None)}


def test_morans_i_does_not_shuffle_by_area(spark, data):
    pairs_df = spark.createDataFrame(
        list(zip("abbc", "bacb")), "geoid string, neighbour string"
    )
    data.add(
        "area_panel",
        [panel_row(geoid, "", 2012, n) for n, geoid in enumerate("abc", 1)],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            morans_i(read_table(spark, data.path, "area_panel"), pairs_df)
            ._jdf.queryExecution()
            .executedPlan()
        )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", plan.toString())
    )
    assert set(shuffle_keys) == {"class_code, grant_year"}


def test_compare_series_reports_only_overlapping_years(spark):
    def build_series(counts_by_year):
        rows = [
            (year, geoid, float(n))
            for year, counts in counts_by_year.items()
            for geoid, n in zip("abcd", counts)
        ]
        return spark.createDataFrame(
            rows, "grant_year int, cbsa_geoid string, patent_count double"
        )

    comparison_df = compare_series(
        build_series({1: (3, 1, 0, 0), 2: (1, 1), 3: (5,)}),
        build_series({1: (4, 2, 2), 2: (1, 3), 3: (0,)}),
    )
    assert_same_rows(
        comparison_df,
        [
            (1, 4.0, 8.0, 2.0, 3, 2, 0.25, math.sqrt(3) / 2),
            (2, 2.0, 4.0, 2.0, 2, 2, 0.25, None),
        ],
    )
