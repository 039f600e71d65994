"""Tests for panel statistics against hand-calculated expected values."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from inventmap.operators.leaders import cohort_ranks
from inventmap.operators.metrics import with_metrics
from inventmap.plans.panel import checks, dashboard, rankings, trends
from inventmap.plans.panel.inputs import read_panel
from inventmap.plans.panel.report_data import build_report_data
from tests.support import (
    assert_same_rows,
    boundary_row,
    population_estimate_row,
    panel_row,
    sorted_tuples,
)
from tests.test_scaling import final_plan

COUNTS_FROM_2000 = {
    ("00001", "Alpha"): (15, 20, 3, 0),
    ("00002", "Beta"): (3, 20, 15, 0),
    ("00003", "Gamma"): (0, 22, 8, 0),
    ("00004", "Delta"): (1, 25, 2, 0),
    ("00005", "Epsilon"): (1, 8, 1, 0),
    ("00006", "Zeta"): (0, 5, 1, 0),
}


@pytest.fixture
def six_areas(spark, data):
    rows = [
        panel_row(*area, *year_and_count)
        for area, counts in COUNTS_FROM_2000.items()
        for year_and_count in enumerate(counts, 2000)
    ]
    return data.add("area_panel", rows)


def test_concentration_skips_years_without_patents(spark, six_areas):
    expected = [
        ("244", 2000, 0.59, 100.0),
        ("244", 2001, 0.1998, 95.0),
        ("244", 2002, 304 / 900, 2900 / 30),
    ]
    assert_same_rows(trends.concentration_trend(spark, six_areas.path), expected)


def test_report_statistics_summarise_each_class(spark, six_areas):
    six_areas.add(
        "area_panel", [panel_row("1", None, year, 2, "060") for year in (2005, 2001)]
    )
    assert_same_rows(
        trends.report_statistics(spark, six_areas.path),
        [
            (
                "244",
                24,
                6,
                [2000, 2001, 2002, 2003],
                2000,
                2003,
                150.0,
                2001,
                100.0,
                0.59,
                None,
                100.0,
                None,
            ),
            (
                "060",
                2,
                1,
                [2001, 2005],
                2001,
                2005,
                4.0,
                2001,
                2.0,
                1.0,
                1.0,
                100.0,
                100.0,
            ),
        ],
    )


def test_growth_is_smoothed_and_requires_thirty_patents_across_all_years(
    spark, six_areas
):
    growth_df = trends.growth_extremes(spark, six_areas.path, end_year=2002, areas=2)
    assert sorted_tuples(
        growth_df, "growth_rank", "cbsa_name", "cagr_pct", "list_end"
    ) == [
        (1, "Gamma", 200.0, "top"),
        (2, "Beta", 100.0, "both"),
        (3, "Alpha", -50.0, "bottom"),
    ]
    assert (
        trends.growth_table(
            spark, six_areas.path, start_year=2001, end_year=2002, min_total=28
        ).count()
        == 4
    )


@pytest.mark.parametrize(
    "job", [trends.growth_table, trends.shift_share, trends.shift_share_yearly]
)
def test_end_year_must_be_after_start_year(spark, six_areas, job):
    with pytest.raises(ValueError, match="must be after"):
        job(spark, six_areas.path, start_year=2002, end_year=2002)


def test_rank_mobility_excludes_yearly_leader_outside_cohort(spark, six_areas):
    ranks_df = rankings.rank_mobility(spark, six_areas.path, areas=3).filter(
        "grant_year = 2001"
    )
    assert sorted_tuples(ranks_df, "year_rank", "cbsa_name") == [
        (1, "Gamma"),
        (2, "Alpha"),
        (3, "Beta"),
    ]


def test_duplicate_rows_get_consecutive_ranks(spark, data):
    data.add(
        "area_panel", [panel_row("2", "b", 2000, 9), panel_row("1", None, 2000, 1)]
    )
    data.add("area_panel", [panel_row("1", "a", 2000, 1)] * 7)
    ranks_df = cohort_ranks(read_panel(spark, data.path), 10, copies_per_block=3)
    assert sorted_tuples(ranks_df, "year_rank", "cbsa_name") == list(
        enumerate(["b", *"aaaaaaa", None], 1)
    )


def test_lead_changes_skip_empty_years(spark, six_areas):
    six_areas.add(
        "area_panel", [panel_row(geoid, None, 2005, 1) for geoid in ("00009", "00008")]
    )
    assert sorted_tuples(
        trends.lead_changes(spark, six_areas.path).drop("class_code")
    ) == [
        (2001, 2000, "00004", "00001", 25.0, 20.0),
        (2002, 2001, "00002", "00004", 15.0, 2.0),
        (2005, 2002, "00008", "00002", 1.0, 0.0),
    ]


def test_lead_changes_do_not_broadcast_panel_even_with_small_files(spark, six_areas):
    assert "Broadcast" not in final_plan(trends.lead_changes(spark, six_areas.path))


def test_shift_share_assigns_new_industries_to_residual(spark, data):
    counts_by_area_class = {
        "AX": (10, 20),
        "AY": (10, 5),
        "BX": (20, 28),
        "BY": (0, 3),
        "BZ": (0, 4),
    }
    rows = [
        panel_row(area, area, year, n, code)
        for (area, code), counts in counts_by_area_class.items()
        for year, n in zip((2003, 2004), counts)
        if n
    ]
    data.add("area_panel", [*rows, panel_row("C", None, 2003, 500, "X")])
    assert [
        tuple(row)
        for row in trends.shift_share(
            spark, data.path, start_year=2003, end_year=2004
        ).collect()
    ] == [
        ("B", "B", 20, 35, 10, 2, -4, 7, 15),
        ("A", "A", 20, 25, 10, -6, 1, 0, 5),
    ]
    no_base_year_df = trends.shift_share(
        spark, data.path, start_year=2000, end_year=2004, areas=1
    )
    assert sorted_tuples(no_base_year_df) == [("B", "B", 0, 35, 0, 0, 0, 35, 35)]


def test_metrics_use_max_area_level_population_estimate(spark, data, warehouse):
    data.add(
        "area_panel",
        [panel_row("00001", "a", year, 1) for year in (1975, 2000, 2012, 2016)],
    )
    data.add(
        "area_panel",
        [panel_row("00002", "b", 2000, 15), panel_row("00002", "b", 2011, 0)],
    )
    rows = [
        population_estimate_row("1", 30_000, popestimate2012=0),
        population_estimate_row("00001", None, popestimate2010=10),
    ]
    rows += [
        population_estimate_row("1", 10**7, stcou="7"),
        population_estimate_row("1", 10**7, lsad="Division"),
    ]
    rows += [population_estimate_row("2", 5, popestimate2010=None)]
    metrics_df = dashboard.load_warehouse_metrics(
        spark, data.add("population_estimates", rows).path, warehouse.root
    )
    assert sorted_tuples(
        metrics_df,
        "cbsa_name",
        "grant_year",
        "national_share",
        "population",
        "per_100k",
    ) == [
        ("a", 1975, 100.0, None, None),
        ("a", 2000, 6.25, 30_000, 3.333),
        ("a", 2012, 100.0, 0, None),
        ("a", 2016, 100.0, None, None),
        ("b", 2000, 93.75, None, None),
        ("b", 2011, None, 5, 0.0),
    ]
    assert warehouse.paths("area_metrics")[0].endswith("/grant_year=1975")


def test_population_without_year_column_applies_to_all_years(spark, six_areas):
    population_df = spark.sql("SELECT '00001' AS cbsa_geoid, 100000L AS population")
    rates_df = with_metrics(read_panel(spark, six_areas.path), population_df).dropna(
        subset="per_100k"
    )
    assert sorted_tuples(rates_df, "grant_year", "per_100k") == [
        (2000, 15),
        (2001, 20),
        (2002, 3),
        (2003, 0),
    ]


def test_panel_is_required_and_population_is_optional(spark, data):
    with pytest.raises(FileNotFoundError, match="area_panel"):
        dashboard.load_warehouse_metrics(spark, data.path)
    metrics_df = dashboard.load_warehouse_metrics(
        spark, data.add("area_panel", [panel_row("1", "a", 2000, 2)]).path
    )
    assert sorted_tuples(metrics_df, "national_share", "population", "per_100k") == [
        (100.0, None, None)
    ]


def test_min_population_threshold_is_exclusive(spark, six_areas):
    six_areas.add(
        "population_estimates",
        [population_estimate_row("1", 250_000), population_estimate_row("2", 250_001)],
    )
    assert sorted_tuples(
        rankings.per_capita_leaders(spark, six_areas.path, year=2001), "cbsa_name"
    ) == [("Beta",)]


def test_dashboard_selects_by_area_metric_and_name_pattern(spark, six_areas):
    shares_df = dashboard.compare_areas(
        spark, six_areas.path, geoids=["00004"], metric="national_share"
    )
    assert sorted_tuples(shares_df, "grant_year", "national_share") == [
        (2000, 5),
        (2001, 25),
        (2002, 6.667),
        (2003, None),
    ]
    with pytest.raises(ValueError, match="Unknown metric"):
        dashboard.compare_areas(spark, six_areas.path, metric="cbsa_name")
    assert (
        sorted_tuples(
            dashboard.area_class_mix(spark, six_areas.path, geoid="00006"), "cbsa_name"
        )
        == [("Zeta",)] * 4
    )

    six_areas.add(
        "area_panel",
        [
            panel_row(geoid, "Omega", 2001, count)
            for geoid, count in (("8", 1), ("9", 4))
        ],
    )
    comparison_df = dashboard.head_to_head(
        spark, six_areas.path, pattern="Zeta|mega"
    ).filter("cbsa_name = 'Omega'")
    assert sorted_tuples(comparison_df, "grant_year", "mean_count") == [
        (2000, None),
        (2001, 2.5),
        (2002, None),
        (2003, None),
    ]


def test_map_frames_keep_duplicates_and_drop_rows_missing_boundary_or_metric(
    spark, data
):
    data.add(
        "area_panel",
        [
            panel_row(geoid, None, 2012, count)
            for geoid, count in zip("22213", (3, 1, 1, 0, 5))
        ],
    )
    data.add("area_boundaries", [boundary_row("1", "a"), boundary_row("2", "b")])
    assert sorted_tuples(
        dashboard.map_frames(spark, data.path), "metric", "geoids", "metric_values"
    ) == [
        ("national_share", list("1222"), [0, 10, 10, 30]),
        ("patent_count", list("1222"), [0, 1, 1, 3]),
    ]


def test_colour_breaks_ignore_zero_counts(spark, six_areas):
    breaks_df = dashboard.approx_map_breaks(spark, six_areas.path).filter(
        "grant_year IN (2000, 2003)"
    )
    assert sorted_tuples(breaks_df) == [
        (2000, 15, 4, 1),
        (2000, 40, 4, 1),
        (2000, 70, 4, 3),
        (2000, 99, 4, 15),
    ]


def test_reads_single_area_from_published_series(spark, six_areas, warehouse):
    dashboard.area_series(
        spark,
        six_areas.add("area_panel", [panel_row("7", None, 2000, 1)] * 2).path,
        warehouse.root,
    )
    assert sorted_tuples(dashboard.read_area_series(warehouse, "7")) == [
        ("244", "7", "7", [2000, 2000], [1, 1])
    ]
    assert dashboard.read_area_series(warehouse, "unknown").isEmpty()


def test_rejected_rows_are_quarantined_with_reasons(spark, data, warehouse):
    rows = [
        ("1", "a", 2000),
        ("1", "a", 2000),
        ("1", "a", 2016),
        ("2", "  ", 2015),
        ("2", None, 1999),
    ]
    data.add("area_panel", [panel_row(*row, 1) for row in rows]).add(
        "area_boundaries", [boundary_row("1", "a")]
    )
    assert sorted_tuples(checks.validate_panel(spark, data.path, warehouse.root)) == [
        ("244", 5, 2, 2, 3, 1, 2, 30, False)
    ]
    assert warehouse.read("accepted_panel").count() == 2
    assert sorted_tuples(
        warehouse.read("quarantined_panel"), "grant_year", "reasons"
    ) == [
        (1999, ["year_out_of_range", "no_name"]),
        (2015, ["no_name"]),
        (2016, ["year_out_of_range"]),
    ]


def test_validate_panel_raises_on_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"cbsa_geoid": [1]}), tmp_path / "area_panel.parquet")
    with pytest.raises(
        ValueError,
        match="cbsa_geoid should be string but is bigint; cbsa_name .* missing",
    ):
        checks.validate_panel(spark, str(tmp_path))


def test_reconciliation_handles_missing_control_file_and_extra_control_rows(
    spark, data
):
    data.add("area_panel", [panel_row("1", "New name", 2012, 7)])
    assert sorted_tuples(checks.reconcile_control(spark, data.path)) == [
        (1, "1", "New name", 7, None, None, None)
    ]
    control_csv = b"U.S. Regional Title,2012\nOld name,7\nOther,2\n,9\nBlank,\nJunk,n/a\nOdd,NaN\n"
    data.add(
        "source_files",
        [{"file_path": "control/counts_2012.csv", "file_bytes": control_csv}],
    )
    assert sorted_tuples(checks.reconcile_control(spark, data.path)) == [
        (1, "1", "New name", 7, "Old name", 7, True),
        (2, None, None, None, "Other", 2, None),
    ]


def test_report_omits_sections_without_inputs(spark, six_areas, warehouse):
    warehouse.write(
        "report",
        spark.sql("SELECT 'stale' AS report_section, 1 AS amount"),
        partition_by="report_section",
    )
    build_report_data(spark, six_areas.path, warehouse.root)
    (report_dir,) = warehouse.paths("report")
    sections = sorted(
        path.name.removeprefix("report_section=") for path in Path(report_dir).iterdir()
    )
    assert sections == [
        "concentration",
        "growth",
        "leaders",
        "map",
        "mobility",
        "shift",
        "trend",
    ]
