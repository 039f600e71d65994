"""End-to-end tests from raw downloads to the report, using a small synthetic dataset with hand-computed results."""

from unittest import mock

import pytest

from inventmap.cli import main
from inventmap.operators.quality import DataQualityError
from inventmap.plans.attribution.audits import boundary_revision_flows
from inventmap.plans.downloads import build_from_downloads, report_from_warehouse
from inventmap.plans.geography.boundary_files import read_shapefiles
from inventmap.plans.panel.dashboard import area_history
from inventmap.plans.panel.report_data import build_report_data
from inventmap.plans.reports import rebasing
from inventmap.plans.reports.building import build_warehouse
from tests.support import boundary_row, box, publication_row, sorted_tuples
from tests.test_attribution import inventor_rows, patent
from tests.test_file_formats import dbf, shp
from tests.test_report_ingest import METRO, page

REPORT = f"""
    <table><tr><th>U.S. Regional Level<th>ID Code<th>U.S. Regional Title<th>2010<th>2011<th>2012
    <tr><td>{METRO}<td>199999<td>OLD-ALPHA<td>15<td>30<td>63
    <tr><td>{METRO}<td>100002<td>Former Beta<td>5<td>0<td>1
    <tr><td>{METRO}<td>100009<td>Gone<td>0<td>0<td>2"""

PANEL_OF_2012 = [
    ("class", "244", "00001", 2012, "Alpha", 1, 63, True),
    ("class", "244", "00002", 2012, "Beta", 1, 1, False),
    ("class", "244", "00009", 2012, "Gone", 1, 2, False),
]


def add_downloads(data):
    """Add raw downloads covering several edge cases.

    Area 1 has two overlapping records with different names, area 2 has no geometry, and one shapefile is incomplete.
    """
    files = {
        "boundaries/a.shp": shp([box(0, 0, 2, 2)[::-1]], None),
        "boundaries/a.dbf": dbf("latin-1", (" ", "1", "Old Alpha"), (" ", "2", "Beta")),
        "boundaries/newer/b.shp": shp([box(1, 1, 3, 3)[::-1]]),
        "boundaries/newer/b.dbf": dbf("latin-1", (" ", "00001", "Alpha")),
        "boundaries/lonely.shp": shp(None),
        "population/estimates.csv": f"CBSA,LSAD,POPESTIMATE2012\n1,{METRO},900000\n2,{METRO},10000\n".encode(),
    }
    for path, content in files.items():
        (data.root / path).parent.mkdir(parents=True, exist_ok=True)
        (data.root / path).write_bytes(content)
    return data.add("report_pages", [page(1, "244", REPORT)])


def add_records(downloaded):
    points = {"first": 0.5, "both": 1.5, "neither": 9.0}
    locations = [
        {"location_id": key, "country": "US", "latitude": x, "longitude": x}
        for key, x in points.items()
    ]
    downloaded.add("locations", locations)
    downloaded.add("patents", [patent("1")]).add(
        "patent_inventors", inventor_rows({"1": list(points)})
    )
    downloaded.add(
        "cpc_current", [{"patent_id": "1", "subsection_id": "B64", "group_id": "B64G"}]
    )
    return downloaded.add(
        "publications", [publication_row("US-1-B2", ["B64G"], ["Acme"])]
    )


@pytest.fixture
def downloaded(spark, data):
    return add_downloads(data)


@pytest.fixture
def with_records(downloaded):
    return add_records(downloaded)


def get_report_section(report: list[tuple], section: str, measure: str) -> list[tuple]:
    return [
        (*row[1:4], row[5]) for row in report if (row[0], row[4]) == (section, measure)
    ]


def test_shapefiles_are_used_for_crosswalk_and_inventor_attribution(
    spark, with_records, warehouse
):
    for _ in range(2):
        panel_df = build_from_downloads(spark, with_records.path, warehouse.root)
    recent_row = ("recent", "Space", "00001", 2020, "Alpha", 1, 0.667, True)
    assert sorted_tuples(panel_df.filter("grant_year >= 2012")) == [
        *PANEL_OF_2012,
        recent_row,
    ]
    assert sorted_tuples(warehouse.read("unreadable_shapefiles"), "file_path") == [
        ("boundaries/lonely.shp",)
    ]
    assert sorted_tuples(warehouse.read("unmatched_areas"), "source_title") == [
        ("Gone",)
    ]
    assert [
        warehouse.read(name).count()
        for name in ("class_panel", "core_panel", "recent_area_totals")
    ] == [9, 9, 1]


def test_panel_builds_without_patent_records_or_boundary_table(spark, downloaded):
    assert (
        sorted_tuples(
            build_from_downloads(spark, downloaded.path).filter("grant_year >= 2012")
        )
        == PANEL_OF_2012
    )
    read_shapefiles(spark, downloaded.path, downloaded.path)
    assert set(sorted_tuples(build_warehouse(spark, downloaded.path), "cbsa_name")) == {
        ("Alpha",),
        ("Beta",),
        ("Gone",),
    }


def test_report_and_lookups_require_only_published_tables(
    spark, with_records, warehouse, tmp_path
):
    report = sorted_tuples(
        report_from_warehouse(spark, with_records.path, warehouse.root)
    )
    assert get_report_section(report, "growth", "cagr_pct") == [
        (None, None, "Alpha", 100)
    ]
    assert [
        row[2:] for row in get_report_section(report, "shift", "actual_change")
    ] == [("Alpha", 48), ("Beta", -4), ("Gone", 2)]
    assert get_report_section(report, "intensity", "per_100k") == [
        (2012, None, "Alpha", 7),
        (2012, None, "Beta", 10),
    ]
    assert get_report_section(report, "companies", "patents") == [
        (None, "Space", "Acme", 1)
    ]
    assert (2020, "Space", "Alpha", 0.667) in get_report_section(
        report, "recent", "patent_count"
    )

    assert (
        sorted_tuples(
            build_report_data(spark, warehouse.root, start_year=2010, end_year=2012)
        )
        == report
    )
    report_from_2011 = sorted_tuples(
        report_from_warehouse(spark, warehouse.root, report_only=True, start_year=2011)
    )
    assert get_report_section(report_from_2011, "growth", "cagr_pct") == [
        (None, None, "Alpha", 106.5)
    ]
    assert {row[0] for row in set(report_from_2011) ^ set(report)} == {
        "growth",
        "shift",
    }

    output_path = str(tmp_path / "ranking")
    main(
        [
            "area_ranking",
            warehouse.root,
            "--year",
            "2012",
            "--metric",
            "per_100k",
            "--areas",
            "2",
            "--save-to",
            output_path,
        ]
    )
    assert sorted_tuples(spark.read.parquet(output_path)) == [
        (1, "00002", "Beta", 10),
        (2, "00001", "Alpha", 7),
    ]
    history_df = area_history(spark, warehouse.root, geoid="00002")
    assert sorted_tuples(history_df) == [
        ("244", "00002", "Beta", [2010, 2011, 2012], [5, 0, 1])
    ]
    assert area_history(spark, warehouse.root, geoid="unknown").isEmpty()


def test_revision_flows_report_unreadable_shapefiles(spark, with_records, warehouse):
    with_records.add("area_boundaries", [boundary_row("new", "", [box(0, 0, 1, 1)])])
    flows_df = boundary_revision_flows(spark, with_records.path, warehouse.root)
    assert sorted_tuples(flows_df) == [
        ("00001", "(none)", 1, 0.5),
        ("00001", "new", 1, 0.5),
    ]
    assert warehouse.read("unreadable_shapefiles").count() == 1


def test_counts_are_rebased_by_inventor_share_and_published_only_if_totals_reconcile(
    spark, with_records, warehouse
):
    recoded_report = REPORT.replace("199999", "100001")
    with_records.add(
        "report_pages",
        [page(2, "244", recoded_report + recoded_report.splitlines()[2])],
    )
    with_records.add(
        "area_boundaries",
        [
            boundary_row(geoid, "Old Alpha", [box(0, 0, 1, 1)])
            for geoid in ("east", "west")
        ],
    )
    expected = [
        ("(none)", 63, 0, 0),
        ("00002", 1, 1, 1),
        ("00009", 2, 2, 2),
        ("east", 31.5, 0, 0),
        ("west", 31.5, 0, 126),
    ]
    warehouse.write("rebased_counts", spark.range(3))
    rebasing.rebase_report_counts(spark, with_records.path, warehouse.root)
    assert not warehouse.exists("class_panel")

    # These synthetic shares sum to 0.5, so half of the area's count is lost.
    incomplete_shares_df = spark.createDataFrame(
        [("00001", "east", 0.5)], "old_geoid string, new_geoid string, share double"
    )
    with mock.patch.object(
        rebasing, "boundary_revision_flows", return_value=incomplete_shares_df
    ), pytest.raises(DataQualityError):
        rebasing.rebase_report_counts(spark, with_records.path, warehouse.root)
    published_df = warehouse.read("rebased_counts")
    assert (
        sorted_tuples(
            published_df.filter("grant_year = 2012").drop("class_code", "grant_year")
        )
        == expected
    )
