"""Tests for landing reports and building, refreshing and revising the panel, using synthetic pages and archive responses."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from inventmap.cli import main
from inventmap.plans.geography.shapes import build_map_layer
from inventmap.plans.panel.checks import validate_panel
from inventmap.plans.panel.dashboard import load_warehouse_metrics
from inventmap.plans.panel.rankings import per_capita_leaders
from inventmap.plans.reports import audits
from inventmap.plans.reports.building import build_population, build_warehouse
from inventmap.plans.reports.landing import (
    html_table_cells,
    land_class_reports,
    pending_sources,
    read_raw_report,
)
from inventmap.plans.reports.refresh import refresh_warehouse
from inventmap.plans.reports.revisions import merge_report_revisions
from inventmap.plans.status import last_failure
from inventmap.streaming.reports import stream_report_ingest
from tests.support import (
    boundary_row,
    day,
    panel_row,
    stopped_before_publishing,
    sorted_tuples,
)

METRO = "Metropolitan Statistical Area"
NOTICE = "<table><tr><th>Notice<tr><td>Withdrawn</table>"
STAGES = ("landed_pages", "class_panel", "area_population", "area_metrics")


def report(*rows: tuple) -> str:
    header = ("U.S. Regional Level", "ID Code", "U.S. Regional Title", "2012", "Total")
    return "<table>" + "".join(
        "<tr>" + "".join(f"<td>{cell}" for cell in row) for row in (header, *rows)
    )


def make_count_report(**counts: int) -> str:
    return report(
        *((METRO, ord(title), title, count) for title, count in counts.items())
    )


def page(
    page_id: int,
    class_code: str,
    html: str | None,
    fetched: float = 0,
    status: int | None = 200,
) -> dict:
    capture_url = f"https://archive.example/web/1id_/{class_code}"
    fetch_metadata = {
        "capture_url": capture_url,
        "fetched_at": day(fetched),
        "http_status": status,
    }
    return {"page_id": page_id, "class_code": class_code, "html": html} | fetch_metadata


def archive_lookup_row(
    lookup_id: int,
    class_code: str,
    url_prefix: str = "https://www.",
    stamp: str = "1",
    **overrides,
) -> dict:
    closest = {
        "available": True,
        "timestamp": stamp,
        "url": f"https://archive.example/web/{stamp}/{class_code}",
    }
    return {
        "lookup_id": lookup_id,
        "class_code": class_code,
        "live_url": f"https://www.reports.example/{class_code}",
        "asked_url": f"{url_prefix}reports.example/{class_code}",
        "asked_at": day(0),
        "http_status": 200,
        "response_body": json.dumps({"archived_snapshots": {"closest": closest}}),
    } | overrides


def landed_pages(warehouse) -> dict[str, str]:
    class_codes = sorted_tuples(warehouse.read("landed_classes"), "class_code")
    return dict(
        row
        for (code,) in class_codes
        for row in sorted_tuples(read_raw_report(warehouse, code), "class_code", "html")
    )


@pytest.fixture
def inputs(spark, data):
    area_names = {
        "31080": "Lakeport-New Town, AA",
        "00001": "Beta-City BB",
        "00002": "Beta City, BB",
    }
    header = "NAME,CBSA,STCOU,LSAD," + ",".join(
        f"POPESTIMATE{year}" for year in range(2010, 2017)
    )
    lines = [
        header,
        f'"Cañon, AA",31080,,{METRO},1,2,1000,4,5,6,7',
        f"B,2,,{METRO},,2,0,4,5,6,7",
    ]
    lines += [
        f"County,2,9,{METRO},9,9,9,9,9,9,9",
        "Division,2,,Division,9,9,9,9,9,9,9",
        ",,,",
        "A footnote",
    ]
    data.add(
        "source_files",
        [
            {
                "file_path": "population/a.csv",
                "file_bytes": "\r\n".join(lines).encode("latin-1"),
            }
        ],
    )
    return data.add(
        "area_boundaries", [boundary_row(*area) for area in area_names.items()]
    )


def test_landing_reports_each_outcome(spark, data, warehouse):
    lookups = [
        archive_lookup_row(1, "244", stamp="superseded"),
        archive_lookup_row(
            2,
            "244",
            response_body='{"archived_snapshots": {"closest": {"available": true',
        ),
        archive_lookup_row(3, "244", "www.", stamp="error", http_status=503),
        archive_lookup_row(4, "244", ""),
        archive_lookup_row(5, "244", "https://", stamp="worse spelling"),
        archive_lookup_row(6, "060"),
        archive_lookup_row(7, "60"),
        archive_lookup_row(8, "701"),
        archive_lookup_row(9, "900", "ftp://"),
    ]
    pages = [
        page(1, "244", "<TABLE>"),
        page(2, "060", NOTICE),
        page(3, "060", NOTICE, 1, None),
        page(4, "701", None),
    ]
    data.add("archive_lookups", lookups).add("report_pages", pages)
    assert sorted_tuples(
        land_class_reports(spark, data.path, warehouse.root),
        "class_code",
        "page_id",
        "outcome",
    ) == [
        ("060", 3, "fetch_failed"),
        ("244", 1, "saved"),
        ("60", None, "fetch_failed"),
        ("701", 4, "no_table"),
        ("900", None, "no_snapshot"),
    ]
    assert landed_pages(warehouse) == {"244": "<TABLE>"}
    assert read_raw_report(warehouse, "060").isEmpty()
    assert last_failure(warehouse, "land_class_reports") is None
    pending_df = pending_sources(spark, data.path)
    assert sorted_tuples(pending_df, "class_code", "failed_fetches") == [
        ("60", 0),
        ("701", 1),
        ("900", 0),
    ]
    assert pending_sources(spark, data.path, force=True).count() == 5


def test_landed_classes_are_not_overwritten_unless_forced(spark, data, warehouse):
    data.add(
        "archive_lookups", [archive_lookup_row(1, "244"), archive_lookup_row(2, "060")]
    )
    data.add(
        "report_pages", [page(1, "244", "<table>old"), page(2, "060", "<table>old")]
    )
    with stopped_before_publishing("landed_classes"):
        land_class_reports(spark, data.path, warehouse.root)
    assert read_raw_report(warehouse, "244").isEmpty()

    def run_landing(*options):
        exit_code = main(
            ["land_class_reports", data.path, "--output-dir", warehouse.root, *options]
        )
        return exit_code, landed_pages(warehouse)

    assert run_landing("--classes", "060") == (1, {"060": "<table>old"})
    data.add(
        "report_pages", [page(3, "244", "<table>new"), page(4, "060", "<table>new")]
    )
    assert run_landing() == (0, {"060": "<table>old", "244": "<table>new"})
    assert run_landing("--force", "--classes", "060") == (
        0,
        {"060": "<table>new", "244": "<table>new"},
    )


def test_landing_writes_full_page_to_one_parquet_file_per_class(spark, data, warehouse):
    html = "<table>" + "".join(f"<tr><td>Cañon {n}" for n in range(20_000))
    data.add(
        "archive_lookups",
        [
            archive_lookup_row(1, "244"),
            archive_lookup_row(2, "244"),
            archive_lookup_row(3, "060"),
            archive_lookup_row(4, "701"),
        ],
    )
    data.add(
        "report_pages",
        [
            page(1, "244", html),
            page(2, "244", html),
            page(3, "060", NOTICE),
            page(4, "701", None),
        ],
    )
    land_class_reports(spark, data.path, warehouse.root)
    assert landed_pages(warehouse) == {"244": html, "060": NOTICE}
    files = sorted(Path(warehouse.root).glob("raw_reports/*/*/*.parquet"))
    assert [file.parent.name for file in files] == ["class_code=060", "class_code=244"]
    assert not any(
        pq.read_metadata(file).row_group(0).column(0).is_stats_set for file in files
    )


def test_cells_are_extracted_regardless_of_http_status(spark, data):
    pages = [
        page(1, "244", NOTICE, status=503),
        page(2, "244", None),
        page(3, "244", "<table><tr><td>Only a header"),
    ]
    data.add("report_pages", [*pages, page(4, "060", "<table><tr><th><tr>")])
    expected = [(1, "244", 1, 1, "Notice", "Withdrawn"), (4, "060", 1, 1, None, None)]
    assert sorted_tuples(html_table_cells(spark, data.path)) == expected


def test_crosswalk_prefers_name_over_code_and_keeps_unmatched_areas(
    spark, inputs, warehouse
):
    html = report(
        (METRO, "131100", "Lakeport-Old Town, AA", "62"),
        (METRO, "131080", "BETA-CITY bb", "1,234"),
        ("Micropolitan Statistical Area", "42", "Gone, GG", "-"),
        (METRO, "100001", "", "4"),
        (METRO, "-- Subtotal --", "All", "1,300"),
        (METRO, "100001*", "Provisional", "9"),
        ("State", "100006", "Somewhere", "9"),
    )
    inputs.add(
        "report_pages",
        [
            page(1, "244", make_count_report(a=1)),
            page(2, "244", html),
            page(3, "060", NOTICE),
        ],
    )
    for _ in range(2):
        build_warehouse(spark, inputs.path, warehouse.root)

    for table in ("class_panel", "core_panel", "core_panel_sample"):
        assert sorted_tuples(
            warehouse.read(table), "cbsa_geoid", "cbsa_name", "patent_count"
        ) == [
            ("00001", "Beta-City BB", 4),
            ("00002", "Beta City, BB", 1234),
            ("00042", "Gone, GG", 0),
            ("31080", "Lakeport-New Town, AA", 62),
        ]
    assert sorted_tuples(warehouse.read("pages_without_report")) == [
        ("060", 3, ["Notice"])
    ]
    assert sorted_tuples(warehouse.read("crosswalk_coverage")) == [
        (4, 3, 0.75, 1300, 1300, 1)
    ]
    assert sorted_tuples(warehouse.read("unmatched_areas")) == [
        ("00042", "Gone, GG", 1, 0, True)
    ]
    assert sorted_tuples(warehouse.read("class_panel_extent")) == [
        (4, 4, 1, 2012, 2012)
    ]
    assert warehouse.read("control_comparison").count() == 4

    expected_rules = {
        "100001": "code",
        "131080": "name",
        "131100": "override",
        "42": "none",
    }
    assert (
        dict(
            sorted_tuples(
                audits.area_crosswalk(spark, inputs.path), "id_code", "matched_by"
            )
        )
        == expected_rules
    )
    assert sorted_tuples(audits.report_total_audit(spark, inputs.path)) == [
        ("244", 2012, 1300, 1300, 1, True)
    ]
    losses = sorted_tuples(
        audits.name_join_loss(spark, inputs.path),
        "true_rank",
        "lost_patents",
        "restored",
    )
    assert losses == [(1, 1234, True), (2, 62, True), (3, 4, True), (4, 0, False)]
    suggestions_df = audits.suggest_area_overrides(spark, inputs.path)
    assert sorted_tuples(suggestions_df, "suggested_geoid", "similarity", "agrees") == [
        ("31080", 0.6, True)
    ]


def test_only_the_2010_estimate_is_backfilled(spark, inputs, warehouse):
    rows = sorted_tuples(build_population(spark, inputs.path, warehouse.root))
    assert rows[:5] == [
        ("00002", year, population)
        for year, population in enumerate((2, 0, 4, 5, 6), 2011)
    ]
    assert rows[5:] == [
        ("31080", *estimate)
        for estimate in enumerate((*[1] * 35, 2, 1000, 4, 5, 6), 1976)
    ]
    assert sorted_tuples(warehouse.read("population_extent")) == [
        (45, 2, 40, 1976, 2015)
    ]


def test_refresh_resumes_from_interrupted_stage(spark, inputs, warehouse):
    def run_refresh(**options):
        summary_df = refresh_warehouse(spark, inputs.path, warehouse.root, **options)
        return sorted_tuples(summary_df), [
            warehouse.version(stage).number for stage in STAGES
        ]

    rows = [
        (METRO, "31080", "", 2),
        (METRO, "31100", "", 3),
        (METRO, "2", "", 10),
        (METRO, "9", "", 100),
    ]
    inputs.add("report_pages", [page(1, "244", report(*rows))])
    with stopped_before_publishing("class_panel"):
        run_refresh()
    assert run_refresh() == ([("244", 2012, 4, 3, 115, 15, 1000, 500)], [1, 1, 1, 1])
    assert last_failure(warehouse, "refresh_warehouse") is None

    inputs.add("report_pages", [page(2, "244", NOTICE)])
    with stopped_before_publishing("area_metrics"):
        run_refresh(force=True)
    assert warehouse.read("area_metrics").count() == 4
    assert run_refresh() == ([], [2, 2, 2, 2])
    assert last_failure(warehouse, "refresh_warehouse") == "Class 244 has no rows"


def test_refresh_rebuilds_overwritten_or_stale_tables(spark, inputs, warehouse):
    def run_refresh():
        summary_df = refresh_warehouse(spark, inputs.path, warehouse.root)
        return sorted_tuples(summary_df, "patent_count"), [
            warehouse.version(stage).number for stage in STAGES
        ]

    inputs.add("report_pages", [page(1, "244", make_count_report(a=1))]).add(
        "area_panel", [panel_row("1", "", 2012, 99)]
    )
    assert run_refresh() == run_refresh() == ([(1,)], [1, 1, 1, 1])
    load_warehouse_metrics(spark, inputs.path, warehouse.root)
    assert run_refresh() == ([(1,)], [1, 1, 1, 3])
    inputs.add("report_pages", [page(2, "244", make_count_report(a=2))])
    assert run_refresh() == ([(2,)], [2, 2, 1, 4])


def test_pipeline_runs_end_to_end_from_raw_files_in_one_directory(spark, data):
    data.add("area_boundaries", [boundary_row("00002", "Beta")])
    data.add("report_pages", [page(1, "244", report((METRO, "100002", "Old Beta", 6)))])
    with pytest.raises(FileNotFoundError, match="folder population"):
        build_population(spark, data.path)
    (data.root / "population").mkdir()
    (data.root / "population" / "estimates.csv").write_text(
        f"CBSA,LSAD,POPESTIMATE2012\n2,{METRO},300000\n"
    )
    refresh_warehouse(spark, data.path, data.path)
    assert sorted_tuples(per_capita_leaders(spark, data.path, year=2012)) == [
        ("244", 1, "00002", "Beta", 6, 300_000, 2)
    ]
    assert sorted_tuples(validate_panel(spark, data.path), "panel_rows", "passed") == [
        (1, True)
    ]
    assert sorted_tuples(build_map_layer(spark, data.path), "geoid") == [("00002",)]


def test_revision_merge_is_idempotent_and_applies_missed_revisions(
    spark, inputs, warehouse
):
    def run_merge():
        changes_df = merge_report_revisions(spark, inputs.path, warehouse.root).drop(
            "class_code", "grant_year"
        )
        return sorted_tuples(changes_df), sorted_tuples(
            warehouse.read("revised_panel"), "class_code", "cbsa_geoid", "patent_count"
        )

    inputs.add(
        "report_pages",
        [
            page(1, "244", make_count_report(a=1, b=2, c=3)),
            page(2, "244", make_count_report(a=1, b=5, d=0)),
        ],
    )
    inputs.add(
        "report_pages",
        [
            page(3, "060", make_count_report(a=7)),
            page(4, "060", make_count_report(a=7)),
            page(5, "060", None),
        ],
    )
    with stopped_before_publishing("revised_panel", after=1):
        run_merge()
    expected = (
        [
            ("00098", 2, 5, "update"),
            ("00099", 3, None, "delete"),
            ("00100", None, 0, "insert"),
        ],
        [
            ("060", "00097", 7),
            ("244", "00097", 1),
            ("244", "00098", 5),
            ("244", "00100", 0),
        ],
    )
    assert run_merge() == expected
    assert run_merge() == expected and warehouse.version("revised_panel").number == 2
    _, changes_path = warehouse.paths("revised_panel")
    assert set(sorted_tuples(spark.read.parquet(changes_path), "class_code")) == {
        ("244",)
    }

    inputs.add(
        "report_pages",
        [
            page(6, "244", make_count_report(e=1)),
            page(7, "244", make_count_report(e=2)),
        ],
    )
    assert run_merge() == (
        [("00101", 1, 2, "update")],
        [("060", "00097", 7), ("244", "00101", 2)],
    )


@pytest.mark.parametrize("stopped_at", ["live_panel", "live_panel_pages"])
def test_stream_replaces_class_only_with_newer_valid_page(
    spark, inputs, warehouse, stopped_at
):
    def run_ingest():
        return sorted_tuples(
            stream_report_ingest(spark, inputs.path, warehouse.root, files_per_batch=1)
        )

    inputs.add(
        "report_pages",
        [
            page(1, "244", make_count_report(a=1, b=2), 1),
            page(2, "060", make_count_report(a=3), 1),
        ],
    )
    assert len(run_ingest()) == 3
    inputs.add(
        "report_pages",
        [
            page(3, "244", make_count_report(b=4), 5),
            page(4, "060", NOTICE, 5),
            page(5, "244", "Moved", 9),
        ],
    )
    with stopped_before_publishing(stopped_at):
        run_ingest()
    inputs.add(
        "report_pages",
        [
            page(6, "244", make_count_report(c=5), 2),
            page(7, "060", make_count_report(c=6), 2),
        ],
    )
    assert run_ingest() == [("244", "00098", 3, 1, 4)]
    assert sorted_tuples(
        warehouse.read("live_page_quarantine"), "page_id", "fault"
    ) == [(5, "no_table")]
