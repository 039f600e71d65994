"""Test the jobs that parse class reports and CSV files on the full input tables."""

import csv
import io
from collections import defaultdict

import pytest

from inventmap import settings
from inventmap.plans.panel.checks import reconcile_control
from inventmap.plans.reports import audits
from inventmap.plans.reports.building import build_population, build_warehouse
from inventmap.plans.reports.landing import html_table_cells
from inventmap.plans.reports.refresh import refresh_warehouse
from inventmap.plans.reports.revisions import merge_report_revisions
from inventmap.streaming.reports import stream_report_ingest
from tests.brute_force import report_pages as plain
from tests.brute_force.report_pages import group_rows, total
from tests.support import assert_same_rows, input_rows


@pytest.fixture(scope="module")
def counts(data_dir):
    return plain.counts(data_dir)


def read_csv_records(data_dir, path_prefix, encoding):
    files = (
        file
        for file in input_rows(data_dir, "source_files")
        if file["file_path"].startswith(path_prefix)
    )
    return [
        row
        for file in files
        for row in csv.DictReader(
            io.StringIO(file["file_bytes"].decode(encoding), None)
        )
    ]


@pytest.fixture(scope="module")
def population(data_dir):
    return [
        (row["CBSA"].rjust(5, "0"), year, int(row[f"POPESTIMATE{max(year, 2010)}"]))
        for row in read_csv_records(data_dir, "population/", "latin-1")
        if row["CBSA"] and not row["STCOU"] and "Statistical Area" in row["LSAD"]
        for year in range(1976, 2016)
        if row[f"POPESTIMATE{max(year, 2010)}"].isdigit()
    ]


def test_html_table_cells(spark, data_dir):
    expected = []
    for page in filter(plain.has_table, input_rows(data_dir, "report_pages")):
        header, *rows = plain.extract_largest_table(page["html"])
        expected += [
            (page["page_id"], page["class_code"], row_no, column_no, *header_and_value)
            for row_no, row in enumerate(rows, 1)
            for column_no, header_and_value in enumerate(zip(header, row), 1)
        ]
    assert_same_rows(html_table_cells(spark, data_dir), expected)


def test_build_warehouse(spark, data_dir, counts):
    expected = [
        (
            c.geoid,
            c.name,
            c.year,
            c.patents,
            c.class_code,
            settings.CLASS_LABELS.get(c.class_code, c.class_code),
        )
        + ("Aeronautics & Astronautics", c.level)
        for c in counts
    ]
    assert_same_rows(build_warehouse(spark, data_dir), expected)


def test_area_crosswalk(spark, data_dir, counts):
    null_filled = (
        count._replace(title=count.title or "", name=count.name or "")
        for count in counts
    )
    expected = [
        (
            code,
            title,
            " ".join(plain.words(title)),
            *area,
            len(group_rows(rows, "class_code")),
        )
        for (code, title, *area), rows in group_rows(
            null_filled, "id_code", "title", "geoid", "name", "rule"
        ).items()
    ]
    assert_same_rows(audits.area_crosswalk(spark, data_dir), expected)


def test_crosswalk_coverage(spark, data_dir, counts):
    matched = [count for count in counts if count.rule != "none"]
    area_count, matched_area_count = (
        len(group_rows(rows, "geoid", "title")) for rows in (counts, matched)
    )
    patent_metrics = (total(counts), total(matched), total(matched) / total(counts))
    expected = [
        (
            area_count,
            matched_area_count,
            matched_area_count / area_count,
            *patent_metrics,
        )
    ]
    assert_same_rows(audits.crosswalk_coverage(spark, data_dir), expected)


def test_unmatched_areas(spark, data_dir, counts):
    groups = group_rows(
        (c._replace(title=c.title or "") for c in counts if c.rule == "none"),
        "title",
        "geoid",
    )
    expected = [
        (geoid, title, len(group_rows(rows, "class_code")), total(rows), index < 15)
        for index, ((title, geoid), rows) in enumerate(sorted(groups.items()))
    ]
    assert_same_rows(audits.unmatched_areas(spark, data_dir), expected)


def test_name_join_loss(spark, data_dir, counts):
    names = plain.area_names(data_dir)
    known_names, expected = set(names.values()), []
    for (class_code,), class_rows in group_rows(counts, "class_code").items():
        areas = sorted(
            group_rows(class_rows, "geoid").items(),
            key=lambda area: (-total(area[1]), area[0]),
        )
        for rank, ((geoid,), rows) in enumerate(areas, 1):
            if unmatched := [row for row in rows if row.title not in known_names]:
                expected.append(
                    (
                        class_code,
                        geoid,
                        total(unmatched),
                        total(rows),
                        geoid in names,
                        rank,
                    )
                )
    assert_same_rows(audits.name_join_loss(spark, data_dir), expected)


def test_suggest_area_overrides(spark, data_dir, counts):
    areas = [
        (geoid, name, set(plain.words(name)))
        for geoid, name in plain.area_names(data_dir).items()
    ]
    expected = []
    for code, title, resolved_geoid in group_rows(
        (c for c in counts if c.rule != "name"), "id_code", "title", "geoid"
    ):
        words = set(plain.words(title or ""))
        candidates = [
            (-len(words & other) / len(words | other), *area)
            for *area, other in areas
            if len(words & other) >= 2
        ]
        if candidates:
            neg_jaccard, geoid, name = min(candidates)
            expected.append(
                (code, title, geoid, name, -neg_jaccard, geoid == resolved_geoid)
            )
    assert_same_rows(audits.suggest_area_overrides(spark, data_dir), expected)


def test_report_total_audit(spark, data_dir):
    totals_by_key = defaultdict(lambda: [0.0, 0.0, 0])
    for page in plain.select_page_versions(data_dir):
        for row in plain.parse_report_rows(page):
            for year, value in row.cells:
                totals = totals_by_key[page["class_code"], year]
                if plain.is_area(row):
                    totals[0] += value or 0
                    totals[2] += value is None
                elif row.id_code == "-- Subtotal --" and "Statistical Area" in (
                    row.level or ""
                ):
                    totals[1] += value or 0
    expected = [
        (*key, *totals, abs(totals[0] - totals[1]) < 0.001)
        for key, totals in totals_by_key.items()
    ]
    assert_same_rows(audits.report_total_audit(spark, data_dir), expected)


def test_merge_report_revisions(spark, data_dir, counts, warehouse):
    old, new = (
        {
            key: total(rows)
            for key, rows in group_rows(snapshot, "class_code", "geoid", "year").items()
        }
        for snapshot in (plain.counts(data_dir, age=1), counts)
    )
    expected = [
        (
            *key,
            old.get(key),
            new.get(key),
            "insert" if key not in old else "update" if key in new else "delete",
        )
        for key in old | new
        if old.get(key) != new.get(key)
    ]
    assert_same_rows(merge_report_revisions(spark, data_dir, warehouse.root), expected)
    assert_same_rows(
        warehouse.read("revised_panel").drop("bucket"),
        [(*key, value) for key, value in new.items()],
    )


def test_stream_report_ingest(spark, data_dir, counts):
    areas = group_rows(counts, "class_code", "geoid", "page_id")
    expected = [(*area, len(rows), total(rows)) for area, rows in areas.items()]
    assert_same_rows(stream_report_ingest(spark, data_dir), expected)


def test_build_population(spark, data_dir, population):
    assert_same_rows(build_population(spark, data_dir), population)


def test_refresh_warehouse(spark, data_dir, counts, population):
    population_lookup = {
        (geoid, year): estimate
        for geoid, year, estimate in sorted(population)
        if estimate > 0
    }
    expected = []
    for (class_code, year), rows in group_rows(counts, "class_code", "year").items():
        populated = [row for row in rows if (row.geoid, year) in population_lookup]
        total_pop = (
            sum(
                population_lookup[key] for key in group_rows(populated, "geoid", "year")
            )
            or None
        )
        metrics = (
            len(rows),
            len(group_rows(rows, "geoid")),
            total(rows),
            total(row for row in rows if row.rule != "none"),
        )
        expected.append(
            (
                class_code,
                year,
                *metrics,
                total_pop,
                total_pop and total(populated) / total_pop * 100_000,
            )
        )
    assert_same_rows(refresh_warehouse(spark, data_dir), expected)


def test_reconcile_control(spark, data_dir):
    def sort_key(row):
        return (
            -row["patent_count"],
            row["cbsa_geoid"],
            row["cbsa_name"] is None,
            row["cbsa_name"] or "",
        )

    core_rows = (
        row for row in input_rows(data_dir, "area_panel") if row["class_code"] == "244"
    )
    panel = sorted(
        (row for row in core_rows if row["grant_year"] == 2012), key=sort_key
    )
    control_rows = [
        (row["U.S. Regional Title"], row["2012"])
        for row in read_csv_records(data_dir, "control/", "utf-8")
    ]
    top_control = sorted(
        (-float(count), title) for title, count in control_rows if title and count
    )[:5]
    expected = []
    for rank, row in enumerate(panel[:8]):
        neg_count, title = (
            top_control[rank] if rank < len(top_control) else (None, None)
        )
        control_fields = (
            (title, -neg_count, -neg_count == row["patent_count"])
            if title
            else (None, None, None)
        )
        expected.append(
            (
                rank + 1,
                row["cbsa_geoid"],
                row["cbsa_name"],
                row["patent_count"],
                *control_fields,
            )
        )
    assert_same_rows(reconcile_control(spark, data_dir), expected)
