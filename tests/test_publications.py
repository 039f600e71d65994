"""Tests for classification, upserts and streaming of the publication feed."""

import os
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds

from inventmap.plans.publications import categories, feed
from inventmap.settings import SUBCLASSES
from inventmap.sources.tables import read_table
from inventmap.streaming.publications import (
    stream_category_counts,
    stream_weekly_arrivals,
)
from tests.support import (
    assert_same_rows,
    publication_row,
    run_sql,
    state_reports,
    stopped_before_acknowledging,
    stopped_before_publishing,
    sorted_tuples,
)


@pytest.fixture
def grants(spark, data):
    rows = [
        publication_row(
            "US-1-B2",
            ["B64G1/10", "B64C1/00", "B64C1/00"],
            ["Zed", "Acme"],
            grant_date=20160105,
        ),
        publication_row("US-2-B2", ["B64D11/00"], None, grant_date=20171231),
        publication_row(
            "US-3-B2", ["B64U10/00", None], ["", "Acme"], grant_date=20170000
        ),
        publication_row("US-4-A1", ["B64G1/10"], ["Acme"], grant_date=0),
        publication_row("FR-5-B2", ["B64G1/10"], ["Acme"], country_code="FR"),
        publication_row("US-6-B2", ["F02K9/00"], ["Acme"], grant_date=20160105),
        publication_row("US-7-B2", None, ["Acme"]),
    ]
    return data.add("publications", rows)


def test_unassigned_patents_count_in_national_but_not_company_totals(
    spark, grants, warehouse
):
    counts_df = categories.build_category_tables(spark, grants.path, warehouse.root)
    assert sorted_tuples(counts_df) == [
        (2016, "Space", "Acme", 1),
        (2017, "Aviation", "(unassigned)", 2),
    ]
    assert sorted_tuples(warehouse.read("company_categories")) == [("Space", "Acme", 1)]

    categories.build_category_tables(
        spark, grants.path, warehouse.root, years=(2017, 2017)
    )
    assert sorted_tuples(warehouse.read("national_categories")) == [
        (2017, "Aviation", 2)
    ]
    assert warehouse.read("company_categories").isEmpty()


def test_category_trend_and_owner_totals_ranking_and_concentration(spark, data):
    owners = [
        ["Zed", "Acme"],
        ["Acme"],
        ["Bolt"],
        ["Bolt"],
        ["acme"],
        [],
        [None, "Acme"],
    ]
    rows = [publication_row("US-1-B2", ["B64C"], names) for names in owners] + [
        publication_row("US-2-B2", ["B64G"], ["Bolt"])
    ]
    data.add("publications", rows)
    assert sorted_tuples(categories.category_trend(spark, data.path)) == [
        (2020, "Aviation", 7),
        (2020, "Space", 1),
    ]
    assert sorted_tuples(categories.owner_totals(spark, data.path)) == [
        ("Aviation", "Acme", 2),
        ("Aviation", "Bolt", 2),
        ("Aviation", "acme", 1),
        ("Space", "Bolt", 1),
    ]
    top_owners_df = categories.top_owners(spark, data.path, owners=1)
    assert sorted_tuples(top_owners_df) == [
        ("Aviation", 1, "Acme", 2),
        ("Space", 1, "Bolt", 1),
    ]
    expected = [
        (2020, "Aviation", 5, 3, 9 / 25, 100.0, "Acme"),
        (2020, "Space", 1, 1, 1.0, 100.0, "Bolt"),
    ]
    assert_same_rows(categories.owner_concentration(spark, data.path), expected)


def test_grant_year_is_first_four_digits_regardless_of_date_length(spark, data):
    in_range_dates = [2016, 20179, 20160000, 20179999, 201712310, 2016 * 10**15]
    grant_dates = [
        *in_range_dates,
        201,
        2015,
        20159999,
        20180000,
        120160105,
        -20160105,
        2**63 - 1,
        None,
    ]
    data.add(
        "publications",
        [
            publication_row(str(grant_date), ["B64C"], grant_date=grant_date)
            for grant_date in grant_dates
        ],
    )
    classified_df = categories.classify_publications(
        spark, data.path, years=(2016, 2017)
    )
    assert {
        int(number) for (number,) in sorted_tuples(classified_df, "publication_number")
    } == set(in_range_dates)


def test_patent_table_is_partitioned_by_year(spark, grants, warehouse):
    classified_df = categories.classify_publications(
        spark, grants.path, warehouse.root, years=(2016, 2016)
    )
    assert sorted_tuples(classified_df) == [
        ("US-1-B2", 2016, "Space", "Acme", ["B64C1/00", "B64G1/10"])
    ]
    assert warehouse.paths("aerospace_publications")[0].endswith("/grant_year=2016")


def test_subclass_trend_accepts_additional_subclasses(spark, grants):
    extended_subclasses = SUBCLASSES | {"F02K": ("Jet propulsion", "Engines")}
    trend_df = categories.subclass_trend(
        spark, grants.path, years=(2016, 2016), subclasses=extended_subclasses
    )
    assert sorted_tuples(trend_df, "subclass", "category", "patents") == [
        ("B64C", "Aviation", 1),
        ("B64G", "Space", 1),
        ("F02K", "Engines", 1),
    ]


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark, data):
    owners = ["large"] * 6000 + ["just enough"] * 400 + ["too small"] * 199
    owners += [f"tail {n}" for n in range(20_000 - len(owners))]
    random.Random(3).shuffle(owners)
    for file_index in range(4):
        data.add(
            "publications",
            [
                publication_row("X", ["A01B", "A01C"], [owner])
                for owner in owners[file_index::4]
            ],
        )
    owner_counts = dict(
        sorted_tuples(
            categories.approx_heavy_owners(spark, data.path), "assignee", "patents"
        )
    )
    assert owner_counts == pytest.approx({"large": 6000, "just enough": 400}, abs=100)


def test_category_mismatches_between_sources_are_published(spark, grants, warehouse):
    grants.add(
        "publications", [publication_row("US-2-B2", ["B64D"], loaded=1, grant_date=0)]
    )
    grants.add("publications", [publication_row("US-6-C1", ["B64C"])])
    cpc_rows = [
        ("1", "B64", "B64C"),
        ("2", "B64", "B64D"),
        ("6", "B64", None),
        ("7", None, "B64G"),
    ]
    grants.add(
        "cpc_current",
        [
            dict(zip(("patent_id", "subsection_id", "group_id"), row))
            for row in cpc_rows
        ],
    )
    counts_df = feed.source_agreement(spark, grants.path, warehouse.root)
    assert_same_rows(counts_df, run_sql(grants.path, "source_agreement"))
    assert sorted_tuples(warehouse.read("category_disagreements")) == [
        ("1", "Space", "Aviation")
    ]


DELIVERIES = [
    [
        publication_row("A", ["B64C"], loaded=2),
        publication_row("B", ["B64C"], loaded=2),
        publication_row("C", ["B64G"], loaded=2),
    ],
    [publication_row("A", ["B64G"], loaded=9, grant_date=20231211)] * 2
    + [publication_row("B", ["B64C"], loaded=2)],
    [
        publication_row("A", ["B64D"], loaded=1, grant_date=20231202),
        publication_row("C", None, None, loaded=7),
    ],
]


def test_upsert_is_order_independent_and_recovers_from_failure(spark, data, warehouse):
    for delivery in DELIVERIES:
        data.add("publications", delivery)
    publications_df = read_table(spark, data.path, "publications")
    first_df, second_df, third_df = (
        publications_df.filter(f"_metadata.file_name = '{n:04d}.parquet'")
        for n in range(3)
    )
    feed.merge_deliveries(warehouse, second_df)
    with stopped_before_publishing("current_publications"):
        feed.merge_deliveries(warehouse, third_df)
    for batch_df in (third_df, first_df):
        feed.merge_deliveries(warehouse, batch_df)
    expected = run_sql(data.path, "upsert_publications")
    assert_same_rows(feed.read_current_publications(warehouse), expected)
    assert_same_rows(
        feed.upsert_publications(spark, data.path, warehouse.root), expected
    )


def resume_after_failure(spark, data, warehouse, job, table):
    job(spark, data.add("publications", DELIVERIES[0]).path, warehouse.root)
    with stopped_before_publishing(table):
        job(spark, data.add("publications", DELIVERIES[1]).path, warehouse.root)
    return sorted_tuples(
        job(spark, data.add("publications", DELIVERIES[2]).path, warehouse.root)
    )


def test_revision_reassigns_or_retracts_streaming_count(spark, data, warehouse):
    counts = resume_after_failure(
        spark, data, warehouse, stream_category_counts, "live_category_counts"
    )
    assert counts == [(2020, "Aviation", 1), (2023, "Space", 1)]
    assert_same_rows(counts, run_sql(data.path, "stream_category_counts"))


def test_late_arriving_data_is_counted_once_in_its_load_week(spark, data, warehouse):
    weekly_counts = resume_after_failure(
        spark, data, warehouse, stream_weekly_arrivals, "live_weekly_arrivals"
    )
    assert weekly_counts == [(date(2024, 1, 1), 4, 4, 4), (date(2024, 1, 8), 2, 1, 0)]


@pytest.mark.parametrize("after", [0, 1])
@pytest.mark.parametrize("job", [stream_category_counts, stream_weekly_arrivals])
def test_replaying_applied_but_unacknowledged_batch_is_idempotent(
    spark, data, warehouse, job, after
):
    with stopped_before_acknowledging(after):
        job(spark, data.add("publications", DELIVERIES[0]).path, warehouse.root)
    result_df = job(spark, data.add("publications", DELIVERIES[1]).path, warehouse.root)
    assert_same_rows(result_df, run_sql(data.path, job.__name__))


@pytest.mark.parametrize("job", [stream_category_counts, stream_weekly_arrivals])
def test_batch_accesses_state_only_for_its_keys_and_ignores_processing_time(
    spark, data, warehouse, monkeypatch, job
):
    monkeypatch.setattr(F, "current_timestamp", lambda: timestamp_seconds(lit(0)))
    history = [publication_row(str(number), ["B64C"]) for number in range(500)]
    with state_reports() as reports:
        for delivery in (
            history,
            [publication_row("7", ["B64G"], loaded=1)] * 50,
            [publication_row("7", None, loaded=30)],
        ):
            result_df = job(
                spark, data.add("publications", delivery).path, warehouse.root
            )
    assert [report.numRowsUpdated for report in reports] == [500, 1, 1]
    assert all(report.customMetrics["rocksdbGetCount"] < 20 for report in reports[1:])
    assert_same_rows(result_df, run_sql(data.path, job.__name__))


@pytest.mark.parametrize(
    "job, table",
    [
        (stream_category_counts, "live_category_counts"),
        (stream_weekly_arrivals, "live_weekly_arrivals"),
    ],
)
def test_backlog_is_published_per_batch_and_failure_preserves_progress(
    spark, data, warehouse, job, table
):
    expected_after_first_batch = sorted_tuples(
        run_sql(data.add("publications", DELIVERIES[0]).path, job.__name__)
    )
    for delivery in DELIVERIES[1:]:
        data.add("publications", delivery)
    for age_seconds, file in enumerate(
        sorted(Path(data.path, "publications.parquet").iterdir(), reverse=True)
    ):
        os.utime(file, (file.stat().st_atime, file.stat().st_mtime - age_seconds))

    with stopped_before_publishing(table, after=1):
        job(spark, data.path, warehouse.root, files_per_batch=1)
    assert_same_rows(warehouse.read(table), expected_after_first_batch)
    assert_same_rows(
        job(spark, data.path, warehouse.root, files_per_batch=1),
        run_sql(data.path, job.__name__),
    )
