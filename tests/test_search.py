"""Tests for pagination over saved search API responses. All responses, including malformed ones, are synthetic."""

import json
from pathlib import Path

import pytest

from inventmap.plans.search.pulls import (
    build_api_patents,
    merge_api_area_counts,
    pull_report,
    search_api_records,
)
from inventmap.streaming.search import stream_api_patents
from tests.support import (
    boundary_row,
    box,
    day,
    stopped_before_acknowledging,
    stopped_before_publishing,
    sorted_tuples,
)


def record(
    patent_id: str | None,
    subclass: str = "B64C",
    date: str = "2020-01-07",
    cities: tuple = (),
) -> dict:
    return {
        "patent_id": patent_id,
        "patent_date": date,
        "inventors": [
            {"inventor_city": city, "inventor_state": "AA"} for city in cities
        ],
        "cpc_current": [{"cpc_subclass_id": subclass}],
    }


def response(
    response_id: int,
    pull_id: int,
    page_no: int,
    body,
    status: int | None = 200,
    fetched: float = 0,
) -> dict:
    response_body = json.dumps({"patents": body}) if isinstance(body, list) else body
    page = {
        "response_id": response_id,
        "pull_id": pull_id,
        "page_no": page_no,
        "year_from": 2016,
        "year_to": 2024,
    }
    return page | {
        "fetched_at": day(fetched),
        "http_status": status,
        "response_body": response_body,
    }


FULL, SHORT = [record("1")] * 100, [record("2")]


def test_pagination_stop_conditions(spark, data, warehouse):
    pages_by_pull = {
        1: [(1, FULL), (2, SHORT), (3, FULL)],
        2: [(1, FULL), (3, FULL)],
        3: [(0, FULL), (2, FULL)],
        4: [(1, None, None), (1, FULL), (2, FULL), (2, FULL, 500)],
        5: [
            (1, json.dumps({"patents": [], "results": FULL})),
            (2, json.dumps({"patents": FULL})[:-1]),
        ],
        6: [(1, "{}"), (2, FULL)],
    }
    pages = [
        (pull_id, *page)
        for pull_id, pull_pages in pages_by_pull.items()
        for page in pull_pages
    ]
    data.add(
        "api_pages",
        [response(response_id, *page) for response_id, page in enumerate(pages)],
    )
    counts_df = (
        build_api_patents(spark, data.path, warehouse.root).groupBy("pull_id").count()
    )
    assert sorted_tuples(counts_df) == [(1, 101), (2, 100), (4, 100), (5, 100)]
    assert sorted_tuples(warehouse.read("broken_pulls")) == [
        (2, 2, "missing_page"),
        (3, 1, "missing_page"),
        (4, 2, "bad_status"),
        (5, 2, "invalid_json"),
    ]
    complete_df = pull_report(spark, data.path).filter("complete").drop("complete")
    assert sorted_tuples(complete_df) == [
        (1, 2, "short_page", 101, 2),
        (6, 1, "no_records", 0, 0),
    ]


def test_no_patent_table_is_written_without_records(spark, data, warehouse):
    data.add("api_pages", [response(1, 1, 1, "Busy", 503)])
    assert build_api_patents(spark, data.path, warehouse.root).isEmpty()
    assert not warehouse.exists("api_patents")
    assert sorted_tuples(warehouse.read("broken_pulls")) == [(1, 1, "bad_status")]


@pytest.mark.parametrize("responses", [[], [response(1, 1, 1, [])]])
def test_nothing_is_written_without_records_or_failed_pulls(
    spark, data, warehouse, responses
):
    assert build_api_patents(
        spark, data.add("api_pages", responses).path, warehouse.root
    ).isEmpty()
    assert not Path(warehouse.root).exists()


def test_search_preserves_positions_nulls_and_empty_arrays(spark, data):
    patents = [record("early", date="2017-12-31"), record("lower", "b64c")]
    patents.append(record("hit", date="2018-01-01") | {"more": 1})
    data.add("api_pages", [response(1, 1, 7, patents), response(2, 1, 1, patents, 500)])
    assert sorted_tuples(search_api_records(spark, data.path, years=(2018, 2020))) == [
        (1, 3, "hit", "2018-01-01", None, [], ["B64C"])
    ]


def test_area_counts_are_upserted_by_city_and_state(spark, data, warehouse):
    def run_merge(**options):
        return sorted_tuples(
            merge_api_area_counts(spark, data.path, warehouse.root, **options)
        )

    locations = [
        ("2", "TOWN", 0.5),
        ("3", "Town", 9.0),
        ("1", "Town", None),
        ("4", "Outpost", 9.0),
    ]
    defaults = {"state_code": "aa", "country": "US", "latitude": 0.5}
    data.add(
        "locations",
        [
            defaults | {"location_id": key, "city": city, "longitude": lon}
            for key, city, lon in locations
        ],
    )
    data.add("area_boundaries", [boundary_row("A", "", [box(0, 0, 1, 1)])])
    inventor_cities = (" town", "Town", "Town", "Outpost", "Elsewhere")
    initial_records = [
        record("1", cities=["Town"]),
        record("2", date="2016-05-05", cities=["Town"]),
    ]
    data.add(
        "api_pages",
        [
            response(1, 1, 1, initial_records),
            response(2, 2, 1, [record("1", "B64G", cities=inventor_cities)]),
        ],
    )

    assert run_merge(years=(2020, 2020)) == [("A", 2020, "Space", 0.75)]
    assert run_merge() == [("A", 2016, "Aviation", 1), ("A", 2020, "Space", 0.75)]
    assert sorted_tuples(warehouse.read("unknown_places")) == [("elsewhere", "aa", 1)]

    data.add("area_boundaries", [boundary_row("B", "", [box(8, 0, 10, 1)])])
    relocated_records = [
        record("1", cities=["Outpost"]),
        record("2", date="2016-05-05", cities=["Outpost"]),
    ]
    data.add("api_pages", [response(3, 3, 1, relocated_records)])
    assert run_merge(years=(2020, 2020)) == [
        ("A", 2016, "Aviation", 1),
        ("B", 2020, "Aviation", 1),
    ]
    assert run_merge() == sorted_tuples(merge_api_area_counts(spark, data.path))


def test_stream_keeps_latest_record_regardless_of_arrival_order(spark, data, warehouse):
    def ingest_responses(*responses):
        return stream_api_patents(
            spark, data.add("api_pages", list(responses)).path, warehouse.root
        )

    with stopped_before_acknowledging():
        ingest_responses(
            response(
                1,
                1,
                1,
                [record("1"), record("1", "B64G", cities=["x"]), record("2")],
                fetched=5,
            )
        )
    with stopped_before_publishing("live_api_patents"):
        ingest_responses(
            response(2, 1, 1, [record("1"), record(None)], fetched=1),
            response(3, 1, 2, "{"),
        )
    assert sorted_tuples(
        ingest_responses(response(4, 2, 1, [{"patent_id": "2"}], fetched=5))
    ) == [
        ("1", 1, "2020-01-07", "Space", 1, 3),
        ("2", 4, None, "Other", 0, 2),
    ]
    quarantined = sorted_tuples(
        warehouse.read("live_api_quarantine"),
        "response_id",
        "record_no",
        "fault",
        "response_body",
    )
    assert quarantined == [(2, 2, "no_patent_id", None), (3, None, "invalid_json", "{")]
