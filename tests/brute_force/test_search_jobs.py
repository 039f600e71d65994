"""Test the search pull report against a reference implementation that paginates sequentially."""

import json
from itertools import count

from inventmap.plans.search.pulls import pull_report
from tests.support import assert_same_rows, input_rows


def parse_response(response: dict | None) -> tuple[list, str | None]:
    """Return a page's records and the reason to stop paginating (None to continue)."""
    if response is None:
        return [], "missing_page"
    if response["http_status"] != 200:
        return [], "bad_status"
    try:
        body = json.loads(response["response_body"] or "")
    except ValueError:
        return [], "invalid_json"
    records = next(filter(None, map(body.get, ("patents", "results"))), [])
    return records, (
        "no_records" if not records else "short_page" if len(records) < 100 else None
    )


def test_pull_report(spark, data_dir):
    sorted_responses = sorted(
        input_rows(data_dir, "api_pages"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )
    latest_responses = {
        (row["pull_id"], row["page_no"]): row for row in sorted_responses
    }
    expected = []
    for pull_id in {pull_id for pull_id, _ in latest_responses}:
        ids = []
        for page in count(1):
            records, stop_reason = parse_response(latest_responses.get((pull_id, page)))
            ids += [record.get("patent_id") for record in records]
            if stop_reason:
                break
        expected.append(
            (
                pull_id,
                page,
                stop_reason,
                len(ids),
                len(set(ids) - {None}),
                stop_reason in ("no_records", "short_page"),
            )
        )
    assert_same_rows(pull_report(spark, data_dir), expected)
