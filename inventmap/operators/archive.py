"""Resolve web archive captures of class reports and track their fetch outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from inventmap.functions.json import parse_strict_json
from inventmap.functions.urls import raw_capture_url, url_spellings
from inventmap.operators.joins import lookup_join
from inventmap.operators.ranking import latest
from inventmap.operators.reports import is_usable_page, page_error

SAVED = "saved"

_RESPONSE_SCHEMA = "struct<archived_snapshots:struct<closest:struct<available:boolean,timestamp:string,url:string>>>"
_SOURCE_KEYS = ["class_code", "live_url"]


def resolve_captures(lookups: DataFrame) -> DataFrame:
    """Return the ``capture_url`` for each class_code and live_url, or null if no capture is available.

    Uses the latest response for each URL variant and selects the highest-priority variant that has a capture.
    """
    responses = latest(
        lookups, [*_SOURCE_KEYS, "asked_url"], "asked_at", "lookup_id"
    ).select(
        *_SOURCE_KEYS,
        array_position(url_spellings(col("live_url")), col("asked_url")).alias(
            "attempt"
        ),
        when(
            col("http_status") == 200,
            parse_strict_json(col("response_body"), _RESPONSE_SCHEMA),
        ).alias("answer"),
    )
    closest = col("answer.archived_snapshots.closest")
    has_capture = (
        closest["available"]
        & closest["timestamp"].isNotNull()
        & closest["url"].isNotNull()
    )
    variant_rank = when(has_capture & (col("attempt") > 0), col("attempt"))
    capture_url = raw_capture_url(closest["url"], closest["timestamp"])
    return responses.groupBy(*_SOURCE_KEYS).agg(
        min_by(capture_url, variant_rank).alias("capture_url")
    )


def fetch_outcomes(captures: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the ``page_id`` and ``outcome`` of the latest fetch for each capture."""
    page_statuses = pages.select(
        "capture_url", "fetched_at", "page_id", page_error().alias("fault")
    )
    fetched = lookup_join(
        captures,
        latest(page_statuses, ["capture_url"], "fetched_at", "page_id"),
        ["capture_url"],
        "left",
    )
    outcome = (
        when(col("capture_url").isNull(), "no_snapshot")
        .when(col("page_id").isNull(), "fetch_failed")
        .otherwise(coalesce("fault", lit(SAVED)))
    )
    return fetched.select(*captures.columns, "page_id", outcome.alias("outcome"))


def pending_classes(
    lookups: DataFrame, pages: DataFrame, force: bool = False
) -> DataFrame:
    """Return the requested classes that have no usable page, or all requested classes if ``force`` is set."""
    requested = lookups.groupBy("class_code").agg(
        max_by("live_url", struct("asked_at", "lookup_id")).alias("live_url"),
        F.max("asked_at").alias("last_asked_at"),
        count("*").alias("lookups"),
    )
    fetch_stats = (
        pages.select("class_code", is_usable_page().alias("usable"))
        .groupBy("class_code")
        .agg(
            bool_or("usable").alias("saved"),
            count_if(~col("usable")).alias("failed_fetches"),
        )
    )
    classes = requested.join(fetch_stats, "class_code", "left").fillna(
        {"saved": False, "failed_fetches": 0}
    )
    return (classes if force else classes.filter(~col("saved"))).drop("saved")
