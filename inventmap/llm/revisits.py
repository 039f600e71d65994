"""Resolve a crawl's "not modified" revisit records to full responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    floor,
    last,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    split,
    struct,
    unix_seconds,
    when,
)

from inventmap.functions.arrays import let
from inventmap.llm.warc import canonical_url, header
from inventmap.operators.joins import lookup_join
from inventmap.runtime import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Hop-by-hop headers and headers that describe the stored payload. A 304 response must not
# update either kind (RFC 9111, sections 3.1 and 3.2).
CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

# Each URL's captures are partitioned into time slices of this many seconds, which separate tasks can sort.
SLICE_SECONDS = 600


def resolve_revisits(
    captures: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Return one row per not-modified revisit in ``captures``, the output of :func:`warc.parse_records`.

    A revisit's original is the latest strictly earlier, complete 200 response for the same canonical URL.
    Timestamp ties are broken by the highest record id. ``outcome`` is one of:

    - ``resolved``: the validators match. ``headers`` are the original's, merged with the revisit's permitted
      updates, and ``payload`` is the original's. Both are null for every other outcome.
    - ``validator_mismatch``: the revisit validates a different version, which is missing from the crawl.
    - ``unverified``: the two records have no validator type in common.
    - ``no_earlier_response``: no original was found, or the revisit has no URL or timestamp.

    The other columns are ``record_id``, ``url``, ``captured_at``, ``original_id`` and ``original_at``.
    Duplicate revisits produce duplicate rows, while duplicate responses have no effect. Payloads are never
    truncated. Extra input columns are ignored, and input without revisits produces no rows.
    """
    is_revisit = (col("record_type") == "revisit") & col("profile").contains(
        NOT_MODIFIED_PROFILE
    )
    is_full = (
        (col("record_type") == "response") & (col("status") == 200) & col("is_complete")
    )
    projected = captures.select(
        "record_id",
        "url",
        "captured_at",
        "refers_to",
        "payload_digest",
        "headers",
        when(is_full, col("payload")).alias("payload"),
        when(is_full, True).when(is_revisit, False).alias("is_full"),
        canonical_url(col("url")).alias("resource"),
        monotonically_increasing_id().alias("row"),
    )
    records = materialize(
        projected.filter(col("is_full").isNotNull()), compression="zstd"
    )

    prior_responses = _find_latest_prior_responses(records, slice_seconds)
    revisits = lookup_join(
        records.filter(~col("is_full")),
        prior_responses,
        ["resource", "captured_at"],
        "left",
    )
    original = struct(
        "record_id", "captured_at", "payload_digest", "headers", "payload"
    )
    originals = records.filter("is_full").select(
        col("row").alias("original_row"), original.alias("original")
    )
    # Avoid skew on null join keys: unmatched revisits use their own row id, which also matches no response.
    revisits = revisits.withColumn(
        "original_row", coalesce("original_row", "row")
    ).drop("payload")
    joined = lookup_join(revisits, originals, ["original_row"], "left").withColumn(
        "outcome", _revisit_outcome()
    )

    is_resolved = col("outcome") == "resolved"
    return joined.select(
        "record_id",
        "url",
        "captured_at",
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.captured_at").alias("original_at"),
        when(is_resolved, merge_headers(col("original.headers"), col("headers"))).alias(
            "headers"
        ),
        when(is_resolved, col("original.payload")).alias("payload"),
    )


def merge_headers(stored: Column, incoming: Column) -> Column:
    """Merge a 304 response's updatable headers into ``stored``, replacing all values of each updated name."""
    connection = coalesce(lower(header(incoming, "connection")), lit(""))
    excluded = concat(
        lit([*CONNECTION_HEADERS, *PAYLOAD_HEADERS]), split(connection, r"[\s,]+")
    )
    updates = let(
        excluded,
        lambda names: F.filter(
            incoming, lambda field: ~array_contains(names, field["name"])
        ),
    )
    return let(
        coalesce(updates, array()),
        lambda new: concat(
            F.filter(stored, lambda field: ~array_contains(new["name"], field["name"])),
            new,
        ),
    )


def _find_latest_prior_responses(records: DataFrame, slice_seconds: int) -> DataFrame:
    """Return the ``original_row`` for each ``resource`` and ``captured_at`` that has a revisit.

    The crawl may be heavily skewed toward one URL, so no window covers all of a URL's captures. They are
    aggregated by timestamp and sorted within time slices. A second window, over one row per slice,
    forward-fills responses across slices.
    """
    response = when(
        col("is_full"), struct("captured_at", "record_id", "payload_digest", "row")
    )
    valid_records = records.filter(
        col("resource").isNotNull() & col("captured_at").isNotNull()
    )
    by_time = valid_records.groupBy("resource", "captured_at").agg(
        F.max(response).alias("response"),
        bool_or(~col("is_full")).alias("is_revisited"),
    )
    by_time = materialize(
        by_time.withColumn("slice", floor(unix_seconds("captured_at") / slice_seconds))
    )

    def get_prior_row(partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("response.row", ignorenulls=True).over(window)

    by_slice = by_time.groupBy("resource", "slice").agg(
        F.max("response").alias("response")
    )
    forward_filled = by_slice.select(
        "resource", "slice", get_prior_row(["resource"], "slice").alias("carried_row")
    )
    in_slice = by_time.withColumn(
        "near_row", get_prior_row(["resource", "slice"], "captured_at")
    ).filter("is_revisited")
    return in_slice.join(forward_filled, ["resource", "slice"]).select(
        "resource",
        "captured_at",
        coalesce("near_row", "carried_row").alias("original_row"),
    )


def _revisit_outcome() -> Column:
    """Classify a revisit by comparing its validators with the original's.

    ETag takes precedence over Last-Modified, and a strong ETag only matches a strong stored ETag
    (RFC 9111, section 4.3.4).
    """

    def get_header_pair(name: str) -> tuple[Column, Column]:
        return header(col("headers"), name), header(col("original.headers"), name)

    (etag, stored_etag), (modified, stored_modified) = get_header_pair(
        "etag"
    ), get_header_pair("last-modified")
    etags_match = let(
        stored_etag, lambda stored: etag.isin(stored, concat(lit("W/"), stored))
    )
    all_match = least(
        coalesce(etags_match, modified == stored_modified),
        col("payload_digest") == col("original.payload_digest"),
        col("refers_to") == col("original.record_id"),
    )
    outcome = let(
        all_match,
        lambda is_match: when(is_match, "resolved").when(
            ~is_match, "validator_mismatch"
        ),
    )
    return when(col("original").isNull(), "no_earlier_response").otherwise(
        coalesce(outcome, lit("unverified"))
    )
