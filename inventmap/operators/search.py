"""Extract patent records from saved, paginated search API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    explode,
    inline,
    lit,
    lower,
    min_by,
    posexplode,
    size,
    trim,
    when,
)

from inventmap.functions import codes
from inventmap.functions.arrays import evaluate_once_per_row
from inventmap.functions.json import parse_strict_json
from inventmap.functions.text import leading_year
from inventmap.operators.attribution import domestic_points
from inventmap.operators.joins import lookup_join
from inventmap.operators.ranking import latest, latest_wide_rows, top_k
from inventmap.runtime import spread
from inventmap.settings import YearRange

PAGE_SIZE = 100
RECORD_COLUMNS = (
    "record_no",
    "patent_id",
    "patent_date",
    "assignees",
    "inventors",
    "cpc_subclasses",
)
PLACE_KEYS = ("city_key", "state_key")

# Pagination stop reasons. The first two mean the pull completed; with any other, records may be missing.
SHORT_PAGE = "short_page"
NO_RECORDS = "no_records"
MISSING_PAGE = "missing_page"
BAD_STATUS = "bad_status"
INVALID_JSON = "invalid_json"

_RECORDS_SCHEMA = """array<struct<
    patent_id:string,
    patent_date:string,
    assignees:array<struct<assignee_organization:string>>,
    inventors:array<struct<inventor_city:string,inventor_state:string>>,
    cpc_current:array<struct<cpc_subclass_id:string>>>>"""
_RESPONSE_SCHEMA = f"struct<patents:{_RECORDS_SCHEMA},results:{_RECORDS_SCHEMA}>"


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response into a ``records`` array, or set ``fault`` if the request or parsing failed.

    response_body is retained only for failed responses.
    """
    is_success = col("http_status").eqNullSafe(200)
    body = parse_strict_json(when(is_success, col("response_body")), _RESPONSE_SCHEMA)
    parsed_df = spread(responses_df).withColumn("body", evaluate_once_per_row(body))
    patents = col("body.patents")
    is_unparsed = col("body").isNull()
    return parsed_df.select(
        *responses_df.drop("response_body").columns,
        when(size(patents) > 0, patents)
        .otherwise(col("body.results"))
        .alias("records"),
        when(~is_success, BAD_STATUS).when(is_unparsed, INVALID_JSON).alias("fault"),
        when(is_unparsed, col("response_body")).alias("response_body"),
    )


def flatten_records(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode responses into one row per record, with ``passthrough_cols`` and the :data:`RECORD_COLUMNS`."""
    return parsed_df.select(
        *passthrough_cols, posexplode("records").alias("position", "record")
    ).select(
        *passthrough_cols,
        (col("position") + 1).alias("record_no"),
        "record.patent_id",
        "record.patent_date",
        col("record.assignees.assignee_organization").alias("assignees"),
        "record.inventors",
        col("record.cpc_current.cpc_subclass_id").alias("cpc_subclasses"),
    )


def filter_requested_records(records_df: DataFrame, years: YearRange) -> DataFrame:
    """Keep the records that match the search criteria: aerospace patents granted within ``years``."""
    first_year, last_year = years
    in_range = col("patent_date").between(
        f"{first_year:04d}-01-01", f"{last_year:04d}-12-31"
    )
    return records_df.filter(in_range & codes.is_aerospace(col("cpc_subclasses")))


def parse_latest_pages(responses_df: DataFrame) -> DataFrame:
    """Parse the latest response for each page of each pull."""
    valid_pages_df = responses_df.filter(col("page_no") >= 1)
    latest_df = latest_wide_rows(
        valid_pages_df, ["pull_id", "page_no"], "fetched_at", "response_id"
    )
    parsed_df = parse_responses(
        latest_df.select("pull_id", "page_no", "http_status", "response_body")
    )
    return parsed_df.withColumn("record_count", coalesce(array_size("records"), lit(0)))


def pull_outcomes(pages_df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the page where each pull stops (``last_page``) and its stop reason (``ending``).

    Pagination starts at page 1 and continues only after a full page, so it stops at the first page
    that is either missing or not full.
    """
    record_count = col("record_count")
    stop_reason = coalesce(
        "fault",
        when(record_count == 0, NO_RECORDS).when(record_count < page_size, SHORT_PAGE),
    )
    page_no = col("page_no").cast("long")
    fetched_df = pages_df.select(
        "pull_id",
        page_no.alias("page"),
        lit(True).alias("present"),
        stop_reason.alias("ending"),
    )
    expected_df = pages_df.select(
        "pull_id", explode(array(lit(1), page_no + 1)).alias("page")
    )
    stop_pages_df = (
        fetched_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("pull_id", "page")
        .agg(
            when(bool_or("present"), F.max("ending"))
            .otherwise(MISSING_PAGE)
            .alias("ending")
        )
        .dropna(subset="ending")
    )
    return stop_pages_df.groupBy("pull_id").agg(
        F.min("page").alias("last_page"), min_by("ending", "page").alias("ending")
    )


def is_pull_complete() -> Column:
    """Check whether a pull reached the end of its results, rather than stopping on an error or missing page."""
    return col("ending").isin(SHORT_PAGE, NO_RECORDS)


def has_records() -> Column:
    """Check whether a pull read any records before it stopped."""
    return (col("last_page") > 1) | (col("ending") == SHORT_PAGE)


def pulled_records(pages_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Return each pull's records up to and including its last_page, with their pull_id and page_no."""
    included_pages_df = lookup_join(pages_df, outcomes_df, ["pull_id"]).filter(
        col("page_no") <= col("last_page")
    )
    return flatten_records(included_pages_df, "pull_id", "page_no")


def inventor_places(records_df: DataFrame, years: YearRange) -> DataFrame:
    """Return patent_id, grant_year, category and :data:`PLACE_KEYS` for each inventor entry on aerospace patents.

    Records are deduplicated by patent_id, keeping the last one pulled.
    """
    year = leading_year(col("patent_date"))
    subclasses = col("cpc_subclasses")
    patents_df = latest(
        records_df.dropna(subset="patent_id"),
        ["patent_id"],
        "pull_id",
        "page_no",
        "record_no",
    )
    inventors_df = patents_df.filter(
        year.between(*years) & codes.is_aerospace(subclasses)
    ).select(
        "patent_id",
        year.alias("grant_year"),
        codes.aerospace_category(codes.is_space(subclasses)).alias("category"),
        inline("inventors"),
    )
    return _with_place_keys(inventors_df, "inventor_city", "inventor_state")


def build_gazetteer(locations_df: DataFrame) -> DataFrame:
    """Build a lookup with one domestic point per :data:`PLACE_KEYS`, taken from the smallest location_id."""
    places_df = _with_place_keys(
        domestic_points(locations_df, "city", "state_code"), "city", "state_code"
    )
    return top_k(
        places_df.dropna(subset=PLACE_KEYS), PLACE_KEYS, ["location_id"], 1
    ).drop("location_id")


def _with_place_keys(df: DataFrame, city_col: str, state_col: str) -> DataFrame:
    key_cols = {
        key: lower(trim(column))
        for key, column in zip(PLACE_KEYS, (city_col, state_col))
    }
    return df.withColumns(key_cols).drop(city_col, state_col)
