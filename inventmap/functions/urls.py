"""URL helpers for reports and their web archive captures."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    overlay,
    position,
    regexp_replace,
    when,
)


def url_spellings(url: Column) -> Column:
    """Return the URL variants that an archive may index a page under, in priority order.

    The variants are the original URL, the URL without its scheme, that without 'www.', and the last with https.
    """
    host_and_path = regexp_replace(url, r"(?s)\A.*?://", "")
    without_www = regexp_replace(host_and_path, r"\Awww\.", "")
    return array(url, host_and_path, without_www, concat(lit("https://"), without_www))


def raw_capture_url(url: Column, timestamp: Column) -> Column:
    """Build the URL of a capture's raw content by inserting 'id_' after the first '/web/<timestamp>' segment."""
    segment = concat(lit("/web/"), timestamp, lit("/"))
    start = position(segment, url)
    raw_url = overlay(url, lit("id_"), start + length(segment) - 1, 0)
    return when(start > 0, raw_url).otherwise(url)
