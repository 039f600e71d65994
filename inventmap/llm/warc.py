"""Parse WARC records (ISO 28500), including their URLs and HTTP headers, with Spark SQL functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    char,
    coalesce,
    col,
    concat,
    conv,
    decode,
    get,
    greatest,
    instr,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from inventmap.functions.arrays import let

_BLANK_LINE = "\r\n\r\n"

# Query parameters that track visitors and do not affect the content.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid|jsessionid|phpsessid)(=|$)"

_URL_PATTERN = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)\.?(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"


def parse_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Parse a binary column containing one uncompressed WARC record per row.

    Returns ``record_id``, ``record_type``, ``url``, ``captured_at``, ``profile``, ``refers_to`` and
    ``payload_digest``, plus ``status``, ``headers`` and ``payload`` if the content block is an HTTP response.
    The payload is not decoded. Missing or malformed fields are null. ``is_complete`` is true if the block
    has its declared length and the crawler did not truncate it.
    """
    record = col(column).cast("binary")
    parsed = records.select(
        record.alias("record"), _extract_header_block(record).alias("warc_head")
    )
    content_length = _extract_warc_field("Content-Length").try_cast("int")
    block = substring(
        "record", octet_length("warc_head") + len(_BLANK_LINE) + 1, content_length
    )
    parsed = parsed.select(
        "warc_head", content_length.alias("declared"), block.alias("block")
    )
    http_head = when(
        startswith("block", lit(b"HTTP/")), _extract_header_block(col("block"))
    )
    parsed = parsed.withColumn("http_head", http_head.cast("binary"))

    http_text = decode("http_head", "ISO-8859-1")
    return parsed.select(
        _extract_warc_field("WARC-Record-ID").alias("record_id"),
        lower(_extract_warc_field("WARC-Type")).alias("record_type"),
        btrim(_extract_warc_field("WARC-Target-URI"), lit("<>")).alias("url"),
        _extract_warc_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        _extract_warc_field("WARC-Profile").alias("profile"),
        _extract_warc_field("WARC-Refers-To").alias("refers_to"),
        _extract_warc_field("WARC-Payload-Digest").alias("payload_digest"),
        regexp_extract(http_text, r"\AHTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_http_headers(http_text).alias("headers"),
        substr("block", length("http_head") + len(_BLANK_LINE) + 1).alias("payload"),
        (
            length("block").eqNullSafe(coalesce("declared", lit(-1)))
            & _extract_warc_field("WARC-Truncated").isNull()
        ).alias("is_complete"),
    )


def header(headers: Column, name: str) -> Column:
    """Return the first value of the header with the given lowercase name, or null if it is missing."""
    return get(F.filter(headers, lambda field: field["name"] == name), 0)["value"]


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form (RFC 3986, section 6). Non-URL values are returned unchanged.

    Lowercases the scheme and host, normalizes percent-encoding and resolves dot segments. Drops credentials,
    default ports, the fragment and tracking parameters, and sorts the remaining query parameters.
    """

    def canonicalize(text: Column) -> Column:
        scheme, host, port, path, query = (
            regexp_extract(text, _URL_PATTERN, group) for group in range(1, 6)
        )
        origin = concat(lower(concat(scheme, lit("://"), host)), lit(":"), port)
        origin = regexp_replace(
            origin, r"^(?:(http://.*):80|(https://.*):443|(.*):)$", "$1$2$3"
        )
        params = F.filter(
            split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
        )
        full_url = concat(
            origin,
            _remove_dot_segments(path),
            lit("?"),
            array_join(sort_array(params), "&"),
        )
        return when(
            text.rlike(_URL_PATTERN), regexp_replace(full_url, r"^([^?]*)\?\z", "$1")
        ).otherwise(url)

    return let(_normalize_percent_encoding(trim(url)), canonicalize)


def _extract_header_block(message: Column) -> Column:
    """Return everything before the first blank line. The cast and search operate on bytes, regardless of encoding."""
    return substring_index(message.cast("string"), _BLANK_LINE, 1)


def _extract_warc_field(name: str) -> Column:
    header_block = col("warc_head")
    line = regexp_substr(header_block, lit(rf"(?i)\n{name}:[^\r\n]*"))
    return when(
        header_block.startswith("WARC/"),
        btrim(substr(line, lit(len(name) + 3)), lit(" \t")),
    )


def _parse_http_headers(header_block: Column) -> Column:
    """Parse HTTP headers into structs of lowercase ``name`` and ``value``, preserving order and duplicates."""

    def parse_field(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(
            lower(trim(substring_index(line, ":", 1))).alias("name"),
            value.alias("value"),
        )

    unfolded = regexp_replace(header_block, r"\r\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\r\n]+:[^\r\n]*)"), 1), parse_field
    )


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalize_escape(part: Column, index: Column) -> Column:
        hex_code = upper(left(part, lit(2)))
        rest = substr(part, lit(3))
        character = char(conv(hex_code, 16, 10).cast("int"))
        is_unreserved = lit(string.ascii_letters + string.digits + "-._~").contains(
            character
        )
        return (
            when(index == 0, part)
            .when(~part.rlike(r"^\p{XDigit}{2}"), concat(lit("%"), part))
            .when(is_unreserved, concat(character, rest))
            .otherwise(concat(lit("%"), hex_code, rest))
        )

    return array_join(transform(split(url, "%"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of a path. An empty path becomes ``/``."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, array(segment)))
        )

    segments = split(regexp_replace(path, r"(^|/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
