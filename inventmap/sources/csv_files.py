"""Parse downloaded CSV files whose headers may differ.

Files in a directory are read with Spark's CSV scan, which splits large files across tasks. The scan maps
columns by position and assumes one record per line, so a first pass over the lines, split the same way,
finds each file's header and detects multiline quoted fields. Files with the requested columns at the same
indices are then scanned together.

A file with multiline fields, or one stored in a table column, must be split into records by a single task.
Those records are repartitioned before their fields are parsed.
"""

import re
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_set,
    decode,
    from_csv,
    get,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substr,
    url_decode,
    when,
)

from inventmap.functions.arrays import let, evaluate_once_per_row
from inventmap.runtime import repartition_file_chunks

# A line break ends a record unless it is inside a quoted section at the start of a field.
# Blank lines are skipped.
_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED}")?+[^,\r\n]*+'
_RECORD = rf"(?<![^\r\n])(?=[\x00-\x20&&[^\r\n]]*+[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'

# Validate numbers first, since Spark's cast also accepts Java literals such as '7d' and '0x1p3'.
_NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

_CSV_OPTIONS = {"escape": '"'}


def decode_text(content: Column, encoding: str = "UTF-8") -> Column:
    """Decode file bytes to text, stripping the byte order mark and replacing invalid UTF-8 sequences."""
    has_bom = substr(content, lit(1), lit(len(BOM_UTF8))) == lit(BOM_UTF8)
    without_bom = when(has_bom, substr(content, lit(len(BOM_UTF8) + 1))).otherwise(
        content
    )
    return (
        make_valid_utf8(without_bom.cast("string"))
        if encoding == "UTF-8"
        else decode(without_bom, encoding)
    )


def parse_csv_files(
    files: DataFrame, column_types: Mapping[str, str], encoding: str = "UTF-8"
) -> DataFrame:
    """Parse ``files`` into records with file_path and the columns in ``column_types`` (header name to type).

    Columns are resolved by name per file, so files may reorder them or contain extra ones. Types must be
    string or numeric. Missing, empty or uncastable fields become null. The encoding must be UTF-8 or a
    single-byte encoding.
    """
    read_fields = (
        _scan_fields if "location" in files.columns else _parse_fields_from_bytes
    )
    typed_cols = (
        _cast_field(col("fields")[i], dtype).alias(name)
        for i, (name, dtype) in enumerate(column_types.items())
    )
    return read_fields(files, list(column_types), encoding).select(
        "file_path", *typed_cols
    )


def _scan_fields(files: DataFrame, names: Sequence[str], encoding: str) -> DataFrame:
    """Return file_path and the requested ``fields`` per record. As with any scan, the file list is held in memory."""
    spark = files.sparkSession
    paths = dict(files.select("location", "file_path").collect())
    locations_by_indices = defaultdict(list)
    unsplittable = []
    for location, indices, is_splittable in (
        _inspect_files(spark, paths, names, encoding) if paths else ()
    ):
        (
            locations_by_indices[tuple(indices)] if is_splittable else unsplittable
        ).append(location)

    scans = []
    for indices, locations in locations_by_indices.items():
        schema = ", ".join(f"field_{i} string" for i in range(max(0, *indices) + 1))
        records = spark.read.csv(
            _escape_glob_paths(locations),
            schema,
            header=True,
            encoding=encoding,
            **_CSV_OPTIONS,
        )
        base_dir = unquote(locations[0]).removesuffix(paths[locations[0]])
        path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
        fields = array(
            *(
                col(f"field_{i}") if i >= 0 else lit(None).cast("string")
                for i in indices
            )
        )
        scans.append(
            records.select(
                substr(path, lit(len(base_dir) + 1)).alias("file_path"),
                fields.alias("fields"),
            )
        )
    if unsplittable or not scans:
        scans.append(
            _parse_fields_from_bytes(
                files.filter(col("location").isin(unsplittable)), names, encoding
            )
        )
    return reduce(DataFrame.union, scans)


def _inspect_files(
    spark: SparkSession, locations: Iterable[str], names: Sequence[str], encoding: str
) -> list[tuple]:
    """Return each non-blank file's location, its column indices, and whether it has one record per line."""
    line = decode_text(col("value").cast("binary"), encoding)
    lines = spark.read.text(_escape_glob_paths(locations)).select(
        col("_metadata.file_path").alias("location"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "position"
        ),
        line.alias("line"),
    )
    has_unclosed_quote = col("line").contains('"') & col("line").rlike(_UNCLOSED_QUOTE)
    # collect_set makes Spark use hash aggregation; otherwise it would sort all the lines by file.
    by_file = lines.filter(col("line").rlike(r"[^\x00-\x20]")).groupBy("location")
    file_info = by_file.agg(
        min_by("line", "position").alias("header"),
        ~array_max(collect_set(has_unclosed_quote)),
    )
    headers = spark.createDataFrame(
        file_info.toDF("location", "header", "is_split_by_lines").toArrow()
    )
    indices = _column_indices(
        col("header"), names, _max_header_width(headers, col("header"))
    )
    return headers.select("location", indices, "is_split_by_lines").collect()


def _parse_fields_from_bytes(
    files: DataFrame, names: Sequence[str], encoding: str
) -> DataFrame:
    """Return the same output as :func:`_scan_fields`, parsed from the file_bytes column."""
    texts = files.select(
        "file_path", decode_text(col("file_bytes"), encoding).alias("text")
    )
    header = regexp_extract("text", _RECORD, 0)
    width = _max_header_width(texts, header)
    exploded = posexplode(regexp_extract_all("text", lit(_RECORD), 0)).alias(
        "position", "record"
    )
    records = texts.withColumn("places", _column_indices(header, names, width)).select(
        "file_path", "places", exploded
    )
    repartitioned = repartition_file_chunks(records.filter(col("position") > 0))
    parsed = repartitioned.withColumn(
        "cells", evaluate_once_per_row(_split_record(col("record"), width))
    )
    fields = array(*(get("cells", col("places")[i]) for i in range(len(names))))
    return parsed.select("file_path", fields.alias("fields"))


def _max_header_width(files: DataFrame, header: Column) -> int:
    """Return an upper bound on the number of fields in any header."""
    return (files.agg(F.max(regexp_count(header, lit(",")))).first()[0] or 0) + 1


def _column_indices(header: Column, names: Sequence[str], width: int) -> Column:
    """Return the zero-based index of each name's first occurrence in the header, or -1 if it is missing."""
    indices = let(
        _split_record(header, width),
        lambda cells: array(*(array_position(cells, name) - 1 for name in names)),
    )
    return indices.cast("array<int>")


def _split_record(record: Column, width: int) -> Column:
    """Parse the first ``width`` fields of a CSV record into an array."""
    names = [f"field_{i}" for i in range(width)]
    parsed = from_csv(
        record, ", ".join(f"{name} string" for name in names), _CSV_OPTIONS
    )
    return let(parsed, lambda fields: array(*(fields[name] for name in names)))


def _cast_field(field: Column, dtype: str) -> Column:
    return (
        nullif(field, lit(""))
        if dtype == "string"
        else regexp_extract(field, _NUMBER, 0).try_cast(dtype)
    )


def _escape_glob_paths(locations: Iterable[str]) -> list[str]:
    """URL-decode file locations and escape glob characters so that Spark treats the paths literally."""
    return [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(location)) for location in locations
    ]
