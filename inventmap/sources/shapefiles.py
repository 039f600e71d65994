"""Decode polygon shapefiles of any size in parallel.

Spark groups each shapefile's component files into a file set. One task reads only the set's headers and .shx
index and splits it into chunks on record boundaries. The chunks are repartitioned, and each task reads and
decodes its own byte ranges of the .shp and .dbf files.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    concat,
    left,
    length,
    lit,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inventmap.functions.rings import shapes_to_arrow
from inventmap.functions.text import pad_key
from inventmap.operators.joins import lookup_join
from inventmap.runtime import broadcast_if_small, repartition_file_chunks, materialize
from inventmap.sources import shapefile_format as layout
from inventmap.sources.spans import SPAN_SCHEMA, Span, whole_file_span
from inventmap.sources.tables import POLYGONS_SCHEMA

# Target chunk size in bytes, including shapes and attributes. Larger records are never split.
CHUNK_BYTES = 1 << 20

_FILE_EXTENSIONS = ("shp", "shx", "dbf", "cpg")
_CHUNK_SCHEMA = f"file_path string, first_no int, shp {SPAN_SCHEMA}, dbf {SPAN_SCHEMA}, header binary, encoding string, problem string"
_DECODED_SCHEMA = f"file_path string, record_no int, geoid string, area_name string, polygons {POLYGONS_SCHEMA}, problem string"


def decode_shapefiles(
    files: DataFrame, run_bytes: int = CHUNK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return the non-deleted records of every fully readable file set, and the problems encountered.

    A ``problem`` with a null record_no explains why a file set is unreadable. Otherwise it describes what
    was dropped from that record.
    """
    decoded = materialize(decode_chunks(split_into_chunks(files, run_bytes)))
    is_failure = col("record_no").isNull()
    failures = broadcast_if_small(
        decoded.where(is_failure)
        .groupBy("file_path")
        .agg(F.min("problem").alias("problem"))
    )
    records = lookup_join(decoded, failures.select("file_path"), ["file_path"], "anti")
    problems = records.dropna(subset="problem").select(
        "file_path", "record_no", "problem"
    )
    return records.drop("problem"), problems.unionByName(
        failures, allowMissingColumns=True
    )


def split_into_chunks(files: DataFrame, run_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return one row per chunk with everything needed to decode it, or one ``problem`` row for an unreadable set."""
    extension = substring_index("file_path", ".", -1)
    stem = left("file_path", length("file_path") - len(".shp"))
    span = whole_file_span(files)
    file_sets = (
        files.where(extension.isin(*_FILE_EXTENSIONS))
        .groupBy(concat(stem, lit(".shp")).alias("shp_path"))
        .agg(
            *(
                any_value(when(extension == ext, span), True).alias(ext)
                for ext in _FILE_EXTENSIONS
            )
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))
    return file_sets.mapInArrow(
        partial(_split_file_sets, run_bytes=run_bytes, schema=schema), _CHUNK_SCHEMA
    )


def decode_chunks(chunks: DataFrame) -> DataFrame:
    """Return one row per non-deleted record, plus one row with a null record_no per unreadable chunk."""
    return (
        repartition_file_chunks(chunks)
        .mapInArrow(_decode_chunk_batches, _DECODED_SCHEMA)
        .withColumn("geoid", pad_key(col("geoid")))
    )


def _split_file_sets(
    batches: Iterator[pa.RecordBatch], run_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for file_set in _iter_rows(batches):
        try:
            chunks = _plan_chunks(
                run_bytes,
                *(file_set[ext] and Span(**file_set[ext]) for ext in _FILE_EXTENSIONS),
            )
        except layout.DECODE_ERRORS as error:
            chunks = [{"problem": str(error)}]
        for chunk in chunks:
            yield pa.RecordBatch.from_pylist(
                [{"file_path": file_set["shp_path"], **chunk}], schema
            )


def _plan_chunks(
    run_bytes: int,
    shp: Span | None,
    shx: Span | None,
    dbf: Span | None,
    cpg: Span | None,
) -> list[dict]:
    """Plan chunks from the .shx index if it is valid at every chunk start; otherwise scan the record headers."""
    if shp is None or dbf is None:
        raise ValueError(f"the .{'shp' if shp is None else 'dbf'} file is missing")
    header, num_records, record_bytes = layout.read_dbf_header(dbf)

    def find_chunk_starts(offsets: np.ndarray) -> np.ndarray:
        bytes_before = offsets[:-1] + record_bytes * np.arange(len(offsets) - 1)
        return np.flatnonzero(np.diff(bytes_before // run_bytes, prepend=-1))

    offsets = layout.read_index_offsets(shp, shx)
    if (
        offsets is None
        or len(offsets) - 1 != num_records
        or not layout.offsets_match_records(shp, offsets, find_chunk_starts(offsets))
    ):
        offsets = layout.walked_offsets(shp)
    if len(offsets) - 1 != num_records:
        raise ValueError(
            f"{len(offsets) - 1} shapes do not match {num_records} attribute records"
        )
    shared_fields = {"header": header, "encoding": layout.encoding(cpg)}
    record_starts = offsets.tolist()
    return [
        {
            "first_no": first + 1,
            "shp": shp.part(
                record_starts[first], record_starts[end] - record_starts[first]
            )._asdict(),
            "dbf": dbf.part(
                len(header) + first * record_bytes, (end - first) * record_bytes
            )._asdict(),
            **shared_fields,
        }
        for first, end in pairwise([*find_chunk_starts(offsets).tolist(), num_records])
    ]


def _decode_chunk_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_rows(batches):
        try:
            records = _decode_records(chunk)
        except layout.DECODE_ERRORS as error:
            records = [(None, None, None, None, str(error))]
        if records:
            record_numbers, geoids, names, shapes, problems = zip(*records)
            yield pa.record_batch(
                {
                    "file_path": pa.repeat(chunk["file_path"], len(records)),
                    "record_no": pa.array(record_numbers, pa.int32()),
                    "geoid": pa.array(geoids, pa.string()),
                    "area_name": pa.array(names, pa.string()),
                    "polygons": shapes_to_arrow(shapes),
                    "problem": pa.array(problems, pa.string()),
                }
            )


def _decode_records(chunk: dict) -> list[tuple]:
    if chunk["problem"]:
        raise ValueError(chunk["problem"])
    rows = layout.parse_dbf_records(chunk["header"], Span(**chunk["dbf"]).read())
    shapes = layout.shapes(Span(**chunk["shp"]).read())
    encoding = chunk["encoding"]
    return [
        (
            record_no,
            row["GEOID"].decode(encoding).strip(" "),
            row["NAME"].decode(encoding).rstrip(" "),
            *shape,
        )
        for record_no, (row, shape) in enumerate(
            zip(rows, shapes, strict=True), start=chunk["first_no"]
        )
        if row["deletion mark"] != b"*"
    ]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, copying one at a time because a row may contain entire files."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
