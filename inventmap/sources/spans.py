"""Byte ranges of downloaded files, which let tasks read parts of the same file in parallel.

A span either references a range of a file that workers can open, or holds the bytes inline. The bytes must be
inlined when the file is stored in a table column or is accessible only through Spark.
"""

from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

SPAN_SCHEMA = "struct<location:string,start:bigint,length:bigint,content:binary>"


class Span(NamedTuple):
    """A range of ``length`` bytes at offset ``start``, read from ``location`` or held inline as ``content``."""

    location: str | None
    start: int
    length: int
    content: bytes | None

    def part(self, start: int, length: int) -> "Span":
        """Return a subrange, which must lie within this span."""
        if start < 0 or length < 0 or start + length > self.length:
            raise ValueError("a file is cut short")
        content = None if self.content is None else self.content[start : start + length]
        return Span(self.location, self.start + start, length, content)

    def open(self) -> pa.NativeFile:
        """Open the entire underlying file or inline content for repeated small reads."""
        if self.content is not None:
            return pa.BufferReader(self.content)
        fs, path = FileSystem.from_uri(self.location)
        return fs.open_input_file(path)

    def read(self) -> bytes:
        """Read only the bytes in this span."""
        if self.content is not None:
            return self.content
        with self.open() as file:
            return file.read_at(self.length, self.start)


def whole_file_span(files: DataFrame) -> Column:
    """Build a :data:`SPAN_SCHEMA` struct covering each whole file. Spark reads no content if workers can open it."""
    if "location" in files.columns and _is_arrow_readable(files):
        fields = col("location"), lit(0), col("file_size"), lit(None)
    else:
        fields = lit(None), lit(0), F.length("file_bytes"), col("file_bytes")
    return struct(*fields).cast(SPAN_SCHEMA)


def _is_arrow_readable(files: DataFrame) -> bool:
    """Return whether Arrow supports the files' URI scheme and has credentials, which may differ from Spark's."""
    try:
        for sample in files.select("location").take(1):
            Span(sample.location, 0, 0, None).read()
    except (OSError, pa.ArrowException):
        return False
    return True
