"""Shared helpers for document operators: reading text, building row keys, and chunking text for Python workers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

# Approximate amount of text a Python worker processes at a time. A longer document gets its own chunk.
CHUNK_BYTES = 1 << 20


def content(column: str = "text") -> Column:
    """Read a text column, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the :func:`content` of ``text``, to avoid name collisions with internal columns."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), content().alias("text")
    )


def digest(text: Column) -> Column:
    """Return a 16-byte digest that identifies a text: the first half of its SHA-256."""
    return unhex(substring(sha2(text, 256), 1, 32))


def row_key(text_digest: Column, doc_id: Column) -> Column:
    """Build a non-null key that two rows share only if both their texts and their ids are equal."""
    return concat(text_digest, coalesce(doc_id.cast("string"), lit("")).cast("binary"))


def document_row_key() -> Column:
    """Build the :func:`row_key` from a document's ``text`` and ``doc_id``."""
    return row_key(digest(content()), col("doc_id").cast("long"))


def chunk_bounds(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``chunk_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - 1) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks whose ``text`` column holds about ``chunk_bytes``."""
    for batch in batches:
        for bounds in chunk_bounds(batch["text"], chunk_bytes):
            yield batch[bounds]
            # Arrow's pool would otherwise retain freed memory, and workers are reused across tasks.
            pa.default_memory_pool().release_unused()


def make_text_udf(
    batch_fn: Callable[[list[str]], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Wrap a batch function that returns one value per text as an Arrow UDF. The input column must have no nulls."""

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(texts[bounds].to_pylist())
                for bounds in chunk_bounds(texts, chunk_bytes)
            ]
        )

    return apply_in_chunks
