"""Cached token counting, so that the same tokenizer never encodes a text twice."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from inventmap.llm.documents import digest, select_id_and_text, row_key, text_chunks
from inventmap.llm.tokenizing import TOKENIZER_CHUNK_BYTES, TokenizerFile
from inventmap.operators.joins import lookup_join
from inventmap.runtime import materialize, materialize_and_count
from inventmap.sources.warehouse import Warehouse

CACHE_TABLE = "token_count_cache"
CACHE_SCHEMA = "tokenizer_version string, digest binary, n_tokens bigint"


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    warehouse: Warehouse,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for every row, including duplicates.

    Both counts refer to the normalized text. By default, nulls become empty strings and nothing else changes,
    since that would alter a byte-level tokenizer's count. If the corpus is cleaned before training (e.g. to
    strip carriage returns), pass that step as ``normalize``. Texts that become identical share a cache entry.

    The cache is the warehouse table :data:`CACHE_TABLE`, keyed by the normalized text's digest and the
    tokenizer's version digest. One row per uncached text is encoded, and the new counts are appended
    atomically. Texts are scanned a second time only if there are cache misses.

    Texts are never truncated. Extra columns are ignored, and empty input produces no rows.
    """
    version = tokenizer.version()
    texts = select_id_and_text(documents)
    if normalize:
        texts = texts.withColumn("text", coalesce(normalize(col("text")), lit("")))
    texts = texts.withColumn("digest", digest(col("text")))
    doc_digests = materialize(
        texts.select(
            "doc_id", octet_length("text").cast("long").alias("n_bytes"), "digest"
        )
    )

    def read_cached_counts() -> DataFrame:
        cache = warehouse.read(CACHE_TABLE, or_empty=CACHE_SCHEMA)
        return cache.filter(col("tokenizer_version") == version).select(
            "digest", "n_tokens"
        )

    join_key = row_key(col("digest"), col("doc_id")).alias("row_key")
    unique_digests = doc_digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    misses, miss_count = materialize_and_count(
        unique_digests.join(read_cached_counts(), "digest", "left_anti")
    )
    if miss_count:
        uncached = texts.select("digest", "text", join_key).join(
            misses.select(join_key), "row_key", "left_semi"
        )
        counts = uncached.select("digest", "text").mapInArrow(
            _make_token_counter(tokenizer), "digest binary, n_tokens bigint"
        )
        warehouse.append(
            CACHE_TABLE,
            counts.distinct().select(lit(version).alias("tokenizer_version"), "*"),
        )

    token_counts = read_cached_counts().join(
        misses.select("digest", lit(True).alias("is_new")), "digest", "left"
    )
    joined = lookup_join(doc_digests, token_counts, ["digest"])
    return joined.select(
        "doc_id", "n_bytes", "n_tokens", col("is_new").isNull().alias("was_cached")
    )


def _make_token_counter(
    tokenizer: TokenizerFile,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for chunk in text_chunks(batches, TOKENIZER_CHUNK_BYTES):
            encode = encode or tokenizer.encoder()
            # Deduplicate by digest, since the row selected for a text may appear multiple times in the input.
            digests = chunk["digest"].unique()
            _, offsets = encode(
                chunk["text"].take(pc.index_in(digests, chunk["digest"]))
            )
            yield pa.record_batch({"digest": digests, "n_tokens": np.diff(offsets)})

    return count_partition_tokens
