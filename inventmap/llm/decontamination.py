"""Detect benchmark items in documents with a size-partitioned MinHash containment search.

A short item in a long document has a Jaccard similarity near zero, so the metric is containment: the fraction
of the item's word shingles that occur in the document. As in LSH Ensemble (Zhu et al., 2016), the items are
partitioned by size, and each partition's bounds tune its search. The lower bound determines which documents
need to probe it. The upper bound determines how many shingles of a contained item may be missing, and therefore
how long a bottom-k MinHash signature must be to guarantee a fixed number of matching values.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    log2,
    sha2,
)

from inventmap.functions.names import unique_column_name
from inventmap.llm import bloom, ragged
from inventmap.llm.documents import (
    content,
    select_id_and_text,
    document_row_key,
    text_chunks,
)
from inventmap.llm.words import Words, count_values
from inventmap.operators.joins import lookup_join
from inventmap.runtime import materialize
from inventmap.sources.tables import empty_table

# Number of signature values that a contained item is guaranteed to share with the document.
_MIN_SIGNATURE_MATCHES = 3

_MATCH_SCHEMA = """
    row_key binary, doc_id bigint, item_id bigint, shared_shingles int, item_shingles int, containment double,
    item_words bigint"""


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return every pair of a document and a benchmark item (``item_id``, ``text``) that it contains.

    The columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles``, ``containment`` and
    ``item_words``. The options are ``threshold`` (0.8) and the shingle ``width`` (5). No pair at or above the
    threshold is missed, regardless of document length, and each is verified on all shingles. An item with fewer
    words than the width must occur as a whole phrase. Null texts, texts without words and empty tables produce
    no matches. Duplicate document rows produce duplicate pairs, while benchmark items are deduplicated.
    """
    return _find_matches(documents, benchmark, **options).drop("row_key")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, telling_words: int = 1, **options
) -> DataFrame:
    """Drop the rows whose own text has a match in :func:`find_benchmark_items`, preserving all columns.

    Items of one or two words occur in clean texts by chance. Matches with items of fewer than
    ``telling_words`` words are ignored.
    """
    join_key = unique_column_name(documents, "row_key")
    matches = _find_matches(documents, benchmark, **options).filter(
        col("item_words") >= telling_words
    )
    contaminated = materialize(
        matches.select(col("row_key").alias(join_key)).distinct()
    )
    return documents.join(
        contaminated, document_row_key() == col(join_key), "left_anti"
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    spark = documents.sparkSession
    items = materialize(_index_items(_item_shingles(benchmark, width), threshold))
    # Sizes are ints and partition bounds are powers of two, so this collects at most 32 rows.
    partitions = (
        items.groupBy("partition")
        .agg(
            F.min("needed").alias("least_needed"),
            F.max(array_max("signature")).alias("ceiling"),
            F.sum(F.size("shingles")).alias("shingles"),
            collect_set("width").alias("widths"),
        )
        .collect()
    )
    if not partitions:
        return empty_table(spark, _MATCH_SCHEMA)

    bloom_filter = bloom.build_filter(
        items.select(explode("shingles").alias("hash")),
        sum(part.shingles for part in partitions),
    )
    widths = sorted({width for part in partitions for width in part.widths})
    candidate_docs = _prefilter_documents(
        documents, bloom_filter, widths, min(part.least_needed for part in partitions)
    )
    candidate_docs = materialize(
        candidate_docs.withColumn(
            "overlap_id", sha2(col("overlap").cast("string"), 256)
        )
    )
    # Deduplicate, so that documents sharing the same shingles with the benchmark are searched only once.
    overlaps = candidate_docs.select("overlap_id", "overlap").distinct()

    bounds = array(
        *(lit([part.partition, part.least_needed, part.ceiling]) for part in partitions)
    )
    verified = _verify_candidates(
        _find_candidate_pairs(overlaps, items, bounds), overlaps, items
    )
    return lookup_join(candidate_docs.drop("overlap"), verified, ["overlap_id"]).drop(
        "overlap_id"
    )


def _hashed_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash shingles to non-negative longs, so that NumPy and Spark sort them in the same order."""
    hashes, offsets = words.shingles(width)
    return (hashes >> np.uint64(1)).view(np.int64), offsets


def _item_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = Words.of(chunk["text"].to_pylist())
            hashes, _, offsets = count_values(*_hashed_shingles(words, width))
            word_counts = np.diff(words.offsets)
            widths = np.minimum(word_counts, width).astype(np.int32)
            items = {
                "item_id": chunk["item_id"],
                "width": widths,
                "shingles": ragged.list_array(hashes, offsets),
            }
            yield pa.record_batch(items | {"item_words": word_counts}).filter(
                word_counts > 0
            )

    texts = benchmark.select(
        col("item_id").cast("long").alias("item_id"), content().alias("text")
    ).distinct()
    return texts.mapInArrow(
        shingle_batches,
        "item_id bigint, width int, shingles array<bigint>, item_words bigint",
    )


def _index_items(items: DataFrame, threshold: float) -> DataFrame:
    """Add each item's partition, its signature, and the number of signature values and shingles a match requires."""

    def required_overlap(size: Column) -> Column:
        return greatest(ceil(size * threshold - 1e-9), lit(1))

    partition = ceil(log2(F.size("shingles") - 0.5))
    upper_bound = greatest(F.pow(2, partition), lit(1)).cast("long")
    max_missing = upper_bound - required_overlap(upper_bound)
    signature = F.slice(
        "shingles", 1, (max_missing + _MIN_SIGNATURE_MATCHES).cast("int")
    )
    return items.select(
        "*",
        sha2(col("shingles").cast("string"), 256).alias("item_key"),
        partition.alias("partition"),
        signature.alias("signature"),
        greatest(F.size(signature) - max_missing, lit(1)).alias("needed_values"),
        required_overlap(F.size("shingles")).alias("needed"),
    )


def _prefilter_documents(
    documents: DataFrame, bloom_filter: np.ndarray, widths: list[int], min_overlap: int
) -> DataFrame:
    """Return the documents that may contain an item, with the shingles that pass the Bloom filter as ``overlap``."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = Words.of(chunk["text"].to_pylist())
            hits = []
            rows = []
            for width in widths:
                hashes, offsets = _hashed_shingles(words, width)
                hit_indices = bloom.probe_filter(broadcast_filter.value, hashes)
                hits.append(hashes[hit_indices])
                rows.append(np.searchsorted(offsets, hit_indices, side="right") - 1)
            hits = np.concatenate(hits)
            rows = np.concatenate(rows)
            row_offsets = ragged.lengths_to_offsets(
                np.bincount(rows, minlength=len(chunk))
            )
            overlap, _, offsets = count_values(
                hits[np.argsort(rows, kind="stable")], row_offsets
            )
            with_overlap = chunk.select(["row_key", "doc_id"]).append_column(
                "overlap", ragged.list_array(overlap, offsets)
            )
            yield with_overlap.filter(np.diff(offsets) >= min_overlap)

    texts = select_id_and_text(documents).withColumn("row_key", document_row_key())
    return texts.mapInArrow(
        filter_batches, "row_key binary, doc_id bigint, overlap array<bigint>"
    )


def _find_candidate_pairs(
    overlaps: DataFrame, items: DataFrame, bounds: Column
) -> DataFrame:
    """Return the (overlap, item) pairs where the overlap contains enough of the item's signature values."""
    partition, min_overlap, max_hash = (col("bounds")[index] for index in range(3))
    eligible = overlaps.withColumn("bounds", explode(bounds)).filter(
        F.size("overlap") >= min_overlap
    )
    probe_hashes = F.filter("overlap", lambda value: value <= max_hash)
    probes = eligible.select(
        "overlap_id", partition.alias("partition"), explode(probe_hashes).alias("value")
    )
    postings = items.select(
        "item_key", "needed_values", "partition", explode("signature").alias("value")
    ).distinct()
    hits_by_pair = lookup_join(probes, postings, ["partition", "value"]).groupBy(
        "overlap_id", "item_key", "needed_values"
    )
    return (
        hits_by_pair.count()
        .filter(col("count") >= col("needed_values"))
        .select("overlap_id", "item_key")
    )


def _verify_candidates(
    candidates: DataFrame, overlaps: DataFrame, items: DataFrame
) -> DataFrame:
    pairs = lookup_join(candidates, overlaps, ["overlap_id"])
    pairs = lookup_join(
        pairs,
        items.select("item_key", "item_id", "shingles", "needed", "item_words"),
        ["item_key"],
    )
    shared_count = F.size(array_intersect("shingles", "overlap"))
    return pairs.filter(shared_count >= col("needed")).select(
        "overlap_id",
        "item_id",
        shared_count.alias("shared_shingles"),
        F.size("shingles").alias("item_shingles"),
        (shared_count / F.size("shingles")).alias("containment"),
        "item_words",
    )
