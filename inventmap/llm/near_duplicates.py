"""Near-duplicate document clustering using DartMinHash LSH banding with exact verification.

Two texts share an edge if the weighted Jaccard similarity of their word shingles reaches a threshold, with
each shingle weighted by its count. A cluster (``class_id``) is a connected component of the resulting graph.

A single LSH bucket may hold a third of the corpus, so its pairs are never fully enumerated:

1. Identical texts are deduplicated into one node before any join.
2. Each bucket's members are verified only against its centre, which resolves most of them.
3. Where a bucket still spans several clusters, :mod:`crowded_buckets` finds the edges among its other members.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    struct,
)

from inventmap.functions.names import unique_column_name
from inventmap.llm import crowded_buckets, dart_minhash, ragged
from inventmap.llm.crowded_buckets import (
    TOLERANCE,
    hash_shingle_occurrences,
    join_pair_column,
)
from inventmap.llm.documents import (
    chunk_bounds,
    digest,
    select_id_and_text,
    document_row_key,
    row_key,
    text_chunks,
)
from inventmap.llm.words import Words, count_values
from inventmap.operators.components import connected_components, relabel_endpoints
from inventmap.operators.joins import lookup_join, force_shuffle_join
from inventmap.runtime import (
    broadcast_if_small,
    broadcast_stored_if_small,
    materialize,
    materialize_and_count,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle width and LSH banding parameters.

    With the defaults, LSH misses a pair exactly at the threshold with a probability of three in a million.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    band_rows: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")


def near_duplicate_classes(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for every row, including duplicate rows.

    ``class_id`` is the smallest id in the cluster, or null if all its ids are null. A text shorter than the
    shingle width is a single shingle. Texts without words match only their exact duplicates, so all null and
    empty texts form one cluster. Long texts are not truncated, other columns are ignored, and empty input
    gives no clusters.
    """
    rows = _assign_components(documents, config)
    clusters = rows.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return lookup_join(rows, clusters, ["component"]).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from :func:`near_duplicate_classes`.

    The row with the smallest id is kept, with ties broken by the smallest text digest. Rows to drop are
    identified by key alone, and texts are shuffled only if there are too many keys to broadcast.
    """
    key = unique_column_name(documents, "row_key")
    rows = (
        _assign_components(documents, config)
        .groupBy("component", "doc_id", "node")
        .count()
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "node")
    survivors = rows.groupBy("component").agg(F.min(sort_key).alias("winner"))
    flagged = lookup_join(rows, survivors, ["component"]).withColumn(
        "wins", sort_key == col("winner")
    )
    # If the surviving row is itself duplicated, drop all its copies and then add one back.
    to_drop = flagged.filter("NOT wins OR count > 1").select(
        row_key(col("node"), col("doc_id")).alias(key), "wins"
    )
    to_drop, n_duplicated_survivors = materialize_and_count(to_drop, col("wins"))

    keyed = documents.withColumn(key, document_row_key())
    to_drop = broadcast_stored_if_small(to_drop)
    deduped = lookup_join(keyed, to_drop.select(key), [key], "anti")
    if n_duplicated_survivors:
        deduped = deduped.union(
            lookup_join(
                keyed, to_drop.filter("wins").select(key), [key], "semi"
            ).dropDuplicates([key])
        )
    return deduped.drop(key)


def _assign_components(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``node`` (text digest) and connected ``component``."""
    texts = select_id_and_text(documents).withColumn("node", digest(col("text")))
    bucketed = materialize(_compute_lsh_buckets(texts, config))
    members = materialize(_bucket_members(bucketed))

    key = row_key(col("node"), col("doc_id")).alias("row_key")
    member_keys = broadcast_if_small(members.select(key))
    member_rows = lookup_join(
        texts.select(key, "node", "text"), member_keys, ["row_key"], "semi"
    )
    member_texts = materialize(member_rows.drop("row_key").dropDuplicates(["node"]))

    centre_edges = materialize(
        _verify_pairs(_pairs_with_centres(members, config), member_texts, config)
    )
    best_centres = centre_edges.groupBy(col("a").alias("node")).agg(
        F.max(struct("weight", "b")).alias("best")
    )
    stars = members.join(best_centres, "node", "left").select(
        "node", coalesce("best.b", "node").alias("component")
    )
    components = _merge_components(materialize(stars), centre_edges.select("a", "b"))

    unresolved = members.join(
        _mixed_bucket_members(members.join(components, "node")), "node", "semi"
    )
    nodes = materialize(
        crowded_buckets.shingle_nodes(
            unresolved.join(member_texts, "node"), config.width
        )
    )
    postings = materialize(
        crowded_buckets.build_prefix_postings(nodes, config.threshold)
    )
    for iteration in count():
        postings, n_postings = materialize_and_count(
            crowded_buckets.next_round_postings(postings, components, iteration)
        )
        if not n_postings:
            break
        pairs = crowded_buckets.find_candidate_pairs(postings, nodes, config.threshold)
        edges, n_edges = materialize_and_count(
            crowded_buckets.verified(pairs, nodes, config.threshold)
        )
        components = _merge_components(components, edges) if n_edges else components

    rows = lookup_join(bucketed.select("doc_id", "node"), components, ["node"], "left")
    return materialize(
        rows.select("doc_id", "node", coalesce("component", "node").alias("component"))
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` (a, b) and return each ``node`` with its updated ``component``."""
    merges = connected_components(relabel_endpoints(edges, components)).toDF(
        "component", "merged"
    )
    relabelled = lookup_join(components, merges, ["component"], "left")
    return materialize(
        relabelled.select("node", coalesce("merged", "component").alias("component"))
    )


def _compute_lsh_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each text with its shingle count (``size``) and its LSH ``buckets``, one per band."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles, offsets = Words.of(chunk["text"].to_pylist()).shingles(
                config.width
            )
            signatures = dart_minhash.compute_signatures(
                *count_values(shingles, offsets), config.bands * config.band_rows
            )
            sizes = np.diff(offsets)
            keys = dart_minhash.band_keys(signatures, config.bands)[sizes > 0]
            buckets = ragged.list_array(
                keys.ravel(), ragged.lengths_to_offsets((sizes > 0) * config.bands)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "node": chunk["node"],
                    "size": sizes,
                    "buckets": buckets,
                }
            )

    return texts.mapInArrow(
        hash_batches, "doc_id bigint, node binary, size bigint, buckets array<bigint>"
    )


def _bucket_members(bucketed: DataFrame) -> DataFrame:
    """Return the nodes that collide with others, with their shared ``buckets`` and collision count (``weight``)."""
    nodes = bucketed.groupBy("node", "size", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    entries = nodes.select("node", "doc_id", "size", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    collisions = lookup_join(
        force_shuffle_join(entries), shared_buckets, ["bucket"]
    ).groupBy("node", "doc_id", "size")
    return collisions.agg(
        F.sum(col("count") - 1).alias("weight"), collect_list("bucket").alias("buckets")
    )


def _pairs_with_centres(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each member ``a`` with the centre ``b`` of each of its buckets, unless their sizes rule out a match.

    The centre is the member with the most collisions. Among variants of one text, it is the closest to the
    original and is the same in nearly all bands, so different bands mostly produce the same pairs.
    """
    entries = members.select(
        "node", "size", "weight", explode("buckets").alias("bucket")
    )
    centres = entries.groupBy("bucket").agg(
        F.max(struct("weight", "node", "size")).alias("centre")
    )
    size_filter = least(
        "size", "centre.size"
    ) + TOLERANCE >= config.threshold * greatest("size", "centre.size")
    pairs = lookup_join(entries, centres, ["bucket"]).filter(
        (col("node") != col("centre.node")) & size_filter
    )
    return pairs.select(
        col("node").alias("a"), col("centre.node").alias("b"), "centre.weight"
    ).distinct()


def _mixed_bucket_members(members: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span multiple components and have pairs not involving the centre."""
    entries = members.select("node", "component", explode("buckets").alias("bucket"))
    is_mixed = (F.count("*") > 2) & (F.min("component") != F.max("component"))
    mixed_buckets = (
        entries.groupBy("bucket")
        .agg(is_mixed.alias("is_divided"))
        .filter("is_divided")
        .select("bucket")
    )
    return lookup_join(entries, mixed_buckets, ["bucket"]).select("node").distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the pairs (a, b) whose exact weighted Jaccard similarity reaches the threshold."""
    columns = pairs.columns

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bounds in chunk_bounds(batch["a_text"]):
                chunk = batch[bounds]
                encoded = pa.concat_arrays(
                    [chunk["a_text"], chunk["b_text"]]
                ).dictionary_encode()
                hashes, offsets = hash_shingle_occurrences(
                    encoded.dictionary.to_pylist(), config.width
                )
                sets = np.split(hashes, offsets[1:-1])
                a_ids, b_ids = encoded.indices.to_numpy().reshape(2, -1)
                intersection = np.array(
                    [
                        len(np.intersect1d(sets[a], sets[b], True))
                        for a, b in zip(a_ids, b_ids)
                    ]
                )
                union = np.diff(offsets)[a_ids] + np.diff(offsets)[b_ids] - intersection
                yield chunk.select(columns).filter(
                    intersection / union >= config.threshold
                )

    return join_pair_column(pairs, texts, "text").mapInArrow(verify, pairs.schema)
