"""Similarity join for bucket members that remain in different components after comparison with their bucket centres.

To avoid enumerating all pairs, an exact prefix filter (Xiao et al., 2008) indexes each text by its rarest shingles,
so texts that share only boilerplate are never compared. Pages from one template have no rare shingles and produce
long posting lists. Two optimizations keep those cheap without missing any match:

* Posting lists are processed in rounds. A few members are compared with the rest first, then four times as many,
  and so on. Components are merged after each round, and members of the same component are never compared, so a
  list is finished once it has collapsed into a single component.
* Every posting carries a short parity sketch of its text, which gives a lower bound on the symmetric difference
  of two texts (Sandes et al., 2020). This prunes most pairs before their shingles are fetched.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    col,
    collect_list,
    count,
    crc32,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from inventmap.llm import ragged
from inventmap.llm.documents import text_chunks
from inventmap.llm.words import Words, mix64, count_values
from inventmap.operators.joins import lookup_join, force_shuffle_join

# Size bounds are relaxed by this much, so that rounding cannot exclude a pair exactly at the threshold.
TOLERANCE = 1e-6

# Approximate comparisons per posting in the first round, and the growth factor for each later round.
FIRST_TURN, TURN_GROWTH = 32, 4

# Approximate number of a component's active postings that are grouped into one bundle.
_BUNDLE_SIZE = 256

_SKETCH_COLUMNS = [f"parity_{word}" for word in range(16)]
_SKETCH_BITS = 64 * len(_SKETCH_COLUMNS)


def hash_shingle_occurrences(
    texts: list[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle occurrence separately, so that Jaccard similarity on the hashes equals weighted Jaccard."""
    shingles, offsets = Words.of(texts).shingles(width)
    distinct, counts, _ = count_values(shingles, offsets)
    return (
        mix64(
            np.repeat(distinct, counts)
            + ragged.concat_ranges(0, counts).view(np.uint64)
        ).view(np.int64),
        offsets,
    )


def shingle_nodes(nodes: DataFrame, width: int) -> DataFrame:
    """Return each ``node`` and its ``buckets`` with a unique ``number``, its ``shingles``, ``size`` and ``sketch``.

    Every shingle flips one bit of the sketch, so the Hamming distance between two sketches is at most the number
    of shingles in which their texts differ.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            hashes, offsets = hash_shingle_occurrences(chunk["text"].to_pylist(), width)
            sketches = np.zeros((len(chunk), len(_SKETCH_COLUMNS)), np.int64)
            bits = hashes % _SKETCH_BITS
            np.bitwise_xor.at(
                sketches.ravel(),
                ragged.owners(offsets) * len(_SKETCH_COLUMNS) + bits // 64,
                1 << bits % 64,
            )
            shingled = chunk.drop_columns("text").append_column(
                "shingles", ragged.list_array(hashes, offsets)
            )
            yield shingled.append_column(
                "sketch", ragged.struct_array(**dict(zip(_SKETCH_COLUMNS, sketches.T)))
            )

    sketch_fields = ",".join(f"{name}:bigint" for name in _SKETCH_COLUMNS)
    schema = f"node binary, buckets array<bigint>, shingles array<bigint>, sketch struct<{sketch_fields}>"
    shingled = nodes.select("node", "buckets", "text").mapInArrow(
        shingle_batches, schema
    )
    return shingled.withColumns(
        {"number": monotonically_increasing_id(), "size": size("shingles")}
    )


def build_prefix_postings(nodes: DataFrame, threshold: float) -> DataFrame:
    """Build postings for the rarest shingles of each node in the materialized output of :func:`shingle_nodes`.

    Each text's shingles are ordered from rare to common. The overlap of two texts is limited to their first shared
    shingle and those after it. A shingle's position therefore gives its ``reach``: the maximum size of a matching
    text that shares no earlier shingle. Boilerplate sorts last, where the reach is too small for any match.

    ``draw`` is a value from 0 to 1 that schedules the posting, with higher values in later rounds. A pair is
    generated in the round of its smaller text, so ``draw`` is null for postings that can only match smaller texts.
    """
    exploded = nodes.select("number", explode("shingles").alias("shingle"))
    shared_counts = exploded.groupBy("shingle").count().filter(col("count") > 1)
    remaining = row_number().over(
        Window.partitionBy("number").orderBy(desc("count"), "shingle")
    )
    ranked = lookup_join(
        force_shuffle_join(exploded), shared_counts, ["shingle"]
    ).withColumn("remaining", remaining)

    reach = floor(
        col("remaining") * ((1 + threshold) / threshold) - col("size") + TOLERANCE
    )
    sample_key = when(reach >= col("size"), crc32("node") / 2**32)
    with_sizes = ranked.join(nodes.select("number", "node", "size"), "number")
    prefixes = with_sizes.filter(reach + TOLERANCE >= threshold * col("size"))
    return prefixes.select(
        "shingle", "node", "size", reach.alias("reach"), sample_key.alias("draw")
    )


def next_round_postings(
    postings: DataFrame, classes: DataFrame, round_index: int
) -> DataFrame:
    """Return the postings of lists that span several components in ``classes`` and still have a non-null ``draw``.

    Postings that are active in this round get a bundle index (``lot``), and their ``draw`` is set to null. The fewer
    pairs a list has outside its ``largest`` component, the more of its postings can be active at once.
    """
    labelled = lookup_join(
        postings.drop("component", "largest", "lot"), classes, ["node"]
    )
    by_component = labelled.groupBy("shingle", "component").agg(
        count("*").alias("count"), F.max("draw").alias("draw")
    )
    list_size = F.sum("count").cast("double")
    largest_size = F.max("count").cast("double")
    list_stats = by_component.groupBy("shingle").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        try_divide(
            FIRST_TURN * TURN_GROWTH**round_index * list_size,
            list_size**2 - largest_size**2,
        ).alias("share"),
        largest_size.alias("most"),
        F.max("draw").alias("last_draw"),
    )
    is_active = col("draw") < col("share")
    bundle_index = when(is_active, floor(col("draw") * col("most") / _BUNDLE_SIZE))
    pending = lookup_join(labelled, list_stats.dropna(), ["shingle"])
    return pending.withColumns(
        {"lot": bundle_index, "draw": when(~is_active, col("draw"))}
    ).drop(*list_stats.columns[2:])


def join_postings_to_bundles(postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each posting from :func:`next_round_postings` to every size-compatible ``bundle`` of another component.

    The members of a bundle have the same component and size, so whole bundles are pruned without being exploded.
    """
    sketched = lookup_join(
        force_shuffle_join(postings), nodes.select("node", "sketch.*"), ["node"]
    )
    group_keys = (
        "shingle",
        "largest",
        col("component").alias("other"),
        col("size").alias("other_size"),
        "lot",
    )
    aggregates = collect_list(struct("node", "reach", *_SKETCH_COLUMNS)).alias(
        "bundle"
    ), F.max("reach").alias("other_reach")
    bundles = sketched.dropna(subset="lot").groupBy(*group_keys).agg(*aggregates)

    # Adding is_largest to the join key avoids generating any pairs within a list's largest component.
    join_flags = explode(expr("if(other = largest, array(false), array(false, true))"))
    keyed_bundles = bundles.withColumn("is_largest", join_flags).drop("largest", "lot")
    probes = force_shuffle_join(
        sketched.withColumn("is_largest", expr("component = largest"))
    )
    pair_filter = "component != other AND other_size <= least(size, reach) AND size <= other_reach"
    return lookup_join(probes, keyed_bundles, ["shingle", "is_largest"]).filter(
        pair_filter
    )


def find_candidate_pairs(
    postings: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct pairs (a, b) from :func:`join_postings_to_bundles` that pass the sketch filter."""
    hamming_distance = expr(
        " + ".join(f"bit_count({name} ^ b.{name})" for name in _SKETCH_COLUMNS)
    )
    max_distance = (col("size") + col("other_size")) * (
        (1 - threshold) / (1 + threshold)
    ) + TOLERANCE
    exploded = join_postings_to_bundles(postings, nodes).withColumn(
        "b", explode("bundle")
    )
    candidates = exploded.filter(
        (col("b.reach") >= col("size")) & (hamming_distance <= max_distance)
    )
    return candidates.select(
        least("node", "b.node").alias("a"), greatest("node", "b.node").alias("b")
    ).distinct()


def verified(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs (a, b) that share a bucket and whose exact Jaccard similarity meets the threshold."""
    joined = join_pair_column(
        pairs, nodes.withColumn("text", struct("buckets", "shingles", "size")), "text"
    )
    shared_count = size(array_intersect("a_text.shingles", "b_text.shingles"))
    is_similar = (
        shared_count / (col("a_text.size") + col("b_text.size") - shared_count)
        >= threshold
    )
    return joined.filter(
        arrays_overlap("a_text.buckets", "b_text.buckets") & is_similar
    ).select("a", "b")


def join_pair_column(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a node column onto both sides of the pairs (a, b), as ``a_<column>`` and ``b_<column>``."""
    for side in ("b", "a"):
        pairs = lookup_join(
            pairs, nodes.select("node", column).toDF(side, f"{side}_{column}"), [side]
        )
    return pairs
