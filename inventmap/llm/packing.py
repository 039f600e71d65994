"""Pack documents into training sequences, splitting only those that exceed the sequence length (Ding et al., 2024)."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from inventmap.functions.numeric import sum_where
from inventmap.functions.names import unique_column_name
from inventmap.llm import bin_search, ragged
from inventmap.llm.documents import select_id_and_text, text_chunks
from inventmap.llm.tokenizing import TOKENIZER_CHUNK_BYTES, TokenizerFile
from inventmap.runtime import materialize

SEQUENCE_TOKENS = 2048

# Approximate number of pieces per packing task, and of groups per stratification task.
PIECES_PER_GROUP = 8192
_GROUPS_PER_POOL = 8

# Minimum gain per piece in the sum of squared fill ratios required to run another pass. Eliminating one
# sequence increases the sum by about 1.
_MIN_GAIN = 1e-5

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, offset bigint, fill bigint"
)


def split_into_pieces(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. ``start`` is the piece's token offset in
    the document, and ``ids`` holds its token ids as little-endian uint32 values.

    Only documents longer than ``capacity`` are split. The first piece holds the remainder and the rest are
    full. Empty or null text produces a single one-token piece, and duplicate rows produce duplicate pieces.
    Other columns are ignored, and empty input produces no rows.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for chunk in text_chunks(batches, TOKENIZER_CHUNK_BYTES):
            encode = encode or tokenizer.encoder()
            ids, offsets = encode(chunk["text"])
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_index = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_index = ragged.concat_ranges(0, piece_counts)
            end = (
                token_counts[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": ragged.binary_array(
                        np.insert(ids, offsets[1:], end_id),
                        ragged.lengths_to_offsets(end - start),
                    ),
                }
            )

    return select_id_and_text(documents).mapInArrow(split_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Each full piece gets its own sequence. The rest are distributed evenly into groups of about
    ``pieces_per_group``, and each group is packed by :mod:`bin_search`. Partially filled sequences are then
    redistributed intact to new groups and repacked until the gain is negligible, so that free space from
    different groups can be combined to eliminate sequences. These passes use only the piece lengths.

    Existing ``sequence_id`` and ``offset`` columns are replaced, and other columns pass through. Empty input
    produces no rows. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    item_col = unique_column_name(pieces, "item")
    with_ids = pieces.drop("sequence_id", "offset").withColumn(
        item_col, monotonically_increasing_id()
    )
    materialized = materialize(with_ids, compression="zstd")
    lengths = materialized.select(
        col(item_col).alias("item"), col("length").cast("long").alias("length")
    )
    length = col("length")
    row_count, valid_count, partial_count = lengths.agg(
        count("*"), count_if(length.between(1, capacity)), count_if(length < capacity)
    ).first()
    if valid_count < row_count:
        raise ValueError(
            f"{row_count - valid_count} pieces have no length from 1 to {capacity}"
        )

    placements = lengths.filter(length == capacity).select(
        "item", "item", lit(0).cast("long")
    )
    for finalized in _run_packing_passes(
        lengths.filter(length < capacity), partial_count, capacity, pieces_per_group
    ):
        placements = placements.union(finalized.select("item", "sequence_id", "offset"))
    return materialized.join(
        placements.toDF(item_col, "sequence_id", "offset"), item_col
    ).drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _run_packing_passes(
    items: DataFrame, item_count: int, capacity: int, pieces_per_group: int
) -> Iterator[DataFrame]:
    """Pack ``item_count`` items iteratively, yielding the placements finalized in each pass."""
    items = items.withColumn("sequence_id", lit(None).cast("long"))
    min_gain = _MIN_GAIN * item_count
    previous_score = 0
    is_partial = col("fill") < capacity
    is_first = col("offset") == 0
    squared_fill_ratio = F.pow(col("fill") / capacity, 2)
    for pass_index in itertools.count():
        num_groups = max(-(-item_count // pieces_per_group), 1)
        group_id = (
            pmod(xxhash64("sequence_id", lit(pass_index)), lit(num_groups))
            if pass_index
            else _stratified_group_id(num_groups)
        )
        packed = materialize(
            _pack_groups(items.withColumn("group", group_id), capacity, num_groups)
        )
        score, partial_score, slack, item_count = packed.agg(
            sum_where(is_first, squared_fill_ratio),
            sum_where(is_first & is_partial, squared_fill_ratio),
            sum_where(is_first, capacity - col("fill")),
            count_if(is_partial),
        ).first()
        if num_groups == 1 or slack < capacity or score - previous_score < min_gain:
            yield packed
            return
        yield packed.filter(~is_partial)
        items = packed.filter(is_partial)
        previous_score = partial_score


def _stratified_group_id(num_groups: int) -> Column:
    """Assign each item a group id so that all groups have a similar length distribution.

    Without stratification, one group could lack the short items needed to fill the gaps left by long ones.
    Items are hashed into pools of bounded size, sorted by length and assigned to the pool's groups in snake order.
    """
    num_pools = -(-num_groups // _GROUPS_PER_POOL)
    pool_id = pmod(xxhash64("item"), lit(num_pools))
    groups_per_pool = -(-num_groups // num_pools)
    position = (
        row_number().over(Window.partitionBy(pool_id).orderBy("length", "item")) - 1
    ) % (2 * groups_per_pool)
    return pool_id * groups_per_pool + least(
        position, 2 * groups_per_pool - 1 - position
    )


def _pack_groups(items: DataFrame, capacity: int, num_groups: int) -> DataFrame:
    """Pack each group by local search, starting from best-fit decreasing and from the current packing, if any."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("sequence_id", "ascending"), ("item", "ascending")])
        lengths = group["length"].to_numpy()
        initial_packings = [bin_search.best_fit_decreasing(lengths.tolist(), capacity)]
        if not group["sequence_id"].null_count:
            split_indices = np.flatnonzero(np.diff(group["sequence_id"].to_numpy())) + 1
            initial_packings.append(
                [sizes.tolist() for sizes in np.split(lengths, split_indices)]
            )
        best_packing = min(
            (bin_search.improve_packing(bins, capacity) for bins in initial_packings),
            key=bin_search.cost,
        )
        order, counts = bin_search.assign(lengths, best_packing)

        item_ids, lengths = group["item"].to_numpy()[order], lengths[order]
        bin_offsets = ragged.lengths_to_offsets(counts)
        token_offsets = ragged.lengths_to_offsets(lengths)
        bin_starts = np.repeat(bin_offsets[:-1], counts)
        return pa.table(
            {
                "item": item_ids,
                "length": lengths,
                "sequence_id": item_ids[bin_starts],
                "offset": token_offsets[:-1] - token_offsets[bin_starts],
                "fill": np.repeat(np.diff(token_offsets[bin_offsets]), counts),
            }
        )

    assignments = items.select("item", "length", "sequence_id", "group")
    # Groups are small but CPU-intensive, so set the partition count explicitly to stop Spark from coalescing them.
    return (
        assignments.repartition(max(num_groups, 2), "group")
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )
