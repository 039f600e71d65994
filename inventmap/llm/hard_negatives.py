"""Hard negative mining for contrastive training: find rows of another label that score nearly as high as a positive.

A negative that scores far below the positive gives no training signal, and one that scores as high is probably
a mislabelled positive. Negatives are therefore taken from a window relative to each positive's score.

Scores are exact integer inner products, and every anchor is scored against every candidate. Both sides are
hash-partitioned into blocks of bounded size, regardless of label, and each pair of blocks is one task. A task
multiplies tiles with :mod:`strassen` and keeps only the top-k scores in :mod:`heaps`. Each window depends on its
positive's score, so the search runs twice: first for the positives, then for the negatives in their windows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    collect_list,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
)

from inventmap.llm import strassen
from inventmap.llm.heaps import HIGHEST, LOWEST, BoundedHeaps, merged
from inventmap.llm.vectors import as_matrix, is_complete, quantize
from inventmap.runtime import run_concurrently, get_parallelism, materialize

# Approximate number of vector components per block, and the maximum anchors and candidates per tile.
BLOCK_VALUES = 1 << 21
TILE_SHAPE = 128, 4096

# With more block pairs than this, a task processes several of them sequentially.
_MAX_TASKS = 1 << 16

_HEAP_ENTRY_SCHEMA = "anchor bigint, slot bigint, score bigint, vec_id bigint"


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    window_percent: tuple[int, int] = (30, 90),
    steps: int = 256,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return triplets as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, both scores and ``positive_rank``.

    Both tables have ``vec_id``, an integer ``label`` and an ``embedding``, whose components are rounded down to
    multiples of ``1 / steps``. An anchor's positives are the top-scoring candidates with the same label and a
    different id. Each positive's negatives are the top-scoring candidates of other labels whose score is within
    ``window_percent`` of the positive's, inclusive. Ties go to the smaller id. If fewer qualify than requested, all
    are returned, so a positive with a score below zero produces no rows, and neither does an empty table.

    Rows without an id, a label or a complete vector are dropped, and identical rows are deduplicated. Distinct rows
    that share an id are mined separately. Shorter vectors are zero-padded, and other columns are ignored. Raises
    ``OverflowError`` if the vector norms are so large that a score might not fit into 64 bits.
    """
    if min(positives, negatives) < 1:
        raise ValueError("Ask for at least one positive and one negative")
    prepare_jobs = (partial(_Side.of, df, steps) for df in (anchors, candidates))
    anchors, candidates = run_concurrently(anchors.sparkSession, *prepare_jobs)
    if anchors.longest * candidates.longest >= 2.0**62:
        raise OverflowError(
            f"Scores might not fit into 64 bits: use fewer than {steps} steps"
        )
    search = partial(_search_top_k, anchors, candidates, block_values)

    unbounded_queries = anchors.rows.withColumns(
        {"lows": lit([LOWEST]), "highs": lit([HIGHEST])}
    )
    top_positives = materialize(search(unbounded_queries, positives, same_label=True))

    low, high = (
        F.col("score").cast("decimal(20)") * percent / 100 for percent in window_percent
    )
    bounds = ceil(low).cast("long").alias("low"), floor(high).cast("long").alias("high")
    windows = top_positives.groupBy("anchor").agg(
        sort_array(collect_list(struct("rank", *bounds))).alias("windows")
    )
    windows = windows.select(
        "anchor",
        F.col("windows.low").alias("lows"),
        F.col("windows.high").alias("highs"),
    )
    hard_negatives = search(
        anchors.rows.join(windows, "anchor"), negatives, same_label=False
    )

    pairs = top_positives.join(
        anchors.rows.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor"
    ).selectExpr(
        "anchor",
        "rank - 1 AS slot",
        "anchor_id",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    return hard_negatives.join(pairs, ["anchor", "slot"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
        "int(slot + 1) AS positive_rank",
    )


@dataclass(frozen=True)
class _Side:
    """The materialized valid ``rows`` of one input table, with their count, maximum dimension and maximum L2 norm."""

    rows: DataFrame
    count: int
    dimensions: int
    longest: float

    @classmethod
    def of(cls, df: DataFrame, steps: int) -> "_Side":
        id_and_label = F.col("vec_id").cast("long").alias("vec_id"), F.col(
            "label"
        ).cast("long").alias("label")
        complete = df.filter(is_complete(F.col("embedding")))
        quantized = complete.select(
            *id_and_label, quantize(F.col("embedding"), steps).alias("vector")
        )
        deduplicated = quantized.dropna(subset=["vec_id", "label"]).distinct()
        rows = materialize(
            deduplicated.withColumn("anchor", monotonically_increasing_id())
        )
        norm = sqrt(
            aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
        )
        stats = rows.agg(F.count("*"), F.max(size("vector")), F.max(norm)).first()
        return cls(rows, *(stat or 0 for stat in stats))


def _search_top_k(
    anchors: _Side,
    candidates: _Side,
    block_values: int,
    asking: DataFrame,
    capacity: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``capacity`` candidates per ``anchor`` and ``slot`` (an index into its ``lows`` and ``highs``)."""
    dimensions = max(min(anchors.dimensions, candidates.dimensions), 1)
    grid_rows, grid_cols = (
        side.count * dimensions // block_values + 1 for side in (anchors, candidates)
    )
    grid_cols = max(grid_cols, get_parallelism(asking) // grid_rows)

    def group_by_pair(df: DataFrame, pair_ids: Column):
        replicated = df.withColumn("pair", explode(pair_ids))
        return replicated.repartitionById(
            min(grid_rows * grid_cols, _MAX_TASKS), "pair"
        ).groupBy("pair")

    row, col = (
        pmod(F.hash("vec_id", "label", "vector"), lit(num_blocks))
        for num_blocks in (grid_rows, grid_cols)
    )
    anchor_groups = group_by_pair(
        asking, sequence(row * grid_cols, (row + 1) * grid_cols - 1)
    )
    candidate_groups = group_by_pair(
        candidates.rows.drop("anchor"),
        sequence(col, lit(grid_rows * grid_cols - 1), lit(grid_cols)),
    )

    def score_blocks(anchor_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        entries = _heap_entries(
            anchor_block,
            candidate_block.sort_by("vec_id"),
            dimensions,
            capacity,
            same_label,
        )
        return pa.table(list(entries.T), ["anchor", "slot", "score", "vec_id"])

    return merged(
        anchor_groups.cogroup(candidate_groups).applyInArrow(
            score_blocks, _HEAP_ENTRY_SCHEMA
        ),
        ["anchor", "slot"],
        capacity,
    )


def _heap_entries(
    anchors: pa.Table,
    candidates: pa.Table,
    dimensions: int,
    capacity: int,
    same_label: bool,
) -> np.ndarray:
    """Score an anchor block against a candidate block and return the top-k rows of (anchor, slot, score, id)."""
    (height, width), entries = TILE_SHAPE, [np.zeros((0, 4), np.int64)]
    vectors = as_matrix(candidates["vector"], dimensions)
    ids = candidates["vec_id"].to_numpy()
    labels = candidates["label"].to_numpy()
    for tile in anchors.combine_chunks().to_batches(height):
        anchor_vectors, slot_counts = (
            as_matrix(tile["vector"], dimensions),
            tile["lows"].value_lengths().to_numpy(),
        )
        anchor_ids, anchor_labels = (
            tile[name].to_numpy()[:, None] for name in ("vec_id", "label")
        )
        heaps = [
            BoundedHeaps(len(tile), capacity) for _ in range(slot_counts.max(initial=0))
        ]
        lows, highs = (as_matrix(tile[name], len(heaps)) for name in ("lows", "highs"))
        for tile_slice in (
            slice(start, start + width) for start in range(0, len(candidates), width)
        ):
            scores = strassen.multiply(anchor_vectors, vectors[tile_slice].T)
            labels_match = anchor_labels == labels[tile_slice]
            eligible = (
                labels_match & (anchor_ids != ids[tile_slice])
                if same_label
                else ~labels_match
            )
            for slot, slot_heaps in enumerate(heaps):
                in_window = (
                    (scores >= lows[:, [slot]])
                    & (scores <= highs[:, [slot]])
                    & (slot < slot_counts[:, None])
                )
                slot_heaps.merge_tile(scores, eligible & in_window, ids[tile_slice])
        for slot, slot_entries in enumerate(map(BoundedHeaps.entries, heaps)):
            anchor_keys = tile["anchor"].to_numpy()[slot_entries[:, 0]]
            entries.append(
                np.column_stack(
                    (anchor_keys, np.full(len(slot_entries), slot), slot_entries[:, 1:])
                )
            )
    return np.concatenate(entries)
