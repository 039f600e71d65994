"""Approximate maximum inner product search (MIPS) using a sharded permutation index.

Each shard holds the inverted index (:mod:`pivot_files`) for a bounded number of vectors from one cell. A cell
contains the vectors that share a nearest centre, where the centres are a smaller set of pivots. A query probes its
nearest cells first and expands only while that improves its results, so well-clustered data needs fewer probes.

A pivot permutation captures a vector's direction but not its norm, so each shard covers a narrow norm band
(Yan et al., 2018). Within a band, the shard hash includes the id, so identical vectors do not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    ceil,
    col,
    desc,
    exists,
    explode,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from inventmap.llm import ragged
from inventmap.llm.pivot_files import PivotFiles, nearest_pivots, rerank
from inventmap.llm.vectors import as_matrix, as_vectors, is_complete
from inventmap.operators.joins import lookup_join
from inventmap.operators.ranking import top_k
from inventmap.runtime import broadcast_if_small, materialize, materialize_and_count

# Target number of vectors per shard, reduced if their total component count would exceed SHARD_COMPONENTS.
SHARD_VECTORS, SHARD_COMPONENTS = 1 << 14, 1 << 22

# Maximum total component count across all centres. Past this limit, cells grow and span more shards.
CENTRE_COMPONENTS = 1 << 20

# Vector norms within a shard differ by less than a factor of 2 ** (1 / _LENGTH_BANDS_PER_DOUBLING).
_LENGTH_BANDS_PER_DOUBLING = 4

_SHARD_SCHEMA = """
    shard int, vec_ids array<bigint>, components array<double>,
    offsets array<bigint>, members array<int>, places array<smallint>"""
_SEARCH_RESULT_SCHEMA = "query bigint, query_id bigint, step bigint, neighbours array<struct<vec_id:bigint,score:double>>"


@dataclass(frozen=True)
class PermutationIndex:
    """Sharded index with unit-norm ``pivots`` and ``centres``, materialized ``shards`` and per-cell shard offsets."""

    pivots: np.ndarray
    posted_pivots: int
    centres: np.ndarray
    cell_offsets: np.ndarray
    shards: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        query_pivots: int = 192,
        tranche: int = 512,
        initial_cells: int = 8,
        block_queries: int = 8192,
    ) -> DataFrame:
        """Return the approximate top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Queries need ``vec_id`` and ``embedding`` columns and are validated like the indexed rows. Rows with the
        query's own id are excluded, and ties go to the smaller id. Empty queries or an empty index produce no rows.

        A query first probes its ``initial_cells`` nearest cells. That number doubles while the farther half of
        the probed cells contains one of its top results. In each shard, the query scans the posting lists of its
        ``query_pivots`` nearest pivots and reranks candidates in batches of ``tranche``. Larger batches improve
        recall. A shard that receives more than ``block_queries`` queries splits them across multiple tasks.
        """
        active_queries, active_count = materialize_and_count(
            self._with_orders(select_valid_vectors(queries), query_pivots)
        )
        steps, top_results = range(initial_cells), None
        while top_results is None or active_count:
            candidates = self._visited(
                self.routes(active_queries, steps),
                active_queries,
                k,
                tranche,
                block_queries,
            )
            candidates = (
                candidates
                if top_results is None
                else candidates.unionByName(top_results.drop("rank"))
            )
            top_results = materialize(
                top_k(candidates, ["query"], [desc("score"), "vec_id"], k, "rank")
            )
            if steps.stop >= len(self.centres):
                break
            has_converged = (F.count("*") == k) & (F.max("step") < steps.stop // 2)
            converged = (
                top_results.groupBy("query")
                .agg(has_converged.alias("is_settled"))
                .filter("is_settled")
            )
            active_queries, active_count = materialize_and_count(
                active_queries.join(converged, "query", "anti")
            )
            steps = range(steps.stop, 2 * steps.stop)
        return top_results.select("query_id", "rank", "vec_id", "score")

    def routes(self, queries: DataFrame, steps: range) -> DataFrame:
        """Route each ``query`` to every ``shard`` of the cells whose proximity rank (``step``) is in ``steps``."""
        centres, offsets = self.centres, self.cell_offsets

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = as_matrix(batch["embedding"], centres.shape[1])
                nearest_cells = nearest_pivots(
                    vectors, centres, min(steps.stop, len(centres))
                )
                for step, cells in zip(steps, nearest_cells.T[steps.start :]):
                    shard_counts = offsets[cells + 1] - offsets[cells]
                    shards = ragged.concat_ranges(offsets[cells], shard_counts).astype(
                        np.int32
                    )
                    query_keys = np.repeat(batch["query"].to_numpy(), shard_counts)
                    yield pa.record_batch(
                        {
                            "query": query_keys,
                            "shard": shards,
                            "step": np.full(len(shards), step),
                        }
                    )

        return materialize(
            queries.select("query", "embedding").mapInArrow(
                route_batches, "query bigint, shard int, step bigint"
            )
        )

    def _visited(
        self,
        routes: DataFrame,
        queries: DataFrame,
        k: int,
        tranche: int,
        block_queries: int,
    ) -> DataFrame:
        block_counts = broadcast_if_small(
            routes.groupBy("shard").agg(
                ceil(F.count("*") / block_queries).alias("blocks")
            )
        )
        routed_queries = lookup_join(
            routes.join(queries, "query"), block_counts, ["shard"]
        )
        routed_queries = routed_queries.withColumn(
            "block", _hash_bucket(col("query"), col("blocks"))
        )
        block_id = explode(sequence(lit(0), col("blocks").cast("int") - 1))
        shard_replicas = (
            self.shards.join(block_counts, "shard")
            .withColumn("block", block_id)
            .drop("blocks")
        )
        cogrouped = routed_queries.groupBy("block", "shard").cogroup(
            shard_replicas.groupBy("block", "shard")
        )
        dimensions = self.pivots.shape[1]
        results = cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, dimensions, k, tranche),
            _SEARCH_RESULT_SCHEMA,
        )
        return results.select("query", "query_id", "step", inline("neighbours"))

    def _with_orders(self, queries: DataFrame, pivot_count: int) -> DataFrame:
        pivots, pivot_count = self.pivots, min(
            max(pivot_count, self.posted_pivots), len(self.pivots)
        )

        def add_permutations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                permutations = nearest_pivots(
                    as_matrix(batch["embedding"], pivots.shape[1]), pivots, pivot_count
                )
                yield batch.append_column(
                    "order", as_vectors(permutations.astype(np.int32))
                )

        with_permutations = queries.mapInArrow(
            add_permutations, "vec_id bigint, embedding array<double>, order array<int>"
        )
        return with_permutations.withColumn("query", monotonically_increasing_id())


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return distinct (``vec_id``, ``embedding``) rows with a non-null id and a finite, complete, non-zero vector."""
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    return vectors.filter(
        col("vec_id").isNotNull() & is_complete(col("embedding")) & is_nonzero
    ).distinct()


def build_index(
    df: DataFrame,
    pivot_count: int = 2048,
    posted_pivots: int = 64,
    shard_vectors: int = SHARD_VECTORS,
) -> PermutationIndex:
    """Index each vector from :func:`select_valid_vectors` under its ``posted_pivots`` nearest pivots.

    The pivots are ``pivot_count`` distinct vectors, sampled by hash and normalized. Centres are sampled the
    same way, two per full shard. No other vectors are collected to the driver. Vectors with fewer dimensions
    than the maximum are zero-padded.
    """
    max_abs = array_max(transform("embedding", F.abs))
    scaled_squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, value: acc + F.pow(value / col("largest"), 2)
    )
    norm_band = F.round(
        (log2("largest") + log2(scaled_squared_norm) / 2) * _LENGTH_BANDS_PER_DOUBLING
    ).cast("int")
    vectors = materialize(
        select_valid_vectors(df)
        .withColumn("largest", max_abs)
        .withColumn("band", norm_band)
        .drop("largest")
    )
    vector_count, dimensions = (
        stat or 1
        for stat in vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    )
    capacity = max(min(shard_vectors, SHARD_COMPONENTS // dimensions), 1)
    cell_count = max(
        min(2 * vector_count // capacity, CENTRE_COMPONENTS // dimensions), 1
    )
    sampled = _choose_pivots(vectors, max(pivot_count, cell_count), dimensions)
    pivots = sampled[:pivot_count]
    centres = sampled[:cell_count]
    prefix_length = min(posted_pivots, len(pivots))

    @arrow_udf("bigint")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            nearest_pivots(as_matrix(embeddings, dimensions), centres, 1)[:, 0]
        )

    vectors = vectors.withColumn("cell", assign_cell("embedding"))
    # Doubles span about 2,100 powers of two, which bounds the number of bands collected per cell.
    layout = (
        vectors.groupBy("cell", "band")
        .agg(ceil(F.count("*") / capacity).alias("shards"))
        .toArrow()
    )
    layout = layout.sort_by([("cell", "ascending"), ("band", "ascending")])
    shard_offsets = ragged.lengths_to_offsets(layout["shards"].to_numpy())
    cell_offsets = shard_offsets[
        np.searchsorted(layout["cell"].to_numpy(), np.arange(len(centres) + 1))
    ]
    layout = broadcast_if_small(
        df.sparkSession.createDataFrame(
            layout.append_column("first", [shard_offsets[:-1]])
        )
    )
    with_layout = lookup_join(vectors, layout, ["cell", "band"], "left")
    shard_id = col("first").cast("int") + _hash_bucket(
        xxhash64("vec_id", "embedding"), col("shards")
    )

    def build_shard(members: pa.Table) -> pa.Table:
        members = members.sort_by("vec_id")
        matrix = as_matrix(members["embedding"], dimensions)
        inverted_index = PivotFiles.post(
            nearest_pivots(matrix, pivots, prefix_length), len(pivots)
        )
        arrays = {
            "vec_ids": members["vec_id"].to_numpy(),
            "components": matrix.ravel(),
            **vars(inverted_index),
        }
        list_columns = {
            name: ragged.list_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
        return pa.table({"shard": members["shard"][:1], **list_columns})

    shards = (
        with_layout.select("vec_id", "embedding", shard_id.alias("shard"))
        .groupBy("shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
    )
    return PermutationIndex(
        pivots, prefix_length, centres, cell_offsets, materialize(shards)
    )


def _choose_pivots(vectors: DataFrame, count: int, dimensions: int) -> np.ndarray:
    sampled = (
        vectors.select("embedding")
        .distinct()
        .orderBy(xxhash64("embedding"))
        .limit(count)
        .toArrow()
    )
    pivots = (
        as_matrix(sampled["embedding"], dimensions)
        if len(sampled)
        else np.ones((1, dimensions))
    )
    pivots /= np.abs(pivots).max(axis=1, keepdims=True)
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True)


def _hash_bucket(key: Column, num_buckets: Column) -> Column:
    return pmod(xxhash64(key), num_buckets).cast("int")


def _search_shard(
    block: pa.Table, shard: pa.Table, dimensions: int, k: int, tranche: int
) -> pa.Table:
    ids = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    block = block if len(shard) else block[:0]
    if len(block):
        arrays = {
            name: shard[name][0].values.to_numpy()
            for name in set(shard.column_names) - {"block", "shard"}
        }
        vec_ids = arrays.pop("vec_ids")
        vectors = arrays.pop("components").reshape(-1, dimensions)
        inverted_index = PivotFiles(**arrays)
        queries = as_matrix(block["embedding"], dimensions)
        permutations = (
            block["order"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
        )
        for query_id, query, permutation in zip(
            block["vec_id"].to_numpy(), queries, permutations
        ):
            self_match_count = np.searchsorted(
                vec_ids, query_id, side="right"
            ) - np.searchsorted(vec_ids, query_id)
            top_indices, products = rerank(
                vectors,
                query,
                inverted_index.footrules(permutation, len(vectors)),
                k + self_match_count,
                tranche,
            )
            is_not_self = vec_ids[top_indices] != query_id
            ids.append(vec_ids[top_indices][is_not_self][:k])
            scores.append(products[is_not_self][:k])
    neighbours = ragged.struct_array(
        vec_id=np.concatenate(ids), score=np.concatenate(scores)
    )
    neighbours_per_query = ragged.list_array(
        neighbours, ragged.lengths_to_offsets([len(match_ids) for match_ids in ids[1:]])
    )
    query_columns = {
        "query": block["query"],
        "query_id": block["vec_id"],
        "step": block["step"],
    }
    return pa.table(query_columns | {"neighbours": neighbours_per_query})
