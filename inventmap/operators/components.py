"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from inventmap.operators.joins import lookup_join
from inventmap.runtime import materialize, materialize_and_count

# Approximate limits on the edges a task holds in memory at once. The byte limit guards against long node ids.
EDGES_PER_CHUNK = 1 << 19
BYTES_PER_CHUNK = 32 << 20

# Number of node ids copied from a chunk at a time.
_NODES_PER_SLICE = 1 << 13


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge (a, b) to another node.

    Each component is labelled with one of its nodes. Each iteration reads the edges in chunks, in their existing
    order, and proposes for each node the minimum-hash node connected to it within the chunk. Every node merges
    into its minimum-hash candidate, until no edges remain. An iteration shrinks the graph by a constant factor
    on average, so even a long chain takes O(log n) iterations, each cheaper than the previous one.
    """
    merge_history = []
    edges, num_edges = materialize_and_count(_distinct_edges(edges))
    while num_edges:
        merges = materialize(
            _choose_merges(
                edges.coalesce(-(-num_edges // edges_per_chunk)),
                edges_per_chunk,
                len(merge_history),
            )
        )
        merge_history.append(merges)
        edges, num_edges = materialize_and_count(
            _distinct_edges(relabel_endpoints(edges, merges))
        )

    labels = (merge_history.pop() if merge_history else edges).toDF("node", "component")
    for merges in reversed(merge_history):
        resolved = lookup_join(
            merges, labels.toDF("target", "component"), ["target"], "left"
        )
        labels = resolved.select(
            "node", coalesce("component", "target").alias("component")
        )
    return labels


def relabel_endpoints(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge (a, b) using ``names``, a mapping table of (old id, new id)."""
    for endpoint in ("a", "b"):
        edges = (
            lookup_join(edges, names.toDF(endpoint, "target"), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("target", endpoint)
        )
    return edges


def _distinct_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_merges(edges: DataFrame, edges_per_chunk: int, seed: int) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            yield from _propose_merges(
                *_read_next_chunk(chain([first_batch], batches), edges_per_chunk)
            )

    node_type = edges.schema["a"].dataType
    endpoints = [col("a"), col("b")]
    columns = {
        "hashes": [xxhash64(lit(seed), endpoint) for endpoint in endpoints],
        "nodes": endpoints,
    }
    # Arrow cannot compare structs, so use their JSON as the comparison key.
    if isinstance(node_type, StructType):
        columns["keys"] = [to_json(endpoint) for endpoint in endpoints]
    hashed = edges.select(*(array(*pair).alias(name) for name, pair in columns.items()))
    schema = (
        StructType()
        .add("node", node_type)
        .add("target", node_type)
        .add("priority", "long")
    )
    return (
        hashed.mapInArrow(process_partition, schema)
        .groupBy("node")
        .agg(min_by("target", "priority").alias("target"))
    )


def _read_next_chunk(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> list[pa.Array]:
    """Read one chunk of batches and return its columns, flattened so that each edge's endpoints are adjacent."""
    chunk, num_edges, num_bytes = [], 0, 0
    while (
        num_edges < edges_per_chunk
        and num_bytes < BYTES_PER_CHUNK
        and (batch := next(batches, None)) is not None
    ):
        chunk.append([column.flatten() for column in batch.columns])
        num_edges = num_edges + len(batch)
        num_bytes = num_bytes + batch.nbytes
    return [pa.concat_arrays(arrays) for arrays in zip(*chunk)]


def _propose_merges(
    hashes: pa.Array, nodes: pa.Array, keys: pa.Array | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield each node in a chunk with the minimum-hash node of its local component, using that hash as priority."""
    node_indices, node_positions = _index_nodes(hashes, nodes if keys is None else keys)
    root_positions = node_positions[
        _find_roots(node_indices.reshape(-1, 2), len(node_positions))
    ]
    for start in range(0, len(node_positions), _NODES_PER_SLICE):
        sources = node_positions[start : start + _NODES_PER_SLICE]
        targets = root_positions[start : start + _NODES_PER_SLICE]
        columns = [nodes.take(sources), nodes.take(targets), hashes.take(targets)]
        yield pa.record_batch(columns, names=["node", "target", "priority"])


def _index_nodes(hashes: pa.Array, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each endpoint's node index, assigned in hash order, and the position of one endpoint per index.

    Distinct nodes never share an index. On a hash collision, a node may get several indices, as if it
    appeared in several chunks.
    """
    hash_order = np.argsort(hashes.to_numpy()).astype(np.int32)
    is_new = np.ones(len(hash_order), bool)
    for start in range(1, len(hash_order), _NODES_PER_SLICE):
        key_slice = keys.take(hash_order[start - 1 : start + _NODES_PER_SLICE])
        is_new[start : start + _NODES_PER_SLICE] = pc.not_equal(
            key_slice[1:], key_slice[:-1]
        ).to_numpy(zero_copy_only=False)
    node_indices = np.empty_like(hash_order)
    node_indices[hash_order] = np.cumsum(is_new, dtype=np.int32) - 1
    return node_indices, hash_order[is_new]


def _find_roots(edges: np.ndarray, nodes: int) -> np.ndarray:
    """Return, for each index in ``range(nodes)``, the smallest index in its connected component."""
    parent = np.arange(nodes, dtype=edges.dtype)
    # Union-find: link each root to its smallest neighbour and compress paths until no edge joins two roots.
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return parent
