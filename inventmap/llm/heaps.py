"""Bounded heaps of top-k scores, filled tile by tile within tasks and merged across tasks by Spark.

Entries are ranked by descending score, with ties going to the smaller id. The top k of a union are among the
top k of its parts, so heaps can be merged in any order and grouping with the same result.
"""

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from inventmap.operators.ranking import top_k

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


class BoundedHeaps:
    """``count`` min-heaps of at most ``capacity`` entries, each with its worst entry at the root."""

    def __init__(self, count: int, capacity: int):
        self._heaps = [[] for _ in range(count)]
        self._capacity = capacity
        self._floors = np.full((count, 1), LOWEST)

    def merge_tile(
        self, scores: np.ndarray, eligible: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge each tile row's eligible scores into that row's heap. The column ``ids`` must be in ascending order."""
        is_candidate = eligible & (scores >= self._floors)
        overflow_rows = np.flatnonzero(
            np.count_nonzero(is_candidate, axis=1) > self._capacity
        )
        if len(overflow_rows):
            is_candidate[overflow_rows] = self._best_of_rows(
                np.where(is_candidate[overflow_rows], scores[overflow_rows], LOWEST)
            )
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(ids))
        for row, score, vec_id in zip(
            rows.tolist(), scores[rows, columns].tolist(), ids[columns].tolist()
        ):
            heap = self._heaps[row]
            (heapq.heappush if len(heap) < self._capacity else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
            if len(heap) == self._capacity:
                self._floors[row] = heap[0][0]

    def entries(self) -> np.ndarray:
        """Return one row of (heap index, score, id) for each entry."""
        rows = [
            (index, score, -negated_id)
            for index, heap in enumerate(self._heaps)
            for score, negated_id in heap
        ]
        return np.array(rows, np.int64).reshape(-1, 3)

    def _best_of_rows(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of exactly ``capacity`` top scores per row, so that excess ties are not pushed one by one."""
        cutoff = np.partition(scores, -self._capacity, axis=1)[:, [-self._capacity]]
        above, tied = scores > cutoff, scores == cutoff
        return above | tied & (
            tied.cumsum(axis=1) <= self._capacity - above.sum(axis=1, keepdims=True)
        )


def merged(entries: DataFrame, group_keys: Sequence[str], capacity: int) -> DataFrame:
    """Merge per-task entries (``score``, ``vec_id``) into the top ``capacity`` per group, with a 1-based ``rank``."""
    return top_k(entries, group_keys, [desc("score"), "vec_id"], capacity, "rank")
