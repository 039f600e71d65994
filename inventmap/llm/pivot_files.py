"""Metric inverted file for one shard of a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots. Nearby vectors have similar rankings, as
measured by Spearman's footrule distance: the sum of the absolute differences in each pivot's rank.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from inventmap.llm import ragged

_VECTORS_PER_BATCH = 1024
_PRESORTED_BATCHES = 3


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each vector's top ``count`` pivots, by descending inner product."""
    permutations = []
    for start in range(0, len(vectors), _VECTORS_PER_BATCH):
        batch = vectors[start : start + _VECTORS_PER_BATCH]
        neg_scores = (
            -(
                batch
                / np.abs(batch).max(axis=1, keepdims=True, initial=np.finfo(float).tiny)
            )
            @ pivots.T
        )
        nearest = np.argpartition(neg_scores, count - 1, axis=1)[:, :count]
        permutations.append(
            np.take_along_axis(
                nearest,
                np.argsort(np.take_along_axis(neg_scores, nearest, 1), axis=1),
                1,
            )
        )
    return np.concatenate(permutations)


@dataclass(frozen=True)
class PivotFiles:
    """Per-pivot posting lists: the vectors indexed under a pivot (``members``) and its rank in each (``places``)."""

    offsets: np.ndarray
    members: np.ndarray
    places: np.ndarray

    @classmethod
    def post(cls, permutations: np.ndarray, pivot_count: int) -> "PivotFiles":
        """Build the inverted index from the :func:`nearest_pivots` of a shard's vectors."""
        pivots = permutations.ravel().astype(np.min_scalar_type(pivot_count))
        members, ranks = np.divmod(
            np.argsort(pivots, kind="stable"), permutations.shape[1]
        )
        offsets = ragged.lengths_to_offsets(np.bincount(pivots, minlength=pivot_count))
        return cls(offsets, members.astype(np.int32), ranks.astype(np.int16))

    def footrules(self, permutation: np.ndarray, member_count: int) -> np.ndarray:
        """Compute the footrule distance from a query's pivot ``permutation`` to that of every member.

        The query must rank at least as many pivots as a member. A pivot missing from a ranking is treated as
        ranked just after the query's last (Fagin, Kumar and Sivakumar, 2003). Subtracting from the distance
        between two disjoint rankings means only the posting lists of the query's pivots need to be read.
        """
        missing_rank = len(permutation)
        prefix_length = len(self.members) // member_count
        disjoint_distance = (
            missing_rank * (missing_rank + 1)
            + prefix_length * (2 * missing_rank - prefix_length + 1)
        ) // 2
        (members, ranks), pivots = self._files, permutation.tolist()
        # A shared pivot reduces the distance by 2 * (missing_rank - max(query rank, member rank)). After the
        # first ``prefix_length`` query pivots, the query rank is always larger, so member ranks are not read.
        weights = np.repeat(
            np.arange(missing_rank, 0, -1, dtype=np.int32),
            self.offsets[permutation + 1] - self.offsets[permutation],
        )
        member_weights = missing_rank - np.concatenate(
            [ranks[pivot] for pivot in pivots[:prefix_length]]
        )
        np.minimum(
            weights[: len(member_weights)],
            member_weights,
            out=weights[: len(member_weights)],
        )
        overlap = np.zeros(member_count, np.int32)
        np.add.at(
            overlap, np.concatenate([members[pivot] for pivot in pivots]), weights
        )
        return disjoint_distance - 2 * overlap.astype(np.int64)

    @cached_property
    def _files(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Members and ranks split by pivot, cast up front so that queries only copy contiguous slices."""
        split_indices = self.offsets[1:-1]
        return np.split(self.members.astype(np.intp), split_indices), np.split(
            self.places.astype(np.int32), split_indices
        )


def rerank(
    vectors: np.ndarray,
    query: np.ndarray,
    footrules: np.ndarray,
    wanted: int,
    tranche: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact inner products of the top ``wanted`` vectors found. Ties go to the lower index.

    Vectors are scored by ascending footrule distance in batches of ``tranche``, until a whole batch fails to
    improve the result. Easy queries therefore stop early, while hard ones have no fixed candidate limit.
    """
    top_indices = np.zeros(0, np.int64)
    scores = np.zeros(0)
    for candidates in _iter_footrule_batches(footrules, tranche):
        products = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
        if len(top_indices) == wanted:
            is_better = (products > scores[-1]) | (products == scores[-1]) & (
                candidates < top_indices[-1]
            )
            if not is_better.any():
                break
        else:
            is_better = products >= np.sort(products)[-wanted:][0]
        top_indices = np.concatenate((top_indices, candidates[is_better]))
        scores = np.concatenate((scores, products[is_better]))
        order = np.lexsort((top_indices, -scores))[:wanted]
        top_indices = top_indices[order]
        scores = scores[order]
    return top_indices, scores


def _iter_footrule_batches(
    footrules: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield batches of vector indices by ascending footrule distance. Distant vectors are sorted lazily."""
    index_bits = len(footrules).bit_length()
    keys = footrules << index_bits | np.arange(len(footrules))
    presorted_count = min(_PRESORTED_BATCHES * batch_size, len(footrules))
    keys.partition(presorted_count - 1)
    for part in keys[:presorted_count], keys[presorted_count:]:
        part.sort()
        for start in range(0, len(part), batch_size):
            yield part[start : start + batch_size] & (1 << index_bits) - 1
