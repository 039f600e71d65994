"""DartMinHash (Christiani, 2020): MinHash signatures of sparse weighted sets.

Each element has a two-dimensional space with a weight axis and a rank axis. It is divided into regions
of doubling width, and each region generates darts (random points) as a Poisson process along the rank
axis, seeded by a hash of the element and the region. A dart hits a set if it falls below the set's weight
for that element. Each dart also hashes to a coordinate, and the signature keeps the lowest-ranked hit per
coordinate. Two sets agree in a coordinate with a probability equal to their weighted Jaccard similarity.

All coordinates share one stream of darts, so k coordinates cost about n + k log k hashes for n elements,
whereas separate hash functions would cost n * k.
"""

import numpy as np

from inventmap.llm import ragged
from inventmap.llm.words import GOLDEN_GAMMA, mix64

# Mean gap between two darts in a region of width 1. Ranks are integers, so that their sums do not
# depend on how darts are batched.
_RANK_UNIT = 2.0**40
_NO_DART = np.iinfo(np.int64).max

# When few regions are still active, each generates several darts per batch, up to this many in total.
_DARTS_PER_BATCH = 1 << 13


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of ``size`` ranks per set, given distinct 64-bit ``elements`` with positive ``weights``.

    A set's signature does not depend on the other sets. All empty sets get the same signature, which no other
    set gets. Runtime increases if a set's weights are all far below 1.
    """
    set_ids = ragged.owners(offsets)
    total_weights = np.bincount(set_ids, weights, len(offsets) - 1)
    region_counts = np.ceil(np.log2(weights + 1)).astype(np.int64)
    element = np.repeat(np.arange(len(elements)), region_counts)
    level = ragged.concat_ranges(0, region_counts)
    set_ids = set_ids[element]
    coverage = (weights[element] + 1) / (1 << level) - 1
    state = mix64(mix64(elements[element]) + level.view(np.uint64))
    rank = np.zeros(len(element), np.int64)

    min_ranks = np.full((len(total_weights), size), _NO_DART)
    rank_step = size * _RANK_UNIT / np.where(total_weights > 0, total_weights, 1)
    rank_limit = rank_step * np.log(size + 1)
    pending = np.arange(len(element))
    while len(pending):
        active = pending
        while len(active := active[rank[active] < rank_limit[set_ids[active]]]):
            dart_offsets = np.arange(
                1,
                min(max(_DARTS_PER_BATCH // len(active), 1), size) + 1,
                dtype=np.uint64,
            )
            counters = state[active, None] + dart_offsets * GOLDEN_GAMMA
            gaps, positions, coordinates = _decode_darts(mix64(counters), size)
            ranks = rank[active, None] + np.cumsum(gaps >> level[active, None], axis=1)
            hits = np.where(positions < coverage[active, None], ranks, _NO_DART)
            np.minimum.at(
                min_ranks.ravel(),
                (set_ids[active, None] * size + coordinates).ravel(),
                hits.ravel(),
            )
            state[active], rank[active] = counters[:, -1], ranks[:, -1]
        # All darts below the rank limit have been generated, so a coordinate that holds one of them is final.
        pending = pending[(min_ranks.max(axis=1) > rank_limit)[set_ids[pending]]]
        rank_limit += rank_step
    return min_ranks


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a long. Sets that agree on a whole band share its key."""
    banded = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for coordinate in range(banded.shape[2]):
        keys = mix64(keys + banded[:, :, coordinate])
    return keys.view(np.int64)


def _decode_darts(
    random_bits: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode 64 random bits into an exponential rank gap, a position from 0 to 1, and a coordinate."""
    uniform = ((random_bits >> np.uint64(32)).view(np.int64) + 0.5) / 2.0**32
    bits = random_bits.view(np.int64)
    return (
        (-np.log(uniform) * _RANK_UNIT).astype(np.int64),
        (bits >> 16 & 0xFFFF) / 65536,
        (bits & 0xFFFF) * size >> 16,
    )
