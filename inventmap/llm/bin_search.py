"""Bin packing for one bounded group of items: best-fit decreasing, followed by swap-based local search."""

import bisect
from collections import defaultdict

import numpy as np

# A bin is a list of item sizes. Items of equal size are interchangeable until the final assignment.
Bin = list[int]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin with enough free space."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect.bisect_left(open_bins, (size, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_idx = open_bins.pop(position)
        bins[bin_idx].append(size)
        if free_space > size:
            bisect.insort(open_bins, (free_space - size, bin_idx))
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items between underfull bins while doing so increases the sum of squared fill levels.

    A swap is a one-way move or a 1-for-1, 2-for-1 or 1-for-2 exchange. Squaring rewards uneven fill levels,
    so items concentrate in the fuller bins and emptied bins are removed. The search stops when no swap
    improves the objective or the bin count reaches its lower bound.
    """
    bins = [list(items) for items in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_swap_pass(
        [items for items in bins if sum(items) < capacity], capacity
    ):
        bins = [items for items in bins if items]
    return bins


def cost(bins: list[Bin]) -> tuple[int, int]:
    """Return a sort key that ranks packings by fewest bins, then by largest sum of squared fill levels."""
    return len(bins), -sum(sum(items) ** 2 for items in bins)


def assign(sizes: np.ndarray, bins: list[Bin]) -> tuple[np.ndarray, np.ndarray]:
    """Return the index into ``sizes`` of the item in each bin slot, and the number of slots per bin."""
    slot_sizes = np.array(
        [size for items in bins for size in sorted(items, reverse=True)], np.int64
    )
    order = np.empty(len(sizes), np.int64)
    order[np.argsort(slot_sizes, kind="stable")] = np.argsort(sizes, kind="stable")
    return order, np.array([len(items) for items in bins], np.int64)


def _swap_candidates(items: Bin) -> list[tuple[int, ...]]:
    """Return the single items and the pairs that a bin could swap out, each deduplicated by total size."""
    ordered = sorted(items)
    ordered = [
        size for i, size in enumerate(ordered) if i < 2 or size != ordered[i - 2]
    ]
    pairs = {
        first + second: (first, second)
        for i, first in enumerate(ordered)
        for second in ordered[:i]
    }
    return [(size,) for size in set(ordered)] + list(pairs.values())


class _SwapIndex:
    """Index of the least-filled bin with a swap candidate, by item count (one or two) and total size."""

    def __init__(self, bins_by_fill_desc: list[Bin], capacity: int):
        self._no_offer = 2 * capacity
        self._queues: dict[tuple[int, int], list] = defaultdict(list)
        self.fill = np.full((2, capacity + 1), self._no_offer)
        self.parcels = [_swap_candidates(items) for items in bins_by_fill_desc]
        self.withdrawn = [False] * len(bins_by_fill_desc)
        for bin_idx, fill in enumerate(map(sum, bins_by_fill_desc)):
            for candidate in self.parcels[bin_idx]:
                self._queues[len(candidate) - 1, sum(candidate)].append(
                    (bin_idx, candidate, fill)
                )
        for key, queue in self._queues.items():
            self.fill[key] = queue[-1][2]

    def best(self, key: tuple[int, int]) -> tuple[int, tuple[int, ...]]:
        """Return the bin index and swap candidate for an entry of ``fill``."""
        return self._queues[key][-1][:2]

    def withdraw(self, bin_idx: int) -> None:
        """Remove all of a bin's swap candidates from the index."""
        self.withdrawn[bin_idx] = True
        for candidate in self.parcels[bin_idx]:
            key = len(candidate) - 1, sum(candidate)
            queue = self._queues[key]
            while queue and self.withdrawn[queue[-1][0]]:
                queue.pop()
            self.fill[key] = queue[-1][2] if queue else self._no_offer


def _run_swap_pass(underfull: list[Bin], capacity: int) -> bool:
    """Apply each bin's best swap, fullest first, using each bin at most once. Return True if any swap was made."""
    underfull.sort(key=sum, reverse=True)
    swap_index = _SwapIndex(underfull, capacity)
    all_deltas = np.arange(1, capacity + 1)
    for bin_idx, current_bin in enumerate(underfull):
        if swap_index.withdrawn[bin_idx]:
            continue
        # A swap that makes the emptier bin the fuller one also counts, so a bin stays indexed until it swaps.
        fill = sum(current_bin)
        deltas = all_deltas[: capacity - fill]
        best_gain = 0
        best_swap = None
        for outgoing in [(), *swap_index.parcels[bin_idx]]:
            size = sum(outgoing)
            other_fill = swap_index.fill[
                : 1 if len(outgoing) == 2 else 2, size + 1 : size + 1 + len(deltas)
            ]
            gains = deltas * (fill + deltas - other_fill)
            while (gain := gains.flat[flat_idx := int(gains.argmax())]) > best_gain:
                count_idx, delta_idx = divmod(flat_idx, len(deltas))
                other_idx, incoming = swap_index.best((count_idx, size + 1 + delta_idx))
                if other_idx != bin_idx:
                    best_gain = gain
                    best_swap = (outgoing, other_idx, incoming)
                gains.flat[flat_idx] = 0
        if best_swap:
            outgoing, other_idx, incoming = best_swap
            _move_items(outgoing, current_bin, underfull[other_idx])
            _move_items(incoming, underfull[other_idx], current_bin)
            swap_index.withdraw(bin_idx)
            swap_index.withdraw(other_idx)
    return any(swap_index.withdrawn)


def _move_items(items: tuple[int, ...], source: Bin, target: Bin) -> None:
    for size in items:
        source.remove(size)
        target.append(size)
