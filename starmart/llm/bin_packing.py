"""Bin packing for a bounded pool of items: best-fit decreasing, followed by a local search that eliminates bins.

The search maximises the sum of squared bin loads (Fleszar and Hindi, 2002). Moving ``d`` tokens from a bin with load
``a`` to one with load ``b`` changes that sum by ``2d(b - a + d)``, which favours moves into the fuller bin. This
concentrates free space in a few bins until they are empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import combinations

import numpy as np

Bin = list[int]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the bin with the least remaining capacity that fits it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        position = bisect_left(open_bins, (lengths[item], 0))
        if position < len(open_bins):
            remaining, bin_index = open_bins.pop(position)
        else:
            remaining, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(item)
        if remaining > lengths[item]:
            insort(open_bins, (remaining - lengths[item], bin_index))
    return bins


def _swap_candidates(items: Bin, lengths: Sequence[int]) -> dict[int, tuple[int, ...]]:
    """Return a bin's subsets of zero, one or two items, keyed by total length. Ties prefer fewer items."""
    by_length: dict[int, list[int]] = {}
    for item in items:
        by_length.setdefault(lengths[item], []).append(item)
    representatives = [item for group in by_length.values() for item in group[:2]]
    pairs = {
        lengths[first] + lengths[second]: (first, second)
        for first, second in combinations(representatives, 2)
    }
    return {
        **pairs,
        **{length: (group[0],) for length, group in by_length.items()},
        0: (),
    }


class _SwapPass:
    """One local search pass. An underfull bin can receive items until a swap invalidates its candidates."""

    def __init__(self, bins: list[Bin], lengths: Sequence[int], capacity: int):
        loads = [(sum(lengths[item] for item in items), items) for items in bins]
        underfull = sorted(entry for entry in loads if entry[0] < capacity)
        self._lengths, self._capacity = lengths, capacity
        self._bins = [items for _, items in underfull]
        candidates_by_bin = [_swap_candidates(items, lengths) for items in self._bins]
        counts = [len(candidates) for candidates in candidates_by_bin]
        self._bounds = np.cumsum([0, *counts])
        self._offered = [
            subset for candidates in candidates_by_bin for subset in candidates.values()
        ]
        self._bin = np.repeat(np.arange(len(counts)), counts)
        self._size = np.array(
            [size for candidates in candidates_by_bin for size in candidates], np.int64
        )
        self._fill = np.repeat(
            np.array([load for load, _ in underfull], np.int64), counts
        )
        # Maximum length a bin can accept in exchange for each candidate. Pairs are offset into a second lookup table.
        is_pair = np.array([len(subset) == 2 for subset in self._offered], bool)
        self._room = capacity - self._fill + self._size + is_pair * (capacity + 1)

    def run(self) -> int:
        """Move load from each bin, emptiest first, into fuller bins. Return the number of swaps."""
        num_swaps = 0
        for source_bin in range(len(self._bins) - 1):
            while self._bins[source_bin] and self._exchange(source_bin):
                num_swaps += 1
        return num_swaps

    def _exchange(self, source_bin: int) -> bool:
        """Apply the best improving move, 1-for-1 swap or 2-for-1 swap with a fuller bin. Return whether one exists."""
        load = sum(self._lengths[item] for item in self._bins[source_bin])
        if load == self._capacity:
            return False
        candidates = _swap_candidates(self._bins[source_bin], self._lengths)
        size_lookup = np.zeros((2, self._capacity + 1), np.int64)
        for size, subset in candidates.items():
            size_lookup[: 1 if len(subset) == 2 else 2, size] = size
        start = self._bounds[source_bin + 1]
        outgoing_sizes = np.maximum.accumulate(size_lookup, axis=1).take(
            self._room[start:]
        )
        load_deltas = np.maximum(outgoing_sizes - self._size[start:], 0)
        gains = load_deltas * (self._fill[start:] - load + load_deltas)
        best = gains.argmax()
        if gains[best] <= 0:
            return False
        target_bin = self._bin[start + best]
        outgoing = candidates[outgoing_sizes[best]]
        incoming = self._offered[start + best]
        for items, removed, added in (
            (self._bins[source_bin], outgoing, incoming),
            (self._bins[target_bin], incoming, outgoing),
        ):
            items[:] = [*(item for item in items if item not in removed), *added]
        self._room[self._bounds[target_bin] : self._bounds[target_bin + 1]] = 0
        return True


def pack(lengths: Sequence[int], capacity: int, max_passes: int = 8) -> list[Bin]:
    """Return the item indices in each bin. Stop at the lower bound, at a local optimum, or after ``max_passes``."""
    bins = best_fit_decreasing(lengths, capacity)
    lower_bound = max(
        -(-sum(lengths) // capacity), sum(2 * length > capacity for length in lengths)
    )
    for _ in range(max_passes):
        if len(bins) == lower_bound or not _SwapPass(bins, lengths, capacity).run():
            break
        bins = [items for items in bins if items]
    return bins
