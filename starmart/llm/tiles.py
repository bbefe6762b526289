"""Exact pairwise Jaccard similarity within one bounded-size tile of a similarity join."""

from __future__ import annotations

import numpy as np

from starmart.llm.blocks import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    splitmix64,
    span_indices,
)
from starmart.llm.partenum import ShingleSets

_COLUMN_BATCH_SIZE = 2048


def _intersections(sets: ShingleSets) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, as the incidence matrix times its transpose.

    To keep the matrix narrow, shingles that occur in only one set are dropped, and shingles that occur in exactly
    the same sets are merged into one weighted column.
    """
    n_sets = len(sets.sizes)
    order = np.argsort(sets.shingles)
    set_ids = offsets_to_segment_ids(sets.bounds)[order]
    starts = np.flatnonzero(run_start_mask(sets.shingles[order]))
    set_counts = np.diff(starts, append=len(order))
    is_shared = set_counts > 1
    membership_hashes = np.add.reduceat(splitmix64(set_ids + 1), starts)[is_shared]
    _, columns, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    starts = starts[is_shared][columns]
    set_counts = set_counts[is_shared][columns]

    # float32 represents integers exactly only up to 2**24.
    dtype = np.float32 if sets.sizes.max() < 1 << 24 else np.float64
    intersections = np.zeros((n_sets, n_sets), dtype)
    for batch_start in range(0, len(columns), _COLUMN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros((n_sets, len(weights[batch])), dtype)
        incidence[
            set_ids[span_indices(starts[batch], set_counts[batch])],
            offsets_to_segment_ids(lengths_to_offsets(set_counts[batch])),
        ] = 1
        intersections += (incidence * weights[batch].astype(dtype)) @ incidence.T
    return intersections


class SimilarityTile:
    """A graph of non-empty sets, with an edge wherever Jaccard similarity is at least ``percent`` percent."""

    def __init__(self, sets: ShingleSets, percent: int):
        self._intersections = _intersections(sets)
        self._sizes = sets.sizes
        self._percent = percent

    def pairs(self) -> tuple[np.ndarray, ...]:
        """Return the left index, right index, intersection size and union size of every similar pair."""
        left, right = np.triu(
            [self._linked_with(set_id) for set_id in range(len(self._sizes))], 1
        ).nonzero()
        overlap = self._intersections[left, right].astype(np.int64)
        return left, right, overlap, self._sizes[left] + self._sizes[right] - overlap

    def roots(self) -> np.ndarray:
        """Label each set with the lowest set index in its connected component."""
        labels = np.full(len(self._sizes), -1)
        for root in range(len(labels)):
            if labels[root] >= 0:
                continue
            labels[root], stack = root, [root]
            while stack:
                neighbours = np.flatnonzero(
                    self._linked_with(stack.pop()) & (labels < 0)
                )
                labels[neighbours] = root
                stack.extend(neighbours)
        return labels

    def _linked_with(self, set_id: int) -> np.ndarray:
        overlap = self._intersections[set_id].astype(np.int64)
        return 100 * overlap >= self._percent * (
            self._sizes[set_id] + self._sizes - overlap
        )
