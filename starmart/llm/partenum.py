"""Compute shingle sets and PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006) for a batch of texts.

Two sets with Jaccard similarity ``t`` differ in at most ``(1 - t) / (1 + t)`` of their combined size. For each
size band, the shingle domain is hashed into partitions, and each partition into three parts. Every combination of
two parts in a partition yields a signature: a hash of the set's shingles in those parts. There are enough
partitions that some contain at most one difference, so the combination excluding it yields a shared signature.

A pair is matched in the band of its larger set, so each set also emits signatures for the higher bands it can match.

Two optimizations stop common passages from making every pair a candidate, and neither causes false negatives:

- Extra partitions guarantee that similar sets share multiple signatures; see :meth:`PartEnum.overlap`.
  The join can therefore skip each set's ``overlap - 1`` most frequent signatures.
- Each set keeps only the signatures covering the most shingles: as many as the differences can invalidate, plus the
  overlap. All sets use the same ordering, so both sets of a pair keep their first shared signatures (prefix filtering).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from starmart.llm.blocks import (
    TextBatch,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    splitmix64,
    span_indices,
)

_PARTS = 3
_PART_COMBINATIONS = np.array(list(combinations(range(_PARTS), _PARTS - 1)))

# Number of shingles per additional signature that similar sets are guaranteed to share.
SHINGLES_PER_SPARE = 8


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text, sorted in ascending order."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, width: int) -> ShingleSets:
        """Build ASCII-lowercased ``width``-word shingles. Shorter texts yield one shingle, or none if they have no words."""
        sets = []
        for _, block in texts.blocks():
            words = block.folded().words()
            # Zero-pad each text so that its last shingles don't extend into the next text.
            padded = np.zeros(len(words.codes) + (len(block) + 1) * width, np.uint64)
            padded[
                np.arange(len(words.codes))
                + offsets_to_segment_ids(words.bounds) * width
            ] = words.hashes()
            hashes = np.zeros(len(padded) - width, np.uint64)
            for offset in range(width):
                hashes = splitmix64(hashes + padded[offset : offset - width])
            shingle_counts = np.minimum(
                words.counts, np.maximum(words.counts - width + 1, 1)
            )
            for start, count in zip(
                words.bounds + np.arange(len(block) + 1) * width, shingle_counts
            ):
                sorted_hashes = np.sort(hashes[start : start + count])
                sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
        return cls(
            np.concatenate(sets),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> ShingleSets:
        return ShingleSets(
            self.shingles[span_indices(self.bounds[indices], self.sizes[indices])],
            lengths_to_offsets(self.sizes[indices]),
        )

    def digests(self) -> np.ndarray:
        """Return a 128-bit hash of each set as two signed 64-bit integers."""
        digests = (
            xxhash.xxh3_128_digest(shingles)
            for shingles in np.split(self.shingles, self.bounds[1:-1])
        )
        return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets of ``shingle_words``-word shingles with Jaccard similarity of at least ``percent``."""

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs at least one word"
            )

    def sets(self, texts: TextBatch) -> ShingleSets:
        return ShingleSets.of(texts, self.shingle_words)

    def summary(self, texts: TextBatch) -> pa.Array:
        """Return the size of each text's shingle set and the two 64-bit halves of its digest."""
        sets = self.sets(texts)
        set_key, set_check = sets.digests().T.copy()
        return pa.StructArray.from_arrays(
            [sets.sizes, set_key, set_check], ["n_shingles", "set_key", "set_check"]
        )

    def overlap(self, size_expr: str) -> str:
        """Return SQL for the minimum number of signatures a set of this size shares with a similar set in one band."""
        return f"(1 + ({size_expr} * {self.percent} div 100) div {SHINGLES_PER_SPARE})"

    def signatures(
        self, sets: ShingleSets
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the retained signatures with their set indices and bands. Band ``b`` covers sizes below ``2**b``."""
        set_index, band = self._bands(sets.sizes)
        size = sets.sizes[set_index]
        max_size = (1 << band) - 1
        num_partitions = (
            self._differences(max_size, max_size) + max_size // SHINGLES_PER_SPARE
        ) // 2 + 1
        partition_offsets = lengths_to_offsets(num_partitions)

        # Shingles are sorted hashes, so scaling their upper 32 bits range-partitions them into contiguous parts.
        shingles = sets.shingles[span_indices(sets.bounds[set_index], size)]
        part_index = (shingles >> np.uint64(32)).astype(np.int64) * np.repeat(
            _PARTS * num_partitions, size
        ) >> 32
        part_index += np.repeat(_PARTS * partition_offsets[:-1], size)
        part_sizes = np.bincount(part_index, minlength=_PARTS * partition_offsets[-1])
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(splitmix64(shingles))]
        )
        part_hashes = np.diff(prefix_sums[lengths_to_offsets(part_sizes)])

        signature_offsets = len(_PART_COMBINATIONS) * partition_offsets
        segment_ids = offsets_to_segment_ids(signature_offsets)
        position = np.arange(signature_offsets[-1]) - signature_offsets[segment_ids]
        shingle_counts = (
            part_sizes.reshape(-1, _PARTS)[:, _PART_COMBINATIONS].sum(axis=2).ravel()
        )
        content_hashes = (
            part_hashes.reshape(-1, _PARTS)[:, _PART_COMBINATIONS].sum(axis=2).ravel()
        )

        # The first difference in a partition invalidates two of its signatures; the second invalidates the third.
        max_differences = self._differences(
            size, np.minimum(size * 100 // self.percent, max_size)
        )
        prefix_length = (
            max_differences
            + np.minimum(max_differences, num_partitions)
            + 1
            + size // SHINGLES_PER_SPARE
        )
        by_count_desc = np.argsort(
            segment_ids << 8 | 255 - np.minimum(shingle_counts, 255), kind="stable"
        )
        selected = by_count_desc[position < prefix_length[segment_ids]]
        segment_ids = segment_ids[selected]
        return (
            splitmix64(
                content_hashes[selected]
                + splitmix64(position[selected] << 6 | band[segment_ids])
            ),
            set_index[segment_ids],
            band[segment_ids],
        )

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each non-empty set's index with every band from its own to that of its largest possible match."""
        min_band, max_band = (
            np.frexp(size)[1].astype(np.int64)
            for size in (sizes, sizes * 100 // self.percent)
        )
        band_counts = (max_band - min_band + 1) * (sizes > 0)
        return np.repeat(np.arange(len(sizes)), band_counts), span_indices(
            min_band, band_counts
        )
