"""Find PartEnum signatures shared by more than one shingle set.

There is about one signature per shingle, and nearly all are unique to a single set. They are therefore shuffled in
packed binary form, at 12 bytes each, and only the shared ones are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.blocks import TextBatch, to_binary_array, run_start_mask
from starmart.llm.corpus import repartition_round_robin
from starmart.llm.partenum import PartEnum

# A ``holder`` identifies a (set, band) pair: the set key with its lowest bits replaced by the band.
BAND_MASK = 63

# Each hash bucket (``sieve``) is processed as a few arrays of about this many entries.
_SHINGLES_PER_SIEVE = 1 << 20

_PACKED_SCHEMA = "sieve int, signatures binary, holders binary, settled binary"
_POSTING_SCHEMA = "signature bigint, holder bigint"


class _PostingPacker:
    """Packs a task's postings, block by block, into one row per hash bucket (``sieve``).

    A signature is reduced to its bucket id plus 32 bits; a collision only adds a candidate. Two holders prove that a
    signature is shared, so the task's further postings for it are marked ``settled`` and spread across all buckets.
    This keeps a hot signature from skewing its own bucket. Each task computes signatures once per distinct set.
    """

    def __init__(self, scheme: PartEnum, num_buckets: int):
        self._scheme, self._sieves = scheme, num_buckets
        self._signed_keys = np.zeros(0, np.int64)
        self._frequent = np.zeros(0, np.int64)

    def pack(self, texts: TextBatch) -> pa.RecordBatch:
        signatures, holders = self._postings(texts)
        is_settled = np.isin(signatures, self._frequent)
        is_settled[2:] |= signatures[2:] == signatures[:-2]
        self._frequent = np.union1d(self._frequent, signatures[is_settled])

        bucket_ids = np.arange(self._sieves + 1, dtype=np.int32)
        offsets = np.searchsorted(signatures[~is_settled] >> 32, bucket_ids)
        salted_buckets = (signatures[is_settled] ^ holders[is_settled]) % self._sieves
        order = np.argsort(salted_buckets)
        settled_postings = np.column_stack(
            [signatures[is_settled], holders[is_settled]]
        )[order].ravel()
        settled_offsets = 2 * np.searchsorted(salted_buckets[order], bucket_ids)
        packed = {
            "sieve": bucket_ids[:-1],
            "signatures": to_binary_array(
                signatures[~is_settled].astype(np.uint32), offsets
            ),
            "holders": to_binary_array(holders[~is_settled], offsets),
            "settled": to_binary_array(settled_postings, settled_offsets),
        }
        return pa.record_batch(packed).filter(np.diff(offsets + settled_offsets) > 0)

    def _postings(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return signatures, in ascending order, and their holders for the sets this task has not yet seen."""
        sets = self._scheme.sets(texts)
        keys, first_indices = np.unique(sets.digests()[:, 0], return_index=True)
        is_new = ~np.isin(keys, self._signed_keys)
        self._signed_keys = np.append(self._signed_keys, keys[is_new])
        signatures, set_index, band = self._scheme.signatures(
            sets.take(first_indices[is_new])
        )
        signatures = (signatures % np.uint64(self._sieves << 32)).astype(np.int64)
        order = np.argsort(signatures)
        return signatures[order], (keys[is_new][set_index] & ~BAND_MASK | band)[order]


def _filter_shared_postings(packed: pa.Table) -> pa.Table:
    """Return a bucket's distinct postings whose signature has multiple holders, plus its ``settled`` postings."""
    signatures = TextBatch.of(packed["signatures"]).data.view(np.uint32)
    order = np.argsort(signatures)
    signatures = signatures[order]
    holders = TextBatch.of(packed["holders"]).data.view(np.int64)[order]
    is_run_start = run_start_mask(signatures)
    run_ids = np.cumsum(is_run_start)
    has_multiple_holders = np.zeros(len(run_ids) + 1, bool)
    has_multiple_holders[run_ids[run_start_mask(holders) & ~is_run_start]] = True
    is_shared = has_multiple_holders[run_ids]

    settled_postings = (
        TextBatch.of(packed["settled"]).data.view(np.int64).reshape(-1, 2)
    )
    signatures = np.append(
        packed["sieve"][0].as_py() << 32 | signatures[is_shared].astype(np.int64),
        settled_postings[:, 0],
    )
    holders = np.append(holders[is_shared], settled_postings[:, 1])
    order = np.lexsort((holders, signatures))
    distinct_indices = order[run_start_mask(signatures[order], holders[order])]
    return pa.table(
        {"signature": signatures[distinct_indices], "holder": holders[distinct_indices]}
    )


def find_shared_postings(
    texts: DataFrame, scheme: PartEnum, total_shingles: int
) -> DataFrame:
    """Return ``signature`` and ``holder`` for every signature shared by multiple shingle sets of ``text``.

    A posting may appear twice. ``total_shingles`` is the combined size of the sets and determines the bucket count.
    """
    num_buckets = 1 + total_shingles // _SHINGLES_PER_SIEVE

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _PostingPacker(scheme, num_buckets)
        for batch in batches:
            for _, block in TextBatch.of(batch["text"].unique()).blocks():
                yield packer.pack(block)

    packed_df = repartition_round_robin(
        texts.select("text").mapInArrow(pack_postings, _PACKED_SCHEMA),
        "sieve",
        num_buckets,
    )
    return packed_df.groupBy("sieve").applyInArrow(
        _filter_shared_postings, _POSTING_SCHEMA
    )
