from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.bin_packing import best_fit_decreasing, pack
from starmart.llm.packing import pack_documents
from starmart.llm.queries import packed_sequences
from starmart.llm.tokenizer import Encoder, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_documents,
)

BYTE_BPE = get_vocabulary_path("byte_bpe_50k.json")


def split_into_chunks(rows, capacity: int) -> list[tuple]:
    """Return (doc_id, chunk index, start offset, token IDs) for each chunk, splitting from the end of each document."""
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    chunks = []
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            chunks.append((doc_id, chunk_index, start, tuple(token_ids[start:end])))
    return chunks


def assert_valid_layout(layout, rows, capacity: int) -> int:
    expected = [
        (*chunk_key, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for *chunk_key, token_ids in split_into_chunks(rows, capacity)
    ]
    assert Counter(row[:5] for row in layout) == Counter(expected)
    sequences = defaultdict(list)
    for row in sorted(layout, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence_rows in sequences.values():
        *offsets, length = accumulate((row.length for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets and length <= capacity
    return len(sequences)


@settings(max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_pack_preserves_items_and_is_no_worse_than_best_fit(lengths):
    def compute_loads(bins):
        return [sum(lengths[item] for item in items) for items in bins]

    baseline_bins = best_fit_decreasing(lengths, 30)
    bins = pack(lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(0 < load <= 30 for load in compute_loads(bins)) and len(bins) <= len(
        baseline_bins
    )
    assert (
        np.square(compute_loads(bins)).sum()
        >= np.square(compute_loads(baseline_bins)).sum()
    )


def test_local_search_uses_fewer_bins_than_best_fit():
    for lengths, capacity in (([4, 4, 3, 3, 3, 3], 10), ([6, 5, 4, 3, 3, 3], 12)):
        assert (
            len(best_fit_decreasing(lengths, capacity)),
            len(pack(lengths, capacity)),
        ) == (3, 2)

    # Triples that fill their bins exactly are the classic hard case for best fit.
    rng, lengths = random.Random(0), []
    for _ in range(300):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    assert (
        len(best_fit_decreasing(lengths, 1000)) > 335 and len(pack(lengths, 1000)) < 315
    )


def test_sequence_count_is_close_to_lower_bound(spark, sample):
    layout = packed_sequences(spark, sample).collect()
    num_sequences = assert_valid_layout(
        layout,
        [(doc["doc_id"], doc["text"]) for doc in read_stored_documents(sample)],
        2048,
    )
    assert num_sequences <= 1.005 * sum(row.length for row in layout) / 2048


def test_pools_are_balanced_under_skew_and_independent_of_partitioning(
    spark, many_partitions
):
    rows = [*((n, generate_text(n, n % 40)) for n in range(400)), *[(0, "hot")] * 200]

    def collect_layout(num_partitions: int) -> list:
        packing = pack_documents(
            documents(spark, rows, num_partitions),
            Encoder(BYTE_BPE, 0),
            64,
            pool_pieces=100,
        )
        return sorted(packing.layout.drop("piece_key").collect())

    layout = collect_layout(2)
    assert_valid_layout(layout, rows, 64)
    assert max(
        Counter(row.sequence_id >> 32 for row in layout).values()
    ) < 150 and layout == collect_layout(5)


def test_edge_case_rows_round_trip_through_sequences(odd, nothing):
    encoder = Encoder(BYTE_BPE, 0)
    packing = pack_documents(odd, encoder, 512)
    assert_valid_layout(packing.layout.collect(), EDGE_CASE_ROWS, 512)
    unpacked_chunks = [
        (doc_id, tuple(token_ids))
        for row in packing.sequences().collect()
        for doc_id, token_ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, encoder.id_type), row.offsets[1:]),
        )
    ]
    assert Counter(unpacked_chunks) == Counter(
        (chunk[0], chunk[3]) for chunk in split_into_chunks(EDGE_CASE_ROWS, 512)
    )
    assert pack_documents(nothing, encoder).sequences().count() == 0
