"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

Texts are tokenized once and the resulting pieces are materialized. Packing shuffles only their lengths: pieces are
hash-partitioned into bounded-size pools, each a representative sample of the corpus, and each pool is packed by best
fit and refined with swaps; see :mod:`starmart.llm.bin_packing`. Token ids are shuffled only when requested.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.bin_packing import pack
from starmart.llm.blocks import (
    TextBatch,
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    broadcast_model,
)
from starmart.llm.corpus import repartition_round_robin
from starmart.llm.tokenizer import Encoder
from starmart.operators.rows import with_columns, aggregate_by
from starmart.sources.scratch import spool

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_ENCODE_BATCH_BYTES = 4 << 20


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split tokenized documents into pieces. Every piece after a document's first has exactly ``capacity`` tokens."""
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    piece_offsets = lengths_to_offsets(piece_counts)
    doc_index = offsets_to_segment_ids(piece_offsets)
    piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    token_offsets = lengths_to_offsets(end - start)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids_crc32": pa.array(
                map(zlib.crc32, np.split(token_ids.astype("<u4"), token_offsets[1:-1])),
                pa.int64(),
            ),
            "ids": to_binary_array(token_ids, token_offsets),
        }
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Assign a sequence id and offset to each piece in a pool, independent of input row order."""
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "piece", "ids_crc32", "piece_key")]
    )
    lengths = pool["length"].to_numpy()
    bins = pack(lengths.tolist(), capacity)
    order = np.concatenate(bins)
    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    bin_index = offsets_to_segment_ids(bin_offsets)
    token_offsets = lengths_to_offsets(lengths[order])
    packed = pool.take(order).append_column(
        "sequence_id", pa.array(pool["pool"][0].as_py() << 32 | bin_index)
    )
    return packed.append_column(
        "offset", pa.array(token_offsets[:-1] - token_offsets[bin_offsets[bin_index]])
    ).drop_columns("pool")


@dataclass(frozen=True)
class PackingResult:
    """``layout`` has one row per piece: ``doc_id``, ``piece``, ``start`` within the document, ``length``, ``ids_crc32``
    (over little-endian 32-bit ids), ``sequence_id``, ``offset`` within it, and ``piece_key``, the join key to ``pieces``.
    """

    layout: DataFrame
    pieces: DataFrame

    def placed_pieces(self) -> DataFrame:
        """Return the layout joined with each piece's token ``ids``, as bytes of the encoder's ``id_type``."""
        return self.layout.join(
            self.pieces.select("piece_key", "ids"), "piece_key"
        ).drop("piece_key")

    def sequences(self) -> DataFrame:
        """Return one row per ``sequence_id`` with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
        sorted_parts_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
        parts_df = aggregate_by(
            self.placed_pieces(), "sequence_id", parts=sorted_parts_expr
        )
        ids_expr = "aggregate(parts, binary(''), (ids, part) -> concat(ids, part.ids))"
        return parts_df.selectExpr(
            "sequence_id",
            f"{ids_expr} AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, pool_pieces: int = 8192
) -> PackingResult:
    """Pack ``docs`` into sequences of at most ``capacity`` tokens, in pools of about ``pool_pieces`` pieces.

    Null or empty text encodes to just the end token. Rows are not deduplicated, so repeats from a mix are preserved,
    as are null ids. Columns other than ``doc_id`` and ``text`` are ignored. Empty input produces no sequences.
    """
    broadcast_encoder = broadcast_model(encoder)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in TextBatch.of(batch["text"]).blocks(_ENCODE_BATCH_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    *broadcast_encoder.value.encode(texts),
                    capacity,
                )

    pieces_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        encode_and_split, f"{_PIECE_SCHEMA}, ids binary"
    )
    pieces_df = spool(
        with_columns(pieces_df, piece_key="monotonically_increasing_id()"), "pieces"
    )

    # Salt duplicate pieces with a row number to spread them across pools without depending on input order.
    num_pools = 1 + pieces_df.count() // pool_pieces
    salt_expr = (
        "row_number() OVER (PARTITION BY doc_id, piece, ids_crc32 ORDER BY piece_key)"
    )
    pooled_df = with_columns(
        pieces_df.drop("ids"),
        pool=f"int(pmod(xxhash64(doc_id, piece, ids_crc32, {salt_expr}), {num_pools}))",
    )
    layout_schema = (
        f"{_PIECE_SCHEMA}, piece_key bigint, sequence_id bigint, offset bigint"
    )
    by_pool = repartition_round_robin(pooled_df, "pool", num_pools).groupBy("pool")
    return PackingResult(
        by_pool.applyInArrow(lambda pool: _pack_pool(pool, capacity), layout_schema),
        pieces_df,
    )
