"""Store a corpus as one concatenated array of token ids, with Elias-Fano encoded document boundaries.

The array is sorted by ascending ``doc_id`` and split into segments at document boundaries::

    <folder>/segments/   shard, shard_start, n_ids, id_bytes, ids, boundaries, doc_ids, last_doc_id
    <folder>/shards/     shard, corpus_start

``ids`` holds little-endian unsigned integers of ``id_bytes`` each. ``boundaries`` and ``doc_ids`` are
Elias-Fano encoded, so a document takes about 12 bits for its offset and 2 for its id instead of 64 each. A shard is
a ``doc_id`` range encoded by one task. The task doesn't need its global offset, which ``shards`` records afterwards.

Segments are stored as Parquet rows, so Spark can commit them on any file system and a retried task leaves no
partial output. ``shards`` is written last and serves as the completion marker.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.blocks import (
    TextBatch,
    to_binary_array,
    lengths_to_offsets,
    broadcast_model,
)
from starmart.llm.corpus import IdRanges, repartition_round_robin
from starmart.llm.elias_fano import SQL_TYPE, EliasFano
from starmart.llm.tokenizer import Encoder
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import lookup_join

_SEGMENT_SCHEMA = (
    "shard int, shard_start bigint, n_ids bigint, id_bytes int, ids binary, "
    f"boundaries {SQL_TYPE}, doc_ids {SQL_TYPE}, last_doc_id bigint"
)
_SHARD_SCHEMA = "shard int, corpus_start bigint"
_DOCUMENT_SCHEMA = "shard int, doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Segment rows are large, so the Parquet writer must check its buffer size after every row.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}

_LOWEST_ID = -(1 << 63)
_HIGHEST_ID = (1 << 63) - 1


def _encode_segments(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, segment_bytes: int
) -> Iterator[dict]:
    """Encode the rows of one shard into segments. Rows must be sorted by ``doc_id``."""
    shard_start = 0
    for batch in batches:
        for rows, texts in TextBatch.of(batch["text"]).blocks(segment_bytes):
            token_ids, offsets = encoder.encode(texts)
            doc_ids = batch["doc_id"][rows].to_numpy()
            yield {
                "shard": batch["shard"][0].as_py(),
                "shard_start": shard_start,
                "n_ids": len(token_ids),
                "id_bytes": token_ids.itemsize,
                "ids": token_ids.tobytes(),
                "boundaries": asdict(EliasFano.encode(offsets)),
                "doc_ids": asdict(EliasFano.encode(doc_ids)),
                "last_doc_id": doc_ids[-1],
            }
            shard_start += len(token_ids)


def _read_segment_documents(
    segment: dict, first_id: int, last_id: int
) -> pa.RecordBatch:
    """Decode a segment's documents from ``first_id`` through ``last_id``, locating them with Elias-Fano select."""
    doc_ids = EliasFano(**segment["doc_ids"])
    boundaries = EliasFano(**segment["boundaries"])

    def get_doc_id(index: int) -> int:
        return doc_ids.select([index])[0]

    start = bisect_left(range(doc_ids.count), first_id, key=get_doc_id)
    end = bisect_right(range(doc_ids.count), last_id, lo=start, key=get_doc_id)
    offsets = boundaries.select(np.arange(start, end + 1))
    token_ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")[
        offsets[0] : offsets[-1]
    ]
    return pa.record_batch(
        {
            "shard": np.full(end - start, segment["shard"], np.int32),
            "doc_id": doc_ids.select(np.arange(start, end)),
            "start": segment["shard_start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(
                token_ids.astype("<u4"), lengths_to_offsets(np.diff(offsets))
            ),
        }
    )


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for the token files in ``folder``."""

    spark: SparkSession
    folder: str

    def write(
        self, docs: DataFrame, encoder: Encoder, segment_bytes: int = 4 << 20
    ) -> TokenFiles:
        """Tokenize ``docs`` and write them to a new folder, with about ``segment_bytes`` of text per segment.

        A null or empty text encodes to just the end id, and a very long text gets its own segment. Rows with the
        same id are all written, ordered by a hash of their text. Rows with a null id can't be ordered and are
        dropped. Columns other than ``doc_id`` and ``text`` are ignored. Empty input produces an empty corpus.
        """
        docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text").where(
            "doc_id IS NOT NULL"
        )
        shard_ranges = IdRanges.of(docs)
        sharded_df = repartition_round_robin(
            with_columns(docs, shard=shard_ranges.number), "shard", len(shard_ranges)
        )
        sorted_df = with_columns(
            sharded_df, tie_breaker="xxhash64(text)"
        ).sortWithinPartitions("doc_id", "tie_breaker")
        broadcast_encoder = broadcast_model(encoder)
        schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in _encode_segments(
                batches, broadcast_encoder.value, segment_bytes
            ):
                yield pa.RecordBatch.from_pylist([segment], schema)

        sorted_df.mapInArrow(encode_partition, _SEGMENT_SCHEMA).write.options(
            **_FILE_OPTIONS
        ).parquet(f"{self.folder}/segments")
        # The unpartitioned window is small: one row per shard, and one shard per shuffle partition.
        shard_sizes = aggregate_by(self.segments(), "shard", n_ids="sum(n_ids)")
        shard_offsets = shard_sizes.selectExpr(
            "shard", "sum(n_ids) OVER (ORDER BY shard) - n_ids AS corpus_start"
        )
        shard_offsets.write.parquet(f"{self.folder}/shards")
        return self

    def segments(self) -> DataFrame:
        """Read the stored segments without decoding them."""
        return self.spark.read.schema(_SEGMENT_SCHEMA).parquet(
            f"{self.folder}/segments"
        )

    def documents(
        self, first_id: int = _LOWEST_ID, last_id: int = _HIGHEST_ID
    ) -> DataFrame:
        """Read all documents, or an inclusive id range, as ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and
        ``ids`` (little-endian unsigned 32-bit integers). Only the segments that overlap the range are decoded.
        """
        shard_offsets = self.spark.read.schema(_SHARD_SCHEMA).parquet(
            f"{self.folder}/shards"
        )
        matching_segments = self.segments().where(
            f"last_doc_id >= {first_id} AND doc_ids.first <= {last_id}"
        )

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield _read_segment_documents(
                        batch.slice(row_index, 1).to_pylist()[0], first_id, last_id
                    )

        joined_df = lookup_join(
            matching_segments.mapInArrow(decode_partition, _DOCUMENT_SCHEMA),
            shard_offsets,
            "shard",
            "inner",
        )
        return joined_df.selectExpr(
            "doc_id", "corpus_start + start AS start", "n_tokens", "ids"
        )
