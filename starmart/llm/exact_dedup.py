"""Exact deduplication using an extendible hash index (Fagin et al., TODS 1979), in pure Spark SQL.

Each text is keyed by its hash, and a directory maps the key's leading bits to a bucket. An overfull bucket is
split on one more bit; the directory doubles if the bucket's local depth already equals the global depth. The task
that handles a bucket groups its texts by their full bytes, so hash collisions form a chain of separate
entries and distinct texts are never merged::

    <folder>/directory/00000002.json           each bucket's key prefix and files
    <folder>/write=w3f9c.../bucket=5/...       key, link, chain_length, text, bytes, keep_id, group_size

Incremental batches rewrite only the affected buckets. Files are immutable, and a batch commits when its directory
file is published, so a job that fails before then can safely be rerun. An index supports one writer at a time.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.corpus import (
    DOCUMENT_KEY_EXPR,
    select_documents,
    repartition_round_robin,
    folded,
)
from starmart.operators.rows import with_columns, create_literal_df, aggregate_by
from starmart.operators.skew import materialise_distinct_keys, lookup_join
from starmart.sources.files import Folder
from starmart.sources.scratch import temporary_folder, release_shuffle_files, spool

_ENTRY_COLUMNS = {
    "key": "bigint",
    "link": "int",
    "chain_length": "bigint",
    "text": "string",
    "bytes": "bigint",
    "keep_id": "bigint",
    "group_size": "bigint",
}

# Per-entry overhead in bytes, excluding the text.
_ENTRY_BYTES = 48

# The directory is sent to every task at one byte per slot, so this depth caps it at 16 MiB.
MAX_DEPTH = 24


@dataclass
class BucketDirectory:
    """Maps hash keys to buckets. A bucket id is its key prefix with a leading 1 bit, so bucket 1 covers all keys
    and splitting bucket ``b`` gives ``2b`` and ``2b + 1``. ``writes`` maps each bucket to the folder with its entries.
    """

    writes: dict[int, str | None] = field(default_factory=lambda: {1: None})

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits that select a slot. Each extra bit doubles the directory."""
        return max(self.writes).bit_length() - 1

    def split(self, bucket: int, num_splits: int) -> None:
        """Halve a bucket's key range ``num_splits`` times. The new buckets have no files until they are written."""
        del self.writes[bucket]
        self.writes.update(
            dict.fromkeys(range(bucket << num_splits, bucket + 1 << num_splits))
        )

    def bucket_of(self, key: str) -> str:
        """Build the SQL expression that maps a key to its bucket id. Each slot stores its bucket's local depth."""
        global_depth = self.depth
        slots = bytearray(1 << global_depth)
        for bucket in self.writes:
            local_depth = bucket.bit_length() - 1
            num_slots = 1 << global_depth - local_depth
            start = bucket * num_slots - len(slots)
            slots[start : start + num_slots] = (
                bytes([ord("A") + local_depth]) * num_slots
            )
        depth_expr = f"(ascii(string(substring(binary('{slots.decode()}'), int({key} >> {63 - global_depth}) + 1, 1))) - 65)"
        return (
            f"int(shiftleft(1L, {depth_expr}) + shiftright({key}, 63 - {depth_expr}))"
        )


class TextIndex:
    """Persistent index of distinct texts, stored in ``folder``. Texts are compared ignoring ASCII case.

    A bucket is split once it exceeds ``bucket_bytes``. ``key_bits`` must stay the same for the lifetime of
    an index; fewer bits produce longer collision chains but do not change the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = 16 << 20,
        key_bits: int = 63,
    ):
        self.spark = spark
        self.bucket_bytes = bucket_bytes
        self._folder = Folder(spark, folder)
        self._key = f"shiftleft(shiftrightunsigned(xxhash64(text), {64 - key_bits}), {63 - key_bits})"

    def directory(self) -> BucketDirectory:
        if not (versions := self._versions()):
            return BucketDirectory()
        manifest = json.loads(self._folder.read_text(f"directory/{versions[-1]}"))
        return BucketDirectory(
            {int(bucket): write_dir for bucket, write_dir in manifest.items()}
        )

    def entries(self) -> DataFrame:
        """Return one row per distinct text, with its largest document id and its row count."""
        return self._read(self.directory().writes)

    def add(self, docs: DataFrame) -> DataFrame:
        """Upsert ``docs`` into the index and return each row's deduplication result against the updated index.

        Returns ``doc_id``, ``identity``, ``text_sha256``, ``keep_id`` (the largest id with an equal text),
        ``group_size`` and ``kept``. Null text is treated as empty. A row with a null id is kept only if its text
        has no non-null id. Duplicate rows are all counted and get the same result. Extra columns are ignored.
        """
        texts_df = docs.selectExpr(
            f"{DOCUMENT_KEY_EXPR} AS identity", f"{folded('text')} AS text"
        )
        texts_df = with_columns(
            texts_df,
            key=self._key,
            bytes=f"bigint(octet_length(text)) + {_ENTRY_BYTES}",
        )
        keys_df = spool(
            texts_df.selectExpr(
                "identity", "key", "bytes", "sha2(text, 256) AS text_sha256"
            ),
            "text-keys",
        )

        directory = self.directory()
        affected_buckets = [
            row[0]
            for row in keys_df.selectExpr(directory.bucket_of("key"))
            .distinct()
            .collect()
        ]
        existing_df = self._read(
            {bucket: directory.writes[bucket] for bucket in affected_buckets}
        ).drop("link", "chain_length")
        self._split_overfull(
            directory,
            keys_df.select("key", "bytes").union(existing_df.select("key", "bytes")),
        )

        incoming_df = texts_df.selectExpr(
            "key", "text", "bytes", "identity.doc_id AS keep_id", "1L AS group_size"
        )
        new_writes = self._write_buckets(
            directory,
            self._thin_hot_keys(incoming_df, keys_df).unionByName(existing_df),
        )
        directory.writes.update(new_writes)
        self._folder.publish_text(
            f"directory/{len(self._versions()) + 1:08d}.json",
            json.dumps(directory.writes),
        )
        return _resolve_duplicates(keys_df, texts_df, self._read(new_writes))

    def _split_overfull(
        self, directory: BucketDirectory, entries_df: DataFrame
    ) -> None:
        """Split buckets until each fits or holds a single key. Only overfull buckets are collected to the driver."""
        key_sizes_df = spool(
            aggregate_by(entries_df, "key", bytes="max(bytes)"), "key-sizes"
        )
        while True:
            bucket_sizes_df = aggregate_by(
                key_sizes_df,
                f"{directory.bucket_of('key')} AS bucket",
                bytes="sum(bytes)",
                keys="count(1)",
            )
            overfull = bucket_sizes_df.filter(
                f"bytes > {self.bucket_bytes} AND keys > 1 AND bucket < {1 << MAX_DEPTH}"
            ).collect()
            if not overfull:
                return
            for bucket, num_bytes, num_keys in overfull:
                # Keys are uniformly distributed, so the bucket size gives a lower bound on the number of splits.
                min_splits = min(
                    (num_bytes - 1) // self.bucket_bytes, num_keys - 1
                ).bit_length()
                directory.split(
                    bucket, min(min_splits, MAX_DEPTH + 1 - bucket.bit_length())
                )

    def _thin_hot_keys(self, incoming_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Pre-aggregate hot keys map-side, so duplicates that would overflow a bucket are not shuffled to one task."""
        duplicate_bytes_df = aggregate_by(
            keys_df, "key", surplus="sum(bytes) - max(bytes)"
        )
        hot_keys_df = materialise_distinct_keys(
            duplicate_bytes_df.filter(f"surplus > {self.bucket_bytes}").select("key")
        )
        if hot_keys_df.isEmpty():
            return incoming_df
        hot_df, cold_df = (
            lookup_join(incoming_df, hot_keys_df, "key", how)
            for how in ("left_semi", "left_anti")
        )
        return cold_df.unionByName(_merge_entries(hot_df, "key"))

    def _write_buckets(
        self, directory: BucketDirectory, entries_df: DataFrame
    ) -> dict[int, str]:
        """Repartition entries by bucket, merge equal texts, chain hash collisions and write the buckets."""
        partitioned_df = repartition_round_robin(
            with_columns(entries_df, bucket=directory.bucket_of("key")),
            "bucket",
            len(directory.writes),
        )
        chained_df = with_columns(
            _merge_entries(partitioned_df, "bucket", "key"),
            link="row_number() OVER (PARTITION BY bucket, key ORDER BY text) - 1",
            chain_length="count(1) OVER (PARTITION BY bucket, key)",
        )
        write_dir = f"write=w{uuid4().hex}"
        chained_df.write.option("compression", "zstd").partitionBy("bucket").parquet(
            f"{self._folder.path}/{write_dir}"
        )
        name_parts = (name.partition("=") for name in self._folder.list(write_dir))
        return {
            int(bucket): write_dir
            for column, _, bucket in name_parts
            if column == "bucket"
        }

    def _read(self, writes: dict[int, str | None]) -> DataFrame:
        empty_df = create_literal_df(self.spark, [], _ENTRY_COLUMNS)
        paths = [
            f"{self._folder.path}/{write_dir}/bucket={bucket}"
            for bucket, write_dir in writes.items()
            if write_dir
        ]
        return (
            self.spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )

    def _versions(self) -> list[str]:
        names = (
            self._folder.list("directory") if self._folder.exists("directory") else []
        )
        return [name for name in names if name.endswith(".json")]


def _merge_entries(entries_df: DataFrame, *keys: str) -> DataFrame:
    """Merge entries with byte-identical texts, keeping the largest id and summing the group sizes."""
    return aggregate_by(
        entries_df,
        [*keys, "bytes", "text"],
        keep_id="max(keep_id)",
        group_size="sum(group_size)",
    )


def _resolve_duplicates(
    keys_df: DataFrame, texts_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Join each document to its index entry and flag whether it is kept.

    A single-entry chain means the write found no collision for that key, so the hash alone is a safe join key.
    Only documents with colliding keys are re-read and joined on the full text.
    """
    result_columns = ["keep_id", "group_size"]
    matched_df = lookup_join(
        keys_df.drop("bytes"),
        entries_df.filter("chain_length = 1").select("key", *result_columns),
        "key",
        "inner",
    )
    collisions_df = entries_df.filter("chain_length > 1")
    if not collisions_df.isEmpty():
        colliding_texts_df = lookup_join(
            texts_df,
            materialise_distinct_keys(collisions_df.select("key")),
            "key",
            "left_semi",
        )
        resolved_df = lookup_join(
            colliding_texts_df,
            collisions_df.select("key", "text", *result_columns),
            ["key", "text"],
            "inner",
        )
        matched_df = matched_df.unionByName(
            resolved_df.selectExpr(
                "identity", "key", "sha2(text, 256) AS text_sha256", *result_columns
            )
        )
    return with_columns(
        matched_df.select(
            "identity.doc_id", "identity", "text_sha256", *result_columns
        ),
        kept="doc_id <=> keep_id",
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the result of :meth:`TextIndex.add` for a single corpus, using a temporary index."""
    spark = docs.sparkSession
    with temporary_folder(spark, "text-index") as index_dir:
        result_df = spool(TextIndex(spark, index_dir).add(docs), "copies")
    release_shuffle_files(spark)
    return result_df


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the largest id and preserving all columns."""
    return select_documents(
        docs, find_exact_duplicates(docs).filter("kept").select("identity").distinct()
    )
