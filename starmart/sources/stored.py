"""Versioned Parquet tables with atomic writes.

Spark's overwrite mode deletes the old files first, so it can neither read the table it replaces nor
recover from an interrupted write. Here every write goes to a new folder and is committed by a small
numbered manifest that lists the folders in the table::

    dim_member/_versions/00000002.json
    dim_member/write=w3f9c.../part-00000....parquet

Files are never modified or deleted. A DataFrame is therefore a snapshot of the version it was read from,
and a lost task can be recomputed even after later commits. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.sql import Names, to_ddl
from starmart.operators.merge import apply_defaults, find_new_rows
from starmart.operators.rows import create_literal_df
from starmart.sources.files import Folder
from starmart.tables import Table

COMPRESSION = "zstd"

_WRITE = "write"

# A partition counts as fragmented above _SPARE_FILES files plus one file per _ROWS_PER_FILE rows.
_SPARE_FILES, _ROWS_PER_FILE = 4, 250_000


@dataclass(frozen=True)
class TableVersion:
    """Manifest of one table version. ``notes`` holds job metadata, committed atomically with the data."""

    number: int = 0
    types: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    notes: dict[str, object] = field(default_factory=dict)
    partition_by: str | None = None

    def folders_of(self, partitions: Collection[object]) -> list[str]:
        partition_names = {f"{self.partition_by}={value}" for value in partitions}
        return [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in partition_names
        ]


def _version_file(version_number: int) -> str:
    return f"_versions/{version_number:08d}.json"


class StoredTable:
    """A versioned Parquet table stored under ``folder``.

    If ``table`` is a definition, its schema and defaults are applied on write, and the table reads as empty
    before the first write. If it is only a name, the schema is taken from the written DataFrame.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Table | str):
        self.spark = spark
        self.declaration = table if isinstance(table, Table) else None
        self.name = table.name if self.declaration else table
        self._folder = Folder(spark, f"{folder}/{self.name}")
        self._known = TableVersion()
        self._last_read: tuple[list[str], DataFrame | None] = ([], None)

    @property
    def version(self) -> TableVersion:
        """The latest committed version, found by exponential search to avoid listing every manifest."""
        latest, step = self._known.number, 1
        while step:
            if self._folder.exists(_version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest > self._known.number:
            self._known = TableVersion(
                **json.loads(self._folder.read_text(_version_file(latest)))
            )
        return self._known

    @property
    def _partition_by(self) -> str | None:
        return (self.declaration or self.version).partition_by

    def create(self) -> None:
        """Create an empty table from its definition if it does not exist."""
        if not self.version.number:
            self._publish(
                TableVersion(1, self.declaration.types, partition_by=self._partition_by)
            )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a table version, by default the latest. Filters on the partition column prune partitions."""
        version = version or self.version
        types = self.declaration.types if self.declaration else version.types
        if not types:
            raise FileNotFoundError(f"there is no table at {self._folder.path}")
        if not version.folders:
            return create_literal_df(self.spark, [], types)
        # Listing many folders triggers a Spark job. Their files are immutable, so reuse the last DataFrame.
        cached_folders, df = self._last_read
        if cached_folders != version.folders:
            reader = self.spark.read.schema(to_ddl({**types, _WRITE: "string"})).option(
                "basePath", self._folder.path
            )
            df = reader.parquet(
                *(f"{self._folder.path}/{name}" for name in version.folders)
            ).drop(_WRITE)
            self._last_read = version.folders, df
        return df

    def read_partitions(self, partitions: Collection[object]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        version = self.version
        return self.read(replace(version, folders=version.folders_of(partitions)))

    def is_fragmented(self, partitions: Collection[object]) -> bool:
        """Return whether the partitions have enough small files that their next rewrite should compact them."""
        df = self.read_partitions(partitions)
        excess_files = len(df.inputFiles()) - _SPARE_FILES * len(partitions)
        return excess_files > 0 and excess_files * _ROWS_PER_FILE > df.count()

    def replace(self, rows: DataFrame, **notes: object) -> StoredTable:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._write(self._balanced(rows), self.version, [], notes)

    def append(self, rows: DataFrame, **notes: object) -> StoredTable:
        """Append ``rows`` without rewriting existing files."""
        base_version = self.version
        return self._write(
            self._balanced(rows), base_version, base_version.folders, notes
        )

    def append_missing(self, rows: DataFrame, key: Names) -> StoredTable:
        """Append only the rows whose key is not yet in the table, so that retries are idempotent."""
        return self.append(
            find_new_rows(rows, self.read(), key) if self.version.folders else rows
        )

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[object], **notes: object
    ) -> StoredTable:
        """Atomically drop the given partitions and append ``rows``, which may belong to any partition.

        The rows are not shuffled: each task writes one file per table partition it holds rows for.
        """
        base = self.version
        dropped = set(base.folders_of(partitions))
        return self._write(
            self._declared(rows),
            base,
            [name for name in base.folders if name not in dropped],
            notes,
        )

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and uncommitted writes. Delete them only while no job is running."""
        referenced = set(self.version.folders)
        write_dirs = [
            name for name in self._folder.list("") if name.startswith(f"{_WRITE}=")
        ]
        all_folders = [
            name
            for write_dir in write_dirs
            for name in self._data_folders(write_dir) or [write_dir]
        ]
        return [
            f"{self._folder.path}/{name}"
            for name in all_folders
            if name not in referenced
        ]

    def _declared(self, rows: DataFrame) -> DataFrame:
        return apply_defaults(rows, self.declaration) if self.declaration else rows

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Apply the schema and rebalance, which avoids small files but still splits large partitions across tasks."""
        rows = self._declared(rows)
        return (
            rows.hint("rebalance", self._partition_by) if self._partition_by else rows
        )

    def _write(
        self,
        rows: DataFrame,
        base: TableVersion,
        retained_folders: list[str],
        notes: dict[str, object],
    ) -> StoredTable:
        types = dict(rows.dtypes)
        if retained_folders and types != base.types:
            raise ValueError(
                f"{self.name} holds {base.types}, but the new rows have {types}"
            )
        write_dir = f"{_WRITE}=w{uuid4().hex}"
        rows.write.parquet(
            f"{self._folder.path}/{write_dir}",
            partitionBy=self._partition_by,
            compression=COMPRESSION,
        )
        folders = retained_folders + self._data_folders(write_dir)
        self._publish(
            TableVersion(
                base.number + 1,
                types,
                folders,
                {**base.notes, **notes},
                self._partition_by,
            )
        )
        return self

    def _data_folders(self, write_dir: str) -> list[str]:
        if column := self._partition_by:
            return [
                f"{write_dir}/{name}"
                for name in self._folder.list(write_dir)
                if name.startswith(f"{column}=")
            ]
        return [write_dir]

    def _publish(self, version: TableVersion) -> None:
        self._folder.publish_text(
            _version_file(version.number), json.dumps(asdict(version), indent=1)
        )
        self._known = version


def store(rows: DataFrame, folder: str, table: Table | str) -> DataFrame:
    """Create or overwrite a table with ``rows`` and read it back."""
    return StoredTable(rows.sparkSession, folder, table).replace(rows).read()
