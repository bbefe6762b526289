"""Read the raw extracts of the operational database."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from starmart.errors import JobPreconditionError, SchemaMismatchError
from starmart.functions.sql import to_ddl, literal
from starmart.operators.rows import get_latest_rows
from starmart.operators.skew import materialise_distinct_keys
from starmart.operators.sparse import latest_in_place, filter_by_keys
from starmart.session import run_concurrently
from starmart.sources import absent_columns
from starmart.sources.files import Folder
from starmart.sources.operational import (
    EXTRACT_DATE,
    NIGHTLY_TABLES,
    ORDER_CHILD_TABLES,
    SOURCE_TABLES,
)
from starmart.sources.stored import StoredTable

# Spark's error message already includes the file, the column and both types.
_TYPE_MISMATCH_PATTERN = re.compile(
    r"PARQUET_COLUMN_DATA_TYPE_MISMATCH\] (.*?) SQLSTATE"
)


class Extracts:
    """Reader for a folder with one Parquet file or folder per table, named ``<table>.parquet``.

    ``as_of`` excludes rows extracted after that date, reproducing what a run on that date would have read.
    ``after`` includes only rows extracted after that date.

    The folder may also be a snapshot from :func:`starmart.plans.maintenance.take_snapshot`. A snapshot
    contains only the latest rows, so reading it avoids the deduplication shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date | None = None,
        after: date | None = None,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.as_of = as_of
        self.after = after
        self._files = Folder(spark, folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """Read all rows in the date range with the declared schema, including duplicates and superseded rows."""
        if self._snapshot(name):
            raise JobPreconditionError(
                f"{self.folder} is a snapshot, but this job needs the past extracts of {name}"
            )
        return self._extracted(name)

    def latest(self, name: str) -> DataFrame:
        """Return the current state of a table: the latest row per ID within the date range."""
        if snapshot := self._snapshot(name):
            return snapshot.read()
        df = self._extracted(name)
        return (
            get_latest_rows(df, SOURCE_TABLES[name].id, EXTRACT_DATE)
            if name in NIGHTLY_TABLES
            else df
        )

    def latest_in_place(self, name: str) -> DataFrame:
        """Return the same rows as :meth:`latest` with far less shuffling. Duplicate IDs are computed eagerly."""
        if name not in NIGHTLY_TABLES or self._snapshot(name):
            return self.latest(name)
        return latest_in_place(
            self._extracted(name), SOURCE_TABLES[name].id, EXTRACT_DATE
        )

    def any_rows(self, name: str) -> DataFrame:
        """Return the latest rows without a shuffle. Duplicates and superseded rows may also be included."""
        return self.latest(name) if self._snapshot(name) else self.raw(name)

    def history(self, name: str) -> DataFrame:
        """Return the full history, deduplicated to one row per ID and extract date."""
        return get_latest_rows(
            self.raw(name), [SOURCE_TABLES[name].id, EXTRACT_DATE], EXTRACT_DATE
        )

    def ids(self, name: str) -> DataFrame:
        """Return the distinct IDs of a table, which is cheaper than computing its latest rows."""
        if name not in NIGHTLY_TABLES or self._snapshot(name):
            return self.latest(name).selectExpr(SOURCE_TABLES[name].id)
        return self._extracted(name).selectExpr(SOURCE_TABLES[name].id).distinct()

    def order_lines(self) -> DataFrame:
        """Return every current or historical (``order_id``, ``order_item_id``) pair, possibly with duplicates."""
        return self.any_rows("order_item").select("order_id", "order_item_id")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's folder as a file stream. A file that is missing a declared column fails its micro-batch."""
        if not self._files.is_folder(f"{name}.parquet"):
            raise JobPreconditionError(
                f"{self.path(name)} must be a folder in which files arrive"
            )
        reader = self.spark.readStream.schema(
            absent_columns.build_sentinel_schema(SOURCE_TABLES[name])
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return absent_columns.enforce_schema(
            reader.parquet(self.path(name)), SOURCE_TABLES[name]
        )

    def verify(self, names: Iterable[str] = SOURCE_TABLES) -> None:
        """Raise if any file has a type mismatch or a missing column, which Spark would silently read as nulls."""
        errors_per_table = run_concurrently(
            self.spark, *(partial(self._mismatches, name) for name in names)
        )
        if errors := [
            error for table_errors in errors_per_table for error in table_errors
        ]:
            raise SchemaMismatchError(f"in {self.folder}: " + "; ".join(errors))

    def _extracted(self, name: str) -> DataFrame:
        df = self.spark.read.schema(to_ddl(SOURCE_TABLES[name].types)).parquet(
            self.path(name)
        )
        if self.as_of and name in NIGHTLY_TABLES:
            df = df.filter(f"{EXTRACT_DATE} <= {literal(self.as_of)}")
        if self.after and name in NIGHTLY_TABLES:
            df = df.filter(f"{EXTRACT_DATE} > {literal(self.after)}")
        return df

    def _snapshot(self, name: str) -> StoredTable | None:
        if self._files.exists(f"{name}.parquet"):
            return None
        table = StoredTable(self.spark, self.folder, name)
        if not table.version.number:
            raise FileNotFoundError(f"there is no {self.path(name)}")
        if self.as_of or self.after:
            raise JobPreconditionError(
                f"{self.folder} is a snapshot, which can't show {name} as of another day"
            )
        return table

    def _mismatches(self, name: str) -> list[str]:
        """Return a table's schema mismatches. Checks every file, since Spark infers the schema from only one."""
        table = SOURCE_TABLES[name]
        df = (
            self.latest(name)
            if self._snapshot(name)
            else self.spark.read.parquet(self.path(name))
        )
        actual_types = dict(df.dtypes)
        errors = [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in table.types.items()
            if actual_types.get(column) != expected_type
        ]
        if not self._files.is_folder(f"{name}.parquet"):
            return errors
        try:
            sentinel_df = self.spark.read.schema(
                absent_columns.build_sentinel_schema(table)
            ).parquet(self.path(name))
            return errors + absent_columns.find_missing_column_errors(
                sentinel_df, table
            )
        except (Py4JJavaError, PySparkException) as exc:
            if mismatch := _TYPE_MISMATCH_PATTERN.search(str(exc)):
                return [*errors, mismatch[1]]
            raise


class OrderExtracts(Extracts):
    """Extracts whose latest rows are limited to the given distinct ``order_ids`` and all of their child rows."""

    def __init__(self, extracts: Extracts, order_ids: DataFrame):
        super().__init__(extracts.spark, extracts.folder, extracts.as_of)
        self.order_ids = order_ids

        def find_child_keys(name: str) -> DataFrame:
            df = filter_by_keys(self.raw(name), order_ids)
            return materialise_distinct_keys(
                df.select("order_id", SOURCE_TABLES[name].id)
            )

        child_keys = run_concurrently(
            self.spark, *(partial(find_child_keys, name) for name in ORDER_CHILD_TABLES)
        )
        self._wanted = {
            "customer_order": order_ids,
            **dict(zip(ORDER_CHILD_TABLES, child_keys)),
        }

    def order_lines(self) -> DataFrame:
        return self._wanted["order_item"]

    def latest_in_place(self, name: str) -> DataFrame:
        return self.latest(name)

    def latest(self, name: str) -> DataFrame:
        """Filter by key, then return the latest rows. A row reassigned to another order has its new ``order_id``."""
        if name not in self._wanted:
            return super().latest(name)
        key = SOURCE_TABLES[name].id
        return get_latest_rows(
            filter_by_keys(self.raw(name), self._wanted[name].select(key)),
            key,
            EXTRACT_DATE,
        )
