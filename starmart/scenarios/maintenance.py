"""Snapshots, source checks, merges, updates and deletes on stored copies of the operational tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.sql import literal
from starmart.operators.merge import UPDATED, merge, update_where
from starmart.operators.rows import (
    count_rows,
    with_columns,
    get_latest_rows,
    join_metrics,
    union_all,
)
from starmart.plans.maintenance import MEMBER_DATA_TABLES, erase_members, take_snapshot
from starmart.plans.schedule import FIRST_RUN_DATE
from starmart.plans.source_check import verify_source
from starmart.reports.profiling import summary_line_expr
from starmart.sources.extracts import Extracts
from starmart.sources.operational import EXTRACT_DATE, NIGHTLY_TABLES, SOURCE_TABLES
from starmart.sources.scratch import scratch_folder
from starmart.sources.stored import StoredTable

_LINE_KEY = ["order_id", "item_id"]


def source_snapshot(
    spark: SparkSession, source_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Snapshot each table's current state, and count its raw rows as duplicate, superseded or current."""
    snapshots = take_snapshot(
        spark, source_dir, snapshot_dir or scratch_folder(spark, "snapshot")
    )

    def count_raw_rows(name: str) -> DataFrame:
        distinct_expr = (
            f"count(DISTINCT {SOURCE_TABLES[name].id}, {EXTRACT_DATE})"
            if name in NIGHTLY_TABLES
            else "count(1)"
        )
        raw_df = Extracts(spark, source_dir).raw(name)
        return raw_df.selectExpr(
            f"{literal(name)} AS table_name",
            "count(1) AS raw_rows",
            f"{distinct_expr} AS distinct_rows",
        )

    current_counts_df = count_rows(snapshots, "table_name", "current_rows")
    return join_metrics(
        "table_name", union_all(map(count_raw_rows, snapshots)), current_counts_df
    ).selectExpr(
        "upper(table_name) AS table_name",
        "raw_rows",
        "raw_rows - distinct_rows AS repeated_rows",
        "distinct_rows - current_rows AS superseded_rows",
        "current_rows",
        f"{summary_line_expr('upper(table_name)', 'current_rows')} AS summary",
    )


def source_verification(
    spark: SparkSession, source_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Write all source profiling reports, and return the violation counts of the amount and key integrity checks."""
    return verify_source(
        spark, source_dir, report_dir or scratch_folder(spark, "reports")
    )["source_integrity"]


def purge_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete deactivated members from a snapshot of the six member data tables, and count rows before and after."""
    snapshot_dir = scratch_folder(spark, "snapshot")
    before_df = count_rows(
        take_snapshot(spark, source_dir, snapshot_dir, MEMBER_DATA_TABLES),
        "table_name",
        "rows_before",
    )
    after_df = count_rows(
        erase_members(spark, snapshot_dir), "table_name", "rows_after"
    )
    counts_df = join_metrics("table_name", before_df, after_df)
    return counts_df.selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS deleted_rows",
        "rows_after",
    )


def clear_pickup_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set ``address_id`` to NULL for pickup group orders in a stored copy, and flag the rows that changed."""
    table = StoredTable(spark, scratch_folder(spark, "snapshot"), "group_order")
    before_df = table.replace(Extracts(spark, source_dir).latest("group_order")).read()
    after_df = table.replace(
        update_where(before_df, "order_type = 'PICKUP'", address_id="NULL")
    ).read()
    joined_df = after_df.join(
        before_df.selectExpr("group_order_id", "address_id AS old_address_id"),
        "group_order_id",
    )
    return joined_df.selectExpr(
        "group_order_id",
        "order_type",
        "address_id",
        "NOT address_id <=> old_address_id AS changed",
    )


def _get_deduplicated_lines(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """Deduplicate order lines by order and item, keeping the one with the highest ``order_item_id``."""
    lines_df = get_latest_rows(
        Extracts(spark, source_dir, as_of).latest("order_item"),
        _LINE_KEY,
        "order_item_id",
    )
    return lines_df.selectExpr(*_LINE_KEY, "quantity", "unit_price", "subtotal")


def merge_insert_only(
    spark: SparkSession, source_dir: str, as_of: date = FIRST_RUN_DATE
) -> DataFrame:
    """Write the order lines as of ``as_of``, then insert new lines without updating existing ones."""
    table = StoredTable(spark, scratch_folder(spark, "lines"), "order_lines")
    table.replace(
        with_columns(
            _get_deduplicated_lines(spark, source_dir, as_of), inserted="false"
        )
    )
    return table.append_missing(
        with_columns(_get_deduplicated_lines(spark, source_dir), inserted="true"),
        _LINE_KEY,
    ).read()


def merge_update_only(
    spark: SparkSession, source_dir: str, as_of: date = FIRST_RUN_DATE
) -> DataFrame:
    """Write the order lines as of ``as_of``, then update their quantity and subtotal without inserting new ones."""
    table = StoredTable(spark, scratch_folder(spark, "lines"), "order_lines")
    target_df = table.replace(_get_deduplicated_lines(spark, source_dir, as_of)).read()
    updates_df = _get_deduplicated_lines(spark, source_dir)
    merged_df = merge(
        target_df,
        updates_df,
        _LINE_KEY,
        assign=["quantity", "subtotal"],
        insert=False,
        check_unique=False,
    )
    return table.replace(
        merged_df.selectExpr(*target_df.columns, f"action = '{UPDATED}' AS updated")
    ).read()
