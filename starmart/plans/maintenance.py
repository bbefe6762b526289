"""Maintain snapshots of the operational tables: create them and erase member data from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.text import code
from starmart.operators.merge import delete_where
from starmart.operators.skew import materialise_distinct_keys, lookup_join
from starmart.session import run_concurrently
from starmart.sources.extracts import Extracts
from starmart.sources.operational import ORDER_CHILD_TABLES, SOURCE_TABLES
from starmart.sources.stored import StoredTable, store

IS_DEACTIVATED = f"{code('member_status')} = 'DEACTIVATED'"

MEMBER_CHILD_TABLES = ("member_address", "customer_order")
MEMBER_DATA_TABLES = ("member_account", *MEMBER_CHILD_TABLES, *ORDER_CHILD_TABLES)


def take_snapshot(
    spark: SparkSession,
    source_dir: str,
    snapshot_dir: str,
    table_names: Sequence[str] = tuple(SOURCE_TABLES),
) -> dict[str, DataFrame]:
    """Validate the extract schemas, then overwrite each table's snapshot with its latest rows."""
    extracts = Extracts(spark, source_dir)
    extracts.verify(table_names)
    snapshot_dfs = run_concurrently(
        spark,
        *(
            partial(store, extracts.latest(name), snapshot_dir, name)
            for name in table_names
        ),
    )
    return dict(zip(table_names, snapshot_dfs))


def erase_members(
    spark: SparkSession, snapshot_dir: str, condition: str = IS_DEACTIVATED
) -> dict[str, DataFrame]:
    """Delete the members that match ``condition`` from a snapshot, cascading to all their child rows.

    Child rows are deleted before their parents, so an interrupted run leaves no new orphans, and a rerun
    still finds the members and completes the deletion. Files of earlier versions stay on disk until
    retention removes them; see :func:`list_folders_to_purge`.
    """
    tables = {
        name: StoredTable(spark, snapshot_dir, name) for name in MEMBER_DATA_TABLES
    }
    accounts_table = tables["member_account"]
    member_ids_df = materialise_distinct_keys(
        accounts_table.read().filter(condition).selectExpr("member_id")
    )
    member_orders_df = lookup_join(
        tables["customer_order"].read(), member_ids_df, "member_id", "left_semi"
    )
    order_ids_df = materialise_distinct_keys(member_orders_df.selectExpr("order_id"))

    def delete_children(name: str, parent_keys_df: DataFrame) -> None:
        tables[name].replace(
            lookup_join(
                tables[name].read(), parent_keys_df, parent_keys_df.columns, "left_anti"
            )
        )

    for child_tables, parent_keys_df in (
        (ORDER_CHILD_TABLES, order_ids_df),
        (MEMBER_CHILD_TABLES, member_ids_df),
    ):
        run_concurrently(
            spark,
            *(partial(delete_children, name, parent_keys_df) for name in child_tables),
        )
    accounts_table.replace(delete_where(accounts_table.read(), condition))
    return {name: table.read() for name, table in tables.items()}


def list_folders_to_purge(spark: SparkSession, snapshot_dir: str) -> list[str]:
    """List the folders of earlier table versions, which must be deleted to complete an erasure."""
    return [
        path
        for name in MEMBER_DATA_TABLES
        for path in StoredTable(spark, snapshot_dir, name).unused_folders()
    ]
