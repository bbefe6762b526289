"""Read-only checks of a warehouse's internal consistency and its reconciliation with the source."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.money import total, to_wide_money
from starmart.functions.sql import literal, inline_structs, struct
from starmart.operators.bitmaps import count_distinct_ids
from starmart.operators.constraints import audit_constraints, orphan_count
from starmart.operators.merge import update_where
from starmart.operators.rows import count_rows, with_columns, aggregate_by, union_all
from starmart.operators.skew import lookup_join
from starmart.plans import star
from starmart.plans.dimensions import FEEDS, MENU_ITEMS, Feed
from starmart.plans.staging import get_order_headers, get_sale_lines
from starmart.plans.star import FACT_ORDER_SALES, Warehouse
from starmart.sources.extracts import Extracts
from starmart.tables import Table

_ORPHAN_CHECKS = {
    "ORPHAN_DATE": star.DIM_DATE,
    "ORPHAN_MEMBER": star.DIM_MEMBER,
    "ORPHAN_RESTAURANT": star.DIM_RESTAURANT,
    "ORPHAN_ITEM": star.DIM_MENU_ITEM,
}


def count_table_rows(
    warehouse: Warehouse, tables: Sequence[Table] = star.STAR_TABLES
) -> DataFrame:
    """Return the row count ``n`` of each table, with the upper-case table name in ``measure``."""
    return count_rows(
        {table.name.upper(): warehouse.read(table) for table in tables}, "measure", "n"
    )


def find_order_total_mismatches(extracts: Extracts, warehouse: Warehouse) -> DataFrame:
    """Return orders whose fact rows don't sum to the order total in the source."""
    fact = warehouse.read(FACT_ORDER_SALES)
    fact_totals = aggregate_by(
        fact, "order_id", fact_rows="count(1)", fact_total=total("total_amount")
    )
    source_totals = extracts.latest("customer_order").selectExpr(
        "order_id", "total_amount AS order_total"
    )
    mismatches = fact_totals.join(source_totals, "order_id").filter(
        "fact_total <> order_total"
    )
    return with_columns(
        mismatches, difference=to_wide_money("fact_total - order_total")
    )


def reconcile_fact_with_source(extracts: Extracts, warehouse: Warehouse) -> DataFrame:
    """Return the row count difference, including filtered-out lines, and the number of mismatched order totals."""
    signed_counts = union_all(
        [
            count_distinct_ids(
                extracts.any_rows("order_item"), "order_item_id", "lines"
            ),
            warehouse.read(FACT_ORDER_SALES).selectExpr("-count(1) AS lines"),
        ]
    )
    row_count_check = signed_counts.selectExpr(
        "'ROW_COUNT_MISMATCH' AS measure", "abs(sum(lines)) AS n"
    )
    order_total_check = count_rows(
        {"ORDER_TOTAL_MISMATCH": find_order_total_mismatches(extracts, warehouse)},
        "measure",
        "n",
    )
    return row_count_check.unionByName(order_total_check)


def count_scd2_versions(warehouse: Warehouse) -> DataFrame:
    """Return the version count ``n`` of each SCD Type 2 dimension by ``section`` (ACTIVE or EXPIRED)."""
    flags = {"ACTIVE": "Y", "EXPIRED": "N"}
    counts = [
        struct(section=literal(name), n=f"count_if(current_flag = '{flag}')")
        for name, flag in flags.items()
    ]
    return union_all(
        warehouse.read(table).selectExpr(
            f"{literal(table.name.upper())} AS subject", inline_structs(counts)
        )
        for table in (star.DIM_MEMBER, star.DIM_MENU_ITEM)
    )


def verify_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str, run_day: date
) -> DataFrame:
    """Report row counts, version counts, reconciliation and orphan keys for a warehouse last loaded on ``run_day``."""
    warehouse = Warehouse(spark, warehouse_dir).require()
    fact = warehouse.read(FACT_ORDER_SALES)
    orphan_counts = (
        orphan_count(
            fact, table.id, warehouse.read(table).selectExpr(table.id), in_place=True
        ).selectExpr(f"{literal(check_name)} AS measure", "violations AS n")
        for check_name, table in _ORPHAN_CHECKS.items()
    )
    checks = union_all(
        [
            reconcile_fact_with_source(Extracts(spark, source_dir, run_day), warehouse),
            *orphan_counts,
        ]
    )
    return union_all(
        [
            count_table_rows(warehouse).selectExpr(
                "'ROWS' AS section", "measure AS subject", "n"
            ),
            count_scd2_versions(warehouse),
            checks.selectExpr("'CHECK' AS section", "measure AS subject", "n"),
        ]
    )


def audit_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report violations of every declared constraint in the warehouse, including the audit tables."""
    warehouse = Warehouse(spark, warehouse_dir).require()
    return audit_constraints(
        spark, star.WAREHOUSE_TABLES, warehouse.read, in_place=True
    )


def find_unresolved_ids(
    extracts: Extracts, warehouse: Warehouse, run_day: date
) -> DataFrame:
    """Return natural keys in staged sales that are missing from the dimensions, with the affected lines and revenue.

    Five of the six keys are order-level, so lines are pre-aggregated per order before those keys are checked.
    """

    def nullify_resolved_ids(df: DataFrame, feed: Feed) -> DataFrame:
        surrogate_key = feed.dimension.key
        natural_key = feed.dimension.natural_key
        joined = lookup_join(
            df, feed.current_keys(warehouse), natural_key, spread_nulls_by="order_id"
        )
        return update_where(
            joined, f"{surrogate_key} IS NOT NULL", **{natural_key: "NULL"}
        ).drop(surrogate_key)

    lines = nullify_resolved_ids(get_sale_lines(extracts), MENU_ITEMS)
    lines = aggregate_by(
        lines, ["order_id", "item_id"], lines="count(1)", amount="sum(subtotal)"
    )
    order_feeds = [feed for feed in FEEDS if feed is not MENU_ITEMS]
    orders = reduce(
        nullify_resolved_ids, order_feeds, get_order_headers(extracts, run_day)
    )
    unpivot_expr = inline_structs(
        struct(dimension_name=literal(feed.name), missing_id=feed.dimension.natural_key)
        for feed in FEEDS
    )
    unpivoted = lookup_join(lines, orders, "order_id", "inner").selectExpr(
        "order_id", "lines", "amount", unpivot_expr
    )
    return aggregate_by(
        unpivoted.filter("missing_id IS NOT NULL"),
        ["dimension_name", "missing_id"],
        line_count="sum(lines)",
        orders="count(DISTINCT order_id)",
        subtotal=total("amount"),
    )
