"""Scenarios that run end-to-end loads into a scratch warehouse and query the results."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.sql import literal
from starmart.operators.merge import UNCHANGED
from starmart.operators.rows import count_rows, join_metrics, aggregate_by
from starmart.operators.scd import action_from_audit_dates
from starmart.operators.skew import lookup_join
from starmart.plans import repair, star, verification
from starmart.plans.dimensions import FEEDS, MEMBERS, MENU_ITEMS
from starmart.plans.load import (
    LoadReport,
    run_backfill,
    run_incremental_load,
    run_initial_load,
)
from starmart.plans.restart_drill import run_until_stopped
from starmart.plans.schedule import FIRST_RUN_DATE, REPORT_DATE, SECOND_RUN_DATE
from starmart.plans.staging import MEASURES, midnight_literal
from starmart.plans.star import Warehouse
from starmart.plans.star_reports import write_star_reports
from starmart.reports import star_sales
from starmart.scenarios.dimensions import build_synced_warehouse
from starmart.sources.extracts import Extracts
from starmart.sources.scratch import scratch_folder

_ORDER_IDS = ("restaurant_id", "voucher_id", "delivery_company_id", "payment_id")

# Per dimension, the columns that resolve a fact row's surrogate key to natural keys and attributes.
_DIMENSION_COLUMNS = {
    "dim_date": ["full_date AS order_date"],
    "dim_voucher": ["voucher_id"],
    "dim_delivery_company": ["delivery_company_id"],
    "dim_restaurant": ["restaurant_id"],
    "dim_member": [
        "member_id",
        "effective_date AS member_effective_date",
        "member_type",
    ],
    "dim_menu_item": [
        "effective_date AS item_effective_date",
        "item_category",
        "super_deal",
    ],
    "dim_payment": ["payment_id"],
}

# Keys of the two largest dimensions that are shared by all lines of an order.
_HIGH_CARDINALITY_KEYS = ("member_key", "payment_key")


def query_fact(warehouse: Warehouse, *columns: str, where: str = "true") -> DataFrame:
    """Select ``columns`` from the fact rows matching ``where``, joining the dimensions that provide any of them.

    Members and payments are first joined to their distinct key pairs, so the wide fact rows are shuffled only once.
    """
    fact_df = warehouse.read(star.FACT_ORDER_SALES).filter(where)
    dimensions = {}
    for name, expressions in _DIMENSION_COLUMNS.items():
        key = star.WAREHOUSE_TABLES[name].id
        dimension_df = warehouse.read(name).selectExpr(key, *expressions)
        if set(dimension_df.columns) & set(columns):
            dimensions[key] = dimension_df
    if dimensions.keys() >= set(_HIGH_CARDINALITY_KEYS):
        key_pairs_df = fact_df.select(*_HIGH_CARDINALITY_KEYS).distinct()
        for key in _HIGH_CARDINALITY_KEYS:
            key_pairs_df = lookup_join(key_pairs_df, dimensions.pop(key), key)
        fact_df = lookup_join(fact_df, key_pairs_df, _HIGH_CARDINALITY_KEYS)
    for key, dimension_df in dimensions.items():
        fact_df = lookup_join(fact_df, dimension_df, key)
    return fact_df.selectExpr(*columns)


def run_loads(
    spark: SparkSession, source_dir: str, first_run: date, *later_runs: date
) -> LoadReport:
    """Run an initial load and any incremental loads into a new warehouse, and return the last load's report."""
    warehouse_dir = scratch_folder(spark, "warehouse")
    report = run_initial_load(spark, source_dir, warehouse_dir, first_run)
    for run_day in later_runs:
        report = run_incremental_load(spark, source_dir, warehouse_dir, run_day)
    return report


def initial_load(
    spark: SparkSession, source_dir: str, run_day: date = FIRST_RUN_DATE
) -> DataFrame:
    """Return table row counts, rejected row counts and reconciliation results after the initial load."""
    report = run_loads(spark, source_dir, run_day)
    report.log_day_totals()
    rejects_df = report.warehouse.read(star.REJECTED_ROWS)
    rejects_by_feed = {
        f"{feed.name}_REJECTED": rejects_df.filter(
            f"source_name = {literal(feed.name)}"
        )
        for feed in (MEMBERS, MENU_ITEMS)
    }
    return report.measures().unionByName(count_rows(rejects_by_feed, "measure", "n"))


def incremental_load(
    spark: SparkSession,
    source_dir: str,
    first_run: date = FIRST_RUN_DATE,
    run_day: date = SECOND_RUN_DATE,
) -> DataFrame:
    """Return table row counts and reconciliation results before and after an incremental load."""
    initial_report = run_initial_load(
        spark, source_dir, scratch_folder(spark, "warehouse"), first_run
    )
    before_df = initial_report.measures().toDF("measure", "n_before")
    after_df = run_incremental_load(
        spark, source_dir, initial_report.warehouse.folder, run_day
    ).measures()
    return join_metrics(
        "measure", before_df, after_df.toDF("measure", "n_after")
    ).filter("measure <> 'DIM_DATE'")


def load_restart(
    spark: SparkSession,
    source_dir: str,
    first_run: date = FIRST_RUN_DATE,
    run_day: date = SECOND_RUN_DATE,
) -> DataFrame:
    """Return the monthly fact summary of a load interrupted after the member write and during the fact write."""
    warehouse = run_initial_load(
        spark, source_dir, scratch_folder(spark, "warehouse"), first_run
    ).warehouse
    load_fn = partial(run_incremental_load, spark, source_dir, run_day=run_day)
    run_until_stopped(load_fn, warehouse, star.DIM_MEMBER, once_stored=True)
    run_until_stopped(load_fn, warehouse, star.FACT_ORDER_SALES, once_stored=False)
    return star_sales.monthly_fact_summary(load_fn(warehouse.folder).warehouse)


def fact_full_load(
    spark: SparkSession, source_dir: str, run_day: date = FIRST_RUN_DATE
) -> DataFrame:
    """Return the fact rows after a full load, with surrogate keys resolved to the order date and natural keys."""
    warehouse = run_loads(spark, source_dir, run_day).warehouse
    return query_fact(
        warehouse,
        "order_id",
        "item_id",
        "order_date",
        "member_id",
        *_ORDER_IDS,
        *MEASURES,
    )


def fact_merge(
    spark: SparkSession,
    source_dir: str,
    first_run: date = FIRST_RUN_DATE,
    run_day: date = SECOND_RUN_DATE,
) -> DataFrame:
    """Return the fact rows after a merge, with the merge ``action`` and the SCD2 versions they reference."""
    return query_fact(
        run_loads(spark, source_dir, first_run, run_day).warehouse,
        "order_id",
        "item_id",
        f"{action_from_audit_dates(run_day)} AS action",
        "order_date",
        "member_id",
        "member_effective_date",
        "item_effective_date",
        *_ORDER_IDS,
        *MEASURES,
    )


def changes_only_load(
    spark: SparkSession,
    source_dir: str,
    first_run: date = FIRST_RUN_DATE,
    run_day: date = SECOND_RUN_DATE,
) -> DataFrame:
    """Return the fact rows upserted by a load that stages only the orders changed since the previous load."""
    warehouse_dir = scratch_folder(spark, "warehouse")
    run_initial_load(spark, source_dir, warehouse_dir, first_run)
    warehouse = run_incremental_load(
        spark, source_dir, warehouse_dir, run_day, changes_only=True
    ).warehouse
    action_expr = f"{action_from_audit_dates(run_day)} AS action"
    columns = (
        "order_id",
        "item_id",
        action_expr,
        "order_date",
        "member_id",
        *_ORDER_IDS,
        *MEASURES,
    )
    return query_fact(
        warehouse,
        *columns,
        where=f"{action_from_audit_dates(run_day)} <> '{UNCHANGED}'",
    )


def repair_orders(
    spark: SparkSession,
    source_dir: str,
    first_run: date = FIRST_RUN_DATE,
    run_day: date = SECOND_RUN_DATE,
) -> DataFrame:
    """Repair orders placed before the initial load that are missing or differ in total, and return the fact rows."""
    warehouse = run_initial_load(
        spark, source_dir, scratch_folder(spark, "warehouse"), first_run
    ).warehouse
    totals_df = aggregate_by(
        warehouse.read(star.FACT_ORDER_SALES),
        "order_id",
        fact_total="sum(total_amount)",
    )
    orders_df = (
        Extracts(spark, source_dir, run_day)
        .latest("customer_order")
        .join(totals_df, "order_id", "left")
    )
    mismatched_df = orders_df.filter(
        f"order_datetime < {midnight_literal(first_run)} AND NOT fact_total <=> total_amount"
    )
    repair.repair_orders(
        spark, source_dir, warehouse.folder, run_day, mismatched_df.select("order_id")
    )
    action_expr = f"{action_from_audit_dates(run_day)} AS action"
    return query_fact(
        warehouse,
        "order_id",
        "item_id",
        action_expr,
        "order_date",
        "member_id",
        *_ORDER_IDS,
        *MEASURES,
    )


def warehouse_backfill(
    spark: SparkSession, source_dir: str, run_day: date = REPORT_DATE
) -> DataFrame:
    """Backfill the full history and return each sale with its member and item attributes as of the order date."""
    warehouse = run_backfill(
        spark, source_dir, scratch_folder(spark, "warehouse"), run_day
    ).warehouse
    member_columns = ("member_id", "member_effective_date", "member_type")
    item_columns = ("item_effective_date", "item_category", "super_deal")
    return query_fact(
        warehouse,
        "order_id",
        "item_id",
        "order_date",
        *member_columns,
        *item_columns,
        "total_amount",
    )


def quarantined_orders(
    spark: SparkSession, source_dir: str, run_day: date = FIRST_RUN_DATE
) -> DataFrame:
    """Return the orders quarantined by the initial load, with the reason, line count and subtotal."""
    return run_loads(spark, source_dir, run_day).warehouse.read(star.QUARANTINED_ORDERS)


def warehouse_verification(
    spark: SparkSession,
    source_dir: str,
    first_run: date = FIRST_RUN_DATE,
    run_day: date = SECOND_RUN_DATE,
) -> DataFrame:
    """Return row counts, version counts, reconciliation results and orphan key counts after two loads."""
    warehouse = run_loads(spark, source_dir, first_run, run_day).warehouse
    return verification.verify_warehouse(spark, source_dir, warehouse.folder, run_day)


def warehouse_constraint_audit(
    spark: SparkSession,
    source_dir: str,
    first_run: date = FIRST_RUN_DATE,
    run_day: date = SECOND_RUN_DATE,
) -> DataFrame:
    """Return the violations of each declared warehouse constraint after two loads."""
    return verification.audit_warehouse(
        spark, run_loads(spark, source_dir, first_run, run_day).warehouse.folder
    )


def reconcile_order_totals(
    spark: SparkSession,
    source_dir: str,
    first_run: date = FIRST_RUN_DATE,
    run_day: date = SECOND_RUN_DATE,
) -> DataFrame:
    """Return the orders whose fact rows don't sum to the source order total after two loads."""
    report = run_loads(spark, source_dir, first_run, run_day)
    return verification.find_order_total_mismatches(report.extracts, report.warehouse)


def star_sales_report(
    spark: SparkSession,
    source_dir: str,
    first_run: date = FIRST_RUN_DATE,
    run_day: date = SECOND_RUN_DATE,
) -> DataFrame:
    """Return net sales after two loads by year, weekend flag, member type, cuisine, item type and payment method."""
    return star_sales.net_sales(
        run_loads(spark, source_dir, first_run, run_day).warehouse
    )


def star_bi_reports(
    spark: SparkSession,
    source_dir: str,
    first_run: date = FIRST_RUN_DATE,
    run_day: date = SECOND_RUN_DATE,
) -> DataFrame:
    """Write the four standard warehouse reports after two loads, and return the monthly trend."""
    warehouse = run_loads(spark, source_dir, first_run, run_day).warehouse
    return write_star_reports(
        spark, warehouse.folder, scratch_folder(spark, "reports")
    )["monthly_trend"]


def fact_orphan_report(
    spark: SparkSession, source_dir: str, run_day: date = FIRST_RUN_DATE
) -> DataFrame:
    """Return the ids in staged sales that are missing from freshly synced dimensions, with the revenue affected."""
    warehouse = build_synced_warehouse(spark, source_dir, FEEDS, [run_day])
    return verification.find_unresolved_ids(
        Extracts(spark, source_dir, run_day), warehouse, run_day
    )
