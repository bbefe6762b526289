"""Incremental dimension sync scenarios, where each run starts from the state the previous run wrote."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.sql import literal
from starmart.operators.numbering import keys_for_new_rows
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.scd import action_from_audit_dates
from starmart.plans import audit, dimensions, star
from starmart.plans.dimensions import (
    MEMBERS,
    MENU_ITEMS,
    Feed,
    backfill_history,
    extend_calendar,
    sync_dimensions,
)
from starmart.plans.restart_drill import run_until_stopped
from starmart.plans.schedule import FIRST_RUN_DATE, SECOND_RUN_DATE
from starmart.plans.star import Warehouse
from starmart.reports.star_sales import version_history
from starmart.sources.extracts import Extracts
from starmart.sources.scratch import scratch_folder
from starmart.sources.stored import StoredTable
from starmart.tables import Field, Table, id_field

RUN_DATES = (FIRST_RUN_DATE, SECOND_RUN_DATE)

# Staging views are session-scoped, so each caller must resolve its views before another thread replaces them.
_temp_view_lock = Lock()


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def build_synced_warehouse(
    spark: SparkSession,
    source_dir: str,
    feeds: Sequence[Feed],
    run_days: Sequence[date],
) -> Warehouse:
    """Create a scratch warehouse and sync ``feeds`` into it for each of ``run_days``."""
    warehouse = _create_scratch_warehouse(spark)
    for run_day in run_days:
        sync_dimensions(Extracts(spark, source_dir, run_day), warehouse, run_day, feeds)
    return warehouse


def _run_scd1_sync(
    spark: SparkSession, source_dir: str, feed: Feed, run_days: Sequence[date]
) -> DataFrame:
    warehouse = _create_scratch_warehouse(spark)
    dimension = feed.dimension
    for run_day in run_days:
        feed.sync(Extracts(spark, source_dir, run_day), warehouse, run_day)
    action_expr = f"{action_from_audit_dates(run_days[-1])} AS action"
    return warehouse.read(feed.table).selectExpr(
        dimension.natural_key, dimension.key, *dimension.attributes, action_expr
    )


def _run_scd2_sync(
    spark: SparkSession, source_dir: str, feed: Feed, run_days: Sequence[date]
) -> DataFrame:
    versions = build_synced_warehouse(spark, source_dir, [feed], run_days).read(
        feed.table
    )
    dimension = feed.dimension
    return versions.selectExpr(
        dimension.natural_key,
        "effective_date",
        dimension.key,
        *dimension.attributes,
        "expiry_date",
        "current_flag",
    )


def _reject_log(
    spark: SparkSession, source_dir: str, feed: Feed, run_days: Sequence[date]
) -> DataFrame:
    rejects = build_synced_warehouse(spark, source_dir, [feed], run_days).read(
        star.REJECTED_ROWS
    )
    return rejects.selectExpr(
        "rejected_date AS run_date",
        "source_row_ref",
        "validation_rule",
        "reject_reason",
        "raw_snapshot",
    )


def scd1_restaurant_merge(
    spark: SparkSession, source_dir: str, run_days: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Upsert the restaurant dimension and return it with the last run's ``action`` for each row."""
    return _run_scd1_sync(spark, source_dir, dimensions.RESTAURANTS, run_days)


def scd1_voucher_merge(
    spark: SparkSession, source_dir: str, run_days: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Upsert the voucher dimension and return it, including the no-voucher row, with the last run's ``action``."""
    return _run_scd1_sync(spark, source_dir, dimensions.VOUCHERS, run_days)


def scd1_delivery_company_merge(
    spark: SparkSession, source_dir: str, run_days: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Upsert the delivery company dimension and return it, including the pickup row, with the last run's ``action``."""
    return _run_scd1_sync(spark, source_dir, dimensions.DELIVERY_COMPANIES, run_days)


def scd1_payment_merge(
    spark: SparkSession, source_dir: str, run_days: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Upsert the payment dimension and return it with the last run's ``action`` for each row."""
    return _run_scd1_sync(spark, source_dir, dimensions.PAYMENTS, run_days)


def scd2_member_sync(
    spark: SparkSession, source_dir: str, run_days: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Sync the member dimension and return its full SCD2 history."""
    return _run_scd2_sync(spark, source_dir, MEMBERS, run_days)


def scd2_menu_item_sync(
    spark: SparkSession, source_dir: str, run_days: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Sync the menu item dimension and return its full SCD2 history."""
    return _run_scd2_sync(spark, source_dir, MENU_ITEMS, run_days)


def member_rejects(
    spark: SparkSession, source_dir: str, run_days: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Return the member records rejected by each run, with the validation rule, reason and raw snapshot."""
    return _reject_log(spark, source_dir, MEMBERS, run_days)


def menu_item_rejects(
    spark: SparkSession, source_dir: str, run_days: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Return the menu item records rejected by each run, with the validation rule, reason and raw snapshot."""
    return _reject_log(spark, source_dir, MENU_ITEMS, run_days)


def batch_audit(
    spark: SparkSession,
    source_dir: str,
    run_days: Sequence[date] = (*RUN_DATES, SECOND_RUN_DATE),
) -> DataFrame:
    """Return the batch control rows of both SCD2 syncs with daily totals. By default, the last run is a rerun."""
    warehouse = build_synced_warehouse(
        spark, source_dir, [MEMBERS, MENU_ITEMS], run_days
    )
    batches = warehouse.read(star.BATCH_CONTROL).join(
        audit.get_daily_load_totals(warehouse), ["run_date", "source_name"], "left"
    )
    return batches.selectExpr(
        "row_number() OVER (PARTITION BY source_name ORDER BY batch_id) AS run_no",
        "source_name",
        "batch_id",
        "run_date",
        "batch_status",
        "row_count",
        "valid_count",
        "rejected_count",
        "day_valid",
        "day_rejected",
    )


def failed_batch_audit(
    spark: SparkSession,
    source_dir: str,
    first_run_day: date = FIRST_RUN_DATE,
    run_day: date = SECOND_RUN_DATE,
) -> DataFrame:
    """Fail the second run right after batch registration, retry it, and return the control rows of both SCD2 syncs."""
    feeds = [MEMBERS, MENU_ITEMS]
    warehouse = build_synced_warehouse(spark, source_dir, feeds, [first_run_day])
    run_second_sync = partial(
        sync_dimensions,
        Extracts(spark, source_dir, run_day),
        run_day=run_day,
        feeds=feeds,
    )
    run_until_stopped(run_second_sync, warehouse, star.BATCH_CONTROL, once_stored=True)
    run_second_sync(warehouse)
    reject_counts = aggregate_by(
        warehouse.read(star.REJECTED_ROWS), "batch_id", rejects="count(1)"
    )
    batches = warehouse.read(star.BATCH_CONTROL).join(reject_counts, "batch_id", "left")
    # The control table records wall-clock timestamps. Report run dates instead to keep the result deterministic.
    return batches.selectExpr(
        "row_number() OVER (PARTITION BY source_name ORDER BY batch_id) AS run_no",
        "source_name",
        "batch_id",
        "batch_status",
        "run_date AS loaded_date",
        "if(processed_date IS NULL, NULL, run_date) AS processed_date",
        "row_count",
        "valid_count",
        "rejected_count",
        "coalesce(rejects, 0) AS logged_rejects",
    )


def stage_dimensions(
    spark: SparkSession, source_dir: str, run_day: date = FIRST_RUN_DATE
) -> DataFrame:
    """Register all six staging views, read them by name and union them, filling missing columns with nulls."""

    def read_view(view_name: str) -> DataFrame:
        id_col, *columns = spark.table(view_name).columns
        return spark.table(view_name).selectExpr(
            f"{literal(view_name)} AS view_name", f"{id_col} AS row_id", *columns
        )

    with _temp_view_lock:
        views = list(
            map(
                read_view, dimensions.register_staging_views(spark, source_dir, run_day)
            )
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), views)


def calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the default date dimension and extend it through the end of the latest order's year."""
    warehouse = _create_scratch_warehouse(spark)
    extend_calendar(warehouse)
    orders = Extracts(spark, source_dir).latest("customer_order")
    if latest_order_year := orders.selectExpr("year(max(order_datetime))").first()[0]:
        extend_calendar(warehouse, latest_order_year)
    return warehouse.read(star.DIM_DATE).selectExpr("full_date", "* EXCEPT (full_date)")


def member_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the member dimension as if it had been synced nightly since the first extract, and return its history."""
    warehouse = _create_scratch_warehouse(spark)
    backfill_history(Extracts(spark, source_dir), warehouse, MEMBERS)
    return version_history(warehouse, MEMBERS).selectExpr(
        "member_id",
        "version_no",
        *MEMBERS.dimension.attributes,
        "effective_date",
        "expiry_date",
        "current_flag",
    )


def menu_item_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the menu item dimension as if synced nightly, and return each version with its changed attributes."""
    warehouse = _create_scratch_warehouse(spark)
    backfill_history(Extracts(spark, source_dir), warehouse, MENU_ITEMS)
    versions = version_history(warehouse, MENU_ITEMS)
    return versions.selectExpr(
        "item_id", "version_no", "effective_date", "expiry_date", "changed_columns"
    )


def assign_surrogate_keys(
    spark: SparkSession, source_dir: str, first_run_day: date = FIRST_RUN_DATE
) -> DataFrame:
    """Assign dense surrogate keys to all payments in two loads, with the second continuing from the stored keys."""
    dimension = dimensions.PAYMENTS.dimension
    table_def = Table(
        "payment_keys",
        [
            id_field(dimension.natural_key),
            id_field(dimension.key),
            Field("load_no", "int"),
        ],
    )
    key_table = StoredTable(spark, scratch_folder(spark, "keys"), table_def)
    for load_no, as_of in enumerate((first_run_day, None), 1):
        source_ids = Extracts(spark, source_dir, as_of).ids("payment")
        new_keys = keys_for_new_rows(
            source_ids,
            key_table.read(),
            dimension.natural_key,
            dimension.key,
            dimension.first_key,
        )
        key_table.append(with_columns(new_keys, load_no=str(load_no)))
    return key_table.read()
