"""Source reconciliation reports: source versus staged rows, payments versus orders, and changes between extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.money import MONEY, total, to_wide_money
from starmart.functions.sql import case_when_label
from starmart.functions.text import code, concat_true_labels
from starmart.operators.merge import has_changes, join_old_and_new
from starmart.operators.rows import (
    count_rows,
    with_columns,
    create_literal_df,
    join_metrics,
    aggregate_by,
)
from starmart.plans.dimensions import FEEDS
from starmart.plans.schedule import CALENDAR_START, FIRST_RUN_DATE
from starmart.plans.staging import midnight_literal
from starmart.sources.extracts import Extracts
from starmart.sources.operational import CUSTOMER_ORDER, EXTRACT_DATE


def staging_yield(
    spark: SparkSession, source_dir: str, run_day: date = FIRST_RUN_DATE
) -> DataFrame:
    """Compare a run's source and staged ID counts per dimension. Skipped rows do not produce reject records."""
    extracts = Extracts(spark, source_dir, run_day)
    source_counts = count_rows(
        {feed.name: extracts.ids(feed.source) for feed in FEEDS},
        "source_name",
        "seen_rows",
    )
    staged_counts = count_rows(
        {feed.name: feed.staged(extracts) for feed in FEEDS},
        "source_name",
        "staged_rows",
    )
    return with_columns(
        join_metrics("source_name", source_counts, staged_counts),
        skipped_rows="seen_rows - staged_rows",
    )


def reconcile_line_counts(
    spark: SparkSession, source_dir: str, run_day: date = FIRST_RUN_DATE
) -> DataFrame:
    """Count order lines by staging outcome: the first matching exclusion reason, or STAGED if none applies."""
    extracts = Extracts(spark, source_dir, run_day)
    line_exclusions = {
        "BAD_QUANTITY": "quantity <= 0",
        "NEGATIVE_PRICE": "unit_price < 0",
    }
    order_exclusions = {
        "NO_ORDER": "order_datetime IS NULL",
        "BEFORE_CALENDAR": f"order_datetime < {midnight_literal(CALENDAR_START)}",
        "FUTURE_ORDER_DATE": f"order_datetime > {midnight_literal(run_day)}",
        "NO_PAYMENT": "is_paid IS NULL",
    }
    line_totals = aggregate_by(
        extracts.latest("order_item"),
        ["order_id", f"{case_when_label(line_exclusions)} AS line_fault"],
        lines="count(1)",
        amount="sum(subtotal)",
    )
    orders = extracts.latest("customer_order").selectExpr("order_id", "order_datetime")
    orders_with_payment = (
        extracts.latest("payment")
        .selectExpr("order_id")
        .distinct()
        .selectExpr("order_id", "true AS is_paid")
    )
    line_outcomes = (
        line_totals.join(orders, "order_id", "left")
        .join(orders_with_payment, "order_id", "left")
        .selectExpr(
            f"coalesce(line_fault, {case_when_label(order_exclusions, 'STAGED')}) AS outcome",
            "lines",
            "amount",
        )
    )
    outcome_names = (*line_exclusions, *order_exclusions, "STAGED")
    all_outcomes = create_literal_df(
        spark, [[name] for name in outcome_names], {"outcome": "string"}
    )
    return aggregate_by(
        line_outcomes.unionByName(all_outcomes, allowMissingColumns=True),
        "outcome",
        line_count="coalesce(sum(lines), 0)",
        orders="count(lines)",
        subtotal=total("amount"),
    )


def reconcile_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose successful payments do not add up to the amount due, such as double charges."""
    extracts = Extracts(spark, source_dir)
    successful_payments = extracts.latest("payment").filter(
        f"{code('payment_status')} = 'SUCCESS'"
    )
    payment_totals = aggregate_by(
        successful_payments,
        "order_id",
        payments="count(1)",
        amount="sum(payment_amount)",
    )
    orders = extracts.latest("customer_order").join(payment_totals, "order_id", "left")
    order_balances = orders.selectExpr(
        "order_id",
        "coalesce(payments, 0) AS successful_payments",
        f"{to_wide_money('coalesce(amount, 0)')} AS collected",
        f"CAST(if(payment_status = 'PAID', total_amount, 0) AS {MONEY}) AS due",
        "payment_status",
    )
    mismatch_conditions = {
        "UNEXPECTED": "payment_status <> 'PAID'",
        "MISSING": "successful_payments = 0",
        "OVERPAID": "collected > due",
    }
    mismatches = order_balances.filter("collected <> due").selectExpr(
        "*", f"{case_when_label(mismatch_conditions, 'UNDERPAID')} AS finding"
    )
    return mismatches.drop("payment_status")


def order_changes(
    spark: SparkSession, source_dir: str, since: date = FIRST_RUN_DATE
) -> DataFrame:
    """Return orders inserted or updated relative to the state as of ``since``, with the columns that changed.

    Only re-extracted orders can have changed, so the new side of the join reads only the later extracts.
    """
    old_orders = Extracts(spark, source_dir, as_of=since).latest("customer_order")
    new_orders = Extracts(spark, source_dir, after=since).latest("customer_order")
    tracked_columns = [
        column
        for column in CUSTOMER_ORDER.columns
        if column not in ("order_id", EXTRACT_DATE)
    ]
    changes = join_old_and_new(old_orders, new_orders, "order_id", "right").filter(
        f"in_old IS NULL OR {has_changes(tracked_columns)}"
    )
    changed_columns_expr = concat_true_labels(
        {column: has_changes([column]) for column in tracked_columns}
    )
    return changes.selectExpr(
        "new.order_id",
        "if(in_old, 'CHANGED', 'NEW') AS change_type",
        f"if(in_old, {changed_columns_expr}, NULL) AS changed_columns",
        f"{to_wide_money('new.total_amount - coalesce(old.total_amount, 0)')} AS total_change",
    )
