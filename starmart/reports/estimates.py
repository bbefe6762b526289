"""Sketch-based approximations for dashboards where exact distinct counts and rankings are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import YEAR, month_start, format_period
from starmart.functions.money import to_wide_money
from starmart.functions.sql import array, literal, value_at
from starmart.operators.reshape import subtotals
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import lookup_join
from starmart.reports.segments import compute_member_spend
from starmart.sources.extracts import Extracts

# A theta sketch retains the 2^14 smallest hashes: exact up to that many members, with about 0.8% error above it.
SKETCH_SIZE_LOG2 = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def _approx_percentiles_expr(value_expr: str, percentiles: Sequence[int]) -> str:
    return f"approx_percentile({value_expr}, {array(literal(pct / 100) for pct in percentiles)}, {PERCENTILE_ACCURACY})"


def approx_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order counts and approximate distinct member counts per month, per year and overall.

    Yearly and overall estimates are unions of the monthly sketches, so orders are scanned only once. The
    estimate depends only on the set of members, not on row order.
    """
    orders = Extracts(spark, source_dir).latest("customer_order")
    monthly_sketches = aggregate_by(
        orders,
        f"{month_start('order_datetime')} AS start",
        placed="count(1)",
        members=f"theta_sketch_agg(member_id, {SKETCH_SIZE_LOG2})",
    )
    period_totals = subtotals(
        with_columns(
            monthly_sketches,
            month=format_period("start"),
            year=format_period("start", YEAR),
        ),
        {"MONTH": ["month"], "YEAR": ["year"], "ALL": []},
        orders="sum(placed)",
        active_members=f"theta_sketch_estimate(theta_union_agg(members, {SKETCH_SIZE_LOG2}))",
    )
    return period_totals.selectExpr(
        "row_level AS grain",
        "coalesce(month, year, 'ALL') AS period_label",
        "orders",
        "active_members",
    )


def approx_spend_cutoffs(
    spark: SparkSession,
    source_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Approximate member spend percentiles without ranking members. Each cutoff is an observed spend value."""
    member_spend = compute_member_spend(Extracts(spark, source_dir))
    spend_stats = aggregate_by(
        member_spend,
        member_count="count(1)",
        cents=_approx_percentiles_expr("bigint(total_spend * 100)", percentiles),
    )
    return spend_stats.selectExpr(
        "member_count", "posexplode(cents) AS (position, cent)"
    ).selectExpr(
        f"{value_at('position', percentiles)} AS pct",
        "member_count",
        f"{to_wide_money('cent * 0.01')} AS cutoff",
    )


def approx_delivery_times(
    spark: SparkSession, source_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Approximate percentiles of order-to-delivery time in seconds, per delivery company and year."""
    extracts = Extracts(spark, source_dir)
    deliveries = extracts.latest("delivery").filter("delivery_status = 'DELIVERED'")
    orders = extracts.latest("customer_order").selectExpr("order_id", "order_datetime")
    delivered_orders = lookup_join(
        deliveries, orders, "order_id", "inner", "delivered_datetime >= order_datetime"
    )
    duration_stats = aggregate_by(
        delivered_orders,
        ["delivery_company_id", "year(order_datetime) AS order_year"],
        deliveries="count(1)",
        seconds=_approx_percentiles_expr(
            "(delivered_datetime - order_datetime) div INTERVAL 1 SECOND", percentiles
        ),
    )
    percentile_columns = {
        f"p{pct}_seconds": f"seconds[{i}]" for i, pct in enumerate(percentiles)
    }
    return with_columns(duration_stats, **percentile_columns).drop("seconds")
