"""Price and membership history reports, built from all extracts rather than only the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.money import total, to_wide_money
from starmart.functions.sql import is_in
from starmart.operators.history import join_as_of, build_versions_from_changes
from starmart.operators.merge import update_where
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import lookup_join, window_totals
from starmart.plans.dimensions import MENU_ITEMS
from starmart.sources.extracts import Extracts
from starmart.sources.operational import EXTRACT_DATE, MEMBER_TYPES


def _build_price_versions(extracts: Extracts) -> DataFrame:
    return build_versions_from_changes(
        extracts.raw("menu_item"), "item_id", EXTRACT_DATE, ["price"]
    )


def _build_membership_versions(extracts: Extracts) -> DataFrame:
    """Build SCD Type 2 versions of each member's type. Rows that are neither NORMAL nor VIP are ignored."""
    accounts = with_columns(
        extracts.raw("member_account"), member_type="trim(member_type)"
    )
    valid_accounts = accounts.filter(is_in("member_type", MEMBER_TYPES))
    return build_versions_from_changes(
        valid_accounts, "member_id", EXTRACT_DATE, ["member_type"]
    )


def _get_orders_with_date(extracts: Extracts, *columns: str) -> DataFrame:
    return extracts.latest("customer_order").selectExpr(
        "order_id", *columns, "date(order_datetime) AS order_date"
    )


def menu_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each item's price versions with their validity dates and the change from the previous price."""
    price_change_expr = to_wide_money(
        "price - lag(price) OVER (PARTITION BY item_id ORDER BY effective_date)"
    )
    versions = with_columns(
        _build_price_versions(Extracts(spark, source_dir)),
        price_change=price_change_expr,
    )
    backdated_start_expr = f"least(effective_date, {MENU_ITEMS.first_effective_date})"
    return update_where(
        versions, "version_no = 1", effective_date=backdated_start_expr
    ).selectExpr(
        "item_id",
        "version_no",
        "price",
        "price_change",
        "effective_date",
        "expiry_date",
        "current_flag",
    )


def line_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines whose unit price differs from the menu price as of the order date."""
    extracts = Extracts(spark, source_dir)
    order_lines = lookup_join(
        extracts.latest("order_item"),
        _get_orders_with_date(extracts),
        "order_id",
        "inner",
    )
    priced_lines = join_as_of(
        order_lines, _build_price_versions(extracts), "item_id", "order_date", "inner"
    )
    return priced_lines.filter("unit_price <> price").selectExpr(
        "order_item_id",
        "item_id",
        "order_date",
        "unit_price",
        "price AS menu_price",
        f"{to_wide_money('quantity * (unit_price - price)')} AS overcharge",
    )


def orders_as_of_member_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every order with the member's type as of the order date and their current type."""
    extracts = Extracts(spark, source_dir)
    versions = window_totals(
        _build_membership_versions(extracts),
        "member_id",
        type_now="max_by(member_type, version_no)",
    )
    return join_as_of(
        _get_orders_with_date(extracts, "member_id"),
        versions,
        "member_id",
        "order_date",
    ).selectExpr(
        "order_id",
        "member_id",
        "order_date",
        "version_no",
        "member_type AS type_then",
        "type_now",
    )


def vip_upgrade_effect(
    spark: SparkSession, source_dir: str, days: int = 90
) -> DataFrame:
    """Return each NORMAL-to-VIP upgrade with the member's order count and spend in the ``days`` before and after.

    Orders are pre-aggregated per member and day. The range join uses date buckets as wide as the full
    comparison window, so each upgrade joins to at most two buckets instead of the member's entire history.
    """
    extracts = Extracts(spark, source_dir)

    def bucket_expr(date_column: str, offset_days: int = 0) -> str:
        return f"floor((unix_date({date_column}) + {offset_days}) / {2 * days})"

    upgrades = _build_membership_versions(extracts).filter(
        "version_no > 1 AND member_type = 'VIP'"
    )
    explode_buckets_expr = f"explode(sequence({bucket_expr('effective_date', -days)}, {bucket_expr('effective_date', days - 1)})) AS block"
    upgrades = upgrades.selectExpr(
        "member_id", "effective_date AS upgrade_date", explode_buckets_expr
    )
    daily_totals = aggregate_by(
        _get_orders_with_date(extracts, "member_id", "total_amount"),
        ["member_id", "order_date"],
        orders="count(1)",
        spend="sum(total_amount)",
    )
    upgrade_activity = upgrades.join(
        with_columns(daily_totals, block=bucket_expr("order_date")),
        ["member_id", "block"],
        "left",
    )
    measures = {}
    for period, (start_offset, end_offset) in {
        "before": (-days, -1),
        "after": (0, days - 1),
    }.items():
        in_period = f"datediff(order_date, upgrade_date) BETWEEN {start_offset} AND {end_offset}"
        measures[f"orders_{period}"] = f"sum(if({in_period}, orders, 0))"
        measures[f"spend_{period}"] = total(f"if({in_period}, spend, NULL)")
    return aggregate_by(upgrade_activity, ["member_id", "upgrade_date"], **measures)
