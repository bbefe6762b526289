"""Data profiling reports for the operational source: row counts, date ranges, value distributions and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import DAY, format_period
from starmart.functions.money import total
from starmart.functions.sql import literal, inline_structs, struct
from starmart.functions.text import code, pad_integer
from starmart.operators.numbering import top_n_rows
from starmart.operators.rows import count_rows, with_columns, aggregate_by, union_all
from starmart.plans.order_rules import IS_REDEMPTION
from starmart.sources.extracts import Extracts
from starmart.sources.operational import SOURCE_TABLES

DATE_COLUMNS = {
    "Member Registration": ("member_account", "registration_date"),
    "Customer Order Dates": ("customer_order", "order_datetime"),
    "Group Order Dates": ("group_order", "created_datetime"),
    "Delivery Dates": ("delivery", "delivered_datetime"),
    "Payment Dates": ("payment", "payment_datetime"),
    "Voucher Expiry Range": ("voucher", "expiry_date"),
}

CODE_COLUMNS = {
    "customer_order": ("order_status", "order_type"),
    "payment": ("payment_method",),
    "member_account": ("member_type",),
    "group_order": ("group_status",),
}


def summary_line_expr(table_name_expr: str, count: str) -> str:
    """Build a SQL expression that formats a table name and row count as one fixed-width line."""
    return f"rpad({table_name_expr}, 30) || ' | ' || {pad_integer(count, 8)}"


def _with_child_count(
    parent_df: DataFrame, child_df: DataFrame, join_key: str, count: str
) -> DataFrame:
    """Add each parent's child row count. Children are aggregated before the join so a hot key joins as one row."""
    joined_df = parent_df.join(
        aggregate_by(child_df, join_key, **{count: "count(1)"}), join_key, "left"
    )
    return with_columns(joined_df, **{count: f"coalesce({count}, 0)"})


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the current rows in each of the twelve source tables."""
    extracts = Extracts(spark, source_dir)
    counts = count_rows(
        {name.upper(): extracts.ids(name) for name in sorted(SOURCE_TABLES)},
        "table_name",
        "row_count",
    )
    return with_columns(counts, summary=summary_line_expr("table_name", "row_count"))


def date_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the earliest and latest date in each of the main date columns."""
    extracts = Extracts(spark, source_dir)
    return union_all(
        extracts.latest(table).selectExpr(
            f"{literal(metric)} AS metric",
            f"{format_period(f'min({column})', DAY)} AS earliest",
            f"{format_period(f'max({column})', DAY)} AS latest",
        )
        for metric, (table, column) in DATE_COLUMNS.items()
    )


def orders_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders per calendar year."""
    orders = Extracts(spark, source_dir).latest("customer_order")
    return aggregate_by(
        orders, "year(order_datetime) AS order_year", order_count="count(1)"
    ).orderBy("order_year")


def source_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each status, type and method value. Values are not normalised, so inconsistent variants stay visible."""
    extracts = Extracts(spark, source_dir)

    def unpivot_code_columns(table: str) -> DataFrame:
        value_structs = (
            struct(column_name=literal(column), column_value=column)
            for column in CODE_COLUMNS[table]
        )
        return extracts.latest(table).selectExpr(inline_structs(value_structs))

    counts = aggregate_by(
        union_all(map(unpivot_code_columns, CODE_COLUMNS)),
        ["column_name", "column_value"],
        row_count="count(1)",
    )
    return counts.orderBy("column_name", F.desc("row_count"), "column_value")


def voucher_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise vouchers and redemptions per voucher type, including unused vouchers."""
    extracts = Extracts(spark, source_dir)
    redemptions = extracts.latest("customer_order").filter(IS_REDEMPTION)
    redemption_totals = aggregate_by(
        redemptions, "voucher_id", uses="count(1)", given="sum(discount_amount)"
    )
    return aggregate_by(
        extracts.latest("voucher").join(redemption_totals, "voucher_id", "left"),
        f"{code('voucher_type')} AS voucher_type",
        total_vouchers="count(1)",
        used_vouchers="count(uses)",
        times_redeemed="coalesce(sum(uses), 0)",
        discount_given=total("given"),
    )


def delivery_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count deliveries per company name, highest first, including companies with no deliveries."""
    extracts = Extracts(spark, source_dir)
    companies = extracts.latest("delivery_company")
    deliveries = extracts.latest("delivery")
    companies = _with_child_count(
        companies, deliveries, "delivery_company_id", "carried"
    )
    return aggregate_by(companies, "company_name", deliveries="sum(carried)").orderBy(
        F.desc("deliveries"), "company_name"
    )


def top_members(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` members by order count, breaking ties by lowest member ID."""
    extracts = Extracts(spark, source_dir)
    members = extracts.latest("member_account").selectExpr("member_id", "full_name")
    members = _with_child_count(
        members, extracts.latest("customer_order"), "member_id", "orders"
    )
    return top_n_rows(members, "orders", "member_id", count)


def top_restaurants(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` restaurant names by order count. Branches that share a name are combined."""
    extracts = Extracts(spark, source_dir)
    orders_by_branch = _with_child_count(
        extracts.latest("restaurant"),
        extracts.latest("customer_order"),
        "restaurant_id",
        "taken",
    )
    orders_by_name = aggregate_by(
        orders_by_branch, "restaurant_name", orders="sum(taken)"
    )
    return top_n_rows(orders_by_name, "orders", "restaurant_name", count).selectExpr(
        "place", "restaurant_name", "orders"
    )
