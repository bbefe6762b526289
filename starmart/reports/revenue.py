"""Revenue reports by line size, location, category and month.

Sales are the order lines with a matching order, regardless of status or sign, and revenue is the exact sum
of their subtotals. Lines are pre-aggregated per order before the join to orders, which reduces the join
input and removes skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, format_period
from starmart.functions.money import total
from starmart.functions.sql import case_when
from starmart.functions.text import trim_to_null
from starmart.operators import series
from starmart.operators.numbering import top_n_per_group
from starmart.operators.reshape import (
    pivot,
    pivot_by_sums,
    pivot_columns,
    size_buckets,
    subtotals,
    unpivot,
)
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import lookup_join
from starmart.plans.schedule import FIRST_RUN_DATE
from starmart.plans.staging import build_order_sales
from starmart.session import run_concurrently
from starmart.sources.extracts import Extracts
from starmart.sources.scratch import checkpoint, scratch_folder
from starmart.sources.stored import store

# Order line size tiers, keyed by the number of tiers in the scheme. The first matching condition wins.
LINE_SIZE_TIERS = {
    3: {"Small": "subtotal < 100", "Medium": "subtotal <= 500", "Large": "true"},
    4: {
        "Small": "subtotal < 100",
        "Medium": "subtotal <= 500",
        "Extra Large": "subtotal > 1000",
        "Large": "true",
    },
}

QUARTERS = {"q1": "Q1", "q2": "Q2", "q3": "Q3", "q4": "Q4"}


def get_order_revenue(extracts: Extracts) -> DataFrame:
    """Return the orders that have at least one line, with their ``revenue``."""
    order_totals = aggregate_by(
        extracts.latest("order_item"), "order_id", revenue="sum(subtotal)"
    )
    return order_totals.join(extracts.latest("customer_order"), "order_id")


def _get_item_categories(extracts: Extracts) -> DataFrame:
    return extracts.latest("menu_item").selectExpr(
        "item_id",
        f"{trim_to_null('category_name')} AS category",
        f"{trim_to_null('item_name')} AS item_name",
    )


def _get_category_revenue(extracts: Extracts) -> DataFrame:
    """Return revenue per order and item ``category``. The category is null for unknown items."""
    lines = lookup_join(
        extracts.latest("order_item"), _get_item_categories(extracts), "item_id"
    )
    category_totals = aggregate_by(
        lines, ["order_id", "category"], revenue="sum(subtotal)"
    )
    return category_totals.join(extracts.latest("customer_order"), "order_id")


def _with_state(sales: DataFrame, extracts: Extracts) -> DataFrame:
    states = extracts.latest("member_address").selectExpr("address_id", "state")
    return lookup_join(sales, states, "address_id", spread_nulls_by="order_id")


def _with_quarter(sales: DataFrame) -> DataFrame:
    return with_columns(
        sales,
        order_year="year(order_datetime)",
        order_quarter="'Q' || string(quarter(order_datetime))",
    )


def _aggregate_by_month(sales: DataFrame, *keys: str, **aggregates: str) -> DataFrame:
    monthly = aggregate_by(
        sales, [*keys, f"{month_start('order_datetime')} AS order_month"], **aggregates
    )
    return with_columns(monthly, order_month=format_period("order_month"))


def line_size_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line count and revenue by size tier, for both the three-tier and four-tier schemes."""
    lines = Extracts(spark, source_dir).latest("order_item")
    return size_buckets(lines, "subtotal", LINE_SIZE_TIERS).toDF(
        "tiers", "line_size", "line_count", "revenue"
    )


def quarter_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by destination state, pivoted by quarter and summed across all years."""
    extracts = Extracts(spark, source_dir)
    sales = _with_quarter(_with_state(get_order_revenue(extracts), extracts))
    return pivot_by_sums(sales, "state", "order_quarter", QUARTERS, "revenue")


def quarter_unpivot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each member's yearly revenue pivoted by quarter, then read it back and unpivot to one row per quarter."""
    keys = ["member_id", "order_year"]
    sales = _with_quarter(get_order_revenue(Extracts(spark, source_dir)))
    pivoted = pivot_by_sums(sales, keys, "order_quarter", QUARTERS, "revenue")
    stored = store(
        pivoted,
        output_dir or scratch_folder(spark, "quarters"),
        "member_quarterly_revenue",
    )
    return unpivot(stored, keys, "order_quarter", QUARTERS, "revenue")


def category_pivot_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot restaurant revenue on the categories in the data, then unpivot it and check that the row count matches."""
    sales = with_columns(
        _get_category_revenue(Extracts(spark, source_dir)),
        category="coalesce(category, '(none)')",
    )
    aggregated = checkpoint(
        aggregate_by(sales, ["restaurant_id", "category"], revenue=total("revenue"))
    )
    columns = pivot_columns(aggregated, "category")
    pivoted = checkpoint(
        pivot(aggregated, "restaurant_id", "category", columns, "revenue")
    )
    unpivoted = (
        unpivot(pivoted, "restaurant_id", "category", columns, "revenue")
        if columns
        else aggregated
    )
    input_count, output_count = run_concurrently(
        spark, aggregated.count, unpivoted.count
    )
    if input_count != output_count:
        raise RuntimeError(
            f"{input_count} cells went into the crosstab, but {output_count} came back"
        )
    return unpivoted


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up revenue by state and category, with state subtotals, a grand total and display labels."""
    extracts = Extracts(spark, source_dir)
    aggregated = aggregate_by(
        _with_state(_get_category_revenue(extracts), extracts),
        ["state", "category"],
        amount="sum(revenue)",
    )
    grouping_sets = {
        "DETAIL": ["state", "category"],
        "SUBTOTAL": ["state"],
        "TOTAL": [],
    }
    category_labels = [
        ("row_level = 'DETAIL'", "coalesce(category, '(none)')"),
        ("row_level = 'SUBTOTAL'", "'(subtotal)'"),
    ]
    return subtotals(aggregated, grouping_sets, revenue=total("amount")).selectExpr(
        "row_level",
        "state",
        "category",
        "if(row_level = 'TOTAL', '(grand total)', coalesce(state, '(none)')) AS state_label",
        f"{case_when(category_labels)} AS category_label",
        "revenue",
    )


def revenue_grouping_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and distinct orders per restaurant and category, with restaurant subtotals but no grand total."""
    grouping_sets = {
        "DETAIL": ["restaurant_id", "category"],
        "SUBTOTAL": ["restaurant_id"],
    }
    extracts = Extracts(spark, source_dir)
    lines = lookup_join(
        extracts.latest("order_item"), _get_item_categories(extracts), "item_id"
    )
    sales = lookup_join(
        lines, extracts.latest("customer_order").drop("subtotal"), "order_id", "inner"
    )
    return subtotals(
        sales,
        grouping_sets,
        orders="count(DISTINCT order_id)",
        revenue=total("subtotal"),
    ).selectExpr(
        "restaurant_id",
        "row_level = 'SUBTOTAL' AS is_subtotal",
        "category",
        "orders",
        "revenue",
    )


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total revenue for each month that has sales."""
    return _aggregate_by_month(
        get_order_revenue(Extracts(spark, source_dir)), revenue=total("revenue")
    )


def above_average_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the months with above-average revenue, sorted by revenue descending."""
    return series.above_average(monthly_revenue(spark, source_dir), "revenue").orderBy(
        F.desc("revenue"), "order_month"
    )


def monthly_revenue_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue with the previous and next month's values and the percent change."""
    return series.period_change(
        monthly_revenue(spark, source_dir), "order_month", "revenue"
    ).orderBy("order_month")


def net_revenue_running_total(
    spark: SparkSession, source_dir: str, run_day: date = FIRST_RUN_DATE
) -> DataFrame:
    """Return monthly revenue after prorated discounts and delivery fees, with a running total."""
    lines = build_order_sales(Extracts(spark, source_dir, run_day), run_day).filter(
        "total_amount IS NOT NULL"
    )
    monthly = _aggregate_by_month(
        lines,
        gross_revenue=total("subtotal"),
        discount=total("discount_amount_prorated"),
        delivery_fee=total("delivery_fee_prorated"),
        net_revenue=total("total_amount"),
    )
    return series.running_total(monthly, "order_month", "net_revenue").orderBy(
        "order_month"
    )


def restaurant_moving_average(
    spark: SparkSession, source_dir: str, months: int = 3
) -> DataFrame:
    """Return each restaurant's monthly revenue with a trailing moving average that skips months without sales."""
    monthly = _aggregate_by_month(
        get_order_revenue(Extracts(spark, source_dir)),
        "restaurant_id",
        revenue=total("revenue"),
    )
    averaged = series.moving_average(
        monthly, "order_month", "revenue", months, by="restaurant_id"
    )
    return averaged.withColumnRenamed("periods_used", "months_used")


def top_item_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the highest-revenue menu item in each category, including ties."""
    extracts = Extracts(spark, source_dir)
    item_revenue = aggregate_by(
        extracts.latest("order_item"), "item_id", revenue=total("subtotal")
    )
    return top_n_per_group(
        _get_item_categories(extracts).join(item_revenue, "item_id"),
        "category",
        "revenue",
    )
