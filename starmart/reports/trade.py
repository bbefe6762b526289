"""Reports on the general sales star schema.

All line items with a finite amount are included, without deduplication. An exact sum that overflows its
type raises an error.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, format_period
from starmart.functions.money import WIDE_MONEY, total, to_wide_money
from starmart.operators import series
from starmart.operators.numbering import ntile, rank_within_group, top_n_per_group
from starmart.operators.reshape import pivot, subtotals
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import lookup_join
from starmart.sources.trade import read_trade_table

# Spark treats NaN as greater than any number, so these predicates also filter out NaN.
_IS_FINITE = "abs(line_total) < double('Infinity')"
_IS_BELOW_A_TRILLION = "abs(line_total) < 1e12"


def _with_country(df: DataFrame, spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup_join(
        df, read_trade_table(spark, source_dir, "nation"), "country_key", "inner"
    )


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by customer country and product category, with every combination of subtotals."""
    lines, orders, customers, products = (
        read_trade_table(spark, source_dir, name)
        for name in ("lineitem", "orders", "customer", "part")
    )
    lines = lookup_join(lines.filter(_IS_FINITE), products, "product_key", "inner")
    lines = lookup_join(
        lines,
        lookup_join(orders, customers, "customer_key", "inner"),
        "order_key",
        "inner",
    )
    aggregated = aggregate_by(
        lines, ["country_key", "category"], lines="count(1)", amount="sum(line_total)"
    )
    grouping_sets = {
        "DETAIL": ["country", "category"],
        "COUNTRY": ["country"],
        "CATEGORY": ["category"],
        "TOTAL": [],
    }
    return subtotals(
        _with_country(aggregated, spark, source_dir),
        grouping_sets,
        line_count="sum(lines)",
        revenue="sum(amount)",
    )


def above_average_customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the countries whose revenue per purchasing customer exceeds the average across countries."""
    lines, orders, customers = (
        read_trade_table(spark, source_dir, name)
        for name in ("lineitem", "orders", "customer")
    )
    order_totals = aggregate_by(
        lines.filter(_IS_FINITE), "order_key", amount="sum(line_total)"
    ).join(orders, "order_key")
    customer_spend = aggregate_by(
        order_totals, "customer_key", spend="sum(amount)"
    ).join(customers, "customer_key")
    country_totals = aggregate_by(
        _with_country(customer_spend, spark, source_dir),
        "country",
        customers="count(1)",
        revenue="sum(spend)",
        revenue_per_customer="sum(spend) / count(1)",
    )
    with_average = with_columns(
        country_totals, overall_average="avg(revenue_per_customer) OVER ()"
    )
    return with_average.filter("revenue_per_customer > overall_average")


def _sum_sales_by_key(
    spark: SparkSession,
    source_dir: str,
    table: str,
    join_key: str,
    line_filter: str = _IS_FINITE,
) -> DataFrame:
    """Inner-join ``table`` to its line item totals. ``sold`` is the exact sum of the amounts, each rounded to cents."""
    lines = read_trade_table(spark, source_dir, "lineitem").filter(line_filter)
    overflow_error = "raise_error(concat('the line amount ', line_total, ' is too large to add up exactly'))"
    totals = aggregate_by(
        lines,
        join_key,
        sold=f"sum(coalesce(try_cast(line_total AS {WIDE_MONEY}), {overflow_error}))",
    )
    return totals.join(read_trade_table(spark, source_dir, table), join_key)


def country_quarter_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by customer country, pivoted by order quarter and summed across all years."""
    orders = _sum_sales_by_key(spark, source_dir, "orders", "order_key").filter(
        "order_time IS NOT NULL"
    )
    orders = lookup_join(
        orders, read_trade_table(spark, source_dir, "customer"), "customer_key", "inner"
    )
    sales = with_columns(
        _with_country(orders, spark, source_dir), quarter="quarter(order_time)"
    )
    return pivot(
        sales,
        "country",
        "quarter",
        {f"q{quarter}": quarter for quarter in (1, 2, 3, 4)},
        "sold",
    )


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue with its running total, percent change and three-month moving average."""
    orders = _sum_sales_by_key(spark, source_dir, "orders", "order_key").filter(
        "order_time IS NOT NULL"
    )
    monthly = aggregate_by(
        orders, f"{month_start('order_time')} AS month", revenue=total("sold")
    )
    for add_metric in (
        series.running_total,
        series.period_change,
        partial(series.moving_average, length=3),
    ):
        monthly = add_metric(monthly, "month", "revenue")
    return monthly.orderBy("month").selectExpr(
        f"{format_period('month')} AS order_month",
        "revenue",
        "running_total",
        "pct_change",
        "moving_average",
    )


def customer_spend_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each purchasing customer's country and exact spend quartile, where quartile 1 has the highest spend."""
    spend = aggregate_by(
        _sum_sales_by_key(spark, source_dir, "orders", "order_key"),
        "customer_key",
        total_spend=total("sold"),
    )
    customers = _with_country(
        spend.join(read_trade_table(spark, source_dir, "customer"), "customer_key"),
        spark,
        source_dir,
    )
    customers = customers.selectExpr(
        "customer_key", "customer_name", "country", "total_spend"
    )
    return ntile(
        customers, [F.desc("total_spend"), "customer_key"], 4, "spend_quartile"
    )


def top_product_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the highest-revenue product in each category, including ties."""
    products = _sum_sales_by_key(spark, source_dir, "part", "product_key")
    products = products.selectExpr(
        "product_key", "category", f"{to_wide_money('sold')} AS revenue"
    )
    return top_n_per_group(products, "category", "revenue")


def compute_seller_totals(
    spark: SparkSession, source_dir: str, line_filter: str = _IS_FINITE
) -> DataFrame:
    """Compute exact sales totals per country and seller name. Sellers sharing a name and country are combined."""
    sellers = _with_country(
        _sum_sales_by_key(spark, source_dir, "supplier", "seller_key", line_filter),
        spark,
        source_dir,
    )
    return aggregate_by(
        sellers,
        ["country", "seller_name"],
        total_sales="CAST(sum(sold) AS decimal(24,2))",
    )


def seller_rank_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each seller's rank, dense rank and row number by total sales within its country.

    Unlike the other reports, this one treats line amounts of a trillion or more in absolute value as invalid
    and filters them out.
    """
    sellers = compute_seller_totals(spark, source_dir, _IS_BELOW_A_TRILLION)
    ranked = rank_within_group(sellers, "country", "total_sales", "seller_name")
    return with_columns(
        ranked,
        **{
            rank_col: f"int({rank_col})" for rank_col in ("rnk", "dense_rnk", "row_num")
        },
    )


def top_seller_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the seller with the highest total sales in each country, including ties."""
    return top_n_per_group(
        compute_seller_totals(spark, source_dir), "country", "total_sales"
    )
