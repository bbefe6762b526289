"""Staging transformations that clean and reshape source rows for the warehouse. Nothing here writes data.

Rows filtered out in staging are dropped silently. Invalid rows that need an audit record are passed through
and rejected by the validation rules in :mod:`starmart.plans.dimensions`.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.money import MONEY, WIDE_MONEY
from starmart.functions.sql import literal
from starmart.functions.text import code, trim_to_null
from starmart.operators.allocation import prorate
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import ParentChildJoin, HotKeys, AggregateFn, hot_keys
from starmart.plans.schedule import CALENDAR_START, FIRST_RUN_DATE
from starmart.plans.star import UNKNOWN_KEY
from starmart.sources.extracts import Extracts

IS_SALE = "quantity > 0 AND unit_price >= 0"

# Maps each prorated line-level column to the order-level amount it is allocated from.
PRORATED_COLUMNS = {
    "discount_amount_prorated": "discount_amount",
    "delivery_fee_prorated": "delivery_fee",
}
MEASURES = ("quantity", "unit_price", "subtotal", *PRORATED_COLUMNS, "total_amount")


def clean_members(rows: DataFrame) -> DataFrame:
    """Normalize member fields without dropping any rows."""
    return with_columns(
        rows,
        full_name=trim_to_null("full_name"),
        email=f"lower({trim_to_null('email')})",
        member_type=trim_to_null("member_type"),
        member_status=code("member_status"),
    )


def clean_restaurants(rows: DataFrame) -> DataFrame:
    """Normalize restaurants, keeping those with a category, a name and a rating from 0 to 5."""
    return with_columns(
        rows.filter("category_name IS NOT NULL AND rating_avg BETWEEN 0 AND 5"),
        restaurant_name=trim_to_null("restaurant_name"),
        category=trim_to_null("category_name"),
        halal_status=code("halal_status"),
        rating="rating_avg",
        location_area=trim_to_null("location_area"),
    ).filter("restaurant_name IS NOT NULL")


def clean_menu_items(rows: DataFrame) -> DataFrame:
    """Normalize menu items, keeping those with a name and a category. Blank categories are rejected downstream."""
    return with_columns(
        rows.filter("category_name IS NOT NULL"),
        item_name=trim_to_null("item_name"),
        item_category=trim_to_null("category_name"),
        item_type=trim_to_null("item_type"),
        budget_meal=code("budget_meal_flag"),
        super_deal=code("super_deal_flag"),
    ).filter("item_name IS NOT NULL")


def _coalesce_zero(amount: str) -> str:
    return f"coalesce({amount}, CAST(0 AS {MONEY}))"


def clean_vouchers(rows: DataFrame) -> DataFrame:
    """Normalize vouchers, keeping those with a code and non-negative amounts. Null amounts default to 0."""
    return with_columns(
        rows,
        voucher_code=trim_to_null("voucher_code"),
        voucher_type=code("voucher_type"),
        discount_amount=_coalesce_zero("discount_amount"),
        minimum_order=_coalesce_zero("min_order_amount"),
    ).filter(
        f"voucher_id <> {UNKNOWN_KEY} AND voucher_code IS NOT NULL AND least(discount_amount, minimum_order) >= 0"
    )


def clean_delivery_companies(rows: DataFrame) -> DataFrame:
    """Normalize delivery companies, keeping those with a name and a non-negative fee. Null fees default to 0."""
    return with_columns(
        rows,
        company_name=trim_to_null("company_name"),
        base_fee=_coalesce_zero("base_fee"),
        service_status=code("service_status"),
    ).filter(
        f"delivery_company_id <> {UNKNOWN_KEY} AND company_name IS NOT NULL AND base_fee >= 0"
    )


def clean_payments(rows: DataFrame) -> DataFrame:
    """Normalize payments, keeping those with a payment id, an order id and a payment method."""
    normalized = with_columns(
        rows,
        payment_method=code("payment_method"),
        payment_status=code("payment_status"),
    )
    return normalized.dropna(subset=["payment_id", "order_id", "payment_method"])


def get_sale_lines(extracts: Extracts) -> DataFrame:
    """Return the latest order lines that are valid sales."""
    return filter_valid_lines(extracts.latest("order_item"))


def filter_valid_lines(rows: DataFrame) -> DataFrame:
    """Keep order lines with a positive quantity and a non-negative price."""
    lines = rows.filter(IS_SALE)
    return lines.selectExpr(
        "order_item_id", "order_id", "item_id", "quantity", "unit_price", "subtotal"
    )


def midnight_literal(day: date) -> str:
    """Return a SQL timestamp literal for the start of ``day``."""
    return literal(datetime.combine(day, time.min))


def filter_valid_orders(rows: DataFrame, run_day: date) -> DataFrame:
    """Keep orders with a member and a restaurant, placed between ``CALENDAR_START`` and 00:00 on ``run_day``."""
    orders = rows.filter(
        f"order_datetime BETWEEN {midnight_literal(CALENDAR_START)} AND {midnight_literal(run_day)}"
    )
    return orders.dropna(subset=["member_id", "restaurant_id"]).selectExpr(
        "order_id",
        "order_datetime",
        "member_id",
        "restaurant_id",
        "voucher_id",
        *get_order_amount_columns(),
    )


def with_payment_and_carrier(
    orders: DataFrame, payments: DataFrame, deliveries: DataFrame, *kept: str
) -> DataFrame:
    """Return orders that have a payment, adding ``payment_id``, the ``kept`` payment columns and ``delivery_company_id``.

    Payments and deliveries are deduplicated to the highest id per order, so the joins cannot fan out.
    """
    extra_aggs = {column: f"max_by({column}, payment_id)" for column in kept}
    latest_payments = aggregate_by(
        payments, "order_id", payment_id="max(payment_id)", **extra_aggs
    )
    carriers = aggregate_by(
        deliveries,
        "order_id",
        delivery_company_id="max_by(delivery_company_id, delivery_id)",
    )
    return orders.join(latest_payments, "order_id").join(carriers, "order_id", "left")


def get_order_headers(extracts: Extracts, run_day: date) -> DataFrame:
    """Return valid orders with a payment, placed between ``CALENDAR_START`` and 00:00 on ``run_day``."""
    orders = filter_valid_orders(extracts.latest("customer_order"), run_day)
    return with_payment_and_carrier(
        orders, extracts.latest("payment"), extracts.latest("delivery")
    )


def get_order_amount_columns() -> list[str]:
    """Return the order-level columns required by :func:`spread_order_amounts`."""
    return ["subtotal AS order_subtotal", *PRORATED_COLUMNS.values()]


def find_skewed_orders(extracts: Extracts) -> HotKeys:
    """Return the hot keys of orders with too many lines for a single task."""
    return hot_keys(extracts.order_lines(), "order_id", "order_item_id")


def get_orders_with_lines(extracts: Extracts, run_day: date) -> ParentChildJoin:
    """Return the join of staged orders and their sale lines, with skewed orders marked as hot keys."""
    return ParentChildJoin(
        get_sale_lines(extracts),
        get_order_headers(extracts, run_day),
        "order_id",
        find_skewed_orders(extracts),
    )


def spread_order_amounts(lines: DataFrame, totals: AggregateFn) -> DataFrame:
    """Prorate discount and delivery fee across lines already joined to their orders, and compute line totals."""
    prorated = prorate(
        lines,
        PRORATED_COLUMNS,
        group="order_id",
        line="order_item_id",
        weight="subtotal",
        whole="order_subtotal",
        totals=totals,
    )
    return with_columns(
        prorated,
        total_amount=f"try_cast(subtotal + delivery_fee_prorated - discount_amount_prorated AS {WIDE_MONEY})",
    )


def build_order_sales(extracts: Extracts, run_day: date) -> DataFrame:
    """Build one row per sale line, with its order's natural keys and its prorated amounts."""
    return (
        get_orders_with_lines(extracts, run_day)
        .transform(spread_order_amounts)
        .selectExpr(
            "order_item_id",
            "order_id",
            "order_datetime",
            "member_id",
            "restaurant_id",
            "item_id",
            "voucher_id",
            "delivery_company_id",
            "payment_id",
            *MEASURES,
        )
    )


def stage_order_sales(
    spark: SparkSession, source_dir: str, run_day: date = FIRST_RUN_DATE
) -> DataFrame:
    """Return sale lines with discount and delivery fee prorated to the cent, registered as view ``stg_order_sales``."""
    staged = build_order_sales(Extracts(spark, source_dir, run_day), run_day)
    staged.createOrReplaceTempView("stg_order_sales")
    return staged
