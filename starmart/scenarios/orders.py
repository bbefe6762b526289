"""Scenarios that apply each order rule in isolation to the stored amounts, or run the full settlement pipeline.

Output tables are written to ``output_dir``, or to a scratch folder if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.money import MONEY
from starmart.operators.numbering import next_surrogate_key
from starmart.operators.rows import with_columns
from starmart.plans import order_rules as rules
from starmart.plans.settlement import (
    LOOKUP_ERRORS,
    lookup_errors,
    settle_orders,
    write_priced_lines,
)
from starmart.sources.extracts import Extracts
from starmart.sources.operational import CUSTOMER_ORDER, ORDER_AMOUNTS
from starmart.sources.scratch import scratch_folder
from starmart.sources.stored import store


def _read_latest(
    spark: SparkSession, source_dir: str, *table_names: str
) -> list[DataFrame]:
    extracts = Extracts(spark, source_dir)
    extracts.verify(table_names)
    return [extracts.latest(name) for name in table_names]


def _write_output(df: DataFrame, output_dir: str | None, table_name: str) -> DataFrame:
    return store(
        df, output_dir or scratch_folder(df.sparkSession, "orders"), table_name
    )


def _write_with_errors(orders: DataFrame, output_dir: str | None) -> DataFrame:
    """Write all orders, plus an error table listing those with a failed lookup."""
    folder = output_dir or scratch_folder(orders.sparkSession, "orders")
    stored_orders = store(orders, folder, CUSTOMER_ORDER.name)
    store(lookup_errors(stored_orders, CUSTOMER_ORDER), folder, LOOKUP_ERRORS)
    return stored_orders


def order_settlement(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each order's amounts at current prices and terms, with a voucher redemption flag."""
    tables = settle_orders(
        spark, source_dir, output_dir or scratch_folder(spark, "settlement")
    )
    return tables["customer_order"].selectExpr(
        "order_id", *ORDER_AMOUNTS, f"({rules.IS_REDEMPTION}) IS TRUE AS redeemed"
    )


def settlement_lookup_errors(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lines and orders whose item, address, delivery, company or voucher lookup failed in settlement."""
    return settle_orders(
        spark, source_dir, output_dir or scratch_folder(spark, "settlement")
    )[LOOKUP_ERRORS]


def settled_deliveries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the delivery records written by the settlement, with carrier, status, tracking note and fee."""
    deliveries = settle_orders(
        spark, source_dir, output_dir or scratch_folder(spark, "settlement")
    )["delivery"]
    id_columns = ("order_id", "delivery_id", "delivery_company_id", "address_id")
    return deliveries.select(
        *id_columns, "delivery_status", "tracking_note", "delivery_fee"
    )


def expand_group_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create an order for each group leader and joined participant, with IDs following the existing orders."""
    first_id = next_surrogate_key(
        Extracts(spark, source_dir).raw("customer_order"), "order_id", first=None
    )
    orders = rules.build_individual_orders(
        *_read_latest(spark, source_dir, "group_order", "group_order_participant"),
        first_id,
    )
    unpriced_orders = with_columns(
        orders.selectExpr("order_id", "* EXCEPT (order_id)"),
        **dict.fromkeys(ORDER_AMOUNTS, f"CAST(0 AS {MONEY})"),
    )
    return _write_output(unpriced_orders, output_dir, "customer_order").drop(
        *ORDER_AMOUNTS
    )


def price_order_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price order lines from the current menu. Lines with an unknown item go to the error table instead."""
    extracts = Extracts(spark, source_dir)
    folder = output_dir or scratch_folder(spark, "orders")
    extracts.verify(["order_item", "menu_item"])
    priced_lines, lookup_errors = write_priced_lines(extracts, folder)
    store(lookup_errors, folder, LOOKUP_ERRORS)
    return priced_lines.selectExpr(
        "order_item_id", "order_id", "item_id", "quantity", "unit_price", "subtotal"
    )


def sync_order_subtotals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute order subtotals from their lines and return the orders whose subtotal changed."""
    orders = rules.with_line_subtotals(
        *_read_latest(spark, source_dir, "customer_order", "order_item")
    )
    changed_orders = _write_output(orders, output_dir, "customer_order").filter(
        "subtotal <> old_subtotal"
    )
    return changed_orders.selectExpr(
        "order_id", "line_count", "old_subtotal", "subtotal", "total_amount"
    )


def delivery_fees(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the fee and total for each delivery order with a known address and delivery company."""
    tables = _read_latest(
        spark,
        source_dir,
        "customer_order",
        "member_address",
        "delivery",
        "delivery_company",
    )
    orders = _write_with_errors(rules.with_delivery_fees(*tables), output_dir)
    return orders.filter("fee_applies").selectExpr(
        "order_id", "delivery_company_id", "delivery_fee", "total_amount"
    )


def apply_vouchers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the eligibility, discount and total for each order with a known voucher."""
    discounted_orders = rules.with_voucher_discounts(
        *_read_latest(spark, source_dir, "customer_order", "voucher")
    )
    orders = _write_with_errors(discounted_orders, output_dir).filter(
        "eligible IS NOT NULL"
    )
    return orders.selectExpr(
        "order_id", "voucher_id", "eligible", "discount_amount", "total_amount"
    )


def sync_participant_totals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every group participant with the total of their largest order in that group."""
    participants = rules.with_individual_totals(
        *_read_latest(spark, source_dir, "group_order_participant", "customer_order")
    )
    stored_df = _write_output(participants, output_dir, "group_order_participant")
    return stored_df.selectExpr(
        "participant_id", "group_order_id", "member_id", "matched", "individual_total"
    )


def derive_deliveries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive a delivery record from each delivery order's status."""
    deliveries = rules.build_deliveries(
        *_read_latest(spark, source_dir, "customer_order", "member_address")
    )
    return _write_output(deliveries, output_dir, "delivery")


def derive_payments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive one payment per order: cash for pickups, otherwise a bank transfer with a transaction reference."""
    return _write_output(
        rules.build_payments(*_read_latest(spark, source_dir, "customer_order")),
        output_dir,
        "payment",
    )


def derive_redemptions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive voucher redemption records from paid orders."""
    redemptions = rules.build_redemptions(
        *_read_latest(spark, source_dir, "customer_order")
    )
    return _write_output(redemptions, output_dir, "voucher_redemption")
