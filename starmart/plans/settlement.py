"""Settle all orders at current terms by applying :mod:`starmart.plans.order_rules` in a single job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.sql import literal
from starmart.operators.rows import with_columns, union_all
from starmart.operators.skew import hot_keys
from starmart.plans import order_rules as rules
from starmart.session import run_concurrently
from starmart.sources.extracts import Extracts
from starmart.sources.operational import CUSTOMER_ORDER, ORDER_ITEM
from starmart.sources.stored import StoredTable, store
from starmart.tables import Field, Table

LOOKUP_ERRORS = "lookup_errors"

SOURCES = (
    "customer_order",
    "order_item",
    "menu_item",
    "member_address",
    "delivery",
    "delivery_company",
    "voucher",
    "group_order_participant",
)

_PRICED, _UNKNOWN_ITEM = "PRICED", "UNKNOWN_ITEM"

# Approximate cap on lines per task, since each task sorts all its rows when writing a partitioned table.
_LINES_PER_TASK = 500_000


def lookup_errors(
    df: DataFrame, table: Table, error_column: str = "error"
) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``error`` for the rows of ``table`` with a failed lookup."""
    failed = df.filter(f"{error_column} IS NOT NULL")
    return failed.selectExpr(
        f"{literal(table.name)} AS table_name",
        f"{table.id} AS row_id",
        f"{error_column} AS error",
    )


def write_priced_lines(
    extracts: Extracts, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Price and write all order lines in one pass, and return the priced lines and the lookup errors.

    The output table is partitioned by ``outcome``, so each returned DataFrame scans only its own partition.
    """
    raw_lines = extracts.any_rows("order_item")
    hot_items = hot_keys(raw_lines, "item_id", "order_item_id")
    lines = rules.price_order_lines(
        extracts.latest_in_place("order_item"), extracts.latest("menu_item"), hot_items
    )
    lines = with_columns(lines, outcome=f"coalesce(error, '{_PRICED}')").drop("error")
    if num_full_tasks := raw_lines.count() // _LINES_PER_TASK:
        lines = lines.repartition(
            max(num_full_tasks + 1, extracts.spark.sparkContext.defaultParallelism),
            "order_item_id",
        )
    table_def = Table(
        ORDER_ITEM.name,
        [Field(*column) for column in lines.dtypes],
        partition_by="outcome",
    )
    table = StoredTable(extracts.spark, output_dir, table_def).replace_partitions(
        lines, [_PRICED, _UNKNOWN_ITEM]
    )
    errors = lookup_errors(
        table.read_partitions([_UNKNOWN_ITEM]), ORDER_ITEM, "outcome"
    )
    return table.read_partitions([_PRICED]).drop("outcome"), errors


def settle_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    tariff: rules.DeliveryTariff = rules.STANDARD_TARIFF,
    payment_method_expr: str = rules.PAYMENT_METHOD_EXPR,
) -> dict[str, DataFrame]:
    """Price and total order lines, apply delivery fees and vouchers, then build the downstream tables.

    Amounts stored in the source are ignored, so the job is idempotent. The tables are written to
    ``output_dir`` and returned by name; each step reads the stored output of the previous step.
    """
    extracts = Extracts(spark, source_dir)
    extracts.verify(SOURCES)
    priced_lines, pricing_errors = write_priced_lines(extracts, output_dir)

    orders = rules.with_line_subtotals(
        rules.reset_order_amounts(extracts.latest("customer_order")), priced_lines
    )
    fee_lookups = map(
        extracts.latest, ("member_address", "delivery", "delivery_company")
    )
    orders = rules.with_delivery_fees(orders, *fee_lookups, tariff)
    orders = rules.with_voucher_discounts(
        orders.withColumnRenamed("error", "fee_error"), extracts.latest("voucher")
    )
    outcome_columns = (
        "delivery_company_id",
        "fee_applies",
        "fee_error",
        "error AS voucher_error",
    )
    settled = store(
        orders.selectExpr(*CUSTOMER_ORDER.columns, *outcome_columns),
        output_dir,
        "customer_order",
    )

    errors = [
        pricing_errors,
        lookup_errors(settled, CUSTOMER_ORDER, "fee_error"),
        lookup_errors(settled, CUSTOMER_ORDER, "voucher_error"),
    ]
    participants = extracts.latest("group_order_participant")
    table_builders = {
        "delivery": lambda: rules.build_dispatched_deliveries(settled),
        "group_order_participant": lambda: rules.with_individual_totals(
            participants, settled
        ).drop("matched"),
        "payment": lambda: rules.build_payments(settled, payment_method_expr),
        "voucher_redemption": lambda: rules.build_redemptions(settled),
        LOOKUP_ERRORS: lambda: union_all(errors),
    }

    def write_table(name: str) -> DataFrame:
        return store(table_builders[name](), output_dir, name)

    derived_tables = run_concurrently(
        spark, *(partial(write_table, name) for name in table_builders)
    )
    return {
        "order_item": priced_lines,
        "customer_order": settled,
        **dict(zip(table_builders, derived_tables)),
    }
