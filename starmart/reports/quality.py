"""Data quality reports on violations of the constraints declared in :mod:`starmart.sources.operational`."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.sql import literal, inline_structs, struct
from starmart.operators import constraints
from starmart.operators.rows import create_literal_df, union_all
from starmart.plans.maintenance import take_snapshot
from starmart.sources.extracts import Extracts
from starmart.sources.operational import CUSTOMER_ORDER, ORDER_ITEM, SOURCE_TABLES
from starmart.sources.scratch import scratch_folder

# Text columns that most often fail a load because of missing or overlong values.
MONITORED_COLUMNS = {
    "member_account": ("full_name", "email", "member_status"),
    "restaurant": ("restaurant_name", "location_area"),
    "menu_item": ("item_name", "item_type", "item_desc"),
    "order_item": ("special_instruction",),
    "payment": ("payment_method", "payment_status"),
    "delivery": ("tracking_note",),
}

SCORECARD_RULES = (
    "ck_member_status",
    "ck_rest_halal",
    "ck_rest_rating",
    "ck_menu_type",
    "ck_menu_price",
    "ck_menu_deal",
    "ck_voucher_disc",
    "ck_payment_method",
    "ck_payment_status",
    "ck_payment_amt",
    "ck_delivery_fee",
)

# Pre-load checks that should all report zero violations: row-level conditions, then foreign keys.
ROW_CHECKS = {
    "customer_order": {
        "Orders with wrong total_amount": f"NOT ({CUSTOMER_ORDER.checks['ck_order_total']})",
        "Delivery orders missing address_id": "order_type = 'DELIVERY' AND address_id IS NULL",
    },
    "order_item": {
        "Order items with wrong subtotal": f"NOT ({ORDER_ITEM.checks['ck_oi_sub']})"
    },
}
KEY_CHECKS = {
    "Payments without matching order": ("payment", "order_id"),
    "Deliveries without matching order": ("delivery", "order_id"),
    "Group participants not in member table": ("group_order_participant", "member_id"),
    "Orders referencing invalid voucher_id": ("customer_order", "voucher_id"),
    "Orders referencing invalid address_id": ("customer_order", "address_id"),
}


def column_violations(
    spark: SparkSession,
    source_dir: str,
    columns_by_table: Mapping[str, Sequence[str]] = MONITORED_COLUMNS,
) -> DataFrame:
    """Return the missing value count, overlong value count and maximum length of each text column."""
    extracts = Extracts(spark, source_dir)

    def profile_table(table: str) -> DataFrame:
        fields = [SOURCE_TABLES[table][name] for name in columns_by_table[table]]
        column_stats = constraints.profile_text_columns(extracts.latest(table), fields)
        return column_stats.selectExpr(f"{literal(table)} AS table_name", "*")

    return union_all(map(profile_table, columns_by_table))


def unique_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per duplicated business key value, with the lowest and highest ID that share it."""
    extracts = Extracts(spark, source_dir)
    return union_all(
        constraints.find_duplicate_keys(
            extracts.latest(table.name), table.id, key_columns
        ).selectExpr(
            f"{literal(name)} AS constraint_name", "first_id", "last_id", "row_count"
        )
        for table in SOURCE_TABLES.values()
        for name, key_columns in table.unique.items()
    )


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row and column of every foreign key value that references a missing parent."""
    extracts = Extracts(spark, source_dir)
    return constraints.find_orphans(
        list(SOURCE_TABLES.values()), extracts.latest, extracts.ids
    )


def order_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per check rule violation in orders and order lines."""
    extracts = Extracts(spark, source_dir)
    return union_all(
        constraints.find_rule_violations(
            extracts.latest(table.name), table.id, table.checks
        )
        for table in (CUSTOMER_ORDER, ORDER_ITEM)
    )


def check_rule_scorecard(
    spark: SparkSession,
    source_dir: str,
    rules: Collection[str] = SCORECARD_RULES,
    switched_off: Collection[str] = (),
) -> DataFrame:
    """Count passed, failed and unknown (NULL) rows for each rule in ``rules`` that is not in ``switched_off``."""
    declared_rules = {name for table in SOURCE_TABLES.values() for name in table.checks}
    if unknown_rules := {*rules, *switched_off} - declared_rules:
        raise ValueError(f"no such check rule: {', '.join(sorted(unknown_rules))}")
    extracts = Extracts(spark, source_dir)
    enabled_rules = set(rules) - set(switched_off)
    schema = {
        "rule_name": "string",
        "passed_rows": "bigint",
        "failed_rows": "bigint",
        "unknown_rows": "bigint",
    }
    scorecards = [create_literal_df(spark, [], schema)]
    for table in SOURCE_TABLES.values():
        if table_rules := {
            name: rule for name, rule in table.checks.items() if name in enabled_rules
        }:
            scorecards.append(
                constraints.rule_scorecard(extracts.latest(table.name), table_rules)
            )
    return union_all(scorecards)


def source_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows that violate each of the amount and key checks most critical to a load."""
    extracts = Extracts(spark, source_dir)
    check_results = []
    for table, checks in ROW_CHECKS.items():
        count_exprs = (
            struct(check_name=literal(name), violations=f"count_if({condition})")
            for name, condition in checks.items()
        )
        check_results.append(
            extracts.latest(table).selectExpr(inline_structs(count_exprs))
        )
    for name, (table, column) in KEY_CHECKS.items():
        parent_ids = extracts.ids(SOURCE_TABLES[table][column].parent)
        orphan_count_df = constraints.orphan_count(
            extracts.latest(table), column, parent_ids
        )
        check_results.append(
            orphan_count_df.selectExpr(f"{literal(name)} AS check_name", "violations")
        )
    return union_all(check_results)


def source_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations of every constraint declared on the twelve source tables.

    Each table is read by many checks, so its latest rows are materialised once in a scratch snapshot.
    """
    snapshot = take_snapshot(spark, source_dir, scratch_folder(spark, "snapshot"))
    return constraints.audit_constraints(spark, SOURCE_TABLES, snapshot.get)
