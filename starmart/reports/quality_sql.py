"""DuckDB SQL equivalents of the data quality reports."""

from __future__ import annotations

from starmart.operators.constraints_sql import build_constraint_audit_sql
from starmart.sources.extracts_sql import latest, trim_to_null
from starmart.sources.operational import ORDER_STATUSES, SOURCE_TABLES

COLUMN_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS checked_rows,
        count(*) FILTER ({required} AND {trim_to_null(column)} IS NULL) AS missing_rows,
        count(*) FILTER (length({column}) > {length_limit}) AS too_long_rows, max(length({column}))::INT AS max_length
    FROM {latest(table)}"""
    for table, column, length_limit, required in (
        ("member_account", "full_name", 100, True),
        ("member_account", "email", 120, True),
        ("member_account", "member_status", 20, True),
        ("restaurant", "restaurant_name", 150, True),
        ("restaurant", "location_area", 120, True),
        ("menu_item", "item_name", 150, True),
        ("menu_item", "item_type", 10, True),
        ("menu_item", "item_desc", 300, False),
        ("order_item", "special_instruction", 300, False),
        ("payment", "payment_method", 20, True),
        ("payment", "payment_status", 20, True),
        ("delivery", "tracking_note", 300, False),
    )
)

UNIQUE_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS constraint_name, min(#1) AS first_id, max(#1) AS last_id, count(*) AS row_count
    FROM {latest(table)} WHERE {" OR ".join(f"{column} IS NOT NULL" for column in key_columns.split(", "))}
    GROUP BY {key_columns} HAVING count(*) > 1"""
    for name, table, key_columns in (
        ("uq_member_email", "member_account", "email"),
        (
            "uq_rest_name_area_phone",
            "restaurant",
            "restaurant_name, location_area, phone_no",
        ),
        ("uq_menu_name_rest", "menu_item", "restaurant_id, item_name"),
        ("uq_voucher_code", "voucher", "voucher_code"),
        ("uq_del_comp_name", "delivery_company", "company_name"),
        ("uq_group_invite", "group_order", "invite_code"),
        ("uq_group_part", "group_order_participant", "group_order_id, member_id"),
        ("uq_oi_order_item", "order_item", "order_id, item_id"),
        ("uq_delivery_order", "delivery", "order_id"),
        ("uq_payment_ref", "payment", "transaction_ref"),
    )
)

# A column ending in _id references the table whose primary key (its first column) has the same name.
_PARENT_TABLES = {
    **{table.id: table for table in SOURCE_TABLES.values()},
    "leader_member_id": SOURCE_TABLES["member_account"],
}


def _orphan_key_condition(column: str) -> str:
    return f"{column} IS NOT NULL AND {column} NOT IN (SELECT {_PARENT_TABLES[column].id} FROM {_PARENT_TABLES[column].name})"


FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, {table.id} AS row_id, {column} AS missing_id
    FROM {latest(table.name)} WHERE {_orphan_key_condition(column)}"""
    for table in SOURCE_TABLES.values()
    for column in table.columns[1:]
    if column.endswith("_id")
)

ORDER_RULE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS rule_name, {SOURCE_TABLES[table].id} AS row_id FROM {latest(table)} WHERE {violation_condition}"
    for name, table, violation_condition in (
        ("ck_order_type", "customer_order", "order_type NOT IN ('DELIVERY', 'PICKUP')"),
        ("ck_order_status", "customer_order", f"order_status NOT IN {ORDER_STATUSES}"),
        (
            "ck_order_pay_status",
            "customer_order",
            "payment_status NOT IN ('UNPAID', 'PAID', 'FAILED', 'REFUNDED')",
        ),
        (
            "ck_order_money",
            "customer_order",
            "least(subtotal, delivery_fee, discount_amount, total_amount) < 0",
        ),
        (
            "ck_order_total",
            "customer_order",
            "total_amount + discount_amount <> subtotal + delivery_fee",
        ),
        (
            "ck_order_addr_rule",
            "customer_order",
            "order_type <> 'PICKUP' AND (order_type <> 'DELIVERY' OR address_id IS NULL)",
        ),
        ("ck_oi_qty", "order_item", "quantity <= 0"),
        ("ck_oi_price", "order_item", "unit_price < 0"),
        ("ck_oi_sub", "order_item", "subtotal <> quantity * unit_price::DECIMAL(20,2)"),
    )
)

CHECK_RULE_SCORECARD = " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name, count(*) FILTER ({column} {predicate}) AS passed_rows,
        count({column}) - count(*) FILTER ({column} {predicate}) AS failed_rows, count(*) - count({column}) AS unknown_rows
    FROM {latest(table)}"""
    for name, table, column, predicate in (
        (
            "ck_member_status",
            "member_account",
            "member_status",
            "IN ('ACTIVE', 'SUSPENDED', 'DEACTIVATED')",
        ),
        ("ck_rest_halal", "restaurant", "halal_status", "IN ('HALAL', 'NON_HALAL')"),
        ("ck_rest_rating", "restaurant", "rating_avg", "BETWEEN 0 AND 5"),
        ("ck_menu_type", "menu_item", "item_type", "IN ('FOOD', 'DRINK')"),
        ("ck_menu_price", "menu_item", "price", ">= 0"),
        ("ck_menu_deal", "menu_item", "super_deal_flag", "IN ('Y', 'N')"),
        (
            "ck_voucher_disc",
            "voucher",
            "discount_amount",
            "BETWEEN 0 AND if(voucher_type = 'PERCENT', 100, 100000000)",
        ),
        (
            "ck_payment_method",
            "payment",
            "payment_method",
            "IN ('CARD', 'FPX', 'EWALLET', 'CASH')",
        ),
        (
            "ck_payment_status",
            "payment",
            "payment_status",
            "IN ('PENDING', 'SUCCESS', 'FAILED', 'REFUNDED')",
        ),
        ("ck_payment_amt", "payment", "payment_amount", ">= 0"),
        ("ck_delivery_fee", "delivery", "delivery_fee", ">= 0"),
    )
)

SOURCE_INTEGRITY = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS violations FROM {latest(table)} WHERE {violation_condition}"
    for name, table, violation_condition in (
        (
            "Orders with wrong total_amount",
            "customer_order",
            "total_amount + discount_amount <> subtotal + delivery_fee",
        ),
        (
            "Delivery orders missing address_id",
            "customer_order",
            "order_type = 'DELIVERY' AND address_id IS NULL",
        ),
        (
            "Order items with wrong subtotal",
            "order_item",
            "subtotal <> quantity * unit_price::DECIMAL(20,2)",
        ),
        (
            "Payments without matching order",
            "payment",
            _orphan_key_condition("order_id"),
        ),
        (
            "Deliveries without matching order",
            "delivery",
            _orphan_key_condition("order_id"),
        ),
        (
            "Group participants not in member table",
            "group_order_participant",
            _orphan_key_condition("member_id"),
        ),
        (
            "Orders referencing invalid voucher_id",
            "customer_order",
            _orphan_key_condition("voucher_id"),
        ),
        (
            "Orders referencing invalid address_id",
            "customer_order",
            _orphan_key_condition("address_id"),
        ),
    )
)

SOURCE_CONSTRAINT_AUDIT = f"""
WITH {", ".join(f"latest_{name} AS MATERIALIZED {latest(name)}" for name in SOURCE_TABLES)}
{build_constraint_audit_sql(SOURCE_TABLES, "latest_{}".format)}"""
