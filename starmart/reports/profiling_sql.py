"""DuckDB SQL equivalents of the source profiling reports."""

from __future__ import annotations

from starmart.sources.extracts_sql import latest, trim_to_null
from starmart.sources.operational import SOURCE_TABLES

SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name.upper()}' AS table_name, count(*) AS row_count,
        printf('%-30s | %8d', '{name.upper()}', count(*)) AS summary FROM {latest(name)}"""
    for name in SOURCE_TABLES
)

DATE_COVERAGE = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric, min({column})::DATE::VARCHAR AS earliest, max({column})::DATE::VARCHAR AS latest
    FROM {latest(table)}"""
    for metric, table, column in (
        ("Member Registration", "member_account", "registration_date"),
        ("Customer Order Dates", "customer_order", "order_datetime"),
        ("Group Order Dates", "group_order", "created_datetime"),
        ("Delivery Dates", "delivery", "delivered_datetime"),
        ("Payment Dates", "payment", "payment_datetime"),
        ("Voucher Expiry Range", "voucher", "expiry_date"),
    )
)

ORDERS_BY_YEAR = f"""
SELECT year(order_datetime)::INT AS order_year, count(*) AS order_count
FROM {latest("customer_order")} GROUP BY ALL ORDER BY order_year"""

SOURCE_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS column_value, count(*) AS row_count
    FROM {latest(table)} GROUP BY ALL"""
    for table, column in (
        ("customer_order", "order_status"),
        ("customer_order", "order_type"),
        ("payment", "payment_method"),
        ("member_account", "member_type"),
        ("group_order", "group_status"),
    )
)

VOUCHER_USAGE = f"""
SELECT upper({trim_to_null("v.voucher_type")}) AS voucher_type, count(DISTINCT v.voucher_id) AS total_vouchers,
    count(DISTINCT o.voucher_id) AS used_vouchers, count(o.order_id) AS times_redeemed,
    coalesce(sum(o.discount_amount), 0)::DECIMAL(20,2) AS discount_given
FROM {latest("voucher")} v
LEFT JOIN {latest("customer_order")} o
    ON o.voucher_id = v.voucher_id AND o.discount_amount > 0 AND o.payment_status = 'PAID'
GROUP BY 1"""

DELIVERY_WORKLOAD = f"""
SELECT company_name, count(delivery_id) AS deliveries
FROM {latest("delivery_company")} LEFT JOIN {latest("delivery")} USING (delivery_company_id)
GROUP BY ALL ORDER BY deliveries DESC, company_name"""

TOP_MEMBERS = f"""
SELECT member_id, full_name, count(order_id) AS orders,
    row_number() OVER (ORDER BY count(order_id) DESC, member_id)::INT AS place
FROM {latest("member_account")} LEFT JOIN {latest("customer_order")} USING (member_id)
GROUP BY member_id, full_name ORDER BY place LIMIT 10"""

TOP_RESTAURANTS = f"""
SELECT row_number() OVER (ORDER BY count(order_id) DESC, restaurant_name NULLS LAST)::INT AS place,
    restaurant_name, count(order_id) AS orders
FROM {latest("restaurant")} LEFT JOIN {latest("customer_order")} USING (restaurant_id)
GROUP BY restaurant_name ORDER BY place LIMIT 10"""
