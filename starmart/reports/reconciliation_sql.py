"""DuckDB SQL equivalents of the source reconciliation reports."""

from __future__ import annotations

from starmart.plans.schedule import FIRST_RUN_DATE
from starmart.scenarios import dimensions_sql
from starmart.sources.extracts_sql import latest
from starmart.sources.operational import CUSTOMER_ORDER

STAGING_YIELD = " UNION ALL ".join(
    f"""SELECT *, seen_rows - staged_rows AS skipped_rows FROM (
        SELECT '{name}' AS source_name, (SELECT count(*) FROM {latest(table, FIRST_RUN_DATE)}) AS seen_rows,
            (SELECT count(*) FROM {build_staging_sql(FIRST_RUN_DATE)}) AS staged_rows)"""
    for name, table, build_staging_sql in (
        ("MEMBER", "member_account", dimensions_sql.members),
        ("RESTAURANT", "restaurant", dimensions_sql.restaurants),
        ("MENU_ITEM", "menu_item", dimensions_sql.items),
        ("VOUCHER", "voucher", dimensions_sql.vouchers),
        ("DELIVERY_COMPANY", "delivery_company", dimensions_sql.companies),
        ("PAYMENT", "payment", dimensions_sql.payments),
    )
)

RECONCILE_LINE_COUNTS = f"""
WITH judged AS (
    SELECT l.order_id, l.subtotal, CASE
        WHEN l.quantity <= 0 THEN 'BAD_QUANTITY'
        WHEN l.unit_price < 0 THEN 'NEGATIVE_PRICE'
        WHEN o.order_id IS NULL THEN 'NO_ORDER'
        WHEN o.order_datetime < TIMESTAMP '2016-01-01' THEN 'BEFORE_CALENDAR'
        WHEN o.order_datetime > TIMESTAMP '{FIRST_RUN_DATE}' THEN 'FUTURE_ORDER_DATE'
        WHEN l.order_id NOT IN (SELECT order_id FROM {latest("payment", FIRST_RUN_DATE)}) THEN 'NO_PAYMENT'
        ELSE 'STAGED' END AS outcome
    FROM {latest("order_item", FIRST_RUN_DATE)} l
    LEFT JOIN {latest("customer_order", FIRST_RUN_DATE)} o ON o.order_id = l.order_id)
SELECT outcome, count(order_id) AS line_count, count(DISTINCT order_id) AS orders,
    coalesce(sum(subtotal), 0)::DECIMAL(20,2) AS subtotal
FROM unnest(['BAD_QUANTITY', 'NEGATIVE_PRICE', 'NO_ORDER', 'BEFORE_CALENDAR', 'FUTURE_ORDER_DATE', 'NO_PAYMENT',
    'STAGED']) outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome"""

RECONCILE_PAYMENTS = f"""
SELECT o.order_id, count(p.payment_id) AS successful_payments,
    coalesce(sum(p.payment_amount), 0)::DECIMAL(20,2) AS collected,
    if(o.payment_status = 'PAID', o.total_amount, 0)::DECIMAL(10,2) AS due,
    CASE WHEN o.payment_status <> 'PAID' THEN 'UNEXPECTED' WHEN successful_payments = 0 THEN 'MISSING'
        WHEN collected > due THEN 'OVERPAID' ELSE 'UNDERPAID' END AS finding
FROM {latest("customer_order")} o
LEFT JOIN {latest("payment")} p ON p.order_id = o.order_id AND upper(trim(p.payment_status, ' ')) = 'SUCCESS'
GROUP BY o.order_id, o.payment_status, o.total_amount
HAVING collected <> due"""

_CHANGED_COLUMNS = ", ".join(
    f"if(n.{name} IS DISTINCT FROM o.{name}, '{name}', NULL)"
    for name in CUSTOMER_ORDER.columns[1:-1]
)

ORDER_CHANGES = f"""
SELECT n.order_id, if(o.order_id IS NULL, 'NEW', 'CHANGED') AS change_type,
    if(o.order_id IS NULL, NULL, concat_ws(',', {_CHANGED_COLUMNS})) AS changed_columns,
    (n.total_amount - coalesce(o.total_amount, 0))::DECIMAL(20,2) AS total_change
FROM {latest("customer_order")} n LEFT JOIN {latest("customer_order", FIRST_RUN_DATE)} o ON o.order_id = n.order_id
WHERE changed_columns IS DISTINCT FROM ''"""
