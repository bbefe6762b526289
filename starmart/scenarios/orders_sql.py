"""DuckDB reference queries for the order rules and the settlement."""

from __future__ import annotations

from starmart.plans.order_rules import TRACKING_NOTES
from starmart.sources.extracts_sql import latest

_ORDERS = latest("customer_order")

EXPAND_GROUP_ORDERS = """
WITH people AS (
    SELECT group_order_id, NULL::BIGINT AS participant_id, leader_member_id AS member_id, 18 AS minutes FROM group_order
    UNION ALL
    SELECT group_order_id, participant_id, member_id, 22 FROM group_order_participant
        WHERE participant_status = 'JOINED'),
numbered AS (
    SELECT *, (SELECT coalesce(max(order_id), 0) FROM customer_order)
        + row_number() OVER (ORDER BY minutes, group_order_id, member_id, participant_id) AS order_id
    FROM people JOIN group_order USING (group_order_id))
SELECT order_id, group_order_id, participant_id, member_id, restaurant_id,
    if(order_type = 'DELIVERY', address_id, NULL) AS address_id, order_type,
    CASE WHEN group_status = 'CHECKED_OUT' THEN 'COMPLETED'
        WHEN group_status = 'CLOSED' AND order_type = 'DELIVERY' THEN 'PREPARING'
        WHEN group_status = 'OPEN' AND order_id & 1 = 1 THEN 'PENDING'
        WHEN group_status IN ('CLOSED', 'OPEN') THEN 'CONFIRMED' ELSE 'CANCELLED' END AS order_status,
    CASE WHEN group_status IN ('CHECKED_OUT', 'CLOSED') THEN 'PAID' WHEN group_status = 'OPEN' THEN 'UNPAID'
        ELSE 'FAILED' END AS payment_status,
    created_datetime + to_minutes(minutes) AS order_datetime
FROM numbered"""

PRICE_ORDER_LINES = f"""
SELECT order_item_id, order_id, item_id, quantity, price AS unit_price,
    (quantity * price::DECIMAL(20,2))::DECIMAL(20,2) AS subtotal
FROM {latest("order_item")} JOIN {latest("menu_item")} USING (item_id)"""

SYNC_ORDER_SUBTOTALS = f"""
SELECT order_id, count(*) AS line_count, o.subtotal AS old_subtotal, sum(l.subtotal)::DECIMAL(20,2) AS subtotal,
    sum(l.subtotal)::DECIMAL(20,2) AS total_amount
FROM {_ORDERS} o JOIN {latest("order_item")} l USING (order_id)
GROUP BY order_id, o.subtotal HAVING sum(l.subtotal) <> o.subtotal"""


def _delivery_fees_sql(orders: str) -> str:
    return f"""
    SELECT order_id, delivery_company_id, fee AS delivery_fee,
        (subtotal + fee - discount_amount)::DECIMAL(20,2) AS total_amount
    FROM (
        SELECT o.order_id, c.delivery_company_id, o.subtotal, o.discount_amount,
            ((d.waiver_flag IS DISTINCT FROM 'Y')::INT * (
                coalesce(c.base_fee, 0) + 0.70 + (o.subtotal >= 55)::INT + (o.subtotal >= 90)::INT
                + if(a.state IN ('Gorsemere', 'Halvenna', 'Ithermark', 'Jorrowdale', 'Kestrane', 'Lumbrevia'), 0.60, 0)
                + if(d.surcharge_flag = 'Y', 1.20, 0)))::DECIMAL(20,2) AS fee
        FROM {orders} o
        JOIN member_address a ON a.address_id = o.address_id
        JOIN (SELECT DISTINCT ON (order_id) * FROM {latest("delivery")} ORDER BY delivery_id DESC) d USING (order_id)
        JOIN {latest("delivery_company")} c USING (delivery_company_id)
        WHERE o.order_type = 'DELIVERY')"""


def _voucher_discounts_sql(orders: str) -> str:
    return f"""
    SELECT order_id, voucher_id, eligible, discount AS discount_amount,
        (gross - discount)::DECIMAL(20,2) AS total_amount
    FROM (
        SELECT o.order_id, o.voucher_id, o.subtotal + o.delivery_fee AS gross, coalesce(v.discount_amount, 0) AS worth,
            v.voucher_status = 'ACTIVE' AND o.subtotal >= coalesce(v.min_order_amount, 0)
                AND o.order_status NOT IN ('CANCELLED', 'REFUNDED') AND o.payment_status <> 'FAILED' AS eligible,
            if(eligible, CASE upper(trim(v.voucher_type, ' '))
                WHEN 'PERCENT' THEN round(o.subtotal::DECIMAL(20,2) * worth * 0.01, 2)
                WHEN 'FIXED' THEN least(worth, gross) ELSE o.delivery_fee END, 0)::DECIMAL(20,2) AS discount
        FROM {orders} o JOIN {latest("voucher")} v USING (voucher_id))"""


DELIVERY_FEES = _delivery_fees_sql(_ORDERS)
APPLY_VOUCHERS = _voucher_discounts_sql(_ORDERS)

ORDER_SETTLEMENT = f"""
WITH priced AS (
    SELECT o.* REPLACE (coalesce(l.amount, 0)::DECIMAL(20,2) AS subtotal, 0 AS discount_amount)
    FROM {_ORDERS} o
    LEFT JOIN (SELECT order_id, sum(subtotal) AS amount FROM ({PRICE_ORDER_LINES}) GROUP BY order_id) l
        USING (order_id)),
charged AS (
    SELECT o.* REPLACE (coalesce(f.delivery_fee, 0)::DECIMAL(20,2) AS delivery_fee)
    FROM priced o LEFT JOIN ({_delivery_fees_sql("priced")}) f USING (order_id))
SELECT order_id, o.subtotal, o.delivery_fee, coalesce(v.discount_amount, 0)::DECIMAL(20,2) AS discount_amount,
    coalesce(v.total_amount, o.subtotal + o.delivery_fee)::DECIMAL(20,2) AS total_amount,
    coalesce(v.discount_amount, 0) > 0 AND o.payment_status = 'PAID' AS redeemed
FROM charged o LEFT JOIN ({_voucher_discounts_sql("charged")}) v USING (order_id)"""

SETTLEMENT_LOOKUP_ERRORS = f"""
SELECT 'order_item' AS table_name, order_item_id AS row_id, 'UNKNOWN_ITEM' AS error
FROM {latest("order_item")} ANTI JOIN menu_item USING (item_id)
UNION ALL
SELECT 'customer_order', order_id, 'UNKNOWN_VOUCHER'
FROM {_ORDERS} ANTI JOIN voucher USING (voucher_id) WHERE voucher_id IS NOT NULL
UNION ALL
SELECT 'customer_order', order_id, CASE
    WHEN address_id IS NULL OR address_id NOT IN (SELECT address_id FROM member_address) THEN 'UNKNOWN_ADDRESS'
    WHEN order_id NOT IN (SELECT order_id FROM {latest("delivery")}) THEN 'NO_DELIVERY'
    ELSE 'UNKNOWN_DELIVERY_COMPANY' END
FROM {_ORDERS} ANTI JOIN ({DELIVERY_FEES}) USING (order_id) WHERE order_type = 'DELIVERY'
"""

SYNC_PARTICIPANT_TOTALS = f"""
SELECT participant_id, group_order_id, member_id, count(o.order_id) > 0 AS matched,
    coalesce(max(o.total_amount), p.individual_total) AS individual_total
FROM group_order_participant p LEFT JOIN {_ORDERS} o USING (group_order_id, member_id)
GROUP BY participant_id, group_order_id, member_id, p.individual_total"""

DERIVE_DELIVERIES = f"""
SELECT order_id, row_number() OVER (ORDER BY order_id) AS delivery_id, address_id,
    coalesce(status, 'CANCELLED') AS delivery_status, coalesce(ridden, false) AS has_rider, delivery_fee,
    if(order_status = 'COMPLETED', order_datetime + INTERVAL 35 MINUTE, NULL) AS delivered_datetime
FROM {_ORDERS}
LEFT JOIN (
    VALUES ('COMPLETED', 'DELIVERED', true), ('OUT_FOR_DELIVERY', 'PICKED_UP', true), ('PREPARING', 'ASSIGNED', true),
        ('CONFIRMED', 'PENDING', false), ('REFUNDED', 'FAILED', false)) statuses(order_status, status, ridden)
    USING (order_status)
WHERE order_type = 'DELIVERY' AND address_id IN (SELECT address_id FROM member_address)"""

SETTLED_DELIVERIES = f"""
SELECT order_id, row_number() OVER (ORDER BY order_id) AS delivery_id, delivery_company_id, address_id, delivery_status,
    CASE delivery_status {" ".join(f"WHEN '{status}' THEN '{note}'" for status, note in TRACKING_NOTES.items())}
        END AS tracking_note,
    settled.delivery_fee
FROM ({DELIVERY_FEES}) JOIN ({DERIVE_DELIVERIES}) USING (order_id) JOIN ({ORDER_SETTLEMENT}) settled USING (order_id)"""

DERIVE_PAYMENTS = f"""
SELECT order_id AS payment_id, order_id, if(order_type = 'PICKUP', 'CASH', 'FPX') AS payment_method,
    total_amount AS payment_amount,
    CASE WHEN payment_status IN ('FAILED', 'REFUNDED') THEN payment_status WHEN payment_status = 'PAID' THEN 'SUCCESS'
        ELSE 'PENDING' END AS payment_status,
    if(order_type = 'PICKUP', NULL, printf('TXN%06d', order_id)) AS transaction_ref,
    order_datetime + INTERVAL 4 MINUTE AS payment_datetime
FROM {_ORDERS}"""

DERIVE_REDEMPTIONS = f"""
SELECT order_id, row_number() OVER (ORDER BY order_id) AS redemption_id, voucher_id, member_id,
    order_datetime + INTERVAL 5 MINUTE AS redeemed_datetime, discount_amount AS discount_applied
FROM {_ORDERS} WHERE payment_status = 'PAID' AND discount_amount > 0 AND voucher_id IS NOT NULL"""
