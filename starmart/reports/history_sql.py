"""DuckDB SQL equivalents of the price and membership history reports."""

from __future__ import annotations

from starmart.sources.extracts_sql import latest

MENU_PRICE_HISTORY = """
WITH changes AS (
    SELECT * FROM (SELECT DISTINCT item_id, extract_date, price FROM menu_item)
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY item_id ORDER BY extract_date))
SELECT item_id, (row_number() OVER in_time)::INT AS version_no, price,
    (price - lag(price) OVER in_time)::DECIMAL(20,2) AS price_change,
    if(version_no = 1, least(extract_date, DATE '2000-01-01'), extract_date) AS effective_date,
    coalesce(lead(extract_date) OVER in_time - 1, DATE '9999-12-31') AS expiry_date,
    if(lead(extract_date) OVER in_time IS NULL, 'Y', 'N') AS current_flag
FROM changes WINDOW in_time AS (PARTITION BY item_id ORDER BY extract_date)"""

LINE_PRICE_AUDIT = f"""
SELECT l.order_item_id, l.item_id, o.order_datetime::DATE AS order_date, l.unit_price,
    coalesce(
        arg_max(m.price, m.extract_date) FILTER (m.extract_date <= o.order_datetime::DATE),
        arg_min(m.price, m.extract_date)) AS menu_price,
    (l.quantity * (l.unit_price - menu_price)::DECIMAL(20,2))::DECIMAL(20,2) AS overcharge
FROM {latest("order_item")} l JOIN {latest("customer_order")} o USING (order_id) JOIN menu_item m USING (item_id)
GROUP BY l.order_item_id, l.item_id, o.order_datetime, l.unit_price, l.quantity
HAVING l.unit_price <> menu_price"""

MEMBERSHIP_VERSIONS = """
SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY extract_date)::INT AS version_no
FROM (
    SELECT * FROM (SELECT DISTINCT member_id, extract_date, trim(member_type, ' ') AS kind FROM member_account)
    WHERE kind IN ('NORMAL', 'VIP')
    QUALIFY kind IS DISTINCT FROM lag(kind) OVER (PARTITION BY member_id ORDER BY extract_date))"""

ORDERS_AS_OF_MEMBER_VERSION = f"""
SELECT order_id, member_id, order_date, max(n) FILTER (has_begun) AS version_no,
    arg_max(kind, n) FILTER (has_begun) AS type_then, arg_max(kind, n) AS type_now
FROM (
    SELECT o.order_id, o.member_id, o.order_datetime::DATE AS order_date, v.kind, v.version_no AS n,
        v.version_no = 1 OR v.extract_date <= o.order_datetime::DATE AS has_begun
    FROM {latest("customer_order")} o LEFT JOIN ({MEMBERSHIP_VERSIONS}) v USING (member_id))
GROUP BY order_id, member_id, order_date"""

VIP_UPGRADE_EFFECT = f"""
SELECT member_id, upgrade_date,
    count(*) FILTER (gap BETWEEN -90 AND -1) AS orders_before,
    coalesce(sum(total_amount) FILTER (gap BETWEEN -90 AND -1), 0)::DECIMAL(20,2) AS spend_before,
    count(*) FILTER (gap BETWEEN 0 AND 89) AS orders_after,
    coalesce(sum(total_amount) FILTER (gap BETWEEN 0 AND 89), 0)::DECIMAL(20,2) AS spend_after
FROM (
    SELECT v.member_id, v.extract_date AS upgrade_date, o.order_datetime::DATE - v.extract_date AS gap, o.total_amount
    FROM ({MEMBERSHIP_VERSIONS}) v LEFT JOIN {latest("customer_order")} o USING (member_id)
    WHERE v.kind = 'VIP' AND v.version_no > 1)
GROUP BY member_id, upgrade_date"""
