"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from __future__ import annotations

from starmart.plans.schedule import FIRST_RUN_DATE
from starmart.plans.staging_sql import prorated_amount_sql
from starmart.scenarios import dimensions_sql as dimensions
from starmart.scenarios.loads_sql import with_clause_for_runs
from starmart.sources.extracts_sql import latest, trim_to_null

STREAM_PAYMENT_UPSERT = f"""
SELECT payment_id, 9999 + row_number() OVER (ORDER BY first_seen > DATE '{FIRST_RUN_DATE}', payment_id) AS payment_key,
    upper({trim_to_null("payment_method")}) AS payment_method, upper({trim_to_null("payment_status")}) AS payment_status,
        extract_date
FROM (
    SELECT DISTINCT ON (payment_id) *, min(extract_date) OVER (PARTITION BY payment_id) AS first_seen
    FROM payment WHERE trim(payment_method, ' ') <> '' ORDER BY extract_date DESC)"""

_VALIDATED_ITEMS = dimensions.judged_items("(SELECT DISTINCT * FROM menu_item)")
_ITEM_CANDIDATES = f"(SELECT *, extract_date AS last_day FROM {_VALIDATED_ITEMS})"

STREAM_MENU_ITEM_HISTORY = f"""
SELECT id AS item_id, effective_date,
    9999 + row_number() OVER (ORDER BY extract_date > DATE '{FIRST_RUN_DATE}', id, effective_date) AS item_key,
    {dimensions.ITEM_ATTRIBUTES}, {dimensions.validity_columns_sql()}
FROM {dimensions.successive_versions_sql(_ITEM_CANDIDATES)}"""

STREAM_MEMBER_QUARANTINE = f"""
SELECT DISTINCT id AS member_id, extract_date, {dimensions.VALIDATION_RULE} AS validation_rule, fault AS reject_reason
FROM {dimensions.judged_members("member_account")} WHERE validation_rule <> 'DB_CONSTRAINT_ERROR'"""

STREAM_ORDER_PRORATION = f"""
SELECT l.order_item_id, l.order_id, l.subtotal, {prorated_amount_sql("discount_amount")} AS discount_amount_prorated,
    {prorated_amount_sql("delivery_fee")} AS delivery_fee_prorated
FROM {latest("order_item")} l JOIN {latest("customer_order")} o USING (order_id)
WHERE l.quantity > 0 AND l.unit_price >= 0"""

STREAM_DAILY_REVENUE = f"""
SELECT restaurant_id, order_datetime::DATE AS order_date, count(*) AS orders,
    count(*) FILTER (order_status = 'COMPLETED') AS completed_orders,
    coalesce(sum(total_amount) FILTER (order_status = 'COMPLETED'), 0)::DECIMAL(20,2) AS revenue
FROM {latest("customer_order")} GROUP BY ALL"""

STREAM_INCREMENTAL_LOAD = f"""{with_clause_for_runs(3)}
SELECT order_id, item_id, order_date, member_id, payment_id, quantity, total_amount FROM fact_3"""
