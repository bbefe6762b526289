"""DuckDB SQL reference queries for the revenue reports."""

from __future__ import annotations

from starmart.plans.staging_sql import STAGE_ORDER_SALES
from starmart.sources.extracts_sql import (
    to_cents,
    latest,
    rounded_ratio_sql,
    trim_to_null,
)

SALES = f"""(
    SELECT l.order_id, l.subtotal, o.member_id, o.restaurant_id, o.order_datetime, a.state,
        strftime(o.order_datetime, '%Y-%m') AS order_month, {trim_to_null("i.category_name")} AS category
    FROM {latest("order_item")} l
    JOIN {latest("customer_order")} o USING (order_id)
    LEFT JOIN {latest("menu_item")} i USING (item_id)
    LEFT JOIN member_address a USING (address_id))"""

_REVENUE = "sum(subtotal)::DECIMAL(20,2) AS revenue"

MONTHLY_REVENUE = f"SELECT order_month, {_REVENUE} FROM {SALES} GROUP BY ALL"

LINE_SIZE_BUCKETS = f"""
SELECT tiers, CASE WHEN tiers = 4 AND subtotal > 1000 THEN 'Extra Large' WHEN subtotal > 500 THEN 'Large'
    WHEN subtotal >= 100 THEN 'Medium' ELSE 'Small' END AS line_size, count(*) AS line_count, {_REVENUE}
FROM (SELECT subtotal, unnest([3, 4]) AS tiers FROM {latest("order_item")}) GROUP BY ALL"""

QUARTER_PIVOT = f"""
SELECT state,
    {", ".join(f"(sum(subtotal) FILTER (quarter(order_datetime) = {n}))::DECIMAL(20,2) AS q{n}" for n in (1, 2, 3, 4))}
FROM {SALES} GROUP BY state"""

QUARTER_UNPIVOT = f"""
SELECT member_id, year(order_datetime)::INT AS order_year, 'Q' || quarter(order_datetime) AS order_quarter, {_REVENUE}
FROM {SALES} GROUP BY ALL"""

CATEGORY_PIVOT_ROUND_TRIP = f"""
SELECT restaurant_id, coalesce(category, '(none)') AS category, {_REVENUE} FROM {SALES} GROUP BY 1, 2"""

REVENUE_ROLLUP = f"""
WITH sales AS {SALES}
SELECT 'DETAIL' AS row_level, state, category, coalesce(state, '(none)') AS state_label,
    coalesce(category, '(none)') AS category_label, {_REVENUE} FROM sales GROUP BY state, category
UNION ALL
SELECT 'SUBTOTAL', state, NULL, coalesce(state, '(none)'), '(subtotal)', {_REVENUE} FROM sales GROUP BY state
UNION ALL
SELECT 'TOTAL', NULL, NULL, '(grand total)', NULL, {_REVENUE} FROM sales HAVING count(*) > 0"""

REVENUE_GROUPING_SETS = f"""
WITH sales AS {SALES}
SELECT restaurant_id, false AS is_subtotal, category, count(DISTINCT order_id) AS orders, {_REVENUE}
FROM sales GROUP BY restaurant_id, category
UNION ALL
SELECT restaurant_id, true, NULL, count(DISTINCT order_id), {_REVENUE} FROM sales GROUP BY restaurant_id"""

ABOVE_AVERAGE_MONTHS = f"""
WITH months AS ({MONTHLY_REVENUE})
SELECT * FROM months
WHERE {to_cents("revenue")} * (SELECT count(*) FROM months) > (SELECT {to_cents("sum(revenue)")} FROM months)
ORDER BY revenue DESC, order_month"""


def percent_change_sql(current: str, previous: str) -> str:
    """Return SQL for the percent change from ``previous`` to ``current``, rounded exactly to one decimal place."""
    tenths = rounded_ratio_sql(
        f"1000 * {to_cents(f'{current} - {previous}')}", to_cents(previous)
    )
    return f"({tenths}::DECIMAL(30,0) * 0.1)::DECIMAL(24,1)"


MONTHLY_REVENUE_CHANGE = f"""
SELECT *, {percent_change_sql("revenue", "previous_revenue")} AS pct_change
FROM (
    SELECT *, lag(revenue) OVER in_time AS previous_revenue, lead(revenue) OVER in_time AS next_revenue
    FROM ({MONTHLY_REVENUE}) WINDOW in_time AS (ORDER BY order_month))
ORDER BY order_month"""

NET_REVENUE_RUNNING_TOTAL = f"""
SELECT *, (sum(net_revenue) OVER (ORDER BY order_month))::DECIMAL(20,2) AS running_total
FROM (
    SELECT strftime(order_datetime, '%Y-%m') AS order_month, sum(subtotal)::DECIMAL(20,2) AS gross_revenue,
        sum(discount_amount_prorated)::DECIMAL(20,2) AS discount,
        sum(delivery_fee_prorated)::DECIMAL(20,2) AS delivery_fee, sum(total_amount)::DECIMAL(20,2) AS net_revenue
    FROM ({STAGE_ORDER_SALES}) WHERE total_amount IS NOT NULL GROUP BY 1)
ORDER BY order_month"""

RESTAURANT_MOVING_AVERAGE = f"""
SELECT *, (count(*) OVER recent)::INT AS months_used, avg(revenue) OVER recent AS moving_average
FROM (SELECT restaurant_id, order_month, {_REVENUE} FROM {SALES} GROUP BY ALL)
WINDOW recent AS (PARTITION BY restaurant_id ORDER BY order_month ROWS 2 PRECEDING)"""

TOP_ITEM_PER_CATEGORY = f"""
SELECT * FROM (
    SELECT item_id, {trim_to_null("category_name")} AS category, {trim_to_null("item_name")} AS item_name, {_REVENUE}
    FROM {latest("order_item")} JOIN {latest("menu_item")} USING (item_id) GROUP BY ALL)
QUALIFY revenue = max(revenue) OVER (PARTITION BY category)"""
