"""DuckDB SQL reference queries for the member segmentation reports."""

from __future__ import annotations

from starmart.plans.schedule import REPORT_DATE
from starmart.reports.revenue_sql import SALES
from starmart.sources.extracts_sql import latest

MEMBER_SPEND = f"SELECT member_id, sum(subtotal)::DECIMAL(20,2) AS total_spend FROM {SALES} GROUP BY member_id"

RFM_METRICS = f"""
SELECT member_id, (DATE '{REPORT_DATE}' - max(order_datetime)::DATE)::INT AS recency_days, count(*) AS frequency,
    sum(total_amount)::DECIMAL(20,2) AS monetary
FROM {latest("customer_order")} WHERE order_status = 'COMPLETED' AND order_datetime < TIMESTAMP '{REPORT_DATE}'
GROUP BY member_id"""

SPEND_QUARTILES = f"""
SELECT member_id, full_name, total_spend, ntile(4) OVER (ORDER BY total_spend DESC, member_id)::INT AS spend_quartile
FROM ({MEMBER_SPEND}) JOIN {latest("member_account")} USING (member_id)
ORDER BY total_spend DESC, member_id"""

QUARTILE_PROFILE = f"""
SELECT spend_quartile, state, count(*) AS member_count, avg(total_spend) AS average_spend,
    any_value(quartile_average) AS quartile_average_spend
FROM (SELECT *, avg(total_spend) OVER (PARTITION BY spend_quartile) AS quartile_average FROM ({SPEND_QUARTILES}))
LEFT JOIN (SELECT DISTINCT ON (member_id) member_id, state FROM member_address
    WHERE is_default = 'Y' ORDER BY address_id)
    USING (member_id)
GROUP BY spend_quartile, state"""

RFM_SEGMENTS = f"""
SELECT *, concat(r_quartile, f_quartile, m_quartile) AS segment
FROM (
    SELECT *, ntile(4) OVER (ORDER BY recency_days, member_id)::INT AS r_quartile,
        ntile(4) OVER (ORDER BY frequency DESC, member_id)::INT AS f_quartile,
        ntile(4) OVER (ORDER BY monetary DESC, member_id)::INT AS m_quartile
    FROM ({RFM_METRICS}))"""

COHORT_RETENTION = f"""
WITH completed AS (
    SELECT *, date_trunc('month', min(order_datetime) OVER (PARTITION BY member_id)) AS cohort
    FROM {latest("customer_order")} WHERE order_status = 'COMPLETED'),
sizes AS (SELECT cohort, count(DISTINCT member_id) AS cohort_size FROM completed GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, order_datetime)::INT AS months_since,
    count(DISTINCT member_id) AS active_members, cohort_size, active_members / cohort_size AS retention,
    sum(total_amount)::DECIMAL(20,2) AS revenue
FROM completed JOIN sizes USING (cohort) GROUP BY cohort_month, months_since, cohort_size"""

GROUP_ORDER_CIRCLES = """
WITH RECURSIVE pairs AS (
    SELECT leader_member_id AS a, leader_member_id AS b FROM group_order
    UNION
    SELECT unnest([leader_member_id, member_id]), unnest([member_id, leader_member_id])
    FROM group_order JOIN group_order_participant USING (group_order_id) WHERE participant_status = 'JOINED'),
reached(member_id, origin) AS (
    SELECT a, a FROM pairs GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN pairs ON a = member_id WHERE origin < b),
people AS (SELECT member_id, min(origin) AS circle_id FROM reached GROUP BY member_id),
led AS (SELECT circle_id, count(*) AS circle_groups
    FROM people JOIN group_order ON leader_member_id = member_id GROUP BY 1)
SELECT member_id, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size, circle_groups
FROM people JOIN led USING (circle_id)"""
