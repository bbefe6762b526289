"""DuckDB SQL equivalent of the revenue forecast, fitted on a gap-filled daily series."""

from __future__ import annotations

from starmart.plans.schedule import REPORT_DATE
from starmart.sources.extracts_sql import latest

DAILY_REVENUE_FORECAST = f"""
WITH sold AS (
    SELECT restaurant_id, order_datetime::DATE - DATE '{REPORT_DATE}' AS t, sum(total_amount)::DOUBLE AS y
    FROM {latest("customer_order")}
    WHERE order_status = 'COMPLETED' AND order_datetime >= DATE '2016-01-01' AND order_datetime < DATE '{REPORT_DATE}'
    GROUP BY ALL),
days AS (SELECT restaurant_id, unnest(range(min(t), 0)) AS t FROM sold GROUP BY restaurant_id HAVING min(t) <= -28),
weekdays AS (
    SELECT restaurant_id, (t % 7 + 7) % 7 AS ahead, count(*) AS n, avg(t) AS mean_t, avg(coalesce(y, 0)) AS mean_y,
        regr_sxy(coalesce(y, 0), t) AS sxy, regr_sxx(coalesce(y, 0), t) AS sxx
    FROM days LEFT JOIN sold USING (restaurant_id, t) GROUP BY ALL)
SELECT restaurant_id, DATE '{REPORT_DATE}' + ahead::INT AS forecast_date, (sum(n) OVER series)::INT AS history_days,
    mean_y + (ahead - mean_t) * sum(sxy) OVER series / sum(sxx) OVER series AS forecast
FROM weekdays WINDOW series AS (PARTITION BY restaurant_id)"""
