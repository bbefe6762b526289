"""DuckDB SQL reference queries for the reports on the general sales star schema."""

from __future__ import annotations

from starmart.reports.revenue_sql import percent_change_sql

_CUSTOMER_LINES = """(
    SELECT * FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    WHERE isfinite(l_extendedprice))"""

REVENUE_CUBE = f"""
SELECT ['DETAIL', 'COUNTRY', 'CATEGORY', 'TOTAL'][grouping(n_name, p_type) + 1] AS row_level,
    n_name AS country, p_type AS category, count(*) AS line_count, sum(l_extendedprice) AS revenue
FROM {_CUSTOMER_LINES} JOIN part ON p_partkey = l_partkey
GROUP BY CUBE (n_name, p_type) HAVING count(*) > 0"""

ABOVE_AVERAGE_CUSTOMER_VALUE = f"""
SELECT *, avg(revenue_per_customer) OVER () AS overall_average
FROM (
    SELECT n_name AS country, count(DISTINCT c_custkey) AS customers, sum(l_extendedprice) AS revenue,
        revenue / customers AS revenue_per_customer
    FROM {_CUSTOMER_LINES} GROUP BY n_name)
QUALIFY revenue_per_customer > overall_average"""

_PRICED_LINES = "(SELECT *, l_extendedprice::VARCHAR::DECIMAL(20,2) AS price FROM lineitem WHERE isfinite(l_extendedprice))"
_LINES_WITH_ORDERS = f"{_PRICED_LINES} JOIN orders ON o_orderkey = l_orderkey"
_LINES_WITH_CUSTOMERS = f"{_LINES_WITH_ORDERS} JOIN customer ON c_custkey = o_custkey JOIN nation ON n_nationkey = c_nationkey"

COUNTRY_QUARTER_PIVOT = f"""
SELECT n_name AS country,
    {", ".join(f"(sum(price) FILTER (quarter(o_orderdate) = {n}))::DECIMAL(20,2) AS q{n}" for n in (1, 2, 3, 4))}
FROM {_LINES_WITH_CUSTOMERS} WHERE o_orderdate IS NOT NULL GROUP BY n_name"""

MONTHLY_SALES_TREND = f"""
SELECT *, (sum(revenue) OVER in_time)::DECIMAL(20,2) AS running_total,
    {percent_change_sql("revenue", "lag(revenue) OVER in_time")} AS pct_change,
    avg(revenue) OVER (in_time ROWS 2 PRECEDING) AS moving_average
FROM (
    SELECT strftime(o_orderdate, '%Y-%m') AS order_month, sum(price)::DECIMAL(20,2) AS revenue
    FROM {_LINES_WITH_ORDERS} WHERE o_orderdate IS NOT NULL GROUP BY ALL)
WINDOW in_time AS (ORDER BY order_month) ORDER BY order_month"""

CUSTOMER_SPEND_QUARTILES = f"""
SELECT c_custkey AS customer_key, c_name AS customer_name, n_name AS country, sum(price)::DECIMAL(20,2) AS total_spend,
    ntile(4) OVER (ORDER BY sum(price) DESC, c_custkey)::INT AS spend_quartile
FROM {_LINES_WITH_CUSTOMERS} GROUP BY c_custkey, c_name, n_name"""

TOP_PRODUCT_PER_CATEGORY = f"""
SELECT p_partkey AS product_key, p_type AS category, sum(price)::DECIMAL(20,2) AS revenue
FROM {_PRICED_LINES} JOIN part ON p_partkey = l_partkey GROUP BY p_partkey, p_type
QUALIFY sum(price) = max(sum(price)) OVER (PARTITION BY p_type)"""

_SELLER_LINES = f"""
SELECT n_name AS country, s_name AS seller_name, sum(price)::DECIMAL(24,2) AS total_sales
FROM {_PRICED_LINES} JOIN supplier ON s_suppkey = l_suppkey JOIN nation ON n_nationkey = s_nationkey"""

SELLER_TOTALS = f"{_SELLER_LINES} GROUP BY ALL"

SELLER_RANK_BY_COUNTRY = f"""
SELECT *, (rank() OVER by_sales)::INT AS rnk, (dense_rank() OVER by_sales)::INT AS dense_rnk,
    row_number() OVER (PARTITION BY country ORDER BY total_sales DESC, seller_name NULLS LAST)::INT AS row_num
FROM ({_SELLER_LINES} WHERE abs(l_extendedprice) < 1e12 GROUP BY ALL)
WINDOW by_sales AS (PARTITION BY country ORDER BY total_sales DESC)"""

TOP_SELLER_PER_COUNTRY = f"""
SELECT * FROM ({SELLER_TOTALS}) QUALIFY total_sales = max(total_sales) OVER (PARTITION BY country)"""
