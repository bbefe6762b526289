"""DuckDB SQL for the expected warehouse after successive loads, using natural keys rather than surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from starmart.plans.schedule import (
    FIRST_RUN_DATE,
    REPORT_DATE,
    SECOND_RUN_DATE,
    THIRD_RUN_DATE,
)
from starmart.plans.staging_sql import staged_lines_sql
from starmart.reports.revenue_sql import percent_change_sql
from starmart.scenarios import dimensions_sql as dimensions
from starmart.sources.extracts_sql import latest

_RUN_DATES = {1: FIRST_RUN_DATE, 2: SECOND_RUN_DATE, 3: THIRD_RUN_DATE}

# Per dimension: the fact table's join key, and a function that returns SQL for the valid rows on a run date.
_VALID_DIMENSION_ROWS = {
    "MEMBER": (
        "member_id",
        lambda run_day: f"{dimensions.members(run_day)} WHERE fault IS NULL",
    ),
    "RESTAURANT": ("restaurant_id", dimensions.restaurants),
    "MENU_ITEM": (
        "item_id",
        lambda run_day: f"{dimensions.items(run_day)} WHERE fault IS NULL",
    ),
    "VOUCHER": (
        "voucher_id",
        lambda run_day: f"{dimensions.vouchers(run_day)} UNION SELECT -1",
    ),
    "DELIVERY_COMPANY": (
        "delivery_company_id",
        lambda run_day: f"{dimensions.companies(run_day)} UNION SELECT -1",
    ),
    "PAYMENT": ("payment_id", dimensions.payments),
}

_AMOUNTS = ("discount_amount_prorated", "delivery_fee_prorated", "total_amount")
_MEASURES = ", ".join(("quantity", "unit_price", "subtotal", *_AMOUNTS))
_COMPARED_COLUMNS = f"order_id, item_id, order_date, voucher_id, delivery_company_id, payment_id, {_MEASURES}"


def _run_ctes(
    n: int,
    run_day: date,
    overrides: Mapping[str, str] | None = None,
    line_filter: str = "true",
) -> str:
    """Return the CTEs for the dimension ids, the loadable lines and the fact table after run ``n``.

    ``overrides`` replaces the valid rows of the given dimensions. Only lines matching ``line_filter`` are staged.
    """
    valid_rows = {
        name: rows_sql(run_day) for name, (_, rows_sql) in _VALID_DIMENSION_ROWS.items()
    } | dict(overrides or {})
    dimension_ctes = ", ".join(
        f"{name}_{n} AS (SELECT id FROM {rows} {f'UNION FROM {name}_{n - 1}' if n > 1 else ''})"
        for name, rows in valid_rows.items()
    )
    id_exists = {
        name: f"{column} IN (FROM {name}_{n})"
        for name, (column, _) in _VALID_DIMENSION_ROWS.items()
    }
    amounts_valid = " AND ".join(
        f"coalesce({amount} BETWEEN 0 AND 99999999.99, false)" for amount in _AMOUNTS
    )
    prev_fact = (
        f"fact_{n - 1}"
        if n > 1
        else f"(SELECT *, 1 AS inserted_in, 1 AS written_in FROM loadable_{n} LIMIT 0)"
    )
    return f"""{dimension_ctes}, staged_{n} AS ({staged_lines_sql(run_day)}),
    kept_{n} AS (
        FROM staged_{n} WHERE {line_filter} AND subtotal >= 0
            AND {id_exists["MEMBER"]} AND {id_exists["RESTAURANT"]} AND {id_exists["MENU_ITEM"]} AND {id_exists["PAYMENT"]}),
    loadable_{n} AS (
        SELECT order_id, item_id, order_datetime::DATE AS order_date, member_id, restaurant_id,
            if({id_exists["VOUCHER"]}, voucher_id, -1) AS voucher_id,
            if({id_exists["DELIVERY_COMPANY"]}, delivery_company_id, -1) AS delivery_company_id,
            payment_id, quantity, unit_price, subtotal, {", ".join(f"{a}::DECIMAL(10,2) AS {a}" for a in _AMOUNTS)}
        FROM kept_{n} WHERE order_id IN (
            SELECT order_id FROM kept_{n} GROUP BY order_id
                HAVING count(*) = count(DISTINCT item_id) AND bool_and({amounts_valid}))),
    written_{n} AS (FROM loadable_{n} ANTI JOIN {prev_fact} USING ({_COMPARED_COLUMNS})),
    fact_{n} AS (
        SELECT w.*, coalesce(f.inserted_in, {n}) AS inserted_in, {n} AS written_in
        FROM written_{n} w LEFT JOIN {prev_fact} f ON f.order_id = w.order_id AND f.item_id = w.item_id
        UNION ALL
        FROM {prev_fact} ANTI JOIN written_{n} USING (order_id, item_id))"""


def with_clause_for_runs(num_runs: int) -> str:
    """Return a WITH clause that defines ``fact_1`` to ``fact_<num_runs>``."""
    return "WITH " + ", ".join(
        _run_ctes(n, _RUN_DATES[n]) for n in range(1, num_runs + 1)
    )


def _differences(n: int) -> str:
    return f"""
    SELECT order_id, count(*) AS fact_rows, sum(f.total_amount)::DECIMAL(20,2) AS fact_total,
        o.total_amount AS order_total,
        (fact_total - order_total)::DECIMAL(20,2) AS difference
    FROM fact_{n} f JOIN {latest("customer_order", _RUN_DATES[n])} o USING (order_id)
    GROUP BY order_id, o.total_amount HAVING difference <> 0"""


def _sizes(n: int) -> dict[str, str]:
    """Return a scalar subquery for the row count of each loaded table after run ``n``."""
    relations = {f"DIM_{name}": f"{name}_{n}" for name in _VALID_DIMENSION_ROWS} | {
        "FACT_ORDER_SALES": f"fact_{n}"
    }
    if n == 2:
        relations |= {
            "DIM_MEMBER": f"({dimensions.SCD2_MEMBER_SYNC})",
            "DIM_MENU_ITEM": f"({dimensions.SCD2_MENU_ITEM_SYNC})",
        }
    return {
        name: f"(SELECT count(*) FROM {relation})"
        for name, relation in relations.items()
    }


def _mismatches(n: int) -> dict[str, str]:
    source_line_count = f"(SELECT count(*) FROM {latest('order_item', _RUN_DATES[n])})"
    return {
        "ROW_COUNT_MISMATCH": f"abs({source_line_count} - (SELECT count(*) FROM fact_{n}))",
        "ORDER_TOTAL_MISMATCH": f"(SELECT count(*) FROM ({_differences(n)}))",
    }


_CALENDAR_ROW_COUNT = {"DIM_DATE": "DATE '2027-01-01' - DATE '2016-01-01'"}
_REJECTED_COUNTS = {
    "MEMBER_REJECTED": f"(SELECT count(fault) FROM {dimensions.members(FIRST_RUN_DATE)})",
    "MENU_ITEM_REJECTED": f"(SELECT count(fault) FROM {dimensions.items(FIRST_RUN_DATE)})",
}

INITIAL_LOAD = with_clause_for_runs(1) + " UNION ALL ".join(
    f"SELECT '{measure}' AS measure, {count_sql} AS n"
    for measure, count_sql in (
        _CALENDAR_ROW_COUNT | _sizes(1) | _REJECTED_COUNTS | _mismatches(1)
    ).items()
)

INCREMENTAL_LOAD = with_clause_for_runs(2) + " UNION ALL ".join(
    f"SELECT '{measure}' AS measure, {before_sql} AS n_before, {(_sizes(2) | _mismatches(2))[measure]} AS n_after"
    for measure, before_sql in (_sizes(1) | _mismatches(1)).items()
)

FACT_FULL_LOAD = (
    f"{with_clause_for_runs(1)} SELECT * EXCLUDE (inserted_in, written_in) FROM fact_1"
)


def _current_versions_sql(versions: str, key: str) -> str:
    """Return SQL for each id's current SCD2 version after the first run and after the second run."""
    return f"""(
    SELECT *, unnest([if(effective_date = first_start, 1, NULL), if(current_flag = 'Y', 2, NULL)]) AS after_run
    FROM (SELECT *, min(effective_date) OVER (PARTITION BY {key}) AS first_start FROM ({versions})))"""


_FACT_WITH_VERSIONS = f"""fact_2 f
JOIN {_current_versions_sql(dimensions.SCD2_MEMBER_SYNC, "member_id")} m
    ON m.member_id = f.member_id AND m.after_run = f.written_in
JOIN {_current_versions_sql(dimensions.SCD2_MENU_ITEM_SYNC, "item_id")} i
    ON i.item_id = f.item_id AND i.after_run = f.inserted_in"""

FACT_MERGE = f"""{with_clause_for_runs(2)}
SELECT order_id, f.item_id,
    CASE WHEN inserted_in = 2 THEN 'INSERTED' WHEN written_in = 2 THEN 'UPDATED' ELSE 'UNCHANGED' END AS action,
    order_date, f.member_id, m.effective_date AS member_effective_date, i.effective_date AS item_effective_date,
    restaurant_id, voucher_id, delivery_company_id, payment_id, {_MEASURES}
FROM {_FACT_WITH_VERSIONS}"""

CHANGES_ONLY_LOAD = f"""
SELECT * EXCLUDE (member_effective_date, item_effective_date) FROM ({FACT_MERGE}) WHERE action <> 'UNCHANGED'
"""

_MISMATCHED_ORDERS_FILTER = f"""order_id IN (
    SELECT order_id FROM {latest("customer_order", SECOND_RUN_DATE)} o WHERE order_datetime < DATE '{FIRST_RUN_DATE}'
        AND total_amount IS DISTINCT FROM (SELECT sum(total_amount) FROM fact_1 f WHERE f.order_id = o.order_id))"""
_REPAIRED_IDS = {name: f"{name}_1" for name in _VALID_DIMENSION_ROWS} | {
    "PAYMENT": f"""{dimensions.payments(SECOND_RUN_DATE)}
        WHERE id IN (SELECT payment_id FROM {latest("payment", SECOND_RUN_DATE)} WHERE {_MISMATCHED_ORDERS_FILTER})"""
}

REPAIR_ORDERS = f"""{with_clause_for_runs(1)}, {_run_ctes(2, SECOND_RUN_DATE, _REPAIRED_IDS, _MISMATCHED_ORDERS_FILTER)}
SELECT order_id, item_id,
    CASE WHEN inserted_in = 2 THEN 'INSERTED' WHEN written_in = 2 THEN 'UPDATED' ELSE 'UNCHANGED' END AS action,
    * EXCLUDE (order_id, item_id, inserted_in, written_in)
FROM fact_2"""

_HISTORIES = {
    "MEMBER": dimensions.nightly_versions_sql(
        dimensions.judged_members, "member_account", "member_id", REPORT_DATE
    ),
    "MENU_ITEM": dimensions.nightly_versions_sql(
        dimensions.judged_items, "menu_item", "item_id", REPORT_DATE
    ),
}
_VALID_FROM = "if(effective_date = min(effective_date) OVER (PARTITION BY id), DATE '0001-01-01', effective_date)"

WAREHOUSE_BACKFILL = f"""WITH {_run_ctes(1, REPORT_DATE, _HISTORIES)}
SELECT order_id, item_id, order_date, member_id, m.effective_date AS member_effective_date, member_type,
    i.effective_date AS item_effective_date, item_category, super_deal, total_amount
FROM fact_1
ASOF JOIN (SELECT *, {_VALID_FROM} AS since FROM {_HISTORIES["MEMBER"]}) m
    ON m.id = member_id AND order_date >= m.since
ASOF JOIN (SELECT *, {_VALID_FROM} AS since FROM {_HISTORIES["MENU_ITEM"]}) i
    ON i.id = item_id AND order_date >= i.since"""

QUARANTINED_ORDERS = f"""{with_clause_for_runs(1)}
SELECT order_id, CASE
        WHEN count(*) > count(DISTINCT item_id) THEN 'DUPLICATE_ITEM'
        WHEN count(*) > count(total_amount) THEN 'NULL_AMOUNT'
        WHEN max(greatest({", ".join(f"abs({amount})" for amount in _AMOUNTS)})) >= 100000000 THEN 'AMOUNT_TOO_LARGE'
        ELSE 'NEGATIVE_AMOUNT' END AS reason,
    count(*) AS line_count, sum(subtotal)::DECIMAL(20,2) AS subtotal
FROM kept_1 ANTI JOIN loadable_1 USING (order_id) GROUP BY order_id"""

LOAD_RESTART = f"""{with_clause_for_runs(2)}
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS fact_rows, count(DISTINCT order_id) AS orders,
    count(DISTINCT member_key) AS member_versions, sum(total_amount)::DECIMAL(20,2) AS total_amount,
        0::BIGINT AS orphan_rows
FROM {_FACT_WITH_VERSIONS} GROUP BY 1"""

RECONCILE_ORDER_TOTALS = with_clause_for_runs(2) + _differences(2)

_VERIFICATION_MEASURES = {
    "ROWS": _CALENDAR_ROW_COUNT | _sizes(2),
    "ACTIVE": {
        f"DIM_{name}": f"(SELECT count(*) FROM {name}_2)"
        for name in ("MEMBER", "MENU_ITEM")
    },
    "EXPIRED": {
        f"DIM_{name}": f"{_sizes(2)[f'DIM_{name}']} - (SELECT count(*) FROM {name}_2)"
        for name in ("MEMBER", "MENU_ITEM")
    },
    "CHECK": _mismatches(2)
    | {f"ORPHAN_{name}": "0" for name in ("DATE", "MEMBER", "RESTAURANT", "ITEM")},
}

WAREHOUSE_VERIFICATION = with_clause_for_runs(2) + " UNION ALL ".join(
    f"SELECT '{section}' AS section, '{subject}' AS subject, {count_sql} AS n"
    for section, counts in _VERIFICATION_MEASURES.items()
    for subject, count_sql in counts.items()
)

STAR_SALES_REPORT = f"""{with_clause_for_runs(2)}
SELECT year(order_date)::INT AS year_number, if(isodow(order_date) > 5, 'Y', 'N') AS is_weekend, member_type, category,
    item_type, payment_method, count(*) AS line_count, count(DISTINCT order_id) AS orders,
    count(nullif(voucher_id, -1)) AS voucher_lines, count(nullif(delivery_company_id, -1)) AS carried_lines,
    sum(discount_amount_prorated)::DECIMAL(20,2) AS discount, sum(delivery_fee_prorated)::DECIMAL(20,2) AS delivery_fee,
    sum(total_amount)::DECIMAL(20,2) AS net_revenue
FROM {_FACT_WITH_VERSIONS}
JOIN ({dimensions.SCD1_RESTAURANT_MERGE}) r USING (restaurant_id)
JOIN ({dimensions.SCD1_PAYMENT_MERGE}) p USING (payment_id)
GROUP BY ALL"""

STAR_BI_REPORTS = f"""{with_clause_for_runs(2)}
SELECT *, (sum(revenue) OVER in_time)::DECIMAL(20,2) AS running_total,
    {percent_change_sql("revenue", "lag(revenue) OVER in_time")} AS pct_change,
    avg(revenue) OVER (in_time ROWS 2 PRECEDING) AS moving_average
FROM (
    SELECT ['DETAIL', 'SUBTOTAL', NULL, 'TOTAL'][grouping(category, item_category) + 1] AS row_level, category,
        item_category, strftime(order_date, '%Y-%m') AS order_month, sum(total_amount)::DECIMAL(20,2) AS revenue
    FROM {_FACT_WITH_VERSIONS} JOIN ({dimensions.SCD1_RESTAURANT_MERGE}) r USING (restaurant_id)
    GROUP BY order_month, ROLLUP (category, item_category))
WINDOW in_time AS (PARTITION BY row_level, category, item_category ORDER BY order_month)"""

FACT_ORPHAN_REPORT = with_clause_for_runs(1) + " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension_name, {column} AS missing_id, count(*) AS line_count,
        count(DISTINCT order_id) AS orders, sum(subtotal)::DECIMAL(20,2) AS subtotal
    FROM staged_1 WHERE {column} IS NOT NULL AND {column} NOT IN (FROM {name}_1) GROUP BY {column}"""
    for name, (column, _) in _VALID_DIMENSION_ROWS.items()
)
