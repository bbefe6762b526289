"""Snapshots, merges, updates and deletes in DuckDB SQL."""

from __future__ import annotations

from datetime import date

from starmart.plans.schedule import FIRST_RUN_DATE
from starmart.sources.extracts_sql import latest
from starmart.sources.operational import SOURCE_TABLES

_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name.upper()}' AS table_name, (SELECT count(*) FROM {name}) AS raw_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
        (SELECT count(*) FROM {latest(name)}) AS current_rows"""
    for name in SOURCE_TABLES
)

SOURCE_SNAPSHOT = f"""
SELECT table_name, raw_rows, raw_rows - distinct_rows AS repeated_rows, distinct_rows - current_rows AS superseded_rows,
    current_rows, printf('%-30s | %8d', table_name, current_rows) AS summary
FROM ({_COUNTS})"""

_PURGE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(gone.{key}) AS deleted_rows,
        count(*) - count(gone.{key}) AS rows_after
    FROM {latest(table)} kept LEFT JOIN gone_{key}s gone ON gone.{key} = kept.{key}"""
    for key, tables in (
        ("member_id", ("member_account", "member_address", "customer_order")),
        ("order_id", ("order_item", "payment", "delivery")),
    )
    for table in tables
)

PURGE_MEMBERS = f"""
WITH gone_member_ids AS (
    SELECT member_id FROM {latest("member_account")} WHERE upper(trim(member_status, ' ')) = 'DEACTIVATED'),
gone_order_ids AS (SELECT order_id FROM {latest("customer_order")} SEMI JOIN gone_member_ids USING (member_id))
{_PURGE_COUNTS}"""

CLEAR_PICKUP_ADDRESSES = """
SELECT group_order_id, order_type, if(order_type = 'PICKUP', NULL, g.address_id) AS address_id,
    order_type = 'PICKUP' AND g.address_id IS NOT NULL AS changed
FROM group_order g"""


def _deduplicated_lines_sql(as_of: date = date.max) -> str:
    return f"""(
    SELECT DISTINCT ON (order_id, item_id) order_id, item_id, quantity, unit_price, subtotal
    FROM {latest("order_item", as_of)} ORDER BY order_item_id DESC)"""


MERGE_INSERT_ONLY = f"""
SELECT *, false AS inserted FROM {_deduplicated_lines_sql(FIRST_RUN_DATE)}
UNION ALL
SELECT *, true FROM {_deduplicated_lines_sql()} ANTI JOIN {_deduplicated_lines_sql(FIRST_RUN_DATE)} USING (order_id, item_id)"""

MERGE_UPDATE_ONLY = f"""
SELECT order_id, item_id, coalesce(s.quantity, t.quantity) AS quantity, t.unit_price,
    coalesce(s.subtotal, t.subtotal) AS subtotal,
    coalesce(s.quantity <> t.quantity OR s.subtotal <> t.subtotal, false) AS updated
FROM {_deduplicated_lines_sql(FIRST_RUN_DATE)} t LEFT JOIN {_deduplicated_lines_sql()} s USING (order_id, item_id)"""
