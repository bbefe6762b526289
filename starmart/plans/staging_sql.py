"""DuckDB SQL for staged order lines, with prorated amounts computed in integer cents."""

from __future__ import annotations

from datetime import date

from starmart.plans.schedule import FIRST_RUN_DATE
from starmart.sources.extracts_sql import (
    to_cents,
    from_cents,
    latest,
    rounded_ratio_sql,
)


def prorated_amount_sql(column: str) -> str:
    """Return the SQL expression for the prorated share of line ``l`` in an amount column of its order ``o``."""
    rounded_share = rounded_ratio_sql(
        f"{to_cents('o.' + column)} * {to_cents('l.subtotal')}", to_cents("o.subtotal")
    )
    window_spec = "PARTITION BY l.order_id ORDER BY l.order_item_id"
    preceding_sum = f"coalesce(sum({rounded_share}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    return from_cents(
        f"if(lead(l.order_item_id) OVER ({window_spec}) IS NULL, {to_cents('o.' + column)} - {preceding_sum}, {rounded_share})"
    )


def staged_lines_sql(run_day: date) -> str:
    return f"""
    SELECT *, (subtotal + delivery_fee_prorated - discount_amount_prorated)::DECIMAL(20,2) AS total_amount
    FROM (
        SELECT l.order_item_id, l.order_id, o.order_datetime, o.member_id, o.restaurant_id, l.item_id, o.voucher_id,
            d.delivery_company_id, p.payment_id, l.quantity, l.unit_price, l.subtotal,
            {prorated_amount_sql("discount_amount")} AS discount_amount_prorated,
            {prorated_amount_sql("delivery_fee")} AS delivery_fee_prorated
        FROM {latest("order_item", run_day)} l
        JOIN {latest("customer_order", run_day)} o USING (order_id)
        JOIN (SELECT DISTINCT ON (order_id) * FROM {latest("payment", run_day)} ORDER BY payment_id DESC) p
            USING (order_id)
        LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM {latest("delivery", run_day)} ORDER BY delivery_id DESC) d
            USING (order_id)
        WHERE l.quantity > 0 AND l.unit_price >= 0
            AND o.order_datetime BETWEEN TIMESTAMP '2016-01-01' AND TIMESTAMP '{run_day}')"""


STAGE_ORDER_SALES = staged_lines_sql(FIRST_RUN_DATE)
