"""Test boundary conditions and precedence rules on small datasets with hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from starmart.plans import verification
from starmart.plans.schedule import FIRST_RUN_DATE, SECOND_RUN_DATE
from starmart.reports import (
    history,
    profiling,
    quality,
    reconciliation,
    revenue,
    segments,
    trade,
)
from starmart.scenarios import loads, orders
from tests.builders import rows_of, write_tables

CENT = Decimal("0.01")
LATER_EXTRACT = {"extract_date": "2026-03-01"}


def rows_to_dicts(columns: str, rows) -> list[dict]:
    """Convert value tuples to row dicts. Short tuples omit trailing columns, which keep their defaults."""
    return [dict(zip(columns.split(), row)) for row in rows]


def add_sequential_ids(id_column: str, *rows: dict) -> list[dict]:
    return [{id_column: n, **row} for n, row in enumerate(rows, 1)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and returns its sorted rows."""
    return lambda job, *columns, **tables: rows_of(
        job(spark, write_tables(tmp_path, **tables)), *columns
    )


def test_group_orders_expand_to_leader_orders_then_participant_orders(run):
    groups = [
        ("OPEN", "PICKUP"),
        ("CLOSED", "DELIVERY"),
        ("CLOSED", "PICKUP"),
        ("CHECKED_OUT", "X"),
        ("open", "X"),
    ]
    participants = [
        (2, 5, "JOINED"),
        (1, 9, "JOINED"),
        *[(1, 8, "JOINED")] * 2,
        (1, 7, "LEFT"),
        (404, 7, "JOINED"),
    ]
    assert run(
        orders.expand_group_orders,
        *(
            "order_id",
            "group_order_id",
            "participant_id",
            "address_id",
            "order_status",
            "payment_status",
        ),
        "minute(order_datetime)",
        customer_order=[{"order_id": 10}],
        group_order=add_sequential_ids(
            "group_order_id",
            *rows_to_dicts(
                "group_status order_type address_id", [(*group, 3) for group in groups]
            ),
        ),
        group_order_participant=add_sequential_ids(
            "participant_id",
            *rows_to_dicts("group_order_id member_id participant_status", participants),
        ),
    ) == [
        (11, 1, None, None, "PENDING", "UNPAID", 18),
        (12, 2, None, 3, "PREPARING", "PAID", 18),
        (13, 3, None, None, "CONFIRMED", "PAID", 18),
        (14, 4, None, None, "COMPLETED", "PAID", 18),
        (15, 5, None, None, "CANCELLED", "FAILED", 18),
        (16, 1, 3, None, "CONFIRMED", "UNPAID", 22),
        (17, 1, 4, None, "PENDING", "UNPAID", 22),
        (18, 1, 2, None, "CONFIRMED", "UNPAID", 22),
        (19, 2, 1, 3, "PREPARING", "PAID", 22),
    ]


def test_order_status_maps_to_delivery_status(run):
    statuses = (
        "COMPLETED",
        "OUT_FOR_DELIVERY",
        "PREPARING",
        "CONFIRMED",
        "REFUNDED",
        "PENDING",
        "completed",
    )
    undeliverable = [
        {"address_id": 1},
        {"order_type": "DELIVERY"},
        {"order_type": "DELIVERY", "address_id": 404},
    ]
    deliverable = (
        {"order_type": "DELIVERY", "address_id": 1, "order_status": status}
        for status in statuses
    )
    assert run(
        orders.derive_deliveries,
        *(
            "order_id",
            "delivery_id",
            "delivery_status",
            "has_rider",
            "minute(delivered_datetime)",
        ),
        member_address=[{"address_id": 1}],
        customer_order=add_sequential_ids("order_id", *undeliverable, *deliverable),
    ) == [
        (4, 1, "DELIVERED", True, 35),
        (5, 2, "PICKED_UP", True, None),
        (6, 3, "ASSIGNED", True, None),
        (7, 4, "PENDING", False, None),
        (8, 5, "FAILED", False, None),
        (9, 6, "CANCELLED", False, None),
        (10, 7, "CANCELLED", False, None),
    ]


def test_fact_table_is_reconciled_by_row_count_and_order_total(spark, tmp_path):
    source = write_tables(
        tmp_path,
        member_account=[{}],
        restaurant=[{}],
        menu_item=[{}],
        customer_order=[
            *add_sequential_ids(
                "order_id",
                {},
                {"total_amount": 10.01},
                {"subtotal": 20, "total_amount": 20},
                {"member_id": 9},
            ),
            {"order_id": 1, "total_amount": 7, **LATER_EXTRACT},
        ],
        order_item=add_sequential_ids(
            "order_item_id",
            *({"order_id": n} for n in (1, 2, 3, 4)),
            {"order_id": 3, "item_id": 404},
        ),
        payment=add_sequential_ids(
            "payment_id", *({"order_id": n} for n in (1, 2, 3, 4))
        ),
    )
    report = loads.run_loads(spark, source, FIRST_RUN_DATE, SECOND_RUN_DATE)
    total_mismatches_df = verification.find_order_total_mismatches(
        report.extracts, report.warehouse
    )
    assert rows_of(total_mismatches_df) == [
        (1, 1, 10, 7, 3),
        (2, 1, 10, 10 + CENT, -CENT),
        (3, 1, 10, 20, -10),
    ]
    mismatch_counts_df = report.measures().filter("measure LIKE '%MISMATCH'")
    assert rows_of(mismatch_counts_df) == [
        ("ORDER_TOTAL_MISMATCH", 3),
        ("ROW_COUNT_MISMATCH", 2),
    ]


def test_orphan_line_is_counted_for_each_dimension_missing_its_key(run):
    assert run(
        loads.fact_orphan_report,
        member_account=[{}, {"member_id": 2, "email": None}],
        restaurant=[{}, {"restaurant_id": 2, **LATER_EXTRACT}],
        menu_item=[{}],
        customer_order=add_sequential_ids(
            "order_id",
            {},
            *rows_to_dicts("member_id restaurant_id voucher_id", [(2, 1, 8), (2, 2)]),
        ),
        order_item=add_sequential_ids(
            "order_item_id",
            *({"order_id": n} for n in (1, 2, 3)),
            {"order_id": 2, "item_id": 9},
        ),
        payment=add_sequential_ids(
            "payment_id",
            {"order_id": 1},
            {"order_id": 2},
            {"order_id": 3, "payment_method": " "},
        ),
        delivery=[{"delivery_id": 1, "order_id": 3, "delivery_company_id": 6}],
    ) == [
        ("DELIVERY_COMPANY", 6, 1, 1, 10),
        ("MEMBER", 2, 3, 2, 30),
        ("MENU_ITEM", 9, 1, 1, 10),
        ("PAYMENT", 3, 1, 1, 10),
        ("RESTAURANT", 2, 1, 1, 10),
        ("VOUCHER", 8, 2, 1, 20),
    ]


def test_payment_mismatch_is_classified_by_first_matching_rule(run):
    payments = [
        (1, 10, " success "),
        (2, 10, "SUCCESS"),
        (3, 10, "FAILED"),
        (4, 10, "SUCCESS"),
        (4, 10, "SUCCESS"),
    ]
    payments += [(5, 9.99, "SUCCESS"), (404, 10, "SUCCESS")]
    assert run(
        reconciliation.reconcile_payments,
        customer_order=add_sequential_ids(
            "order_id",
            {},
            {"payment_status": "paid"},
            {},
            {},
            {},
            {"payment_status": "UNPAID"},
        ),
        payment=add_sequential_ids(
            "payment_id",
            *rows_to_dicts("order_id payment_amount payment_status", payments),
        ),
    ) == [
        (2, 1, 10, 0, "UNEXPECTED"),
        (3, 0, 0, 10, "MISSING"),
        (4, 2, 20, 10, "OVERPAID"),
        (5, 1, 10 - CENT, 10, "UNDERPAID"),
    ]


def test_unstaged_line_gets_first_matching_exclusion_reason(run):
    timestamps = (
        "2015-12-31 23:59:59",
        "2016-01-01",
        "2026-01-01",
        "2026-01-01 00:00:01",
        "2020-01-01",
    )
    invalid_lines = [
        {"order_id": 404, "quantity": 0, "unit_price": -1},
        {"order_id": 404, "unit_price": -0.01},
    ]
    zero_price_lines = [{"order_id": n, "unit_price": 0} for n in (1, 2, 2, 3, 4, 5, 6)]
    payments = [
        {"order_id": 2, "payment_status": "FAILED"},
        {"order_id": 3},
        {"order_id": 5, **LATER_EXTRACT},
    ]
    assert run(
        reconciliation.reconcile_line_counts,
        customer_order=add_sequential_ids(
            "order_id", *({"order_datetime": ts} for ts in timestamps), LATER_EXTRACT
        ),
        order_item=add_sequential_ids(
            "order_item_id", *invalid_lines, *zero_price_lines
        ),
        payment=add_sequential_ids("payment_id", *payments),
    ) == [
        ("BAD_QUANTITY", 1, 1, 10),
        ("BEFORE_CALENDAR", 1, 1, 10),
        ("FUTURE_ORDER_DATE", 1, 1, 10),
        ("NEGATIVE_PRICE", 1, 1, 10),
        ("NO_ORDER", 1, 1, 10),
        ("NO_PAYMENT", 1, 1, 10),
        ("STAGED", 3, 2, 30),
    ]


def test_source_integrity_counts_row_in_every_check_it_fails(run):
    invalid_orders = [
        {"subtotal": 10.01, "order_type": "DELIVERY", "voucher_id": 404},
        {"address_id": 404, "delivery_fee": 1},
    ]
    assert dict(
        run(
            quality.source_integrity,
            member_account=[{"email": None}],
            voucher=[{"voucher_id": 1, "voucher_code": None}],
            customer_order=add_sequential_ids(
                "order_id", {"order_type": "delivery", "voucher_id": 1}, *invalid_orders
            ),
            order_item=add_sequential_ids(
                "order_item_id", {"order_id": 1}, {"order_id": 1, "quantity": 2}
            ),
            payment=add_sequential_ids(
                "payment_id", {"order_id": 1}, {"order_id": 404}, {"order_id": 404}
            ),
            delivery=[
                {"delivery_id": 1, "order_id": 404},
                {"delivery_id": 1, "order_id": 1, **LATER_EXTRACT},
            ],
            group_order_participant=add_sequential_ids(
                "participant_id", {}, {"member_id": 404}
            ),
        )
    ) == {
        "Orders with wrong total_amount": 2,
        "Delivery orders missing address_id": 1,
        "Order items with wrong subtotal": 1,
        "Payments without matching order": 2,
        "Deliveries without matching order": 0,
        "Group participants not in member table": 1,
        "Orders referencing invalid voucher_id": 1,
        "Orders referencing invalid address_id": 1,
    }


def test_order_changes_use_exact_comparison_and_ignore_reverted_changes(run):
    later_rows = [
        {"total_amount": 4, "voucher_id": 3},
        {"order_status": "completed"},
        {"total_amount": 99},
        {},
        {},
    ]
    assert run(
        reconciliation.order_changes,
        customer_order=[
            *add_sequential_ids("order_id", {}, {}, {}, {"extract_date": "2026-01-01"}),
            *add_sequential_ids(
                "order_id", *({**row, **LATER_EXTRACT} for row in later_rows)
            ),
            {"order_id": 3, "extract_date": "2026-04-01"},
        ],
    ) == [
        (1, "CHANGED", "voucher_id,total_amount", -6),
        (2, "CHANGED", "order_status", 0),
        (5, "NEW", None, 10),
    ]


def test_staging_drops_invalid_rows_but_keeps_rows_rejected_by_sync(run):
    assert run(
        reconciliation.staging_yield,
        member_account=add_sequential_ids(
            "member_id", {"full_name": None}, LATER_EXTRACT
        ),
        restaurant=add_sequential_ids(
            "restaurant_id",
            {"rating_avg": 5},
            {"rating_avg": 5.01},
            {"restaurant_name": " "},
        ),
        menu_item=add_sequential_ids(
            "item_id", {"category_name": " "}, {"category_name": None}
        ),
        voucher=add_sequential_ids(
            "voucher_id", {"discount_amount": None}, {"min_order_amount": -0.01}
        ),
        payment=rows_to_dicts(
            "payment_id order_id payment_method extract_date",
            [(1, 1), (1, 1, "", "2026-01-01")],
        ),
    ) == [
        ("DELIVERY_COMPANY", 0, 0, 0),
        ("MEMBER", 1, 1, 0),
        ("MENU_ITEM", 2, 1, 1),
        ("PAYMENT", 1, 0, 1),
        ("RESTAURANT", 3, 1, 2),
        ("VOUCHER", 2, 1, 1),
    ]


def test_line_size_bucket_boundaries(run):
    lines = add_sequential_ids(
        "order_item_id",
        *(
            {"subtotal": amount}
            for amount in (-1, 99.99, 100, 500, 500.01, 1000, 1000.01)
        ),
    )
    assert run(revenue.line_size_buckets, order_item=lines) == [
        (3, "Large", 3, 2500 + 2 * CENT),
        (3, "Medium", 2, 600),
        (3, "Small", 2, 99 - CENT),
        (4, "Extra Large", 1, 1000 + CENT),
        (4, "Large", 2, 1500 + CENT),
        (4, "Medium", 2, 600),
        (4, "Small", 2, 99 - CENT),
    ]


def test_vip_upgrade_window_spans_90_days_before_to_89_days_after(run):
    upgrade_date = date(2025, 6, 1)
    type_history = [(1, "NORMAL", -9), (1, "GOLD", -5), (1, " VIP", 0), (1, "VIP", 3)]
    type_history += [(2, "VIP", 0), (3, "NORMAL", -1), (3, "VIP", 0)]
    amount_by_offset = {-91: 1, -90: 2, -1: 4, 0: 8, 89: 16, 90: 32}
    assert run(
        history.vip_upgrade_effect,
        member_account=[
            {
                "member_id": member_id,
                "member_type": member_type,
                "extract_date": upgrade_date + timedelta(day_offset),
            }
            for member_id, member_type, day_offset in type_history
        ],
        customer_order=[
            {
                "order_id": amount,
                "order_datetime": f"{upgrade_date + timedelta(day_offset)} 23:59",
                "total_amount": amount,
            }
            for day_offset, amount in amount_by_offset.items()
        ],
    ) == [(1, upgrade_date, 2, 6, 2, 24), (3, upgrade_date, 0, 0, 0, 0)]


def test_cohorts_start_at_first_completed_order_and_use_calendar_months(run):
    order_dates = [
        (1, "2024-12-31"),
        (1, "2025-01-01"),
        (1, "2025-01-31"),
        (2, "2024-12-01"),
        (3, "2025-03-01"),
    ]
    completed = (
        {"member_id": member_id, "order_datetime": order_date}
        for member_id, order_date in order_dates
    )
    cancelled = {
        "member_id": 3,
        "order_datetime": "2024-12-05",
        "order_status": "CANCELLED",
    }
    assert run(
        segments.cohort_retention,
        customer_order=add_sequential_ids("order_id", cancelled, *completed),
    ) == [
        ("2024-12", 0, 2, 2, 1, 20),
        ("2024-12", 1, 1, 2, 0.5, 20),
        ("2025-03", 0, 1, 1, 1, 10),
    ]


def test_quartiles_assign_remainder_to_top_and_use_lowest_default_address_id(run):
    spend_by_member = {1: 50, 2: 30, 3: 30, 4: 20, 5: -10, 404: 99}
    addresses = [
        (1, "N", "West"),
        (1, "Y", "North"),
        (1, "Y", "South"),
        (2, "y", "North"),
        (3, "Y", "North"),
    ]
    assert run(
        segments.quartile_profile,
        member_account=add_sequential_ids("member_id", *[{}] * 6),
        member_address=add_sequential_ids(
            "address_id", *rows_to_dicts("member_id is_default state", addresses)
        ),
        customer_order=[
            {"order_id": member_id, "member_id": member_id}
            for member_id in spend_by_member
        ],
        order_item=add_sequential_ids(
            "order_item_id",
            *rows_to_dicts("order_id subtotal", spend_by_member.items()),
        ),
    ) == [
        (1, "North", 1, 50, 40),
        (1, None, 1, 30, 40),
        (2, "North", 1, 30, 30),
        (3, None, 1, 20, 20),
        (4, None, 1, -10, -10),
    ]


def test_only_paid_orders_with_a_discount_redeem_a_voucher(run):
    voucher_orders = [
        (1, 2, "PAID"),
        (1, 3, "PAID"),
        (2, 0, "PAID"),
        (3, 5, "UNPAID"),
        (404, 7, "PAID"),
    ]
    assert run(
        profiling.voucher_usage,
        voucher=add_sequential_ids(
            "voucher_id", {}, {"voucher_type": " fixed"}, {"voucher_type": " "}
        ),
        customer_order=add_sequential_ids(
            "order_id",
            *rows_to_dicts("voucher_id discount_amount payment_status", voucher_orders),
        ),
    ) == [("FIXED", 2, 1, 2, 5), (None, 1, 0, 0, 0)]


def test_delivery_workload_groups_by_company_name_and_uses_latest_assignment(run):
    deliveries = add_sequential_ids(
        "delivery_id",
        *({"order_id": 1, "delivery_company_id": n} for n in (1, 2, 3, 404)),
    )
    assert run(
        profiling.delivery_workload,
        delivery_company=add_sequential_ids(
            "delivery_company_id",
            {},
            {"service_status": "INACTIVE"},
            {"company_name": "Idle"},
        ),
        delivery=[*deliveries, {"delivery_id": 3, "order_id": 1, **LATER_EXTRACT}],
    ) == [("Idle", 0), ("Test Riders", 3)]


def test_date_coverage_reads_latest_rows_and_ignores_nulls(run):
    order_versions = rows_to_dicts(
        "order_id order_datetime extract_date",
        [(1, "1990-01-01"), (1, "2020-02-29 23:59", FIRST_RUN_DATE)],
    )
    assert run(
        profiling.date_coverage,
        member_account=[{}],
        voucher=[{"voucher_id": 1}],
        delivery=[{"delivery_id": 1}],
        customer_order=[
            *order_versions,
            {"order_id": 2, "order_datetime": "2999-01-01"},
        ],
    ) == [
        ("Customer Order Dates", "2020-02-29", "2999-01-01"),
        ("Delivery Dates", None, None),
        ("Group Order Dates", None, None),
        ("Member Registration", "2024-01-15", "2024-01-15"),
        ("Payment Dates", None, None),
        ("Voucher Expiry Range", "2030-01-01", "2030-01-01"),
    ]


def build_sales_star_schema(
    *sales: tuple[int, int, float | None]
) -> dict[str, list[dict]]:
    """Build TPC-H-style sales tables with one order per (country, customer, amount) tuple."""
    return {
        "nation": [{"n_nationkey": n, "n_name": name} for n, name in enumerate("ABC")],
        "supplier": [{"s_suppkey": 1, "s_name": "Seller", "s_nationkey": 0}],
        "part": [{"p_partkey": 1, "p_type": "Tin"}],
        "customer": [
            {"c_custkey": customer, "c_nationkey": country}
            for country, customer in {s[:2] for s in sales}
        ],
        "orders": add_sequential_ids(
            "o_orderkey",
            *({"o_custkey": sale[1], "o_orderdate": "2020-01-01"} for sale in sales),
        ),
        "lineitem": add_sequential_ids(
            "l_orderkey",
            *({"l_partkey": 1, "l_suppkey": 1, "l_extendedprice": s[2]} for s in sales),
        ),
    }


def test_customer_value_is_compared_with_unweighted_mean_across_countries(run):
    sales = [
        (0, 1, 10),
        (0, 2, 10),
        (0, 3, 10),
        (1, 4, 20),
        (2, 5, 15),
        (2, 5, 15),
        (2, 6, float("nan")),
        (2, 7, None),
    ]
    assert run(
        trade.above_average_customer_value, **build_sales_star_schema(*sales)
    ) == [("C", 1, 30, 30, 20)]


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (trade.country_quarter_pivot, "q1"),
        (trade.monthly_sales_trend, "revenue"),
        (trade.customer_spend_quartiles, "total_spend"),
        (trade.top_product_per_category, "revenue"),
        (trade.top_seller_per_country, "total_sales"),
    ],
)
def test_totals_include_line_amounts_in_the_trillions(run, report, column):
    assert run(report, column, **build_sales_star_schema((0, 1, 5), (0, 1, 2e12))) == [
        (2_000_000_000_005,)
    ]


def test_line_amount_overflow_raises_error(run):
    with pytest.raises(Exception, match="too large to add up"):
        run(trade.monthly_sales_trend, **build_sales_star_schema((0, 1, 1e30)))
