"""Tests for dimension syncs on small datasets. All names and emails are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from starmart.operators import numbering
from starmart.plans import audit, star
from starmart.plans.dimensions import (
    MEMBERS,
    MENU_ITEMS,
    PAYMENTS,
    VOUCHERS,
    extend_calendar,
    register_staging_views,
    sync_dimensions,
)
from starmart.plans.star import Warehouse
from starmart.sources.extracts import Extracts
from tests.builders import rows_of, write_tables

OPEN = date(9999, 12, 31)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def sync(spark, tmp_path, warehouse):
    """Return a function that writes an extract for a date and syncs its dimension on that date.

    The function returns the batch's total, valid and rejected row counts.
    """

    def run_sync(feed, run_date: str, *rows: dict) -> tuple[int, int, int]:
        source = write_tables(
            tmp_path,
            **{feed.source: [{**row, "extract_date": run_date} for row in rows]},
        )
        result = feed.sync(
            Extracts(spark, source), warehouse, date.fromisoformat(run_date)
        )
        return result.row_count, result.valid_count, result.rejected_count

    return run_sync


def test_scd2_change_is_deferred_until_current_version_is_two_days_old(sync, warehouse):
    member = {"registration_date": "2025-03-10"}
    sync(MEMBERS, "2025-03-10", member)
    assert sync(MEMBERS, "2025-03-11", {**member, "member_type": "VIP"}) == (1, 0, 1)
    assert rows_of(warehouse.read(star.DIM_MEMBER), "member_type", "expiry_date") == [
        ("NORMAL", OPEN)
    ]
    assert sync(MEMBERS, "2025-03-12") == (1, 1, 0)
    versions = rows_of(warehouse.read(star.DIM_MEMBER), "member_type", "expiry_date")
    assert versions == [("NORMAL", date(2025, 3, 11)), ("VIP", OPEN)]


def test_menu_items_are_versioned_by_name_but_not_by_price(sync, warehouse):
    sync(MENU_ITEMS, "2025-01-01", {"item_id": 1}, {"item_id": 2}, {"item_id": 3})
    changes = [
        {"item_id": 1, "price": 99},
        {"item_id": 2, "item_name": "Fancy Noodles"},
        {"item_id": 3, "item_name": " "},
    ]
    assert sync(MENU_ITEMS, "2025-02-01", *changes) == (2, 1, 0)
    assert rows_of(
        warehouse.read(star.DIM_MENU_ITEM), "item_id", "effective_date", "current_flag"
    ) == [
        (1, date(2000, 1, 1), "Y"),
        (2, date(2000, 1, 1), "N"),
        (2, date(2025, 2, 1), "Y"),
        (3, date(2000, 1, 1), "Y"),
    ]


def test_loads_valid_rows_and_logs_rejects_with_first_failed_rule(
    spark, tmp_path, warehouse
):
    members = [
        {"member_status": "PROBATION"},
        {"full_name": "  ", "email": None},
        {"email": "nobody"},
        {},
    ]
    source = write_tables(
        tmp_path,
        member_account=[
            {"member_id": n, "full_name": "Al", "email": "a@b.c", **row}
            for n, row in enumerate(members, 1)
        ],
        menu_item=[
            {"item_id": 1, "category_name": " "},
            {"item_id": 2, "category_name": None},
            {"item_id": 3, "item_type": None},
        ],
    )
    sync_dimensions(
        Extracts(spark, source), warehouse, date(2026, 1, 1), [MEMBERS, MENU_ITEMS]
    )

    rejected_df = warehouse.read(star.REJECTED_ROWS)
    assert rows_of(
        rejected_df,
        "reject_id",
        "batch_id",
        "source_name",
        "source_row_ref",
        "validation_rule",
        "reject_reason",
    ) == [
        (
            1,
            1,
            "MEMBER",
            "member_id=1",
            "INVALID_STATUS_VALUE",
            "Invalid member_status: PROBATION",
        ),
        (2, 1, "MEMBER", "member_id=2", "NULL_REQUIRED_FIELD", "NULL full_name"),
        (3, 1, "MEMBER", "member_id=3", "DB_CONSTRAINT_ERROR", "CK_CUST_EMAIL"),
        (4, 2, "MENU_ITEM", "item_id=1", "NULL_REQUIRED_FIELD", "NULL item_category"),
        (5, 2, "MENU_ITEM", "item_id=3", "DB_CONSTRAINT_ERROR", "CK_ITEM_TYPE"),
    ]
    assert [
        snapshot for _, snapshot in rows_of(rejected_df, "reject_id", "raw_snapshot")
    ][1:4] == [
        "id=2|name=NULL|email=NULL|type=NORMAL|status=ACTIVE",
        "id=3|name=Al|email=nobody|status=ACTIVE",
        "id=1|name=Plain Noodles|cat=NULL|type=FOOD",
    ]
    assert rows_of(warehouse.read(star.DIM_MEMBER), "member_id") == [(4,)]
    assert rows_of(audit.get_daily_load_totals(warehouse).drop("run_date")) == [
        ("MEMBER", 1, 3),
        ("MENU_ITEM", 0, 2),
    ]


def test_batch_is_pending_while_running_and_failed_on_error(warehouse):
    def get_batch_statuses():
        control_df = warehouse.read(star.BATCH_CONTROL)
        return rows_of(
            control_df,
            "source_name",
            "batch_status",
            "row_count",
            "processed_date IS NOT NULL",
        )

    def store_batch() -> audit.BatchResult:
        assert get_batch_statuses() == [
            ("A", "PENDING", 3, False),
            ("B", "PENDING", 5, False),
        ]
        return audit.BatchResult("A", 3, 2, 0)

    with pytest.raises(OSError), audit.batches(
        warehouse, ["A", "B"], date(2026, 1, 1)
    ) as run:
        first_result, _ = run.store(
            audit.StagedBatch("A", 3, store_batch),
            audit.StagedBatch("B", 5, store_batch),
        )
        run.finish(first_result)
        raise OSError("disk full")
    assert get_batch_statuses() == [
        ("A", "PROCESSED", 3, True),
        ("B", "FAILED", 5, False),
    ]


def test_surrogate_key_assignment_does_not_sort_unchanged_rows(sync, monkeypatch):
    sync(PAYMENTS, "2025-01-01", *({"payment_id": n, "order_id": n} for n in range(50)))
    sync(MEMBERS, "2025-01-01", *({"member_id": n} for n in range(50)))
    original_sort = numbering._sorted_ranges
    sorted_row_counts = []

    def sort_spy(df, order_by):
        sorted_row_counts.append(df.count())
        return original_sort(df, order_by)

    monkeypatch.setattr(numbering, "_sorted_ranges", sort_spy)
    payments = [
        {"payment_id": n, "order_id": n, "payment_status": "REFUNDED"} for n in (7, 77)
    ]
    assert sync(PAYMENTS, "2025-02-01", *payments) == (51, 2, 0)
    members = [
        {"member_id": 7, "member_type": "VIP"},
        {"member_id": 8, "email": None},
        {"member_id": 77},
    ]
    assert sync(MEMBERS, "2025-02-01", *members) == (51, 2, 1)
    assert sorted_row_counts == [1, 3]


def test_single_update_rewrites_one_key_range_partition(sync, warehouse):
    sync(
        PAYMENTS,
        "2025-01-01",
        *({"payment_id": n, "order_id": n} for n in range(30_000)),
    )
    before = set(warehouse[star.DIM_PAYMENT].version.folders)
    sync(
        PAYMENTS,
        "2025-02-01",
        {"payment_id": 9_000, "order_id": 9_000, "payment_status": "REFUNDED"},
    )
    after = set(warehouse[star.DIM_PAYMENT].version.folders)
    assert (len(before), len(before - after), len(after - before)) == (3, 1, 1)
    assert rows_of(
        warehouse.read(star.DIM_PAYMENT), "count(1)", "count(updated_date)"
    ) == [(30_000, 1)]


def test_scd1_overwrites_in_place_and_detects_changes_to_null(sync, warehouse):
    sync(PAYMENTS, "2025-01-01", *({"payment_id": n, "order_id": n} for n in (5, 6, 7)))
    changes = {
        5: {"payment_status": None},
        6: {"payment_method": " fpx"},
        7: {"payment_method": ""},
        1: {},
    }
    assert sync(
        PAYMENTS,
        "2025-02-01",
        *({"payment_id": n, "order_id": n, **row} for n, row in changes.items()),
    ) == (3, 2, 0)
    assert rows_of(
        warehouse.read(star.DIM_PAYMENT).drop("inserted_date", star.KEY_RANGE)
    ) == [
        (10_000, 5, "FPX", None, date(2025, 2, 1)),
        (10_001, 6, "FPX", "SUCCESS", None),
        (10_002, 7, "FPX", "SUCCESS", None),
        (10_003, 1, "FPX", "SUCCESS", None),
    ]


def test_unknown_row_is_inserted_once_and_cannot_be_overwritten(sync, warehouse):
    sync(VOUCHERS, "2025-01-01", {"voucher_id": 1})
    assert sync(
        VOUCHERS, "2025-02-01", {"voucher_id": -1, "voucher_code": "IMPOSTOR"}
    ) == (1, 0, 0)
    vouchers = rows_of(
        warehouse.read(star.DIM_VOUCHER), "voucher_key", "voucher_id", "voucher_code"
    )
    assert vouchers == [(-1, -1, "NO_VOUCHER"), (10_000, 1, "TEST")]


def test_extend_calendar_adds_only_missing_dates(warehouse):
    for year in (2026, 2027, 2027, 2016):
        extend_calendar(warehouse, year)
    dates_df = warehouse.read(star.DIM_DATE)
    assert warehouse[star.DIM_DATE].version.number == 2
    assert rows_of(dates_df, "count(1)", "max(date_key)", "max(full_date)") == [
        (4383, 4383, date(2027, 12, 31))
    ]
    first_day = rows_of(
        dates_df.filter("date_key = 1"),
        "day_name",
        "week_number",
        "year_number",
        "week_start_date",
    )
    assert first_day == [("Friday", 53, 2016, date(2015, 12, 28))]
    extend_calendar(warehouse, 9999)
    assert rows_of(warehouse.read(star.DIM_DATE), "max(full_date)") == [
        (date(2100, 12, 31),)
    ]


def test_staging_views_can_be_queried_in_sql(spark, tmp_path):
    source = write_tables(
        tmp_path,
        restaurant=[
            {"halal_status": " halal"},
            {"restaurant_id": 2, "rating_avg": 5.01},
        ],
    )
    assert len(register_staging_views(spark, source, date(2026, 1, 1))) == 6
    assert rows_of(
        spark.sql("SELECT restaurant_id, halal_status FROM vw_stg_restaurant")
    ) == [(1, "HALAL")]
