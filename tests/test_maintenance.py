from __future__ import annotations

import pytest

from starmart.errors import JobPreconditionError
from starmart.plans.maintenance import MEMBER_DATA_TABLES, erase_members, take_snapshot
from starmart.reports.catalog import REPORTS
from starmart.sources.stored import StoredTable
from tests.builders import rows_of, write_tables


def test_snapshot_overwrites_previous_snapshot(spark, tmp_path):
    for extract_date, price in (("2025-01-01", 5), ("2025-01-02", 6)):
        source = write_tables(
            tmp_path / "source",
            menu_item=[{"price": price, "extract_date": extract_date}] * 2,
        )
        snapshot = take_snapshot(spark, source, tmp_path / "snapshot", ["menu_item"])
        assert rows_of(snapshot["menu_item"], "price") == [(price,)]


def test_reports_read_snapshot_without_deduplicating(spark, awkward, tmp_path):
    take_snapshot(spark, awkward, tmp_path)
    for report in (REPORTS["revenue_rollup"], REPORTS["foreign_key_violations"]):
        assert rows_of(report(spark, tmp_path)) == rows_of(report(spark, awkward))
    assert (
        "Window"
        not in REPORTS["orders_by_year"](spark, tmp_path)
        ._jdf.queryExecution()
        .toString()
    )
    for report in (REPORTS["menu_price_history"], REPORTS["order_changes"]):
        with pytest.raises(JobPreconditionError, match="is a snapshot"):
            report(spark, tmp_path)


def test_interrupted_erasure_completes_on_retry(spark, tmp_path, monkeypatch):
    source = write_tables(
        tmp_path / "source",
        member_account=[
            {"member_id": 1, "member_status": " deactivated"},
            {"member_id": 2, "member_status": None},
        ],
        member_address=[{"address_id": n, "member_id": n} for n in (1, 2, 3)],
        customer_order=[{"order_id": n, "member_id": n} for n in (1, 2, 3)],
        **{
            name: [{f"{name}_id": n, "order_id": n} for n in (1, 2, 4)]
            for name in ("order_item", "payment", "delivery")
        },
    )
    original_files = {
        path: path.read_bytes() for path in (tmp_path / "source").glob("*/*")
    }
    take_snapshot(spark, source, tmp_path / "snapshot", MEMBER_DATA_TABLES)
    original_replace = StoredTable.replace

    def fail_on_addresses(table, df):
        if table.name == "member_address":
            raise OSError("disk full")
        return original_replace(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "replace", fail_on_addresses)
        erase_members(spark, tmp_path / "snapshot")

    remaining_ids = {
        name: [row[0] for row in rows_of(df)]
        for name, df in erase_members(spark, tmp_path / "snapshot").items()
    }
    assert list(remaining_ids.values()) == [[2], [2, 3], [2, 3], [2, 4], [2, 4], [2, 4]]
    assert {
        path: path.read_bytes() for path in (tmp_path / "source").glob("*/*")
    } == original_files
