"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

import pytest

from starmart.reports import estimates
from starmart.reports.segments_sql import MEMBER_SPEND
from starmart.sources.extracts_sql import latest
from tests.builders import rows_of
from tests.comparison import run_sql


def assert_percentile(estimate, values, percentile: int) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (percentile + 0.5) / 100 * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (percentile - 0.5) / 100 * len(values) - 1
    )


def assert_member_counts(approx_rows, source) -> None:
    exact_sql = f"""
        SELECT grain, label, count(*), count(DISTINCT member_id)
        FROM (
            SELECT member_id, unnest(['ALL', 'YEAR', 'MONTH']) AS grain,
                unnest(['ALL', strftime(order_datetime, '%Y'), strftime(order_datetime, '%Y-%m')]) AS label
            FROM {latest("customer_order")})
        GROUP BY ALL ORDER BY ALL"""
    for approx_row, exact_row in zip(
        approx_rows, run_sql(source, exact_sql), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert abs(approx_row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])


def test_active_members_within_error_bounds(spark, source):
    assert_member_counts(
        rows_of(estimates.approx_active_members(spark, source)), source
    )


def test_active_members_above_sketch_size_are_independent_of_partitioning(
    spark, tmp_path, request
):
    orders_df = spark.range(150_000).selectExpr(
        "id AS order_id",
        "id * 7919 % 100003 AS member_id",
        "make_timestamp_ntz(2024 + int(id % 2), 1 + int(id % 3), 1, 0, 0, 0) AS order_datetime",
        "DATE '2026-01-01' AS extract_date",
    )
    orders_df.write.parquet(f"{tmp_path}/customer_order.parquet")
    approx_rows = rows_of(estimates.approx_active_members(spark, tmp_path))
    assert_member_counts(approx_rows, tmp_path)
    request.getfixturevalue("many_partitions")
    assert rows_of(estimates.approx_active_members(spark, tmp_path)) == approx_rows


@pytest.mark.usefixtures("many_partitions")
def test_spend_cutoffs_within_error_bounds(spark, source):
    spends = [spend for _, spend in run_sql(source, MEMBER_SPEND)]
    cutoffs = rows_of(estimates.approx_spend_cutoffs(spark, source))
    assert [row[:2] for row in cutoffs] == [
        (percentile, len(spends)) for percentile in (25, 50, 75, 90, 99) if spends
    ]
    for percentile, _, cutoff in cutoffs:
        assert_percentile(cutoff, spends, percentile)


@pytest.mark.usefixtures("many_partitions")
def test_delivery_times_within_error_bounds(spark, source):
    exact_sql = f"""
        SELECT delivery_company_id, year(order_datetime),
            list((epoch_us(delivered_datetime) - epoch_us(order_datetime)) // 1000000)
        FROM {latest("delivery")} JOIN {latest("customer_order")} USING (order_id)
        WHERE delivery_status = 'DELIVERED' AND delivered_datetime >= order_datetime
        GROUP BY ALL ORDER BY 1, 2"""
    approx_rows = rows_of(estimates.approx_delivery_times(spark, source))
    for approx_row, (company_id, year, delivery_seconds) in zip(
        approx_rows, run_sql(source, exact_sql), strict=True
    ):
        assert approx_row[:3] == (company_id, year, len(delivery_seconds))
        for percentile, estimate in zip((50, 90, 99), approx_row[3:]):
            assert_percentile(estimate, delivery_seconds, percentile)
