"""Tests that streaming results are independent of row order, batch boundaries, duplicates and restarts."""

from __future__ import annotations

import pytest
from starmart.plans.star import BATCH_CONTROL, REJECTED_ROWS, STAR_TABLES
from starmart.scenarios.loads import query_fact
from starmart.sources.stored import StoredTable
from starmart.streaming.orders import DailyRevenue
from tests.awkward import generate_edge_case_tables
from tests.builders import rows_of, write_tables

TABLES = generate_edge_case_tables(seed=2)


def read_all_tables(spark, folder) -> dict[str, list[tuple]]:
    return {
        path.name: rows_of(StoredTable(spark, folder, path.name).read())
        for path in folder.glob("[!_]*")
    }


def test_micro_batches_use_adaptive_query_execution(spark, tmp_path):
    plan_names = []

    class PlanRecorder(DailyRevenue):
        def apply(self, orders_df):
            plan_names.append(
                orders_df.distinct()._jdf.queryExecution().executedPlan().nodeName()
            )

    PlanRecorder(spark, tmp_path / "output").catch_up(
        write_tables(tmp_path / "landing", customer_order=[{"order_id": 1}])
    )
    assert plan_names == ["AdaptiveSparkPlan"]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    job = DailyRevenue(spark, tmp_path / "output")
    query = job.start(
        write_tables(tmp_path / "landing", customer_order=[{"order_id": 1}]),
        interval="0 seconds",
    )
    try:
        query.processAllAvailable()
        assert rows_of(job.read(), "restaurant_id", "revenue") == [(1, 10)]
        updated_order = {
            "order_id": 1,
            "restaurant_id": 2,
            "extract_date": "2026-01-01",
        }
        write_tables(tmp_path / "outbox", customer_order=[updated_order])
        (tmp_path / "outbox/customer_order.parquet/0000.parquet").rename(
            tmp_path / "landing/customer_order.parquet/0001.parquet"
        )
        query.processAllAvailable()
        assert rows_of(job.read(), "restaurant_id", "revenue") == [(2, 10)]
    finally:
        query.stop()
