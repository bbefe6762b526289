"""Verify the operational source before it is loaded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.maintenance import take_snapshot
from starmart.reports import profiling, quality
from starmart.session import run_concurrently
from starmart.sources.scratch import scratch_folder
from starmart.sources.stored import store

REPORTS = {
    "source_row_counts": profiling.source_row_counts,
    "date_coverage": profiling.date_coverage,
    "orders_by_year": profiling.orders_by_year,
    "source_value_counts": profiling.source_value_counts,
    "voucher_usage": profiling.voucher_usage,
    "delivery_workload": profiling.delivery_workload,
    "top_members": profiling.top_members,
    "top_restaurants": profiling.top_restaurants,
    "source_integrity": quality.source_integrity,
}


def verify_source(
    spark: SparkSession, source_dir: str, report_dir: str
) -> dict[str, DataFrame]:
    """Validate the extract schemas, then write profiling and integrity reports to ``report_dir``.

    The reports read a temporary snapshot, so each table is deduplicated once rather than once per report.
    """
    snapshot_dir = scratch_folder(spark, "snapshot")
    take_snapshot(spark, source_dir, snapshot_dir)

    def write_report(name: str) -> DataFrame:
        return store(REPORTS[name](spark, snapshot_dir), report_dir, name)

    return dict(
        zip(
            REPORTS,
            run_concurrently(spark, *(partial(write_report, name) for name in REPORTS)),
        )
    )
