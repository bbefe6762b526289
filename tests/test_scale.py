"""Tests for query plan properties that matter on large, skewed tables."""

from __future__ import annotations

import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrame

from starmart.operators.merge import apply_changes
from starmart.operators.numbering import add_row_numbers
from starmart.operators.rows import get_latest_rows, aggregate_by
from starmart.operators.skew import (
    ParentChildJoin,
    hot_keys,
    join_totals,
    materialise_distinct_keys,
    lookup_join,
)
from starmart.plans import staging
from starmart.plans.settlement import write_priced_lines
from starmart.reports import quality, revenue, segments, segments_sql
from starmart.scenarios import dimensions, dimensions_sql, loads, loads_sql
from starmart.sources.extracts import Extracts
from starmart.sources.operational import SOURCE_TABLES
from tests.builders import rows_of, write_tables
from tests.comparison import assert_matches_sql
from tests.failures import losing_shuffle_files

ROW_COUNT = 120_000


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        size
        for _, size in aggregate_by(
            df.selectExpr("spark_partition_id() AS task"), "task", n="count(1)"
        ).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and every other key has only a few rows."""
    return spark.range(0, ROW_COUNT, 1, 12).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 20000) AS key"
    )


@pytest.fixture
def as_on_a_cluster(configure, many_partitions):
    """Scale AQE skew join thresholds down to the test data size and disable forced skew join optimisation."""
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lookup_join_splits_hot_key_unlike_plain_join(spark, skewed):
    lookup_df = get_latest_rows(
        spark.range(40_000).selectExpr("id % 20000 AS key", "id AS version"),
        "key",
        "version",
    )
    plain_join_df, lookup_join_df = (
        df.filter("id + version >= 0")
        for df in (skewed.join(lookup_df, "key"), lookup_join(skewed, lookup_df, "key"))
    )
    assert get_max_partition_fraction(plain_join_df) > 0.33
    assert get_max_partition_fraction(lookup_join_df) < 0.1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_join_totals_keeps_hot_key_distributed(skewed):
    with_totals_df = join_totals(skewed, "key", size="count(1)")
    assert get_max_partition_fraction(with_totals_df.filter("id + size > 0")) < 0.1
    assert rows_of(with_totals_df.filter("id = 0"), "size") == [(ROW_COUNT // 3 + 4,)]


@pytest.mark.usefixtures("many_partitions")
def test_null_join_keys_are_distributed_and_unmatched(spark, skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = skewed.selectExpr("id", "nullif(key, 0) AS key")
    lookup_df = spark.range(ROW_COUNT).selectExpr("id AS key", "1 AS hit")
    joined_df = lookup_join(df, lookup_df, "key", spread_nulls_by="id")
    assert (
        get_max_partition_fraction(lookup_join(df, lookup_df, "key")) > 0.33
        and get_max_partition_fraction(joined_df) < 0.16
    )
    assert rows_of(joined_df, "count(1)", "count(key) - count(hit)") == [(ROW_COUNT, 0)]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("adaptive", "threshold"), [("false", "1k"), ("true", "-1")])
def test_hot_keys_are_detected_and_stay_distributed_in_parent_child_join(
    spark, skewed, configure, adaptive, threshold
):
    configure(
        {
            "spark.sql.adaptive.enabled": adaptive,
            "spark.sql.autoBroadcastJoinThreshold": threshold,
        }
    )
    detected_hot_keys = hot_keys(skewed, "key", "id")
    assert (rows_of(detected_hot_keys.keys), detected_hot_keys.count) == ([(0,)], 1)
    parent_child_join = ParentChildJoin(
        skewed, spark.range(20_000).toDF("key"), "key", detected_hot_keys
    )
    with_totals_df = parent_child_join.transform(
        lambda df, add_totals: add_totals(df, "key", size="count(1)")
    )
    assert get_max_partition_fraction(with_totals_df.filter("id + size > 0")) < 0.12
    assert rows_of(with_totals_df, "count(1)", "max(size)") == [
        (ROW_COUNT, ROW_COUNT // 3 + 4)
    ]


def test_hot_key_detection_handles_many_keys_and_ignores_duplicates(spark, skewed):
    assert hot_keys(skewed, "key", "id", hot_group_rows=1).count == 20_000
    assert (
        hot_keys(
            skewed.selectExpr("key", "key AS id"), "key", "id", hot_group_rows=2
        ).count
        == 0
    )


def test_staging_view_is_not_materialised_for_large_order(
    spark, tmp_path, configure, many_partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    source = write_tables(
        tmp_path,
        customer_order=[
            {
                "order_id": 1,
                "subtotal": 400_000,
                "discount_amount": 1000,
                "delivery_fee": 7,
            }
        ],
        order_item=[{"order_item_id": n, "order_id": 1} for n in range(40_000)],
        payment=[{"payment_id": 1, "order_id": 1}],
    )
    staging.stage_order_sales(spark, source)
    view_df = spark.table("stg_order_sales")
    assert "ExistingRDD" not in get_physical_plan(view_df) and all(
        source in path for path in view_df.inputFiles()
    )
    agg_exprs = (
        "count(1)",
        "sum(discount_amount_prorated)",
        "sum(delivery_fee_prorated)",
    )
    assert rows_of(view_df, *agg_exprs) == [(40_000, 1000, 7)]
    assert get_max_partition_fraction(view_df.filter("total_amount IS NOT NULL")) < 0.2


def test_fact_load_matches_sql_when_orders_are_treated_as_hot_keys(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(staging, "hot_keys", partial(hot_keys, hot_group_rows=3))
    assert (
        staging.get_orders_with_lines(Extracts(spark, awkward), date.max).hot.count > 20
    )
    assert_matches_sql(
        loads.fact_full_load(spark, awkward), awkward, loads_sql.FACT_FULL_LOAD
    )


def test_keys_are_broadcast_only_within_threshold(spark, skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "800"})
    for key_count, is_broadcast in ((100, True), (101, False)):
        keys_df = materialise_distinct_keys(
            skewed.filter(f"key < {key_count}").selectExpr("key")
        )
        assert (
            "Broadcast"
            in get_physical_plan(lookup_join(skewed, keys_df, "key", "left_semi"))
        ) == is_broadcast


def test_duplicates_are_dropped_before_shuffle(spark, sample):
    plan = get_physical_plan(Extracts(spark, sample).latest("order_item"))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_scan_pushes_down_run_date_filter_and_prunes_columns(spark, sample):
    plan = get_physical_plan(
        Extracts(spark, sample, date(2026, 1, 1))
        .latest("order_item")
        .select("subtotal")
    )
    assert "LessThanOrEqual(extract_date,2026-01-01)" in plan
    assert (
        "ReadSchema: struct<order_item_id:bigint,subtotal:decimal(10,2),extract_date:date>"
        in plan
    )


@pytest.mark.usefixtures("many_partitions")
def test_staging_shuffles_each_table_only_by_primary_key_and_order_id(spark, sample):
    shuffles = re.findall(
        r"Exchange (\w+)\(?(\w*)",
        get_physical_plan(staging.stage_order_sales(spark, sample)),
    )
    assert sorted(key for _, key in shuffles) == [
        "delivery_id",
        *["order_id"] * 4,
        "order_item_id",
        "payment_id",
    ]


@pytest.mark.usefixtures("many_partitions")
def test_revenue_joins_orders_without_extra_shuffle(spark, sample):
    assert (
        get_physical_plan(revenue.get_order_revenue(Extracts(spark, sample))).count(
            "Exchange"
        )
        == 3
    )


@pytest.mark.usefixtures("many_partitions")
def test_revenue_rollup_shuffles_orders_once(spark, sample):
    plan = get_physical_plan(revenue.revenue_rollup(spark, sample))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(\w*order_id#\d+L, \d", plan)) == 2
    )


@pytest.mark.usefixtures("many_partitions")
def test_foreign_key_check_joins_each_child_table_only_to_its_parents(spark, sample):
    plan = get_physical_plan(quality.foreign_key_violations(spark, sample))
    fk_counts = [
        len(table.foreign_keys)
        for table in SOURCE_TABLES.values()
        if table.foreign_keys
    ]
    assert plan.count("Join ") == sum(fk_counts) and plan.count("FileScan") == sum(
        fk_counts
    ) + len(fk_counts)


def test_priced_lines_and_errors_are_separate_partitions_of_one_write(
    spark, awkward, tmp_path
):
    priced_df, errors_df = write_priced_lines(Extracts(spark, awkward), tmp_path)
    folders = [
        {tuple(path.split("/")[-3:-1]) for path in df.inputFiles()}
        for df in (priced_df, errors_df)
    ]
    ((priced_dir, priced_partition),), ((errors_dir, errors_partition),) = folders
    assert priced_dir == errors_dir and (priced_partition, errors_partition) == (
        "outcome=PRICED",
        "outcome=UNKNOWN_ITEM",
    )


@pytest.mark.usefixtures("many_partitions")
def test_apply_changes_uses_one_balanced_shuffle_and_no_join(skewed):
    changes_df = skewed.filter("id < 10").selectExpr("*", "1 AS value")
    deletes_df = skewed.filter("id BETWEEN 5 AND 14")
    result_df = apply_changes(
        skewed.selectExpr("*", "0 AS value"), changes_df, "key", "id", deletes_df
    )
    assert get_physical_plan(result_df).count(
        "Exchange"
    ) == 1 and "Join" not in get_physical_plan(result_df)
    assert (
        rows_of(result_df, "count(1)", "sum(value)") == [(ROW_COUNT - 5, 10)]
        and get_max_partition_fraction(result_df) < 0.25
    )


@pytest.mark.usefixtures("many_partitions")
def test_row_numbering_is_distributed_and_uses_reliable_checkpoint(skewed):
    numbered_df = add_row_numbers(skewed, ["key", "id"], "n")
    assert get_max_partition_fraction(numbered_df) < 0.25
    assert (
        "ReliableCheckpointRDD"
        in numbered_df._jdf.queryExecution().toRdd().toDebugString()
    )


@pytest.mark.usefixtures("many_partitions")
def test_surrogate_keys_and_ranks_are_stable_after_shuffle_file_loss(spark, sample):
    with losing_shuffle_files(spark):
        assert_matches_sql(
            dimensions.scd1_payment_merge(spark, sample),
            sample,
            dimensions_sql.SCD1_PAYMENT_MERGE,
        )
        assert_matches_sql(
            segments.rfm_segments(spark, sample), sample, segments_sql.RFM_SEGMENTS
        )
