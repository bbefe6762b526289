"""Tests that loads and reports minimize shuffles without changing their results."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import DataFrame

from starmart.operators import bitmaps, constraints
from starmart.operators.merge import apply_changes
from starmart.operators.rows import get_latest_rows
from starmart.operators.skew import lookup_join
from starmart.operators.sparse import latest_in_place, flag_existing_keys, split_by_keys
from starmart.plans import verification
from starmart.plans.schedule import FIRST_RUN_DATE, SECOND_RUN_DATE
from starmart.plans.settlement import write_priced_lines
from starmart.scenarios import loads
from starmart.sources.extracts import Extracts, OrderExtracts
from starmart.sources.stored import StoredTable
from starmart.tables import Field, Table
from tests.builders import create_dataframe, rows_of, write_tables

ORDERS, ITEMS = 100, 20
ORDER_LINE_COUNT = ORDERS * ITEMS


def measure_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle in its physical plan."""

    def collect_shuffle_counts(node) -> list[int]:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return collect_shuffle_counts(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return collect_shuffle_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node_name == "Exchange"
            else []
        )
        return node_counts + [
            count
            for n in range(node.children().size())
            for count in collect_shuffle_counts(node.children().apply(n))
        ]

    df.collect()
    return collect_shuffle_counts(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write a source where every order contains every item.

    The quantity of one line of order 7 is updated after the first load.
    """
    lines = [
        {"order_item_id": n, "order_id": n // ITEMS, "item_id": n % ITEMS}
        for n in range(ORDER_LINE_COUNT)
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        member_account=[{"member_id": 1}],
        restaurant=[{"restaurant_id": 1}],
        menu_item=[{"item_id": n} for n in range(ITEMS)],
        customer_order=[
            {"order_id": n, "subtotal": 200, "total_amount": 200} for n in range(ORDERS)
        ],
        payment=[{"payment_id": 500 + n, "order_id": n} for n in range(ORDERS)],
        order_item=[
            *lines,
            {**lines[7 * ITEMS], "quantity": 2, "extract_date": "2026-03-01"},
        ],
    )


@pytest.fixture(scope="module")
def warehouse(spark, shop):
    return loads.run_loads(spark, shop, FIRST_RUN_DATE).warehouse


@pytest.mark.parametrize("words", [1, 2**19])
def test_split_by_keys_has_no_false_negatives_and_preserves_rows(spark, words):
    df = spark.range(1000).selectExpr("nullif(id, 5) AS id")
    candidate_rows, unmatched_rows = map(
        rows_of,
        split_by_keys(
            df,
            create_dataframe(spark, "id int", [[3], [3], [None], [999], [-4]]),
            words,
        ),
    )
    assert {(3,), (None,), (999,)} <= set(candidate_rows) and len(candidate_rows) < 50
    assert Counter(candidate_rows + unmatched_rows) == Counter(rows_of(df))


def test_deduplication_does_not_shuffle_unique_ids(spark):
    version_counts = {
        **dict.fromkeys(range(-500, 5000), 1),
        -64: 2,
        -1: 2,
        63: 2,
        64: 3,
        65: 2,
        200: 4,
        2**63 - 1: 2,
        None: 3,
    }
    df = create_dataframe(
        spark,
        "id bigint, version int",
        [(key, n) for key, count in version_counts.items() for n in range(count)],
    )
    latest_df = latest_in_place(df, "id", "version")
    assert sum(measure_shuffle_row_counts(latest_df)) < 100
    assert rows_of(latest_df) == rows_of(get_latest_rows(df, "id", "version"))


def test_apply_changes_shuffles_only_affected_rows(spark):
    target_df = spark.range(5000).selectExpr("id", "id % 3 AS part", "0 AS value")
    changes_df = target_df.filter("id < 10").selectExpr("id", "part", "1 AS value")
    deletes_df = target_df.filter("id IN (9, 10)")
    merged_df = apply_changes(
        target_df,
        changes_df,
        "part",
        "id",
        deletes_df,
        touched=target_df.filter("id <= 10"),
    )
    assert sum(measure_shuffle_row_counts(merged_df)) < 50
    assert rows_of(merged_df) == rows_of(
        apply_changes(target_df, changes_df, "part", "id", deletes_df)
    )


def test_partition_with_many_small_files_is_fragmented(spark, tmp_path):
    table = StoredTable(
        spark,
        tmp_path,
        Table("t", [Field("id", "bigint"), Field("part", "int")], partition_by="part"),
    )
    table.replace_partitions(
        spark.range(0, 60, 1, 6).selectExpr("id", "int(id > 0) AS part"), []
    )
    assert (
        table.is_fragmented([1])
        and not table.is_fragmented([0])
        and not table.is_fragmented([])
    )


@pytest.mark.usefixtures("many_partitions")
def test_reading_selected_orders_does_not_shuffle_other_orders(spark, shop):
    order_extracts = OrderExtracts(
        Extracts(spark, shop), create_dataframe(spark, "order_id bigint", [[7], [8]])
    )
    lines_df = order_extracts.latest("order_item")
    assert sum(measure_shuffle_row_counts(lines_df)) < ORDER_LINE_COUNT / 4
    assert rows_of(lines_df, "count(1)", "sum(quantity)") == [
        (2 * ITEMS, 2 * ITEMS + 1)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_member_and_payment_lookups_shuffle_fact_table_once(warehouse):
    fact_df = loads.query_fact(
        warehouse, "order_id", "item_id", "member_id", "payment_id"
    )
    assert measure_shuffle_row_counts(fact_df).count(ORDER_LINE_COUNT) == 1
    assert rows_of(fact_df) == [
        (order_id, item_id, 1, 500 + order_id)
        for order_id in range(ORDERS)
        for item_id in range(ITEMS)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_pricing_distributes_skewed_item_across_tasks(spark, tmp_path):
    for start in range(0, 120_000, 30_000):
        lines = [
            {"order_item_id": n, "item_id": n % 2 if n % 100 else 2}
            for n in range(start, start + 30_000)
        ]
        write_tables(tmp_path / "source", order_item=lines)
    source = write_tables(
        tmp_path / "source",
        menu_item=[{"item_id": 1, "price": 3}, {"item_id": 2, "price": 5}],
    )
    priced_df, errors_df = write_priced_lines(
        Extracts(spark, source), tmp_path / "output"
    )
    assert (
        rows_of(priced_df, "count(1)", "sum(subtotal)") == [(61_200, 186_000)]
        and errors_df.count() == 58_800
    )
    assert max(Counter(rows_of(priced_df, "input_file_name()")).values()) <= 30_000


def test_priced_line_write_parallelism_scales_with_row_count(
    spark, shop, tmp_path, monkeypatch
):
    monkeypatch.setattr("starmart.plans.settlement._LINES_PER_TASK", 100)
    priced_df, _ = write_priced_lines(Extracts(spark, shop), tmp_path)
    rows_per_file = Counter(rows_of(priced_df, "input_file_name()"))
    assert (
        rows_per_file.total() == ORDER_LINE_COUNT and max(rows_per_file.values()) < 150
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("further", "limit", "in_place"),
    [
        ([], 2**27, True),
        ([], 100, False),
        ([(3, 7), (3, 7), (None, 8), (999, None)], 2**27, False),
    ],
)
def test_bitmap_key_lookup_matches_join(spark, monkeypatch, further, limit, in_place):
    monkeypatch.setattr(bitmaps, "BROADCAST_BYTES", limit)
    ids = [-(2**63), *(n for n in range(-200, 400) if n % 7), 2**63 - 1]
    id_key_pairs = [
        (n, 5000 - n if n % 11 == 0 else rank) for rank, n in enumerate(ids, -1)
    ]
    keys_df = create_dataframe(
        spark, "id bigint, key bigint", [*id_key_pairs, *further]
    )
    df = create_dataframe(
        spark, "id bigint", [[n] for n in (None, *ids, *range(-300, 1000))]
    )
    for how in ("left", "inner"):
        result_df = bitmaps.lookup_keys(df, keys_df, "id", how)
        assert (measure_shuffle_row_counts(result_df) == []) == in_place
        assert rows_of(result_df) == rows_of(lookup_join(df, keys_df, "id", how))
    existing_ids = {n for n, _ in (*id_key_pairs, *further)} - {None}
    assert rows_of(flag_existing_keys(df, keys_df, "id", "known", df)) == [
        (n, n in existing_ids) for (n,) in rows_of(df)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_audit_does_not_shuffle_fact_table(spark, warehouse, monkeypatch):
    monkeypatch.setattr(constraints, "checkpoint", lambda df: df)
    audit_df = verification.audit_warehouse(spark, warehouse.folder).filter(
        "table_name = 'fact_order_sales'"
    )
    assert sum(measure_shuffle_row_counts(audit_df)) < ORDERS
    assert rows_of(
        audit_df, "count_if(constraint_type LIKE '% KEY')", "sum(violations)"
    ) == [(8, 0)]


@pytest.mark.parametrize("key", [["x"], ["x", "y"]])
def test_in_place_key_checks_match_default_checks(spark, key):
    edge_cases = [
        (1, 1),
        (2, 66),
        (-5, None),
        (-5, None),
        (None, 3),
        (None, 3),
        (None, None),
        (None, None),
        (700, None),
    ]
    values = [*((n, n) for n in range(500)), *edge_cases]
    df = create_dataframe(
        spark,
        "id bigint, x bigint, y bigint",
        [(n, *pair) for n, pair in enumerate(values)],
    )
    duplicates = rows_of(constraints.find_duplicate_keys(df, "id", key, in_place=True))
    assert len(duplicates) == 3 and duplicates == rows_of(
        constraints.find_duplicate_keys(df, "id", key)
    )
    count_orphans = partial(constraints.orphan_count, df, key[-1], spark.range(2, 499))
    assert rows_of(count_orphans(in_place=True)) == rows_of(count_orphans()) != [(0,)]


@pytest.mark.usefixtures("many_partitions")
def test_verification_shuffles_orders_but_not_order_lines(spark, shop, warehouse):
    metrics_df = verification.verify_warehouse(
        spark, shop, warehouse.folder, SECOND_RUN_DATE
    )
    assert sum(measure_shuffle_row_counts(metrics_df)) < ORDER_LINE_COUNT / 4
    assert rows_of(metrics_df.filter("section = 'CHECK'"), "count(1)", "sum(n)") == [
        (6, 0)
    ]


def test_count_distinct_ids_counts_each_id_once(spark):
    ids = [None, None, -(2**63), -65, -64, -1, -1, 0, 63, 63, 64, 2**63 - 1]
    df = create_dataframe(spark, "id bigint", [[n] for n in ids])
    assert rows_of(bitmaps.count_distinct_ids(df, "id", "n")) == [(len(set(ids)),)]
    assert rows_of(bitmaps.count_distinct_ids(df.limit(0), "id", "n")) == [(0,)]


def test_unique_ids_are_not_shuffled_when_duplicates_exceed_filter_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "starmart.operators.sparse.split_by_keys", partial(split_by_keys, words=4)
    )
    df = spark.range(-5000, 5000).selectExpr(
        "id", "explode(sequence(0, int(id % 10 = 0))) AS version"
    )
    latest_df = latest_in_place(df, "id", "version")
    assert sum(measure_shuffle_row_counts(latest_df)) <= 2000
    monkeypatch.setattr(bitmaps, "BROADCAST_BYTES", 100)
    expected = rows_of(get_latest_rows(df, "id", "version"))
    assert (
        rows_of(latest_df) == expected == rows_of(latest_in_place(df, "id", "version"))
    )
