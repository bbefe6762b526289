from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starmart.operators.numbering import (
    keys_for_new_rows,
    next_surrogate_key,
    ntile,
    ntiles,
    add_row_numbers_by_group,
    add_row_numbers,
    rank_within_group,
    top_n_per_group,
    top_n_rows,
)
from tests.builders import create_dataframe, rows_of

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    ids = random.Random(0).sample(range(-(2**61), 2**61), 500)
    numbered_df = add_row_numbers(
        create_dataframe(spark, "id bigint", [[n] for n in ids]).repartition(
            partitions
        ),
        ["id"],
        "n",
        100,
    )
    assert rows_of(numbered_df) == [
        (value, n) for n, value in enumerate(sorted(ids), 100)
    ]


def test_row_numbers_restart_for_each_group(spark):
    df = spark.range(100).selectExpr("id", "array('a', 'b', NULL)[id % 3] AS kind")
    numbered_df, counts = add_row_numbers_by_group(df, "kind", ["id"], "n")
    assert rows_of(numbered_df, "id", "n") == [(n, n // 3 + 1) for n in range(100)]
    assert counts == {"a": 34, "b": 33, None: 33}


def test_new_surrogate_keys_continue_from_max_existing_key(spark):
    existing_df = create_dataframe(
        spark, "id bigint, key bigint", [(-1, -1), (50, 10_000), (60, 10_001)]
    )
    incoming_df = create_dataframe(spark, "id bigint", [[70], [50], [3]])
    assert rows_of(
        keys_for_new_rows(incoming_df, existing_df, "id", "key", 10_000)
    ) == [(3, 10_002), (70, 10_003)]


def test_first_surrogate_key_ignores_unknown_row(spark):
    unknown_df = create_dataframe(spark, "key bigint", [[-1]])
    assert next_surrogate_key(unknown_df, "key", 10_000) == 10_000
    assert next_surrogate_key(unknown_df, "key", None) == 0
    assert next_surrogate_key(unknown_df.limit(0), "key", None) == 1


@pytest.mark.parametrize("size", [0, 1, 3, 4, 102])
def test_ntile_matches_window_function(spark, size):
    df = spark.range(size).selectExpr("id", "id % 5 AS spend")
    expected = rows_of(df, "*", "ntile(4) OVER (ORDER BY spend DESC, id)")
    assert rows_of(ntile(df, [F.desc("spend"), "id"], 4, "tile")) == expected


def test_multiple_ntiles_match_window_functions(spark):
    df = spark.range(61).selectExpr("id", "id % 7 AS a", "id * 13 % 11 AS b")
    expected = rows_of(
        df, "*", "ntile(5) OVER (ORDER BY a, id)", "ntile(5) OVER (ORDER BY b DESC, id)"
    )
    assert rows_of(ntiles(df, "id", {"by_a": "a", "by_b": "-b"}, 5)) == expected


@pytest.mark.parametrize(
    "measure", ["1", "id % 3", "if(id % 4 = 0, id, 150)", "nullif(id % 50, 7)"]
)
def test_ranks_match_window_functions_when_groups_and_ties_span_partitions(
    spark, measure
):
    group_expr = (
        "CASE WHEN id < 280 THEN 'hot' WHEN id < 390 THEN string(id % 4) END AS grp"
    )
    df = spark.range(400).selectExpr(
        "nullif(id, 5) AS name", group_expr, f"{measure} AS sales"
    )
    window_spec = "PARTITION BY grp ORDER BY sales DESC"
    rank_exprs = (f"rank() OVER ({window_spec})", f"dense_rank() OVER ({window_spec})")
    expected = rows_of(
        df, "*", *rank_exprs, f"row_number() OVER ({window_spec}, name NULLS LAST)"
    )
    assert rows_of(rank_within_group(df, "grp", "sales", "name")) == expected


def test_top_n_rows_breaks_ties_and_top_n_per_group_keeps_them(spark):
    df = create_dataframe(
        spark,
        "name string, grp string, sales int",
        [(None, "x", 5), ("b", "x", 5), ("a", "x", 1), ("c", None, 9)],
    )
    assert rows_of(top_n_rows(df, "sales", "name", 2), "place", "name") == [
        (1, "c"),
        (2, "b"),
    ]
    assert rows_of(top_n_per_group(df, "grp", "sales"), "name") == [
        ("b",),
        ("c",),
        (None,),
    ]
