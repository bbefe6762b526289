from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from starmart.operators.merge import (
    apply_defaults,
    delete_where,
    merge,
    find_new_rows,
    update_where,
)
from starmart.tables import Table, flag_field, id_field, money_field, text
from tests.builders import create_dataframe, rows_of

SCHEMA = "id bigint, colour string, size int"


@pytest.fixture
def target(spark):
    return create_dataframe(
        spark,
        SCHEMA,
        [(1, "red", 1), (2, None, 2), (3, "blue", 3), (4, None, None), (6, "grey", 6)],
    )


@pytest.fixture
def changes(spark):
    return create_dataframe(
        spark, SCHEMA, [(1, None, 1), (2, None, 2), (3, "blue", 30), (5, None, None)]
    )


def test_merge_upserts_without_deleting(target, changes):
    assert rows_of(merge(target, changes, "id")) == [
        (1, None, 1, "UPDATED"),
        (2, None, 2, "UNCHANGED"),
        (3, "blue", 30, "UPDATED"),
        (4, None, None, "RETAINED"),
        (5, None, None, "INSERTED"),
        (6, "grey", 6, "RETAINED"),
    ]


def test_merge_is_idempotent(target, changes):
    merged_df = merge(target, changes, "id").drop("action")
    remerged_df = merge(merged_df, changes, "id")
    assert rows_of(remerged_df.drop("action")) == rows_of(merged_df)
    assert set(rows_of(remerged_df, "action")) == {("UNCHANGED",), ("RETAINED",)}


def test_only_compared_columns_trigger_update(target, changes):
    merged_df = merge(
        target, changes, "id", compare=["size"], insert=False, remember=["size"]
    )
    assert rows_of(merged_df.filter("id IN (1, 3, 5)")) == [
        (1, "red", 1, 1, "UNCHANGED"),
        (3, "blue", 30, 3, "UPDATED"),
    ]


def test_only_assigned_columns_are_overwritten(spark, target):
    merged_df = merge(
        target,
        create_dataframe(spark, SCHEMA, [(1, "pink", 10)]),
        "id",
        assign=["size"],
    )
    assert rows_of(merged_df.filter("id = 1")) == [(1, "red", 10, "UPDATED")]


def test_merge_raises_on_duplicate_source_key(spark, target):
    with pytest.raises(
        SparkRuntimeException, match='more than one source row has the key {"id":7}'
    ):
        merge(
            target, create_dataframe(spark, SCHEMA, [(7, "a", 1), (7, "b", 2)]), "id"
        ).collect()


def test_find_new_rows_ignores_changed_values(target, changes):
    assert rows_of(find_new_rows(changes, target, "id")) == [(5, None, None)]


def test_null_condition_neither_updates_nor_deletes(target):
    assert rows_of(delete_where(target, "colour <> 'red'"), "id") == [(1,), (2,), (4,)]
    updated_df = update_where(
        target, "colour <> 'red'", colour="string(size)", size="0"
    )
    assert rows_of(updated_df) == [
        (1, "red", 1),
        (2, None, 2),
        (3, "3", 0),
        (4, None, None),
        (6, "6", 0),
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    table = Table(
        "t",
        [
            id_field("id"),
            text("note", optional=True),
            flag_field("deal"),
            flag_field("budget"),
            money_field("fee", default=0),
        ],
    )
    result_df = apply_defaults(
        create_dataframe(spark, "deal string, extra int, id int", [(None, 9, 1)]), table
    )
    assert dict(result_df.dtypes) == table.types
    assert rows_of(result_df) == [(1, None, None, "N", 0)]
