"""INSERT, UPDATE, DELETE and MERGE over immutable files. Each operation returns the new state of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.sql import (
    Names,
    all_of,
    any_differs,
    as_list,
    comma_separated,
    case_when_label,
)
from starmart.operators.rows import with_columns
from starmart.operators.sparse import split_by_keys
from starmart.tables import Table

# Per-row merge actions. A RETAINED row exists in the target but not in the source, and is left unmodified.
INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"
RETAINED = "RETAINED"


def apply_defaults(rows: DataFrame, table: Table) -> DataFrame:
    """Conform ``rows`` to the schema of ``table``.

    As in an INSERT, omitted columns take their default or null, while explicit nulls are preserved.
    """
    input_columns = set(rows.columns)
    values = (
        column.name if column.name in input_columns else column.default or "NULL"
        for column in table.fields
    )
    return rows.selectExpr(
        *(
            f"CAST({value} AS {column.type}) AS {column.name}"
            for value, column in zip(values, table.fields)
        )
    )


def update_where(rows: DataFrame, condition: str, /, **assignments: str) -> DataFrame:
    """Assign SQL expressions to columns in the rows where ``condition`` is true."""
    return with_columns(
        rows,
        **{
            name: f"if({condition}, {value}, {name})"
            for name, value in assignments.items()
        },
    )


def delete_where(rows: DataFrame, condition: str) -> DataFrame:
    """Remove the rows where ``condition`` is true; a null condition keeps the row."""
    return rows.filter(f"({condition}) IS NOT TRUE")


def find_new_rows(source: DataFrame, target: DataFrame, key: Names) -> DataFrame:
    """Return the source rows whose key is not in the target, which is all an insert-only merge has to write."""
    return source.join(target.selectExpr(*as_list(key)), as_list(key), "left_anti")


def require_unique(rows: DataFrame, key: Names) -> DataFrame:
    """Return ``rows`` with a lazy check that fails on duplicate keys. A subsequent join reuses the shuffle."""
    row_number_expr = f"row_number() OVER (PARTITION BY {comma_separated(key)} ORDER BY {comma_separated(key)})"
    error_expr = f"raise_error('more than one source row has the key ' || to_json(struct({comma_separated(key)})))"
    return (
        with_columns(rows, _copy=row_number_expr)
        .filter(f"if(_copy = 1, true, {error_expr})")
        .drop("_copy")
    )


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, key: Names, how: str = "full"
) -> DataFrame:
    """Join two states of a table on ``key``, exposing their columns as ``old.<column>`` and ``new.<column>``.

    ``in_old`` and ``in_new`` are null where that side has no match, distinguishing a missing row from an all-null one.
    """
    join_condition = all_of(f"old.{column} = new.{column}" for column in as_list(key))
    old_df = old_df.selectExpr("*", "true AS in_old")
    new_df = new_df.selectExpr("*", "true AS in_new")
    return old_df.alias("old").join(new_df.alias("new"), F.expr(join_condition), how)


def old_row_struct(columns: Sequence[str]) -> str:
    """Return SQL for the old side of :func:`join_old_and_new` as a struct of ``columns``, or null if unmatched."""
    return f"if(in_old, struct({comma_separated(f'old.{column}' for column in columns)}), NULL)"


def has_changes(columns: Sequence[str]) -> str:
    """Return a SQL predicate for whether the two sides of :func:`join_old_and_new` differ in any of ``columns``."""
    return any_differs((f"old.{column}", f"new.{column}") for column in columns)


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Names,
    *,
    assign: Sequence[str] | None = None,
    compare: Sequence[str] | None = None,
    insert: bool = True,
    retain: bool = True,
    remember: Sequence[str] = (),
    check_unique: bool = True,
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return the resulting rows with their ``action``. Nothing is deleted.

    :param assign: columns to overwrite on update; defaults to all non-key target columns present in the source.
    :param compare: columns used for change detection; defaults to ``assign``.
    :param insert: whether to insert unmatched source rows. Columns missing from the source are set to null.
    :param retain: whether to return target rows with no match in the source. Not needed for a change set.
    :param remember: columns whose pre-merge value is also returned, as ``previous_<column>``.
    :param check_unique: whether to fail on duplicate source keys. Disable for sources known to be unique.
    """
    common_columns = [column for column in target.columns if column in source.columns]
    assign = (
        [column for column in common_columns if column not in as_list(key)]
        if assign is None
        else assign
    )
    is_changed = has_changes(assign if compare is None else compare)
    action_expr = case_when_label(
        {INSERTED: "in_old IS NULL", RETAINED: "in_new IS NULL", UPDATED: is_changed},
        UNCHANGED,
    )

    def merged_column_expr(column: str) -> str:
        if column not in common_columns:
            return f"old.{column}"
        use_new_value = (
            f"in_old IS NULL OR _action = '{UPDATED}'"
            if column in assign
            else "in_old IS NULL"
        )
        return f"if({use_new_value}, new.{column}, old.{column}) AS {column}"

    source = require_unique(source, key) if check_unique else source
    join_type = (
        ("full" if insert else "left") if retain else ("right" if insert else "inner")
    )
    joined_df = with_columns(
        join_old_and_new(target, source, key, join_type), _action=action_expr
    )
    previous_exprs = (f"old.{column} AS previous_{column}" for column in remember)
    return joined_df.selectExpr(
        *map(merged_column_expr, target.columns), *previous_exprs, "_action AS action"
    )


def apply_changes(
    target: DataFrame,
    upserts: DataFrame,
    partition_col: str,
    key: Names,
    deleted_keys: DataFrame | None = None,
    touched: DataFrame | None = None,
) -> DataFrame:
    """Remove ``deleted_keys`` from ``target`` and apply ``upserts``, returning rows that are ready to write.

    Keys are matched only within the same ``partition_col`` value. No join is needed: the range shuffle that
    produces evenly sized, key-ordered files also co-locates each target row with its replacement.

    If given, ``touched`` must contain the key of every target row that is replaced or deleted. All other target
    rows then skip the shuffle and keep their layout.
    """
    if touched is not None:
        candidates_df, untouched_df = split_by_keys(
            target, touched.select(*as_list(key))
        )
        return untouched_df.unionByName(
            apply_changes(candidates_df, upserts, partition_col, key, deleted_keys)
        )
    match_columns = [partition_col, *as_list(key)]
    combined_df = with_columns(target, _layer="0").unionByName(
        upserts.selectExpr(*target.columns, "2 AS _layer")
    )
    if deleted_keys is not None:
        combined_df = combined_df.unionByName(
            deleted_keys.selectExpr(*match_columns, "1 AS _layer"),
            allowMissingColumns=True,
        )
    is_superseded = f"lead(_layer) OVER (PARTITION BY {comma_separated(match_columns)} ORDER BY _layer) IS NOT NULL"
    flagged_df = with_columns(
        combined_df.repartitionByRange(*match_columns), _covered=is_superseded
    )
    return flagged_df.filter("NOT _covered AND _layer <> 1").drop("_layer", "_covered")
