"""Find rows that violate a table's declared constraints, following SQL null semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.sql import all_of, array, literal, inline_structs, struct
from starmart.functions.text import trim_to_null
from starmart.operators.bitmaps import bitmap_bit_mask, bitmap_block
from starmart.operators.merge import update_where
from starmart.operators.rows import (
    with_columns,
    create_literal_df,
    aggregate_by,
    union_all,
)
from starmart.operators.skew import lookup_join
from starmart.operators.sparse import flag_existing_keys, split_by_keys
from starmart.session import run_concurrently
from starmart.sources.scratch import checkpoint
from starmart.tables import Field, Table

TableReader = Callable[[str], DataFrame]


def _is_missing(column: Field) -> str:
    return f"{trim_to_null(column.name) if column.type == 'string' else column.name} IS NULL"


def _is_too_long(column: Field) -> str:
    return f"length({column.name}) > {column.max_length}"


def profile_text_columns(rows: DataFrame, columns: Sequence[Field]) -> DataFrame:
    """Count null or blank required values and over-length values for each text column in a single pass."""
    profiles = (
        struct(
            column_name=literal(column.name),
            checked_rows="count(1)",
            missing_rows=(
                "0L" if column.optional else f"count_if({_is_missing(column)})"
            ),
            too_long_rows=f"count_if({_is_too_long(column)})",
            max_length=f"max(length({column.name}))",
        )
        for column in columns
    )
    return rows.selectExpr(inline_structs(profiles))


def rule_scorecard(rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the rows for which each named rule evaluates to true, false and null in a single pass."""
    rule_counts = (
        struct(
            rule_name=literal(name),
            passed_rows=f"count_if({rule})",
            failed_rows=f"count_if(NOT ({rule}))",
            unknown_rows=f"count_if(({rule}) IS NULL)",
        )
        for name, rule in rules.items()
    )
    return rows.selectExpr(inline_structs(rule_counts))


def find_rule_violations(
    rows: DataFrame, row_id: str, rules: Mapping[object, str]
) -> DataFrame:
    """Return a ``rule_name`` and ``row_id`` pair for every rule that evaluates to false for a row."""
    failed_rules = array(
        f"if(NOT ({rule}), {literal(name)}, NULL)" for name, rule in rules.items()
    )
    invalid_df = rows.filter(f"NOT {all_of(rules.values())}")
    exploded_df = invalid_df.selectExpr(
        f"explode({failed_rules}) AS rule_name", f"{row_id} AS row_id"
    )
    return exploded_df.filter("rule_name IS NOT NULL")


def _find_duplicate_candidates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a superset of the rows with a duplicate integer ``key``: all groups with more rows than bits set."""
    grouped_df = with_columns(
        rows, _group=key[0] if len(key) > 1 else bitmap_block(key[0])
    )
    counts_df = aggregate_by(
        grouped_df,
        "_group",
        size="count(1)",
        bits=f"bit_count(bit_or({bitmap_bit_mask(key[-1])}))",
    )
    candidates_df, _ = split_by_keys(
        grouped_df, counts_df.filter("size > coalesce(bits, 1)").select("_group")
    )
    return candidates_df.drop("_group")


def find_duplicate_keys(
    rows: DataFrame, row_id: str, key: Sequence[str], in_place: bool = False
) -> DataFrame:
    """Return key values that occur in multiple rows. All-null keys are ignored; otherwise nulls compare equal.

    Use ``in_place`` when ``rows`` is cheap to scan twice: for bigint keys, only candidate duplicates are shuffled.
    """
    if in_place and all(dtype == "bigint" for _, dtype in rows.select(*key).dtypes):
        rows = _find_duplicate_candidates(rows, key)
    keyed_df = rows.filter(f"NOT {all_of(f'{column} IS NULL' for column in key)}")
    key_counts_df = aggregate_by(
        keyed_df,
        key,
        first_id=f"min({row_id})",
        last_id=f"max({row_id})",
        row_count="count(1)",
    )
    return key_counts_df.filter("row_count > 1")


def find_orphans(
    child_tables: Sequence[Table], read_table: TableReader, read_ids: TableReader
) -> DataFrame:
    """Return non-null foreign keys with no parent as ``table_name``, ``column_name``, ``row_id``, ``missing_id``.

    ``read_ids`` returns the distinct ids of a parent table. Each child table is read once and joined only to its own
    parents, so small parents can be broadcast. Matched keys are set to null, leaving only the orphaned keys.
    """

    def find_table_orphans(table: Table) -> DataFrame:
        child_df = read_table(table.name).selectExpr(
            f"{table.id} AS row_id", *(column.name for column in table.foreign_keys)
        )
        for column in table.foreign_keys:
            parent_df = with_columns(
                read_ids(column.parent).toDF(column.name), found="true"
            )
            joined_df = lookup_join(
                child_df, parent_df, column.name, spread_nulls_by="row_id"
            )
            child_df = update_where(joined_df, "found", **{column.name: "NULL"}).drop(
                "found"
            )
        unpivot_expr = inline_structs(
            struct(column_name=literal(key.name), missing_id=key.name)
            for key in table.foreign_keys
        )
        orphans_df = child_df.selectExpr("row_id", unpivot_expr).filter(
            "missing_id IS NOT NULL"
        )
        return orphans_df.selectExpr(
            f"{literal(table.name)} AS table_name",
            "column_name",
            "row_id",
            "missing_id",
        )

    return union_all(
        find_table_orphans(table) for table in child_tables if table.foreign_keys
    )


def orphan_count(
    rows: DataFrame, column: str, parent_ids: DataFrame, in_place: bool = False
) -> DataFrame:
    """Return one row with the number of foreign key ``violations``, pre-aggregating by key before the join.

    Use ``in_place`` for integer keys when ``rows`` is cheap to scan twice: rows are then checked without a shuffle.
    """
    if in_place:
        flagged_df = flag_existing_keys(
            rows.select(column), parent_ids.toDF(column), column, "_known", rows
        )
        return flagged_df.selectExpr(
            f"count_if({column} IS NOT NULL AND NOT _known) AS violations"
        )
    key_counts_df = aggregate_by(
        rows.filter(f"{column} IS NOT NULL"), column, uses="count(1)"
    )
    return key_counts_df.join(parent_ids.toDF(column), column, "left_anti").selectExpr(
        "coalesce(sum(uses), 0) AS violations"
    )


def _row_constraints(table: Table) -> Iterator[tuple[str, str, str]]:
    """Yield the type, name and condition of each row-level constraint."""
    for column in table.fields:
        name = column.name
        if not column.optional:
            yield "NOT NULL", f"nn_{name}", f"NOT {_is_missing(column)}"
        if column.max_length:
            yield "LENGTH", f"len_{name}", f"NOT {_is_too_long(column)}"
        if column.type.startswith("decimal"):
            yield "PRECISION", f"prec_{name}", f"{name} IS NULL OR try_cast({name} AS {column.type}) IS NOT NULL"
    for name, rule in table.checks.items():
        yield "CHECK", name, rule


def _key_constraints(table: Table) -> Iterator[tuple[str, str, Sequence[str]]]:
    """Yield the type, name and columns of each primary key and unique constraint."""
    yield "PRIMARY KEY", f"pk_{table.name}", table.primary_key
    for name, columns in table.unique.items():
        yield "UNIQUE", name, columns


def audit_table(
    table: Table, rows: DataFrame, read_ids: TableReader, in_place: bool = False
) -> DataFrame:
    """Return the violation count for each declared constraint, including those with no violations.

    Each check emits only its violations, and one aggregation counts them all. The not-null, length,
    precision and check constraints share a single pass. Prefer ``in_place`` for the keys of a stored table.
    """
    constraint_types = {
        name: constraint_type
        for constraint_type, name, _ in (
            *_row_constraints(table),
            *_key_constraints(table),
        )
    }
    rules = {name: rule for _, name, rule in _row_constraints(table)}
    violation_dfs = [
        find_rule_violations(rows, table.id, rules).selectExpr("rule_name", "1L")
    ]
    for _, name, key in _key_constraints(table):
        violation_dfs.append(
            find_duplicate_keys(rows, table.id, key, in_place).selectExpr(
                literal(name), "row_count"
            )
        )
    for column in table.foreign_keys:
        name = f"fk_{column.name}"
        constraint_types[name] = "FOREIGN KEY"
        orphan_count_df = orphan_count(
            rows, column.name, read_ids(column.parent), in_place
        )
        violation_dfs.append(orphan_count_df.selectExpr(literal(name), "*"))

    schema = {"constraint_name": "string", "offenders": "bigint", "kind": "string"}
    constraints_df = create_literal_df(
        rows.sparkSession,
        [
            (name, 0, constraint_type)
            for name, constraint_type in constraint_types.items()
        ],
        schema,
    )
    violations_df = union_all(
        df.toDF("constraint_name", "offenders") for df in violation_dfs
    )
    combined_df = constraints_df.unionByName(violations_df, allowMissingColumns=True)
    return aggregate_by(
        combined_df,
        "constraint_name",
        constraint_type="max(kind)",
        violations="sum(offenders)",
    ).selectExpr(
        f"{literal(table.name)} AS table_name",
        "constraint_type",
        "constraint_name",
        "violations",
    )


def audit_constraints(
    spark: SparkSession,
    tables: Mapping[str, Table],
    read_table: TableReader,
    in_place: bool = False,
) -> DataFrame:
    """Run :func:`audit_table` on every table in a schema, each as a separate job to keep query plans small."""

    def read_ids(name: str) -> DataFrame:
        return read_table(name).selectExpr(tables[name].id)

    def run_audit(table: Table) -> DataFrame:
        return checkpoint(
            audit_table(table, read_table(table.name), read_ids, in_place)
        )

    return union_all(
        run_concurrently(
            spark, *(partial(run_audit, table) for table in tables.values())
        )
    )
