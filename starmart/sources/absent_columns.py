"""Detect files that are missing a declared column, which Spark would silently read as nulls.

A read schema can specify a default for files that lack a column. Using a sentinel value that never occurs in the
extracts lets an ordinary filter detect those files on the executors. Most valid files are skipped based on their
Parquet statistics, without scanning their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starmart.functions.sql import all_of, to_ddl, case_when_label, literal
from starmart.operators.merge import apply_defaults
from starmart.operators.rows import union_all
from starmart.tables import Table

# Maps each declared type to its read type and the sentinel value that marks a missing column. Decimals are read
# with one extra digit of precision so that their sentinel falls outside the declared range.
_SENTINELS = {
    "bigint": ("bigint", "-9223372036854770001L"),
    "int": ("int", "-2147480001"),
    "string": ("string", "'\U0010fffdabsent'"),
    "decimal(10,2)": ("decimal(11,2)", "-999999999.99BD"),
    "decimal(3,2)": ("decimal(4,2)", "-99.99BD"),
    "date": ("date", "DATE '9876-05-04'"),
    "timestamp_ntz": ("timestamp_ntz", "TIMESTAMP_NTZ '9876-05-04 03:02:01.000001'"),
}

# Parquet statistics can't prune on timestamps or date partition columns. Filtering these types separately
# preserves predicate pushdown for the other columns.
_SCANNED_TYPES = ("date", "timestamp_ntz")


def build_sentinel_schema(table: Table) -> StructType:
    """Build the read schema with sentinel defaults that the other functions in this module require."""
    schema = StructType.fromDDL(
        to_ddl({name: _SENTINELS[dtype][0] for name, dtype in table.types.items()})
    )
    for field, dtype in zip(schema, table.types.values()):
        field.metadata = {"EXISTS_DEFAULT": _SENTINELS[dtype][1]}
    return schema


def _missing_column_conditions(table: Table) -> dict[str, str]:
    return {
        name: f"{name} <=> {_SENTINELS[dtype][1]}"
        for name, dtype in table.types.items()
    }


def _missing_column_message_expr(table: Table) -> str:
    """Return SQL for a message naming a row's first missing column and source file, or null if none is missing."""
    missing_column = case_when_label(_missing_column_conditions(table))
    return f"concat({literal(f'{table.name}.')}, {missing_column}, ' is missing from ', _metadata.file_path)"


def find_missing_column_errors(df: DataFrame, table: Table) -> list[str]:
    """Return an error message for one file with a missing column, or an empty list if there is no such file."""
    condition_groups: dict[bool, list[str]] = {}
    for name, is_missing in _missing_column_conditions(table).items():
        condition_groups.setdefault(table.types[name] in _SCANNED_TYPES, []).append(
            is_missing
        )
    errors_df = union_all(
        df.filter(" OR ".join(conditions)).selectExpr(
            f"{_missing_column_message_expr(table)} AS complaint"
        )
        for conditions in condition_groups.values()
    )
    return list(filter(None, errors_df.selectExpr("min(complaint)").first()))


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to their declared types. Reading a row from a file with a missing column raises an error."""
    has_all_columns = all_of(
        f"NOT {is_missing}" for is_missing in _missing_column_conditions(table).values()
    )
    return apply_defaults(
        df.filter(
            f"if({has_all_columns}, true, raise_error({_missing_column_message_expr(table)}))"
        ),
        table,
    )
