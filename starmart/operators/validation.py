"""Validate rows against an ordered list of rules, so that invalid rows can be rejected without failing the load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.functions.sql import all_of, case_when, literal, is_in
from starmart.tables import Table

# Rule codes written to the reject log.
NULL_REQUIRED_FIELD = "NULL_REQUIRED_FIELD"
INVALID_STATUS_VALUE = "INVALID_STATUS_VALUE"
DB_CONSTRAINT_ERROR = "DB_CONSTRAINT_ERROR"

IS_VALID = "validation_rule IS NULL"
IS_REJECTED = "validation_rule IS NOT NULL"


@dataclass(frozen=True)
class ValidationRule:
    """A rule that a row passes only if the SQL condition ``holds`` is true. ``reason`` is SQL for the error message."""

    code: str
    reason: str
    holds: str


def not_null_rules(*columns: str) -> list[ValidationRule]:
    """Build a NOT NULL rule for each of ``columns``, in order."""
    return [
        ValidationRule(
            NULL_REQUIRED_FIELD, literal(f"NULL {column}"), f"{column} IS NOT NULL"
        )
        for column in columns
    ]


def allowed_status_rule(column: str, statuses: Sequence[str]) -> ValidationRule:
    """Build a rule that restricts ``column`` to ``statuses``. The reject reason includes the invalid value."""
    return ValidationRule(
        INVALID_STATUS_VALUE,
        f"'Invalid {column}: ' || {column}",
        is_in(column, statuses),
    )


def table_constraint_rules(
    table: Table, columns: Sequence[str], check_names: Sequence[str]
) -> list[ValidationRule]:
    """Build rules for the constraints of ``table``: maximum column lengths first, then the named check constraints."""
    within_max_length = all_of(
        f"{column} IS NULL OR length({column}) <= {table[column].max_length}"
        for column in columns
    )
    conditions = {
        "VALUE_TOO_LONG": within_max_length,
        **{name: table.checks[name] for name in check_names},
    }
    return [
        ValidationRule(DB_CONSTRAINT_ERROR, literal(name), condition)
        for name, condition in conditions.items()
    ]


def validate(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Add ``validation_rule`` and ``reject_reason`` for each row's first failed rule. Both are null for valid rows."""
    failure_cases = [(f"({rule.holds}) IS NOT TRUE", rule) for rule in rules]
    code_expr = case_when(
        (condition, literal(rule.code)) for condition, rule in failure_cases
    )
    reason_expr = case_when(
        (condition, rule.reason) for condition, rule in failure_cases
    )
    return df.selectExpr(
        "*",
        f"string({code_expr}) AS validation_rule",
        f"string({reason_expr}) AS reject_reason",
    )
