"""Builders for SQL literals, lists, predicates and CASE expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

Names = str | Sequence[str]

# The dollar sign is escaped because Spark substitutes ${...} even inside a quoted string.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def as_list(names: Names) -> list[str]:
    """Normalise a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def comma_separated(items: str | Iterable[str]) -> str:
    """Join one or more names or expressions into a comma-separated SQL list."""
    return items if isinstance(items, str) else ", ".join(items)


def array(items: Iterable[str]) -> str:
    return f"array({comma_separated(items)})"


def struct(**fields: object) -> str:
    """Build a struct with one field per keyword argument."""
    return f"struct({comma_separated(f'{value} AS {name}' for name, value in fields.items())})"


def inline_structs(structs: Iterable[str]) -> str:
    """Build a generator expression that explodes a row into one row per struct, with struct fields as columns."""
    return f"inline({array(structs)})"


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}"
        for name, data_type in column_types.items()
    )


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal of the matching type."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def value_at(index: str, values: Iterable[object]) -> str:
    """Return the element of ``values`` at the zero-based ``index``, or null if the index is null."""
    return f"get({array(map(literal, values))}, {index})"


def is_in(column: str, values: Iterable[object]) -> str:
    """Build an IN predicate. It is false if ``values`` is empty, and otherwise null for a null ``column``."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def all_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with AND. The result is true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_differs(pairs: Iterable[tuple[str, str]]) -> str:
    """Check whether any pair of expressions differs. The comparison is null-safe, so the result is never null."""
    return f"(NOT {all_of(f'{left} <=> {right}' for left, right in pairs)})"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs. The first true condition determines the result."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def case_when_label(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the label of the first true condition."""
    return case_when(
        ((condition, literal(label)) for label, condition in conditions.items()),
        literal(otherwise),
    )


def recode(column: str, mapping: Mapping[str, str], otherwise: str) -> str:
    """Map the values of ``column`` through ``mapping``. Unmapped values and nulls become ``otherwise``."""
    branches = (
        (f"{column} = {literal(old)}", literal(new)) for old, new in mapping.items()
    )
    return case_when(branches, literal(otherwise))
