"""DuckDB SQL helpers for reading the extracts, shared by the reference queries used in tests."""

from __future__ import annotations

from datetime import date

from starmart.sources.operational import NIGHTLY_TABLES, SOURCE_TABLES


def latest(table: str, as_of: date = date.max) -> str:
    """Return a subquery for the latest row per ID in ``table`` extracted on or before ``as_of``."""
    if table not in NIGHTLY_TABLES:
        return f"(SELECT * FROM {table})"
    key = SOURCE_TABLES[table].id
    return f"""(
    SELECT DISTINCT ON ({key}) * FROM {table} WHERE extract_date <= DATE '{as_of}' ORDER BY extract_date DESC)"""


def trim_to_null(column: str) -> str:
    """Return SQL that trims surrounding spaces and converts an empty result to null."""
    return f"nullif(trim({column}, ' '), '')"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers, rounding half away from zero. Avoids DuckDB's floating-point division."""
    n = f"({numerator})"
    d = f"nullif({denominator}, 0)"
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"


def to_cents(amount: str) -> str:
    return f"(({amount})::DECIMAL(30,2) * 100)::HUGEINT"


def from_cents(cents: str) -> str:
    return f"(({cents})::DECIMAL(30,0) * 0.01)::DECIMAL(20,2)"
