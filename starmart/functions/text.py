"""String cleaning and formatting expressions."""

from __future__ import annotations

from collections.abc import Mapping

from starmart.functions.sql import comma_separated, literal, is_in


def trim_to_null(column: str) -> str:
    """Trim surrounding spaces and convert empty strings to null. Tabs and other whitespace are preserved."""
    return f"nullif(trim({column}), '')"


def code(column: str) -> str:
    """Normalise a status, type or flag code by trimming and upper-casing it. Blank values become null."""
    return f"upper({trim_to_null(column)})"


def to_yn_flag(condition: str) -> str:
    """Return Y if ``condition`` is true, otherwise N."""
    return f"if({condition}, 'Y', 'N')"


def is_yn_flag(column: str) -> str:
    """Check whether ``column`` is exactly Y or N."""
    return is_in(column, ("Y", "N"))


def pad_integer(number: str, width: int, zeros: bool = False) -> str:
    """Left-pad an integer to ``width``. Unlike ``lpad``, it never truncates and puts the sign before any zeros."""
    return f"format_string('%{'0' if zeros else ''}{width}d', {number})"


def concat_true_labels(conditions: Mapping[str, str]) -> str:
    """Concatenate the labels of all true conditions, separated by commas."""
    labels = (
        f"if({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"concat_ws(',', {comma_separated(labels)})"


def format_key_values(columns: Mapping[str, str]) -> str:
    """Format columns as pipe-delimited ``label=value`` pairs, rendering nulls as the string NULL."""
    parts = (
        f"{literal(label + '=')} || coalesce(string({column}), 'NULL')"
        for label, column in columns.items()
    )
    return f"concat_ws('|', {comma_separated(parts)})"
