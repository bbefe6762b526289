"""Date and period expressions. Timestamps are local and timezone-naive, so the session time zone has no effect."""

from __future__ import annotations

from datetime import date

from starmart.functions.sql import literal

# Sentinel expiry date for the current version of a record.
OPEN_END_DATE = literal(date(9999, 12, 31))

YEAR, MONTH, DAY = "yyyy", "yyyy-MM", "yyyy-MM-dd"


def format_period(date_expr: str, pattern: str = MONTH) -> str:
    """Format a date or timestamp as a year, month or day string that sorts chronologically."""
    return f"date_format(timestamp(date({date_expr})), '{pattern}')"


def month_start(date_expr: str) -> str:
    """Truncate to the first day of the month, which is a cheaper grouping key than the formatted month."""
    return f"trunc(date({date_expr}), 'month')"


def calendar_months_between(end_date: str, start_date: str) -> str:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return f"(year({end_date}) - year({start_date})) * 12 + month({end_date}) - month({start_date})"
