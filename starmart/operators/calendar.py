"""Build the date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.sql import literal
from starmart.functions.text import to_yn_flag
from starmart.operators.rows import with_columns


def date_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day from ``start_date`` through ``end_date``, with ``full_date`` and a 1-based ``date_key``."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.selectExpr(
        "id + 1 AS date_key", f"date_add({literal(start_date)}, int(id)) AS full_date"
    )


def add_date_attributes(dates_df: DataFrame) -> DataFrame:
    """Add date parts, day and month names, period boundaries and flags derived from ``full_date``.

    Weeks are ISO weeks from Monday to Sunday while the year is the calendar year, so the first days of
    January can have week 52 or 53.
    """
    with_attributes = with_columns(
        dates_df,
        day_number="day(full_date)",
        day_name="date_format(full_date, 'EEEE')",
        month_number="month(full_date)",
        month_name="date_format(full_date, 'MMMM')",
        quarter_number="quarter(full_date)",
        year_number="year(full_date)",
        week_number="weekofyear(full_date)",
        is_weekend=to_yn_flag("weekday(full_date) >= 5"),
        week_start_date="date_sub(full_date, weekday(full_date))",
        week_end_date="date_add(full_date, 6 - weekday(full_date))",
        month_start_date="trunc(full_date, 'month')",
        month_end_date="last_day(full_date)",
        quarter_start_date="trunc(full_date, 'quarter')",
        quarter_end_date="last_day(make_date(year(full_date), 3 * quarter(full_date), 1))",
    )
    return with_columns(
        with_attributes,
        is_end_of_month=to_yn_flag("full_date = month_end_date"),
        is_end_of_quarter=to_yn_flag("full_date = quarter_end_date"),
        is_end_of_year=to_yn_flag("full_date = make_date(year_number, 12, 31)"),
    )
