"""Exact monetary arithmetic. All amounts are decimals, and rounding is half away from zero."""

from __future__ import annotations

MONEY = "decimal(10,2)"
WIDE_MONEY = "decimal(20,2)"


def to_wide_money(amount: str) -> str:
    """Cast an amount to ``WIDE_MONEY``, the type used for sums and other derived amounts."""
    return f"CAST({amount} AS {WIDE_MONEY})"


def total(amount: str) -> str:
    """Return the exact sum of an amount, or 0 if there are no non-null values."""
    return to_wide_money(f"coalesce(sum({amount}), 0)")


def prorate_amount(amount: str, part: str, whole: str) -> str:
    """Return ``amount * part / whole`` rounded to cents, or null if ``whole`` is 0.

    With three ``MONEY`` inputs Spark keeps 15 decimal places in the quotient, which is always enough to round
    correctly. Wider inputs lose scale and would be rounded twice; use :func:`safe_divide` for those.
    """
    return f"round(try_divide({amount} * {part}, {whole}), 2)"


def percent_of(amount: str, percent: str) -> str:
    """Return ``percent`` percent of an amount, rounded to cents."""
    return f"round({amount} * {percent} * 0.01, 2)"


def safe_divide(numerator: str, denominator: str, decimals: int) -> str:
    """Divide two decimals of any precision without double rounding. Return null if the denominator is 0.

    The quotient is truncated to exactly ``decimals + 1`` places, since one extra digit is enough to
    round correctly.
    """
    scale = decimals + 1
    scaled = f"({numerator}) * {10**scale}"
    truncated = f"CAST(try_divide({scaled} - try_mod({scaled}, {denominator}), {denominator}) AS decimal(30,0))"
    return f"round({truncated} * 1E-{scale}BD, {decimals})"
