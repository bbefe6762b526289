"""Allocate group-level amounts across line items, exact to the cent."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmart.functions.money import WIDE_MONEY, prorate_amount
from starmart.operators.rows import with_columns
from starmart.operators.skew import AggregateFn, join_totals


def prorate(
    lines_df: DataFrame,
    allocations: Mapping[str, str],
    *,
    group: str,
    line: str,
    weight: str,
    whole: str,
    totals: AggregateFn = join_totals,
) -> DataFrame:
    """Add a prorated column for each entry of ``allocations``, which maps output column names to group amounts.

    Each line gets ``amount * weight / whole`` rounded to the cent, or null if ``whole`` is 0. The line with the
    highest ``line`` value absorbs the remainder, so a group's allocations always sum to its amount, even
    when the weights don't sum to ``whole``.
    """
    prorated_df = with_columns(
        lines_df,
        **{
            name: prorate_amount(amount, weight, whole)
            for name, amount in allocations.items()
        },
    )
    sum_exprs = {f"_all_{name}": f"sum({name})" for name in allocations}

    def allocate_remainder(name: str, amount: str) -> str:
        other_lines_total = f"coalesce(_all_{name}, 0) - coalesce({name}, 0)"
        return f"try_cast(if({line} = _last_line, {amount} - ({other_lines_total}), {name}) AS {WIDE_MONEY})"

    with_totals = totals(prorated_df, group, _last_line=f"max({line})", **sum_exprs)
    return with_columns(
        with_totals,
        **{
            name: allocate_remainder(name, amount)
            for name, amount in allocations.items()
        },
    ).drop("_last_line", *sum_exprs)
