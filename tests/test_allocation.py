from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.operators.skew import join_totals, window_totals
from starmart.plans.staging import PRORATED_COLUMNS, spread_order_amounts
from tests.builders import to_decimals, create_dataframe, round_half_up, rows_of

SCHEMA = (
    "order_id bigint, order_item_id bigint, subtotal decimal(10,2), "
    "order_subtotal decimal(10,2), discount_amount decimal(10,2), delivery_fee decimal(10,2)"
)

# Inputs: line subtotals, order subtotal, discount, fee. Expected: discount shares, fee shares, line totals.
CASES = {
    "even split": ([60, 40], 100, 10, 5, [6, 4], [3, 2], [57, 38]),
    "remainder": (
        [10, 10, 10],
        30,
        10,
        5,
        [3.33, 3.33, 3.34],
        [1.67, 1.67, 1.66],
        [8.34, 8.34, 8.32],
    ),
    "half a cent": ([10, 10], 20, 0.25, 0, [0.13, 0.12], [0, 0], [9.87, 9.88]),
    "zero subtotal": ([0, 0], 0, 0, 5, [None, 0], [None, 5], [None, 5]),
    "negative remainder": (
        [10] * 4,
        40,
        0.02,
        0,
        [0.01, 0.01, 0.01, -0.01],
        [0] * 4,
        [9.99, 9.99, 9.99, 10.01],
    ),
    "header above its lines": ([10, 10], 100, 10, 0, [1, 9], [0, 0], [9, 1]),
}

parametrize_totals_strategies = pytest.mark.parametrize(
    "totals", [window_totals, join_totals]
)


def spread(spark, totals, orders) -> list[list[list]]:
    """Prorate each order and return its discount shares, fee shares and line totals, in line order."""
    rows = [
        (order_id, line_id, subtotal, *header)
        for order_id, (line_subtotals, *header) in enumerate(orders)
        for line_id, subtotal in enumerate(line_subtotals)
    ]
    prorated_df = spread_order_amounts(
        create_dataframe(spark, SCHEMA, rows[::-1]), totals
    )
    prorated_rows = rows_of(
        prorated_df, "order_id", "order_item_id", *PRORATED_COLUMNS, "total_amount"
    )
    return [
        [
            [row[column] for row in prorated_rows if row[0] == order_id]
            for column in (2, 3, 4)
        ]
        for order_id in range(len(orders))
    ]


@parametrize_totals_strategies
def test_proration_matches_worked_examples(spark, totals):
    results = spread(spark, totals, [case[:4] for case in CASES.values()])
    assert dict(zip(CASES, results)) == {
        name: [to_decimals(*column) for column in case[4:]]
        for name, case in CASES.items()
    }


money_strategy = st.integers(-500, 20_000).map(lambda cents: Decimal(cents) / 100)


@parametrize_totals_strategies
@given(
    st.lists(
        st.tuples(
            st.lists(money_strategy, min_size=1, max_size=7),
            money_strategy,
            money_strategy,
            money_strategy,
        ),
        min_size=10,
        max_size=30,
    )
)
def test_shares_are_proportional_and_sum_to_order_amount(spark, totals, orders):
    for (line_subtotals, order_subtotal, *order_amounts), (discounts, fees, _) in zip(
        orders, spread(spark, totals, orders)
    ):
        for amount, shares in zip(order_amounts, (discounts, fees)):
            expected = [
                (
                    round_half_up(
                        Fraction(amount * subtotal) / Fraction(order_subtotal)
                    )
                    if order_subtotal
                    else None
                )
                for subtotal in line_subtotals
            ]
            assert shares[:-1] == expected[:-1]
            assert sum(filter(None, shares)) == amount
