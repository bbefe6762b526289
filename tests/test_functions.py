from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given
from hypothesis import strategies as st

from starmart.functions.money import percent_of, safe_divide, prorate_amount
from starmart.functions.sql import any_differs, case_when_label, literal, is_in, recode
from starmart.functions.text import code, format_key_values, pad_integer, trim_to_null
from tests.builders import create_dataframe, round_half_up, rows_of


def evaluate_expressions(spark, *expressions: str) -> list:
    return list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(spark):
    texts = ["it's", "back\\slash", "${env:HOME}", "two\nlines", "麺 🍜", "", "100%_"]
    values = [
        *texts,
        None,
        True,
        -(2**40),
        0.1,
        Decimal("-1.50"),
        date(9999, 12, 31),
        datetime(2026, 3, 29, 2, 30, 0, 1),
    ]
    assert evaluate_expressions(spark, *map(literal, values)) == values


def test_trimming_removes_only_spaces(spark):
    texts = ["  a b ", "   ", "", "a\t", "\u00a0a", None]
    assert evaluate_expressions(
        spark, *(trim_to_null(literal(text)) for text in texts)
    ) == ["a b", None, None, "a\t", "\u00a0a", None]
    assert evaluate_expressions(spark, code("' café '")) == ["CAFÉ"]


def test_pad_integer_does_not_truncate(spark):
    expressions = [
        pad_integer("42", 6, zeros=True),
        pad_integer("-42", 6, zeros=True),
        pad_integer("1234567", 6, zeros=True),
        pad_integer("7", 3),
    ]
    assert evaluate_expressions(spark, *expressions) == [
        "000042",
        "-00042",
        "1234567",
        "  7",
    ]


def test_format_key_values_renders_nulls_as_text(spark):
    assert evaluate_expressions(
        spark, format_key_values({"id": "7", "name": "NULL", "note": "'a|b'"})
    ) == ["id=7|name=NULL|note=a|b"]


def test_is_in_and_its_negation_propagate_null(spark):
    assert evaluate_expressions(
        spark, is_in("NULL", ["a"]), f"NOT {is_in('NULL', ['a'])}"
    ) == [None, None]


def test_case_expressions_return_first_match_or_default(spark):
    expressions = [
        case_when_label({"a": "1 = NULL", "b": "true", "c": "true"}),
        case_when_label({"a": "false"}),
        recode("NULL", {"x": "y"}, "z"),
    ]
    assert evaluate_expressions(spark, *expressions) == ["b", None, "z"]


def test_any_differs_is_null_safe(spark):
    pairs = [
        [("NULL", "'~'")],
        [("-1", "NULL")],
        [("NULL", "NULL")],
        [("'a'", "NULL"), ("NULL", "'a'")],
        [],
    ]
    assert evaluate_expressions(spark, *map(any_differs, pairs)) == [
        True,
        True,
        False,
        True,
        False,
    ]


def amount_strategy(precision: int):
    return st.integers(-(10**precision) + 1, 10**precision - 1).map(
        lambda cents: Decimal(cents).scaleb(-2)
    )


@given(st.lists(st.tuples(*[amount_strategy(10)] * 3), min_size=30, max_size=60))
@example(
    [
        tuple(map(Decimal, case))
        for case in (
            ("0.01", "49999.99", "100000"),
            ("-0.25", "10", "20"),
            ("1", "1", "0"),
        )
    ]
)
def test_proration_and_percentages_avoid_double_rounding(spark, cases):
    df = create_dataframe(
        spark, "a decimal(10,2), b decimal(10,2), c decimal(10,2)", cases
    )
    for a, b, c, prorated, percent_amount in rows_of(
        df, "*", prorate_amount("a", "b", "c"), percent_of("a", "b")
    ):
        assert prorated == (
            round_half_up(Fraction(a) * Fraction(b) / Fraction(c)) if c else None
        )
        assert percent_amount == round_half_up(Fraction(a) * Fraction(b) / 100)


@given(st.lists(st.tuples(*[amount_strategy(20)] * 2), min_size=30, max_size=60))
@example(
    [
        (Decimal("44999999999999999.99"), Decimal("900000000000000000")),
        (Decimal(-1), Decimal(20)),
    ]
)
def test_safe_divide_avoids_double_rounding_on_high_precision_decimals(spark, cases):
    df = create_dataframe(spark, "a decimal(20,2), b decimal(20,2)", cases)
    for a, b, quotient in rows_of(df, "*", safe_divide("a", "b", decimals=1)):
        assert quotient == (round_half_up(Fraction(a) / Fraction(b), 1) if b else None)
