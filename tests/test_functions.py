"""Tests for column expressions on synthetic edge-case values."""

from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from starsieve.functions import dates, numbers, text
from starsieve.sources.inputs import create_small_df
from tests.helpers import apply, to_sorted_tuples


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


TEXT_CASES = {
    "trim": (text.trim, {"\xa0\t a b \n": "a b", " ": "", "​x": "​x"}),
    "collapse": (text.collapse_spaces, {" a \xa0\tb  c ": "a b c", "\n": ""}),
    "title": (
        text.title_case,
        {
            "d'orva 3d-lab": "D'Orva 3D-Lab",
            "ÉLAN éLAN": "Élan Élan",
            "r&d": "R&D",
            "": "",
        },
    ),
    "answer": (
        text.answer_key,
        {" Más de 3 años ": "MAS DE 3 AÑOS", "pingüino": "PINGÜINO"},
    ),
    "fold": (
        text.fold_name,
        {
            " Nariño": "NARINO",
            "Nariño": "NARINO",
            "Việt": "VIET",
            "Łódź": "ŁODZ",
            "ά": "Α",
        },
    ),
    "sorted words": (text.sort_words, {"b  é a B": "B a b é", " ": ""}),
    "strict map": (partial(text.remap_strict, mapping={"a": 1}), {"a": 1, "A": None}),
    "lenient map": (
        partial(text.remap_keep, mapping={"a": "b", "b": "c", "x": None}),
        {"a": "b", "x": "x", "z": "z"},
    ),
    "decimal": (
        numbers.plain_decimal,
        {"\xa057 ": 57.0, "-.5": -0.5, "+5.": 5.0}
        | dict.fromkeys(
            ["52,3", "NaN", "", ".", "1e3", "1.2.3", "5d", "٣", "- 1", "Infinity"]
        ),
    ),
    "whole": (
        numbers.whole_number,
        {"56.5": 56, "57.5": 58, "-0.5": 0, "9" * 30: None},
    ),
    "all digits": (
        numbers.all_digits,
        {"007": 7, "1 2": None, "+1": None, "1\n": None, "": None},
    ),
    "digits within": (
        numbers.digits_within,
        {
            "$93.790.000": 93790000,
            "9" * 18: 10**18 - 1,
            "1" * 19: None,
            "Consultar": None,
        },
    ),
    "amount": (
        numbers.money_amount,
        {
            "$10.50": 10.5,
            "€7,25": 7.25,
            "9.1 €": 9.1,
            "$-2": -2.0,
            "4,093.13": None,
            "free": None,
        },
    ),
    "grouped amount": (
        partial(numbers.money_amount, thousands=","),
        {"$4,093.13": 4093.13},
    ),
    "date": (
        partial(dates.parse_date, forms=(dates.ISO_DATE, dates.DAY_FIRST_DATE)),
        {"2024-02-29": date(2024, 2, 29), "01/02/2023": date(2023, 2, 1)}
        | dict.fromkeys(
            ["2023-02-29", "2023-2-1", " 2023-02-01", "02/13/2023", "0000-01-01"]
        ),
    ),
    "instant": (
        dates.parse_instant,
        {
            "2025-03-09T10:54:32Z": utc(2025, 3, 9, 10, 54, 32),
            "2025-03-09 10:54:32": utc(2025, 3, 9, 10, 54, 32),
            "2025-03-09 22:54:32-05:00": utc(2025, 3, 10, 3, 54, 32),
            "2025/03/09 10:54": utc(2025, 3, 9, 10, 54),
        }
        | dict.fromkeys(
            ["2025-02-30 10:00:00", "2025-03-09 24:00:00", "2025-03-09", "now"]
        ),
    ),
    "month in UTC": (
        lambda value: dates.month_label(dates.utc_date(dates.parse_instant(value))),
        {"2025-04-01T00:10:00Z": "2025-04", "1969-12-31T23:59:59Z": "1969-12"},
    ),
}


@pytest.mark.parametrize(("function", "cases"), TEXT_CASES.values(), ids=TEXT_CASES)
def test_expressions_return_expected_values_and_propagate_nulls(spark, function, cases):
    assert apply(spark, function, [*cases, None]) == [*cases.values(), None]


def test_contains_phrase_requires_word_boundaries_at_both_ends(spark):
    cases = {
        "u.s.a.": True,
        "U.S.": False,
        "the USA!": True,
        "Usaquén": False,
        "éusa": False,
    }
    has_phrase = partial(text.contains_phrase, phrases=["USA", "U.S."])
    assert apply(spark, has_phrase, [*cases, None]) == [*cases.values(), False]


def test_detects_date_formats(spark):
    actual = apply(
        spark, dates.date_form, ["2020-01-31", "31/01/2020", "31/02/2020", ""]
    )
    assert actual == ["yyyy-MM-dd", "dd/MM/yyyy", "unrecognised", "unrecognised"]


def test_late_december_can_fall_in_iso_week_one(spark):
    df = create_small_df(spark, [(date(2024, 12, 30),)], "day date")
    assert to_sorted_tuples(df.select(*dates.calendar_parts("day").values())) == [
        (2024, 4, 12, 30, "Monday", 1)
    ]


def test_to_money_rounds_half_away_from_zero_and_returns_null_on_nan_or_overflow(spark):
    actual = apply(
        spark, numbers.to_money, [1.005, -2.675, float("nan"), 1e10], "double"
    )
    assert actual == [Decimal("1.01"), Decimal("-2.68"), None, None]


def test_exact_mean_avoids_double_rounding_just_below_half(spark):
    cents = (F.col("id") < 100_000).cast("int") / F.lit(Decimal(100))
    prices_df = spark.range(200_001).select(cents.cast(numbers.MONEY).alias("price"))
    assert prices_df.agg(numbers.exact_mean("price", 2)).first()[0] == 0


def test_exact_mean_rounds_half_away_from_zero(spark):
    rows = [("up", 1), ("up", 2), ("down", -1), ("down", -2), ("none", None)]
    means_df = (
        create_small_df(spark, rows, "k string, v int")
        .groupBy("k")
        .agg(numbers.exact_mean("v", 0))
    )
    assert dict(means_df.collect()) == {"up": 2, "down": -2, "none": None}


def test_rate_is_null_for_zero_or_null_population(spark):
    rate = partial(numbers.rate_per_1000, F.lit(1))
    assert apply(spark, rate, [16000, 0, None], "bigint") == [0.063, None, None]


def test_rounded_percent_rounds_exact_quotient_half_to_even(spark):
    percentages = apply(
        spark,
        lambda numerator: numbers.rounded_percent(numerator, F.lit(40_000)),
        [1, 2, 3, 6, 5, 58],
        "bigint",
    )
    assert percentages == [0.0, 0.0, 0.01, 0.02, 0.01, 0.14]
