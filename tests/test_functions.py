"""The two ratio rules, number parsing and text checks."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from padron.functions import (
    guarded_ratio,
    is_period_label,
    percent_share,
    ratio_of_sums,
    repair_mojibake,
    zero_filled_int,
)
from padron.functions.numbers import try_int, try_whole_number


def test_row_ratio_rounds_the_binary_double_half_to_even(spark):
    df = spark.createDataFrame([(87, 40), (161, 8), (90, 4), (10, 0), (5, -1), (49, 4)], "a int, b int")
    got = [r[0] for r in df.select(guarded_ratio("a", "b")).collect()]
    assert got == [Decimal("2.17"), Decimal("20.12"), Decimal("22.50"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("12.25")]


def test_report_ratio_is_exact_half_away_from_zero_and_null_on_zero(spark):
    df = spark.createDataFrame([(49, 4), (87, 40), (15, 0), (-49, 4), (None, 3)], "a long, b long")
    got = [r[0] for r in df.select(ratio_of_sums("a", "b")).collect()]
    assert got == [12.3, 2.2, None, -12.3, None]


def test_percent_share_uses_the_given_total(spark):
    df = spark.createDataFrame([(60, 136), (0, 0), (1, 8)], "f long, t long")
    got = [r[0] for r in df.select(percent_share("f", "t")).collect()]
    assert got == [44.1, None, 12.5]


def test_zero_filled_int_truncates_and_fills(spark):
    df = spark.createDataFrame([("03",), ("12.0",), ("1.234",), (None,), ("-7.9",)], "v string")
    assert [r[0] for r in df.select(zero_filled_int("v")).collect()] == [3, 12, 1, 0, -7]


def test_zero_filled_int_fails_on_text(spark):
    df = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception):
        df.select(zero_filled_int("v")).collect()


def test_whole_numbers_are_truncated_alike(spark):
    texts = ["2.7", " 2.7", "-2.7", " -2.7", ".5", "+3", "3.", "1e1", "12,5", "", None, "9" * 38, "9" * 39]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(try_whole_number("t")).collect()
    assert [r[0] if r[0] is None else int(r[0]) for r in rows] == [2, 2, -2, -2, 0, 3, 3, 10, None, None, None, 10**38 - 1, None]


def test_integers_that_do_not_fit_are_null(spark):
    texts = ["007", "12.9", "-2147483648", "2147483647.5", "2147483648", "x", "", None, " 5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(try_int("t")).collect()
    assert [r[0] for r in rows] == [7, 12, -2147483648, 2147483647, None, None, None, None, 5]


def test_mojibake_repair(spark):
    # Made-up values: a province name damaged by a wrong decoding, and clean text.
    df = spark.createDataFrame([("CAÃ\u0091AR",), ("CAÑAR",), ("abcĀ",)], "v string")
    got = [r[0] for r in df.select(repair_mojibake("v")).collect()]
    assert got[0] == "CAÑAR"
    assert got[2] is None


def test_period_labels(spark):
    df = spark.createDataFrame([("2023-2024 Inicio",), ("2023-2025 Inicio",), ("2023-2024 INICIO",),
                                (" 2023-2024 Inicio",), ("2023-2024  Inicio",)], "v string")
    assert [r[0] for r in df.select(is_period_label("v")).collect()] == [True, False, False, False, False]
