"""Parsing, rate and text expressions on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reportkit.functions.parsing import (
    numeric_or_parsed, parse_decimal_comma, parse_grouped_number, parse_month_day_year, parse_unsigned_int,
    plain_decimal, title_match_form,
)
from reportkit.functions.rates import first_token, ratio, truncate, truncated_rate


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decimal_comma(spark):
    got = _one(spark, ["748162,58", "748162.58", " 12,5 ", "1.234,5", "1,234,567.00", "n/a", "-", "",
                       "#VALOR!", None, "1e5", "-2,345", "1,005"], parse_decimal_comma)
    assert got == [Decimal("748162.58"), Decimal("748162.58"), Decimal("12.50"), None, None, None, None,
                   None, None, None, None, Decimal("-2.35"), Decimal("1.01")]


def test_grouped_number(spark):
    got = _one(spark, ["1,045.13", "147.26", "1.234,5", " 3,333.86", "abc", None], parse_grouped_number)
    assert got == [Decimal("1045.13"), Decimal("147.26"), Decimal("1.23"), Decimal("3333.86"), None, None]


def test_decimal_comma_accepts_numbers(spark):
    df = spark.createDataFrame([(1.5e7,), (235497104.37,)], "gdp_text double")
    got = [r[0] for r in df.select(numeric_or_parsed(df, "gdp_text", parse_decimal_comma)).collect()]
    assert got == [Decimal("15000000.00"), Decimal("235497104.37")]


def test_float_parsing_keeps_single_precision_noise(spark):
    got = _one(spark, ["235497104.37"], lambda c: parse_decimal_comma(c, "float"))
    assert got == [235497104.0]


def test_plain_decimal_rejects_other_layouts(spark):
    got = _one(spark, ["5.", ".5", "+1.25", "Infinity", "NaN", "1 000", "\t7\n"],
               lambda c: plain_decimal(c, "double"))
    assert got == [5.0, 0.5, 1.25, None, None, None, 7.0]


def test_unsigned_int(spark):
    got = _one(spark, ["300", " 12 ", "0", "ca. 300", "-3", "", "99999999999"], parse_unsigned_int)
    assert got == [300, 12, 0, None, None, None, None]


def test_month_day_year(spark):
    got = _one(spark, ["3/6/1943", "12/31/2001", " 02/29/2000 ", "2/31/1987", "2/30/1990", "13/1/2000",
                       "1/1/99", "1987-02-03", None], parse_month_day_year)
    assert got == [dt.date(1943, 3, 6), dt.date(2001, 12, 31), dt.date(2000, 2, 29), None, None, None,
                   None, None, None]


def test_title_match_form(spark):
    got = _one(spark, ["  A  Golden\tPromise ", "a golden promise", "A Golden  Promise", None], title_match_form)
    assert got == ["a golden promise"] * 3 + [None]


def test_first_token(spark):
    got = _one(spark, ["A-B", "A", "-A", "", None, "Anouk-Marie Quarrie", " x - y"], first_token)
    assert got == ["A", "A", "", "", None, "Anouk", " x "]


def test_truncated_rate_keeps_the_order_of_operations(spark):
    df = spark.createDataFrame([(315, 44749699), (29, 100), (5, 0), (5, None)], "n long, d long")
    got = [r[0] for r in df.select(truncated_rate("n", "d", 1e6, 2)).collect()]
    # 29 / 100 * 1e8 is 28999999.999..., so dividing first truncates to 289999.99.
    assert got == [7.03, 289999.99, None, None]
    assert [r[0] for r in df.select(truncate(ratio("n", "d", 100.0))).collect()][1] == 28


def test_truncate_is_toward_zero(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (None,)], "x double")
    assert [r[0] for r in df.select(truncate("x")).collect()] == [2, -2, None]


def test_distance_to_an_unknown_place_is_null(spark):
    from reportkit.plans.cities import great_circle_km

    rows = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (0.0, 0.0, None, 1.0)], "a double, b double, c double, d double")
    far, unknown = [r[0] for r in rows.select(great_circle_km(*map(rows.__getitem__, "abcd"))).collect()]
    assert abs(far - 20015.1144) < 1e-3 and unknown is None
