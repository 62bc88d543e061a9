"""Column rules: numbers, report headers, slots, retention, masks and the two-decimal mean."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetseries.functions.numbers import mean2, parse_number
from sheetseries.functions.text import mask_address, safe_name
from sheetseries.operators.files import header_instant


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize(
    "text,expected",
    [(" 12 ", 12.0), ("1e3", 1000.0), ("-.5", -0.5), ("1,000", None), ("85%", None), ("1d", None),
     ("NaN", None), ("inf", None), ("", None), ("0x1p3", None), (None, None)],
)
def test_parse_number(spark, text, expected):
    assert _one(spark, parse_number, text) == expected


@pytest.mark.parametrize(
    "header,year,expected",
    [
        ("08/21-0930", 2025, dt.datetime(2025, 8, 21, 9, 30)),
        ("8/21 930", 2025, dt.datetime(2025, 8, 21, 9, 30)),
        ("08/210930", 2025, dt.datetime(2025, 8, 21, 9, 30)),
        ("8/1930", 2025, dt.datetime(2025, 8, 1, 9, 30)),
        ("8/10930", 2025, dt.datetime(2025, 8, 10, 9, 30)),
        (" 08/21_1730 ", 2025, dt.datetime(2025, 8, 21, 17, 30)),
        ("12/31-1730", 2026, dt.datetime(2026, 12, 31, 17, 30)),
        ("08/21-09:30", 2025, None),
        ("13/01-0930", 2025, None),
        ("08/21-2400", 2025, None),
        ("02/29-0130", 2025, None),
        ("02/29-0130", 2024, dt.datetime(2024, 2, 29, 1, 30)),
        ("2025/08/21 0930", 2025, None),
        ("Notes", 2025, None),
    ],
)
def test_header_instant(spark, header, year, expected):
    df = spark.createDataFrame([(header, year)], "h string, y int")
    got = df.select(header_instant(F.col("h"), F.col("y")).alias("t")).first()["t"]
    assert got == expected


@pytest.mark.parametrize(
    "sender,masked",
    [("emea@acme.example", "e**a@acme.example"), ("hq@dual.example", "**@dual.example"),
     ("Ops@Solo.example", "O*s@Solo.example"), ("abc@x", "a*c@x"), ("no-at-sign", "no-at-sign"), (None, None)],
)
def test_mask_address(spark, sender, masked):
    assert _one(spark, mask_address, sender) == masked


def test_safe_name(spark):
    assert _one(spark, safe_name, ' .a<b>:c|d?"e. ') == "a_b_c_d_e"


def _expected_mean(values):
    exact = sum(Decimal(repr(v)).quantize(Decimal("0.00000001")) for v in values) / len(values)
    return float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**7, max_value=10**7), min_size=1, max_size=12))
def test_mean2_is_exact_half_even(spark, cents):
    values = [c / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert df.agg(mean2("v").alias("m")).first()["m"] == _expected_mean(values)


def test_mean2_ties_and_infinity(spark):
    df = spark.createDataFrame([(0.125,), (0.135,)], "v double")
    assert df.agg(mean2("v")).first()[0] == 0.13
    df = spark.createDataFrame([(0.005,)], "v double")
    assert df.agg(mean2("v")).first()[0] == 0.0
    df = spark.createDataFrame([(1.0,), (float("inf"),)], "v double")
    assert df.agg(mean2("v")).first()[0] == float("inf")
