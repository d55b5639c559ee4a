"""Amounts keep every digit of very large and very fine prices; rates round as they are stored."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cartlane.functions.money import line_amount, money, round_as_stored, total


def summed(spark, rows):
    table = spark.createDataFrame(rows, "price double, quantity int").repartition(3)
    return table.agg(money(total(line_amount(F.col("price"), F.col("quantity"))))).first()[0]


@pytest.mark.parametrize(("price", "quantity", "expected"), [
    (1e18, 1, 1e18), (0.1234567, 100_000, 12345.67), (0.005, 1, 0.01), (float("nan"), 1, None),
    (1e20, 1, 1e20), (1e25, 1000, 1e28), (0.123456789, 100_000_000, 12345678.9), (-0.005, 1, -0.01),
    (-4.995, 1, -5.0), (float("inf"), 1, None), (1e-17, 2_000_000_000, 0.0), (12.5, None, None)])
def test_amounts_are_exact(spark, price, quantity, expected):
    assert summed(spark, [(price, quantity)]) == expected


def test_sums_match_python_decimals(spark):
    rng = random.Random(8)
    rows = [(round(rng.uniform(-50, 900), rng.randint(0, 12)), rng.randint(-2, 5000)) for _ in range(500)]
    rows += [(1e22, 3), (-1e22, 3), (3.3e17, 7), (None, 1), (float("nan"), 2)]
    exact = sum(Decimal(repr(p)) * q for p, q in rows if p is not None and p == p)
    assert summed(spark, rows) == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_rates_round_like_python(spark):
    parts = [(a, t) for t in (1, 3, 7, 32, 64, 800, 4000, 16000, 99991) for a in range(0, t + 1, max(1, t // 97))]
    table = spark.createDataFrame([(a / t * 100,) for a, t in parts] + [(101.125,), (1234.375,)], "rate double")
    for rate, rounded in table.select("rate", round_as_stored(F.col("rate"))).collect():
        assert rounded == round(rate, 2), rate
