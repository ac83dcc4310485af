"""Exact rounding and money sums."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions import money_sum, ratio, round_half_away


def half_away(n: int, d: int, digits: int) -> float:
    from decimal import ROUND_HALF_UP, Decimal

    q = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    return float(q)


def test_tie_rounds_away_from_zero(spark):
    row = spark.range(1).select(
        ratio(F.lit(57), F.lit(800)).alias("a"),
        ratio(F.lit(-57), F.lit(800)).alias("b"),
        ratio(F.lit(1), F.lit(0)).alias("c"),
        round_half_away(F.lit(201), F.lit(200), 2).alias("d"),
    ).first()
    assert tuple(row) == (0.0713, -0.0713, None, 1.01)


@settings(max_examples=25, deadline=None)
@given(st.integers(-10**9, 10**9), st.integers(1, 10**6))
def test_ratio_matches_decimal_arithmetic(spark, n, d):
    got = spark.range(1).select(ratio(F.lit(n), F.lit(d)).alias("r")).first().r
    assert got == half_away(n, d, 4)


def test_money_sum_is_exact_and_skips_nulls(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,), (1.005,)], "v double")
    assert df.agg(money_sum("v")).first()[0] == 1.31
    assert df.where("v is null").agg(money_sum("v")).first()[0] is None
