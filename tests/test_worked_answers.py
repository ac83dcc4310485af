"""Sales, session, quality and loading results worked out by hand on a few made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.operators import kpis, quality, sales
from shoplens.schemas import EVENTS_SCHEMA, ORDERS_SCHEMA
from shoplens.sources import files, lake
from tests.conftest import sample

D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute)


@pytest.fixture(scope="module")
def orders(spark):
    def order(i, day, user, quantity, revenue):
        return (f"o{i}", at(day, 12), dt.date(2026, 3, day), user, f"s{i}", "p1", "Cup", quantity, 10.0, revenue, "USD")

    rows = [order(1, 2, "a", 1, 100.0), order(1, 2, "a", 1, 100.0), order(2, 2, "b", 2, 180.67), order(3, 2, "b", None, None), order(4, 3, "a", 3, 0.05)]
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


@pytest.fixture(scope="module")
def events(spark):
    def event(i, ts, session, kind, user="a"):
        return (f"e{i}", ts, ts and ts.date(), user, session, kind, "p1", "Cup", "mobile", "US", "paid")

    rows = [
        event(1, at(2, 9, 0), "s1", "page_view"),
        event(2, at(2, 9, 59), "s1", "product_view"),
        event(3, at(2, 10, 1), "s1", "add_to_cart"),
        event(4, at(2, 10, 1), "s1", "checkout"),
        event(5, at(2, 11, 30), "s1", "purchase"),
        event(6, None, "s1", "purchase"),
        event(7, at(2, 8, 0), "s2", "add_to_cart", "b"),
        event(8, at(2, 9, 0), "s2", "product_view", "b"),
        event(9, at(2, 10, 0), None, "product_view", "b"),
    ]
    return spark.createDataFrame(rows, EVENTS_SCHEMA)


def test_average_order_value_is_in_dollars(orders):
    got = [tuple(r) for r in sales.average_order_value_daily(orders).collect()]
    assert got == [(D1, 3, 140.34, 1.5), (D2, 1, 0.05, 3.0)]


def test_weekly_revenue_and_segments(orders):
    assert [tuple(r) for r in sales.weekly_revenue(orders).collect()] == [(D1, 4, 2, 280.72)]
    got = {r.user_id: tuple(r)[2:] for r in sales.buyer_segments(orders).collect()}
    assert got == {"a": (2, 100.05, 3, 1, 1), "b": (2, 180.67, 1, 1, 3)}
    untimed = orders.withColumn("order_ts", F.when(F.col("user_id") == "a", F.col("order_ts")))
    assert {r.user_id: r.recency_score for r in sales.buyer_segments(untimed).collect()} == {"a": 3, "b": 1}


def test_rolling_cards_forget_after_thirty_days(spark, events, orders):
    late = spark.createDataFrame([("e", dt.datetime(2026, 4, 1, 9), None, "a", "s9", "page_view", *[None] * 5)], EVENTS_SCHEMA)
    got = [tuple(r)[:5] for r in kpis.rolling_kpi_cards(events.union(late), orders).collect()]
    assert got == [(at(3, 0), 2, 2, 3, 280.67), (at(4, 0), 2, 2, 4, 280.72), (dt.datetime(2026, 4, 2), 1, 1, 1, 0.05)]


def test_an_empty_log_still_has_all_columns(spark):
    profile = quality.event_quality_report(spark.createDataFrame([], EVENTS_SCHEMA)).collect()
    assert len(profile) == 11 and all(tuple(r)[1:] == (0, 0, 0) for r in profile)


def test_bad_text_stops_a_strict_load(spark):
    text = spark.createDataFrame([("2026-03-08rubbish",)], "order_date string")
    with pytest.raises(Exception, match="order_date can't be read"):
        files.normalize_types(text, StructType([ORDERS_SCHEMA["order_date"]])).collect()


def test_exported_numbers_lose_no_digit(spark, scratch):
    values = [0.1, 1e-13, 123456789.123, 5e-7, 3.0, -2.5e10, 1e25, 1 / 3, None]
    df = spark.createDataFrame(list(enumerate(values)), "k int, v double")
    assert [r.v for r in lake.export_result(df, f"{scratch}/x", ["k"]).orderBy("k").collect()] == values
    text = spark.read.text(f"{scratch}/x").where("value like '1,%' or value like '5,%'").collect()
    assert {r.value for r in text} == {"1,0.0000000000001", "5,-25000000000"}
