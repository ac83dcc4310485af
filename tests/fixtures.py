"""A small hand-made shop: 11 events and 4 orders with known answers.

Everything here is made up for the tests. Session s1 shows the join fan-out and
mixed devices, s2 repeats an event id, s3 skips steps and has two orders dated
the day after its event, s5 has no device, o4 has no events, and p1 ties with
p2 on revenue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import EVENTS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA

EVENT_ROWS = [
    ("e01", "2024-01-01 10:00:00", "u1", "s1", "page_view", "p1", "mobile"),
    ("e02", "2024-01-01 10:01:00", "u1", "s1", "product_view", "p1", "desktop"),
    ("e03", "2024-01-01 10:02:00", "u1", "s1", "add_to_cart", "p1", "mobile"),
    ("e04", "2024-01-01 10:03:00", "u1", "s1", "checkout", "p1", "tablet"),
    ("e05", "2024-01-01 10:04:00", "u1", "s1", "purchase", "p1", "mobile"),
    ("e06", "2024-01-08 09:00:00", "u1", "s2", "page_view", "p2", "desktop"),
    ("e06", "2024-01-08 09:00:00", "u1", "s2", "product_view", "p2", "desktop"),
    ("e07", "2024-01-07 23:55:00", "u2", "s3", "purchase", "p2", "mobile"),
    ("e08", "2024-01-15 12:00:00", "u2", "s4", "product_view", "p1", "desktop"),
    ("e09", "2024-01-15 12:05:00", "u2", "s4", "add_to_cart", "p1", "mobile"),
    ("e10", "2024-01-09 08:00:00", "u3", "s5", "page_view", "p3", None),
]

ORDER_ROWS = [
    ("o1", "2024-01-01 10:10:00", "u1", "s1", "p1", 100.00),
    ("o2", "2024-01-08 00:05:00", "u2", "s3", "p2", 60.00),
    ("o3", "2024-01-08 00:06:00", "u2", "s3", "p2", 40.00),
    ("o4", "2024-01-09 15:00:00", "u4", "s9", "p3", 25.50),
]


def _ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)


def hand_events(spark: SparkSession) -> DataFrame:
    rows = [
        (eid, _ts(ts), _ts(ts).date(), user, session, kind, pid, f"Item {pid}", device, "US", "direct")
        for eid, ts, user, session, kind, pid, device in EVENT_ROWS
    ]
    return spark.createDataFrame(rows, EVENTS_SCHEMA)


def hand_orders(spark: SparkSession) -> DataFrame:
    rows = [
        (oid, _ts(ts), _ts(ts).date(), user, session, pid, f"Item {pid}", 1, revenue, revenue, "USD")
        for oid, ts, user, session, pid, revenue in ORDER_ROWS
    ]
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def hand_products(spark: SparkSession) -> DataFrame:
    rows = [("p1", "Item p1", 100.0), ("p2", "Item p2 (new name)", 50.0), ("p3", "Item p3", None)]
    return spark.createDataFrame(rows, PRODUCTS_SCHEMA)
