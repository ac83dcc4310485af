"""The relationships between events and orders that the reports and dashboard use.

Orders share four column names with events, so the order side's copies are
renamed with an ``order_`` prefix. A NULL key never matches; rows with a NULL
key bypass the shuffle (see ``left_join_non_null``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.common import left_join_non_null
from shoplens.schemas import EVENT_COLUMNS

ORDER_SIDE = (
    ("order_id", "order_id"),
    ("order_ts", "order_ts"),
    ("order_date", "order_date"),
    ("user_id", "order_user_id"),
    ("product_id", "order_product_id"),
    ("product_name", "order_product_name"),
    ("quantity", "quantity"),
    ("unit_price", "unit_price"),
    ("revenue", "revenue"),
    ("currency", "currency"),
)


def events_join_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Events LEFT JOIN orders ON session_id: each order repeats on every event of its session.

    This is the relation behind the SQL report's KPIs; its size is events x
    orders per session.
    """
    right = orders.select("session_id", *[F.col(a).alias(b) for a, b in ORDER_SIDE])
    joined = left_join_non_null(events.select(*EVENT_COLUMNS), right, ["session_id"])
    return joined.select(*EVENT_COLUMNS, *[b for _, b in ORDER_SIDE])


def user_order_join(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Every event row paired with every order of the same user (left join by user).

    The output grows as events x orders per user; adaptive execution splits a
    skewed user's partition across tasks. Each task keeps only its orders in memory
    and streams the events past them, however many one account has: sorting
    both sides would hold all events of such an account at once.
    """
    left = events.select("event_id", "event_ts", "user_id", "session_id", "event_type")
    right = orders.select(
        "user_id", "order_id", "order_ts", F.col("session_id").alias("order_session_id"), "revenue"
    )
    joined = left_join_non_null(left, right.hint("shuffle_hash"), ["user_id"])
    return joined.select(
        "event_id", "event_ts", "user_id", "session_id", "event_type",
        "order_id", "order_ts", "order_session_id", "revenue",
    )


def enrich_purchases(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Purchase events with the order id, quantity and revenue of matching orders.

    Orders match on both session_id and product_id; several matching orders
    give several rows, and a purchase without an order keeps one row.
    """
    purchases = events.where(F.col("event_type") == F.lit("purchase")).select(
        "event_id", "event_ts", "session_id", "product_id"
    )
    right = orders.select("session_id", "product_id", "order_id", "quantity", "revenue")
    joined = left_join_non_null(purchases, right, ["session_id", "product_id"])
    return joined.select(
        "event_id", "event_ts", "session_id", "product_id", "order_id", "quantity", "revenue"
    )


# Reference SQL (DuckDB), over views named after the tables.
EVENTS_JOIN_ORDERS_SQL = """
SELECT e.*, o.order_id, o.order_ts, o.order_date, o.user_id AS order_user_id,
       o.product_id AS order_product_id, o.product_name AS order_product_name,
       o.quantity, o.unit_price, o.revenue, o.currency
FROM shop_events e LEFT JOIN shop_orders o ON e.session_id = o.session_id
"""

USER_ORDER_JOIN_SQL = """
SELECT e.event_id, e.event_ts, e.user_id, e.session_id, e.event_type,
       o.order_id, o.order_ts, o.session_id AS order_session_id, o.revenue
FROM shop_events e LEFT JOIN shop_orders o ON e.user_id = o.user_id
"""

ENRICH_PURCHASES_SQL = """
SELECT e.event_id, e.event_ts, e.session_id, e.product_id, o.order_id, o.quantity, o.revenue
FROM shop_events e LEFT JOIN shop_orders o ON e.session_id = o.session_id AND e.product_id = o.product_id
WHERE e.event_type = 'purchase'
"""
