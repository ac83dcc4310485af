"""Declared schemas of the lake tables and the funnel vocabulary.

Readers always apply these schemas; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Event types of the web shop's funnel, in funnel order.
EVENT_TYPES = ("page_view", "product_view", "add_to_cart", "checkout", "purchase")

# The four key steps that the funnel reports use, with their step numbers.
FUNNEL_STEPS = ("product_view", "add_to_cart", "checkout", "purchase")

# Short names of the per-session step flags, in the order of FUNNEL_STEPS.
STEP_FLAGS = ("did_view", "did_cart", "did_checkout", "did_purchase")

# Column names of the session funnel counts, in the order of FUNNEL_STEPS.
STEP_COUNTS = ("sessions_viewed", "sessions_carted", "sessions_checkout", "sessions_purchased")

EVENT_COLUMNS = (
    "event_id",
    "event_ts",
    "event_date",
    "user_id",
    "session_id",
    "event_type",
    "product_id",
    "product_name",
    "device",
    "country",
    "traffic_source",
)

ORDER_COLUMNS = (
    "order_id",
    "order_ts",
    "order_date",
    "user_id",
    "session_id",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "revenue",
    "currency",
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("traffic_source", T.StringType()),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_ts", T.TimestampType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("currency", T.StringType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def as_text_schema(schema: T.StructType) -> T.StructType:
    """The CSV twin of a schema: every column kept as text."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])

# The lake's receipt log: one row per event or order row received.
ARRIVALS_SCHEMA = T.StructType([
    T.StructField("arrival_no", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TRAFFIC_SOURCES = ("organic", "paid", "direct", "referral", "email")
