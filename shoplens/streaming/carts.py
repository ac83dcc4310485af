"""Alerts for carts left without a purchase, kept right while events stream in.

Every micro-batch writes what it tells about its sessions' carts and purchases, and
the latest event time. A cart is due once the stream's clock has moved on by the
waiting time. A batch therefore only looks at the sessions it touched and at carts that came due
since the batch before, and writes an alert, or takes one back, where that changes.
Nothing is too late: a purchase that arrives days later still withdraws its alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.streaming.common import BATCH, compact_batches, read_batches, write_batch
from shoplens.streaming.jobs import start_query

WAIT_MINUTES = 30

_CLOCK = T.StructType([T.StructField("latest", T.TimestampType())])
_CARTS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("cart_ts", T.TimestampType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("purchased", T.BooleanType()),
])
_ALERTS = T.StructType([
    *_CARTS.fields[:4],
    T.StructField("alert_ts", T.TimestampType()),
    T.StructField("open", T.BooleanType()),
])


def _merged(rows: DataFrame) -> DataFrame:
    """One row per session: its latest cart with the greatest product put in then, and whether it purchased."""
    cart = F.max(F.when(F.col("cart_ts").isNotNull(), F.struct("cart_ts", "product_id")))
    merged = rows.groupBy("session_id").agg(F.max("user_id").alias("user_id"), cart.alias("cart"), F.max("purchased").alias("purchased"))
    return merged.select("session_id", "user_id", "cart.cart_ts", "cart.product_id", "purchased")


def session_carts(events: DataFrame) -> DataFrame:
    """The same from event rows."""
    in_cart = F.col("event_type") == F.lit("add_to_cart")
    rows = events.where(F.col("session_id").isNotNull()).select(
        "session_id",
        "user_id",
        F.when(in_cart, F.col("event_ts")).alias("cart_ts"),
        F.when(in_cart, F.col("product_id")).alias("product_id"),
        F.coalesce(F.col("event_type") == F.lit("purchase"), F.lit(False)).alias("purchased"),
    )
    return _merged(rows.distinct())


def _due(clock: Column, wait_minutes: int) -> Column:
    return F.col("cart_ts") <= clock.cast("timestamp") - F.make_dt_interval(mins=F.lit(wait_minutes))


def start_cart_alerts(
    events: DataFrame, table: str, checkpoint: str, wait_minutes: int = WAIT_MINUTES, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the alerts under ``table`` current. A batch that is repeated after a failure writes the same rows again."""
    spark = events.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.max("event_ts").alias("latest")), f"{table}/clock", batch_id)
        write_batch(session_carts(batch), f"{table}/carts", batch_id)
        clocks = read_batches(spark, f"{table}/clock", _CLOCK).where(F.col(BATCH) <= batch_id)
        before, now = clocks.agg(F.max(F.when(F.col(BATCH) < batch_id, F.col("latest"))), F.max("latest")).first()
        carts = read_batches(spark, f"{table}/carts", _CARTS).where(F.col(BATCH) <= batch_id)
        # As literals the times let Spark skip files whose carts were due before or are not yet.
        newly_due = _due(F.lit(now), wait_minutes) & (F.lit(before is None) | ~_due(F.lit(before), wait_minutes))
        changed = carts.where((F.col(BATCH) == batch_id) | newly_due).select("session_id").distinct()
        current = _merged(carts.join(changed, "session_id", "left_semi"))
        is_open = F.coalesce(_due(F.lit(now), wait_minutes) & ~F.col("purchased"), F.lit(False))
        alerts = current.select(
            "session_id", "user_id", "cart_ts", "product_id", (F.col("cart_ts") + F.make_dt_interval(mins=F.lit(wait_minutes))).alias("alert_ts"), is_open.alias("open")
        )
        known = _latest(read_batches(spark, f"{table}/alerts", _ALERTS).where(F.col(BATCH) < batch_id)).select("session_id", F.lit(True).alias("known"))
        # What was never an alert needs no row to say that it is none.
        write_batch(alerts.join(known, "session_id", "left").where("open or known").drop("known"), f"{table}/alerts", batch_id)

    return start_query(events.writeStream.foreachBatch(update), checkpoint, trigger)


def _latest(alerts: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*_ALERTS.names), F.col(BATCH))
    return alerts.groupBy("session_id").agg(latest.alias("a")).select("a.*")


def compact_carts(spark: SparkSession, table: str, snapshot: str, previous: str | None = None) -> None:
    """Write a snapshot with one row per session's alert for ``cart_alerts_result``."""
    compact_batches(spark, f"{table}/alerts", _ALERTS, _latest, snapshot, previous)


def cart_alerts_result(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """The alerts that stand now, at most one per session."""
    alerts = _latest(read_batches(spark, f"{table}/alerts", _ALERTS, snapshot)).where("open")
    return alerts.select("session_id", "user_id", "product_id", "cart_ts", "alert_ts")


# Reference SQL (DuckDB) for the final result, over views named after the tables.
STREAM_CART_ALERTS_SQL = """
WITH c AS (SELECT session_id, max(event_ts) FILTER (event_type = 'add_to_cart') AS cart_ts, max(user_id) AS user_id,
                  bool_or(event_type = 'purchase') IS TRUE AS purchased FROM shop_events WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT session_id, user_id,
       (SELECT max(product_id) FROM shop_events e WHERE e.session_id = c.session_id AND e.event_ts = c.cart_ts AND event_type = 'add_to_cart') AS product_id,
       cart_ts, cart_ts + INTERVAL 30 MINUTE AS alert_ts
FROM c WHERE NOT purchased AND cart_ts + INTERVAL 30 MINUTE <= (SELECT max(event_ts) FROM shop_events)
"""
