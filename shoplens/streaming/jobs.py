"""Streaming versions of ingest, order upsert and the running reports.

Each ``start_*`` function starts a query over an input stream and returns it;
each ``*_result`` function reads what the query has produced so far. With
``trigger={"availableNow": True}`` a query consumes all input present at start
and stops; started again with the same checkpoint it picks up new input only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplens.functions import money, money_sum, ratio
from shoplens.operators.common import per_session, session_step_flags
from shoplens.schemas import EVENT_COLUMNS, EVENTS_SCHEMA, FUNNEL_STEPS, ORDER_COLUMNS, ORDERS_SCHEMA, STEP_COUNTS, STEP_FLAGS
from shoplens.sources.tables import read_if_there
from shoplens.streaming.common import BATCH, compact_batches, read_batches, write_batch

AVAILABLE_NOW = {"availableNow": True}


def start_query(writer: DataStreamWriter, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a query with its progress kept in ``checkpoint``; by default it stops after the input present now."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


# Ingest: append-only Parquet table, exactly once through the file sink's commit log.
def start_ingest_events(events: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every arriving event row, unchanged, to the Parquet table at ``table``."""
    writer = events.select(*EVENT_COLUMNS).writeStream.format("parquet").outputMode("append").option("path", table)
    return start_query(writer, checkpoint, trigger)


def ingested_events(spark: SparkSession, table: str) -> DataFrame:
    """The ingested events table (only files of committed batches are read)."""
    return spark.read.schema(EVENTS_SCHEMA).parquet(table)


# Upsert: merge-on-read table of order rows keyed by order_id.
def start_upsert_orders(orders: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge arriving order rows into the curated orders table at ``table`` by order_id."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.dropDuplicates(["order_id"]), table, batch_id)

    return start_query(orders.select(*ORDER_COLUMNS).writeStream.foreachBatch(merge), checkpoint, trigger)


def _latest_orders(rows: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*ORDER_COLUMNS), F.col(BATCH))
    return rows.groupBy("order_id").agg(latest.alias("r")).select("r.*")


def curated_orders(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """One row per order id: the row of the latest batch that carried it."""
    return _latest_orders(read_batches(spark, table, ORDERS_SCHEMA, snapshot))


def compact_orders(spark: SparkSession, table: str, snapshot: str, previous: str | None = None) -> None:
    """Write a snapshot of the curated orders for ``curated_orders``."""
    compact_batches(spark, table, ORDERS_SCHEMA, _latest_orders, snapshot, previous)


# Event counts: each batch adds its counts, which are summed on read. Nothing is too late to count.
_EVENT_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("events", T.LongType()),
])


def start_event_counts(events: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write, per micro-batch, its event rows per hour of event time (NULL without one) and type."""

    def count(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "event_ts").alias("window_start")
        write_batch(batch.groupBy(hour, "event_type").agg(F.count(F.lit(1)).alias("events")), table, batch_id)

    return start_query(events.writeStream.foreachBatch(count), checkpoint, trigger)


def _summed_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "event_type").agg(F.sum("events").alias("events"))


def compact_event_counts(spark: SparkSession, table: str, snapshot: str, previous: str | None = None) -> None:
    """Write a snapshot of the event counts for the two reports on them."""
    compact_batches(spark, table, _EVENT_COUNTS, _summed_counts, snapshot, previous)


def event_funnel_result(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """The four key steps with their running event counts (0 for a step never seen)."""
    counts = read_batches(spark, table, _EVENT_COUNTS, snapshot)
    totals = counts.agg(
        *[F.coalesce(F.sum(F.when(F.col("event_type") == s, F.col("events"))), F.lit(0)).alias(f"n{i}")
          for i, s in enumerate(FUNNEL_STEPS, 1)]
    )
    rows = F.array(
        *[F.struct(F.lit(i).cast("int").alias("step_no"), F.lit(s).alias("event_type"),
                   F.col(f"n{i}").cast("long").alias("events"))
          for i, s in enumerate(FUNNEL_STEPS, 1)]
    )
    return totals.select(F.inline(rows))


def hourly_event_counts_result(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """Event rows per (window_start, event_type); rows without a time are left out."""
    counts = _summed_counts(read_batches(spark, table, _EVENT_COUNTS, snapshot))
    return counts.where(F.col("window_start").isNotNull()).orderBy("window_start", F.asc_nulls_last("event_type"))


# Session-keyed reports: per-batch partial aggregates per session, merged on read.
_SESSION_PARTIAL = T.StructType(
    [T.StructField("session_id", T.StringType()), T.StructField("device", T.StringType())]
    + [T.StructField(flag, T.IntegerType()) for flag in STEP_FLAGS]
)


def start_session_partials(events: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write, per micro-batch, each session's greatest device and step flags in that batch."""

    def partial(batch: DataFrame, batch_id: int) -> None:
        write_batch(per_session(batch, ["device"], session_step_flags()), table, batch_id)

    return start_query(events.writeStream.foreachBatch(partial), checkpoint, trigger)


def _whole_sessions(rows: DataFrame) -> DataFrame:
    return per_session(rows, ["device"], {flag: F.col(flag) for flag in STEP_FLAGS})


def merged_sessions(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """Session device and step flags over all batches (NULL session ids form one session)."""
    return _whole_sessions(read_batches(spark, table, _SESSION_PARTIAL, snapshot))


def compact_sessions(spark: SparkSession, table: str, snapshot: str, previous: str | None = None) -> None:
    """Write a snapshot with one row per session for the two reports on them."""
    compact_batches(spark, table, _SESSION_PARTIAL, _whole_sessions, snapshot, previous)


def session_funnel_result(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """The session funnel over everything the stream has delivered."""
    sessions = merged_sessions(spark, table, snapshot)
    return sessions.agg(
        F.count(F.lit(1)).alias("sessions_total"),
        *[F.sum(flag).cast("long").alias(count) for flag, count in zip(STEP_FLAGS, STEP_COUNTS)],
    )


def conversion_by_device_result(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """Session conversion per session device over everything the stream has delivered."""
    sessions = merged_sessions(spark, table, snapshot)
    return (
        sessions.groupBy("device")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("did_purchase").cast("long").alias("purchases"))
        .withColumn("conversion_rate", ratio("purchases", "sessions"))
        .orderBy(F.desc("conversion_rate"), F.asc_nulls_last("device"))
    )


# Daily revenue: order keys per date, and a daily totals table rewritten for touched dates.
_ORDER_KEYS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("order_date", T.DateType()),
])
_DAILY = T.StructType([
    T.StructField("orders", T.LongType()),
    T.StructField("revenue_usd", T.DoubleType()),
    T.StructField("order_date", T.DateType()),
])


def start_daily_revenue(
    orders: DataFrame, keys_table: str, totals_table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a daily totals table current, counting each order id once.

    Each batch stores its distinct orders under (order_date, batch_id), then
    recomputes the totals of the dates it touched only, reading just those
    date partitions, and replaces those dates in the totals table.
    """
    spark = orders.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        keys = batch.where(F.col("order_id").isNotNull()).select("order_id", "revenue", "order_date").dropDuplicates(["order_id"])
        write_batch(keys, keys_table, batch_id, "order_date")
        touched = keys.select("order_date").distinct()
        # As literals, the batch's first and last date let Spark skip the folders of all others.
        low, high = touched.agg(F.min("order_date"), F.max("order_date")).first()
        near = F.col("order_date").isNull() if low is None else F.col("order_date").isNull() | F.col("order_date").between(low, high)
        known = read_batches(spark, keys_table, _ORDER_KEYS).where(near).join(touched, "order_date", "left_semi")
        totals = (
            known.dropDuplicates(["order_id"])
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"), money_sum("revenue").alias("revenue_usd"))
        )
        (
            totals.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("order_date")
            .parquet(totals_table)
        )

    return start_query(orders.writeStream.foreachBatch(update), checkpoint, trigger)


def daily_revenue_result(spark: SparkSession, totals_table: str) -> DataFrame:
    """The daily totals table, ascending by date."""
    totals = read_if_there(spark, totals_table, _DAILY)
    return totals.select("order_date", "orders", "revenue_usd").orderBy("order_date")


# KPI cards: distinct ids per batch from both streams, merged on read.
_IDS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
])


def start_kpi_ids(
    events: DataFrame, orders: DataFrame, table: str, checkpoints: tuple[str, str], trigger: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries writing, per batch, the distinct user, session and order ids they saw."""
    ev_table, od_table = f"{table}/events", f"{table}/orders"

    def from_events(batch: DataFrame, batch_id: int) -> None:
        users = batch.where(F.col("user_id").isNotNull()).select(F.lit("user").alias("kind"), F.col("user_id").alias("id"))
        sessions = batch.where(F.col("session_id").isNotNull()).select(
            F.lit("session").alias("kind"), F.col("session_id").alias("id")
        )
        ids = users.unionByName(sessions).distinct().withColumn("revenue", F.lit(None).cast("double"))
        write_batch(ids, ev_table, batch_id)

    def from_orders(batch: DataFrame, batch_id: int) -> None:
        ids = (
            batch.where(F.col("order_id").isNotNull())
            .dropDuplicates(["order_id"])
            .select(F.lit("order").alias("kind"), F.col("order_id").alias("id"), "revenue")
        )
        write_batch(ids, od_table, batch_id)

    q1 = start_query(events.writeStream.foreachBatch(from_events), checkpoints[0], trigger)
    q2 = start_query(orders.writeStream.foreachBatch(from_orders), checkpoints[1], trigger)
    return q1, q2


def _distinct_ids(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["kind", "id"])


def compact_kpi_ids(spark: SparkSession, table: str, snapshot: str, previous: str | None = None) -> None:
    """Write a snapshot with each id once for ``kpi_cards_result``."""
    for part in ("events", "orders"):
        compact_batches(spark, f"{table}/{part}", _IDS, _distinct_ids, f"{snapshot}/{part}", previous and f"{previous}/{part}")


def kpi_cards_result(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """KPI cards over everything both streams have delivered, each order counted once."""
    seen, placed = (
        read_batches(spark, f"{table}/{part}", _IDS, snapshot and f"{snapshot}/{part}") for part in ("events", "orders")
    )
    ids = seen.unionByName(placed)
    orders = ids.where(F.col("kind") == "order").dropDuplicates(["id"])
    people = ids.where(F.col("kind") != "order").select("kind", "id").distinct()
    row = people.unionByName(orders.select("kind", "id", money("revenue").alias("amount")), allowMissingColumns=True).agg(
        F.count_if(F.col("kind") == "user").alias("users"),
        F.count_if(F.col("kind") == "session").alias("sessions"),
        F.count_if(F.col("kind") == "order").alias("orders"),
        F.sum("amount").cast("double").alias("revenue_usd"),
    )
    return row.withColumn("orders_per_session", ratio("orders", "sessions"))




# Reference SQL (DuckDB) for the final results of the streams, over views named after the tables.
STREAM_INGEST_EVENTS_SQL = "SELECT * FROM shop_events"

STREAM_UPSERT_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"

STREAM_DAILY_REVENUE_SQL = """
WITH d AS (SELECT DISTINCT order_id, order_date, revenue FROM shop_orders WHERE order_id IS NOT NULL)
SELECT order_date, count(*) AS orders, sum(revenue::DECIMAL(18,2))::DOUBLE AS revenue_usd
FROM d GROUP BY order_date ORDER BY order_date
"""

STREAM_HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AS window_start, event_type, count(*) AS events
FROM shop_events WHERE event_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""
