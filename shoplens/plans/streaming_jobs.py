"""Streaming jobs run over a lake folder: ``job(spark, folder, root=None) -> DataFrame``.

Each job streams the folder's table file(s) through its query until all
present input is consumed (``availableNow``) and returns the result table.
``root`` is the folder for its output and saved progress: started again with the
same one, a job reads only what has arrived since. Without it, a run begins anew
in a fresh sub-folder of the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import table_path, work_path
from shoplens.sources import tables
from shoplens.streaming import carts
from shoplens.streaming import jobs as stream
from shoplens.streaming.common import event_stream, order_stream, run_available


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return event_stream(spark, table_path(folder, tables.EVENTS))


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return order_stream(spark, table_path(folder, tables.ORDERS))


def stream_ingest_events(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append arriving events to an events table; return the table as written."""
    root = root or work_path(spark, "stream-ingest")
    run_available(stream.start_ingest_events(_events(spark, folder), f"{root}/events", f"{root}/_checkpoint"))
    return stream.ingested_events(spark, f"{root}/events")


def stream_upsert_orders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge arriving orders by order id; return the curated orders."""
    root = root or work_path(spark, "stream-upsert")
    run_available(stream.start_upsert_orders(_orders(spark, folder), f"{root}/orders", f"{root}/_checkpoint"))
    return stream.curated_orders(spark, f"{root}/orders")


def stream_event_funnel(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running event counts of the four key steps."""
    root = root or work_path(spark, "stream-event-funnel")
    run_available(stream.start_event_counts(_events(spark, folder), f"{root}/counts", f"{root}/_checkpoint"))
    return stream.event_funnel_result(spark, f"{root}/counts")


def stream_hourly_event_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Event rows per hour window of event time and event type."""
    root = root or work_path(spark, "stream-hourly")
    run_available(stream.start_event_counts(_events(spark, folder), f"{root}/counts", f"{root}/_checkpoint"))
    return stream.hourly_event_counts_result(spark, f"{root}/counts")


def stream_session_funnel(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The session funnel over the event stream."""
    root = root or work_path(spark, "stream-sessions")
    run_available(stream.start_session_partials(_events(spark, folder), f"{root}/sessions", f"{root}/_checkpoint"))
    return stream.session_funnel_result(spark, f"{root}/sessions")


def stream_conversion_by_device(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Session conversion per session device over the event stream."""
    root = root or work_path(spark, "stream-sessions")
    run_available(stream.start_session_partials(_events(spark, folder), f"{root}/sessions", f"{root}/_checkpoint"))
    return stream.conversion_by_device_result(spark, f"{root}/sessions")


def stream_daily_revenue(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Daily order totals kept current from the order stream."""
    root = root or work_path(spark, "stream-daily-revenue")
    query = stream.start_daily_revenue(
        _orders(spark, folder), f"{root}/order_keys", f"{root}/daily_totals", f"{root}/_checkpoint"
    )
    run_available(query)
    return stream.daily_revenue_result(spark, f"{root}/daily_totals")


def stream_kpi_cards(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """KPI cards from the event and order streams."""
    root = root or work_path(spark, "stream-kpis")
    q1, q2 = stream.start_kpi_ids(
        _events(spark, folder), _orders(spark, folder), f"{root}/ids",
        (f"{root}/_checkpoint_events", f"{root}/_checkpoint_orders"),
    )
    run_available(q1)
    run_available(q2)
    return stream.kpi_cards_result(spark, f"{root}/ids")


def stream_cart_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Carts left without a purchase for half an hour, from the event stream."""
    root = root or work_path(spark, "stream-carts")
    run_available(carts.start_cart_alerts(_events(spark, folder), f"{root}/carts", f"{root}/_checkpoint"))
    return carts.cart_alerts_result(spark, f"{root}/carts")
