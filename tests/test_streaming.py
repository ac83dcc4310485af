"""Streaming jobs equal their batch reports and survive stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import kpis, reports
from shoplens.plans import streaming_jobs
from shoplens.streaming import carts
from shoplens.streaming import jobs as stream
from shoplens.streaming.common import event_stream, order_stream, run_available, write_batch
from tests.conftest import duck, sample, same_rows
from shoplens.sources import tables


def split_into_files(df, folder: str, parts: int, by_time: bool = False) -> None:
    """Write ``df`` as ``parts`` Parquet files arriving one after another.

    With ``by_time`` the files follow event time (equal time slices), as rows
    arrive in production; otherwise rows are spread over the files at random.
    """
    if by_time:
        low, high = df.agg(F.min(F.unix_seconds("event_ts")), F.max(F.unix_seconds("event_ts"))).first()
        step = (high - low) / parts + 1
        part = F.coalesce(F.floor((F.unix_seconds("event_ts") - F.lit(low)) / F.lit(step)), F.lit(0))
    else:
        part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    salted = df.withColumn("_part", part)
    for i in range(parts):
        salted.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}")
        for name in os.listdir(f"{folder}/tmp{i}"):
            if name.endswith(".parquet"):
                os.link(f"{folder}/tmp{i}/{name}", f"{folder}/in/part-{i:03d}.parquet")


def test_ingest_resumes_after_restart(spark, scratch):
    ev = tables.events(spark, sample("odd"))
    os.makedirs(f"{scratch}/in")
    split_into_files(ev, scratch, 3)
    first = sorted(os.listdir(f"{scratch}/in"))
    # Start with only the first file present, then let the others arrive.
    hold = f"{scratch}/hold"
    os.makedirs(hold)
    for name in first[1:]:
        os.rename(f"{scratch}/in/{name}", f"{hold}/{name}")
    run_available(stream.start_ingest_events(event_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp"))
    for name in first[1:]:
        os.rename(f"{hold}/{name}", f"{scratch}/in/{name}")
    run_available(stream.start_ingest_events(event_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp"))
    run_available(stream.start_ingest_events(event_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp"))
    out = stream.ingested_events(spark, f"{scratch}/out")
    assert out.exceptAll(ev).count() == 0 and ev.exceptAll(out).count() == 0


def test_running_reports_equal_batch_reports(spark, scratch):
    ev = tables.events(spark, sample("odd"))
    od = tables.orders(spark, sample("odd"))
    os.makedirs(f"{scratch}/in")
    split_into_files(ev, scratch, 3, by_time=True)
    os.makedirs(f"{scratch}/orders_in")
    od.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/orders_in/a")
    def events():
        return event_stream(spark, f"{scratch}/in", max_files_per_trigger=1)

    def orders():
        return order_stream(spark, f"{scratch}/orders_in/a")


    run_available(stream.start_session_partials(events(), f"{scratch}/sessions", f"{scratch}/cp1"))
    assert same_rows(stream.session_funnel_result(spark, f"{scratch}/sessions").collect(),
                     reports.session_funnel(ev).collect())
    assert same_rows(stream.conversion_by_device_result(spark, f"{scratch}/sessions").collect(),
                     reports.conversion_by_device(ev).collect(), ordered=True)

    run_available(stream.start_event_counts(events(), f"{scratch}/funnel", f"{scratch}/cp2"))
    assert same_rows(stream.event_funnel_result(spark, f"{scratch}/funnel").collect(),
                     reports.event_funnel(ev).collect(), ordered=True)

    q1, q2 = stream.start_kpi_ids(events(), orders(), f"{scratch}/ids", (f"{scratch}/cp3", f"{scratch}/cp4"))
    run_available(q1)
    run_available(q2)
    assert same_rows(stream.kpi_cards_result(spark, f"{scratch}/ids").collect(), kpis.kpi_cards(ev, od).collect())

    run_available(stream.start_daily_revenue(orders(), f"{scratch}/keys", f"{scratch}/daily", f"{scratch}/cp5"))
    want = kpis.daily_kpis(ev.limit(0), od).where("orders > 0").select("day", "orders", "revenue_usd")
    assert same_rows(stream.daily_revenue_result(spark, f"{scratch}/daily").collect(), want.collect(), ordered=True)

    hourly = stream.hourly_event_counts_result(spark, f"{scratch}/funnel")
    want = (ev.where(F.col("event_ts").isNotNull())
            .groupBy(F.date_trunc("hour", "event_ts").alias("window_start"), "event_type").count())
    assert same_rows(hourly.collect(), want.collect())


JOBS = {
    streaming_jobs.stream_ingest_events: lambda ev, od: ev,
    streaming_jobs.stream_event_funnel: lambda ev, od: reports.event_funnel(ev),
    streaming_jobs.stream_hourly_event_counts: lambda ev, od: hourly_counts(ev),
    streaming_jobs.stream_session_funnel: lambda ev, od: reports.session_funnel(ev),
    streaming_jobs.stream_conversion_by_device: lambda ev, od: reports.conversion_by_device(ev),
    streaming_jobs.stream_kpi_cards: kpis.kpi_cards,
    streaming_jobs.stream_daily_revenue: lambda ev, od: reports.daily_revenue(od.dropDuplicates(["order_id"])),
    streaming_jobs.stream_upsert_orders: lambda ev, od: od.dropDuplicates(["order_id"]),
}


def hourly_counts(ev):
    hour = F.date_trunc("hour", "event_ts").alias("window_start")
    return ev.where(F.col("event_ts").isNotNull()).groupBy(hour, "event_type").count()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_read_a_table_that_is_one_file(spark, job):
    folder = sample("odd")
    assert os.path.isfile(f"{folder}/shop_events.parquet")
    want = JOBS[job](tables.events(spark, folder), tables.orders(spark, folder))
    assert same_rows(job(spark, folder).collect(), want.collect())


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_read_part_files_and_go_on_where_they_stopped(spark, scratch, job):
    ev, od = tables.events(spark, sample("odd")), tables.orders(spark, sample("odd"))
    folder, state = f"{scratch}/lake", f"{scratch}/state"
    some = ev.where("pmod(hash(event_id), 3) = 0")
    some.repartition(3).write.parquet(f"{folder}/shop_events.parquet")
    od.repartition(2).write.parquet(f"{folder}/shop_orders.parquet")
    assert same_rows(job(spark, folder, state).collect(), JOBS[job](some, od).collect())
    ev.where("pmod(hash(event_id), 3) > 0").write.mode("append").parquet(f"{folder}/shop_events.parquet")
    assert same_rows(job(spark, folder, state).collect(), JOBS[job](ev, od).collect())


def test_very_late_events_count_and_snapshots_change_nothing(spark, scratch):
    # Made-up events: the last one is a month older than those before it.
    schema = tables.SCHEMAS[tables.EVENTS]
    def row(i, ts):
        return (f"e{i}", ts, ts.date(), "u", f"s{i}", "purchase", None, None, "mobile", None, None)
    times = [dt.datetime(2026, 3, 30, 5), dt.datetime(2026, 3, 30, 6), dt.datetime(2026, 3, 1, 7)]
    for i, ts in enumerate(times):
        spark.createDataFrame([row(i, ts)], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_available(stream.start_event_counts(event_stream(spark, f"{scratch}/in"), f"{scratch}/n", f"{scratch}/cp"))
        run_available(stream.start_session_partials(event_stream(spark, f"{scratch}/in"), f"{scratch}/s", f"{scratch}/cps"))
        if i == 1:
            stream.compact_event_counts(spark, f"{scratch}/n", f"{scratch}/snap")
            stream.compact_sessions(spark, f"{scratch}/s", f"{scratch}/snaps")
    for snapshot, sessions in ((None, None), (f"{scratch}/snap", f"{scratch}/snaps")):
        got = stream.hourly_event_counts_result(spark, f"{scratch}/n", snapshot).collect()
        assert [(r.window_start, r.events) for r in got] == [(ts, 1) for ts in sorted(times)]
        assert stream.session_funnel_result(spark, f"{scratch}/s", sessions).first().sessions_purchased == 3


def test_upsert_replay_is_idempotent(spark, scratch):
    od = tables.orders(spark, sample("odd"))
    os.makedirs(f"{scratch}/in")
    od.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/in/a")
    run_available(stream.start_upsert_orders(order_stream(spark, f"{scratch}/in/a"), f"{scratch}/t", f"{scratch}/cp"))
    before = stream.curated_orders(spark, f"{scratch}/t").collect()
    # Replaying batch 0 by hand writes the same partition again.
    write_batch(od.dropDuplicates(["order_id"]), f"{scratch}/t", 0)
    after = stream.curated_orders(spark, f"{scratch}/t")
    assert same_rows(before, after.collect())
    assert after.count() == od.select("order_id").distinct().count()


def test_compacted_orders_equal_the_merged_log(spark, scratch):
    od = tables.orders(spark, sample("odd"))
    os.makedirs(f"{scratch}/in")

    def arrive(df, name: str) -> None:
        df.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/{name}")
        for part in os.listdir(f"{scratch}/{name}"):
            if part.endswith(".parquet"):
                os.link(f"{scratch}/{name}/{part}", f"{scratch}/in/{name}-{part}")

    arrive(od.limit(300), "a")
    run_available(stream.start_upsert_orders(order_stream(spark, f"{scratch}/in"), f"{scratch}/t", f"{scratch}/cp"))
    stream.compact_orders(spark, f"{scratch}/t", f"{scratch}/snap1")
    arrive(od, "b")
    run_available(stream.start_upsert_orders(order_stream(spark, f"{scratch}/in"), f"{scratch}/t", f"{scratch}/cp"))
    with_snapshot = stream.curated_orders(spark, f"{scratch}/t", f"{scratch}/snap1").collect()
    assert same_rows(with_snapshot, stream.curated_orders(spark, f"{scratch}/t").collect())
    assert same_rows(with_snapshot, od.dropDuplicates(["order_id"]).collect())


def test_cart_alerts_equal_reference_sql_in_any_order_of_arrival(spark, scratch):
    folder = sample("odd")
    want = duck(folder).execute(carts.STREAM_CART_ALERTS_SQL).fetchall()
    assert want and same_rows(streaming_jobs.stream_cart_alerts(spark, folder).collect(), want)
    os.makedirs(f"{scratch}/in")
    split_into_files(tables.events(spark, folder), scratch, 3)
    arriving = event_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    run_available(carts.start_cart_alerts(arriving, f"{scratch}/carts", f"{scratch}/cp"))
    assert same_rows(carts.cart_alerts_result(spark, f"{scratch}/carts").collect(), want)


def test_an_alert_comes_when_due_moves_and_is_withdrawn(spark, scratch):
    schema = tables.SCHEMAS[tables.EVENTS]

    def arrive(*rows):  # made-up events: (session, type, minute)
        full = [(f"e{s}{m}", dt.datetime(2026, 3, 2, 9 + m // 60, m % 60), None, "u", s, kind, f"p{m}", None, None, None, None) for s, kind, m in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_available(carts.start_cart_alerts(event_stream(spark, f"{scratch}/in"), f"{scratch}/t", f"{scratch}/cp"))
        found = carts.cart_alerts_result(spark, f"{scratch}/t").collect()
        return sorted((r.session_id, r.product_id, r.alert_ts.hour * 60 + r.alert_ts.minute - 540) for r in found)

    assert arrive(("a", "add_to_cart", 0), ("b", "add_to_cart", 10)) == []
    assert arrive((None, "page_view", 35)) == [("a", "p0", 30)]
    assert arrive(("a", "add_to_cart", 20)) == []
    assert arrive(("c", "page_view", 50)) == [("a", "p20", 50), ("b", "p10", 40)]
    carts.compact_carts(spark, f"{scratch}/t", f"{scratch}/snapshot")
    assert arrive(("b", "purchase", 5)) == [("a", "p20", 50)]
    assert [r.session_id for r in carts.cart_alerts_result(spark, f"{scratch}/t", f"{scratch}/snapshot").collect()] == ["a"]
