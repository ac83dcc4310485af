"""Readers, the landing-line parser, lake publishing, registration and export."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplens.plans import lake_jobs
from shoplens.schemas import EVENTS_SCHEMA, ORDERS_SCHEMA
from shoplens.sources import files, lake, tables
from tests.conftest import sample

EVENT_HEADER = ",".join(EVENTS_SCHEMA.names)
ORDER_HEADER = ",".join(ORDERS_SCHEMA.names)


def write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as handle:
        handle.write(text)


def test_csv_dialect_offsets_quotes_and_empty_fields(spark, scratch):
    # Made-up rows: one with an escaped quote and a comma, one with another UTC offset.
    write_text(
        f"{scratch}/a.csv",
        ORDER_HEADER + "\r\n"
        + 'o_1,2030-03-04T23:30:00-02:00,2030-03-04,u_1,s_1,p_1,"Lamp \\"Nova\\", large",2,9.50,18.00,USD\r\n'
        + 'o_2,2026-01-08 17:19:59+00:00,2026-01-08 00:00:00,,"",p_2,Mug,1,5.0,4.99,\r\n',
    )
    # Same dialect but quotes doubled, read with a doubled-quote escape.
    write_text(f"{scratch}/b/b.csv", ORDER_HEADER + '\no_3,2026-01-08 10:00:00,2026-01-08,u_3,s_3,p_3,"Say ""hi""",1,1.0,1.0,USD\n')
    rows = {r.order_id: r for r in files.read_orders_csv(spark, scratch).collect()}
    assert rows["o_1"].order_ts == dt.datetime(2030, 3, 5, 1, 30)
    assert rows["o_1"].product_name == 'Lamp "Nova", large'
    assert rows["o_2"].user_id is None and rows["o_2"].session_id is None and rows["o_2"].currency is None
    assert rows["o_2"].order_date == dt.date(2026, 1, 8)
    doubled = files.read_orders_csv(spark, f"{scratch}/b", escape='"').first()
    assert doubled.product_name == 'Say "hi"'


def test_header_only_gives_empty_table_with_schema(spark, scratch):
    write_text(f"{scratch}/empty.csv", EVENT_HEADER + "\n")
    df = files.read_events_csv(spark, scratch)
    assert df.count() == 0 and df.schema == EVENTS_SCHEMA


def test_several_part_files_with_headers(spark, scratch):
    line = "e_1,2026-03-02 00:00:01+00:00,2026-03-02,u_1,s_1,page_view,p_1,Mug,mobile,US,direct\n"
    for i in range(3):
        write_text(f"{scratch}/part-{i}.csv", EVENT_HEADER + "\n" + line)
    df = files.read_events_csv(spark, scratch)
    assert df.count() == 3 and df.where(F.col("event_id") == "event_id").count() == 0


def test_mixed_folder_each_reader_sees_its_own_format(spark, scratch):
    events = tables.events(spark, sample("sf0.001")).limit(20)
    events.write.mode("overwrite").parquet(f"{scratch}/lake")
    write_text(f"{scratch}/lake/copy.csv", EVENT_HEADER + "\n")
    assert files.read_events_parquet(spark, f"{scratch}/lake").count() == 20
    assert files.read_events_csv(spark, f"{scratch}/lake").count() == 0


def test_date_stored_as_midnight_timestamp(spark, scratch):
    midnight = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    table = pa.table({
        "order_id": ["o_1"], "order_ts": pa.array([midnight], pa.timestamp("us", tz="UTC")),
        "order_date": pa.array([midnight], pa.timestamp("us", tz="UTC")),
        "user_id": ["u"], "session_id": ["s"], "product_id": ["p"], "product_name": ["n"],
        "quantity": pa.array([1], pa.int32()), "unit_price": [1.0], "revenue": [1.0], "currency": ["USD"],
    })
    os.makedirs(f"{scratch}/orders")
    pq.write_table(table, f"{scratch}/orders/part-0.parquet")
    df = files.read_orders_parquet(spark, f"{scratch}/orders")
    assert df.schema == ORDERS_SCHEMA and df.first().order_date == dt.date(2026, 3, 2)


def test_empty_parquet_folder(spark, scratch):
    os.makedirs(f"{scratch}/none")
    df = files.read_events_parquet(spark, f"{scratch}/none")
    assert df.count() == 0 and df.schema == EVENTS_SCHEMA


def test_publish_round_trip_and_rerun(spark, scratch):
    ev = tables.events(spark, sample("odd"))
    od = tables.orders(spark, sample("odd"))
    for _ in range(2):
        counts = {(r.table_name, r.format): r.row_count for r in lake.publish_lake(ev, od, scratch).collect()}
        assert counts == {("events", "csv"): ev.count(), ("events", "parquet"): ev.count(),
                          ("orders", "csv"): od.count(), ("orders", "parquet"): od.count()}
    for table, source in (("events", ev), ("orders", od)):
        for fmt in ("csv", "parquet"):
            back = lake._read_back(spark, lake.table_folder(scratch, fmt, table), fmt, table)
            assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0, (table, fmt)


def _bytes_in(folder: str) -> int:
    return sum(os.path.getsize(path) for path in glob.glob(f"{folder}/part-*"))


def test_published_csv_takes_little_room(spark, scratch, monkeypatch):
    ev, od = (read(spark, sample("sf0.001")) for read in (tables.events, tables.orders))
    lake.publish_lake(ev, od, f"{scratch}/plain", gzip_csv=False)
    monkeypatch.setattr(lake, "ROWS_PER_GZIP_FILE", 1000)
    lake.publish_lake(ev, od, f"{scratch}/small")
    plain, small = (lake.table_folder(f"{scratch}/{name}", "csv", "events") for name in ("plain", "small"))
    assert _bytes_in(small) * 3 < _bytes_in(plain)
    assert len(glob.glob(f"{small}/part-*")) >= ev.count() / 1000
    for folder in (plain, small):
        back = files.read_events_csv(spark, folder)
        assert back.exceptAll(ev).count() == 0 and ev.exceptAll(back).count() == 0


def test_csv_table_declared_over_plain_files_finds_gzipped_ones(spark, scratch):
    ev, od = (read(spark, sample("sf0.001")) for read in (tables.events, tables.orders))
    lake.publish_lake(ev, od, scratch)
    folder = f"{scratch}/{lake.DEFAULT_PREFIX}/csv"
    lake.create_database(spark, "shop_plain")
    spark.sql(
        f"CREATE TABLE shop_plain.events_csv (event_id string) USING csv "
        f"OPTIONS (header 'true', pathGlobFilter '*.csv') LOCATION '{folder}/events'"
    )
    counts = {r.table_name: r.row_count for r in lake.register_tables(spark, folder, "csv", "shop_plain").collect()}
    assert counts == {"events_csv": ev.count(), "orders_csv": od.count()}


def test_publish_needs_both_tables(spark, scratch):
    ev = tables.events(spark, sample("sf0.001"))
    try:
        lake.publish_lake(ev, None, scratch)
    except ValueError:
        assert not os.path.exists(f"{scratch}/{lake.DEFAULT_PREFIX}")
    else:
        raise AssertionError("publishing without orders must fail")


def test_partitioned_publish(spark, scratch):
    ev = tables.events(spark, sample("sf0.001"))
    od = tables.orders(spark, sample("sf0.001"))
    counts = lake.publish_lake(ev, od, scratch, partition_by_date=True).collect()
    assert {r.row_count for r in counts if r.table_name == "events"} == {ev.count()}
    assert glob.glob(f"{scratch}/{lake.DEFAULT_PREFIX}/csv/events/event_date=*")
    for fmt in ("csv", "parquet"):
        back = lake._read_back(spark, lake.table_folder(scratch, fmt, "events"), fmt, "events")
        assert back.columns == ev.columns
        assert back.exceptAll(ev).count() == 0 and ev.exceptAll(back).count() == 0, fmt


def test_register_tables_is_repeatable(spark, scratch):
    ev = tables.events(spark, sample("sf0.001"))
    od = tables.orders(spark, sample("sf0.001"))
    lake.publish_lake(ev, od, scratch).collect()
    root = f"{scratch}/{lake.DEFAULT_PREFIX}"
    for fmt in ("parquet", "csv", "parquet"):
        got = {r.table_name: r.row_count for r in lake.register_tables(spark, f"{root}/{fmt}", fmt, "shop_test").collect()}
        suffix = "" if fmt == "parquet" else "_csv"
        assert got == {f"events{suffix}": ev.count(), f"orders{suffix}": od.count()}


def test_export_writes_one_sorted_file(spark, scratch):
    result = lake_jobs.reports.daily_revenue(tables.orders(spark, sample("sf0.01")))
    for _ in range(2):
        back = lake.export_result(result, f"{scratch}/daily.csv", ["order_date"])
    data = glob.glob(f"{scratch}/daily.csv/part-*")
    assert len(data) == 1
    with open(data[0]) as handle:
        text = handle.read().splitlines()
    assert text[0] == "order_date,orders,revenue_usd" and "E" not in "".join(text[1:])
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in result.collect()]


def test_approximate_quality_report_is_close(spark):
    from shoplens.operators import quality

    events = tables.events(spark, sample("sf0.01"))
    exact = {r.column_name: r for r in quality.event_quality_report(events).collect()}
    approx = {r.column_name: r for r in quality.event_quality_report(events, exact=False).collect()}
    assert exact.keys() == approx.keys()
    for name, row in exact.items():
        assert (approx[name].rows, approx[name].null_count) == (row.rows, row.null_count)
        assert abs(approx[name].distinct_values - row.distinct_values) <= max(1, 0.05 * row.distinct_values)


@pytest.mark.parametrize("name", ["run_sql_reports", "refresh_dashboard", "publish_lake", "register_tables"])
def test_whole_jobs_match_reference_counts(spark, name):
    from tests.conftest import duck, same_rows

    folder = sample("sf0.01")
    got = getattr(lake_jobs, name)(spark, folder).collect()
    want = duck(folder).execute(getattr(lake_jobs, name.upper() + "_SQL")).fetchall()
    assert same_rows(got, want)


def _encode_field(value: str | None) -> str:
    """The landing dialect by hand: quote when needed, escape quotes and backslashes."""
    if value is None:
        return ""
    if any(ch in value for ch in ',"\\') or value == "":
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return value
