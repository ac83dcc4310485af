"""The saved session table is the same however its rows arrive."""

from __future__ import annotations

import pytest

from shoplens.plans import lake_jobs
from shoplens.sources import session_table, tables
from tests.conftest import duck, same_rows, sample


def test_equals_reference_sql_and_a_second_run_changes_nothing(spark, scratch):
    folder = sample("odd")
    want = duck(folder).execute(session_table.UPDATE_SESSION_TABLE_SQL).fetchall()
    for _ in range(2):
        assert same_rows(lake_jobs.update_session_table(spark, folder, f"{scratch}/sessions").collect(), want)


def test_batches_may_be_split_repeated_fail_and_be_merged(spark, scratch, monkeypatch):
    events, orders = tables.events(spark, sample("odd")), tables.orders(spark, sample("odd"))
    want = duck(sample("odd")).execute(session_table.UPDATE_SESSION_TABLE_SQL).fetchall()
    root, part = f"{scratch}/sessions", "pmod(hash(coalesce(product_id, '')), 3)"

    def batch(n):
        return events.where(f"{part} = {n}"), orders.where(f"{part} = {(n + 1) % 3}")

    session_table.update_sessions(root, *batch(2))
    # A run that stops before its last step leaves no trace in the table.
    before = session_table.read_sessions(spark, root).collect()
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(session_table, "_finish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        session_table.update_sessions(root, *batch(0))
    assert same_rows(session_table.read_sessions(spark, root).collect(), before)
    session_table.update_sessions(root, *batch(0))
    session_table.merge_runs(spark, root)
    session_table.update_sessions(root, *batch(2))
    session_table.update_sessions(root, *batch(1))
    assert same_rows(session_table.read_sessions(spark, root).collect(), want)


def test_counted_rows_are_saved_with_what_their_sessions_need(spark, scratch):
    # So a run reads them from there instead of working out twice which rows are new.
    lake_jobs.update_session_table(spark, sample("sf0.001"), f"{scratch}/sessions")
    assert {"row_key", "session_id", "user_id", "event_ts", "event_type"} <= set(spark.read.parquet(f"{scratch}/sessions/events").columns)
    assert {"row_key", "session_id", "revenue"} <= set(spark.read.parquet(f"{scratch}/sessions/orders").columns)
