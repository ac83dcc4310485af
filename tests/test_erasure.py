"""Erasing users leaves all other rows and untouched days as they were."""

from __future__ import annotations

import contextlib
import io
import uuid

import pytest
from pyspark.sql import functions as F

from shoplens.schemas import EVENTS_SCHEMA, ORDERS_SCHEMA
from shoplens.sources import erasure
from tests.conftest import rows_of

# Made up for the test: (day, user, session, event id, whether users 'a', 'b_1' or '' own it).
EVENTS = [
    ("2024-01-01", "a", "s_x_1", "e_x", True),
    ("2024-01-01", None, "s_a_1", "e_x", True),
    ("2024-01-01", None, None, "e_b_1_5", True),
    ("2024-01-01", "b", "s_b_2", "e_b_12_5", False),
    ("2024-01-01", "b", "s_b_2", "e_b_12_5", False),
    ("2024-01-02", "A", "s_ab_1", "a_1", False),
    ("2024-01-02", None, None, "e_a", False),
    ("2024-01-03", "b_1", None, "e_", True),
    ("2024-01-03", None, "s__7", "e_x", True),
    (None, "a", None, "e_x", True),
    (None, None, "t_a_1", "x_a_1", False),
]


@pytest.fixture
def lake(spark, scratch):
    """A database with both tables by day."""
    names = "event_date string, user_id string, session_id string, event_id string, own boolean"
    events = spark.createDataFrame(EVENTS, names).select(
        *[(F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in EVENTS_SCHEMA]
    )
    orders = spark.createDataFrame([], ORDERS_SCHEMA)
    database = "erasure_" + uuid.uuid4().hex
    erasure.declare_by_day({"events": events, "orders": orders}, database, f"{scratch}/lake")
    return database


def _files(spark, database):
    found = spark.table(f"{database}.events").select("event_date", "_metadata.file_path").distinct().collect()
    return {(str(r.event_date), r.file_path) for r in found}


def _left(spark, database):
    rows = spark.table(f"{database}.events").select(F.col("event_date").cast("string"), "user_id", "session_id", "event_id").collect()
    return sorted(map(str, rows_of(rows)))


WANT = sorted(str(row[:-1]) for row in EVENTS if not row[-1])


def test_only_the_users_rows_go_and_only_their_days_change(spark, scratch, lake):
    users = spark.createDataFrame([("a",), ("b_1",), ("",), ("a",), (None,), ("nobody",)], "user_id string")
    before = _files(spark, lake)
    got = {str(r.day): (r.rows_erased, r.rows_left) for r in erasure.erase_users(lake, users, f"{scratch}/new").collect()}
    assert got == {"2024-01-01": (3, 2), "2024-01-02": (0, 2), "2024-01-03": (2, 0), "None": (1, 1)}
    assert _left(spark, lake) == WANT
    assert {day for day, _ in before & _files(spark, lake)} == {"2024-01-02"}
    replaced = {r.folder.rsplit("=")[-1] for r in erasure.replaced_folders(spark, lake, f"{scratch}/new").collect()}
    assert replaced == {"2024-01-01", "2024-01-03", "__HIVE_DEFAULT_PARTITION__"}
    again = erasure.erase_users(lake, users, f"{scratch}/new").agg(F.sum("rows_erased"), F.sum("rows_left")).first()
    assert tuple(again) == (0, 5)


def test_a_failed_run_can_be_repeated(spark, scratch, lake, monkeypatch):
    users = spark.createDataFrame([("a",), ("b_1",), ("",)], "user_id string")
    replace, done = erasure._replace_day, []

    def stop_after_one(*day):
        if done:
            raise RuntimeError("stopped")
        done.append(replace(*day))

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(erasure, "_replace_day", stop_after_one)
        erasure.erase_users(lake, users, f"{scratch}/new")
    assert erasure.replaced_folders(spark, lake, f"{scratch}/new").count() == 1
    erasure.erase_users(lake, users, f"{scratch}/new").collect()
    assert _left(spark, lake) == WANT
    assert erasure.replaced_folders(spark, lake, f"{scratch}/new").count() == 3


def test_nobody_to_erase(spark, scratch, lake):
    before = _files(spark, lake)
    report = erasure.erase_users(lake, spark.createDataFrame([], "user_id string"), f"{scratch}/new").agg(F.sum("rows_erased"), F.sum("rows_left"))
    assert tuple(report.first()) == (0, len(EVENTS))
    assert _files(spark, lake) == before


@pytest.mark.parametrize("few", [0, 3])
def test_a_short_list_of_users_leaves_the_rows_in_place(spark, scratch, lake, monkeypatch, few):
    seen, erase_from = [], erasure._erase_from

    def watched(spark, database, table, users, parts, run):
        with contextlib.redirect_stdout(io.StringIO()) as text:
            erasure._marked(spark.table(f"{database}.{table}"), users, parts).explain()
        seen.append("SortMergeJoin" in text.getvalue())
        erase_from(spark, database, table, users, parts, run)

    monkeypatch.setattr(erasure, "FEW_USERS", few, raising=False)
    monkeypatch.setattr(erasure, "_erase_from", watched)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        erasure.erase_users(lake, spark.createDataFrame([("a",), ("b_1",), ("",)], "user_id string"), f"{scratch}/new")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert seen == [few == 0] * 2
    assert _left(spark, lake) == WANT
