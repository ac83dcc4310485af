"""Physical plans: pruned scans, pushed filters, bounded top-k and no Python in reports."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from shoplens.plans import jobs
from shoplens.operators import curate, journeys, kpis, propensity
from shoplens.sources import tables
from tests.conftest import sample


def plan(df) -> str:
    """The physical plan text as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scans_read_only_needed_columns(spark):
    text = plan(jobs.session_funnel(spark, sample("sf0.001")))
    assert "ReadSchema: struct<session_id:string,event_type:string>" in text


def test_time_window_filter_reaches_the_scan(spark):
    folder = sample("sf0.001")
    end = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    df = kpis.kpi_cards_last_30_days(tables.events(spark, folder), tables.orders(spark, folder), end)
    text = plan(df)
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in text


def test_top_k_is_not_a_global_sort(spark):
    text = plan(jobs.top_products_by_revenue(spark, sample("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_no_python_in_report_plans(spark):
    folder = sample("sf0.001")
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and n not in ("DataFrame", "SparkSession")]
    for name in names:
        text = plan(getattr(jobs, name)(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_joined_kpis_do_not_materialise_the_fan_out(spark):
    text = plan(jobs.executive_kpis_joined(spark, sample("sf0.001")))
    assert text.count("SortMergeJoin") + text.count("BroadcastHashJoin") + text.count("ShuffledHashJoin") == 1


def test_null_keys_are_salted_into_the_join_key(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.events_join_orders(spark, sample("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin [session_id" in text and "_join_salt" in text.split("SortMergeJoin")[1].split("\n")[0]
    assert text.count("shop_events.parquet") == 1


def test_user_order_join_sorts_no_events(spark):
    # Sorting would hold all events of the busiest account in one task.
    text = plan(jobs.user_order_join(spark, sample("sf0.001")))
    assert "ShuffledHashJoin" in text and "Sort" not in text


@pytest.mark.parametrize("name", ["duplicate_event_rows", "dedupe_events", "event_id_collisions", "session_invariant_violations"])
def test_whole_rows_meet_before_they_are_compared(spark, name):
    # A plan is printed from its last step to the scan: nothing may gather rows between the scan and the first exchange.
    text = plan(getattr(jobs, name)(spark, sample("sf0.001")))
    assert "HashAggregate" not in text[text.rindex("Exchange hashpartitioning") :]


def test_clean_events_meet_before_they_are_compared(spark):
    text = plan(curate.clean_events(tables.events(spark, sample("sf0.001"))))
    assert "HashAggregate" not in text[text.rindex("Exchange hashpartitioning") :]


def test_session_paths_move_whole_rows_once(spark):
    # One exchange by session and hour, one by session and one by path.
    assert plan(journeys.session_paths(tables.events(spark, sample("sf0.001")), 0.05)).count("Exchange ") == 3


def test_early_events_move_by_session_and_hour_before_they_are_sorted(spark):
    text = plan(propensity.session_features(tables.events(spark, sample("sf0.001"))))
    scans = [part for part in text.split("FileScan")[:-1] if "WindowGroupLimit" in part]
    assert scans and all("Sort" not in part[part.rindex("Exchange hashpartitioning") :] for part in scans)
