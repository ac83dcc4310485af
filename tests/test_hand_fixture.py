"""Reports over the hand-made shop, whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import joins, kpis, reports, retention
from tests.fixtures import hand_events, hand_orders

D = dt.date


@pytest.fixture(scope="module")
def shop(spark):
    return hand_events(spark), hand_orders(spark)


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_executive_kpis_joined_keeps_the_fan_out(shop):
    ev, od = shop
    assert tuples(kpis.executive_kpis_joined(ev, od)) == [(3, 5, 3, 600.0, 0.6)]


def test_kpi_cards_count_each_order_once(shop):
    ev, od = shop
    assert tuples(kpis.kpi_cards(ev, od)) == [(3, 5, 4, 225.5, 0.8)]


def test_daily_revenue(shop):
    _, od = shop
    assert tuples(reports.daily_revenue(od)) == [
        (D(2024, 1, 1), 1, 100.0), (D(2024, 1, 8), 2, 100.0), (D(2024, 1, 9), 1, 25.5)
    ]


def test_session_funnel(shop):
    ev, _ = shop
    assert tuples(reports.session_funnel(ev)) == [(5, 3, 2, 1, 2)]


def test_conversion_by_device_uses_greatest_device(shop):
    ev, _ = shop
    assert tuples(reports.conversion_by_device(ev)) == [
        ("tablet", 1, 1, 1.0), ("mobile", 2, 1, 0.5), ("desktop", 1, 0, 0.0), (None, 1, 0, 0.0)
    ]


def test_top_products_by_revenue_breaks_ties_by_id(shop):
    _, od = shop
    assert tuples(reports.top_products_by_revenue(od)) == [
        ("p1", "Item p1", 1, 100.0), ("p2", "Item p2", 2, 100.0), ("p3", "Item p3", 1, 25.5)
    ]


def test_conversion_per_user(shop):
    ev, od = shop
    assert tuples(kpis.conversion_per_user(ev, od)) == [(3, 3, 1.0)]


def test_event_funnel(shop):
    ev, _ = shop
    assert tuples(reports.event_funnel(ev)) == [
        (1, "product_view", 3), (2, "add_to_cart", 2), (3, "checkout", 1), (4, "purchase", 2)
    ]


def test_funnel_dropoff_can_be_negative(shop):
    ev, _ = shop
    assert tuples(reports.funnel_dropoff(ev)) == [
        ("product_view", "add_to_cart", 3, 2, 1, 0.3333),
        ("add_to_cart", "checkout", 2, 1, 1, 0.5),
        ("checkout", "purchase", 1, 2, -1, -1.0),
    ]


def test_top_products_by_purchases(shop):
    ev, _ = shop
    assert tuples(reports.top_products_by_purchases(ev)) == [("Item p1", 1), ("Item p2", 1)]


def test_cohort_retention(shop):
    ev, _ = shop
    assert tuples(retention.cohort_retention(ev)) == [
        (D(2024, 1, 1), 0, 2, 2, 1.0),
        (D(2024, 1, 1), 1, 2, 1, 0.5),
        (D(2024, 1, 1), 2, 2, 1, 0.5),
        (D(2024, 1, 8), 0, 1, 1, 1.0),
        (D(2024, 1, 8), 1, 1, 0, 0.0),
    ]


def test_join_sizes(shop):
    ev, od = shop
    assert joins.events_join_orders(ev, od).count() == 12
    assert joins.user_order_join(ev, od).count() == 14
    assert joins.enrich_purchases(ev, od).count() == 3


def test_empty_events(spark, shop):
    ev, od = shop
    empty = ev.limit(0)
    assert tuples(kpis.executive_kpis_joined(empty, od)) == [(0, 0, 0, None, None)]
    assert tuples(reports.session_funnel(empty)) == [(0, None, None, None, None)]


def test_null_sessions_form_one_group(spark, shop):
    ev, od = shop
    from pyspark.sql import functions as F

    nulled = ev.withColumn("session_id", F.when(F.col("session_id").isin("s4", "s5"), None).otherwise(F.col("session_id")))
    assert tuples(reports.session_funnel(nulled))[0][0] == 4
    assert tuples(kpis.kpi_cards(nulled, od))[0][1] == 3


def test_device_sessions_add_up_to_funnel_total(shop):
    ev, _ = shop
    total = tuples(reports.session_funnel(ev))[0][0]
    assert sum(r[1] for r in tuples(reports.conversion_by_device(ev))) == total


def test_results_do_not_depend_on_partitioning(spark, shop):
    ev, od = shop
    want = tuples(kpis.kpi_cards(ev, od))
    assert tuples(kpis.kpi_cards(ev.repartition(7), od.repartition(3))) == want


def test_small_curation_steps(spark, shop):
    from shoplens.operators import curate

    ev, od = shop
    assert curate.filter_steps(ev).count() == 8
    assert curate.add_date(od, "order_ts", "d").where("d = order_date").count() == 4
    ids = curate.add_event_id(ev, "rebuilt").select("rebuilt").first()[0]
    assert ids == "e_u1_s1_1704103200"
    renumbered = curate.number_orders(od).orderBy("order_id").collect()
    assert [r.order_id for r in renumbered] == ["o_0000001", "o_0000002", "o_0000003", "o_0000004"]
    assert [r.user_id for r in renumbered] == ["u1", "u2", "u2", "u4"]


def test_table_counts_and_database(spark, shop):
    from shoplens.sources import lake

    ev, od = shop
    counts = {r.table_name: r.row_count for r in lake.table_counts({"events": ev, "orders": od}).collect()}
    assert counts == {"events": 11, "orders": 4}
    lake.create_database(spark, "shop_fixture")
    lake.create_database(spark, "shop_fixture")
    assert spark.catalog.databaseExists("shop_fixture")


def test_command_line_lists_and_runs_jobs(spark, capsys, scratch):
    from shoplens.__main__ import main
    from shoplens.plans.catalog import all_jobs
    from tests.conftest import sample

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "kpi_cards" in listed and "stream_kpi_cards" in listed and len(listed) == len(all_jobs())
    assert main(["kpi_cards", sample("sf0.001"), "--out", f"{scratch}/cards"]) == 0
    assert spark.read.parquet(f"{scratch}/cards").count() == 1
