"""Relations that must hold between reports over the sample data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import kpis, reports, retention, sales
from shoplens.sources import tables
from tests.conftest import sample


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lake(spark, request):
    folder = sample(request.param)
    return tables.events(spark, folder), tables.orders(spark, folder)


def test_device_split_adds_up_to_the_funnel(lake):
    ev, _ = lake
    funnel = reports.session_funnel(ev).first()
    by_device = reports.conversion_by_device(ev).agg(F.sum("sessions"), F.sum("purchases")).first()
    assert (by_device[0], by_device[1]) == (funnel.sessions_total, funnel.sessions_purchased)
    per_device = reports.funnel_by(ev, "device").agg(*[F.sum(c) for c in ("sessions_viewed", "sessions_carted")]).first()
    assert (per_device[0], per_device[1]) == (funnel.sessions_viewed, funnel.sessions_carted)


def test_daily_kpis_add_up_to_the_cards(lake):
    ev, od = lake
    cards = kpis.kpi_cards(ev, od).first()
    daily = kpis.daily_kpis(ev, od).agg(F.sum("orders"), F.sum("revenue_usd")).first()
    assert daily[0] == cards.orders
    assert round(daily[1], 2) == cards.revenue_usd


def test_fanout_is_at_least_one(lake):
    ev, od = lake
    row = kpis.revenue_fanout_check(ev, od).first()
    assert row.fanout >= 1 and row.matched_revenue <= row.all_revenue


def test_week_zero_retention_is_full(lake):
    ev, _ = lake
    week0 = retention.cohort_retention(ev).where("week_no = 0")
    assert week0.where("retention_rate != 1.0 or active_users != cohort_size").count() == 0


def test_quantiles_are_order_values_in_rank(lake):
    _, od = lake
    q = sales.order_revenue_quantiles(od).first()
    values = sorted(
        r.revenue for r in od.dropDuplicates(["order_id"]).where("revenue is not null").select("revenue").collect()
    )
    n = len(values)
    for p, level in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        positions = [i + 1 for i, v in enumerate(values) if v == p]
        assert positions and min(abs(pos - level * n) for pos in positions) <= 0.01 * n + 1


def test_approximate_counts_stay_close(lake):
    ev, od = lake
    exact = kpis.kpi_cards(ev, od).first()
    approx = kpis.approx_kpi_cards(ev, od).first()
    for name in ("users", "sessions", "orders"):
        assert abs(approx[name] - exact[name]) <= 0.02 * exact[name]
    assert approx.revenue_usd == exact.revenue_usd
    daily_exact = {r.day: r for r in retention.daily_active_users(ev).collect()}
    for r in retention.approx_daily_active_users(ev).collect():
        want = daily_exact[r.day].active_users
        assert abs(r.active_users - want) <= max(1 if want < 20 else 0, 0.05 * want)
