"""Channel attribution, frequent paths, related products, audiences and anomalies on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import audience, curate, journeys, kpis, products
from shoplens.plans import lake_jobs
from shoplens.schemas import EVENT_COLUMNS, EVENTS_SCHEMA, ORDERS_SCHEMA
from tests.conftest import duck, same_rows, sample
from tests.fixtures import hand_orders, hand_products

START = dt.datetime(2026, 3, 2)


def event(minute=0.0, **columns):
    ts = None if minute is None else START + dt.timedelta(minutes=minute)
    row = dict.fromkeys(EVENT_COLUMNS) | {"event_id": "e", "event_ts": ts} | columns
    return tuple(row[c] for c in EVENT_COLUMNS)


def visits(spark, *users):
    """Sessions as lists of (channel, sale), one list per user, a day and more apart."""
    rows = []
    for u, sessions in enumerate(users):
        for s, (channel, sale) in enumerate(sessions):
            common = {"user_id": f"u{u}", "session_id": f"s{u}_{s}", "traffic_source": channel}
            rows.append(event(s * 1000, event_type="page_view", **common))
            if sale:
                rows.append(event(s * 1000 + 1, event_type="purchase", **common))
    return spark.createDataFrame(rows, EVENTS_SCHEMA)


def chance_of_sale(steps, without=None):
    """By walking: push all journeys on until next to nothing is left on its way."""
    leaving = Counter()
    for source, _, _, n in steps:
        leaving[source] += n
    here, sold = {None: 1.0}, 0.0
    for _ in range(2000):
        ahead = Counter()
        for source, target, sale, n in steps:
            moved = here.get(source, 0.0) * n / leaving[source] if source != without or source is None else 0.0
            if target is not None:
                ahead[target] += moved
            elif sale:
                sold += moved
        here = ahead
    return sold


def test_attribution_equals_walking_the_chain(spark):
    draw = random.Random(3)
    users = [[(draw.choice(["paid", "email", "Direct ", None]), draw.random() < 0.3) for _ in range(draw.randint(1, 6))] for _ in range(60)]
    events = visits(spark, *users)
    rows = {r.channel: r for r in journeys.channel_attribution(events).collect()}
    steps = [tuple(r) for r in journeys.channel_steps(journeys.session_channels(events)).collect()]
    whole = chance_of_sale(steps)
    assert set(rows) == {"paid", "email", "direct", "unknown"}
    for channel, row in rows.items():
        assert row.removal_effect == pytest.approx(1 - chance_of_sale(steps, channel) / whole)
    assert sum(r.credit for r in rows.values()) == pytest.approx(sum(sale for user in users for _, sale in user))
    assert sum(r.sessions for r in rows.values()) == sum(map(len, users))


def test_attribution_by_hand_and_without_sales(spark):
    # Email alone never sells, but half of the sales come after it.
    rows = {r.channel: r for r in journeys.channel_attribution(visits(spark, [("email", False), ("paid", True)], [("paid", True)])).collect()}
    assert (rows["email"].last_touch_sales, rows["email"].removal_effect, rows["paid"].removal_effect) == (0, pytest.approx(0.5), pytest.approx(1))
    assert rows["email"].credit == pytest.approx(2 / 3)
    (row,) = journeys.channel_attribution(visits(spark, [("email", False)])).collect()
    assert (row.sessions, row.last_touch_sales, row.removal_effect, row.credit) == (1, 0, None, None)
    assert journeys.channel_attribution(spark.createDataFrame([], EVENTS_SCHEMA)).count() == 0


def test_journeys_of_an_account_go_on_over_days(spark):
    steps = journeys.channel_steps(journeys.session_channels(visits(spark, [("a", False), ("b", False), ("a", True), ("b", False)])))
    assert sorted(map(str, (tuple(r) for r in steps.collect()))) == sorted(map(str, [
        (None, "a", False, 1), ("a", "b", False, 1), ("b", "a", False, 1), ("a", None, True, 1), (None, "b", False, 1), ("b", None, False, 1)
    ]))


def test_short_patterns_survive_the_shortening_of_a_path():
    draw = random.Random(5)
    for longest in (1, 2, 4):
        for _ in range(60):
            path = "".join(draw.choices("aaabbbcd"[: draw.randint(1, 8)], k=30))
            kept = journeys._needed(path, longest)
            assert len(kept) <= 5 * longest * 3
            for size in range(1, longest + 1):
                assert set(combinations(path[:14], size)) <= set(combinations(kept, size))
    assert journeys._needed("ab" * 10_000, 5) == journeys._needed("ab" * 20, 5)


def test_an_endless_session_counts_as_one_path(spark):
    views = [event(n / 10, session_id="robot", event_type="product_view", event_id=str(n)) for n in range(3000)]
    short = [event(n, session_id=s, event_type=t) for s in "abc" for n, t in enumerate(["page_view", "product_view"])]
    found = journeys.frequent_session_paths(spark.createDataFrame(views + short, EVENTS_SCHEMA), min_share=0.5)
    got = {r.pattern: (r.steps, r.sessions, r.share) for r in found.collect()}
    assert got == {"page_view": (1, 3, 0.75), "product_view": (1, 4, 1.0), "page_view > product_view": (2, 3, 0.75)}


def test_a_user_with_many_products_is_cut_into_slices(spark):
    rows = [event(user_id="u", product_id=f"p{n:02}", event_type="product_view") for n in range(40)]
    rows += [event(user_id="v", product_id=f"p{n:02}", event_type="product_view") for n in (3, 7)]
    events = spark.createDataFrame(rows, EVENTS_SCHEMA)
    found = products.related_products(events, slice_products=6)
    assert same_rows(found.collect(), products.related_products(events).collect())
    assert found.count() == 400
    first = found.where("product_id = 'p07' and rank = 1").first()
    assert (first.related_product_id, first.shared_viewers, first.viewers, first.share) == ("p03", 2, 2, 1.0)


def test_large_audiences_are_estimated_within_bounds(spark):
    user = F.concat(F.lit("u"), F.col("id"))
    rows = spark.range(240_000).select(
        F.timestamp_seconds(1_772_000_000 + F.col("id") % 3 * 86_400).alias("event_ts"),
        F.when(F.col("id") % 3 == 2, F.concat(F.lit("u"), F.col("id") - 1)).otherwise(user).alias("user_id"),
        F.when(F.col("id") % 3 == 0, "tablet").when(F.col("id") % 3 == 1, "mobile").otherwise("desktop").alias("device"),
    )
    summaries = audience.daily_audience(rows)
    assert max(len(r.users) for r in summaries.collect()) < 600_000
    last = audience.audience_reach(summaries).orderBy(F.desc("to_day"), "from_day").first()
    for got, want in [(last.users, 160_000), (last.mobile_users, 80_000), (last.desktop_users, 80_000), (last.both_users, 80_000)]:
        assert abs(got - want) < 0.03 * 160_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_small_audiences_are_exact(spark, folder):
    want = duck(sample(folder)).execute(audience.AUDIENCE_REACH_SQL).fetchall()
    assert same_rows(lake_jobs.audience_reach(spark, sample(folder)).collect(), want)


def test_an_outage_stands_out_and_a_weekend_does_not(spark):
    def hour_of(day, hour):
        return 0 if (day, hour) == (15, 12) else 20 if day % 7 in (5, 6) else 60

    rows = [event((d * 24 + h) * 60, session_id=f"{d}-{h}-{n}") for d in range(28) for h in range(24) for n in range(hour_of(d, h))]
    found = kpis.hourly_kpi_anomalies(spark.createDataFrame(rows, EVENTS_SCHEMA), spark.createDataFrame([], ORDERS_SCHEMA))
    (row,) = found.where("is_anomaly").collect()
    assert (row.kpi, row.hour, row.value, row.expected) == ("sessions", START + dt.timedelta(days=15, hours=12), 0, 60.0)


def test_orders_can_have_a_price_factor_each(spark):
    orders = hand_orders(spark).withColumn("discount", F.when(F.col("order_id") == "o1", 0.5).otherwise(1.0))
    priced = {r.order_id: r.new_revenue for r in curate.reprice_orders(orders, hand_products(spark), "discount").collect()}
    assert priced == {"o1": 50.0, "o2": 50.0, "o3": 50.0, "o4": None}
    assert np.isclose(curate.reprice_orders(orders, hand_products(spark), 0.5).where("order_id = 'o2'").first().new_revenue, 25.0)
