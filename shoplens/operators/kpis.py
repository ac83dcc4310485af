"""Headline KPI cards: users, sessions, orders, revenue and orders per session.

Three flavours are offered, because the lake's SQL report and the dashboard
disagree about revenue:

* ``executive_kpis_joined`` keeps the SQL report's meaning: events are
  left-joined to orders by session, so an order's revenue counts once per event
  row of its session (a fan-out that overstates revenue several times).
* ``kpi_cards`` counts every order exactly once, as the dashboard shows it.
* ``revenue_fanout_check`` puts the two side by side.

None of them materialises the fan-out: the joined report weights each order row
by the number of event rows of its session, which gives the same sum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money, ratio, round_half_away
from shoplens.operators.common import distinct_orders, of_kind, single_row


def _cards(users: Column, sessions: Column, orders: Column, revenue: Column) -> list[Column]:
    return [
        users.alias("users"),
        sessions.alias("sessions"),
        orders.alias("orders"),
        revenue.alias("revenue_usd"),
    ]


def _distinct_ids(events: DataFrame, column: str, *keys: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` (per ``keys``), reduced map-side first."""
    return events.where(F.col(column).isNotNull()).select(*keys, column).distinct()


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("orders_per_session", ratio("orders", "sessions"))


def executive_kpis_joined(events: DataFrame, orders: DataFrame) -> DataFrame:
    """KPIs over events LEFT JOIN orders ON session_id, exactly as the SQL report.

    users and sessions are distinct non-null ids of the events; orders are the
    distinct order ids that matched an event session; revenue adds each order
    row once per event row of its session (the report's fan-out), rounded to
    2 decimals. Orders whose session has no events are not counted. Empty
    events give (0, 0, 0, NULL, NULL).
    """
    # One pass over the events: rows per user and per session.
    ids = F.array(
        F.struct(F.lit("u").alias("kind"), F.col("user_id").alias("id")),
        F.struct(F.lit("s").alias("kind"), F.col("session_id").alias("id")),
    )
    seen = (
        events.groupBy("user_id", "session_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.inline(ids), "n")
        .where("id is not null")
        .groupBy("kind", "id")
        .agg(F.sum("n").alias("event_rows"))
    )
    # Copies of an order share its session, so orders can be counted per session.
    per_session = (
        orders.where(F.col("session_id").isNotNull())
        .groupBy("session_id", "order_id")
        .agg(F.sum(money("revenue")).alias("amount"))
        .groupBy("session_id")
        .agg(F.count("order_id").alias("orders"), F.sum("amount").alias("amount"))
    )
    matched = seen.join(per_session, (F.col("kind") == "s") & (F.col("id") == F.col("session_id")), "left")
    row = matched.agg(
        F.count_if(F.col("kind") == "u").alias("users"),
        F.count_if(F.col("kind") == "s").alias("sessions"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.round(F.sum(F.col("amount") * F.col("event_rows")), 2).cast("double").alias("revenue_usd"),
    )
    return _with_rate(row)


def kpi_cards(events: DataFrame, orders: DataFrame) -> DataFrame:
    """The dashboard's KPI cards, every order counted exactly once.

    Each table is aggregated on its own: users and sessions from the events,
    orders and revenue from the distinct orders (with or without events).
    """
    parts = {
        "u": _distinct_ids(events, "user_id"),
        "s": _distinct_ids(events, "session_id"),
        "o": distinct_orders(orders).select("order_id", money("revenue").alias("amount")),
    }
    row = single_row(
        parts,
        _cards(
            F.count(of_kind("u", "user_id")),
            F.count(of_kind("s", "session_id")),
            F.count(of_kind("o", "order_id")),
            F.sum(of_kind("o", "amount")).cast("double"),
        ),
    )
    return _with_rate(row)


def last_n_days(df: DataFrame, ts: str, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Rows with ``as_of - days <= ts < as_of``; rows without a time are dropped.

    Both bounds are literals, so the filter reaches the Parquet scan.
    """
    start = as_of - dt.timedelta(days=days)
    return df.where((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(as_of)))


def kpi_cards_last_30_days(
    events: DataFrame, orders: DataFrame, as_of: dt.datetime, days: int = 30
) -> DataFrame:
    """KPI cards over the ``days`` days before ``as_of`` (by event and order time)."""
    return kpi_cards(last_n_days(events, "event_ts", as_of, days), last_n_days(orders, "order_ts", as_of, days))


def daily_kpis(events: DataFrame, orders: DataFrame) -> DataFrame:
    """KPI cards per calendar day, each order counted once.

    Users and sessions are counted per stored event_date (a session spanning
    midnight counts on both days); orders and revenue per stored order_date.
    """
    dated = events.where(F.col("event_date").isNotNull()).withColumnRenamed("event_date", "day")
    parts = {
        "u": _distinct_ids(dated, "user_id", "day"),
        "s": _distinct_ids(dated, "session_id", "day"),
        "o": distinct_orders(orders)
        .where(F.col("order_date").isNotNull())
        .select(F.col("order_date").alias("day"), "order_id", money("revenue").alias("amount")),
    }
    tagged = None
    for kind, frame in parts.items():
        frame = frame.withColumn("_kind", F.lit(kind))
        tagged = frame if tagged is None else tagged.unionByName(frame, allowMissingColumns=True)
    out = tagged.groupBy("day").agg(
        *_cards(
            F.count(of_kind("u", "user_id")),
            F.count(of_kind("s", "session_id")),
            F.count(of_kind("o", "order_id")),
            F.sum(of_kind("o", "amount")).cast("double"),
        )
    )
    return _with_rate(out).orderBy("day")


def approx_kpi_cards(events: DataFrame, orders: DataFrame, rsd: float = 0.005) -> DataFrame:
    """KPI cards with HyperLogLog++ distinct counts for quick refreshes.

    With the default relative standard deviation of 0.5% the counts stay within
    2% of the exact values with overwhelming probability; revenue is exact.
    The ratio is formed from the returned (approximate) counts.
    """
    parts = {
        "e": events.select("user_id", "session_id"),
        "o": distinct_orders(orders).select("order_id", money("revenue").alias("amount")),
    }
    row = single_row(
        parts,
        _cards(
            F.approx_count_distinct(of_kind("e", "user_id"), rsd),
            F.approx_count_distinct(of_kind("e", "session_id"), rsd),
            F.approx_count_distinct(of_kind("o", "order_id"), rsd),
            F.sum(of_kind("o", "amount")).cast("double"),
        ),
    )
    return _with_rate(row)


def rolling_kpi_cards(events: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """The KPI cards over the ``days`` days before every midnight that ends a day with activity.

    A user active on some days is in the window on every midnight from one after
    such a day until ``days`` after it or until the next active day takes over.
    Counting where those spans begin and end, and summing up along the calendar,
    gives all distinct counts at once without repeating rows per window.
    """
    ids = [F.struct(F.lit(kind).alias("kind"), id.alias("id")) for kind, id in (("u", F.col("user_id")), ("s", F.col("session_id")))]
    marks = F.struct(F.lit("d").alias("kind"), F.lit("").alias("id"))
    seen = (
        events.where(F.col("event_ts").isNotNull())
        .select("user_id", "session_id", F.to_date("event_ts").alias("day"))
        .distinct()
        .select("day", F.inline(F.array(*ids, marks)))
        .where("id is not null")
        .distinct()
    )
    placed = distinct_orders(orders).where(F.col("order_ts").isNotNull())
    placed = placed.select(F.to_date("order_ts").alias("day"), "order_id", money("revenue").alias("amount"))
    order_rows = placed.select("day", F.lit("o").alias("kind"), F.col("order_id").alias("id"), "amount")
    order_days = placed.select("day", F.lit("d").alias("kind"), F.lit("").alias("id")).distinct()
    rows = seen.union(order_days).distinct().unionByName(order_rows, allowMissingColumns=True)

    following = F.lead("day").over(Window.partitionBy("kind", "id").orderBy("day"))
    last = F.least(F.date_add("day", days), F.coalesce(following, F.lit(dt.date.max)))
    ends = F.array(
        F.struct(F.date_add("day", 1).alias("at"), F.lit(1).alias("n"), (F.col("kind") == "d").alias("active")),
        F.struct(F.date_add("last", 1).alias("at"), F.lit(-1).alias("n"), F.lit(False).alias("active")),
    )
    changes = rows.withColumn("last", last).select("kind", "amount", F.inline(ends))
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
    per_day = changes.groupBy("at").agg(
        of("u").alias("u"),
        of("s").alias("s"),
        of("o").alias("o"),
        F.coalesce(F.sum(F.col("amount") * F.col("n")), F.lit(0)).alias("amount"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("n")).otherwise(0)).alias("priced"),
        F.max("active").alias("active"),
    )
    calendar = Window.orderBy("at")  # over one row per day
    total = {name: F.sum(name).over(calendar) for name in ("u", "s", "o", "amount", "priced")}
    summed = per_day.select("at", "active", *[value.alias(name) for name, value in total.items()]).where("active")
    revenue = F.when(F.col("priced") > 0, F.col("amount")).cast("double")
    cards = summed.select(F.col("at").cast("timestamp").alias("as_of"), *_cards(F.col("u"), F.col("s"), F.col("o"), revenue))
    return _with_rate(cards).orderBy("as_of")


def conversion_per_user(events: DataFrame, orders: DataFrame) -> DataFrame:
    """The dashboard's conversion: distinct orders of known users / distinct users.

    The set of event users is reduced map-side before it meets the orders, so a
    user with a huge share of the events does not skew the semi-join.
    """
    users = events.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    known_orders = orders.where(F.col("order_id").isNotNull()).join(users, "user_id", "left_semi")
    row = single_row(
        {"u": users, "o": known_orders.select("order_id")},
        [
            F.count_distinct(of_kind("o", "order_id")).alias("orders"),
            F.count(of_kind("u", "user_id")).alias("users"),
        ],
    )
    return row.withColumn("orders_per_user", ratio("orders", "users"))


def _cents(column: str) -> Column:
    return (F.col(column) * 100).cast("decimal(38,0)")


def revenue_fanout_check(events: DataFrame, orders: DataFrame) -> DataFrame:
    """The joined report's revenue against revenue counted once per order.

    joined_revenue: as ``executive_kpis_joined``; matched_revenue: distinct
    orders whose session occurs in the events; all_revenue: as ``kpi_cards``;
    fanout = joined / matched, rounded half away from zero to 4 decimals.
    """
    per_session = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("event_rows"))
    )
    joined = orders.where(F.col("session_id").isNotNull()).join(per_session, "session_id")
    once = distinct_orders(orders)
    matched = once.where(F.col("session_id").isNotNull()).join(
        per_session.select("session_id"), "session_id", "left_semi"
    )
    row = single_row(
        {
            "j": joined.select((money("revenue") * F.col("event_rows")).alias("amount")),
            "m": matched.select(money("revenue").alias("amount")),
            "a": once.select(money("revenue").alias("amount")),
        },
        [
            F.sum(of_kind("j", "amount")).alias("joined"),
            F.sum(of_kind("m", "amount")).alias("matched"),
            F.sum(of_kind("a", "amount")).alias("all"),
        ],
    )
    return row.select(
        F.col("joined").cast("double").alias("joined_revenue"),
        F.col("matched").cast("double").alias("matched_revenue"),
        F.col("all").cast("double").alias("all_revenue"),
        round_half_away(_cents("joined"), _cents("matched"), 4).alias("fanout"),
    )


def hourly_kpi_anomalies(events: DataFrame, orders: DataFrame, limit: float = 5.0) -> DataFrame:
    """Sessions and orders of every hour against what is usual for that weekday and hour.

    Usual is the median, which one outage or peak barely moves. ``score`` is the
    distance from it in units of the KPI's typical distance, and ``is_anomaly`` marks
    scores beyond ``limit``. Hours without any row count as 0, so an outage shows.
    """
    def by_hour(rows: DataFrame, kpi: str, time: str, key: str) -> DataFrame:
        hour = F.date_trunc("hour", time).alias("hour")
        seen = rows.where(F.col(time).isNotNull()).select(hour, key).distinct()
        return seen.groupBy("hour").agg(F.count(key).alias("value")).select(F.lit(kpi).alias("kpi"), "hour", "value")

    counted = by_hour(events, "sessions", "event_ts", "session_id").unionAll(by_hour(orders, "orders", "order_ts", "order_id"))
    # From here on there is one row per KPI and hour.
    span = counted.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    hours = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("hour"))
    every = hours.select(F.explode(F.array(F.lit("sessions"), F.lit("orders"))).alias("kpi"), "hour")
    usual = F.median("value").over(Window.partitionBy("kpi", F.weekday("hour"), F.hour("hour")))
    spread = F.greatest(1.4826 * F.median(F.abs(F.col("value") - F.col("expected"))).over(Window.partitionBy("kpi")), F.lit(1.0))
    return (
        every.join(counted, ["kpi", "hour"], "left")
        .withColumn("value", F.coalesce("value", F.lit(0)))
        .withColumn("expected", usual)
        .withColumn("score", (F.col("value") - F.col("expected")) / spread)
        .withColumn("is_anomaly", F.abs("score") > limit)
    )


# Reference SQL (DuckDB) for the exact KPI reports, over views named after the tables.
EXECUTIVE_KPIS_JOINED_SQL = """
WITH j AS (
  SELECT e.user_id, e.session_id, o.order_id, o.revenue
  FROM shop_events e LEFT JOIN shop_orders o ON e.session_id = o.session_id
)
SELECT count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT order_id) AS orders,
       round(sum(revenue::DECIMAL(18,2)), 2)::DOUBLE AS revenue_usd,
       CASE WHEN count(DISTINCT session_id) = 0 THEN NULL
            ELSE ((20000 * count(DISTINCT order_id) + count(DISTINCT session_id))
                  // (2 * count(DISTINCT session_id))) / 10000.0 END AS orders_per_session
FROM j
"""

KPI_CARDS_SQL = """
WITH e AS (SELECT count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions FROM shop_events),
     d AS (SELECT DISTINCT order_id, revenue FROM shop_orders WHERE order_id IS NOT NULL),
     o AS (SELECT count(*) AS orders, sum(revenue::DECIMAL(18,2))::DOUBLE AS revenue_usd FROM d)
SELECT users, sessions, orders, revenue_usd,
       CASE WHEN sessions = 0 THEN NULL
            ELSE ((20000 * orders + sessions) // (2 * sessions)) / 10000.0 END AS orders_per_session
FROM e, o
"""

KPI_CARDS_LAST_30_DAYS_SQL = """
WITH ev AS (SELECT * FROM shop_events
            WHERE event_ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
     od AS (SELECT DISTINCT order_id, revenue FROM shop_orders
            WHERE order_ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND order_ts < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
     e AS (SELECT count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions FROM ev),
     o AS (SELECT count(*) AS orders, sum(revenue::DECIMAL(18,2))::DOUBLE AS revenue_usd FROM od)
SELECT users, sessions, orders, revenue_usd,
       CASE WHEN sessions = 0 THEN NULL
            ELSE ((20000 * orders + sessions) // (2 * sessions)) / 10000.0 END AS orders_per_session
FROM e, o
"""

DAILY_KPIS_SQL = """
WITH e AS (SELECT event_date AS day, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
           FROM shop_events WHERE event_date IS NOT NULL GROUP BY 1),
     d AS (SELECT DISTINCT order_id, order_date, revenue FROM shop_orders),
     o AS (SELECT order_date AS day, count(*) AS orders, sum(revenue::DECIMAL(18,2))::DOUBLE AS revenue_usd
           FROM d WHERE order_date IS NOT NULL GROUP BY 1),
     k AS (SELECT coalesce(e.day, o.day) AS day, coalesce(users, 0) AS users, coalesce(sessions, 0) AS sessions,
                  coalesce(orders, 0) AS orders, revenue_usd
           FROM e FULL OUTER JOIN o ON e.day = o.day)
SELECT day, users, sessions, orders, revenue_usd,
       CASE WHEN sessions = 0 THEN NULL
            ELSE ((20000 * orders + sessions) // (2 * sessions)) / 10000.0 END AS orders_per_session
FROM k ORDER BY day
"""

CONVERSION_PER_USER_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM shop_events WHERE user_id IS NOT NULL),
     o AS (SELECT count(DISTINCT order_id) AS orders FROM shop_orders WHERE user_id IN (SELECT user_id FROM u)),
     n AS (SELECT count(*) AS users FROM u)
SELECT orders, users,
       CASE WHEN users = 0 THEN NULL ELSE ((20000 * orders + users) // (2 * users)) / 10000.0 END AS orders_per_user
FROM o, n
"""

REVENUE_FANOUT_CHECK_SQL = """
WITH s AS (SELECT session_id, count(*) AS n FROM shop_events WHERE session_id IS NOT NULL GROUP BY 1),
     j AS (SELECT sum(o.revenue::DECIMAL(18,2) * s.n) AS v FROM shop_orders o JOIN s ON o.session_id = s.session_id),
     d AS (SELECT DISTINCT order_id, session_id, revenue FROM shop_orders),
     m AS (SELECT sum(revenue::DECIMAL(18,2)) AS v FROM d WHERE session_id IN (SELECT session_id FROM s)),
     a AS (SELECT sum(revenue::DECIMAL(18,2)) AS v FROM d)
SELECT j.v::DOUBLE AS joined_revenue, m.v::DOUBLE AS matched_revenue, a.v::DOUBLE AS all_revenue,
       CASE WHEN m.v IS NULL OR m.v = 0 THEN NULL
            ELSE ((20000 * (j.v * 100)::HUGEINT + (m.v * 100)::HUGEINT) // (2 * (m.v * 100)::HUGEINT)) / 10000.0
       END AS fanout
FROM j, m, a
"""

ROLLING_KPI_CARDS_SQL = """
WITH e AS (SELECT * FROM shop_events WHERE event_ts IS NOT NULL),
     o AS (SELECT DISTINCT order_id, order_ts, revenue FROM shop_orders WHERE order_ts IS NOT NULL),
     a AS (SELECT DISTINCT date_trunc('day', t) + INTERVAL 1 DAY AS as_of
           FROM (SELECT event_ts AS t FROM e UNION ALL SELECT order_ts FROM o)),
     ev AS (SELECT as_of, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
            FROM a LEFT JOIN e ON event_ts < as_of AND event_ts >= as_of - INTERVAL 30 DAY GROUP BY 1),
     od AS (SELECT as_of, count(order_id) AS orders, sum(revenue::DECIMAL(18,2))::DOUBLE AS revenue_usd
            FROM a LEFT JOIN o ON order_ts < as_of AND order_ts >= as_of - INTERVAL 30 DAY GROUP BY 1)
SELECT as_of, users, sessions, orders, revenue_usd,
       CASE WHEN sessions = 0 THEN NULL ELSE ((20000 * orders + sessions) // (2 * sessions)) / 10000.0 END AS orders_per_session
FROM ev JOIN od USING (as_of) ORDER BY as_of
"""

HOURLY_KPI_ANOMALIES_SQL = """
WITH e AS (SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AS hour, session_id AS id FROM shop_events WHERE event_ts IS NOT NULL),
     o AS (SELECT date_trunc('hour', order_ts AT TIME ZONE 'UTC') AS hour, order_id AS id FROM shop_orders WHERE order_ts IS NOT NULL),
     h AS (SELECT unnest(generate_series(least((SELECT min(hour) FROM e), (SELECT min(hour) FROM o)),
                                         greatest((SELECT max(hour) FROM e), (SELECT max(hour) FROM o)), INTERVAL 1 HOUR)) AS hour),
     v AS (SELECT 'sessions' AS kpi, h.hour, count(DISTINCT id) AS value FROM h LEFT JOIN e USING (hour) GROUP BY ALL
           UNION ALL SELECT 'orders', h.hour, count(DISTINCT id) FROM h LEFT JOIN o USING (hour) GROUP BY ALL),
     x AS (SELECT *, median(value) OVER (PARTITION BY kpi, dayofweek(hour), hour(hour)) AS expected FROM v),
     s AS (SELECT kpi, greatest(1.4826 * median(abs(value - expected)), 1.0) AS spread FROM x GROUP BY kpi)
SELECT kpi, hour, value, expected, (value - expected) / spread AS score, abs((value - expected) / spread) > 5 AS is_anomaly
FROM x JOIN s USING (kpi)
"""
