"""Activity over time: daily and weekly active users, cohorts and repeat buying.

Users are reduced to distinct (user, day) or (user, week) pairs before any
user-level step, so a user with a huge share of the rows (such as a shared
monitoring account) contributes one row per period, not one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import monday_week, ratio, step_flag, utc_date
from shoplens.operators.common import distinct_orders
from shoplens.operators.numbering import number_within


def weekly_cohorts(activity: DataFrame, max_week_no: int = 2) -> DataFrame:
    """Retention grid from distinct (user_id, week) activity pairs.

    A user's cohort is their earliest week. For each cohort and week_no
    0..``max_week_no`` whose week is not after the latest week in the data:
    cohort_size, active_users (0 if none) and retention_rate.
    """
    first_week = F.min("week").over(Window.partitionBy("user_id"))
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    # One row per cohort: the rest works on as many rows as there are weeks.
    cohorts = (
        activity.select("user_id", "week")
        .distinct()
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week")
        .agg(F.max("week").alias("last"), *[F.count_if(week_no == n).alias(f"active_{n}") for n in range(max_week_no + 1)])
        .withColumn("latest", F.max("last").over(Window.partitionBy()))
    )
    grid = F.array(*[F.struct(F.lit(n).alias("week_no"), F.col(f"active_{n}").alias("active_users")) for n in range(max_week_no + 1)])
    return (
        cohorts.select("cohort_week", "latest", F.col("active_0").alias("cohort_size"), F.inline(grid))
        .where(F.date_add("cohort_week", F.col("week_no") * 7) <= F.col("latest"))
        .select("cohort_week", "week_no", "cohort_size", "active_users", ratio("active_users", "cohort_size").alias("retention_rate"))
        .orderBy("cohort_week", "week_no")
    )


def cohort_retention(events: DataFrame, max_week_no: int = 2) -> DataFrame:
    """Weekly cohort retention of users by their first week of activity (UTC, Monday weeks)."""
    activity = events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "user_id", monday_week(utc_date("event_ts")).alias("week")
    )
    return weekly_cohorts(activity, max_week_no)


def cohort_purchase_retention(orders: DataFrame, max_week_no: int = 2) -> DataFrame:
    """Weekly buyer retention by the week of each buyer's first order."""
    activity = orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "user_id", monday_week("order_date").alias("week")
    )
    return weekly_cohorts(activity, max_week_no)


def daily_active_users(events: DataFrame) -> DataFrame:
    """Active users per UTC day, split into new (first day) and returning users."""
    days = (
        events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("user_id", utc_date("event_ts").alias("day"))
        .distinct()
    )
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    return (
        days.join(first, "user_id")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count_if(F.col("day") == F.col("first_day")).alias("new_users"),
        )
        .withColumn("returning_users", F.col("active_users") - F.col("new_users"))
        .orderBy("day")
    )


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Distinct active and purchasing users per Monday-based UTC week."""
    weeks = (
        events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy(monday_week(utc_date("event_ts")).alias("week"), "user_id")
        .agg(F.max(step_flag("purchase")).alias("purchased"))
    )
    return (
        weeks.groupBy("week")
        .agg(F.count(F.lit(1)).alias("active_users"), F.sum("purchased").cast("long").alias("purchasing_users"))
        .orderBy("week")
    )


def hourly_event_profile(events: DataFrame) -> DataFrame:
    """Event rows per UTC hour of day and event type, with the type's share of that hour.

    The share is taken over the aggregated (hour, type) table, at most 24 hours
    times the number of type values, never over the raw rows.
    """
    counts = (
        events.where(F.col("event_ts").isNotNull())
        .groupBy(F.hour("event_ts").alias("hour"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    per_hour = Window.partitionBy("hour")
    return (
        counts.withColumn("share", ratio(F.col("events"), F.sum("events").over(per_hour)))
        .select(F.col("hour").cast("int").alias("hour"), "event_type", "events", "share")
        .orderBy("hour", F.asc_nulls_last("event_type"))
    )


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users and sessions per UTC day (HyperLogLog++).

    Small counts are estimated by linear counting and are practically exact.
    """
    return (
        events.where(F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("day"))
        .agg(
            F.approx_count_distinct("user_id", rsd).alias("active_users"),
            F.approx_count_distinct("session_id", rsd).alias("sessions"),
        )
        .orderBy("day")
    )


def purchase_frequency(orders: DataFrame) -> DataFrame:
    """How many buyers placed 1, 2, 3, ... distinct orders, with their share."""
    per_user = (
        distinct_orders(orders)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    # The share's denominator is summed over the aggregated table, whose rows
    # are the distinct order counts (a handful), not over the buyers again.
    everyone = Window.partitionBy()
    return (
        per_user.groupBy("order_count")
        .agg(F.count(F.lit(1)).alias("buyers"))
        .withColumn("share", ratio(F.col("buyers"), F.sum("buyers").over(everyone)))
        .orderBy("order_count")
    )


def days_between_orders(orders: DataFrame) -> DataFrame:
    """How many days pass between a buyer's consecutive orders.

    Each buyer's distinct orders are numbered in (order_ts, order_id) order
    with the range-partitioned numbering, so a buyer with a huge number of
    orders is not one task; consecutive orders are then paired by an equi-join
    on (user, number). One row per whole-day gap: pairs and buyers having it.
    """
    placed = (
        distinct_orders(orders)
        .where(F.col("user_id").isNotNull() & F.col("order_ts").isNotNull())
        .select("user_id", "order_id", "order_ts")
    )
    numbered = number_within(placed, ["user_id"], [F.asc("order_ts"), F.asc("order_id")], "n", start=0)
    later = numbered.select("user_id", (F.col("n") - 1).alias("n"), F.col("order_ts").alias("next_ts"))
    gaps = numbered.join(later, ["user_id", "n"]).select(
        "user_id",
        F.floor((F.unix_micros("next_ts") - F.unix_micros("order_ts")) / F.lit(86_400_000_000)).cast("long").alias("days"),
    )
    return (
        gaps.groupBy("days")
        .agg(F.count(F.lit(1)).alias("order_pairs"), F.count_distinct("user_id").alias("buyers"))
        .orderBy("days")
    )


def user_summary(events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user of either table: activity span, sessions, events, orders, revenue."""
    # Two hashed levels: (user, session) rows first, then per user, so the
    # distinct session count needs no expanded copy of every event row.
    per_session = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "session_id")
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    ev = per_session.groupBy("user_id").agg(
        F.min("first_ts").alias("first_seen"),
        F.max("last_ts").alias("last_seen"),
        F.count("session_id").alias("sessions"),
        F.sum("rows").alias("events"),
    )
    od = (
        distinct_orders(orders)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("revenue").cast("decimal(18,2)")).cast("double").alias("revenue_usd"),
        )
    )
    return ev.join(od, "user_id", "full").select(
        "user_id",
        "first_seen",
        "last_seen",
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        "revenue_usd",
    )


def time_to_next_order(orders: DataFrame) -> DataFrame:
    """After how many days buyers order again, with orders not followed yet counted as still waiting.

    For every wait that occurs: the orders that waited at least so long, those
    followed then, those still open, and the estimated share of orders not followed
    within so many days. Orders without a user or date are left out. A buyer's
    orders are first counted by day, so one with very many orders is no hot spot.
    """
    known = distinct_orders(orders).where(F.col("order_date").isNotNull())
    last = known.agg(F.max("order_date")).scalar()
    days = known.where(F.col("user_id").isNotNull()).groupBy("user_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    following = F.lead("order_date").over(Window.partitionBy("user_id").orderBy("order_date"))
    # All but the last order of a day are followed on that day.
    waits = F.array(
        F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("followed"), F.lit(0).cast("long").alias("still_open")),
        F.struct(
            F.datediff(F.coalesce("next", last), "order_date").alias("days"),
            F.when(F.col("next").isNotNull(), 1).otherwise(0).cast("long").alias("followed"),
            F.when(F.col("next").isNull(), 1).otherwise(0).cast("long").alias("still_open"),
        ),
    )
    counted = (
        days.withColumn("next", following)
        .select(F.inline(waits))
        .groupBy("days")
        .agg(F.sum("followed").alias("followed"), F.sum("still_open").alias("still_open"))
        .where("followed + still_open > 0")
    )
    # From here on there is one row per number of days.
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    longer = Window.orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    at_risk = counted.withColumn("at_risk", F.sum(F.col("followed") + F.col("still_open")).over(longer))
    share = F.product(1 - F.col("followed") / F.col("at_risk")).over(so_far)
    return at_risk.select("days", "at_risk", "followed", "still_open", share.alias("share_waiting")).orderBy("days")


# Reference SQL (DuckDB), over views named after the tables.
COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id,
                  date_trunc('week', (event_ts AT TIME ZONE 'UTC')::DATE)::DATE AS week
           FROM shop_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
     c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
     sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week),
     g AS (SELECT cohort_week, w.week_no, cohort_size FROM sz, (VALUES (0), (1), (2)) w(week_no)
           WHERE cohort_week + 7 * w.week_no <= (SELECT max(week) FROM a)),
     act AS (SELECT c.cohort_week, (date_diff('day', c.cohort_week, a.week) // 7) AS week_no, count(*) AS n
             FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_week, g.week_no::INTEGER AS week_no, g.cohort_size, coalesce(act.n, 0) AS active_users,
       ((20000 * coalesce(act.n, 0) + g.cohort_size) // (2 * g.cohort_size)) / 10000.0 AS retention_rate
FROM g LEFT JOIN act ON g.cohort_week = act.cohort_week AND g.week_no = act.week_no
ORDER BY 1, 2
"""

COHORT_PURCHASE_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('week', order_date)::DATE AS week
           FROM shop_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
     c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
     sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week),
     g AS (SELECT cohort_week, w.week_no, cohort_size FROM sz, (VALUES (0), (1), (2)) w(week_no)
           WHERE cohort_week + 7 * w.week_no <= (SELECT max(week) FROM a)),
     act AS (SELECT c.cohort_week, (date_diff('day', c.cohort_week, a.week) // 7) AS week_no, count(*) AS n
             FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_week, g.week_no::INTEGER AS week_no, g.cohort_size, coalesce(act.n, 0) AS active_users,
       ((20000 * coalesce(act.n, 0) + g.cohort_size) // (2 * g.cohort_size)) / 10000.0 AS retention_rate
FROM g LEFT JOIN act ON g.cohort_week = act.cohort_week AND g.week_no = act.week_no
ORDER BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = """
WITH d AS (SELECT DISTINCT user_id, (event_ts AT TIME ZONE 'UTC')::DATE AS day
           FROM shop_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
     f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id)
SELECT day, count(*) AS active_users, count(*) FILTER (WHERE day = first_day) AS new_users,
       count(*) - count(*) FILTER (WHERE day = first_day) AS returning_users
FROM d JOIN f USING (user_id) GROUP BY day ORDER BY day
"""

WEEKLY_ACTIVE_USERS_SQL = """
SELECT date_trunc('week', (event_ts AT TIME ZONE 'UTC')::DATE)::DATE AS week,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS purchasing_users
FROM shop_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

PURCHASE_FREQUENCY_SQL = """
WITH u AS (SELECT user_id, count(DISTINCT order_id) AS n FROM shop_orders WHERE user_id IS NOT NULL GROUP BY 1),
     g AS (SELECT n AS order_count, count(*) AS buyers FROM u GROUP BY 1)
SELECT order_count, buyers,
       ((20000 * buyers + (SELECT count(*) FROM u)) // (2 * (SELECT count(*) FROM u))) / 10000.0 AS share
FROM g ORDER BY order_count
"""

USER_SUMMARY_SQL = """
WITH e AS (SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
                  count(DISTINCT session_id) AS sessions, count(*) AS events
           FROM shop_events WHERE user_id IS NOT NULL GROUP BY 1),
     d AS (SELECT DISTINCT order_id, user_id, revenue FROM shop_orders WHERE user_id IS NOT NULL),
     o AS (SELECT user_id, count(*) AS orders, sum(revenue::DECIMAL(18,2))::DOUBLE AS revenue_usd FROM d GROUP BY 1)
SELECT coalesce(e.user_id, o.user_id) AS user_id, first_seen, last_seen, coalesce(sessions, 0) AS sessions,
       coalesce(events, 0) AS events, coalesce(orders, 0) AS orders, revenue_usd
FROM e FULL OUTER JOIN o ON e.user_id = o.user_id
"""

HOURLY_EVENT_PROFILE_SQL = """
WITH c AS (SELECT hour(event_ts AT TIME ZONE 'UTC') AS hour, event_type, count(*) AS events
           FROM shop_events WHERE event_ts IS NOT NULL GROUP BY 1, 2),
     t AS (SELECT *, sum(events) OVER (PARTITION BY hour) AS total FROM c)
SELECT hour::INTEGER AS hour, event_type, events, ((20000 * events + total) // (2 * total)) / 10000.0 AS share
FROM t ORDER BY hour, event_type NULLS LAST
"""

DAYS_BETWEEN_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT order_id, user_id, order_ts FROM shop_orders
           WHERE user_id IS NOT NULL AND order_ts IS NOT NULL),
     l AS (SELECT user_id, order_ts,
                  lead(order_ts) OVER (PARTITION BY user_id ORDER BY order_ts, order_id) AS next_ts FROM d)
SELECT floor((epoch_us(next_ts) - epoch_us(order_ts)) / 86400000000)::BIGINT AS days,
       count(*) AS order_pairs, count(DISTINCT user_id) AS buyers
FROM l WHERE next_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TIME_TO_NEXT_ORDER_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, order_date FROM shop_orders WHERE order_id IS NOT NULL),
     w AS (SELECT order_date, lead(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS next FROM o WHERE user_id IS NOT NULL),
     d AS (SELECT (coalesce(next, (SELECT max(order_date) FROM o)) - order_date)::INTEGER AS days, count(next) AS followed,
                  count(*) - count(next) AS still_open FROM w GROUP BY 1),
     r AS (SELECT *, sum(followed + still_open) OVER (ORDER BY days DESC)::BIGINT AS at_risk FROM d)
SELECT days, at_risk, followed, still_open,
       (SELECT product(1 - b.followed / b.at_risk) FROM r b WHERE b.days <= r.days) AS share_waiting
FROM r ORDER BY days
"""
