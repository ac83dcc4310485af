"""The lake's five SQL reports and the dashboard's funnel and product sheets.

* ``daily_revenue``          orders and revenue per order date
* ``session_funnel``         sessions reaching each step, by presence
* ``conversion_by``          purchasing sessions per session dimension
* ``top_products_by_revenue`` top-k products by order revenue
* ``event_funnel``           event rows per key step (the dashboard funnel)
* ``funnel_dropoff``         sessions lost between adjacent steps
* ``top_products_by_purchases`` top-k product names by purchase events

Sessions are groups of ``session_id`` and all rows with a NULL session id form
one group, as a SQL GROUP BY does. Event types compare exactly: case and
blanks matter. Top-k reports keep ``orderBy`` next to ``limit`` so Spark plans
a bounded top-k instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import money, ratio
from shoplens.functions import step_flag
from shoplens.operators.common import per_session, session_step_flags, step_flags
from shoplens.schemas import FUNNEL_STEPS, STEP_COUNTS, STEP_FLAGS


def _revenue_per_order(orders: DataFrame, *keys: str) -> DataFrame:
    """Revenue per (keys, order_id) with every row added, repeated rows included.

    Counting orders as the non-NULL ids of this table gives the distinct count
    without a separate distinct aggregation beside the sum.
    """
    return orders.groupBy(*keys, "order_id").agg(F.sum(money("revenue")).alias("amount"))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Per order_date, ascending with NULL last: distinct orders and revenue.

    As in the SQL report, a repeated order row counts once in ``orders`` but
    adds its revenue again; currency is ignored.
    """
    per_order = _revenue_per_order(orders, "order_date")
    return (
        per_order.groupBy("order_date")
        .agg(F.count("order_id").alias("orders"), F.sum("amount").cast("double").alias("revenue_usd"))
        .orderBy(F.asc_nulls_last("order_date"))
    )


def session_steps(events: DataFrame) -> DataFrame:
    """Per session (NULL session ids form one session): 0/1 flag per funnel step."""
    return events.groupBy("session_id").agg(*step_flags())


def session_funnel(events: DataFrame) -> DataFrame:
    """Sessions in total and sessions having each key step, by presence only."""
    steps = session_steps(events)
    return steps.agg(
        F.count(F.lit(1)).alias("sessions_total"),
        *[F.sum(flag).cast("long").alias(count) for flag, count in zip(STEP_FLAGS, STEP_COUNTS)],
    )


def session_attribute(events: DataFrame, dim: str) -> DataFrame:
    """Per session: its greatest non-NULL ``dim`` value (binary order) and purchase flag."""
    return per_session(events, [dim], {"purchased": step_flag("purchase")})


def conversion_by(events: DataFrame, dim: str) -> DataFrame:
    """Share of sessions with a purchase per session ``dim``.

    A session's ``dim`` is its greatest value (so 'tablet' beats 'mobile'
    beats 'desktop' for devices), NULL if it has none. Ordered by rate
    descending, then ``dim`` ascending with NULL last.
    """
    sessions = session_attribute(events, dim)
    return (
        sessions.groupBy(dim)
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("purchased").cast("long").alias("purchases"))
        .withColumn("conversion_rate", ratio("purchases", "sessions"))
        .orderBy(F.desc("conversion_rate"), F.asc_nulls_last(dim))
    )


def conversion_by_device(events: DataFrame) -> DataFrame:
    """The SQL report's conversion per session device."""
    return conversion_by(events, "device")


def conversion_by_country(events: DataFrame) -> DataFrame:
    """Conversion per session country (greatest country of the session)."""
    return conversion_by(events, "country")


def conversion_by_traffic_source(events: DataFrame) -> DataFrame:
    """Conversion per session traffic source, values as stored."""
    return conversion_by(events, "traffic_source")


def funnel_by(events: DataFrame, dim: str = "device") -> DataFrame:
    """The session funnel split by the session's greatest ``dim`` value."""
    sessions = per_session(events, [dim], session_step_flags())
    return sessions.groupBy(dim).agg(
        F.count(F.lit(1)).alias("sessions_total"),
        *[F.sum(flag).cast("long").alias(count) for flag, count in zip(STEP_FLAGS, STEP_COUNTS)],
    ).orderBy(F.asc_nulls_last(dim))


def funnel_by_entry_source(events: DataFrame) -> DataFrame:
    """The session funnel split by first-touch traffic source.

    A session's entry source is the traffic_source of its earliest event having
    a time and a source (ties: the smallest source), NULL if none; NULL session
    ids form one session. Shows which channels bring sessions that go deep.
    """
    timed = events.where(F.col("event_ts").isNotNull() & F.col("traffic_source").isNotNull())
    firsts = timed.groupBy("session_id", "traffic_source").agg(F.min("event_ts").alias("first_ts"))
    entry = firsts.groupBy("session_id").agg(
        F.min(F.struct("first_ts", "traffic_source"))["traffic_source"].alias("entry_source")
    )
    steps = events.groupBy("session_id").agg(*step_flags())
    sessions = steps.join(entry, steps["session_id"].eqNullSafe(entry["session_id"]), "left").drop(entry["session_id"])
    return (
        sessions.groupBy("entry_source")
        .agg(
            F.count(F.lit(1)).alias("sessions_total"),
            *[F.sum(flag).cast("long").alias(count) for flag, count in zip(STEP_FLAGS, STEP_COUNTS)],
        )
        .withColumn("view_to_purchase", ratio("sessions_purchased", "sessions_viewed"))
        .orderBy(F.asc_nulls_last("entry_source"))
    )


def top_products_by_revenue(orders: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` (product_id, product_name) groups with the highest revenue.

    Ties are broken by product_id, then product_name, NULLs last; NULL
    revenue ranks lowest.
    """
    per_order = _revenue_per_order(orders, "product_id", "product_name")
    return (
        per_order.groupBy("product_id", "product_name")
        .agg(F.count("order_id").alias("orders"), F.sum("amount").cast("double").alias("revenue_usd"))
        .orderBy(
            F.desc_nulls_last("revenue_usd"),
            F.asc_nulls_last("product_id"),
            F.asc_nulls_last("product_name"),
        )
        .limit(n)
    )


def event_funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Event rows per key step (step_no from 1); a step never seen shows 0.

    One pass over the events with a conditional count per step, then the
    single row is turned into one row per step.
    """
    counts = events.agg(
        *[F.count_if(F.col("event_type") == F.lit(step)).alias(f"n{i}") for i, step in enumerate(steps, 1)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("step_no"),
                F.lit(step).alias("event_type"),
                F.col(f"n{i}").cast("long").alias("events"),
            )
            for i, step in enumerate(steps, 1)
        ]
    )
    return counts.select(F.inline(rows))


def funnel_dropoff(events: DataFrame) -> DataFrame:
    """Sessions lost between adjacent funnel steps, from the session funnel counts.

    ``dropped`` is negative when more sessions reach a later step than the one
    before it (steps are counted by presence, not order).
    """
    funnel = session_funnel(events)
    pairs = F.array(
        *[
            F.struct(
                F.lit(FUNNEL_STEPS[i]).alias("from_step"),
                F.lit(FUNNEL_STEPS[i + 1]).alias("to_step"),
                F.col(STEP_COUNTS[i]).alias("sessions_from"),
                F.col(STEP_COUNTS[i + 1]).alias("sessions_to"),
            )
            for i in range(len(FUNNEL_STEPS) - 1)
        ]
    )
    return (
        funnel.select(F.inline(pairs))
        .withColumn("sessions_from", F.coalesce("sessions_from", F.lit(0)).cast("long"))
        .withColumn("sessions_to", F.coalesce("sessions_to", F.lit(0)).cast("long"))
        .withColumn("dropped", F.col("sessions_from") - F.col("sessions_to"))
        .withColumn("dropoff_rate", ratio("dropped", "sessions_from"))
    )


def top_products_by_purchases(events: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` product names with the most purchase event rows, ties by name."""
    return (
        events.where(F.col("event_type") == F.lit("purchase"))
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("purchases"))
        .orderBy(F.desc("purchases"), F.asc_nulls_last("product_name"))
        .limit(n)
    )


# Reference SQL (DuckDB) for these reports, over views named after the tables.
DAILY_REVENUE_SQL = """
SELECT order_date, count(DISTINCT order_id) AS orders,
       round(sum(revenue::DECIMAL(18,2)), 2)::DOUBLE AS revenue_usd
FROM shop_orders GROUP BY order_date ORDER BY order_date NULLS LAST
"""

SESSION_STEPS_SQL = """
SELECT session_id,
       max(CASE WHEN event_type = 'product_view' THEN 1 ELSE 0 END)::INTEGER AS did_view,
       max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END)::INTEGER AS did_cart,
       max(CASE WHEN event_type = 'checkout' THEN 1 ELSE 0 END)::INTEGER AS did_checkout,
       max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END)::INTEGER AS did_purchase
FROM shop_events GROUP BY session_id
"""

SESSION_FUNNEL_SQL = f"""
WITH s AS ({SESSION_STEPS_SQL})
SELECT count(*) AS sessions_total, sum(did_view)::BIGINT AS sessions_viewed,
       sum(did_cart)::BIGINT AS sessions_carted, sum(did_checkout)::BIGINT AS sessions_checkout,
       sum(did_purchase)::BIGINT AS sessions_purchased
FROM s
"""


def conversion_by_sql(dim: str) -> str:
    """Reference SQL (DuckDB) of ``conversion_by`` for one dimension column."""
    return f"""
WITH s AS (SELECT session_id, max({dim}) AS {dim},
                  max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchased
           FROM shop_events GROUP BY session_id),
     g AS (SELECT {dim}, count(*) AS sessions, sum(purchased)::BIGINT AS purchases FROM s GROUP BY {dim})
SELECT {dim}, sessions, purchases,
       ((20000 * purchases + sessions) // (2 * sessions)) / 10000.0 AS conversion_rate
FROM g ORDER BY conversion_rate DESC, {dim} NULLS LAST
"""


CONVERSION_BY_DEVICE_SQL = conversion_by_sql("device")
CONVERSION_BY_COUNTRY_SQL = conversion_by_sql("country")
CONVERSION_BY_TRAFFIC_SOURCE_SQL = conversion_by_sql("traffic_source")

FUNNEL_BY_DEVICE_SQL = """
WITH s AS (SELECT session_id, max(device) AS device,
                  max(CASE WHEN event_type = 'product_view' THEN 1 ELSE 0 END) AS v,
                  max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
                  max(CASE WHEN event_type = 'checkout' THEN 1 ELSE 0 END) AS k,
                  max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
           FROM shop_events GROUP BY session_id)
SELECT device, count(*) AS sessions_total, sum(v)::BIGINT AS sessions_viewed, sum(c)::BIGINT AS sessions_carted,
       sum(k)::BIGINT AS sessions_checkout, sum(p)::BIGINT AS sessions_purchased
FROM s GROUP BY device ORDER BY device NULLS LAST
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT product_id, product_name, count(DISTINCT order_id) AS orders,
       round(sum(revenue::DECIMAL(18,2)), 2)::DOUBLE AS revenue_usd
FROM shop_orders GROUP BY product_id, product_name
ORDER BY revenue_usd DESC NULLS LAST, product_id NULLS LAST, product_name NULLS LAST
LIMIT 15
"""

EVENT_FUNNEL_SQL = """
WITH steps(step_no, event_type) AS (
  VALUES (1, 'product_view'), (2, 'add_to_cart'), (3, 'checkout'), (4, 'purchase'))
SELECT s.step_no::INTEGER AS step_no, s.event_type,
       (SELECT count(*) FROM shop_events e WHERE e.event_type = s.event_type) AS events
FROM steps s ORDER BY step_no
"""

FUNNEL_DROPOFF_SQL = f"""
WITH f AS ({SESSION_FUNNEL_SQL}),
     p AS (SELECT 'product_view' AS from_step, 'add_to_cart' AS to_step,
                  sessions_viewed AS a, sessions_carted AS b FROM f
           UNION ALL SELECT 'add_to_cart', 'checkout', sessions_carted, sessions_checkout FROM f
           UNION ALL SELECT 'checkout', 'purchase', sessions_checkout, sessions_purchased FROM f)
SELECT from_step, to_step, coalesce(a, 0)::BIGINT AS sessions_from, coalesce(b, 0)::BIGINT AS sessions_to,
       (coalesce(a, 0) - coalesce(b, 0))::BIGINT AS dropped,
       CASE WHEN coalesce(a, 0) = 0 THEN NULL
            ELSE sign(a - b) * ((20000 * abs(a - b) + a) // (2 * a)) / 10000.0 END AS dropoff_rate
FROM p
"""

TOP_PRODUCTS_BY_PURCHASES_SQL = """
SELECT product_name, count(*) AS purchases
FROM shop_events WHERE event_type = 'purchase'
GROUP BY product_name ORDER BY purchases DESC, product_name NULLS LAST LIMIT 15
"""

FUNNEL_BY_ENTRY_SOURCE_SQL = """
WITH f AS (SELECT session_id, min(event_ts) AS first_ts, traffic_source FROM shop_events
           WHERE event_ts IS NOT NULL AND traffic_source IS NOT NULL GROUP BY session_id, traffic_source),
     e AS (SELECT session_id, arg_min(traffic_source, (first_ts, traffic_source)) AS entry_source
           FROM f GROUP BY session_id),
     s AS (SELECT session_id,
                  max(CASE WHEN event_type = 'product_view' THEN 1 ELSE 0 END) AS v,
                  max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
                  max(CASE WHEN event_type = 'checkout' THEN 1 ELSE 0 END) AS k,
                  max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
           FROM shop_events GROUP BY session_id),
     g AS (SELECT e.entry_source, count(*) AS sessions_total, sum(v)::BIGINT AS sessions_viewed,
                  sum(c)::BIGINT AS sessions_carted, sum(k)::BIGINT AS sessions_checkout,
                  sum(p)::BIGINT AS sessions_purchased
           FROM s LEFT JOIN e ON s.session_id IS NOT DISTINCT FROM e.session_id GROUP BY 1)
SELECT *, CASE WHEN sessions_viewed = 0 THEN NULL
               ELSE ((20000 * sessions_purchased + sessions_viewed) // (2 * sessions_viewed)) / 10000.0 END
          AS view_to_purchase
FROM g ORDER BY entry_source NULLS LAST
"""
