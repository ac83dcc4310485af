"""Order-side reports: weekly and daily sales, average order value, attribution.

Every report here counts each order once: re-exported copies of an order share
its ``order_id`` and are identical, so orders are reduced to one row per id
before anything is added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import money, money_sum, monday_week, round_half_away
from shoplens.operators.common import distinct_orders, left_join_non_null, per_session
from shoplens.operators.numbering import number_within


def weekly_revenue(orders: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per Monday-based week of the order date."""
    # Two hashed levels, (week, buyer) then week, instead of a distinct count
    # beside the sums.
    per_buyer = (
        distinct_orders(orders)
        .groupBy(monday_week("order_date").alias("week"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(money("revenue")).alias("amount"))
    )
    return (
        per_buyer.groupBy("week")
        .agg(
            F.sum("n").cast("long").alias("orders"),
            F.count("user_id").alias("buyers"),
            F.sum("amount").cast("double").alias("revenue_usd"),
        )
        .orderBy(F.asc_nulls_last("week"))
    )


def average_order_value_daily(orders: DataFrame) -> DataFrame:
    """Per order date: orders, average revenue per order (2 dp) and units per order (4 dp).

    Averages skip NULL values and are rounded half away from zero exactly,
    from the revenue in whole cents.
    """
    return (
        distinct_orders(orders)
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            (F.sum(money("revenue")) * 100).alias("cents"),
            F.count("revenue").alias("priced"),
            F.sum("quantity").alias("units"),
            F.count("quantity").alias("counted"),
        )
        .select(
            "order_date",
            "orders",
            (round_half_away("cents", "priced", 0) / 100).alias("avg_order_value"),
            round_half_away("units", "counted", 4).alias("avg_units"),
        )
        .orderBy(F.asc_nulls_last("order_date"))
    )


def buyer_segments(orders: DataFrame, scores: int = 5) -> DataFrame:
    """Per buyer: last order, orders and revenue, each scored from 1 to ``scores`` among all buyers.

    A score is one more than the share of buyers with a strictly lower value,
    cut into ``scores`` equal parts, so equal values score alike. It depends on
    the values at a few positions of the sorted buyers only, which are looked up
    by the range-partitioned numbering and compared with as constants.
    """
    buyers = (
        distinct_orders(orders)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("order_ts").alias("last_order_ts"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum(money("revenue")), F.lit(0)).cast("double").alias("revenue_usd"),
        )
    )
    count = buyers.count()
    edges = [-(-count * k // scores) for k in range(1, scores)]
    measures = {"last_order_ts": "recency_score", "orders": "frequency_score", "revenue_usd": "monetary_score"}
    scored = {}
    for measure, name in measures.items():
        numbered = number_within(buyers.select(measure), [], [F.asc_nulls_first(measure)], "n", start=1)
        found = dict(numbered.where(F.col("n").isin(edges)).select("n", measure).collect())
        # NULL, as for a buyer without any order time, counts as the lowest value.
        value = F.col(measure)
        above = [value.isNotNull() if found[edge] is None else F.coalesce(value > F.lit(found[edge]), F.lit(False)) for edge in edges if edge in found]
        scored[name] = sum((higher.cast("int") for higher in above), F.lit(1))
    return buyers.withColumns(scored)


def product_daily_sales(orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per (order date, product id); names are not used."""
    return (
        distinct_orders(orders)
        .groupBy("order_date", "product_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
            money_sum("revenue").alias("revenue_usd"),
        )
        .orderBy(F.asc_nulls_last("order_date"), F.asc_nulls_last("product_id"))
    )


def _revenue_by_session_attribute(attribute: DataFrame, orders: DataFrame, name: str) -> DataFrame:
    attributed = left_join_non_null(distinct_orders(orders), attribute, ["session_id"])
    return attributed.groupBy(name).agg(
        F.count(F.lit(1)).alias("orders"), money_sum("revenue").alias("revenue_usd")
    )


def revenue_by_country(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue per market, each order taking its session's greatest country."""
    country = per_session(events.where(F.col("session_id").isNotNull()), ["country"], {})
    return _revenue_by_session_attribute(country, orders, "country").orderBy(
        F.desc_nulls_last("revenue_usd"), F.asc_nulls_last("country")
    )


def revenue_by_entry_source(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue per first-touch traffic source of the order's session.

    The entry source is the traffic_source of the session's earliest event that
    has both a time and a source (ties: the smallest source).
    """
    timed = events.where(
        F.col("session_id").isNotNull() & F.col("event_ts").isNotNull() & F.col("traffic_source").isNotNull()
    )
    # Earliest time per (session, source) by hashing, then the first source per session.
    firsts = timed.groupBy("session_id", "traffic_source").agg(F.min("event_ts").alias("first_ts"))
    entry = firsts.groupBy("session_id").agg(
        F.min(F.struct("first_ts", "traffic_source"))["traffic_source"].alias("entry_source")
    )
    return _revenue_by_session_attribute(entry, orders, "entry_source").orderBy(
        F.desc_nulls_last("revenue_usd"), F.asc_nulls_last("entry_source")
    )


def order_revenue_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of order revenue (one value per order).

    ``percentile_approx`` returns actual values whose rank error is at most
    ``n / accuracy``, well inside 1% of the number of orders.
    """
    values = distinct_orders(orders).where(F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return values.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# Reference SQL (DuckDB), over views named after the tables.
WEEKLY_REVENUE_SQL = """
WITH d AS (SELECT DISTINCT order_id, order_date, user_id, revenue FROM shop_orders)
SELECT date_trunc('week', order_date)::DATE AS week, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       sum(revenue::DECIMAL(18,2))::DOUBLE AS revenue_usd
FROM d GROUP BY 1 ORDER BY 1 NULLS LAST
"""

AVERAGE_ORDER_VALUE_DAILY_SQL = """
WITH d AS (SELECT DISTINCT order_id, order_date, revenue, quantity FROM shop_orders),
     g AS (SELECT order_date, count(*) AS orders, (sum(revenue::DECIMAL(18,2)) * 100)::HUGEINT AS cents,
                  count(revenue) AS priced, sum(quantity) AS units, count(quantity) AS counted
           FROM d GROUP BY 1)
SELECT order_date, orders,
       CASE WHEN priced = 0 THEN NULL ELSE ((2 * cents + priced) // (2 * priced)) / 100.0 END AS avg_order_value,
       CASE WHEN counted = 0 THEN NULL ELSE ((20000 * units + counted) // (2 * counted)) / 10000.0 END AS avg_units
FROM g ORDER BY order_date NULLS LAST
"""

PRODUCT_DAILY_SALES_SQL = """
WITH d AS (SELECT DISTINCT order_id, order_date, product_id, quantity, revenue FROM shop_orders)
SELECT order_date, product_id, count(*) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units,
       sum(revenue::DECIMAL(18,2))::DOUBLE AS revenue_usd
FROM d GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

REVENUE_BY_COUNTRY_SQL = """
WITH s AS (SELECT session_id, max(country) AS country FROM shop_events WHERE session_id IS NOT NULL GROUP BY 1),
     d AS (SELECT DISTINCT order_id, session_id, revenue FROM shop_orders)
SELECT s.country, count(*) AS orders, sum(d.revenue::DECIMAL(18,2))::DOUBLE AS revenue_usd
FROM d LEFT JOIN s ON d.session_id = s.session_id
GROUP BY 1 ORDER BY revenue_usd DESC NULLS LAST, country NULLS LAST
"""

REVENUE_BY_ENTRY_SOURCE_SQL = """
WITH s AS (SELECT session_id,
                  arg_min(traffic_source, (event_ts, traffic_source))
                    FILTER (WHERE event_ts IS NOT NULL AND traffic_source IS NOT NULL) AS entry_source
           FROM shop_events WHERE session_id IS NOT NULL GROUP BY 1),
     d AS (SELECT DISTINCT order_id, session_id, revenue FROM shop_orders)
SELECT s.entry_source, count(*) AS orders, sum(d.revenue::DECIMAL(18,2))::DOUBLE AS revenue_usd
FROM d LEFT JOIN s ON d.session_id = s.session_id
GROUP BY 1 ORDER BY revenue_usd DESC NULLS LAST, entry_source NULLS LAST
"""

BUYER_SEGMENTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, order_ts, revenue FROM shop_orders WHERE user_id IS NOT NULL),
     b AS (SELECT user_id, max(order_ts) AS last_order_ts, count(*) AS orders,
                  coalesce(sum(revenue::DECIMAL(18,2)), 0)::DOUBLE AS revenue_usd FROM o GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order_ts) - 1) // (SELECT count(*) FROM b))::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // (SELECT count(*) FROM b))::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue_usd) - 1) // (SELECT count(*) FROM b))::INTEGER AS monetary_score
FROM b
"""
