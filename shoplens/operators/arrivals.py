"""How late rows reach the lake, and how reports grow until they have."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money, ratio, utc_date
from shoplens.operators.common import distinct_orders


def late_event_profile(arrivals: DataFrame) -> DataFrame:
    """Arrivals per source and whole hours of delay, and how many came later still.

    ``later_arrivals`` are those that a watermark one hour longer than the row's
    delay risks losing. Delays below zero, from clocks that differ, count as 0.
    """
    hours = F.floor((F.unix_micros("arrived_at") - F.unix_micros("occurred_at")) / F.lit(3_600_000_000))
    counted = (
        arrivals.where(F.col("occurred_at").isNotNull())
        .groupBy("source", F.greatest(hours, F.lit(0)).cast("long").alias("hours_late"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    # From here on there is one row per source and hour.
    source = Window.partitionBy("source")
    later = source.orderBy(F.desc("hours_late")).rowsBetween(Window.unboundedPreceding, -1)
    every = F.sum("arrivals").over(source)
    return (
        counted.withColumns({"later_arrivals": F.coalesce(F.sum("arrivals").over(later), F.lit(0)), "_all": every})
        .withColumn("share_in_time", ratio(F.col("_all") - F.col("later_arrivals"), "_all"))
        .drop("_all")
        .orderBy("source", "hours_late")
    )


def daily_revenue_restatements(orders: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per order date and day of arrival: the new orders, and orders and revenue as known that day."""
    known = (
        arrivals.where((F.col("source") == F.lit("orders")) & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(utc_date(F.min("arrived_at")).alias("known_on"))
    )
    grown = (
        distinct_orders(orders)
        .join(known, "order_id")
        .groupBy("order_date", "known_on")
        .agg(F.count(F.lit(1)).alias("new_orders"), F.sum(money("revenue")).alias("amount"))
    )
    day = Window.partitionBy("order_date").orderBy("known_on")
    return grown.select(
        "order_date",
        "known_on",
        "new_orders",
        F.sum("new_orders").over(day).alias("orders"),
        F.sum("amount").over(day).cast("double").alias("revenue_usd"),
        F.lead("known_on").over(day).isNull().alias("is_latest"),
    ).orderBy("order_date", "known_on")


# Reference SQL (DuckDB), over views named after the tables.
LATE_EVENT_PROFILE_SQL = """
WITH g AS (SELECT source, greatest(floor((epoch_us(arrived_at) - epoch_us(occurred_at)) / 3600000000), 0)::BIGINT AS hours_late,
                  count(*) AS arrivals
           FROM shop_arrivals WHERE occurred_at IS NOT NULL GROUP BY 1, 2),
     t AS (SELECT a.source, a.hours_late, a.arrivals,
                  coalesce((SELECT sum(b.arrivals) FROM g b WHERE b.source = a.source AND b.hours_late > a.hours_late), 0)::BIGINT AS later,
                  (SELECT sum(b.arrivals) FROM g b WHERE b.source = a.source)::BIGINT AS n FROM g a)
SELECT source, hours_late, arrivals, later AS later_arrivals, ((20000 * (n - later) + n) // (2 * n)) / 10000.0 AS share_in_time
FROM t ORDER BY source, hours_late
"""

DAILY_REVENUE_RESTATEMENTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, revenue FROM shop_orders),
     k AS (SELECT order_id, min(arrived_at)::DATE AS known_on FROM shop_arrivals WHERE source = 'orders' GROUP BY 1),
     j AS (SELECT * FROM o JOIN k USING (order_id)),
     d AS (SELECT order_date, known_on, count(*) AS new_orders FROM j GROUP BY 1, 2)
SELECT order_date, known_on, new_orders,
       (SELECT count(*) FROM j WHERE j.order_date = d.order_date AND j.known_on <= d.known_on) AS orders,
       (SELECT sum(revenue::DECIMAL(18,2))::DOUBLE FROM j WHERE j.order_date = d.order_date AND j.known_on <= d.known_on) AS revenue_usd,
       known_on = (SELECT max(known_on) FROM j WHERE j.order_date = d.order_date) AS is_latest
FROM d ORDER BY order_date, known_on
"""
