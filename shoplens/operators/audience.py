"""How many users any range of days reached, from small daily summaries instead of the events.

A summary holds one sketch of the day's users, one of those on mobile and one of those
on desktop. Sketches of several days merge into that of all their users, each counted
once, and two sketches intersect, which plain daily counts can't do. A sketch keeps at
most ``2 ** SKETCH_BITS`` hashes, however many users a day has; below that it is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import utc_date

SKETCH_BITS = 15  # errors of about 0.6 % of the range's users
DEVICES = ("mobile", "desktop")


def daily_audience(events: DataFrame) -> DataFrame:
    """One row per UTC day of event time: sketches of its ``users``, ``mobile`` and ``desktop`` users."""
    seen = events.where(F.col("event_ts").isNotNull()).select(
        utc_date("event_ts").alias("day"), "user_id", *[F.when(F.col("device") == F.lit(d), F.col("user_id")).alias(d) for d in DEVICES]
    )
    return seen.groupBy("day").agg(
        *[F.theta_sketch_agg(column, SKETCH_BITS).alias(name) for column, name in [("user_id", "users"), *zip(DEVICES, DEVICES)]]
    )


def audience_reach(summaries: DataFrame) -> DataFrame:
    """Users reached from any day of the ``summaries`` to any later one, in all, on mobile, on desktop and on both.

    Every day belongs to the ranges that began on it or before it, so each range
    grows out of the one that ends a day earlier.
    """
    days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    begun = summaries.withColumn("earlier", F.collect_list("day").over(days)).withColumn("from_day", F.explode("earlier"))
    ranges = Window.partitionBy("from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = begun.select(
        "from_day", F.col("day").alias("to_day"), *[F.theta_union_agg(name, SKETCH_BITS).over(ranges).alias(name) for name in ("users", *DEVICES)]
    )
    return merged.select(
        "from_day",
        "to_day",
        F.theta_sketch_estimate("users").alias("users"),
        *[F.theta_sketch_estimate(d).alias(f"{d}_users") for d in DEVICES],
        F.theta_sketch_estimate(F.theta_intersection(*DEVICES)).alias("both_users"),
    )


# Reference SQL (DuckDB) for the exact numbers, over views named after the tables.
AUDIENCE_REACH_SQL = """
WITH e AS (SELECT DISTINCT (event_ts AT TIME ZONE 'UTC')::DATE AS day, user_id, device FROM shop_events WHERE event_ts IS NOT NULL),
     d AS (SELECT DISTINCT day FROM e),
     r AS (SELECT a.day AS from_day, b.day AS to_day FROM d a JOIN d b ON a.day <= b.day),
     u AS (SELECT from_day, to_day, user_id, bool_or(device = 'mobile') IS TRUE AS m, bool_or(device = 'desktop') IS TRUE AS k
           FROM r JOIN e ON day BETWEEN from_day AND to_day GROUP BY ALL)
SELECT from_day, to_day, count(user_id) AS users, count(user_id) FILTER (m) AS mobile_users, count(user_id) FILTER (k) AS desktop_users,
       count(user_id) FILTER (m AND k) AS both_users FROM u GROUP BY ALL
"""
