"""Reports on products: which are viewed together, and what they were called when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import ratio

SLICE_PRODUCTS = 1_000


def related_products(events: DataFrame, top: int = 10, slice_products: int = SLICE_PRODUCTS) -> DataFrame:
    """For each product, the ``top`` other products that most of its viewers also viewed.

    Every viewer counts once per pair of products. A user who viewed very many
    products is cut into slices of ``slice_products``: a task pairs one slice with
    all the user's products, so no task gets all pairs of such a user. Ties go to
    the smaller product id.
    """
    viewed = F.col("event_type") == F.lit("product_view")
    views = events.where(viewed & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).select("user_id", "product_id").distinct()
    # Users of one product pair with nothing.
    sizes = views.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    sliced = views.join(sizes.select("user_id", F.ceil(F.col("_n") / slice_products).cast("int").alias("_slices")), "user_id")
    own = sliced.select("user_id", "product_id", F.pmod(F.xxhash64("product_id"), "_slices").cast("int").alias("_slice"))
    others = sliced.select("user_id", F.col("product_id").alias("other"), F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"))
    pairs = own.join(others, ["user_id", "_slice"]).where("product_id < other").groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("shared_viewers"))
    both_ways = F.array(F.struct("product_id", F.col("other").alias("related_product_id")), F.struct(F.col("other").alias("product_id"), F.col("product_id").alias("related_product_id")))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("shared_viewers"), "related_product_id"))
    best = pairs.select("shared_viewers", F.inline(both_ways)).withColumn("rank", rank).where(F.col("rank") <= top)
    viewers = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("viewers"))
    return best.join(viewers, "product_id").select(
        "product_id", "rank", "related_product_id", "shared_viewers", "viewers", ratio("shared_viewers", "viewers").alias("share")
    )


def product_name_history(events: DataFrame) -> DataFrame:
    """Each product's names in order of time, with when each was in use and how many rows carry it.

    A name that returns after another one starts a new period. Rows are first
    joined to runs of one name within an hour, then the few runs of a product to
    periods, so that a product with very many rows is spread over tasks.
    """
    named = events.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull() & F.col("event_ts").isNotNull())
    # Rows of one product, time and name are neighbours.
    points = (
        named.groupBy("product_id", "product_name", "event_ts").agg(F.count(F.lit(1)).alias("n"))
        .select("product_id", F.date_trunc("hour", "event_ts").alias("hour"), "event_ts", "product_name", "n")
    )

    def runs(rows: DataFrame, *group: str) -> DataFrame:
        """Neighbouring rows of one name as one row."""
        order = Window.partitionBy(*group).orderBy("event_ts", "product_name")
        starts = F.when(F.lag("product_name").over(order) == F.col("product_name"), 0).otherwise(1)
        numbered = rows.withColumn("_new", starts).withColumn("run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(*group, "run", "product_name").agg(F.min("event_ts").alias("event_ts"), F.sum("n").alias("n"))

    # Of two runs that begin at one time, the one with the smaller name comes first, as its rows do.
    periods = runs(runs(points, "product_id", "hour").drop("run", "hour"), "product_id")
    following = Window.partitionBy("product_id").orderBy("run")
    return periods.select(
        "product_id",
        F.col("run").cast("int").alias("period_no"),
        "product_name",
        F.col("event_ts").alias("valid_from"),
        F.lead("event_ts").over(following).alias("valid_to"),
        F.col("n").alias("events"),
    )


# Reference SQL (DuckDB), over views named after the tables.
RELATED_PRODUCTS_SQL = """
WITH v AS (SELECT DISTINCT user_id, product_id FROM shop_events
           WHERE event_type = 'product_view' AND user_id IS NOT NULL AND product_id IS NOT NULL),
     n AS (SELECT product_id, count(*) AS viewers FROM v GROUP BY product_id),
     p AS (SELECT a.product_id, b.product_id AS related_product_id, count(*) AS shared_viewers
           FROM v a JOIN v b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_viewers DESC, related_product_id)::INTEGER AS rank FROM p)
SELECT product_id, rank, related_product_id, shared_viewers, viewers,
       ((20000 * shared_viewers + viewers) // (2 * viewers)) / 10000.0 AS share
FROM r JOIN n USING (product_id) WHERE rank <= 10
"""

PRODUCT_NAME_HISTORY_SQL = """
WITH e AS (SELECT product_id, product_name, event_ts,
                  lag(product_name) OVER (PARTITION BY product_id ORDER BY event_ts, product_name) AS before
           FROM shop_events WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND event_ts IS NOT NULL),
     r AS (SELECT *, sum(CASE WHEN before = product_name THEN 0 ELSE 1 END)
                       OVER (PARTITION BY product_id ORDER BY event_ts, product_name ROWS UNBOUNDED PRECEDING) AS period_no FROM e),
     p AS (SELECT product_id, period_no::INTEGER AS period_no, product_name, min(event_ts) AS valid_from, count(*) AS events
           FROM r GROUP BY ALL)
SELECT product_id, period_no, product_name, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY period_no) AS valid_to, events FROM p
"""
