"""Data-quality reports over the raw event and order tables.

They watch the dirt the reports are sensitive to: repeated rows, shared event
ids, orders without sessions, purchases without orders, sessions of an
unexpected shape, shifted dates, renamed products, price drift and unknown
event types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import step_flag, utc_date
from shoplens.operators.common import distinct_orders, distinct_rows
from shoplens.operators.curate import round_money
from shoplens.schemas import EVENT_COLUMNS, EVENT_TYPES


def event_quality_report(events: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per column of the events: rows, NULL count and distinct non-NULL values.

    Each column is counted per distinct value on its own, reading only that
    column and aggregating on its native type with map-side partial
    aggregation; only the distinct values are cast to text to meet in one
    table. The single-column scans add up to one scan of the table. With
    ``exact=False`` distinct values are HyperLogLog++ estimates (relative
    standard deviation ``rsd``), which need no shuffle of the values: a cheap
    daily health check on very large logs.
    """
    if not exact:
        row = events.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(EVENT_COLUMNS)],
            *[F.approx_count_distinct(c, rsd).alias(f"d_{i}") for i, c in enumerate(EVENT_COLUMNS)],
        )
        per_column = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("rows"),
                    F.col(f"n_{i}").alias("null_count"),
                    F.col(f"d_{i}").alias("distinct_values"),
                )
                for i, c in enumerate(EVENT_COLUMNS)
            ]
        )
        return row.select(F.inline(per_column)).orderBy("column_name")

    per_value = None
    for c in EVENT_COLUMNS:
        counted = events.groupBy(c).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), "n"
        )
        per_value = counted if per_value is None else per_value.unionByName(counted)
    named = events.sparkSession.createDataFrame([(c,) for c in EVENT_COLUMNS], "column_name string")
    profile = (
        per_value.groupBy("column_name")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
            F.count("value").alias("distinct_values"),
        )
    )
    # An empty table has its columns too.
    return named.join(profile, "column_name", "left").fillna(0).orderBy("column_name")


def duplicate_event_rows(events: DataFrame) -> DataFrame:
    """Event rows that occur more than once (all columns equal), with their copy count."""
    # Few rows are copies: counting them within each part of the input first would hold nearly all of it in memory.
    return (
        events.repartition(*EVENT_COLUMNS)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def event_id_collisions(events: DataFrame) -> DataFrame:
    """Event ids carried by two or more distinct rows, with their number of event types."""
    return (
        distinct_rows(events.select(*EVENT_COLUMNS))
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("event_type").alias("event_types"),
        )
        .where(F.col("distinct_rows") >= 2)
    )


def orphan_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders without a session, or whose session never occurs in the events."""
    sessions = events.where(F.col("session_id").isNotNull()).select("session_id").distinct()
    once = distinct_orders(orders).select("order_id", "session_id", "user_id", "order_ts", "revenue")
    no_session = once.where(F.col("session_id").isNull()).withColumn("reason", F.lit("no_session"))
    unknown = (
        once.where(F.col("session_id").isNotNull())
        .join(sessions, "session_id", "left_anti")
        .withColumn("reason", F.lit("unknown_session"))
    )
    return no_session.unionByName(unknown).select(
        "order_id", "session_id", "user_id", "order_ts", "revenue", "reason"
    )


def purchase_order_reconciliation(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions whose purchase events and orders disagree.

    status: 'purchase_without_order', 'order_without_purchase' or
    'multiple_orders', checked in that order.
    """
    purchases = (
        events.where(F.col("session_id").isNotNull() & (F.col("event_type") == F.lit("purchase")))
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("purchase_events"))
    )
    placed = (
        distinct_orders(orders)
        .where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    both = purchases.join(placed, "session_id", "full").select(
        "session_id",
        F.coalesce("purchase_events", F.lit(0)).alias("purchase_events"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
    )
    status = (
        F.when((F.col("purchase_events") > 0) & (F.col("orders") == 0), "purchase_without_order")
        .when((F.col("orders") > 0) & (F.col("purchase_events") == 0), "order_without_purchase")
        .when(F.col("orders") > 1, "multiple_orders")
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull())


def _has(step: str):
    return F.max(step_flag(step)) == 1


def session_invariant_violations(events: DataFrame) -> DataFrame:
    """Sessions breaking the shape the reports assume, with four flags.

    short: fewer than 3 distinct rows; bad_start: no 'page_view' among the rows
    at the earliest time (or no time at all); skipped_step: a step present
    without the step before it; multi_product: two or more products.
    """
    first = F.min(
        F.when(
            F.col("event_ts").isNotNull(),
            F.struct(
                "event_ts",
                F.coalesce(F.col("event_type") != F.lit("page_view"), F.lit(True)).alias("not_view"),
            ),
        )
    )
    sessions = (
        distinct_rows(events.where(F.col("session_id").isNotNull()).select(*EVENT_COLUMNS))
        .groupBy("session_id")
        .agg(
            (F.count(F.lit(1)) < 3).alias("short"),
            first.alias("first"),
            _has("product_view").alias("v"),
            _has("add_to_cart").alias("c"),
            _has("checkout").alias("k"),
            _has("purchase").alias("p"),
            (F.min("product_id") != F.max("product_id")).alias("multi"),
        )
    )
    flags = sessions.select(
        "session_id",
        "short",
        (F.col("first").isNull() | F.coalesce(F.col("first.not_view"), F.lit(True))).alias("bad_start"),
        ((F.col("p") & ~F.col("k")) | (F.col("k") & ~F.col("c")) | (F.col("c") & ~F.col("v"))).alias(
            "skipped_step"
        ),
        F.coalesce("multi", F.lit(False)).alias("multi_product"),
    )
    return flags.where(F.col("short") | F.col("bad_start") | F.col("skipped_step") | F.col("multi_product"))


def event_date_mismatch(events: DataFrame) -> DataFrame:
    """Event rows whose stored date differs from the UTC date of their time."""
    return (
        events.where(F.col("event_ts").isNotNull() & F.col("event_date").isNotNull())
        .withColumn("utc_date", utc_date("event_ts"))
        .where(F.col("event_date") != F.col("utc_date"))
        .select(
            "event_id",
            "event_ts",
            "event_date",
            "utc_date",
            F.datediff("event_date", "utc_date").cast("int").alias("day_shift"),
        )
    )


def product_name_drift(events: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Product names in events or orders that differ from the catalogue's current name."""
    ev = (
        events.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("product_id", F.col("product_name").alias("observed_name"))
        .agg(F.count(F.lit(1)).alias("events"), F.lit(0).cast("long").alias("orders"))
    )
    od = (
        distinct_orders(orders)
        .where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("product_id", F.col("product_name").alias("observed_name"))
        .agg(F.lit(0).cast("long").alias("events"), F.count(F.lit(1)).alias("orders"))
    )
    observed = ev.unionByName(od).groupBy("product_id", "observed_name").agg(
        F.sum("events").cast("long").alias("events"), F.sum("orders").cast("long").alias("orders")
    )
    catalog = products.select("product_id", F.col("product_name").alias("catalog_name"))
    return (
        observed.join(catalog, "product_id")
        .where(F.col("observed_name") != F.col("catalog_name"))
        .select("product_id", "observed_name", "catalog_name", "events", "orders")
    )


def order_price_check(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders whose product is unknown or whose unit price disagrees with the catalogue.

    Prices are compared in exact decimals; a difference above half a cent is a
    mismatch.
    """
    catalog = products.select("product_id", F.lit(True).alias("known"), F.col("price"))
    checked = distinct_orders(orders).join(catalog, "product_id", "left").select(
        "order_id", "product_id", "unit_price", round_money(F.col("price")).alias("catalog_price"), "known"
    )
    diff = F.abs(F.col("unit_price").cast("decimal(20,6)") - F.col("catalog_price").cast("decimal(20,6)"))
    status = (
        F.when(F.col("known").isNull(), "unknown_product")
        .when(F.col("unit_price").isNull() != F.col("catalog_price").isNull(), "missing_price")
        .when(diff > F.lit(0.005).cast("decimal(20,6)"), "price_mismatch")
    )
    return (
        checked.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("order_id", "product_id", "unit_price", "catalog_price", "status")
    )


def unknown_event_types(events: DataFrame) -> DataFrame:
    """Event type values outside the five funnel types and whether cleaning maps them onto one."""
    known = list(EVENT_TYPES)
    cleaned = F.lower(F.trim(F.col("event_type")))
    return (
        events.where(F.col("event_type").isNull() | ~F.col("event_type").isin(known))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "event_type",
            "rows",
            cleaned.alias("cleaned"),
            F.coalesce(cleaned.isin(known), F.lit(False)).alias("maps_to_known"),
        )
    )


# Reference SQL (DuckDB), over views named after the tables.
EVENT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_values FROM shop_events"
    for c in EVENT_COLUMNS
) + " ORDER BY column_name"

DUPLICATE_EVENT_ROWS_SQL = """
SELECT *, count(*) AS copies FROM shop_events GROUP BY ALL HAVING count(*) > 1
"""

EVENT_ID_COLLISIONS_SQL = """
SELECT event_id, count(*) AS distinct_rows, count(DISTINCT event_type) AS event_types
FROM (SELECT DISTINCT * FROM shop_events) GROUP BY event_id HAVING count(*) >= 2
"""

ORPHAN_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT order_id, session_id, user_id, order_ts, revenue FROM shop_orders)
SELECT order_id, session_id, user_id, order_ts, revenue,
       CASE WHEN session_id IS NULL THEN 'no_session' ELSE 'unknown_session' END AS reason
FROM d WHERE session_id IS NULL
   OR session_id NOT IN (SELECT session_id FROM shop_events WHERE session_id IS NOT NULL)
"""

PURCHASE_ORDER_RECONCILIATION_SQL = """
WITH p AS (SELECT session_id, count(*) AS n FROM shop_events
           WHERE session_id IS NOT NULL AND event_type = 'purchase' GROUP BY 1),
     o AS (SELECT session_id, count(DISTINCT order_id) AS n FROM shop_orders WHERE session_id IS NOT NULL GROUP BY 1),
     b AS (SELECT coalesce(p.session_id, o.session_id) AS session_id, coalesce(p.n, 0) AS purchase_events,
                  coalesce(o.n, 0) AS orders FROM p FULL OUTER JOIN o ON p.session_id = o.session_id)
SELECT session_id, purchase_events, orders,
       CASE WHEN purchase_events > 0 AND orders = 0 THEN 'purchase_without_order'
            WHEN orders > 0 AND purchase_events = 0 THEN 'order_without_purchase'
            ELSE 'multiple_orders' END AS status
FROM b WHERE (purchase_events > 0 AND orders = 0) OR (orders > 0 AND purchase_events = 0) OR orders > 1
"""

SESSION_INVARIANT_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_events WHERE session_id IS NOT NULL),
     m AS (SELECT session_id, min(event_ts) AS t0 FROM d GROUP BY 1),
     s AS (SELECT d.session_id, count(*) < 3 AS short,
                  coalesce(NOT bool_or(d.event_ts = m.t0 AND d.event_type = 'page_view'), true) AS bad_start,
                  coalesce(bool_or(event_type = 'product_view'), false) AS v,
                  coalesce(bool_or(event_type = 'add_to_cart'), false) AS c,
                  coalesce(bool_or(event_type = 'checkout'), false) AS k,
                  coalesce(bool_or(event_type = 'purchase'), false) AS p,
                  count(DISTINCT product_id) >= 2 AS multi_product
           FROM d JOIN m USING (session_id) GROUP BY 1),
     f AS (SELECT session_id, short, bad_start, (p AND NOT k) OR (k AND NOT c) OR (c AND NOT v) AS skipped_step,
                  multi_product FROM s)
SELECT * FROM f WHERE short OR bad_start OR skipped_step OR multi_product
"""

EVENT_DATE_MISMATCH_SQL = """
SELECT event_id, event_ts, event_date, (event_ts AT TIME ZONE 'UTC')::DATE AS utc_date,
       (event_date - (event_ts AT TIME ZONE 'UTC')::DATE)::INTEGER AS day_shift
FROM shop_events
WHERE event_ts IS NOT NULL AND event_date IS NOT NULL AND event_date <> (event_ts AT TIME ZONE 'UTC')::DATE
"""

PRODUCT_NAME_DRIFT_SQL = """
WITH e AS (SELECT product_id, product_name AS observed_name, count(*) AS events FROM shop_events
           WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2),
     o AS (SELECT product_id, product_name AS observed_name, count(DISTINCT order_id) AS orders FROM shop_orders
           WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2),
     b AS (SELECT coalesce(e.product_id, o.product_id) AS product_id,
                  coalesce(e.observed_name, o.observed_name) AS observed_name,
                  coalesce(events, 0) AS events, coalesce(orders, 0) AS orders
           FROM e FULL OUTER JOIN o ON e.product_id = o.product_id AND e.observed_name = o.observed_name)
SELECT b.product_id, observed_name, c.product_name AS catalog_name, events, orders
FROM b JOIN product_catalog c ON b.product_id = c.product_id WHERE observed_name <> c.product_name
"""

ORDER_PRICE_CHECK_SQL = """
WITH d AS (SELECT DISTINCT order_id, product_id, unit_price FROM shop_orders),
     j AS (SELECT d.order_id, d.product_id, d.unit_price, round(c.price::DECIMAL(20,6), 2)::DOUBLE AS catalog_price,
                  c.product_id IS NOT NULL AS known
           FROM d LEFT JOIN product_catalog c ON d.product_id = c.product_id)
SELECT order_id, product_id, unit_price, catalog_price,
       CASE WHEN NOT known THEN 'unknown_product'
            WHEN (unit_price IS NULL) <> (catalog_price IS NULL) THEN 'missing_price'
            ELSE 'price_mismatch' END AS status
FROM j
WHERE NOT known OR (unit_price IS NULL) <> (catalog_price IS NULL)
   OR abs(unit_price::DECIMAL(20,6) - catalog_price::DECIMAL(20,6)) > 0.005
"""

UNKNOWN_EVENT_TYPES_SQL = """
SELECT event_type, count(*) AS rows, lower(trim(event_type)) AS cleaned,
       coalesce(lower(trim(event_type)) IN ('page_view', 'product_view', 'add_to_cart', 'checkout', 'purchase'),
                false) AS maps_to_known
FROM shop_events
WHERE event_type IS NULL
   OR event_type NOT IN ('page_view', 'product_view', 'add_to_cart', 'checkout', 'purchase')
GROUP BY event_type
"""
