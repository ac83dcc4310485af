"""Curation: de-duplication, id rebuilding, pricing and deriving orders from events.

Event ids are not unique (two events of one session in the same second share
one), so events are only ever de-duplicated on all of their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import epoch_seconds, utc_date
from shoplens.operators.common import distinct_orders, distinct_rows
from shoplens.operators.numbering import number_within
from shoplens.schemas import EVENT_COLUMNS, EVENT_TYPES, FUNNEL_STEPS, ORDER_COLUMNS, TRAFFIC_SOURCES


def dedupe_events(events: DataFrame) -> DataFrame:
    """Drop exact repeats of event rows (all columns equal, NULLs equal)."""
    return distinct_rows(events.select(*EVENT_COLUMNS))


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """One row per order id; copies of an order are identical, so any copy is kept."""
    return distinct_orders(orders).select(*ORDER_COLUMNS)


def event_id_rule(user: Column, session: Column, ts: Column) -> Column:
    """The id rule of the event log: ``e_<user>_<session>_<epoch seconds>``; NULL if a part is."""
    return F.concat(F.lit("e_"), user, F.lit("_"), session, F.lit("_"), epoch_seconds(ts).cast("string"))


def rebuild_event_ids(events: DataFrame) -> DataFrame:
    """Recompute each event's id from user, session and epoch second and compare it."""
    new_id = event_id_rule(F.col("user_id"), F.col("session_id"), F.col("event_ts"))
    return events.select(
        "event_id",
        "user_id",
        "session_id",
        "event_ts",
        new_id.alias("new_event_id"),
        F.coalesce(new_id == F.col("event_id"), F.lit(False)).alias("matches"),
    )


def add_event_id(events: DataFrame, name: str = "event_id") -> DataFrame:
    """Set ``name`` to the event log's id rule from user, session and epoch second."""
    return events.withColumn(name, event_id_rule(F.col("user_id"), F.col("session_id"), F.col("event_ts")))


def add_date(df: DataFrame, ts: str, name: str) -> DataFrame:
    """Add the UTC calendar date of timestamp column ``ts`` as ``name``."""
    return df.withColumn(name, utc_date(ts))


def _one_of(column: str, values: tuple[str, ...]) -> Column:
    """The listed value that the text equals but for outer spaces and letter case, else NULL."""
    plain = F.lower(F.trim(F.col(column)))
    return F.when(plain.isin(*values), plain)


def repaired_source() -> Column:
    """The traffic source, with the case and blanks of a known one put right; any other stays as stored."""
    return F.coalesce(_one_of("traffic_source", TRAFFIC_SOURCES), "traffic_source")


def clean_events(events: DataFrame) -> DataFrame:
    """Each event once, with event types, traffic sources and dates repaired; unknown event types are left out."""
    repaired = events.withColumns({
        "event_type": _one_of("event_type", EVENT_TYPES),
        "traffic_source": repaired_source(),
        "event_date": F.coalesce(utc_date("event_ts"), "event_date"),
    })
    return distinct_rows(repaired.where(F.col("event_type").isNotNull()).select(*EVENT_COLUMNS))


def unknown_events(events: DataFrame) -> DataFrame:
    """The rows that ``clean_events`` leaves out, unchanged."""
    return events.where(_one_of("event_type", EVENT_TYPES).isNull())


def filter_steps(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Keep events whose type is exactly one of ``steps`` (a plain IN filter, pushed to the scan)."""
    return events.where(F.col("event_type").isin(list(steps)))


def number_orders(orders: DataFrame, width: int = 7) -> DataFrame:
    """Renumber orders gaplessly from 1 in (user_id, session_id, order_id) order, NULL users first.

    Uses the range-partitioned numbering, so no single task sees every order.
    The new id is ``o_`` plus the number zero-padded to at least ``width`` digits.
    """
    order = [F.asc_nulls_first("user_id"), F.asc_nulls_first("session_id"), F.asc_nulls_first("order_id")]
    numbered = number_within(orders, [], order, "_order_no", start=1)
    return numbered.withColumn("order_id", F.format_string(f"o_%0{width}d", F.col("_order_no"))).drop("_order_no")


def round_money(c: Column) -> Column:
    """Round a double amount half away from zero to cents, exactly, as a double."""
    return F.round(c.cast("decimal(20,6)"), 2).cast("double")


def attach_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add the catalogue's current name and list price to every order row.

    The catalogue is keyed by product_id, so rows are never multiplied; Spark
    broadcasts it when its estimated size is under the broadcast threshold.
    """
    catalog = products.select(
        "product_id", F.col("product_name").alias("catalog_name"), F.col("price").alias("catalog_price")
    )
    return orders.join(catalog, "product_id", "left").select(
        "order_id", "product_id", "product_name", "catalog_name", "catalog_price"
    )


def reprice_orders(orders: DataFrame, products: DataFrame, factor: float | str = 1.0) -> DataFrame:
    """Price order lines from the catalogue.

    new_unit_price = catalogue price rounded to cents; new_revenue = price x
    quantity x factor, computed in decimals and rounded half away from zero to
    cents; the stored revenue is not used. ``factor`` is a number for all orders, such
    as a discount, or the name of a column of ``orders`` that has one for each.
    """
    catalog = products.select("product_id", "price")
    each = F.col(factor) if isinstance(factor, str) else F.lit(str(factor))
    exact = (
        F.col("price").cast("decimal(20,6)")
        * F.col("quantity").cast("decimal(10,0)")
        * each.cast("decimal(20,10)")
    )
    return orders.join(catalog, "product_id", "left").select(
        "order_id",
        "product_id",
        "quantity",
        round_money(F.col("price")).alias("new_unit_price"),
        F.round(exact, 2).cast("double").alias("new_revenue"),
        F.lit("USD").alias("new_currency"),
    )


def derive_orders(events: DataFrame, products: DataFrame) -> DataFrame:
    """One order per purchasing session, numbered gaplessly in (user, session) order.

    The purchase row is the session's latest 'purchase' event (ties: greatest
    product_id); the order is stamped at the session's last event. Price comes
    from the catalogue; quantity is 1 and revenue equals the unit price.
    """
    with_session = events.where(F.col("session_id").isNotNull())
    # Only purchase rows meet the struct maximum; the session end is a hashed max.
    purchases = (
        with_session.where(F.col("event_type") == F.lit("purchase"))
        .groupBy("session_id")
        .agg(F.max(F.struct("event_ts", "product_id", "user_id", "product_name")).alias("p"))
    )
    ends = with_session.groupBy("session_id").agg(F.max("event_ts").alias("order_ts"))
    sessions = purchases.join(ends, "session_id").select(
        "session_id",
        "order_ts",
        F.col("p.user_id").alias("user_id"),
        F.col("p.product_id").alias("product_id"),
        F.col("p.product_name").alias("product_name"),
    )
    order = [F.asc_nulls_first("user_id"), F.asc("session_id")]
    numbered = number_within(sessions, [], order, "order_no", start=1)
    priced = numbered.join(products.select("product_id", "price"), "product_id", "left")
    unit_price = round_money(F.col("price"))
    return priced.select(
        F.format_string("o_%07d", F.col("order_no")).alias("order_id"),
        "order_ts",
        utc_date("order_ts").alias("order_date"),
        "user_id",
        "session_id",
        "product_id",
        "product_name",
        F.lit(1).cast("int").alias("quantity"),
        unit_price.alias("unit_price"),
        unit_price.alias("revenue"),
        F.lit("USD").alias("currency"),
    )


# Reference SQL (DuckDB), over views named after the tables.
DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM shop_events"

DEDUPE_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"

REBUILD_EVENT_IDS_SQL = """
SELECT event_id, user_id, session_id, event_ts,
       'e_' || user_id || '_' || session_id || '_' || CAST(floor(epoch_us(event_ts) / 1000000) AS BIGINT)
         AS new_event_id,
       coalesce(('e_' || user_id || '_' || session_id || '_'
                 || CAST(floor(epoch_us(event_ts) / 1000000) AS BIGINT)) = event_id, false) AS matches
FROM shop_events
"""

ATTACH_PRODUCTS_SQL = """
SELECT o.order_id, o.product_id, o.product_name, c.product_name AS catalog_name, c.price AS catalog_price
FROM shop_orders o LEFT JOIN product_catalog c ON o.product_id = c.product_id
"""

REPRICE_ORDERS_SQL = """
SELECT o.order_id, o.product_id, o.quantity,
       round(c.price::DECIMAL(20,6), 2)::DOUBLE AS new_unit_price,
       round(c.price::DECIMAL(20,6) * o.quantity, 2)::DOUBLE AS new_revenue,
       'USD' AS new_currency
FROM shop_orders o LEFT JOIN product_catalog c ON o.product_id = c.product_id
"""

DERIVE_ORDERS_SQL = """
WITH p AS (SELECT session_id, user_id, product_id, product_name,
                  row_number() OVER (PARTITION BY session_id ORDER BY event_ts DESC NULLS LAST,
                    product_id DESC NULLS LAST, user_id DESC NULLS LAST, product_name DESC NULLS LAST) AS r
           FROM shop_events WHERE session_id IS NOT NULL AND event_type = 'purchase'),
     t AS (SELECT session_id, max(event_ts) AS order_ts FROM shop_events WHERE session_id IS NOT NULL GROUP BY 1),
     b AS (SELECT p.session_id, t.order_ts, p.user_id, p.product_id, p.product_name
           FROM p JOIN t USING (session_id) WHERE r = 1),
     n AS (SELECT *, row_number() OVER (ORDER BY user_id NULLS FIRST, session_id) AS k FROM b)
SELECT printf('o_%07d', k) AS order_id, order_ts, (order_ts AT TIME ZONE 'UTC')::DATE AS order_date,
       n.user_id, n.session_id, n.product_id, n.product_name, 1 AS quantity,
       round(c.price::DECIMAL(20,6), 2)::DOUBLE AS unit_price,
       round(c.price::DECIMAL(20,6), 2)::DOUBLE AS revenue, 'USD' AS currency
FROM n LEFT JOIN product_catalog c ON n.product_id = c.product_id
"""
