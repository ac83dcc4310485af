"""Jobs that load, publish, declare and export lake tables.

Like the report jobs, each has the signature ``job(spark, folder)``. Jobs that
write take the folder to write to as ``root``; without it they use a fresh
sub-folder of the session's shared folder (``spark.checkpoint.dir``) per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import audience, curate, kpis, reports, retention
from shoplens.session import table_path, work_path
from shoplens.sources import erasure, files, landing, lake, session_table, tables


def load_events_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The typed events table from the lake folder's event Parquet files."""
    return files.read_events_parquet(spark, table_path(folder, tables.EVENTS))


def load_orders_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The typed orders table from the lake folder's order Parquet files."""
    return files.read_orders_parquet(spark, table_path(folder, tables.ORDERS))


def load_events_csv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Good event records of the landing CSV lines, typed; bad lines and counts per file are written beside them."""
    return landing.land_kind(tables.csv_lines(spark, folder), root or work_path(spark, "landing"), "events")


def load_orders_csv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Good order records of the landing CSV lines, typed; bad lines and counts per file are written beside them."""
    return landing.land_kind(tables.csv_lines(spark, folder), root or work_path(spark, "landing"), "orders")


def load_landing_batch(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Whole load job: bring the landing files not loaded before into the lake at ``root``; rows and ids per day."""
    root = root or work_path(spark, "landing-lake")
    landing.load_new_files(tables.csv_lines(spark, folder), root)
    return landing.loaded_days(spark, root)


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: kind and counts of good and quarantined lines."""
    return landing.landing_file_audit(tables.csv_lines(spark, folder))


def curate_event_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Whole curation job: write the clean events by date and the rows of unknown type; return the clean table.

    Both tables under ``root`` are replaced, so a run can be repeated.
    """
    events, root = tables.events(spark, folder), root or work_path(spark, "curated")
    lake.write_parquet(curate.unknown_events(events), f"{root}/quarantine")
    clean = curate.clean_events(events).repartitionByRange(F.asc_nulls_first("event_date"), "event_id")
    lake.write_parquet(clean, f"{root}/events", "event_date")
    return files.read_events_parquet(spark, f"{root}/events")


def publish_lake(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the folder's events and orders to the lake at ``root``; report rows written."""
    root = root or work_path(spark, "lake")
    return lake.publish_lake(tables.events(spark, folder), tables.orders(spark, folder), root)


def _lake_of(spark: SparkSession, folder: str, published: str | None) -> str:
    """The folder of a published lake's Parquet tables; without one, the tables are published first, as Parquet only."""
    root = published or work_path(spark, "lake")
    if published is None:
        for name, table in (("events", tables.events(spark, folder)), ("orders", tables.orders(spark, folder))):
            lake.write_parquet(table, lake.table_folder(root, "parquet", name))
    return f"{root}/{lake.DEFAULT_PREFIX}/parquet"


def register_tables(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    """Declare the tables of the lake at ``published`` by name; without one, publish the folder's first."""
    return lake.register_tables(spark, _lake_of(spark, folder, published), "parquet")


def export_result_csv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export the daily revenue report as one CSV file and read it back."""
    result = reports.daily_revenue(tables.orders(spark, folder))
    return lake.export_result(result, f"{root or work_path(spark, 'exports')}/daily_revenue.csv", ["order_date"])


def _exported(report: str, df: DataFrame, path: str, key: list[str], label: str) -> DataFrame:
    written = lake.export_result(df, path, key)
    return written.agg(F.lit(report).alias(label), F.count(F.lit(1)).alias("row_count"))


def _run_exports(
    sheets: list[tuple[str, DataFrame, list[str]]], out: str, label: str
) -> DataFrame:
    result = None
    for name, df, key in sheets:
        part = _exported(name, df, f"{out}/{name}.csv", key, label)
        result = part if result is None else result.unionByName(part)
    return result


def run_sql_reports_over(spark: SparkSession, lake_root: str, results: str) -> DataFrame:
    """Register the lake's Parquet tables and export the five SQL reports to ``results``."""
    lake.register_tables(spark, lake_root, "parquet")
    ev = spark.table(f"{lake.DEFAULT_DATABASE}.events")
    od = spark.table(f"{lake.DEFAULT_DATABASE}.orders")
    sheets: list[tuple[str, DataFrame, list[str]]] = [
        ("executive_kpis_joined", kpis.executive_kpis_joined(ev, od), []),
        ("daily_revenue", reports.daily_revenue(od), ["order_date"]),
        ("session_funnel", reports.session_funnel(ev), []),
        ("conversion_by_device", reports.conversion_by_device(ev), ["device"]),
        ("top_products_by_revenue", reports.top_products_by_revenue(od), ["product_id", "product_name"]),
    ]
    return _run_exports(sheets, results, "report")


def run_sql_reports(spark: SparkSession, folder: str, root: str | None = None, published: str | None = None) -> DataFrame:
    """Whole SQL analysis job: register the lake's tables, run the five reports and export each to ``root``."""
    return run_sql_reports_over(spark, _lake_of(spark, folder, published), root or work_path(spark, "sql-reports"))


def refresh_dashboard_from(events: DataFrame, orders: DataFrame, out: str) -> DataFrame:
    """Compute the five dashboard sheets and export each to ``<out>/<sheet>.csv``."""
    sheets: list[tuple[str, DataFrame, list[str]]] = [
        ("kpi_cards", kpis.kpi_cards(events, orders), []),
        ("event_funnel", reports.event_funnel(events), ["step_no"]),
        ("daily_trend", reports.daily_revenue(orders), ["order_date"]),
        ("top_products", reports.top_products_by_purchases(events), ["product_name"]),
        ("cohort_retention", retention.cohort_retention(events), ["cohort_week", "week_no"]),
    ]
    return _run_exports(sheets, out, "sheet")


def refresh_dashboard(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Whole dashboard job over a lake folder, exporting to ``root``."""
    out = root or work_path(spark, "dashboard")
    return refresh_dashboard_from(tables.events(spark, folder), tables.orders(spark, folder), out)


def update_session_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Add the folder's events and orders to the saved session table at ``root``; return the table."""
    root = root or work_path(spark, "session-table")
    session_table.update_sessions(root, tables.events(spark, folder), tables.orders(spark, folder))
    return session_table.read_sessions(spark, root)


def erase_users(spark: SparkSession, folder: str, users: DataFrame | None = None, database: str | None = None, root: str | None = None) -> DataFrame:
    """Whole job: erase users from the lake's events and orders; rows erased and left per table and day.

    ``database`` holds the two tables by day; without one, the folder's rows are first written and
    declared as a new one. Without ``users``, those whose id ends in 00 stand in for a list of requests.
    """
    root = root or work_path(spark, "erasure")
    events = tables.events(spark, folder)
    if database is None:
        database = "lake_" + uuid.uuid4().hex
        erasure.declare_by_day({"events": events, "orders": tables.orders(spark, folder)}, database, f"{root}/lake")
    users = events.where(F.col("user_id").endswith("00")) if users is None else users
    return erasure.erase_users(database, users, f"{root}/erased")


def audience_reach(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Save a small summary of each day's users to ``root`` and answer all ranges of days from those."""
    root = root or work_path(spark, "audience")
    audience.daily_audience(tables.events(spark, folder)).coalesce(1).write.mode("overwrite").parquet(f"{root}/daily")
    return audience.audience_reach(spark.read.parquet(f"{root}/daily"))


# Reference SQL (DuckDB) for the loaders and publishing jobs, over views named after the tables.
LOAD_EVENTS_PARQUET_SQL = "SELECT * FROM shop_events"

LOAD_ORDERS_PARQUET_SQL = "SELECT * FROM shop_orders"

EXPORT_RESULT_CSV_SQL = reports.DAILY_REVENUE_SQL

PUBLISH_LAKE_SQL = """
SELECT 'events' AS table_name, f.format, (SELECT count(*) FROM shop_events) AS row_count
FROM (VALUES ('csv'), ('parquet')) f(format)
UNION ALL
SELECT 'orders', f.format, (SELECT count(*) FROM shop_orders) FROM (VALUES ('csv'), ('parquet')) f(format)
"""

REGISTER_TABLES_SQL = """
SELECT 'analytics_demo' AS database, 'events' AS table_name, 'parquet' AS format,
       (SELECT count(*) FROM shop_events) AS row_count
UNION ALL
SELECT 'analytics_demo', 'orders', 'parquet', (SELECT count(*) FROM shop_orders)
"""

RUN_SQL_REPORTS_SQL = """
SELECT 'executive_kpis_joined' AS report, 1::BIGINT AS row_count
UNION ALL SELECT 'daily_revenue', (SELECT count(*) FROM (SELECT DISTINCT order_date FROM shop_orders))
UNION ALL SELECT 'session_funnel', 1
UNION ALL SELECT 'conversion_by_device',
  (SELECT count(*) FROM (SELECT DISTINCT d FROM (SELECT max(device) AS d FROM shop_events GROUP BY session_id)))
UNION ALL SELECT 'top_products_by_revenue',
  least(15, (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name FROM shop_orders)))
"""

REFRESH_DASHBOARD_SQL = f"""
SELECT 'kpi_cards' AS sheet, 1::BIGINT AS row_count
UNION ALL SELECT 'event_funnel', 4
UNION ALL SELECT 'daily_trend', (SELECT count(*) FROM (SELECT DISTINCT order_date FROM shop_orders))
UNION ALL SELECT 'top_products',
  least(15, (SELECT count(*) FROM (SELECT DISTINCT product_name FROM shop_events WHERE event_type = 'purchase')))
UNION ALL SELECT 'cohort_retention', (SELECT count(*) FROM ({retention.COHORT_RETENTION_SQL}))
"""

CURATE_EVENT_LOG_SQL = """
WITH r AS (SELECT event_id, event_ts, coalesce((event_ts AT TIME ZONE 'UTC')::DATE, event_date) AS event_date, user_id, session_id,
                  lower(trim(event_type, ' ')) AS event_type, product_id, product_name, device, country,
                  CASE WHEN lower(trim(traffic_source, ' ')) IN ('organic', 'paid', 'direct', 'referral', 'email')
                       THEN lower(trim(traffic_source, ' ')) ELSE traffic_source END AS traffic_source FROM shop_events)
SELECT DISTINCT * FROM r WHERE event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout', 'purchase')
"""

ERASE_USERS_SQL = """
WITH u AS (SELECT DISTINCT user_id AS id FROM shop_events WHERE user_id LIKE '%00'),
     r AS (SELECT 'events' AS table_name, event_date AS day, user_id, session_id, event_id FROM shop_events
           UNION ALL SELECT 'orders', order_date, user_id, session_id, NULL FROM shop_orders),
     named AS (SELECT DISTINCT user_id, session_id, event_id FROM r, u
               WHERE user_id = id OR starts_with(session_id, 's_' || id || '_') OR starts_with(event_id, 'e_' || id || '_'))
SELECT table_name, day, count(*) FILTER (n.found) AS rows_erased, count(*) FILTER (n.found IS NULL) AS rows_left
FROM r LEFT JOIN (SELECT *, true AS found FROM named) n
  ON r.user_id IS NOT DISTINCT FROM n.user_id AND r.session_id IS NOT DISTINCT FROM n.session_id AND r.event_id IS NOT DISTINCT FROM n.event_id
GROUP BY table_name, day
"""
