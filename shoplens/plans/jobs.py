"""One job per report: read the tables of a lake folder and run the operator.

Every job has the signature ``job(spark, folder) -> DataFrame`` so a scheduler
or notebook can run any report by name over any lake folder. The DataFrame is
lazy; writing or collecting it runs the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import arrivals, curate, joins, journeys, kpis, products, quality, reports, retention, sales, sessions
from shoplens.sources import tables

# The instant the 30-day KPI window ends at: midnight UTC after the lake's last full day.
KPI_WINDOW_END = dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
KPI_WINDOW_DAYS = 30


def _ev(spark: SparkSession, folder: str) -> DataFrame:
    return tables.events(spark, folder)


def _od(spark: SparkSession, folder: str) -> DataFrame:
    return tables.orders(spark, folder)


def _pc(spark: SparkSession, folder: str) -> DataFrame:
    return tables.products(spark, folder)


# KPI cards
def executive_kpis_joined(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.executive_kpis_joined(_ev(spark, folder), _od(spark, folder))


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_cards(_ev(spark, folder), _od(spark, folder))


def kpi_cards_last_30_days(spark: SparkSession, folder: str, as_of: dt.datetime = KPI_WINDOW_END) -> DataFrame:
    return kpis.kpi_cards_last_30_days(_ev(spark, folder), _od(spark, folder), as_of, KPI_WINDOW_DAYS)


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_kpis(_ev(spark, folder), _od(spark, folder))


def approx_kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.approx_kpi_cards(_ev(spark, folder), _od(spark, folder))


def conversion_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.conversion_per_user(_ev(spark, folder), _od(spark, folder))


def revenue_fanout_check(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_fanout_check(_ev(spark, folder), _od(spark, folder))


# SQL reports and dashboard sheets
def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue(_od(spark, folder))


def session_steps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.session_steps(_ev(spark, folder))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.session_funnel(_ev(spark, folder))


def conversion_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conversion_by_device(_ev(spark, folder))


def conversion_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conversion_by_country(_ev(spark, folder))


def conversion_by_traffic_source(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conversion_by_traffic_source(_ev(spark, folder))


def funnel_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funnel_by(_ev(spark, folder), "device")


def funnel_by_entry_source(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funnel_by_entry_source(_ev(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_revenue(_od(spark, folder))


def event_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.event_funnel(_ev(spark, folder))


def funnel_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funnel_dropoff(_ev(spark, folder))


def top_products_by_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_purchases(_ev(spark, folder))


# Activity and retention
def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_retention(_ev(spark, folder))


def cohort_purchase_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_purchase_retention(_od(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return retention.daily_active_users(_ev(spark, folder))


def weekly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return retention.weekly_active_users(_ev(spark, folder))


def hourly_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    return retention.hourly_event_profile(_ev(spark, folder))


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return retention.approx_daily_active_users(_ev(spark, folder))


def purchase_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return retention.purchase_frequency(_od(spark, folder))


def days_between_orders(spark: SparkSession, folder: str) -> DataFrame:
    return retention.days_between_orders(_od(spark, folder))


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    return retention.user_summary(_ev(spark, folder), _od(spark, folder))


# Sessions
def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_summary(_ev(spark, folder))


def sequence_events(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.sequence_events(_ev(spark, folder))


def number_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.number_sessions(_ev(spark, folder))


def session_depth_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_depth_profile(_ev(spark, folder))


def session_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_duration_profile(_ev(spark, folder))


def device_switch_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.device_switch_sessions(_ev(spark, folder))


def cart_abandonment_daily(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.cart_abandonment_daily(_ev(spark, folder))


def checkout_abandonment_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.checkout_abandonment_by_device(_ev(spark, folder))


def daily_session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.daily_session_funnel(_ev(spark, folder))


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.product_funnel(_ev(spark, folder))


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.ordered_funnel(_ev(spark, folder))


# Sales
def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.weekly_revenue(_od(spark, folder))


def average_order_value_daily(spark: SparkSession, folder: str) -> DataFrame:
    return sales.average_order_value_daily(_od(spark, folder))


def product_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_daily_sales(_od(spark, folder))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_by_country(_ev(spark, folder), _od(spark, folder))


def revenue_by_entry_source(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_by_entry_source(_ev(spark, folder), _od(spark, folder))


def order_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_revenue_quantiles(_od(spark, folder))


# Curation
def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    return curate.dedupe_events(_ev(spark, folder))


def dedupe_orders(spark: SparkSession, folder: str) -> DataFrame:
    return curate.dedupe_orders(_od(spark, folder))


def rebuild_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    return curate.rebuild_event_ids(_ev(spark, folder))


def reprice_orders(spark: SparkSession, folder: str) -> DataFrame:
    return curate.reprice_orders(_od(spark, folder), _pc(spark, folder))


def derive_orders(spark: SparkSession, folder: str) -> DataFrame:
    return curate.derive_orders(_ev(spark, folder), _pc(spark, folder))


def attach_products(spark: SparkSession, folder: str) -> DataFrame:
    return curate.attach_products(_od(spark, folder), _pc(spark, folder))


# Joins
def events_join_orders(spark: SparkSession, folder: str) -> DataFrame:
    return joins.events_join_orders(_ev(spark, folder), _od(spark, folder))


def user_order_join(spark: SparkSession, folder: str) -> DataFrame:
    return joins.user_order_join(_ev(spark, folder), _od(spark, folder))


def enrich_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return joins.enrich_purchases(_ev(spark, folder), _od(spark, folder))


# Data quality
def event_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.event_quality_report(_ev(spark, folder))


def duplicate_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_event_rows(_ev(spark, folder))


def event_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.event_id_collisions(_ev(spark, folder))


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_orders(_ev(spark, folder), _od(spark, folder))


def purchase_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.purchase_order_reconciliation(_ev(spark, folder), _od(spark, folder))


def session_invariant_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.session_invariant_violations(_ev(spark, folder))


def event_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.event_date_mismatch(_ev(spark, folder))


def product_name_drift(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_name_drift(_ev(spark, folder), _od(spark, folder), _pc(spark, folder))


def order_price_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_price_check(_od(spark, folder), _pc(spark, folder))


def unknown_event_types(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_event_types(_ev(spark, folder))


# Lateness, moving windows and buyers
def late_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.late_event_profile(tables.arrivals(spark, folder))


def daily_revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.daily_revenue_restatements(_od(spark, folder), tables.arrivals(spark, folder))


def rolling_kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.rolling_kpi_cards(_ev(spark, folder), _od(spark, folder))


def buyer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return sales.buyer_segments(_od(spark, folder))


# Products and journeys
def related_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.related_products(_ev(spark, folder))


def product_name_history(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_name_history(_ev(spark, folder))


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.channel_attribution(_ev(spark, folder))


def frequent_session_paths(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    return journeys.frequent_session_paths(_ev(spark, folder), min_share)


def hourly_kpi_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.hourly_kpi_anomalies(_ev(spark, folder), _od(spark, folder))


def time_to_next_order(spark: SparkSession, folder: str) -> DataFrame:
    return retention.time_to_next_order(_od(spark, folder))
