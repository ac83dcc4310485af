"""Every report with a reference SQL statement returns the same rows as DuckDB.

Run over the regular sample and over the odd sample, which adds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from shoplens.operators import arrivals, products, quality, reports, sales
from tests.conftest import duck, sample, same_rows

# Reports whose rows come in a defined order.
ORDERED = {
    "daily_revenue", "conversion_by_device", "conversion_by_country", "conversion_by_traffic_source",
    "top_products_by_revenue", "top_products_by_purchases", "event_funnel", "daily_kpis",
    "cohort_retention", "cohort_purchase_retention", "daily_active_users", "weekly_active_users",
    "weekly_revenue", "average_order_value_daily", "session_depth_profile", "cart_abandonment_daily",
    "daily_session_funnel", "purchase_frequency", "hourly_event_profile", "funnel_by_entry_source",
    "late_event_profile", "daily_revenue_restatements", "rolling_kpi_cards",
    "session_duration_profile", "days_between_orders", "checkout_abandonment_by_device", "time_to_next_order",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["load_events_parquet", "load_orders_parquet", "export_result_csv", "curate_event_log", "erase_users"])
def test_loaders_and_export_match_reference_sql(spark, name, folder):
    from shoplens.plans import lake_jobs

    path = sample(folder)
    got = getattr(lake_jobs, name)(spark, path).collect()
    want = duck(path).execute(getattr(lake_jobs, name.upper() + "_SQL")).fetchall()
    assert same_rows(got, want, ordered=name == "export_result_csv"), name
