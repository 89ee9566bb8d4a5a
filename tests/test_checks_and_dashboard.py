"""Checks, dashboard and exploratory queries against their reference SQL."""

from __future__ import annotations

import pytest

from shipwise.operators import quality
from shipwise.plans import checks, dashboard
from tests.support import assert_same_rows, duck, spark_frame, sql_frame

CHECK_QUERIES = [
    "check_order_required", "check_web_required", "check_accepted_values",
    "check_order_item_unique", "check_customer_unique", "check_product_unique",
    "check_fact_relationships", "check_late_flag", "check_shipping_days", "reconcile_row_counts",
]
DASHBOARD_QUERIES = [
    "slice_report", "headline_kpis", "late_by_market", "volume_by_shipping_mode",
    "monthly_trend", "top_late_regions", "revenue_by_market", "revenue_by_department",
    "discount_vs_profit", "revenue_by_payment_type", "risk_heatmap", "risk_by_segment",
    "risk_by_department", "traffic_by_hour", "traffic_by_time_of_day", "top_products_by_traffic",
    "traffic_to_sales_by_product", "days_late_distribution", "customer_tier_late_profile",
    "late_rate_by_route",
]
ORDERED = {"filter_options", "monthly_trend", "top_late_regions", "revenue_by_market",
           "revenue_by_department", "risk_by_department", "top_products_by_traffic"}


def test_suite_has_86_checks():
    assert quality.suite_size() == 86


def test_run_checks_reports_every_check(spark, odd_dir):
    result = checks.run_checks(spark, odd_dir).toPandas()
    assert len(result) == 86
    failing = set(result.loc[~result.passed, "check"])
    # The odd extract carries every kind of fault the suite looks for.
    assert {"not_null", "unique", "accepted_values", "relationships",
            "late_flag_matches_status", "shipping_days_in_range"} <= failing
    by_key = result.set_index(["model", "check", "column_name"]).failures
    dup = spark_frame(checks.check_order_item_unique(spark, odd_dir))
    assert by_key[("stg_orders", "unique", "order_item_id")] == sum(r[1] for r in dup.rows)
    late = checks.check_late_flag(spark, odd_dir).count()
    assert by_key[("stg_orders", "late_flag_matches_status", "late_delivery_risk")] == late
