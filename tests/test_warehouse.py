"""Staging, mart and report models against their reference SQL, on clean and odd extracts."""

from __future__ import annotations

import pytest
from shipwise.plans import warehouse
from tests.support import assert_same_rows, duck, spark_frame, sql_frame

MODELS = [
    "load_order_snapshot", "load_web_snapshot", "stg_orders", "stg_customers", "stg_products",
    "stg_web_traffic", "fct_orders", "dim_customers", "dim_products", "dim_geography",
    "rpt_delivery_kpis", "rpt_revenue_analysis", "rpt_risk_prediction", "rpt_web_traffic",
]
SQL_NAME = {"load_order_snapshot": "raw_orders", "load_web_snapshot": "raw_web"}


def test_raw_order_table_drops_sensitive_columns(spark, small_dir):
    cols = warehouse.load_order_snapshot(spark, small_dir).columns
    assert len(cols) == 47
    for c in ("customer_email", "customer_password", "customer_street",
              "product_description", "product_image", "order_zipcode"):
        assert c not in cols


def test_approx_reports_stay_close(spark, small_dir):
    exact = warehouse.rpt_web_traffic(spark, small_dir).toPandas()
    approx = warehouse.approx_web_traffic_report(spark, small_dir).toPandas()
    keys = ["visit_month", "visit_hour", "department_name", "category_name", "product_name"]
    merged = exact.merge(approx, on=keys, suffixes=("", "_approx"), how="outer")
    assert len(merged) == len(exact) == len(approx)
    assert (merged.total_visits == merged.total_visits_approx).all()
    err = (merged.unique_visitors_approx - merged.unique_visitors).abs()
    assert (err <= 0.15 * merged.unique_visitors + 1).all()
    assert (merged.loc[merged.unique_visitors <= 1, "unique_visitors_approx"]
            == merged.loc[merged.unique_visitors <= 1, "unique_visitors"]).all()

    exact = warehouse.rpt_delivery_kpis(spark, small_dir).toPandas()
    approx = warehouse.approx_delivery_kpis(spark, small_dir).toPandas()
    keys = ["order_month", "order_year", "shipping_mode", "market", "order_region",
            "customer_segment", "department_name"]
    merged = exact.merge(approx, on=keys, suffixes=("", "_approx"), how="outer")
    assert len(merged) == len(exact) == len(approx)
    err = (merged.total_orders_approx - merged.total_orders).abs()
    assert (err <= 0.15 * merged.total_orders + 1).all()
