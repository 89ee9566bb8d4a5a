"""Dashboard jobs: the report queries behind each chart, from the extracts under ``root``.

Sliced charts use the default filter (every non-NULL market, mode and
department); pass lists to :func:`shipwise.operators.dashboard.slice_report`
for other selections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shipwise.operators import dashboard, explore
from shipwise.plans import refresh, warehouse
from shipwise.sources import extracts


def _sliced(report: DataFrame) -> DataFrame:
    return dashboard.slice_report(report)


def slice_report(spark: SparkSession, root: str) -> DataFrame:
    return _sliced(warehouse.rpt_delivery_kpis(spark, root))


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.headline_kpis(warehouse.rpt_delivery_kpis(spark, root),
                                   warehouse.rpt_revenue_analysis(spark, root),
                                   warehouse.rpt_web_traffic(spark, root))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.filter_options(warehouse.rpt_delivery_kpis(spark, root))


def late_by_market(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.late_by_market(_sliced(warehouse.rpt_delivery_kpis(spark, root)))


def volume_by_shipping_mode(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.volume_by_shipping_mode(_sliced(warehouse.rpt_delivery_kpis(spark, root)))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.monthly_trend(_sliced(warehouse.rpt_delivery_kpis(spark, root)))


def top_late_regions(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.top_late_regions(_sliced(warehouse.rpt_delivery_kpis(spark, root)))


def revenue_by_market(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.revenue_by_market(_sliced(warehouse.rpt_revenue_analysis(spark, root)))


def revenue_by_department(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.revenue_by_department(_sliced(warehouse.rpt_revenue_analysis(spark, root)))


def discount_vs_profit(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.discount_vs_profit(_sliced(warehouse.rpt_revenue_analysis(spark, root)))


def revenue_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.revenue_by_payment_type(_sliced(warehouse.rpt_revenue_analysis(spark, root)))


def risk_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.risk_heatmap(_sliced(warehouse.rpt_risk_prediction(spark, root)))


def risk_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.risk_by_segment(_sliced(warehouse.rpt_risk_prediction(spark, root)))


def risk_by_department(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.risk_by_department(_sliced(warehouse.rpt_risk_prediction(spark, root)))


def traffic_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.traffic_by_hour(warehouse.rpt_web_traffic(spark, root))


def traffic_by_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.traffic_by_time_of_day(warehouse.rpt_web_traffic(spark, root))


def top_products_by_traffic(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.top_products_by_traffic(warehouse.rpt_web_traffic(spark, root))


def traffic_to_sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    return explore.traffic_to_sales_by_product(extracts.raw_orders(spark, root),
                                               warehouse.stg_web_traffic(spark, root))


def days_late_distribution(spark: SparkSession, root: str) -> DataFrame:
    return explore.days_late_distribution(warehouse.fct_orders(spark, root))


def customer_tier_late_profile(spark: SparkSession, root: str) -> DataFrame:
    return explore.customer_tier_late_profile(warehouse.dim_customers(spark, root))


def late_rate_by_route(spark: SparkSession, root: str) -> DataFrame:
    return explore.late_rate_by_route(warehouse.fct_orders(spark, root))


def dashboard_refresh(spark: SparkSession, root: str, markets: Sequence[str] | None = None,
                      modes: Sequence[str] | None = None,
                      departments: Sequence[str] | None = None) -> DataFrame:
    """Every figure of the dashboard for one filter selection, from the stored reports."""
    return dashboard.dashboard_figures(refresh.stored_reports(spark, root), markets, modes, departments)
