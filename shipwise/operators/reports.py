"""Report tables: the fact aggregated at the grains the dashboard reads.

Each report is one hash aggregate. With one exact distinct count among the
measures Spark plans a partial aggregate by (grain, order_id), a shuffle,
then a final aggregate by grain, so no single task ever sees a whole hot
group's raw rows. The approximate variants replace the distinct count with a
HyperLogLog++ sketch and need a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.functions import (
    EARLY,
    LATE,
    LOSS,
    ON_TIME,
    PROFIT,
    avg_exact,
    count_when,
    percent_half_up,
    sum_exact,
    time_of_day,
)

DELIVERY_GRAIN = ("order_month", "order_year", "shipping_mode", "market", "order_region",
                  "customer_segment", "department_name")
REVENUE_GRAIN = DELIVERY_GRAIN + ("payment_type",)
WEB_GRAIN = ("visit_month", "visit_hour", "department_name", "category_name", "product_name")

# Relative standard error of the approximate distinct counts (at most 5%).
APPROX_RSD = 0.02


def _orders(approx: bool) -> Column:
    if approx:
        return F.approx_count_distinct("order_id", rsd=APPROX_RSD)
    return F.count_distinct("order_id")


def _performance_counts() -> list[Column]:
    perf = F.col("delivery_performance")
    return [count_when(perf == LATE).alias("count_late"),
            count_when(perf == ON_TIME).alias("count_on_time"),
            count_when(perf == EARLY).alias("count_early")]


def rpt_delivery_kpis(fct: DataFrame, approx: bool = False) -> DataFrame:
    """Delivery KPIs by month, year, mode, market, region, segment and department."""
    agg = fct.groupBy(*DELIVERY_GRAIN).agg(
        _orders(approx).alias("total_orders"),
        F.count("order_item_id").alias("total_order_items"),
        F.sum("late_delivery_risk").alias("total_late"),
        F.avg("days_for_shipping_real").alias("avg_actual_shipping_days"),
        F.avg("days_for_shipment_scheduled").alias("avg_scheduled_shipping_days"),
        F.avg("days_late").alias("avg_days_late"),
        sum_exact("sales").alias("total_sales"),
        sum_exact("benefit_per_order").alias("total_benefit"),
        avg_exact("order_item_profit_ratio").alias("avg_profit_ratio"),
        *_performance_counts(),
    )
    return agg.select(
        *DELIVERY_GRAIN, "total_orders", "total_order_items", "total_late",
        (F.col("total_order_items") - F.col("total_late")).alias("total_not_late"),
        percent_half_up("total_late", "total_order_items").alias("late_delivery_rate_pct"),
        "avg_actual_shipping_days", "avg_scheduled_shipping_days", "avg_days_late",
        "total_sales", "total_benefit", "avg_profit_ratio",
        "count_late", "count_on_time", "count_early",
    )


def _flag_sum(column: str, flag: int) -> Column:
    # Sum over rows with the given late flag; 0 when there are none.
    return F.coalesce(
        sum_exact(F.when(F.col("late_delivery_risk") == flag, F.col(column))), F.lit(0.0))


def rpt_revenue_analysis(fct: DataFrame) -> DataFrame:
    """Revenue, discount, profit and at-risk sales at the delivery grain plus payment type."""
    profitability = F.col("order_profitability")
    return fct.groupBy(*REVENUE_GRAIN).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("order_item_id").alias("total_order_items"),
        sum_exact("sales").alias("total_sales"),
        avg_exact("sales").alias("avg_sales_per_item"),
        sum_exact("order_item_total").alias("total_order_value"),
        sum_exact("benefit_per_order").alias("total_benefit"),
        sum_exact("order_profit_per_order").alias("total_profit"),
        avg_exact("order_item_profit_ratio").alias("avg_profit_ratio"),
        sum_exact("order_item_discount").alias("total_discount_given"),
        avg_exact("order_item_discount_rate").alias("avg_discount_rate"),
        count_when(profitability == LOSS).alias("total_loss_orders"),
        count_when(profitability == PROFIT).alias("total_profit_orders"),
        F.sum("order_item_quantity").alias("total_units_sold"),
        F.avg("order_item_quantity").alias("avg_units_per_order"),
        _flag_sum("sales", 1).alias("sales_at_risk"),
        _flag_sum("sales", 0).alias("sales_on_time"),
    ).select(
        "order_month", "order_year", "shipping_mode", "market", "order_region",
        "customer_segment", "department_name", "payment_type", "total_orders",
        "total_order_items", "total_sales", "avg_sales_per_item", "total_order_value",
        "total_benefit", "total_profit", "avg_profit_ratio", "total_discount_given",
        "avg_discount_rate", "total_loss_orders", "total_profit_orders", "total_units_sold",
        "avg_units_per_order", "sales_at_risk", "sales_on_time",
    )


def rpt_risk_prediction(fct: DataFrame) -> DataFrame:
    """Historical late-delivery risk at the revenue grain (no model output)."""
    agg = fct.groupBy(*REVENUE_GRAIN).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("order_item_id").alias("total_order_items"),
        F.sum("late_delivery_risk").alias("total_late"),
        F.avg("days_for_shipping_real").alias("avg_actual_days"),
        F.avg("days_for_shipment_scheduled").alias("avg_scheduled_days"),
        F.avg("days_late").alias("avg_days_late"),
        *_performance_counts(),
        _flag_sum("benefit_per_order", 1).alias("benefit_at_risk"),
        avg_exact("order_item_discount_rate").alias("avg_discount_rate"),
        avg_exact("order_item_profit_ratio").alias("avg_profit_ratio"),
    )
    return agg.select(
        "order_month", "order_year", "shipping_mode", "market", "order_region",
        "customer_segment", "department_name", "payment_type", "total_orders",
        "total_order_items", "total_late",
        (F.col("total_order_items") - F.col("total_late")).alias("total_not_late"),
        percent_half_up("total_late", "total_order_items").alias("late_delivery_rate_pct"),
        "avg_actual_days", "avg_scheduled_days", "avg_days_late",
        "count_late", "count_on_time", "count_early", "benefit_at_risk",
        "avg_discount_rate", "avg_profit_ratio",
    )


def rpt_web_traffic(stg_web: DataFrame, approx: bool = False) -> DataFrame:
    """Visits and distinct visitors by month name, hour, department, category and product."""
    visitors = (F.approx_count_distinct("ip_address", rsd=APPROX_RSD) if approx
                else F.count_distinct("ip_address"))
    return stg_web.groupBy(*WEB_GRAIN).agg(
        F.count(F.lit(1)).alias("total_visits"),
        visitors.alias("unique_visitors"),
    ).withColumn("time_of_day", time_of_day("visit_hour"))
