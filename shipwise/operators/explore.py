"""Exploratory reports that cut across the extracts and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions import count_when, percent_half_up


def traffic_to_sales_by_product(raw_orders: DataFrame, stg_web: DataFrame) -> DataFrame:
    """Page visits against items and units sold, per product name found in either.

    Both sides are aggregated by name first (partial aggregates, one shuffle
    each), so the full outer join meets one row per product on each side.
    """
    visits = (stg_web.where(F.col("product_name").isNotNull()).groupBy("product_name")
              .agg(F.count(F.lit(1)).alias("visits")))
    sold = (raw_orders.where(F.col("product_name").isNotNull()).groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("order_item_quantity").alias("units")))
    joined = visits.join(sold, on="product_name", how="full_outer")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return joined.select(
        "product_name",
        F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
        units.alias("units"),
        F.when(units != 0, F.coalesce(F.col("visits"), F.lit(0)) / units).alias("visits_per_unit"),
    )


def days_late_distribution(fct: DataFrame) -> DataFrame:
    """Items and late-flagged items per (shipping mode, days late); NULLs form groups."""
    return fct.groupBy("shipping_mode", "days_late").agg(
        F.count(F.lit(1)).alias("items"),
        count_when(F.col("late_delivery_risk") == 1).alias("flagged_late"))


def customer_tier_late_profile(dim_customers: DataFrame) -> DataFrame:
    """Customers, items and late items per customer value tier."""
    agg = dim_customers.groupBy("customer_value_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_distinct("customer_id").alias("customer_ids"),
        F.coalesce(F.sum("total_order_items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum("total_late_deliveries"), F.lit(0)).cast("bigint").alias("late"))
    return agg.withColumn("late_pct", percent_half_up("late", "items"))


ROUTE = ("market", "order_region", "shipping_mode")


def late_rate_by_route(fct: DataFrame) -> DataFrame:
    """Weekly late-delivery rate per route (market, region, mode) and its change from the week before.

    Weeks start on Monday. The rate is flagged-late items over items, in
    percent rounded half up; ``change_pct_points`` is the difference from the
    route's previous week with items (NULL for its first week). The window
    runs over the weekly aggregate, one small partition per route.
    """
    dated = fct.where(F.col("order_date").isNotNull())
    week = F.date_sub(F.to_date("order_date"), (F.dayofweek("order_date") + 5) % 7)
    weekly = dated.groupBy(*ROUTE, week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("items"),
        count_when(F.col("late_delivery_risk") == 1).alias("late_items"))
    rated = weekly.withColumn("late_rate_pct", percent_half_up("late_items", "items"))
    previous = F.lag("late_rate_pct").over(Window.partitionBy(*ROUTE).orderBy("week_start"))
    return rated.withColumn("change_pct_points", F.col("late_rate_pct") - previous)
