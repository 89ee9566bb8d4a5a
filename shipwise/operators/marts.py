"""Star schema: the order-item fact and the customer, product and geography dimensions.

Each dimension aggregates the fact *before* joining (one shuffle of partial
aggregates by the join key) instead of joining item rows and aggregating
after. The geography join's right side has one row per region; adaptive
execution broadcasts it when its measured size is small and falls back to a
shuffled join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions import (
    avg_exact,
    count_when,
    customer_value_tier,
    day_of_week,
    delivery_performance,
    order_profitability,
    percent_half_up,
    product_price_tier,
    sum_exact,
    truncate_period,
)

FCT_ORDERS_COLUMNS = (
    "order_item_id", "order_id", "customer_id", "order_date", "shipping_date",
    "late_delivery_risk", "order_month", "order_year", "order_day_of_week", "delivery_status",
    "shipping_mode", "days_for_shipping_real", "days_for_shipment_scheduled", "days_late",
    "payment_type", "order_status", "order_item_quantity", "sales", "order_item_total",
    "order_profit_per_order", "benefit_per_order", "sales_per_customer", "order_item_discount",
    "order_item_discount_rate", "order_item_product_price", "order_item_profit_ratio",
    "product_card_id", "market", "order_region", "order_country", "order_state", "order_city",
    "customer_city", "customer_state", "customer_country", "customer_segment", "department_id",
    "department_name", "delivery_performance", "order_profitability",
)

GEOGRAPHY_PLACE = ("market", "order_region", "order_country", "order_state", "order_city")


def fct_orders(stg: DataFrame) -> DataFrame:
    """One row per staged item with calendar fields and delivery/profit labels.

    Nothing is filtered: repeated rows and cancelled orders stay.
    """
    derived = {
        "order_month": truncate_period("order_date", "month"),
        "order_year": truncate_period("order_date", "year"),
        "order_day_of_week": day_of_week("order_date"),
        "delivery_performance": delivery_performance("days_late"),
        "order_profitability": order_profitability("benefit_per_order"),
    }
    return stg.select([derived[c].alias(c) if c in derived else F.col(c)
                       for c in FCT_ORDERS_COLUMNS])


def _late_items():
    return count_when(F.col("late_delivery_risk") == 1)


def dim_customers(stg_customers: DataFrame, fct: DataFrame) -> DataFrame:
    """Each customer tuple with lifetime measures and a value tier.

    Measures come from fact rows whose (order) customer id equals the tuple's
    id; a customer id with several tuples repeats them on each.
    """
    stats = fct.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("order_item_id").alias("total_order_items"),
        sum_exact("sales").alias("total_sales"),
        sum_exact("benefit_per_order").alias("total_benefit"),
        avg_exact("order_item_profit_ratio").alias("avg_profit_ratio"),
        _late_items().alias("total_late_deliveries"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    joined = stg_customers.join(stats, on="customer_id", how="left")
    return joined.select(
        "customer_id", "customer_first_name", "customer_last_name", "customer_segment",
        "customer_city", "customer_state", "customer_country", "customer_zipcode",
        "total_orders", "total_order_items", "total_sales", "total_benefit", "avg_profit_ratio",
        "total_late_deliveries",
        (F.col("total_order_items") - F.col("total_late_deliveries")).alias("total_ontime_deliveries"),
        "first_order_date", "last_order_date",
        percent_half_up("total_late_deliveries", "total_order_items").alias("late_delivery_pct"),
        customer_value_tier("total_sales").alias("customer_value_tier"),
    )


def dim_products(stg_products: DataFrame, fct: DataFrame) -> DataFrame:
    """Each product tuple with item, sales, unit, discount and late measures.

    ``total_orders`` counts items, as the product report always has. The hot
    product's rows are pre-aggregated map-side, so its skew never reaches a
    single reducer as raw rows.
    """
    stats = fct.groupBy("product_card_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        sum_exact("sales").alias("total_sales"),
        F.sum("order_item_quantity").alias("total_units_sold"),
        avg_exact("order_item_discount_rate").alias("avg_discount_rate"),
        avg_exact("order_item_profit_ratio").alias("avg_profit_ratio"),
        _late_items().alias("total_late_deliveries"),
    )
    joined = stg_products.join(stats, on="product_card_id", how="left")
    return joined.select(
        "product_card_id", "product_name", "product_price", "product_status",
        "product_category_id", "category_id", "category_name", "department_id",
        "department_name", "total_orders", "total_sales", "total_units_sold",
        "avg_discount_rate", "avg_profit_ratio", "total_late_deliveries",
        (F.col("total_orders") - F.col("total_late_deliveries")).alias("total_ontime_deliveries"),
        percent_half_up("total_late_deliveries", "total_orders").alias("late_delivery_pct"),
        product_price_tier("product_price").alias("product_price_tier"),
    )


def dim_geography(fct: DataFrame) -> DataFrame:
    """Each distinct order place with the measures of its whole region.

    Every city row of a region repeats the region's totals; a NULL region
    matches no totals.
    """
    places = fct.select(*GEOGRAPHY_PLACE).distinct()
    regions = fct.where(F.col("order_region").isNotNull()).groupBy("order_region").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("order_item_id").alias("total_order_items"),
        sum_exact("sales").alias("total_sales"),
        sum_exact("benefit_per_order").alias("total_benefit"),
        _late_items().alias("total_late_deliveries"),
        F.avg("days_late").alias("avg_days_late"),
    )
    joined = places.join(regions, on="order_region", how="left")
    return joined.select(
        *GEOGRAPHY_PLACE,
        "total_orders", "total_order_items", "total_sales", "total_benefit",
        "total_late_deliveries",
        (F.col("total_order_items") - F.col("total_late_deliveries")).alias("total_ontime_deliveries"),
        "avg_days_late",
        percent_half_up("total_late_deliveries", "total_order_items").alias("late_delivery_pct"),
    )
