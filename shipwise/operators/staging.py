"""Staging models: renamed, typed views over the raw tables.

All four are narrow projections (plus a distinct for the customer and
product tuples), so the scan reads only the columns a model uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions import days_late, parse_timestamp

STG_ORDERS_COLUMNS = (
    "order_item_id", "order_id", "customer_id", "order_date", "shipping_date",
    "late_delivery_risk", "delivery_status", "shipping_mode", "days_for_shipping_real",
    "days_for_shipment_scheduled", "days_late", "payment_type", "order_status",
    "order_item_quantity", "sales", "order_item_total", "order_profit_per_order",
    "benefit_per_order", "sales_per_customer", "order_item_discount", "order_item_discount_rate",
    "order_item_product_price", "order_item_profit_ratio", "product_card_id",
    "product_category_id", "order_item_cardprod_id", "market", "order_region", "order_country",
    "order_state", "order_city", "customer_city", "customer_state", "customer_country",
    "customer_segment", "department_id", "department_name",
)

CUSTOMER_TUPLE = (
    "customer_id", "customer_first_name", "customer_last_name", "customer_segment",
    "customer_city", "customer_state", "customer_country", "customer_zipcode",
)

PRODUCT_TUPLE = (
    "product_card_id", "product_name", "product_price", "product_status",
    "product_category_id", "category_id", "category_name", "department_id", "department_name",
)


def stg_orders(raw: DataFrame) -> DataFrame:
    """One row per raw order-item row with parsed dates and days late.

    ``customer_id`` is the order's customer (``order_customer_id``), not the
    customer record's id; ``payment_type`` is the extract's ``type``.
    """
    derived = {
        "customer_id": F.col("order_customer_id"),
        "payment_type": F.col("type"),
        "order_date": parse_timestamp("order_date"),
        "shipping_date": parse_timestamp("shipping_date"),
        "days_late": days_late("days_for_shipping_real", "days_for_shipment_scheduled"),
    }
    return raw.select([derived[c].alias(c) if c in derived else F.col(c)
                       for c in STG_ORDERS_COLUMNS])


def stg_customers(raw: DataFrame) -> DataFrame:
    """Distinct customer attribute tuples; a customer who moved has several rows."""
    return raw.select(
        F.col("customer_id"),
        F.col("customer_fname").alias("customer_first_name"),
        F.col("customer_lname").alias("customer_last_name"),
        "customer_segment", "customer_city", "customer_state", "customer_country",
        "customer_zipcode",
    ).distinct()


def stg_products(raw: DataFrame) -> DataFrame:
    """Distinct product attribute tuples, values unchanged."""
    return raw.select(*PRODUCT_TUPLE).distinct()


def stg_web_traffic(raw_web: DataFrame) -> DataFrame:
    """One row per raw visit, renamed, with the visit time parsed.

    Month and hour are copied as given, not derived from the timestamp.
    """
    return raw_web.select(
        "ip_address", "url",
        parse_timestamp("date_timestamp").alias("visit_timestamp"),
        F.col("month").alias("visit_month"),
        F.col("hour").alias("visit_hour"),
        F.col("product").alias("product_name"),
        F.col("category").alias("category_name"),
        F.col("department").alias("department_name"),
    )
