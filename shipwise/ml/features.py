"""Label and feature extraction for the late-delivery classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.sources.sinks import stored

LABEL = "late_delivery_risk"
KEY = "order_item_id"

# The nine training features: five categorical (encoded to integer codes)
# and four numeric.
TRAINING_CATEGORICAL = ("shipping_mode", "market", "order_region", "customer_segment",
                        "department_name")
TRAINING_NUMERIC = ("days_for_shipment_scheduled", "order_item_quantity",
                    "order_item_discount_rate", "order_item_profit_ratio")
TRAINING_FEATURES = TRAINING_CATEGORICAL + TRAINING_NUMERIC

# The nineteen candidates for feature selection.
CANDIDATE_CATEGORICAL = ("shipping_mode", "market", "order_region", "order_country",
                         "order_state", "customer_segment", "customer_country", "department_name",
                         "product_category_id", "payment_type")
CANDIDATE_NUMERIC = ("days_for_shipment_scheduled", "order_item_quantity",
                     "order_item_discount_rate", "order_item_product_price",
                     "order_item_profit_ratio", "sales", "order_item_total",
                     "order_day_of_week", "order_month")
CANDIDATE_COLUMNS = (
    "shipping_mode", "market", "order_region", "order_country", "order_state",
    "customer_segment", "customer_country", "department_name", "product_category_id",
    "payment_type", "days_for_shipment_scheduled", "order_item_quantity",
    "order_item_discount_rate", "order_item_product_price", "order_item_profit_ratio", "sales",
    "order_item_total", "order_day_of_week", "order_month",
)


def labelled(fct: DataFrame) -> DataFrame:
    return fct.where(F.col(LABEL).isNotNull())


def training_features(fct: DataFrame) -> DataFrame:
    """Item id, label and the nine features of every labelled fact row."""
    return labelled(fct).select(KEY, LABEL, *TRAINING_FEATURES)


def candidate_features(fct: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Item id, label and the nineteen candidates of every labelled fact row.

    The category id comes from the product tuples: the least non-NULL one
    per product, aggregated before the join so that rows never multiply. It
    is stored first: with its real size known, the planner does not shuffle
    the fact by product, where one product can hold a large share.
    ``order_month`` becomes the number ``year * 12 + month``.
    """
    category = stored(stg_products.groupBy("product_card_id")
                      .agg(F.min("product_category_id").alias("product_category_id")),
                      "product-categories")
    rows = labelled(fct).join(category, on="product_card_id", how="left")
    month = F.col("order_month")
    return rows.select(
        KEY, LABEL,
        *[c for c in CANDIDATE_COLUMNS if c not in ("order_month",)],
        (F.year(month) * 12 + F.month(month)).cast("bigint").alias("order_month"),
    ).select(KEY, LABEL, *CANDIDATE_COLUMNS)


def label_profile(fct: DataFrame) -> DataFrame:
    """One row: rows, late, not late, other (NULL included) and the late rate."""
    label = F.col(LABEL)
    agg = fct.agg(F.count(F.lit(1)).alias("rows"),
                  F.count(F.when(label == 1, 1)).alias("late"),
                  F.count(F.when(label == 0, 1)).alias("not_late"))
    return agg.select(
        "rows", "late", "not_late",
        (F.col("rows") - F.col("late") - F.col("not_late")).alias("other"),
        F.try_divide(F.col("late").cast("double"),
                     (F.col("late") + F.col("not_late")).cast("double")).alias("late_rate"))
