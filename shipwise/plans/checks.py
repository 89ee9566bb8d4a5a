"""Data-quality jobs over the models built from the extracts under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.operators import marts, quality, reports, staging
from shipwise.sources import extracts
from shipwise.sources.sinks import stored


def build_models(raw: DataFrame, raw_web: DataFrame,
                 fct: DataFrame | None = None) -> dict[str, DataFrame]:
    """The twelve staging, mart and report models as lazy DataFrames.

    The models of the fact are built on ``fct`` if a stored fact is given.
    """
    stg_orders = staging.stg_orders(raw)
    stg_customers = staging.stg_customers(raw)
    stg_products = staging.stg_products(raw)
    stg_web = staging.stg_web_traffic(raw_web)
    fct = fct or marts.fct_orders(stg_orders)
    return {
        "stg_orders": stg_orders,
        "stg_customers": stg_customers,
        "stg_products": stg_products,
        "stg_web_traffic": stg_web,
        "fct_orders": fct,
        "dim_customers": marts.dim_customers(stg_customers, fct),
        "dim_products": marts.dim_products(stg_products, fct),
        "dim_geography": marts.dim_geography(fct),
        "rpt_delivery_kpis": reports.rpt_delivery_kpis(fct),
        "rpt_revenue_analysis": reports.rpt_revenue_analysis(fct),
        "rpt_risk_prediction": reports.rpt_risk_prediction(fct),
        "rpt_web_traffic": reports.rpt_web_traffic(stg_web),
    }


def _stg(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_orders(extracts.raw_orders(spark, root))


def run_checks(spark: SparkSession, root: str) -> DataFrame:
    """All 86 declared checks with their failure counts.

    Each extract is read once: the checks run on stored copies of the loaded
    columns, the fact, and the dimensions, which several checks share.
    """
    raw = stored(extracts.raw_orders(spark, root), "checked-orders")
    raw_web = stored(extracts.raw_web(spark, root), "checked-web")
    fct = stored(marts.fct_orders(staging.stg_orders(raw)), "checked-fact")
    models = build_models(raw, raw_web, fct)
    for name in ("stg_customers", "stg_products", "dim_customers", "dim_products"):
        models[name] = stored(models[name], f"checked-{name}")
    return quality.run_checks(models)


def reconcile_row_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = extracts.raw_orders(spark, root)
    return quality.reconcile_row_counts(raw, extracts.raw_web(spark, root), staging.stg_orders(raw))


def check_order_required(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_counts(_stg(spark, root), quality.ORDER_REQUIRED_COLUMNS)


def check_web_required(spark: SparkSession, root: str) -> DataFrame:
    stg_web = staging.stg_web_traffic(extracts.raw_web(spark, root))
    return quality.null_counts(stg_web, quality.WEB_REQUIRED_COLUMNS)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    raw = extracts.raw_orders(spark, root)
    by_model: dict[str, list] = {}
    for model, column, values in quality.STAGED_ACCEPTED_VALUES:
        by_model.setdefault(model, []).append((column, values))
    frames = {"stg_orders": staging.stg_orders(raw), "stg_customers": staging.stg_customers(raw)}
    parts = [quality.accepted_value_violations(frames[m], m, rules) for m, rules in by_model.items()]
    return parts[0].unionByName(parts[1])


def check_order_item_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_stg(spark, root), "order_item_id")


def check_customer_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(staging.stg_customers(extracts.raw_orders(spark, root)),
                                "customer_id")


def check_product_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(staging.stg_products(extracts.raw_orders(spark, root)),
                                "product_card_id")


def check_fact_relationships(spark: SparkSession, root: str) -> DataFrame:
    raw = extracts.raw_orders(spark, root)
    fct = marts.fct_orders(staging.stg_orders(raw))
    customers = quality.check_relationships(fct, "customer_id", staging.stg_customers(raw),
                                            "customer_id")
    products = quality.check_relationships(fct, "product_card_id", staging.stg_products(raw),
                                           "product_card_id")
    return (customers.select(F.lit("customer_id").alias("column_name"), "value", "rows")
            .unionByName(products.select(F.lit("product_card_id").alias("column_name"),
                                         "value", "rows")))


def check_late_flag(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_late_flag(_stg(spark, root))


def check_shipping_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_shipping_days(_stg(spark, root))
