"""Trend jobs: late-rate drivers, restated monthly figures and product demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.operators import trends
from shipwise.operators.snapshots import SNAPSHOT_COLUMN
from shipwise.plans import warehouse
from shipwise.sources import extracts


def late_rate_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What changed each month's late-delivery rate: the order mix or the lateness itself."""
    return trends.late_rate_drivers(warehouse.fct_orders(spark, root))


def kpi_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Monthly delivery and profit figures as each order snapshot restates them."""
    updates = extracts.read_extract(spark, root, extracts.ORDER_UPDATES)
    dates = [r[0] for r in updates.select(SNAPSHOT_COLUMN).distinct().dropna().orderBy(SNAPSHOT_COLUMN).collect()]
    return trends.kpi_restatements(extracts.read_extract(spark, root, extracts.ORDERS), updates, dates)


def forecast_product_demand(spark: SparkSession, root: str, test_weeks: int = 26) -> DataFrame:
    """Each product's units in the past weeks beside their forecasts, and the coming week's."""
    fct = warehouse.fct_orders(spark, root)
    last_day = (fct.where(F.col("product_card_id").isNotNull())
                .agg(F.to_date(F.max("order_date"))).first()[0])
    if last_day is None:
        return spark.createDataFrame([], "product_card_id bigint, week_start timestamp_ntz, "
                                         "actual_units bigint, forecast_units double")
    return trends.forecast_product_demand(fct, last_day, test_weeks)
