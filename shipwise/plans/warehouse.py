"""Warehouse jobs: read the extracts under ``root`` and build one model each.

The load jobs write the raw tables. Every other job is lazy: it returns the
DataFrame plan, and the caller decides to write, count or collect it. ``root`` is a folder holding
``order_lines.parquet``, ``order_updates.parquet`` and ``access_log.parquet``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shipwise.operators import marts, reports, sessions, staging
from shipwise.session import source_key, table_path
from shipwise.sources import extracts
from shipwise.sources.sinks import overwrite_table

log = logging.getLogger(__name__)


def _load(spark: SparkSession, root: str, name: str, raw: DataFrame) -> DataFrame:
    path = table_path(spark, f"raw/{source_key(root)}/{name}")
    log.info("loaded %d rows into %s", overwrite_table(raw, path, name), path)
    return spark.read.parquet(path)


def load_order_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite the raw order table with the extract, log its row count, and return it."""
    return _load(spark, root, "orders", extracts.raw_orders(spark, root))


def load_web_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite the raw web table with the access log, log its row count, and return it."""
    return _load(spark, root, "web", extracts.raw_web(spark, root))


def load_csv_snapshot(spark: SparkSession, root: str, data_date: str | None = None,
                      **files: str) -> DataFrame:
    """Overwrite both raw tables with a day's CSV extracts and return the order table.

    ``root`` holds the default files, and a folder per day where that day has
    its own; without one, a warning is logged and the default files are
    loaded. ``files`` may name them (see :func:`extracts.read_snapshot`).
    """
    orders, web = extracts.read_snapshot(spark, root, data_date, **files)
    _load(spark, root, "web", extracts.load_web_snapshot(web))
    return _load(spark, root, "orders", extracts.load_order_snapshot(orders))


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_orders(extracts.raw_orders(spark, root))


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_customers(extracts.raw_orders(spark, root))


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_products(extracts.raw_orders(spark, root))


def stg_web_traffic(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_web_traffic(extracts.raw_web(spark, root))


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    return marts.fct_orders(stg_orders(spark, root))


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_customers(stg_customers(spark, root), fct_orders(spark, root))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_products(stg_products(spark, root), fct_orders(spark, root))


def dim_geography(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_geography(fct_orders(spark, root))


def rpt_delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.rpt_delivery_kpis(fct_orders(spark, root))


def rpt_revenue_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.rpt_revenue_analysis(fct_orders(spark, root))


def rpt_risk_prediction(spark: SparkSession, root: str) -> DataFrame:
    return reports.rpt_risk_prediction(fct_orders(spark, root))


def rpt_web_traffic(spark: SparkSession, root: str) -> DataFrame:
    return reports.rpt_web_traffic(stg_web_traffic(spark, root))


def web_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Visitor sessions: visits of an address with no gap longer than ``gap_minutes``."""
    return sessions.web_sessions(stg_web_traffic(spark, root), gap_minutes)


def approx_delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Delivery KPIs with a sketch-based distinct order count (one shuffle)."""
    return reports.rpt_delivery_kpis(fct_orders(spark, root), approx=True)


def approx_web_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Web traffic report with sketch-based distinct visitor counts (one shuffle)."""
    return reports.rpt_web_traffic(stg_web_traffic(spark, root), approx=True)
