"""Operators on small hand-made rows: the report/dashboard rate rules, geography, slices, heatmap."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from shipwise.operators import dashboard, marts, reports
from shipwise.plans.checks import build_models

FACT_COLUMNS = ("order_item_id long, order_id long, customer_id long, order_date timestamp_ntz, "
                "late_delivery_risk long, shipping_mode string, market string, "
                "order_region string, order_country string, order_state string, order_city string, "
                "customer_segment string, department_name string, days_for_shipping_real long, "
                "days_for_shipment_scheduled long, days_late long, sales double, "
                "benefit_per_order double, order_item_profit_ratio double, "
                "delivery_performance string")


def _fact(spark, rows):
    df = spark.createDataFrame(rows, FACT_COLUMNS)
    return df.withColumn("order_month", F.trunc("order_date", "month").cast("timestamp_ntz")) \
             .withColumn("order_year", F.trunc("order_date", "year").cast("timestamp_ntz"))


def _row(item, order, region="R1", city="C1", late=1, market="Europe", mode="First Class"):
    return (item, order, 7, datetime(2023, 3, 5, 10, 0), late, mode, market, region, "X", "S",
            city, "Consumer", "Golf", 3, 1, 2, 10.0, 1.5, 0.15, "Late")


def test_one_order_with_three_late_items(spark):
    fct = _fact(spark, [_row(1, 100), _row(2, 100), _row(3, 100)])
    kpis = reports.rpt_delivery_kpis(fct)
    assert kpis.first().late_delivery_rate_pct == 100.0
    assert dashboard.late_by_market(dashboard.slice_report(kpis)).first().late_pct == 300.0


def test_geography_repeats_region_totals_and_null_region_has_none(spark):
    fct = _fact(spark, [_row(1, 100, city="C1"), _row(2, 101, city="C2"),
                        _row(3, 102, region=None, city="C3")])
    geo = {r.order_city: r for r in marts.dim_geography(fct).collect()}
    assert geo["C1"].total_order_items == geo["C2"].total_order_items == 2
    assert geo["C1"].total_orders == 2 and geo["C1"].total_sales == 20.0
    assert geo["C3"].total_orders is None and geo["C3"].late_delivery_pct is None


def test_slice_lists(spark):
    fct = _fact(spark, [_row(1, 100), _row(2, 101, market=None), _row(3, 102, market="USCA")])
    kpis = reports.rpt_delivery_kpis(fct)
    assert dashboard.slice_report(kpis).count() == 2
    assert dashboard.slice_report(kpis, markets=[]).count() == 0
    only = dashboard.slice_report(kpis, markets=["USCA"], modes=["First Class"],
                                  departments=["Golf"]).collect()
    assert [r.market for r in only] == ["USCA"]


def test_heatmap_fills_empty_pairs_with_zero(spark):
    fct = _fact(spark, [_row(1, 100, market="Europe", mode="First Class"),
                        _row(2, 101, market="USCA", mode="Same Day", late=0)])
    risk = reports.rpt_risk_prediction(fct.withColumn("payment_type", F.lit("CASH"))
                                       .withColumn("order_item_discount_rate", F.lit(0.05)))
    cells = {(r.shipping_mode, r.market): r.late_pct
             for r in dashboard.risk_heatmap(dashboard.slice_report(risk)).collect()}
    assert cells == {("First Class", "Europe"): 100.0, ("First Class", "USCA"): 0.0,
                     ("Same Day", "Europe"): 0.0, ("Same Day", "USCA"): 0.0}


def test_top_regions_cut_and_ties(spark):
    rows = [_row(i, 1000 + i, region=f"R{i:02d}", late=int(i % 2 == 0)) for i in range(20)]
    kpis = reports.rpt_delivery_kpis(_fact(spark, rows))
    top = dashboard.top_late_regions(dashboard.slice_report(kpis)).collect()
    assert len(top) == 15
    assert [r.order_region for r in top[:10]] == [f"R{i:02d}" for i in range(0, 20, 2)]


def test_build_models_covers_the_twelve(spark, small_dir):
    from shipwise.sources import extracts
    models = build_models(extracts.raw_orders(spark, small_dir), extracts.raw_web(spark, small_dir))
    assert len(models) == 12
