"""The history of check results and the dashboard over stored reports."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shipwise.operators import dashboard as charts
from shipwise.operators import quality
from shipwise.plans import checks, dashboard, refresh
from shipwise.sources import extracts
from tests.conftest import extract_dir


@pytest.fixture(autouse=True)
def own_warehouse(spark, tmp_path):
    spark.conf.set("shipwise.warehouse.dir", str(tmp_path / "warehouse"))
    yield
    spark.conf.unset("shipwise.warehouse.dir")


def copy_extract(spark, root, days):
    for name in ("order_lines", "access_log", "order_updates"):
        table = spark.read.parquet(f"{extract_dir('sf0.001')}/{name}.parquet")
        if name == "order_updates":
            table = table.where(F.col("snapshot_date").isin(days))
        table.write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_a_rerun_replaces_only_its_own_date(spark, scratch, monkeypatch):
    days = ["2024-01-02", "2024-01-03"]
    copy_extract(spark, scratch, days)
    tables, write = [], refresh.overwrite_table
    monkeypatch.setattr(refresh, "overwrite_table", lambda df, path, name: (tables.append(name), write(df, path, name))[1])
    first = refresh.check_results_history(spark, scratch)
    # The access log has no snapshots, so its tables are built once for all dates.
    assert Counter(tables)["raw_orders"] == 2 and Counter(tables)["raw_web"] == Counter(tables)["rpt_web_traffic"] == 1
    rows = first.collect()
    assert Counter(r.run_date for r in rows) == dict.fromkeys(days, 86)
    assert len({(r.run_date, r.model, r.column_name, r.check) for r in rows}) == len(rows)
    written = {f for f in first.inputFiles() if days[0] in f}
    path = refresh.record_checks(spark, scratch, days[1])
    again = spark.read.parquet(path)
    assert written == {f for f in again.inputFiles() if days[0] in f} and again.count() == len(rows)


def test_counts_of_a_run(spark, odd_dir):
    raw, web = extracts.raw_orders(spark, odd_dir), extracts.raw_web(spark, odd_dir)
    models = checks.build_models(raw, web)
    found = {(r.model, r.column_name, r.check): r.failures for r in quality.check_values(models).collect()}
    stg = raw.collect()
    assert found["stg_orders", "sales", "not_null"] == sum(r.sales is None for r in stg)
    assert found["stg_orders", "market", "accepted_values"] == len(
        {r.market for r in stg} - {None, *quality.MARKETS})
    assert found["stg_orders", "order_item_id", "unique"] == sum(
        n > 1 for n in Counter(r.order_item_id for r in stg).values())
    assert found["stg_orders", "late_delivery_risk", "assert_late_risk_matches_status"] == checks.check_late_flag(
        spark, odd_dir).count()
    assert found["stg_orders", "days_for_shipping_real", "assert_shipping_days_range"] == checks.check_shipping_days(
        spark, odd_dir).count()
    assert len(found) == quality.suite_size() == 86


def figures(df):
    return {(r.chart, r.key_1, r.key_2, r.measure): r.value for r in df.collect()}


def test_dashboard_equals_the_single_charts(spark, scratch):
    copy_extract(spark, scratch, [])
    found = figures(dashboard.dashboard_refresh(spark, scratch))
    expected = {}
    for chart, (_, _, keys) in charts.CHARTS.items():
        for r in getattr(dashboard, chart.__name__)(spark, scratch).collect():
            texts = [str(r[k])[:10] if k == "order_month" else str(r[k]) for k in keys] + [None] * (2 - len(keys))
            expected |= {(chart.__name__, *texts, c): r[c] for c in r.asDict() if c not in keys}
    assert len(charts.CHARTS) == 15 and found.keys() == expected.keys()
    assert all(value == pytest.approx(expected[key]) for key, value in found.items())

    kept = dashboard.dashboard_refresh(spark, scratch)
    assert not any("order_lines" in f or "access_log" in f for f in kept.inputFiles())
    sliced = figures(dashboard.dashboard_refresh(spark, scratch, markets=["Europe"], modes=[]))
    assert {k[0] for k in sliced} == {"headline_kpis", "traffic_by_hour", "traffic_by_time_of_day", "top_products_by_traffic"}
    extracts.read_extract(spark, extract_dir("sf0.001"), extracts.ORDERS).limit(200).write.mode("append").parquet(
        extracts.extract_path(scratch, extracts.ORDERS))
    later = figures(dashboard.dashboard_refresh(spark, scratch))
    assert later["headline_kpis", None, None, "total_sales"] > found["headline_kpis", None, None, "total_sales"]
