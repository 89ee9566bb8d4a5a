"""Stored and streamed results follow an extract that is replaced under the same path."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shipwise.operators import dashboard
from shipwise.plans import refresh, warehouse
from shipwise.streaming import jobs
from tests.conftest import extract_dir

NAMES = ("order_lines", "order_updates", "access_log")


def rows(df):
    return Counter(tuple(r) for r in df.select(sorted(df.columns)).collect())


def write_half(spark, root, half):
    for name in NAMES:
        table = spark.read.parquet(f"{extract_dir('sf0.001')}/{name}.parquet")
        (table.filter(F.pmod(F.xxhash64(*table.columns[:8]), F.lit(2)) == half)
         .coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet"))


@pytest.mark.parametrize("stored, batch", [
    (refresh.refresh_fct_incremental, None),
    (jobs.stream_delivery_kpis, warehouse.rpt_delivery_kpis),
    (jobs.stream_web_traffic_report, warehouse.rpt_web_traffic),
])
def test_result_follows_a_replaced_extract(spark, scratch, stored, batch):
    for half in (0, 1):
        write_half(spark, scratch, half)
        found = rows(stored(spark, scratch))
        if batch:
            expected = batch(spark, scratch)
        else:
            expected = refresh.IncrementalFact(spark, f"{scratch}/anew{half}")
            expected.apply(*(spark.read.parquet(f"{scratch}/{name}.parquet") for name in NAMES[:2]))
            expected = expected.current()
        assert found == rows(expected)


def test_raw_loads_write_the_table(spark, scratch):
    write_half(spark, scratch, 0)
    first = rows(warehouse.load_order_snapshot(spark, scratch))
    again = warehouse.load_order_snapshot(spark, scratch)
    assert again.inputFiles() and "order_lines" not in again.inputFiles()[0]
    assert rows(again) == first


def test_heatmap_holds_every_pair_of_many_markets(spark):
    cells = [("Air" if i % 2 else "Sea", f"market {i}", 1, 2) for i in range(1500)]
    report = spark.createDataFrame(cells, "shipping_mode string, market string, n long, m long")
    grid = dashboard.risk_heatmap(report.withColumns(
        {"total_late": F.col("n"), "total_orders": F.col("m")}))
    assert grid.count() == 3000 and grid.filter("late_pct > 0").count() == 1500
