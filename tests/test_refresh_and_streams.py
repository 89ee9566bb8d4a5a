"""Snapshot merging, the incremental fact, the daily refresh and the streaming reports."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from shipwise.operators import sql as reference_sql
from shipwise.plans import checks, refresh, warehouse
from shipwise.operators import marts, staging
from shipwise.session import source_key
from shipwise.sources import extracts
from shipwise.streaming import jobs as stream_jobs
from tests.support import assert_same_rows, duck, spark_frame, sql_frame


def same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture
def session_warehouse(spark, tmp_path):
    # Each test writes its tables under its own scratch warehouse.
    spark.conf.set("shipwise.warehouse.dir", str(tmp_path / "warehouse"))
    yield str(tmp_path / "warehouse")
    spark.conf.unset("shipwise.warehouse.dir")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_merge_matches_sql(spark, request, folder, session_warehouse):
    root = request.getfixturevalue(folder)
    actual = spark_frame(refresh.merge_order_updates(spark, root))
    expected = sql_frame(duck(root), reference_sql.compose("merge_order_updates"))
    assert_same_rows(actual, expected)


def _fct_over_merge(spark, root, as_of=None):
    merged = refresh.merged_orders(spark, root, as_of).drop("snapshot_date")
    return marts.fct_orders(staging.stg_orders(extracts.load_order_snapshot(merged)))


def test_incremental_fact_matches_full_rebuild_and_resumes(spark, odd_dir, tmp_path):
    path = str(tmp_path / "fct")
    store = refresh.IncrementalFact(spark, path)
    base = extracts.read_extract(spark, odd_dir, extracts.ORDERS)
    updates = extracts.read_extract(spark, odd_dir, extracts.ORDER_UPDATES)
    first = store.apply(base, updates, "2024-01-04")
    assert first == ["base", "2024-01-02", "2024-01-03", "2024-01-04"]
    same_multiset(store.current("2024-01-04"), _fct_over_merge(spark, odd_dir, "2024-01-04"))
    # a stop after writing a snapshot but before marking it: the rerun rewrites it once
    os.remove(os.path.join(path, "_applied", "2024-01-04"))
    rest = store.apply(base, updates)
    assert rest[0] == "2024-01-04" and rest[-1] == "2024-01-08"
    assert store.apply(base, updates) == []
    same_multiset(store.current(), _fct_over_merge(spark, odd_dir))


def test_daily_refresh_counts_match_models(spark, small_dir, session_warehouse):
    result = refresh.daily_refresh(spark, small_dir, raise_on_failure=False)
    assert result.failed_stage == "check"  # the extract carries faults
    assert len(result.failing_checks) > 0
    for model, n in result.model_counts.items():
        assert n == getattr(warehouse, model)(spark, small_dir).count(), model
    with pytest.raises(refresh.RefreshFailed):
        refresh.daily_refresh(spark, small_dir)
    again = refresh.daily_refresh(spark, small_dir, raise_on_failure=False)
    assert again.model_counts == result.model_counts


def _split_extract(spark, src, dst, name, parts):
    # The extract split into several files, so a stream sees several batches.
    df = spark.read.parquet(f"{src}/{name}.parquet")
    os.makedirs(dst, exist_ok=True)
    shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    pieces = df.randomSplit([1.0] * parts, seed=7)
    for i, piece in enumerate(pieces):
        piece.toPandas().to_parquet(f"{dst}/{name}_part{i}.parquet")
    return dst


def test_streams_match_batch_reports_after_restart(spark, small_dir, tmp_path, session_warehouse):
    root = str(tmp_path / "extract")
    os.makedirs(root, exist_ok=True)
    web = spark.read.parquet(f"{small_dir}/access_log.parquet")
    a, b = web.randomSplit([0.5, 0.5], seed=3)
    a.toPandas().to_parquet(f"{root}/access_log.parquet")
    partial = stream_jobs.stream_web_traffic_report(spark, root)
    assert partial.count() > 0
    # more rows arrive, including late ones; the stream resumes from its checkpoint
    b.toPandas().to_parquet(f"{root}/access_log_more.parquet")
    full_root_report = stream_jobs.stream_web_traffic_report(spark, root)
    batch = warehouse.rpt_web_traffic(spark, small_dir)
    assert_same_rows(spark_frame(full_root_report.select(*batch.columns)), spark_frame(batch))
    # a rerun with nothing new leaves the report unchanged
    assert_same_rows(spark_frame(stream_jobs.stream_web_traffic_report(spark, root)
                                 .select(*batch.columns)), spark_frame(batch))


def test_hourly_visits_stream(spark, small_dir, session_warehouse):
    result = stream_jobs.stream_hourly_visits(spark, small_dir)
    stg = warehouse.stg_web_traffic(spark, small_dir).where(F.col("visit_timestamp").isNotNull())
    expected = stg.groupBy(F.window("visit_timestamp", "1 hour").start.alias("window_start"),
                           "department_name").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("ip_address").alias("unique_visitors"))
    assert_same_rows(spark_frame(result), spark_frame(expected))


def test_delivery_kpis_stream_matches_batch(spark, odd_dir, session_warehouse):
    result = stream_jobs.stream_delivery_kpis(spark, odd_dir)
    batch = warehouse.rpt_delivery_kpis(spark, odd_dir)
    assert_same_rows(spark_frame(result), spark_frame(batch))


def test_order_line_violations_batch_equals_stream(spark, odd_dir, tmp_path, session_warehouse):
    batch_counts = stream_jobs.validate_order_lines(spark, odd_dir, streaming=False,
                                                    target=str(tmp_path / "b"))
    stream_counts = stream_jobs.validate_order_lines(spark, odd_dir, streaming=True,
                                                     target=str(tmp_path / "s"))
    assert batch_counts == stream_counts
    b = spark.read.parquet(str(tmp_path / "b" / "quarantine"))
    s = spark.read.parquet(str(tmp_path / "s" / "quarantine"))
    same_multiset(b, s)
    raw_rows = extracts.raw_orders(spark, odd_dir).count()
    flagged_rows = spark.read.parquet(str(tmp_path / "b" / "checked")).where(
        F.size("rules") > 0).count()
    assert batch_counts["clean"] + flagged_rows == raw_rows
    dup = checks.check_order_item_unique(spark, odd_dir)
    repeated = b.where(F.col("rule") == "repeated_item").count()
    assert repeated == dup.agg(F.sum("rows")).first()[0]
    late = b.where(F.col("rule") == "late_flag").count()
    assert late == checks.check_late_flag(spark, odd_dir).count()


def test_daily_refresh_uses_dated_snapshots_or_falls_back(spark, odd_dir, session_warehouse, caplog):
    merged = refresh.daily_refresh(spark, odd_dir, as_of="2024-01-05", raise_on_failure=False)
    assert merged.order_source == "snapshots up to 2024-01-05"
    expected_raw = refresh.merged_orders(spark, odd_dir, "2024-01-05").count()
    assert merged.model_counts["stg_orders"] == expected_raw
    fct = _fct_over_merge(spark, odd_dir, "2024-01-05")
    assert merged.model_counts["fct_orders"] == fct.count()
    with caplog.at_level("WARNING"):
        early = refresh.daily_refresh(spark, odd_dir, as_of="2023-06-01", raise_on_failure=False)
    assert early.order_source == "order_lines"
    assert early.model_counts["stg_orders"] == extracts.raw_orders(spark, odd_dir).count()
    assert any("no order snapshot" in r.message for r in caplog.records)
    stored = refresh.load_report(spark, f"{session_warehouse}/daily/{source_key(odd_dir)}",
                                 "rpt_delivery_kpis")
    months = [r[0] for r in stored.select("order_month").collect()]
    assert months == sorted(months, key=lambda m: (m is None, m))
