"""Column functions and extract readers on small hand-made rows, odd values included."""

from __future__ import annotations

import os

import pytest

from shipwise.functions import (
    blank_to_null,
    customer_value_tier,
    day_of_week,
    parse_timestamp,
    percent_half_up,
    product_price_tier,
    time_of_day,
)
from shipwise.sources import extracts
from shipwise.sources.sinks import overwrite_table


def test_blank_text_becomes_null(spark):
    values = ["", "   ", "\t", " ", " a ", "x", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(blank_to_null("v")).collect()]
    assert got == [None, None, None, None, " a ", "x", None]


def test_dates_parse_padded_and_unpadded(spark):
    df = spark.createDataFrame([("1/5/2018 3:07",), ("01/05/2018 03:07",), ("1/7/2024 0:00",)],
                               "s string")
    rows = df.select(parse_timestamp("s").alias("t")).select("t", day_of_week("t").alias("d")).collect()
    assert rows[0].t == rows[1].t
    assert rows[2].d == 0


def test_bad_date_raises(spark):
    df = spark.createDataFrame([("junk",)], "s string")
    with pytest.raises(Exception):
        df.select(parse_timestamp("s")).collect()


def test_labels_and_tiers(spark):
    df = spark.createDataFrame([(499.99, 99.99, 5), (500.0, 100.0, 6), (1000.0, 500.0, 11),
                                (None, None, 12), (0.0, 0.0, 17), (0.0, 0.0, 18),
                                (0.0, 0.0, 23), (0.0, 0.0, 24), (0.0, 0.0, None)],
                               "sales double, price double, hour long")
    rows = df.select(customer_value_tier("sales").alias("c"), product_price_tier("price").alias("p"),
                     time_of_day("hour").alias("t")).collect()
    assert [r.c for r in rows[:4]] == ["Low Value", "Mid Value", "High Value", "Low Value"]
    assert [r.p for r in rows[:4]] == ["Budget", "Mid Range", "Premium", "Budget"]
    assert [r.t for r in rows] == ["Late Night", "Morning", "Morning", "Afternoon", "Afternoon",
                                   "Evening", "Evening", None, None]


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 160), (0, 0), (1, 8), (3, 3), (None, 4)], "n long, d long")
    got = [r[0] for r in df.select(percent_half_up("n", "d")).collect()]
    assert got == [14.38, None, 12.5, 100.0, None]


def test_order_csv_is_read_by_header(spark, tmp_path):
    # A made-up extract: headers reordered, one unknown, one missing; Latin-1 text.
    path = os.path.join(tmp_path, "orders.csv")
    lines = ['Order Item Id,Extra,Customer City,Sales,Order Id,Product Name',
             '1,zz,São Paulo,12.5,10,"Hat, ""wide"""',
             '2,zz,  ,7,11,Cap']
    with open(path, "w", encoding="latin-1") as out:
        out.write("\n".join(lines) + "\n")
    df = extracts.read_orders_csv(spark, path)
    assert df.columns == ["order_item_id", "customer_city", "sales", "order_id", "product_name"]
    rows = df.orderBy("order_item_id").collect()
    assert rows[0].customer_city == "São Paulo" and rows[0].product_name == 'Hat, "wide"'
    assert rows[0].sales == 12.5 and rows[1].customer_city is None


def test_snapshot_folder_falls_back(spark, tmp_path):
    os.makedirs(tmp_path / "2024-01-02")
    assert extracts.snapshot_folder(spark, str(tmp_path), "2024-01-02").endswith("2024-01-02")
    assert extracts.snapshot_folder(spark, str(tmp_path), "2024-01-03") == str(tmp_path)


def test_overwrite_is_idempotent(spark, small_dir, tmp_path):
    raw = extracts.raw_orders(spark, small_dir)
    target = str(tmp_path / "raw")
    first = overwrite_table(raw, target)
    second = overwrite_table(raw, target)
    assert first == second == spark.read.parquet(target).count()
    assert spark.read.parquet(target).exceptAll(raw).count() == 0


def test_text_type_inference(spark):
    from shipwise.sources.inference import infer_storage_types
    rows = [("12", "1.5", "1/5/2018 3:07", None, "99999999999999999999", "7"),
            ("-3", "-2", "x", None, "1", "+8"),
            (None, "1.5e3", None, None, "2", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    got = {r.column_name: r.inferred_type
           for r in infer_storage_types({"t": df}).collect()}
    assert got == {"a": "bigint", "b": "double", "c": "string", "d": "string", "e": "double",
                   "f": "bigint"}


def test_reconciliation_fails_on_lost_or_missing_rows(spark):
    from shipwise.operators.quality import reconcile_row_counts
    raw = spark.range(5).toDF("order_item_id")
    web = spark.range(3).toDF("x")
    ok = reconcile_row_counts(raw, web, raw).first()
    assert (ok.raw_orders, ok.staged_orders, ok.raw_visits, ok.passed) == (5, 5, 3, True)
    lost = reconcile_row_counts(raw, web, raw.limit(4)).first()
    assert lost.passed is False
    empty = reconcile_row_counts(raw.limit(0), web, raw.limit(0)).first()
    assert (empty.raw_orders, empty.passed) == (0, False)
