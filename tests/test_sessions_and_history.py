"""Web sessions, item history and CSV loads: reference SQL, and made-up rows with odd cases."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shipwise.operators import history, sessions
from shipwise.plans import refresh, warehouse
from shipwise.sources import extracts
from tests.conftest import extract_dir
from tests.support import assert_same_rows, duck, spark_frame, sql_frame


@pytest.fixture(autouse=True)
def own_warehouse(spark, tmp_path):
    spark.conf.set("shipwise.warehouse.dir", str(tmp_path / "warehouse"))
    yield
    spark.conf.unset("shipwise.warehouse.dir")


def test_sessions_match_a_walk_over_each_visitor(spark):
    draw = random.Random(2)
    start, visits = datetime(2023, 3, 25, 22), []
    for visitor, n, step in (("crawler", 900, 29), ("busy", 600, 70), ("seldom", 12, 3000), (None, 5, 10)):
        at = start
        for _ in range(n):
            at += timedelta(minutes=draw.choice([0, 1, 30, 31, draw.randint(0, step)]))
            visits.append((visitor, at, draw.choice(["a", "b", "c", None])))
    visits.append(("seldom", None, "a"))
    draw.shuffle(visits)
    for gap in (30, 1500):
        expected = []
        by_visitor = defaultdict(list)
        for visitor, at, product in visits:
            if visitor and at:
                by_visitor[visitor].append((at, product))
        for visitor, rows in by_visitor.items():
            rows.sort(key=lambda r: r[0])
            found = []
            for at, product in rows:
                if not found or at - found[-1][-1][0] > timedelta(minutes=gap):
                    found.append([])
                found[-1].append((at, product))
            expected += [(visitor, s[0][0], s[-1][0], len(s), len({p for _, p in s if p})) for s in found]
        frame = spark.createDataFrame(visits, "ip_address string, visit_timestamp timestamp_ntz, product_name string")
        assert sorted(map(tuple, sessions.web_sessions(frame, gap).collect())) == sorted(expected)


def states(spark, rows):
    empty = (None,) * 5
    types = ("order_item_id long, order_status string, delivery_status string, shipping_date timestamp_ntz, "
             "days_for_shipping_real long, late_delivery_risk long, benefit_per_order double")
    if rows and len(rows[0]) == 3:
        return spark.createDataFrame([(i, s, *empty, d) for i, s, d in rows], types + ", snapshot_date string")
    return spark.createDataFrame([(i, s, *empty) for i, s in rows], types)


def test_states_that_return_start_a_new_row(spark):
    base = states(spark, [(1, "NEW"), (2, "NEW"), (2, None), (3, "NEW")])
    later = states(spark, [
        (1, "SENT", "d2"), (1, "SENT", "d3"), (1, "NEW", "d5"),  # returns after an absence
        (2, None, "d3"), (2, None, "d4"),                        # one of two conflicting states goes
        (4, "SENT", "d1"), (4, "SENT", "d6")])                   # missing from the snapshots between
    found = {(r.order_item_id, r.order_status, r.valid_from, r.valid_to)
             for r in history.item_history(base, later).collect()}
    assert found == {(1, "NEW", None, "d2"), (1, "SENT", "d2", "d5"), (1, "NEW", "d5", None),
                     (2, "NEW", None, "d3"), (2, None, None, None), (3, "NEW", None, None), (4, "SENT", "d1", None)}


def write_updates(spark, source, root, keep, mode="append"):
    rows = spark.read.parquet(f"{source}/order_updates.parquet")
    rows.filter(F.pmod(F.xxhash64("order_item_id"), F.lit(2)) == keep).write.mode(mode).parquet(f"{root}/order_updates.parquet")


def test_files_added_for_an_applied_date_are_taken_up(spark, scratch):
    small_dir = extract_dir("sf0.001")
    root = f"{scratch}/extract"
    spark.read.parquet(f"{small_dir}/order_lines.parquet").write.parquet(f"{root}/order_lines.parquet")
    for part in range(2):
        write_updates(spark, small_dir, root, part)
        for job in (refresh.refresh_fct_incremental, refresh.order_item_history):
            kept = job(spark, root, path=f"{scratch}/{job.__name__}")
            again = job(spark, root, path=f"{scratch}/{job.__name__}")
            anew = job(spark, root, path=f"{scratch}/{job.__name__}-anew{part}")
            for other in (again, anew):
                assert kept.exceptAll(other).isEmpty() and other.exceptAll(kept).isEmpty()
    folders = spark.sparkContext._jvm.java.io.File(f"{scratch}/order_item_history/inputs").list()
    assert [name for name in folders if not name.startswith(".")] == ["0"]  # nothing was built anew


QUOTED = '''Order Item Id,Market,Unknown,Product Name,Sales,Customer Email,Order Status
7,"LATAM ",x,"Bag, ""large""\nred\n\ncafé",1.5E-3,a@b.example,
8, ,y,"  ",,,"CLOSED"
'''


def test_csv_files_of_a_day(spark, scratch, caplog):
    def write(folder, text):
        path = scratch + folder
        os.makedirs(path, exist_ok=True)
        with open(f"{path}/orders.csv", "w", encoding="latin-1", newline="") as out:
            out.write(text)
        with open(f"{path}/access_log.csv", "w", encoding="latin-1", newline="") as out:
            out.write("url,Hour,ip\n/a,7,10.0.0.1\n")

    write("", QUOTED)
    write("/2024-01-02", QUOTED.replace("7,", "9,", 1))
    for _ in range(2):  # a second load leaves the same rows
        table = warehouse.load_csv_snapshot(spark, scratch, "2024-01-03")
        assert sorted(map(tuple, table.select(
            "order_item_id", "market", "product_name", "sales", "order_status").collect())) == [
            (7, "LATAM ", 'Bag, "large"\nred\n\ncafé', 0.0015, None), (8, None, None, None, "CLOSED")]
    assert "customer_email" not in table.columns and "Unknown" not in table.columns
    assert any("2024-01-03 does not exist" in r.message for r in caplog.records)
    dated = warehouse.load_csv_snapshot(spark, scratch, "2024-01-02")
    assert sorted(r.order_item_id for r in dated.collect()) == [8, 9]
    assert extracts.snapshot_folder(spark, scratch, "2024-01-02").endswith("2024-01-02")
