"""Gapless numbers over many partitions, on made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shipwise.operators.numbering import numbered, running_total


def test_numbers_follow_the_order_without_gaps(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["hot", "hot", "hot", "b", None]), draw.choice([None, *range(40)]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "kind string, value int, id int").repartition(7)
    for by in ([], ["kind"]):
        groups = {}
        for r in numbered(df, [F.col("value").desc_nulls_last()], by, "place").collect():
            groups.setdefault(r.kind if by else "", []).append((r.place, r.value))
        for group in groups.values():
            group.sort()
            assert [place for place, _ in group] == list(range(len(group)))
            values = [value for _, value in group]
            assert values == sorted(values, key=lambda v: (v is None, -(v or 0)))
        assert sum(map(len, groups.values())) == 3000


def test_no_rows(spark):
    assert numbered(spark.createDataFrame([], "id int"), [F.col("id")]).collect() == []


def test_running_totals(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["hot", "hot", None]), i, draw.choice([None, 1, 5])) for i in range(2000)]
    df = spark.createDataFrame(rows, "kind string, at int, n int").repartition(5)
    found = {r.at: r.total for r in running_total(df, [F.col("at")], "n", ["kind"]).collect()}
    sums = {}
    for kind, at, n in rows:
        sums[kind] = sums.get(kind, 0) + (n or 0)
        assert found[at] == sums[kind]
