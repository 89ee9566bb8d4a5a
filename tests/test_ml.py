"""Late-delivery model pieces: encoding, split, sampling, metrics and tree SHAP."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipwise.ml import encoding, models, sampling
from shipwise.ml.features import KEY, LABEL
from shipwise.plans import ml as ml_jobs


def test_codes_follow_code_point_order(spark):
    df = spark.createDataFrame([("10",), ("2",), ("Z",), ("a",), (None,), ("2",)], "v string")
    mapping = encoding.mapping_frame(spark, encoding.fit_encoder(df, ["v"]))
    got = {r.value: r.code for r in mapping.collect()}
    assert got == {"10": 0, "2": 1, "None": 2, "Z": 3, "a": 4}


def test_unseen_value_gets_next_code(spark):
    train = spark.createDataFrame([("a",), ("b",)], "v string")
    model = encoding.set_unseen_codes(encoding.fit_encoder(train, ["v"]), "keep")
    new = spark.createDataFrame([("c",), ("a",)], "v string")
    codes = [r.v_encoded for r in encoding.encode(model, new, ["v"]).orderBy("v").collect()]
    assert codes == [0, 2]


def test_largest_remainder_quotas():
    assert sampling.largest_remainder_quotas({0: 5, 1: 5}, 3) == {0: 2, 1: 1}
    q = sampling.largest_remainder_quotas({0: 4700, 1: 6300}, 2200)
    assert sum(q.values()) == 2200 and q == {0: 940, 1: 1260}


def test_split_is_exact_stratified_and_reproducible(spark):
    rows = [(i % 50, int(i % 3 == 0), float(i)) for i in range(1000)]  # repeated keys on purpose
    df = spark.createDataFrame(rows, "order_item_id long, late_delivery_risk long, x double")
    a = sampling.stratified_split(df, LABEL, KEY, 0.2, 42)
    b = sampling.stratified_split(df, LABEL, KEY, 0.2, 42)
    counts = {(r[0], r[1]): r[2] for r in a.groupBy(LABEL, "is_test").count().collect()}
    assert counts[(0, True)] + counts[(1, True)] == 200
    assert counts[(1, True)] == 67 and counts[(0, True)] == 133
    assert a.exceptAll(b).count() == 0


def test_sample_rows_exact_size(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("order_item_id"), (F.col("id") % 7).alias("v"))
    s = sampling.sample_rows(df, 500, KEY, 7)
    assert s.count() == 500 and s.select(KEY).distinct().count() == 500
    assert s.exceptAll(sampling.sample_rows(df, 500, KEY, 7)).count() == 0
    assert sampling.sample_rows(df, 5000, KEY, 7).count() == 3000


def test_unusable_features(spark):
    from shipwise.ml.features import CANDIDATE_COLUMNS
    cols = {c: F.lit(1.0) for c in CANDIDATE_COLUMNS}
    cols["sales"] = F.when(F.col("id") == 3, None).otherwise(F.col("id").cast("double"))
    cols["order_month"] = F.col("id").cast("double")
    df = spark.range(6).select(F.col("id").alias(KEY), F.lit(1).alias(LABEL),
                               *[v.alias(k) for k, v in cols.items()])
    got = {r.feature: r.kept for r in ml_jobs.usable_features(df).collect()}
    assert got["sales"] is False and got["order_month"] is True and got["market"] is False


def _brute_force(ensemble_trees, x, n_features):
    # Path-dependent conditional expectations over every coalition.
    def expect(tree, node, subset):
        nd = tree[node]
        if nd["left"] < 0:
            return nd["value"]
        f, t = nd["feature"], nd["threshold"]
        if f in subset:
            child = nd["left"] if x[f] <= t else nd["right"]
            return expect(tree, child, subset)
        total = nd["cover"]
        return sum(tree[c]["cover"] / total * expect(tree, c, subset)
                   for c in (nd["left"], nd["right"]))

    def value(subset):
        return sum(expect(tree, 0, subset) for tree in ensemble_trees)

    phi = np.zeros(n_features)
    players = range(n_features)
    for i in players:
        others = [j for j in players if j != i]
        for k in range(len(others) + 1):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
                phi[i] += w * (value(set(s) | {i}) - value(set(s)))
    return phi


def test_split_draws_the_same_items_for_any_feature_set(spark, small_dir):
    narrow = ml_jobs.stratified_split(spark, small_dir)
    wide = ml_jobs._split(ml_jobs.candidate_features(spark, small_dir)).select(KEY, LABEL, "is_test")
    assert narrow.exceptAll(wide).count() == 0 and wide.exceptAll(narrow).count() == 0


def test_split_with_one_hot_key_of_distinct_rows(spark, monkeypatch):
    # Made-up rows: one item id holds many different rows, forcing the tie-breaker narrowing.
    monkeypatch.setattr(sampling, "EXACT_RANK_ROWS", 50)
    rows = ([(7, int(i % 4 == 0), float(i)) for i in range(600)]
            + [(1000 + i, int(i % 3 == 0), 0.5) for i in range(400)])
    df = spark.createDataFrame(rows, "order_item_id long, late_delivery_risk long, x double")
    split = sampling.stratified_split(df, LABEL, KEY, 0.2, 42)
    counts = {(r[0], r[1]): r[2] for r in split.groupBy(LABEL, "is_test").count().collect()}
    quotas = sampling.largest_remainder_quotas(
        {c: sum(v for (l, _), v in counts.items() if l == c) for c in (0, 1)}, 200)
    assert counts[(0, True)] == quotas[0] and counts[(1, True)] == quotas[1]


def test_small_inputs_are_fitted_in_few_tasks(spark, monkeypatch):
    rows = spark.range(3000).select("id")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        assert models.arranged_for_training(rows, ["id"]).rdd.getNumPartitions() == models.FIT_TASKS
        monkeypatch.setattr(models, "FIT_TASK_ROWS", 100)
        assert models.arranged_for_training(rows, ["id"]).rdd.getNumPartitions() == 30
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
