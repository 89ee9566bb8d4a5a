"""Drift, monitoring and open-order jobs against plain computations, with small candidates."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shipwise.ml import drift, models
from shipwise.ml.features import TRAINING_CATEGORICAL, TRAINING_FEATURES, TRAINING_NUMERIC
from shipwise.plans import ml, warehouse


@pytest.fixture(scope="module", autouse=True)
def small_candidates(spark, tmp_path_factory):
    patch = pytest.MonkeyPatch()
    small = [replace(candidate, trees=5) for candidate in models.CANDIDATES]
    patch.setattr(models, "BOOSTED_TREES", small[0])
    patch.setattr(models, "COMPACT_TREES", small[1])
    patch.setattr(models, "CANDIDATES", tuple(small))
    spark.conf.set("shipwise.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    yield
    spark.conf.unset("shipwise.warehouse.dir")
    patch.undo()


def plain_drift(base, rows, feature):
    """(rows, null_share, shift) of one feature from two lists of dicts."""
    old, new = [r[feature] for r in base], [r[feature] for r in rows]
    nulls = new.count(None) / len(new)
    if feature in TRAINING_CATEGORICAL:
        a, b = Counter(old), Counter(new)
        shift = sum(abs(a[v] / len(old) - b[v] / len(new)) for v in a | b) / 2 if old else None
    else:
        old, new = ([v for v in side if v is not None] for side in (old, new))
        shift = max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new))
                    for x in {*old, *new}) if old and new else None
    return len(rows), nulls, shift


def assert_drift(found, base, snapshots):
    expected = {(date, c): plain_drift(base, rows, c) for date, rows in snapshots.items() for c in TRAINING_FEATURES}
    found = {(r.snapshot_date, r.feature): (r.rows, r.null_share, r.shift) for r in found}
    assert found.keys() == expected.keys()
    for key, (rows, nulls, shift) in expected.items():
        assert found[key][0] == rows and math.isclose(found[key][1], nulls, abs_tol=1e-12)
        assert (found[key][2] is None) == (shift is None) and math.isclose(found[key][2] or 0, shift or 0, abs_tol=1e-9), key


def test_drift_matches_a_plain_computation(spark):
    draw = random.Random(6)
    types = ", ".join([f"{c} string" for c in TRAINING_CATEGORICAL] + [f"{c} double" for c in TRAINING_NUMERIC])

    def rows(n, low):
        return [[draw.choice("abcd" if low else "cde") if draw.random() > 0.1 else None for _ in TRAINING_CATEGORICAL]
                + [draw.choice([None, 0.0, draw.randint(low, 9) / 4]) for _ in TRAINING_NUMERIC[1:]] + [None] for _ in range(n)]
    base, days = rows(400, 1), {"d1": rows(90, 4), "d2": rows(1, 0)}
    snapshots = spark.createDataFrame([(d, *r) for d, rs in days.items() for r in rs], "snapshot_date string, " + types)
    days = {d: [dict(zip(TRAINING_FEATURES, r)) for r in rs] for d, rs in days.items()}
    assert_drift(drift.feature_drift(spark.createDataFrame(base, types), snapshots).collect(),
                 [dict(zip(TRAINING_FEATURES, r)) for r in base], days)
    assert_drift(drift.feature_drift(spark.createDataFrame([], types), snapshots).collect(), [], days)


def test_missing_numbers_are_explained_without_a_stand_in(spark, odd_dir):
    model = ml.fitted(spark, odd_dir, models.BOOSTED_TREES)
    rows = ml.training_features(spark, odd_dir).limit(5).withColumn("order_item_quantity", F.lit(None).cast("long"))
    values = ml.explain_rows(spark, model, rows, TRAINING_FEATURES, f"{ml.ml_folder(spark, odd_dir)}/explained-trees")
    missing = values.where("feature = 'order_item_quantity'").collect()
    assert len(missing) == 5 and all(r.feature_value is None and r.shap_value is not None for r in missing)
    assert values.where("feature_value < -1000").count() == 0
