"""Boosted trees over arrays of rows: the same trees as Spark's own, however the rows are dealt."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from shipwise.ml import boosting


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, (7, 12, 3), (3000, 3))
    late = rng.random(3000) < 0.2 + 0.1 * (x[:, 0] % 3) + 0.03 * x[:, 1] * (x[:, 2] == 1)
    rows = spark.createDataFrame([(*map(float, r), int(y), 0.7 if y else 1.0) for r, y in zip(x, late)],
                                 "a double, b double, c double, late int, weight double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows).cache()


ARRAY_ROWS = boosting.ARRAY_ROWS


@pytest.fixture(autouse=True)
def arrays_for_few_rows(monkeypatch):
    monkeypatch.setattr(boosting, "ARRAY_ROWS", 0)


def trees(**more):
    return GBTClassifier(labelCol="late", weightCol="weight", seed=42, **more)


def margins(model, rows):
    return np.array([r[0] for r in model.transform(rows).select(vector_to_array("rawPrediction")[1]).collect()])


def test_trees_equal_those_of_spark(spark, vectors):
    settings = trees(maxIter=6, maxDepth=4, minInstancesPerNode=20)
    ours, theirs = boosting.BoostedTrees(settings).fit(vectors), settings.fit(vectors)
    assert [(t.numNodes, t.depth) for t in ours.trees] == [(t.numNodes, t.depth) for t in theirs.trees]
    assert ours.treeWeights == theirs.treeWeights and ours.getMaxDepth() == 4
    assert np.allclose(margins(ours, vectors), margins(theirs, vectors), atol=1e-9)
    assert np.allclose(ours.featureImportances.toArray(), theirs.featureImportances.toArray())


def test_trees_do_not_depend_on_the_number_of_tasks(spark, vectors, monkeypatch):
    settings = trees(maxIter=5, maxDepth=5, subsamplingRate=0.8, featureSubsetStrategy="0.8")
    alone = margins(boosting.BoostedTrees(settings).fit(vectors), vectors)
    monkeypatch.setattr(boosting, "SHARE_ROWS", 500)
    assert (margins(boosting.BoostedTrees(settings).fit(vectors), vectors) == alone).all()


def test_many_values_are_binned_by_their_frequency():
    values = np.concatenate([np.zeros(900), np.arange(1, 101)])
    cuts = boosting.thresholds(values, 10)
    assert len(cuts) < 10 and cuts[0] == 0.5 and (np.diff(cuts) > 0).all()
    assert list(boosting.thresholds(np.array([3.0, 1.0, 1.0]), 10)) == [2.0]


def test_half_a_million_rows_are_kept_as_arrays(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ARRAY_ROWS", ARRAY_ROWS)
    monkeypatch.setattr(GBTClassifier, "fit", lambda *_: pytest.fail("one row at a time"))
    rows = spark.range(500_000).selectExpr("double(id % 5) a", "int(id % 5 > 2) late", "1.0D weight")
    model = boosting.BoostedTrees(trees(maxIter=1, maxDepth=1)).fit(
        VectorAssembler(inputCols=["a"], outputCol="features").transform(rows))
    assert [t.numNodes for t in model.trees] == [3]
