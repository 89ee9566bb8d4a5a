"""The model jobs end to end, with small candidates so the test stays quick."""

from __future__ import annotations

from dataclasses import replace
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from shipwise.ml import encoding, models
from shipwise.plans import ml as ml_jobs
from shipwise.sources.sinks import read_csv_export, read_json_object


@pytest.fixture
def small_candidates(monkeypatch, spark, tmp_path):
    boosted = replace(models.BOOSTED_TREES, trees=5)
    compact = replace(models.COMPACT_TREES, trees=5)
    monkeypatch.setattr(models, "BOOSTED_TREES", boosted)
    monkeypatch.setattr(models, "COMPACT_TREES", compact)
    monkeypatch.setattr(models, "CANDIDATES", (boosted, compact))
    spark.conf.set("shipwise.warehouse.dir", str(tmp_path / "warehouse"))
    yield
    spark.conf.unset("shipwise.warehouse.dir")


def test_training_job_outputs(spark, odd_dir, small_candidates):
    predictions = ml_jobs.training_job(spark, odd_dir)
    split = ml_jobs.stratified_split(spark, odd_dir)
    assert predictions.count() == split.where("is_test").count()
    names = {r[0] for r in predictions.select("model_used").distinct().collect()}
    assert len(names) == 1 and names <= {"boosted_trees", "compact_trees"}
    bad = predictions.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)
                            | (F.col("predicted_late_delivery_risk")
                               != (F.col("late_probability") >= 0.5).cast("bigint")))
    assert bad.count() == 0
    folder = ml_jobs.ml_folder(spark, odd_dir)
    runs = spark.read.parquet(f"{folder}/runs").collect()
    assert {r.model_name for r in runs} == {"boosted_trees", "compact_trees"}
    best = max(runs, key=lambda r: r.metrics["auc"])
    assert best.model_name == names.pop()
    assert best.metrics["auc"] > 0.5
    exported = read_csv_export(spark, f"{folder}/exports/predictions")
    assert exported.count() == predictions.count()
    assert "late_probability" in exported.columns


def test_saved_model_scores_the_same_after_reload(spark, odd_dir, small_candidates):
    first = ml_jobs.score_new_orders(spark, odd_dir)
    again = ml_jobs.score_new_orders(spark, odd_dir)
    assert first.count() == first.select("order_item_id").distinct().count() > 0
    assert first.exceptAll(again).count() == 0
    model = ml_jobs.winner_model(spark, odd_dir)
    # A made-up category value the encoders never saw gets the next code.
    rows = ml_jobs.training_features(spark, odd_dir).limit(3).withColumn(
        "market", F.lit("Atlantis (not a market)"))
    scored = models.score(encoding.set_unseen_codes(model, "keep"), rows, ["order_item_id"])
    assert scored.count() == 3


def test_feature_selection_exports(spark, small_dir, small_candidates):
    result = ml_jobs.feature_selection_job(spark, small_dir)
    rows = result.collect()
    assert rows[0].importance_ratio == 1.0
    assert all(r.selected == (r.importance_ratio >= ml_jobs.MIN_RATIO) for r in rows)
    folder = ml_jobs.ml_folder(spark, small_dir)
    selection = read_json_object(spark, f"{folder}/exports/selection")
    assert selection["min_ratio"] == ml_jobs.MIN_RATIO
    assert selection["selected_features"] == [r.feature for r in rows if r.selected]
    usable = ml_jobs.drop_unusable_features(spark, small_dir)
    kept = {r.feature for r in usable.where("kept").collect()}
    assert {r.feature for r in rows} == kept
    retrained = ml_jobs.retrain_with_selected_features(spark, small_dir).collect()
    assert len(retrained) == 2 and sum(r.winner for r in retrained) == 1
    assert retrained[0].features == selection["selected_features"]


def test_class_weight_counts_the_training_split(spark, odd_dir, small_candidates):
    split = ml_jobs.stratified_split(spark, odd_dir).where("not is_test")
    late, rest = (split.where(F.col("late_delivery_risk") == label).count() for label in (1, 0))
    row = ml_jobs.class_weight(spark, odd_dir).first()
    assert (row.negatives, row.positives) == (rest, late)
    assert row.positive_weight == rest / late and row.negative_weight == 1.0


def test_prediction_table_covers_the_test_rows(spark, odd_dir, small_candidates):
    predictions = ml_jobs.prediction_table(spark, odd_dir)
    test = ml_jobs.stratified_split(spark, odd_dir).where("is_test")
    actual = predictions.groupBy("actual_late_delivery_risk").count()
    assert {tuple(r) for r in actual.collect()} == {
        tuple(r) for r in test.groupBy("late_delivery_risk").count().collect()}
    assert {r[0] for r in predictions.select("model_used").distinct().collect()} == {"boosted_trees"}


def test_both_candidates_are_fitted_at_the_same_time(spark, odd_dir, small_candidates, monkeypatch):
    fit, both = models.fit_candidate, Barrier(2)

    def fit_beside_the_other(*args):
        both.wait(timeout=60)
        return fit(*args)
    monkeypatch.setattr(models, "fit_candidate", fit_beside_the_other)
    assert ml_jobs.training_job(spark, odd_dir).count() > 0


def test_trees_are_fitted_on_checkpointed_vectors(spark, odd_dir, small_candidates, monkeypatch):
    plans, make = [], models.classifier

    class Noted:
        def __init__(self, *args):
            self.trees = make(*args)

        def fit(self, rows):
            plans.append(rows._jdf.queryExecution().toString())
            return self.trees.fit(rows)
    monkeypatch.setattr(models, "classifier", Noted)
    assert ml_jobs.train_boosted_trees(spark, odd_dir).count() == 5
    assert len(plans) == 1 and "ExistingRDD" in plans[0]
    assert "Exchange" not in plans[0] and "FileScan" not in plans[0]
