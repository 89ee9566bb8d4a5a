"""Late-delivery model jobs of ``(spark, root)``: features, split, training, scoring, explanation.

Fitted models are stored under the warehouse, in a folder keyed by the input
folder and its extract files' sizes and times, and reused by later jobs over
the same input: a boosted-tree fit is the expensive step, and the same seed
and input always give the same model.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.ml import encoding, metrics, models, sampling, shap
from shipwise.ml.features import (
    CANDIDATE_CATEGORICAL,
    CANDIDATE_COLUMNS,
    KEY,
    LABEL,
    TRAINING_CATEGORICAL,
    TRAINING_FEATURES,
    TRAINING_NUMERIC,
    candidate_features as candidate_rows,
    label_profile as profile,
    training_features as training_rows,
)
from shipwise.operators import marts, snapshots, staging
from shipwise.session import checkpoint_root, run_folder, source_key, table_path
from shipwise.sources import extracts, fs
from shipwise.sources.sinks import export_csv, read_json_object, write_json_object

SEED = 42
TEST_FRACTION = 0.2
EXPLAIN_ROWS = 5000
SELECTION_EXPLAIN_ROWS = 10000
MIN_RATIO = 0.01
EXPERIMENT = "late_delivery"
# Part of the stored-model folder name; changes whenever the split or the
# feature preparation changes, so older fits are never reused.
STORE_VERSION = "v3"


# --- storage ---------------------------------------------------------------------------

def _fingerprint(spark: SparkSession, root: str) -> str:
    parts = [root]
    for name in (extracts.ORDERS, extracts.ORDER_UPDATES):
        versions = fs.file_versions(spark, extracts.extract_path(root, name))
        parts += [f"{file}:{version}" for file, version in sorted(versions.items())]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def _digest(values) -> str:
    return hashlib.sha1("|".join(values).encode()).hexdigest()[:8]


def ml_folder(spark: SparkSession, root: str) -> str:
    return table_path(spark, f"ml/{STORE_VERSION}/{source_key(root)}-{_fingerprint(spark, root)}")


def stored_or_fit(path: str, spark: SparkSession, fit) -> PipelineModel:
    """Load the model stored at ``path``, or fit, store and load it.

    A fit is saved to a new sibling folder and renamed into place, so a run
    that stops mid-save never leaves a partial model where a later run would
    load it; if another run published first, its model is used.
    """
    if fs.exists(spark, path):
        return models.load(path)
    model = fit()
    staging_path = f"{path}.saving-{uuid.uuid4().hex[:12]}"
    models.save(model, staging_path)
    fs.rename(spark, staging_path, path)
    return models.load(path)


def fit_together(fits: Sequence[Callable[[], PipelineModel]]) -> list[PipelineModel]:
    """The models of ``fits``, fitted at the same time.

    A fit is a long chain of short jobs that leaves cores idle between them.
    """
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        return [job.result() for job in [pool.submit(fit) for fit in fits]]


def _publish(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Replace the model at ``path``: save beside it, then swap it in by renames."""
    fresh = f"{path}.saving-{uuid.uuid4().hex[:12]}"
    models.save(model, fresh)
    if fs.exists(spark, path):
        fs.rename(spark, path, f"{path}.replaced-{uuid.uuid4().hex[:12]}")
    fs.rename(spark, fresh, path)


# --- inputs ------------------------------------------------------------------------------

def _fct(spark: SparkSession, root: str) -> DataFrame:
    return marts.fct_orders(staging.stg_orders(extracts.raw_orders(spark, root)))


def training_features(spark: SparkSession, root: str) -> DataFrame:
    return training_rows(_fct(spark, root))


def candidate_features(spark: SparkSession, root: str) -> DataFrame:
    raw = extracts.raw_orders(spark, root)
    return candidate_rows(marts.fct_orders(staging.stg_orders(raw)), staging.stg_products(raw))


def label_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile(_fct(spark, root))


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """The integer codes of the five categorical training features."""
    encoder = encoding.fit_encoder(training_features(spark, root), TRAINING_CATEGORICAL)
    return encoding.mapping_frame(spark, encoder)


def _split(rows: DataFrame) -> DataFrame:
    return sampling.stratified_split(rows, LABEL, KEY, TEST_FRACTION, SEED)


def training_split(spark: SparkSession, root: str) -> DataFrame:
    """The nine features of every labelled row with ``is_test``, drawn once per input.

    The split is stored beside the models of the same input and read by every
    later job.
    """
    path = f"{ml_folder(spark, root)}/split"
    if not fs.exists(spark, path):
        fresh = f"{path}.saving-{uuid.uuid4().hex[:12]}"
        _split(training_features(spark, root)).write.parquet(fresh)
        fs.rename(spark, fresh, path)
    return spark.read.parquet(path)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return training_split(spark, root).select(KEY, LABEL, "is_test")


def class_weight(spark: SparkSession, root: str) -> DataFrame:
    """Class weights of the training split, from one count per class.

    The split's test quotas are exact, so what they leave is the training set.
    """
    counts = sampling.class_counts(training_features(spark, root).select(LABEL), LABEL)
    quotas = sampling.test_quotas(counts, TEST_FRACTION) if counts else {}
    train = spark.createDataFrame(
        [tuple(counts.get(c, 0) - quotas.get(c, 0) for c in (0, 1))],
        "negatives long, positives long")
    return sampling.weights_of(train)


def weighted_train(split: DataFrame) -> DataFrame:
    train = split.where(~F.col("is_test"))
    weight = sampling.class_weight(train, LABEL).first()["positive_weight"] or 1.0
    return sampling.with_class_weight(train, LABEL, weight)


def fitted(spark: SparkSession, root: str, candidate: models.Candidate) -> PipelineModel:
    """A candidate fitted on the training split of the nine features (stored and reused)."""
    path = f"{ml_folder(spark, root)}/training/{candidate.tag()}"

    def fit():
        rows = training_split(spark, root)
        return models.fit_candidate(candidate, LABEL, TRAINING_CATEGORICAL, TRAINING_NUMERIC,
                                    rows, weighted_train(rows))
    return stored_or_fit(path, spark, fit)


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    return models.tree_table(spark, fitted(spark, root, models.BOOSTED_TREES))


def train_compact_trees(spark: SparkSession, root: str) -> DataFrame:
    return models.tree_table(spark, fitted(spark, root, models.COMPACT_TREES))


def score_orders(spark: SparkSession, root: str) -> DataFrame:
    model = fitted(spark, root, models.BOOSTED_TREES)
    return models.score(model, training_features(spark, root), [KEY])


def _test_rows(spark: SparkSession, root: str) -> DataFrame:
    return training_split(spark, root).where(F.col("is_test")).drop("is_test")


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    return sampling.sample_rows(_test_rows(spark, root), EXPLAIN_ROWS, KEY, SEED)


def explain_rows(spark: SparkSession, model: PipelineModel, rows: DataFrame,
             names, folder: str, key: str = KEY) -> DataFrame:
    """Per row and feature: the feature's value, NULL if missing, and its SHAP value."""
    prepared = PipelineModel(stages=model.stages[:-1]).transform(rows)
    ensemble = shap.path_ensemble(spark, models.booster(model), folder)
    partitions = max(1, spark.sparkContext.defaultParallelism)
    values = shap.explain(spark, prepared, ensemble, key, names, models.FEATURES, partitions)
    # The model's stand-in for a missing number is not a value of the row.
    return values.withColumn("feature_value", F.nullif("feature_value", F.lit(models.MISSING_NUMBER)))


def tree_shap(spark: SparkSession, root: str) -> DataFrame:
    model = fitted(spark, root, models.BOOSTED_TREES)
    return explain_rows(spark, model, sample_rows(spark, root), TRAINING_FEATURES,
                    run_folder(spark, "trees"))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return shap.feature_importance(tree_shap(spark, root))


def select_features(spark: SparkSession, root: str) -> DataFrame:
    return shap.select_features(feature_importance(spark, root), MIN_RATIO)


def _prediction_columns(scored: DataFrame, name: str) -> DataFrame:
    return scored.select(
        *[F.col(encoding.code_column(c)).cast("int").alias(encoding.code_column(c))
          for c in TRAINING_CATEGORICAL],
        *TRAINING_NUMERIC,
        F.col(LABEL).alias("actual_late_delivery_risk"),
        "predicted_late_delivery_risk", "late_probability",
        F.lit(name).alias("model_used"))


def _predict(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    keep = [encoding.code_column(c) for c in TRAINING_CATEGORICAL] + list(TRAINING_NUMERIC) + [LABEL]
    return _prediction_columns(models.score(model, rows, keep), name)


def prediction_table(spark: SparkSession, root: str) -> DataFrame:
    """Test-set predictions of the boosted-tree candidate, also exported as CSV."""
    model = fitted(spark, root, models.BOOSTED_TREES)
    predictions = _predict(model, _test_rows(spark, root), models.BOOSTED_TREES.name)
    export_csv(predictions, f"{ml_folder(spark, root)}/exports/predictions_boosted_trees")
    return predictions


# --- runs ----------------------------------------------------------------------------------

def record_run(spark: SparkSession, runs_path: str, experiment: str, name: str,
               params: dict, scores: dict, model_path: str | None) -> None:
    """Append one run (parameters, metrics, model path) to the runs table."""
    row = [(experiment, name, {k: str(v) for k, v in params.items()},
            {k: (None if v is None else float(v)) for k, v in scores.items()},
            model_path, datetime.now(timezone.utc).replace(tzinfo=None))]
    schema = ("experiment string, model_name string, params map<string,string>, "
              "metrics map<string,double>, model_path string, recorded_at timestamp_ntz")
    spark.createDataFrame(row, schema).write.mode("append").parquet(runs_path)


def evaluate(spark: SparkSession, model: PipelineModel, test: DataFrame) -> dict:
    scored = models.score(model, test, [LABEL]).select(
        F.col(LABEL).alias("actual"), F.col("late_probability").alias("score"),
        F.col("predicted_late_delivery_risk").alias("predicted"))
    row = metrics.classification_metrics(scored).first().asDict()
    row["auc"] = metrics.roc_auc_value(scored)
    return row


def training_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit both candidates, keep the higher test AUC, save it and export its predictions."""
    folder = ml_folder(spark, root)
    test = _test_rows(spark, root)
    results = []
    both = fit_together([lambda c=candidate: fitted(spark, root, c) for candidate in models.CANDIDATES])
    for position, (candidate, model) in enumerate(zip(models.CANDIDATES, both)):
        scores = evaluate(spark, model, test)
        record_run(spark, f"{folder}/runs", EXPERIMENT, candidate.name, candidate.params(),
                   scores, f"{folder}/training/{candidate.tag()}")
        results.append((position, candidate, model, scores))
    best = max(results, key=lambda r: (r[3]["auc"] if r[3]["auc"] is not None else -1.0, -r[0]))
    _, candidate, model, _ = best
    _publish(spark, model, f"{folder}/winner")
    predictions = _predict(model, test, candidate.name)
    export_csv(predictions, f"{folder}/exports/predictions")
    return predictions


def winner_model(spark: SparkSession, root: str) -> PipelineModel:
    path = f"{ml_folder(spark, root)}/winner"
    if not fs.exists(spark, path):
        training_job(spark, root)
    return models.load(path)


def score_new_orders(spark: SparkSession, root: str) -> DataFrame:
    """Score items of new orders from the snapshots with the stored winning model.

    Items absent from the base extract are found with an anti join; each
    item is scored once (its first row in feature order). A category value
    never seen in training gets the code one past the largest.
    """
    model = encoding.set_unseen_codes(winner_model(spark, root), "keep")
    base = extracts.read_extract(spark, root, extracts.ORDERS)
    updates = extracts.read_extract(spark, root, extracts.ORDER_UPDATES)
    new = (snapshots.latest_source_rows(updates).drop(snapshots.SNAPSHOT_COLUMN)
           .join(base.select(KEY), on=KEY, how="left_anti"))
    fct = marts.fct_orders(staging.stg_orders(extracts.load_order_snapshot(new)))
    complete = fct.where(F.greatest(*[F.col(c).isNull() for c in TRAINING_FEATURES]) == F.lit(False))
    # New orders have no outcome yet, so no label is required.
    first = complete.groupBy(KEY).agg(F.min(F.struct(*TRAINING_FEATURES)).alias("r")) \
        .select(KEY, "r.*")
    return models.score(model, first, [KEY])


# --- feature selection ----------------------------------------------------------------------

def _encoded_candidates(spark: SparkSession, root: str) -> DataFrame:
    rows = candidate_features(spark, root)
    encoder = encoding.fit_encoder(rows, CANDIDATE_CATEGORICAL)
    encoded = encoding.encode(encoder, rows, CANDIDATE_CATEGORICAL)
    return encoded.select(KEY, LABEL,
                          *[F.col(encoding.code_column(c)).alias(c) if c in CANDIDATE_CATEGORICAL
                            else F.col(c) for c in CANDIDATE_COLUMNS])


def usable_features(encoded: DataFrame) -> DataFrame:
    """Per candidate: NULL rows, distinct non-NULL values and whether it is kept.

    Distinct values come from one (feature, value) shuffle with map-side
    de-duplication instead of nineteen separate distinct aggregates.
    """
    nulls = encoded.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c)
                          for c in CANDIDATE_COLUMNS]) \
        .unpivot([], list(CANDIDATE_COLUMNS), "feature", "null_rows")
    pairs = encoded.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in CANDIDATE_COLUMNS])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("feature").agg(F.count(F.lit(1)).alias("distinct_values"))
    joined = nulls.join(distinct, on="feature", how="left")
    dv = F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint")
    return joined.select("feature", F.col("null_rows").cast("bigint").alias("null_rows"),
                         dv.alias("distinct_values"),
                         ((F.col("null_rows") == 0) & (dv > 1)).alias("kept"))


def drop_unusable_features(spark: SparkSession, root: str) -> DataFrame:
    return usable_features(_encoded_candidates(spark, root))


def feature_selection_job(spark: SparkSession, root: str, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Rank the usable candidates by mean |SHAP| of a boosted model fitted on all rows."""
    folder = ml_folder(spark, root)
    checkpoint_root(spark)
    encoded = _encoded_candidates(spark, root).checkpoint()
    usable = usable_features(encoded)
    kept = [r["feature"] for r in usable.where("kept").collect()]
    kept = [c for c in CANDIDATE_COLUMNS if c in kept]
    weight = sampling.class_weight(encoded, LABEL).first()["positive_weight"] or 1.0
    path = f"{folder}/selection/{models.BOOSTED_TREES.tag()}"

    def fit():
        return models.fit_candidate(models.BOOSTED_TREES, LABEL, (), kept, encoded,
                                    sampling.with_class_weight(encoded, LABEL, weight))
    model = stored_or_fit(path, spark, fit)
    sample = sampling.sample_rows(encoded, SELECTION_EXPLAIN_ROWS, KEY, SEED)
    values = explain_rows(spark, model, sample, kept, run_folder(spark, "selection-trees"))
    importance = shap.feature_importance(values).checkpoint()
    ranked = shap.select_features(importance, min_ratio)
    result = importance.join(ranked.select("feature", "rank", "selected"), on="feature") \
        .orderBy("rank").select("feature", "mean_abs_shap", "importance_ratio", "selected")
    export_csv(result, f"{folder}/exports/feature_importance")
    chosen = ranked.orderBy("rank").select("feature", "selected").collect()
    write_json_object(spark, {
        "min_ratio": min_ratio,
        "selected_features": [r["feature"] for r in chosen if r["selected"]],
        "dropped_features": [r["feature"] for r in chosen if not r["selected"]],
    }, f"{folder}/exports/selection")
    return result


def selected_feature_list(spark: SparkSession, root: str) -> list[str]:
    path = f"{ml_folder(spark, root)}/exports/selection"
    if not fs.exists(spark, path):
        feature_selection_job(spark, root)
    chosen = read_json_object(spark, path).get("selected_features") or []
    return chosen or list(TRAINING_FEATURES)


def retrain_with_selected_features(spark: SparkSession, root: str) -> DataFrame:
    """Both candidates refitted on the selected features, with test metrics and the winner."""
    folder = ml_folder(spark, root)
    selected = selected_feature_list(spark, root)
    categorical = [c for c in selected if c in CANDIDATE_CATEGORICAL]
    numeric = [c for c in selected if c not in CANDIDATE_CATEGORICAL]
    rows = candidate_features(spark, root)
    split = _split(rows.select(KEY, LABEL, *selected))
    test = split.where(F.col("is_test")).drop("is_test")
    out = []
    train = weighted_train(split)
    paths = [f"{folder}/retrained/{candidate.tag()}-{_digest(selected)}" for candidate in models.CANDIDATES]
    both = fit_together([
        lambda c=candidate, p=path: stored_or_fit(p, spark, lambda: models.fit_candidate(
            c, LABEL, categorical, numeric, split, train))
        for candidate, path in zip(models.CANDIDATES, paths)])
    for position, (candidate, path, model) in enumerate(zip(models.CANDIDATES, paths, both)):
        scores = evaluate(spark, model, test)
        params = dict(candidate.params(), features=",".join(selected))
        record_run(spark, f"{folder}/runs", EXPERIMENT, f"{candidate.name}_selected", params,
                   scores, path)
        out.append((position, candidate.name, scores))
    best = max(out, key=lambda r: (r[2]["auc"] if r[2]["auc"] is not None else -1.0, -r[0]))
    winner = next(c for c in models.CANDIDATES if c.name == best[1])
    _publish(spark, models.load(f"{folder}/retrained/{winner.tag()}-{_digest(selected)}"),
             f"{folder}/retrained_winner")
    rows_out = [(name, selected, s["auc"], s["accuracy"], s["precision"], s["recall"], s["f1"],
                 name == best[1]) for _, name, s in out]
    return spark.createDataFrame(rows_out, "model_used string, features array<string>, "
                                 "auc double, accuracy double, precision double, recall double, "
                                 "f1 double, winner boolean")
