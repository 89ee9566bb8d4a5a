"""Boosted-tree candidates for late delivery, their pipelines and storage.

A candidate is one Spark ML ``Pipeline``: the categorical encoders, a vector
of the features, and a ``GBTClassifier`` weighted by the late-class weight.
The trees grow level by level over the whole distributed training set (see
:mod:`shipwise.ml.boosting`); only the trees come back to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.ml import encoding, sampling
from shipwise.ml.boosting import BoostedTrees
from shipwise.ml.features import KEY
from shipwise.session import checkpoint_root

FEATURES = "features"
WEIGHT = "weight"
# Trees are fitted on at most this many training rows, drawn by a seeded hash.
# Every tree passes over them once per level, so the bound keeps a fit's time
# from growing with the extract.
FIT_ROWS = 5_000_000
# Each level of each tree is a job over all training rows. With many small
# tasks most of its time goes to starting them, so there are no more than
# this, unless they would get more than FIT_TASK_ROWS rows each.
FIT_TASKS = 24
FIT_TASK_ROWS = 250_000
# Spark's trees take no missing values; a missing number becomes this value,
# below any real one, so a split can still send missing values their own way.
MISSING_NUMBER = -1.0e9


@dataclass(frozen=True)
class Candidate:
    """Settings of one boosted-tree candidate."""

    name: str
    max_depth: int
    subsampling_rate: float
    min_instances_per_node: int = 1
    trees: int = 200
    step_size: float = 0.1
    feature_subset: str = "0.8"
    seed: int = 42
    max_bins: int = 32

    def params(self) -> dict[str, str]:
        return {"trees": str(self.trees), "max_depth": str(self.max_depth),
                "learning_rate": str(self.step_size),
                "row_sampling": str(self.subsampling_rate),
                "feature_sampling": self.feature_subset,
                "min_rows_per_leaf": str(self.min_instances_per_node), "seed": str(self.seed),
                "bins": str(self.max_bins)}

    def tag(self) -> str:
        """Name plus a digest of the settings, naming the folder a fit is stored in."""
        digest = hashlib.sha1(repr(sorted(self.params().items())).encode()).hexdigest()[:8]
        return f"{self.name}-{digest}"


# First candidate: 200 trees of depth up to 6, rows and features sampled at 0.8.
BOOSTED_TREES = Candidate("boosted_trees", max_depth=6, subsampling_rate=0.8)
# Second candidate: smaller trees, at least 20 rows per leaf, no row sampling.
# Depth 4 keeps every tree within 16 leaves, under the 31-leaf cap (a depth-5
# tree can reach 32 leaves and Spark has no leaf cap).
COMPACT_TREES = Candidate("compact_trees", max_depth=4, subsampling_rate=1.0,
                          min_instances_per_node=20)
CANDIDATES = (BOOSTED_TREES, COMPACT_TREES)


def classifier(candidate: Candidate, label: str) -> BoostedTrees:
    return BoostedTrees(GBTClassifier(
        featuresCol=FEATURES, labelCol=label, weightCol=WEIGHT, maxIter=candidate.trees,
        maxDepth=candidate.max_depth, stepSize=candidate.step_size,
        subsamplingRate=candidate.subsampling_rate,
        featureSubsetStrategy=candidate.feature_subset,
        minInstancesPerNode=candidate.min_instances_per_node, maxBins=candidate.max_bins,
        seed=candidate.seed, cacheNodeIds=False))


def filled_column(name: str) -> str:
    return f"{name}__filled"


def feature_inputs(categorical: Sequence[str], numeric: Sequence[str]) -> list[str]:
    return [encoding.code_column(c) for c in categorical] + [filled_column(c) for c in numeric]


def missing_number_stage(numeric: Sequence[str]) -> SQLTransformer:
    """Copies of the numeric features with NULL and NaN replaced by ``MISSING_NUMBER``."""
    parts = [f"CASE WHEN `{c}` IS NULL OR isnan(CAST(`{c}` AS DOUBLE)) THEN {MISSING_NUMBER} "
             f"ELSE CAST(`{c}` AS DOUBLE) END AS `{filled_column(c)}`" for c in numeric]
    body = ", ".join(parts) if parts else "1 AS `__no_numeric`"
    return SQLTransformer(statement=f"SELECT *, {body} FROM __THIS__")


def arranged_for_training(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` dealt and sorted by ``columns`` over a number of partitions that suits its size.

    It is at most ``spark.sql.shuffle.partitions``. The trees draw their row
    samples by partition, so a fixed arrangement makes fits of the same rows,
    seed and setting equal, at any size.
    """
    partitions = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                     max(FIT_TASKS, -(-df.count() // FIT_TASK_ROWS)))
    return df.repartition(partitions, *columns).sortWithinPartitions(*columns)


def fit_candidate(candidate: Candidate, label: str, categorical: Sequence[str],
                  numeric: Sequence[str], all_rows: DataFrame, train: DataFrame,
                  fit_rows: int = FIT_ROWS) -> PipelineModel:
    """Encoders fitted on every labelled row, the trees on ``fit_rows`` weighted training rows.

    The result is one ``PipelineModel`` (encoders, feature vector, trees), so
    scoring and saving carry the encoders with the trees.

    The feature vectors are checkpointed first: every level of every tree is a
    job that would otherwise carry the plan behind them to each of its tasks.
    """
    encoder_stages = list(encoding.fit_encoder(all_rows, categorical).stages) if categorical else []
    prepare = encoder_stages + [missing_number_stage(numeric)]
    prepare.append(VectorAssembler(inputCols=feature_inputs(categorical, numeric), outputCol=FEATURES))
    if train.count() > fit_rows:
        train = sampling.sample_rows(train, fit_rows, KEY, candidate.seed)
    vectors = PipelineModel(stages=prepare).transform(arranged_for_training(train, train.columns))
    checkpoint_root(train.sparkSession)
    trees = classifier(candidate, label).fit(vectors.select(FEATURES, label, WEIGHT).checkpoint())
    return PipelineModel(stages=[*prepare, trees])


def booster(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``late_probability`` and ``predicted_late_delivery_risk``."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p.alias("late_probability"),
                         F.when(p >= 0.5, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
                         .alias("predicted_late_delivery_risk"))


def tree_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per tree: index, node count and depth."""
    trees = booster(model).trees
    return spark.createDataFrame([(i, t.numNodes, t.depth) for i, t in enumerate(trees)],
                                 "tree int, nodes int, depth int")


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
