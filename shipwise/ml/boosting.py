"""Gradient-boosted trees whose rows stay in the tasks as arrays.

These are the trees of ``GBTClassifier``: logistic loss, first-order residuals, splits by
variance. That estimator handles one row at a time at each level of each tree, which takes most
of a large fit's time. Here the rows are cached as NumPy arrays, many rows to a record. A level is
one Spark job that adds up rows, weights and residuals per node, feature and bin; only these sums
reach the driver, which picks the splits. For each split node only the smaller child is summed.
With few rows most time goes to starting jobs, and Spark's own estimator is used.

Weights and residuals are rounded to multiples of a power of two that keeps about 50 bits of
their total. Sums are therefore exact, and the trees do not depend on how the rows are dealt over
the tasks.

The result is an ordinary ``GBTClassificationModel``.
"""

from __future__ import annotations

import json
import math
import pickle
import time
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.session import checkpoint_root, run_folder

# With fewer rows than this, ``GBTClassifier`` itself takes no longer for 200 trees.
ARRAY_ROWS = 500_000
# Rows of one record, and the fewest that are worth a task.
SHARE_ROWS = 50_000
# Rows that the bins of the features are taken from, as many as GBTClassifier takes.
BIN_ROWS = 10_000
# The rows' margins depend on all earlier trees; they are checkpointed after this many.
CHECKPOINT_TREES = 25
NODES = ("treeID int, id int, prediction double, weight double, residual double, rows long, "
         "gain double, child int, feature int, threshold double")


@dataclass(frozen=True)
class Settings:
    trees: int
    depth: int
    step: float
    row_rate: float
    feature_rate: float
    min_rows: int
    bins: int
    seed: int


def settings_of(trees: GBTClassifier) -> Settings:
    subset = trees.getFeatureSubsetStrategy()
    return Settings(trees.getMaxIter(), trees.getMaxDepth(), trees.getStepSize(),
                    trees.getSubsamplingRate(), 1.0 if subset == "all" else float(subset),
                    trees.getMinInstancesPerNode(), trees.getMaxBins(), trees.getSeed())


def draws(ids: np.ndarray, seed: int) -> np.ndarray:
    """A number in [0, 1) for each row id, fixed by the seed."""
    x = ids.astype(np.uint64) + np.uint64(seed % (1 << 32) + 1) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


def thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` thresholds, midway between neighbouring values.

    If there are more distinct values than bins, each bin gets about as many values.
    """
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) < bins:
        return midpoints
    below = np.cumsum(counts)[:-1]
    wanted = np.searchsorted(below, np.arange(1, bins) * len(values) / bins)
    return midpoints[np.unique(np.minimum(wanted, len(midpoints) - 1))]


def best_splits(sums: np.ndarray, allowed: np.ndarray, min_rows: int) -> tuple[np.ndarray, ...]:
    """Each node's best gain, its feature and bin, and the (rows, weight, residual) left of it.

    ``sums`` holds rows, weight and weighted residual by node, feature and bin.
    """
    left = sums.cumsum(-1)[..., :-1]
    total = sums.sum(-1, keepdims=True)
    right = total - left
    valid = (left[0] >= min_rows) & (right[0] >= min_rows) & allowed[:, :, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = left[2] ** 2 / left[1] + right[2] ** 2 / right[1] - total[2] ** 2 / total[1]
    gains = np.where(valid, gains, -np.inf).reshape(len(allowed), -1)
    best = gains.argmax(1)
    node = np.arange(len(best))
    feature, cut = np.divmod(best, left.shape[-1])
    return gains[node, best], feature, cut, left[:, node, feature, cut]


@dataclass(frozen=True)
class Tree:
    """Nodes by number. A leaf is its own child, and no bin lies beyond its cut."""

    number: int
    child: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    stats: np.ndarray
    depth: int = 0

    def predictions(self) -> np.ndarray:
        rows, weight, residual = self.stats
        return np.divide(residual, weight, out=np.zeros(len(rows)), where=weight > 0)

    def grown(self, parents: np.ndarray, features: np.ndarray, cuts: np.ndarray, gains: np.ndarray,
              stats: np.ndarray, bins: int) -> Tree:
        """The tree with two more leaves, in turn left and right, under each of ``parents``."""
        leaves = len(self.child) + np.arange(2 * len(parents))
        child, feature = np.append(self.child, leaves), np.append(self.feature, np.zeros_like(leaves))
        cut, gain = np.append(self.cut, np.full(len(leaves), bins)), np.append(self.gain, np.full(len(leaves), -1.0))
        child[parents], feature[parents], cut[parents], gain[parents] = leaves[::2], features, cuts, gains
        return Tree(self.number, child, feature, cut, gain, np.concatenate([self.stats, stats], 1), self.depth + 1)


@dataclass(frozen=True)
class Share:
    """Some of the training rows, with each value replaced by its bin's number."""

    bins: np.ndarray
    late: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    margin: np.ndarray

    def places(self, tree: Tree) -> np.ndarray:
        """The node of ``tree`` that each row ends in."""
        place, rows = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids))
        for _ in range(tree.depth):
            place = tree.child[place] + (self.bins[tree.feature[place], rows] > tree.cut[place])
        return place

    def after(self, tree: Tree, step: float) -> Share:
        return replace(self, margin=self.margin + step * tree.predictions()[self.places(tree)])

    def sums(self, tree: Tree, nodes: np.ndarray, s: Settings, unit: float) -> np.ndarray:
        """Rows, weight and weighted residual of the tree's drawn rows, by node, feature and bin."""
        slot = np.full(len(tree.child), -1)
        slot[nodes] = np.arange(len(nodes))
        at = slot[self.places(tree)]
        rows = np.flatnonzero((at >= 0) & (draws(self.ids, s.seed + tree.number + 1) < s.row_rate))
        at, weight, residual = at[rows] * s.bins, self.weight[rows], 2.0 * self.late[rows] - 1
        if tree.number:  # The first tree fits the labels themselves.
            residual = 4 * residual / (1 + np.exp(2 * residual * self.margin[rows]))
        residual = np.round(weight * residual / unit) * unit
        out = np.empty((3, len(nodes), len(self.bins), s.bins))
        for feature, bins in enumerate(self.bins):
            key = at + bins[rows]
            for i, values in enumerate((None, weight, residual)):
                out[i, :, feature] = np.bincount(key, values, len(nodes) * s.bins).reshape(len(nodes), -1)
        return out


def grow_tree(shares: RDD, number: int, s: Settings, unit: float) -> Tree:
    def sums(nodes: np.ndarray) -> np.ndarray:
        now = tree
        return sum(shares.mapPartitions(
            lambda part: [sum(share.sums(now, nodes, s, unit) for share in part)]).collect())

    rng = np.random.default_rng((s.seed % (1 << 32), number))
    level = np.zeros(1, np.int64)
    tree = Tree(number, level, level, np.array([s.bins]), np.array([-1.0]), np.zeros((3, 1)))
    found = sums(level)
    tree = replace(tree, stats=found[:, :, 0].sum(-1))
    for depth in range(1, s.depth + 1):
        width = found.shape[2]
        picked = rng.random((len(level), width)).argsort(1) < math.ceil(s.feature_rate * width)
        gains, features, cuts, left = best_splits(found, picked, s.min_rows)
        split = gains > 1e-12 * tree.stats[1, level]
        if not split.any():
            break
        parents = level[split]
        both = np.stack([left[:, split], tree.stats[:, parents] - left[:, split]], 2).reshape(3, -1)
        level = len(tree.child) + np.arange(2 * len(parents))
        tree = tree.grown(parents, features[split], cuts[split], gains[split] / tree.stats[1, parents], both, s.bins)
        if depth < s.depth:
            # The larger child has what the smaller one leaves.
            smaller, pair = (both[0, 1::2] < both[0, ::2]).astype(np.int64), np.arange(len(parents)) * 2
            counted, parent = sums(level[pair + smaller]), found[:, split]
            found = np.empty((3, len(level), *counted.shape[2:]))
            found[:, pair + smaller], found[:, pair + 1 - smaller] = counted, parent - counted
    return tree


def grow_trees(shares: RDD, s: Settings, unit: float) -> Iterator[Tree]:
    before = None
    for number in range(s.trees):
        shares.persist(StorageLevel.MEMORY_AND_DISK)
        tree = grow_tree(shares, number, s, unit)
        yield tree
        if before is not None:
            before.unpersist()
        before, step = shares, s.step if number else 1.0
        shares = before.map(lambda share, tree=tree, step=step: share.after(tree, step))
        if (number + 1) % CHECKPOINT_TREES == 0:
            shares.checkpoint()
    before.unpersist()


class BoostedTrees:
    """Fits what ``trees`` describes; rows have its feature, label and weight columns."""

    def __init__(self, trees: GBTClassifier) -> None:
        self.trees = trees

    def fit(self, rows: DataFrame) -> GBTClassificationModel:
        spark, trees, s = rows.sparkSession, self.trees, settings_of(self.trees)
        if rows.count() < ARRAY_ROWS:
            return trees.fit(rows)
        checkpoint_root(spark)
        rows = rows.select(
            F.monotonically_increasing_id().alias("id"),
            vector_to_array(trees.getFeaturesCol()).alias("x"),
            F.col(trees.getLabelCol()).cast("double").alias("late"),
            F.col(trees.getWeightCol()).cast("double").alias("weight"))
        count, total = rows.agg(F.count("*"), F.sum("weight")).first()
        unit = 2.0 ** (math.ceil(math.log2(4 * total)) - 50)
        part = F.pmod(F.xxhash64("id", F.lit(s.seed)), F.lit(count)) < BIN_ROWS
        values = np.array([r[0] for r in rows.where(part | F.lit(count <= BIN_ROWS)).select("x").collect()])
        cuts = [thresholds(column, s.bins) for column in values.T]

        def packed(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            x, late, weight, ids = (np.concatenate(column) for column in zip(*parts))
            bins = np.array([np.searchsorted(c, column) for c, column in zip(cuts, x.reshape(-1, len(cuts)).T)],
                            np.min_scalar_type(s.bins))
            share = Share(bins, late.astype(np.int8), np.round(weight / unit) * unit, ids, np.zeros(len(ids)))
            return pa.RecordBatch.from_pydict({"share": [pickle.dumps(share)]})

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts, held = [], 0
            for b in batches:
                parts.append((b["x"].flatten().to_numpy(), *(b[c].to_numpy() for c in ("late", "weight", "id"))))
                held += b.num_rows
                if held >= SHARE_ROWS:
                    yield packed(parts)
                    parts, held = [], 0
            if held:
                yield packed(parts)

        tasks = min(spark.sparkContext.defaultParallelism, -(-count // SHARE_ROWS))
        shares = rows.coalesce(tasks).mapInArrow(pack, "share binary").rdd.map(lambda r: pickle.loads(r[0]))
        nodes = []
        for tree in grow_trees(shares, s, unit):
            inner = tree.child != np.arange(len(tree.child))
            nodes += [(tree.number, i, *map(float, (p, w, r)), int(n), float(g), int(c) if up else -1,
                       int(f) if up else -1, float(cuts[f][cut]) if up else 0.0)
                      for i, (p, n, w, r, g, c, f, cut, up) in enumerate(zip(
                          tree.predictions(), *tree.stats, tree.gain, tree.child, tree.feature, tree.cut, inner))]
        return self._model(spark.createDataFrame(nodes, NODES).coalesce(1), len(cuts))

    def _model(self, nodes: DataFrame, width: int) -> GBTClassificationModel:
        """The model with these nodes, by way of the files that Spark loads such a model from."""
        spark, trees = nodes.sparkSession, self.trees
        folder = run_folder(spark, "grown-trees")
        inner = F.col("child") >= 0
        nodes.select("treeID", F.struct(
            "id", "prediction", F.lit(0.0).alias("impurity"),
            F.array("weight", "residual", F.lit(0.0)).alias("impurityStats"), F.col("rows").alias("rawCount"),
            "gain", F.col("child").alias("leftChild"),
            F.when(inner, F.col("child") + 1).otherwise(-1).alias("rightChild"),
            F.struct(F.col("feature").alias("featureIndex"),
                     F.when(inner, F.array("threshold")).otherwise(F.array().cast("array<double>"))
                     .alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories")).alias("split"),
        ).alias("nodeData")).write.parquet(f"{folder}/data")

        def described(kind: str, uid: str, params: dict, defaults: dict, **more) -> str:
            return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": int(time.time() * 1000),
                               "sparkVersion": spark.version, "uid": uid, "paramMap": params,
                               "defaultParamMap": defaults, **more})
        params = {p.name: trees.getOrDefault(p) for p in trees.params if trees.isSet(p)}
        defaults = {p.name: trees.getOrDefault(p) for p in trees.params if trees.hasDefault(p) and not trees.isSet(p)}
        one = described("regression.DecisionTreeRegressionModel", f"{trees.uid}_tree",
                        {"maxDepth": trees.getMaxDepth()}, {"impurity": "variance"})
        count = trees.getMaxIter()
        spark.createDataFrame([(i, one, trees.getStepSize() if i else 1.0) for i in range(count)],
                              "_1 int, _2 string, _3 double").write.parquet(f"{folder}/treesMetadata")
        text = described("classification.GBTClassificationModel", trees.uid, params, defaults,
                         numFeatures=width, numTrees=count)
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{folder}/metadata")
        return GBTClassificationModel.load(folder)
