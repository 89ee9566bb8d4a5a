"""Mixing sources to target weights.

Documents hang on a tree of levels (domain, language, source). A token budget is handed down
from the root: each node's budget is split among its children by weight, and a child gets no
more than its subtree can supply (its tokens times ``max_epochs``). What a short child leaves
goes to its siblings; only what a whole subtree lacks goes up to the siblings of its ancestor.

Each leaf then takes whole epochs of its documents and, from one more epoch in a seeded
order, the prefix that fits its budget. The prefix is found by counting tokens per slice of
the order, so only the documents of the last slice are ranked one by one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwise.llm.tables import read_table, stored, unused
from shipwise.llm.words import words_of

SLICES = 4096


@dataclass(frozen=True)
class Mixture:
    """``weights[level][value]`` are relative weights (1 where missing) of a level's values.

    ``share`` of all available tokens is the total budget. A leaf is repeated at most
    ``max_epochs`` times.
    """

    levels: tuple[str, ...]
    weights: dict[str, dict[str, float]] = field(default_factory=dict)
    share: float = 0.5
    max_epochs: int = 2
    seed: int = 7

    def weight(self, level: str) -> Column:
        """The weight of the level's value in each row."""
        out = F.lit(1.0)
        for value, weight in self.weights.get(level, {}).items():
            out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
        return out


def leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each leaf's ``budget`` to a table of leaves with their ``tokens``.

    ``leaves`` has one row per combination of the levels. Children are filled from the one
    that is short first (least supply per weight), so the level at which the rest shares
    by weight follows from running sums over the siblings. A weight of 0 gives no budget.
    """
    levels = list(mixture.levels)
    supply = leaves.withColumn("supply", F.col("tokens").cast("double") * mixture.max_epochs)
    plan = supply.groupBy().agg((F.sum("tokens") * mixture.share).alias("budget"))
    for depth, level in enumerate(levels):
        parents = levels[:depth]
        nodes = (supply.groupBy(*parents, level).agg(F.sum("supply").alias("supply"))
                 .withColumn("weight", mixture.weight(level)).filter("weight > 0"))
        if parents:
            same = [F.col(f"n.{p}").eqNullSafe(F.col(f"p.{p}")) for p in parents]
            nodes = nodes.alias("n").join(plan.alias("p"), same).select("n.*", "p.budget")
        else:
            nodes = nodes.join(F.broadcast(plan))  # one row: the whole budget
        siblings = Window.partitionBy(*[F.col(p) for p in parents] or [F.lit(0)])
        filled = siblings.orderBy(F.col("supply") / F.col("weight"), level)
        before = filled.rowsBetween(Window.unboundedPreceding, -1)
        after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        left = F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))
        fair = left * F.col("weight") / F.sum("weight").over(after)
        nodes = nodes.withColumn("fair", fair).withColumn("short", F.col("fair") >= F.col("supply"))
        # Every sibling after the first one that is not short shares at that one's rate.
        rate = F.first(F.when(~F.col("short"), F.col("fair") / F.col("weight")), True).over(
            filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        plan = nodes.select(*parents, level, F.least(
            F.col("supply"), F.coalesce(rate * F.col("weight"), F.col("supply"))).alias("budget"))
    same = [F.col(f"l.{level}").eqNullSafe(F.col(f"p.{level}")) for level in levels]
    return leaves.alias("l").join(plan.alias("p"), same, "left").select(
        "l.*", F.coalesce("p.budget", F.lit(0.0)).alias("budget"))


def mix(docs: DataFrame, mixture: Mixture, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The selected documents with all their columns and ``copies``, the times each is used.

    Level columns must exist in ``docs``; a NULL value is a source of its own. Tokens are
    words; texts without words are never selected. Repeated keys are separate rows that are
    selected together or not at all. If ``docs`` has a column ``copies``, the new one gets an
    underscore.
    """
    levels = list(mixture.levels)
    order = F.xxhash64(F.lit(mixture.seed), F.col(key))
    sized = docs.select(
        key, *levels, F.size(words_of(F.col(text))).cast("long").alias("tokens"),
        order.alias("at")).filter("tokens > 0").withColumn("slice", F.pmod("at", F.lit(SLICES)))
    sized = stored(sized, "mixture-tokens")
    slices = stored(sized.groupBy(*levels, "slice").agg(F.sum("tokens").alias("tokens")),
                    "mixture-slices")
    leaves = leaf_budgets(slices.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), mixture)
    leaves = leaves.select(
        *levels, F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("epochs"),
        (F.col("budget") - F.col("tokens") * F.floor(F.col("budget") / F.col("tokens") + 1e-9))
        .alias("rest"))
    running = Window.partitionBy(*levels).orderBy("slice")
    same = [F.col(f"s.{level}").eqNullSafe(F.col(f"l.{level}")) for level in levels]
    last = (slices.withColumn("upto", F.sum("tokens").over(running)).alias("s")
            .join(leaves.alias("l"), same).select("s.*", "l.epochs", "l.rest")
            .groupBy(*levels, "epochs", "rest").agg(
                F.min(F.when(F.col("upto") > F.col("rest"), F.col("slice"))).alias("edge"),
                F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))).alias("taken")))
    last = stored(last, "mixture-plan")

    same = [F.col(f"d.{level}").eqNullSafe(F.col(f"p.{level}")) for level in levels]
    ranked = Window.partitionBy(*levels).orderBy("at", key)
    edge = (sized.alias("d").join(last.alias("p"), [*same, F.col("d.slice") == F.col("p.edge")])
            .select("d.*", (F.col("p.rest") - F.coalesce("p.taken", F.lit(0))).alias("room"))
            .withColumn("upto", F.sum("tokens").over(ranked))
            .filter("upto <= room").select(F.col(key).alias("edge_key")).distinct())
    # Stored, the few keys have a known size, so the texts need not be shuffled to meet them.
    edge = stored(edge, "mixture-edges")
    at, has_words = unused(docs, "mixed_slice"), unused(docs, "mixed_words")
    own = docs.withColumns({at: F.pmod(order, F.lit(SLICES)),
                            has_words: F.length(F.regexp_replace(
                                F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")) > 0})
    same = [F.col(f"o.{level}").eqNullSafe(F.col(f"p.{level}")) for level in levels]
    joined = (own.filter(F.col(has_words)).alias("o").join(last.alias("p"), same)
              .join(edge.alias("e"), F.col(f"o.{key}") == F.col("e.edge_key"), "left"))
    copies = unused(docs, "copies")
    part = (F.col("p.edge").isNull() & (F.col("p.rest") > 0)) | (
        F.col(f"o.{at}") < F.col("p.edge")) | F.col("e.edge_key").isNotNull()
    return (joined.select(*[F.col(f"o.`{c}`") for c in docs.columns],
                          (F.col("p.epochs") + F.coalesce(part, F.lit(False)).cast("long"))
                          .alias(copies))
            .filter(F.col(copies) > 0))


LONG_TEXT = 4000


def corpus_mixture(docs: DataFrame) -> tuple[DataFrame, Mixture]:
    """``docs`` with a ``domain``, long-form or short-form text, and the mixture over it.

    Long texts and English are rarer in raw crawls than wanted, so both weigh more. If
    ``docs`` has a column ``domain``, the new one gets an underscore.
    """
    domain = unused(docs, "domain")
    mixture = Mixture(levels=(domain, "lang", "source"),
                      weights={domain: {"long": 2.0, "short": 1.0}, "lang": {"en": 3.0}})
    return docs.withColumn(domain, F.when(
        F.char_length("text") >= LONG_TEXT, "long").otherwise("short")), mixture


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The documents that the corpus mixture selects, with their copies."""
    return mix(*corpus_mixture(read_table(spark, root, "documents"))).drop("text")
