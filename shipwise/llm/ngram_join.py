"""Exact Jaccard join of documents on their word n-gram sets, with prefix trees.

Sets are ordered by n-gram hash. To spread the trees over the cluster, each set gets keys, some
of which any similar set must share (`Ranges`): the contents of ranges of the order. Sets that share enough keys with others are candidates. Clusters of candidates are
joined with prefix trees (`PrefixTree`) of bounded size: a large cluster is dealt over several trees, which are
tied together by common sets, and the sets that stay apart from its main group are then
looked up in the other trees that hold enough of their keys, in blocks of bounded size.
Copies of the same set are joined first and compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwise.llm.components import components
from shipwise.llm.prefix_tree import Groups, PrefixTree
from shipwise.llm.tables import read_table, stored
from shipwise.llm.words import hashed, mixed, word_lists

#: Largest to smallest size in a class of set sizes.
CLASS_WIDTH = 1.3
TREE_SETS = 500
SHARED_SETS = 16


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes per text; shorter texts are one n-gram, empty ones none."""
    offsets, codes, words = word_lists(texts, lower=True)
    each = hashed(words)[codes] if len(codes) else np.empty(0, np.uint64)
    grams = each[:max(0, len(each) - size + 1)]
    for k in range(1, size):
        grams = mixed(grams, each[k:k + len(grams)])
    out = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= size:
            out.append(np.unique(grams[start:end - size + 1]))
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for word in each[start:end]:
                whole = mixed(whole, np.array([word], np.uint64))
            out.append(whole)
        else:
            out.append(each[:0])
    return out


class Ranges:
    """Cuts the order of n-gram hashes into ranges, by classes of set sizes.

    A linked set is in the same class or the next one, and a set that is large enough to have
    links there is keyed for both. There are more ranges than n-grams in which two linked sets
    of the class can differ, so they agree on some whole ranges. The keys are their contents.
    """

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.bounds = [1, 2]

    def keys(self, grams: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """Keys for one or two classes, and how many of them a linked set shares at least."""
        size = len(grams)
        while self.bounds[-2] <= size:
            last = self.bounds[-1]
            self.bounds.append(max(int(CLASS_WIDTH * last), 100 * last // self.percent) + 1)
        own = int(np.searchsorted(self.bounds, size, "right")) - 1
        classes = [own] if 100 * size < self.percent * self.bounds[own + 1] else [own, own + 1]
        return [self.ranges(grams, group) for group in classes]

    def ranges(self, grams: np.ndarray, group: int) -> tuple[np.ndarray, int]:
        """Empty ranges have no key, since unrelated sets have them in common. Only a set with
        more of them than there are spare ranges is keyed by them too."""
        largest = self.bounds[group + 1] - 1
        differ = 2 * (100 - self.percent) * largest // (100 + self.percent)
        spare = 2 + differ // 10
        count = differ + 1 + spare
        edges = (np.arange(count, dtype=np.uint64) * np.uint64((1 << 64) // count))
        at = np.searchsorted(grams, edges)
        full = np.diff(np.append(at, len(grams))) > 0
        sums = np.zeros(count, np.uint64)
        sums[full] = np.add.reduceat(mixed(grams, np.full(len(grams), 1, np.uint64)), at[full])
        names = mixed(sums, np.arange(count, dtype=np.uint64) + np.uint64(group << 32))
        empty = count - int(full.sum())
        return (names, 1) if empty > spare else (names[full], 1 + spare - empty)


def _sums(sets: list[np.ndarray], seed: int) -> pa.Array:
    return pa.array([int(mixed(grams, np.full(len(grams), seed, np.uint64)).sum().astype(np.int64))
                     for grams in sets], pa.int64())


def _described(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Each document's set size and two hashes of its set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                sets = ngram_sets(part.column(1), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(list(map(len, sets)), pa.int64()), _sums(sets, 2), _sums(sets, 3)],
                    ["doc", "n", "set1", "set2"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(
        describe, "doc long, n long, set1 long, set2 long")


def _keyed(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """Rows (set, side, need, range): the keys of every set, which is named by its first hash.

    The sets are built a second time here, as their keys take more room than the texts. A
    task gives the keys of a set's copies once.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges, seen = Ranges(percent), set()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                sets = [grams for grams in ngram_sets(batch.column(0).slice(start, 1000), size) if len(grams)]
                rows = []
                for name, grams in zip(_sums(sets, 2).to_pylist(), sets):
                    if name not in seen:
                        seen.add(name)
                        rows += [(name, side, *both) for side, both in enumerate(ranges.keys(grams))]
                names, sides, lists, needs = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(sides, pa.int32()), pa.array(needs, pa.int32()),
                     pa.ListArray.from_arrays(
                         pa.array(np.cumsum([0, *map(len, lists)]), pa.int32()),
                         pa.array(np.concatenate([np.empty(0, np.uint64), *lists]).view(np.int64)))],
                    ["set", "side", "need", "keys"])

    return (docs.select(text).mapInArrow(keys, "set long, side int, need int, keys array<long>")
            .select("set", "side", "need", F.explode("keys").alias("range"))
            .repartition("range").distinct())


def _candidates(keyed: DataFrame) -> DataFrame:
    """Rows of ``keyed`` whose set shares ``need`` keys with others.

    Dropping a set can leave others with too few shared keys, so this is done again until
    little changes. Linked sets keep each other.
    """
    in_range, in_set = Window.partitionBy("range"), Window.partitionBy("set", "side")
    rows = None
    while True:
        keyed = stored(keyed.withColumn("sets", F.count("*").over(in_range)).filter("sets > 1")
                       .drop("sets").withColumn("shared", F.count("*").over(in_set))
                       .filter("shared >= need").drop("shared"), "ngram-ranges")
        before, rows = rows, keyed.count()
        if before is not None and rows >= 0.95 * before:
            return keyed


def _trees(clusters: DataFrame) -> DataFrame:
    """The number of trees that each cluster is dealt over."""
    return clusters.groupBy("cluster").agg(F.ceil(F.count("*") / TREE_SETS).alias("trees"))


def _linked_by_rare_ngrams(sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Rows (doc, cluster) of the ``sets`` that can have links, in clusters that hold these links.

    A linked set has ``percent`` of a set's n-grams in common with it. So of each set's n-grams,
    the most frequent can be left out as long as fewer than these are, and any two linked sets
    still share one. What is left is rare and does not tie together sets that only have some
    passages in common.
    """
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                found = ngram_sets(part.column(1), size)
                sizes = np.array(list(map(len, found)), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column(0).to_numpy(), sizes)), pa.array(np.repeat(sizes, sizes)),
                     pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))],
                    ["doc", "n", "gram"])

    in_gram, in_doc = Window.partitionBy("gram"), Window.partitionBy("doc")
    rare = (sets.select("doc", "text").mapInArrow(grams, "doc long, n long, gram long")
            .withColumn("sets", F.count("*").over(in_gram)).filter("sets > 1")
            .withColumn("nth", F.row_number().over(in_doc.orderBy(F.desc("sets"), F.desc("gram"))))
            .filter(100 * F.col("nth") >= percent * F.col("n")).select("doc", "gram"))
    return components(rare.withColumn("hub", F.min("doc").over(in_gram)).filter("doc != hub")
                      .select(F.col("doc").alias("a"), F.col("hub").alias("b"))).withColumnsRenamed(
                          {"node": "doc", "component": "cluster"})


def _trees_to_search(keyed: DataFrame, apart: DataFrame, members: DataFrame) -> DataFrame:
    """Trees other than its own in which a set of ``apart`` can have a link: cluster, doc, tree.

    A linked set shares ``need`` keys, so a tree whose sets have fewer of them has no link.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, trees = [], []
            for row in batch.to_pylist():
                found, shared = np.unique(np.concatenate(row["trees"]), return_counts=True)
                enough = found[(shared >= row["need"]) & (found != row["own"])]
                docs += [(row["cluster"], row["doc"])] * len(enough)
                trees += enough.tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([cluster for cluster, _ in docs], pa.int64()),
                 pa.array([doc for _, doc in docs], pa.int64()), pa.array(trees, pa.int64())],
                ["cluster", "doc", "tree"])

    # One row per set is joined, not one per key.
    keys = stored(keyed.groupBy("set", "side", "need").agg(F.collect_list("range").alias("keys")), "ngram-keys")
    holders = (keys.select("set", "keys").join(members.select("set", "tree"), "set")
               .select("tree", F.explode("keys").alias("range")).groupBy("range")
               .agg(F.collect_set("tree").alias("trees")))
    return (keys.join(apart.select("cluster", "doc", "set", F.col("tree").alias("own")), "set")
            .select("cluster", "doc", "side", "need", "own", F.explode("keys").alias("range"))
            .join(holders, "range").groupBy("cluster", "doc", "side", "need", "own")
            .agg(F.collect_list("trees").alias("trees"))
            .mapInArrow(choose, "cluster long, doc long, tree long").distinct())


def _tree_links(sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) within each ``block`` of a ``tree``: enough to connect what is connected.

    Sets marked ``member`` are in the tree, and those marked ``probe`` are looked up in it.
    ``known`` labels sets that are already connected.
    """
    def search(table: pa.Table) -> pa.Table:
        docs, known = table["doc"].to_pylist(), table["known"].to_pylist()
        tree = PrefixTree(
            [grams.tolist() for grams in ngram_sets(table["text"].combine_chunks(), size)],
            [i for i, member in enumerate(table["member"].to_pylist()) if member])
        groups, first = Groups(len(docs)), {}
        for i, label in enumerate(known):
            groups.join(i, first.setdefault(label, i))
        found = [(docs[i], docs[j]) for i, probe in enumerate(table["probe"].to_pylist()) if probe
                 for j in tree.links(i, percent, groups)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return sets.groupBy("cluster", "tree", "block").applyInArrow(search, "a long, b long")


def ngram_components(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4,
                     percent: int = 85) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` (set size) and ``component_id``.

    Documents are linked when 100 * intersection >= percent * union of their n-gram sets.
    The component is the smallest key reachable over links. NULL and blank texts have an
    empty set and are linked with nothing. Keys are unique integers; other columns are left
    out.
    """
    described = stored(_described(docs, key, text, size), "ngram-sets")
    same = described.filter("n > 0").groupBy("set1", "set2").agg(F.min("doc").alias("first"))
    members = stored(described.join(same, ["set1", "set2"], "left")
                     .select("doc", "n", F.coalesce("first", "doc").alias("first"), F.col("set1").alias("set")),
                     "ngram-members")
    keyed = _candidates(_keyed(docs, text, size, percent))
    stars = (keyed.withColumn("hub", F.min("set").over(Window.partitionBy("range")))
             .filter("set != hub").select(F.col("set").alias("a"), F.col("hub").alias("b")).distinct())
    clusters = components(stars).select(F.col("node").alias("set"), F.col("component").alias("cluster"))
    trees = _trees(clusters)
    clustered = stored(members.filter("n > 0 and doc = first").select("doc", "set")
                       .join(clusters.join(trees, "cluster"), "set"), "ngram-clustered")
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    # The clustered documents grow with the corpus, so they are never broadcast.
    sets = stored(texts.join(clustered.hint("merge"), "doc")
                  .withColumn("at", F.pmod(F.xxhash64("doc"), F.lit(1 << 30))), "ngram-clusters")
    large = sets.filter("trees > 1")
    if not large.isEmpty():
        parts = _linked_by_rare_ngrams(large, size, percent)
        parts = stored(parts.join(_trees(parts), "cluster"), "ngram-parts")
        sets = sets.filter("trees = 1").unionByName(
            stored(large.drop("cluster", "trees").join(parts, "doc"), "ngram-clusters"))

    ranked = Window.partitionBy("cluster").orderBy("at", "doc")
    shared = (sets.filter("trees > 1").select("cluster", "doc", "at")
              .withColumn("nth", F.row_number().over(ranked)).filter(F.col("nth") <= SHARED_SETS)
              .select("cluster", "doc"))
    # Stored, these few rows have a known size, so the texts need not be shuffled to meet them.
    shared = stored(shared, "ngram-shared")
    everywhere = F.expr("sequence(0L, trees - 1)")
    spread = sets.join(shared.withColumn("everywhere", F.lit(True)), ["cluster", "doc"], "left")
    spread = spread.withColumn("tree", F.explode(F.when(F.col("everywhere"), everywhere).otherwise(
        F.array(F.pmod("at", "trees")))))
    links = stored(_tree_links(
        spread.select("cluster", "tree", F.lit(0).alias("block"), "doc", "text",
                      F.col("doc").alias("known"), F.lit(True).alias("member"), F.lit(True).alias("probe")), size, percent), "ngram-links")

    if not sets.filter("trees > 1").isEmpty():
        parts = components(links).withColumnRenamed("node", "doc")
        large = stored(sets.filter("trees > 1").select("cluster", "set", "doc", F.pmod("at", "trees").alias("tree"))
                       .join(parts, "doc", "left").withColumn("known", F.coalesce("component", "doc"))
                       .drop("component"), "ngram-large")
        main = (large.groupBy("cluster", "known").count().groupBy("cluster")
                .agg(F.max_by("known", F.struct("count", "known")).alias("main")))
        apart = large.join(main, "cluster").filter("known != main")
        searched = stored(_trees_to_search(keyed, apart, large), "ngram-searches")
        blocks = searched.groupBy("cluster", "tree").agg(F.ceil(F.count("*") / TREE_SETS).alias("blocks"))
        probes = (searched.join(blocks, ["cluster", "tree"])
                  .withColumn("block", F.pmod(F.xxhash64(F.lit(1), "doc"), "blocks"))
                  .join(large.select("doc", "known"), "doc").withColumn("member", F.lit(False)))
        held = (large.join(blocks, ["cluster", "tree"])
                .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
                .withColumn("member", F.lit(True)))
        columns = ["cluster", "tree", "block", "doc", "known", "member"]
        wanted = stored(probes.select(columns).union(held.select(columns)), "ngram-blocks")
        links = links.union(stored(_tree_links(
            wanted.join(sets.filter("trees > 1").select("doc", "text"), "doc")
            .withColumn("probe", ~F.col("member")), size, percent), "ngram-links"))
    found = components(links)
    return (members.join(found, F.col("first") == F.col("node"), "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "first").alias("component_id")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose four-word shingle sets are at least 85 % similar."""
    return ngram_components(read_table(spark, root, "documents"))
