"""Removal of repeated line runs with a suffix array over line ids.

Each document is a sequence of line ids. Prefix doubling ranks the suffixes of all sequences:
after round k, a suffix's rank is its place in the order of the first 2**k lines, and
suffixes that agree on these lines share it. Such a group is an interval of the suffix array
whose longest common prefix (LCP) is at least 2**k lines. Only suffixes that still share a
prefix go into the next round.

A run of n lines is named by the two intervals of depth 2**k <= n that cover it, which gives
the LCP interval of depth n. In each interval the first copy stays, and later copies are
deleted. Runs need ``min_words`` words; every line of a longer repeated run lies in a
shortest such run that starts or ends at some line, so the rounds stop at the depth of the
longest of these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwise.llm.tables import read_table, stored, unused
from shipwise.llm.words import words_of

MIN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]"


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Lines with a word: document, place among them, line number, words and a 128-bit id."""
    numbered = F.filter(
        F.transform(F.split(F.col(text), "\n"), lambda line, i: F.struct(i.alias("no"), line.alias("line"))),
        lambda x: x["line"].rlike(WORD))
    return (docs.select(F.col(key).alias("doc"), F.posexplode(numbered).alias("at", "x"))
            .select("doc", "at", F.col("x.no").alias("no"),
                    F.size(words_of(F.col("x.line"))).alias("words"),
                    F.xxhash64("x.line").alias("id1"), F.xxhash64(F.lit(1), "x.line").alias("id2")))


def _ranked(df: DataFrame, keys: list[str], rank: str) -> DataFrame:
    """The key combinations that occur more than once, numbered in their order.

    Equal keys are counted before they are sorted, so a frequent one is a single row.
    """
    return (df.groupBy(*keys).count().filter("count > 1").drop("count")
            .repartitionByRange(*keys).sortWithinPartitions(*keys)
            .withColumn(rank, F.monotonically_increasing_id()))


def _shortest_runs(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs of repeated lines with ``min_words`` words from and up to each line."""
    by_doc = Window.partitionBy("doc").orderBy("at")
    part = Window.partitionBy("doc", "part")
    ahead = part.orderBy("before").rangeBetween(0, min_words - 1)
    back = part.orderBy("upto").rangeBetween(1 - min_words, 0)
    spans = (suffixes.select("doc", "at", "words", (F.col("at") - F.row_number().over(by_doc)).alias("part"))
             .withColumn("upto", F.sum("words").over(part.orderBy("at")))
             .withColumn("before", F.col("upto") - F.col("words"))
             .select("doc", "at",
                     F.when(F.max("upto").over(ahead) - F.col("before") >= min_words,
                            F.count("*").over(ahead)).alias("on"),
                     F.when(F.col("upto") - F.min("before").over(back) >= min_words,
                            F.count("*").over(back)).alias("off")))
    return (spans.select("doc", F.explode(F.array(
        F.struct(F.col("at").cast("long").alias("start"), F.col("on").alias("lines")),
        F.struct((F.col("at") - F.col("off") + 1).cast("long").alias("start"), F.col("off").alias("lines")))).alias("run"))
        .select("doc", "run.*").filter("lines is not null").distinct())


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of repeated runs: document, first and last line number.

    Overlapping copies are joined. Copies are ordered by key and line; the first one is not
    listed. Keys identify documents. Lines are compared exactly; blank ones are ignored.
    """
    lines = stored(_lines(docs, key, text), "line-ids")
    ranks = _ranked(lines, ["id1", "id2"], "rank0")
    suffixes = stored(lines.join(ranks, ["id1", "id2"]).drop("id1", "id2"), "line-suffixes")
    runs = stored(_shortest_runs(suffixes, min_words), "line-runs")
    longest = runs.agg(F.max("lines")).first()[0] or 1
    level = 0
    while 2 << level <= longest:
        ahead = Window.partitionBy("doc").orderBy("at").rangeBetween(1 << level, 1 << level)
        pairs = suffixes.withColumn("next", F.first(f"rank{level}").over(ahead))
        ranks = _ranked(pairs.filter(f"rank{level} is not null and next is not null"),
                        [f"rank{level}", "next"], f"rank{level + 1}")
        suffixes = stored(pairs.join(ranks, [f"rank{level}", "next"], "left").drop("next"),
                          "line-suffixes")
        level += 1

    depth = F.floor(F.log2(F.col("lines") + 0.5)).cast("int")
    ranks_of: Column = F.array(*[f"rank{k}" for k in range(level + 1)])
    first = suffixes.select("doc", F.col("at").cast("long").alias("start"), "no", ranks_of.alias("first"))
    last = suffixes.select("doc", F.col("at").cast("long").alias("second"), ranks_of.alias("last"))
    named = (runs.withColumn("depth", depth)
             .withColumn("second", F.expr("start + lines - shiftleft(1L, depth)"))
             .join(first, ["doc", "start"]).join(last, ["doc", "second"])
             .select("doc", "start", "lines", F.get("first", "depth").alias("head"),
                     F.get("last", "depth").alias("tail"))
             .filter("head is not null and tail is not null"))
    named = stored(named, "line-intervals")
    intervals = (named.groupBy("lines", "head", "tail")
                 .agg(F.min(F.struct("doc", "start")).alias("kept"), F.count("*").alias("n"))
                 .filter("n > 1").drop("n"))
    copies = (named.join(intervals, ["lines", "head", "tail"])
              .filter("doc != kept.doc or start != kept.start")
              .select("doc", "start", (F.col("start") + F.col("lines") - 1).alias("end")).distinct())
    earlier = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc").orderBy("start", "end")
    joined = (copies.withColumn("new", F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True)))
              .withColumn("run", F.sum(F.col("new").cast("long")).over(upto))
              .groupBy("doc", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    numbers = suffixes.select("doc", F.col("at").cast("long").alias("at"), "no")
    return (joined.join(numbers.select("doc", F.col("at").alias("start"), F.col("no").alias("first_line")), ["doc", "start"])
            .join(numbers.select("doc", F.col("at").alias("end"), F.col("no").alias("last_line")), ["doc", "end"])
            .select("doc", "first_line", "last_line"))


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                min_words: int = MIN_WORDS) -> DataFrame:
    """Each document without later copies of repeated runs, and ``removed_lines``.

    (With underscores added if ``docs`` has such a column.) All columns stay; only ``text`` changes. Blank lines stay, NULL texts stay NULL, and a
    text of copies only keeps no words.
    """
    runs = stored(repeated_runs(docs, key, text, min_words).groupBy("doc").agg(
        F.collect_list(F.struct("first_line", "last_line")).alias("copied_runs")), "line-copies")
    lines = F.split(F.col(f"d.`{text}`"), "\n")
    kept = F.filter(lines, lambda line, i: ~(line.rlike(WORD) & F.exists(
        "r.copied_runs", lambda run: i.between(run["first_line"], run["last_line"]))))
    # The copies grow with the corpus, so the join never relies on broadcasting them.
    joined = docs.alias("d").join(runs.alias("r").hint("merge"), F.col(f"d.`{key}`") == F.col("r.doc"), "left")
    changed = F.col("r.copied_runs").isNotNull()
    return joined.select(
        *[F.when(changed, F.array_join(kept, "\n")).otherwise(F.col(f"d.`{c}`")).alias(c)
          if c == text else F.col(f"d.`{c}`") for c in docs.columns],
        F.when(changed, F.size(lines) - F.size(kept)).otherwise(0).alias(unused(docs, "removed_lines")))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the line runs that an earlier document or line already has."""
    return dedup_lines(read_table(spark, root, "documents").select("doc_id", "text"))
