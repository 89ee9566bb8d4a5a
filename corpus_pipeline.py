"""Builds a training corpus from raw documents.

The stages: drop documents that fail the quality rules, delete repeated line runs, keep one
of each group of near duplicates, drop documents that hold benchmark items, and mix the
sources to their target weights. Each stage's result is written to the shared folder and
read again, so a lost executor costs no more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.llm.decontaminate import find_leaks
from shipwise.llm.line_dedup import WORD, dedup_lines
from shipwise.llm.mixing import corpus_mixture, mix
from shipwise.llm.ngram_join import ngram_components
from shipwise.llm.quality_rules import POLICIES, apply_policy, rule_ledger
from shipwise.llm.tables import read_table, stored, unused


def pass_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the current quality policy keeps."""
    # The documents' own columns are set aside, as the ledger adds some.
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    return apply_policy(rule_ledger(rows), POLICIES["v2"]).filter("kept").select("document.*")


def once_each(docs: DataFrame) -> DataFrame:
    """One of all rows with the same id and text. Only rows whose id repeats are moved."""
    repeated = stored(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those left without words go."""
    removed = F.col(unused(docs, "removed_lines"))
    left = dedup_lines(once_each(docs)).filter((removed == 0) | F.col("text").rlike(WORD))
    return left.withColumn("n_chars", F.when(removed > 0, F.char_length("text").cast("long"))
                           .otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group linked by 80 % of their five-word shingles."""
    groups = ngram_components(docs, size=5, percent=80)
    extra = stored(groups.filter("component_id != doc_id").select("doc_id"), "near-copies")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = stored(find_leaks(docs, read_table(spark, root, "benchmark")).select("doc_id"), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn by the corpus mixture, with the number of ``copies`` of each."""
    return mix(*corpus_mixture(docs))


STAGES = [
    ("quality rules", pass_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
