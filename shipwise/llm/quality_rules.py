"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one
failure bit per rule, so a policy (a versioned set of rules) is applied later with one
bitwise test, and the effect of adding or removing a rule is an aggregate over the bits.

Only SQL expressions are used. Arrays are bound once per row (``_bind``), since a lambda
that refers to an outer expression would evaluate it again for each element.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.llm.tables import read_table
from shipwise.llm.words import words_of

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A named rule; ``fails`` is an SQL condition on the measurements."""

    name: str
    fails: str


RULES = (
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbol_heavy", "5 * n_symbols > n_words"),
    Rule("duplicate_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("short_words", "2 * word_chars < 3 * n_words"),
    Rule("long_words", "word_chars > 40 * n_words"),
    Rule("echoed_words", "100 * n_echo_words > 30 * n_words"),
)
BASE = ("too_few_words", "repeated_windows")
POLICIES = {
    "v1": BASE,
    "v2": tuple(rule.name for rule in RULES),
}


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur at least twice in the text."""
    def windows(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
            lambda first, i: F.struct(
                F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, WINDOW)]).alias("h"),
                i.alias("at")))

    def repeated(ordered: Column) -> Column:
        return F.array_sort(F.filter(
            F.transform(ordered, lambda x, i: F.when(
                (x["h"] == F.get(ordered, i + 1)["h"])
                | ((i > 0) & (x["h"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["h"])),
                x["at"])),
            lambda at: at.isNotNull()))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda at, i: F.least(
                F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    return _bind(F.transform(words, lambda word: F.xxhash64(word)),
                 lambda hashes: _bind(F.sort_array(windows(hashes)),
                                      lambda ordered: _bind(repeated(ordered), covered)))


def measure(text: Column) -> Column:
    """Struct of all measurements of a text (NULL counts as empty)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _bind(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"),
                    lambda total, word: total + F.char_length(word)).alias("word_chars"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS + "+", "")))
        .cast("long").alias("n_symbols"),
        _bind(lines, lambda kept: F.struct(
            F.size(kept).cast("long").alias("n_lines"),
            (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        )).alias("lines"),
        _repeat_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda word, i: (i > 0) & (
            word == F.get(words, F.greatest(i - 1, F.lit(0)))))).cast("long")
        .alias("n_echo_words")))


def rule_ledger(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measurements and ``failed_bits`` (bit k set: rule k fails) to each document.

    NULL and empty texts have zero counts. The measurement columns replace columns of the
    same names. Up to 63 rules fit the ledger.
    """
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    taken = "measured_text"
    out = docs.withColumn(taken, measure(F.col(text)))
    out = out.withColumns({
        name: F.col(f"{taken}.{name}") for name in ("n_words", "word_chars", "n_symbols",
                                                    "n_repeat_words", "n_echo_words")
    } | {name: F.col(f"{taken}.lines.{name}") for name in ("n_lines", "n_dup_lines")}).drop(taken)
    bits = F.lit(0).cast("long")
    for k, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(0).cast("long"))
    return out.withColumn("failed_bits", bits)


def policy_mask(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules."""
    known = {rule.name: 1 << k for k, rule in enumerate(rules)}
    return sum(known[name] for name in names)


def apply_policy(ledger: DataFrame, names: tuple[str, ...],
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``kept``: no rule of the policy fails."""
    mask = F.lit(policy_mask(names, rules)).cast("long")
    return ledger.withColumn("kept", F.col("failed_bits").bitwiseAND(mask) == 0)


def ablation(ledger: DataFrame, names: tuple[str, ...],
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and that only this rule rejects.

    ``only_this`` is how many documents the policy would win back without the rule.
    """
    mask = policy_mask(names, rules)
    failed = F.col("failed_bits").bitwiseAND(F.lit(mask).cast("long"))
    counts = ledger.groupBy(failed.alias("bits")).agg(F.count("*").alias("n"))
    one = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(policy_mask((name,), rules)).cast("long").alias("bit"))
        for name in names]))
    return (counts.select("bits", "n", one.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0))
        .alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this")))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of all documents with the base rules' result and the current policy's."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ledger = apply_policy(rule_ledger(docs), POLICIES["v2"])
    base = F.lit(policy_mask(BASE)).cast("long")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failed_bits").bitwiseAND(base) != 0).alias("base_failed"), "kept",
        "n_lines", "n_echo_words", "failed_bits")
