"""Toxicity grading with cumulative-link ordinal regression.

A text is described by its distinct words and word beginnings. The model has one weight per
term, shared by all grades, and one threshold per step between grades:
``P(grade > k) = sigmoid(weights . terms - threshold[k])``. The expected severity is the sum
of these probabilities.

The model is fitted on a bounded sample of labelled rows (``sample_rows``); terms are chosen
by distributed counts over that sample, and every document is scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.llm.tables import read_table, stored
from shipwise.llm.words import word_lists

SAMPLE_ROWS = 8000
MAX_TERMS = 1000
PUNCTUATION = ".,;:!?\"'()[]{}<>*#%&$|-"


@dataclass(frozen=True)
class SeverityModel:
    """Weights per term and increasing thresholds, one per step between grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) per row and threshold."""
        return _sigmoid(scores[:, None] - np.array(self.thresholds)[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def terms_of(word: str) -> list[str]:
    """The word without outer punctuation, and its first four and five letters."""
    word = word.strip(PUNCTUATION)
    return [word, *(word[:n] + "*" for n in (4, 5) if len(word) > n)] if word else []


def _terms_per_text(texts: pa.Array, known: dict[str, int] | None = None) -> list[set]:
    """Distinct terms of each text; only the numbers of ``known`` terms if given."""
    offsets, codes, words = word_lists(texts, lower=True)
    terms = [terms_of(word) for word in words.to_pylist()]
    if known is not None:
        terms = [[known[t] for t in found if t in known] for found in terms]
        used = np.array([bool(found) for found in terms], bool)
        hits = used[codes] if len(codes) else np.empty(0, bool)
        offsets, codes = np.concatenate(([0], np.cumsum(hits)))[offsets], codes[hits]
    return [{t for code in set(codes[a:b].tolist()) for t in terms[code]}
            for a, b in zip(offsets[:-1], offsets[1:])]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for toxic, terms in zip(batch.column("toxic").to_pylist(),
                                _terms_per_text(batch.column("text"))):
            counts.update((term, toxic) for term in terms)
    yield pa.RecordBatch.from_arrays(
        [pa.array([term for term, _ in counts], pa.string()),
         pa.array([n * toxic for (_, toxic), n in counts.items()], pa.int64()),
         pa.array(list(counts.values()), pa.int64())], ["term", "n_toxic", "n"])


def choose_terms(sample: DataFrame, most: int = MAX_TERMS) -> list[tuple[str, bool]]:
    """The ``most`` terms whose rate differs most between toxic and other rows.

    Each comes with a mark: it occurs in toxic rows only, in three or more of them.
    """
    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    toxic, rows = totals[0] or 0, totals[1]
    if not toxic or toxic == rows:
        return []
    share = F.col("n") / rows
    contrast = (F.col("n_toxic") / toxic - share) / F.sqrt(share * (1 - share) + 1e-3)
    return [(r.term, r.marks) for r in sample.mapInArrow(
        _term_counts, "term string, n_toxic long, n long")
        .groupBy("term").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n"))
        .filter("n >= 3")
        .select("term", F.expr("n = n_toxic").alias("marks"), F.abs(contrast).alias("contrast"))
        .orderBy(F.desc("contrast"), "term").limit(most).collect()]


def fit_ordinal(terms: np.ndarray, grades: np.ndarray, steps: int = 800,
                penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the penalised likelihood of the grades."""
    above = (grades[:, None] > np.arange(grades.max())[None, :]).astype(np.float32)
    weights = np.zeros(terms.shape[1], np.float32)
    rates = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    cuts = np.log((1 - rates) / rates).astype(np.float32)
    rate = 4 / (above.shape[1] * max(1.0, float((terms.sum(1) ** 2).mean()) ** 0.5))
    ahead, ahead_cuts = weights, cuts
    for step in range(1, steps + 1):
        miss = (_sigmoid((terms @ ahead)[:, None] - ahead_cuts) - above) / len(terms)
        new = ahead - rate * (terms.T @ miss.sum(1) + penalty * ahead)
        new_cuts = np.maximum.accumulate(ahead_cuts + rate * miss.sum(0))
        push = step / (step + 3)
        ahead, ahead_cuts = new + push * (new - weights), new_cuts + push * (new_cuts - cuts)
        weights, cuts = new, new_cuts
    return weights, cuts


def fit_severity(docs: DataFrame, labels: DataFrame,
                 sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit the model on ``sample_rows`` labelled documents, drawn by a hash of their id.

    The labels only tell toxic (1) from other (0) rows. Toxic rows get grade 2 if they hold
    more than the median number of terms that only toxic rows use, else grade 1. Without
    both kinds of rows, the model gives every text severity 0.
    """
    drawn = (labels.filter(F.col("toxic").isNotNull())
             .select("doc_id", F.col("toxic").cast("long").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # The drawn ids are at most ``sample_rows``, so broadcasting them is safe.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"),
                    "toxicity-sample")
    chosen = choose_terms(sample)
    if not chosen:
        return SeverityModel({}, (30.0, 30.0))
    known = {term: k for k, (term, _) in enumerate(chosen)}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"),
                 pa.array([sorted(x) for x in _terms_per_text(batch.column("text"), known)],
                          pa.list_(pa.int32()))], ["toxic", "terms"])

    rows = sample.mapInArrow(found, "toxic long, terms array<int>").toArrow()
    matrix = np.zeros((len(rows), len(chosen)), np.float32)
    for i, terms in enumerate(rows["terms"].to_pylist()):
        matrix[i, terms] = 1
    toxic = rows["toxic"].to_numpy()
    marks = matrix[:, [k for k, (_, only) in enumerate(chosen) if only]].sum(1)
    grades = toxic + (toxic * marks > np.median(marks[toxic == 1]))
    weights, cuts = fit_ordinal(matrix, grades)
    return SeverityModel({term: float(weights[k]) for term, k in known.items()},
                         tuple(float(x) for x in cuts))


def grade_texts(docs: DataFrame, model: SeverityModel, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``severity``, ``toxic_chance``, ``grade``, ``is_toxic``.

    ``grade`` is the highest one with a chance of at least one half. Texts without any of the
    model's terms, such as NULL and empty ones, have severity 0; other columns are left out.
    """
    known = {term: k for k, term in enumerate(model.weights)}
    weights = np.array([*model.weights.values(), 0.0])

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([weights[list(terms)].sum() if terms else -math.inf
                               for terms in _terms_per_text(batch.column(1), known)], float)
            chances = model.chances(scores)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chances.sum(1)), pa.array(chances[:, 0]),
                 pa.array((chances >= 0.5).sum(1).astype("int32")),
                 pa.array(chances[:, 0] >= 0.5)],
                [key, "severity", "toxic_chance", "grade", "is_toxic"])

    return docs.select(key, text).mapInArrow(
        grade, f"`{key}` {docs.schema[key].dataType.simpleString()}, severity double, "
               "toxic_chance double, grade int, is_toxic boolean")


def grade_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Severity of every document by a model fitted on the labelled ones."""
    docs = read_table(spark, root, "documents")
    return grade_texts(docs, fit_severity(docs, read_table(spark, root, "labels")))
