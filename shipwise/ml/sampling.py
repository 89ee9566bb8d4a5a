"""Exact, reproducible row selection: the stratified train/test split and fixed-size samples.

Every row gets a seeded 64-bit hash of its key and its copy number among
identical rows (so repeated rows are drawn independently, and the same
items are drawn whatever other columns the rows carry). A class
takes the ``quota`` rows with the smallest hashes. The cut-off is found by
counting rows per hash prefix (a small aggregate) and narrowing to the
prefix where the quota ends (then by the tie-breaker, should many rows
share one hash), until that prefix holds few enough rows to rank exactly;
no window ever spans a whole class and at most a bounded set of boundary
keys reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.sources.sinks import stored

HASH = "_draw_hash"
TIE = "_draw_tie"
OCCURRENCE = "_draw_occurrence"
PREFIX_SHIFTS = (48, 32, 16, 0)
# Copies of one row re-created by one task at most.
COPY_CHUNK = 100_000
# Rows of a boundary prefix small enough to rank on the driver.
EXACT_RANK_ROWS = 100_000


def with_draw_hash(df: DataFrame, key: str, seed: int, chunk: int = COPY_CHUNK) -> DataFrame:
    """Add a seeded hash per row of (key, copy number) and a content tie-breaker.

    Identical rows are first counted by a grouped aggregate (map-side
    combined, so a huge group of copies never reaches one task as rows),
    then expanded back with a copy number so each copy is drawn on its own.
    A row with more than ``chunk`` copies is expanded in chunks spread over
    the cluster, so even a content holding a third of all rows is re-created
    by many tasks.
    """
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    last_chunk = F.floor((F.col("_copies") - 1) / chunk)
    few = copies.where(F.col("_copies") <= chunk).withColumn("_chunk", F.lit(0).cast("bigint"))
    many = (copies.where(F.col("_copies") > chunk)
            .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)))
            .repartition(F.xxhash64(*cols, F.col("_chunk"))))
    first = F.col("_chunk") * chunk + 1
    upto = F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk)
    rows = (few.unionByName(many)
            .withColumn(OCCURRENCE, F.explode(F.sequence(first, upto)))
            .drop("_copies", "_chunk"))
    # The draw depends on the key and copy number only, so the same items are
    # drawn whatever other columns the rows carry; the content hash only
    # orders rows that share a key and copy number.
    return (rows.withColumn(TIE, F.xxhash64(*[F.col(c) for c in cols]))
            .withColumn(HASH, F.xxhash64(F.lit(seed), F.col(key), F.col(OCCURRENCE))))


def _order_tuple(row) -> tuple:
    return (row[HASH], row[TIE], row[OCCURRENCE])


def _kth_smallest(rows: DataFrame, need: int) -> tuple:
    """The (hash, tie, copy) of the ``need``-th smallest row by that order.

    Narrows by 16-bit prefixes of the hash, then of the tie-breaker, counting
    rows per prefix, until the boundary prefix holds at most
    ``EXACT_RANK_ROWS`` rows, which are then ranked on the driver.
    """
    scope_rows = rows
    for column in (HASH, TIE):
        lo = None
        for shift in PREFIX_SHIFTS:
            scope = scope_rows if lo is None else scope_rows.where(
                F.shiftright(F.col(column), shift + 16) == F.lit(lo))
            counts = sorted((r[0], r[1]) for r in scope.groupBy(
                F.shiftright(F.col(column), shift).alias("p")).count().collect())
            acc = 0
            for prefix, n in counts:
                if acc + n >= need:
                    break
                acc += n
            else:
                raise ValueError("quota exceeds the rows available")
            need -= acc
            boundary = scope_rows.where(F.shiftright(F.col(column), shift) == F.lit(prefix))
            if n <= EXACT_RANK_ROWS:
                ranked = sorted(boundary.select(HASH, TIE, OCCURRENCE).collect(),
                                key=_order_tuple)
                return _order_tuple(ranked[need - 1])
            lo = prefix
        # every boundary row shares this column's full value; go on with the next
        scope_rows = boundary
    last = scope_rows.select(HASH, TIE, OCCURRENCE).orderBy(OCCURRENCE).limit(need).collect()
    return _order_tuple(last[-1])


def _cutoffs(df: DataFrame, group: str | None, key: str,
             quotas: Mapping) -> dict:
    """Per group, the (hash, tie, copy) of the last selected row (None for none)."""
    cut: dict = {}
    for g, quota in quotas.items():
        rows = df if group is None else df.where(F.col(group) == F.lit(g))
        cut[g] = _kth_smallest(rows, quota) if quota > 0 else None
    return cut


def _selected(cut: tuple | None, key: str) -> Column:
    if cut is None:
        return F.lit(False)
    h, t, o = cut
    hc, tc, oc = F.col(HASH), F.col(TIE), F.col(OCCURRENCE)
    return ((hc < F.lit(h)) | ((hc == F.lit(h)) & ((tc < F.lit(t))
                                                   | ((tc == F.lit(t)) & (oc <= F.lit(o))))))


def largest_remainder_quotas(counts: Mapping, total_quota: int) -> dict:
    """Share ``total_quota`` among classes in proportion to their counts.

    Each class gets ``floor(t n_c / n)``; the remaining units go to the
    largest remainders, ties to the smaller label.
    """
    n = sum(counts.values())
    base = {c: (total_quota * k) // n for c, k in counts.items()}
    left = total_quota - sum(base.values())
    order = sorted(counts, key=lambda c: (-((total_quota * counts[c]) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def test_quotas(counts: Mapping, test_fraction: float) -> dict:
    """Test rows per class: ``ceil(test_fraction * n)`` in all."""
    return largest_remainder_quotas(
        counts, math.ceil(test_fraction * sum(counts.values()) - 1e-12))


def stratified_split(df: DataFrame, label: str, key: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """``df`` with ``is_test``: exactly ``ceil(test_fraction * n)`` test rows, shared by class."""
    hashed = stored(with_draw_hash(df, key, seed), "split-draw")
    counts = class_counts(hashed, label)
    if not counts:
        return df.withColumn("is_test", F.lit(False))
    quotas = test_quotas(counts, test_fraction)
    cut = _cutoffs(hashed, label, key, quotas)
    is_test = F.lit(False)
    for c, t in cut.items():
        is_test = F.when(F.col(label) == F.lit(c), _selected(t, key)).otherwise(is_test)
    return hashed.withColumn("is_test", is_test).drop(HASH, TIE, OCCURRENCE)


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, fixed by seed and input."""
    hashed = stored(with_draw_hash(df, key, seed), "sample-draw")
    total = hashed.count()
    cut = _cutoffs(hashed, None, key, {None: min(n, total)})[None]
    return hashed.where(_selected(cut, key)).drop(HASH, TIE, OCCURRENCE)


def class_weight(train: DataFrame, label: str) -> DataFrame:
    """One row: negatives, positives, positive_weight = negatives / positives, negative_weight 1."""
    agg = train.agg(F.count(F.when(F.col(label) == 0, 1)).alias("negatives"),
                    F.count(F.when(F.col(label) == 1, 1)).alias("positives"))
    return weights_of(agg)


def weights_of(counts: DataFrame) -> DataFrame:
    """Add the weights to one row of ``negatives`` and ``positives``."""
    return counts.select(
        "negatives", "positives",
        F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double"))
        .alias("positive_weight"),
        F.lit(1.0).alias("negative_weight"))


def with_class_weight(df: DataFrame, label: str, positive_weight: float,
                      column: str = "weight") -> DataFrame:
    return df.withColumn(column, F.when(F.col(label) == 1, F.lit(float(positive_weight)))
                         .otherwise(F.lit(1.0)))
