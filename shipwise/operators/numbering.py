"""Gapless numbers and running totals in a global order, spread over all tasks.

The rows are sorted into range partitions, each partition is numbered or added up on its own,
and what the partitions before it hold is added. So no task holds a whole group, and only one
row per group and partition passes through a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwise.sources.sinks import stored

PART = "shiftright(_at, 33)"


def _placed(df: DataFrame, order: list[Column], by: list[str]) -> DataFrame:
    """``df`` sorted by ``by`` and ``order``, with each row's partition and place in ``_at``."""
    keys = [*[F.col(c) for c in by], *order, F.col("_tie")]
    # The order is written before it is used, as a repeated range shuffle may cut elsewhere.
    return stored(df.withColumn("_tie", F.monotonically_increasing_id())
                  .repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("_at", F.monotonically_increasing_id()).drop("_tie"), "placed")


def _with_earlier(placed: DataFrame, by: list[str], **sums: Column) -> DataFrame:
    """Add the ``sums`` over all earlier partitions of the same group, and ``_first``, the
    group's first place in the row's partition."""
    parts = placed.groupBy(*by, F.expr(PART).alias("_part")).agg(
        F.min("_at").alias("_first"), *[column.alias(name) for name, column in sums.items()])
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*by, "_part", "_first", *[
        F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in sums]).alias("s")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in by]
    return (placed.withColumn("_part", F.expr(PART)).alias("p")
            .join(parts, [F.col("p._part") == F.col("s._part"), *same])
            .select("p.*", "s._first", *[f"s.{name}" for name in sums]))


def numbered(df: DataFrame, order: list[Column], by: list[str] | None = None,
             name: str = "number") -> DataFrame:
    """``df`` with ``name``: 0, 1, 2 ... in ``order``, within each combination of ``by``.

    Rows that are equal in ``order`` get different numbers. NULLs in ``by`` are a group of
    their own.
    """
    by = by or []
    placed = _with_earlier(_placed(df, order, by), by, _before=F.count("*"))
    return placed.select(*[F.col(f"`{c}`") for c in df.columns],
                         (F.col("_at") - F.col("_first") + F.col("_before")).alias(name))


def running_total(df: DataFrame, order: list[Column], column: str, by: list[str] | None = None,
                  name: str = "total") -> DataFrame:
    """``df`` with ``name``: the sum of ``column`` over all rows up to this one in ``order``,
    within each combination of ``by``."""
    by = by or []
    placed = _with_earlier(_placed(df, order, by), by, _before=F.sum(column))
    inside = Window.partitionBy("_part", *by).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(*[F.col(f"`{c}`") for c in df.columns],
                         (F.coalesce(F.sum(column).over(inside), F.lit(0)) + F.col("_before")).alias(name))
