"""Distance between the feature distributions of two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.ml.features import TRAINING_CATEGORICAL, TRAINING_NUMERIC
from shipwise.operators.numbering import running_total
from shipwise.operators.snapshots import SNAPSHOT_COLUMN
from shipwise.sources.sinks import stored


def _value_counts(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """Rows per feature and value (``text`` or ``number``; both NULL where it is missing)."""
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("text"), F.lit(None).cast("double").alias("number"))
              for c in TRAINING_CATEGORICAL]
    values += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("text"),
                        F.col(c).cast("double").alias("number")) for c in TRAINING_NUMERIC]
    return (rows.select(*by, F.explode(F.array(*values)).alias("x"))
            .groupBy(*by, "x.feature", "x.text", "x.number").agg(F.count("*").alias(name)))


def feature_drift(base: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per snapshot date and training feature: rows, null_share and shift.

    ``shift`` goes from 0 (same distribution) to 1 (nothing in common). For
    text it is half the summed difference of the values' shares, NULL being a
    value. For numbers it is the largest difference between the shares of
    non-NULL values up to any number (the Kolmogorov-Smirnov distance), which
    is reached at or just below one of the snapshot's values.
    """
    day = [SNAPSHOT_COLUMN, "feature"]
    known = stored(_value_counts(base, [], "n"), "base-values")
    seen = stored(_value_counts(snapshots, [SNAPSHOT_COLUMN], "k"), "snapshot-values")
    known_rows = known.groupBy("feature").agg(
        F.sum("n").alias("all"), F.sum(F.when(F.col("number").isNotNull(), F.col("n"))).alias("numbers"))
    seen_rows = seen.groupBy(*day).agg(
        F.sum("k").alias("rows"), F.sum(F.when(F.col("number").isNotNull(), F.col("k"))).alias("day_numbers"),
        F.sum(F.when(F.coalesce("text", F.col("number").cast("string")).isNull(), F.col("k")).otherwise(0)).alias("nulls"))
    totals = stored(seen_rows.join(known_rows, "feature", "left"), "value-totals")

    # Text: the values that only the base has make up what the others leave.
    texts = seen.where(F.col("feature").isin(*TRAINING_CATEGORICAL)).alias("s").join(
        known.alias("b"), (F.col("s.feature") == F.col("b.feature")) & F.col("s.text").eqNullSafe(F.col("b.text")), "left")
    share = F.coalesce("n", F.lit(0)) / F.col("all")
    text_shift = (texts.select(*[f"s.{c}" for c in day], "k", "n").join(totals, day).groupBy(*day)
                  .agg(((F.sum(F.abs(share - F.col("k") / F.col("rows"))) + 1 - F.sum(share)) / 2).alias("shift")))

    # Numbers: running totals of both sides over the ordered values.
    numbers = (known.select("feature", "number", "n")
               .unionByName(seen.select("feature", "number", F.lit(0).cast("long").alias("n")))
               .where("number is not null").groupBy("feature", "number").agg(F.sum("n").alias("n")))
    upto = running_total(numbers, [F.col("number")], "n", ["feature"], "n_upto")
    both = running_total(seen.where("number is not null").drop("text").join(upto, ["feature", "number"]),
                         [F.col("number")], "k", day, "k_upto")
    gap = F.greatest(F.abs(F.col("n_upto") / F.col("numbers") - F.col("k_upto") / F.col("day_numbers")),
                     F.abs((F.col("n_upto") - F.col("n")) / F.col("numbers")
                           - (F.col("k_upto") - F.col("k")) / F.col("day_numbers")))
    number_shift = both.join(totals, day).groupBy(*day).agg(F.max(gap).alias("shift"))
    return totals.join(text_shift.unionByName(number_shift), day, "left").select(
        *day, "rows", (F.col("nulls") / F.col("rows")).alias("null_share"), "shift")
