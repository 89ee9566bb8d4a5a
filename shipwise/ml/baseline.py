"""Group-rate baseline: a row's late probability is its group's historical late rate.

The simplest useful scorer, and the yardstick the boosted trees must beat.
Rates are one aggregate per group, stored before they are joined back to the
rows: the planner then knows their real size and does not shuffle the rows by
a key of few values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.ml.features import KEY, LABEL
from shipwise.sources.sinks import stored


def group_rate_scores(fct: DataFrame, key: str, name: str) -> DataFrame:
    """Per labelled row with a non-NULL key: actual, late_probability, predicted, model_used."""
    rows = fct.where(F.col(LABEL).isNotNull() & F.col(key).isNotNull())
    rates = stored(rows.groupBy(key).agg(F.avg(F.col(LABEL).cast("double"))
                                         .alias("late_probability")), "group-rates")
    scored = rows.select(KEY, key, LABEL).join(rates, on=key)
    return scored.select(
        KEY,
        F.col(LABEL).alias("actual_late_delivery_risk"),
        "late_probability",
        F.when(F.col("late_probability") >= 0.5, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        .alias("predicted_late_delivery_risk"),
        F.lit(name).alias("model_used"))
