"""History of order items: what each dated source said about them, with validity dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.operators.snapshots import SNAPSHOT_COLUMN
from shipwise.operators.staging import stg_orders

ITEM = "order_item_id"
STATE = ("order_status", "delivery_status", "shipping_date", "days_for_shipping_real",
         "late_delivery_risk", "benefit_per_order")


def item_states(raw: DataFrame) -> DataFrame:
    """Distinct states of each item in one source's raw order rows."""
    return stg_orders(raw).select(ITEM, *STATE).distinct()


def state_validity(states: DataFrame) -> DataFrame:
    """Unbroken runs of each state over the item's own sources, with validity dates.

    ``states`` are the items' states with their source's ``snapshot_date``
    (NULL for the base extract, which comes first). A state is valid from its
    run's first source to the item's next source without it; NULL marks the
    base extract and the present. A state that returns starts a new row.
    """
    item = Window.partitionBy(ITEM)
    sources = (states.distinct()
               .withColumn("_source", F.dense_rank().over(item.orderBy(F.col(SNAPSHOT_COLUMN).asc_nulls_first())))
               .withColumn("_next", F.min(SNAPSHOT_COLUMN).over(item.orderBy("_source").rangeBetween(1, 1))))
    run = F.col("_source") - F.row_number().over(Window.partitionBy(ITEM, *STATE).orderBy("_source"))
    return (sources.withColumn("_run", run).groupBy(ITEM, *STATE, "_run")
            .agg(F.min_by(SNAPSHOT_COLUMN, "_source").alias("valid_from"),
                 F.max_by("_next", "_source").alias("valid_to")).drop("_run"))


def item_history(base: DataFrame, later: DataFrame) -> DataFrame:
    """The history of all items: base states and those of later snapshots (with dates).

    Only items that a snapshot holds are compared over time; the others, most
    of the base, keep their one state without a shuffle by item.
    """
    restated = later.select(ITEM).distinct()
    undated = F.lit(None).cast("string")
    compared = (base.join(restated, ITEM, "left_semi").withColumn(SNAPSHOT_COLUMN, undated)
                .unionByName(later))
    unchanged = base.join(restated, ITEM, "left_anti").withColumns({"valid_from": undated, "valid_to": undated})
    return unchanged.unionByName(state_validity(compared))
