"""How figures move: what drives the late rate, what snapshots restate, and product demand.

Each report first adds the items up to small groups. Comparisons between periods then stack
those groups under every period they count for and add them up again, so no join or window
meets item rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions import (
    blank_to_null,
    count_when,
    parse_timestamp,
    percent_half_up,
    sum_exact,
    truncate_period,
)
from shipwise.operators.snapshots import SNAPSHOT_COLUMN

RATE_DIMENSIONS = ("shipping_mode", "market", "order_region", "customer_segment", "department_name")


def _fields(**columns: Column) -> Column:
    return F.named_struct(*[part for name, column in columns.items() for part in (F.lit(name), column)])


def late_rate_drivers(fct: DataFrame) -> DataFrame:
    """Split each month's change of the late rate into a mix and a rate effect per value.

    ``mix_effect`` is what a value's changed share of the items contributes, against the mean
    rate of both months; ``rate_effect`` is what its changed late rate contributes. Over a
    dimension's values they add up to ``rate_change``, in percentage points. Months without
    items in the calendar month before have no rows; items without month or late flag are
    left out.
    """
    cells = (fct.where(F.col("order_month").isNotNull() & F.col("late_delivery_risk").isNotNull())
             .groupBy("order_month", *RATE_DIMENSIONS)
             .agg(F.count(F.lit(1)).alias("n"), count_when(F.col("late_delivery_risk") == 1).alias("late")))
    pairs = F.array(*[_fields(dimension=F.lit(name), value=F.col(name)) for name in RATE_DIMENSIONS])
    none, n, late = F.lit(0).cast("bigint"), F.col("n"), F.col("late")
    next_month = F.add_months("order_month", 1).cast("timestamp_ntz")
    # A cell counts as this month's (n1, late1) and as the next month's predecessor (n0, late0).
    roles = F.array(_fields(month=F.col("order_month"), n0=none, late0=none, n1=n, late1=late),
                    _fields(month=next_month, n0=n, late0=late, n1=none, late1=none))
    sums = ("n0", "late0", "n1", "late1")
    values = (cells.select(F.explode(pairs).alias("pair"), roles.alias("roles"))
              .select("pair.*", F.explode("roles").alias("role")).select("dimension", "value", "role.*")
              .groupBy(F.col("month").alias("order_month"), "dimension", "value")
              .agg(*[F.sum(c).alias(c) for c in sums]))
    whole = Window.partitionBy("order_month", "dimension")
    both = (values.select("*", *[F.sum(c).over(whole).alias(f"all_{c}") for c in sums])
            .where("all_n0 > 0 and all_n1 > 0"))

    def rate(late: str, n: str) -> Column:
        return F.when(F.col(n) > 0, 100 * F.col(late) / F.col(n))

    share0, share1 = F.col("n0") / F.col("all_n0"), F.col("n1") / F.col("all_n1")
    rate0 = F.coalesce(rate("late0", "n0"), rate("late1", "n1"))
    rate1 = F.coalesce(rate("late1", "n1"), rate("late0", "n0"))
    before, now = rate("all_late0", "all_n0"), rate("all_late1", "all_n1")
    return both.select(
        "order_month", "dimension", "value",
        F.round((share1 - share0) * ((rate0 + rate1) / 2 - (before + now) / 2), 6).alias("mix_effect"),
        F.round((share0 + share1) / 2 * (rate1 - rate0), 6).alias("rate_effect"),
        F.round(now - before, 6).alias("rate_change"))


def kpi_restatements(base: DataFrame, updates: DataFrame, dates: list[str]) -> DataFrame:
    """Each month's delivery and profit figures after every snapshot, and what it changed.

    ``dates`` are the snapshot dates in order. ``as_of`` is NULL for the base extract alone.
    Every source row is read once: it counts from its own snapshot until the next one that
    holds its item.
    """
    measures = [F.col("order_item_id"),
                truncate_period(parse_timestamp(blank_to_null("order_date")), "month").alias("order_month"),
                (F.col("late_delivery_risk") == 1).alias("is_late"),
                F.coalesce("benefit_per_order", F.lit(0.0)).alias("benefit")]
    held = updates.where(F.col(SNAPSHOT_COLUMN).isNotNull() & F.col("order_item_id").isNotNull())
    # The base extract is the source "", which sorts before every date.
    rows = (base.distinct().select(*measures, F.lit("").alias("source"))
            .unionByName(held.distinct().select(*measures, F.col(SNAPSHOT_COLUMN).alias("source"))))
    restated = held.select("order_item_id", F.col(SNAPSHOT_COLUMN).alias("source")).distinct()
    restated = restated.unionByName(restated.select("order_item_id", F.lit("").alias("source")).distinct())
    spans = restated.withColumn(
        "until", F.lead("source").over(Window.partitionBy("order_item_id").orderBy("source")))
    groups = (rows.join(spans, ["order_item_id", "source"], "left").groupBy("order_month", "source", "until")
              .agg(F.count(F.lit(1)).alias("items"), count_when(F.col("is_late")).alias("late"),
                   sum_exact("benefit").alias("benefit")))
    states = F.array(*[_fields(nth=F.lit(i), state=F.lit(d)) for i, d in enumerate(["", *dates])])
    counted = F.filter(states, lambda s: (s["state"] >= F.col("source"))
                       & (F.col("until").isNull() | (s["state"] < F.col("until"))))
    figures = (groups.select("*", F.explode(counted).alias("at")).groupBy("at.nth", "at.state", "order_month")
               .agg(F.sum("items").alias("order_items"), F.sum("late").alias("late_items"),
                    sum_exact("benefit").alias("total_benefit")))
    by_month = Window.partitionBy("order_month").orderBy("nth")

    def change(name: str) -> Column:
        known = F.lag("nth").over(by_month) == F.col("nth") - 1
        before = F.when(known, F.lag(name).over(by_month)).otherwise(F.lit(0))
        return F.when(F.col("nth") > 0, F.col(name) - before)

    return figures.select(
        F.when(F.col("nth") > 0, F.col("state")).alias("as_of"), "order_month", "order_items", "late_items",
        percent_half_up("late_items", "order_items").alias("late_pct"), "total_benefit",
        change("late_items").cast("bigint").alias("late_change"),
        F.round(change("total_benefit"), 2).alias("benefit_change"))


def forecast_product_demand(fct: DataFrame, last_day: date, test_weeks: int = 26,
                            mean_weeks: int = 8) -> DataFrame:
    """Units sold and forecast per product: the last ``test_weeks`` full weeks and the next one.

    A forecast is the product's mean weekly units over the ``mean_weeks`` weeks before, weeks
    without sales included, so later rows never influence it. ``last_day`` is the day of the
    latest order; a week (Monday to Sunday) is full once its Sunday has come. The next week's
    ``actual_units`` are NULL.
    """
    next_week = last_day + timedelta(days=1)
    next_week -= timedelta(days=next_week.weekday())
    first_week = next_week - timedelta(weeks=test_weeks)
    day = F.to_date("order_date")
    sold = (fct.where(F.col("order_date").isNotNull() & F.col("product_card_id").isNotNull())
            .groupBy("product_card_id", F.date_sub(day, F.weekday(day)).alias("week"))
            .agg(F.coalesce(F.sum("order_item_quantity"), F.lit(0)).alias("units")))
    none = F.lit(0).cast("bigint")
    # A week's units count for itself and for the forecasts of the weeks after it.
    roles = F.transform(F.sequence(F.lit(0), F.lit(mean_weeks)), lambda ahead: _fields(
        week=F.date_add("week", ahead * 7), actual=F.when(ahead == 0, F.col("units")).otherwise(none),
        before=F.when(ahead > 0, F.col("units")).otherwise(none)))
    weeks = F.sequence(F.lit(first_week), F.lit(next_week), F.expr("interval 7 days"))
    empty = F.transform(weeks, lambda week: _fields(week=week, actual=none, before=none))
    every_week = sold.select("product_card_id").distinct().select("product_card_id", F.explode(empty).alias("role"))
    return (sold.select("product_card_id", F.explode(roles).alias("role")).union(every_week)
            .select("product_card_id", "role.*").where(F.col("week").between(F.lit(first_week), F.lit(next_week)))
            .groupBy("product_card_id", "week").agg(F.sum("actual").alias("actual"), F.sum("before").alias("before"))
            .select("product_card_id", F.col("week").cast("timestamp_ntz").alias("week_start"),
                    F.when(F.col("week") < F.lit(next_week), F.col("actual")).alias("actual_units"),
                    F.greatest(F.col("before") / mean_weeks, F.lit(0.0)).alias("forecast_units")))
