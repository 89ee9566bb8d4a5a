"""Data-quality checks over the models.

A check returns the rows that violate it; no rows means a pass. Checks that
only count (not-NULL, accepted values, the two custom row rules) are fused
into one aggregate per model in :func:`run_checks`, so a model is scanned
once however many columns are checked. Uniqueness and relationship checks
pre-aggregate by key before their shuffle or anti join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.functions import count_when

# Accepted values of the enumerated columns.
LATE_FLAG_VALUES = (0, 1)
SHIPPING_MODES = ("Standard Class", "First Class", "Second Class", "Same Day")
DELIVERY_STATUSES = ("Late delivery", "Advance shipping", "Shipping on time", "Shipping canceled")
MARKETS = ("LATAM", "Europe", "Pacific Asia", "USCA", "Africa")
CUSTOMER_SEGMENTS = ("Consumer", "Corporate", "Home Office")
DELIVERY_PERFORMANCE = ("Late", "On Time", "Early")
ORDER_PROFITABILITY = ("Loss", "Break Even", "Profit")
CUSTOMER_VALUE_TIERS = ("High Value", "Mid Value", "Low Value")
PRODUCT_PRICE_TIERS = ("Premium", "Mid Range", "Budget")
TIMES_OF_DAY = ("Late Night", "Morning", "Afternoon", "Evening")

LATE_DELIVERY_STATUS = "Late delivery"
SHIPPING_DAYS_RANGE = (0, 6)

ORDER_REQUIRED_COLUMNS = (
    "order_item_id", "order_id", "customer_id", "late_delivery_risk", "shipping_mode",
    "delivery_status", "market", "order_date", "shipping_date", "days_for_shipping_real", "sales",
)
WEB_REQUIRED_COLUMNS = ("ip_address", "visit_timestamp", "product_name", "department_name")

# (model, column, accepted values) checked by check_accepted_values.
STAGED_ACCEPTED_VALUES = (
    ("stg_orders", "late_delivery_risk", LATE_FLAG_VALUES),
    ("stg_orders", "shipping_mode", SHIPPING_MODES),
    ("stg_orders", "delivery_status", DELIVERY_STATUSES),
    ("stg_orders", "market", MARKETS),
    ("stg_customers", "customer_segment", CUSTOMER_SEGMENTS),
)


# --- single checks -----------------------------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name`` and ``null_rows``, in one pass over ``df``."""
    counts = df.agg(*[count_when(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_rows")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with ``rows``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


def _outside(column: str, values: Sequence) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~c.isin(list(values))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside the list, with ``rows``; NULL passes."""
    return (df.where(_outside(column, values))
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def accepted_value_violations(df: DataFrame, model: str,
                              rules: Sequence[tuple[str, Sequence]]) -> DataFrame:
    """Every rule's violations from one scan: (model, column_name, value, rows).

    Each row yields an array of the rules it breaks; only breaking rows
    survive the filter, so the shuffle carries violations, not the table.
    """
    hits = F.array(*[
        F.when(_outside(col, values),
               F.struct(F.lit(col).alias("column_name"),
                        F.col(col).cast("string").alias("value")))
        for col, values in rules
    ])
    broken = F.filter(hits, lambda x: x.isNotNull())
    return (df.select(F.explode(broken).alias("v"))
            .groupBy(F.lit(model).alias("model"), "v.column_name", "v.value")
            .agg(F.count(F.lit(1)).alias("rows")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field: str) -> DataFrame:
    """Child key values with no parent row: (value, rows); NULL keys pass.

    The child is counted per key before the anti join, so the join sees one
    row per key instead of every child row.
    """
    keys = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(field).alias("value")).where(F.col("value").isNotNull()).distinct()
    return keys.join(parents, on="value", how="left_anti")


def check_late_flag(stg: DataFrame) -> DataFrame:
    """Items flagged late whose (non-NULL) status is not a late delivery."""
    return stg.where(_late_flag_broken()).select(
        "order_item_id", "order_id", "late_delivery_risk", "delivery_status")


def _late_flag_broken() -> Column:
    status = F.col("delivery_status")
    return ((F.col("late_delivery_risk") == 1) & status.isNotNull()
            & (status != LATE_DELIVERY_STATUS))


def _shipping_days_broken(lo: int, hi: int) -> Column:
    days = F.col("days_for_shipping_real")
    return days.isNotNull() & ((days < lo) | (days > hi))


def check_shipping_days(stg: DataFrame, lo: int = SHIPPING_DAYS_RANGE[0],
                        hi: int = SHIPPING_DAYS_RANGE[1]) -> DataFrame:
    """Items whose real shipping days fall outside ``[lo, hi]``; NULL passes."""
    return stg.where(_shipping_days_broken(lo, hi)).select(
        "order_item_id", "order_id", "days_for_shipping_real")


def reconcile_row_counts(raw: DataFrame, raw_web: DataFrame, stg: DataFrame) -> DataFrame:
    """One row of raw, staged and web counts; ``passed`` when raw equals staged and is positive.

    The three counts are global aggregates of one row each, stacked by a
    union and folded by one more aggregate (no join).
    """
    zero = F.lit(0).cast("bigint")
    stacked = (raw.select(F.lit(1).cast("bigint").alias("r"), zero.alias("s"), zero.alias("w"))
               .unionByName(stg.select(zero.alias("r"), F.lit(1).cast("bigint").alias("s"),
                                       zero.alias("w")))
               .unionByName(raw_web.select(zero.alias("r"), zero.alias("s"),
                                           F.lit(1).cast("bigint").alias("w"))))
    counts = stacked.agg(F.coalesce(F.sum("r"), zero).alias("raw_orders"),
                         F.coalesce(F.sum("s"), zero).alias("staged_orders"),
                         F.coalesce(F.sum("w"), zero).alias("raw_visits"))
    return counts.withColumn(
        "passed", (F.col("raw_orders") > 0) & (F.col("raw_orders") == F.col("staged_orders")))


# --- the declared suite --------------------------------------------------------------

@dataclass(frozen=True)
class ModelChecks:
    """Checks declared on one model."""

    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    accepted: tuple[tuple[str, tuple], ...] = ()
    relationships: tuple[tuple[str, str, str], ...] = ()  # (column, parent model, field)
    late_flag: bool = False
    shipping_days: bool = False


# Names of the two row rules in recorded check results.
CUSTOM_CHECK_NAMES = {"late_flag_matches_status": "assert_late_risk_matches_status",
                      "shipping_days_in_range": "assert_shipping_days_range"}

# The 86 checks declared over the twelve models.
CHECK_SUITE: dict[str, ModelChecks] = {
    "stg_orders": ModelChecks(
        not_null=("order_item_id", "order_id", "customer_id", "late_delivery_risk",
                  "shipping_mode", "delivery_status", "market", "order_date", "shipping_date",
                  "days_for_shipping_real", "sales"),
        unique=("order_item_id",),
        accepted=(("late_delivery_risk", LATE_FLAG_VALUES), ("shipping_mode", SHIPPING_MODES),
                  ("delivery_status", DELIVERY_STATUSES), ("market", MARKETS)),
        late_flag=True, shipping_days=True),
    "stg_customers": ModelChecks(
        not_null=("customer_id", "customer_segment"), unique=("customer_id",),
        accepted=(("customer_segment", CUSTOMER_SEGMENTS),)),
    "stg_products": ModelChecks(
        not_null=("product_card_id", "product_name", "category_name", "department_name"),
        unique=("product_card_id",)),
    "stg_web_traffic": ModelChecks(
        not_null=("ip_address", "visit_timestamp", "product_name", "department_name")),
    "fct_orders": ModelChecks(
        not_null=("order_item_id", "order_id", "customer_id", "product_card_id",
                  "late_delivery_risk", "shipping_mode", "delivery_performance",
                  "order_profitability", "market", "order_date", "sales", "days_late"),
        unique=("order_item_id",),
        accepted=(("late_delivery_risk", LATE_FLAG_VALUES), ("shipping_mode", SHIPPING_MODES),
                  ("delivery_performance", DELIVERY_PERFORMANCE),
                  ("order_profitability", ORDER_PROFITABILITY), ("market", MARKETS)),
        relationships=(("customer_id", "stg_customers", "customer_id"),
                       ("product_card_id", "stg_products", "product_card_id"))),
    "dim_customers": ModelChecks(
        not_null=("customer_id", "customer_segment", "customer_value_tier"),
        unique=("customer_id",),
        accepted=(("customer_segment", CUSTOMER_SEGMENTS),
                  ("customer_value_tier", CUSTOMER_VALUE_TIERS))),
    "dim_products": ModelChecks(
        not_null=("product_card_id", "product_name", "product_price_tier"),
        unique=("product_card_id",),
        accepted=(("product_price_tier", PRODUCT_PRICE_TIERS),)),
    "dim_geography": ModelChecks(
        not_null=("order_region", "market"), accepted=(("market", MARKETS),)),
    "rpt_delivery_kpis": ModelChecks(
        not_null=("shipping_mode", "market", "total_orders", "late_delivery_rate_pct"),
        accepted=(("shipping_mode", SHIPPING_MODES), ("market", MARKETS))),
    "rpt_revenue_analysis": ModelChecks(
        not_null=("market", "total_orders", "total_sales"), accepted=(("market", MARKETS),)),
    "rpt_risk_prediction": ModelChecks(
        not_null=("shipping_mode", "market", "late_delivery_rate_pct"),
        accepted=(("shipping_mode", SHIPPING_MODES), ("market", MARKETS))),
    "rpt_web_traffic": ModelChecks(
        not_null=("department_name", "category_name", "product_name", "total_visits",
                  "time_of_day"),
        accepted=(("time_of_day", TIMES_OF_DAY),)),
}


def suite_size(suite: Mapping[str, ModelChecks] = CHECK_SUITE) -> int:
    return sum(len(c.not_null) + len(c.unique) + len(c.accepted) + len(c.relationships)
               + int(c.late_flag) + int(c.shipping_days) for c in suite.values())


def _counted_checks(model: str, df: DataFrame, checks: ModelChecks) -> DataFrame | None:
    # Not-NULL, accepted-values and custom row rules as one aggregate.
    measures: list[tuple[str, str, Column]] = []
    for c in checks.not_null:
        measures.append(("not_null", c, count_when(F.col(c).isNull())))
    for c, values in checks.accepted:
        measures.append(("accepted_values", c, count_when(_outside(c, values))))
    if checks.late_flag:
        measures.append(("late_flag_matches_status", "late_delivery_risk",
                         count_when(_late_flag_broken())))
    if checks.shipping_days:
        measures.append(("shipping_days_in_range", "days_for_shipping_real",
                         count_when(_shipping_days_broken(*SHIPPING_DAYS_RANGE))))
    if not measures:
        return None
    names = [f"m{i}" for i in range(len(measures))]
    row = df.agg(*[m.alias(n) for (_, _, m), n in zip(measures, names)])
    entries = F.array(*[
        F.struct(F.lit(kind).alias("check"), F.lit(col).alias("column_name"),
                 F.col(n).cast("bigint").alias("failures"))
        for (kind, col, _), n in zip(measures, names)
    ])
    return row.select(F.explode(entries).alias("e")).select(
        F.lit(model).alias("model"), "e.check", "e.column_name", "e.failures")


def _unique_check(model: str, df: DataFrame, column: str) -> DataFrame:
    dup = check_unique(df, column)
    return dup.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit("unique").alias("check"),
        F.lit(column).alias("column_name"), "failures")


def _relationship_check(model: str, df: DataFrame, column: str, parent: DataFrame,
                        field: str) -> DataFrame:
    orphans = check_relationships(df, column, parent, field)
    return orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit("relationships").alias("check"),
        F.lit(column).alias("column_name"), "failures")


def run_checks(models: Mapping[str, DataFrame],
               suite: Mapping[str, ModelChecks] = CHECK_SUITE) -> DataFrame:
    """One row per declared check: model, check, column_name, failures, passed.

    ``failures`` counts violating rows (for uniqueness, rows holding a
    repeated value; for relationships, child rows with no parent).
    """
    parts: list[DataFrame] = []
    for model, checks in suite.items():
        df = models[model]
        counted = _counted_checks(model, df, checks)
        if counted is not None:
            parts.append(counted)
        parts.extend(_unique_check(model, df, c) for c in checks.unique)
        parts.extend(_relationship_check(model, df, c, models[p], f)
                     for c, p, f in checks.relationships)
    result = reduce(DataFrame.unionByName, parts)
    return result.withColumn("passed", F.col("failures") == 0)


def check_values(models: Mapping[str, DataFrame],
                 suite: Mapping[str, ModelChecks] = CHECK_SUITE) -> DataFrame:
    """One row per declared check, for trends: model, column_name, check, failures.

    Unlike :func:`run_checks`, which counts rows, uniqueness counts repeated
    values and accepted values count distinct values outside the list, so one
    bad value does not look worse as the extract grows.
    """
    parts: list[DataFrame] = []
    declared: list[tuple[str, str, str, int]] = []
    for model, checks in suite.items():
        df = models[model]
        counted = _counted_checks(model, df, replace(checks, accepted=()))
        if counted is not None:
            parts.append(counted)
        parts.extend(_relationship_check(model, df, c, models[p], f)
                     for c, p, f in checks.relationships)
        for c in checks.unique:
            parts.append(check_unique(df, c).agg(F.count("*").alias("failures")).select(
                F.lit(model).alias("model"), F.lit("unique").alias("check"), F.lit(c).alias("column_name"), "failures"))
        if checks.accepted:
            declared.extend((model, "accepted_values", c, 0) for c, _ in checks.accepted)
            parts.append(accepted_value_violations(df, model, checks.accepted)
                         .groupBy("model", F.lit("accepted_values").alias("check"), "column_name")
                         .agg(F.count("*").alias("failures")))
    spark = df.sparkSession
    parts.append(spark.createDataFrame(declared, "model string, check string, column_name string, failures long"))
    names = F.create_map(*[F.lit(name) for pair in CUSTOM_CHECK_NAMES.items() for name in pair])
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("model", "column_name", F.coalesce(names[F.col("check")], "check").alias("check"))
            .agg(F.sum("failures").alias("failures")))


# --- row-level validation ------------------------------------------------------------

# Raw order columns that must not be NULL, checked row by row.
ROW_REQUIRED_COLUMNS = (
    "order_item_id", "order_id", "order_customer_id", "late_delivery_risk", "shipping_mode",
    "delivery_status", "market", "order_date", "shipping_date", "days_for_shipping_real", "sales",
)
ROW_ACCEPTED_VALUES = (
    ("late_delivery_risk", LATE_FLAG_VALUES), ("shipping_mode", SHIPPING_MODES),
    ("delivery_status", DELIVERY_STATUSES), ("market", MARKETS),
    ("customer_segment", CUSTOMER_SEGMENTS),
)
REPEATED_ITEM_RULE = "repeated_item"


def row_rules(raw: DataFrame) -> DataFrame:
    """Each raw row with ``rules``: the names of the row-local rules it breaks.

    Row-local rules need no other row, so a stream can apply them batch by
    batch; the repeated-item rule is added by :func:`order_line_violations`.
    """
    rules = ([F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in ROW_REQUIRED_COLUMNS]
             + [F.when(_outside(c, v), F.lit(f"value_{c}")) for c, v in ROW_ACCEPTED_VALUES]
             + [F.when(_late_flag_broken(), F.lit("late_flag")),
                F.when(_shipping_days_broken(*SHIPPING_DAYS_RANGE), F.lit("shipping_days"))])
    return raw.withColumn("rules", F.filter(F.array(*rules), lambda r: r.isNotNull()))


def repeated_item_ids(raw: DataFrame) -> DataFrame:
    """Item ids held by more than one row (partial counts before the shuffle)."""
    return (raw.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select("order_item_id", F.lit(True).alias("_repeated")))


def with_all_rules(checked: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Add the repeated-item rule to rows that already carry their row-local ``rules``.

    ``repeated`` gives the :func:`repeated_item_ids` of ``checked`` if they are known.

    The repeated ids are a small aggregate; the join back is broadcast by
    adaptive execution when that set is small and shuffled otherwise.
    """
    flagged = checked.join(repeated or repeated_item_ids(checked), on="order_item_id", how="left")
    return flagged.withColumn(
        "rules",
        F.when(F.col("_repeated"), F.concat(F.col("rules"), F.array(F.lit(REPEATED_ITEM_RULE))))
        .otherwise(F.col("rules"))).drop("_repeated")


def order_line_violations(raw: DataFrame) -> DataFrame:
    """One row per (input row, broken rule): order_item_id, order_id, rule."""
    return violations_of(with_all_rules(row_rules(raw)))


def violations_of(checked: DataFrame) -> DataFrame:
    return checked.select("order_item_id", "order_id", F.explode("rules").alias("rule"))


def clean_rows(checked: DataFrame) -> DataFrame:
    """Rows breaking no rule, in the raw order table's columns."""
    return checked.where(F.size("rules") == 0).drop("rules")
