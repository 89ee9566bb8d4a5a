"""Dashboard queries over the report tables.

The delivery, revenue and risk charts read a report sliced by the market,
shipping-mode and department filters; the headline and web-traffic charts
ignore the filters. Report tables are already aggregated, so these queries
are small aggregates over them; the slice is a plain filter that Spark
pushes into the report scan.

``late_pct`` here divides late *items* by summed distinct-order counts, as
the dashboard always has, so it can exceed 100.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


FILTER_COLUMNS = ("market", "shipping_mode", "department_name")
TOP_REGIONS = 15
TOP_PRODUCTS = 20
HISTOGRAM_BINS = 50
# Exact type for re-summing report totals (wider than item-level sums).
TOTALS_SUM_TYPE = "decimal(30,6)"


def slice_report(report: DataFrame, markets: Sequence[str] | None = None,
                 modes: Sequence[str] | None = None,
                 departments: Sequence[str] | None = None) -> DataFrame:
    """Rows whose market, mode and department are in the given lists.

    A list left as None means every non-NULL value of that column in the
    delivery report, which every report shares, so it becomes an
    ``IS NOT NULL`` test with no extra job. A NULL never matches; an empty
    list keeps no rows.
    """
    cond = F.lit(True)
    for column, values in zip(FILTER_COLUMNS, (markets, modes, departments)):
        c = F.col(column)
        cond = cond & (c.isNotNull() if values is None else c.isin(list(values)))
    return report.where(cond)


def _late_pct() -> Column:
    late = F.sum(F.coalesce(F.col("total_late"), F.lit(0)))
    return (F.try_divide(late.cast("double"), F.sum("total_orders").cast("double")) * 100)


def _total() -> Column:
    return F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint")


def _sum0(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _money0(column: str) -> Column:
    # Report money columns hold exact sums; adding them as decimals keeps the
    # total independent of the order partitions are combined in. Group totals
    # can pass 10^12 at scale, so they are widened before summing.
    total = F.sum(F.col(column).cast(TOTALS_SUM_TYPE)).cast("double")
    return F.coalesce(total, F.lit(0.0))


def headline_kpis(kpis: DataFrame, revenue: DataFrame, traffic: DataFrame) -> DataFrame:
    """One row: total orders, late percentage, total sales and total visits, unsliced.

    The three reports are stacked and folded by one global aggregate.
    """
    none_long = F.lit(None).cast("bigint")
    none_double = F.lit(None).cast("double")
    stacked = (
        kpis.select(F.col("total_orders").cast("bigint").alias("orders"),
                    F.col("total_late").cast("bigint").alias("late"),
                    none_double.alias("sales"), none_long.alias("visits"))
        .unionByName(revenue.select(none_long.alias("orders"), none_long.alias("late"),
                                    F.col("total_sales").alias("sales"), none_long.alias("visits")))
        .unionByName(traffic.select(none_long.alias("orders"), none_long.alias("late"),
                                    none_double.alias("sales"),
                                    F.col("total_visits").cast("bigint").alias("visits")))
    )
    agg = stacked.agg(_sum0("orders").alias("total_orders"), _sum0("late").alias("late"),
                      _money0("sales").alias("total_sales"),
                      _sum0("visits").alias("total_visits"))
    return agg.select(
        "total_orders",
        (F.try_divide(F.col("late").cast("double"), F.col("total_orders").cast("double")) * 100)
        .alias("late_pct"),
        "total_sales", "total_visits")


def filter_options(kpis: DataFrame) -> DataFrame:
    """Distinct non-NULL values offered by each filter, ascending within a filter."""
    long = kpis.select(*FILTER_COLUMNS).unpivot([], list(FILTER_COLUMNS), "filter", "value")
    return (long.where(F.col("value").isNotNull()).distinct()
            .orderBy("filter", "value"))


def late_by_market(sliced_kpis: DataFrame) -> DataFrame:
    return (sliced_kpis.where(F.col("market").isNotNull()).groupBy("market")
            .agg(_late_pct().alias("late_pct"), _total().alias("total")))


def _with_share(df: DataFrame, column: str, share: str = "share_pct") -> DataFrame:
    # The grand total over an already-aggregated result (one row per group).
    everything = Window.partitionBy()
    return df.withColumn(share, F.col(column) / F.sum(column).over(everything) * 100)


def volume_by_shipping_mode(sliced_kpis: DataFrame) -> DataFrame:
    by_mode = (sliced_kpis.where(F.col("shipping_mode").isNotNull()).groupBy("shipping_mode")
               .agg(_late_pct().alias("late_pct"), _total().alias("total")))
    return _with_share(by_mode, "total")


def monthly_trend(sliced_kpis: DataFrame) -> DataFrame:
    return (sliced_kpis.where(F.col("order_month").isNotNull()).groupBy("order_month")
            .agg(_late_pct().alias("late_pct"), _total().alias("total"),
                 _money0("total_sales").alias("sales"))
            .orderBy("order_month"))


def top_late_regions(sliced_kpis: DataFrame, k: int = TOP_REGIONS) -> DataFrame:
    """The k regions with the highest late percentage (all benefit, late or not)."""
    return (sliced_kpis.where(F.col("order_region").isNotNull()).groupBy("order_region")
            .agg(_late_pct().alias("late_pct"), _total().alias("total"),
                 _money0("total_benefit").alias("total_benefit"))
            .orderBy(F.col("late_pct").desc_nulls_last(), F.col("order_region").asc())
            .limit(k))


def revenue_by_market(sliced_revenue: DataFrame) -> DataFrame:
    return (sliced_revenue.where(F.col("market").isNotNull()).groupBy("market")
            .agg(_money0("total_sales").alias("sales"),
                 _money0("total_profit").alias("profit"))
            .orderBy(F.col("sales").desc(), F.col("market").asc()))


def revenue_by_department(sliced_revenue: DataFrame) -> DataFrame:
    return (sliced_revenue.where(F.col("department_name").isNotNull()).groupBy("department_name")
            .agg(_money0("total_sales").alias("sales"), _total().alias("orders"))
            .orderBy(F.col("sales").desc(), F.col("department_name").asc()))


def discount_vs_profit(sliced_revenue: DataFrame) -> DataFrame:
    """Unweighted means of the groups' mean discount and profit ratios, by market."""
    return (sliced_revenue.where(F.col("market").isNotNull()).groupBy("market")
            .agg(F.avg("avg_discount_rate").alias("avg_discount_rate"),
                 F.avg("avg_profit_ratio").alias("avg_profit_ratio"),
                 _money0("total_sales").alias("total_sales")))


def revenue_by_payment_type(sliced_revenue: DataFrame) -> DataFrame:
    return (sliced_revenue.where(F.col("payment_type").isNotNull()).groupBy("payment_type")
            .agg(_money0("total_sales").alias("sales"), _total().alias("orders"),
                 _money0("total_profit").alias("profit")))


def risk_heatmap(sliced_risk: DataFrame) -> DataFrame:
    """Late percentage for every (mode, market) pair, long form; 0 where a pair is empty.

    The grid is each distinct mode with all distinct markets, both taken from
    the per-pair aggregates, which it is left joined to. A pair with rows but
    a zero denominator keeps NULL.
    """
    rows = sliced_risk.where(F.col("shipping_mode").isNotNull() & F.col("market").isNotNull())
    cells = (rows.groupBy("shipping_mode", "market")
             .agg(_late_pct().alias("pair_pct"), F.lit(True).alias("seen")))
    markets = F.collect_set("market").over(Window.partitionBy(F.lit(0)))
    grid = (cells.select("shipping_mode", markets.alias("markets"))
            .groupBy("shipping_mode").agg(F.first("markets").alias("markets"))
            .select("shipping_mode", F.explode("markets").alias("market")))
    return grid.join(cells, on=["shipping_mode", "market"], how="left").select(
        "shipping_mode", "market",
        F.when(F.col("seen").isNull(), F.lit(0.0)).otherwise(F.col("pair_pct")).alias("late_pct"))


def risk_by_segment(sliced_risk: DataFrame) -> DataFrame:
    return (sliced_risk.where(F.col("customer_segment").isNotNull()).groupBy("customer_segment")
            .agg(_late_pct().alias("late_pct"), _total().alias("total"),
                 _money0("benefit_at_risk").alias("benefit_at_risk")))


def risk_by_department(sliced_risk: DataFrame) -> DataFrame:
    return (sliced_risk.where(F.col("department_name").isNotNull()).groupBy("department_name")
            .agg(_late_pct().alias("late_pct"), _total().alias("total"),
                 _money0("benefit_at_risk").alias("benefit_at_risk"))
            .orderBy(F.col("benefit_at_risk").desc(), F.col("department_name").asc()))


def traffic_by_hour(traffic: DataFrame) -> DataFrame:
    """Visits and summed per-group distinct visitors by hour."""
    return (traffic.where(F.col("visit_hour").isNotNull()).groupBy("visit_hour")
            .agg(_sum0("total_visits").cast("bigint").alias("visits"),
                 _sum0("unique_visitors").cast("bigint").alias("unique")))


def traffic_by_time_of_day(traffic: DataFrame) -> DataFrame:
    by_time = (traffic.where(F.col("time_of_day").isNotNull()).groupBy("time_of_day")
               .agg(_sum0("total_visits").cast("bigint").alias("visits")))
    return _with_share(by_time, "visits")


def top_products_by_traffic(traffic: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    return (traffic.where(F.col("product_name").isNotNull()).groupBy("product_name")
            .agg(_sum0("total_visits").cast("bigint").alias("visits"),
                 _sum0("unique_visitors").cast("bigint").alias("unique"))
            .orderBy(F.col("visits").desc(), F.col("product_name").asc())
            .limit(k))


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """Per model: accuracy in percent and the number of prediction rows."""
    hit = (F.col("predicted_late_delivery_risk") == F.col("actual_late_delivery_risk"))
    return predictions.groupBy("model_used").agg(
        (F.avg(hit.cast("double")) * 100).alias("accuracy_pct"),
        F.count(F.lit(1)).alias("rows"))


def probability_histogram(predictions: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Prediction counts per equal-width probability bin on [0, 1] and actual label."""
    b = F.least(F.floor(F.col("late_probability") * bins), F.lit(bins - 1)).cast("int")
    return (predictions.groupBy(b.alias("bin"),
                                F.col("actual_late_delivery_risk").alias("actual"))
            .agg(F.count(F.lit(1)).alias("rows")))


# The charts of the headline and the four report tabs: the reports each one reads,
# whether they are sliced, and its key columns.
CHARTS = {
    headline_kpis: (("rpt_delivery_kpis", "rpt_revenue_analysis", "rpt_web_traffic"), False, ()),
    late_by_market: (("rpt_delivery_kpis",), True, ("market",)),
    volume_by_shipping_mode: (("rpt_delivery_kpis",), True, ("shipping_mode",)),
    monthly_trend: (("rpt_delivery_kpis",), True, ("order_month",)),
    top_late_regions: (("rpt_delivery_kpis",), True, ("order_region",)),
    revenue_by_market: (("rpt_revenue_analysis",), True, ("market",)),
    revenue_by_department: (("rpt_revenue_analysis",), True, ("department_name",)),
    discount_vs_profit: (("rpt_revenue_analysis",), True, ("market",)),
    revenue_by_payment_type: (("rpt_revenue_analysis",), True, ("payment_type",)),
    risk_heatmap: (("rpt_risk_prediction",), True, ("shipping_mode", "market")),
    risk_by_segment: (("rpt_risk_prediction",), True, ("customer_segment",)),
    risk_by_department: (("rpt_risk_prediction",), True, ("department_name",)),
    traffic_by_hour: (("rpt_web_traffic",), False, ("visit_hour",)),
    traffic_by_time_of_day: (("rpt_web_traffic",), False, ("time_of_day",)),
    top_products_by_traffic: (("rpt_web_traffic",), False, ("product_name",)),
}


def _key_text(column: str) -> Column:
    c = F.col(column)
    return F.date_format(c, "yyyy-MM-dd") if column == "order_month" else c.cast("string")


def dashboard_figures(reports: Mapping[str, DataFrame], markets: Sequence[str] | None = None,
                      modes: Sequence[str] | None = None,
                      departments: Sequence[str] | None = None) -> DataFrame:
    """Every figure of all charts for one filter selection, in long form.

    One row per chart row and measure: chart, key_1, key_2, measure, value.
    """
    parts = []
    for chart, (names, sliced, keys) in CHARTS.items():
        inputs = [reports[name] for name in names]
        if sliced:
            inputs = [slice_report(report, markets, modes, departments) for report in inputs]
        rows = chart(*inputs)
        texts = [_key_text(key) for key in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
        measures = [c for c in rows.columns if c not in keys]
        figures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                            for c in measures])
        parts.append(rows.select(F.lit(chart.__name__).alias("chart"), texts[0].alias("key_1"), texts[1].alias("key_2"),
                                 F.inline(figures)))
    return reduce(DataFrame.unionAll, parts)
