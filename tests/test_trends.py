"""Late-rate drivers and restated figures against their SQL; demand forecasts against their laws."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shipwise.operators import sql as reference_sql
from shipwise.operators.trends import forecast_product_demand
from shipwise.plans import trends
from tests.support import assert_same_rows, duck, spark_frame, sql_frame


def test_effects_add_up_to_the_change(spark, small_dir):
    sums = (trends.late_rate_drivers(spark, small_dir).groupBy("order_month", "dimension")
            .agg(F.sum(F.col("mix_effect") + F.col("rate_effect")).alias("effects"),
                 F.min("rate_change").alias("change")).collect())
    assert sums and all(abs(r.effects - r.change) < 1e-4 for r in sums)


def test_last_restatement_equals_the_merged_orders(spark, small_dir):
    merged = spark_frame(trends.kpi_restatements(spark, small_dir).where(
        "as_of = '2024-01-08'").agg(F.sum("order_items"), F.sum("late_items"))).rows[0]
    sql = reference_sql.compose("merge_order_updates")
    assert merged == duck(small_dir).execute(
        f"SELECT COUNT(*), COUNT(CASE WHEN late_delivery_risk = 1 THEN 1 END) FROM ({sql})").fetchone()


def test_forecasts_beat_the_week_before(spark, small_dir):
    rows = trends.forecast_product_demand(spark, small_dir).orderBy("product_card_id", "week_start").collect()
    products = defaultdict(list)
    for row in rows:
        products[row.product_card_id].append(row)
    model = naive = 0
    for weeks in products.values():
        assert len(weeks) == 27 and weeks[-1].actual_units is None
        for last, week in zip(weeks, weeks[1:-1]):
            model += (week.forecast_units - week.actual_units) ** 2
            naive += (last.actual_units - week.actual_units) ** 2
    assert model < 0.8 * naive


def test_forecasts_are_means_of_earlier_weeks_only(spark):
    monday = datetime(2024, 1, 1)
    sales = [(1, monday, 8), (1, monday + timedelta(days=6, hours=23), None), (1, monday + timedelta(days=7), 4),
             (2, monday + timedelta(days=15), 40), (None, monday, 5), (1, None, 5)]
    schema = "product_card_id bigint, order_date timestamp_ntz, order_item_quantity bigint"

    def forecast(rows):
        out = forecast_product_demand(spark.createDataFrame(rows, schema), date(2024, 1, 16), 2, 4)
        return {(r.product_card_id, r.week_start.day): (r.actual_units, r.forecast_units) for r in out.collect()}

    expected = {(1, 1): (8, 0.0), (1, 8): (4, 2.0), (1, 15): (None, 3.0),
                (2, 1): (0, 0.0), (2, 8): (0, 0.0), (2, 15): (None, 0.0)}
    assert forecast(sales) == expected
    changed = forecast(sales + [(1, monday + timedelta(days=8), 100)])
    assert changed[1, 8] == (104, 2.0) and changed[1, 15] == (None, 28.0)
