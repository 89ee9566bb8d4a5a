"""Reports maintained continuously from extracts read as streams.

Structured Streaming has no exact distinct aggregate, so each report keeps a
running *partial* aggregate per (report grain, distinct key) in the state
store: visits per (grain, visitor) for the web reports, item measures per
(grain, order id) for the delivery KPIs. No watermark is set, so late and
out-of-order rows always count. Each micro-batch's updated partials are
written by ``foreachBatch`` to a folder named by its batch id (overwritten
on a replay), and the report is the latest partial of every key folded by
grain: distinct counts stay exact and a restart from the checkpoint neither
loses nor double counts rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shipwise.functions import EARLY, EXACT_SUM_TYPE, LATE, ON_TIME, percent_half_up, time_of_day
from shipwise.operators import marts, reports, staging
from shipwise.sources import extracts, fs

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_COLUMN = "stream_batch"


def stream_path(root: str, name: str) -> str:
    """Pattern of the files that make up the extract ``name`` as a stream."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """An extract folder read as a file stream; every ``<name>*.parquet`` is a part."""
    schema = spark.read.parquet(extracts.extract_path(root, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name))


def _write_batch(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/{BATCH_COLUMN}={batch_id}")
    return write


def run_partials(partials: DataFrame, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the stream of updated partial aggregates into ``out``.

    With ``available_now`` the query processes everything available and
    stops; otherwise it runs until stopped.
    """
    spark = partials.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = (partials.writeStream.outputMode("update")
              .foreachBatch(_write_batch(out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_partials(spark: SparkSession, out: str, keys: Sequence[str],
                    schema: StructType) -> DataFrame:
    """The newest partial of every key across all written batches.

    Partials only grow, so the newest is the one from the highest batch id.
    A stream that has written no batch yet has no partials.
    """
    if not fs.exists(spark, out):
        return spark.createDataFrame([], schema)
    written = spark.read.parquet(out)
    newest = F.max_by(F.struct(*[c for c in written.columns if c not in keys
                                 and c != BATCH_COLUMN]), F.col(BATCH_COLUMN))
    return written.groupBy(*keys).agg(newest.alias("p")).select(*keys, "p.*")


# --- web traffic ----------------------------------------------------------------------

def web_visit_partials(stg_web: DataFrame) -> DataFrame:
    """Running visits per (report grain, visitor)."""
    return stg_web.groupBy(*reports.WEB_GRAIN, "ip_address").agg(
        F.count(F.lit(1)).alias("visits"))


def web_traffic_report_from_partials(partials: DataFrame) -> DataFrame:
    """The web traffic report folded from per-visitor partials (exact distinct visitors)."""
    return (partials.groupBy(*reports.WEB_GRAIN)
            .agg(F.sum("visits").cast("bigint").alias("total_visits"),
                 F.count("ip_address").alias("unique_visitors"))
            .withColumn("time_of_day", time_of_day("visit_hour")))


def hourly_visit_partials(stg_web: DataFrame) -> DataFrame:
    """Running visits per (event-time hour, department, visitor)."""
    timed = stg_web.where(F.col("visit_timestamp").isNotNull())
    return timed.groupBy(F.window("visit_timestamp", "1 hour").start.alias("window_start"),
                         "department_name", "ip_address").agg(F.count(F.lit(1)).alias("visits"))


def hourly_visits_from_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "department_name").agg(
        F.sum("visits").cast("bigint").alias("visits"),
        F.count("ip_address").alias("unique_visitors"))


# --- delivery KPIs ----------------------------------------------------------------------

def _exact(c: str) -> Column:
    return F.sum(F.col(c).cast(EXACT_SUM_TYPE))


def delivery_order_partials(fct: DataFrame) -> DataFrame:
    """Running item measures per (report grain, order id), all decomposable sums."""
    perf = F.col("delivery_performance")
    return fct.groupBy(*reports.DELIVERY_GRAIN, "order_id").agg(
        F.count("order_item_id").alias("items"),
        F.sum("late_delivery_risk").alias("late"),
        F.sum("days_for_shipping_real").alias("real_sum"),
        F.count("days_for_shipping_real").alias("real_n"),
        F.sum("days_for_shipment_scheduled").alias("sched_sum"),
        F.count("days_for_shipment_scheduled").alias("sched_n"),
        F.sum("days_late").alias("late_days_sum"),
        F.count("days_late").alias("late_days_n"),
        _exact("sales").alias("sales"),
        _exact("benefit_per_order").alias("benefit"),
        _exact("order_item_profit_ratio").alias("ratio_sum"),
        F.count("order_item_profit_ratio").alias("ratio_n"),
        F.count(F.when(perf == LATE, 1)).alias("n_late"),
        F.count(F.when(perf == ON_TIME, 1)).alias("n_on_time"),
        F.count(F.when(perf == EARLY, 1)).alias("n_early"),
    )


def _mean(total: str, n: str) -> Column:
    return F.try_divide(F.sum(total).cast("double"), F.sum(n).cast("double"))


def delivery_kpis_from_partials(partials: DataFrame) -> DataFrame:
    """The delivery KPI report folded from per-order partials."""
    agg = partials.groupBy(*reports.DELIVERY_GRAIN).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("items").cast("bigint").alias("total_order_items"),
        F.sum("late").cast("bigint").alias("total_late"),
        _mean("real_sum", "real_n").alias("avg_actual_shipping_days"),
        _mean("sched_sum", "sched_n").alias("avg_scheduled_shipping_days"),
        _mean("late_days_sum", "late_days_n").alias("avg_days_late"),
        F.sum("sales").cast("double").alias("total_sales"),
        F.sum("benefit").cast("double").alias("total_benefit"),
        F.try_divide(F.sum("ratio_sum").cast("double"), F.sum("ratio_n")).alias("avg_profit_ratio"),
        F.sum("n_late").cast("bigint").alias("count_late"),
        F.sum("n_on_time").cast("bigint").alias("count_on_time"),
        F.sum("n_early").cast("bigint").alias("count_early"),
    )
    return agg.select(
        *reports.DELIVERY_GRAIN, "total_orders", "total_order_items", "total_late",
        (F.col("total_order_items") - F.col("total_late")).alias("total_not_late"),
        percent_half_up("total_late", "total_order_items").alias("late_delivery_rate_pct"),
        "avg_actual_shipping_days", "avg_scheduled_shipping_days", "avg_days_late",
        "total_sales", "total_benefit", "avg_profit_ratio",
        "count_late", "count_on_time", "count_early",
    )


# --- wiring -------------------------------------------------------------------------------

def web_stream_stage(stream: DataFrame) -> DataFrame:
    return staging.stg_web_traffic(extracts.load_web_snapshot(stream))


def order_stream_fact(stream: DataFrame) -> DataFrame:
    return marts.fct_orders(staging.stg_orders(extracts.load_order_snapshot(stream)))


WEB_PARTIAL_KEYS = tuple(reports.WEB_GRAIN) + ("ip_address",)
HOURLY_PARTIAL_KEYS = ("window_start", "department_name", "ip_address")
DELIVERY_PARTIAL_KEYS = tuple(reports.DELIVERY_GRAIN) + ("order_id",)
