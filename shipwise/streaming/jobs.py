"""Streaming jobs of ``(spark, root)``: run a stream over the extract to completion, read its report.

Each job's output and checkpoint live side by side under the warehouse
folder, one folder per job and input, so a second run over the same input
resumes from its checkpoint, finds nothing new and returns the same report.
Files that were added are read from there on; once a known file is replaced,
the job starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipwise.operators import quality
from shipwise.session import checkpoint_root, source_key, table_path
from shipwise.sources import extracts, fs
from shipwise.sources.sinks import overwrite_table, stored
from shipwise.streaming import reports as sr


def stream_folders(spark: SparkSession, job: str, root: str, name: str) -> tuple[str, str]:
    """Output and checkpoint folders of a job over an input, side by side.

    Keeping the checkpoint next to the output means they are created and
    removed together: a checkpoint never claims batches whose output is gone.
    """
    checkpoint_root(spark)
    base = fs.folder_for_inputs(
        spark, table_path(spark, f"streams/{job}/{source_key(root)}"), {},
        fs.file_versions(spark, sr.stream_path(root, name)))
    return f"{base}/data", f"{base}/checkpoint"


def _run(partials: DataFrame, out: str, checkpoint: str) -> None:
    query = sr.run_partials(partials, out, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_web_traffic_report(spark: SparkSession, root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Web traffic report kept by a stream over the access log."""
    out, checkpoint = stream_folders(spark, "web_traffic_report", root, extracts.ACCESS_LOG)
    stream = sr.read_stream(spark, root, extracts.ACCESS_LOG, max_files_per_trigger)
    partials = sr.web_visit_partials(sr.web_stream_stage(stream))
    _run(partials, out, checkpoint)
    return sr.web_traffic_report_from_partials(
        sr.latest_partials(spark, out, sr.WEB_PARTIAL_KEYS, partials.schema))


def stream_hourly_visits(spark: SparkSession, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits and distinct visitors per event-time hour and department, from a stream."""
    out, checkpoint = stream_folders(spark, "hourly_visits", root, extracts.ACCESS_LOG)
    stream = sr.read_stream(spark, root, extracts.ACCESS_LOG, max_files_per_trigger)
    partials = sr.hourly_visit_partials(sr.web_stream_stage(stream))
    _run(partials, out, checkpoint)
    return sr.hourly_visits_from_partials(
        sr.latest_partials(spark, out, sr.HOURLY_PARTIAL_KEYS, partials.schema))


def stream_delivery_kpis(spark: SparkSession, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery KPI report kept by a stream over the order extract."""
    out, checkpoint = stream_folders(spark, "delivery_kpis", root, extracts.ORDERS)
    stream = sr.read_stream(spark, root, extracts.ORDERS, max_files_per_trigger)
    partials = sr.delivery_order_partials(sr.order_stream_fact(stream))
    _run(partials, out, checkpoint)
    return sr.delivery_kpis_from_partials(
        sr.latest_partials(spark, out, sr.DELIVERY_PARTIAL_KEYS, partials.schema))


# --- row validation -----------------------------------------------------------------------

def _checked_batches(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    # Row-local rules need no state: each batch's checked rows are appended
    # under its batch id, and the cross-row rule is applied when reading.
    out, checkpoint = stream_folders(spark, "order_line_checks", root, extracts.ORDERS)
    stream = sr.read_stream(spark, root, extracts.ORDERS, max_files_per_trigger)
    checked = quality.row_rules(extracts.load_order_snapshot(stream))
    query = (checked.writeStream.foreachBatch(sr._write_batch(out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if not fs.exists(spark, out):
        return spark.createDataFrame([], checked.schema)
    return spark.read.parquet(out).drop(sr.BATCH_COLUMN)


def validate_order_lines(spark: SparkSession, root: str, streaming: bool = False,
                         target: str | None = None,
                         max_files_per_trigger: int | None = None) -> dict[str, int]:
    """Split the order extract into a clean table and a quarantine of (row, rule) pairs.

    Returns the row counts written. Batch and streaming runs give the same
    tables.
    """
    target = (target or table_path(spark, f"validated/{source_key(root)}")).rstrip("/")
    if streaming:
        checked = _checked_batches(spark, root, max_files_per_trigger)
    else:
        checked = quality.row_rules(extracts.raw_orders(spark, root))
    # Whole rows are written to the clean table only; the rules and the quarantine need few columns.
    repeated = stored(quality.repeated_item_ids(checked), "repeated-items")
    clean = quality.clean_rows(checked).join(repeated, on="order_item_id", how="left_anti")
    ruled_path = f"{target}/checked"
    overwrite_table(quality.with_all_rules(checked.select("order_item_id", "order_id", "rules"), repeated),
                    ruled_path, "checked")
    ruled = spark.read.parquet(ruled_path)
    return {
        "clean": overwrite_table(clean, f"{target}/clean", "clean"),
        "quarantine": overwrite_table(quality.violations_of(ruled), f"{target}/quarantine",
                                      "quarantine"),
    }


def order_line_violations(spark: SparkSession, root: str) -> DataFrame:
    """Validate the order extract as a stream and return the quarantined (row, rule) pairs."""
    target = table_path(spark, f"validated_stream/{source_key(root)}")
    validate_order_lines(spark, root, streaming=True, target=target)
    return spark.read.parquet(f"{target}/quarantine")
