"""Table sinks: full overwrites with row counts, CSV and JSON exports."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shipwise.session import run_folder


def overwrite_table(df: DataFrame, path: str, name: str = "rows") -> int:
    """Replace the Parquet table at ``path`` with ``df``; return the rows written.

    The count is an observed metric of the write itself, so no second pass
    over the data is needed. A rerun with the same input writes the same
    table; a failed write raises.
    """
    obs = Observation(f"write_{name}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of this run under the shared root and return the table.

    This cuts the lineage, so a lost executor costs a re-read, and later joins
    are planned with the table's real size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header row, replacing ``path``."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("header", True)
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_json_object(spark: SparkSession, obj: dict, path: str) -> None:
    """Write one JSON object as a single-line JSON file under ``path``."""
    spark.createDataFrame([(json.dumps(obj),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)


def read_json_object(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])
