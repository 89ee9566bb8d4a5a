"""Storage-type inference for text extracts.

A text column is ``bigint`` when every non-NULL value is an optional sign
and digits within the 64-bit range, else ``double`` when every value is a
decimal or exponent number, else ``string``. Dates stay text. The whole
table is classified by one aggregate pass, whatever its number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _classify(df: DataFrame, table: str) -> DataFrame:
    measures = []
    for c in df.columns:
        v = F.col(f"`{c}`")
        present = v.isNotNull()
        not_int = present & ~(v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull())
        not_num = present & ~(v.rlike(NUMBER_PATTERN) & v.try_cast("double").isNotNull())
        measures += [F.count(F.when(present, 1)).alias(f"{c}__n"),
                     F.count(F.when(not_int, 1)).alias(f"{c}__i"),
                     F.count(F.when(not_num, 1)).alias(f"{c}__d")]
    row = df.agg(*measures)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(f"`{c}__n`") == 0, F.lit("string"))
                 .when(F.col(f"`{c}__i`") == 0, F.lit("bigint"))
                 .when(F.col(f"`{c}__d`") == 0, F.lit("double"))
                 .otherwise(F.lit("string")).alias("inferred_type"))
        for c in df.columns
    ])
    return row.select(F.explode(entries).alias("e")).select(
        F.lit(table).alias("table_name"), "e.column_name", "e.inferred_type")


def infer_storage_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table_name, column_name) of text tables with its inferred type."""
    return reduce(DataFrame.unionByName, [_classify(df, name) for name, df in tables.items()])


def apply_storage_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast each text column to its inferred type."""
    return df.select([F.col(f"`{c}`").cast(types.get(c, "string")).alias(c) for c in df.columns])
