"""Integer codes for categorical features.

Values are encoded as text (integers in plain digits, NULL as the text
``'None'``) and numbered from 0 in ascending code-point order, so ``'10'``
precedes ``'2'`` and upper case precedes lower case. The codes are ordinary
numbers to the trees (their categorical metadata is dropped), as the
classifier has always treated them. Fitting is Spark ML's ``StringIndexer``:
a distributed count of the distinct values; only the vocabulary reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession

NULL_TEXT = "None"


def text_column(name: str) -> str:
    return f"{name}__text"


def code_column(name: str) -> str:
    return f"{name}_encoded"


def _as_text_sql(columns: Sequence[str]) -> str:
    parts = [f"COALESCE(CAST(`{c}` AS STRING), '{NULL_TEXT}') AS `{text_column(c)}`"
             for c in columns]
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def _codes_sql(columns: Sequence[str]) -> str:
    # A cast drops the nominal metadata StringIndexer attaches, so the trees
    # see plain ordered numbers.
    parts = [f"CAST(`{c}__index` AS INT) AS `{code_column(c)}`" for c in columns]
    drops = ", ".join(parts)
    return f"SELECT *, {drops} FROM __THIS__"


def encoder_stages(columns: Sequence[str], handle_invalid: str = "error") -> list:
    """Pipeline stages turning each column into ``<column>_encoded``."""
    stages = [SQLTransformer(statement=_as_text_sql(columns))]
    for c in columns:
        stages.append(StringIndexer(inputCol=text_column(c), outputCol=f"{c}__index",
                                    stringOrderType="alphabetAsc", handleInvalid=handle_invalid))
    stages.append(SQLTransformer(statement=_codes_sql(columns)))
    return stages


def fit_encoder(df: DataFrame, columns: Sequence[str]) -> PipelineModel:
    return Pipeline(stages=encoder_stages(columns)).fit(df)


def indexers(model: PipelineModel) -> list[StringIndexerModel]:
    return [s for s in model.stages if isinstance(s, StringIndexerModel)]


def set_unseen_codes(model: PipelineModel, mode: str) -> PipelineModel:
    """``'keep'`` gives an unseen value the code one past the largest; ``'error'`` raises."""
    for s in indexers(model):
        s.setHandleInvalid(mode)
    return model


def mapping_frame(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(column_name, value, code) for every value the encoder knows."""
    rows = []
    for s in indexers(model):
        column = s.getInputCol()[: -len("__text")]
        rows.extend((column, label, i) for i, label in enumerate(s.labels))
    return spark.createDataFrame(rows, "column_name string, value string, code int")


def encode(model: PipelineModel, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with ``<column>_encoded`` added for each column (helper columns dropped)."""
    out = model.transform(df)
    helpers = [text_column(c) for c in columns] + [f"{c}__index" for c in columns]
    return out.drop(*helpers)
