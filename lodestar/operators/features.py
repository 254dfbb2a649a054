"""Feature vectors and label indexing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.metrics import label_text


def feature_columns(df: DataFrame, label: str, exclude: Sequence[str] = ()) -> list[str]:
    """Every column but the label and the excluded keys, in column order."""
    skip = {label, *exclude}
    return [c for c in df.columns if c not in skip]


def assembler(features: Sequence[str], output: str = "features",
              handle_invalid: str = "error") -> VectorAssembler:
    """Vector assembler over ``features`` in the given order (NULL is an error by default)."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid=handle_invalid)


def assemble_features(df: DataFrame, label: str, exclude: Sequence[str] = (),
                      output: str = "features") -> DataFrame:
    """Pack all columns but the label and excluded keys into one vector column."""
    return assembler(feature_columns(df, label, exclude), output).transform(df)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> Column:
    """True when every listed column is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def label_indexer(label: str, output: str = "label") -> StringIndexer:
    """Index label values 0, 1, ... by falling frequency, ties alphabetically."""
    return StringIndexer(inputCol=label, outputCol=output, stringOrderType="frequencyDesc",
                         handleInvalid="error")


def index_label(df: DataFrame, label: str) -> DataFrame:
    """The label mapping as a table: label, label_text, row_count and class_index.

    Computed with one aggregation; the window runs over the distinct labels only.
    """
    counts = (df.filter(F.col(label).isNotNull())
              .groupBy(F.col(label).cast("double").alias("label"))
              .agg(F.count(F.lit(1)).alias("row_count"))
              .withColumn("label_text", label_text("label")))
    order = Window.orderBy(F.col("row_count").desc(), F.col("label_text").asc())
    return counts.select("label", "label_text", "row_count",
                         (F.row_number().over(order) - 1).cast("double").alias("class_index"))
