"""Shared helpers for model training."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def ensure_both_classes(examples: DataFrame, placeholder: Column) -> DataFrame:
    """Drop (input, `label`) rows with nulls and append `placeholder` rows labelled 0 and 1.

    The two dummy rows have a negligible effect on real training data, but allow a model to be
    fitted when the data is empty or has only one class.
    """
    dummy_rows = examples.sparkSession.range(2, numPartitions=1).select(
        placeholder, "id"
    )
    return (
        examples.withColumn("label", col("label").cast("bigint"))
        .dropna()
        .union(dummy_rows)
    )


def positive_class_probability() -> Column:
    """Return a classifier's predicted probability of label 1."""
    return vector_to_array(col("probability"))[1]
