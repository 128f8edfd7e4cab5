"""Helpers for unioning, unpivoting and constructing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def stack(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def to_long_form(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Unpivot non-null values into `column_name` and `value`, so one pass covers all columns."""
    wide = df.select(*(expr.alias(name) for name, expr in expressions.items()))
    return wide.unpivot([], list(expressions), "column_name", "value").filter(
        col("value").isNotNull()
    )


def literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[str]]
) -> DataFrame:
    """Build a small DataFrame from string literals in the query plan, avoiding Python workers."""
    records = lit([list(row) for row in rows]).cast("array<array<string>>")
    return (
        spark.range(1, numPartitions=1)
        .select(explode(records).alias("record"))
        .select(
            *(col("record")[index].alias(name) for index, name in enumerate(columns))
        )
    )
