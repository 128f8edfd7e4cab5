"""Exact order statistics, computed without moving a column's values to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, sqrt, try_divide, when

from cartledger.operators.ordered import SlicedWindow, group_sum, running_sum

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def rank_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct non-null `value`, with its cumulative frequency.

    `frequency` is the value's row count, and `at_most` is the number of values in the group less
    than or equal to it. `value_count` and `value_sum` are group totals. Ties are aggregated before
    sorting, so even a heavily skewed value takes only one row.
    """
    window = SlicedWindow(keys, ["value"])
    frequencies = (
        df.filter(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(count("*").alias("frequency"))
    )
    return window.apply(
        window.slice(frequencies),
        at_most=running_sum("frequency"),
        value_count=group_sum("frequency"),
        value_sum=group_sum(col("value") * col("frequency")),
    )


def describe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of `value` per group."""
    mean = col("value_sum") / col("value_count")
    sum_of_squares = F.sum(col("frequency") * (col("value") - mean) ** 2)
    return (
        rank_values(df, keys)
        .groupBy(*keys, "value_count")
        .agg(
            F.max(mean).alias("mean"),
            sqrt(try_divide(sum_of_squares, col("value_count") - 1)).alias("std"),
            F.min("value").alias("min_value"),
            *(
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )


def _interpolate_quantile(quantile: float) -> Column:
    position = (col("value_count") - 1) * quantile
    lower = _value_at(floor(position))
    upper = _value_at(ceil(position))
    return lower + (upper - lower) * (position - floor(position))


def _value_at(position: Column) -> Column:
    return F.min(when(col("at_most") > position, col("value")))
