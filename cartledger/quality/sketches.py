"""Profiling with fixed-size, mergeable sketches, using one scan and no shuffle of raw values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

# For n values, a quantile's rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# For n values, a frequent value's count error is less than 4 * n / TRACKED_VALUES.
TRACKED_VALUES = 10_000
# 2 ** 14 registers take 16 kB and give a distinct count with a standard error of 0.8%.
DISTINCT_PRECISION = 14


def approximate_quantiles(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return one row per column and percentile, without interpolation. Columns must be doubles."""
    probabilities = [percentile / 100 for percentile in percentiles]
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        for name in df.columns
    ]
    return (
        df.agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "quantile_pct"))
        .select(
            "column_name",
            "quantile_pct",
            "value_count",
            get("quantiles", "place").alias("approx_value"),
        )
    )


def frequent_values(long_df: DataFrame, share: float) -> DataFrame:
    """Find values in `to_long_form` output that make up at least `share` of their column.

    There are no false negatives, but values just below `share` may be included if they are within
    the sketch's error bound.
    """
    min_share = share - 4 / TRACKED_VALUES
    if min_share < 1 / TRACKED_VALUES:
        raise ValueError(
            f"A share of {share} is too small to tell from the sketch's error"
        )
    k = math.ceil(1 / min_share)
    top_k = call_function("approx_top_k", col("value"), lit(k), lit(TRACKED_VALUES))
    return (
        long_df.groupBy("column_name")
        .agg(top_k.alias("commonest"), count("*").alias("value_count"))
        .select(
            "column_name",
            inline("commonest").alias("value_text", "approx_rows"),
            "value_count",
        )
        .filter(col("approx_rows") >= col("value_count") * min_share)
    )


def distinct_sketches(
    df: DataFrame, group_cols: Sequence[str], sketch_cols: Mapping[str, str]
) -> DataFrame:
    """Build HyperLogLog sketches per group. `sketch_cols` maps output names to input columns."""
    return df.groupBy(*group_cols).agg(
        *(
            hll_sketch_agg(column, DISTINCT_PRECISION).alias(name)
            for name, column in sketch_cols.items()
        )
    )


def roll_up_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate distinct counts for every subset of `group_cols` from `distinct_sketches` output.

    `slice_level` has one bit per column in `group_cols`, set when that column is rolled up.
    """
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name, data_type in sketches.dtypes
        if data_type == "binary"
    ]
    cube = sketches.cube(*group_cols).agg(
        grouping_id().cast("int").alias("slice_level"), *estimates
    )
    return cube.select("slice_level", *cube.drop("slice_level").columns)
