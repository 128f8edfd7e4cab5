"""Key uniqueness and referential integrity checks. Each check returns one row.

The checks use row counts per key instead of running the join, so they stay cheap even in the cases
they are meant to detect: hot keys and join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from cartledger.functions.figures import count_null_columns, sum_or_zero


def key_uniqueness(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Report distinct, null and duplicate key counts for `key_cols`, treating nulls as equal."""
    rows_per_key = col("count")
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            sum_or_zero(rows_per_key).alias("row_count"),
            count("*").alias("distinct_keys"),
            sum_or_zero(when(count_null_columns(key_cols) > 0, rows_per_key)).alias(
                "null_key_rows"
            ),
            count_if(rows_per_key > 1).alias("repeated_keys"),
            coalesce(F.max(rows_per_key), lit(0)).alias("max_rows_per_key"),
        )
        .withColumn("passed", col("repeated_keys") == 0)
    )


def join_row_counts(
    left: DataFrame, right: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Count the rows an `inner` or `left` join would drop or duplicate. Only fan-out fails."""
    left_count = col("rows")
    match_count = col("partners")
    min_fanout = {"inner": 0, "left": 1}[how]
    return (
        _count_matches_by_key(left.select(join_key), right.select(join_key))
        .agg(
            sum_or_zero(left_count).alias("rows_before"),
            sum_or_zero(left_count * greatest(match_count, lit(min_fanout))).alias(
                "rows_after"
            ),
            sum_or_zero(when(match_count == 0, left_count)).alias("unmatched_rows"),
            sum_or_zero(when(match_count > 1, left_count)).alias("multiplied_rows"),
        )
        .withColumn("passed", col("multiplied_rows") == 0)
    )


def count_orphan_keys(foreign_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Count `foreign_keys` that are null or not in `parent_keys`. Both must have one column."""
    row_count = col("rows")
    is_orphan = col("key").isNotNull() & (col("partners") == 0)
    return _count_matches_by_key(foreign_keys, parent_keys).agg(
        sum_or_zero(row_count).alias("row_count"),
        sum_or_zero(when(col("key").isNull(), row_count)).alias("null_key_rows"),
        sum_or_zero(when(is_orphan, row_count)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def _count_matches_by_key(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Count left rows (`rows`) and right matches (`partners`) per `key`. Null keys never match."""
    left = left_keys.toDF("key").withColumn("is_left", lit(True))
    right = right_keys.toDF("key").dropna().withColumn("is_left", lit(False))
    return (
        left.unionByName(right)
        .groupBy("key")
        .agg(
            count_if("is_left").alias("rows"),
            count_if(~col("is_left")).alias("partners"),
        )
    )
