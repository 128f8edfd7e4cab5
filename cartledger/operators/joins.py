"""Skew-aware joins that let adaptive query execution (AQE) split hot keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

# A key with about this many rows is worth splitting. It is detected by having 100 sampled rows.
HOT_KEY_ROWS = 100_000
_SAMPLED_ROWS = 100
# Below this size, reshuffling the summaries is cheaper than running a job to detect hot keys.
SAMPLED_FROM_BYTES = 64 * 2**20
_LISTED_HOT_KEYS = 1000

Join = Callable[..., DataFrame]


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a table aggregated on the join keys, allowing AQE to split hot keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its keys and would not be reshuffled, leaving all rows of a hot key in
    one task. Recomputing the keys forces an exchange, at the cost of shuffling the summary twice.
    There is no extra cost if the summary is small enough to broadcast.
    """
    join_keys = [on] if isinstance(on, str) else on
    return rows.join(_mask_key_partitioning(summary, join_keys), join_keys, how)


def join_with_skew_handling(
    rows: DataFrame,
    key: str,
    apply_joins: Callable[[DataFrame, Join], DataFrame],
    large_summaries: bool = False,
) -> DataFrame:
    """Join summaries on `key` via `apply_joins`, limiting the `join_summary` overhead to hot keys.

    `apply_joins` receives a subset of the rows and the join function to use. If the table is large,
    or `large_summaries` indicates that the summaries are larger, hot keys are detected by sampling.
    Sampling triggers a Spark job and affects only the query plan, not the result.
    """
    size_bytes = int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())
    if size_bytes < SAMPLED_FROM_BYTES and not large_summaries:
        return apply_joins(rows, join_summary)
    hot_keys = [row[0] for row in _find_hot_keys(rows, key).take(_LISTED_HOT_KEYS + 1)]
    if len(hot_keys) > _LISTED_HOT_KEYS:
        return apply_joins(rows, join_summary)
    if not hot_keys:
        return apply_joins(rows, type(rows).join)
    is_hot = col(key).isin(hot_keys).eqNullSafe(True)

    def join_hot_keys(left: DataFrame, summary: DataFrame, *args: object) -> DataFrame:
        return join_summary(left, summary.filter(is_hot), *args)

    non_skewed = apply_joins(rows.filter(~is_hot), type(rows).join)
    return non_skewed.unionByName(apply_joins(rows.filter(is_hot), join_hot_keys))


def left_join_details(rows: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Left-join a detail table that may be heavily skewed on `key`.

    Spark can split only the left side of a left join, but both sides of an inner join. If sampling
    detects a hot key, the matched and unmatched rows are therefore computed separately. Sampling
    triggers a Spark job and affects only the query plan, not the result.
    """
    detail_keys = details.select(key).dropna()
    if _find_hot_keys(detail_keys, key).isEmpty():
        return rows.join(details, key, "left")
    unmatched = join_summary(rows, detail_keys.distinct(), key, "left_anti")
    return (
        _mask_key_partitioning(rows, [key])
        .join(details, key)
        .unionByName(unmatched, allowMissingColumns=True)
    )


def has_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a non-null predicate for whether a row's `key` is hot, based on a sample of `rows`.

    If there are too many hot keys to list, every key is treated as hot. Sampling triggers a job.
    """
    hot_keys = [row[0] for row in _find_hot_keys(rows, key).take(_LISTED_HOT_KEYS + 1)]
    if len(hot_keys) > _LISTED_HOT_KEYS:
        return lit(True)
    return col(key).isin(hot_keys).eqNullSafe(True) if hot_keys else lit(False)


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    sample = rows.select(key).dropna().sample(_SAMPLED_ROWS / HOT_KEY_ROWS, seed=0)
    return sample.groupBy(key).count().filter(col("count") >= _SAMPLED_ROWS)


def _mask_key_partitioning(rows: DataFrame, join_keys: list[str]) -> DataFrame:
    return rows.withColumns({key: greatest(key, key) for key in join_keys})
