"""Cube aggregation with exact distinct counts, without replicating input rows per grouping set."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    getbit,
    lag,
    lit,
    posexplode,
    when,
)

from cartledger.functions.figures import sum_or_zero, total
from cartledger.operators.joins import has_hot_key
from cartledger.session import materialize

IDS_PER_TASK = 500_000


def cube_with_distinct_counts(
    df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, Column],
    id_cols: Mapping[str, str],
) -> DataFrame:
    """Sum `measures` and count the distinct values of `id_cols` for every grouping set of `by`.

    `slice_level` is a bitmask of the rolled-up columns, with the first column of `by` as the most
    significant bit. `DataFrame.cube` would replicate each row per grouping set and per distinct
    count, then shuffle the copies. Here the ids are shuffled once, and only an id's first
    occurrence in a group is counted. That makes the counts additive, so only cell totals are rolled
    up. A hot id is first deduplicated to one row per cell, bounding its rows by the output size.

    The required columns are materialized and counted eagerly, so that a task sorts at most about
    `IDS_PER_TASK` ids, regardless of the session's number of shuffle partitions.
    """
    measure_cols = (measure.alias(name) for name, measure in measures.items())
    staged = materialize(
        df.select(*by, *measure_cols, array(*id_cols.values()).alias("ids"))
    )
    min_partitions = math.ceil(staged.count() * len(id_cols) / IDS_PER_TASK)
    num_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )

    ids = staged.select(*by, posexplode("ids").alias("kind", "id")).filter(
        "id IS NOT NULL"
    )
    is_hot = has_hot_key(ids, "id")
    occurrences = ids.filter(~is_hot).unionByName(ids.filter(is_hot).distinct())
    flagged, first_flags = _flag_first_occurrences(
        occurrences.repartition(num_partitions, "id", "kind"), by
    )
    counts = flagged.groupBy("kind", *by).agg(
        array(*(count(when(flag, col("id"))) for flag in first_flags)).alias(
            "per_level"
        ),
    )
    # Measures do not depend on the ids, so sum them directly per cell, with zero distinct counts.
    sums = staged.groupBy(lit(None).alias("kind"), *by).agg(
        *(F.sum(name).alias(name) for name in measures),
        array_repeat(lit(0), len(first_flags)).alias("per_level"),
    )
    cells = counts.unionByName(sums, allowMissingColumns=True)

    level = col("slice_level")
    grouping_cols = {
        name: when(getbit(level, lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(by))
    }
    return (
        cells.select("*", posexplode("per_level").alias("slice_level", "first_ids"))
        .withColumns(grouping_cols)
        .groupBy(level, *by)
        .agg(
            *(total(name).alias(name) for name in measures),
            *(
                sum_or_zero(when(col("kind") == id_index, col("first_ids"))).alias(name)
                for id_index, name in enumerate(id_cols)
            ),
        )
    )


def _flag_first_occurrences(
    occurrences: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return the flagged rows and, per `slice_level`, a predicate matching one row per id and group.

    Once an id's rows are sorted, rows with the same sort key prefix are adjacent, and only the
    first differs from the previous row in that prefix. So one sort covers a chain of grouping sets.
    """
    first_flags = {}
    for chain_index, chain in enumerate(_build_subset_chains(by)):
        sort_cols = list(
            dict.fromkeys(["id", *(name for subset in chain for name in subset)])
        )
        id_window = Window.partitionBy("id", "kind").orderBy(*sort_cols)
        change_positions = (
            when(~lag(name).over(id_window).eqNullSafe(col(name)), position)
            for position, name in enumerate(sort_cols)
        )
        first_change_col = f"first_change_{chain_index}"
        occurrences = occurrences.withColumn(
            first_change_col, coalesce(*change_positions)
        )
        for subset in chain:
            level = sum(
                2**bit for bit, name in enumerate(reversed(by)) if name not in subset
            )
            first_flags[level] = col(first_change_col) <= len(subset)
    return occurrences, [first_flags[level] for level in sorted(first_flags)]


def _build_subset_chains(columns: Sequence[str]) -> list[list[list[str]]]:
    """Partition all subsets of `columns` into the fewest chains that add one column per step."""
    chains = [[[]]]
    for name in columns:
        longer = [[*chain, [*chain[-1], name]] for chain in chains]
        shorter = [
            [[*subset, name] for subset in chain[:-1]] for chain in chains if chain[:-1]
        ]
        chains = longer + shorter
    return chains
