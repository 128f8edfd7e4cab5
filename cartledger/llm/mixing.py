"""Mix sources to target weights by upsampling and downsampling their documents.

Each source's sampling rate is its target divided by its size. A document is emitted `floor(rate)`
times, plus once more if its hash falls below the fractional part of the rate. Only per-source
totals are shuffled, and the result is deterministic for a given input and seed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cartledger.llm.rows import join_lookup, get_unused_column_name, text_or_empty
from cartledger.operators.ordered import SlicedWindow, running_sum
from cartledger.session import materialize

Weights = Callable[[DataFrame], DataFrame]
"""Adds a non-negative `weight` column to a DataFrame with one row per `source` and its `size`."""

_DRAW_BITS = 53


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Weights:
    """Assign weights by source name, defaulting to `others` for unlisted sources."""
    if min([others, *weights.values()]) < 0:
        raise ValueError("Weights cannot be negative")
    names = [name for name in weights if name is not None]

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit(names).cast("array<string>"),
            lit([float(weights[name]) for name in names]).cast("array<double>"),
        )
        fallback = when(isnull("source"), weights.get(None, others)).otherwise(others)
        return sources_df.withColumn(
            "weight", coalesce(try_element_at(weight_map, "source"), fallback)
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        window = SlicedWindow([], ["unnamed", "source"])
        sliced_df = window.slice(sources_df.withColumn("unnamed", isnull("source")))
        ranked_df = window.apply(sliced_df, rank=running_sum(lit(1)))
        cycle_idx = ((col("rank") - 1) % len(cycle)).cast("int")
        return ranked_df.select(
            "source", "size", lit(list(cycle))[cycle_idx].alias("weight")
        )

    return add_weights


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float | None = None,
    max_repeats: float = 3,
    size: Column | None = None,
    seed: int = 0,
    output: str = "mix",
) -> DataFrame:
    """Add a struct column `output` with `size`, `source_size`, `target` and `copies`.

    The token `budget` (default: the total input size) is allocated to sources by weight. Each
    target is capped at `max_repeats` times the source's size, and the excess is redistributed to
    the other sources. `size` is a document's token count and defaults to its word count.

    A null source is its own group, and a null text or size counts as zero. A source with no tokens
    or zero weight gets a zero target and no copies. Sampling hashes `doc_id` and `text`, so
    duplicate rows are all counted and get the same number of copies, and ids may be null. Empty
    input returns no rows. Other columns are preserved, but an existing `output` is overwritten.
    """
    token_count = coalesce(word_count() if size is None else size, lit(0)).cast("long")
    totals_df = materialize(
        documents.groupBy("source").agg(F.sum(token_count).alias("size"))
    )
    sources_df = materialize(weights(totals_df))
    target = _capped_target(sources_df, budget, max_repeats)
    rate = least(coalesce(try_divide(target, "size"), lit(0)), lit(max_repeats))
    allocation = struct("size", target.alias("target"), rate.alias("rate"))
    allocations_df = materialize(
        sources_df.select(struct("source").alias("key"), allocation.alias("value"))
    )

    temp_col = get_unused_column_name(documents, f"{output}_share")
    allocation = col(temp_col)
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    has_extra_copy = sample_hash / 2.0**_DRAW_BITS < allocation.rate - floor(
        allocation.rate
    )
    plan = struct(
        token_count.alias("size"),
        allocation["size"].alias("source_size"),
        allocation.target.alias("target"),
        (floor(allocation.rate) + has_extra_copy.cast("int"))
        .cast("int")
        .alias("copies"),
    )
    return (
        join_lookup(documents, struct("source"), allocations_df, temp_col)
        .withColumn(output, plan)
        .drop(temp_col)
    )


def mix_sources(documents: DataFrame, weights: Weights, **options: object) -> DataFrame:
    """Emit as many unchanged copies of each document as `plan_mix` assigns with these `options`."""
    temp_col = get_unused_column_name(documents, "mix")
    plan_df = plan_mix(documents, weights, output=temp_col, **options)
    copies = explode(array_repeat(lit(0), col(temp_col).copies))
    return plan_df.withColumn(temp_col, copies).drop(temp_col)


def _capped_target(
    sources_df: DataFrame, budget: float | None, max_repeats: float
) -> Column:
    """Compute each source's capped token target by water-filling.

    Increases the tokens per unit of weight until uncapped sources absorb the remaining budget.
    """
    cap = col("size") * float(max_repeats)
    weight = col("weight").cast("double")
    tokens_per_weight = 0.0
    while True:
        is_capped = cap < weight * tokens_per_weight
        total_tokens, capped_tokens, uncapped_weight = sources_df.agg(
            F.sum("size"), F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        if not uncapped_weight:
            break
        next_estimate = (
            (total_tokens if budget is None else budget) - (capped_tokens or 0)
        ) / uncapped_weight
        if next_estimate <= tokens_per_weight:
            break
        tokens_per_weight = next_estimate
    return least(cap, weight * tokens_per_weight)
