"""Window functions over groups of any size, up to a whole table.

A standard window sorts each group in one task. Here the rows are range-partitioned into slices of
similar size, regardless of group, and the window runs within each slice. Only the first and last
groups of a slice can cross its boundaries, so at most two rows of state per slice need to be
carried between slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from cartledger.session import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedFunction:
    """A window function split into a partial aggregate, a cross-slice carry and a final result."""

    summary: Callable[[Column], Column]
    """Build the partial aggregate of a group's rows in one slice, given the sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute the value to carry into each slice from the group's partial aggregates."""
    result: Callable[[Column, WindowSpec], Column]
    """Compute the result from the carried value, if any, and the window within the slice."""


def running_sum(value: Column | str) -> SlicedFunction:
    """Sum `value` over the group's rows up to and including the current row."""
    return SlicedFunction(
        summary=lambda _: F.sum(value),
        carry=lambda partial_sums, window: F.sum(partial_sums).over(window)
        - partial_sums,
        result=lambda carried, window: F.sum(value).over(window)
        + coalesce(carried, lit(0)),
    )


def group_sum(value: Column | str) -> SlicedFunction:
    """Sum `value` over all of the group's rows."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedFunction(
        summary=lambda _: F.sum(value),
        carry=lambda partial_sums, window: F.sum(partial_sums).over(
            window.rowsBetween(*full_frame)
        ),
        result=lambda carried, window: coalesce(
            carried, F.sum(value).over(window.rowsBetween(*full_frame))
        ),
    )


def lag(value: Column | str) -> SlicedFunction:
    """Return `value` from the group's previous row."""
    return SlicedFunction(
        summary=lambda sort_key: max_by(value, sort_key),
        carry=lambda last_values, window: F.lag(last_values).over(window),
        result=lambda carried, window: coalesce(F.lag(value).over(window), carried),
    )


def lead(value: Column | str) -> SlicedFunction:
    """Return `value` from the group's next row."""
    return SlicedFunction(
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda first_values, window: F.lead(first_values).over(window),
        result=lambda carried, window: coalesce(F.lead(value).over(window), carried),
    )


def first(value: Column | str) -> SlicedFunction:
    """Return `value` from the group's first row."""
    return SlicedFunction(
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda first_values, window: F.first(first_values).over(window),
        result=lambda carried, window: coalesce(carried, F.first(value).over(window)),
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by `keys` (the whole table if empty) and sorted ascending by `order`.

    `order` must be unique within a group, and neither the keys nor the values that the functions
    read may be null.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` into slices, materialized so all readers see the same boundaries."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn(_SLICE, spark_partition_id()))

    def apply(self, sliced: DataFrame, **functions: SlicedFunction) -> DataFrame:
        """Add one column per function to the output of `slice`, which may have been filtered."""
        partition_cols = [_SLICE, *self.keys]
        sort_key = struct(*self.order)
        summaries = (
            self._at_slice_edges(sliced)
            .groupBy(partition_cols)
            .agg(
                *(
                    func.summary(sort_key).alias(name)
                    for name, func in functions.items()
                )
            )
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carried = summaries.withColumns(
            {
                name: func.carry(col(name), cross_slice_window)
                for name, func in functions.items()
            }
        )
        local_window = Window.partitionBy(partition_cols).orderBy(*self.order)
        # Safe to broadcast: at most two rows per slice, regardless of table size.
        return sliced.join(broadcast(carried), partition_cols, "left").withColumns(
            {
                name: func.result(col(name), local_window)
                for name, func in functions.items()
            }
        )

    def _at_slice_edges(self, sliced: DataFrame) -> DataFrame:
        if not self.keys:
            return sliced
        group_key = struct(*self.keys)
        boundaries = sliced.groupBy(_SLICE).agg(
            array(F.min(group_key), F.max(group_key)).alias("groups")
        )
        boundaries = boundaries.select(_SLICE, inline("groups"))
        return sliced.join(broadcast(boundaries), [_SLICE, *self.keys], "left_semi")
