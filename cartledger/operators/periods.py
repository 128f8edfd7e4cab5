"""Time series calculations on data already aggregated by day, week or quarter.

These windows span an entire series. That is safe because the series length is bounded by the
calendar rather than by the number of orders. Never apply them to unaggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lag,
    lead,
    least,
    regr_avgx,
    regr_slope,
    sequence,
    when,
)

from cartledger.functions.dates import quarter_index, quarter_label

QUARTER = "quarter_index"


def quarter_of(date_col: str) -> Column:
    """Return the quarter index column used to group a quarterly series."""
    return quarter_index(date_col).alias(QUARTER)


def year_quarter() -> Column:
    """Return the `year_quarter` label column for a quarterly series."""
    return quarter_label(col(QUARTER)).alias("year_quarter")


def over_series(aggregate: Column) -> Column:
    """Compute an aggregate over the entire series and return it on every row."""
    return aggregate.over(Window.partitionBy())


def in_previous_row(value: Column | str) -> Column:
    """Return the value from the previous row in quarter order, skipping missing quarters."""
    return lag(value).over(Window.orderBy(QUARTER))


def in_previous_quarter(value: Column | str) -> Column:
    """Return the value from the previous calendar quarter, or null if that quarter is missing."""
    return F.max(value).over(Window.orderBy(QUARTER).rangeBetween(-1, -1))


def to_date_total(
    value: Column | str, period_col: str, partition_by: Sequence[str] = ()
) -> Column:
    """Return the running total through the current period for each `partition_by` group."""
    return F.sum(value).over(Window.partitionBy(*partition_by).orderBy(period_col))


def trend_line(value_col: str) -> list[Column]:
    """Fit a least-squares line to a quarterly series and return `trend_slope` and `trend_value`."""
    slope = over_series(regr_slope(value_col, QUARTER))
    centred_quarter = col(QUARTER) - over_series(regr_avgx(value_col, QUARTER))
    fitted_value = (
        over_series(avg(col(value_col).cast("double"))) + slope * centred_quarter
    )
    return [slope.alias("trend_slope"), fitted_value.alias("trend_value")]


def fill_gaps(
    counts: DataFrame,
    period_col: str,
    end_period: Column,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Zero-fill missing periods in each series, from its first period through `end_period`.

    `period_col` must be a date or integer column. All columns other than `period_col` and
    `partition_by` are treated as counts. Rows after `end_period` are dropped.
    """
    next_period = lead(period_col).over(
        Window.partitionBy(*partition_by).orderBy(period_col)
    )
    expanded = (
        counts.withColumn("_through", least(next_period - 1, end_period))
        .filter(col(period_col) <= col("_through"))
        .withColumn("_period", explode(sequence(period_col, "_through")))
    )
    is_original_row = col("_period") == col(period_col)
    count_cols = [
        name for name in counts.columns if name not in (period_col, *partition_by)
    ]
    return expanded.select(
        *partition_by,
        col("_period").alias(period_col),
        *(
            when(is_original_row, col(name)).otherwise(0).alias(name)
            for name in count_cols
        ),
    )
