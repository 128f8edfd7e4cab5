"""Reporting metrics. Amounts and ratios are rounded to two decimal places, half away from zero."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    expr,
    lit,
    shiftright,
    signum,
    try_divide,
)

from cartledger.functions.conversions import quoted

METRIC_TYPE = "decimal(20, 2)"


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(METRIC_TYPE)


def sum_or_zero(counts: Column | str) -> Column:
    """Sum the counts, returning 0 instead of null if there are none."""
    return coalesce(F.sum(counts), lit(0))


def count_null_columns(columns: Iterable[str]) -> Column:
    """Count the null values across `columns` in each row."""
    return expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))


def average(amount: Column | str) -> Column:
    """Return the mean of the non-null amounts, rounded once, or null if there are none."""
    return ratio(F.sum(amount), count(amount))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null if the denominator is null or zero."""
    return _try_divide_decimal(numerator, denominator).cast(METRIC_TYPE)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if the denominator is null or zero."""
    return (F.round(_try_divide_decimal(numerator, denominator), 4) * 100).cast(
        METRIC_TYPE
    )


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous` to `current`."""
    return percent(current - previous, previous)


def multiply_divide(amount: Column, multiplier: Column, divisor: Column) -> Column:
    """Multiply `amount` by an integer and divide by a positive integer, rounding once.

    The product's precision can leave too little scale for decimal division, so this uses integer
    division on half-cents.
    """
    cents = (amount * 100).cast("decimal(20, 0)") * multiplier.cast("decimal(16, 0)")
    half_cents = call_function("div", F.abs(cents) * 2, divisor)
    rounded_cents = shiftright(half_cents + 1, 1) * signum(cents).cast("int")
    return (rounded_cents * expr("0.01BD")).cast(METRIC_TYPE)


def _try_divide_decimal(numerator: Column, denominator: Column) -> Column:
    # Operands of this precision give the quotient a scale of 18. Higher precision can reduce the
    # scale to 6, where double rounding can produce the wrong cent.
    return try_divide(numerator.cast(METRIC_TYPE), denominator.cast(METRIC_TYPE))
