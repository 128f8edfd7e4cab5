"""Strict casts for raw columns: nulls are preserved and invalid values fail the job.

Errors are raised explicitly, so behaviour is the same with or without ANSI mode. Each cast is a
single SQL expression, which is much faster to send to the JVM than a tree of `Column` calls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
)

# Spark's casts also accept surrounding whitespace and Java literals such as `12f` and `0x1p3`.
INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

_TIMESTAMP_PATTERN = r"\A\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def nan_to_null(name: str) -> Column:
    """Replace NaN with null. The export tools write missing numbers as NaN."""
    return F.expr(f"nanvl({quoted(name)}, NULL)")


def try_parse_timestamp(name: str) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string as TIMESTAMP_NTZ, returning null for anything else."""
    return F.expr(_try_cast_timestamp_sql(quoted(name)))


def is_malformed_timestamp(name: str) -> Column:
    """Flag non-null values that are not valid `yyyy-MM-dd HH:mm:ss` timestamps."""
    return F.expr(
        f"{quoted(name)} IS NOT NULL AND {_try_cast_timestamp_sql(quoted(name))} IS NULL"
    )


def strict_cast(name: str, target_type: DataType) -> Column:
    """Cast a column to `target_type`, failing with the column name and value on invalid input.

    Decimal types are treated as currency. The double is scaled to cents before half-even rounding,
    so 1.015, whose binary value is just below the midpoint, gives 1.01 where `bround` gives 1.02.
    """
    value_sql = quoted(name)
    type_name = target_type.simpleString()
    if isinstance(target_type, TimestampNTZType):
        cast_sql = _try_cast_timestamp_sql(value_sql)
    elif isinstance(target_type, DecimalType):
        value_sql = f"nanvl({value_sql}, NULL)"
        cast_sql = f"try_cast(try_cast(rint({value_sql} * 100) AS BIGINT) * 0.01BD AS {type_name})"
    else:
        cast_sql = f"try_cast({value_sql} AS {type_name})"
    if isinstance(target_type, NumericType):
        pattern = (
            INTEGER_PATTERN
            if isinstance(target_type, IntegralType)
            else DECIMAL_PATTERN
        )
        is_valid_format = f"typeof({quoted(name)}) != 'string' OR string({quoted(name)}) RLIKE r'{pattern}'"
        cast_sql = f"if({is_valid_format}, {cast_sql}, NULL)"
    error_message = f"concat({f'{name} is not a valid {type_name}: '!r}, {value_sql})"
    result_sql = f"coalesce({cast_sql}, if({value_sql} IS NULL, NULL, raise_error({error_message})))"
    return F.expr(
        f"nanvl({result_sql}, NULL)"
        if isinstance(target_type, DoubleType)
        else result_sql
    )


def cast_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Apply `strict_cast` to the `fields` that need casting. Other columns pass through."""
    # Doubles may contain NaN, so they are cast even when the type already matches.
    skippable_dtypes = {
        (name, data_type) for name, data_type in df.dtypes if data_type != "double"
    }
    return df.withColumns(
        {
            field.name: strict_cast(field.name, field.dataType)
            for field in fields
            if (field.name, field.dataType.simpleString()) not in skippable_dtypes
        }
    )


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _try_cast_timestamp_sql(expr: str) -> str:
    return f"if({expr} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({expr} AS TIMESTAMP_NTZ), NULL)"
