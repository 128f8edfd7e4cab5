"""Calendar arithmetic on DATE and TIMESTAMP_NTZ columns. String arguments are column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, datediff, expr, floor, lit, lpad, trunc

SECONDS_PER_DAY = 86_400


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the whole seconds between two TIMESTAMP_NTZ values.

    `timestamp_diff` would use the session time zone and shift timestamps that fall in a DST gap.
    """
    return (end - start).cast("bigint")


def elapsed_days(start: str, end: str) -> Column:
    """Return the 24-hour periods between two timestamps, floored: -1 hour is -1, 23 hours is 0."""
    return floor(elapsed_seconds(col(start), col(end)) / SECONDS_PER_DAY).cast("int")


def epoch_seconds(timestamp_col: str) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, ignoring time zones."""
    return elapsed_seconds(
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), col(timestamp_col)
    )


def date_key(date_col: str) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return expr(build_calendar_expressions(date_col)["date_key"])


def quarter_index(date_col: str) -> Column:
    """Return a quarter index that is consecutive across year boundaries."""
    return expr(f"year({date_col}) * 4 + quarter({date_col}) - 1")


def year_of_quarter(index: Column) -> Column:
    """Extract the year from a `quarter_index`."""
    return floor(index / 4).cast("int")


def quarter_of_year(index: Column) -> Column:
    """Extract the quarter (1 to 4) from a `quarter_index`."""
    return index % 4 + 1


def quarter_label(index: Column) -> Column:
    """Format a `quarter_index` as a label such as `2018-Q1`."""
    year = lpad(year_of_quarter(index).cast("string"), 4, "0")
    return concat(year, lit("-Q"), quarter_of_year(index))


def day_of_quarter(date_col: Column | str) -> Column:
    """Return the 1-based day of the quarter."""
    return datediff(date_col, trunc(date_col, "quarter")) + 1


def build_calendar_expressions(date_col: str) -> dict[str, str]:
    """Build the calendar dimension columns for `date_col` as SQL, so views can use them.

    Weeks are ISO weeks and Sunday is day 0. Month and day names are padded to the longest name.
    """
    return {
        "date_key": f"year({date_col}) * 10000 + month({date_col}) * 100 + dayofmonth({date_col})",
        "full_date": date_col,
        "year": f"year({date_col})",
        "quarter": f"quarter({date_col})",
        "month": f"month({date_col})",
        "month_name": f"rpad(date_format({date_col}, 'MMMM'), 9)",
        "week_of_year": f"weekofyear({date_col})",
        "day_of_week": f"dayofweek({date_col}) - 1",
        "day_name": f"rpad(date_format({date_col}, 'EEEE'), 9)",
        "is_weekend": f"weekday({date_col}) >= 5",
        "year_quarter": f"concat(year({date_col}), '-Q', quarter({date_col}))",
        "year_month": f"concat(year({date_col}), '-', lpad(month({date_col}), 2, '0'))",
    }


def build_calendar_select_exprs(date_col: str) -> list[str]:
    """Return the output of `build_calendar_expressions` as aliased select expressions."""
    return [
        f"{sql} AS {name}" for name, sql in build_calendar_expressions(date_col).items()
    ]
