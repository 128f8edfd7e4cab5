"""Test helpers for building small source folders and comparing tables."""

from __future__ import annotations

import io
import math
import os
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartledger.plain_sql import build_statement
from cartledger.schemas import SOURCES

# Disable partition coalescing and auto-broadcast joins so tiny tables are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_folder(name: str = "sf0.01") -> str:
    """Return the path of a sample source folder under TEST_DATA_DIR."""
    return str(require_env_folder("TEST_DATA_DIR") / name)


def require_env_folder(env_var: str) -> Path:
    """Return the path in an environment variable, or skip the calling test if it is unset."""
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return Path(os.environ[env_var])


def source_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow source table from mappings or positional tuples; omitted columns are null."""
    schema = to_arrow_schema(SOURCES[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def source_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a table with `source_table` and return it as a DataFrame."""
    return spark.createDataFrame(source_table(name, rows), SOURCES[name])


def table(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`; `columns` is a DDL schema such as `a int, b string`."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_source(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write the given rows to a source folder and return its path. Omitted tables are empty."""
    for name in SOURCES:
        append_source_file(folder, name, source_table(name, tables.get(name, [])))
    return str(folder)


def append_source_file(folder: Path, name: str, arrow_table: pa.Table) -> None:
    """Append a Parquet part file to a table in a source folder."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def read_rows(source: str, name: str) -> list[dict]:
    """Read a source table as a list of dicts, without Spark."""
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def zipped(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SOURCES:
        connection.from_arrow(pq.read_table(f"{source}/{name}.parquet")).create(name)
    return connection


def run_plain_sql(name: str, source: str) -> pa.Table:
    """Run the named plain SQL statement against a source folder in DuckDB."""
    with connect_duckdb(source) as connection:
        return connection.sql(build_statement(name)).to_arrow_table()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output. After an action, it shows the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each planned shuffle. `df` must not have been executed yet."""
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted with nulls first."""
    columns = (column.to_pylist() for column in _as_arrow(table).columns)
    return sorted(zip(*columns), key=lambda row: [_sort_key(value) for value in row])


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    columns, expected_columns = (
        [(f.name, f.type) for f in t.schema] for t in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} != {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(map(_same_value, row, expected_row)), f"{row} != {expected_row}"


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0,) if value is None else (1, value)


def _same_value(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
