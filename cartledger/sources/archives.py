"""Unpack zipped CSV exports on the executors, from rows of `archive_id` and `content`."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode_outer,
    size,
    sort_array,
    substring_index,
    try_element_at,
    when,
)

from cartledger.functions.conversions import DECIMAL_PATTERN, INTEGER_PATTERN
from cartledger.operators.ordered import SlicedWindow, running_sum
from cartledger.schemas import FILE_ORDER, RAW
from cartledger.session import (
    LARGE_ROW_WRITE_OPTIONS,
    delete_materialized,
    materialize,
    scratch_folder,
)
from cartledger.sources import blocks, unpack
from cartledger.sources.csv_files import cast_fields, unless_missing

# Default mapping of archive member names to table names. Callers can supply their own.
MEMBER_TABLES = {f"{table}.csv": table for table in RAW}


def read_zip_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.zip` files at `path`, of any size, and assign `archive_id` in path order."""
    files_df = blocks.read_files(spark, path, pathGlobFilter="*.zip")
    window = SlicedWindow([], ["path"])
    ids_df = window.apply(
        window.slice(files_df.select("path")), archive_id=running_sum(lit(1))
    )
    name = substring_index("path", "/", -1).alias("archive_name")
    return files_df.join(materialize(ids_df), "path").select(
        "archive_id", name, "content", "uri"
    )


@dataclass(frozen=True)
class UnpackedArchives:
    """Staged archive records, partitioned by table so each read scans only its own partition."""

    records: DataFrame
    columns: Mapping[str, list[str]]
    """For each table, the union of the header columns of its members."""

    def table(self, name: str) -> DataFrame:
        """Return a raw table with `archive_id` and a `source_row` that sorts in file order."""
        table_df = self.records.filter(col("table_name") == name)
        # Encode the position as one wide decimal, which, unlike a struct, allows hash aggregation.
        position = expr(
            "archive_id * 1e19BD + member_position * 1e14BD + record_number"
        )
        indexed_df = table_df.select("archive_id", position.alias(FILE_ORDER), "fields")
        return cast_fields(indexed_df, RAW[name])


def unpack_archives(
    archives: DataFrame, member_tables: Mapping[str, str] = MEMBER_TABLES
) -> UnpackedArchives:
    """Unzip and parse every archive once. `member_tables` maps member names to table names."""
    blocks_df = blocks.from_archives(archives, frozenset(member_tables).__contains__)
    staged_df = materialize(blocks_df.dropna(subset="header"), LARGE_ROW_WRITE_OPTIONS)
    headers_df = staged_df.select(
        _table_name_column(member_tables), explode("header").alias("name")
    )
    present_columns = dict(
        headers_df.groupBy("table_name").agg(collect_set("name")).collect()
    )
    columns = {member: RAW[table].names for member, table in member_tables.items()}
    return UnpackedArchives(
        _stage_records_by_table(staged_df, member_tables, columns), present_columns
    )


def unpack_without_schema(archives: DataFrame) -> dict[str, DataFrame]:
    """Return one table per CSV member name, with types inferred as in `infer_column_types`.

    Each table has the union of its header columns, sorted by code point. Members without a header
    are skipped.
    """
    staged_df = materialize(
        blocks.from_archives(archives).filter(size("header") > 0),
        LARGE_ROW_WRITE_OPTIONS,
    )
    schemas: dict[str, dict[str, str]] = defaultdict(dict)
    for member, column, inferred_type, *_ in sorted(
        _infer_types_from_blocks(staged_df).collect()
    ):
        schemas[member][column] = inferred_type
    # Member names come from the data and may not be valid partition folder names.
    table_names = {member: f"table{index}" for index, member in enumerate(schemas)}
    records_df = _stage_records_by_table(
        staged_df, table_names, {member: list(schemas[member]) for member in schemas}
    )

    def build_table(member: str) -> DataFrame:
        indexed_types = enumerate(schemas[member].values())
        typed_columns = [
            unless_missing(f"fields[{index}]").cast(dtype)
            for index, dtype in indexed_types
        ]
        table_df = records_df.filter(col("table_name") == table_names[member])
        return table_df.select(typed_columns).toDF(*schemas[member])

    return {member: build_table(member) for member in schemas}


def member_audit(
    archives: DataFrame, member_tables: Mapping[str, str] = MEMBER_TABLES
) -> DataFrame:
    """List every archive member with its record count and any missing or extra header columns."""
    columns_by_member = map_from_arrays(
        lit(list(member_tables)),
        lit([RAW[table].names for table in member_tables.values()]),
    )
    expected = try_element_at(columns_by_member, "member_name")
    header = col("header")

    def format_difference(names: Column, exclude: Column) -> Column:
        return array_join(sort_array(array_except(names, exclude)), ",")

    counts_df = blocks.parse_in_parallel(
        blocks.from_archives(archives), unpack.record_counts, unpack.RECORD_COUNT_SCHEMA
    )
    by_member = counts_df.groupBy(
        "archive_id", "member_position", "member_name", "header"
    )
    return by_member.agg(F.sum("record_count").alias("record_count")).select(
        "archive_id",
        col("member_position").cast("int"),
        "member_name",
        header.isNotNull().alias("is_csv"),
        "record_count",
        format_difference(expected, exclude=header).alias("missing_columns"),
        format_difference(header, exclude=expected).alias("extra_columns"),
        (format_difference(expected, exclude=header) == "").alias("passed"),
    )


def infer_column_types(archives: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column, across all members with the same name.

    Integer columns with nulls and all-null columns are `double`, as they would be in a
    DataFrame library without nullable integers.
    """
    return _infer_types_from_blocks(blocks.from_archives(archives))


def _infer_types_from_blocks(blocks_df: DataFrame) -> DataFrame:
    fields_df = (
        blocks.parse_in_parallel(blocks_df, unpack.column_runs, unpack.COLUMN_SCHEMA)
        .select(
            "member_name",
            "column_name",
            posexplode_outer("fields").alias("place", "field"),
        )
        .withColumn("value", unless_missing("field"))
    )
    value = col("value")
    total_count = count("place")
    non_null_count = count("value")
    integer_count = count_if(
        value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
    )
    inferred_type = (
        when(total_count == 0, "string")
        .when(integer_count == total_count, "bigint")
        .when(count_if(value.rlike(DECIMAL_PATTERN)) == non_null_count, "double")
        .otherwise("string")
    )
    return fields_df.groupBy("member_name", "column_name").agg(
        inferred_type.alias("inferred_type"),
        non_null_count.alias("value_count"),
        (total_count - non_null_count).alias("missing_count"),
    )


def _stage_records_by_table(
    staged_df: DataFrame,
    member_tables: Mapping[str, str],
    columns: Mapping[str, list[str]],
) -> DataFrame:
    """Parse staged blocks into Parquet partitioned by table, then delete the staged blocks."""
    spark = staged_df.sparkSession
    records_df = blocks.parse_in_parallel(
        staged_df, partial(unpack.records, columns=columns), unpack.RECORD_SCHEMA
    )
    records_df = records_df.select("*", _table_name_column(member_tables)).drop(
        "member_name"
    )
    folder = scratch_folder(spark, "unpacked")
    records_df.write.parquet(folder, partitionBy="table_name")
    delete_materialized(staged_df)
    return spark.read.schema(records_df.schema).parquet(folder)


def _table_name_column(member_tables: Mapping[str, str]) -> Column:
    map_arrays = (
        lit(list(names)).cast("array<string>")
        for names in (member_tables, member_tables.values())
    )
    return map_from_arrays(*map_arrays)[col("member_name")].alias("table_name")
