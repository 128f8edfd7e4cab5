"""Read CSV exports, matching columns by header name and converting missing values to null."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_extract,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from cartledger.functions.conversions import quoted, cast_columns
from cartledger.schemas import FILE_ORDER, RAW
from cartledger.session import LARGE_ROW_WRITE_OPTIONS, materialize, shuffle_partitions
from cartledger.sources import blocks, unpack

# Strings that spreadsheets and data tools use to mark a missing value.
MISSING_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def unless_missing(field: str) -> Column:
    """Return the value of the SQL expression `field`, or null if it is in `MISSING_VALUES`."""
    return expr(f"if({field} IN {MISSING_VALUES}, NULL, {field})")


def cast_fields(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Expand the `fields` array into the columns of `schema`. A malformed value fails the job."""
    field_exprs = [f"fields[{index}]" for index in range(len(schema))]
    return _with_typed_columns(records_df, field_exprs, schema).drop("fields")


def read_csv_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all files under `folder`, adding the source file's `path` to each record.

    Each file may have reordered, missing or extra columns, and quoted text is preserved exactly.
    A file of any size is split into blocks by one task and parsed in parallel.
    """
    return _parse_records(_read_folder_blocks(spark, folder), schema)


def read_large_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files of any size in parallel splits, adding a `source_row` that sorts in file order.

    Splitting requires that all files share one header and that no field contains a line break;
    otherwise the job fails. The result has only the columns of `schema` present in the header.
    """
    # Both halves of a multiline record can look valid, so the parser alone would not detect it.
    quotes_balanced = regexp_count("value", lit('"')) % 2 == 0
    error_message = concat(
        lit("A quoted field runs over a line end in "), "_metadata.file_path"
    )
    spark.read.text(path).agg(
        count(when(~quotes_balanced, raise_error(error_message)))
    ).first()

    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    present_schema = StructType(
        [field for field in schema if field.name in raw_df.columns]
    )
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    indexed_df = raw_df.select(*present_schema.names, position.alias(FILE_ORDER))
    return _with_typed_columns(
        indexed_df, [quoted(name) for name in present_schema.names], present_schema
    )


def read_csv_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the nine raw tables from `<table>.csv` files or folders, for exports too large to zip.

    Only reviews contain line breaks, so all other tables use Spark's built-in reader. A column
    missing from all of a table's files is omitted, so the load can detect it.
    """
    readers = dict.fromkeys(RAW, read_large_csv) | {
        "order_reviews": _read_present_columns
    }
    return {
        name: read(spark, f"{folder}/{name}.csv", RAW[name])
        for name, read in readers.items()
    }


def read_csv_contents(
    files_df: DataFrame, folder: str, schema: StructType
) -> DataFrame:
    """Write rows of `file_id`, `file_name` and `content` as files in a new `folder`, and parse them.

    File names from the data may not be safe or unique paths, so Spark names the files by partition
    ID and index within the partition.
    """
    spark = files_df.sparkSession
    partitioned_df = files_df.repartition(
        shuffle_partitions(spark), "file_id"
    ).sortWithinPartitions("file_id")
    partitioned_df.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder)
    file_index = row_number().over(Window.partitionBy("task").orderBy("file_id")) - 1
    names_df = partitioned_df.select("file_id", "file_name").withColumn(
        "task", spark_partition_id()
    )
    join_keys = {
        name: regexp_extract("path", r"/part-(\d+)-[^/]*-c(\d+)\.txt$", group).cast(
            "int"
        )
        for group, name in enumerate(["task", "place"], start=1)
    }
    records_df = read_csv_folder(spark, folder, schema).withColumns(join_keys)
    joined_df = records_df.join(
        materialize(names_df.withColumn("place", file_index)), list(join_keys)
    )
    return joined_df.select("file_name", *schema.names)


def _read_folder_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.from_files(blocks.read_files(spark, folder, recursiveFileLookup=True))


def _parse_records(blocks_df: DataFrame, schema: StructType) -> DataFrame:
    records_df = blocks.parse_in_parallel(
        blocks_df, partial(unpack.records, columns=schema.names), unpack.RECORD_SCHEMA
    )
    return cast_fields(
        records_df.select(col("member_name").alias("path"), "fields"), schema
    )


def _read_present_columns(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    blocks_df = materialize(_read_folder_blocks(spark, folder), LARGE_ROW_WRITE_OPTIONS)
    headers_df = blocks_df.select(explode("header").alias("name"))
    present_columns_df = headers_df.filter(col("name").isin(schema.names)).distinct()
    missing_columns = set(schema.names) - {
        row.name for row in present_columns_df.collect()
    }
    return _parse_records(blocks_df, schema).drop(*missing_columns)


def _with_typed_columns(
    df: DataFrame, field_exprs: list[str], schema: StructType
) -> DataFrame:
    normalized_df = df.withColumns(
        dict(zip(schema.names, map(unless_missing, field_exprs), strict=True))
    )
    return cast_columns(normalized_df, schema)
