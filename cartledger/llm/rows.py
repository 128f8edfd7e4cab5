"""DataFrame helpers that preserve the caller's columns and do not assume unique, non-null IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Both fields are nullable to match a materialized key. Otherwise a join would cast and reshuffle.
DOCUMENT_KEY_TYPE = "struct<id: long, checksum: long>"


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from `source_dir`, inferring the schema from its files."""
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return a document join key that distinguishes texts even if `doc_id` is null or duplicated."""
    return struct("doc_id", xxhash64("text")).cast(DOCUMENT_KEY_TYPE)


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per `key`. Each task drops its local duplicates before the shuffle."""
    row_number_col = get_unused_column_name(df, "copy")
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        df.withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Left join `lookup` on `key`, adding its `value` as `output_col` (null if unmatched).

    `lookup` should be materialized so that Spark knows its size, broadcasts it only if it is
    small, and can otherwise split skewed keys.
    """
    key_col = get_unused_column_name(df, f"{output_col}_key")
    renamed_lookup = lookup.select(
        col("key").alias(key_col), col("value").alias(output_col)
    )
    return (
        df.withColumn(key_col, key)
        .drop(output_col)
        .join(renamed_lookup, key_col, "left")
        .drop(key_col)
    )
