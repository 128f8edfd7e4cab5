"""Read source tables, stored as one `<name>.parquet` file or folder per `schemas.SOURCES` entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartledger.schemas import RAW, SOURCES
from cartledger.session import run_concurrently


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SOURCES[name]).parquet(f"{source}/{name}.parquet")


def read_raw_as_stored(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read the nine raw tables with the schemas stored in their files, for inspection."""
    return run_concurrently(
        spark, lambda name: spark.read.parquet(f"{source}/raw_{name}.parquet"), RAW
    )


def stream_table(
    spark: SparkSession, source: str, name: str, **options: object
) -> DataFrame:
    """Read a table as a stream, passing `options` to Spark's file source.

    A backlog is processed in one micro-batch unless `maxBytesPerTrigger` limits it, since each
    additional batch would rescan the tables that the stream is joined with.
    """
    reader = spark.readStream.schema(SOURCES[name])
    # By default Spark skips a late file whose modification time is a week behind the newest file's.
    reader = reader.option("maxFileAge", "36500d").options(**options)
    # The braces make the path a glob, which the file source accepts for both files and folders.
    return reader.parquet(f"{source}/{{{name}.parquet}}")
