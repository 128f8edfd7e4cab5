"""Split CSV files and zip members into record-aligned blocks for parallel parsing."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartledger.sources import unpack

BLOCK_BYTES = 2 * 2**20
# Spark loads files up to this size as a single binary value. Tasks stream larger files directly.
WHOLE_FILE_BYTES = 128 * 2**20


def read_files(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Return each file's `path` with its `content` or, for large files, a `uri` to stream from.

    Streaming uses Arrow's file systems, so executors need their own access to the storage.
    """
    files_df = spark.read.load(path, format="binaryFile", **options)
    is_small = col("length") <= WHOLE_FILE_BYTES
    large_files_df = files_df.filter(~is_small).select(
        "path", col("_metadata.file_path").alias("uri")
    )
    return (
        files_df.filter(is_small)
        .select("path", "content")
        .unionByName(large_files_df, True)
    )


def from_files(files_df: DataFrame) -> DataFrame:
    """Split the CSV files from `read_files` into blocks with `unpack.BLOCK_SCHEMA`."""
    return files_df.mapInArrow(
        partial(unpack.file_blocks, size=BLOCK_BYTES), unpack.BLOCK_SCHEMA
    )


def from_archives(
    archives: DataFrame, is_wanted: Callable[[str], bool] = unpack.is_csv
) -> DataFrame:
    """Split the members that match `is_wanted` into blocks with `unpack.BLOCK_SCHEMA`.

    Each archive is decompressed by the task that reads it.
    """
    uri = "uri" if "uri" in archives.columns else lit(None).cast("string")
    split_archives = partial(
        unpack.archive_blocks, is_wanted=is_wanted, size=BLOCK_BYTES
    )
    return archives.select("archive_id", "content", uri).mapInArrow(
        split_archives, unpack.BLOCK_SCHEMA
    )


def parse_in_parallel(
    blocks: DataFrame, parse: Callable[[unpack.Batches], unpack.Batches], schema: str
) -> DataFrame:
    """Repartition and parse the blocks, so even a single large file is parsed by many tasks."""
    partition_keys = ("archive_id", "member_position", "member_name", "block_start")
    return blocks.repartition(*partition_keys).mapInArrow(parse, schema)
