"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using only DataFrame operations.

A shard holds all rows with a given hash prefix. Starting from a single bucket, any bucket over the
byte limit splits on the next bit while the others stay unchanged. Adding rows therefore moves an
existing row only if its own shard has to split.

The directory maps hash prefixes to shards. Doubling the whole directory for one deep bucket would
be wasteful, so additional pages cover only the slots that are still oversized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from cartledger.llm.rows import join_lookup, get_unused_column_name
from cartledger.operators.joins import join_summary
from cartledger.operators.ordered import SlicedWindow, running_sum
from cartledger.operators.reshape import union_all
from cartledger.session import delete_materialized, materialize

SHARD_BYTES = 32 << 20

_HASH_BITS = 62
_BITS_PER_SUBPAGE = 8
# Each slot has a fixed size of about 50 bytes. Pages above this limit use a shuffle join.
_MAX_BROADCAST_SLOTS = 4_000_000


def assign_shards(
    df: DataFrame,
    max_bytes: int = SHARD_BYTES,
    keys: Sequence[str] = ("doc_id", "text"),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's `shard`, the shard's binary hash prefix `shard_prefix`, and `shard_bytes`.

    Rows are hashed on `keys`, and `size` defaults to the byte length of `text`. A shard's ID is
    its prefix with a leading 1 bit, so it is independent of the other shards.

    Null keys are hashed normally and a null size counts as zero. Rows with identical keys share a
    shard unless they would exceed the limit, in which case their hashes are salted. A shard exceeds
    the limit only if it consists of a single oversized row. Empty input returns no rows. Other
    columns are preserved, but any named like the three output columns are overwritten.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hash_col = get_unused_column_name(df, "hash")
    row_bytes = coalesce(octet_length("text") if size is None else size, lit(0)).cast(
        "long"
    )
    df = df.withColumn(hash_col, _hash_columns(*keys))
    pages = _build_directory(df.select(hash_col, row_bytes), max_bytes)
    buckets = union_all(pages.values()).select("value.*")
    skewed_buckets = buckets.filter((col("bytes") > max_bytes) & (col("rows") > 1))
    if not skewed_buckets.isEmpty():
        df = _salt_duplicate_hashes(
            df, materialize(skewed_buckets.select(col("low").alias(hash_col)))
        )
        delete_materialized(*pages.values())
        pages = _build_directory(df.select(hash_col, row_bytes), max_bytes)

    page_cols = [get_unused_column_name(df, f"page_{depth}") for depth in pages]
    for page_col, (depth, page) in zip(page_cols, pages.items()):
        slots = page.withColumn("value", col("value").dropFields("rows", "low"))
        if page.count() <= _MAX_BROADCAST_SLOTS:
            slots = broadcast(slots)
        df = join_lookup(df, _hash_prefix(hash_col, depth), slots, page_col)
    bucket = coalesce(*page_cols)
    return df.withColumns(
        {
            "shard": bucket.shard,
            "shard_prefix": substring(F.bin(bucket.shard), 2, _HASH_BITS),
            "shard_bytes": bucket.bytes,
        }
    ).drop(hash_col, *page_cols)


def repartition_by_shard(
    sharded: DataFrame, sort_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Repartition `assign_shards` output so each shard is contiguous and sorted in one partition."""
    return sharded.repartition("shard").sortWithinPartitions("shard", *sort_cols)


def write_shards(
    sharded: DataFrame, output_dir: str, file_format: str = "parquet"
) -> None:
    """Write `assign_shards` output to a new directory, with one file per shard."""
    repartition_by_shard(sharded).write.partitionBy("shard").format(file_format).save(
        output_dir
    )


def _salt_duplicate_hashes(df: DataFrame, hashes: DataFrame) -> DataFrame:
    """Salt each of the given hashes with a row number among the rows that share it."""
    [hash_col], row_id_col = hashes.columns, get_unused_column_name(df, "place")
    duplicates = df.join(hashes, hash_col, "left_semi")
    duplicates = materialize(
        duplicates.withColumn(row_id_col, monotonically_increasing_id())
    )
    window = SlicedWindow([hash_col], [row_id_col])
    numbered = window.apply(
        window.slice(duplicates[hash_col, row_id_col]), number=running_sum(lit(1))
    )
    salted_hashes = materialize(
        numbered.select(row_id_col, _hash_columns(hash_col, "number")).toDF(
            "key", "value"
        )
    )
    unsalted_rows = df.join(
        hashes.toDF(row_id_col), col(hash_col) == col(row_id_col), "left_anti"
    )
    return unsalted_rows.unionByName(
        join_lookup(duplicates, col(row_id_col), salted_hashes, hash_col).drop(
            row_id_col
        )
    )


def _build_directory(
    hashes_and_sizes: DataFrame, max_bytes: int
) -> dict[int, DataFrame]:
    """Build the directory pages, keyed by the number of hash bits that index each page."""
    entries = staged = materialize(hashes_and_sizes.toDF("hash", "bytes"))
    total_bytes = entries.agg(F.sum("bytes")).first()[0] or 0
    # Target an average load factor of 25-50%, so that few slots, if any, need a second page.
    min_depth = 0
    depth = (total_bytes // max_bytes).bit_length() + 1
    pages = {}
    while True:
        depth = min(depth, _HASH_BITS)
        pages[depth] = materialize(
            _build_directory_page(entries, min_depth, depth, max_bytes)
        )
        oversized_slots = pages[depth].filter(col("value").isNull())
        if oversized_slots.isEmpty():
            delete_materialized(staged)
            return pages
        entries = entries.join(
            oversized_slots, _hash_prefix("hash", depth) == col("key"), "left_semi"
        )
        min_depth = depth + 1
        depth = depth + _BITS_PER_SUBPAGE


def _build_directory_page(
    entries: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each occupied slot (`key`) to its shallowest bucket that needs no split (`value`)."""
    slots = entries.groupBy(_hash_prefix("hash", depth).alias("key")).agg(
        F.sum("bytes").alias("bytes"),
        count("*").alias("rows"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    leaf_id = col("key") + (1 << depth)
    ancestor_ids = [
        shiftright(leaf_id, depth - bits) for bits in range(min_depth, depth + 1)
    ]
    paths = slots.withColumn("shard", explode(array(*ancestor_ids)))
    valid_buckets = (
        paths.groupBy("shard")
        .agg(F.sum("bytes"), F.sum("rows"), F.min("low"), F.max("high"))
        .toDF("shard", "bytes", "rows", "low", "high")
        .filter((col("bytes") <= max_bytes) | (col("low") == col("high")))
        .select("shard", struct("shard", "bytes", "rows", "low").alias("value"))
    )
    candidates = join_summary(
        paths.select("key", "shard"), valid_buckets, "shard", "left"
    )
    return candidates.groupBy("key").agg(F.min("value").alias("value"))


def _hash_columns(*columns: str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - _HASH_BITS)


def _hash_prefix(hash_col: str, bits: int) -> Column:
    return shiftright(hash_col, _HASH_BITS - bits)
