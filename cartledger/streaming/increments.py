"""Join and merge micro-batches with large tables, avoiding full shuffles, rewrites and scans.

History is stored sorted by key, with a Bloom filter. A batch's keys are pushed down to the scan as
an IN list or a range predicate, so Parquet skips row groups that contain none of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lit,
    max_by,
    octet_length,
    struct,
)

from cartledger.sources.warehouse import Release

# A batch's keys are broadcast only if their measured size is within this limit.
BROADCAST_KEY_BYTES = 32 * 2**20
_KEY_OVERHEAD_BYTES = 24
# Above this many distinct keys, push down a range predicate instead of an IN list.
MAX_IN_LIST_KEYS = 500


def build_pruning_filter(batch: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that matches every value of `key` in the batch."""
    keys = [row[0] for row in batch.select(key).distinct().take(MAX_IN_LIST_KEYS + 1)]
    if len(keys) <= MAX_IN_LIST_KEYS:
        predicate = col(key).isin([k for k in keys if k is not None])
        has_null = None in keys
    else:
        min_key, max_key, has_null = batch.agg(
            F.min(key), F.max(key), F.max(isnull(key))
        ).first()
        predicate = col(key).between(min_key, max_key)
    return predicate | isnull(key) if has_null else predicate


def prune_to_batch(
    batch: DataFrame, key: str, *tables: DataFrame
) -> Sequence[DataFrame]:
    """Pre-filter `tables` on the string join `key` if the batch's keys can be broadcast.

    A small batch then needs only a pruned scan of each table, with no shuffle. For a large batch,
    such as a backlog, the tables are returned unchanged and the later join does the filtering.
    """
    key_bytes = (
        batch.agg(F.sum(octet_length(key) + _KEY_OVERHEAD_BYTES)).first()[0] or 0
    )
    if key_bytes > BROADCAST_KEY_BYTES:
        return tables
    keys = broadcast(batch.select(key).dropna())
    pruning_filter = build_pruning_filter(batch, key)
    return [
        table.filter(pruning_filter).join(keys, key, "left_semi") for table in tables
    ]


def semi_join(rows: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose keys occur in `batch`, using null-safe equality.

    The scan is pruned on the first key. Spark broadcasts the keys if the batch is small, which
    also avoids shuffling a large table.
    """
    pruned = rows.filter(build_pruning_filter(batch, keys[0]))
    return _filter_by_keys(pruned, batch.select(*keys).distinct(), "left_semi")


def anti_join(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Return the `rows` that have no match in `others`, using null-safe equality."""
    return _filter_by_keys(rows, others, "left_anti")


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    conditions = [
        col(f"rows.{name}").eqNullSafe(col(f"keys.{name}")) for name in keys.columns
    ]
    return rows.alias("rows").join(keys.alias("keys"), conditions, how)


def append_new_rows(release: Release, table_name: str, rows: DataFrame) -> DataFrame:
    """Append the distinct `rows` that are not already in the table, and return them.

    The first column is the table's sort and lookup key.
    """
    new_rows = rows.distinct()
    if table_name in release:
        new_rows = anti_join(
            new_rows, semi_join(release.read(table_name), rows, rows.columns)
        )
    return release.append({table_name: new_rows}, key=rows.columns[0])[table_name]


def add_to_totals(
    release: Release, table_name: str, keys: Sequence[str], deltas: DataFrame
) -> DataFrame:
    """Return the per-key totals of a small table with `deltas` added."""
    combined = deltas
    if table_name in release:
        combined = deltas.unionByName(release.read(table_name).select(deltas.columns))
    measures = [field for field in deltas.schema if field.name not in keys]
    return combined.groupBy(*keys).agg(
        *(
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
    )


@dataclass(frozen=True)
class KeyedTable:
    """A large merge-on-read table where the row with the highest `revision` per `key` is current.

    A batch's keys are spread across all files, so an upsert appends the changed rows instead of
    rewriting the table. Compaction drops superseded rows once `fold_after` batches accumulate.
    """

    name: str
    key: str
    fold_after: int = 16

    def read(self, release: Release, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in `keys_of`."""
        rows = release.read(self.name)
        if keys_of is not None:
            rows = semi_join(rows, keys_of, [self.key])
        values = struct(*rows.drop(self.key, "revision").columns)
        current = rows.groupBy(self.key).agg(
            max_by(values, "revision").alias("current")
        )
        return current.select(self.key, "current.*")

    def upsert(self, release: Release, rows: DataFrame) -> DataFrame:
        """Upsert `rows`, which must be unique by key, and return them as stored."""
        if (
            self.name in release
            and len(release.tables[self.name].folders) >= self.fold_after
        ):
            compacted = self.read(release).withColumn("revision", lit(0))
            release.replace({self.name: compacted}, self.key)
        versioned = rows.withColumn("revision", lit(release.number))
        stored = release.append({self.name: versioned}, self.key, merge=False)
        return stored[self.name].drop("revision")
