"""Table storage with atomic multi-table commits, following the write-audit-publish pattern.

Spark's overwrite mode deletes a table's data before writing, so a job that fails halfway leaves
that table missing and the others from a different run. Here every write goes to a new Parquet
folder, and a job commits by publishing a small manifest that lists each table's folders. Nothing
is ever overwritten or deleted; `Warehouse.unused_folders` lists what can be expired.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from cartledger.functions.conversions import quoted
from cartledger.functions.dates import quarter_index, quarter_label
from cartledger.operators.reshape import union_all
from cartledger.schemas import PURCHASE_QUARTER, PURCHASED_AT
from cartledger.session import run_concurrently, job_settings, scratch_folder
from cartledger.sources.folders import Folder

# Partitioned by purchase quarter, so a correction rewrites only the affected partitions.
QUARTERLY_TABLES = ("orders", "fact_order_items")

# Catalog comment that marks a view derived from other tables. A stored table must not replace it.
LIVE_VIEW = "Follows the stored tables"
# Tiered compaction: this many writes at one level are compacted into one write at the next level.
WRITES_PER_MERGE = 8

_RELEASES = "_releases"


def purchase_quarter() -> Column:
    """Return the partition value for a row of a quarterly table."""
    return coalesce(quarter_label(quarter_index(PURCHASED_AT)), lit("undated"))


@dataclass(frozen=True)
class _TableMetadata:
    schema: dict
    folders: list[str]
    # Columns present in every folder. Only these are exposed to SQL clients.
    shared_columns: list[str]
    # The number of the release that last changed the table.
    changed_in: int
    # The compaction level of each write: how many times its rows have been compacted.
    merges: dict[str, int] = field(default_factory=dict)


class Release:
    """A snapshot of all tables. A job writes to the next release, and reads its own writes."""

    def __init__(
        self, spark: SparkSession, root: Folder, number: int, manifest: dict
    ) -> None:
        self.spark = spark
        self.root = root
        self.number = number
        self.tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        self.namespace: str | None = manifest.get("namespace")
        # For each stream, the last micro-batch committed to the tables.
        self.batches: dict[str, int] = manifest.get("batches", {})
        # For each stream, the ID of the checkpoint that assigned its micro-batch IDs.
        self.streams: dict[str, str] = manifest.get("streams", {})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, quarters: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given `purchase_quarter` partitions of a quarterly table."""
        if name not in self:
            raise LookupError(f"No table {name} has been stored in {self.root.uri}")
        table = self.tables[name]
        folders = [
            f
            for f in table.folders
            if quarters is None or _partition_quarter(f) in quarters
        ]
        return self._scan(StructType.fromJson(table.schema), folders)

    def read_by_quarter(self, name: str) -> DataFrame:
        """Read a quarterly table with its `purchase_quarter` column, to allow partition pruning."""
        schema = (
            self.read(name, []).withColumn(PURCHASE_QUARTER, purchase_quarter()).schema
        )
        dfs = [
            self.spark.read.schema(schema)
            .option("basePath", self.root / base_path)
            .parquet(*(self.root / folder for folder in folders))
            for base_path, folders in groupby(
                self.tables[name].folders, _partition_base_path
            )
        ]
        return union_all(dfs or [self._scan(schema, [])])

    def replace(
        self, tables: Mapping[str, DataFrame], key: str | None = None
    ) -> dict[str, DataFrame]:
        """Replace the contents of each table, and return DataFrames that read the written files.

        If `key` is given, files are sorted by it and get a Bloom filter on it to speed up lookups.
        """
        return self._store(tables, dict.fromkeys(tables, []), key)

    def append(
        self,
        tables: Mapping[str, DataFrame],
        key: str | None = None,
        merge: bool = True,
    ) -> dict[str, DataFrame]:
        """Append rows to each table, and return DataFrames that read only the appended files.

        `merge` enables compaction, which keeps both a table's folder count and its write
        amplification logarithmic in the number of appends.
        """
        retained_folders = {
            name: self.tables[name].folders if name in self else [] for name in tables
        }
        appended_dfs = self._store(tables, retained_folders, key)
        if merge:
            run_concurrently(
                self.spark, lambda name: self._merge_writes(name, key), tables
            )
        return appended_dfs

    def replace_quarters(
        self, name: str, df: DataFrame, quarters: Collection[str]
    ) -> DataFrame:
        """Replace the given quarter partitions with `df`, reusing the other partitions' files."""
        retained_folders = [
            f
            for f in self.tables[name].folders
            if _partition_quarter(f) not in quarters
        ]
        return self._store({name: df}, {name: retained_folders})[name]

    def expose(self, since: int = 0) -> None:
        """Create or replace a view in the namespace for each table changed in release `since` or later.

        A table whose name collides with a live view is exposed as `stored_<name>`.
        """
        sql_args = {"folder": self.root / "_namespace"}
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.namespace)} LOCATION :folder",
            sql_args,
        )
        changed_tables = [
            name for name, table in self.tables.items() if table.changed_in >= since
        ]
        run_concurrently(
            self.spark, self._define_view, filter(_is_valid_name, changed_tables)
        )

    def _define_view(self, name: str) -> None:
        table = self.tables[name]
        columns = ", ".join(map(quoted, table.shared_columns))
        sources = []
        for base_path, folders in groupby(table.folders, _partition_base_path):
            quarters = ", ".join(
                f"'{_partition_quarter(folder)}'" for folder in folders
            )
            partition_filter = f" WHERE {PURCHASE_QUARTER} IN ({quarters})" * (
                name in QUARTERLY_TABLES
            )
            sources.append(f"parquet.{quoted(self.root / base_path)}{partition_filter}")
        row_type = StructType.fromJson(table.schema).simpleString()
        empty_source = f"inline(CAST(array() AS ARRAY<{row_type}>))"
        query = " UNION ALL ".join(
            f"SELECT {columns} FROM {source}" for source in sources or [empty_source]
        )
        catalog = self.spark.catalog
        view = f"{quoted(self.namespace)}.{quoted(name)}"
        if (
            catalog.tableExists(view)
            and catalog.getTable(view).description == LIVE_VIEW
        ):
            view = f"{quoted(self.namespace)}.stored_{name}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def _store(
        self,
        tables: Mapping[str, DataFrame],
        retained_folders: Mapping[str, list[str]],
        key: str | None = None,
    ) -> dict[str, DataFrame]:
        new_folders = run_concurrently(
            self.spark, lambda n: self._write(n, tables[n], key), tables
        )
        for name, df in tables.items():
            shared_columns = (
                self.tables[name].shared_columns
                if retained_folders[name]
                else df.columns
            )
            levels = {
                p: self.tables[name].merges.get(p, 0)
                for p in map(_partition_base_path, retained_folders[name])
            }
            folders = retained_folders[name] + new_folders[name]
            schema = df.schema.jsonValue()
            self.tables[name] = _TableMetadata(
                schema, folders, shared_columns, self.number, levels
            )
        return {
            name: self._scan(df.schema, new_folders[name])
            for name, df in tables.items()
        }

    def _merge_writes(self, name: str, key: str | None) -> None:
        table = self.tables[name]
        latest_paths = list(dict.fromkeys(map(_partition_base_path, table.folders)))[
            -WRITES_PER_MERGE:
        ]
        levels = {table.merges.get(base_path, 0) for base_path in latest_paths}
        if len(latest_paths) < WRITES_PER_MERGE or len(levels) > 1:
            return
        retained_folders = [
            folder
            for folder in table.folders
            if _partition_base_path(folder) not in latest_paths
        ]
        df = self._scan(
            StructType.fromJson(table.schema), table.folders[len(retained_folders) :]
        )
        repartitioned_df = df.repartitionByRange(key) if key else df.hint("rebalance")
        self._store({name: repartitioned_df}, {name: retained_folders}, key)
        compacted_paths = map(
            _partition_base_path, self.tables[name].folders[len(retained_folders) :]
        )
        self.tables[name].merges.update(
            dict.fromkeys(compacted_paths, levels.pop() + 1)
        )
        self._merge_writes(name, key)

    def _write(self, name: str, df: DataFrame, key: str | None) -> list[str]:
        folder = f"{_sanitize_name(name)}/{self.number}-{uuid.uuid4().hex[:12]}"
        if name not in QUARTERLY_TABLES:
            writer = df.write
            if key:
                writer = df.sortWithinPartitions(key).write
                writer.option(f"parquet.bloom.filter.enabled#{key}", True)
                writer.option("parquet.bloom.filter.adaptive.enabled", True)
            writer.parquet(self.root / folder)
            return [folder]
        # Rebalance to avoid one small file per task and quarter, and to split skewed quarters.
        with_quarter_df = df.withColumn(PURCHASE_QUARTER, purchase_quarter())
        rebalanced_df = with_quarter_df.hint("rebalance", PURCHASE_QUARTER)
        rebalanced_df.write.parquet(self.root / folder, partitionBy=PURCHASE_QUARTER)
        partitions = [
            child
            for child in self.root.children(folder)
            if child.startswith(PURCHASE_QUARTER)
        ]
        return [f"{folder}/{partition}" for partition in partitions]

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(self.root / folder for folder in folders)
        )


def _sanitize_name(name: str) -> str:
    return re.sub(r"\W", "_", name, flags=re.ASCII) or "_"


def _is_valid_name(name: str) -> bool:
    return name == _sanitize_name(name)


def _partition_base_path(folder: str) -> str:
    return folder.partition(f"/{PURCHASE_QUARTER}=")[0]


def _partition_quarter(folder: str) -> str:
    return folder.rpartition("=")[2]


class Warehouse:
    """Versioned tables under `root`, which defaults to a new folder in the cluster's shared storage.

    Once a `namespace` has been set, the warehouse maintains a view of each table there for SQL
    clients. Only one writer is supported at a time: if two jobs overlap, the later one to commit
    fails and changes nothing.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, namespace: str | None = None
    ) -> None:
        if namespace is not None and not _is_valid_name(namespace):
            raise ValueError(
                f"A namespace has only letters, digits and underscores: {namespace!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root or scratch_folder(spark, "warehouse"))
        self.namespace = namespace
        self._published = 0

    @classmethod
    def for_sql(
        cls, spark: SparkSession, root: str | None = None, namespace: str | None = None
    ) -> Warehouse:
        """Open a warehouse with `namespace`, falling back to its stored one, then its folder name."""
        warehouse = cls(spark, root, namespace)
        folder_name = _sanitize_name(warehouse.root.uri.rpartition("/")[2])
        warehouse.namespace = namespace or warehouse.current().namespace or folder_name
        return warehouse

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest published release."""
        return self.current().read(name)

    def current(self) -> Release:
        """Return the latest published release, a snapshot that later jobs do not affect."""
        if not self._published:
            manifest_names = [
                name for name in self.root.children(_RELEASES) if name.endswith(".json")
            ]
            self._published = max(
                (int(name.removesuffix(".json")) for name in manifest_names), default=0
            )
        while _release_file(self._published + 1) in self.root:
            self._published += 1
        manifest_json = (
            self.root.read_text(_release_file(self._published))
            if self._published
            else "{}"
        )
        return Release(
            self.spark, self.root, self._published, json.loads(manifest_json)
        )

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage a job's writes, and publish them atomically if the block exits without an error."""
        release = self.current()
        release.number += 1
        release.namespace = self.namespace or release.namespace
        with job_settings(self.spark):
            yield release
        manifest = {
            "namespace": release.namespace,
            "batches": release.batches,
            "streams": release.streams,
            "tables": {name: asdict(table) for name, table in release.tables.items()},
        }
        self.root.create_text(_release_file(release.number), json.dumps(manifest))
        if release.namespace:
            # Also refresh the previous release's views, in case its job failed right after publishing.
            release.expose(since=0 if self.namespace else release.number - 1)

    def unused_folders(self) -> list[str]:
        """List folders left by replaced data and failed runs, safe to expire once no job is running."""
        tables = self.current().tables
        referenced_paths = {
            _partition_base_path(folder)
            for table in tables.values()
            for folder in table.folders
        }
        table_folders = dict.fromkeys(map(_sanitize_name, tables))
        existing_paths = [
            f"{name}/{child}"
            for name in table_folders
            for child in self.root.children(name)
        ]
        return [
            self.root / folder
            for folder in existing_paths
            if folder not in referenced_paths
        ]


def _release_file(number: int) -> str:
    return f"{_RELEASES}/{number:010d}.json"
