"""Spark session configuration and materialization of intermediate tables in shared storage."""

from __future__ import annotations

import pickle
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings only tune execution and never affect results.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every partition fits this limit, to avoid sorting long string IDs.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # Keep streaming state off-heap, and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Shuffle files are no longer needed once a step's output has been materialized.
_STAGING_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Options for multi-megabyte rows. By default Parquet buffers hundreds of rows per write and reads
# thousands per batch.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

_STARTUP_SETTINGS = {
    "spark.app.name": "cartledger",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from `settings` or spark-submit."""
    config = _STARTUP_SETTINGS | dict(settings or {})
    spark = SparkSession.builder.config(map=config).getOrCreate()
    _apply_default_settings(spark, {})
    return spark


@contextmanager
def job_settings(
    spark: SparkSession, extra: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply any `DEFAULT_SETTINGS` and `extra` settings that the session has not set."""
    applied_keys = _apply_default_settings(spark, extra or {})
    try:
        yield
    finally:
        for name in applied_keys:
            spark.conf.unset(name)


def _apply_default_settings(spark: SparkSession, extra: Mapping[str, str]) -> list[str]:
    """Apply the defaults that the session has not set, and return their keys.

    In local mode, shuffles also default to one partition per core instead of Spark's 200.
    """
    defaults = DEFAULT_SETTINGS | dict(extra)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    return unset_keys


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one process and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared storage, where files survive executor loss."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = Path(_local_temp_folder().name).as_uri()
    return f"{root.rstrip('/')}/{prefix}_{uuid.uuid4().hex[:16]}"


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="cartledger-", ignore_cleanup_errors=True)


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, Parquet
    also supports column pruning and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "stage")
    with job_settings(spark, _STAGING_SETTINGS):
        df.write.options(**options or {}).parquet(folder)
    staged_df = spark.read.schema(df.schema).parquet(folder)
    _staged_folders[staged_df] = folder
    return staged_df


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize several tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(spark, lambda name: materialize(tables[name]), tables)


def delete_materialized(*staged_dfs: DataFrame) -> None:
    """Delete the folders that `materialize` wrote. The DataFrames must not be read afterwards."""
    for df in staged_dfs:
        spark = df.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_staged_folders.pop(df))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def run_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run one Spark action per key concurrently, so small tables do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so its functions are serialized with each task.

    Executors then do not need this package installed, as long as those functions call nothing from
    its other modules.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_by_value(spark: SparkSession, value: Result) -> Broadcast[Result]:
    """Broadcast an object of bounded size whose class is in a module that is pickled by value."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
