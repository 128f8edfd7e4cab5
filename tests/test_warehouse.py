from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from cartledger.registry import discover_jobs
from cartledger.session import (
    DEFAULT_SETTINGS,
    delete_materialized,
    materialize,
    scratch_folder,
)
from cartledger.sources.warehouse import Warehouse
from tests.support import settings


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "with space"))
    with warehouse.release() as release:
        release.replace({"a": spark.range(1), "b": spark.range(2)})
    return warehouse


def table_row_counts(warehouse):
    current_release = Warehouse(warehouse.spark, warehouse.root.uri).current()
    return {name: current_release.read(name).count() for name in current_release.tables}


def test_replace_and_append_do_not_affect_other_tables_or_existing_readers(
    spark, warehouse
):
    snapshot_df = warehouse.read("a")
    with warehouse.release() as release:
        release.replace({"a": spark.range(5)})
        assert release.append({"a": spark.range(3)})["a"].count() == 3
        assert table_row_counts(warehouse) == {"a": 1, "b": 2}
    assert table_row_counts(warehouse) == {"a": 8, "b": 2}
    assert snapshot_df.count() == 1


def test_interrupted_release_is_not_committed(spark, warehouse):
    with pytest.raises(InterruptedError), warehouse.release() as release:
        release.replace({"a": spark.range(5)})
        raise InterruptedError
    assert table_row_counts(warehouse) == {"a": 1, "b": 2}
    [orphaned_folder] = warehouse.unused_folders()
    assert spark.read.parquet(orphaned_folder).count() == 5


def test_concurrent_releases_fail_on_second_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.release() as stale_release:
        stale_release.replace({"a": spark.range(5)})
        with Warehouse(spark, warehouse.root.uri).release() as concurrent_release:
            concurrent_release.replace({"b": spark.range(7)})
    assert table_row_counts(warehouse) == {"a": 1, "b": 7}


def test_namespace_reflects_subsequent_releases(spark, warehouse):
    with Warehouse(spark, warehouse.root.uri, "shop").release():
        pass
    assert spark.table("shop.b").count() == 2
    with warehouse.release() as release:
        release.append({"b": spark.range(4)})
    assert spark.table("shop.b").count() == 6


def test_rejects_invalid_namespace_identifier(spark):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, namespace="a`b")


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(file.startswith(tmp_path.as_uri()) for file in files)


def test_delete_materialized_only_deletes_intermediate_tables(spark, warehouse):
    materialized_df = materialize(spark.range(3))
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    delete_materialized(materialized_df)
    assert files and not any(file.exists() for file in files)
    with pytest.raises(KeyError):
        delete_materialized(warehouse.read("a"))


def test_job_preserves_caller_session_config(spark, worked_source):
    caller_session = spark.newSession()
    discover_jobs()["stream_daily_revenue"](caller_session, worked_source).collect()
    assert not any(caller_session.conf.get(key, None) for key in DEFAULT_SETTINGS)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")
