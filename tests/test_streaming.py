"""Test that streams converge to the batch result regardless of arrival order or interruptions."""

from __future__ import annotations

import os
import random
from contextlib import contextmanager
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartledger.sources.folders import Folder
from cartledger.sources.tables import stream_table
from cartledger.sources.warehouse import Warehouse
from cartledger.streaming import feeds, increments, queries
from cartledger.streaming.sink import Sink
from tests.support import (
    append_source_file,
    physical_plan,
    sorted_rows,
    source_table,
    table,
    write_source,
)


@contextmanager
def stopped_at_publishing(monkeypatch, just_after: bool):
    original_create_text = Folder.create_text

    def interrupt_publish(*args):
        if just_after:
            original_create_text(*args)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "create_text", interrupt_publish)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            yield


def test_status_board_tracks_order_status_changes(spark, tmp_path):
    source = write_source(tmp_path / "source")

    def process_updates(*updates):
        rows = [
            (n, datetime(2019, 1, n), order_id, None, status)
            for n, order_id, status in updates
        ]
        append_source_file(
            tmp_path / "source", "order_updates", source_table("order_updates", rows)
        )
        board_df = queries.stream_order_status_board(
            spark, source, str(tmp_path / "target")
        )
        return [
            (status, count, latest_ts.day)
            for status, count, _, latest_ts in sorted_rows(board_df)
        ]

    assert process_updates((2, "a", "new"), (3, "b", "new"), (4, "c", "new")) == [
        ("new", 3, 4)
    ]
    assert process_updates((5, "a", None), (1, "b", "stale")) == [
        (None, 1, 5),
        ("new", 2, 4),
    ]
    assert process_updates((6, "a", "sent"), (7, "c", "sent")) == [
        ("new", 1, 3),
        ("sent", 2, 7),
    ]


def test_stream_with_trigger_interval_keeps_running_and_ingests_backdated_files(
    spark, tmp_path
):
    source = write_source(
        tmp_path / "source", order_updates=[(1, datetime(2019, 1, 1), "a")]
    )
    warehouse = Warehouse(spark, str(tmp_path / "target"))
    updates_df = stream_table(spark, source, "order_updates")
    query = feeds.clean_order_updates(updates_df, Sink(warehouse, interval="1 second"))
    try:
        query.processAllAvailable()
        late_file = tmp_path / "late.parquet"
        pq.write_table(
            source_table("order_updates", [(2, datetime(2018, 1, 1), "b")]), late_file
        )
        os.utime(late_file, (0, 0))
        os.link(late_file, f"{source}/order_updates.parquet/late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row[0] for row in sorted_rows(warehouse.read(feeds.ACCEPTED))] == [1, 2]


def test_stream_fails_on_checkpoint_mismatch(spark, messy_source, tmp_path):
    queries.stream_order_status_board(spark, messy_source, str(tmp_path))
    checkpoint = tmp_path / "_checkpoints/order_status_board"
    assert not list(checkpoint.glob("state/*/*"))
    with Warehouse(spark, str(tmp_path)).release() as release:
        release.streams["order_status_board"] = "a checkpoint that is gone"
    with pytest.raises(RuntimeError, match="checkpoint .* is lost"):
        queries.stream_order_status_board(spark, messy_source, str(tmp_path))


def test_history_is_compacted_and_key_filters_are_pushed_down(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cartledger.sources.warehouse.WRITES_PER_MERGE", 3)
    warehouse = Warehouse(spark, str(tmp_path))
    for batch_id in range(30):
        with warehouse.release() as release:
            increments.append_new_rows(
                release, "seen", spark.range(batch_id, batch_id + 2, 1, 1)
            )
        assert len(release.tables["seen"].folders) <= 6
    history_df = warehouse.read("seen")
    assert sorted_rows(history_df) == [(n,) for n in range(31)]
    assert "In(id, [4,5])" in physical_plan(
        increments.semi_join(history_df, spark.range(4, 6), ["id"])
    )
    range_lookup_df = increments.semi_join(history_df, spark.range(20, 2000), ["id"])
    assert (
        "GreaterThanOrEqual(id,20)" in physical_plan(range_lookup_df)
        and range_lookup_df.count() == 11
    )


def test_batch_keys_are_broadcast_only_within_size_threshold(spark, monkeypatch):
    static_df = spark.range(100).selectExpr("string(id) AS key")
    monkeypatch.setattr(increments, "BROADCAST_KEY_BYTES", 100)
    assert sorted_rows(
        *increments.prune_to_batch(static_df.filter("key = '7'"), "key", static_df)
    ) == [("7",)]
    assert increments.prune_to_batch(static_df, "key", static_df) == (static_df,)


def test_keyed_table_compaction_removes_superseded_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    keyed_table = increments.KeyedTable("keyed", "key", fold_after=2)
    for n in range(5):
        updates_df = table(
            spark, "key string, value int", [(None, n), (f"k{n % 3}", n)]
        )
        with warehouse.release() as release:
            keyed_table.upsert(release, updates_df)
    assert sorted_rows(keyed_table.read(warehouse.current())) == [
        (None, 4),
        ("k0", 3),
        ("k1", 4),
        ("k2", 2),
    ]
    assert warehouse.read("keyed").count() == 6
