"""Tests that updates are idempotent, apply in any order and rewrite only the affected quarters."""

from __future__ import annotations

from datetime import datetime

import pytest

from cartledger.marketplace import Marketplace
from cartledger.plans import corrections, queries
from cartledger.sources.warehouse import Warehouse
from tests.support import (
    assert_same_table,
    source_df,
    read_rows,
    sorted_rows,
    run_plain_sql,
)


def overlapping_batches(spark, source):
    """Split the update feed into three overlapping batches, with the latest versions first."""
    updates = sorted(
        read_rows(source, "order_updates"), key=lambda row: row["exported_at"]
    )
    third = len(updates) // 3
    batches = updates[2 * third :], updates[:third], updates[third // 2 :]
    return [source_df(spark, "order_updates", batch) for batch in batches]


def moved(spark, order_id, purchased_at):
    update = (
        1,
        datetime(2019, 1, 1),
        order_id,
        f"c-{order_id}",
        "delivered",
        purchased_at,
    )
    return source_df(spark, "order_updates", [update])


def create_orders_warehouse(spark, source, folder, namespace=None):
    warehouse = Warehouse(spark, str(folder), namespace)
    with warehouse.release() as release:
        release.replace({"orders": Marketplace.read(spark, source).orders})
    return warehouse


def test_upsert_is_idempotent_and_independent_of_batching(
    spark, messy_source, tmp_path
):
    warehouse = create_orders_warehouse(spark, messy_source, tmp_path)
    for batch_df in overlapping_batches(spark, messy_source):
        corrections.upsert_orders(batch_df, warehouse)
    orders_before = warehouse.current().tables["orders"]

    merged_df = queries.upsert_order_updates(spark, messy_source, str(tmp_path))
    assert warehouse.current().tables["orders"] == orders_before
    assert_same_table(merged_df, run_plain_sql("upsert_order_updates", messy_source))
    cleaned_updates = run_plain_sql("stream_clean_order_updates", messy_source)
    reject_reasons = cleaned_updates.select(["update_id", "reject_reason"])
    rejected_df = warehouse.read(corrections.REJECTED).select(
        reject_reasons.column_names
    )
    assert_same_table(rejected_df, reject_reasons.drop_null())


def test_restatement_rewrites_only_affected_quarters(spark, worked_source, tmp_path):
    market = Marketplace.read(spark, worked_source)
    warehouse = Warehouse(spark, str(tmp_path))
    corrections.store_quarterly_value(market.fact, warehouse)
    files_before = set(warehouse.read("fact_order_items").inputFiles())

    update_df = moved(spark, "o3", "2018-04-01 00:00:00")
    changes_df = corrections.restate(
        update_df, market.items, market.payments, warehouse
    )
    changed_rows = [row for row in sorted_rows(changes_df) if row[3]]
    assert changed_rows == [
        ("2018-Q1", 100, 0, -100, 1, 0),
        ("2018-Q2", 0, 100, 100, 0, 1),
    ]
    rewritten_files = files_before ^ set(
        warehouse.read("fact_order_items").inputFiles()
    )
    assert all("2018-Q1" in file or "2018-Q2" in file for file in rewritten_files)
