"""Streams that ingest archives and order versions, and build the order item fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, nullif, struct, when
from pyspark.sql.streaming import StreamingQuery

from cartledger.cleaning.feed import (
    VERSION_COLUMNS,
    accepted_updates,
    get_latest_versions,
    rejected_updates,
)
from cartledger.cleaning.tables import ROW_CLEANERS, clean_order_items, clean_orders
from cartledger.model import facts
from cartledger.operators.reshape import stack
from cartledger.plans.star import FACT
from cartledger.schemas import FILE_ORDER
from cartledger.session import materialize
from cartledger.sources.archives import unpack_archives
from cartledger.sources.warehouse import Release
from cartledger.streaming.increments import (
    KeyedTable,
    append_new_rows,
    semi_join,
    prune_to_batch,
    anti_join,
)
from cartledger.streaming.sink import Sink

LOADED_ARCHIVES = "loaded_archives"
ACCEPTED = "accepted_updates"
QUARANTINE = "quarantined_updates"
STATUS_BOARD = "order_status_board"
ORDER_STATUS = KeyedTable("order_status", "order_id")
ARRIVED_LINES = "arrived_lines"
ARRIVED_ORDERS = "arrived_orders"


def load_archives(archives: DataFrame, sink: Sink) -> StreamingQuery:
    """Append the cleaned rows of each incoming archive and record it in `loaded_archives`.

    Redelivered archives are skipped. Cleaning geolocation, products and translations requires
    the whole table, so those are left to the full load.
    """

    def process_batch(release: Release, batch: DataFrame) -> None:
        if LOADED_ARCHIVES in release:
            loaded = semi_join(release.read(LOADED_ARCHIVES), batch, ["archive_id"])
            batch = batch.join(materialize(loaded), "archive_id", "left_anti")
        new_archives = batch.dropDuplicates(["archive_id"])
        unpacked = unpack_archives(
            new_archives, {f"{table}.csv": table for table in ROW_CLEANERS}
        )
        tables = {
            table: clean(unpacked.table(table).drop(FILE_ORDER))
            for table, clean in ROW_CLEANERS.items()
        }
        release.append(
            tables
            | {LOADED_ARCHIVES: new_archives.select("archive_id", "archive_name")}
        )

    return sink.start("load_archives", archives, process_batch)


def clean_order_updates(updates: DataFrame, sink: Sink) -> StreamingQuery:
    """Deduplicate order updates, clean and store the valid ones, and quarantine the rest.

    Previously seen IDs are tracked in a table. A streaming `dropDuplicates` would keep them in
    executor state indefinitely and send all duplicates of an update to a single task.
    """

    def process_batch(release: Release, batch: DataFrame) -> None:
        new_ids = append_new_rows(release, "seen_updates", batch.select("update_id"))
        new_updates = materialize(batch.distinct().join(new_ids, "update_id"))
        release.append(
            {
                ACCEPTED: accepted_updates(new_updates),
                QUARANTINE: rejected_updates(new_updates),
            }
        )

    return sink.start("clean_order_updates", updates, process_batch)


def order_status_board(updates: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert each order's latest version and maintain order counts by current status.

    An updated order is subtracted from its old status and added to its new one. A maximum cannot
    be retracted that way, so the board is fully recomputed if a status loses its newest order.
    """

    def process_batch(release: Release, batch: DataFrame) -> None:
        if STATUS_BOARD in release:
            incoming = materialize(get_latest_versions(batch))
            existing = materialize(ORDER_STATUS.read(release, keys_of=incoming))
            newer = anti_join(
                get_latest_versions(incoming.unionByName(existing)),
                existing["order_id", *VERSION_COLUMNS],
            )
            upserted = ORDER_STATUS.upsert(release, newer)
            added, removed = map(
                _count_by_status,
                (upserted, existing.join(upserted, "order_id", "semi")),
            )
            board = materialize(
                _apply_status_changes(release.read(STATUS_BOARD), added, removed)
            )
            if not board.filter(col("newest_export").isNull()).isEmpty():
                board = _count_by_status(ORDER_STATUS.read(release))
        else:
            board = _count_by_status(
                ORDER_STATUS.upsert(release, get_latest_versions(batch))
            )
        release.replace({STATUS_BOARD: board})

    versions = accepted_updates(updates).select(
        "order_id", *VERSION_COLUMNS, "order_status", "is_late"
    )
    return sink.start("order_status_board", versions, process_batch)


def _count_by_status(versions: DataFrame) -> DataFrame:
    return versions.groupBy("order_status").agg(
        count("*").alias("orders"),
        count_if("is_late").alias("late_orders"),
        F.max("exported_at").alias("newest_export"),
    )


def _apply_status_changes(
    board: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Apply per-status deltas to the board. `newest_export` is null where it needs recomputing."""
    parts = {"board": board, "entered": added, "left": removed}
    max_export = {
        part: F.max(when(col("part") == part, col("newest_export"))) for part in parts
    }
    remaining_max = nullif(max_export["board"], max_export["left"])
    candidate_max = greatest(remaining_max, max_export["entered"])
    sign = when(col("part") == "left", -1).otherwise(1)
    return (
        stack(parts, "part")
        .groupBy("order_status")
        .agg(
            *(
                F.sum(sign * col(name)).alias(name)
                for name in ("orders", "late_orders")
            ),
            when(candidate_max == F.max("newest_export"), candidate_max).alias(
                "newest_export"
            ),
        )
        .filter(col("orders") > 0)
    )


def fact_order_items(
    raw_items: DataFrame, raw_orders: DataFrame, payments: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append a fact row as soon as both an order line and its order have arrived.

    Either side can arrive arbitrarily late, so both must be retained indefinitely. They are stored
    as tables, which are far cheaper to write than stream-stream join state and let joins split a
    skewed key. New lines are joined to all orders, and new orders to lines from earlier batches.
    """

    def process_batch(release: Release, batch: DataFrame) -> None:
        previous_release = sink.warehouse.current()
        appended = release.append(
            {
                ARRIVED_LINES: clean_order_items(
                    batch.dropna(subset="line").select("line.*")
                ),
                ARRIVED_ORDERS: clean_orders(
                    batch.dropna(subset="order").select("order.*")
                ),
            },
            key="order_id",
        )
        new_lines = appended[ARRIVED_LINES]
        new_orders = appended[ARRIVED_ORDERS]
        orders, batch_payments = prune_to_batch(
            new_lines, "order_id", release.read(ARRIVED_ORDERS), payments
        )
        fact_rows = facts.fact_order_items(new_lines, orders, batch_payments)
        if ARRIVED_LINES in previous_release:
            lines, batch_payments = prune_to_batch(
                new_orders, "order_id", previous_release.read(ARRIVED_LINES), payments
            )
            fact_rows = fact_rows.unionByName(
                facts.fact_order_items(lines, new_orders, batch_payments)
            )
        release.append({FACT: fact_rows})

    combined_stream = raw_items.select(struct("*").alias("line")).unionByName(
        raw_orders.select(struct("*").alias("order")), allowMissingColumns=True
    )
    return sink.start("fact_order_items", combined_stream, process_batch)
