"""Validation and deduplication of the order update feed.

Invalid rows are quarantined without failing the job. Supports batch and streaming DataFrames.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from cartledger.cleaning.tables import with_delivery_metrics
from cartledger.functions.conversions import is_malformed_timestamp, try_parse_timestamp
from cartledger.schemas import ORDER_TIMES

# Sort key for the versions of an order; the highest value is the latest version.
VERSION_COLUMNS = ("exported_at", "update_id")


def reject_reason() -> Column:
    """Return the rejection reason for a feed row, or null if the row is valid."""
    has_malformed_timestamp = reduce(
        or_, (is_malformed_timestamp(name) for name in ORDER_TIMES)
    )
    reason = when(col("order_id").isNull(), "missing_order_id")
    return reason.when(has_malformed_timestamp, "malformed_time")


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the invalid rows with their original values and a `reject_reason` column."""
    return updates.withColumn("reject_reason", reject_reason()).dropna(
        subset="reject_reason"
    )


def accepted_updates(updates: DataFrame) -> DataFrame:
    """Return the valid rows as cleaned orders, including their version columns."""
    # Lenient parsing is sufficient here, and cannot fail if Spark pushes down a later filter.
    timestamps = {name: try_parse_timestamp(name) for name in ORDER_TIMES}
    return with_delivery_metrics(
        updates.filter(reject_reason().isNull()).withColumns(timestamps)
    )


def get_latest_versions(valid_updates: DataFrame) -> DataFrame:
    """Return the entire latest row for each order from `accepted_updates` or a projection of it."""
    non_key_columns = [name for name in valid_updates.columns if name != "order_id"]
    latest = max_by(struct(*non_key_columns), struct(*VERSION_COLUMNS)).alias("latest")
    return valid_updates.groupBy("order_id").agg(latest).select("order_id", "latest.*")
