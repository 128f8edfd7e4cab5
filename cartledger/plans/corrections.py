"""Upsert order updates into stored tables, rewriting only the affected quarter partitions.

Each updated row records its source version and is only replaced by a newer one. Upserts are
therefore idempotent and independent of arrival order and batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
)

from cartledger.cleaning.feed import (
    VERSION_COLUMNS,
    accepted_updates,
    get_latest_versions,
    rejected_updates,
)
from cartledger.functions.figures import METRIC_TYPE
from cartledger.kpis.indicators import quarterly_value
from cartledger.model import facts
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.operators.joins import join_summary
from cartledger.operators.periods import year_quarter
from cartledger.plans.star import FACT
from cartledger.schemas import SOURCES
from cartledger.session import materialize
from cartledger.sources.warehouse import Release, Warehouse, purchase_quarter

REJECTED = "rejected_updates"
QUARTERLY_VALUE = "quarterly_value"


def with_version_columns(df: DataFrame) -> DataFrame:
    """Add missing version columns as nulls, so rows from a full load sort before any update."""
    schema = SOURCES["order_updates"]
    missing_cols = [name for name in VERSION_COLUMNS if name not in df.columns]
    return df.withColumns(
        {name: lit(None).cast(schema[name].dataType) for name in missing_cols}
    )


def upsert_orders(updates: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a batch of updates into the `orders` table and quarantine invalid rows."""
    with warehouse.release() as release:
        _merge(release, "orders", get_latest_versions(accepted_updates(updates)))
        rejected = rejected_updates(updates).distinct()
        if REJECTED in release:
            rejected = rejected.join(release.read(REJECTED), "update_id", "left_anti")
        release.append({REJECTED: rejected})


def store_quarterly_value(
    fact: DataFrame, warehouse: Warehouse, calendar: Calendar = CALENDAR
) -> None:
    """Write the fact table and its quarterly revenue and order counts for `restate` to maintain."""
    with warehouse.release() as release:
        stored_fact = release.replace({FACT: fact})[FACT]
        release.replace({QUARTERLY_VALUE: _aggregate_by_quarter(stored_fact, calendar)})


def restate(
    updates: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    warehouse: Warehouse,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Apply a batch of updates to the fact table and quarterly totals, and return the changes."""
    latest = materialize(get_latest_versions(accepted_updates(updates)))
    matched_payments = payments.join(latest, "order_id", "left_semi")
    fact_updates = facts.fact_order_items(
        items, latest, matched_payments, extra=VERSION_COLUMNS
    )
    with warehouse.release() as release:
        if release.tables[FACT].changed_in > release.tables[QUARTERLY_VALUE].changed_in:
            # The totals are stale: another job replaced the fact table after they were computed.
            release.replace(
                {QUARTERLY_VALUE: _aggregate_by_quarter(release.read(FACT), calendar)}
            )
        previous_totals = release.read(QUARTERLY_VALUE)
        affected_quarters = _merge(release, FACT, fact_updates)
        if affected_quarters:
            unchanged = previous_totals.filter(
                ~col("year_quarter").isin(affected_quarters)
            )
            recomputed = _aggregate_by_quarter(
                release.read(FACT, affected_quarters), calendar
            )
            release.replace({QUARTERLY_VALUE: unchanged.unionByName(recomputed)})
    return _diff_quarterly_totals(previous_totals, release.read(QUARTERLY_VALUE))


def _merge(release: Release, table: str, incoming: DataFrame) -> list[str]:
    """Upsert `incoming` by order, replacing existing rows only if the incoming version is newer.

    Returns the affected quarters, including both the old and new partitions of orders that move.
    """
    updates = materialize(incoming)
    newer = materialize(
        _filter_newer_versions(updates, with_version_columns(release.read(table)))
    )
    quarters = array_append(coalesce("stored_in", array()), purchase_quarter())
    affected = [row[0] for row in newer.select(explode(quarters)).distinct().collect()]
    if affected:
        existing = with_version_columns(release.read(table, affected))
        unchanged = join_summary(
            existing, newer.select("order_id").distinct(), "order_id", "left_anti"
        )
        release.replace_quarters(
            table, unchanged.unionByName(newer.drop("stored_in")), affected
        )
    return affected


def _filter_newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep new orders and newer versions, adding each order's current quarters as `stored_in`."""
    version = struct(*VERSION_COLUMNS)
    current_versions = (
        join_summary(
            existing, incoming.select("order_id").distinct(), "order_id", "left_semi"
        )
        .groupBy("order_id")
        .agg(
            F.max(version).alias("held"),
            collect_set(purchase_quarter()).alias("stored_in"),
        )
    )
    is_newer = col("held").isNull() | (version > col("held"))
    return (
        join_summary(incoming, current_versions, "order_id", "left")
        .filter(is_newer)
        .drop("held")
    )


def _aggregate_by_quarter(fact: DataFrame, calendar: Calendar) -> DataFrame:
    totals = quarterly_value(facts.counted(fact), calendar)
    return totals.select(year_quarter(), "revenue", "orders")


def _diff_quarterly_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    joined = before.alias("before").join(after.alias("after"), "year_quarter", "full")
    revenue = {
        side: coalesce(f"{side}.revenue", lit(0)) for side in ("before", "after")
    }
    return joined.select(
        "year_quarter",
        *(
            amount.cast(METRIC_TYPE).alias(f"value_{side}")
            for side, amount in revenue.items()
        ),
        (revenue["after"] - revenue["before"]).cast(METRIC_TYPE).alias("value_change"),
        *(
            coalesce(f"{side}.orders", lit(0)).alias(f"orders_{side}")
            for side in revenue
        ),
    )
