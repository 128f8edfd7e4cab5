"""Entry points that run each stream over all available data in a source folder.

Each stream stores its tables and checkpoint under `target`. Rerunning with the same target reads
only new files. Without a target, the stream starts from scratch in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.cleaning.tables import ROW_CLEANERS
from cartledger.functions.figures import total
from cartledger.marketplace import Marketplace
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.operators.reshape import stack
from cartledger.schemas import ORDER_TIMES
from cartledger.sources.tables import stream_table
from cartledger.sources.warehouse import Warehouse
from cartledger.streaming import feeds, figures
from cartledger.streaming.sink import Sink


def stream_clean_order_updates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean the order feed and return each version with its timestamps or rejection reason."""
    warehouse = Warehouse(spark, target)
    updates = stream_table(spark, source, "order_updates")
    feeds.clean_order_updates(updates, Sink(warehouse)).awaitTermination()
    release = warehouse.current()
    rejected = release.read(feeds.QUARANTINE).drop(*ORDER_TIMES)
    return release.read(feeds.ACCEPTED).unionByName(rejected, allowMissingColumns=True)


def stream_order_status_board(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count the orders in the feed by the status of their latest version."""
    warehouse = Warehouse(spark, target)
    updates = stream_table(spark, source, "order_updates")
    feeds.order_status_board(updates, Sink(warehouse)).awaitTermination()
    return warehouse.read(feeds.STATUS_BOARD)


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Update daily revenue, order count and average order value as order lines arrive."""
    market = Marketplace.read(spark, source)
    warehouse = Warehouse(spark, target)
    items = stream_table(spark, source, "raw_order_items")
    figures.daily_revenue(
        items, market.orders, market.payments, Sink(warehouse), calendar
    ).awaitTermination()
    return warehouse.read(figures.DAILY_REVENUE)


def stream_customer_lifetime_value(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update each customer's lifetime value as orders arrive."""
    market = Marketplace.read(spark, source)
    warehouse = Warehouse(spark, target)
    orders = stream_table(spark, source, "raw_orders")
    figures.customer_lifetime_value(
        orders, market.items, market.payments, market.customers, Sink(warehouse)
    ).awaitTermination()
    return figures.LIFETIME_VALUE.read(warehouse.current())


def stream_customer_retention(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Update quarterly active, new and retained customer counts as orders arrive."""
    market = Marketplace.read(spark, source)
    warehouse = Warehouse(spark, target)
    orders = stream_table(spark, source, "raw_orders")
    figures.customer_retention(
        orders, market.items, market.customers, Sink(warehouse), calendar
    ).awaitTermination()
    return warehouse.read(figures.QUARTERLY_CUSTOMERS)
