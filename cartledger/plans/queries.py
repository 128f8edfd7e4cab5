"""Jobs that read from a source directory and write tables to a `target` directory.

If no target is given, a job writes to a new directory under the cluster's shared directory. Each
job returns a report computed from the tables it wrote.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartledger.cleaning.tables import ROW_CLEANERS
from cartledger.marketplace import Marketplace
from cartledger.model import views
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.plans import corrections, reconciliation
from cartledger.schemas import CLEAN
from cartledger.sources.tables import read_raw_as_stored, read_table
from cartledger.sources.warehouse import Warehouse


def publish_model_views(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    namespace: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Write the model's four cleaned base tables and create its seven SQL views over them."""
    read_raw = Marketplace.read(spark, source).raw
    table_names = ("customers", "orders", "order_items", "order_payment")
    with Warehouse.for_sql(spark, target, namespace).release() as release:
        release.replace(
            {name: ROW_CLEANERS[name](read_raw(name)) for name in table_names}
        )
    views.publish_views(spark, release.namespace, calendar)
    return views.view_audit(spark, release.namespace)


def reconcile_reported_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Reconcile exported order lines with dashboard revenue and write the dropped lines."""
    market = Marketplace.read(spark, source)
    warehouse = Warehouse(spark, target)
    return reconciliation.reconcile_revenue(market, warehouse, calendar)


def upsert_order_updates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the change feed into the `orders` table, running an initial load if needed."""
    warehouse = Warehouse(spark, target)
    if "orders" not in warehouse.current():
        with warehouse.release() as release:
            release.replace({"orders": Marketplace.read(spark, source).orders})
    corrections.upsert_orders(read_table(spark, source, "order_updates"), warehouse)
    orders = corrections.with_version_columns(warehouse.read("orders"))
    return orders.select(*CLEAN["orders"].names, "update_id")


def restate_quarterly_value(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Apply the change feed to the fact table and quarterly totals, and return the changes."""
    market = Marketplace.read(spark, source)
    warehouse = Warehouse(spark, target)
    if corrections.QUARTERLY_VALUE not in warehouse.current():
        corrections.store_quarterly_value(market.fact, warehouse, calendar)
    updates = read_table(spark, source, "order_updates")
    return corrections.restate(
        updates, market.items, market.payments, warehouse, calendar
    )
