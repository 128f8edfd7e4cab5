"""Streams that update KPIs incrementally, each from one raw stream and cleaned static tables.

Each micro-batch is processed with the batch functions, so adaptive query execution can broadcast
the batch and split skewed keys. Keys already counted are tracked in tables, so exact distinct
counts need no unbounded executor state. Each batch writes only what it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from cartledger.cleaning.tables import clean_order_items, clean_orders
from cartledger.functions.figures import ratio, total
from cartledger.kpis.activity import (
    filter_known_customers,
    select_purchase_quarters,
    compute_quarterly_activity,
)
from cartledger.model import facts
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.operators.periods import QUARTER, year_quarter
from cartledger.schemas import PERSON_KEY, PURCHASED_AT
from cartledger.session import materialize
from cartledger.sources.warehouse import Release
from cartledger.streaming.increments import (
    KeyedTable,
    add_to_totals,
    append_new_rows,
    semi_join,
    prune_to_batch,
)
from cartledger.streaming.sink import Sink

DAILY_REVENUE = "daily_revenue"
QUARTERLY_CUSTOMERS = "quarterly_customers"
LIFETIME_VALUE = KeyedTable("customer_lifetime_value", PERSON_KEY)

# State tables holding the keys that each stream has already counted.
DAILY_ORDERS = "daily_orders"
CUSTOMER_ORDERS = "customer_orders"
CUSTOMER_QUARTERS = "customer_quarters"


def daily_revenue(
    raw_items: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    sink: Sink,
    calendar: Calendar = CALENDAR,
) -> StreamingQuery:
    """Update daily line count, revenue, order count and average order value from `raw_items`."""
    orders = facts.counted(orders).filter(calendar.covers(PURCHASED_AT))

    def process_batch(release: Release, batch: DataFrame) -> None:
        batch_orders, batch_payments = prune_to_batch(
            batch, "order_id", orders, payments
        )
        sales = materialize(
            facts.order_values(
                clean_order_items(batch), batch_orders, batch_payments
            ).select(
                to_date(PURCHASED_AT).alias("full_date"),
                "order_id",
                col("lines").alias("line_count"),
                col("total_item_value").alias("revenue"),
            )
        )
        new_orders = append_new_rows(
            release, DAILY_ORDERS, sales.select("full_date", "order_id")
        )
        deltas = sales.unionByName(
            _with_unit_count(new_orders, "orders"), allowMissingColumns=True
        )
        daily_totals = add_to_totals(
            release, DAILY_REVENUE, ["full_date"], deltas.drop("order_id")
        )
        aov = ratio(col("revenue"), col("orders"))
        release.replace({DAILY_REVENUE: daily_totals.withColumn("aov", aov)})

    return sink.start("daily_revenue", raw_items, process_batch)


def customer_lifetime_value(
    raw_orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    sink: Sink,
) -> StreamingQuery:
    """Upsert the lifetime value of each customer with incoming orders in `raw_orders`."""

    def process_batch(release: Release, batch: DataFrame) -> None:
        batch_items, batch_payments = prune_to_batch(batch, "order_id", items, payments)
        [batch_customers] = prune_to_batch(batch, "customer_id", customers)
        order_values = facts.order_values(
            batch_items, clean_orders(batch), batch_payments
        )
        sales = materialize(
            facts.with_customers(order_values, batch_customers).select(
                PERSON_KEY,
                "order_id",
                col("total_item_value").alias("customer_lifetime_value"),
                to_date(PURCHASED_AT).alias("first_order_date"),
                to_date(PURCHASED_AT).alias("last_order_date"),
            )
        )
        new_orders = append_new_rows(
            release, CUSTOMER_ORDERS, sales.select(PERSON_KEY, "order_id")
        )
        combined = sales.unionByName(
            _with_unit_count(new_orders, "total_orders"), allowMissingColumns=True
        )
        if LIFETIME_VALUE.name in release:
            existing_totals = LIFETIME_VALUE.read(release, keys_of=sales)
            combined = combined.unionByName(existing_totals, allowMissingColumns=True)
        customer_totals = combined.groupBy(PERSON_KEY).agg(
            F.sum("total_orders").alias("total_orders"),
            total("customer_lifetime_value").alias("customer_lifetime_value"),
            (F.sum("total_orders") > 1).alias("is_repeat_customer"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )
        LIFETIME_VALUE.upsert(release, customer_totals)

    return sink.start(
        "customer_lifetime_value", facts.counted(raw_orders), process_batch
    )


def customer_retention(
    raw_orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sink: Sink,
    calendar: Calendar = CALENDAR,
) -> StreamingQuery:
    """Update quarterly active, new and retained customer counts from `raw_orders`.

    A late-arriving order can also change how a customer is classified in other quarters. When a
    customer gains an active quarter, their old counts are retracted and recomputed ones are added.
    """

    def count_by_quarter(history: DataFrame, sign: int) -> DataFrame:
        is_retained = col("is_retained") & calendar.covers_quarter(col(QUARTER) - 1)
        return (
            compute_quarterly_activity(history)
            .filter(calendar.covers_quarter(col(QUARTER)))
            .groupBy(year_quarter())
            .agg(
                (count("*") * sign).alias("active_customers"),
                (count_if("is_new") * sign).alias("new_customers"),
                (count_if(is_retained) * sign).alias("retained_customers"),
            )
        )

    def process_batch(release: Release, batch: DataFrame) -> None:
        [batch_items] = prune_to_batch(batch, "order_id", items)
        [batch_customers] = prune_to_batch(batch, "customer_id", customers)
        purchases = facts.purchases(clean_orders(batch), batch_items, batch_customers)
        active_quarters = materialize(
            select_purchase_quarters(filter_known_customers(purchases)).distinct()
        )
        history = (
            release.read(CUSTOMER_QUARTERS) if CUSTOMER_QUARTERS in release else None
        )
        new_quarters = append_new_rows(release, CUSTOMER_QUARTERS, active_quarters)
        if history is None:
            deltas = count_by_quarter(new_quarters, 1)
        else:
            existing = materialize(semi_join(history, new_quarters, [PERSON_KEY]))
            deltas = count_by_quarter(
                existing.unionByName(new_quarters), 1
            ).unionByName(count_by_quarter(existing, -1))
        quarterly_totals = add_to_totals(
            release, QUARTERLY_CUSTOMERS, ["year_quarter"], deltas
        )
        release.replace({QUARTERLY_CUSTOMERS: quarterly_totals})

    return sink.start("customer_retention", raw_orders, process_batch)


def _with_unit_count(df: DataFrame, column_name: str) -> DataFrame:
    return df.withColumn(column_name, lit(1).cast("bigint"))
