"""Build the star schema tables directly from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, to_date

from cartledger.functions.figures import total
from cartledger.marketplace import Marketplace
from cartledger.model import dimensions, facts
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.schemas import PURCHASED_AT


def dim_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer dimension, with a `city, state` label for maps and slicers."""
    return Marketplace.read(spark, source).customers


def dim_product(spark: SparkSession, source: str) -> DataFrame:
    """Return the product dimension, deduplicated by product and with translated categories."""
    return Marketplace.read(spark, source).products


def fact_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Return the fact table: every line with its order's status, timestamps and first payment."""
    return Marketplace.read(spark, source).fact


def sales_star(
    spark: SparkSession, source: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the `counted` order lines with the attributes that the dashboard slices by."""
    marketplace = Marketplace.read(spark, source)
    return facts.sales_star(
        marketplace.fact, marketplace.customers, marketplace.products, calendar
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "order_status",
        "full_date",
        "year_quarter",
        "is_weekend",
        "customer_unique_id",
        "customer_state",
        "customer_location",
        "product_category_name",
        "product_category_name_english",
        "price",
        "freight_value",
        "total_item_value",
    )


def sales_calendar(
    spark: SparkSession, source: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the date dimension with daily orders and revenue, including days with no sales."""
    dates = dimensions.dim_date(spark, calendar)
    daily_sales = (
        Marketplace.read(spark, source)
        .order_values()
        .groupBy(to_date(PURCHASED_AT).alias("full_date"))
        .agg(
            count_distinct("order_id").alias("orders"),
            total("total_item_value").alias("revenue"),
        )
    )
    return (
        dates.join(daily_sales, "full_date", "left")
        .select(*dates.columns, "orders", "revenue")
        .fillna({"orders": 0})
    )
