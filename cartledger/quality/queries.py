"""Profiling and data quality reports for the raw source tables. All checks are non-blocking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartledger.cleaning import tables
from cartledger.cleaning.tables import CATEGORY, ZIP_PREFIX
from cartledger.functions.conversions import nan_to_null
from cartledger.marketplace import Marketplace
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.model.facts import first_payments, with_calendar
from cartledger.operators.reshape import to_long_form, stack, union_all
from cartledger.quality import consistency, keys, sketches
from cartledger.schemas import FILE_ORDER, PERSON_KEY
from cartledger.sources.tables import read_raw_as_stored, read_table
from cartledger.sources.warehouse import Warehouse

# The primary key that the model assumes for each table.
ASSUMED_KEYS = {
    "customers": ["customer_id"],
    "geolocation": [ZIP_PREFIX],
    "order_items": ["order_id", "order_item_id"],
    "order_payment": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
    "orders": ["order_id"],
    "products": ["product_id"],
    "category_name_translation": [CATEGORY],
    "sellers": ["seller_id"],
}

# Each entry is (table, column, referenced table, referenced column).
FOREIGN_KEYS = (
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payment", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("orders", "order_id", "order_items", "order_id"),
    ("orders", "order_id", "order_payment", "order_id"),
    ("customers", "customer_zip_code_prefix", "geolocation", ZIP_PREFIX),
    ("sellers", "seller_zip_code_prefix", "geolocation", ZIP_PREFIX),
)


def products_missing_category(spark: SparkSession, source: str) -> DataFrame:
    """Return raw products with a null category, for review before cleaning fills it in."""
    return read_table(spark, source, "raw_products").filter(col(CATEGORY).isNull())


def key_uniqueness_checks(spark: SparkSession, source: str) -> DataFrame:
    """Check that the assumed primary key of each raw table is unique."""
    market = Marketplace.read(spark, source)
    checks = {
        f"raw_{name}": keys.key_uniqueness(
            tables.with_padded_zips(market.raw(name)), key_cols
        )
        for name, key_cols in ASSUMED_KEYS.items()
    }
    return stack(checks, "table_name")


def join_row_count_checks(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows that each join in the model drops or duplicates."""
    market = Marketplace.read(spark, source)
    items = market.raw("order_items")
    orders = market.raw("orders")
    products = tables.normalise_products(market.raw("products"))
    translation = tables.clean_translation(market.raw("category_name_translation"))
    payments = first_payments(market.raw("order_payment"))
    joins = {
        "items_orders": (items, orders, "order_id", "inner"),
        "items_first_payment": (items, payments, "order_id", "left"),
        "orders_customers": (orders, market.raw("customers"), "customer_id", "inner"),
        "products_translation": (products, translation, CATEGORY, "left"),
    }
    return stack(
        {name: keys.join_row_counts(*join) for name, join in joins.items()}, "join_name"
    )


def orphan_key_report(spark: SparkSession, source: str) -> DataFrame:
    """Count orphan rows for each foreign key relationship between the raw tables."""
    market = Marketplace.read(spark, source)

    def read_keys(table: str, column: str) -> DataFrame:
        return tables.with_padded_zips(market.raw(table)).select(column)

    return union_all(
        keys.count_orphan_keys(
            read_keys(table, column), read_keys(ref_table, ref_column)
        ).select(
            lit(f"raw_{table}").alias("from_table"),
            lit(f"raw_{ref_table}").alias("to_table"),
            "*",
        )
        for table, column, ref_table, ref_column in FOREIGN_KEYS
    )


def order_timeline_checks(spark: SparkSession, source: str) -> DataFrame:
    """Count orders whose timestamps are inconsistent with each other or with the order status."""
    return consistency.timeline_defects(Marketplace.read(spark, source).orders)


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find spelling variants, such as `Canceled`, that reports treat as distinct values."""
    columns_by_table = {
        "raw_orders": ("order_status",),
        "raw_order_payment": ("payment_type",),
        "raw_customers": ("customer_city", "customer_state"),
        "raw_sellers": ("seller_city", "seller_state"),
        "raw_products": (CATEGORY,),
    }
    return union_all(
        consistency.spelling_variants(read_table(spark, source, table), columns)
        for table, columns in columns_by_table.items()
    )


def revenue_from_repeated_rows(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much duplicate lines, orders and first payments overstate quarterly revenue."""
    market = Marketplace.read(spark, source)
    return consistency.revenue_from_repeats(
        market.items, market.orders, market.payments
    )


def approx_column_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of monetary and coordinate columns, for when exact ones are too costly."""
    columns_by_table = {
        "raw_order_items": ("price", "freight_value"),
        "raw_order_payment": ("payment_value",),
        "raw_geolocation": ("geolocation_lat", "geolocation_lng"),
    }
    numeric_dfs = (
        read_table(spark, source, table).select(
            [nan_to_null(name).alias(name) for name in columns]
        )
        for table, columns in columns_by_table.items()
    )
    return union_all(
        sketches.approximate_quantiles(df, (1, 25, 50, 75, 99)) for df in numeric_dfs
    )


def approx_frequent_values(spark: SparkSession, source: str) -> DataFrame:
    """Find sellers, products, customers and zip prefixes in at least 0.5% of their table's rows."""
    columns_by_table = {
        "raw_order_items": ("seller_id", "product_id"),
        "raw_customers": (PERSON_KEY,),
        "raw_geolocation": (ZIP_PREFIX,),
    }
    long_df = union_all(
        to_long_form(
            tables.with_padded_zips(read_table(spark, source, table)),
            {name: col(name) for name in columns},
        )
        for table, columns in columns_by_table.items()
    )
    return sketches.frequent_values(long_df, share=0.005)


def approx_distinct_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Write HLL sketches and estimate distinct customers and orders, cubed by quarter and state."""
    group_cols = ["year_quarter", "customer_state"]
    purchases = with_calendar(Marketplace.read(spark, source).purchases, calendar)
    sketch_cols = {"approx_customers": PERSON_KEY, "approx_orders": "order_id"}
    warehouse = Warehouse(spark, target)
    with warehouse.release() as release:
        release.replace(
            {
                "customer_sketches": sketches.distinct_sketches(
                    purchases, group_cols, sketch_cols
                )
            }
        )
    return sketches.roll_up_sketches(warehouse.read("customer_sketches"), group_cols)
