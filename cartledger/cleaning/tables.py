"""Cleaning functions for each exported table. All are lazy and trigger no Spark job.

Duplicate rows and null keys are preserved, and strings are never trimmed or case-normalised.
Cleaning fixes types and known export defects; the data quality reports surface everything else.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, min_by, nullif, when

from cartledger.functions.conversions import cast_columns
from cartledger.functions.dates import elapsed_days
from cartledger.functions.places import padded_zip
from cartledger.operators.reshape import literal_table
from cartledger.schemas import CLEAN, CORRECTED_HEADERS, FILE_ORDER, PURCHASED_AT, RAW

CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"
ZIP_PREFIX = "geolocation_zip_code_prefix"

# Default values for a null category, review title and review message.
UNKNOWN_CATEGORY = "Unknown"
DEFAULT_REVIEW_TITLE = "No title"
DEFAULT_REVIEW_MESSAGE = "No comment"

# English names for categories known to be missing from the exported translation table.
MANUAL_TRANSLATIONS = {
    "portateis_cozinha_e_preparadores_de_alimentos": "portable_kitchen_food_preparers",
    "pc_gamer": "pc_gamer",
    UNKNOWN_CATEGORY: UNKNOWN_CATEGORY,
}


def apply_schema(raw: DataFrame, table_name: str) -> DataFrame:
    """Rename and cast the declared columns to the clean schema. Other columns pass through."""
    df = raw.withColumnsRenamed(CORRECTED_HEADERS) if table_name == "products" else raw
    fields = [
        CLEAN[table_name][CORRECTED_HEADERS.get(name, name)]
        for name in RAW[table_name].names
    ]
    return cast_columns(df, fields)


def with_padded_zips(df: DataFrame) -> DataFrame:
    """Restore the leading zeros in every zip prefix column."""
    zip_columns = [name for name in df.columns if name.endswith("_zip_code_prefix")]
    return df.withColumns({name: padded_zip(name) for name in zip_columns})


def clean_customers(raw: DataFrame) -> DataFrame:
    """Apply the customers schema and zero-pad zip prefixes."""
    return with_padded_zips(apply_schema(raw, "customers"))


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Apply the sellers schema and zero-pad zip prefixes."""
    return with_padded_zips(apply_schema(raw, "sellers"))


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Parse the shipping deadline and round price and freight to the cent."""
    return apply_schema(raw, "order_items")


def clean_order_payments(raw: DataFrame) -> DataFrame:
    """Apply the payments schema, rounding values to the cent."""
    return apply_schema(raw, "order_payment")


def clean_order_reviews(
    raw: DataFrame,
    title: str = DEFAULT_REVIEW_TITLE,
    message: str = DEFAULT_REVIEW_MESSAGE,
) -> DataFrame:
    """Parse review timestamps and fill null comment fields with `title` and `message`."""
    fill_values = {"review_comment_title": title, "review_comment_message": message}
    return apply_schema(raw, "order_reviews").fillna(fill_values)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Parse order timestamps and add delivery metrics."""
    return with_delivery_metrics(apply_schema(raw, "orders"))


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add the actual and target delivery times in days, and the `is_late` flag.

    `is_late` compares the day counts rather than the timestamps, and is null until delivery.
    """
    actual_days = elapsed_days(PURCHASED_AT, "order_delivered_customer_date")
    target_days = elapsed_days(PURCHASED_AT, "order_estimated_delivery_date")
    return orders.withColumns(
        {
            "delivery_time_days": actual_days,
            "target_delivery_time_days": target_days,
            "is_late": actual_days > target_days,
        }
    )


def aggregate_geolocation(raw: DataFrame) -> DataFrame:
    """Aggregate to one row per padded zip prefix, including null, with a `repeated_rows` count.

    Addresses are deduplicated first so that duplicates do not bias the mean. City and state each
    take the first non-null value in file order. Both steps use partial aggregation before the
    shuffle, so skewed prefixes do not slow the job down.
    """
    distinct_addresses = (
        with_padded_zips(apply_schema(raw, "geolocation"))
        .groupBy(RAW["geolocation"].names)
        .agg(F.min(FILE_ORDER).alias(FILE_ORDER), count("*").alias("copies"))
    )
    return distinct_addresses.groupBy(ZIP_PREFIX).agg(
        *(avg(name).alias(name) for name in ("geolocation_lat", "geolocation_lng")),
        *(
            min_by(name, when(col(name).isNotNull(), col(FILE_ORDER))).alias(name)
            for name in ("geolocation_city", "geolocation_state")
        ),
        F.sum(col("copies") - 1).alias("repeated_rows"),
    )


def filter_known_prefixes(aggregated_df: DataFrame) -> DataFrame:
    """Drop the null prefix and `repeated_rows` from the output of `aggregate_geolocation`."""
    return aggregated_df.filter(col(ZIP_PREFIX).isNotNull()).drop("repeated_rows")


def clean_geolocation(raw: DataFrame) -> DataFrame:
    """Return the mean coordinates and first city and state for each non-null zip prefix."""
    return filter_known_prefixes(aggregate_geolocation(raw))


def clean_translation(
    raw: DataFrame, extra: Mapping[str, str] = MANUAL_TRANSLATIONS
) -> DataFrame:
    """Append the `extra` translations to the translation table without deduplicating."""
    extra_df = _build_translation_table(raw.sparkSession, extra)
    return (
        apply_schema(raw, "category_name_translation")
        .select(extra_df.columns)
        .unionByName(extra_df)
    )


def normalise_products(raw: DataFrame) -> DataFrame:
    """Apply the products schema, correcting column names, and fill null categories."""
    return apply_schema(raw, "products").fillna({CATEGORY: UNKNOWN_CATEGORY})


def clean_products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Normalise products and left join English category names from the clean `translation`.

    A duplicate join key would duplicate product rows; `checks.checked_products` guards against it.
    """
    products = normalise_products(raw)
    return products.join(translation, CATEGORY, "left").select(
        *products.columns, ENGLISH_CATEGORY
    )


def to_raw_format(stored_df: DataFrame, table_name: str) -> DataFrame:
    """Convert a stored clean table to cleaner input, so that cleaning it reproduces the table.

    Default values are reset to null because some reports need to identify missing data.
    """
    fill_values = {
        "products": {CATEGORY: UNKNOWN_CATEGORY},
        "order_reviews": {
            "review_comment_title": DEFAULT_REVIEW_TITLE,
            "review_comment_message": DEFAULT_REVIEW_MESSAGE,
        },
    }
    clean_df = stored_df.select(CLEAN[table_name].names)
    if table_name == "geolocation":
        return clean_df.withColumn(FILE_ORDER, lit(0))
    if table_name == "category_name_translation":
        return clean_df.exceptAll(
            _build_translation_table(clean_df.sparkSession, MANUAL_TRANSLATIONS)
        )
    return clean_df.withColumns(
        {
            name: nullif(name, lit(value))
            for name, value in fill_values.get(table_name, {}).items()
        }
    )


def _build_translation_table(
    spark: SparkSession, translations: Mapping[str, str]
) -> DataFrame:
    return literal_table(spark, [CATEGORY, ENGLISH_CATEGORY], translations.items())


# Row-level cleaners, which can be applied to an export incrementally.
ROW_CLEANERS = {
    "customers": clean_customers,
    "order_items": clean_order_items,
    "order_payment": clean_order_payments,
    "order_reviews": clean_order_reviews,
    "orders": clean_orders,
    "sellers": clean_sellers,
}
