"""Entry points that read and clean each table from a source directory.

Jobs that take a `target` also write their findings there, as the table `<table>_report`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartledger.cleaning import tables
from cartledger.sources.tables import read_table


def clean_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Return order lines with parsed shipping deadlines and amounts at cent precision."""
    return tables.clean_order_items(read_table(spark, source, "raw_order_items"))


def clean_order_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Return reviews with parsed timestamps and placeholders for missing titles and messages."""
    return tables.clean_order_reviews(read_table(spark, source, "raw_order_reviews"))


def clean_category_translation(spark: SparkSession, source: str) -> DataFrame:
    """Return the exported category translations combined with the manual ones."""
    return tables.clean_translation(
        read_table(spark, source, "raw_category_name_translation")
    )


def clean_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Return sellers with the leading zeros of their zip prefixes restored."""
    return tables.clean_sellers(read_table(spark, source, "raw_sellers"))
