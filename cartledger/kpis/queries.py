"""Queries that compute the four KPIs directly from a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from cartledger.kpis import indicators
from cartledger.marketplace import Marketplace
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.schemas import PERSON_KEY


def kpi_transaction_value_qoq(
    spark: SparkSession, source: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Report revenue, order count and average order value quarter over quarter."""
    sales = Marketplace.read(spark, source).order_values()
    return indicators.compute_transaction_value_qoq(sales, calendar)


def kpi_customer_acquisition_qoq(
    spark: SparkSession, source: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Report the number of first-time customers per quarter."""
    return indicators.compute_customer_acquisition_qoq(
        Marketplace.read(spark, source).purchases, calendar
    )


def kpi_customer_retention_qoq(
    spark: SparkSession, source: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Report quarter-over-quarter customer retention."""
    return indicators.compute_customer_retention_qoq(
        Marketplace.read(spark, source).purchases, calendar
    )


def kpi_customer_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    """Report each customer's spend to date, in descending order."""
    lifetime_values = indicators.customer_lifetime_value(
        Marketplace.read(spark, source).sales
    )
    return lifetime_values.orderBy(
        desc_nulls_first("customer_lifetime_value"), PERSON_KEY
    )
