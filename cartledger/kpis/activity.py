"""Quarterly customer activity, used for acquisition, retention and cohort analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, array_min, col, collect_set, explode

from cartledger.operators.periods import QUARTER, quarter_of
from cartledger.schemas import PERSON_KEY, PURCHASED_AT


def filter_known_customers(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null `PERSON_KEY`."""
    return df.filter(col(PERSON_KEY).isNotNull())


def select_purchase_quarters(purchases: DataFrame) -> DataFrame:
    """Select the customer and quarter of each purchase."""
    return purchases.select(PERSON_KEY, quarter_of(PURCHASED_AT))


def compute_quarterly_activity(customer_quarters: DataFrame) -> DataFrame:
    """Return one row per customer and active quarter, with the cohort and retention flags.

    `cohort` is the customer's first quarter, flagged by `is_new`. `is_retained` flags a purchase
    in the previous quarter and `returns` a purchase in the next. Each customer's set of quarters
    is bounded by the calendar regardless of order volume, so one shuffle replaces a self-join.
    """
    customers = customer_quarters.groupBy(PERSON_KEY).agg(
        collect_set(QUARTER).alias("quarters")
    )
    return explode_quarterly_activity(customers)


def explode_quarterly_activity(customers: DataFrame) -> DataFrame:
    """Explode pre-aggregated `quarters` into the rows described in `compute_quarterly_activity`."""
    quarter = col(QUARTER)
    return customers.withColumn(QUARTER, explode("quarters")).select(
        PERSON_KEY,
        QUARTER,
        array_min("quarters").alias("cohort"),
        (array_min("quarters") == quarter).alias("is_new"),
        array_contains("quarters", quarter - 1).alias("is_retained"),
        array_contains("quarters", quarter + 1).alias("returns"),
    )
