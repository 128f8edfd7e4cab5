"""Checks for spelling, timestamp and duplicate issues that survive cleaning and distort reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    lower,
    min_by,
    struct,
    trim,
    when,
)

from cartledger.functions.figures import METRIC_TYPE, percent
from cartledger.kpis.indicators import quarterly_value
from cartledger.model import facts
from cartledger.operators.joins import join_summary
from cartledger.operators.periods import QUARTER, quarter_of, year_quarter
from cartledger.quality.profile import value_frequencies
from cartledger.schemas import PURCHASED_AT

# SQL predicates that no cleaned order should match.
TIMELINE_DEFECTS = {
    "no_purchase_time": "order_purchase_timestamp IS NULL",
    "approved_before_purchase": "order_approved_at < order_purchase_timestamp",
    "handed_over_before_approval": "order_delivered_carrier_date < order_approved_at",
    "delivered_before_purchase": "order_delivered_customer_date < order_purchase_timestamp",
    "delivered_before_handover": "order_delivered_customer_date < order_delivered_carrier_date",
    "promised_before_purchase": "order_estimated_delivery_date < order_purchase_timestamp",
    "delivered_without_time": (
        "order_status = 'delivered' AND order_delivered_customer_date IS NULL"
    ),
    "delivery_time_in_other_status": (
        "order_status != 'delivered' AND order_delivered_customer_date IS NOT NULL"
    ),
}


def timeline_defects(orders: DataFrame) -> DataFrame:
    """Return the failing row count and an example order ID for each check in `TIMELINE_DEFECTS`."""
    checks = [
        struct(
            lit(defect).alias("defect"),
            count("*").alias("row_count"),
            count_if(expr(condition)).alias("defective_rows"),
            F.min(when(expr(condition), col("order_id"))).alias("example_order_id"),
        )
        for defect, condition in TIMELINE_DEFECTS.items()
    ]
    return orders.agg(array(*checks).alias("checks")).select(inline("checks"))


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from the most common spelling only in case or surrounding spaces."""
    spellings = value_frequencies(df, columns).withColumn(
        "folded", lower(trim("value_text"))
    )
    join_keys = ["column_name", "folded"]
    canonical = spellings.groupBy(join_keys).agg(
        min_by("value_text", struct(-col("row_count"), "value_text")).alias(
            "usual_text"
        ),
        F.max("row_count").alias("usual_rows"),
    )
    return (
        join_summary(spellings, canonical, join_keys)
        .filter(col("value_text") != col("usual_text"))
        .drop("folded")
    )


def revenue_from_repeats(
    items: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Measure how much duplicate rows overstate reported revenue in each quarter.

    The deduplicated baseline counts identical lines once and each order once per purchase quarter,
    regardless of how many first payments the order has.
    """
    eligible_orders = facts.counted(orders)
    reported = quarterly_value(facts.order_values(items, eligible_orders, payments))
    deduped = eligible_orders.groupBy("order_id", quarter_of(PURCHASED_AT)).agg(
        F.min(PURCHASED_AT).alias(PURCHASED_AT)
    )
    baseline = quarterly_value(
        facts.line_totals(items.distinct(), deduped.drop(QUARTER))
    ).select(QUARTER, col("revenue").alias("revenue_without_repeats"))
    overstatement = col("revenue") - col("revenue_without_repeats")
    return reported.join(baseline, QUARTER).select(
        year_quarter(),
        col("revenue").alias("reported_revenue"),
        "revenue_without_repeats",
        overstatement.cast(METRIC_TYPE).alias("overstated_revenue"),
        percent(overstatement, col("revenue_without_repeats")).alias("overstated_pct"),
    )
