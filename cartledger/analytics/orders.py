"""Order analytics over lines, payments and reviews, each aggregated before it is joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)

from cartledger.functions.figures import METRIC_TYPE, percent, ratio, total
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.model.facts import counted, line_value
from cartledger.operators.joins import join_summary
from cartledger.operators.periods import QUARTER, quarter_of, year_quarter
from cartledger.schemas import PURCHASED_AT


def build_order_summary(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Enrich each order row with its line, payment and review aggregates."""
    summary = orders.select("order_id", "order_status", PURCHASED_AT)
    for totals in (
        _aggregate_order_items(items),
        _aggregate_payments(payments),
        _aggregate_reviews(reviews),
    ):
        summary = join_summary(summary, totals, "order_id", "left")
    count_columns = ["item_rows", "sellers", "payment_rows", "review_rows"]
    return summary.drop("first_payment_total").fillna(0, count_columns)


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile payment totals against line totals for every order ID in either input."""
    difference = (col("paid_total") - col("item_total")).cast(METRIC_TYPE)
    outcome = (
        when(difference == 0, "matched")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise("incomplete")
    )
    return (
        _aggregate_order_items(items)
        .join(_aggregate_payments(payments), "order_id", "full")
        .select(
            "order_id",
            "item_total",
            "paid_total",
            "first_payment_total",
            coalesce("payment_rows", lit(0)).alias("payment_rows"),
            difference.alias("difference"),
            outcome.alias("outcome"),
        )
    )


def compute_payment_mix(
    payments: DataFrame, orders: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute value, share and instalments by quarter and payment type for `counted` orders."""
    order_payments = payments.groupBy("order_id", "payment_type").agg(
        count("*").alias("payments"),
        F.sum("payment_value").alias("paid_value"),
        F.sum("payment_installments").alias("installments"),
        count("payment_installments").alias("plans"),
    )
    payment_mix = (
        counted(orders)
        .filter(calendar.covers(PURCHASED_AT))
        .join(order_payments, "order_id")
        .groupBy(quarter_of(PURCHASED_AT), "payment_type")
        .agg(
            F.sum("payments").alias("payments"),
            count_distinct("order_id").alias("orders"),
            total("paid_value").alias("paid_value"),
            ratio(F.sum("installments"), F.sum("plans")).alias("average_installments"),
        )
    )
    quarter_total = F.sum("paid_value").over(Window.partitionBy(QUARTER))
    return payment_mix.select(
        year_quarter(),
        "payment_type",
        "payments",
        "orders",
        "paid_value",
        percent(col("paid_value"), quarter_total).alias("share_pct"),
        "average_installments",
    )


def _aggregate_order_items(items: DataFrame) -> DataFrame:
    return _group_by_order(items).agg(
        count("*").alias("item_rows"),
        count_distinct("seller_id").alias("sellers"),
        total(line_value()).alias("item_total"),
    )


def _aggregate_payments(payments: DataFrame) -> DataFrame:
    first_payment_value = when(col("payment_sequential") == 1, col("payment_value"))
    return _group_by_order(payments).agg(
        count("*").alias("payment_rows"),
        total("payment_value").alias("paid_total"),
        total(first_payment_value).alias("first_payment_total"),
    )


def _aggregate_reviews(reviews: DataFrame) -> DataFrame:
    score = col("review_score")
    # Take the latest review by answer timestamp (nulls sort earliest); break ties by lowest score.
    sort_key = struct("review_answer_timestamp", -score.cast("bigint"))
    precedence = when(score.isNotNull(), sort_key)
    return _group_by_order(reviews).agg(
        count("*").alias("review_rows"),
        max_by(score, precedence).alias("latest_review_score"),
    )


def _group_by_order(df: DataFrame) -> GroupedData:
    return df.filter(col("order_id").isNotNull()).groupBy("order_id")
