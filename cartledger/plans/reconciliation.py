"""Reconcile exported order lines with dashboard revenue, to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from cartledger.functions.figures import METRIC_TYPE, sum_or_zero
from cartledger.marketplace import Marketplace
from cartledger.model import facts
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.operators.joins import join_summary, left_join_details
from cartledger.schemas import PURCHASED_AT
from cartledger.session import materialize
from cartledger.sources.warehouse import Warehouse

STAGES = ("exported", "with_order", "fact", "counted", "in_calendar", "with_customer")
DROPPED_LINES = "dropped_lines"

_LINE_IDS = ("order_id", "order_item_id", "product_id", "seller_id")
_STEP_BY_STAGE = {stage: step for step, stage in enumerate(STAGES, start=1)}


def reconcile_revenue(
    market: Marketplace, warehouse: Warehouse, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Write `dropped_lines` and return each stage's line count and total, lost and added revenue.

    Fan-out from the payment and customer joins is computed from counts, without expanding rows.
    """
    lines = materialize(
        market.items.select(*_LINE_IDS, facts.line_value().alias("worth"))
    )
    traced = materialize(_trace_lines(lines, market, calendar))
    dropped = traced.dropna(subset="dropped_at").select(
        *_LINE_IDS,
        "customer_id",
        coalesce("worth", lit(0)).cast(METRIC_TYPE).alias("worth"),
        element_at(lit(list(STAGES)), col("dropped_at")).alias("stage"),
        explode(sequence(lit(1), "payments")).alias("copy"),
    )
    with warehouse.release() as release:
        release.replace({DROPPED_LINES: dropped})

    exported = lines.withColumn("dropped_at", lit(None).cast("int"))
    stages = _summarize_stages(exported, {"exported": lit(1)}).unionByName(
        _summarize_stages(
            traced,
            {
                "with_order": lit(1),
                **dict.fromkeys(["fact", "counted", "in_calendar"], col("payments")),
                "with_customer": col("payments") * col("buyers"),
            },
            lost_copies=col("payments"),
        )
    )
    revenue_change = col("revenue") - lag("revenue").over(Window.orderBy("step"))
    revenue_added = coalesce(revenue_change + col("revenue_lost"), lit(0))
    return stages.withColumn("revenue_added", revenue_added.cast(METRIC_TYPE)).orderBy(
        "step"
    )


def _trace_lines(
    lines: DataFrame, market: Marketplace, calendar: Calendar
) -> DataFrame:
    """Join lines to orders, adding downstream fan-out counts and the step that drops each row."""
    orders = market.orders.select(
        "order_id",
        "customer_id",
        facts.is_counted().alias("is_counted"),
        calendar.covers(PURCHASED_AT).eqNullSafe(True).alias("in_calendar"),
    )
    payments = facts.first_payments(market.payments).groupBy("order_id")
    customer_counts = market.customers.groupBy("customer_id").agg(
        count("*").alias("buyers")
    )
    joined = left_join_details(lines, materialize(orders), "order_id")
    joined = join_summary(
        joined, payments.agg(count("*").alias("payments")), "order_id", "left"
    )
    has_order = isnotnull("is_counted")
    dropped_at = (
        when(~has_order, _STEP_BY_STAGE["with_order"])
        .when(~col("is_counted"), _STEP_BY_STAGE["counted"])
        .when(~col("in_calendar"), _STEP_BY_STAGE["in_calendar"])
        .when(isnull("buyers"), _STEP_BY_STAGE["with_customer"])
    )
    payment_fanout = coalesce(when(has_order, col("payments")), lit(1))
    return join_summary(joined, customer_counts, "customer_id", "left").withColumns(
        {"dropped_at": dropped_at, "payments": payment_fanout}
    )


def _summarize_stages(
    df: DataFrame, fanout_by_stage: dict[str, Column], lost_copies: Column | int = 1
) -> DataFrame:
    """Return one summary row per stage, weighting retained rows by that stage's fan-out."""
    line_value, summaries = col("worth"), []
    for stage, fanout in fanout_by_stage.items():
        step = _STEP_BY_STAGE[stage]
        retained_count = when(coalesce(col("dropped_at") > step, lit(True)), fanout)
        revenue_lost = when(col("dropped_at") == step, line_value * lost_copies)
        summaries.append(
            struct(
                lit(step).alias("step"),
                lit(stage).alias("stage"),
                sum_or_zero(retained_count).alias("line_count"),
                sum_or_zero(when(line_value.isNull(), retained_count)).alias(
                    "unvalued_lines"
                ),
                sum_or_zero(line_value * retained_count)
                .cast(METRIC_TYPE)
                .alias("revenue"),
                sum_or_zero(revenue_lost).cast(METRIC_TYPE).alias("revenue_lost"),
            )
        )
    return df.agg(array(*summaries).alias("stages")).select(inline("stages"))
