"""Fulfilment analytics: delivery performance and its effect on review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    row_number,
    to_date,
    when,
)

from cartledger.functions.dates import elapsed_seconds
from cartledger.functions.figures import percent, ratio, sum_or_zero, total
from cartledger.model.facts import counted, with_customers
from cartledger.operators.joins import join_summary
from cartledger.operators.periods import (
    QUARTER,
    fill_gaps,
    over_series,
    quarter_of,
    to_date_total,
    year_quarter,
)
from cartledger.operators.reshape import to_long_form
from cartledger.schemas import PURCHASED_AT
from cartledger.session import materialize

# Scores at or below this threshold indicate a dissatisfied customer.
LOW_SCORE_THRESHOLD = 2

# Start and end timestamp columns for each fulfilment stage.
STAGES = {
    "approval": (PURCHASED_AT, "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def compute_delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the late rate and delivery days of delivered orders by purchase quarter and state.

    The exact median and 90th percentile come from a histogram of whole days.
    """
    group_keys = [QUARTER, "customer_state"]
    days = col("delivery_time_days")
    delivery_count = F.sum("deliveries")
    histogram = (
        with_customers(orders.filter(col("is_late").isNotNull()), customers)
        .groupBy(quarter_of(PURCHASED_AT), "customer_state", days)
        .agg(
            count("*").alias("deliveries"),
            count_if("is_late").alias("late"),
            F.sum("target_delivery_time_days").alias("target_days"),
        )
        .withColumn(
            "no_slower",
            delivery_count.over(Window.partitionBy(group_keys).orderBy(days)),
        )
        .withColumn("in_group", delivery_count.over(Window.partitionBy(group_keys)))
    )

    def percentile(pct: int) -> Column:
        return F.min(when(col("no_slower") * 100 >= col("in_group") * pct, days))

    return histogram.groupBy(year_quarter(), "customer_state").agg(
        delivery_count.alias("deliveries"),
        F.sum("late").alias("late_deliveries"),
        percent(F.sum("late"), delivery_count).alias("late_pct"),
        ratio(F.sum(days * col("deliveries")), delivery_count).alias(
            "average_delivery_days"
        ),
        ratio(F.sum("target_days"), delivery_count).alias("average_target_days"),
        percentile(50).alias("median_delivery_days"),
        percentile(90).alias("p90_delivery_days"),
    )


def compute_stage_durations(orders: DataFrame) -> DataFrame:
    """Compute average hours per stage by purchase quarter, for late and on-time deliveries.

    Orders with missing timestamps are excluded so that the stages sum to the total delivery time.
    """
    stage_seconds = {
        name: elapsed_seconds(*map(col, bounds)) for name, bounds in STAGES.items()
    }
    return (
        orders.withColumns(stage_seconds)
        .dropna(subset=["is_late", *STAGES])
        .withColumn(QUARTER, quarter_of(PURCHASED_AT))
        .groupBy(year_quarter(), "is_late")
        .agg(
            count("*").alias("deliveries"),
            *(
                ratio(F.sum(name), count("*") * 3600).alias(f"{name}_hours")
                for name in STAGES
            ),
        )
    )


def compute_open_order_backlog(orders: DataFrame) -> DataFrame:
    """Compute daily placed, delivered, open and overdue totals for `counted` orders.

    Each order emits an event when it enters or leaves a state. The backlog is a running sum of
    these events, which avoids exploding each order into one row per day.
    """
    placed_date = to_date(PURCHASED_AT)
    delivered_date = to_date("order_delivered_customer_date")
    estimated_date = to_date("order_estimated_delivery_date")
    overdue_date = when(
        estimated_date.isNotNull(), greatest(placed_date, estimated_date + 1)
    )

    def null_if_delivered_by(event_date: Column) -> Column:
        return when(delivered_date.isNull() | (delivered_date > event_date), event_date)

    event_dates = {
        "placed_orders": placed_date,
        "delivered_orders": delivered_date,
        "opened": null_if_delivered_by(placed_date),
        "closed": when(delivered_date > placed_date, delivered_date),
        "became_overdue": null_if_delivered_by(overdue_date),
        "closed_overdue": when(delivered_date > overdue_date, delivered_date),
    }
    daily_counts = (
        to_long_form(counted(orders).filter(placed_date.isNotNull()), event_dates)
        .groupBy(col("value").alias("full_date"))
        .agg(
            *(
                count_if(col("column_name") == event).alias(event)
                for event in event_dates
            )
        )
    )
    order_date = when(col("placed_orders") > 0, col("full_date"))
    return (
        fill_gaps(daily_counts, "full_date", over_series(F.max(order_date)))
        .withColumn("placed_so_far", to_date_total("placed_orders", "full_date"))
        .filter(col("placed_so_far") > 0)
        .select(
            "full_date",
            "placed_orders",
            "delivered_orders",
            _running_balance("opened", "closed").alias("open_orders"),
            _running_balance("became_overdue", "closed_overdue").alias(
                "overdue_orders"
            ),
        )
    )


def _running_balance(entered: str, left: str) -> Column:
    return to_date_total(col(entered) - col(left), "full_date")


def compute_review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate review scores by delivery delay in days; a negative delay means early delivery."""
    delay_days = col("delivery_time_days") - col("target_delivery_time_days")
    return (
        join_summary(orders, _aggregate_scores_by_order(reviews), "order_id")
        .groupBy(delay_days.alias("days_over"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("reviews", "low_reviews", "commented_reviews")
            ),
            ratio(F.sum("score_total"), F.sum("reviews")).alias("average_score"),
        )
    )


def seller_scorecard(
    sales: DataFrame,
    reviews: DataFrame,
    sellers: DataFrame,
    is_hot_key: Column | None = None,
) -> DataFrame:
    """Compute each seller's revenue, orders, products, missed shipping deadlines and review score.

    `sales` is `order_values` by seller and product. While it is still partitioned by order,
    order-level metrics are assigned to one row per seller and order. This counts each review once
    however many lines it covers, and avoids shuffling order IDs again. Orders matching
    `is_hot_key` are pre-aggregated to one row per seller and product, so that their duplicate rows
    do not all end up in one task.
    """
    is_late_handover = col("order_delivered_carrier_date") > col("shipping_limit_date")
    seller_sales = sales.filter(col("seller_id").isNotNull()).withColumn(
        "late", is_late_handover
    )
    if is_hot_key is not None:
        hot_key_sales = (
            seller_sales.filter(is_hot_key)
            .groupBy("order_id", "seller_id", "product_id")
            .agg(
                total("total_item_value").alias("total_item_value"),
                F.max("late").alias("late"),
            )
        )
        seller_sales = (
            seller_sales.filter(~is_hot_key)
            .select(hot_key_sales.columns)
            .unionByName(hot_key_sales)
        )
    late_first_window = Window.partitionBy("order_id", "seller_id").orderBy(
        desc("late")
    )
    has_order_id = col("order_id").isNotNull()
    order_metrics = ("late", "reviews", "score_total")
    # Materialize under the job's config, which splits skewed orders even though a window follows.
    flagged_sales = materialize(
        join_summary(
            seller_sales, _aggregate_scores_by_order(reviews), "order_id", "left"
        )
        .withColumn(
            "is_order", has_order_id & (row_number().over(late_first_window) == 1)
        )
        .select(
            "seller_id",
            "product_id",
            "is_order",
            when(has_order_id, col("total_item_value")).alias("revenue"),
            *(when(col("is_order"), col(name)).alias(name) for name in order_metrics),
        )
    )
    scorecard = flagged_sales.groupBy("seller_id").agg(
        total("revenue").alias("revenue"),
        count_if("is_order").alias("orders"),
        count_distinct("product_id").alias("products"),
        count_if("late").alias("late_handover_orders"),
        sum_or_zero("reviews").alias("reviews"),
        ratio(F.sum("score_total"), F.sum("reviews")).alias("average_score"),
    )
    seller_states = sellers.groupBy("seller_id").agg(
        F.min("seller_state").alias("seller_state")
    )
    return scorecard.join(seller_states, "seller_id", "left").select(
        "seller_id", "seller_state", *scorecard.columns[1:]
    )


def _aggregate_scores_by_order(reviews: DataFrame) -> DataFrame:
    score = col("review_score")
    return (
        reviews.filter(score.isNotNull())
        .groupBy("order_id")
        .agg(
            count("*").alias("reviews"),
            F.sum(score).alias("score_total"),
            count_if(score <= LOW_SCORE_THRESHOLD).alias("low_reviews"),
            count("review_comment_message").alias("commented_reviews"),
        )
    )
