"""Customer analytics: retention, purchase history, lifetime value and segmentation.

A single account may place a large share of all orders. To handle this skew, per-customer windows
either run over distinct dates, which bounds the partition size, or use `SlicedWindow`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    first,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from cartledger.functions.dates import quarter_label
from cartledger.functions.figures import METRIC_TYPE, percent
from cartledger.kpis.activity import (
    filter_known_customers,
    select_purchase_quarters,
    compute_quarterly_activity,
)
from cartledger.kpis.indicators import compute_customer_totals
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.model.facts import with_customers
from cartledger.operators import ordered
from cartledger.operators.ordered import SlicedWindow
from cartledger.operators.periods import (
    QUARTER,
    fill_gaps,
    in_previous_row,
    over_series,
    to_date_total,
    year_quarter,
)
from cartledger.operators.quantiles import rank_values
from cartledger.operators.reshape import to_long_form
from cartledger.schemas import PERSON_KEY, PURCHASED_AT
from cartledger.session import materialize

TOP_SCORE = 5


def compute_cohort_retention(
    purchases: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute active customers and retention rate by acquisition cohort and quarter."""
    cohort_activity = (
        compute_quarterly_activity(
            select_purchase_quarters(filter_known_customers(purchases))
        )
        .filter(
            calendar.covers_quarter(col("cohort"))
            & calendar.covers_quarter(col(QUARTER))
        )
        .groupBy("cohort", QUARTER)
        .agg(count("*").alias("active_customers"))
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort").orderBy(QUARTER)
    )
    return fill_gaps(
        cohort_activity, QUARTER, over_series(F.max(QUARTER)), ["cohort"]
    ).select(
        quarter_label(col("cohort")).alias("cohort_quarter"),
        (col(QUARTER) - col("cohort")).alias("quarters_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        percent(col("active_customers"), cohort_size).alias("retention_pct"),
    )


def compute_lifecycle_flows(purchases: DataFrame) -> DataFrame:
    """Count active, new, retained, won-back and lapsed customers per quarter."""
    quarterly_counts = (
        compute_quarterly_activity(
            select_purchase_quarters(filter_known_customers(purchases))
        )
        .groupBy(QUARTER)
        .agg(
            count("*").alias("active_customers"),
            count_if("is_new").alias("new_customers"),
            count_if("is_retained").alias("retained_customers"),
        )
    )
    active, new, retained = (
        col(f"{status}_customers") for status in ("active", "new", "retained")
    )
    return fill_gaps(quarterly_counts, QUARTER, over_series(F.max(QUARTER))).select(
        year_quarter(),
        active,
        new,
        retained,
        (active - new - retained).alias("won_back_customers"),
        coalesce(in_previous_row(active) - retained, lit(0)).alias("lapsed_customers"),
    )


def count_rolling_active_customers(
    purchases: DataFrame, window_days: Sequence[int] = (1, 30, 90)
) -> DataFrame:
    """Compute exact daily counts of distinct customers for each trailing window in `window_days`.

    Each purchase starts an activity interval that ends when the window expires or the customer
    buys again. A customer's intervals never overlap, so the count is a running sum of +1/-1
    deltas. This avoids exploding each purchase into one row per day.
    """
    day = col("full_date")
    purchase_dates = (
        filter_known_customers(purchases)
        .select(PERSON_KEY, to_date(PURCHASED_AT).alias("full_date"))
        .distinct()
        .withColumn(
            "next_visit", lead(day).over(Window.partitionBy(PERSON_KEY).orderBy(day))
        )
    )
    deltas = [
        struct(
            event_date.alias("full_date"),
            lit(days).alias("span"),
            lit(delta).alias("step"),
        )
        for days in window_days
        for event_date, delta in ((day, 1), (least(day + days, "next_visit"), -1))
    ]
    daily_deltas = (
        purchase_dates.select(inline(array(*deltas)))
        .groupBy(day)
        .agg(
            count_if(col("step") > 0).alias("starts"),
            *(
                F.sum(col("step") * (col("span") == days).cast("int")).alias(
                    f"change_{days}"
                )
                for days in window_days
            ),
        )
    )
    last_purchase_date = over_series(F.max(when(col("starts") > 0, day)))
    return fill_gaps(daily_deltas, "full_date", last_purchase_date).select(
        day,
        *(
            to_date_total(f"change_{days}", "full_date").alias(f"active_{days}d")
            for days in window_days
        ),
    )


def compute_purchase_intervals(purchases: DataFrame) -> DataFrame:
    """Number each customer's orders and compute the days since their previous and first order."""
    customer_window = SlicedWindow([PERSON_KEY], ["ordered_at", "order_id"])
    orders = (
        filter_known_customers(purchases)
        .groupBy(PERSON_KEY, "order_id")
        .agg(F.min(PURCHASED_AT).alias("ordered_at"))
    )
    order_date = to_date("ordered_at")
    return customer_window.apply(
        customer_window.slice(orders),
        order_number=ordered.running_sum(lit(1)),
        previous_day=ordered.lag(order_date),
        first_day=ordered.first(order_date),
    ).select(
        PERSON_KEY,
        "order_id",
        order_date.alias("order_date"),
        col("order_number").cast("int"),
        datediff(order_date, "previous_day").alias("days_since_previous"),
        datediff(order_date, "first_day").alias("days_since_first"),
    )


def build_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer addresses from orders of any status.

    Each version is valid from the first order to that address until the next version starts.
    If several addresses share a timestamp, the one that sorts first is used.
    """
    customer_window = SlicedWindow([PERSON_KEY], ["valid_from"])
    address_columns = ["customer_zip_code_prefix", "customer_state"]
    addresses = (
        with_customers(orders, customers)
        .dropna(subset=[PERSON_KEY, PURCHASED_AT, *address_columns])
        .groupBy(PERSON_KEY, col(PURCHASED_AT).alias("valid_from"))
        .agg(F.min(struct(*address_columns)).alias("address"))
    )
    with_previous = customer_window.apply(
        customer_window.slice(addresses), before=ordered.lag("address")
    )
    address_changes = with_previous.filter(
        ~col("address").eqNullSafe(col("before"))
    ).drop("before")
    return customer_window.apply(
        materialize(address_changes),
        version=ordered.running_sum(lit(1)),
        valid_to=ordered.lead("valid_from"),
    ).select(
        PERSON_KEY,
        col("version").cast("int"),
        "address.*",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def compute_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank customers by descending lifetime value, with cumulative revenue including ties."""
    lifetime_value = col("total_revenue")
    customer_count = col("count")
    customer_totals = materialize(
        _get_paying_customer_totals(sales).select(PERSON_KEY, lifetime_value)
    )
    rank_window = SlicedWindow([], ["negated"])
    value_ranks = rank_window.apply(
        rank_window.slice(
            customer_totals.groupBy(lifetime_value)
            .count()
            .withColumn("negated", -lifetime_value)
        ),
        people_so_far=ordered.running_sum(customer_count),
        value_so_far=ordered.running_sum(
            (lifetime_value * customer_count).cast(METRIC_TYPE)
        ),
        overall=ordered.group_sum((lifetime_value * customer_count).cast(METRIC_TYPE)),
    ).select(
        lifetime_value,
        (col("people_so_far") - customer_count + 1).alias("value_rank"),
        col("value_so_far").cast(METRIC_TYPE).alias("cumulative_value"),
        percent(col("value_so_far"), col("overall")).alias("cumulative_share_pct"),
    )
    return customer_totals.join(value_ranks, "total_revenue").select(
        PERSON_KEY,
        lifetime_value.alias("customer_lifetime_value"),
        *value_ranks.columns[1:],
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Assign each customer recency, frequency and monetary (RFM) scores from 1 to 5.

    Scores reflect the share of customers who rank strictly lower. The exact ranking is only used
    to find the score thresholds (at most 15), which are applied as literals to avoid a join.
    """
    customer_totals = materialize(
        _get_paying_customer_totals(sales).filter(col("last_order_date").isNotNull())
    )
    metrics = {
        "recency_score": unix_date("last_order_date").cast("bigint"),
        "frequency_score": col("total_orders"),
        "monetary_score": (col("total_revenue") * 100).cast("bigint"),
    }
    score = expr(f"1 + {TOP_SCORE} * (at_most - frequency) DIV value_count")
    thresholds = (
        rank_values(to_long_form(customer_totals, metrics), ["column_name"])
        .groupBy("column_name", score.alias("score"))
        .agg(F.min("value").alias("least"))
        .collect()
    )
    scores = dict.fromkeys(metrics, lit(1))
    for name, score_value, threshold in thresholds:
        scores[name] = greatest(
            scores[name], when(metrics[name] >= threshold, score_value)
        )
    latest_order_date = customer_totals.agg(F.max("last_order_date")).scalar()
    return customer_totals.select(
        PERSON_KEY,
        datediff(latest_order_date, "last_order_date").alias("recency_days"),
        "total_orders",
        "total_revenue",
        *(column.alias(name) for name, column in scores.items()),
    )


def _get_paying_customer_totals(sales: DataFrame) -> DataFrame:
    return compute_customer_totals(filter_known_customers(sales)).filter(
        col("total_revenue").isNotNull()
    )
