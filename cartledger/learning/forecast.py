"""Forecast daily revenue to the end of the current quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    count_distinct,
    create_map,
    datediff,
    explode,
    greatest,
    lit,
    percentile,
    to_date,
    trunc,
    try_divide,
    weekday,
    when,
)

from cartledger.functions.figures import METRIC_TYPE, total
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.operators.periods import fill_gaps, over_series
from cartledger.schemas import PURCHASED_AT
from cartledger.session import materialize

BACKTEST_DAYS = 28
# Weights decay over the full history: slowly for seasonality and order value, quickly for level.
PATTERN_HALF_LIFE_DAYS = 182
LEVEL_HALF_LIFE_DAYS = 21


def forecast_revenue(sales: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Forecast the rest of the latest quarter and backtest the last four weeks on earlier data.

    Daily revenue is the product of the current order level, the weekday seasonality and the median
    order value. Using order counts and a median makes the forecast robust to a single bulk order.
    The model uses one row per day, so its window partitions are bounded by the calendar.
    """
    day = col("full_date")
    order_count = col("orders")
    revenue = col("revenue")
    # The backtest and forecast each get the full series, but train only up to their `origin`.
    origins = create_map(
        lit("backtest"), col("latest") - BACKTEST_DAYS, lit("forecast"), col("latest")
    )
    series = _build_daily_series(sales, calendar).select(
        "*", explode(origins).alias("kind", "origin")
    )

    age_days = datediff("origin", day)
    is_training_day = (age_days >= 0) & (day >= col("earliest"))
    level_weight = when(is_training_day, F.pow(0.5, age_days / LEVEL_HALF_LIFE_DAYS))
    pattern_weight = when(
        is_training_day, F.pow(0.5, age_days / PATTERN_HALF_LIFE_DAYS)
    )
    series_window = Window.partitionBy("kind")
    weekday_window = Window.partitionBy("kind", weekday(day))
    level = try_divide(
        F.sum(level_weight * order_count).over(series_window),
        F.sum(level_weight * col("usual")).over(series_window),
    )
    weekday_baseline = try_divide(
        F.sum(pattern_weight * order_count).over(weekday_window),
        F.sum(pattern_weight).over(weekday_window),
    )
    integer_weight = coalesce(ceil(1e6 * pattern_weight), lit(0))
    median_order_value = percentile(
        try_divide(revenue, order_count), 0.5, integer_weight
    ).over(series_window)
    return (
        series.withColumn("usual", weekday_baseline)
        .withColumn(
            "predicted_revenue",
            greatest(level * col("usual") * median_order_value, lit(0)),
        )
        .filter((age_days < 0) & ((col("kind") == "forecast") | (day <= col("latest"))))
        .select(
            day,
            "kind",
            when(col("kind") == "backtest", revenue)
            .cast(METRIC_TYPE)
            .alias("actual_revenue"),
            "predicted_revenue",
        )
    )


def _build_daily_series(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Build gap-filled daily sales to quarter end, with the `earliest` and `latest` sale dates."""
    day = col("full_date")
    daily_sales = materialize(
        sales.filter(calendar.covers(PURCHASED_AT))
        .groupBy(to_date(PURCHASED_AT).alias("full_date"))
        .agg(
            count_distinct("order_id").alias("orders"),
            coalesce(total("total_item_value"), lit(0)).alias("revenue"),
        )
    )
    # Pad the start with a zero-sales day so the backtest is complete even with a short history.
    padding_df = daily_sales.agg(F.min(day) - BACKTEST_DAYS, lit(0), lit(0))
    quarter_end = add_months(trunc(over_series(F.max(day)), "quarter"), 3) - 1
    sales_day = when(col("orders") > 0, day)
    return fill_gaps(
        daily_sales.union(padding_df), "full_date", quarter_end
    ).withColumns(
        {
            "earliest": over_series(F.min(sales_day)),
            "latest": over_series(F.max(sales_day)),
        }
    )
