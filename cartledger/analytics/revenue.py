"""Revenue analytics: growth decomposition and quarter-to-date comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from cartledger.functions.dates import day_of_quarter
from cartledger.functions.figures import (
    METRIC_TYPE,
    growth_percent,
    multiply_divide,
    total,
)
from cartledger.kpis.indicators import quarterly_value
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.model.facts import snapshot
from cartledger.operators.periods import (
    in_previous_quarter,
    in_previous_row,
    quarter_of,
    year_quarter,
)
from cartledger.schemas import PURCHASED_AT


def decompose_revenue_growth(
    sales: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Decompose each quarter's revenue change into order volume and order value effects.

    The volume effect is the change in order count times the previous quarter's average order
    value; the value effect is the remainder.
    """
    revenue_change = (col("revenue") - in_previous_row("revenue")).cast(METRIC_TYPE)
    previous_orders = in_previous_row("orders")
    volume_effect = when(
        revenue_change.isNotNull(),
        multiply_divide(
            in_previous_row("revenue"), col("orders") - previous_orders, previous_orders
        ),
    )
    value_effect = (revenue_change - volume_effect).cast(METRIC_TYPE)
    main_driver = when(F.abs(volume_effect) > F.abs(value_effect), "volume").when(
        value_effect.isNotNull(), "value"
    )
    return quarterly_value(sales, calendar).select(
        year_quarter(),
        "revenue",
        "orders",
        revenue_change.alias("revenue_change"),
        volume_effect.alias("volume_effect"),
        value_effect.alias("value_effect"),
        main_driver.alias("main_driver"),
    )


def compare_quarters_to_date(
    sales: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compare quarter-to-date revenue, using the latest sale's day of quarter as the cutoff."""
    sales_in_range = snapshot(sales.filter(calendar.covers(PURCHASED_AT)))
    cutoff_day = sales_in_range.agg(day_of_quarter(F.max(PURCHASED_AT))).first()[0]
    is_within_cutoff = day_of_quarter(PURCHASED_AT) <= lit(cutoff_day)
    qtd_revenue = col("revenue_to_day")
    return (
        sales_in_range.groupBy(quarter_of(PURCHASED_AT))
        .agg(
            total("total_item_value").alias("full_revenue"),
            total(when(is_within_cutoff, col("total_item_value"))).alias(
                "revenue_to_day"
            ),
            count_distinct(when(is_within_cutoff, col("order_id"))).alias(
                "orders_to_day"
            ),
        )
        .select(
            year_quarter(),
            lit(cutoff_day).cast("int").alias("days_compared"),
            "full_revenue",
            qtd_revenue,
            "orders_to_day",
            growth_percent(qtd_revenue, in_previous_quarter(qtd_revenue)).alias(
                "growth_pct"
            ),
        )
    )
