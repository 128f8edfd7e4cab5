"""The four KPIs, computed from the sales data defined in `model.facts`.

Quarterly KPIs include only quarters with data. Each row is compared with the previous row, even
if there is an empty quarter between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    lit,
    to_date,
    when,
)

from cartledger.functions.dates import quarter_index, quarter_of_year, year_of_quarter
from cartledger.functions.figures import growth_percent, percent, ratio, total
from cartledger.kpis.activity import (
    explode_quarterly_activity,
    select_purchase_quarters,
    compute_quarterly_activity,
)
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.operators.periods import (
    QUARTER,
    in_previous_row,
    quarter_of,
    year_quarter,
)
from cartledger.schemas import PERSON_KEY, PURCHASED_AT
from cartledger.session import materialize

DAYS_PER_YEAR = 365


def quarterly_value(sales: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Aggregate `revenue` and the count of distinct `orders` by quarter."""
    return (
        sales.filter(calendar.covers(PURCHASED_AT))
        .groupBy(quarter_of(PURCHASED_AT))
        .agg(
            total("total_item_value").alias("revenue"),
            count_distinct("order_id").alias("orders"),
        )
    )


def compute_transaction_value_qoq(
    sales: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute quarterly revenue, order count, average order value and revenue growth."""
    revenue = col("revenue")
    order_count = col("orders")
    return _select_quarterly_metrics(
        quarterly_value(sales, calendar),
        total_transaction_value=revenue,
        total_orders=order_count,
        aov=ratio(revenue, order_count),
        previous_quarter_value=in_previous_row(revenue),
        transaction_value_growth_pct=growth_percent(revenue, in_previous_row(revenue)),
    )


def compute_customer_acquisition_qoq(
    sales: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute the number of first-time customers per quarter and its growth.

    Customers whose first purchase predates the calendar are never counted as new.
    """
    customers = sales.groupBy(PERSON_KEY).agg(
        to_date(F.min(PURCHASED_AT)).alias("first_order_date")
    )
    return _compute_acquisition(customers, calendar)


def _compute_acquisition(customers: DataFrame, calendar: Calendar) -> DataFrame:
    quarterly_df = (
        customers.filter(calendar.covers("first_order_date"))
        .groupBy(quarter_of("first_order_date"))
        .agg(count(PERSON_KEY).alias("new"))
    )
    new_customers = col("new")
    return _select_quarterly_metrics(
        quarterly_df,
        new_customers=new_customers,
        previous_quarter_new_customers=in_previous_row(new_customers),
        acquisition_growth_pct=growth_percent(
            new_customers, in_previous_row(new_customers)
        ),
    )


def compute_customer_retention_qoq(
    sales: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute active customers per quarter and retention from the previous quarter."""
    sales_in_range = sales.filter(calendar.covers(PURCHASED_AT))
    return _compute_retention(
        compute_quarterly_activity(select_purchase_quarters(sales_in_range))
    )


def _compute_retention(activity: DataFrame) -> DataFrame:
    quarterly_df = activity.groupBy(QUARTER).agg(
        count(PERSON_KEY).alias("active"),
        count(when(col("is_retained"), col(PERSON_KEY))).alias("retained"),
    )
    return _select_quarterly_metrics(
        quarterly_df,
        active_customers=col("active"),
        retained_customers=col("retained"),
        retention_rate_pct=percent(col("retained"), in_previous_row("active")),
    )


def compute_customer_totals(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate all-time orders, revenue, first/last order dates and `extra_aggs` by customer."""
    return sales.groupBy(PERSON_KEY).agg(
        count_distinct("order_id").alias("total_orders"),
        total("total_item_value").alias("total_revenue"),
        to_date(F.min(PURCHASED_AT)).alias("first_order_date"),
        to_date(F.max(PURCHASED_AT)).alias("last_order_date"),
        *extra_aggs,
    )


def customer_lifetime_value(sales: DataFrame) -> DataFrame:
    """Compute each customer's spend to date and purchase frequency. The result is unsorted."""
    return _compute_lifetime_value(compute_customer_totals(sales))


def _compute_lifetime_value(customer_totals: DataFrame) -> DataFrame:
    order_count = col("total_orders")
    revenue = col("total_revenue")
    lifespan_days = datediff("last_order_date", "first_order_date")
    return customer_totals.select(
        PERSON_KEY,
        order_count,
        revenue,
        ratio(revenue, order_count).alias("aov"),
        ratio(order_count * DAYS_PER_YEAR, lifespan_days).alias(
            "purchase_frequency_per_year"
        ),
        ratio(lifespan_days, lit(DAYS_PER_YEAR)).alias("lifespan_years"),
        revenue.alias("customer_lifetime_value"),
        (order_count > 1).alias("is_repeat_customer"),
        "first_order_date",
        "last_order_date",
    )


def compute_customer_kpis(
    sales: DataFrame, calendar: Calendar = CALENDAR
) -> dict[str, DataFrame]:
    """Return the three customer KPI tables by name, built from one materialized aggregate."""
    quarter = when(calendar.covers(PURCHASED_AT), quarter_index(PURCHASED_AT))
    customer_totals = materialize(
        compute_customer_totals(sales, collect_set(quarter).alias("quarters"))
    )
    return {
        "kpi_customer_acquisition_qoq": _compute_acquisition(customer_totals, calendar),
        "kpi_customer_retention_qoq": _compute_retention(
            explode_quarterly_activity(customer_totals)
        ),
        "kpi_customer_lifetime_value": _compute_lifetime_value(customer_totals),
    }


def compute_all_kpis(
    sales: DataFrame, customer_sales: DataFrame, calendar: Calendar = CALENDAR
) -> dict[str, DataFrame]:
    """Return all four KPI tables by name. Transaction value includes sales to unknown customers."""
    transaction_kpi = {
        "kpi_transaction_value_qoq": compute_transaction_value_qoq(sales, calendar)
    }
    return transaction_kpi | compute_customer_kpis(customer_sales, calendar)


def _select_quarterly_metrics(quarterly_df: DataFrame, **metrics: Column) -> DataFrame:
    return quarterly_df.select(
        year_of_quarter(col(QUARTER)).alias("year"),
        quarter_of_year(col(QUARTER)).alias("quarter"),
        year_quarter(),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).orderBy("year", "quarter")
