"""The order item fact table, and the lighter projections and aggregates that reports read.

Reports take a *sales* DataFrame: an `order_id`, a purchase timestamp and a `total_item_value`, plus
customer attributes where needed. They only sum values and count distinct ids, so the stored fact
table and the cheaper `order_values` give the same results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, to_date, when

from cartledger.functions.dates import build_calendar_expressions, date_key
from cartledger.functions.figures import METRIC_TYPE
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.operators.joins import (
    Join,
    join_with_skew_handling,
    has_hot_key,
    join_summary,
    left_join_details,
)
from cartledger.schemas import PERSON_KEY, PURCHASE_QUARTER, PURCHASED_AT
from cartledger.session import materialize

# Orders with these statuses do not count toward revenue or customer acquisition.
EXCLUDED_STATUSES = ("canceled", "unavailable")

_REPORTED_COLUMNS = (
    "order_id",
    "customer_id",
    PERSON_KEY,
    "customer_state",
    PURCHASED_AT,
    "total_item_value",
    "freight_value",
)


def line_value() -> Column:
    """Return an order line's price plus freight, or null if either is null."""
    return col("price") + col("freight_value")


def is_counted(excluded_statuses: Sequence[str] = EXCLUDED_STATUSES) -> Column:
    """Return whether the order status is non-null and not in `excluded_statuses`."""
    status = col("order_status")
    return status.isNotNull() & ~status.isin(*excluded_statuses)


def counted(
    df: DataFrame, excluded_statuses: Sequence[str] = EXCLUDED_STATUSES
) -> DataFrame:
    """Filter orders or fact rows to those that satisfy `is_counted`."""
    return df.filter(is_counted(excluded_statuses))


def first_payments(payments: DataFrame) -> DataFrame:
    """Return the payments with sequence number 1, the only ones included in the fact table."""
    return payments.filter(col("payment_sequential") == 1).select(
        "order_id", "payment_value"
    )


def fact_order_items(
    items: DataFrame, orders: DataFrame, payments: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Join lines of any status to their order's timestamps, first payment and `extra` columns.

    `payment_value` is an order-level value repeated on each line, so it must not be summed.
    """
    lines = items.join(orders, "order_id")
    return left_join_details(lines, first_payments(payments), "order_id").select(
        "order_id",
        "order_item_id",
        "customer_id",
        "product_id",
        "seller_id",
        date_key(PURCHASED_AT).alias("order_date_key"),
        PURCHASED_AT,
        "order_approved_at",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "price",
        "freight_value",
        line_value().alias("total_item_value"),
        "payment_value",
        "order_status",
        "delivery_time_days",
        "target_delivery_time_days",
        *extra,
    )


def line_totals(
    items: DataFrame, orders: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each order row to its line totals, grouped by the item columns in `by`.

    Adds the `lines` count, `total_item_value`, the `freight_value` included in that total, and the
    earliest `shipping_limit_date`. Lines are aggregated before the join, so a bulk order is
    shuffled as one row per group.
    """
    line_sums = _aggregate_lines(items, by)
    return join_with_skew_handling(
        orders, "order_id", lambda df, join: join(df, line_sums, "order_id")
    )


def _line_aggregates() -> dict[str, Column]:
    return {
        "lines": count("*"),
        "total_item_value": F.sum(line_value()),
        "freight_value": F.sum(when(col("price").isNotNull(), col("freight_value"))),
        "shipping_limit_date": F.min("shipping_limit_date"),
    }


def _aggregate_lines(items: DataFrame, by: Sequence[str]) -> DataFrame:
    agg_exprs = (expr.alias(name) for name, expr in _line_aggregates().items())
    return items.groupBy("order_id", *by).agg(*agg_exprs)


def _aggregate_lines_within_orders(items: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `_aggregate_lines` with a window, reusing the join's `order_id` shuffle and sort."""
    window = Window.partitionBy("order_id", *by).orderBy("order_id")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs = (
        expr.over(full_window).alias(name) for name, expr in _line_aggregates().items()
    )
    return (
        items.repartition("order_id")
        .select("order_id", *by, *agg_exprs, row_number().over(window).alias("place"))
        .filter("place = 1")
        .drop("place")
    )


def _line_totals_by_group(
    items: DataFrame, orders: DataFrame, payment_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each order row to its line totals grouped by `by`, then left-join `payment_counts`.

    Grouping by order and `by` would shuffle the totals a second time for the join. Only bulk orders
    incur that shuffle, since their lines must not be concentrated in one task.
    """
    is_bulk = has_hot_key(items, "order_id")
    line_sums = _aggregate_lines_within_orders(items.filter(~is_bulk), by)

    def join_aggregates(df: DataFrame, join: Join) -> DataFrame:
        return join_summary(
            join(df, line_sums, "order_id"), payment_counts, "order_id", "left"
        )

    regular = join_with_skew_handling(
        orders, "order_id", join_aggregates, large_summaries=True
    )
    bulk = orders.filter(is_bulk).join(
        _aggregate_lines(items.filter(is_bulk), by), "order_id"
    )
    return regular.unionByName(
        join_summary(bulk, payment_counts.filter(is_bulk), "order_id", "left")
    )


def order_values(
    items: DataFrame, orders: DataFrame, payments: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `line_totals` that match the fact table, without building it.

    The fact table repeats a line for each of its order's first payments. This fan-out is reproduced
    with a multiplier, computed from the few orders that have more than one first payment.
    """
    payment_counts = (
        first_payments(payments).groupBy("order_id").count().filter("count > 1")
    )
    multiplier = coalesce("count", lit(1))

    def join_aggregates(df: DataFrame, join: Join) -> DataFrame:
        return join(
            join(df, _aggregate_lines(items, by), "order_id"),
            payment_counts,
            "order_id",
            "left",
        )

    if by:
        totals = _line_totals_by_group(items, orders, payment_counts, by)
    else:
        totals = join_with_skew_handling(orders, "order_id", join_aggregates)
    return totals.withColumns(
        {
            "lines": col("lines") * multiplier,
            "total_item_value": (col("total_item_value") * multiplier).cast(
                METRIC_TYPE
            ),
            "freight_value": (col("freight_value") * multiplier).cast(METRIC_TYPE),
        }
    ).drop("count")


def purchases(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Return dated `counted` orders that have lines, joined to customers but without amounts."""
    dated_orders = counted(orders).filter(col(PURCHASED_AT).isNotNull())
    orders_with_lines = join_summary(
        dated_orders, items.select("order_id").distinct(), "order_id"
    )
    return with_customers(orders_with_lines, customers)


def with_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner-join the customer attributes, dropping rows with no matching customer."""
    return df.join(customers, "customer_id")


def with_calendar(
    df: DataFrame,
    calendar: Calendar = CALENDAR,
    date_expr: str = f"date({PURCHASED_AT})",
) -> DataFrame:
    """Filter to purchases in the calendar range and add the `dim_date` columns for `date_expr`.

    The columns depend only on the date, so this is equivalent to joining the dimension. If `df` has
    the stored `purchase_quarter`, year and quarter are derived from it to allow partition pruning.
    """
    attributes = build_calendar_expressions(date_expr)
    if PURCHASE_QUARTER in df.columns:
        attributes["year"] = f"try_cast(left({PURCHASE_QUARTER}, 4) AS INT)"
        attributes["quarter"] = f"try_cast(right({PURCHASE_QUARTER}, 1) AS INT)"
        attributes["year_quarter"] = PURCHASE_QUARTER
    columns = [f"{sql} AS {name}" for name, sql in attributes.items()]
    return df.filter(calendar.covers(PURCHASED_AT)).selectExpr("*", *columns)


def snapshot(sales: DataFrame) -> DataFrame:
    """Materialize the reporting columns so KPIs and visuals share consistent data from one pass."""
    return materialize(
        sales.select([name for name in _REPORTED_COLUMNS if name in sales.columns])
    )


def sales_star(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Denormalize the `counted` fact rows with all columns of the three dimensions.

    Lines with no matching product are kept, with null product columns. Each join shuffles the
    columns added before it, so the low-cardinality product categories are joined before the
    high-cardinality customer strings, and the calendar columns are derived last from a single date.
    """
    lines = counted(fact).withColumn("purchased_on", to_date(PURCHASED_AT))
    sales = with_customers(
        join_summary(lines, products, "product_id", "left"), customers
    )
    star = with_calendar(sales, calendar, "purchased_on").drop("purchased_on")
    non_product_cols = star.drop(*products.columns).columns
    return star.select(
        "product_id", *non_product_cols, *products.drop("product_id").columns
    )
