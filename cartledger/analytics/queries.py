"""Entry points that run each analysis against a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartledger.analytics import (
    customers,
    fulfilment,
    geography,
    orders,
    products,
    revenue,
)
from cartledger.marketplace import Marketplace
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.operators.joins import has_hot_key
from cartledger.sources.tables import read_table


def growth_volume_vs_value(
    spark: SparkSession, source: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Decompose quarterly revenue growth into order volume and order value effects."""
    return revenue.decompose_revenue_growth(
        Marketplace.read(spark, source).order_values(), calendar
    )


def partial_quarter_comparison(
    spark: SparkSession, source: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute quarter-to-date growth, so the incomplete quarter is compared like for like."""
    sales = Marketplace.read(spark, source).order_values()
    return revenue.compare_quarters_to_date(sales, calendar)


def cohort_retention_matrix(
    spark: SparkSession, source: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute quarterly customer retention for each acquisition cohort."""
    return customers.compute_cohort_retention(
        Marketplace.read(spark, source).purchases, calendar
    )


def customer_lifecycle_flows(spark: SparkSession, source: str) -> DataFrame:
    """Count active, new, retained, won-back and lapsed customers per quarter."""
    return customers.compute_lifecycle_flows(Marketplace.read(spark, source).purchases)


def rolling_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Count active customers for each day over trailing 1-, 30- and 90-day windows."""
    return customers.count_rolling_active_customers(
        Marketplace.read(spark, source).purchases
    )


def repeat_purchase_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Number each customer's orders and compute the days between them."""
    return customers.compute_purchase_intervals(
        Marketplace.read(spark, source).purchases
    )


def customer_address_history(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 history of customer delivery addresses."""
    market = Marketplace.read(spark, source)
    return customers.build_address_history(market.orders, market.customers)


def customer_revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Rank customers by lifetime value and compute their cumulative share of revenue."""
    return customers.compute_revenue_concentration(
        Marketplace.read(spark, source).sales
    )


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Assign each customer recency, frequency and monetary (RFM) scores from 1 to 5."""
    return customers.compute_rfm_scores(Marketplace.read(spark, source).sales)


def order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each order row with its line, payment and review aggregates."""
    market = Marketplace.read(spark, source)
    return orders.build_order_summary(
        market.orders, market.items, market.payments, market.reviews
    )


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile payments against line totals to identify overpaid and underpaid orders."""
    market = Marketplace.read(spark, source)
    return orders.reconcile_payments(market.items, market.payments)


def payment_mix_by_quarter(
    spark: SparkSession, source: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute the payment type breakdown and average instalments per quarter."""
    market = Marketplace.read(spark, source)
    return orders.compute_payment_mix(market.payments, market.orders, calendar)


def delivery_performance_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Compute delivery times and the late delivery rate by quarter and state."""
    market = Marketplace.read(spark, source)
    return fulfilment.compute_delivery_performance(market.orders, market.customers)


def fulfilment_stage_times(spark: SparkSession, source: str) -> DataFrame:
    """Compute average approval, handling and transit times for late and on-time orders."""
    return fulfilment.compute_stage_durations(Marketplace.read(spark, source).orders)


def open_order_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Count open and overdue orders for each day."""
    return fulfilment.compute_open_order_backlog(Marketplace.read(spark, source).orders)


def review_score_by_delay(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate review scores by delivery delay in days."""
    market = Marketplace.read(spark, source)
    return fulfilment.compute_review_score_by_delay(market.reviews, market.orders)


def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each seller's sales, missed shipping deadlines and reviews."""
    market = Marketplace.read(spark, source)
    sales = market.order_values("seller_id", "product_id")
    is_hot_key = has_hot_key(market.counted_orders, "order_id")
    return fulfilment.seller_scorecard(
        sales, market.reviews, market.sellers, is_hot_key
    )


def freight_by_distance(spark: SparkSession, source: str) -> DataFrame:
    """Compute average freight by seller-to-customer distance band."""
    market = Marketplace.read(spark, source)
    return geography.compute_freight_by_distance(
        market.items,
        market.orders,
        market.customers,
        market.sellers,
        market.geolocation,
    )


def robust_zip_centres(spark: SparkSession, source: str) -> DataFrame:
    """Compute a centre for each zip prefix that is robust to flipped or swapped coordinates."""
    return geography.compute_robust_zip_centres(
        read_table(spark, source, "raw_geolocation")
    )


def customer_delivery_regions(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customers into twelve regions, as an alternative to reporting by state."""
    market = Marketplace.read(spark, source)
    return geography.cluster_delivery_regions(market.customers, market.geolocation)


def top_products_per_category(
    spark: SparkSession, source: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the top three products by revenue for each category and quarter."""
    market = Marketplace.read(spark, source)
    sales = market.order_values("product_id")
    return products.get_top_products(sales, market.raw("products"), calendar=calendar)


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders."""
    market = Marketplace.read(spark, source)
    return products.find_co_purchased_pairs(market.items, market.orders)


def product_families(spark: SparkSession, source: str) -> DataFrame:
    """Group products that are connected, directly or transitively, by repeated co-purchases."""
    market = Marketplace.read(spark, source)
    return products.product_families(market.items, market.orders)
