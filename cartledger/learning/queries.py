"""Jobs that train and apply the models on a source directory.

Jobs with a `cutoff` train only on data available before that date, so their predictions can be
backtested against later outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartledger.learning import delivery, forecast, loyalty, recommendations, reviews
from cartledger.marketplace import Marketplace

CUTOFF = date(2018, 6, 1)
QUARTER_CUTOFF = date(2018, 7, 1)


def predict_late_delivery(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each new order arrives after its estimated delivery date."""
    return delivery.predict_lateness(Marketplace.read(spark, source), cutoff)


def predict_delivery_days(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each new order's delivery time in days, to improve the estimate at checkout."""
    return delivery.predict_days(Marketplace.read(spark, source), cutoff)


def predict_low_review_score(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of a low score for each new review comment, using only its text."""
    return reviews.predict_low_scores(Marketplace.read(spark, source).reviews, cutoff)


def predict_returning_customers(
    spark: SparkSession, source: str, cutoff: date = QUARTER_CUTOFF
) -> DataFrame:
    """Predict the probability that each existing customer buys again within a quarter."""
    return loyalty.predict_repeat_purchases(
        Marketplace.read(spark, source).purchases, cutoff
    )


def predict_customer_lifetime_value(
    spark: SparkSession, source: str, cutoff: date | None = None
) -> DataFrame:
    """Predict each customer's future spend in addition to their spend to date."""
    return loyalty.predict_lifetime_value(Marketplace.read(spark, source).sales, cutoff)


def forecast_daily_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Forecast daily revenue to the end of the quarter, with a backtest on the last four weeks."""
    return forecast.forecast_revenue(Marketplace.read(spark, source).order_values())


def recommend_products(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products to each existing customer to encourage repeat purchases."""
    marketplace = Marketplace.read(spark, source)
    return recommendations.recommend_products(
        marketplace.purchases, marketplace.items, marketplace.raw("products"), cutoff
    )
