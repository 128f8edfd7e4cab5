"""Predict delivery time for new orders from features available at checkout.

A linear regression predicts log delivery days, which estimates the typical delivery time without
inflation from long delays. A logistic regression converts the gap between that prediction and the
promised time into the probability of late delivery.
"""

from __future__ import annotations

import math
import sys
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    signum,
    sqrt,
    transform,
    when,
)

from cartledger.analytics.geography import with_coordinates, build_zip_coordinate_lookup
from cartledger.cleaning.tables import apply_schema, with_delivery_metrics
from cartledger.functions.dates import SECONDS_PER_DAY, elapsed_seconds
from cartledger.functions.places import great_circle_km
from cartledger.learning.training import positive_class_probability, ensure_both_classes
from cartledger.marketplace import Marketplace
from cartledger.operators.joins import join_summary
from cartledger.schemas import ORDER_TIMES, PURCHASED_AT
from cartledger.session import materialize

# Smoothing weight, in orders, that shrinks each seller's mean towards the global mean.
SELLER_PRIOR_ORDERS = 2
# The equivalent smoothing weight for each customer state.
STATE_PRIOR_ORDERS = 10
RIDGE_PENALTY = 0.02
CALIBRATION_PENALTY = 0.0001

_PROMISED_DAYS_COLUMN = "target_delivery_time_days"
_MAX_EXPONENT = math.floor(math.log(sys.float_info.max))


def predict_days(market: Marketplace, cutoff: date) -> DataFrame:
    """Train on orders delivered before `cutoff` and return `predicted_days` for later orders."""
    predicted_days = expm1("log_days").alias("predicted_days")
    scoring_df = _with_expected_log_days(market, cutoff).filter(
        col(PURCHASED_AT) >= cutoff
    )
    return scoring_df.select("order_id", "delivery_time_days", predicted_days)


def predict_lateness(market: Marketplace, cutoff: date) -> DataFrame:
    """Train on orders delivered before `cutoff` and return `late_probability` for later orders."""
    log_promised_days = signum(_PROMISED_DAYS_COLUMN) * log1p(
        F.abs(_PROMISED_DAYS_COLUMN)
    )
    log_days_diff = coalesce(col("log_days") - log_promised_days, lit(0.0))
    orders = _with_expected_log_days(market, cutoff).withColumns(
        {"features": array_to_vector(array(log_days_diff)), "label": col("is_late")}
    )
    training_df = orders.filter("is_history").select("features", "label")
    model = LogisticRegression(regParam=CALIBRATION_PENALTY, tol=1e-4).fit(
        ensure_both_classes(training_df, array_to_vector(lit([0.0])))
    )
    # An order with no promised delivery date cannot be late.
    probability = when(col(_PROMISED_DAYS_COLUMN).isNull(), 0.0).otherwise(
        positive_class_probability()
    )
    scoring_df = orders.filter(col(PURCHASED_AT) >= cutoff)
    return model.transform(scoring_df).select(
        "order_id", "is_late", probability.alias("late_probability")
    )


def with_state_delay(orders: DataFrame) -> DataFrame:
    """Add `state_delay`, a leave-one-out encoding of excess log delivery days by customer state."""
    log_days = when(col("is_history"), _log_delivery_days())
    excess_df = orders.withColumn(
        "excess", log_days - orders.agg(avg(log_days)).first()[0]
    )
    return _with_target_encoding(
        excess_df, "customer_state", STATE_PRIOR_ORDERS, "state_delay"
    )


def _log_delivery_days() -> Column:
    return log1p(greatest("delivery_time_days", lit(0)))


def _with_expected_log_days(market: Marketplace, cutoff: date) -> DataFrame:
    """Return all orders with `log_days`, the predicted `log1p` of their delivery days."""
    orders = materialize(
        with_state_delay(materialize(_build_checkout_features(market, cutoff)))
    )
    if not orders.filter("is_history").isEmpty():
        features_df = orders.withColumns(
            {"features": _build_features(), "label": _log_delivery_days()}
        )
        model = LinearRegression(regParam=RIDGE_PENALTY).fit(
            features_df.filter("is_history")
        )
        predictions = model.transform(features_df)
    else:
        # Fall back to the promised delivery time when there is no training data.
        predictions = orders.withColumn("prediction", log1p(_PROMISED_DAYS_COLUMN))
    log_days = least(greatest("prediction", lit(0)), lit(_MAX_EXPONENT))
    return predictions.select(*orders.columns, log_days.alias("log_days"))


def _build_checkout_features(market: Marketplace, cutoff: date) -> DataFrame:
    """Build one row per order with its delivery outcome and its item and location features."""
    zip_coordinates = build_zip_coordinate_lookup(market.geolocation)
    customers = _build_location_lookup(market.customers, "customer", zip_coordinates)
    sellers = _build_location_lookup(market.sellers, "seller", zip_coordinates)
    deduplicated_orders = _deduplicate_orders(market.orders, cutoff)
    orders = materialize(
        join_summary(deduplicated_orders, customers, "customer_id", "left")
    )
    parcels = _with_seller_delay(_build_parcels(market), orders, cutoff)
    distance_km = great_circle_km(col("seller_position"), col("customer_position"))
    # Use worst-case values, since an order is complete only when its slowest parcel arrives.
    parcel_features = (
        join_summary(parcels, sellers, "seller_id", "left")
        .groupBy("order_id")
        .agg(
            F.max(distance_km).alias("km"),
            bool_and(col("seller_state") == col("customer_state")).alias("is_local"),
            F.max("seller_delay").alias("seller_delay"),
            F.max("weight").alias("weight"),
        )
    )
    return orders.drop("customer_id", "customer_position").join(
        parcel_features, "order_id", "left"
    )


def _deduplicate_orders(orders: DataFrame, cutoff: date) -> DataFrame:
    """Deduplicate by order ID, keeping the latest value of each timestamp, and add `is_history`."""
    deduplicated_df = (
        orders.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(*(F.max(name).alias(name) for name in ("customer_id", *ORDER_TIMES)))
        .drop("order_approved_at")
    )
    is_history = (col(PURCHASED_AT) < cutoff) & (
        col("order_delivered_customer_date") < cutoff
    )
    return with_delivery_metrics(deduplicated_df).withColumn("is_history", is_history)


def _build_parcels(market: Marketplace) -> DataFrame:
    """Build one row per order and seller, with the maximum product `weight`."""
    products = apply_schema(market.raw("products"), "products").groupBy("product_id")
    weights = products.agg(F.max("product_weight_g").alias("weight"))
    return (
        join_summary(market.items, weights, "product_id", "left")
        .groupBy("order_id", "seller_id")
        .agg(F.max("weight").alias("weight"))
    )


def _build_location_lookup(
    df: DataFrame, entity: str, zip_coordinates: DataFrame
) -> DataFrame:
    """Build a lookup with one state and position per ID from the clean customers or sellers."""
    location_columns = (f"{entity}_zip_code_prefix", f"{entity}_state")
    deduplicated_df = df.groupBy(f"{entity}_id").agg(
        *(F.min(name).alias(name) for name in location_columns)
    )
    return with_coordinates(deduplicated_df, entity, zip_coordinates)


def _with_seller_delay(
    parcels: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Add each parcel's destination and its seller's handling time relative to the mean."""
    shipped_at = col("order_delivered_carrier_date")
    handling_seconds = greatest(elapsed_seconds(col(PURCHASED_AT), shipped_at), lit(0))
    handling_days = when(
        col("is_history") & (shipped_at < cutoff), handling_seconds / SECONDS_PER_DAY
    )
    excess = (handling_days - orders.agg(avg(handling_days)).scalar()).alias("excess")
    handling_df = orders.select(
        "order_id", "customer_state", "customer_position", excess
    )
    excess_df = materialize(parcels.join(handling_df, "order_id"))
    return _with_target_encoding(
        excess_df, "seller_id", SELLER_PRIOR_ORDERS, "seller_delay"
    )


def _with_target_encoding(
    df: DataFrame, key: str, prior_count: int, output_col: str
) -> DataFrame:
    """Replace `excess` with its smoothed leave-one-out mean per `key`, at any key cardinality.

    Each row is excluded from its own encoding to prevent target leakage.
    """
    key_stats = df.groupBy(key).agg(
        F.sum("excess").alias("sum"), count("excess").alias("count")
    )
    leave_one_out_sum = col("sum") - coalesce("excess", lit(0))
    leave_one_out_count = col("count") - col("excess").isNotNull().cast("int")
    joined_df = join_summary(df, key_stats, key, "left")
    return joined_df.withColumn(
        output_col, leave_one_out_sum / (leave_one_out_count + prior_count)
    ).drop("excess", "sum", "count")


def _build_features() -> Column:
    """Build the feature vector, imputing missing values with 0 and one-hot encoding the month."""
    is_distance_missing = col("km").isNull()
    promised_days = col(_PROMISED_DAYS_COLUMN)
    features = array(
        sqrt("km"),
        is_distance_missing.cast("int"),
        promised_days,
        # Use the promised delivery time as a proxy when the distance is missing.
        when(is_distance_missing, promised_days),
        promised_days.isNull().cast("int"),
        col("is_local").cast("int"),
        col("seller_delay"),
        col("state_delay"),
        log1p("weight"),
    )
    imputed_features = transform(
        features, lambda x: when(F.abs(x) < math.inf, x).otherwise(0)
    )
    month_one_hot = array(
        *((F.month(PURCHASED_AT) == month).cast("double") for month in range(1, 13))
    )
    return array_to_vector(concat(imputed_features, month_one_hot))
