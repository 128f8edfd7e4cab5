"""Repeat purchase and customer lifetime value models.

Both models train on customer snapshots taken at the start of each past period, with features from
the orders before the snapshot and labels from the orders after it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    current_date,
    datediff,
    desc,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    struct,
    tanh,
    to_date,
    try_divide,
    when,
)

from cartledger.functions.figures import METRIC_TYPE, total
from cartledger.kpis.activity import filter_known_customers
from cartledger.learning.training import positive_class_probability, ensure_both_classes
from cartledger.operators.periods import over_series
from cartledger.schemas import PERSON_KEY, PURCHASED_AT
from cartledger.session import materialize

# Prediction horizon, roughly one quarter.
PERIOD = timedelta(days=92)
# Time constants of the three exponentially decayed order count features.
MEMORY_HORIZONS_DAYS = (30, 90, 365)
RIDGE_PENALTY = 0.001
# Prior weight, in orders, for shrinking a customer's average order value towards the global mean.
VALUE_PRIOR_ORDERS = 3
# Half-life of the sample weights in the order count models, since buying behaviour drifts.
HALF_LIFE_PERIODS = 2
# The trend feature that captures this drift is roughly linear for this many past periods.
TREND_PERIODS = 20
# This fraction of the latest orders, plus one, is ignored as outliers when finding the end date.
OUTLIER_FRACTION = 0.001

_FEATURE_COUNT = len(MEMORY_HORIZONS_DAYS) + 3


def predict_repeat_purchases(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Predict each existing customer's probability of buying in the period starting at `cutoff`.

    Purchases on or after `cutoff` are used only for `came_back`, the actual outcome.
    """
    snapshots = _build_customer_snapshots(filter_known_customers(purchases), cutoff)
    has_repeat_purchase = col("next_orders") > 0
    train_df = snapshots.filter("periods_ago > 0").withColumn(
        "label", has_repeat_purchase
    )
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-5).fit(
        _build_training_set(train_df)
    )
    return model.transform(
        _with_feature_vector(snapshots.filter("periods_ago = 0"))
    ).select(
        PERSON_KEY,
        "past_orders",
        has_repeat_purchase.alias("came_back"),
        positive_class_probability().alias("return_probability"),
    )


def predict_lifetime_value(
    sales: DataFrame,
    cutoff: date | None = None,
    periods: int = 20,
    yearly_discount: float = 0.1,
) -> DataFrame:
    """Predict the present value of each customer's spend over `periods` periods from `cutoff`.

    Poisson regressions predict order counts for the next two periods. Later periods decay by the
    observed period-over-period retention rate, which is a conservative estimate. `remaining_value`
    is the discounted sum of that series times the customer's expected order value.

    If `cutoff` is given, sales on or after it are ignored. It defaults to the end of the data
    excluding outliers, and the dates of any later orders are clamped to the day before.
    """
    purchase_date = to_date(PURCHASED_AT)
    orders = materialize(
        filter_known_customers(sales)
        .filter(purchase_date < cutoff if cutoff else purchase_date.isNotNull())
        .groupBy(PERSON_KEY, "order_id")
        .agg(
            F.min(purchase_date).alias(PURCHASED_AT),
            total("total_item_value").alias("value"),
        )
    )
    as_of_date = cutoff or _find_data_end_date(orders)
    avg_order_value = orders.agg(avg(col("value").cast("double"))).first()[0] or 0.0

    max_date = lit(as_of_date - timedelta(days=1))
    snapshots = _build_customer_snapshots(
        orders.withColumn(PURCHASED_AT, least(PURCHASED_AT, max_date)), as_of_date
    )
    predictions = _with_trend(snapshots.filter("periods_ago = 0"))
    for lead, label_col in enumerate(["next_orders", "later_orders"]):
        train_df = snapshots.filter(col("periods_ago") > lead)
        predictions = _fit_order_count_model(train_df, label_col).transform(predictions)
    discount = (1 + yearly_discount) ** -(PERIOD.days / 365)
    discounted_retention = (
        _estimate_retention_rate(snapshots.filter("periods_ago > 1")) * discount
    )
    tail_factor = discount * sum(
        discounted_retention**period for period in range(periods - 1)
    )
    future_orders = (
        col("expected_next_orders") + col("expected_later_orders") * tail_factor
    )

    total_spend = coalesce(total("value"), lit(0))
    smoothed_order_count = count("value") + VALUE_PRIOR_ORDERS
    order_value = (
        total_spend + avg_order_value * VALUE_PRIOR_ORDERS
    ) / smoothed_order_count
    customer_spend = orders.groupBy(PERSON_KEY).agg(
        total_spend.alias("value_so_far"), order_value.alias("order_value")
    )
    remaining = (future_orders * col("order_value")).cast(METRIC_TYPE)
    return predictions.join(customer_spend, PERSON_KEY).select(
        PERSON_KEY,
        "past_orders",
        "value_so_far",
        col("expected_next_orders").alias("expected_orders_next_quarter"),
        col("order_value").cast(METRIC_TYPE).alias("expected_order_value"),
        remaining.alias("remaining_value"),
        (col("value_so_far") + remaining)
        .cast(METRIC_TYPE)
        .alias("predicted_lifetime_value"),
    )


def _find_data_end_date(orders: DataFrame) -> date:
    """Return the day after the last order date, ignoring the latest orders as possible outliers."""
    daily_counts = orders.groupBy(PURCHASED_AT).count()
    remaining_orders = F.sum("count").over(Window.orderBy(desc(PURCHASED_AT)))
    is_inlier = remaining_orders > OUTLIER_FRACTION * over_series(F.sum("count")) + 1
    flagged_days = daily_counts.withColumn(
        "bulk_day", when(is_inlier, col(PURCHASED_AT))
    )
    last_date = coalesce(F.max("bulk_day"), F.max(PURCHASED_AT), current_date())
    return flagged_days.agg(last_date + 1).first()[0]


def _build_customer_snapshots(purchases: DataFrame, as_of_date: date) -> DataFrame:
    """Build features and the next two periods' order counts per customer and `periods_ago`."""
    days_ago = datediff(lit(as_of_date), PURCHASED_AT)
    # An order is a label in the two snapshots before it and a feature in every later one.
    max_periods_ago = greatest(ceil(days_ago / PERIOD.days) + 1, lit(0))
    age = days_ago - col("periods_ago") * PERIOD.days
    # An order with conflicting dates counts at most once in the history and once per label period.
    orders = (
        purchases.withColumn("periods_ago", explode(sequence(lit(0), max_periods_ago)))
        .groupBy(PERSON_KEY, "periods_ago", "order_id")
        .agg(
            F.min(when(age > 0, age)).alias("age"),
            bool_or(floor(-age / PERIOD.days) == 0).alias("is_next"),
            bool_or(floor(-age / PERIOD.days) == 1).alias("is_later"),
        )
    )
    decayed_counts = [F.sum(exp(-col("age") / days)) for days in MEMORY_HORIZONS_DAYS]
    features = [count("age"), F.min("age"), F.max("age"), *decayed_counts]
    return materialize(
        orders.groupBy(PERSON_KEY, "periods_ago")
        .agg(
            count("age").alias("past_orders"),
            array(*map(log1p, features)).alias("traits"),
            count_if("is_next").alias("next_orders"),
            count_if("is_later").alias("later_orders"),
        )
        .filter(col("past_orders") > 0)
    )


def _with_feature_vector(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("features", array_to_vector(col("traits")))


def _build_training_set(snapshots: DataFrame) -> DataFrame:
    zeros = array_repeat(lit(0.0), _FEATURE_COUNT)
    return _with_feature_vector(
        ensure_both_classes(snapshots.select("traits", "label"), zeros)
    )


def _with_trend(snapshots: DataFrame) -> DataFrame:
    trend = tanh(col("periods_ago") / TREND_PERIODS)
    return _with_feature_vector(
        snapshots.withColumn("traits", array_append("traits", trend))
    )


def _fit_order_count_model(
    snapshots: DataFrame, label_col: str
) -> GeneralizedLinearRegressionModel:
    """Fit a Poisson regression on `label_col`, with predictions in `expected_<label_col>`."""
    zeros = array_repeat(lit(0.0), _FEATURE_COUNT)
    placeholder = struct(zeros.alias("traits"), lit(1).alias("periods_ago"))
    labelled = snapshots.select(
        struct("traits", "periods_ago").alias("person"), label_col
    )
    examples = ensure_both_classes(
        labelled.withColumnRenamed(label_col, "label"), placeholder
    )
    weight = F.pow(0.5, col("periods_ago") / HALF_LIFE_PERIODS)
    poisson = GeneralizedLinearRegression(
        family="poisson",
        regParam=RIDGE_PENALTY,
        tol=1e-3,
        weightCol="weight",
        predictionCol=f"expected_{label_col}",
    )
    train_df = _with_trend(examples.select("person.*", "label"))
    return poisson.fit(
        materialize(train_df.select("features", "label", weight.alias("weight")))
    )


def _estimate_retention_rate(snapshots: DataFrame) -> float:
    """Return the fraction of a period's orders whose customers ordered again the next period."""
    retained = F.sum(when(col("later_orders") > 0, col("next_orders")))
    return snapshots.agg(try_divide(retained, F.sum("next_orders"))).first()[0] or 0.0
