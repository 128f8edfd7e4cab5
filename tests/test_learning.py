"""Tests for model quality on held-out data and for data leakage past the cutoff."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when

from cartledger.learning import delivery, forecast, loyalty, queries, reviews
from cartledger.learning.queries import CUTOFF, QUARTER_CUTOFF
from cartledger.marketplace import Marketplace
from cartledger.schemas import PERSON_KEY, PURCHASED_AT
from cartledger.session import materialize
from tests.support import source_df, sorted_rows, sample_folder, run_plain_sql, table


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    has_label = labels.notna()
    is_positive = labels[has_label].astype(bool)
    mean_rank = scores[has_label].rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


@pytest.fixture(scope="module")
def market(spark):
    return Marketplace.read(spark, sample_folder())


def predict_deliveries(market: Marketplace) -> pd.DataFrame:
    days_df = delivery.predict_days(market, CUTOFF)
    late_df = delivery.predict_lateness(market, CUTOFF)
    return days_df.join(late_df, "order_id", "full").orderBy("order_id").toPandas()


@pytest.fixture(scope="module")
def deliveries(market):
    return predict_deliveries(market)


def test_late_probability_meets_auc_threshold_and_matches_late_rate(deliveries):
    assert area_under_roc(deliveries.is_late, deliveries.late_probability) >= 0.8
    late_rate = deliveries.is_late.dropna().mean()
    assert deliveries.late_probability.mean() == pytest.approx(late_rate, abs=0.03)


def test_delivery_predictions_do_not_leak_post_checkout_data(market, deliveries):
    future_cols = ["order_status", "order_approved_at"]
    future_cols += ["order_delivered_carrier_date", "order_delivered_customer_date"]
    is_holdout = col(PURCHASED_AT) >= str(CUTOFF)
    masks = {
        "orders": {c: when(is_holdout, None).otherwise(col(c)) for c in future_cols}
    }
    masked_market = Marketplace(
        lambda name: market.raw(name).withColumns(masks.get(name, {}))
    )
    actual = predict_deliveries(masked_market)
    prediction_cols = ["predicted_days", "late_probability"]
    pd.testing.assert_frame_equal(actual[prediction_cols], deliveries[prediction_cols])


def test_low_score_reviews_are_detected_case_insensitively(spark, market):
    # Synthetic review texts.
    texts = ["Vavaflonça begagaã", "VAVAFLONÇA BEGAGAÃ", " ", "unseen " * 20_000]
    created_at = "2018-07-01 00:00:00"
    extra_rows = [
        (f"extra{n}", None, None, None, text, created_at)
        for n, text in enumerate(texts)
    ]
    raw_df = market.raw("order_reviews").union(
        source_df(spark, "raw_order_reviews", extra_rows)
    )
    result = reviews.predict_low_scores(
        Marketplace(lambda _: raw_df).reviews, CUTOFF
    ).toPandas()
    holdout_filter = (
        f"review_comment_message IS NOT NULL AND review_creation_date >= '{CUTOFF}'"
    )
    assert len(result) == raw_df.where(holdout_filter).count()
    assert result.low_probability.between(0, 1).all()
    assert area_under_roc(result.is_low, result.low_probability) >= 0.85
    probabilities = result.set_index("review_id").low_probability
    assert probabilities["extra0"] == probabilities["extra1"] > 0.5


def test_return_probability_meets_auc_threshold_without_leakage(spark, market):
    result = queries.predict_returning_customers(spark, sample_folder()).toPandas()
    assert area_under_roc(result.came_back, result.return_probability) >= 0.85
    history_df = market.purchases.where(col(PURCHASED_AT) < QUARTER_CUTOFF)
    merged = result.merge(
        loyalty.predict_repeat_purchases(history_df, QUARTER_CUTOFF).toPandas(),
        on=PERSON_KEY,
    )
    assert len(merged) == len(result)
    assert np.allclose(
        merged.return_probability_x, merged.return_probability_y, atol=1e-6
    )


def test_lifetime_value_beats_previous_half_year_baseline(spark):
    sales_df = Marketplace.read(spark, sample_folder("sf0.1")).sales
    cutoff = date(2018, 5, 1)
    horizon = 2 * loyalty.PERIOD
    result = loyalty.predict_lifetime_value(
        sales_df, cutoff, periods=2, yearly_discount=0
    ).toPandas()
    assert (
        result.predicted_lifetime_value == result.value_so_far + result.remaining_value
    ).all()
    sales_pdf = sales_df.toPandas().astype({"total_item_value": float})

    def sum_spend(start):
        timestamps = sales_pdf[PURCHASED_AT]
        period_sales = sales_pdf[
            (timestamps >= str(start)) & (timestamps < str(start + horizon))
        ]
        return (
            result[PERSON_KEY]
            .map(period_sales.groupby(PERSON_KEY).total_item_value.sum())
            .fillna(0)
        )

    predicted = result.remaining_value.astype(float)
    actual = sum_spend(cutoff)
    assert area_under_roc(actual > 0, predicted) >= 0.8
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.3)
    assert (predicted - actual).abs().mean() < (
        sum_spend(cutoff - horizon) - actual
    ).abs().mean()
    assert ((predicted - actual) ** 2).mean() < actual.var()


def test_lifetime_value_is_robust_to_one_future_dated_order(market):
    sales_df = materialize(market.sales)
    outlier = {
        PERSON_KEY: lit("x"),
        "order_id": lit("x"),
        PURCHASED_AT: lit(date(2020, 6, 1)),
    }
    before, after = (
        float(
            loyalty.predict_lifetime_value(df).agg(F.sum("remaining_value")).first()[0]
        )
        for df in (sales_df, sales_df.union(sales_df.limit(1).withColumns(outlier)))
    )
    assert after == pytest.approx(before, rel=0.05)


def test_state_delay_is_estimated_for_the_rarest_of_100_states(spark):
    rows = [(f"s{n}", True, 5) for n in range(99)] * 3 + [
        ("far", True, 60),
        ("far", False, None),
    ]
    df = table(
        spark, "customer_state string, is_history boolean, delivery_time_days int", rows
    )
    assert (
        delivery.with_state_delay(df).where("NOT is_history").first().state_delay > 0.15
    )


def test_estimated_delivery_before_purchase_has_high_late_probability(spark, market):
    times = ("2018-07-05 12:00:00", None, None, None, "2018-07-03 00:00:00")
    orders_df = market.raw("orders").union(
        source_df(spark, "raw_orders", [("x", None, None, *times)])
    )
    extended_market = Marketplace(
        lambda name: orders_df if name == "orders" else market.raw(name)
    )
    result_df = delivery.predict_lateness(extended_market, CUTOFF).where(
        "order_id = 'x'"
    )
    assert result_df.first().late_probability > 0.95


def test_forecast_uses_history_older_than_one_year(market):
    sales_df = materialize(market.order_values())
    recent_df = sales_df.where(col(PURCHASED_AT) >= "2017-07-01")
    full, truncated = (
        sorted_rows(forecast.forecast_revenue(df)) for df in (sales_df, recent_df)
    )
    assert not np.allclose([row[3] for row in full], [row[3] for row in truncated])


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, market):
    source = sample_folder()
    result = (
        queries.forecast_daily_revenue(spark, source)
        .toPandas()
        .sort_values("full_date")
    )
    daily = {
        row[0]: row[2] or 0
        for row in sorted_rows(run_plain_sql("stream_daily_revenue", source))
    }
    days = [max(daily) - timedelta(days=offset) for offset in range(34, -1, -1)]
    actual = [daily.get(day, 0) for day in days]
    backtest = result[result.kind == "backtest"]
    future = result[result.kind == "forecast"]
    assert (
        list(zip(backtest.full_date, backtest.actual_revenue))
        == list(zip(days, actual))[7:]
    )
    assert list(future.full_date) == list(
        pd.date_range(days[-1], "2018-12-31").date[1:]
    )
    assert future.actual_revenue.isna().all()

    values = np.array(actual, float)
    naive_mae = np.abs(np.tile(values[:7], 4) - values[7:]).mean()
    assert np.abs(backtest.predicted_revenue - values[7:]).mean() <= naive_mae

    is_masked = to_date(PURCHASED_AT).between(days[7], days[-2])
    masked_result = forecast.forecast_revenue(
        market.order_values().where(~is_masked)
    ).toPandas()
    masked_result = masked_result[masked_result.kind == "backtest"].sort_values(
        "full_date"
    )
    assert np.allclose(masked_result.predicted_revenue, backtest.predicted_revenue)


def test_single_day_of_history_produces_full_backtest(spark, worked_source):
    sales_df = (
        Marketplace.read(spark, worked_source).order_values().where("order_id = 'o2'")
    )
    actual = sorted_rows(forecast.forecast_revenue(sales_df))
    assert [(row[1], row[3]) for row in actual] == [("backtest", 0.0)] * 28


def products_bought(source: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return distinct pre-cutoff purchases and each customer's product set from the cutoff on."""
    lines = (
        run_plain_sql("customer_lines", source)
        .to_pandas()
        .dropna(subset=[PERSON_KEY, "product_id"])
    )
    history = lines[lines[PURCHASED_AT] < str(CUTOFF)].drop_duplicates(
        [PERSON_KEY, "product_id"]
    )
    holdout = (
        lines[lines[PURCHASED_AT] >= str(CUTOFF)]
        .groupby(PERSON_KEY)
        .product_id.agg(set)
    )
    return history, holdout


def collect_recommendations(spark, source: str) -> pd.Series:
    recommendations = queries.recommend_products(spark, source).toPandas()
    return (
        recommendations.sort_values("suggestion_rank")
        .groupby(PERSON_KEY)
        .product_id.agg(list)
    )
