"""Tests for KPIs and measures against a hand-calculated example."""

from __future__ import annotations

import pytest
from cartledger.kpis import indicators, queries
from cartledger.marketplace import Marketplace
from cartledger.model.dimensions import Calendar, dim_date


def format_rows(df) -> list[str]:
    return [
        " ".join("-" if value is None else str(value) for value in row)
        for row in df.collect()
    ]


@pytest.fixture
def market(spark, worked_source):
    return Marketplace.read(spark, worked_source)


def test_transaction_value_qoq_skips_empty_quarters(spark, worked_source):
    assert format_rows(queries.kpi_transaction_value_qoq(spark, worked_source)) == [
        "2017 4 2017-Q4 195.01 2 97.51 - -",
        "2018 1 2018-Q1 100.00 1 100.00 195.01 -48.72",
        "2018 3 2018-Q3 100.00 3 33.33 100.00 0.00",
    ]


def test_customer_acquisition_excludes_cancelled_orders(spark, worked_source):
    assert format_rows(queries.kpi_customer_acquisition_qoq(spark, worked_source)) == [
        "2017 4 2017-Q4 2 - -",
        "2018 3 2018-Q3 1 2 -50.00",
    ]


def test_retention_requires_purchase_in_previous_calendar_quarter(spark, worked_source):
    assert format_rows(queries.kpi_customer_retention_qoq(spark, worked_source)) == [
        "2017 4 2017-Q4 2 0 -",
        "2018 1 2018-Q1 1 1 50.00",
        "2018 3 2018-Q3 2 0 0.00",
    ]


def test_lifetime_value_covers_all_dates_and_sorts_descending(spark, worked_source):
    assert format_rows(queries.kpi_customer_lifetime_value(spark, worked_source)) == [
        "A 3 315.00 105.00 4.07 0.74 315.00 True 2017-10-05 2018-07-01",
        "C 2 50.00 25.00 730.00 0.00 50.00 True 2018-07-08 2018-07-09",
        "B 1 30.01 30.01 - 0.00 30.01 False 2017-12-31 2017-12-31",
        "E 1 10.00 10.00 - 0.00 10.00 False 2021-01-01 2021-01-01",
    ]


def test_custom_calendar_changes_reporting_range_but_not_acquisition_dates(market):
    result_df = indicators.compute_customer_acquisition_qoq(
        market.purchases, Calendar(2018, 2021)
    )
    assert format_rows(result_df) == ["2018 3 2018-Q3 1 - -", "2021 1 2021-Q1 1 1 0.00"]
