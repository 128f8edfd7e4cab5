from __future__ import annotations

import math

import pytest

from cartledger.cleaning import queries, tables
from tests.support import source_df, sorted_rows


def test_late_flag_compares_day_counts_and_is_null_until_delivery(spark):
    delivery_times = ["2018-01-10 09:00:00", "2018-01-10 13:00:00", None]
    rows = [
        (
            f"o{n}",
            "c",
            "x",
            "2018-01-01 12:00:00",
            None,
            None,
            delivered_at,
            "2018-01-10 00:00:00",
        )
        for n, delivered_at in enumerate(delivery_times)
    ]
    metrics = [
        row[-3:]
        for row in sorted_rows(
            tables.clean_orders(source_df(spark, "raw_orders", rows))
        )
    ]
    assert metrics == [(8, 8, False), (9, 8, True), (None, 8, None)]


def test_only_null_review_text_is_filled(spark):
    raw_df = source_df(
        spark,
        "raw_order_reviews",
        [("a", "o", 9, None, None), ("b", "o", None, "", " ")],
    )
    actual = [row[2:5] for row in sorted_rows(tables.clean_order_reviews(raw_df))]
    assert actual == [(9, "No title", "No comment"), (None, "", " ")]
