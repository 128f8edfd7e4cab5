"""Test reports against hand-calculated expected values, independently of the reference SQL."""

from __future__ import annotations

import pytest

from cartledger.marketplace import Marketplace
from cartledger.model import facts
from cartledger.model.dimensions import Calendar
from cartledger.registry import discover_jobs
from tests.support import assert_same_table, sorted_rows, write_source


@pytest.fixture(scope="module")
def flawed_source(tmp_path_factory):
    def ts(day, hour=0):
        return f"2018-01-{day:02d} {hour:02d}:00:00"

    on_time_order = ("a", "c", "delivered", ts(1), ts(1, 2), ts(2), ts(4), ts(9))
    item = ("a", 1, "p1", "s1", None, 10, 1)
    return write_source(
        tmp_path_factory.mktemp("flawed"),
        raw_orders=[
            on_time_order,
            on_time_order,
            ("b", "c", "delivered", ts(1), ts(3), ts(2), ts(12), ts(5)),
            ("c", "c", "Delivered ", None, None, None, ts(3)),
        ],
        raw_order_items=[
            item,
            item,
            ("b", 1, "p2", "s1", None, 100, 0),
            ("lost", 1, *item[2:]),
        ],
        raw_order_payment=[
            ("b", 1, "voucher"),
            ("b", 1, "voucher"),
            ("a", 1, "Voucher"),
        ],
        raw_customers=[("x", "X", "1", "Ilha", "QB")] * 2
        + [("y", "Y", "1", "ILHA", "qb")],
        raw_sellers=[("s1", "1", "porto", "XV")] * 2 + [("s2", "1", " Porto", "XV ")],
        raw_products=[
            ("p1", "toys"),
            ("p2", "toys"),
            ("p3", "Toys"),
            ("p4", "art"),
            ("p5", None),
        ],
        raw_category_name_translation=[("toys", None), ("art", "art")],
    )


@pytest.fixture(scope="module")
def tangled_source(tmp_path_factory):
    """Synthetic sales data with null, duplicate and orphaned keys across the tables."""
    purchased_at, missed_deadline, shipped_at, met_deadline = (
        f"2018-03-{day} 23:00:00" for day in (10, 11, 12, 13)
    )
    duplicate_order = ("a", "x", "delivered", purchased_at, None, shipped_at)
    return write_source(
        tmp_path_factory.mktemp("tangled"),
        raw_orders=[
            duplicate_order,
            duplicate_order,
            ("b", "y", "shipped", "2018-04-02 00:00:00"),
            ("c", None, "delivered", purchased_at, None, shipped_at),
            ("d", "x", "canceled", purchased_at),
            ("e", "x", "delivered", None),
            (None, "x", "delivered", purchased_at),
        ],
        raw_order_items=[
            ("a", 1, "p1", "s1", met_deadline, 10, 1),
            ("a", 2, "p2", "s1", missed_deadline, 20, 2),
            ("a", 3, None, "s2", None, None, 3),
            ("b", 1, "gone", "s1", missed_deadline, 5, 0),
            ("c", 1, "p1", "s1", met_deadline, 1, 0),
            ("c", 2, "p1", "s1", missed_deadline, 1, 0),
            ("c", 3, "p1", None, missed_deadline, 7, 0),
            ("d", 1, "p1", "s4", missed_deadline, 9, 0),
            ("e", 1, "p1", "s3", missed_deadline, 4, 0),
            (None, 1, "p1", "s1", missed_deadline, 9, 0),
        ],
        raw_order_payment=[
            ("b", 1),
            ("b", 1),
            ("a", 1),
            ("a", 2),
            (None, 1),
            (None, 1),
        ],
        raw_order_reviews=[("r", "a", 5)] * 2
        + [("s", "b", 1), ("t", "c", None), ("u", None, 1)],
        raw_customers=[
            ("x", "X", "1", "ilha", "QB"),
            ("y", "Y", "1", None, "XV"),
            ("y", None, "1", "porto", "XV"),
            (None, "Z", "1", "ilha", "QB"),
        ],
        raw_sellers=[
            ("s1", "1", "porto", "XV"),
            ("s1", "1", "ilha", "QB"),
            ("s2", "1", "ilha"),
        ],
        raw_products=[
            ("p1", None, 1.0),
            ("p1", "toys", 2.0),
            ("p1", "art", None),
            ("p1", "art", 3.0),
            ("p2", None, 4.0),
            (None, "toys", 5.0),
        ],
        raw_category_name_translation=[("art", "arts"), ("art", "crafts")],
    )


def format_job_rows(spark, job_name, source, *columns, **options):
    result_df = discover_jobs()[job_name](spark, source, **options)
    return [
        " | ".join(map(str, row))
        for row in sorted_rows(result_df.select(*columns or ["*"]))
    ]


def test_spelling_variants_cover_every_listed_column(spark, flawed_source):
    assert format_job_rows(spark, "spelling_variants", flawed_source) == [
        "customer_city | ILHA | 1 | Ilha | 2",
        "customer_state | qb | 1 | QB | 2",
        "order_status | Delivered  | 1 | delivered | 3",
        "payment_type | Voucher | 1 | voucher | 2",
        "product_category_name | Toys | 1 | toys | 2",
        "seller_city |  Porto | 1 | porto | 2",
        "seller_state | XV  | 1 | XV | 2",
    ]


def test_dim_product_deduplicates_by_keeping_min_row(spark, tangled_source):
    columns = ("product_id", "product_category_name", "product_name_length")
    actual = format_job_rows(spark, "dim_product", tangled_source, *columns)
    assert actual == ["p1 | art | 3.0", "p2 | Unknown | 4.0"]


def test_star_fans_out_on_duplicates_and_never_matches_null_keys(spark, tangled_source):
    columns = (
        "product_id",
        "product_category_name_english",
        "customer_location",
        "full_date",
    )
    assert format_job_rows(
        spark, "sales_star", tangled_source, "order_id", *columns, "is_weekend"
    ) == [
        *["a | None | None | ilha, QB | 2018-03-10 | True"] * 2,
        *["a | p1 | arts | ilha, QB | 2018-03-10 | True"] * 2,
        *["a | p2 | Unknown | ilha, QB | 2018-03-10 | True"] * 2,
        *["b | gone | None | None | 2018-04-02 | False"] * 2,
        *["b | gone | None | porto, XV | 2018-04-02 | False"] * 2,
    ]


def test_star_preserves_all_input_columns_in_order(spark, tangled_source):
    market = Marketplace.read(spark, tangled_source)
    sales_df = facts.with_calendar(
        facts.counted(market.fact).join(market.customers, "customer_id")
    )
    expected_df = sales_df.join(market.products, "product_id", "left")
    assert_same_table(
        facts.sales_star(market.fact, market.customers, market.products), expected_df
    )


def test_scorecard_counts_each_order_once_per_seller(spark, tangled_source):
    assert format_job_rows(spark, "seller_scorecard", tangled_source) == [
        "s1 | QB | 78.00 | 3 | 3 | 2 | 3 | 3.67",
        "s2 | None | None | 1 | 0 | 0 | 2 | 5.00",
        "s3 | None | 4.00 | 1 | 1 | 0 | 0 | None",
    ]


def test_order_timeline_checks(spark, flawed_source):
    actual = format_job_rows(spark, "order_timeline_checks", flawed_source)
    assert [row for row in actual if not row.endswith("4 | 0 | None")] == [
        "delivery_time_in_other_status | 4 | 1 | c",
        "handed_over_before_approval | 4 | 1 | b",
        "no_purchase_time | 4 | 1 | c",
    ]


def test_revenue_from_repeated_rows(spark, flawed_source):
    # Duplicates cause order a (11.00) to be counted four times and order b (100.00) twice.
    actual = format_job_rows(spark, "revenue_from_repeated_rows", flawed_source)
    assert actual == ["2018-Q1 | 244.00 | 111.00 | 133.00 | 119.82"]


def test_reconciliation_shows_where_revenue_is_added_and_lost(spark, flawed_source):
    assert format_job_rows(spark, "reconcile_reported_revenue", flawed_source) == [
        "1 | exported | 4 | 0 | 133.00 | 0.00 | 0.00",
        "2 | with_order | 5 | 0 | 144.00 | 11.00 | 22.00",
        "3 | fact | 6 | 0 | 244.00 | 0.00 | 100.00",
        "4 | counted | 6 | 0 | 244.00 | 0.00 | 0.00",
        "5 | in_calendar | 6 | 0 | 244.00 | 0.00 | 0.00",
        "6 | with_customer | 0 | 0 | 0.00 | 244.00 | 0.00",
    ]


def test_fulfilment_stage_times(spark, flawed_source):
    assert format_job_rows(spark, "fulfilment_stage_times", flawed_source) == [
        "2018-Q1 | False | 2 | 2.00 | 22.00 | 48.00",
        "2018-Q1 | True | 1 | 48.00 | -24.00 | 240.00",
    ]


def test_sales_calendar_for_single_year(spark, worked_source):
    columns = (
        "date_key",
        "day_name",
        "week_of_year",
        "is_weekend",
        "orders",
        "revenue",
    )
    days = format_job_rows(
        spark, "sales_calendar", worked_source, *columns, calendar=Calendar(2017, 2017)
    )
    assert len(days) == 365
    assert [day for day in days if not day.endswith("0 | None")] == [
        "20171005 | Thursday  | 40 | False | 1 | 165.00",
        "20171231 | Sunday    | 52 | True | 1 | 30.01",
    ]
