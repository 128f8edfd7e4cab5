"""Query plan tests for performance at scale: scan pruning and skew handling in joins."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, expr, lit

from cartledger.analytics import fulfilment
from cartledger.analytics.queries import seller_scorecard, top_products_per_category
from cartledger.cleaning.tables import ROW_CLEANERS
from cartledger.functions.figures import METRIC_TYPE
from cartledger.kpis.queries import (
    kpi_customer_retention_qoq,
    kpi_transaction_value_qoq,
)
from cartledger.marketplace import Marketplace
from cartledger.model import facts, views
from cartledger.model.queries import sales_star
from cartledger.operators import joins
from cartledger.schemas import PERSON_KEY, PURCHASED_AT, SOURCES
from cartledger.sources.warehouse import Warehouse
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_table,
    physical_plan,
    settings,
    shuffled_columns,
    run_plain_sql,
    write_source,
)

SMALL_DATA_SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_scans_prune_columns_and_push_down_filters(spark, worked_source):
    plan = physical_plan(kpi_transaction_value_qoq(spark, worked_source))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "order_id:string,order_status:string,order_purchase_timestamp:string",
        "order_id:string,payment_sequential:bigint",
        "order_id:string,price:double,freight_value:double",
    ]
    assert "Not(In(order_status, [canceled,unavailable]))" in plan


def test_retention_scans_each_table_once(spark, worked_source):
    assert (
        physical_plan(kpi_customer_retention_qoq(spark, worked_source)).count(
            "ReadSchema"
        )
        == 3
    )


def test_top_products_applies_window_limit_before_shuffle(spark, worked_source):
    plan = physical_plan(top_products_per_category(spark, worked_source))
    assert "row_number(), 3, Partial" in plan


def test_star_item_shuffles_omit_customer_and_date_columns(
    spark, worked_source, many_partitions
):
    shuffles = shuffled_columns(sales_star(spark, worked_source))
    item_shuffle_cols = set().union(
        *(columns for columns in shuffles if "seller_id" in columns)
    )
    assert "purchased_on" in item_shuffle_cols
    assert not item_shuffle_cols & {
        PERSON_KEY,
        "customer_location",
        PURCHASED_AT,
        "year_quarter",
    }


def test_star_prunes_product_scan_to_id_and_category(spark, worked_source):
    plan = physical_plan(sales_star(spark, worked_source))
    assert "ReadSchema: struct<product_id:string,product_category_name:string>" in plan


def test_scorecard_adds_no_order_item_shuffles(
    spark, worked_source, monkeypatch, many_partitions
):
    monkeypatch.setattr(fulfilment, "materialize", lambda df: df, raising=False)

    def count_item_shuffles(df):
        return sum(
            {"order_id", "seller_id"} <= columns for columns in shuffled_columns(df)
        )

    sales_df = Marketplace.read(spark, worked_source).order_values(
        "seller_id", "product_id"
    )
    assert (
        count_item_shuffles(seller_scorecard(spark, worked_source))
        == count_item_shuffles(sales_df)
        > 0
    )


def test_scorecard_aggregates_duplicates_of_hot_order(spark, tmp_path, monkeypatch):
    for name in ("HOT_KEY_ROWS", "_SAMPLED_ROWS"):
        monkeypatch.setattr(joins, name, 50)
    materialized_dfs = []
    monkeypatch.setattr(
        fulfilment, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    days = [f"2018-01-0{day} 00:00:00" for day in (1, 2, 3)]
    duplicate_orders = [
        ("hot", "c", "delivered", None, None, day) for day in (*days, None)
    ] * 25
    source = write_source(
        tmp_path,
        raw_orders=[*duplicate_orders, ("other", "c", "delivered")],
        raw_order_items=[
            (order_id, 1, "p", "s", days[1], 1, 0) for order_id in ("hot", "other")
        ],
        raw_order_reviews=[("r", "hot", 4)],
    )
    assert_same_table(
        seller_scorecard(spark, source), run_plain_sql("seller_scorecard", source)
    )
    assert materialized_dfs[0].count() == 2


def create_release(market, target=None):
    with Warehouse.for_sql(market.orders.sparkSession, target).release() as release:
        table_names = ("customers", "orders", "order_items", "order_payment")
        release.replace(
            {name: ROW_CLEANERS[name](market.raw(name)) for name in table_names}
        )
    return release


def fact_view(market):
    release = create_release(market)
    views.publish_views(release.spark, release.namespace)
    return release.spark.table(f"{release.namespace}.fact_order_items")


def test_unskewed_line_totals_shuffle_once(
    spark, worked_source, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "SAMPLED_FROM_BYTES", 0)
    plan = physical_plan(Marketplace.read(spark, worked_source).order_values())
    assert plan.count("hashpartitioning(order_id") == 3


def test_seller_product_totals_shuffle_and_sort_once(
    spark, worked_source, many_partitions
):
    totals_df = Marketplace.read(spark, worked_source).order_values(
        "seller_id", "product_id"
    )
    assert sum("product_id" in columns for columns in shuffled_columns(totals_df)) == 1
    assert (
        len(re.findall(r"\) Sort\nInput .*product_id", physical_plan(totals_df))) == 1
    )


@pytest.mark.parametrize(("hot_rows", "listed"), [(999, 999), (3, 999), (3, 0)])
def test_seller_product_totals_match_group_by(
    spark, messy_source, monkeypatch, hot_rows, listed
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_rows)
    monkeypatch.setattr(joins, "_SAMPLED_ROWS", hot_rows)
    monkeypatch.setattr(joins, "_LISTED_HOT_KEYS", listed)
    market = Marketplace.read(spark, messy_source)
    group_cols = ("seller_id", "product_id")
    payment_counts_df = (
        facts.first_payments(market.payments).groupBy("order_id").count()
    )
    totals_df = facts.line_totals(market.items, market.counted_orders, group_cols)
    types = {
        "lines": "bigint",
        "total_item_value": METRIC_TYPE,
        "freight_value": METRIC_TYPE,
    }
    metrics = {
        name: (col(name) * col("count")).cast(dtype) for name, dtype in types.items()
    }
    expected_df = (
        totals_df.join(payment_counts_df, "order_id", "left")
        .fillna({"count": 1})
        .withColumns(metrics)
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_table(market.order_values(*group_cols), expected_df.drop("count"))


def test_hot_key_isolation_preserves_scorecard_results(
    spark, messy_source, monkeypatch, many_partitions
):
    for name in ("HOT_KEY_ROWS", "_SAMPLED_ROWS"):
        monkeypatch.setattr(joins, name, 3)
    actual_df = seller_scorecard(spark, messy_source)
    assert_same_table(actual_df, run_plain_sql("seller_scorecard", messy_source))


@pytest.mark.parametrize(
    ("table", "hot_column", "build"),
    [
        ("order_items", "order_id", lambda market: market.fact),
        ("orders", "order_id", lambda market: market.fact),
        ("order_payment", "order_id", lambda market: market.fact),
        ("order_items", "order_id", fact_view),
        ("orders", "order_id", fact_view),
        ("order_payment", "order_id", fact_view),
        ("orders", "order_id", lambda market: market.sales),
        ("orders", "order_id", lambda market: market.order_values("product_id")),
        ("orders", "order_id", lambda market: market.purchases),
        ("orders", "customer_id", lambda market: market.sales),
        ("customers", "customer_id", lambda market: market.sales),
        (
            "order_items",
            "product_id",
            lambda market: facts.sales_star(
                market.fact, market.customers, market.products
            ),
        ),
    ],
)
def test_hot_key_triggers_skew_join(spark, monkeypatch, table, hot_column, build):
    assert_hot_key_is_split(spark, monkeypatch, table, hot_column, build)


def test_order_with_many_products_triggers_skew_join(
    spark, monkeypatch, many_partitions
):
    def build(market):
        return market.order_values("product_id")

    # AQE splits a skewed partition only by map task, so the aggregates must span multiple tasks.
    assert_hot_key_is_split(spark, monkeypatch, "order_items", "order_id", build)


def assert_hot_key_is_split(spark, monkeypatch, table, hot_column, build):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    monkeypatch.setattr(joins, "SAMPLED_FROM_BYTES", 0)

    def generate_raw_table(name):
        schema = SOURCES[f"raw_{name}"]
        column_exprs = {field.name: lit(None).cast(field.dataType) for field in schema}
        for field in schema:
            if field.name.endswith("_id") and field.name != "order_item_id":
                is_hot = (name, field.name) == (table, hot_column)
                key_expr = "if(id % 3 = 0, 0, id)" if is_hot else "id"
                column_exprs[field.name] = expr(
                    f"md5(concat('{field.name}', {key_expr}))"
                )
        if name == "orders":
            column_exprs["order_status"] = lit("delivered")
            column_exprs["order_purchase_timestamp"] = lit("2018-01-01 00:00:00")
        if name == "order_payment":
            column_exprs["payment_sequential"] = lit(1)
            column_exprs["payment_value"] = expr("double(pmod(hash(id), 1000000))")
        return (
            spark.range(0, 30_000, numPartitions=8).withColumns(column_exprs).drop("id")
        )

    with settings(spark, SMALL_DATA_SKEW_SETTINGS):
        result_df = build(Marketplace(generate_raw_table))
        result_df.toArrow()
        assert "skew=true" in physical_plan(result_df)
