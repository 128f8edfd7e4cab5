"""Product analytics: revenue rankings and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    row_number,
    when,
)

from cartledger.functions.figures import total
from cartledger.model.dimensions import CALENDAR, Calendar, with_category
from cartledger.model.facts import counted
from cartledger.operators.components import connected_components
from cartledger.operators.cooccurrence import repeated_pairs, spanning_links
from cartledger.operators.joins import join_summary
from cartledger.operators.periods import QUARTER, quarter_of, year_quarter
from cartledger.schemas import PURCHASED_AT
from cartledger.session import materialize


def get_top_products(
    sales: DataFrame,
    raw_products: DataFrame,
    size: int = 3,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return the top `size` products by revenue for each quarter and category.

    `sales` is `order_values` by product. Spark applies the rank limit in every task before the
    shuffle, so a large category is never shuffled to a single partition in full.
    """
    product_revenue = (
        sales.filter(calendar.covers(PURCHASED_AT) & col("product_id").isNotNull())
        .groupBy(quarter_of(PURCHASED_AT), "product_id")
        .agg(total("total_item_value").alias("revenue"), F.sum("lines").alias("units"))
        .filter(col("revenue").isNotNull())
    )
    rank_window = Window.partitionBy(QUARTER, "category").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        with_category(product_revenue, raw_products)
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= size)
        .select(
            year_quarter(), "category", "product_rank", "product_id", "revenue", "units"
        )
    )


def find_co_purchased_pairs(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two `counted` orders.

    `lift` is the ratio of observed to expected co-occurrence, assuming independent purchases.
    """
    basket_items = _build_baskets(items, orders)
    is_sorted = col("first.item") < col("second.item")
    a = when(is_sorted, col("first")).otherwise(col("second"))
    b = when(is_sorted, col("second")).otherwise(col("first"))
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    return repeated_pairs(basket_items).select(
        a["item"].alias("product_a"),
        b["item"].alias("product_b"),
        col("shared").alias("pair_orders"),
        a["baskets"].alias("orders_a"),
        b["baskets"].alias("orders_b"),
        (col("shared") / a["baskets"] * basket_count / b["baskets"]).alias("lift"),
    )


def product_families(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Group sold products into families: the connected components of `find_co_purchased_pairs`."""
    basket_items = _build_baskets(items, orders)
    components = connected_components(spanning_links(basket_items)).toDF(
        "product_id", "family_id"
    )
    family_sizes = components.groupBy("family_id").agg(
        (count("*") + 1).alias("family_size")
    )
    products = (
        basket_items.select(col("item").alias("product_id"))
        .distinct()
        .join(components, "product_id", "left")
        .withColumn("family_id", coalesce("family_id", "product_id"))
    )
    return (
        join_summary(products, family_sizes, "family_id", "left")
        .select("product_id", "family_id", "family_size")
        .fillna({"family_size": 1})
    )


def _build_baskets(items: DataFrame, orders: DataFrame) -> DataFrame:
    order_products = items.select("order_id", "product_id").dropna().distinct()
    basket_items = join_summary(
        order_products, counted(orders).select("order_id").distinct(), "order_id"
    )
    return materialize(basket_items.toDF("basket", "item"))
