"""Product recommendations for existing customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from cartledger.kpis.activity import filter_known_customers
from cartledger.model.dimensions import with_category
from cartledger.operators.ordered import SlicedWindow, group_sum, running_sum
from cartledger.schemas import PERSON_KEY, PURCHASED_AT
from cartledger.session import materialize

# Weight of the global popularity prior, equivalent to this many of a customer's own purchases.
GLOBAL_POPULARITY_WEIGHT = 5

# A ranking group is either one category or the whole catalogue.
_RANKING_KEYS = ["is_catalogue", "category"]
_RANKS_PER_ROW = 1000


def recommend_products(
    purchases: DataFrame,
    items: DataFrame,
    raw_products: DataFrame,
    cutoff: date,
    size: int = 10,
) -> DataFrame:
    """Return the top `size` recommendations per customer, excluding products already purchased.

    Most customers have one purchase, which is too sparse for collaborative filtering but does show
    a category affinity. The model assumes a customer picks a ranking group in proportion to their
    purchases from it before `cutoff`, then a product in proportion to its buyer count.

    The ranking within a group is the same for all customers, so a customer's top products fall
    within the first `size` ranks of each of their groups, plus one rank per product already bought
    from it. Scoring only these candidates gives the same result as scoring the whole catalogue, at
    a cost linear in the size of the purchase history.
    """
    history = filter_known_customers(purchases).filter(col(PURCHASED_AT) < cutoff)
    order_items = items.select("order_id", "product_id").dropna().distinct()
    interactions = (
        history.join(order_items, "order_id")
        .select(PERSON_KEY, "product_id")
        .distinct()
    )
    purchased = materialize(with_category(interactions, raw_products))
    group_purchases = purchased.withColumn(
        "is_catalogue", explode(lit([True, False]))
    ).withColumn("category", when(col("is_catalogue"), "").otherwise(col("category")))

    total_count = purchased.agg(count("*")).scalar()
    affinity = when(col("is_catalogue"), 0).otherwise(
        col("owned") / col("shelf_buyers")
    )
    candidates = (
        _generate_candidate_ranks(group_purchases, size)
        .join(_rank_products_by_popularity(group_purchases), [*_RANKING_KEYS, "place"])
        .withColumn(
            "score", col("buyers") * (GLOBAL_POPULARITY_WEIGHT / total_count + affinity)
        )
        .groupBy(PERSON_KEY, "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchased, [PERSON_KEY, "product_id"], "left_anti")
    )
    rank_window = Window.partitionBy(PERSON_KEY).orderBy(desc("score"), "product_id")
    return candidates.select(
        PERSON_KEY,
        row_number().over(rank_window).alias("suggestion_rank"),
        "product_id",
    ).filter(col("suggestion_rank") <= size)


def _rank_products_by_popularity(group_purchases: DataFrame) -> DataFrame:
    """Rank products (`place`) by descending buyer count, per category and across the catalogue."""
    rank_window = SlicedWindow(_RANKING_KEYS, ["negated_buyers", "product_id"])
    products = group_purchases.groupBy(*_RANKING_KEYS, "product_id").agg(
        count("*").alias("buyers"), (-count("*")).alias("negated_buyers")
    )
    return rank_window.apply(
        rank_window.slice(products),
        place=running_sum(lit(1)),
        shelf_buyers=group_sum("buyers"),
    )


def _generate_candidate_ranks(group_purchases: DataFrame, size: int) -> DataFrame:
    """Generate candidate ranks per customer and group, repartitioning long ranges to avoid skew."""
    max_rank = col("owned") + size
    return (
        group_purchases.groupBy(PERSON_KEY, *_RANKING_KEYS)
        .agg(count("*").alias("owned"))
        .withColumn("start", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW))))
        .repartition(PERSON_KEY, "start")
        .withColumn("end", least(col("start") + _RANKS_PER_ROW - 1, max_rank))
        .withColumn("place", explode(sequence("start", "end")))
    )
