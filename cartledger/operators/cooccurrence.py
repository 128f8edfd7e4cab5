"""Find the exact item pairs that share at least two baskets, without self-joining large baskets.

Two items in two baskets form a 4-cycle in the bipartite basket-item graph. Following Chiba and
Nishizeki, "Arboricity and subgraph listing algorithms" (1985), each edge (membership) is expanded
from its lower-degree endpoint:

* An item is *common* in a basket if its basket count is at least that basket's size. It is paired
  with the basket's less frequent items.
* Otherwise the item is *rare* in that basket and is joined to its other baskets. Rare items are
  paired only if they also co-occur in one of those.

The cost per membership is therefore the minimum of basket size and item frequency. Neither a bulk
order nor a best seller has quadratic cost, unless the output itself is that large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartledger.operators.joins import join_summary
from cartledger.session import materialize, shuffle_partitions

# Items shared by two baskets are paired in tiles of about this size, distributed across tasks.
TILE_SIZE = 256


def repeated_pairs(memberships: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return item pairs with `shared` >= 2 baskets, given distinct (`basket`, `item`) rows.

    The `first` and `second` columns are structs of `baskets` (the item's basket count) and `item`.
    """
    ranked = _rank_memberships(memberships)
    cooccurrences = _common_item_cooccurrences(ranked).unionByName(
        _rare_item_cooccurrences(ranked, tile_size)
    )
    return _count_repeated_pairs(cooccurrences)


def spanning_links(memberships: DataFrame) -> DataFrame:
    """Return item edges (`a`, `b`) with the same connected components as `repeated_pairs`.

    Items shared by two baskets form a clique, so linking each to one representative is enough. The
    edge count stays linear in the number of items even when the pair count does not.
    """
    ranked = _rank_memberships(memberships)
    common_edges = _count_repeated_pairs(_common_item_cooccurrences(ranked)).select(
        "first.item", "second.item"
    )
    rare_edges = _find_basket_overlaps(ranked).select("item", "least_item")
    return common_edges.union(rare_edges).toDF("a", "b")


def _rank_memberships(memberships: DataFrame) -> DataFrame:
    """Keep memberships that can be in a 4-cycle, adding the `baskets` count and `is_common`."""
    basket_sizes = (
        memberships.groupBy("basket").agg(count("*").alias("size")).filter("size > 1")
    )
    item_counts = (
        memberships.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter("baskets > 1")
    )
    candidates = join_summary(
        join_summary(memberships, basket_sizes, "basket"), item_counts, "item"
    )
    is_common = col("baskets") >= col("size")
    return materialize(
        candidates.select("basket", "item", "baskets", is_common.alias("is_common"))
    )


def _item_struct(name: str) -> Column:
    return struct("baskets", "item").alias(name)


def _count_repeated_pairs(cooccurrences: DataFrame) -> DataFrame:
    return (
        cooccurrences.groupBy("first", "second")
        .agg(count("*").alias("shared"))
        .filter("shared > 1")
    )


def _common_item_cooccurrences(ranked: DataFrame) -> DataFrame:
    common_items = ranked.filter("is_common").select("basket", _item_struct("first"))
    return common_items.join(
        ranked.select("basket", _item_struct("second")), "basket"
    ).filter("first > second")


def _find_basket_overlaps(ranked: DataFrame) -> DataFrame:
    """Match a basket's rare items to each `other` basket that shares at least two of them."""
    other_baskets = ranked.select("item", col("basket").alias("other"))
    shared_items = materialize(
        ranked.filter("NOT is_common")
        .join(other_baskets, "item")
        .filter("basket != other")
    )
    overlap_sizes = shared_items.groupBy("basket", "other").agg(
        count("*").alias("overlap"), F.min("item").alias("least_item")
    )
    return join_summary(
        shared_items, overlap_sizes.filter("overlap > 1"), ["basket", "other"]
    )


def _rare_item_cooccurrences(ranked: DataFrame, tile_size: int) -> DataFrame:
    overlaps = materialize(_find_basket_overlaps(ranked))
    # A frequently reordered basket would generate the same pairs in each of its overlaps.
    # If that costs more than pairing all its overlapping items once, treat them as a single group.
    item_count = count_distinct("item")
    basket_strategies = overlaps.groupBy("basket").agg(
        item_count.alias("items"),
        (F.sum("overlap") > item_count * item_count).alias("at_once"),
    )
    group_size = when(col("at_once"), col("items")).otherwise(col("overlap"))
    group_key = when(col("at_once"), col("basket")).otherwise(col("other"))
    groups = (
        join_summary(overlaps, basket_strategies, "basket")
        .withColumns({"group": group_key, "tiles": ceil(group_size / tile_size)})
        .select("basket", "group", "tiles", "item", "baskets")
        .distinct()
    )

    join_keys = ["basket", "group", "tile"]

    def partition_by_tile(tile: Column, side: str) -> DataFrame:
        df = groups.select("basket", "group", tile.alias("tile"), _item_struct(side))
        return df.repartition(shuffle_partitions(ranked.sparkSession), *join_keys)

    left = partition_by_tile(pmod(xxhash64("item"), "tiles"), "first")
    right = partition_by_tile(explode(sequence(lit(0), col("tiles") - 1)), "second")
    return (
        left.join(right, join_keys)
        .filter("first > second")
        .drop("group", "tile")
        .distinct()
    )
