"""Tests for generic operators against brute-force results, with hot keys and many partitions."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    first,
    grouping_id,
    lag,
    lead,
    lit,
)

from cartledger.functions.figures import total
from cartledger.operators import joins, ordered
from cartledger.operators.components import connected_components
from cartledger.operators.cooccurrence import repeated_pairs, spanning_links
from cartledger.operators.cube import cube_with_distinct_counts
from cartledger.operators.geometric_median import geometric_medians
from cartledger.operators.periods import fill_gaps
from cartledger.operators.quantiles import describe
from tests.support import (
    assert_same_table,
    physical_plan,
    sorted_rows,
    settings,
    shuffled_columns,
    table,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_builtin_window(spark, keys):
    df = spark.range(900).selectExpr(
        "if(id % 2 = 0, 'hot', char(97 + id % 23)) AS key", "id", "hash(id) % 50 AS v"
    )
    window = ordered.SlicedWindow(keys, ["id"])
    sliced_df = window.slice(df)
    # The filter leaves some slices with no rows for the hot key.
    predicate = "NOT (key = 'hot' AND id BETWEEN 200 AND 700)"
    result_df = window.apply(
        sliced_df.filter(predicate),
        so_far=ordered.running_sum("v"),
        overall=ordered.group_sum("v"),
        before=ordered.lag("v"),
        after=ordered.lead("v"),
        start=ordered.first("v"),
    )
    builtin_window = Window.partitionBy(*keys).orderBy("id")
    expected_df = df.filter(predicate).select(
        "*",
        F.sum("v").over(builtin_window).alias("so_far"),
        F.sum("v").over(Window.partitionBy(*keys)).alias("overall"),
        lag("v").over(builtin_window).alias("before"),
        lead("v").over(builtin_window).alias("after"),
        first("v").over(builtin_window).alias("start"),
    )
    assert_same_table(result_df.select(expected_df.columns), expected_df)
    assert (
        sliced_df.groupBy(sliced_df.columns[-1]).count().agg(F.max("count")).first()[0]
        < 200
    )


def test_left_join_with_right_side_skew_matches_builtin_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    df = table(
        spark,
        "k string, a int",
        [("hot", 1), ("hot", 1), ("7", 2), ("x", 3), (None, 4)],
    )
    right_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 'hot', string(nullif(id, 1))) AS k", "id"
    )
    joined_df = joins.left_join_details(df, right_df, "k")
    assert "Union" in physical_plan(joined_df)
    assert_same_table(joined_df, df.join(right_df, "k", "left"))


def test_describe_matches_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "four": [1.0, 2.0, 3.0, 4.0],
        "tied": [5.0] * 400 + rng.integers(0, 9, 30).astype(float).tolist(),
        "far": rng.normal(1.5e9, 3, 500).tolist(),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    values_df = table(spark, "name string, value double", [*rows, ("one", 7.0)])
    actual = {row[0]: row[1:] for row in sorted_rows(describe(values_df, ["name"]))}
    assert actual.pop("one") == (1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0)
    for name, v in groups.items():
        order_statistics = np.percentile(v, [0, 25, 50, 75, 100])
        expected = (len(v), np.mean(v), np.std(v, ddof=1), *order_statistics)
        assert actual[name] == pytest.approx(expected, rel=1e-11)


def test_cube_matches_builtin_cube(spark):
    df = spark.range(600).selectExpr(
        "nullif(id % 3, 0) AS a",
        "id % 4 AS b",
        "string(nullif(id % 50, 0)) AS x",
        "if(id % 2 = 0, 'hot', string(id % 70)) AS y",
        "nullif(id % 7, 0) AS v",
    )
    expected_df = df.cube("a", "b").agg(
        grouping_id().cast("int").alias("slice_level"),
        total("v").alias("sum"),
        count_distinct("x").alias("xs"),
        count_distinct("y").alias("ys"),
    )
    cube_df = cube_with_distinct_counts(
        df, ["a", "b"], {"sum": col("v")}, {"xs": "x", "ys": "y"}
    )
    assert_same_table(cube_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize("by", ["a", "abc", "dcab"])
def test_cube_counts_each_id_once_per_group(spark, by):
    df = spark.range(2000).selectExpr(
        *(f"nullif(pmod(hash(id, '{name}'), 3), 0) AS {name}" for name in by),
        "nullif(pmod(hash(id, 'x'), 400), 0) AS x",
        "if(a = 1, NULL, if(id % 2 = 0, 0, pmod(hash(id, 'y'), 900))) AS y",
        "nullif(id % 7, 0) AS v",
    )
    expected_df = df.cube(*by).agg(
        grouping_id().cast("int").alias("slice_level"),
        total("v").alias("sum"),
        count_distinct("x").alias("xs"),
        count_distinct("y").alias("ys"),
    )
    cube_df = cube_with_distinct_counts(
        df, list(by), {"sum": col("v")}, {"xs": "x", "ys": "y"}
    )
    assert_same_table(cube_df.select(expected_df.columns), expected_df)


def max_operator_output_rows(plan) -> int:
    row_metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_maxima = (
        max_operator_output_rows(children.apply(i)) for i in range(children.size())
    )
    return max(
        [row_metric.get().value() if row_metric.isDefined() else 0, *child_maxima]
    )


def test_cube_does_not_replicate_ids_per_grouping_set(spark):
    df = spark.range(3000).selectExpr(
        "id % 2 AS a", "id % 3 AS b", "id % 5 AS c", "id AS x"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cube_df = cube_with_distinct_counts(
            df, ["a", "b", "c"], {"sum": col("x")}, {"xs": "x"}
        )
        assert sum(row.xs for row in cube_df.collect()) == 8 * 3000
    assert (
        max_operator_output_rows(cube_df._jdf.queryExecution().executedPlan()) == 3000
    )


def test_cube_scales_partition_count_with_id_count(spark, monkeypatch):
    monkeypatch.setattr("cartledger.operators.cube.IDS_PER_TASK", 100)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    df = spark.range(50 * num_tasks).selectExpr(
        "id % 2 AS a", "id % 3 AS b", "id AS x", "-id AS y"
    )
    cube_df = cube_with_distinct_counts(
        df, ["a", "b"], {"sum": col("x")}, {"xs": "x", "ys": "y"}
    )
    plan = physical_plan(cube_df)
    assert re.findall(r"hashpartitioning\(id#\w+, kind#\w+, (\d+)\)", plan) == [
        str(num_tasks)
    ]


def test_cube_shuffles_unskewed_ids_once_without_measure_columns(spark):
    df = spark.range(100).selectExpr(
        "id % 2 AS a", "id % 3 AS b", "id AS x", "-id AS y"
    )
    cube_df = cube_with_distinct_counts(
        df, ["a", "b"], {"sum": col("x")}, {"xs": "x", "ys": "y"}
    )
    id_shuffles = [columns for columns in shuffled_columns(cube_df) if "id" in columns]
    assert id_shuffles == [{"a", "b", "kind", "id"}]


@pytest.mark.parametrize(
    ("hot_rows", "listed", "shuffles"), [(999, 9, 1), (50, 9, 2), (50, 0, 2)]
)
def test_cube_handles_null_duplicate_and_hot_ids(
    spark, monkeypatch, hot_rows, listed, shuffles
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_rows)
    monkeypatch.setattr(joins, "_SAMPLED_ROWS", hot_rows)
    monkeypatch.setattr(joins, "_LISTED_HOT_KEYS", listed)
    base_df = spark.range(300).selectExpr(
        "nullif(id % 3, 0) AS a",
        "id % 5 AS b",
        "if(b = 0, NULL, string(id % 40)) AS x",
        "if(b = 0, NULL, if(id % 2 = 0, 'hot', string(id % 70))) AS y",
        "if(b = 1, NULL, id % 7) AS v",
    )
    df = base_df.union(base_df)
    expected_df = df.cube("a", "b").agg(
        grouping_id().cast("int").alias("slice_level"),
        total("v").alias("sum"),
        count_distinct("x").alias("xs"),
        count_distinct("y").alias("ys"),
    )
    cube_df = cube_with_distinct_counts(
        df, ["a", "b"], {"sum": col("v")}, {"xs": "x", "ys": "y"}
    )
    assert sum("id" in columns for columns in shuffled_columns(cube_df)) == shuffles
    assert_same_table(cube_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize("by", [["a"], []])
def test_cube_of_empty_input_is_empty(spark, by):
    df = table(spark, "a int, x int", [])
    assert (
        cube_with_distinct_counts(df, by, {"sum": col("x")}, {"xs": "x"}).collect()
        == []
    )


def test_fill_gaps_adds_zeros_and_ends_at_the_last_period(spark):
    rows = [("a", 1, 5), ("a", 3, 6), ("a", 9, 7), ("b", 4, 1)]
    counts_df = table(spark, "g string, t int, n int", rows)
    filled = sorted_rows(fill_gaps(counts_df, "t", lit(4), ["g"]))
    assert filled == [("a", 1, 5), ("a", 2, 0), ("a", 3, 6), ("a", 4, 0), ("b", 4, 1)]


def reference_component_roots(edges) -> dict[str, str]:
    components: dict[str, set[str]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_connected_components_resolve_long_chains_across_partitions(spark):
    rng = random.Random(0)
    chain = rng.sample([f"n{number}" for number in range(60)] + ["\uffff", "😀"], 62)
    edges = [*zip(chain, chain[1:]), *(("hub", f"leaf{n}") for n in range(40))]
    edges += [("x", "x"), ("\ufffe", "🙂"), ("🙂", "\ufffe")]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        components_df = connected_components(table(spark, "a string, b string", edges))
    assert dict(sorted_rows(components_df)) == reference_component_roots(edges)


def test_repeated_pairs_match_brute_force(spark):
    rng = random.Random(0)
    catalogue = [f"i{number}" for number in range(400)]
    baskets = [
        {"i0", *rng.sample(catalogue[:60], rng.randint(0, 3))} for _ in range(80)
    ]
    baskets += [set(rng.sample(catalogue[:300], 45)) for _ in range(4)]
    baskets += [set(rng.sample(catalogue[380:], 17)) for _ in range(6)]
    rows = [
        (f"b{number}", item) for number, basket in enumerate(baskets) for item in basket
    ]
    items_df = table(spark, "basket string, item string", rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = {pair: count for pair, count in pair_counts.items() if count > 1}

    pairs_df = repeated_pairs(items_df, tile_size=3)
    actual = sorted_rows(pairs_df.select("first.item", "second.item", "shared"))
    assert len(actual) == len(expected)
    assert {tuple(sorted(pair)): count for *pair, count in actual} == expected
    assert reference_component_roots(
        sorted_rows(spanning_links(items_df))
    ) == reference_component_roots(expected)


def test_large_baskets_avoid_quadratic_pair_explosion(spark):
    bulk_df = spark.range(100_000).selectExpr("'bulk' AS basket", "string(id) AS item")
    singletons_df = spark.range(100_000).selectExpr(
        "string(id) AS basket", "string(id) AS item"
    )
    pair_df = table(spark, "basket string, item string", [("pair", "1"), ("pair", "2")])
    assert repeated_pairs(bulk_df.union(singletons_df).union(pair_df)).count() == 1
    assert (
        spanning_links(
            bulk_df.union(bulk_df.withColumn("basket", lit("again")))
        ).count()
        <= 200_000
    )


def grid_search_min_distance(points: np.ndarray) -> float:
    """Estimate the minimum total distance to `points` with a coarse-to-fine grid search."""
    centre = points.mean()
    radius = np.abs(points - points.mean()).max()
    offsets = np.linspace(-1, 1, 21)
    for _ in range(70):
        candidates = centre + radius * (offsets[:, None] + 1j * offsets).ravel()
        total_distances = np.abs(candidates[:, None] - points).sum(axis=1)
        centre = candidates[total_distances.argmin()]
        radius = radius * 0.7
    return total_distances.min()


def test_geometric_medians_are_within_tolerance(spark):
    rng = np.random.default_rng(0)

    def make_cluster(centre: complex, stddev: float, size: int) -> list[complex]:
        return list(
            centre + stddev * (rng.normal(size=size) + 1j * rng.normal(size=size))
        )

    groups = {
        "single": [1 + 2j],
        "pair": [0j, 3 + 4j],
        "mean on a point": [0j, 1, 1.1, 1.2, -3.3],
        "optimum on a point": [0j, 1, np.exp(2.1j)],
        "flipped": make_cluster(-46 - 23j, 0.01, 200) + make_cluster(46 + 23j, 0.01, 9),
        "almost balanced": make_cluster(0, 1e-6, 101) + make_cluster(50 + 5j, 1e-6, 99),
        "tiny": make_cluster(-46 - 23j, 1e-12, 5),
    }
    rows = [
        (name, float(p.real), float(p.imag))
        for name, group in groups.items()
        for p in group
    ]
    points_df = table(spark, "name string, x double, y double", rows)
    actual = sorted_rows(geometric_medians(points_df, "name"))
    assert [row[0] for row in actual] == sorted(groups)
    for name, count, x, y, distance in actual:
        group = np.array(groups[name])
        assert count == len(group)
        assert distance == pytest.approx(np.abs(group - complex(x, y)).sum(), abs=1e-9)
        assert distance <= 1.001 * grid_search_min_distance(group) + 1e-6, name
