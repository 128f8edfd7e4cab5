from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from cartledger.llm import queries
from cartledger.llm.neighbours import SearchConfig, find_nearest_neighbours
from cartledger.llm.stable_hashing import HashTables
from tests.llm.corpus import with_conflicting_columns
from tests.support import read_rows, sample_folder, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result_df, vectors, query_ids, k):
    """Validate ranks, scores and ordering, then return recall@k against an exact search."""
    rows_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(query_ids)
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ground_truth = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert all(
            row.score == scores[row.vec_id] and row.vec_id != query_id for row in rows
        )
        sort_keys = [(-row.score, row.vec_id) for row in rows]
        assert sort_keys == sorted(set(sort_keys))
        hits += len(set(ground_truth) & {row.vec_id for row in rows})
    return hits / (k * len(rows_by_query))


def test_probes_are_ordered_by_distance_from_query_projection():
    rng = np.random.default_rng(0)
    tables = replace(
        HashTables.exhaustive(3, 1.0),
        directions=rng.normal(size=(1, 4, 4)),
        offsets=rng.random((1, 4)),
        mixers=rng.integers(1 << 40, size=(1, 4)),
        probes=25,
    )
    query = np.array([0.6, 0.0, 0.8])
    projection = tables.directions[0, :, :3] @ query + tables.offsets[0]
    nearby_buckets = [
        np.floor(projection) + steps for steps in product([-1, 0, 1], repeat=4)
    ]
    nearby_buckets.sort(key=lambda slots: ((slots + 0.5 - projection) ** 2).sum())
    expected = [slots.astype(int) @ tables.mixers[0] for slots in nearby_buckets[:25]]
    assert tables.probe_sequences(query[None])[0, 0].tolist() == expected


def test_recall_on_clustered_vectors_with_varying_norms_and_duplicates(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))[rng.integers(12, size=1500)]
    vectors = rng.normal(centres, 0.4) * rng.uniform(0.2, 3, (1500, 1))
    vectors[::3] = 2 * vectors[1]
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 5 = 0"),
        SearchConfig(k=10, cell_rows=40),
    )
    assert compute_recall(result_df, vectors, range(0, 1500, 5), 10) >= 0.9


def test_queries_in_sparse_buckets_still_return_k_neighbours(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 6))
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df, SearchConfig(k=60, recall=0.01, tables=1)
    )
    assert 0 < compute_recall(result_df, vectors, range(400), 60) < 1


def test_handles_edge_case_rows_and_ties(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, start=5), (None, [9.0, 9.0])],
    )
    vectors_df = with_conflicting_columns(vectors_df, "vector", "ids", "score")
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 4)")
    ).drop("sample_recall")
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_different_vectors_with_equal_scores_rank_by_id(spark):
    vectors_df = table(
        spark, VECTOR_SCHEMA, [(n, [1.0, float(n * 7 % 90)]) for n in range(90)]
    )
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 0"),
        SearchConfig(k=5, recall=1, cell_rows=20),
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no rows", "only the query"])
def test_returns_no_rows_without_candidates(spark, rows):
    rows = table(spark, VECTOR_SCHEMA, rows)
    assert find_nearest_neighbours(rows, rows).collect() == []


def test_job_meets_recall_target(spark):
    folder = sample_folder("sf0.1")
    rows = sorted(read_rows(folder, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    result_df = queries.nearest_embeddings(spark, folder)
    assert compute_recall(result_df, vectors, range(0, len(rows), 20), 20) >= 0.9
