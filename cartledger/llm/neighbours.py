"""Approximate maximum inner product search using multi-probe LSH with p-stable hash tables.

Every row is indexed in every hash table, and each table's buckets are partitioned into cells.
Queries are routed to the cells containing the buckets they probe, and each cell ranks its
candidates by exact inner product. The top results are then merged across cells and tables. Skewed
cells are salted into pieces of rows and blocks of queries, which bounds task size without dropping
candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    hypot,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from cartledger.llm.stable_hashing import HashTables, TrainingSample, fit_tables
from cartledger.llm.texts import (
    sizes_to_offsets,
    build_list_array,
    get_parent_indices,
    concat_ranges,
    iter_batch_slices,
)
from cartledger.session import delete_materialized, materialize

_QUERY_BATCH_SIZE = 128
_SCORE_BATCH_SIZE = 1_000_000
_INNER_PRODUCT_BATCH_SIZE = 16_000
_CELL_KEYS = ["table", "cell"]
_NEIGHBOURS_SCHEMA = "query_id long, found array<struct<cost: double, vec_id: long>>"


@dataclass(frozen=True)
class SearchConfig:
    """Neighbour count, target recall and resource limits for a search."""

    k: int = 20
    recall: float = 0.95
    """Target recall that the hash tables must reach on the sampled queries."""
    sample_size: int = 256
    """Number of rows, and of brute-force queries, sampled to fit the hash tables."""
    tables: int = 4
    most_probes: int = 256
    """Maximum probes per query and table. Buckets are widened if this is not enough."""
    cell_rows: int = 8192
    """Approximate row count, and approximate maximum query count, that a task compares at once."""


def find_nearest_neighbours(
    rows: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find each query's approximate top `k` rows by inner product, excluding its own id.

    Both inputs need `vec_id` and `embedding`. The result has `query_id`, a 1-based `rank`, `vec_id`,
    the exact double-precision `score`, and `sample_recall`, the recall against brute force on the
    sampled queries. Queries with fewer than `k` results fall back to exhaustive search.

    Ties go to the smaller id. Rows are dropped if the id is null or the vector is null, empty, all
    zeros, or has a null or non-finite component. Ids are deduplicated, keeping the minimum vector.
    Shorter vectors are zero-padded. Empty input returns no rows; other columns are ignored.
    """
    rows = materialize(_select_valid_vectors(rows))
    queries = materialize(_select_valid_vectors(queries))
    index = _VectorIndex(rows, queries, config)
    query_sample_df = materialize(_sample_by_hash(queries, config.sample_size))
    ground_truth_df = index.search(query_sample_df, index.exhaustive)
    pairs = (
        _explode_ranked_neighbours(ground_truth_df)
        .join(rows, "vec_id")
        .join(query_sample_df.toDF("query_id", "query"), "query_id")
    )
    # Safe to collect: at most `k` rows per sampled query.
    pairs = pairs.toArrow().sort_by([("query_id", "ascending"), ("rank", "ascending")])
    tables, recall = index.exhaustive, 1.0
    if pairs.num_rows:
        row_sample = _sample_by_hash(rows, config.sample_size).toArrow()
        columns = row_sample["vector"], pairs["query"], pairs["vector"]
        matrices = (_to_matrix(column, index.dimension) for column in columns)
        sample = TrainingSample(*matrices, index.size, index.exhaustive.radius)
        tables, recall = fit_tables(
            sample, config.recall, config.tables, config.most_probes
        )
    delete_materialized(rows, query_sample_df, ground_truth_df)

    neighbours_df = index.search(queries, tables).filter(size("found") == config.k)
    incomplete_df = materialize(
        queries.join(neighbours_df, col("vec_id") == col("query_id"), "left_anti")
    )
    if not incomplete_df.isEmpty():
        neighbours_df = neighbours_df.unionByName(
            index.search(incomplete_df, index.exhaustive)
        )
    delete_materialized(queries, incomplete_df, index.vectors)
    return _explode_ranked_neighbours(neighbours_df).withColumn(
        "sample_recall", lit(recall)
    )


class _VectorIndex:
    """Deduplicated vectors that can be searched with any set of hash tables."""

    def __init__(
        self, rows: DataFrame, queries: DataFrame, config: SearchConfig
    ) -> None:
        self._search = config
        # Identical vectors tie, so only the `k` smallest ids other than the query's own can rank.
        row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        pruned_df = rows.withColumn("place", row_number).filter(
            col("place") <= config.k + 1
        )
        ids = sort_array(collect_list("vec_id")).alias("ids")
        self.vectors = materialize(pruned_df.groupBy("vector").agg(ids))
        norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
        max_dimension = F.max(size("vector"))
        self.size, radius, row_dimension = self.vectors.agg(
            count("*"), F.max(norm), max_dimension
        ).first()
        self.dimension = max(
            row_dimension or 1, queries.agg(max_dimension).first()[0] or 1
        )
        self.exhaustive = HashTables.exhaustive(self.dimension, radius or 1.0)

    def search(self, queries: DataFrame, tables: HashTables) -> DataFrame:
        """Materialize each `query_id` with its top `k` matches (`found`) in the probed buckets."""
        k = self._search.k
        dimension = self.dimension
        cell_rows = self._search.cell_rows
        num_cells = math.ceil(max(self.size, 1) / cell_rows)

        def compute_buckets(column: pa.Array) -> pa.Array:
            keys = tables.buckets(_to_matrix(column, dimension))
            return build_list_array(np.full(len(keys), keys.shape[1]), keys.ravel())

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                    yield _build_cell_probes(
                        batch.slice(start, _QUERY_BATCH_SIZE),
                        tables,
                        num_cells,
                        dimension,
                    )

        def rank_candidates(entries: pa.Table, probes: pa.Table) -> pa.Table:
            return _rank_in_cell(entries, probes, k, dimension)

        keys = posexplode(arrow_udf(compute_buckets, "array<long>")("vector")).alias(
            "table", "bucket"
        )
        entries_df = self.vectors.select("*", keys).withColumn(
            "cell", pmod("bucket", lit(num_cells))
        )
        schema = f"{queries.schema.toDDL()}, table int, cell long, buckets array<long>"
        probes_df = materialize(queries.mapInArrow(generate_probes, schema))
        piece_counts_df = entries_df.groupBy(_CELL_KEYS).agg(
            ceil(count("*") / (2 * cell_rows)).alias("pieces")
        )
        block_counts_df = probes_df.groupBy(_CELL_KEYS).agg(
            ceil(count("*") / cell_rows).alias("blocks")
        )
        salt_counts_df = materialize(piece_counts_df.join(block_counts_df, _CELL_KEYS))
        entries_df = entries_df.join(salt_counts_df, _CELL_KEYS).withColumns(
            {"piece": _hash_salt("pieces", "ids"), "block": _explode_salts("blocks")}
        )
        salted_probes_df = probes_df.join(
            salt_counts_df.toDF(*salt_counts_df.columns), _CELL_KEYS
        ).withColumns(
            {"piece": _explode_salts("pieces"), "block": _hash_salt("blocks", "vec_id")}
        )
        group_keys = [*_CELL_KEYS, "piece", "block"]
        ranked_df = (
            entries_df.groupBy(group_keys)
            .cogroup(salted_probes_df.groupBy(group_keys))
            .applyInArrow(rank_candidates, _NEIGHBOURS_SCHEMA)
        )
        candidates = sort_array(flatten(collect_list("found")))
        # A row appears at most once per hash table, so it is safe to truncate before deduplicating.
        top_k = F.slice(
            array_distinct(F.slice(candidates, 1, k * len(tables.offsets))), 1, k
        )
        neighbours_df = materialize(
            ranked_df.groupBy("query_id").agg(top_k.alias("found"))
        )
        delete_materialized(probes_df, salt_counts_df)
        return neighbours_df


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    # The NaN check yields null for an array with a null element, so those rows are dropped too.
    has_no_nan = ~array_contains("embedding", lit(math.nan).cast("float"))
    is_valid = has_no_nan & (max_abs > 0) & (max_abs < math.inf)
    valid_df = (
        df.select(col("vec_id").cast("long"), "embedding").dropna().filter(is_valid)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("vector"))


def _sample_by_hash(rows: DataFrame, sample_size: int) -> DataFrame:
    return rows.orderBy(xxhash64("vec_id")).limit(sample_size)


def _explode_ranked_neighbours(neighbours_df: DataFrame) -> DataFrame:
    return neighbours_df.select(
        "query_id", posexplode("found").alias("place", "row")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "row.vec_id",
        (0.0 - col("row.cost")).alias("score"),
    )


def _hash_salt(count_col: str, key_col: str) -> Column:
    return pmod(xxhash64(key_col), count_col)


def _explode_salts(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    sizes, values = _flatten_lists(column)
    matrix = np.zeros((len(sizes), dimension))
    matrix[np.arange(dimension) < sizes[:, None]] = values
    return matrix


def _flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list lengths and flattened values of a list column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.value_lengths().to_numpy(), column.flatten().to_numpy()


def _build_cell_probes(
    queries: pa.RecordBatch, tables: HashTables, num_cells: int, dimension: int
) -> pa.RecordBatch:
    """Build one row per query and probed cell, listing the buckets to probe in that cell."""
    keys = tables.probe_sequences(_to_matrix(queries["vector"], dimension))
    shape = (*keys.shape[:2], num_cells)
    query_idx, table_idx, _ = np.indices(keys.shape)
    group_ids = np.ravel_multi_index(
        (query_idx, table_idx, keys % num_cells), shape
    ).ravel()
    unique_group_ids, sizes = np.unique(group_ids, return_counts=True)
    query_idx, table_idx, cell_idx = np.unravel_index(unique_group_ids, shape)
    buckets = build_list_array(
        sizes, keys.ravel()[np.argsort(group_ids, kind="stable")]
    )
    columns = [
        *queries.take(query_idx).columns,
        pa.array(np.int32(table_idx)),
        pa.array(cell_idx),
        buckets,
    ]
    return pa.record_batch(columns, [*queries.schema.names, *_CELL_KEYS, "buckets"])


def _rank_in_cell(
    entries: pa.Table, probes: pa.Table, k: int, dimension: int
) -> pa.Table:
    entries = entries.sort_by("bucket")
    keys = entries["bucket"].to_numpy()
    vectors = _to_matrix(entries["vector"], dimension)
    query_ids = probes["vec_id"].to_numpy()
    queries = _to_matrix(probes["vector"], dimension)
    id_counts, ids = _flatten_lists(entries["ids"])
    id_offsets = sizes_to_offsets(id_counts)

    parts = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
    for query_idx, row_idx in _iter_candidate_pairs(
        keys, vectors, queries, *_flatten_lists(probes["buckets"]), k + 1
    ):
        pair_idx = get_parent_indices(id_counts[row_idx])
        cost = (
            0.0
            - _compute_inner_products(queries, query_idx, vectors, row_idx)[pair_idx]
        )
        query_idx = query_idx[pair_idx]
        neighbour_ids = ids[concat_ranges(id_offsets[row_idx], id_counts[row_idx])]
        order = np.lexsort((neighbour_ids, cost, query_idx))
        order = order[(neighbour_ids != query_ids[query_idx])[order]]
        top_k = order[concat_ranges(0, np.bincount(query_idx[order])) < k]
        parts.append((query_idx[top_k], cost[top_k], neighbour_ids[top_k]))
    query_idx, cost, neighbour_ids = map(np.concatenate, zip(*parts))
    neighbours = pa.StructArray.from_arrays([cost, neighbour_ids], ["cost", "vec_id"])
    counts = np.bincount(query_idx, minlength=len(queries))
    return pa.table(
        {"query_id": probes["vec_id"], "found": build_list_array(counts, neighbours)}
    )


def _iter_candidate_pairs(
    keys: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    probe_counts: np.ndarray,
    probe_keys: np.ndarray,
    top_n: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, row) index pairs that may rank in a query's `top_n`, in batches of queries.

    `probe_keys` holds the flattened bucket keys and `probe_counts` the number per query. All queries
    probing a bucket are scored with one matrix product. A row is pruned only if it falls short of
    the top scores by more than the floating-point tolerance.
    """
    bucket_starts = np.searchsorted(keys, probe_keys)
    bucket_sizes = np.searchsorted(keys, probe_keys, "right") - bucket_starts
    probe_query_idx = get_parent_indices(probe_counts)
    probe_offsets = sizes_to_offsets(probe_counts)
    tolerance = 1e-12 * np.abs(vectors).max(initial=0) * np.abs(queries).sum(axis=1)
    # Running top scores per query, with the lowest in column 0.
    top_scores = np.full((len(queries), top_n), -np.inf)
    for batch in iter_batch_slices(
        np.diff(sizes_to_offsets(bucket_sizes)[probe_offsets]), _SCORE_BATCH_SIZE
    ):
        probe_idx = np.arange(probe_offsets[batch.start], probe_offsets[batch.stop])
        probe_idx = probe_idx[np.argsort(probe_keys[probe_idx])]
        candidates = []
        for bucket_probes in np.split(
            probe_idx, np.flatnonzero(np.diff(probe_keys[probe_idx])) + 1
        ):
            bucket_query_idx = probe_query_idx[bucket_probes]
            start = bucket_starts[bucket_probes[0]]
            scores = (
                queries[bucket_query_idx]
                @ vectors[start : start + bucket_sizes[bucket_probes[0]]].T
            )
            merged_scores = np.hstack([top_scores[bucket_query_idx], scores])
            merged_scores.partition(-top_n)
            top_scores[bucket_query_idx] = merged_scores[:, -top_n:]
            query_idx, row_idx = np.nonzero(
                scores
                >= (merged_scores[:, -top_n] - tolerance[bucket_query_idx])[:, None]
            )
            candidates.append(
                (
                    bucket_query_idx[query_idx],
                    start + row_idx,
                    scores[query_idx, row_idx],
                )
            )
        query_idx, row_idx, candidate_scores = map(np.concatenate, zip(*candidates))
        keep_mask = candidate_scores >= top_scores[query_idx, 0] - tolerance[query_idx]
        yield query_idx[keep_mask], row_idx[keep_mask]


def _compute_inner_products(
    queries: np.ndarray, query_idx: np.ndarray, vectors: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each (query, row) pair.

    Sums in component order so that scores are reproducible across hash tables and machines.
    """
    scores = np.empty(len(row_idx))
    for batch in iter_batch_slices(
        np.full(len(row_idx), vectors.shape[1]), _INNER_PRODUCT_BATCH_SIZE
    ):
        scores[batch] = np.cumsum(
            queries[query_idx[batch]] * vectors[row_idx[batch]], axis=1
        )[:, -1]
    return scores
