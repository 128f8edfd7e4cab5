"""Benchmark contamination detection using a prefix-filtered set join (Xiao et al., 2008).

Each window of a benchmark item is a set of word shingles. If a matching document span can miss at
most `m` of them, it must contain one of any `m + 1`, so only the `m + 1` with the lowest corpus
frequency need to be joined. Each shingle match gives a candidate start position for the window.
Position and length filters prune candidates that do not fit, and the rest are verified word by word.

The corpus is scanned twice, to count shingles and to probe the index, and its text is not shuffled.
The benchmark is broadcast in blocks of bounded size; each additional block costs two more scans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from cartledger.llm.rows import join_lookup, get_unused_column_name, text_or_empty
from cartledger.llm.sharding import assign_shards
from cartledger.llm.spans import total_span_length, merge_spans
from cartledger.llm.texts import (
    TokenizedTexts,
    sizes_to_offsets,
    iter_text_chunks,
    build_list_array,
    get_parent_indices,
    concat_ranges,
    iter_batch_slices,
    build_normalisation_table,
)
from cartledger.operators.reshape import union_all
from cartledger.session import materialize, broadcast_by_value

BLOCK_BYTES = 4 << 20

# Every non-alphanumeric ASCII character is a word delimiter.
_NORMALISATION_TABLE = build_normalisation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_NO_WORD_ID = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CANDIDATE_BATCH_SIZE = 100_000
_MATCHES_SCHEMA = (
    "n_words long, spans array<struct<start: int, end: int>>, item_ids array<string>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching benchmark passages and flagging contaminated documents."""

    window_words: int = 13
    """Sliding window size in words. A shorter benchmark item forms a single window."""
    shingle_words: int = 5
    containment: float = 1.0
    """Fraction of a window's shingles that must match in position; 1 requires an exact match."""
    percent: int = 5
    """A document is contaminated if matches cover at least this percentage of its words."""

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "Shingles must fit in a window, and containment lie in (0, 1]"
            )


def with_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    block_bytes: int = BLOCK_BYTES,
    output: str = "overlap",
) -> DataFrame:
    """Add a struct column `output` describing the overlap between each `text` and `benchmark`.

    The struct contains `n_words`, the matched word `spans`, their total length `n_hit`, the sorted
    `item_ids` (as strings) of matching items, and `contaminated`. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. Texts are never truncated.

    Null or empty text has no words: such documents are clean, and such items have no windows.
    Document rows are evaluated independently, regardless of ID. Items that share an ID count as
    one, and items with a null ID produce matches but are not listed. An empty benchmark leaves all
    documents clean, and empty input returns no rows. Other columns are preserved, except that an
    existing `output` column is replaced.
    """
    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    texts = documents.select("text")
    temp_col = get_unused_column_name(documents, f"{output}_earlier")
    matches = col(output)
    spans, item_ids = matches.spans, matches.item_ids
    if earlier_blocks:
        documents = join_lookup(
            documents,
            _text_digest(),
            _find_matches_by_text(texts, earlier_blocks, rule),
            temp_col,
        )
        spans = coalesce(merge_spans(concat(spans, col(temp_col).spans)), spans)
        item_ids = coalesce(array_union(item_ids, col(temp_col).item_ids), item_ids)
    n_hit = total_span_length(spans)
    overlap = struct(
        matches.n_words.alias("n_words"),
        spans.alias("spans"),
        n_hit.alias("n_hit"),
        sort_array(item_ids).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= rule.percent * matches.n_words)).alias(
            "contaminated"
        ),
    )
    matched = documents.withColumn(
        output, _build_match_expression(texts, last_block, rule)
    )
    return matched.withColumn(output, overlap).drop(temp_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Drop the documents that `with_overlap` flags with these `options`; keep the rest unchanged."""
    overlap_col = get_unused_column_name(documents, "overlap")
    annotated = with_overlap(documents, benchmark, output=overlap_col, **options)
    return annotated.where(~col(overlap_col).contaminated).drop(overlap_col)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks of at most `block_bytes`, unless a single item is larger."""
    items = benchmark.select(col("item_id").cast("string"), "text").where(
        col("text") != ""
    )
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        return [items]
    sharded = materialize(
        assign_shards(items.distinct(), block_bytes, items.columns, item_bytes)
    )
    shards = sharded.select("shard").distinct().collect()
    return [
        sharded.where(col("shard") == shard).select(items.columns)
        for (shard,) in shards
    ]


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _find_matches_by_text(
    texts: DataFrame, blocks: list[DataFrame], rule: ContaminationRule
) -> DataFrame:
    """Build a lookup table of matches keyed by text digest, processing one block at a time."""
    results = []
    for block in blocks:
        matched = texts.select(
            _text_digest().alias("key"),
            _build_match_expression(texts, block, rule).alias("found"),
        )
        results.append(materialize(matched.where(size("found.spans") > 0).distinct()))
    agg_exprs = (
        flatten(collect_list(f"found.{x}")).alias(x) for x in ("spans", "item_ids")
    )
    return materialize(
        union_all(results).groupBy("key").agg(struct(*agg_exprs).alias("value"))
    )


def _build_match_expression(
    texts: DataFrame, block: DataFrame, rule: ContaminationRule
) -> Column:
    """Build an expression matching `text` against one block. Eagerly counts shingles in `texts`."""
    windows = _BenchmarkWindows(block.toArrow(), rule)
    broadcast_windows = broadcast_by_value(texts.sparkSession, windows)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = broadcast_windows.value
        counts = np.zeros(len(windows.shingles), np.int64)
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                np.add.at(counts, windows.scan(chunk).shingles, 1)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"shingle": seen_ids, "count": counts[seen_ids]})

    partial_counts = texts.mapInArrow(count_shingles, "shingle long, count long")
    # Collects at most one row per shingle in the block.
    totals = (
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    )
    frequencies = np.zeros(len(windows.shingles), np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["count"].to_numpy()
    broadcast_index = broadcast_by_value(
        texts.sparkSession, _PrefixIndex(windows, frequencies)
    )

    def probe(column: pa.Array) -> pa.Array:
        windows = broadcast_windows.value
        index = broadcast_index.value
        return pa.concat_arrays(
            [
                _probe_index(chunk, windows, index)
                for _, chunk in iter_text_chunks(column)
            ]
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return arrow_udf(probe, _MATCHES_SCHEMA).asNondeterministic()("text")


@dataclass(frozen=True)
class _ShingleScan:
    """Texts encoded as word IDs, with the start positions of matching benchmark shingles."""

    words: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    shingles: np.ndarray


class _BenchmarkWindows:
    """The distinct windows of a benchmark block, encoded as word IDs and shingle IDs."""

    def __init__(self, items: pa.Table, rule: ContaminationRule) -> None:
        self.rule = rule
        words = TokenizedTexts.of(
            items["text"].cast(pa.large_binary()).to_pylist(), _NORMALISATION_TABLE
        )
        encoded = words.as_array().dictionary_encode()
        self.vocabulary = encoded.dictionary

        window_sizes = np.minimum(words.counts, rule.window_words)
        window_counts = (words.counts - window_sizes + 1) * (window_sizes > 0)
        item_indices = get_parent_indices(window_counts)
        offsets = np.arange(rule.window_words)
        positions = (
            concat_ranges(sizes_to_offsets(words.counts)[:-1], window_counts)[:, None]
            + offsets
        )
        padded = encoded.indices.to_numpy().take(positions, mode="clip")
        padded[offsets >= window_sizes[item_indices, None]] = _NO_WORD_ID
        self.words, window_ids = np.unique(padded, axis=0, return_inverse=True)
        self.lengths = (self.words != _NO_WORD_ID).sum(axis=1)
        self.item_ids = items["item_id"].combine_chunks().cast(pa.string())
        self.items = build_list_array(
            np.bincount(window_ids), item_indices[np.argsort(window_ids)]
        )

        self.shingle_counts = np.maximum(self.lengths - rule.shingle_words + 1, 1)
        self.widths = set(np.minimum(self.lengths, rule.shingle_words).tolist())
        shingle_words = sliding_window_view(self.words, rule.shingle_words, axis=1)
        hashes = np.zeros(self.shingle_counts.sum(), np.uint64)
        for word_ids in shingle_words[
            get_parent_indices(self.shingle_counts),
            concat_ranges(0, self.shingle_counts),
        ].T:
            hashes = np.where(
                word_ids == _NO_WORD_ID,
                hashes,
                _extend_shingle_hashes(hashes, word_ids),
            )
        unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        self.shingles = pd.Index(unique_hashes)
        self.shingle_numbers = shingle_ids.astype(np.int32)
        min_matches = np.ceil(
            np.round(rule.containment * self.shingle_counts, 9)
        ).astype(int)
        self.needed = np.maximum(min_matches, 1)

    def scan(self, texts: list[bytes]) -> _ShingleScan:
        words = TokenizedTexts.of(texts, _NORMALISATION_TABLE)
        word_ids = (
            pc.index_in(words.as_array(), self.vocabulary)
            .fill_null(_NO_WORD_ID)
            .to_numpy()
        )
        hashes = np.zeros(len(word_ids) + 1, np.uint64)
        positions = [np.empty(0, int)]
        shingles = [np.empty(0, int)]
        for width in range(1, self.rule.shingle_words + 1):
            hashes = _extend_shingle_hashes(hashes[:-1], word_ids[width - 1 :])
            if width in self.widths:
                shingle_ids = self.shingles.get_indexer(hashes)
                positions.append(np.flatnonzero(shingle_ids >= 0))
                shingles.append(shingle_ids[positions[-1]])
        return _ShingleScan(
            word_ids,
            sizes_to_offsets(words.counts),
            *map(np.concatenate, (positions, shingles)),
        )

    def occur(
        self, window_ids: np.ndarray, word_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Check whether enough shingles of each window match `word_ids` from its start position."""
        expected = self.words[window_ids]
        actual = word_ids.take(
            starts[:, None] + np.arange(expected.shape[1]), mode="clip"
        )
        word_matches = (actual == expected) | (expected == _NO_WORD_ID)
        shingle_matches = sliding_window_view(
            word_matches, self.rule.shingle_words, axis=1
        ).all(axis=2)
        valid_mask = (
            np.arange(shingle_matches.shape[1]) < self.shingle_counts[window_ids, None]
        )
        return (shingle_matches & valid_mask).sum(axis=1) >= self.needed[window_ids]


def _extend_shingle_hashes(hashes: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Extend each shingle hash by one word. False positives from collisions fail verification."""
    return (hashes + (word_ids + 2).astype(np.uint64)) * _HASH_MULTIPLIER


class _PrefixIndex:
    """Inverted index from shingle to (window, offset), covering each window's rarest shingles."""

    def __init__(self, windows: _BenchmarkWindows, frequencies: np.ndarray) -> None:
        shingle_ids = windows.shingle_numbers
        window_ids = get_parent_indices(windows.shingle_counts)
        offsets = concat_ranges(0, windows.shingle_counts)
        frequency_order = np.lexsort(
            (shingle_ids, frequencies[shingle_ids], window_ids)
        )
        prefix = frequency_order[
            offsets <= (windows.shingle_counts - windows.needed)[window_ids]
        ]
        prefix = prefix[np.argsort(shingle_ids[prefix])]
        self.windows = window_ids[prefix]
        self.offsets = offsets[prefix]
        self.counts = np.bincount(shingle_ids[prefix], minlength=len(frequencies))
        self.firsts = sizes_to_offsets(self.counts)[:-1]


def _find_occurrences(
    scan: _ShingleScan, windows: _BenchmarkWindows, index: _PrefixIndex
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text IDs, window IDs and start positions of verified matches in bounded batches."""
    for batch_slice in iter_batch_slices(
        index.counts[scan.shingles], _CANDIDATE_BATCH_SIZE
    ):
        posting_counts = index.counts[scan.shingles[batch_slice]]
        postings = concat_ranges(
            index.firsts[scan.shingles[batch_slice]], posting_counts
        )
        positions = np.repeat(scan.places[batch_slice], posting_counts)
        text_ids = np.searchsorted(scan.bounds, positions, "right") - 1
        window_ids = index.windows[postings]
        starts = positions - index.offsets[postings]
        start_in_bounds = starts >= scan.bounds[text_ids]
        end_in_bounds = (
            starts + windows.lengths[window_ids] <= scan.bounds[text_ids + 1]
        )
        valid = np.flatnonzero(start_in_bounds & end_in_bounds)
        valid = valid[windows.occur(window_ids[valid], scan.words, starts[valid])]
        yield text_ids[valid], window_ids[valid], starts[valid]


def _probe_index(
    texts: list[bytes], windows: _BenchmarkWindows, index: _PrefixIndex
) -> pa.Array:
    scan = windows.scan(texts)
    # Pad each text by one position so that spans in adjacent texts do not merge.
    bounds = scan.bounds + np.arange(len(scan.bounds))
    deltas = np.zeros(bounds[-1], np.int64)
    windows_by_text: dict[int, set[int]] = {}
    for text_ids, window_ids, starts in _find_occurrences(scan, windows, index):
        np.add.at(deltas, starts + text_ids, 1)
        np.add.at(deltas, starts + text_ids + windows.lengths[window_ids], -1)
        for text_id in np.unique(text_ids).tolist():
            windows_by_text.setdefault(text_id, set()).update(
                window_ids[text_ids == text_id].tolist()
            )

    edges = (
        np.flatnonzero(np.diff(np.cumsum(deltas) > 0, prepend=False)).reshape(-1, 2).T
    )
    text_ids = np.searchsorted(bounds, edges[0], "right") - 1
    spans = pa.StructArray.from_arrays(
        list(np.int32(edges - bounds[text_ids])), ["start", "end"]
    )
    item_ids = [[] for _ in texts]
    for text_id, matched_windows in windows_by_text.items():
        item_indices = windows.items.take(list(matched_windows)).flatten().unique()
        item_ids[text_id] = (
            windows.item_ids.take(item_indices).drop_null().unique().to_pylist()
        )
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(scan.bounds)),
            build_list_array(np.bincount(text_ids, minlength=len(texts)), spans),
            pa.array(item_ids, pa.list_(pa.string())),
        ],
        ["n_words", "spans", "item_ids"],
    )
