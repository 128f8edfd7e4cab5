"""Exact substring deduplication, using a suffix order built by prefix-free parsing.

A substring of `length` bytes is repeated if and only if its suffix shares that many bytes with an
adjacent suffix in the corpus's suffix order. The order is needed only to that depth, and only among
suffixes that could match, so it is built in many small, independent partitions:

1. Parse every text. Suffixes that start in the same phrase are grouped into a *segment*.
2. Bucket the segments. Equal substrings reach the same trigger at the same distance, so their
   segments share a *core* of bytes at a fixed offset from that trigger. Segments with equal cores
   form a bucket, and a segment in a singleton bucket has no repeats.
3. Deduplicate the segments. Those that are equal to the full depth tie in the suffix order. They
   are marked as repeats and collapsed to one representative, regardless of the number of copies.
4. Sort each bucket using the suffix arrays of its dictionary and its parse, and compare adjacent
   suffixes. An oversized bucket is first split into shorter segments, which have longer cores.

Bytes are extracted only from texts with a candidate segment; everything else is shuffled as hashes.
Ties are detected by the 64-bit hashes of both the core and the whole segment.

Repeated word passages are found the same way, after encoding each word as its 48-bit hash. A fixed
number of words then maps to a fixed number of bytes, regardless of word length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    substring,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from cartledger.llm.prefix_free import TRIGGER_BYTES, PrefixFreeParse, sort_suffixes
from cartledger.llm.rows import (
    document_key,
    join_lookup,
    deduplicate_by_key,
    text_or_empty,
)
from cartledger.llm.spans import let, merge_spans, replace_byte_ranges
from cartledger.llm.texts import (
    TokenizedTexts,
    sizes_to_offsets,
    iter_text_chunks,
    pieces,
    concat_ranges,
    build_normalisation_table,
)
from cartledger.operators.joins import join_summary
from cartledger.operators.reshape import union_all
from cartledger.session import delete_materialized, materialize

REPEAT_BYTES = 400

_SEGMENTS_PER_SORT = 1000
_PARTS_PER_SPLIT = 6
_WORD_HASH_BYTES = 6
_MIN_PASSAGE_WORDS = math.ceil(2 * TRIGGER_BYTES / _WORD_HASH_BYTES)
_NORMALISATION_TABLE = build_normalisation_table(rb"[\x20\x09-\x0D]")
# A segment is `width` consecutive suffixes from `start`. Its core begins at `start + lead`.
_SEGMENT_SCHEMA = (
    "document struct<id: long, checksum: long>, start int, width int, lead int,"
    " bucket long, content long"
)


def remove_repeats(
    documents: DataFrame,
    length: int = REPEAT_BYTES,
    *,
    passage_words: int | None = None,
    bucket_size: int = 1000,
    output_col: str = "deduplicated",
) -> DataFrame:
    """Add a struct column `output_col` with the removed byte `spans` and the `kept` bytes.

    A byte of `text` is removed if it lies in a substring of `length` bytes that also occurs at
    another position, in any document. All occurrences are removed, and substrings never cross
    documents. `kept` is binary because a span boundary may fall inside a character. `bucket_size`
    limits the size of each sort and does not affect the result.

    A repeated passage of many short words can still be too short to remove. If `passage_words` is
    set, the struct also has `passages`: the zero-based word ranges covered by a sequence of that
    many words that also occurs elsewhere. Words are split on whitespace, and A-Z are lowercased.
    This requires a second search of the input and does not change what is removed.

    Null text is treated as empty, and texts are never truncated. IDs may be null or duplicated. A
    duplicate row counts as another copy of its text, and both rows are returned. Empty input returns
    no rows. Other columns are preserved, but an existing `output_col` is overwritten.
    """
    if length < 2 * TRIGGER_BYTES:
        raise ValueError(f"Repeats must be {2 * TRIGGER_BYTES} bytes or longer")
    if passage_words is not None and passage_words < _MIN_PASSAGE_WORDS:
        raise ValueError(f"Passages must be {_MIN_PASSAGE_WORDS} words or longer")
    texts = documents.select(
        document_key().alias("document"), col("text").cast("binary")
    )
    repeats = _find_byte_and_word_repeats(texts, length, passage_words, bucket_size)
    joined = join_lookup(documents, document_key(), repeats, output_col)
    spans = coalesce(col(output_col).spans, array())
    deduplicated_text = replace_byte_ranges(
        text_or_empty(), spans.start, spans.end, array_repeat(lit(""), size(spans))
    )
    result = struct(
        spans.alias("spans"), deduplicated_text.cast("binary").alias("kept")
    )
    if passage_words is not None:
        result = result.withField(
            "passages", coalesce(col(output_col).passages, array())
        )
    return joined.withColumn(output_col, result)


def _find_byte_and_word_repeats(
    texts: DataFrame, length: int, passage_words: int | None, bucket_size: int
) -> DataFrame:
    """Return repeated byte and word spans in one lookup table, so each text is joined only once."""
    spans = _find_repeated_spans(
        texts.filter(F.length("text") >= length), length, bucket_size
    )
    if passage_words is None:
        return spans.select("key", struct("spans").alias("value"))
    passages = _find_repeated_spans(
        texts, passage_words * _WORD_HASH_BYTES, bucket_size, _WORD_HASH_BYTES
    )
    joined = spans.join(passages.toDF("key", "passages"), "key", "full")
    repeats = materialize(
        joined.select("key", struct("spans", "passages").alias("value"))
    )
    delete_materialized(spans, passages)
    return repeats


def _find_repeated_spans(
    texts: DataFrame, length: int, bucket_size: int, unit: int = 1
) -> DataFrame:
    """Return the maximal repeated `spans` of each document (`key`) that has any.

    If `unit` is `_WORD_HASH_BYTES`, texts are encoded with `_encode_word_hashes` and spans are
    measured in words.
    """
    segments = _drop_singleton_buckets(
        texts.mapInArrow(
            partial(_parse_batches, length=length, unit=unit), _SEGMENT_SCHEMA
        )
    )
    tied_spans, candidates = _collapse_ties(segments, length)
    excerpts = materialize(_with_excerpts(candidates, texts, length, unit))
    delete_materialized(segments, candidates)
    span_dfs = [tied_spans]
    granularity = _initial_granularity(length)
    while True:
        is_sortable = (col("rivals") <= bucket_size) | lit(granularity == 1)
        span_dfs.append(
            materialize(_sort_and_compare(excerpts.filter(is_sortable), length, unit))
        )
        if excerpts.filter(~is_sortable).isEmpty():
            break
        granularity = math.ceil(granularity / _PARTS_PER_SPLIT)
        segments = _drop_singleton_buckets(
            _split_segments(excerpts.filter(~is_sortable), granularity, length)
        )
        delete_materialized(excerpts)
        tied_spans, excerpts = _collapse_ties(segments, length)
        delete_materialized(segments)
        span_dfs.append(tied_spans)
    span = _align_span_to_units(col("span"), unit)
    spans_by_document = (
        union_all(span_dfs).groupBy("document").agg(collect_set(span).alias("spans"))
    )
    merged_spans = materialize(
        spans_by_document.select("document", merge_spans(col("spans"))).toDF(
            "key", "spans"
        )
    )
    delete_materialized(excerpts, *span_dfs)
    return merged_spans


def _drop_singleton_buckets(segments: DataFrame) -> DataFrame:
    """Keep only the segments that share a bucket with another segment."""
    all_segments = materialize(segments)
    shared_buckets = materialize(
        all_segments.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    filtered = materialize(all_segments.join(shared_buckets, "bucket", "left_semi"))
    delete_materialized(all_segments, shared_buckets)
    return filtered


def _collapse_ties(segments: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate segments and the deduplicated candidates left to compare.

    Candidates come from buckets with more than one distinct segment, as counted in `rivals`.
    """
    dedup_keys = ["bucket", "content"]
    representative = F.min(struct(*segments.drop(*dedup_keys).columns)).alias("example")
    distinct_segments = materialize(
        segments.groupBy(dedup_keys).agg(count("*").alias("copies"), representative)
    )
    duplicates = segments.join(
        distinct_segments.filter("copies > 1"), dedup_keys, "left_semi"
    )
    span = _build_span(col("start"), col("start") + col("width") - 1, length)
    buckets = (
        distinct_segments.groupBy("bucket")
        .agg(count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    candidates = join_summary(distinct_segments, buckets, "bucket").select(
        "bucket", "rivals", "example.*"
    )
    results = materialize(duplicates.select("document", span)), materialize(candidates)
    delete_materialized(distinct_segments)
    return results


def _with_excerpts(
    segments: DataFrame, texts: DataFrame, length: int, unit: int
) -> DataFrame:
    """Add an `excerpt` of the bytes each segment's substrings cover, joining each text only once."""
    fields = struct(*segments.drop("document").columns)
    segments_by_document = materialize(
        segments.groupBy("document").agg(collect_list(fields).alias("wanted"))
    )
    matched_texts = deduplicate_by_key(
        texts.join(segments_by_document, "document"), "document"
    )
    if unit == _WORD_HASH_BYTES:
        matched_texts = matched_texts.mapInArrow(
            _encode_word_hashes, matched_texts.schema
        )

    def extract_excerpts(text: Column) -> Column:
        return transform(
            "wanted",
            lambda segment: segment.withField(
                "excerpt",
                substring(text, segment.start + 1, segment.width + length - 1),
            ),
        )

    return matched_texts.select("document", inline(let(col("text"), extract_excerpts)))


def _split_segments(segments: DataFrame, granularity: int, length: int) -> DataFrame:
    """Split segments into parts of at most `granularity` suffixes.

    Boundaries are measured backwards from the core so that they align across a bucket.
    """
    parts = segments.withColumn(
        "core", explode(sequence("lead", lit(0), lit(-granularity)))
    )
    core = col("core")
    offset = greatest(core - granularity + 1, lit(0))
    width = least(core + 1, "width") - offset
    excerpt = substring("excerpt", offset + 1, width + length - 1)
    return parts.filter(width > 0).select(
        "document",
        (col("start") + offset).alias("start"),
        width.alias("width"),
        (core - offset).alias("lead"),
        xxhash64(
            "bucket", substring("excerpt", core + 1, length - granularity + 1)
        ).alias("bucket"),
        xxhash64(excerpt).alias("content"),
        excerpt.alias("excerpt"),
    )


def _sort_and_compare(segments: DataFrame, length: int, unit: int) -> DataFrame:
    """Return the span of each segment's repeated substrings, sorting buckets in batches."""

    def find_repeat_bounds(partition: pa.Table) -> pa.Table:
        widths = partition["width"].to_numpy()
        starts = partition["start"].to_numpy()
        segment_indices, offsets = _find_repeated_suffixes(
            partition["excerpt"].to_pylist(), widths, length, unit
        )
        first = widths.copy()
        last = np.full_like(widths, -1)
        np.minimum.at(first, segment_indices, offsets.astype(widths.dtype))
        np.maximum.at(last, segment_indices, offsets.astype(widths.dtype))
        bounds = {
            "document": partition["document"],
            "first": starts + first,
            "last": starts + last,
        }
        return pa.table(bounds).filter(last >= 0)

    num_partitions = segments.count() // _SEGMENTS_PER_SORT + 1
    partitioned = segments.select(
        pmod("bucket", lit(num_partitions)).alias("part"),
        "document",
        "start",
        "width",
        "excerpt",
    )
    schema = "document struct<id: long, checksum: long>, first int, last int"
    repeats = partitioned.groupBy("part").applyInArrow(find_repeat_bounds, schema)
    # A segment's width is less than `length`, so its first and last repeats form a contiguous span.
    return repeats.select("document", _build_span(col("first"), col("last"), length))


def _build_span(first_start: Column, last_start: Column, length: int) -> Column:
    return struct(first_start.alias("start"), (last_start + length).alias("end")).alias(
        "span"
    )


def _align_span_to_units(span: Column, unit: int) -> Column:
    """Convert a byte span to units, rounding inwards as word hashes may share a prefix or suffix."""
    start = ceil(span.start / unit)
    end = floor(span.end / unit)
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _trigger_modulus(length: int, unit: int) -> int:
    """Return a target phrase size in bytes that leaves very few substrings without a trigger.

    Fewer substrings start at word boundaries than at bytes, so word-level phrases can be longer.
    """
    return max((length - TRIGGER_BYTES) // (4 if unit == _WORD_HASH_BYTES else 6), 2)


def _initial_granularity(length: int) -> int:
    return math.ceil((length - TRIGGER_BYTES) / 2)


def _encode_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with the concatenated hashes of its words."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words = TokenizedTexts.of(texts, _NORMALISATION_TABLE)
            encoded = words.as_array().dictionary_encode()
            hashes = np.fromiter(
                map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), "<u8"
            )
            hash_bytes = hashes[encoded.indices.to_numpy(), None].view(np.uint8)[
                :, :_WORD_HASH_BYTES
            ]
            text = pieces(
                hash_bytes.tobytes(), sizes_to_offsets(words.counts) * _WORD_HASH_BYTES
            ).cast(pa.binary())
            yield batch[rows].set_column(
                batch.schema.get_field_index("text"), "text", text
            )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], length: int, unit: int
) -> Iterator[pa.RecordBatch]:
    for batch in _encode_word_hashes(batches) if unit == _WORD_HASH_BYTES else batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            parse = PrefixFreeParse.of(texts, _trigger_modulus(length, unit))
            starts, widths, core_starts, granularities = _build_segments(
                parse, length, unit
            )
            text_indices = np.searchsorted(parse.bounds, starts, "right") - 1
            content_hashes = _hash_byte_ranges(parse.data, starts, widths + length - 1)
            keep_indices, widths = _merge_repeated_segments(
                text_indices, content_hashes, starts, widths
            )
            yield pa.record_batch(
                {
                    "document": batch["document"][rows].take(
                        text_indices[keep_indices]
                    ),
                    "start": np.int32(starts - parse.bounds[text_indices])[
                        keep_indices
                    ],
                    "width": np.int32(widths),
                    "lead": np.int32(core_starts - starts)[keep_indices],
                    "bucket": _hash_byte_ranges(
                        parse.data,
                        core_starts[keep_indices],
                        length - granularities[keep_indices] + 1,
                    ),
                    "content": content_hashes[keep_indices],
                }
            )


def _merge_repeated_segments(
    text_indices: np.ndarray,
    content_hashes: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each run of redundant segments into its first; return the remaining indices and widths.

    A segment is redundant if it has already occurred twice in the same text, as most do in periodic
    text. It is guaranteed to be a tie and is never chosen as the representative.
    """
    order = np.lexsort((content_hashes, text_indices))
    third, first = order[2:], order[:-2]
    is_redundant = np.zeros(len(order), bool)
    is_redundant[third] = (text_indices[third] == text_indices[first]) & (
        content_hashes[third] == content_hashes[first]
    )
    keep_indices = np.flatnonzero(~(is_redundant & np.roll(is_redundant, 1)))
    return (
        keep_indices,
        np.maximum.reduceat(starts + widths, keep_indices) - starts[keep_indices],
    )


def _build_segments(parse: PrefixFreeParse, length: int, unit: int) -> np.ndarray:
    """Build ordered segments that cover all suffixes of at least `length` bytes.

    The result's rows are start, width, core start and granularity. A phrase's suffixes are grouped
    by distance from its closing trigger: up to the granularity, up to twice the granularity, and
    individually if the trigger is too far away to lie within the substring. An individual suffix
    that starts inside a word cannot begin a passage and is skipped.
    """
    granularity = _initial_granularity(length)
    max_distance = length - TRIGGER_BYTES
    stops = np.minimum(parse.stops, parse.bounds[parse.texts + 1] - length + 1)
    parts = []
    for near, far in ((0, granularity), (granularity, max_distance)):
        starts = np.maximum(parse.starts, parse.stops - far)
        widths = np.minimum(stops, parse.stops - near) - starts
        columns = np.stack(
            [starts, widths, parse.stops - near - 1, np.full_like(starts, granularity)]
        )
        parts.append(columns[:, parse.closed & (widths > 0)])
    singleton_counts = (
        np.minimum(stops, parse.stops - max_distance * parse.closed) - parse.starts
    )
    singletons = concat_ranges(parse.starts, np.maximum(singleton_counts, 0))
    singletons = singletons[singletons % unit == 0]
    parts.append(
        np.stack(
            [singletons, np.ones_like(singletons), singletons, np.ones_like(singletons)]
        )
    )
    segments = np.hstack(parts)
    return segments[:, np.argsort(segments[0], kind="stable")]


def _hash_byte_ranges(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    byte_ranges = zip(starts.tolist(), (starts + sizes).tolist())
    return np.array(
        [xxh3_64_intdigest(data[start:end]) for start, end in byte_ranges], np.uint64
    ).view(np.int64)


def _find_repeated_suffixes(
    excerpts: list[bytes], widths: np.ndarray, length: int, unit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the excerpt index and offset of suffixes sharing `length` bytes with an adjacent one."""
    parse = PrefixFreeParse.of(excerpts, _trigger_modulus(length, unit))
    order = sort_suffixes(parse, widths)
    # Phrase suffixes are prefix-free and end within the substring, so unequal ones cannot match.
    candidates = np.flatnonzero(order.ranks[:-1] == order.ranks[1:])
    pair_keys = order.texts[candidates] * len(excerpts) + order.texts[candidates + 1]
    unique_pairs, pair_indices = np.unique(pair_keys, return_inverse=True)
    windows = sliding_window_view(
        np.frombuffer(parse.data + bytes(length), np.uint8), length
    )
    left, right = (
        windows[order.phrase_ends[side]] for side in divmod(unique_pairs, len(excerpts))
    )
    mismatches = left != right
    common_prefix_lengths = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), length
    )
    bytes_in_phrase = (order.phrase_ends - parse.bounds[:-1])[
        order.texts[candidates]
    ] - order.offsets[candidates]
    candidates = candidates[
        bytes_in_phrase + common_prefix_lengths[pair_indices] >= length
    ]
    repeated = np.concatenate([candidates, candidates + 1])
    return order.texts[repeated], order.offsets[repeated]
