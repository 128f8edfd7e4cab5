"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

For a radius `r`, every bit position gets a label of `r + 1` bits, and every non-zero vector `v`
of that length defines a mask: the positions whose label has odd parity with `v`. Some `v` is
orthogonal to the labels of any `r` positions, so two fingerprints that differ only there are equal
under its mask. Unlike random masks, this guarantees no false negatives.

Fingerprints are deduplicated first. An oversized bucket is split with new masks over only its
varying bits until it fits in a task. Each bucket emits a spanning forest rather than all pairs.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cartledger.llm.rows import (
    document_key,
    join_lookup,
    deduplicate_by_key,
    get_unused_column_name,
)
from cartledger.llm.texts import (
    TokenizedTexts,
    sizes_to_offsets,
    iter_text_chunks,
    get_parent_indices,
    concat_ranges,
    build_normalisation_table,
)
from cartledger.operators.components import connected_components, union_components
from cartledger.operators.joins import join_summary
from cartledger.operators.reshape import union_all
from cartledger.session import delete_materialized, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 512

_SEED = 42
_ALL_BITS = -1
_NORMALISATION_TABLE = build_normalisation_table(rb"[\x20\x09-\x0D]")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than a shingle
    counts as one shingle, and null or blank text has a fingerprint of zero.
    """

    def fingerprints(column: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(texts, shingle_words)
            for _, texts in iter_text_chunks(column)
        ]
        return pa.array(np.concatenate(chunks))

    return arrow_udf(fingerprints, "long")(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`.
    `component_id` is the smallest `doc_id` in the connected component, including the document's own.

    Texts are never truncated, and null and blank texts are grouped together. Every input row
    produces one output row, including duplicates. `component_id` is null only if all IDs in the
    component are null. Empty input returns no rows, and other columns are ignored.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    return grouped.select(
        col("document.id").alias("doc_id"),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `find_near_duplicate_groups`.

    Rows are returned unchanged. Ties between rows with the same ID and text are broken arbitrarily.
    """
    key_col = get_unused_column_name(documents, "document")
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    representatives = materialize(
        grouped.filter("document = first").select(col("document").alias(key_col))
    )
    deduplicated = deduplicate_by_key(
        documents.withColumn(key_col, document_key()), key_col
    )
    return deduplicated.join(representatives, key_col, "left_semi").drop(key_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return `fingerprint` edges (`a`, `b`) with the same connectivity as all near-duplicate pairs.

    `bucket_size` limits the work per bucket and does not affect the connected components.
    """
    # Any bucket larger than this varies in enough bits for every mask to split it.
    bucket_size = max(bucket_size, 1 << max_distance)

    def build_bucket_masks(varying_bits: pa.Array) -> pa.Array:
        masks = [
            build_covering_masks(max_distance, bits)
            for bits in varying_bits.to_pylist()
        ]
        return pa.array(masks, pa.list_(pa.int64()))

    staged = [materialize(fingerprints.select("fingerprint").distinct())]
    pending = staged[0].withColumn("masks", lit(build_covering_masks(max_distance)))
    edge_dfs = []
    while True:
        entries = pending.select("fingerprint", explode("masks").alias("mask")).select(
            "fingerprint", xxhash64("mask", expr("fingerprint & mask")).alias("bucket")
        )
        if edge_dfs:
            # Deduplicate, since different oversized buckets can produce the same sub-bucket.
            entries = materialize(entries.distinct())
            staged.append(entries)
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = entries.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        shared_buckets = materialize(bucket_stats.filter("size > 1"))
        staged.append(shared_buckets)

        small_bucket_entries = entries.join(
            shared_buckets.filter(col("size") <= bucket_size), "bucket", "left_semi"
        )
        buckets = small_bucket_entries.groupBy("bucket").agg(
            collect_list("fingerprint").alias("members")
        )
        find_edges = partial(_find_spanning_edges, max_distance=max_distance)
        edge_dfs.append(
            materialize(
                buckets.select("members").mapInArrow(find_edges, "a long, b long")
            )
        )

        oversized_buckets = shared_buckets.filter(col("size") > bucket_size)
        if oversized_buckets.isEmpty():
            delete_materialized(*staged)
            return union_all(edge_dfs)
        masks = arrow_udf(build_bucket_masks, "array<long>")("varying")
        pending = entries.join(
            oversized_buckets.select("bucket", masks.alias("masks")), "bucket"
        )


def build_covering_masks(max_distance: int, varying_bits: int = _ALL_BITS) -> list[int]:
    """Build signed 64-bit masks such that any `max_distance` of `varying_bits` are cleared by one.

    Bits that do not vary are set in every mask.
    """
    vectors = range(1, 2 << max_distance)
    # Unit vectors come first, so that the labels span the space even with few positions.
    labels = sorted(
        random.Random(0).sample(vectors, len(vectors)), key=lambda v: v.bit_count() > 1
    )
    bit_labels = list(
        zip((bit for bit in range(64) if varying_bits >> bit & 1), cycle(labels))
    )
    cleared_bits = [
        sum(
            1 << bit
            for bit, label in bit_labels
            if (label & vector).bit_count() % 2 == 0
        )
        for vector in vectors
    ]
    return (~np.array(cleared_bits, np.uint64)).view(np.int64).tolist()


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and group representative (`first`)."""
    fingerprint_expr = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(document_key().alias("document"), fingerprint_expr)
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("key", "value")
    with_roots = join_lookup(fingerprints, col("fingerprint"), roots, "root")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    delete_materialized(fingerprints)
    nulls_last = struct(isnull("document.id"), "document")
    representatives = with_roots.groupBy("root").agg(
        min_by("document", nulls_last).alias("first")
    )
    return join_summary(with_roots, representatives, "root")


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    words = TokenizedTexts.of(texts, _NORMALISATION_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = (words.counts - widths + 1) * (widths > 0)
    text_indices = get_parent_indices(shingle_counts)
    first_words = concat_ranges(sizes_to_offsets(words.counts)[:-1], shingle_counts)
    byte_ranges = zip(
        words.starts[first_words].tolist(),
        (words.starts[first_words + widths[text_indices]] - 1).tolist(),
    )
    data = words.data
    hashes = np.array(
        [xxh64_intdigest(data[start:end], _SEED) for start, end in byte_ranges], "<u8"
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges by comparing members `offset` apart, vectorised across buckets."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        num_following = np.repeat(sizes, sizes) - 1 - concat_ranges(0, sizes)
        fingerprints, nodes = np.unique(members, return_inverse=True)
        roots = np.arange(len(fingerprints))
        active = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            active = active[num_following[active] >= offset]
            differing_bits = (members[active] ^ members[active + offset]).view(
                np.uint64
            )
            matches = active[np.bitwise_count(differing_bits) <= max_distance]
            roots = union_components(
                roots, np.stack([nodes[matches], nodes[matches + offset]])
            )
        is_non_root = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
        )
