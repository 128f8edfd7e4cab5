from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cartledger.llm import queries
from cartledger.llm.simhash import (
    find_near_duplicate_edges,
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, sorted_rows, sample_folder, table


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def all_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = find_components(fingerprints, all_close_pairs(set(fingerprints), 3))
    member_ids = {}
    for row, fp in zip(rows, fingerprints):
        member_ids.setdefault(components[fp], set()).add(row[0])
    return [
        (r[0], fp, min(member_ids[components[fp]] - {None}, default=None))
        for r, fp in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("varying", [2**64 - 1, 0xF0F0_0000_0FFF, 0b1111])
def test_masks_cover_all_three_bit_differences_and_each_keeps_a_varying_bit(varying):
    masks = build_covering_masks(3, varying)
    bits = [1 << bit for bit in range(64) if varying >> bit & 1]
    assert all(
        any(not mask & sum(flipped_bits) for mask in masks)
        for flipped_bits in combinations(bits, 3)
    )
    assert len(masks) == 15 and all(mask & varying for mask in masks)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 512), (3, 20), (1, 2), (0, 5)]
)
def test_edges_yield_same_connected_components_as_brute_force(
    spark, distance, bucket_size
):
    rng, fingerprints = random.Random(2), set()
    for centre in (0, -1, rng.getrandbits(63)):
        for _ in range(250):
            flipped_bits = rng.sample(range(30), rng.randrange(7))
            fingerprints.add(centre ^ sum(1 << 2 * bit for bit in flipped_bits))
    input_df = table(spark, "fingerprint long", [(fp,) for fp in fingerprints])
    edges = find_near_duplicate_edges(input_df, distance, bucket_size).collect()
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, all_close_pairs(fingerprints, distance)
    )


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark, many_partitions):
    original = generate_text(1, 400)
    texts = [
        original,
        original.upper().lower(),
        original.replace(" ", "\t\n"),
        "one",
        "ONE",
        "a b",
    ]
    rows = [
        *enumerate(texts + [replace_random_words(original, n) for n in range(30)]),
        *edge_case_rows(),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "copy", "root"
    )
    expected = brute_force_clusters(rows)
    groups = find_near_duplicate_groups(input_df).collect()
    actual = [(doc_id, fp % 2**64, min_id) for doc_id, fp, min_id in groups]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduplicated_df = drop_near_duplicates(input_df)
    canonical_docs = {
        (doc_id, fp) for doc_id, fp, min_id in expected if doc_id == min_id
    }
    actual = [
        (row.doc_id, reference_fingerprint(row.text))
        for row in deduplicated_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(canonical_docs, key=str)
    assert_passed_through(deduplicated_df, input_df)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_folder(), "documents")
    ]
    expected = sorted(
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id in brute_force_clusters(rows)
    )
    assert (
        sorted_rows(queries.near_duplicate_groups(spark, sample_folder())) == expected
    )
