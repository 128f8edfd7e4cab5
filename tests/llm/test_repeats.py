from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartledger.llm import queries
from cartledger.llm.prefix_free import (
    PrefixFreeParse,
    sort_suffixes,
    compute_suffix_ranks,
)
from cartledger.llm.repeats import remove_repeats
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, sorted_rows, sample_folder

REPETITIVE_TEXTS = st.lists(
    st.text("ab", min_size=1, max_size=60).map(str.encode), min_size=1
)


def brute_force_dedup(texts, length):
    """Yield each text's removed spans and remaining bytes by counting all byte n-grams."""
    texts = [(text or "").encode() for text in texts]
    hashes_by_text = [
        [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(key for hashes in hashes_by_text for key in hashes)
    for text, hashes in zip(texts, hashes_by_text):
        is_repeated = np.zeros(len(text) + 1, bool)
        for start in (start for start, key in enumerate(hashes) if counts[key] > 1):
            is_repeated[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).tolist()
        )
        yield list(map(tuple, spans)), np.frombuffer(text, np.uint8)[
            ~is_repeated[:-1]
        ].tobytes()


def repeated_words(texts, length):
    """Yield the word spans covered by repeated passages in each text by counting all word n-grams."""
    texts = [tuple((text or "").encode().lower().split()) for text in texts]
    hashes_by_text = [
        [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(key for hashes in hashes_by_text for key in hashes)
    for text, hashes in zip(texts, hashes_by_text):
        is_repeated = np.zeros(len(text) + 1, bool)
        for start in (start for start, key in enumerate(hashes) if counts[key] > 1):
            is_repeated[start : start + length] = True
        yield list(
            map(
                tuple,
                np.flatnonzero(np.diff(is_repeated, prepend=False))
                .reshape(-1, 2)
                .tolist(),
            )
        )


def assert_matches_brute_force(result_df, length):
    texts, actual = zip(*result_df.select("text", "deduplicated").collect())
    assert list(actual) == list(brute_force_dedup(texts, length))


@settings(deadline=None)
@given(REPETITIVE_TEXTS)
def test_suffix_ranks_match_naive_sort(texts):
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    ranks = compute_suffix_ranks(
        np.frombuffer(b"".join(texts), np.uint8), np.array(list(map(len, texts)))
    )
    sorted_suffixes = sorted(set(suffixes))
    assert [sorted_suffixes[rank - 1] for rank in ranks] == suffixes


@settings(deadline=None)
@given(REPETITIVE_TEXTS, st.integers(2, 9))
def test_prefix_free_parse_yields_lexicographic_suffix_order(texts, modulus):
    texts += [b"b" + text + b"a" for text in texts]
    parse = PrefixFreeParse.of(texts, modulus)
    first_phrase_indices = np.searchsorted(parse.texts, range(len(texts)))
    order = sort_suffixes(parse, (parse.stops - parse.starts)[first_phrase_indices])
    suffixes = [
        texts[text_index][offset:]
        for text_index, offset in zip(order.texts, order.offsets)
    ]
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize(("length", "bucket_size"), [(17, 1000), (40, 2)])
def test_matches_brute_force_on_two_letter_alphabet(spark, length, bucket_size):
    rng = random.Random(length)
    parts = ["".join(rng.choices("aé", k=rng.randrange(1, 25))) for _ in range(25)]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(90)]
    result_df = remove_repeats(
        documents(spark, enumerate(texts)), length, bucket_size=bucket_size
    )
    assert_matches_brute_force(result_df, length)


def test_handles_near_duplicates_periodic_text_frequent_passages_and_edge_cases(spark):
    passage = generate_text("passage", 90, "north")
    original = generate_text("original", 300)
    texts = [
        f"{generate_text(n, 9)} {passage[n % 40 :]} {generate_text(-n, 9)}"
        for n in range(1, 80)
    ]
    texts += [replace_random_words(original, n, edits=4) for n in range(12)]
    texts += [
        "z" * 400,
        "y" * 401,
        "xw" * 900,
        "\0" * 999,
        generate_text("period", 9) * 30,
    ]
    for size in (399, 400):
        shared = generate_text(size, 90, "north")[:size]
        texts += [f"<{shared}>", f"[{shared}]"]
    full_text = generate_text("halves", 100, "north")
    texts += [
        full_text[:350],
        full_text[350:],
        full_text,
        generate_text("twice", 90)[7:440],
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *edge_case_rows()]), "start", "spans"
    )
    result_df = remove_repeats(input_df, bucket_size=8)
    assert_matches_brute_force(result_df, 400)
    assert result_df.count() == input_df.count()
    assert_passed_through(result_df, input_df, ["deduplicated"])


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_detects_word_passages_without_affecting_byte_deduplication(spark):
    rng = random.Random(7)
    words = ["a", "A", "é", "bb"]
    separators = [" ", "\n", " \t"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(40))
        )
        for _ in range(90)
    ]
    texts += [" " * 500, "echo " * 7, "again " * 8, "to and fro " * 300, "z" * 90]
    input_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *edge_case_rows()]), "passages", "spans"
    )
    result_df = remove_repeats(input_df, 40, passage_words=7, bucket_size=4)
    texts, actual = zip(*result_df.select("text", "deduplicated").collect())
    assert [row.passages for row in actual] == list(repeated_words(texts, 7))
    assert [(row.spans, row.kept) for row in actual] == list(
        brute_force_dedup(texts, 40)
    )
    assert result_df.count() == input_df.count()
    assert_passed_through(result_df, input_df, ["deduplicated"])


@pytest.mark.parametrize("texts", [[], [None, "", " " * 399]])
def test_input_without_words_has_no_passages(spark, texts):
    result_df = remove_repeats(documents(spark, enumerate(texts)), passage_words=51)
    assert [row.deduplicated.passages for row in result_df.collect()] == [
        [] for _ in texts
    ]


def test_job_reports_passages_over_fifty_words_below_removal_threshold(spark, tmp_path):
    over_limit, at_limit = (
        " ".join(f"{size}w{n}" for n in range(size)) for size in (51, 50)
    )
    texts = [
        f"one {over_limit} two",
        f"three {over_limit} four",
        f"five {at_limit} six",
        f"seven {at_limit} eight",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.repeated_passages(spark, str(tmp_path))
    actual = sorted_rows(report_df.select("doc_id", "n_removed", "n_repeated_words"))
    assert actual == [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0)]


def test_job_matches_brute_force(spark):
    rows = read_rows(sample_folder(), "documents")
    texts = [row["text"] for row in rows]
    expected = []
    for row, (spans, kept_bytes), passages in zip(
        rows, brute_force_dedup(texts, 400), repeated_words(texts, 51)
    ):
        size = len(row["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        n_repeated_words = sum(end - start for start, end in passages)
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                digest,
                n_repeated_words,
            )
        )
    assert sorted_rows(queries.repeated_passages(spark, sample_folder())) == sorted(
        expected
    )
