from __future__ import annotations

import math
import random
import re

import pytest

from cartledger.llm import queries
from cartledger.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    with_overlap,
)
from cartledger.plain_sql import build_statement
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, connect_duckdb, sample_folder, table

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, rule):
    """Compare every window of each benchmark item with every same-length span of the text."""
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(len(item), rule.window_words)
        offsets = range(max(size - rule.shingle_words + 1, 1))
        min_matches = math.ceil(rule.containment * len(offsets) - 1e-9)
        for window_start in range(len(item) - size + 1 if item else 0):
            window = item[window_start : window_start + size]
            for start in range(len(words) - size + 1):
                span, k = words[start : start + size], rule.shingle_words
                if (
                    sum(span[o : o + k] == window[o : o + k] for o in offsets)
                    >= min_matches
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def assert_matches_brute_force(result, items, rule=ContaminationRule()):
    for text, overlap in result.select("text", "overlap").collect():
        n_words, hit_positions, item_ids = brute_force_overlap(text, items, rule)
        assert (overlap.n_words, overlap.n_hit, overlap.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {
            position for span in overlap.spans for position in range(*span)
        } == hit_positions
        assert overlap.contaminated == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= n_words
        )


@pytest.mark.parametrize(
    ("rule", "block_bytes"),
    [
        (ContaminationRule(), 10**6),
        (ContaminationRule(), 150),
        (ContaminationRule(8, 2, containment=0.7), 10**6),
    ],
    ids=["exact", "several blocks", "partial containment"],
)
def test_matches_brute_force_on_small_vocabulary(spark, rule, block_bytes):
    rng = random.Random(1)

    def make_random_text(size):
        return "".join(rng.choice(["a ", "A, ", "é\n", "a-"]) for _ in range(size))

    items = [
        (n, make_random_text(size))
        for n, size in enumerate([6, 7, 9, 12, 13, 14, 20, 30], start=7)
    ]
    items += [
        (1, "É"),
        (2, "x é a"),
        (3, None),
        (4, "?"),
        (None, make_random_text(8)),
        items[1],
        (8, "z"),
    ]
    texts = [make_random_text(rng.randrange(90)) for _ in range(40)]
    texts += [text for _, text in items] + ["x é", "a", "b x é a"]
    input_df = documents(spark, enumerate(texts))
    result = with_overlap(
        input_df, table(spark, ITEM_SCHEMA, items), rule, block_bytes=block_bytes
    )
    assert_matches_brute_force(result, items, rule)


def test_drops_at_five_percent_overlap_and_keeps_edge_case_rows(spark):
    item = generate_text("item", 13, "north")
    texts = [f"{generate_text(n, n)} {item}" for n in (247, 248)] + [
        item[: item.rindex(" ")]
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *edge_case_rows()]), "overlap"
    )
    clean_df = drop_contaminated(
        input_df, with_conflicting_columns(table(spark, ITEM_SCHEMA, [(1, item)]))
    )
    assert [row.doc_id for row in input_df.exceptAll(clean_df).collect()] == [0]
    assert_passed_through(clean_df, input_df)


def test_detects_passage_at_end_of_very_long_text(spark):
    item = generate_text("item", 20, "north")
    input_df = documents(spark, [(1, f"{generate_text(0, 300_000)} {item}")])
    overlap = (
        with_overlap(input_df, table(spark, ITEM_SCHEMA, [(5, item)])).first().overlap
    )
    assert (overlap.spans, overlap.item_ids) == ([(300_000, 300_020)], ["5"])


def test_empty_tables(spark):
    assert (
        with_overlap(
            documents(spark, []), table(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    assert_matches_brute_force(
        with_overlap(documents(spark, edge_case_rows()), table(spark, ITEM_SCHEMA, [])),
        [],
    )


def test_job_matches_reference_sql(spark):
    folder = sample_folder("sf0.001")
    with connect_duckdb(folder) as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create(name)
        expected = connection.sql(
            build_statement("benchmark_contamination")
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_contamination(spark, folder), expected)
