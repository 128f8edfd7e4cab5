from __future__ import annotations

import math
from collections import Counter

import pytest

from cartledger.llm import queries
from cartledger.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import read_rows, sample_folder


def make_sized_sources(sizes):
    """Build rows of ten-word documents that add up to each source's word count."""
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    return [(n, "w " * 10, None, source) for n, source in enumerate(sources)]


def collect_mix_targets(plan_df):
    return dict(plan_df.select("source", "mix.target").distinct().collect())


def test_excess_over_cap_is_redistributed_iteratively(spark, many_partitions):
    # In code point order the weights are B 1, a 2, é 3, null 1. Capping é then pushes a over its cap.
    input_df = documents(
        spark, make_sized_sources({"a": 700, "é": 100, None: 3100, "B": 3100})
    )
    plan_df = plan_mix(input_df, cyclic_weights([1, 2, 3]))
    assert collect_mix_targets(plan_df) == {"é": 300, "a": 2100, "B": 2300, None: 2300}
    copies = Counter(plan_df.select("source", "mix.copies").collect())
    assert set(copies) == {("é", 3), ("a", 3), ("B", 0), ("B", 1), (None, 0), (None, 1)}


def test_fractional_upsampling_meets_targets_regardless_of_partitioning(spark):
    input_df = documents(
        spark, make_sized_sources({"big": 60_000, "small": 20_000, "unwanted": 20_000})
    )
    weights = named_weights({"big": 1, "small": 1, "absent": 5})
    copy_counts = Counter(
        mix_sources(input_df, weights).select("source", "doc_id").collect()
    )
    repartitioned_mix_df = mix_sources(input_df.repartition(7), weights)
    assert copy_counts == Counter(
        repartitioned_mix_df.select("source", "doc_id").collect()
    )
    for source, expected_copies in (("big", {1}), ("small", {2, 3})):
        copies = [count for (name, _), count in copy_counts.items() if name == source]
        assert set(copies) == expected_copies
        assert 10 * sum(copies) == pytest.approx(50_000, rel=0.02)
    assert "unwanted" not in {source for source, _ in copy_counts}


def test_oversized_budget_caps_every_source(spark):
    input_df = documents(spark, make_sized_sources({"a": 10, "b": 30}))
    assert collect_mix_targets(
        plan_mix(input_df, named_weights({}, others=1), budget=1e6)
    ) == {"a": 30, "b": 90}


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (1, None, None, "wordless")]
    input_df = with_conflicting_columns(documents(spark, rows), "mix", "weight")
    mixed_df = mix_sources(input_df, cyclic_weights([1, 2, 3]))
    copies = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert (copies[9005], copies[9001], copies[1]) == (9, 3, 0)
    assert_passed_through(mixed_df, input_df)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        mix_sources(documents(spark, rows), cyclic_weights([1, 2, 3])).collect() == []
    )


def test_job_counts_words_and_meets_targets_within_tolerance(spark):
    docs_by_id = {row["doc_id"]: row for row in read_rows(sample_folder(), "documents")}
    mix = queries.source_mix(spark, sample_folder()).toPandas()
    assert list(mix["size"]) == [
        len(docs_by_id[doc_id]["text"].encode().split()) for doc_id in mix.doc_id
    ]
    by_source = mix.groupby(mix.doc_id.map(lambda doc_id: docs_by_id[doc_id]["source"]))
    assert by_source.target.first().sum() == pytest.approx(mix["size"].sum())
    for _, rows in by_source:
        max_stddev = 0.5 * math.sqrt((rows["size"] ** 2).sum())
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= 4 * max_stddev
    assert (mix.taken <= 3 * mix["size"]).all()
