from __future__ import annotations

from collections import Counter

import corpus_pipeline
from cartledger.session import materialize
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table

BENCHMARK_ITEM = generate_text("item", 30)


def write_benchmark(spark, folder):
    benchmark_df = table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    rows = [
        (n, generate_text(n, 300, lang), lang, "web")
        for n, lang in enumerate(["north", "south"] * 10)
    ]
    rows += [
        (20, "1234 5678", "south", "web"),
        (21, rows[0][1], "north", "books"),
        (22, rows[2][1].upper() + " skei", "north", "books"),
        (23, f"{generate_text(23, 100)} {BENCHMARK_ITEM}", "south", "web"),
    ]
    docs_df = input_df = with_conflicting_columns(
        documents(spark, rows + edge_case_rows()), "language", "overlap", "mix"
    )
    counts = [Counter(row.doc_id for row in docs_df.select("doc_id").collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        counts.append(Counter(row.doc_id for row in docs_df.select("doc_id").collect()))
    initial, language_filtered, deduplicated, decontaminated, mixed, sharded = counts
    assert initial - language_filtered == Counter([20, 9001, 9002, 9003, None])
    assert language_filtered - deduplicated == Counter([21, 22, 9005])
    assert deduplicated - decontaminated == Counter([23])
    assert set(mixed) <= set(decontaminated) and all(mixed[n] == 3 for n in range(20))
    assert sharded == mixed
    assert_passed_through(docs_df, input_df, ["shard", "shard_prefix", "shard_bytes"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
