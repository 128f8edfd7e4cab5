from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64

from cartledger.llm import queries
from cartledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, physical_plan, sample_folder

ROWS = [(n, generate_text(n, 1 + n * n % 97)) for n in range(300)]


def reference_shards(entries, max_bytes, prefix=""):
    """Map each entry's hash bits to its shard's prefix and byte size, splitting one bit at a time."""
    total_bytes = sum(size for _, size in entries)
    if total_bytes <= max_bytes or len({bits for bits, _ in entries}) == 1:
        return {bits: (prefix, total_bytes) for bits, _ in entries}
    zeros, ones = (
        [e for e in entries if e[0].startswith(prefix + bit)] for bit in "01"
    )
    return reference_shards(zeros, max_bytes, prefix + "0") | reference_shards(
        ones, max_bytes, prefix + "1"
    )


def test_only_oversized_buckets_split(spark, many_partitions):
    input_df = with_conflicting_columns(
        documents(spark, {*ROWS, *edge_case_rows()}), "hash", "page_13"
    )
    sharded_df = assign_shards(input_df, 700)
    rows = sharded_df.withColumn("hash", xxhash64("doc_id", "text")).collect()
    entries = [
        (f"{row.hash % 2**64:064b}", len((row.text or "").encode())) for row in rows
    ]
    expected = reference_shards(entries, 700)
    assert len(rows) == input_df.count()
    actual = [(row.shard_prefix, row.shard_bytes) for row in rows]
    assert actual == [expected[bits] for bits, _ in entries]
    assert all(row.shard == int(f"1{row.shard_prefix}", 2) for row in rows)
    assert {row.doc_id for row in rows if row.shard_bytes > 5000} == {9004}
    assert_passed_through(
        sharded_df, input_df, ["shard", "shard_prefix", "shard_bytes"]
    )
    assert "Python" not in physical_plan(sharded_df)


def test_duplicates_exceeding_shard_limit_are_split_deterministically(spark):
    input_df = with_conflicting_columns(
        documents(spark, ROWS + ROWS[5:6] * 150), "hash", "place", "number"
    )
    sharded_df = assign_shards(input_df, 3000)
    shards = (
        sharded_df.groupBy("shard", "shard_bytes")
        .agg(F.sum(octet_length("text")))
        .collect()
    )
    assert all(
        reported_bytes == actual_bytes <= 3000
        for _, reported_bytes, actual_bytes in shards
    )
    assert_same_table(sharded_df.drop("shard", "shard_prefix", "shard_bytes"), input_df)
    assert_same_table(assign_shards(input_df.repartition(5), 3000), sharded_df)


def test_appending_rows_moves_existing_rows_only_to_child_shards(spark):
    def collect_shard_prefixes(rows):
        sharded_df = assign_shards(documents(spark, rows), 7000)
        return dict(sharded_df.select("doc_id", "shard_prefix").collect())

    before = collect_shard_prefixes(ROWS[:250])
    after = collect_shard_prefixes(ROWS)
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())
    assert (
        0
        < sum(after[doc_id] == prefix for doc_id, prefix in before.items())
        < len(before)
    )


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, ROWS), 20_000)
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len(files) == sharded_df.select("shard").distinct().count() > 4
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(ROWS)


def test_empty_table(spark):
    assert assign_shards(documents(spark, [])).collect() == []


def test_job_keeps_every_shard_within_size_limit(spark):
    shards = (
        queries.document_shards(spark, sample_folder(), 100_000)
        .toPandas()
        .groupby("shard")
    )
    assert shards.size().sum() == 1000
    assert (shards.n_bytes.sum() == shards.shard_bytes.max()).all()
    assert shards.n_bytes.sum().max() <= 100_000
