"""A five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes a session, the previous stage's output and the source folder. Every stage accepts
nulls in any column, empty and very long texts, duplicate rows and an empty table, and passes extra
columns through regardless of their names. See the operators for how each edge case is handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartledger.llm.decontamination import drop_contaminated
from cartledger.llm.language import filter_by_language, train_language_model
from cartledger.llm.mixing import cyclic_weights, mix_sources
from cartledger.llm.queries import SOURCE_WEIGHTS
from cartledger.llm.rows import read_corpus_table
from cartledger.llm.sharding import assign_shards, repartition_by_shard
from cartledger.llm.simhash import drop_near_duplicates
from cartledger.session import delete_materialized, materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents and drop documents in unknown languages.

    Null texts and texts with no letters are dropped. A missing or wrong label alone drops nothing.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID from each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight. Upsampled copies keep the original ID."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard`, `shard_prefix` and `shard_bytes`, and repartition by shard."""
    return repartition_by_shard(assign_shards(docs))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    docs = materialize(
        first_stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in middle_stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        delete_materialized(previous_docs)
    return last_stage(spark, docs, sf_dir)
