"""Corpus jobs that each apply one operator to a full table in a source folder and return a report.

Depending on the job, the folder must contain `documents.parquet` (doc_id, text, lang, source),
`benchmark.parquet` (item_id, text) or `embeddings.parquet` (vec_id, embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from cartledger.llm import simhash
from cartledger.llm.decontamination import with_overlap
from cartledger.llm.language import train_language_model, with_language
from cartledger.llm.mixing import cyclic_weights, plan_mix
from cartledger.llm.neighbours import find_nearest_neighbours
from cartledger.llm.personal_data import KINDS
from cartledger.llm.repeats import remove_repeats
from cartledger.llm.rows import read_corpus_table, text_or_empty
from cartledger.llm.sanitisation import sanitise
from cartledger.llm.sharding import SHARD_BYTES, assign_shards
from cartledger.llm.spans import total_span_length
from cartledger.llm.token_files import read_token_files, write_token_files
from cartledger.session import scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)
END_ID = 2
PASSAGE_WORDS = 51


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words of each document overlap benchmark 13-grams, and the matched items."""
    documents, benchmark = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return with_overlap(documents, benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        size("overlap.item_ids").cast("long").alias("n_items"),
        sha2(array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
    )


def document_shards(
    spark: SparkSession, source: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Assign each document to a shard, with at most `max_bytes` of text per shard."""
    return assign_shards(
        read_corpus_table(spark, source, "documents"), max_bytes
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "shard",
        "shard_prefix",
        "shard_bytes",
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's PII spans, including words that could reveal the identifiers."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("sanitised.spans", lambda span: span.kind.isin(*kinds))

    return sanitise(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("sanitised.spans")).alias("spans"),
        sha2("sanitised.text", 256).alias("sanitised_sha256"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and report the result for each document.

    `n_repeated_words` counts words in repeated passages of over 50 words, whether removed or not.
    """
    documents = read_corpus_table(spark, source, "documents")
    return remove_repeats(documents, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length(col("deduplicated.spans")).alias("n_removed"),
        size("deduplicated.spans").cast("long").alias("n_spans"),
        sha2("deduplicated.kept", 256).alias("kept_sha256"),
        total_span_length(col("deduplicated.passages")).alias("n_repeated_words"),
    )


def stored_token_ids(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum.

    The tokenizer defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`.
    """
    target = target or scratch_folder(spark, "tokens")
    tokenizer_path = tokenizer_file or Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    write_token_files(
        read_corpus_table(spark, source, "documents"), target, tokenizer_path, END_ID
    )
    return read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest document id in its near-duplicate group.

    Groups are connected components, linking fingerprints with a Hamming distance of at most 3.
    """
    groups_df = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, source, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    documents = read_corpus_table(spark, source, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(documents.filter(~held_out))
    return with_language(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each `vec_id` divisible by 20."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0)
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document adds to a mix with round-robin source weights 1, 2, 3."""
    documents = read_corpus_table(spark, source, "documents")
    return plan_mix(documents, cyclic_weights(SOURCE_WEIGHTS)).select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (col("mix.size") * col("mix.copies")).alias("taken"),
        "mix.copies",
    )
