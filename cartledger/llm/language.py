"""Language identification by kernel ridge regression on a string kernel (Ionescu et al., 2016).

Uses the blended spectrum presence kernel: the number of distinct byte n-grams, up to a maximum
length, that two texts share, normalised so that self-similarity is 1. The Nyström approximation
keeps only the kernel columns of a set of landmark passages, and a one-vs-rest regression is fitted
for each language.

Training aggregates the normal equations across tasks, so their size depends on the landmarks rather
than the sample. The landmark coefficients are then precomputed into per-n-gram weights, which
reduces inference to one matrix product per batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    expr,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from cartledger.llm.rows import get_unused_column_name
from cartledger.llm.texts import iter_text_chunks, get_parent_indices
from cartledger.session import delete_materialized, materialize, broadcast_by_value

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_PADDING_BYTE = 0xFF  # Never occurs in valid UTF-8.
_TEXT_BATCH_SIZE = 32
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier with one weight per landmark n-gram and language."""

    languages: list[str]
    grams: pd.Index
    weights: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    *,
    sample_rows: int = 8000,
    landmarks: int = 512,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train on `text` and `lang`, using at most `sample_rows` rows split evenly by language.

    Rows are sampled by a hash of the text and are not truncated. `landmarks` is the number of
    landmark passages to take from the sample, also split evenly, with at least one per language.

    Rows with no label or no letters are dropped, duplicates are removed, and other columns are
    ignored. Returns an empty model if no valid rows remain.
    """
    valid_df = (
        labelled_df.select("text", "lang")
        .dropna()
        .where(col("text").rlike(_LETTER_PATTERN))
    )
    sample_df, languages = _draw_balanced_sample(valid_df, sample_rows)
    if not languages:
        return LanguageModel([], pd.Index(np.empty(0, int)), np.empty((0, 0)))

    passages = _select_landmark_passages(sample_df, max(landmarks // len(languages), 1))
    landmark_idx, ngrams = _extract_distinct_ngrams(passages)
    vocab_idx, vocabulary = pd.Index(ngrams).factorize(sort=True)
    presence = np.zeros((len(vocabulary), len(passages)), bool)
    presence[vocab_idx, landmark_idx] = True
    basis = _LandmarkBasis(
        vocabulary, np.packbits(presence, axis=1), np.bincount(landmark_idx) ** -0.5
    )

    equations = _build_normal_equations(sample_df, basis, languages)
    delete_materialized(sample_df)
    lhs, rhs = np.hsplit(equations, [len(passages)])
    coefficients = np.linalg.lstsq(
        lhs + ridge * basis.kernel(passages), rhs, rcond=None
    )[0]
    weights = np.zeros((len(vocabulary), len(languages)))
    for i, scaled_coefficients in enumerate(coefficients * basis.scales[:, None]):
        weights[presence[:, i]] += scaled_coefficients
    return LanguageModel(languages, vocabulary, weights)


def with_language(
    documents: DataFrame, model: LanguageModel, output: str = "language"
) -> DataFrame:
    """Add a struct column `output` with the predicted `lang` of the full `text` and a `score`.

    The score, from 0 to 1, is the predicted language's share of all positive regression outputs,
    times the square root of the fraction of the text's n-grams in the model's vocabulary. It is low
    for mixed-language or unrecognised texts. Ties go to the first language in code point order.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model is
    empty. Rows are classified independently, regardless of id. Empty input returns no rows. Other
    columns are preserved, but an existing `output` column is overwritten.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    if not model.languages:
        return documents.withColumn(output, undetermined)
    broadcast_model = broadcast_by_value(documents.sparkSession, model)

    def predict(column: pa.Array) -> pa.Array:
        model = broadcast_model.value
        batches = [
            (
                presence @ model.weights[vocab_idx],
                np.sqrt(np.einsum("ij,ij->i", presence, presence)),
            )
            for _, texts in iter_text_chunks(column)
            for presence, vocab_idx in _iter_presence_batches(texts, model.grams)
        ]
        raw_scores, coverage_factor = (
            np.concatenate(part).round(9) for part in zip(*batches)
        )
        positive_scores = np.maximum(raw_scores, 0)
        score = (
            coverage_factor
            * positive_scores.max(axis=1)
            / np.maximum(positive_scores.sum(axis=1), 1e-9)
        )
        labels = pa.array(model.languages).take(raw_scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(score.round(6))], ["lang", "score"]
        )

    prediction = arrow_udf(predict, "lang string, score double")("text")
    return documents.withColumn(
        output,
        when(col("text").rlike(_LETTER_PATTERN), prediction).otherwise(undetermined),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep documents classified as one of `languages` (default: any) with at least `min_score`.

    Rows are returned unchanged. An empty model cannot classify, so it only filters out texts
    without letters.
    """
    if not model.languages:
        return documents.where(col("text").rlike(_LETTER_PATTERN))
    temp_col = get_unused_column_name(documents, "language")
    is_allowed = col(temp_col).lang.isin(
        model.languages if languages is None else languages
    )
    scored_df = with_language(documents, model, temp_col)
    return scored_df.where(is_allowed & (col(temp_col).score >= min_score)).drop(
        temp_col
    )


@dataclass(frozen=True)
class _LandmarkBasis:
    grams: pd.Index
    holders: np.ndarray
    """Bit-packed presence matrix with one row per n-gram and one bit per landmark."""
    scales: np.ndarray

    def kernel(self, texts: list[bytes]) -> np.ndarray:
        """Compute the kernel matrix between `texts` and the landmarks."""
        products = [
            presence
            @ np.unpackbits(self.holders[vocab_idx], axis=1, count=len(self.scales))
            for presence, vocab_idx in _iter_presence_batches(texts, self.grams)
        ]
        return np.vstack(products) * self.scales


def _draw_balanced_sample(
    df: DataFrame, sample_rows: int
) -> tuple[DataFrame, list[str]]:
    """Return a deduplicated sample stratified by language, and the sorted list of languages.

    Each row gets a hash-based `draw` in [0, 1) and the `rank` of that draw within its language.
    """
    hashed_df = df.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    )
    stats_df = hashed_df.groupBy("lang").agg(
        approx_count_distinct("draw"), F.min("draw")
    )
    stats = sorted(stats_df.limit(sample_rows + 1).collect())
    if len(stats) > sample_rows:
        raise ValueError(
            f"There are more languages than the {sample_rows} rows to learn from"
        )
    if not stats:
        return hashed_df, []
    languages = [row.lang for row in stats]
    quota = sample_rows // len(stats)
    # Downsample to roughly the quota first, so the window stays small even for common languages.
    thresholds = [
        max(1.2 * quota / max(num_texts, 1), min_draw)
        for _, num_texts, min_draw in stats
    ]
    threshold = map_from_arrays(lit(languages), lit(thresholds))[col("lang")]
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked_df = (
        hashed_df.where(col("draw") <= threshold).distinct().withColumn("rank", rank)
    )
    return materialize(ranked_df.where(col("rank") <= quota)), languages


def _select_landmark_passages(sample_df: DataFrame, per_language: int) -> list[bytes]:
    """Select landmark passages of 64 to 2,048 characters to represent both short and long texts."""
    length = expr("shiftright(2048, (rank - 1) % 6)")
    start = pmod(F.hash("text"), greatest(F.length("text") - length, lit(1))) + 1
    landmarks_df = sample_df.where(col("rank") <= per_language)
    passages = landmarks_df.select(
        substring("text", start, length).cast("binary")
    ).collect()
    return sorted({bytes(passage) for (passage,) in passages})


def _build_normal_equations(
    sample_df: DataFrame, basis: _LandmarkBasis, languages: list[str]
) -> np.ndarray:
    """Compute `[K'K | K'Y]` for the sample's kernel matrix `K` and one-hot labels `Y`."""
    broadcast_basis = broadcast_by_value(sample_df.sparkSession, basis)
    shape = (len(basis.scales), len(basis.scales) + len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            labels = pd.Index(languages).get_indexer(batch["lang"].to_pylist())
            for rows, texts in iter_text_chunks(batch["text"]):
                kernel = broadcast_basis.value.kernel(texts)
                total += kernel.T @ np.hstack(
                    [kernel, labels[rows, None] == range(len(languages))]
                )
        if total.any():
            yield pa.record_batch({"total": [total.tobytes()]})

    repartitioned_df = sample_df.select("text", "lang").repartition(_TRAINING_TASKS)
    partial_sums = repartitioned_df.mapInArrow(sum_partition, "total binary").collect()
    broadcast_basis.unpersist()
    return sum(np.frombuffer(total).reshape(shape) for (total,) in partial_sums)


def _iter_presence_batches(
    texts: list[bytes], vocabulary: pd.Index
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's normalised presence matrix and the vocabulary indices of its columns.

    Only vocabulary n-grams that occur in the batch get a column.
    """
    for batch in batched(texts, _TEXT_BATCH_SIZE):
        text_idx, ngrams = _extract_distinct_ngrams(list(batch))
        scales = np.maximum(np.bincount(text_idx, minlength=len(batch)), 1) ** -0.5
        vocab_idx = vocabulary.get_indexer(ngrams)
        text_idx, (column_idx, batch_vocab_idx) = text_idx[
            vocab_idx >= 0
        ], pd.factorize(vocab_idx[vocab_idx >= 0])
        presence = np.zeros((len(batch), len(batch_vocab_idx)))
        presence[text_idx, column_idx] = scales[text_idx]
        yield presence, batch_vocab_idx


def _extract_distinct_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram) pairs as two parallel arrays.

    Each n-gram is encoded as an integer: a leading 1 bit followed by its bytes.
    """
    padding = bytes([_PADDING_BYTE]) * (_MAX_NGRAM_LENGTH - 1)
    data = padding.join([*texts, padding]).lower()
    windows = np.ndarray(
        len(data) - len(padding), f">u{_MAX_NGRAM_LENGTH}", data, strides=(1,)
    )
    text_idx = get_parent_indices(
        np.array([len(text) + len(padding) for text in texts])
    )
    in_text = np.frombuffer(data, np.uint8, len(text_idx)) != _PADDING_BYTE
    keys = (text_idx << 8 * _MAX_NGRAM_LENGTH | windows)[in_text]
    # Sorting the longest n-grams also sorts their prefixes.
    keys.sort()
    pairs = []
    for bits in range(8 * _MAX_NGRAM_LENGTH, 0, -8):
        keys = keys[np.diff(keys, prepend=-1) != 0]
        valid_keys = keys[keys & 0xFF != _PADDING_BYTE]
        pairs.append(
            np.stack([valid_keys >> bits, valid_keys & (1 << bits) - 1 | 1 << bits])
        )
        keys >>= 8
    return tuple(np.hstack(pairs))
