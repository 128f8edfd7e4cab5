"""Text classification for predicting low review scores."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, concat_ws, lit, size

from cartledger.analytics.fulfilment import LOW_SCORE_THRESHOLD
from cartledger.learning.training import positive_class_probability, ensure_both_classes

NUM_HASH_FEATURES = 2**17
# Additive smoothing pseudocount per word and class, which limits the influence of rare words.
PRIOR_OCCURRENCES = 4.0

# Matches a word in any script, or a single symbol such as an emoji.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def predict_low_scores(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Train on scored comments before `cutoff` and predict `low_probability` for later comments.

    Missing messages in `reviews` must still be null. The model is naive Bayes on word presence, so
    it needs no lexicon and works in any language.
    """
    comments = reviews.filter(col("review_comment_message").isNotNull()).withColumns(
        {
            "text": concat_ws(" ", "review_comment_title", "review_comment_message"),
            "is_low": col("review_score") <= LOW_SCORE_THRESHOLD,
        }
    )
    is_before_cutoff = col("review_creation_date") < cutoff
    labelled = comments.filter(is_before_cutoff).select(
        "text", col("is_low").alias("label")
    )
    train_df = _with_word_features(ensure_both_classes(labelled, lit("")))

    # Smoothing affects the minority class more, which would bias even neutral words. Weight the
    # low-score class to balance the word counts, then rescale the predicted odds to compensate.
    word_counts = dict(
        train_df.groupBy("label").agg(F.sum(size("words")) + 1).collect()
    )
    pos_weight = word_counts[0] / word_counts[1]
    model = NaiveBayes(smoothing=PRIOR_OCCURRENCES, weightCol="weight").fit(
        train_df.withColumn("weight", F.pow(pos_weight, "label"))
    )
    raw_prob = positive_class_probability()
    return model.transform(
        _with_word_features(comments.filter(~is_before_cutoff))
    ).select(
        "review_id",
        "order_id",
        "is_low",
        (raw_prob / (raw_prob + (1 - raw_prob) * pos_weight)).alias("low_probability"),
    )


def _with_word_features(df: DataFrame) -> DataFrame:
    """Tokenize `text` into distinct lowercase `words` and hash them into `features`."""
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=_TOKEN_PATTERN, gaps=False
    )
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    tokenized = tokenizer.transform(df).withColumn("words", array_distinct("words"))
    return hasher.transform(tokenized)
