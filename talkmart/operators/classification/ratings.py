"""Sentiment ratings for videos, their descriptions and their comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.functions.labels import (
    NEUTRAL,
    SENTIMENT_LABELS,
    get_label_name,
    positive_share,
    rating_counts,
)
from talkmart.functions.text import terms
from talkmart.operators.classification.naive_bayes import NaiveBayes

# A text is neutral if neither class probability reaches this threshold.
MIN_CONFIDENCE = 0.7


def has_text(text_col: str = "transcript") -> Column:
    """Check that a column is neither null nor empty. Whitespace counts as text."""
    return F.col(text_col).isNotNull() & (F.col(text_col) != "")


def needs_rating() -> Column:
    """Check whether a video has a transcript but no rating yet."""
    return F.col("sentiment_rating").isNull() & has_text()


def predicted_rating() -> Column:
    """Map a prediction to Positive or Negative."""
    return get_label_name(F.col("predicted"), SENTIMENT_LABELS)


def three_way_rating(min_confidence: float = MIN_CONFIDENCE) -> Column:
    """Map a prediction to Positive, Negative or Neutral.

    The training data has no neutral class. A text is rated Neutral if it has no vocabulary terms
    or if both class probabilities are below ``min_confidence``.
    """
    confidence = F.greatest("p_positive", 1 - F.col("p_positive"))
    is_neutral = (F.col("known_terms") == 0) | (confidence < min_confidence)
    return F.when(is_neutral, NEUTRAL).otherwise(predicted_rating())


def rate_pending_videos(videos: DataFrame, model: NaiveBayes) -> DataFrame:
    """Return ``video_id`` and ``sentiment_rating`` for each unrated video with a transcript."""
    predictions = model.predict(
        videos.filter(needs_rating()), "transcript", ["video_id"]
    )
    return predictions.select("video_id", predicted_rating().alias("sentiment_rating"))


def apply_ratings(videos: DataFrame, ratings: DataFrame) -> DataFrame:
    """Fill null ``sentiment_rating`` values from ``ratings``."""
    new_ratings = ratings.withColumnRenamed("sentiment_rating", "new_rating")
    return (
        videos.join(new_ratings, "video_id", "left")
        .withColumn("sentiment_rating", F.coalesce("sentiment_rating", "new_rating"))
        .drop("new_rating")
    )


def with_ratings(videos: DataFrame, model: NaiveBayes) -> DataFrame:
    """Return all videos, filling in missing ratings for those with a transcript.

    Avoids a shuffle and a second scan as long as the vocabulary fits in memory.
    """
    if not model.scores_in_row:
        return apply_ratings(videos, rate_pending_videos(videos, model))
    term_array = F.when(needs_rating(), terms("transcript"))
    rating = F.when(needs_rating(), predicted_rating()).otherwise(
        F.col("sentiment_rating")
    )
    predictions = model.predict_in_row(videos, term_array, videos.columns)
    return predictions.withColumn("sentiment_rating", rating).select(*videos.columns)


def aggregate_comment_sentiment(
    comments: DataFrame, model: NaiveBayes, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Count positive, negative and neutral comments per video.

    Comments are deduplicated by key, keeping the lexicographically greatest text.
    """
    key_cols = ["video_id", "comment_id"]
    deduplicated = (
        comments.filter(has_text("text"))
        .groupBy(*key_cols)
        .agg(F.max("text").alias("text"))
    )
    rating = F.col("rating")
    return (
        model.predict(deduplicated, "text", key_cols)
        .withColumn("rating", three_way_rating(min_confidence))
        .groupBy("video_id")
        .agg(*rating_counts(rating), F.count_if(rating == NEUTRAL).alias("neutral"))
        .withColumn("positive_share", positive_share())
    )
