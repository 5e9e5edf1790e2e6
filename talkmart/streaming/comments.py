"""Streaming job over viewer comments, deduplicated by ``comment_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.functions.labels import NEUTRAL, rating_counts
from talkmart.functions.times import utc_wall_clock
from talkmart.operators.classification.naive_bayes import NaiveBayes
from talkmart.operators.classification.ratings import (
    MIN_CONFIDENCE,
    has_text,
    three_way_rating,
)
from talkmart.operators.reporting.trends import video_categories
from talkmart.plans.models import load_or_train_sentiment_model
from talkmart.schemas import COMMENTS, FACTS
from talkmart.sources.scratch import materialize, scratch_dir
from talkmart.sources.tables import read_table
from talkmart.streaming.runner import FILES_PER_BATCH, read_stream, run_batches
from talkmart.streaming.tables import KeyedTable, StreamTable

# Duplicates of a comment share its month, so a batch is deduplicated against its own months only.
COUNTED_COMMENTS = KeyedTable(
    "counted_comments",
    ("month date", "comment_id bigint"),
    keys=("month", "comment_id"),
)

AUDIENCE_MOOD = KeyedTable(
    "audience_mood",
    (
        "category_id bigint",
        "month date",
        "positive bigint",
        "negative bigint",
        "neutral bigint",
        "positive_share double",
    ),
    keys=("month", "category_id"),
)

_COUNT_COLUMNS = ("positive", "negative", "neutral")


def stream_audience_mood(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count positive, negative and neutral comments by video category and UTC month.

    Each comment is scored once with the saved model and counted in its month, however late it
    arrives. Only its ID and month are retained, for deduplication.
    """
    out_dir = out_dir or scratch_dir(spark, "streams")
    model = load_or_train_sentiment_model(spark, data_dir, model_dir or out_dir)
    categories = materialize(video_categories(read_table(spark, data_dir, FACTS)))
    processed_ids = StreamTable(spark, out_dir, COUNTED_COMMENTS)
    totals = StreamTable(spark, out_dir, AUDIENCE_MOOD)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        month = F.trunc(utc_wall_clock(F.col("posted_at")), "month")
        deduplicated = materialize(
            batch.dropDuplicates(["comment_id"]).withColumn("month", month)
        )
        seen_ids = processed_ids.read_matching(
            deduplicated.select(*COUNTED_COMMENTS.keys)
        )
        new_comments = deduplicated.join(seen_ids, "comment_id", "left_anti")
        new_counts = _count_monthly_sentiment(
            new_comments, categories, model, min_confidence
        )
        # Commit the IDs last, so a batch interrupted earlier still sees its comments as new on retry.
        totals.add_batch(
            batch_id,
            _aggregate_counts(
                totals.read().drop("positive_share").unionByName(new_counts)
            ),
        )
        processed_ids.add_batch(batch_id, new_comments.orderBy(*COUNTED_COMMENTS.keys))

    comments = read_stream(spark, data_dir, COMMENTS, files_per_batch).filter(
        has_text("text")
    )
    return run_batches(comments, process_batch, totals)


def _count_monthly_sentiment(
    comments: DataFrame, categories: DataFrame, model: NaiveBayes, min_confidence: float
) -> DataFrame:
    predictions = model.predict(comments, "text", ["comment_id", "video_id", "month"])
    rating = three_way_rating(min_confidence)
    # Aggregate before the join to avoid skew: even the most commented video has one row per month.
    return (
        predictions.groupBy("video_id", "month")
        .agg(*rating_counts(rating), F.count_if(rating == NEUTRAL).alias("neutral"))
        .join(categories, "video_id", "left")
        .drop("video_id")
    )


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*AUDIENCE_MOOD.keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return totals.withColumn(
        "positive_share", F.expr(f"positive / ({' + '.join(_COUNT_COLUMNS)})")
    )
