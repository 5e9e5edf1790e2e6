"""Streaming jobs over caption lines. A correction replaces the line at the same position.

A video's lines are keyed by its cohort, the batch in which the video first appeared. Corrections
arrive soon after the first delivery, so each batch reads only a few recent cohorts, regardless of
how many videos it contains or how long the stream has been running.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.operators.classification.naive_bayes import NaiveBayes, document_terms
from talkmart.operators.classification.ratings import predicted_rating
from talkmart.operators.ingest import captions
from talkmart.operators.relational.skew import lookup_join, apply_with_skew_handling
from talkmart.plans.models import load_or_train_sentiment_model
from talkmart.schemas import SEGMENTS
from talkmart.sources.scratch import materialize, scratch_dir
from talkmart.streaming.runner import FILES_PER_BATCH, read_stream, run_batches
from talkmart.streaming.tables import KeyedTable, StreamTable

COHORTS = KeyedTable(
    "cohorts", ("video_id string", "cohort bigint"), keys=("video_id",)
)

CAPTION_LINES = KeyedTable(
    "lines",
    (
        "cohort bigint",
        "video_id string",
        "pos bigint",
        "fetched_at timestamp",
        "text string",
    ),
    keys=("cohort", *captions.LINE_KEY),
    wins_by=captions.DELIVERY_ORDER,
)

TRANSCRIPTS = KeyedTable(
    "transcripts",
    (
        "video_id string",
        "segments bigint",
        "transcript string",
        "last_fetched_at timestamp",
    ),
    keys=("video_id",),
)

RATINGS = KeyedTable(
    "ratings",
    ("video_id string", "sentiment_rating string"),
    keys=("video_id",),
    is_live="sentiment_rating IS NOT NULL",
)


def stream_transcripts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each video's English transcript from new and corrected lines."""
    out_dir = out_dir or scratch_dir(spark, "streams")
    segments = read_stream(spark, data_dir, SEGMENTS, files_per_batch)
    return _recompute_per_video(segments, captions.join_lines, out_dir, TRANSCRIPTS)


def stream_sentiment_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Rescore each video with the saved model whenever its English captions change."""
    out_dir = out_dir or scratch_dir(spark, "streams")
    model = load_or_train_sentiment_model(spark, data_dir, model_dir or out_dir)
    segments = read_stream(spark, data_dir, SEGMENTS, files_per_batch)
    return _recompute_per_video(
        segments, partial(rate_lines, model=model), out_dir, RATINGS
    )


def rate_lines(lines: DataFrame, model: NaiveBayes) -> DataFrame:
    """Predict each video's sentiment from its current lines; null if the transcript is empty.

    Lines are joined by spaces, so no term spans two lines and their order does not matter. For a
    skewed video, lines are tokenized in their existing partitions and never concatenated.
    """
    video_key = ["video_id"]

    def tokenize_transcripts(df: DataFrame) -> DataFrame:
        transcripts = df.groupBy(*video_key).agg(
            F.concat_ws(" ", F.collect_list("text")).alias("text")
        )
        return document_terms(transcripts, "text", video_key)

    def tokenize_lines(df: DataFrame) -> DataFrame:
        return document_terms(df, "text", video_key).distinct()

    terms = apply_with_skew_handling(
        lines, video_key, whole=tokenize_transcripts, in_pieces=tokenize_lines
    )
    # Even two empty lines produce a non-empty transcript, because they are joined by a space.
    text_flags = lines.groupBy(*video_key).agg(
        F.expr("count(*) > 1 OR any(text != '') AS has_text")
    )
    return (
        model.predict_terms(terms, video_key)
        .join(text_flags, video_key)
        .select(
            *video_key,
            F.when(F.col("has_text"), predicted_rating()).alias("sentiment_rating"),
        )
    )


def _recompute_per_video(
    segments: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    out_dir: str,
    table: KeyedTable,
) -> DataFrame:
    """Update and return ``table`` by applying ``transform`` to changed videos' current lines."""
    spark = segments.sparkSession
    results = StreamTable(spark, out_dir, table)
    # Batch IDs are per stream, so each stream needs its own cohort and line state tables.
    cohorts, history = (
        StreamTable(
            spark,
            out_dir,
            replace(state_table, name=f"{table.name}_{state_table.name}"),
        )
        for state_table in (COHORTS, CAPTION_LINES)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("cohort", F.lit(batch_id).cast("bigint"))
        if batch_id > 0:
            with_cohorts = lookup_join(
                materialize(batch), cohorts.read(), ["video_id"], ["pos"], "left"
            )
            lines = with_cohorts.fillna({"cohort": batch_id})
        history.add_batch(batch_id, history.winners(lines))
        new_video_lines = history.read_batch(batch_id).filter(
            F.col("cohort") == batch_id
        )
        cohorts.add_batch(batch_id, new_video_lines.select(*COHORTS.columns).distinct())
        results.add_batch(
            batch_id, transform(history.read_touched(batch_id, ["cohort", "video_id"]))
        )

    return run_batches(captions.track_lines(segments), process_batch, results)
