"""Reports on video topics (tags) and transcript terms.

Topics are heavily skewed: a few appear on most videos. Every job here pre-aggregates by topic
before the shuffle, so hot keys cost no more than rare ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkmart.functions.labels import (
    SENTIMENT_LABELS,
    positive_share,
    rating_counts,
    normalize_rating,
)
from talkmart.functions.text import topics
from talkmart.operators.classification.vocabulary import (
    explode_terms,
    remove_stop_words,
)
from talkmart.operators.relational.ranking import top_k, top_k_per_group, with_rank
from talkmart.operators.warehouse.snapshots import latest_facts

# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def explode_topics(videos: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode tags into one row per video and ``topic``, keeping the given columns."""
    return videos.select(*columns, F.explode(topics("tags")).alias("topic"))


def most_frequent_topics(videos: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` topics by video count, breaking ties by topic."""
    counts = explode_topics(videos).groupBy("topic").agg(F.count("*").alias("videos"))
    return top_k(counts, "videos", "topic", k).select("topic", "position", "videos")


def topics_by_resonance(videos: DataFrame, min_rated: int) -> DataFrame:
    """Rank all topics with at least ``min_rated`` rated videos by positive share."""
    rating = F.col("sentiment_rating")
    shares = (
        explode_topics(videos.filter(rating.isin(*SENTIMENT_LABELS)), rating)
        .groupBy("topic")
        .agg(F.count("*").alias("rated"), *rating_counts(rating))
        .filter(F.col("rated") >= min_rated)
        .withColumn("positive_share", positive_share())
    )
    ranked = with_rank(
        shares, [F.desc("positive_share"), F.desc("rated"), "topic"], "position", 1
    )
    return ranked.select("topic", "position", "rated", "positive", "positive_share")


def top_topics_per_category(facts: DataFrame, videos: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent topics per category, with their positive share."""
    categorized = latest_facts(facts, ["category_id"]).filter(
        F.col("category_id").isNotNull()
    )
    counts = (
        explode_topics(
            categorized.join(videos, "video_id"), "category_id", "sentiment_rating"
        )
        .groupBy("category_id", "topic")
        .agg(F.count("*").alias("videos"), *rating_counts(F.col("sentiment_rating")))
    )
    return top_k_per_group(
        counts, ["category_id"], [F.desc("videos"), "topic"], k
    ).select(
        "category_id",
        "topic",
        "position",
        "videos",
        positive_share().alias("positive_share"),
    )


def most_watched_topics_per_year(
    facts: DataFrame, videos: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` topics by views per publication year, with their prior-year views."""
    dated_videos = videos.filter(F.col("published_date").isNotNull())
    video_views = latest_facts(facts, ["total_views"]).join(dated_videos, "video_id")
    # The window is applied after aggregation, when each topic has one row per year.
    prior_year_window = Window.partitionBy("topic").orderBy("year").rangeBetween(-1, -1)
    totals = (
        explode_topics(
            video_views, F.year("published_date").alias("year"), "total_views"
        )
        .groupBy("year", "topic")
        .agg(F.count("*").alias("videos"), F.sum("total_views").alias("views"))
        .withColumn(
            "prior_year_views", F.zeroifnull(F.sum("views").over(prior_year_window))
        )
    )
    return top_k_per_group(totals, ["year"], [F.desc("views"), "topic"], k).select(
        "year", "topic", "position", "videos", "views", "prior_year_views"
    )


def most_spoken_terms(
    videos: DataFrame, stop_words: DataFrame, k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` transcript terms by document frequency for each sentiment.

    Sentiment is positive, negative or unrated. ``within`` lists additional grouping columns.
    """
    group_cols = [*within, "sentiment"]
    with_sentiment = videos.withColumn(
        "sentiment", normalize_rating(F.col("sentiment_rating"))
    )
    counts = (
        explode_terms(with_sentiment, "transcript", *group_cols)
        .groupBy(*group_cols, "term")
        .agg(F.count("*").alias("videos"))
    )
    top_terms = top_k_per_group(
        remove_stop_words(counts, stop_words), group_cols, [F.desc("videos"), "term"], k
    )
    return top_terms.select(*group_cols, "term", "position", "videos")


def distinct_counts_per_year(videos: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count videos and estimate distinct topics and terms, per year and overall (``all``).

    The ``all`` row merges the yearly HyperLogLog sketches, so the text is scanned only once.
    """
    dated_videos = videos.filter(F.col("published_date").isNotNull()).withColumn(
        "year", F.year("published_date")
    )
    term_rows = remove_stop_words(
        explode_terms(dated_videos, "transcript", "year"), stop_words
    )

    def build_yearly_sketches(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy("year").agg(
            F.hll_sketch_agg(column, _SKETCH_BITS).alias(column)
        )

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column))

    periods = F.array(F.col("year").cast("string"), F.lit("all"))
    return (
        dated_videos.groupBy("year")
        .agg(F.count("*").alias("videos"))
        .join(
            build_yearly_sketches(explode_topics(dated_videos, "year"), "topic"),
            "year",
            "left",
        )
        .join(build_yearly_sketches(term_rows, "term"), "year", "left")
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("videos").alias("videos"),
            estimate_distinct("topic").alias("topics"),
            estimate_distinct("term").alias("terms"),
        )
    )
