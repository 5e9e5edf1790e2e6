"""Dashboard tables: trends, topics and word clouds.

Jobs that accept ``categories`` include only videos whose latest fact has one of those
category ids. By default, all videos are included.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from talkmart.defaults import AS_OF
from talkmart.operators.reporting import topics, trends
from talkmart.schemas import CATEGORIES, FACTS, VIDEOS
from talkmart.sources.scratch import scratch_dir
from talkmart.sources.tables import (
    read_repartitioned,
    read_stop_words,
    read_table,
    write_table,
)

# Terms per word cloud, and the minimum number of rated videos to rank a topic by positive share.
WORD_CLOUD_SIZE = 100
MIN_RATED = 5


def popularity_trend(
    spark: SparkSession, data_dir: str, categories: Sequence[int] | None = None
) -> DataFrame:
    """Aggregate engagement and the share of Popular videos by category and publication year."""
    facts, videos = _read_facts_and_videos(spark, data_dir, categories)
    return trends.popularity_by_category_and_year(
        facts, videos, read_table(spark, data_dir, CATEGORIES)
    )


def sentiment_trend(
    spark: SparkSession, data_dir: str, categories: Sequence[int] | None = None
) -> DataFrame:
    """Aggregate sentiment ratings by publication month, with a trailing 12-month positive share."""
    _, videos = _read_facts_and_videos(spark, data_dir, categories)
    return trends.with_trailing_share(trends.sentiment_by_period(videos, "month"))


def speaker_trend(
    spark: SparkSession, data_dir: str, categories: Sequence[int] | None = None
) -> DataFrame:
    """Aggregate engagement and ratings by publication year and speaker (parsed from the title)."""
    return trends.reach_by_title_field(
        *_read_facts_and_videos(spark, data_dir, categories), "speaker"
    )


def event_trend(
    spark: SparkSession, data_dir: str, categories: Sequence[int] | None = None
) -> DataFrame:
    """Aggregate engagement and ratings by publication year and event (parsed from the title)."""
    return trends.reach_by_title_field(
        *_read_facts_and_videos(spark, data_dir, categories), "event"
    )


def traction_by_talk_type(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute median daily views, like rate and comment rate by category and duration bucket."""
    return trends.traction(*_read_facts_and_videos(spark, data_dir), as_of)


def dashboard_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a cube of totals over the category, year and sentiment filter dimensions."""
    cube = trends.filter_cube(*_read_facts_and_videos(spark, data_dir))
    return write_table(
        cube, out_dir or scratch_dir(spark, "dashboard"), "dashboard_cube"
    )


def topic_frequency(
    spark: SparkSession,
    data_dir: str,
    k: int = WORD_CLOUD_SIZE,
    categories: Sequence[int] | None = None,
) -> DataFrame:
    """Return the ``k`` most frequent tags for the topic word cloud."""
    _, videos = _read_facts_and_videos(spark, data_dir, categories)
    return topics.most_frequent_topics(videos, k)


def topic_resonance(
    spark: SparkSession,
    data_dir: str,
    min_rated: int = MIN_RATED,
    categories: Sequence[int] | None = None,
) -> DataFrame:
    """Rank topics with at least ``min_rated`` rated videos by their share of positive ratings."""
    _, videos = _read_facts_and_videos(spark, data_dir, categories)
    return topics.topics_by_resonance(videos, min_rated)


def topics_per_category(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` topics per category, with their share of positive ratings."""
    return topics.top_topics_per_category(*_read_facts_and_videos(spark, data_dir), k)


def topic_trend(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    categories: Sequence[int] | None = None,
) -> DataFrame:
    """Return the top ``k`` topics by views per publication year, with their prior-year views."""
    return topics.most_watched_topics_per_year(
        *_read_facts_and_videos(spark, data_dir, categories), k
    )


def transcript_word_cloud(
    spark: SparkSession,
    data_dir: str,
    k: int = WORD_CLOUD_SIZE,
    categories: Sequence[int] | None = None,
) -> DataFrame:
    """Return the top ``k`` transcript terms by document frequency for each sentiment."""
    videos = read_repartitioned(spark, data_dir, VIDEOS)
    if categories is not None:
        videos = trends.videos_in_categories(
            videos, read_table(spark, data_dir, FACTS), categories
        )
    return topics.most_spoken_terms(videos, read_stop_words(spark, data_dir), k)


def category_word_cloud(
    spark: SparkSession,
    data_dir: str,
    k: int = WORD_CLOUD_SIZE,
    categories: Sequence[int] | None = None,
) -> DataFrame:
    """Return the top ``k`` transcript terms per category and sentiment, for the category filter."""
    video_categories = trends.video_categories(
        read_table(spark, data_dir, FACTS), categories
    )
    videos = read_repartitioned(spark, data_dir, VIDEOS).join(
        video_categories, "video_id"
    )
    return topics.most_spoken_terms(
        videos, read_stop_words(spark, data_dir), k, ["category_id"]
    )


def distinct_topics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of topics and transcript terms per year."""
    videos = read_repartitioned(spark, data_dir, VIDEOS)
    return topics.distinct_counts_per_year(videos, read_stop_words(spark, data_dir))


def _read_facts_and_videos(
    spark: SparkSession, data_dir: str, categories: Sequence[int] | None = None
) -> tuple[DataFrame, DataFrame]:
    facts = read_table(spark, data_dir, FACTS)
    videos = read_table(spark, data_dir, VIDEOS)
    if categories is not None:
        videos = trends.videos_in_categories(videos, facts, categories)
    return facts, videos
