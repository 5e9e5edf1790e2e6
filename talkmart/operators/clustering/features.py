"""Feature engineering for video clustering."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.functions.counters import ratio
from talkmart.functions.times import days_since_published, timestamp_ntz_literal
from talkmart.operators.warehouse.snapshots import (
    LATEST_ORDER,
    join_per_video,
    latest_facts,
)

# Features used by the popularity model. Two of the four measure age and none measures reach.
POPULARITY_FEATURES = (
    "likes_to_views",
    "title_length",
    "days_since_published",
    "published_year",
)

# Candidate columns in the cleaned export from which the popularity features were selected.
EXPLORATORY_FEATURES = (
    "views",
    "likes",
    "duration_seconds",
    "published_year",
    "published_month",
    "published_day",
    "category_code",
    "tags_code",
    "title_length",
    "likes_to_views",
    "comment_to_views",
    "days_since_published",
)


def with_popularity_features(df: DataFrame, as_of: Column) -> DataFrame:
    """Add the popularity features to a DataFrame with video columns and fact counters."""
    return df.withColumns(_counter_features() | _video_features(as_of))


def snapshot_features(
    facts: DataFrame, videos: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute features for each fact with a matching video. Null inputs yield null features."""
    # Compute video features first, so the join carries numbers instead of title strings.
    video_features = _select_video_features(videos, as_of)
    return (
        join_per_video(facts, video_features)
        .withColumns(_counter_features())
        .select("video_id", *LATEST_ORDER, *POPULARITY_FEATURES)
    )


def current_features(facts: DataFrame, videos: DataFrame, as_of: datetime) -> DataFrame:
    """Return each video's latest features, views and stored label, unless a feature is null."""
    latest = latest_facts(facts, ["total_views", "total_likes", "popularity_score"])
    return (
        latest.join(_select_video_features(videos, as_of), "video_id")
        .withColumns(_counter_features())
        .dropna(subset=POPULARITY_FEATURES)
        .select("video_id", "popularity_score", "total_views", *POPULARITY_FEATURES)
    )


def _select_video_features(videos: DataFrame, as_of: datetime) -> DataFrame:
    features = _video_features(timestamp_ntz_literal(as_of))
    return videos.withColumns(features).select("video_id", *features)


def _counter_features() -> dict[str, Column]:
    return {"likes_to_views": ratio("total_likes", "total_views")}


def _video_features(as_of: Column) -> dict[str, Column]:
    return {
        "title_length": F.length("title"),
        "days_since_published": days_since_published(F.col("published_date"), as_of),
        "published_year": F.year("published_date"),
    }
