"""Reach and sentiment reports by category, time, speaker and duration. Each video counts once."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.functions.counters import ratio
from talkmart.functions.durations import iso_seconds
from talkmart.functions.labels import (
    POPULAR,
    positive_share,
    rating_counts,
    normalize_rating,
)
from talkmart.functions.text import extract_title_field
from talkmart.functions.times import elapsed_days, timestamp_ntz_literal
from talkmart.operators.relational.quantiles import exact_quantiles, value_counts
from talkmart.operators.relational.skew import null_safe_join
from talkmart.operators.warehouse.snapshots import COUNTERS, latest_facts
from talkmart.sources.scratch import materialize

# Titles have the format "talk | speaker | event".
_TITLE_FIELDS = {"speaker": 2, "event": 3}

_TRAILING_MONTHS = 12
_SHORT_BELOW_SECONDS = 10 * 60
_MEDIUM_BELOW_SECONDS = 20 * 60


def videos_in_categories(
    videos: DataFrame, facts: DataFrame, category_ids: Sequence[int]
) -> DataFrame:
    """Apply the dashboard's category filter, using the category of each video's latest fact."""
    return videos.join(video_categories(facts, category_ids), "video_id", "left_semi")


def video_categories(
    facts: DataFrame, category_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return each video's latest ``category_id`` unless null, filtered by any ``category_ids``."""
    category = F.col("category_id")
    predicate = (
        category.isNotNull() if category_ids is None else category.isin(*category_ids)
    )
    return latest_facts(facts, ["category_id"]).filter(predicate)


def popularity_by_category_and_year(
    facts: DataFrame, videos: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute totals and the Popular share of labelled videos by category and publication year."""
    totals = (
        _with_latest_fact(videos, facts)
        .groupBy("category_id", F.year("published_date").alias("year"))
        .agg(*_summary_aggregates(), F.count("popularity_score").alias("labelled"))
    )
    return totals.join(categories, "category_id", "left").select(
        "category_id",
        "year",
        "category_name",
        "videos",
        "views",
        "likes",
        "comments",
        ratio("popular", "labelled").alias("popular_share"),
    )


def filter_cube(facts: DataFrame, videos: DataFrame) -> DataFrame:
    """Build a cube of totals by category, year and sentiment, with ``all`` marking subtotals."""
    unknown = F.lit("unknown")
    dimensions = {
        "category": F.coalesce(F.col("category_id").cast("string"), unknown),
        "year": F.coalesce(F.year("published_date").cast("string"), unknown),
        "sentiment": normalize_rating(F.col("sentiment_rating")),
    }
    # The cube expands each input row eight times, so pre-aggregate to the finest grain first.
    base_totals = (
        _with_latest_fact(videos, facts)
        .withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(*_summary_aggregates())
    )
    sums = [
        F.sum(name).alias(name)
        for name in base_totals.columns
        if name not in dimensions
    ]
    return base_totals.cube(*dimensions).agg(*sums).fillna("all", list(dimensions))


def sentiment_by_period(videos: DataFrame, grain: str = "month") -> DataFrame:
    """Aggregate ratings by publication ``week``, ``month``, ``quarter`` or ``year``.

    The column named by ``grain`` holds the start date of each period.
    """
    return (
        videos.filter(F.col("published_date").isNotNull())
        .groupBy(F.trunc("published_date", grain).alias(grain))
        .agg(*rating_counts(F.col("sentiment_rating")), F.count("*").alias("videos"))
        .selectExpr(
            grain, "positive", "negative", "videos - positive - negative AS unrated"
        )
        .withColumn("positive_share", positive_share())
    )


def with_trailing_share(monthly_ratings: DataFrame) -> DataFrame:
    """Add the trailing 12-month positive share, covering each month and the 11 before it."""
    month_offset = F.explode(F.sequence(F.lit(0), F.lit(_TRAILING_MONTHS - 1))).alias(
        "ahead"
    )
    current_row = F.when(F.col("ahead") == 0, F.struct(*monthly_ratings.columns))
    return (
        monthly_ratings.select("*", month_offset)
        .groupBy(F.add_months("month", "ahead"))
        .agg(
            F.max(current_row).alias("own"),
            F.sum("positive").alias("positive"),
            F.sum("negative").alias("negative"),
        )
        .filter(F.col("own").isNotNull())
        .select("own.*", positive_share().alias("trailing_share"))
    )


def reach_by_title_field(facts: DataFrame, videos: DataFrame, field: str) -> DataFrame:
    """Total videos, views, likes and ratings by ``speaker`` or ``event`` and publication year."""
    parsed_videos = videos.select(
        "video_id",
        "sentiment_rating",
        extract_title_field("title", _TITLE_FIELDS[field]).alias(field),
        F.year("published_date").alias("year"),
    ).dropna(subset=[field, "year"])
    return (
        parsed_videos.join(
            latest_facts(facts, ["total_views", "total_likes"]), "video_id", "left"
        )
        .groupBy(field, "year")
        .agg(
            F.count("*").alias("videos"),
            F.zeroifnull(F.sum("total_views")).alias("views"),
            F.zeroifnull(F.sum("total_likes")).alias("likes"),
            *rating_counts(F.col("sentiment_rating")),
        )
    )


def traction(facts: DataFrame, videos: DataFrame, as_of: datetime) -> DataFrame:
    """Compute median daily views, and likes and comments per view, by category and length band."""
    seconds = F.col("seconds")
    length_band = (
        F.when(seconds.isNull(), "unknown")
        .when(seconds < _SHORT_BELOW_SECONDS, "short")
        .when(seconds < _MEDIUM_BELOW_SECONDS, "medium")
        .otherwise("long")
    )
    age_days = F.greatest(
        elapsed_days(F.col("published_date"), timestamp_ntz_literal(as_of)), F.lit(1)
    )
    dated_videos = videos.filter(F.col("published_date").isNotNull()).select(
        "video_id",
        iso_seconds(F.col("duration")).alias("seconds"),
        age_days.alias("age"),
    )
    video_metrics = materialize(
        _with_latest_fact(dated_videos, facts).select(
            "category_id",
            length_band.alias("length_band"),
            ratio("total_views", "age").alias("daily_views"),
            *COUNTERS,
        )
    )

    group_cols = ["category_id", "length_band"]
    daily_views_histogram = value_counts(video_metrics, group_cols, "daily_views")
    medians = exact_quantiles(
        daily_views_histogram, group_cols, {"median_daily_views": 0.5}
    )
    rates = video_metrics.groupBy(*group_cols).agg(
        F.count("*").alias("videos"),
        ratio(F.sum("total_likes"), F.sum("total_views")).alias("like_rate"),
        ratio(F.sum("total_comments"), F.sum("total_views")).alias("comment_rate"),
    )
    return null_safe_join(rates, medians, group_cols).select(
        *group_cols, "videos", "median_daily_views", "like_rate", "comment_rate"
    )


def _with_latest_fact(videos: DataFrame, facts: DataFrame) -> DataFrame:
    latest = latest_facts(facts, ["category_id", *COUNTERS, "popularity_score"])
    return latest.join(videos, "video_id")


def _summary_aggregates() -> list[Column]:
    return [
        F.count("*").alias("videos"),
        *(F.sum(counter).alias(counter.removeprefix("total_")) for counter in COUNTERS),
        F.count_if(F.col("popularity_score") == POPULAR).alias("popular"),
    ]
