"""Recurring report metrics: top videos, average views, uploads over time and average duration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmart.functions.counters import rounded_mean
from talkmart.functions.durations import iso_seconds
from talkmart.operators.relational.ranking import top_k, top_k_per_group
from talkmart.operators.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from talkmart.operators.warehouse.snapshots import latest_facts


def current_counters(
    facts: DataFrame,
    videos: DataFrame,
    counters: Sequence[str],
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return each video with ``counters`` from its latest fact row within the calendar's range."""
    latest = latest_facts(facts.filter(calendar.contains("date_id")), counters)
    return latest.join(videos.select("video_id", "title", "published_date"), "video_id")


def top_videos(counters_df: DataFrame, counter: str, k: int) -> DataFrame:
    """Return the top ``k`` :func:`current_counters` rows by ``counter``; video ID breaks ties."""
    ranked = top_k(counters_df, counter, "video_id", k)
    return ranked.select("position", "video_id", "title", counter, "published_date")


def top_videos_per_category(
    facts: DataFrame, videos: DataFrame, categories: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` most liked and the ``k`` most viewed videos in each category."""
    measures = (
        latest_facts(facts, ["category_id", "total_likes", "total_views"])
        .filter(F.col("category_id").isNotNull())
        .withColumnsRenamed({"total_likes": "likes", "total_views": "views"})
        .join(videos, "video_id")
        .unpivot(
            ["category_id", "video_id", "title"], ["likes", "views"], "measure", "value"
        )
    )
    ranked = top_k_per_group(
        measures, ["category_id", "measure"], [F.desc("value"), "video_id"], k
    )
    return ranked.join(categories, "category_id", "left").select(
        "category_id",
        "measure",
        "position",
        "category_name",
        "video_id",
        "title",
        "value",
    )


def average_views(facts: DataFrame) -> DataFrame:
    """Return the mean view count over all snapshots, so videos are weighted by snapshot count."""
    return facts.agg(
        F.count("*").alias("snapshots"),
        F.avg("total_views").alias("average_views"),
        rounded_mean(F.col("total_views")).alias("rounded_views"),
    )


def average_duration(videos: DataFrame) -> DataFrame:
    """Return the mean of the parseable durations, in seconds and as whole minutes and seconds."""
    mean_seconds = F.avg("length")
    return videos.select(iso_seconds(F.col("duration")).alias("length")).agg(
        F.count("length").alias("videos_counted"),
        mean_seconds.alias("average_seconds"),
        F.floor(mean_seconds / 60).alias("minutes"),
        F.floor(mean_seconds % 60).cast("int").alias("seconds"),
    )


def uploads_per_week(videos: DataFrame, iso_year: bool = False) -> DataFrame:
    """Count videos per year and ISO week, newest first. Undated videos are grouped under null.

    With the calendar year, 30 December 2024 counts in week 1 of 2024; with ``iso_year``, in
    week 1 of 2025.
    """
    year = F.extract(F.lit("YEAROFWEEK" if iso_year else "YEAR"), "published_date")
    return (
        videos.groupBy(year.alias("year"), F.weekofyear("published_date").alias("week"))
        .agg(F.count("*").alias("videos"))
        .selectExpr("year", "week", "concat(year, '-W', week) AS year_week", "videos")
        .orderBy(F.desc("year"), F.desc("week"))
    )


def publications_per_day(
    videos: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count the videos published on each calendar day, including days with none."""
    counts = videos.groupBy(calendar.date_id("published_date").alias("date_id")).agg(
        F.count("*").alias("videos")
    )
    return (
        calendar.table(videos.sparkSession)
        .join(counts, "date_id", "left")
        .fillna({"videos": 0})
    )
