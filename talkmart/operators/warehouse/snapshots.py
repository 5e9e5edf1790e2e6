"""Fact table operations: add, expire and query snapshots of each video's counters."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.functions.times import as_utc, date_parts, timestamp_literal
from talkmart.operators.relational.ranking import latest_per_key, with_rank
from talkmart.operators.relational.skew import broadcast_if_small, lookup_join
from talkmart.operators.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from talkmart.schemas import FACTS

FACT_ID = "video_statistics_id"
COUNTERS = ("total_views", "total_likes", "total_comments")

# Overlapping loads can write duplicate facts for a video and load. Prefer the one inserted last.
LATEST_ORDER = ("deploy_id", FACT_ID)

RETENTION_DAYS = 8


def counter_totals() -> list[Column]:
    """Map API response counters to fact columns, defaulting missing values to 0."""
    return [F.zeroifnull(name.removeprefix("total_")).alias(name) for name in COUNTERS]


def build_snapshot(
    accepted_videos: DataFrame, deploy_id: int, first_id: int
) -> DataFrame:
    """Build one unlabelled fact per video, assigning ids from ``first_id`` in video id order."""
    counters = accepted_videos.select(
        "video_id", "date_id", "category_id", *counter_totals()
    )
    zero = F.lit(0).cast("bigint")
    return (
        with_rank(counters, ["video_id"], FACT_ID, first_id)
        .withColumns(
            {
                "deploy_id": F.lit(deploy_id).cast("bigint"),
                "popularity_score": F.lit(None).cast("string"),
                "previous_week_views": zero,
                "previous_week_likes": zero,
            }
        )
        .select(*FACTS.columns)
    )


def videos_not_in_load(
    videos: DataFrame, facts: DataFrame, deploy_id: int
) -> DataFrame:
    """Return the videos that have no fact in the given load."""
    loaded_ids = (
        facts.filter(F.col("deploy_id") == deploy_id).select("video_id").distinct()
    )
    return videos.join(loaded_ids, "video_id", "left_anti")


def next_fact_id(facts: DataFrame) -> int:
    """Return the maximum fact id plus one, or 1 if the table is empty."""
    return (facts.agg(F.max(FACT_ID)).first()[0] or 0) + 1


def drop_expired(
    facts: DataFrame,
    deploys: DataFrame,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Drop facts from loads older than ``retention_days``. Facts from unknown loads are kept."""
    expired = deploys.filter(
        F.col("deploy_ts")
        < timestamp_literal(as_utc(as_of) - timedelta(days=retention_days))
    )
    return facts.join(broadcast_if_small(expired), "deploy_id", "left_anti").select(
        *facts.columns
    )


def latest_facts(facts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the latest fact for each video, including videos absent from the latest load.

    Counters are cumulative, so sums across videos must use this to avoid double counting. If
    ``columns`` is given, only those columns and ``video_id`` are shuffled and returned.
    """
    if columns is None:
        return latest_per_key(facts, ["video_id"], LATEST_ORDER)
    projected = facts.select(*dict.fromkeys(["video_id", *LATEST_ORDER, *columns]))
    return latest_per_key(projected, ["video_id"], LATEST_ORDER).select(
        "video_id", *columns
    )


def join_per_video(
    facts: DataFrame, video_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table that has one row per video."""
    return lookup_join(facts, video_lookup, ["video_id"], [FACT_ID], how)


def video_overview(videos: DataFrame, facts: DataFrame) -> DataFrame:
    """Return every video with its rating, ``snapshots`` count and latest snapshot, if any."""
    snapshot_cols = (
        "deploy_id",
        "total_views",
        "total_likes",
        "previous_week_views",
        "previous_week_likes",
        "popularity_score",
    )
    return with_latest_snapshot(
        videos.select("video_id", "sentiment_rating"), facts, snapshot_cols
    )


def with_latest_snapshot(
    videos: DataFrame, facts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each video's ``snapshots`` count and ``columns`` from its latest snapshot, if any."""
    latest = F.max_by(F.struct(*columns), F.struct(*LATEST_ORDER)).alias("latest")
    snapshot_summary = facts.groupBy("video_id").agg(
        F.count("*").alias("snapshots"), latest
    )
    return videos.join(snapshot_summary, "video_id", "left").select(
        *videos.columns, F.zeroifnull("snapshots").alias("snapshots"), "latest.*"
    )


def flatten_star(
    facts: DataFrame,
    videos: DataFrame,
    deploys: DataFrame,
    categories: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Denormalize the star schema into one row per fact with a known video and a valid date id."""
    video_attributes = videos.select(
        "video_id", "title", "published_date", "sentiment_rating"
    )
    return (
        join_per_video(facts.filter(calendar.contains("date_id")), video_attributes)
        .join(broadcast_if_small(categories), "category_id", "left")
        .join(broadcast_if_small(deploys), "deploy_id", "left")
        .select(
            FACT_ID,
            "video_id",
            "title",
            "published_date",
            *date_parts(calendar.day_of("date_id")),
            "category_id",
            "category_name",
            "deploy_id",
            "deploy_ts",
            *COUNTERS,
            "popularity_score",
            "sentiment_rating",
        )
    )


def approximate_counter_summary(facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute summary statistics per load and counter.

    Count, mean, min and max are exact. Quartiles have a relative error of ``1 / accuracy``.
    """
    summaries = [
        F.struct(
            F.lit(counter).alias("counter"),
            F.count(counter).alias("value_count"),
            F.avg(counter).alias("mean"),
            F.min(counter).alias("min_value"),
            F.percentile_approx(counter, [0.25, 0.5, 0.75], accuracy).alias(
                "quartiles"
            ),
            F.max(counter).alias("max_value"),
        )
        for counter in COUNTERS
    ]
    quartiles = [
        F.col("quartiles")[index].cast("double").alias(name)
        for index, name in enumerate(["p25", "p50", "p75"])
    ]
    return (
        facts.groupBy("deploy_id")
        .agg(F.array(*summaries).alias("summaries"))
        .select("deploy_id", F.inline("summaries"))
        .select(
            "deploy_id",
            "counter",
            "value_count",
            "mean",
            "min_value",
            *quartiles,
            "max_value",
        )
    )
