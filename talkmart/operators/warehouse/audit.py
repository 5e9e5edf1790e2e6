"""Data quality checks for constraints that a database would enforce but Parquet does not.

Null values pass every rule, and a single row may violate several rules.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.operators.ingest.listings import is_valid_id
from talkmart.operators.relational.skew import (
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
)
from talkmart.operators.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from talkmart.operators.warehouse.snapshots import FACT_ID, join_per_video
from talkmart.schemas import FACTS, MAX_LENGTHS, VIDEOS, Table


def find_violations(
    videos: DataFrame,
    facts: DataFrame,
    deploys: DataFrame,
    categories: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return one row per rule violation, with ``table_name``, ``row_key`` and ``rule``."""
    snapshot_key = ["video_id", "deploy_id"]
    duplicates = (
        facts.groupBy(*snapshot_key)
        .agg(F.count("*").alias("facts"), F.max(FACT_ID).alias("last_id"))
        .filter(F.col("facts") > 1)
    )
    known_videos = videos.select("video_id", F.struct("published_date").alias("video"))
    known_deploys = deploys.selectExpr("deploy_id", "true AS has_deploy")
    known_categories = categories.selectExpr("category_id", "true AS has_category")

    with_videos = join_per_video(facts, known_videos, "left")
    enriched_facts = (
        lookup_join(
            with_videos,
            duplicates,
            snapshot_key,
            [FACT_ID],
            "left",
            find_hot_keys(facts, snapshot_key),
        )
        .join(broadcast_if_small(known_deploys), "deploy_id", "left")
        .join(broadcast_if_small(known_categories), "category_id", "left")
    )
    return _explode_violations(videos, VIDEOS, _video_rules()).unionByName(
        _explode_violations(enriched_facts, FACTS, _fact_rules(calendar))
    )


def count_violations(
    violations: DataFrame, videos: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return ``rows_checked`` and ``violations`` per rule, including rules with no violations."""

    def count_checked(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
        total = df.agg(F.count("*").alias("rows_checked"))
        return total.select(F.explode(F.lit(list(rules))).alias("rule"), "rows_checked")

    violation_counts = violations.groupBy("rule").agg(F.count("*").alias("violations"))
    checked_counts = count_checked(videos, _video_rules()).union(
        count_checked(facts, _fact_rules(DEFAULT_CALENDAR))
    )
    return checked_counts.join(violation_counts, "rule", "left").fillna(
        {"violations": 0}
    )


def _video_rules() -> dict[str, Column]:
    return {
        "id_length": ~is_valid_id(),
        "title_length": F.length("title") > MAX_LENGTHS["title"],
        "duration_length": F.length("duration") > MAX_LENGTHS["duration"],
        "rating_length": F.length("sentiment_rating") > MAX_LENGTHS["sentiment_rating"],
    }


def _fact_rules(calendar: Calendar) -> dict[str, Column]:
    return {
        "unknown_video": F.col("video").isNull(),
        "unknown_deploy": F.col("has_deploy").isNull(),
        "unknown_category": F.col("category_id").isNotNull()
        & F.col("has_category").isNull(),
        "unknown_date": ~calendar.contains("date_id"),
        "stale_date": F.col("date_id") != calendar.day_number("video.published_date"),
        "repeated_snapshot": F.col(FACT_ID) < F.col("last_id"),
    }


def _explode_violations(
    df: DataFrame, table: Table, rules: Mapping[str, Column]
) -> DataFrame:
    violated_rules = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.columns[0]).cast("string").alias("row_key"),
        F.explode(violated_rules).alias("rule"),
    ).filter(F.col("rule").isNotNull())
