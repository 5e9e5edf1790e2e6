"""Declared schemas of the tables that jobs read."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self


@dataclass(frozen=True)
class Table:
    """A table definition: name, ``"column type"`` fields and partition columns for writes."""

    name: str
    fields: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    @classmethod
    def of(cls, name: str, types: Mapping[str, str]) -> Self:
        """Build an unpartitioned table definition from a mapping of column names to types."""
        return cls(
            name, tuple(f"{column} {data_type}" for column, data_type in types.items())
        )

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(self.fields)

    @property
    def types(self) -> dict[str, str]:
        """The type of each column, in column order."""
        return dict(field.split(maxsplit=1) for field in self.fields)

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)


# Landing tables, written by the collectors for the next load.

LISTINGS = Table("id_manifest", ("video_id string", "listed_at timestamp"))

RESPONSES = Table(
    "api_responses",
    (
        "fetch_seq bigint",
        "video_id string",
        "fetched_at timestamp",
        "status_code int",
        "body string",
    ),
)

SEGMENTS = Table(
    "transcript_segments",
    (
        "video_id string",
        "lang string",
        "pos bigint",
        "text string",
        "fetched_at timestamp",
    ),
)

COMMENTS = Table(
    "comments",
    ("comment_id bigint", "video_id string", "text string", "posted_at timestamp"),
)

# Star schema. A deploy is one load; facts hold lifetime counters, one row per video per load.

CATEGORIES = Table("category_dim", ("category_id bigint", "category_name string"))

DATES = Table("date_dim", ("date_id bigint", "year int", "month int", "day int"))

DEPLOYS = Table("deploy_dim", ("deploy_id bigint", "deploy_ts timestamp"))

VIDEOS = Table(
    "video_dim",
    (
        "video_id string",
        "title string",
        "published_date timestamp_ntz",
        "tags string",
        "duration string",
        "sentiment_rating string",
        "transcript string",
    ),
)

# Maximum string lengths in the video table, in code points.
MAX_LENGTHS = {"title": 255, "duration": 20, "sentiment_rating": 50}

# date_id is the day the video was published, not the day of the snapshot.
FACTS = Table(
    "video_statistics_fact",
    (
        "video_statistics_id bigint",
        "date_id bigint",
        "video_id string",
        "category_id bigint",
        "deploy_id bigint",
        "total_views bigint",
        "total_likes bigint",
        "total_comments bigint",
        "popularity_score string",
        "previous_week_views bigint",
        "previous_week_likes bigint",
    ),
    partition_by=("deploy_id",),
)

STAR_SCHEMA = (CATEGORIES, DATES, DEPLOYS, VIDEOS, FACTS)

# Records rejected by a load, with the API response that caused the rejection.
REJECTS = Table(
    "rejects",
    (
        "video_id string",
        "stage string",
        "reason string",
        "fetch_seq bigint",
        "status_code int",
        "body string",
    ),
)

# Inputs for analysis and training.

METADATA_RECORDS = Table(
    "metadata_records",
    (
        "title string",
        "tags string",
        "views bigint",
        "likes double",
        "dislikes double",
        "comment_count double",
        "published_at string",
        "duration string",
        "category_id bigint",
    ),
)

RAW_METADATA = Table("raw_metadata", ("row_id bigint", *METADATA_RECORDS.fields))

METADATA_FILES = Table("metadata_csv_files", ("file_name string", "content string"))

LABELLED_TRANSCRIPTS = Table(
    "labelled_transcripts", ("row_id bigint", "transcript string", "label int")
)

STOP_WORDS = Table("stop_words", ("word string",))
