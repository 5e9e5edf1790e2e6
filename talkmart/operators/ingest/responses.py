"""Parsing and deduplication of video metadata API responses."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.functions.counters import parse_counter
from talkmart.functions.text import join_tags
from talkmart.operators.relational.ranking import latest_per_key

# API call outcomes.
SUCCESS = "success"  # status 200 and valid JSON with at least one item
EMPTY = "empty"  # status 200 and valid JSON without items
UNREADABLE = "unreadable"  # status 200 without valid JSON
REFUSED = "refused"  # quota exceeded or rate limited
FAILED = "failed"  # any other status, or none after a timeout

_OK = 200
_REFUSAL_STATUSES = (403, 429)

# Placeholder for a missing publication time or duration.
_NOT_AVAILABLE = "N/A"

METADATA_COLUMNS = (
    "title",
    "published_at",
    "category_id",
    "tags",
    "duration",
    "views",
    "likes",
    "comments",
)

# The API quotes its numbers, so every leaf field is a string.
_ITEM_SCHEMA = """struct<
    snippet: struct<
        title: string, description: string, publishedAt: string, categoryId: string,
        tags: array<string>>,
    contentDetails: struct<duration: string>,
    statistics: struct<viewCount: string, likeCount: string, commentCount: string>>"""

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
}

# A random field name that will not collide with any field in a response body.
_SENTINEL = f"seal_{uuid4().hex}"


def is_success() -> Column:
    """Return a predicate for rows of :func:`parse_responses` that contain video metadata."""
    return F.col("outcome") == SUCCESS


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each call's ``outcome``, and the ``description`` and metadata of its first item.

    The item columns are only meaningful for successful calls. Supports streaming DataFrames.
    """
    status = F.col("status_code")
    outcome = (
        F.when(status.isin(*_REFUSAL_STATUSES), REFUSED)
        .when(~status.eqNullSafe(_OK), FAILED)
        .when(~F.col("is_json"), UNREADABLE)
        .when(F.col("has_item"), SUCCESS)
        .otherwise(EMPTY)
    )
    not_available = F.lit(_NOT_AVAILABLE)
    return _with_first_item(responses).select(
        *responses.columns,
        outcome.alias("outcome"),
        "item.snippet.title",
        "item.snippet.description",
        F.coalesce("item.snippet.publishedAt", not_available).alias("published_at"),
        parse_counter(F.col("item.snippet.categoryId")).alias("category_id"),
        join_tags("item.snippet.tags").alias("tags"),
        F.coalesce("item.contentDetails.duration", not_available).alias("duration"),
        parse_counter(F.col("item.statistics.viewCount")).alias("views"),
        parse_counter(F.col("item.statistics.likeCount")).alias("likes"),
        parse_counter(F.col("item.statistics.commentCount")).alias("comments"),
    )


def latest_successes(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return ``video_id``, ``fetch_seq`` and ``columns`` of each video's latest successful call."""
    successes = parsed.filter(is_success()).select("video_id", "fetch_seq", *columns)
    return latest_per_key(successes, ["video_id"], ["fetch_seq"])


def last_success_and_failures(parsed: DataFrame) -> DataFrame:
    """Return each video's latest successful call and all unsuccessful calls, deduplicated.

    The ``body`` and ``description`` columns are dropped.
    """
    # A video's successful calls share one deduplication key; every other call gets its own.
    calls = parsed.drop("body", "description").withColumn(
        "failure", F.when(~is_success(), F.col("fetch_seq"))
    )
    return latest_per_key(calls, ["video_id", "failure"], ["fetch_seq"]).drop("failure")


def _with_first_item(responses: DataFrame) -> DataFrame:
    """Parse each status 200 body, adding ``is_json``, ``has_item`` and the first ``item``."""
    # from_json ignores trailing content after the first value. To detect it, wrap the body in an
    # array: the sentinel is the second element only if the body is exactly one JSON value.
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}": ['), "body", F.lit(f', {{"{_SENTINEL}": true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<items: array<{_ITEM_SCHEMA}>, {_SENTINEL}: boolean>>, unfit string"
    parsed = F.when(
        F.col("status_code") == _OK, F.from_json(envelope, schema, _STRICT_JSON)
    )
    items = f"get(parsed.{_SENTINEL}, 0).items"
    sentinel = f"get(parsed.{_SENTINEL}, 1).{_SENTINEL}"

    # The corrupt record column "unfit" is set for malformed JSON, but also for a type mismatch,
    # which must not invalidate the other fields. These few bodies are reparsed as variants.
    def extract_from_corrupt(path: str, data_type: str) -> str:
        return f"try_variant_get(try_parse_json(parsed.unfit), '$.{_SENTINEL}{path}', '{data_type}')"

    columns = {
        "is_json": f"if(isnull(parsed.unfit), {sentinel}, {extract_from_corrupt(f'[1].{_SENTINEL}', 'boolean')}) IS TRUE",
        "has_item": f"array_size({items}) > 0 OR isnotnull({extract_from_corrupt('[0].items[0]', 'variant')})",
        "item": f"coalesce(get({items}, 0), {extract_from_corrupt('[0].items[0]', _ITEM_SCHEMA)})",
    }
    # explode blocks predicate pushdown. With a plain projection, each pushed filter would get its
    # own copy of from_json, and every body would be parsed several times.
    return responses.withColumn("parsed", F.explode(F.array(parsed))).withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )
