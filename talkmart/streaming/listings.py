"""Streaming jobs over the folder listings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.functions.times import to_microseconds, utc_wall_clock
from talkmart.operators.ingest.listings import is_valid_id
from talkmart.operators.ingest.responses import is_success, parse_responses
from talkmart.operators.relational.sequences import with_running_sums
from talkmart.schemas import LISTINGS, RESPONSES, VIDEOS
from talkmart.sources.scratch import scratch_dir
from talkmart.sources.tables import read_table
from talkmart.streaming.runner import (
    FILES_PER_BATCH,
    read_stream,
    run_batches,
    recompute_from_history,
)
from talkmart.streaming.tables import KeyedTable, StreamTable

_DAY_MICROS = to_microseconds(timedelta(days=1))

NEW_VIDEOS = KeyedTable(
    "new_videos",
    ("video_id string", "first_listed timestamp"),
    keys=("video_id",),
    wins_by=("-unix_micros(first_listed)",),
)

# Rows are keyed by the UTC day of the listings they affect, so a batch never reads a video's full
# history. Listing rows have null fetch_seq and succeeded values.
_VIDEO_DAY_KEY = ("listing_day", "video_id")
LISTINGS_AND_CALLS = KeyedTable(
    "listings_and_calls",
    (
        "listing_day date",
        "video_id string",
        "happened_at timestamp",
        "fetch_seq bigint",
        "succeeded boolean",
    ),
    keys=(*_VIDEO_DAY_KEY, "happened_at", "fetch_seq"),
    wins_by=("succeeded",),
)

UNANSWERED_LISTINGS = KeyedTable(
    "unanswered_listings",
    (
        "video_id string",
        "listed_at timestamp",
        "failed_calls bigint",
        "successes bigint",
    ),
    keys=("video_id", "listed_at"),
    is_live="successes = 0",
)


def stream_new_videos(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Queue valid video IDs that are listed but not yet stored, with their first listing time."""
    listings = read_stream(spark, data_dir, LISTINGS, files_per_batch).filter(
        is_valid_id()
    )
    queue = StreamTable(spark, out_dir or scratch_dir(spark, "streams"), NEW_VIDEOS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        listed_videos = batch.groupBy("video_id").agg(
            F.min("listed_at").alias("first_listed")
        )
        existing_videos = read_table(spark, data_dir, VIDEOS)
        queue.add_batch(
            batch_id, listed_videos.join(existing_videos, "video_id", "left_anti")
        )

    return run_batches(listings, process_batch, queue)


def stream_unanswered_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Flag the listings for which no API call succeeded within a day.

    A listing is flagged on arrival and cleared whenever a matching successful response arrives.
    """
    listings = read_stream(spark, data_dir, LISTINGS, files_per_batch).selectExpr(
        "video_id", "listed_at AS happened_at"
    )
    calls = parse_responses(
        read_stream(spark, data_dir, RESPONSES, files_per_batch)
    ).select(
        "video_id",
        F.col("fetched_at").alias("happened_at"),
        "fetch_seq",
        is_success().alias("succeeded"),
    )
    # A call can match a listing from the same day or the previous day.
    event_date = utc_wall_clock(F.col("happened_at")).cast("date")
    listing_days = F.when(F.col("fetch_seq").isNull(), F.array(event_date)).otherwise(
        F.array(event_date, event_date - 1)
    )
    events = (
        listings.unionByName(calls, allowMissingColumns=True)
        .filter(is_valid_id())
        .withColumn("listing_day", F.explode(listing_days))
    )

    out_dir = out_dir or scratch_dir(spark, "streams")
    history = StreamTable(spark, out_dir, LISTINGS_AND_CALLS)
    unanswered = StreamTable(spark, out_dir, UNANSWERED_LISTINGS)
    result = recompute_from_history(
        events, history, _VIDEO_DAY_KEY, calls_after_listings, unanswered
    )
    return result.drop("successes")


def calls_after_listings(events: DataFrame) -> DataFrame:
    """Count each listing's failed and successful calls in ``[listed_at, listed_at + 24h)``.

    Joining listings to calls would create a Cartesian product for a high-volume video. Instead,
    this computes running call counts per video and subtracts the count at the start of each
    listing's window from the count at its end.
    """
    # A call adds to the running counts (sign 0). A listing becomes two rows that sample them at the
    # window's start (sign -1) and end (sign 1).
    timeline = events.selectExpr(
        "*",
        "explode(if(fetch_seq IS NULL, array(-1, 1), array(0))) AS sign",
        "int(succeeded IS FALSE) AS failed_calls",
        "int(succeeded IS TRUE) AS successes",
    ).withColumn(
        "moment", F.expr(f"unix_micros(happened_at) + if(sign = 1, {_DAY_MICROS}, 0)")
    )
    # A null fetch_seq sorts first, so the counts at a window boundary exclude calls at that instant.
    order_columns = ["moment", "fetch_seq", "sign"]
    count_columns = ["failed_calls", "successes"]
    return (
        with_running_sums(timeline, _VIDEO_DAY_KEY, order_columns, count_columns)
        .filter("sign != 0")
        .groupBy(*_VIDEO_DAY_KEY, F.col("happened_at").alias("listed_at"))
        .agg(
            *(F.expr(f"sum(sign * running_{name}) AS {name}") for name in count_columns)
        )
    )
