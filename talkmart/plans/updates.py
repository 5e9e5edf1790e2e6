"""Incremental updates to the video table between loads, without a full rewrite.

Each step writes a cumulative delta: the videos that it changed plus those changed by earlier steps.
Readers merge the delta with the latest full snapshot, which needs no shuffle because both have the
same bucketing. Once the delta is a sizable fraction of the table, the step writes a new full
snapshot instead.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.operators.classification import ratings
from talkmart.operators.classification.naive_bayes import NaiveBayes
from talkmart.operators.ingest import screening
from talkmart.operators.warehouse.videos import changes_keeping_ratings, incoming_videos
from talkmart.plans.loading import Landed
from talkmart.plans.models import load_or_train_sentiment_model
from talkmart.schemas import REJECTS, VIDEOS, Table
from talkmart.sources.scratch import materialize, scratch_dir
from talkmart.sources.tables import has_table, literal_table, table_path, write_table
from talkmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UPDATE_REPORT = Table(
    "update_report", ("step string", "videos_changed bigint", "rows_written bigint")
)

# Maximum number of video IDs in an IN filter, which lets the scan prune buckets.
_MAX_FILTER_VIDEO_IDS = 1000

_MERGE, _RATE = "merge-videos", "rate-videos"


def update_videos_in_place(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
    merge: bool = True,
    rate: bool = True,
    video_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert landed videos into the warehouse and rate pending videos, writing only the changes.

    Either step can be skipped or restricted to ``video_ids``. If the warehouse has no video table,
    it is first imported from ``data_dir``. Each step writes an ``update_report`` to its directory,
    and the merge step also writes ``rejects``. Returns all videos with their ``merge_action`` and
    a ``newly_rated`` flag.
    """
    warehouse = Warehouse(
        spark, warehouse_dir or scratch_dir(spark, "warehouse"), data_dir
    )
    if not has_table(spark, warehouse.root, VIDEOS):
        warehouse.commit("import", {VIDEOS: warehouse.read(VIDEOS)})

    empty_df = literal_table(spark, VIDEOS).select("video_id")
    merged_df = empty_df.withColumn("merge_action", F.lit("kept"))
    rated_df = empty_df
    if merge:
        merged_df = merge_videos(warehouse, Landed.read(spark, data_dir, video_ids))
    if rate:
        model = load_or_train_sentiment_model(
            spark, data_dir, model_dir or scratch_dir(spark, "models")
        )
        rated_df = rate_videos(warehouse, model, video_ids)
    return (
        warehouse.read(VIDEOS)
        .join(merged_df, "video_id", "left")
        .join(rated_df.withColumn("newly_rated", F.lit(True)), "video_id", "left")
        .fillna({"merge_action": "kept", "newly_rated": False})
    )


def merge_videos(warehouse: Warehouse, landed: Landed) -> DataFrame:
    """Upsert valid landed videos in one step, preserving ratings if the transcript is unchanged.

    Returns the ``video_id`` and ``merge_action`` (inserted or updated) of each changed video.
    """
    screened_df = materialize(
        screening.screen_videos(landed.listings, landed.responses)
    )
    valid_df = screening.passed(screened_df, "video")
    filter_ids = [
        row.video_id
        for row in valid_df.select("video_id").take(_MAX_FILTER_VIDEO_IDS + 1)
    ]
    valid_df = _filter_by_video_ids(
        valid_df, filter_ids if len(filter_ids) <= _MAX_FILTER_VIDEO_IDS else None
    )
    video_table = warehouse.video_table(landed.transcripts)
    incoming_df = video_table.aligned(incoming_videos(valid_df, landed.transcripts))
    changes_df = materialize(
        changes_keeping_ratings(video_table.among(valid_df), incoming_df)
    )
    with warehouse.step(_MERGE) as step_dir:
        write_table(screening.rejects(screened_df), step_dir, REJECTS)
        _write_video_updates(
            warehouse, step_dir, _MERGE, changes_df.select(*VIDEOS.columns)
        )
    action = F.when(F.col("is_new"), "inserted").otherwise("updated")
    return changes_df.select("video_id", action.alias("merge_action"))


def rate_videos(
    warehouse: Warehouse, model: NaiveBayes, video_ids: Sequence[str] | None = None
) -> DataFrame:
    """Rate pending videos in one step, optionally only ``video_ids``, and return their IDs."""
    pending_df = _filter_by_video_ids(warehouse.read(VIDEOS), video_ids).filter(
        ratings.needs_rating()
    )
    changes_df = materialize(ratings.with_ratings(pending_df, model))
    with warehouse.step(_RATE) as step_dir:
        _write_video_updates(warehouse, step_dir, _RATE, changes_df)
    return changes_df.select("video_id")


def _filter_by_video_ids(df: DataFrame, video_ids: Sequence[str] | None) -> DataFrame:
    return (
        df if video_ids is None else df.filter(F.col("video_id").isin(list(video_ids)))
    )


def _write_video_updates(
    warehouse: Warehouse, step_dir: str, step: str, changes_df: DataFrame
) -> None:
    """Write materialized video changes and the update report to the step's directory."""
    spark, rows_written = warehouse.spark, 0
    if videos_changed := warehouse.video_table(changes_df).store(step_dir, changes_df):
        rows_written = spark.read.parquet(table_path(step_dir, VIDEOS.name)).count()
    report_df = literal_table(
        spark, UPDATE_REPORT, [(step, videos_changed, rows_written)]
    )
    write_table(report_df, step_dir, UPDATE_REPORT)
    log.info(
        "%s changed %d videos and wrote %d rows", step, videos_changed, rows_written
    )
