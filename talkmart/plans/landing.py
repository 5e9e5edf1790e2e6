"""Standalone jobs for inspecting or rerunning individual load steps on the landed data."""

from pyspark.sql import DataFrame, SparkSession

from talkmart.operators.ingest import captions, listings, responses, screening
from talkmart.operators.warehouse import videos
from talkmart.operators.warehouse.calendar import Calendar
from talkmart.schemas import CATEGORIES, LISTINGS, REJECTS, RESPONSES, SEGMENTS, VIDEOS
from talkmart.sources.deliveries import read_listings
from talkmart.sources.scratch import materialize, scratch_dir
from talkmart.sources.tables import (
    read_repartitioned,
    read_table,
    read_tables,
    write_table,
    write_tables,
)


def scan_id_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    listings_dir: str | None = None,
) -> DataFrame:
    """Aggregate the directory listings by name, and write ``fetch_list`` and ``invalid_names``.

    If ``listings_dir`` is given, listings are read from its text files, one name per line.
    """
    if listings_dir:
        manifest = read_listings(spark, listings_dir)
    else:
        manifest = read_table(spark, data_dir, LISTINGS)
    summary = materialize(
        listings.summarize_listings(manifest, read_table(spark, data_dir, VIDEOS))
    )
    write_tables(
        spark,
        out_dir or scratch_dir(spark, "listings"),
        {
            "fetch_list": summary.filter("is_valid").select("video_id"),
            "invalid_names": summary.filter("NOT is_valid").drop("is_valid"),
        },
    )
    return summary


def flatten_video_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the latest successful API response for each video into one record.

    Failed, empty and unparseable responses are written to ``unsuccessful_calls``.
    """
    parsed_responses = responses.parse_responses(
        read_repartitioned(spark, data_dir, RESPONSES)
    )
    outcomes = materialize(responses.last_success_and_failures(parsed_responses))
    write_table(
        outcomes.filter(~responses.is_success()).drop(*responses.METADATA_COLUMNS),
        out_dir or scratch_dir(spark, "metadata"),
        "unsuccessful_calls",
    )
    return outcomes.filter(responses.is_success()).select(
        "video_id", "fetch_seq", *responses.METADATA_COLUMNS
    )


def assemble_transcripts(
    spark: SparkSession, data_dir: str, lang: str = captions.ENGLISH
) -> DataFrame:
    """Concatenate the latest caption segments into a transcript per stored or captioned video."""
    return captions.transcripts_of_all_videos(
        *read_tables(spark, data_dir, SEGMENTS, VIDEOS), lang
    )


def caption_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and conflicting segments in each caption track."""
    return captions.track_coverage(read_table(spark, data_dir, SEGMENTS))


def ingest_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the video ids that a load would reject, with the stage and reason.

    Also writes them to ``rejects``, together with their API responses.
    """
    validated = screening.screen_load(
        read_table(spark, data_dir, LISTINGS),
        read_repartitioned(spark, data_dir, RESPONSES),
        *read_tables(spark, data_dir, VIDEOS, CATEGORIES),
        Calendar.stored_in(spark, data_dir),
    )
    rejected = write_table(
        screening.rejects(validated), out_dir or scratch_dir(spark, "rejects"), REJECTS
    )
    return rejected.select("video_id", "stage", "reason")


def upsert_videos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert every listed video whose latest metadata is valid, clearing its sentiment rating.

    Writes the merged ``video_dim`` and the ``rejects``, and returns each video with its ``action``.
    """
    existing = read_table(spark, data_dir, VIDEOS)
    validated = _screen_videos(spark, data_dir)
    accepted = screening.passed(validated, "video")
    transcripts = captions.transcripts(read_table(spark, data_dir, SEGMENTS))
    tables = {
        VIDEOS: videos.upsert_fetched(existing, accepted, transcripts),
        REJECTS: screening.rejects(validated),
    }
    merged, _ = write_tables(spark, out_dir or scratch_dir(spark, "videos"), tables)
    return videos.with_actions(merged, existing, accepted)


def upsert_videos_keep_rating(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the fetched videos, preserving the sentiment rating if the transcript is unchanged.

    Only new or changed transcripts then need to be rated. Writes ``video_dim``, ``rejects`` and
    ``video_changes``, and returns ``video_changes``.
    """
    existing = read_table(spark, data_dir, VIDEOS)
    validated = _screen_videos(spark, data_dir)
    transcripts = captions.transcripts(read_table(spark, data_dir, SEGMENTS))
    incoming = videos.incoming_videos(screening.passed(validated, "video"), transcripts)
    comparison = materialize(videos.compare_with_stored(existing, incoming))
    tables = {
        "video_changes": comparison.select(*videos.CHANGE_LOG_COLUMNS),
        VIDEOS: videos.upsert(existing, comparison.select(*VIDEOS.columns)),
        REJECTS: screening.rejects(validated),
    }
    changes, *_ = write_tables(spark, out_dir or scratch_dir(spark, "videos"), tables)
    return changes


def _screen_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    manifest = read_table(spark, data_dir, LISTINGS)
    raw_responses = read_repartitioned(spark, data_dir, RESPONSES)
    return materialize(screening.screen_videos(manifest, raw_responses))
