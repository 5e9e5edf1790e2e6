"""Test streaming jobs with out-of-order rows, duplicates and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest
from talkmart.schemas import COMMENTS, LISTINGS, RESPONSES, SEGMENTS, VIDEOS
from talkmart.sources import files
from talkmart.sources.scratch import scratch_dir
from talkmart.streaming import captions, listings, runner
from tests import awkward_data
from tests.builders import body, december, frame, vid, write_file, write_folder
from tests.comparison import assert_matches_sql, assert_rows
from tests.settings import temporary_settings
from tests.test_jobs_against_sql import get_job_sql

STREAMED_TABLES = (LISTINGS, RESPONSES, SEGMENTS, COMMENTS)


@pytest.fixture
def data_dir(tmp_path):
    """Create a data directory containing only the static tables."""
    static_tables = {
        table: rows
        for table, rows in awkward_data.TABLES.items()
        if table not in STREAMED_TABLES
    }
    write_folder(tmp_path / "data", static_tables)
    return tmp_path / "data"


def land_delivery(data_dir, batch_id: int, days_old: int = 0) -> None:
    """Write a shuffled half of each stream's rows. Batches 0, 1 and 2 overlap and cover all rows."""
    for table in STREAMED_TABLES:
        rows = awkward_data.TABLES[table]
        shuffled = random.Random(0).sample(rows, len(rows))
        batch_rows = [
            row for n, row in enumerate(shuffled) if (n - 2 * batch_id) % 6 < 3
        ]
        path = data_dir / f"{table.name}.parquet" / f"{batch_id}.parquet"
        write_file(path, table, batch_rows)
        os.utime(path, (time.time(), time.time() - days_old * 86400))


def corrupt_data_files(directory: Path) -> None:
    """Corrupt the Parquet data files under ``directory`` so that reading their rows fails."""
    paths = list(directory.rglob("part-*.parquet"))
    assert paths
    for path in paths:
        content = path.read_bytes()
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        path.write_bytes(content[:4] + bytes(len(content) - len(footer) - 4) + footer)
        path.with_name(f".{path.name}.crc").unlink()


def test_stream_with_trigger_interval_processes_new_files(spark, data_dir, tmp_path):
    land_delivery(data_dir, 0)
    trigger_settings = {runner.INTERVAL_SETTING: "100 milliseconds"}
    with temporary_settings(spark, trigger_settings), ThreadPoolExecutor() as pool:
        future = pool.submit(
            listings.stream_new_videos, spark, str(data_dir), str(tmp_path / "out")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            for batch_id in (1, 2):
                land_delivery(data_dir, batch_id)
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), get_job_sql("stream_new_videos"), data_dir)


def test_rating_is_updated_on_correction_and_removed_on_empty_text(
    spark, data_dir, tmp_path
):
    corrections = [("hope", ["Positive"]), ("loss", ["Negative"]), ("", [])]
    for day, (text, expected) in enumerate(corrections):
        segment = (vid("talk"), "en", 0, text, december(day))
        write_file(
            data_dir / f"{SEGMENTS.name}.parquet" / f"{day}.parquet",
            SEGMENTS,
            [segment],
        )
        ratings = captions.stream_sentiment_ratings(
            spark, str(data_dir), str(tmp_path / "out")
        )
        assert [row.sentiment_rating for row in ratings.collect()] == expected


def test_large_caption_batch_skips_older_cohorts_and_cleans_up_scratch(spark, tmp_path):
    scratch_root = Path(urlparse(scratch_dir(spark, "any")).path).parent
    existing_dirs = set(scratch_root.glob("step-*"))

    def ingest_batch(day: int, videos: range, pos: int):
        segments = [(vid(n), "en", pos, f"day{day}", december(day)) for n in videos]
        write_file(
            tmp_path / f"{SEGMENTS.name}.parquet" / f"{day}.parquet", SEGMENTS, segments
        )
        return captions.stream_transcripts(spark, str(tmp_path), str(tmp_path / "out"))

    ingest_batch(1, range(0, 2400, 2), pos=0)
    corrupt_data_files(tmp_path / "out" / "transcripts_lines")
    ingest_batch(2, range(1, 2400, 2), pos=1)
    transcripts = ingest_batch(3, range(1, 2400, 2), pos=0).select(
        "video_id", "transcript"
    )
    assert_rows(
        transcripts, [(vid(n), "day3 day2" if n % 2 else "day1") for n in range(2400)]
    )
    assert set(scratch_root.glob("step-*")) == existing_dirs
