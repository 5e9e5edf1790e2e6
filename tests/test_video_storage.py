"""Tests for the bucketed video table: shuffles during loads and in-place updates."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from talkmart.plans import updates
from talkmart.schemas import LISTINGS, REJECTS, RESPONSES, SEGMENTS, VIDEOS
from talkmart.sources.tables import read_table
from talkmart.sources.versions import committed_versions
from tests import awkward_data
from tests.builders import body, december, frame, vid, video, write_folder
from tests.comparison import assert_rows, collect_sorted

CATALOGUE = [
    video(n, transcript="hope", sentiment_rating="Negative") for n in range(100)
]


def count_shuffles_per_scan(plan: str, scan_pattern: str) -> list[int]:
    """Count the Exchange nodes downstream of each Parquet scan that matches the pattern."""
    counts, ancestors = [], []
    for line in plan.splitlines():
        depth = len(re.match(r"[ :+-]*", line)[0])
        ancestors = [(level, node) for level, node in ancestors if level < depth]
        if re.search(f"FileScan parquet .*{scan_pattern}", line):
            counts.append(sum(node.startswith("Exchange") for _, node in ancestors))
        ancestors.append((depth, line[depth:]))
    return counts


def write_landing_folder(folder: Path, titles: dict, text: str = "hope") -> str:
    landing_tables = {
        LISTINGS: [(vid(name), december(1)) for name in titles],
        RESPONSES: [
            (1, vid(name), december(1), 200, body(title=titles[name]))
            for name in titles
        ],
        SEGMENTS: [(vid(name), "en", 0, text, december(1)) for name in titles],
    }
    return write_folder(
        folder, awkward_data.TABLES | landing_tables | {VIDEOS: CATALOGUE}
    )


def read_update_reports(spark, root: str) -> list[tuple]:
    versions = [
        v for v in committed_versions(spark, root) if v.label.endswith("videos")
    ]
    return [
        collect_sorted(read_table(spark, v.path, updates.UPDATE_REPORT))[0][1:]
        for v in versions
    ]


def test_incremental_updates_write_only_changed_rows(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    models_dir = str(tmp_path / "models")
    edited_dir = write_landing_folder(
        tmp_path / "edited", {1: "Edited", 2: "Ignored", 3: ...}
    )
    video_ids = [vid(1), vid(3)]
    updates.update_videos_in_place(
        spark, edited_dir, root, models_dir, rate=False, video_ids=video_ids
    )
    assert_rows(read_table(spark, root, REJECTS).select("reason"), [("no_title",)])
    base_files = set(tmp_path.glob("warehouse/*_import/**/*.parquet"))

    reworded_dir = write_landing_folder(
        tmp_path / "reworded", {2: "Reworded"}, text="hope and joy"
    )
    result_df = updates.update_videos_in_place(spark, reworded_dir, root, models_dir)
    changed_df = result_df.filter("title NOT LIKE 'On %'")
    assert_rows(
        changed_df.select("title", "sentiment_rating", "merge_action", "newly_rated"),
        [
            ("Edited", "Negative", "kept", False),
            ("Reworded", "Positive", "updated", True),
        ],
    )
    assert result_df.count() == len(CATALOGUE)

    rerun_df = updates.update_videos_in_place(spark, reworded_dir, root, models_dir)
    assert_rows(
        rerun_df.select(*VIDEOS.columns),
        collect_sorted(result_df.select(*VIDEOS.columns)),
    )
    assert read_update_reports(spark, root) == [(1, 1), (1, 2), (1, 2), (0, 0), (0, 0)]
    assert len(list(tmp_path.glob(f"warehouse/*/{VIDEOS.name}.parquet"))) == 4
    assert base_files == set(tmp_path.glob("warehouse/*_import/**/*.parquet"))


def test_large_update_triggers_full_rewrite(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    data_dir = write_landing_folder(
        tmp_path / "landed", dict.fromkeys(range(90, 115), "Edited")
    )
    updates.update_videos_in_place(spark, data_dir, root, rate=False)
    assert read_update_reports(spark, root) == [(25, 115)]
