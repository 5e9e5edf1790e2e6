"""Test ingestion of each kind of landing record against hand-written expectations."""

from datetime import datetime

from talkmart.operators.ingest import responses
from talkmart.plans import landing
from talkmart.schemas import REJECTS, RESPONSES, SEGMENTS, VIDEOS
from talkmart.sources.tables import read_table, table_path
from tests import awkward_data
from tests.builders import body, december, frame, vid, write_folder
from tests.comparison import assert_rows, collect_sorted


def test_all_reject_types_are_quarantined_with_response_body(
    spark, awkward_dir, tmp_path
):
    landing.ingest_rejects(spark, awkward_dir, str(tmp_path))
    rejects = read_table(spark, str(tmp_path), REJECTS).collect()

    def get_reject_reasons(video_id):
        return {row.stage: row.reason for row in rejects if row.video_id == video_id}

    assert get_reject_reasons("short") == {"listing": "bad_id"}
    for name in (
        "cached",
        "refused",
        "noitems",
        "cut",
        "trailing",
        "nocomma",
        "quotes",
        "nobody",
    ):
        assert get_reject_reasons(vid(name)) == {"fetch": "no_data"}
    for name in (
        "plain",
        "new",
        "longest",
        "numbers",
        "unquoted",
        "twoitems",
        "unlisted",
    ):
        assert get_reject_reasons(vid(name)) == {}
    assert get_reject_reasons(vid("untitled")) == {
        "video": "no_title",
        "fact": "unknown_video",
    }
    assert get_reject_reasons(vid("nulls")) == {
        "video": "bad_date",
        "fact": "no_calendar_day",
    }
    assert get_reject_reasons(vid("first")) == {
        "video": "bad_date",
        "fact": "unknown_category",
    }
    assert get_reject_reasons(vid("today")) == {"video": "long_title"}
    assert get_reject_reasons(vid("blank")) == {"video": "long_duration"}
    assert get_reject_reasons(vid("late")) == {"fact": "no_calendar_day"}
    assert get_reject_reasons(vid("category")) == {"fact": "unknown_category"}

    bodies = {fetch_seq: body for fetch_seq, *_, body in awkward_data.RESPONSES}
    assert all(row.body == bodies.get(row.fetch_seq) for row in rejects)
    assert all(row.body for row in rejects if row.stage in ("video", "fact"))


def test_response_body_must_be_single_json_value(spark):
    suffixes = [
        ', "etag": "x"',
        ', "complete": true}',
        f", {body()}",
        f" {body()}",
        ", null",
        ", 1",
        ",",
        "]}",
        '], "other": [1',
    ]
    outcomes = {
        **{f"{body()}{suffix}": "unreadable" for suffix in suffixes},
        **{f"{body(tags=7)}{suffix}": "unreadable" for suffix in suffixes},
        **dict.fromkeys(["", " "], "unreadable"),
        **dict.fromkeys(["{}", "null", "7", '"text"', f"[{body()}]"], "empty"),
        **dict.fromkeys([f" {body()}\n", body(tags=7)], "success"),
    }
    rows = [(n, vid(n), december(1), 200, text) for n, text in enumerate(outcomes)]
    parsed = responses.parse_responses(frame(spark, RESPONSES, rows))
    assert dict(parsed.select("body", "outcome").collect()) == outcomes


def test_missing_fields_get_defaults_and_zero_is_preserved(spark, awkward_dir):
    records = landing.flatten_video_metadata(spark, awkward_dir).collect()
    records_by_id = {record.video_id: record for record in records}
    assert records_by_id[vid("bare")][2:] == (
        None,
        "N/A",
        None,
        "",
        "N/A",
        None,
        None,
        None,
    )
    assert records_by_id[vid("twoitems")].title == "A title"
    plain_video = records_by_id[vid("plain")]
    assert (plain_video.title, plain_video.tags) == ("  Edited ", " a, b,c, ")
    assert (plain_video.views, plain_video.likes) == (0, None)


def test_unsuccessful_calls_are_reported_once_by_outcome(spark, awkward_dir, tmp_path):
    landing.flatten_video_metadata(spark, awkward_dir, str(tmp_path))
    report = spark.read.parquet(
        table_path(str(tmp_path), "unsuccessful_calls")
    ).collect()

    def get_outcomes(name):
        return [row.outcome for row in report if row.video_id == vid(name)]

    assert get_outcomes("refused") == ["refused", "refused"]
    assert get_outcomes("plain") == get_outcomes("cached") == ["failed"]
    assert get_outcomes("noitems") == ["empty"]
    assert (
        get_outcomes("html")
        == get_outcomes("cut")
        == get_outcomes("nobody")
        == ["unreadable"]
    )


def test_listings_are_split_into_fetch_list_and_invalid_names(
    spark, awkward_dir, tmp_path
):
    landing.scan_id_manifest(spark, awkward_dir, str(tmp_path))
    names = {name for name, _ in awkward_data.LISTINGS}
    invalid = {"", "short", vid("new") + ".mp4"}
    for table, expected in {
        "fetch_list": names - invalid,
        "invalid_names": invalid,
    }.items():
        written = spark.read.parquet(table_path(str(tmp_path), table)).select(
            "video_id"
        )
        assert_rows(written, [(name,) for name in expected])


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark, awkward_dir, tmp_path):
    landing.upsert_videos(spark, awkward_dir, str(tmp_path / "once"))
    merged = collect_sorted(read_table(spark, str(tmp_path / "once"), VIDEOS))
    published = datetime(2021, 3, 4, 5, 6, 7)
    assert (vid("new"), "A title", published, "", "N/A", None, None) in merged

    next_dir = write_folder(tmp_path / "next", awkward_data.TABLES | {VIDEOS: merged})
    rerun_result = landing.upsert_videos(spark, next_dir)
    assert_rows(rerun_result.drop("action"), merged)
    assert rerun_result.filter("action = 'inserted'").isEmpty()


def test_upsert_keeps_rating_only_if_transcript_is_unchanged(
    spark, awkward_dir, tmp_path
):
    landing.upsert_videos_keep_rating(spark, awkward_dir, str(tmp_path))
    merged = read_table(spark, str(tmp_path), VIDEOS)
    ratings = dict(merged.select("video_id", "sentiment_rating").collect())
    assert ratings[vid("same")] == "Negative"
    assert ratings[vid("plain")] is None
    assert ratings[vid("talk0")] == "Positive"
