"""Test the command-line interface."""

from datetime import datetime

import pytest

from talkmart import cli
from talkmart.catalog import JOBS


def parse_args(command_line: str) -> dict:
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_are_parsed_as_job_parameter_types():
    assert parse_args("popularity_trend data --categories 27 28")["categories"] == [
        27,
        28,
    ]
    assert parse_args("uploads_per_week data --iso-year")["iso_year"] is True
    assert parse_args("extract_from_database data --published")["published"] is True
    assert parse_args("ingest_run data --as-of 2026-02-03T04:00")["as_of"] == datetime(
        2026, 2, 3, 4
    )
    assert parse_args("top_liked data --conf a=b=c")["conf"] == [("a", "b=c")]


def test_result_is_printed_or_written_to_parquet(spark, awkward_dir, tmp_path, capsys):
    cli.main(["average_views", awkward_dir])
    assert "rounded_views" in capsys.readouterr().out

    cli.main(["top_viewed", awkward_dir, "--k", "2", "--result", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 2
