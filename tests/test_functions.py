"""Test column expressions against hand-computed values."""

from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from talkmart.functions import counters, labels, text, times
from tests.builders import frame
from tests.settings import temporary_settings


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value, with ANSI on and off."""

    def assert_cases(expression, cases, data_type="string"):
        for ansi in ("true", "false"):
            with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
                df = frame(spark, f"value {data_type}", [(value,) for value in cases])
                results = df.select(expression(F.col("value"))).toArrow()[0].to_pylist()
            assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_parse_strict_time_accepts_only_one_format(check):
    invalid = [
        "2021-02-29T00:00:00Z",
        "2021-03-04T24:00:00Z",
        "2021-03-04T05:06:07.5Z",
        "2021-03-04T05:06:07+00:00",
        "2021-03-04 05:06:07Z",
        "2021-03-04T05:06:07Z\n",
        "2021-03-04",
        None,
    ]
    valid = {"2020-02-29T05:06:07Z": datetime(2020, 2, 29, 5, 6, 7)}
    check(times.parse_strict_time, valid | dict.fromkeys(invalid))


def test_parse_loose_time_preserves_wall_clock_time(check):
    valid = {
        "2021-03-04": datetime(2021, 3, 4),
        "2021-03-04 23:06:07-05:00": datetime(2021, 3, 4, 23, 6, 7),
        "2021-03-04T05:06:07.25Z": datetime(2021, 3, 4, 5, 6, 7, 250_000),
    }
    invalid = [
        "2021-13-01",
        "2021-3-4",
        "2021-03-04Z",
        "2021-03-04T05:06",
        "2021",
        "unknown",
    ]
    check(times.parse_loose_time, valid | dict.fromkeys(invalid))


def test_days_since_published_is_floored_and_never_zero(check):
    now = datetime(2026, 1, 1, 6)
    days_by_hours = {0: 1, 1: 1, 47.99: 1, 48: 2, 50: 2, -1e-6: -1, -24: -1, -25: -2}
    cases = {
        now - timedelta(hours=hours): days for hours, days in days_by_hours.items()
    }
    check(
        lambda published: times.days_since_published(
            published, times.timestamp_ntz_literal(now)
        ),
        cases | {None: None},
        "timestamp_ntz",
    )


def test_utc_conversions_ignore_session_time_zone(spark, check):
    timestamp = datetime(2024, 3, 10, 2, 45, 0, 7, tzinfo=UTC)
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        check(
            times.utc_wall_clock,
            {timestamp: timestamp.replace(tzinfo=None)},
            "timestamp",
        )
        check(
            times.utc_hour_start,
            {timestamp: datetime(2024, 3, 10, 2, tzinfo=UTC)},
            "timestamp",
        )


def test_as_utc_normalizes_aware_and_naive_datetimes():
    tokyo_time = datetime(2026, 1, 1, 9, tzinfo=timezone(timedelta(hours=9)))
    assert (
        times.as_utc(tokyo_time).isoformat()
        == times.as_utc(datetime(2026, 1, 1)).isoformat()
    )


def test_terms_are_distinct_unicode_words(check):
    cases = {
        "Don't STOP, stop: l'Été x_y a 42 未来-now": [
            "don",
            "stop",
            "été",
            "x_y",
            "42",
            "未来",
            "now",
        ],
        "a ♪ b": [],
        None: None,
    }
    check(text.terms, cases)


def test_topics_are_trimmed_and_distinct(check):
    check(
        text.topics,
        {" Deep  Sea,deep  sea ,, X, ": ["deep  sea", "x"], "": [], None: None},
    )


def test_extract_title_field(check):
    cases = {
        "Talk |  Ann LEE | Forum": "ann lee",
        "Talk | | Forum": None,
        "Talk": None,
        None: None,
    }
    check(lambda title: text.extract_title_field(title, 2), cases)


def test_contains_pattern_matches_substrings(check):
    cases = {
        "UNITED": True,
        "science, curated": True,
        "te d": False,
        "": False,
        None: False,
    }
    check(lambda tags: text.contains_pattern(tags, "ted"), cases)


def test_parse_counter_returns_integer_or_null(check):
    invalid = ["", "hidden", "1.5", "1e3", "9" * 20, None]
    check(
        counters.parse_counter,
        {"0": 0, "4000000000": 4 * 10**9} | dict.fromkeys(invalid),
    )


def test_ratio_is_null_for_zero_denominator(check):
    check(lambda views: counters.ratio(F.lit(5), views), {0: None, 20: 0.25}, "bigint")


def test_label_name_is_null_for_unscored_rows(check):
    cases = {0: "Negative", 1: "Positive", None: None}
    check(
        lambda label: labels.get_label_name(label, labels.SENTIMENT_LABELS),
        cases,
        "int",
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([2, 3], 2),
        ([3, 4], 4),
        ([1, 2, 2], 2),
        ([1, 1, 2], 1),
        ([-2, -3], -2),
        ([2**63 - 3, 2**63 - 2], 2**63 - 2),
        ([], None),
    ],
)
def test_rounded_mean_is_exact_and_rounds_half_to_even(spark, values, expected):
    df = frame(spark, "views bigint", [(value,) for value in values])
    assert df.agg(counters.rounded_mean(F.col("views"))).first()[0] == expected
