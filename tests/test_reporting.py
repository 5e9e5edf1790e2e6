"""Test report options and approximations not covered by the default SQL comparisons."""

from datetime import date, datetime

import numpy as np
import pytest

from talkmart.operators.reporting import standing, trends
from talkmart.plans import dashboard, dashboard_sql, reports, snapshots
from talkmart.schemas import VIDEOS
from tests.builders import frame, video
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    open_duckdb,
    collect_sorted,
)


@pytest.fixture
def videos_around_new_year(spark):
    ratings = {(2021, 1, 1): "Positive", (2024, 1, 2): "Negative", (2024, 12, 30): None}
    rows = [
        video(n, published_date=datetime(*day), sentiment_rating=rating)
        for n, (day, rating) in enumerate(ratings.items())
    ]
    return frame(spark, VIDEOS, rows)


def test_weeks_use_calendar_year_unless_iso_year_is_set(videos_around_new_year):
    by_calendar_year = standing.uploads_per_week(videos_around_new_year).collect()
    assert by_calendar_year == [(2024, 1, "2024-W1", 2), (2021, 53, "2021-W53", 1)]
    by_iso_year = standing.uploads_per_week(
        videos_around_new_year, iso_year=True
    ).collect()
    assert [row.year_week for row in by_iso_year] == ["2025-W1", "2024-W1", "2020-W53"]


def test_sentiment_by_year(videos_around_new_year):
    expected = [(date(2021, 1, 1), 1, 0, 0, 1.0), (date(2024, 1, 1), 0, 1, 1, 0.0)]
    assert_rows(trends.sentiment_by_period(videos_around_new_year, "year"), expected)


def test_category_filter_uses_latest_fact(spark, sample_dir):
    filtered = dashboard.popularity_trend(spark, sample_dir, categories=[27, 28])
    expected = f"SELECT * FROM ({dashboard_sql.POPULARITY_TREND}) WHERE category_id IN (27, 28)"
    assert_matches_sql(filtered, expected, sample_dir)


def test_custom_sql_can_query_star_schema(spark, awkward_dir):
    query = """
        SELECT year, month, day, title FROM video_statistics_fact
        JOIN date_dim USING (date_id) JOIN video_dim USING (video_id)
        WHERE video_statistics_id = 3"""
    assert_rows(reports.run_sql(spark, awkward_dir, query), [(2020, 5, 17, "A title")])


def test_topic_frequency_filters_by_category(spark, awkward_dir):
    top_topics = dashboard.topic_frequency(spark, awkward_dir, k=2, categories=[27])
    assert_rows(top_topics, [("talk", 1, 7), ("topic 0", 2, 7)])


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = collect_sorted(
        open_duckdb(data_dir).sql(dashboard_sql.EXACT_DISTINCT_TOPICS).to_arrow_table()
    )
    assert collect_sorted(dashboard.distinct_topics_approx(spark, data_dir)) == [
        (
            period,
            videos,
            pytest.approx(topics, rel=0.03),
            pytest.approx(terms, rel=0.03),
        )
        for period, videos, topics, terms in exact
    ]


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_counter_quartiles_are_within_one_percent_by_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    facts = open_duckdb(data_dir).sql("FROM video_statistics_fact").df()
    summaries = snapshots.describe_counters_approx(spark, data_dir).collect()
    assert (
        len({row[:2] for row in summaries})
        == len(summaries)
        == 3 * facts.deploy_id.nunique()
    )
    for row in summaries:
        values = facts[facts.deploy_id == row.deploy_id][row.counter].to_numpy()
        exact = (len(values), values.min(), values.max(), pytest.approx(values.mean()))
        assert (row.value_count, row.min_value, row.max_value, row.mean) == exact
        for fraction, quartile in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert np.mean(values < quartile) <= fraction + 0.01
            assert np.mean(values <= quartile) >= fraction - 0.01
