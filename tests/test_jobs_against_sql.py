"""Test that every job with a DuckDB reference query returns the same result as that query."""

import importlib

import pytest

from talkmart.catalog import JOBS
from tests.comparison import assert_matches_sql


def get_job_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{JOBS[name].__module__}_sql"), name.upper(), None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), get_job_sql(name), sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_hot_keys(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), get_job_sql(name), awkward_dir)


# These jobs collect a count, range or model to the driver as an intermediate step.
@pytest.mark.parametrize(
    "name",
    [
        "analytics_report",
        "cluster_histograms",
        "describe_numeric",
        "encode_labels",
        "enforce_constraints",
        "exact_silhouette",
        "feature_drift",
        "fill_previous_week",
        "impute_missing",
        "purge_warehouse_storage",
        "sentiment_cross_validation",
        "stream_audience_mood",
        "update_videos_in_place",
    ],
)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), get_job_sql(name), empty_dir)
