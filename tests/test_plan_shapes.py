"""Test the physical plan properties that determine performance at scale."""

import re
from contextlib import redirect_stdout
from dataclasses import replace
from io import StringIO

import pytest

from talkmart.operators.classification.ratings import with_ratings
from talkmart.operators.classification.vocabulary import BROADCAST_BYTES_SETTING
from talkmart.operators.relational import skew
from talkmart.operators.warehouse import snapshots
from talkmart.plans import classification, dashboard, reports
from talkmart.plans.models import fit_sentiment_model
from talkmart.schemas import (
    CATEGORIES,
    DEPLOYS,
    FACTS,
    LISTINGS,
    RESPONSES,
    SEGMENTS,
    VIDEOS,
)
from talkmart.sources.tables import read_table, read_tables
from tests.builders import december
from tests.comparison import assert_rows, collect_sorted
from tests.settings import temporary_settings


@pytest.fixture(autouse=True)
def nothing_is_small_by_chance(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def plan_of(rows, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


def count_shuffles(rows) -> int:
    return len(re.findall(r"\bExchange ", plan_of(rows)))


def test_top_k_prunes_columns_and_avoids_global_sort(spark, sample_dir):
    top_videos = reports.top_liked(spark, sample_dir)
    plan = plan_of(top_videos, "formatted")
    assert "TakeOrderedAndProject" in plan
    assert "LessThanOrEqual(date_id,5844)" in plan
    assert "transcript" not in plan
    assert "total_views" not in plan
    assert count_shuffles(top_videos) == 2


def test_top_k_per_group_applies_limit_before_shuffle(spark, sample_dir):
    plan = plan_of(dashboard.topics_per_category(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_retention_shuffles_only_if_deploys_exceed_broadcast_threshold(
    spark, sample_dir, monkeypatch
):
    tables = read_tables(spark, sample_dir, FACTS, DEPLOYS)
    assert count_shuffles(snapshots.drop_expired(*tables, december(32))) == 0
    monkeypatch.setattr(skew, "_SMALL_TABLE_BYTES", 10)
    assert count_shuffles(snapshots.drop_expired(*tables, december(32))) == 2


def test_non_file_source_is_broadcast_only_if_known_to_be_small(spark):
    def is_broadcast(dimension) -> bool:
        return "Broadcast" in plan_of(
            spark.range(9).join(skew.broadcast_if_small(dimension), "id")
        )

    assert is_broadcast(spark.range(10))
    assert not is_broadcast(spark.range(10**10))
    assert not is_broadcast(spark.range(10).rdd.toDF("id bigint"))


def test_tokenizes_once_and_broadcasts_vocabulary_only_within_threshold(
    spark, sample_dir
):
    plan = plan_of(classification.bag_of_words(spark, sample_dir))
    assert plan.count("regexp_extract_all(") == 1
    assert "BroadcastHashJoin" in plan
    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: "100"}):
        assert "Broadcast" not in plan_of(
            classification.bag_of_words(spark, sample_dir)
        )
        plan = plan_of(classification.sentiment_probabilities(spark, sample_dir))
        assert plan.count("regexp_extract_all(") == 1
        assert "Broadcast" not in plan and "UDF" not in plan


def test_in_row_scoring_scans_once_without_shuffle_and_matches_join(spark, sample_dir):
    videos = read_table(spark, sample_dir, VIDEOS)
    model = fit_sentiment_model(spark, sample_dir)
    rated = with_ratings(videos, model)
    predicted = model.predict(videos, "transcript", ["video_id"])
    for plan in map(plan_of, (rated, predicted)):
        assert (plan.count("FileScan"), plan.count("regexp_extract_all(")) == (1, 1)
        assert "Exchange" not in plan and "Python" not in plan

    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: "100"}):
        large_model = replace(model)
        assert not large_model.scores_in_row
        assert_rows(with_ratings(videos, large_model), collect_sorted(rated))
        assert_rows(
            large_model.predict(videos, "transcript", ["video_id"]),
            collect_sorted(predicted),
        )
