"""Test exact silhouette scores against NumPy and drift metrics against hand-computed values."""

import math
import re

import numpy as np
import pytest

from talkmart.operators.clustering.exact_silhouette import (
    sample_anchors,
    summarize_silhouettes,
    point_silhouettes,
)
from talkmart.operators.exploration.drift import compare_distributions
from talkmart.plans import diagnostics
from talkmart.sources.tables import table_path
from tests.builders import frame
from tests.comparison import assert_rows
from tests.test_plan_shapes import plan_of

POINTS_SCHEMA = "id bigint, label string, x double, y double"


def reference_scores(rows) -> list[tuple]:
    labels = np.array([row[1] for row in rows])
    x = np.array([row[2:] for row in rows])
    distances = np.linalg.norm(x[:, np.newaxis] - x, axis=2)
    scores = []
    for (key, label, *_), point_distances in zip(rows, distances, strict=True):
        peer_count = (labels == label).sum() - 1
        a = point_distances[labels == label].sum() / peer_count if peer_count else None
        b = min(
            point_distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append((key, label, a, b, (b - a) / max(a, b) if peer_count else 0.0))
    return scores


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    x = np.random.default_rng(0).lognormal(size=(400, 2)) + 1e6
    x[:130] = x[0]
    labels = [
        "lone" if n == 399 else "aAb"[int(x[n, 0] > 1e6 + 1) + n % 2]
        for n in range(400)
    ]
    return [(n, labels[n], *x[n].tolist()) for n in range(400)]


@pytest.mark.parametrize("block_rows", [37, 20_000])
def test_silhouettes_match_numpy_when_all_rows_are_anchors(spark, rows, block_rows):
    points = frame(spark, POINTS_SCHEMA, rows)
    scores = point_silhouettes(points, ["x", "y"], "label", "id", block_rows=block_rows)
    assert_rows(scores, reference_scores(rows))
    assert "Join" not in plan_of(scores) and "Cartesian" not in plan_of(scores)


def test_uses_one_partition_per_block_pair(spark, rows):
    scores = point_silhouettes(
        frame(spark, POINTS_SCHEMA, rows), ["x", "y"], "label", "id", block_rows=80
    )
    assert re.findall(r"Exchange .*tile.*, (\d+)\), ", plan_of(scores)) == [
        str(5 * 6 // 2)
    ]
    assert_rows(scores, reference_scores(rows))


@pytest.mark.parametrize("block_rows", [400, 20_000])
def test_small_distances_keep_precision_at_large_offsets(spark, block_rows):
    cluster = np.arange(2400) % 4
    centres, stddevs = np.array([[0, 50, -1e4, 3e5], [1, 10, 1e-6, 0]])[
        :, cluster, np.newaxis
    ]
    x = centres + stddevs * np.random.default_rng(1).normal(size=(2400, 2))
    rows = [(n, "abcd"[cluster[n]], *x[n].tolist()) for n in range(2400)]
    points = frame(spark, POINTS_SCHEMA, rows)
    scores = point_silhouettes(points, ["x", "y"], "label", "id", block_rows=block_rows)
    actual = [row[2:] for row in sorted(scores.collect())]
    np.testing.assert_allclose(
        actual, [row[2:] for row in reference_scores(rows)], rtol=1e-11, atol=0
    )


def test_sampled_anchors_are_scored_against_all_rows(spark, rows):
    points = frame(spark, POINTS_SCHEMA, rows)
    exact = reference_scores(rows)
    anchors = sample_anchors(points, "id", 100, seed=1)
    scores = point_silhouettes(
        points, ["x", "y"], "label", "id", anchors, block_rows=90
    )
    expected = [exact[row.id] for row in anchors.collect()]
    assert_rows(scores, expected)

    values = [row[-1] for row in expected]
    std_error = np.std(values, ddof=1) * math.sqrt((1 - 100 / 400) / 100)
    assert_rows(
        summarize_silhouettes(scores, 400), [(400, 100, np.mean(values), std_error)]
    )
    assert np.mean(values) == pytest.approx(
        np.mean([row[-1] for row in exact]), abs=3 * std_error
    )


def test_silhouette_is_null_for_single_cluster_and_zero_for_identical_points(spark):
    points = frame(spark, POINTS_SCHEMA, [(n, "aab"[n], 1.0, 2.0) for n in range(3)])
    two_clusters = point_silhouettes(points, ["x", "y"], "label", "id", block_rows=1)
    assert_rows(
        two_clusters,
        [(0, "a", 0.0, 0.0, 0.0), (1, "a", 0.0, 0.0, 0.0), (2, "b", None, 0.0, 0.0)],
    )
    one_cluster = point_silhouettes(points.where("id < 2"), ["x", "y"], "label", "id")
    assert_rows(one_cluster, [(0, "a", 0.0, None, None), (1, "a", 0.0, None, None)])


def test_exact_silhouette_job_reports_mean_score(spark, awkward_dir, tmp_path):
    scores = (
        diagnostics.exact_silhouette(spark, awkward_dir, str(tmp_path))
        .toPandas()
        .silhouette
    )
    report = spark.read.parquet(table_path(str(tmp_path), "silhouette_report"))
    assert_rows(report, [(len(scores), len(scores), scores.mean(), 0.0)])


def test_ks_statistic_counts_duplicates_and_is_null_for_empty_sample(spark):
    old = frame(spark, "x int", [(1,), (1,), (2,), (3,)])
    new = frame(spark, "x int", [(1,), (3,)])
    drift = compare_distributions({"old": old, "new": new}, ["x"])
    assert_rows(drift, [("x", 4, 2, 1.75, 2.0, math.sqrt(0.6875), 1.0, 0.25)])
    empty_baseline_drift = compare_distributions(
        {"old": old.limit(0), "new": new}, ["x"]
    )
    assert_rows(empty_baseline_drift, [("x", 0, 2, None, 2.0, None, 1.0, None)])
