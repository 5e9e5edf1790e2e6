"""Test the popularity clustering model against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from talkmart.operators.clustering import kmeans, silhouette
from talkmart.operators.clustering.features import (
    EXPLORATORY_FEATURES,
    POPULARITY_FEATURES,
)
from talkmart.operators.clustering.scaling import Scaler
from talkmart.operators.clustering.silhouette import mean_silhouette
from talkmart.plans import diagnostics
from talkmart.plans.diagnostics_sql import LABELLED_VIDEOS
from talkmart.plans.exploration_sql import CLEAN_AND_FEATURIZE
from talkmart.plans.models import popularity_root
from talkmart.schemas import FACTS, VIDEOS
from talkmart.sources.csv_files import read_csv
from talkmart.sources.tables import read_table
from tests.builders import frame
from tests.comparison import assert_rows, open_duckdb

POPULARITY_COLUMNS = list(POPULARITY_FEATURES)
EXPLORATORY_COLUMNS = list(EXPLORATORY_FEATURES)
COLLINEAR_POINTS = [(0, "low"), (1, "low"), (4, "high"), (5, "high")]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_complete_rows(data_dir: str, sql: str, subset=None) -> pd.DataFrame:
    pdf = open_duckdb(data_dir).sql(sql).df().dropna(subset=subset)
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(df.columns[0], ignore_index=True)


def standardize_features(features: pd.DataFrame) -> np.ndarray:
    x = features.to_numpy(float)
    return (x - x.mean(axis=0)) / np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)


def apply_starter_scaling(pdf: pd.DataFrame) -> np.ndarray:
    return (pdf[POPULARITY_COLUMNS].to_numpy(float) - (0.02, 60, 2400, 2019)) / (
        0.01,
        20,
        1600,
        4.5,
    )


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.linalg.norm(x[:, np.newaxis] - centres, axis=2)


def exact_silhouette(x: np.ndarray, labels: pd.Series) -> float:
    codes, _ = pd.factorize(labels)
    sizes = np.bincount(codes)
    scores = np.zeros(len(x))
    for i, (point, cluster) in enumerate(zip(x, codes, strict=True)):
        if sizes[cluster] > 1:
            sums = np.bincount(codes, np.linalg.norm(x - point, axis=1))
            a = sums[cluster] / (sizes[cluster] - 1)
            b = np.delete(sums / sizes, cluster).min()
            scores[i] = (b - a) / max(a, b)
    return scores.mean()


def assert_valid_clustering(
    x: np.ndarray, years: pd.Series, labels: pd.Series
) -> np.ndarray:
    """Assert k-means (k=2) invariants and return each row's distance to its cluster centre."""

    def centre_distances(is_recent):
        return distances(
            x, np.array([x[~is_recent].mean(axis=0), x[is_recent].mean(axis=0)])
        )

    def assigned_centre_distances(is_recent):
        return np.choose(is_recent, centre_distances(is_recent).T)

    assert set(labels) == {"Popular", "Not Popular"}
    is_popular = (labels == "Popular").to_numpy()
    assert years[is_popular].mean() > years[~is_popular].mean()
    assert (centre_distances(is_popular).argmin(axis=1) == is_popular).mean() >= 0.99
    year_baseline = assigned_centre_distances((years > years.mean()).to_numpy(bool))
    assert (assigned_centre_distances(is_popular) ** 2).sum() <= (
        year_baseline**2
    ).sum() + 1e-6
    return assigned_centre_distances(is_popular)


def test_scaler_uses_population_stddev_and_ignores_nulls(spark):
    df = frame(spark, "x int, flat double", [(x, 0.1) for x in (0, 1, 4, 5, None)])
    scaled = Scaler.fit(df, ["x", "flat"]).transform(df).select("z_x", "z_flat")
    expected = [((x - 2.5) / 4.25**0.5, 0.0) for x in (0, 1, 4, 5)]
    assert_rows(scaled, [*expected, (None, 0.0)])


def test_silhouette_rejects_too_many_clusters(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "_MAX_CELLS", 3)
    with pytest.raises(ValueError, match="too many different values"):
        mean_silhouette(
            frame(spark, "x double, label string", COLLINEAR_POINTS),
            ["x"],
            "label",
            "x",
        )


def test_nearest_centre_breaks_ties_by_lowest_index_and_propagates_nulls(spark):
    points = frame(spark, "x double", [(1.0,), (1.5,), (None,)])
    assigned = kmeans.with_nearest_centre(points, ["x"], [[0], [2]])
    assert_rows(assigned, [(1.0, 0), (1.5, 1), (None, None)])


def test_empty_cluster_is_unchanged_by_refine_and_reinitialized_by_fit(spark):
    points = frame(spark, "x double, label string", COLLINEAR_POINTS)
    init = np.array([[2.0], [100.0]])
    [refined] = kmeans.refine_centres(points, ["x"], [init])
    assert (refined.means.ravel().tolist(), refined.members.tolist()) == (
        [2.5, 100],
        [4, 0],
    )
    [fitted] = kmeans.fit(points, ["x"], [init])
    assert sorted(fitted.means.ravel()) == [0.5, 4.5]


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_silhouette_of_stored_labels_approximates_exact_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = query_complete_rows(data_dir, LABELLED_VIDEOS)
    exact = exact_silhouette(
        standardize_features(pdf[POPULARITY_COLUMNS]), pdf.popularity_score
    )
    expected = (
        len(pdf),
        pdf.popularity_score.nunique(),
        pytest.approx(exact, abs=0.005),
    )
    assert diagnostics.cluster_silhouette(spark, data_dir).first() == expected


def test_silhouette_handles_heavy_tails_duplicates_and_singleton_cluster(spark):
    x = np.random.default_rng(0).lognormal(sigma=1.5, size=(3000, 12))
    x[:1000] = x[0]
    labels = pd.Series(np.where(x[:, 0] > 5, "far", "near"))
    labels[2999] = "alone"
    feature_cols = [f"x{n}" for n in range(12)]
    schema = ", ".join(
        ["id int", "label string", *(f"{name} double" for name in feature_cols)]
    )
    points = frame(spark, schema, [(n, labels[n], *x[n]) for n in range(len(x))])
    estimate = mean_silhouette(points, feature_cols, "label", "id").first().silhouette
    assert estimate == pytest.approx(exact_silhouette(x, labels), abs=0.01)


def test_silhouette_is_null_for_single_cluster_and_zero_for_identical_points(spark):
    rows = [(n, 3.0, "ab"[n % 2]) for n in range(6)]
    points = frame(spark, "id int, x double, label string", rows)
    one_cluster = points.where("label = 'a'")
    assert mean_silhouette(one_cluster, ["x"], "label", "id").first() == (3, 1, None)
    assert mean_silhouette(points, ["x"], "label", "id").first() == (6, 2, 0.0)
