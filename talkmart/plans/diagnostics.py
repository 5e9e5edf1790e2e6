"""Diagnostics for the popularity clusters currently stored in the warehouse.

These jobs include only videos whose latest fact has all four features. All jobs except
``feature_drift`` also require a stored label.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from talkmart.defaults import AS_OF, SEED
from talkmart.operators.clustering import charts
from talkmart.operators.clustering.exact_silhouette import (
    sample_anchors,
    summarize_silhouettes,
    point_silhouettes,
)
from talkmart.operators.clustering.features import POPULARITY_FEATURES, current_features
from talkmart.operators.clustering.scaling import Scaler
from talkmart.operators.clustering.silhouette import mean_silhouette
from talkmart.operators.exploration.drift import compare_distributions
from talkmart.plans.clustering import training_rows
from talkmart.schemas import FACTS, VIDEOS
from talkmart.session import run_concurrently
from talkmart.sources.scratch import materialize, scratch_dir
from talkmart.sources.tables import read_tables, write_table

_LABEL = "popularity_score"


def cluster_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the size, feature means and mean views of each cluster."""
    videos = _read_labelled_videos(spark, data_dir, as_of).withColumnRenamed(
        "total_views", "views"
    )
    return charts.cluster_profile(videos, _LABEL, [*POPULARITY_FEATURES, "views"])


def cluster_histograms(
    spark: SparkSession, data_dir: str, bins: int = charts.BINS, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute feature histograms per cluster, using shared bins so they can be overlaid."""
    videos = materialize(_read_labelled_videos(spark, data_dir, as_of))
    return charts.histograms(videos, _LABEL, POPULARITY_FEATURES, bins)


def cluster_box_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute box plot statistics for each feature and cluster."""
    videos = _read_labelled_videos(spark, data_dir, as_of)
    return charts.box_statistics(videos, _LABEL, POPULARITY_FEATURES)


def cluster_pair_density(
    spark: SparkSession, data_dir: str, bins: int = charts.BINS, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute a 2D histogram for each feature pair and cluster, with the cluster centroids."""
    videos = materialize(_read_labelled_videos(spark, data_dir, as_of))
    return charts.pair_density(videos, _LABEL, POPULARITY_FEATURES, bins)


def cluster_silhouette(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the mean silhouette score on standardized features, from -1 (worst) to 1 (best)."""
    videos, features = _read_standardized_videos(spark, data_dir, as_of)
    silhouette = mean_silhouette(videos, features, _LABEL, "video_id")
    return silhouette.withColumnRenamed("points", "videos")


def exact_silhouette(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute each video's exact silhouette score from all pairwise distances.

    A negative score indicates a poor cluster assignment. Writes and returns ``video_silhouettes``,
    and writes the mean score to ``silhouette_report``. The cost is quadratic in the number of
    videos; use ``sampled_silhouette`` for large datasets.
    """
    out_dir = out_dir or scratch_dir(spark, "silhouette")
    videos, features = _read_standardized_videos(spark, data_dir, as_of)
    scores = point_silhouettes(videos, features, _LABEL, "video_id")
    stored_scores = write_table(scores, out_dir, "video_silhouettes")
    report = summarize_silhouettes(stored_scores, videos.count()).withColumnRenamed(
        "points", "videos"
    )
    write_table(report, out_dir, "silhouette_report")
    return stored_scores


def sampled_silhouette(
    spark: SparkSession,
    data_dir: str,
    anchors: int = 2000,
    seed: int = SEED,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Estimate the mean silhouette score and its standard error from a random sample of videos.

    Each sampled video is scored exactly against all videos. The estimator is unbiased, runs in
    linear time and supports any number of clusters.
    """
    videos, features = _read_standardized_videos(spark, data_dir, as_of)
    sampled_anchors = materialize(sample_anchors(videos, "video_id", anchors, seed))
    scores = point_silhouettes(videos, features, _LABEL, "video_id", sampled_anchors)
    return summarize_silhouettes(scores, videos.count()).withColumnRenamed(
        "points", "videos"
    )


def feature_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure feature drift between training data and warehouse videos, to decide when to retrain.

    For each feature, ``max_gap`` is the Kolmogorov-Smirnov statistic, ranging from 0 (identical
    distributions) to 1 (no overlap).
    """
    tables = read_tables(spark, data_dir, FACTS, VIDEOS)
    training_features, warehouse_features = run_concurrently(
        spark,
        lambda: training_rows(spark, data_dir, as_of),
        lambda: materialize(
            current_features(*tables, as_of).select(*POPULARITY_FEATURES)
        ),
    )
    return compare_distributions(
        {"training": training_features, "warehouse": warehouse_features},
        POPULARITY_FEATURES,
    )


def _read_standardized_videos(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> tuple[DataFrame, list[str]]:
    videos = materialize(_read_labelled_videos(spark, data_dir, as_of))
    scaler = Scaler.fit(videos, POPULARITY_FEATURES)
    return scaler.transform(videos), scaler.scaled_features


def _read_labelled_videos(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    videos = current_features(*read_tables(spark, data_dir, FACTS, VIDEOS), as_of)
    return videos.dropna(subset=_LABEL)
