"""Two-cluster popularity model that labels the more recently published cluster as Popular.

View counts are not among the features, so the label tracks recency and engagement, not reach.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.defaults import SEED
from talkmart.functions.labels import POPULARITY_LABELS, get_label_name
from talkmart.operators.clustering import kmeans
from talkmart.operators.clustering.features import POPULARITY_FEATURES, current_features
from talkmart.operators.clustering.scaling import SCALER, Scaler, scaled_name
from talkmart.operators.clustering.seeding import starting_centres
from talkmart.operators.warehouse.snapshots import join_per_video
from talkmart.schemas import Table
from talkmart.sources.tables import literal_table, read_table, write_tables
from talkmart.sources.versions import MODEL, latest_version, new_version

CENTRES = Table("centres", ("label string", "centre array<double>"))

SCALED_YEAR = scaled_name("published_year")


@dataclass(frozen=True)
class PopularityModel:
    """A feature scaler and the Not Popular and Popular cluster centres in scaled units."""

    scaler: Scaler
    centres: list[list[float]]

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Self:
        """Load the latest model version under ``root``."""
        model_dir = latest_version(spark, root).path
        centres = dict(read_table(spark, model_dir, CENTRES).collect())
        return cls(
            Scaler.read(spark, model_dir),
            [centres[label] for label in POPULARITY_LABELS],
        )

    def save(self, spark: SparkSession, root: str) -> None:
        """Save the model as a new version, keeping previous versions."""
        centres = list(zip(POPULARITY_LABELS, self.centres, strict=True))
        tables = {
            SCALER: self.scaler.as_table(spark),
            CENTRES: literal_table(spark, CENTRES, centres),
        }
        with new_version(spark, root, MODEL) as model_dir:
            write_tables(spark, model_dir, tables)

    def label(self, df: DataFrame) -> DataFrame:
        """Add the scaled features, ``cluster`` and ``popularity_score`` to rows of raw features.

        Rows with a null feature get a null label, and ties go to Not Popular. Supports streaming.
        """
        scaled = self.scaler.transform(df)
        clustered = kmeans.with_nearest_centre(
            scaled, self.scaler.scaled_features, self.centres
        )
        label_name = get_label_name(F.col("cluster"), POPULARITY_LABELS)
        return clustered.withColumn("popularity_score", label_name)


# Default model used for scoring until one has been trained.
STARTER_MODEL = PopularityModel(
    Scaler(
        POPULARITY_FEATURES, means=(0.02, 60, 2400, 2019), scales=(0.01, 20, 1600, 4.5)
    ),
    centres=[[-0.5, -0.2, 1.0, -1.0], [0.4, 0.2, -0.7, 0.7]],
)


def fit_two_clusters(
    points: DataFrame,
    features: Sequence[str],
    key_col: str,
    seed: int = SEED,
    mean_year: float = 0.0,
) -> kmeans.Clustering:
    """Cluster standardized points into an older cluster 0 and a more recent cluster 1.

    With long-tailed counters, random initialization can isolate a few outliers as one cluster. A
    second fit is therefore initialized from a split at the scaled ``mean_year``, and the fit with
    the lower sum of squared errors is returned.
    """
    [random_init] = starting_centres(points, features, key_col, [2], seed)
    year_idx = list(features).index(SCALED_YEAR)
    year_init = np.zeros((2, len(features)))
    year_init[:, year_idx] = (mean_year - 1, mean_year + 1)

    fits = kmeans.fit(points, features, [random_init, year_init])
    best = min(fits, key=lambda fit: fit.squared_errors.sum())
    return best.reordered(best.means[:, year_idx].argsort(kind="stable"))


def train(
    df: DataFrame, features: Sequence[str], key_col: str, seed: int = SEED
) -> tuple[PopularityModel, kmeans.Clustering]:
    """Fit a scaler and two clusters on a materialized DataFrame with no null ``features``."""
    scaler = Scaler.fit(df, features)
    clustering = fit_two_clusters(
        scaler.transform(df), scaler.scaled_features, key_col, seed
    )
    return PopularityModel(scaler, clustering.centres.tolist()), clustering


def apply_labels(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Update ``popularity_score`` on all facts of each labelled video, leaving others unchanged."""
    new_labels = labels.selectExpr("video_id", "popularity_score AS new_label")
    return (
        join_per_video(facts, new_labels, "left")
        .withColumn("popularity_score", F.coalesce("new_label", "popularity_score"))
        .select(*facts.columns)
    )


def label_facts(
    facts: DataFrame, videos: DataFrame, model: PopularityModel, as_of: datetime
) -> DataFrame:
    """Label the fact table using each video's latest fact with complete features."""
    return apply_labels(facts, label_videos(facts, videos, model, as_of))


def label_videos(
    facts: DataFrame, videos: DataFrame, model: PopularityModel, as_of: datetime
) -> DataFrame:
    """Return the features and label of each video's latest fact with complete features."""
    # A zero view count is the only fact-level condition that prevents scoring, so after filtering
    # those out it is enough to score one fact per video.
    return model.label(
        current_features(facts.filter(F.col("total_views") != 0), videos, as_of)
    )
