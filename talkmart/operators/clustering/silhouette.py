"""Mean silhouette score of a clustering, computed in linear time in the number of points.

A point's silhouette is ``(b - a) / max(a, b)``, where ``a`` is its mean intra-cluster distance
and ``b`` is its mean distance to the nearest other cluster. MLlib avoids pairwise comparisons by
using squared distances, which gives a different and much higher score.

This module uses Euclidean distances. The first pass summarizes each cluster as a few hundred small
cells. The second scores every point against the cells, approximating its mean distance to a cell's
members from the cell's centroid and variance. Both passes use every point, and the result is
typically within 0.005 of the exact score.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.operators.clustering.seeding import draw_points

# Cells are concentric rings around landmark points, each twice as wide as the previous one, so
# outliers get their own cells instead of distorting the statistics of a dense cell.
_LANDMARKS = 64
_INNERMOST_RADIUS = 2.0**-10

# Cells are sent to every task. At a few hundred per cluster, this allows about 200 clusters.
_MAX_CELLS = 100_000
_ROUNDING_NOISE = 1e-12

# Sized so that a block's point-to-cell distance matrix fits in the CPU cache.
_BLOCK_ROWS = 128


def mean_silhouette(
    points: DataFrame, features: Sequence[str], label: str, key: str
) -> DataFrame:
    """Return one row with ``points``, ``clusters`` and the mean ``silhouette`` score.

    The score is null for fewer than two clusters. ``points`` must be materialized, contain no
    nulls and be unique on ``key``. Raises ``ValueError`` rather than dropping clusters if there
    are too many cells to fit in a task.
    """
    cells = _summarize_cells(points, features, label, key)
    if len(cells) < 2:
        score = F.lit(None).cast("double")
    else:
        score = _point_silhouette(F.col(label), F.struct(*features), cells)
    return points.select(score.alias("score")).agg(
        F.count("*").alias("points"),
        F.lit(len(cells)).cast("bigint").alias("clusters"),
        F.avg("score").alias("silhouette"),
    )


def _summarize_cells(
    points: DataFrame, features: Sequence[str], label: str, key: str
) -> dict[str, np.ndarray]:
    """Map each label to an array with one row per cell: point count, variance and centroid."""
    landmarks = draw_points(points, features, key, _LANDMARKS)

    @F.pandas_udf("bigint")
    def assign_cell_id(batch: pd.DataFrame) -> pd.Series:
        x = batch.to_numpy(float)
        nearest = ((landmarks**2).sum(axis=1) - 2 * x @ landmarks.T).argmin(axis=1)
        radius = np.linalg.norm(x - landmarks[nearest], axis=1)
        ring = np.log2(np.maximum(radius / _INNERMOST_RADIUS, 1)).astype(int)
        return pd.Series(ring * _LANDMARKS + nearest)

    variance = F.expr(" + ".join(f"var_pop({name})" for name in features))
    rows = (
        points.groupBy(label, assign_cell_id(F.struct(*features)).alias("cell"))
        .agg(F.count("*"), variance, *map(F.avg, features))
        .take(_MAX_CELLS + 1)
    )
    if len(rows) > _MAX_CELLS:
        raise ValueError(f"{label} has too many different values to be a clustering.")
    cells = defaultdict(list)
    for cluster_label, _, *cell_stats in rows:
        cells[cluster_label].append(cell_stats)
    return {
        cluster_label: np.array(cluster) for cluster_label, cluster in cells.items()
    }


def _point_silhouette(
    label: Column, point: Column, cells: dict[str, np.ndarray]
) -> Column:
    # Both functions are nested so that they are pickled by value and executors do not need this
    # package installed.
    def sum_distances(x: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        counts = cluster[:, 0]
        variance = cluster[:, 1]
        centres = cluster[:, 2:]
        sq_dist = (
            (x**2).sum(axis=1)[:, np.newaxis]
            + (centres**2).sum(axis=1)
            - 2 * x @ centres.T
        )
        # The mean squared distance to a cell's members is exact. Its root slightly overestimates
        # the mean distance; the factor is the second-order correction for a spherical cell.
        mean_sq_dist = sq_dist + variance
        mean_sq_dist[mean_sq_dist < _ROUNDING_NOISE] = 0
        ratio = variance / (mean_sq_dist + _ROUNDING_NOISE)
        return (
            np.sqrt(mean_sq_dist) * (1 - ratio * (2 - ratio) / (4 * x.shape[1]))
        ) @ counts

    @F.pandas_udf("double")
    def compute_silhouette(labels: pd.Series, batch: pd.DataFrame) -> pd.Series:
        x = batch.to_numpy(float)
        blocks = np.split(x, range(_BLOCK_ROWS, len(x), _BLOCK_ROWS))
        intra_dist = np.full(len(x), np.nan)
        inter_dist = np.full(len(x), np.inf)
        for cluster_label, cluster in cells.items():
            is_member = (labels == cluster_label).to_numpy()
            size = cluster[:, 0].sum()
            dist_sums = np.concatenate(
                [sum_distances(block, cluster) for block in blocks]
            )
            inter_dist = np.minimum(
                inter_dist, np.where(is_member, np.inf, dist_sums / size)
            )
            if size > 1:
                intra_dist[is_member] = dist_sums[is_member] / (size - 1)
        # The score is undefined for singleton clusters and when both distances are 0; use 0.
        return (
            pd.Series(inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
        ).fillna(0.0)

    return compute_silhouette(label, point)
