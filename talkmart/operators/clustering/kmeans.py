"""Euclidean k-means, with one aggregation over all points per iteration.

MLlib's estimator does not accept initial centres and fits one model at a time. This implementation
can warm-start from saved centres, and multiple initializations or cluster counts share each scan.
Points are scanned once per iteration, so pass a materialized table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A fit has converged once the sum of squared centre shifts is at most this value.
TOLERANCE = 1e-4
MAX_ITERATIONS = 300

# Squared distances from a centre below this value are treated as rounding error.
_SAME_POINT_TOLERANCE = 1e-20


@dataclass(frozen=True)
class Clustering:
    """The result of a k-means iteration. Each array has one entry per cluster.

    ``members`` and ``squared_errors`` describe the points assigned to ``centres``. ``means`` are
    those points' means and become the next centres. An empty cluster keeps its current centre.
    """

    centres: np.ndarray
    means: np.ndarray
    members: np.ndarray
    squared_errors: np.ndarray
    iterations: int

    @property
    def squared_move(self) -> float:
        """The sum of squared distances between the centres and their cluster means."""
        return float(((self.means - self.centres) ** 2).sum())

    def reordered(self, order: Sequence[int]) -> Self:
        """Return a copy with the clusters renumbered in the given order."""
        arrays = (self.centres, self.means, self.members, self.squared_errors)
        return type(self)(*(array[order] for array in arrays), self.iterations)


def squared_distances(
    features: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """Return an array column with the row's squared distance to each centre."""
    return F.expr(
        _distances_sql(
            features, [list(map(_double_literal, centre)) for centre in centres]
        )
    )


def with_nearest_centre(
    points: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Add ``cluster``, the index of the nearest centre. Ties go to the lower index.

    Rows with a null feature get a null cluster. Requires no shuffle and supports streaming.
    """
    with_distances = points.withColumn(
        "distances", squared_distances(features, centres)
    )
    return with_distances.withColumn("cluster", _nearest_centre_index()).drop(
        "distances"
    )


def refine_centres(
    points: DataFrame,
    features: Sequence[str],
    initial_centres: Sequence[np.ndarray],
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of centres until convergence or ``max_iterations``."""
    results: dict[int, Clustering] = {}
    active = dict(enumerate(initial_centres))
    for iteration in range(1, max_iterations + 1):
        if not active:
            break
        updated = _run_iteration(points, features, list(active.values()), iteration)
        results.update(zip(active, updated, strict=True))
        active = {
            i: results[i].means for i in active if results[i].squared_move > tolerance
        }
    return list(results.values())


def fit(
    points: DataFrame,
    features: Sequence[str],
    initial_centres: Sequence[np.ndarray],
    tolerance: float = TOLERANCE,
) -> list[Clustering]:
    """Run :func:`refine_centres`, reinitializing each empty cluster at the farthest point.

    A cluster remains empty only if there are fewer distinct points than clusters.
    """
    results = []
    for clustering in refine_centres(points, features, initial_centres, tolerance):
        while not clustering.members.all():
            farthest_point = _find_farthest_point(points, features, clustering)
            if farthest_point is None:
                break
            centres = clustering.means.copy()
            centres[clustering.members.argmin()] = farthest_point
            [clustering] = refine_centres(points, features, [centres], tolerance)
        results.append(clustering)
    return results


# These expressions are built as SQL strings, which takes one JVM call instead of hundreds.
def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


def _distances_sql(features: Sequence[str], centres: Sequence[Sequence[str]]) -> str:
    def build_distance_sql(centre: Sequence[str]) -> str:
        diffs = [
            f"({name} - {coord})" for name, coord in zip(features, centre, strict=True)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return f"array({', '.join(map(build_distance_sql, centres))})"


def _nearest_centre_index() -> Column:
    return F.expr("int(array_position(distances, array_min(distances))) - 1")


def _compute_distances(
    points: DataFrame, features: Sequence[str], centre_sets: list[np.ndarray]
) -> DataFrame:
    """Return one row per point and centre set, with the set's index and squared ``distances``.

    Centres are passed as data rather than as literals in the distance expression, so Spark
    generates the same code in every iteration and compiles it once. Smaller sets are padded with
    duplicate centres, which are never selected because ties go to the lower index.
    """
    shape = (max(map(len, centre_sets)), len(features))
    centre_cols = [
        [f"_centre_{i}_{name}" for name in features] for i in range(shape[0])
    ]
    structs_sql = ", ".join(
        f"struct({set_idx}, {', '.join(map(_double_literal, np.resize(centres, shape).flat))})"
        for set_idx, centres in enumerate(centre_sets)
    )
    centres_expr = (
        f"inline(array({structs_sql})) AS (start, {', '.join(chain(*centre_cols))})"
    )
    distances_expr = f"{_distances_sql(features, centre_cols)} AS distances"
    return points.selectExpr(*features, centres_expr).selectExpr(
        *features, "start", distances_expr
    )


def _run_iteration(
    points: DataFrame,
    features: Sequence[str],
    centre_sets: list[np.ndarray],
    iteration: int,
) -> list[Clustering]:
    agg_exprs = [
        "count(*)",
        "sum(array_min(distances))",
        *(f"avg({name})" for name in features),
    ]
    cluster_stats = (
        _compute_distances(points, features, centre_sets)
        .groupBy("start", _nearest_centre_index())
        .agg(*map(F.expr, agg_exprs))
        .collect()
    )
    results = [
        Clustering(
            centres=centres,
            means=centres.astype(float),
            members=np.zeros(len(centres), dtype=np.int64),
            squared_errors=np.zeros(len(centres)),
            iterations=iteration,
        )
        for centres in centre_sets
    ]
    for set_idx, cluster, size, squared_error, *mean in cluster_stats:
        results[set_idx].members[cluster] = size
        results[set_idx].squared_errors[cluster] = squared_error
        results[set_idx].means[cluster] = mean
    return results


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], clustering: Clustering
) -> tuple[float, ...] | None:
    non_empty_centres = clustering.means[clustering.members > 0]
    if not len(non_empty_centres):
        return None
    distance = F.array_min(squared_distances(features, non_empty_centres))
    return (
        points.filter(distance > _SAME_POINT_TOLERANCE)
        .orderBy(distance.desc(), *features)
        .select(*features)
        .first()
    )
