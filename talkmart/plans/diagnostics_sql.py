"""DuckDB SQL equivalents of the jobs in :mod:`talkmart.plans.diagnostics`."""

from talkmart.operators.clustering.features import POPULARITY_FEATURES
from talkmart.plans.exploration_sql import CLEAN_AND_FEATURIZE
from talkmart.plans.shared_sql import CURRENT_VIDEOS_CTE, FEATURES

CURRENT_FEATURES = f"""
WITH {CURRENT_VIDEOS_CTE}
SELECT video_id, popularity_score, total_views, {FEATURES} FROM current_videos
WHERE {" + ".join(POPULARITY_FEATURES)} IS NOT NULL
"""

LABELLED_VIDEOS = (
    f"SELECT * FROM ({CURRENT_FEATURES}) WHERE popularity_score IS NOT NULL"
)

_VALUES = f"""feature_values AS (
    SELECT video_id, popularity_score, unnest([1, 2, 3, 4]) AS place,
        unnest({list(POPULARITY_FEATURES)}) AS feature,
        unnest([{", ".join(POPULARITY_FEATURES)}]::DOUBLE[]) AS value
    FROM ({LABELLED_VIDEOS})
)"""

_BINNED = f"""{_VALUES},
binned AS (
    SELECT *, min(value) OVER (PARTITION BY feature) AS low,
        max(value) OVER (PARTITION BY feature) AS high,
        avg(value) OVER (PARTITION BY feature, popularity_score) AS centre,
        if(low = high, 0, least(floor(20 * (value - low) / (high - low)), 19))::INT AS bin
    FROM feature_values
)"""

CLUSTER_PROFILE = f"""
SELECT popularity_score,
    row_number() OVER (ORDER BY count(*) DESC, popularity_score)::INT AS position,
    count(*) AS videos, count(*) / sum(count(*)) OVER () AS share,
    {", ".join(f"avg({name}) AS mean_{name}" for name in POPULARITY_FEATURES)},
    avg(total_views) AS mean_views
FROM ({LABELLED_VIDEOS})
GROUP BY popularity_score
"""

CLUSTER_HISTOGRAMS = f"""
WITH {_BINNED}
SELECT feature, popularity_score, bin, low + bin * (high - low) / 20 AS bin_start,
    (high - low) / 20 AS bin_width, count(*) AS videos
FROM binned GROUP BY ALL
"""

CLUSTER_PAIR_DENSITY = f"""
WITH {_BINNED}
SELECT x.feature AS feature_x, y.feature AS feature_y, x.popularity_score, x.bin AS bin_x,
    y.bin AS bin_y, count(*) AS videos, min(x.centre) AS centre_x, min(y.centre) AS centre_y
FROM binned AS x JOIN binned AS y ON x.video_id = y.video_id AND x.place < y.place
GROUP BY ALL
"""

CLUSTER_BOX_STATS = f"""
WITH {_VALUES},
boxes AS (
    SELECT feature, popularity_score, quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM feature_values GROUP BY ALL
)
SELECT feature, popularity_score, count(*) AS videos, q1, median, q3,
    min(value) FILTER (is_within) AS whisker_low, max(value) FILTER (is_within) AS whisker_high,
    count(*) FILTER (NOT is_within) AS outliers
FROM (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_within
    FROM feature_values JOIN boxes USING (feature, popularity_score)
)
GROUP BY ALL
"""

_STANDARDIZED = ", ".join(
    f"""if(min({name}) OVER () = max({name}) OVER (), 0,
        ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ())"""
    for name in POPULARITY_FEATURES
)

EXACT_SILHOUETTE = f"""
WITH points AS (
    SELECT video_id, popularity_score, [{_STANDARDIZED}] AS point FROM ({LABELLED_VIDEOS})
),
means AS (
    SELECT one.video_id, one.popularity_score,
        one.popularity_score = other.popularity_score AS is_own,
        avg(list_distance(one.point, other.point)) FILTER (one.video_id != other.video_id) AS mean
    FROM points AS one, points AS other
    GROUP BY one.video_id, one.popularity_score, other.popularity_score
)
SELECT video_id, popularity_score, min(mean) FILTER (is_own) AS own_distance,
    min(mean) FILTER (NOT is_own) AS other_distance,
    CASE WHEN other_distance IS NULL THEN NULL
        WHEN own_distance + other_distance > 0
        THEN (other_distance - own_distance) / greatest(own_distance, other_distance)
        ELSE 0 END AS silhouette
FROM means GROUP BY video_id, popularity_score
"""

SAMPLED_SILHOUETTE = f"""
WITH scored AS ({EXACT_SILHOUETTE})
SELECT (SELECT count(*) FROM scored) AS videos, count(*) AS anchors, avg(score) AS silhouette,
    sqrt(var_samp(score) / count(*) * (1 - count(*) / (SELECT count(*) FROM scored)))
        AS standard_error
FROM (SELECT silhouette AS score FROM scored ORDER BY md5('42:' || video_id) LIMIT 2000)
"""


def _feature_drift_sql(feature: str) -> str:
    def build_stat_sql(statistic: str, suffix: str) -> str:
        datasets = ("training", "warehouse")
        return ", ".join(
            f"(SELECT {statistic}({feature}) FROM {ds}) AS {ds}_{suffix}"
            for ds in datasets
        )

    return f"""
SELECT '{feature}' AS feature, {build_stat_sql("count", "rows")}, {build_stat_sql("avg", "mean")},
    {build_stat_sql("stddev_pop", "std")},
    max(abs((SELECT avg(({feature} <= x)::INT) FROM training)
        - (SELECT avg(({feature} <= x)::INT) FROM warehouse))) AS max_gap
FROM (SELECT {feature} AS x FROM training UNION SELECT {feature} FROM warehouse)"""


FEATURE_DRIFT = f"""
WITH training AS (FROM ({CLEAN_AND_FEATURIZE}) WHERE COLUMNS(*) IS NOT NULL),
warehouse AS ({CURRENT_FEATURES})
{" UNION ALL ".join(map(_feature_drift_sql, POPULARITY_FEATURES))}
"""
