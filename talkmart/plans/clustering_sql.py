"""DuckDB reference queries for the :mod:`talkmart.plans.clustering` jobs that train no model."""

from talkmart.operators.clustering.features import POPULARITY_FEATURES
from talkmart.plans.shared_sql import FEATURES, IS_LATEST, popularity_label_sql

STARTER_LABEL = popularity_label_sql(*POPULARITY_FEATURES)

SNAPSHOT_FEATURES = f"""
SELECT video_statistics_id, video_id, deploy_id, {FEATURES}
FROM video_statistics_fact JOIN video_dim USING (video_id)
"""

SCORE_POPULARITY = f"""
WITH labels AS (
    SELECT video_id, {STARTER_LABEL} AS label FROM ({SNAPSHOT_FEATURES})
    WHERE label IS NOT NULL QUALIFY {IS_LATEST}
)
SELECT video_statistics_id, video_id, deploy_id,
    coalesce(label, popularity_score) AS popularity_score
FROM video_statistics_fact LEFT JOIN labels USING (video_id)
"""

_STANDARDIZED = ",\n    ".join(
    f"""if(min({name}) OVER () = max({name}) OVER (), 0 * {name},
        ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS z_{name}"""
    for name in POPULARITY_FEATURES
)

STANDARDIZE_FEATURES = f"""
SELECT * EXCLUDE (deploy_id),
    {_STANDARDIZED}
FROM ({SNAPSHOT_FEATURES})
"""
