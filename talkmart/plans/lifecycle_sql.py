"""DuckDB reference queries for :mod:`talkmart.plans.lifecycle`."""

from talkmart.plans.loading_sql import labelled, retained_facts
from talkmart.plans.shared_sql import RUN_TIME

PURGE_WAREHOUSE_STORAGE = f"""
WITH retained AS ({retained_facts(RUN_TIME)}), kept AS ({labelled("retained", "video_dim")})
SELECT 'video_statistics_fact' AS table_name, given.deploy_id, count(*) AS rows_before,
    count(kept.video_id) AS rows_current, count(kept.video_id) AS rows_stored,
    count(*) FILTER (kept.popularity_score = 'Popular') AS popular
FROM video_statistics_fact AS given LEFT JOIN kept USING (video_statistics_id)
GROUP BY given.deploy_id
UNION ALL SELECT 'video_dim', NULL, count(*), count(*), count(*), NULL FROM video_dim
UNION ALL SELECT 'deploy_dim', NULL, count(*), count(*), count(*), NULL FROM deploy_dim
UNION ALL SELECT 'category_dim', NULL, count(*), count(*), count(*), NULL FROM category_dim
"""
