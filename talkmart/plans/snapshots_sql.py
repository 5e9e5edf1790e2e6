"""DuckDB reference queries for :mod:`talkmart.plans.snapshots`."""

from talkmart.plans.shared_sql import IS_LATEST, RUN_TIME, FACTS_WITH_DEPLOY_TS_CTE

LATEST_SNAPSHOT = f"SELECT * FROM video_statistics_fact QUALIFY {IS_LATEST}"

LAGGED_COUNTERS = f"""
WITH {FACTS_WITH_DEPLOY_TS_CTE}
SELECT video_statistics_id, video_id, deploy_ts,
    lag(total_views) OVER history AS prior_views, lag(total_likes) OVER history AS prior_likes,
    total_views - prior_views AS views_gain, total_likes - prior_likes AS likes_gain,
    (epoch_us(deploy_ts) - epoch_us(lag(deploy_ts) OVER history)) // 1000000 AS gap_seconds
FROM timed
WINDOW history AS (PARTITION BY video_id ORDER BY deploy_ts, video_statistics_id)
"""

WEEKLY_GROWTH = f"""
WITH {FACTS_WITH_DEPLOY_TS_CTE},
newest AS (
    SELECT * FROM timed QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY deploy_ts DESC, video_statistics_id DESC) = 1
)
SELECT newest.video_id, newest.deploy_id, newest.total_views, newest.total_likes,
    base.deploy_id AS baseline_deploy_id, newest.total_views - base.total_views AS views_gain,
    newest.total_likes - base.total_likes AS likes_gain,
    views_gain / nullif(base.total_views, 0) AS views_growth
FROM newest LEFT JOIN timed AS base
    ON base.video_id = newest.video_id AND base.deploy_ts <= newest.deploy_ts - INTERVAL 168 HOUR
QUALIFY row_number() OVER (
    PARTITION BY newest.video_id ORDER BY base.deploy_ts DESC, base.video_statistics_id DESC) = 1
"""

SNAPSHOT_STAR_EXPORT = """
SELECT video_statistics_id, video_id, title, published_date, year(date)::INT AS year,
    month(date)::INT AS month, day(date)::INT AS day, category_id, category_name, deploy_id,
    deploy_ts, total_views, total_likes, total_comments, popularity_score, sentiment_rating
FROM video_statistics_fact
JOIN video_dim USING (video_id)
JOIN (SELECT n + 1 AS date_id, DATE '2010-01-01' + n::INT AS date FROM range(5844) AS days (n))
    USING (date_id)
LEFT JOIN category_dim USING (category_id)
LEFT JOIN deploy_dim USING (deploy_id)
"""

DEPLOY_SUMMARY = f"""
WITH {FACTS_WITH_DEPLOY_TS_CTE},
videos AS (SELECT list(DISTINCT deploy_id) AS seen_in FROM timed GROUP BY video_id)
SELECT deploy_id, deploy_ts,
    (SELECT count(*) FROM timed WHERE timed.deploy_id = run.deploy_id) AS facts,
    (SELECT count(*) FROM videos WHERE list_contains(seen_in, deploy_id)) AS videos,
    (SELECT count(*) FROM videos WHERE list_min(seen_in) = deploy_id) AS first_seen,
    (SELECT count(*) FROM videos WHERE NOT list_contains(seen_in, deploy_id)
        AND deploy_id BETWEEN list_min(seen_in) AND list_max(seen_in)) AS skipped,
    deploy_id = (SELECT max(deploy_id) FROM deploy_dim) AS is_latest,
    deploy_id IS NOT DISTINCT FROM (
        SELECT max(deploy_id) FROM deploy_dim WHERE deploy_ts > {RUN_TIME} - INTERVAL 168 HOUR
    ) AS is_current
FROM deploy_dim AS run
"""
