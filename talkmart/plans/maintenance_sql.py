"""DuckDB reference queries for :mod:`talkmart.plans.maintenance`."""

from talkmart.plans.shared_sql import RUN_TIME, FACTS_WITH_DEPLOY_TS_CTE, day_number

FILL_PREVIOUS_WEEK = f"""
WITH {FACTS_WITH_DEPLOY_TS_CTE},
sources AS (
    SELECT video_id,
        (SELECT max(deploy_id) FROM deploy_dim WHERE deploy_ts > {RUN_TIME} - INTERVAL 168 HOUR)
            AS deploy_id,
        lead(total_views, 1, 0) OVER newest_first AS views,
        lead(total_likes, 1, 0) OVER newest_first AS likes
    FROM timed WHERE deploy_ts <= {RUN_TIME} - INTERVAL 144 HOUR
    WINDOW newest_first AS (PARTITION BY video_id ORDER BY deploy_ts DESC, video_statistics_id DESC)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT video_statistics_id, video_id, deploy_id,
    coalesce(views, previous_week_views) AS previous_week_views,
    coalesce(likes, previous_week_likes) AS previous_week_likes
FROM video_statistics_fact LEFT JOIN sources USING (video_id, deploy_id)
"""

BACKFILL_PREVIOUS_WEEK = f"""
WITH {FACTS_WITH_DEPLOY_TS_CTE},
sources AS (
    SELECT own.video_statistics_id, aged.total_views AS views, aged.total_likes AS likes
    FROM timed AS own JOIN timed AS aged
        ON aged.video_id = own.video_id AND aged.deploy_ts <= own.deploy_ts - INTERVAL 144 HOUR
    QUALIFY row_number() OVER (PARTITION BY own.video_statistics_id
        ORDER BY aged.deploy_ts DESC, aged.video_statistics_id DESC) = 2
)
SELECT video_statistics_id, video_id, deploy_id,
    coalesce(views, stored.previous_week_views) AS previous_week_views,
    coalesce(likes, stored.previous_week_likes) AS previous_week_likes,
    coalesce(views != stored.previous_week_views OR likes != stored.previous_week_likes, false)
        AS changed
FROM video_statistics_fact AS stored LEFT JOIN sources USING (video_statistics_id)
"""

EXPIRE_SNAPSHOTS = f"""
SELECT * FROM video_statistics_fact
WHERE deploy_id NOT IN (
    SELECT deploy_id FROM deploy_dim WHERE deploy_ts < {RUN_TIME} - INTERVAL 192 HOUR
)
"""

_VIDEO_RULES = {
    "id_length": "length(video_id) != 11",
    "title_length": "length(title) > 255",
    "duration_length": "length(duration) > 20",
    "rating_length": "length(sentiment_rating) > 50",
}
_FACT_RULES = {
    "unknown_video": "video_id NOT IN (SELECT video_id FROM video_dim)",
    "unknown_deploy": "deploy_id NOT IN (SELECT deploy_id FROM deploy_dim)",
    "unknown_category": """category_id IS NOT NULL
        AND category_id NOT IN (SELECT category_id FROM category_dim)""",
    "unknown_date": "date_id NOT BETWEEN 1 AND 5844",
    "stale_date": f"""date_id != (SELECT {day_number("published_date")} FROM video_dim
        WHERE video_dim.video_id = checked.video_id)""",
    "repeated_snapshot": """EXISTS (SELECT * FROM video_statistics_fact AS other
        WHERE other.video_id = checked.video_id AND other.deploy_id = checked.deploy_id
            AND other.video_statistics_id > checked.video_statistics_id)""",
}

WAREHOUSE_AUDIT = "\nUNION ALL ".join(
    f"""SELECT '{rule}' AS rule, (SELECT count(*) FROM {table}) AS rows_checked,
    count(*) AS violations FROM {table} AS checked WHERE {violation_predicate}"""
    for table, rules in {
        "video_dim": _VIDEO_RULES,
        "video_statistics_fact": _FACT_RULES,
    }.items()
    for rule, violation_predicate in rules.items()
)
