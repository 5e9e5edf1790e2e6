"""DuckDB reference queries for :mod:`talkmart.plans.loading`."""

from talkmart.plans.clustering_sql import STARTER_LABEL
from talkmart.plans.landing_sql import MERGED_VIDEOS
from talkmart.plans.shared_sql import (
    FEATURES,
    IS_LATEST,
    RUN_TIME,
    day_number,
    prediction_ctes,
)

INIT_WAREHOUSE = """
SELECT 'category_dim' AS table_name, 2 AS column_count, count(*) AS row_count,
    min(category_id) AS min_key, max(category_id) AS max_key
FROM category_dim
UNION ALL VALUES
    ('date_dim', 4, 5844, 1, 5844),
    ('deploy_dim', 2, 0, NULL, NULL),
    ('video_dim', 7, 0, NULL, NULL),
    ('video_statistics_fact', 11, 0, NULL, NULL)
"""


def retained_facts(run_time: str) -> str:
    """Build a query for the stored facts that have not expired as of ``run_time``."""
    return f"""SELECT * FROM video_statistics_fact WHERE deploy_id NOT IN (
        SELECT deploy_id FROM deploy_dim WHERE deploy_ts < {run_time} - INTERVAL 192 HOUR)"""


def labelled(fact_table: str, video_table: str) -> str:
    """Build a query that applies the starter model's per-video labels to ``fact_table``."""
    return f"""SELECT facts.* REPLACE (coalesce(label, popularity_score) AS popularity_score)
    FROM {fact_table} AS facts LEFT JOIN (
        SELECT video_id, {STARTER_LABEL} AS label
        FROM (SELECT *, {FEATURES} FROM {fact_table} JOIN {video_table} USING (video_id))
        WHERE label IS NOT NULL QUALIFY {IS_LATEST}
    ) USING (video_id)"""


def loaded_tables(run_time: str) -> str:
    """Build the ``merged`` and ``loaded_facts`` CTEs: the videos and facts after a load."""
    return f"""{MERGED_VIDEOS},
week_before AS (
    SELECT video_id, total_views, total_likes
    FROM video_statistics_fact JOIN deploy_dim USING (deploy_id)
    WHERE deploy_ts <= {run_time} - INTERVAL 144 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY deploy_ts DESC, video_statistics_id DESC) = 2
),
loaded_facts AS (
    {retained_facts(run_time)}
    UNION ALL
    SELECT (SELECT coalesce(max(video_statistics_id), 0) FROM video_statistics_fact)
            + row_number() OVER (ORDER BY video_id),
        {day_number("merged.published_date")}, video_id, category_id,
        (SELECT coalesce(max(deploy_id), 0) + 1 FROM deploy_dim),
        coalesce(views, 0), coalesce(likes, 0), coalesce(comments, 0), NULL,
        coalesce(week_before.total_views, 0), coalesce(week_before.total_likes, 0)
    FROM fetched JOIN merged USING (video_id) LEFT JOIN week_before USING (video_id)
    WHERE year(merged.published_date) BETWEEN 2010 AND 2025
        AND (category_id IS NULL OR category_id IN (SELECT category_id FROM category_dim))
)"""


INGEST_RUN = f"WITH {loaded_tables(RUN_TIME)} SELECT * FROM loaded_facts"

_WAITING = """SELECT video_id, transcript FROM merged
    WHERE sentiment_rating IS NULL AND transcript != ''"""

REFRESHED_TABLES = f"""{loaded_tables(RUN_TIME)},
{prediction_ctes(_WAITING)},
refreshed_facts AS ({labelled("loaded_facts", "merged")}),
refreshed_videos AS (
    SELECT video_id, title, published_date, tags, duration,
        coalesce(sentiment_rating, rating) AS sentiment_rating, transcript
    FROM merged LEFT JOIN predictions ON id = video_id
)"""

WAREHOUSE_REFRESH = f"""
WITH {REFRESHED_TABLES},
latest AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS snapshots FROM refreshed_facts
    QUALIFY {IS_LATEST}
)
SELECT video_id, sentiment_rating, coalesce(snapshots, 0) AS snapshots, deploy_id, total_views,
    total_likes, previous_week_views, previous_week_likes, popularity_score
FROM refreshed_videos LEFT JOIN latest USING (video_id)
"""
