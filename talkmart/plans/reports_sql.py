"""DuckDB reference queries for :mod:`talkmart.plans.reports`."""

from talkmart.plans.shared_sql import (
    CURRENT_VIDEOS_CTE,
    IS_LATEST,
    ISO_SECONDS,
    day_number,
)


def _top_five_sql(counter: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {counter} DESC, video_id)::INT AS position,
    video_id, title, {counter}, published_date
FROM (SELECT * FROM video_statistics_fact WHERE date_id BETWEEN 1 AND 5844 QUALIFY {IS_LATEST})
JOIN video_dim USING (video_id)
QUALIFY position <= 5
"""


TOP_LIKED = _top_five_sql("total_likes")

TOP_VIEWED = _top_five_sql("total_views")

TOP_VIDEOS_PER_CATEGORY = f"""
WITH {CURRENT_VIDEOS_CTE},
measured AS (
    SELECT *, 'likes' AS measure, total_likes AS value FROM current_videos
    UNION ALL SELECT *, 'views', total_views FROM current_videos
)
SELECT category_id, measure,
    row_number() OVER (PARTITION BY category_id, measure ORDER BY value DESC, video_id)::INT
        AS position,
    category_name, video_id, title, value
FROM measured LEFT JOIN category_dim USING (category_id)
WHERE category_id IS NOT NULL
QUALIFY position <= 5
"""

AVERAGE_VIEWS = """
SELECT count(*) AS snapshots, avg(total_views) AS average_views,
    round_even(avg(total_views), 0)::BIGINT AS rounded_views
FROM video_statistics_fact
"""

AVERAGE_DURATION = f"""
SELECT count(length) AS videos_counted, avg(length) AS average_seconds,
    floor(average_seconds / 60)::BIGINT AS minutes, floor(average_seconds % 60)::INT AS seconds
FROM (SELECT {ISO_SECONDS} AS length FROM video_dim)
"""

UPLOADS_PER_WEEK = """
SELECT year, week, year || '-W' || week AS year_week, count(*) AS videos
FROM (SELECT year(published_date)::INT AS year, week(published_date)::INT AS week FROM video_dim)
GROUP BY year, week
"""

PUBLICATION_CALENDAR = f"""
SELECT {day_number("midnight")} AS date_id, year(midnight)::INT AS year,
    month(midnight)::INT AS month, day(midnight)::INT AS day, count(video_id) AS videos
FROM generate_series(DATE '2010-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days (midnight)
LEFT JOIN video_dim ON published_date::DATE = midnight::DATE
GROUP BY midnight
"""

ANALYTICS_REPORT = f"""
SELECT 'top_liked' AS section, video_id AS item, total_likes AS value FROM ({TOP_LIKED})
UNION ALL SELECT 'top_viewed', video_id, total_views FROM ({TOP_VIEWED})
UNION ALL SELECT 'average_views', 'all', rounded_views FROM ({AVERAGE_VIEWS})
UNION ALL SELECT 'uploads_per_week', coalesce(year_week, 'unknown'), videos
    FROM ({UPLOADS_PER_WEEK})
UNION ALL SELECT 'average_duration', 'all', floor(average_seconds)::BIGINT FROM ({AVERAGE_DURATION})
"""
