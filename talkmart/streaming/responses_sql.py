"""DuckDB SQL for the expected final state of the :mod:`talkmart.streaming.responses` tables."""

from talkmart.plans.shared_sql import (
    SUCCESSFUL_RESPONSES_CTE,
    age_in_days_sql,
    popularity_label_sql,
)

_FETCHED_IN_UTC = "make_timestamp(epoch_us(fetched_at))"

STREAM_VIDEO_UPSERT = f"""
WITH {SUCCESSFUL_RESPONSES_CTE}
SELECT * FROM (
    SELECT video_id, title, published_date, tags, duration, fetch_seq FROM successes
    WHERE defect IS NULL AND length(video_id) = 11
    UNION ALL SELECT video_id, title, published_date, tags, duration, NULL FROM video_dim
)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetch_seq DESC NULLS LAST) = 1
"""

STREAM_DAILY_SNAPSHOTS = f"""
WITH {SUCCESSFUL_RESPONSES_CTE}
SELECT video_id, {_FETCHED_IN_UTC}::DATE AS day, fetch_seq, category_id,
    coalesce(views, 0) AS total_views, coalesce(likes, 0) AS total_likes,
    coalesce(comments, 0) AS total_comments
FROM successes
QUALIFY fetch_seq = max(fetch_seq) OVER (PARTITION BY video_id, day)
"""

STREAM_FETCH_HEALTH = f"""
WITH {SUCCESSFUL_RESPONSES_CTE}
SELECT to_timestamp(epoch(date_trunc('hour', {_FETCHED_IN_UTC}))) AS hour_start, count(*) AS calls,
    count(*) FILTER (is_success) AS successes,
    count(*) FILTER (status_code = 200 AND NOT is_success) AS no_data,
    count(*) FILTER (status_code IN (403, 429)) AS refused,
    count(*) FILTER (coalesce(status_code, 0) NOT IN (200, 403, 429)) AS failed
FROM calls
GROUP BY 1
"""

STREAM_VIEW_GAINS = f"""
WITH {SUCCESSFUL_RESPONSES_CTE}
SELECT video_id, count(*) AS readings, arg_min(views, fetch_seq) AS first_views,
    arg_max(views, fetch_seq) AS last_views, count(*) FILTER (gain < 0) AS drops,
    max(gain) AS largest_gain
FROM (
    SELECT *, views - lag(views) OVER (PARTITION BY video_id ORDER BY fetch_seq) AS gain
    FROM successes WHERE views IS NOT NULL
)
GROUP BY video_id
"""

_LABEL_ON_ARRIVAL = popularity_label_sql(
    "coalesce(likes, 0) / nullif(views, 0)",
    "length(title)",
    age_in_days_sql("published_date", _FETCHED_IN_UTC),
    "year(published_date)",
)

STREAM_POPULARITY_LABELS = f"""
WITH {SUCCESSFUL_RESPONSES_CTE}
SELECT fetch_seq, video_id, {_LABEL_ON_ARRIVAL} AS popularity_score FROM successes
"""
