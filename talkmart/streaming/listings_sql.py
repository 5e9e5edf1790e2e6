"""DuckDB SQL for the final results of :mod:`talkmart.streaming.listings`."""

from talkmart.plans.shared_sql import SUCCESSFUL_RESPONSES_CTE

STREAM_NEW_VIDEOS = """
SELECT video_id, min(listed_at) AS first_listed FROM id_manifest
WHERE length(video_id) = 11 AND video_id NOT IN (SELECT video_id FROM video_dim)
GROUP BY video_id
"""

STREAM_UNANSWERED_LISTINGS = f"""
WITH {SUCCESSFUL_RESPONSES_CTE}
SELECT listed.video_id, listed_at, count(fetch_seq) AS failed_calls
FROM (SELECT DISTINCT * FROM id_manifest WHERE length(video_id) = 11) AS listed
LEFT JOIN calls ON calls.video_id = listed.video_id
    AND fetched_at >= listed_at AND fetched_at < listed_at + INTERVAL 24 HOUR
GROUP BY listed.video_id, listed_at
HAVING count(*) FILTER (is_success) = 0
"""
