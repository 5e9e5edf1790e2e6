"""DuckDB SQL equivalent of :mod:`talkmart.plans.updates`."""

from talkmart.plans.landing_sql import MERGED_VIDEOS
from talkmart.plans.shared_sql import prediction_ctes

_UNRATED_TRANSCRIPTS = """SELECT video_id, transcript FROM after_merge
    WHERE sentiment_rating IS NULL AND transcript != ''"""

UPDATE_VIDEOS_IN_PLACE = f"""
WITH {MERGED_VIDEOS},
after_merge AS (
    SELECT merged.* EXCLUDE (action) REPLACE (
        if(merged.transcript IS DISTINCT FROM stored.transcript, NULL, stored.sentiment_rating)
            AS sentiment_rating)
    FROM merged LEFT JOIN video_dim AS stored ON stored.video_id = merged.video_id
),
{prediction_ctes(_UNRATED_TRANSCRIPTS)}
SELECT after_merge.* REPLACE (coalesce(after_merge.sentiment_rating, rating) AS sentiment_rating),
    CASE WHEN stored.video_id IS NULL THEN 'inserted'
        WHEN stored IS DISTINCT FROM after_merge THEN 'updated' ELSE 'kept' END AS merge_action,
    rating IS NOT NULL AS newly_rated
FROM after_merge
LEFT JOIN video_dim AS stored ON stored.video_id = after_merge.video_id
LEFT JOIN predictions ON id = after_merge.video_id
"""
