"""DuckDB SQL for the final result of :mod:`talkmart.streaming.comments`."""

from talkmart.plans.classification_sql import THREE_WAY_RATING
from talkmart.plans.shared_sql import LATEST_FACTS_CTE, prediction_ctes

STREAM_AUDIENCE_MOOD = f"""
WITH {LATEST_FACTS_CTE},
posted AS (SELECT DISTINCT * FROM comments WHERE text != ''),
{prediction_ctes("SELECT comment_id, text FROM posted")}
SELECT category_id, date_trunc('month', posted_at)::DATE AS month,
    count(*) FILTER (sentiment = 'Positive') AS positive,
    count(*) FILTER (sentiment = 'Negative') AS negative,
    count(*) FILTER (sentiment = 'Neutral') AS neutral,
    positive / count(*) AS positive_share
FROM (SELECT id AS comment_id, {THREE_WAY_RATING} AS sentiment FROM predictions)
JOIN posted USING (comment_id) LEFT JOIN latest_facts USING (video_id)
GROUP BY 1, 2
"""
