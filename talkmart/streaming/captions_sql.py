"""DuckDB SQL for the final results of :mod:`talkmart.streaming.captions`."""

from talkmart.plans.shared_sql import TRANSCRIPTS_CTE, prediction_ctes

STREAM_TRANSCRIPTS = f"WITH {TRANSCRIPTS_CTE} SELECT * FROM transcripts"

STREAM_SENTIMENT_RATINGS = f"""
WITH {TRANSCRIPTS_CTE},
{prediction_ctes("SELECT video_id, transcript FROM transcripts WHERE transcript != ''")}
SELECT id AS video_id, rating AS sentiment_rating FROM predictions
"""
