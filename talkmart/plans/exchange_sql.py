"""DuckDB SQL equivalents of the jobs in :mod:`talkmart.plans.exchange`."""

EXPORT_VIDEOS_CSV = """
SELECT nullif(video_id, '') AS video_id, nullif(title, '') AS title, published_date,
    nullif(tags, '') AS tags, nullif(duration, '') AS duration,
    nullif(sentiment_rating, '') AS sentiment_rating, nullif(transcript, '') AS transcript
FROM video_dim
"""
