"""DuckDB SQL equivalents of the jobs in :mod:`talkmart.plans.databases`."""

PUBLISH_TO_DATABASE = """
SELECT video_id, title, published_date, sentiment_rating, length(transcript) AS transcript_length,
    count(video_statistics_id) AS snapshots, max(total_views) AS max_views
FROM video_dim LEFT JOIN video_statistics_fact USING (video_id)
GROUP BY ALL
"""

EXTRACT_FROM_DATABASE = """
SELECT video_statistics_id, video_id, total_views, total_likes, title, published_date
FROM video_statistics_fact JOIN video_dim USING (video_id)
"""
