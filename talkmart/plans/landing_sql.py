"""DuckDB SQL equivalents of the jobs in :mod:`talkmart.plans.landing`."""

from talkmart.plans.shared_sql import (
    FETCHED_VIDEOS_CTE,
    LATEST_SUCCESSFUL_RESPONSES_CTE,
    TRANSCRIPTS_CTE,
)

SCAN_ID_MANIFEST = """
SELECT video_id, length(video_id) = 11 AS is_valid,
    video_id IN (SELECT video_id FROM video_dim) AS is_known, count(DISTINCT listed_at) AS listings,
    min(listed_at) AS first_listed, max(listed_at) AS last_listed
FROM id_manifest
GROUP BY video_id
"""

FLATTEN_VIDEO_METADATA = f"""
WITH {LATEST_SUCCESSFUL_RESPONSES_CTE}
SELECT video_id, fetch_seq, title, published_at, category_id, tags, duration, views, likes, comments
FROM last_successes
"""

ASSEMBLE_TRANSCRIPTS = f"""
WITH {TRANSCRIPTS_CTE}
SELECT video_id, coalesce(segments, 0) AS segments, transcript
FROM (SELECT video_id FROM transcript_segments UNION SELECT video_id FROM video_dim)
LEFT JOIN transcripts USING (video_id)
"""

CAPTION_COVERAGE = """
SELECT video_id, lang, sum(copies)::BIGINT AS deliveries, count(*) AS segments,
    max(pos) - min(pos) + 1 - count(*) AS gaps, count(*) FILTER (texts > 1) AS conflicts,
    count(*) FILTER (with_text = 0) AS textless, max(fetched_at) AS last_fetched_at
FROM (
    SELECT video_id, lang, pos, count(*) AS copies, count(DISTINCT text) AS texts,
        count(nullif(text, '')) AS with_text, max(fetched_at) AS fetched_at
    FROM transcript_segments GROUP BY ALL
)
GROUP BY video_id, lang
"""

# CTEs: incoming holds the videos that passed validation; merged is video_dim after the upsert.
MERGED_VIDEOS = f"""{FETCHED_VIDEOS_CTE},
{TRANSCRIPTS_CTE},
incoming AS (
    SELECT video_id, title, published_date, tags, duration, NULL::VARCHAR AS sentiment_rating,
        transcript
    FROM fetched LEFT JOIN transcripts USING (video_id) WHERE defect IS NULL
),
merged AS (
    SELECT *, if(video_id IN (SELECT video_id FROM video_dim), 'updated', 'inserted') AS action
    FROM incoming
    UNION ALL SELECT *, 'kept' FROM video_dim WHERE video_id NOT IN (SELECT video_id FROM incoming)
)"""

UPSERT_VIDEOS = f"WITH {MERGED_VIDEOS} SELECT * FROM merged"

UPSERT_VIDEOS_KEEP_RATING = f"""
WITH {MERGED_VIDEOS}
SELECT incoming.video_id, stored.video_id IS NULL AS is_new,
    is_new OR incoming.title IS DISTINCT FROM stored.title AS title_changed,
    is_new OR incoming.published_date IS DISTINCT FROM stored.published_date
        AS published_date_changed,
    is_new OR incoming.tags IS DISTINCT FROM stored.tags AS tags_changed,
    is_new OR incoming.duration IS DISTINCT FROM stored.duration AS duration_changed,
    is_new OR incoming.transcript IS DISTINCT FROM stored.transcript AS transcript_changed,
    if(transcript_changed, NULL, stored.sentiment_rating) AS sentiment_rating
FROM incoming LEFT JOIN video_dim AS stored ON stored.video_id = incoming.video_id
"""

INGEST_REJECTS = f"""
WITH {FETCHED_VIDEOS_CTE},
verdicts AS (
    SELECT video_id, 'listing' AS stage, 'bad_id' AS reason FROM id_manifest
    WHERE length(video_id) != 11
    UNION SELECT video_id, 'fetch', 'no_data' FROM id_manifest
    WHERE length(video_id) = 11 AND video_id NOT IN (SELECT video_id FROM fetched)
    UNION SELECT video_id, 'video', defect FROM fetched
    UNION SELECT fetched.video_id, 'fact', CASE
        WHEN defect IS NOT NULL AND stored.video_id IS NULL THEN 'unknown_video'
        WHEN coalesce(year(if(defect IS NULL, fetched.published_date, stored.published_date)), 0)
            NOT BETWEEN 2010 AND 2025 THEN 'no_calendar_day'
        WHEN category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category_dim)
            THEN 'unknown_category' END
    FROM fetched LEFT JOIN video_dim AS stored ON stored.video_id = fetched.video_id
)
SELECT * FROM verdicts WHERE reason IS NOT NULL
"""
