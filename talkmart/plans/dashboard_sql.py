"""DuckDB SQL equivalents of the jobs in :mod:`talkmart.plans.dashboard`."""

from talkmart.plans.shared_sql import (
    CURRENT_VIDEOS_CTE,
    ISO_SECONDS,
    LATEST_FACTS_CTE,
    SENTIMENT,
    TOPICS,
    elapsed_days_sql,
    terms,
)

_POSITIVE = "count(*) FILTER (sentiment_rating = 'Positive')"
_NEGATIVE = "count(*) FILTER (sentiment_rating = 'Negative')"
_POSITIVE_SHARE = f"{_POSITIVE} / nullif({_POSITIVE} + {_NEGATIVE}, 0)"
_TOTALS = """count(*) AS videos, sum(total_views)::BIGINT AS views,
    sum(total_likes)::BIGINT AS likes, sum(total_comments)::BIGINT AS comments"""

POPULARITY_TREND = f"""
WITH {CURRENT_VIDEOS_CTE}
SELECT category_id, year(published_date)::INT AS year, category_name, {_TOTALS},
    avg((popularity_score = 'Popular')::INT) AS popular_share
FROM current_videos LEFT JOIN category_dim USING (category_id)
GROUP BY ALL
"""

SENTIMENT_TREND = f"""
WITH months AS (
    SELECT date_trunc('month', published_date)::DATE AS month, {_POSITIVE} AS positive,
        {_NEGATIVE} AS negative, count(*) FILTER ({SENTIMENT} = 'unrated') AS unrated,
        {_POSITIVE_SHARE} AS positive_share
    FROM video_dim WHERE published_date IS NOT NULL GROUP BY 1
)
SELECT *, sum(positive) OVER last_year / nullif(sum(positive + negative) OVER last_year, 0)
    AS trailing_share
FROM months
WINDOW last_year AS (ORDER BY month RANGE INTERVAL 11 MONTH PRECEDING)
"""


def _reach_sql(name: str, field_position: int) -> str:
    return f"""
WITH {LATEST_FACTS_CTE}
SELECT lower(trim(split_part(title, '|', {field_position}), ' ')) AS {name},
    year(published_date)::INT AS year, count(*) AS videos,
    coalesce(sum(total_views), 0)::BIGINT AS views, coalesce(sum(total_likes), 0)::BIGINT AS likes,
    {_POSITIVE} AS positive, {_NEGATIVE} AS negative
FROM video_dim LEFT JOIN latest_facts USING (video_id)
WHERE {name} != '' AND published_date IS NOT NULL
GROUP BY 1, 2
"""


SPEAKER_TREND = _reach_sql("speaker", 2)

EVENT_TREND = _reach_sql("event", 3)

TRACTION_BY_TALK_TYPE = f"""
WITH {CURRENT_VIDEOS_CTE}
SELECT category_id,
    CASE WHEN length < 600 THEN 'short' WHEN length < 1200 THEN 'medium'
        WHEN length >= 1200 THEN 'long' ELSE 'unknown' END AS length_band,
    count(*) AS videos,
    median(total_views / greatest({elapsed_days_sql("published_date")}, 1)) AS median_daily_views,
    sum(total_likes) / nullif(sum(total_views), 0) AS like_rate,
    sum(total_comments) / nullif(sum(total_views), 0) AS comment_rate
FROM (SELECT *, {ISO_SECONDS} AS length FROM current_videos WHERE published_date IS NOT NULL)
GROUP BY 1, 2
"""

DASHBOARD_CUBE = f"""
WITH {CURRENT_VIDEOS_CTE},
described AS (
    SELECT *, coalesce(category_id::VARCHAR, 'unknown') AS its_category,
        coalesce(year(published_date)::VARCHAR, 'unknown') AS its_year, {SENTIMENT} AS its_sentiment
    FROM current_videos
)
SELECT coalesce(its_category, 'all') AS category, coalesce(its_year, 'all') AS year,
    coalesce(its_sentiment, 'all') AS sentiment, {_TOTALS},
    count(*) FILTER (popularity_score = 'Popular') AS popular
FROM described
GROUP BY CUBE (its_category, its_year, its_sentiment)
HAVING count(*) > 0
"""

TOPIC_FREQUENCY = f"""
SELECT topic, row_number() OVER (ORDER BY count(*) DESC, topic)::INT AS position, count(*) AS videos
FROM (SELECT {TOPICS} AS topic FROM video_dim)
GROUP BY topic
QUALIFY position <= 100
"""

TOPIC_RESONANCE = f"""
SELECT topic, row_number() OVER (ORDER BY positive_share DESC, rated DESC, topic) AS position,
    rated, positive, positive_share
FROM (
    SELECT topic, {_POSITIVE} + {_NEGATIVE} AS rated, {_POSITIVE} AS positive,
        {_POSITIVE_SHARE} AS positive_share
    FROM (SELECT sentiment_rating, {TOPICS} AS topic FROM video_dim)
    GROUP BY topic
)
WHERE rated >= 5
"""

TOPICS_PER_CATEGORY = f"""
WITH {CURRENT_VIDEOS_CTE}
SELECT category_id, topic,
    row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, topic)::INT AS position,
    count(*) AS videos, {_POSITIVE_SHARE} AS positive_share
FROM (SELECT category_id, sentiment_rating, {TOPICS} AS topic FROM current_videos)
WHERE category_id IS NOT NULL
GROUP BY category_id, topic
QUALIFY position <= 20
"""

TOPIC_TREND = f"""
WITH {CURRENT_VIDEOS_CTE},
totals AS (
    SELECT year(published_date)::INT AS year, topic, count(*) AS videos,
        sum(total_views)::BIGINT AS views
    FROM (SELECT published_date, total_views, {TOPICS} AS topic FROM current_videos)
    WHERE published_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT now.year, now.topic,
    row_number() OVER (PARTITION BY now.year ORDER BY now.views DESC, now.topic)::INT AS position,
    now.videos, now.views, coalesce(earlier.views, 0) AS prior_year_views
FROM totals AS now
LEFT JOIN totals AS earlier ON earlier.topic = now.topic AND earlier.year = now.year - 1
QUALIFY position <= 10
"""

TRANSCRIPT_WORD_CLOUD = f"""
SELECT sentiment, term,
    row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, term)::INT AS position,
    count(*) AS videos
FROM (SELECT {SENTIMENT} AS sentiment, {terms("transcript")} AS term FROM video_dim)
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY sentiment, term
QUALIFY position <= 100
"""

CATEGORY_WORD_CLOUD = f"""
WITH {CURRENT_VIDEOS_CTE}
SELECT category_id, sentiment, term,
    row_number() OVER (PARTITION BY category_id, sentiment ORDER BY count(*) DESC, term)::INT
        AS position,
    count(*) AS videos
FROM (
    SELECT category_id, {SENTIMENT} AS sentiment, {terms("transcript")} AS term
    FROM current_videos WHERE category_id IS NOT NULL
)
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY category_id, sentiment, term
QUALIFY position <= 100
"""

# The exact counts that distinct_topics_approx estimates.
EXACT_DISTINCT_TOPICS = f"""
WITH dated AS (
    SELECT *, unnest([year(published_date)::VARCHAR, 'all']) AS period
    FROM video_dim WHERE published_date IS NOT NULL
)
SELECT period, count(video_id) AS videos, count(DISTINCT topic) AS topics,
    count(DISTINCT term) FILTER (term NOT IN (SELECT word FROM stop_words)) AS terms
FROM (
    SELECT period, video_id FROM dated
    UNION ALL BY NAME SELECT period, {TOPICS} AS topic FROM dated
    UNION ALL BY NAME SELECT period, {terms("transcript")} AS term FROM dated
)
GROUP BY period
"""
