"""DuckDB SQL equivalents of the jobs in :mod:`talkmart.plans.exploration`."""

from talkmart.plans.shared_sql import (
    CLOCK_SECONDS,
    ISO_SECONDS,
    age_in_days_sql,
    loose_time,
    strict_time,
)
from talkmart.schemas import METADATA_RECORDS

_TYPES = METADATA_RECORDS.types


def _is_missing(name: str, *null_markers: str) -> str:
    if _TYPES[name] == "double":
        return f"({name} IS NULL OR isnan({name}))"
    if _TYPES[name] == "string" and null_markers:
        return f"({name} IS NULL OR {name} IN {null_markers})"
    return f"({name} IS NULL)"


PREVIEW_ROWS = "SELECT * FROM raw_metadata ORDER BY row_id LIMIT 5"

PROFILE_COLUMNS = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
    count(*) FILTER (NOT {_is_missing(name)}) AS non_nulls,
    count(*) FILTER ({_is_missing(name)}) AS nulls,
    count(*) FILTER ({_is_missing(name, "", "NA", "null")}) AS missing_markers
FROM raw_metadata"""
    for name, data_type in _TYPES.items()
)

DESCRIBE_NUMERIC = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean,
    stddev_samp(x) AS std_dev, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT {name}::DOUBLE AS x FROM raw_metadata WHERE NOT {_is_missing(name)})"""
    for name, data_type in _TYPES.items()
    if data_type != "string"
)

OFF_TOPIC_VIDEOS = """
SELECT row_id, title, tags, views, category_id FROM raw_metadata
WHERE tags IS NULL OR tags NOT ILIKE '%ted%'
"""

DEDUPLICATE_METADATA = """
SELECT min(row_id) AS row_id, * EXCLUDE (row_id), count(*) - 1 AS repeats
FROM raw_metadata GROUP BY ALL
"""

_CLEANING_STEPS = f"""on_topic AS (SELECT * FROM raw_metadata WHERE tags ILIKE '%ted%'),
complete AS (
    SELECT * FROM on_topic
    WHERE NOT ({" OR ".join(_is_missing(name, "", "NA", "N/A", "null") for name in _TYPES)})
),
kept AS (SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM complete GROUP BY ALL)"""

CLEANING_FUNNEL = f"""
WITH {_CLEANING_STEPS}
SELECT step, step_name, rows_in, rows_in - rows_out AS rows_dropped, rows_out
FROM (VALUES
    (1, 'tag_filter', (SELECT count(*) FROM raw_metadata), (SELECT count(*) FROM on_topic)),
    (2, 'incomplete', (SELECT count(*) FROM on_topic), (SELECT count(*) FROM complete)),
    (3, 'duplicates', (SELECT count(*) FROM complete), (SELECT count(*) FROM kept))
) AS steps (step, step_name, rows_in, rows_out)
"""

CLEAN_AND_FEATURIZE = f"""
WITH {_CLEANING_STEPS}
SELECT row_id, title, length(title)::INT AS title_length, views,
    likes / nullif(views, 0) AS likes_to_views, likes, comment_count,
    comment_count / nullif(views, 0) AS comment_to_views, {CLOCK_SECONDS} AS duration_seconds,
    {age_in_days_sql("published")} AS days_since_published, year(published)::INT AS published_year,
    month(published)::INT AS published_month, day(published)::INT AS published_day,
    dense_rank() OVER (ORDER BY category_id) - 1 AS category_code,
    dense_rank() OVER (ORDER BY tags) - 1 AS tags_code
FROM (SELECT *, {loose_time("published_at")} AS published FROM kept)
"""

ENCODE_LABELS = """
SELECT row_id,
    if(category_id IS NULL, NULL, dense_rank() OVER (ORDER BY category_id NULLS LAST) - 1)
        AS category_code,
    if(tags IS NULL, NULL, dense_rank() OVER (ORDER BY tags NULLS LAST) - 1) AS tags_code
FROM raw_metadata
"""


def _impute_sql(name: str) -> str:
    return f"""coalesce({name}, (SELECT avg({name}) FROM numbers)) AS {name}_mean,
    coalesce({name}, (SELECT median({name}) FROM numbers)) AS {name}_median,
    coalesce({name}, (SELECT {name} FROM numbers WHERE {name} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {name}_mode"""


IMPUTE_MISSING = f"""
WITH numbers AS (
    SELECT row_id, if(isnan(likes), NULL, likes) AS likes,
        if(isnan(comment_count), NULL, comment_count) AS comment_count, {CLOCK_SECONDS} AS length
    FROM raw_metadata
)
SELECT row_id, {_impute_sql("likes")}, {_impute_sql("comment_count")},
    coalesce(length, (SELECT avg(length) FROM numbers)) AS duration_seconds
FROM numbers
"""

PARSE_TIME_FIELDS = f"""
SELECT row_id, {strict_time("published_at")} AS strict_time,
    {loose_time("published_at")} AS loose_time, year(loose_time)::INT AS year,
    month(loose_time)::INT AS month, day(loose_time)::INT AS day, week(loose_time)::INT AS iso_week,
    {age_in_days_sql("loose_time")} AS days_since_published, {ISO_SECONDS} AS iso_seconds,
    {CLOCK_SECONDS} AS clock_seconds
FROM raw_metadata
"""
