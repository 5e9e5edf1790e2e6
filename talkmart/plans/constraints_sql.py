"""DuckDB reference queries for :mod:`talkmart.plans.constraints`."""


def _reference_check_sql(column: str, table: str) -> str:
    is_orphan = (
        f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {table})"
    )
    return f"if({is_orphan}, 'reference:{column}', NULL)"


ENFORCE_CONSTRAINTS = f"""
WITH verdicts (table_name, row_key, reasons) AS (
    SELECT 'raw_metadata', row_id, concat_ws(',',
        if(length(duration) > 20, 'length:duration', NULL),
        if(length(title) > 255, 'length:title', NULL),
        if(published_at IS NULL, 'not_null:published_at', NULL),
        if(title IS NULL, 'not_null:title', NULL),
        {_reference_check_sql("category_id", "category_dim")})
    FROM raw_metadata
    UNION ALL
    SELECT 'video_statistics_fact', video_statistics_id, concat_ws(',',
        if(video_statistics_id < max(video_statistics_id) OVER (PARTITION BY video_id, deploy_id),
            'key:video_id+deploy_id', NULL),
        {_reference_check_sql("category_id", "category_dim")},
        {_reference_check_sql("deploy_id", "deploy_dim")},
        {_reference_check_sql("video_id", "video_dim")})
    FROM video_statistics_fact
    UNION ALL
    SELECT 'comments', comment_id, concat_ws(',',
        if(row_number() OVER (PARTITION BY comment_id) > 1, 'key:comment_id', NULL),
        if(length(text) > 1000, 'length:text', NULL),
        if(text IS NULL, 'not_null:text', NULL),
        {_reference_check_sql("video_id", "video_dim")})
    FROM comments
)
SELECT *, reasons = '' AS accepted FROM verdicts
"""
