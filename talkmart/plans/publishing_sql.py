"""DuckDB reference queries for :mod:`talkmart.plans.publishing`."""

from talkmart.plans import dashboard_sql
from talkmart.plans.loading_sql import REFRESHED_TABLES


def _panel_sql(name: str, key_columns: str, amount: str, share: str = "NULL") -> str:
    statement = getattr(dashboard_sql, name.upper())
    statement = statement.replace("video_dim", "refreshed_videos")
    statement = statement.replace("video_statistics_fact", "refreshed_facts")
    item = " || '|' || ".join(
        f"coalesce({col}::VARCHAR, 'unknown')" for col in key_columns.split()
    )
    return f"""SELECT '{name}' AS panel, {item} AS item, {amount} AS amount,
    {share}::DOUBLE AS share FROM ({statement})"""


DASHBOARD_REFRESH = f"""
WITH {REFRESHED_TABLES}
{_panel_sql("popularity_trend", "category_id year", "views", "popular_share")}
UNION ALL {_panel_sql("sentiment_trend", "month", "positive", "trailing_share")}
UNION ALL {_panel_sql("speaker_trend", "speaker year", "views")}
UNION ALL {_panel_sql("topic_frequency", "topic", "videos")}
UNION ALL {_panel_sql("topic_resonance", "topic", "rated", "positive_share")}
UNION ALL {_panel_sql("traction_by_talk_type", "category_id length_band", "videos", "like_rate")}
UNION ALL {_panel_sql("transcript_word_cloud", "sentiment term", "videos")}
UNION ALL {_panel_sql("dashboard_cube", "category year sentiment", "popular")}
"""
