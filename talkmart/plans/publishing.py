"""End-to-end pipeline from landed data to the published dashboard."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.defaults import AS_OF
from talkmart.operators.reporting import topics, trends
from talkmart.operators.warehouse.snapshots import latest_facts
from talkmart.plans.dashboard import WORD_CLOUD_SIZE, MIN_RATED
from talkmart.plans.loading import warehouse_refresh
from talkmart.schemas import CATEGORIES, FACTS, VIDEOS
from talkmart.session import run_concurrently
from talkmart.sources.scratch import materialize, scratch_dir, scratch_scope
from talkmart.sources.tables import (
    read_stop_words,
    read_tables,
    table_path,
    write_table,
)
from talkmart.sources.versions import DASHBOARD, latest_version, new_version
from talkmart.sources.video_table import VideoTable


@dataclass(frozen=True)
class Panel:
    """A dashboard table definition: its key columns and the metric columns shown in its chart."""

    name: str
    key: tuple[str, ...]
    amount: str
    share: str | None = None


PANELS = (
    Panel("popularity_trend", ("category_id", "year"), "views", "popular_share"),
    Panel("sentiment_trend", ("month",), "positive", "trailing_share"),
    Panel("speaker_trend", ("speaker", "year"), "views"),
    Panel("topic_frequency", ("topic",), "videos"),
    Panel("topic_resonance", ("topic",), "rated", "positive_share"),
    Panel(
        "traction_by_talk_type", ("category_id", "length_band"), "videos", "like_rate"
    ),
    Panel("transcript_word_cloud", ("sentiment", "term"), "videos"),
    Panel("dashboard_cube", ("category", "year", "sentiment"), "popular"),
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
    dashboard_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Refresh the warehouse, then build the eight dashboard tables and publish them atomically.

    The tables are written to a new version in ``dashboard_dir``, visible to readers only once it
    is committed. Returns one row per published row: its ``panel``, its key as ``item``, and the
    ``amount`` and ``share`` shown in the chart.
    """
    warehouse_dir = warehouse_dir or scratch_dir(spark, "warehouse")
    dashboard_dir = dashboard_dir or scratch_dir(spark, "dashboard")
    with scratch_scope(spark):
        warehouse_refresh(spark, data_dir, warehouse_dir, model_dir, as_of)
        with new_version(spark, dashboard_dir, DASHBOARD) as out_dir:
            _write_panels(
                spark, warehouse_dir, read_stop_words(spark, data_dir), as_of, out_dir
            )
    published = read_dashboard(spark, dashboard_dir)
    return reduce(
        DataFrame.union,
        (_to_panel_items(panel, published[panel.name]) for panel in PANELS),
    )


def read_dashboard(spark: SparkSession, dashboard_dir: str) -> dict[str, DataFrame]:
    """Read the tables of the latest committed dashboard version, keyed by name."""
    version_dir = latest_version(spark, dashboard_dir).path
    return {
        panel.name: spark.read.parquet(table_path(version_dir, panel.name))
        for panel in PANELS
    }


def _write_panels(
    spark: SparkSession,
    warehouse_dir: str,
    stop_words: DataFrame,
    as_of: datetime,
    out_dir: str,
) -> None:
    facts, videos, categories = read_tables(
        spark, warehouse_dir, FACTS, VIDEOS, CATEGORIES
    )
    # Four panels join videos to their latest facts. Compute those once, bucketed like the videos.
    bucket_count = VideoTable.open(spark, warehouse_dir, videos).bucket_count
    latest = materialize(
        latest_facts(facts, facts.drop("video_id").columns), bucket_count
    )
    builders = {
        "popularity_trend": partial(
            trends.popularity_by_category_and_year, latest, videos, categories
        ),
        "sentiment_trend": lambda: trends.with_trailing_share(
            trends.sentiment_by_period(videos)
        ),
        "speaker_trend": partial(
            trends.reach_by_title_field, latest, videos, "speaker"
        ),
        "topic_frequency": partial(
            topics.most_frequent_topics, videos, WORD_CLOUD_SIZE
        ),
        "topic_resonance": partial(topics.topics_by_resonance, videos, MIN_RATED),
        "traction_by_talk_type": partial(trends.traction, latest, videos, as_of),
        "transcript_word_cloud": partial(
            topics.most_spoken_terms, videos, stop_words, WORD_CLOUD_SIZE
        ),
        "dashboard_cube": partial(trends.filter_cube, latest, videos),
    }

    def write_panel(name: str) -> None:
        write_table(builders[name](), out_dir, name)

    run_concurrently(spark, *(partial(write_panel, panel.name) for panel in PANELS))


def _to_panel_items(panel: Panel, df: DataFrame) -> DataFrame:
    key_columns = (
        F.coalesce(F.col(name).cast("string"), F.lit("unknown")) for name in panel.key
    )
    share = F.col(panel.share) if panel.share else F.lit(None)
    return df.select(
        F.lit(panel.name).alias("panel"),
        F.concat_ws("|", *key_columns).alias("item"),
        F.col(panel.amount).alias("amount"),
        share.cast("double").alias("share"),
    )
