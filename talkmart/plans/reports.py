"""The standard warehouse report, as individual queries and as one combined job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from talkmart.operators.reporting import standing
from talkmart.operators.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from talkmart.schemas import CATEGORIES, DATES, FACTS, STAR_SCHEMA, VIDEOS
from talkmart.sources.scratch import materialize, scratch_dir
from talkmart.sources.tables import has_table, read_table, read_tables, write_tables

# Maps each published table to the SQL expressions for its item and value in the report summary.
_SUMMARY_SECTIONS = {
    "top_liked": ("video_id", "total_likes"),
    "top_viewed": ("video_id", "total_views"),
    "average_views": ("'all'", "rounded_views"),
    "uploads_per_week": ("coalesce(year_week, 'unknown')", "videos"),
    "average_duration": ("'all'", "floor(average_seconds)"),
}


def top_liked(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most liked videos, using each one's latest snapshot with a valid date."""
    return _top_videos(spark, data_dir, "total_likes", k)


def top_viewed(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most viewed videos, using each one's latest snapshot with a valid date."""
    return _top_videos(spark, data_dir, "total_views", k)


def top_videos_per_category(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return each category's top ``k`` videos by likes and by views, for the dashboard filter."""
    tables = read_tables(spark, data_dir, FACTS, VIDEOS, CATEGORIES)
    return standing.top_videos_per_category(*tables, k)


def average_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean view count across all snapshots, both unrounded and rounded half to even."""
    return standing.average_views(read_table(spark, data_dir, FACTS))


def average_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean video duration, excluding durations that cannot be parsed."""
    return standing.average_duration(read_table(spark, data_dir, VIDEOS))


def uploads_per_week(
    spark: SparkSession, data_dir: str, iso_year: bool = False
) -> DataFrame:
    """Count videos published per week, by calendar year or, if ``iso_year`` is set, by ISO year."""
    return standing.uploads_per_week(read_table(spark, data_dir, VIDEOS), iso_year)


def publication_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos published per calendar day, including days with none, for a heat map."""
    videos = read_table(spark, data_dir, VIDEOS)
    return standing.publications_per_day(videos, Calendar.stored_in(spark, data_dir))


def analytics_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Publish one table for each of the five report sections, all computed from the same data.

    Returns a summary of the published tables, with columns ``section``, ``item`` and ``value``.
    """
    facts, videos = read_tables(spark, data_dir, FACTS, VIDEOS)
    counters = ["total_likes", "total_views"]
    calendar = Calendar.stored_in(spark, data_dir)
    current = materialize(standing.current_counters(facts, videos, counters, calendar))
    sections = {
        "top_liked": standing.top_videos(current, "total_likes", k),
        "top_viewed": standing.top_videos(current, "total_views", k),
        "average_views": standing.average_views(facts),
        "uploads_per_week": standing.uploads_per_week(videos),
        "average_duration": standing.average_duration(videos),
    }
    published = write_tables(spark, out_dir or scratch_dir(spark, "report"), sections)
    return reduce(DataFrame.union, map(_to_summary_rows, sections, published))


def run_sql(
    spark: SparkSession, data_dir: str, statement: str = "SHOW VIEWS"
) -> DataFrame:
    """Run an ad hoc Spark SQL statement with the star schema registered as temporary views."""
    existing = [table for table in STAR_SCHEMA if has_table(spark, data_dir, table)]
    stored = dict(zip(existing, read_tables(spark, data_dir, *existing), strict=True))
    for table, df in ({DATES: DEFAULT_CALENDAR.table(spark)} | stored).items():
        df.createOrReplaceTempView(table.name)
    return spark.sql(statement)


def _top_videos(spark: SparkSession, data_dir: str, counter: str, k: int) -> DataFrame:
    facts, videos = read_tables(spark, data_dir, FACTS, VIDEOS)
    calendar = Calendar.stored_in(spark, data_dir)
    current = standing.current_counters(facts, videos, [counter], calendar)
    return standing.top_videos(current, counter, k)


def _to_summary_rows(section: str, table: DataFrame) -> DataFrame:
    item, value = _SUMMARY_SECTIONS[section]
    return table.selectExpr(
        f"'{section}' AS section", f"{item} AS item", f"{value} AS value"
    )
