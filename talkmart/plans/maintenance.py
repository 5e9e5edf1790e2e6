"""Warehouse maintenance jobs. Jobs that modify a table write a new copy to ``out_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from talkmart.defaults import AS_OF
from talkmart.operators.warehouse import audit, history, snapshots
from talkmart.operators.warehouse.calendar import Calendar
from talkmart.schemas import CATEGORIES, DEPLOYS, FACTS, VIDEOS
from talkmart.sources.scratch import materialize, scratch_dir
from talkmart.sources.tables import read_tables, write_table

_PREVIOUS_WEEK_COLUMNS = (
    "video_statistics_id",
    "video_id",
    "deploy_id",
    "previous_week_views",
    "previous_week_likes",
)


def fill_previous_week(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Populate the current load's previous-week views and likes for week-over-week comparison."""
    filled = history.fill_current_load(
        *read_tables(spark, data_dir, FACTS, DEPLOYS), as_of
    )
    stored = write_table(filled, out_dir or scratch_dir(spark, "previous-week"), FACTS)
    return stored.select(*_PREVIOUS_WEEK_COLUMNS)


def backfill_previous_week(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the previous-week counters of all loads and flag updated facts as ``changed``."""
    backfilled = materialize(
        history.backfill(*read_tables(spark, data_dir, FACTS, DEPLOYS))
    )
    write_table(backfilled, out_dir or scratch_dir(spark, "backfill"), FACTS)
    return backfilled.select(*_PREVIOUS_WEEK_COLUMNS, "changed")


def expire_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = snapshots.RETENTION_DAYS,
) -> DataFrame:
    """Write the fact table without the loads that are more than ``days`` old.

    The source table and the dimensions are not modified, so an interrupted run loses no data.
    """
    retained = snapshots.drop_expired(
        *read_tables(spark, data_dir, FACTS, DEPLOYS), as_of, days
    )
    return write_table(retained, out_dir or scratch_dir(spark, "retention"), FACTS)


def warehouse_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all length, foreign-key and uniqueness violations, and return the count per rule."""
    videos, facts, deploys, categories = read_tables(
        spark, data_dir, VIDEOS, FACTS, DEPLOYS, CATEGORIES
    )
    calendar = Calendar.stored_in(spark, data_dir)
    violations = write_table(
        audit.find_violations(videos, facts, deploys, categories, calendar),
        out_dir or scratch_dir(spark, "audit"),
        "violations",
    )
    return audit.count_violations(violations, videos, facts)
