"""Fact table queries: current state, growth, the denormalized export and nightly checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from talkmart.defaults import AS_OF
from talkmart.operators.warehouse import deploys, history, snapshots
from talkmart.operators.warehouse.calendar import Calendar
from talkmart.schemas import CATEGORIES, DEPLOYS, FACTS, VIDEOS
from talkmart.sources.scratch import scratch_dir
from talkmart.sources.tables import read_table, read_tables, write_table


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fact for each video, with all columns."""
    return snapshots.latest_facts(read_table(spark, data_dir, FACTS))


def lagged_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view and like deltas and the elapsed time between consecutive snapshots."""
    return history.gains_between_snapshots(
        *read_tables(spark, data_dir, FACTS, DEPLOYS)
    )


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's growth since its most recent snapshot from at least a week earlier."""
    return history.growth_over_a_week(*read_tables(spark, data_dir, FACTS, DEPLOYS))


def snapshot_star_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the star schema as one denormalized table, so the dashboard needs no joins."""
    tables = read_tables(spark, data_dir, FACTS, VIDEOS, DEPLOYS, CATEGORIES)
    denormalized = snapshots.flatten_star(*tables, Calendar.stored_in(spark, data_dir))
    return write_table(
        denormalized, out_dir or scratch_dir(spark, "star"), "wide_snapshots"
    )


def deploy_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the videos each load included, added and skipped, and flag the current load."""
    return deploys.summarize_deploys(
        *read_tables(spark, data_dir, FACTS, DEPLOYS), as_of
    )


def describe_counters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each counter's distribution per load in one scan, to detect anomalous loads."""
    return snapshots.approximate_counter_summary(read_table(spark, data_dir, FACTS))
