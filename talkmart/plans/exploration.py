"""Jobs that profile the raw metadata export and clean it for clustering."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.defaults import AS_OF
from talkmart.functions import durations, times
from talkmart.operators.exploration import cleaning, encoding, imputation, profiling
from talkmart.operators.exploration.cleaning import ROW_ID, TAG_PATTERN
from talkmart.schemas import METADATA_RECORDS, RAW_METADATA
from talkmart.session import run_concurrently
from talkmart.sources.csv_files import write_csv
from talkmart.sources.scratch import materialize, scratch_dir
from talkmart.sources.tables import read_table, write_table


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of the export in their original order."""
    return profiling.preview(read_table(spark, data_dir, RAW_METADATA), ROW_ID, n)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each exported column's data type and counts of nulls and missing-value markers."""
    return profiling.profile_columns(
        read_table(spark, data_dir, RAW_METADATA).drop(ROW_ID)
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    numeric_columns = [
        name
        for name, data_type in METADATA_RECORDS.types.items()
        if data_type != "string"
    ]
    return profiling.describe_numeric(
        read_table(spark, data_dir, RAW_METADATA), numeric_columns
    )


def off_topic_videos(
    spark: SparkSession, data_dir: str, pattern: str = TAG_PATTERN
) -> DataFrame:
    """Return the rows dropped by the tag filter, to verify that no relevant videos are lost."""
    raw = read_table(spark, data_dir, RAW_METADATA)
    dropped = cleaning.filter_by_tag(raw, pattern, negate=True)
    return dropped.select(ROW_ID, "title", "tags", "views", "category_id")


def cleaning_funnel(
    spark: SparkSession, data_dir: str, pattern: str = TAG_PATTERN
) -> DataFrame:
    """Count the off-topic, incomplete and duplicate rows dropped during cleaning."""
    return cleaning.funnel(read_table(spark, data_dir, RAW_METADATA), pattern)


def deduplicate_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export, returning each distinct row with its duplicate count."""
    return cleaning.collapse_repeats(read_table(spark, data_dir, RAW_METADATA))


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute likes and comment counts by mean, median and mode, in separate columns for comparison.

    Unparseable durations are imputed with the mean duration.
    """
    metadata = read_table(spark, data_dir, RAW_METADATA).withColumn(
        "duration_seconds", durations.clock_seconds(F.col("duration"))
    )
    count_columns = ["likes", "comment_count"]
    strategy_columns = {
        "mean": [*count_columns, "duration_seconds"],
        "median": count_columns,
        "mode": count_columns,
    }
    tasks = [
        partial(imputation.fill_values, metadata, strategy_columns[strategy], strategy)
        for strategy in strategy_columns
    ]
    fill_values = dict(
        zip(strategy_columns, run_concurrently(spark, *tasks), strict=True)
    )

    def impute(name: str, strategy: str) -> Column:
        return imputation.fill_missing(name, fill_values[strategy][name])

    return metadata.select(
        ROW_ID,
        *(
            impute(name, strategy).alias(f"{name}_{strategy}")
            for name in count_columns
            for strategy in strategy_columns
        ),
        impute("duration_seconds", "mean").alias("duration_seconds"),
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode categories and tag strings as consecutive integers for use as features."""
    encoded = encoding.with_codes(
        read_table(spark, data_dir, RAW_METADATA), cleaning.CODES, ROW_ID
    )
    return encoded.select(ROW_ID, *cleaning.CODES.values())


def parse_time_fields(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Parse each exported timestamp and duration with both the strict and lenient parsers."""
    parsed = read_table(spark, data_dir, RAW_METADATA).withColumn(
        "loose_time", times.parse_loose_time("published_at")
    )
    age_days = times.days_since_published(
        F.col("loose_time"), times.timestamp_ntz_literal(as_of)
    )
    return parsed.select(
        ROW_ID,
        times.parse_strict_time("published_at").alias("strict_time"),
        "loose_time",
        *times.date_parts("loose_time"),
        F.weekofyear("loose_time").alias("iso_week"),
        age_days.alias("days_since_published"),
        durations.iso_seconds(F.col("duration")).alias("iso_seconds"),
        durations.clock_seconds(F.col("duration")).alias("clock_seconds"),
    )


def clean_and_featurize(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    pattern: str = TAG_PATTERN,
) -> DataFrame:
    """Filter to complete, on-topic rows, deduplicate, derive features and write them as CSV.

    Also writes ``cleaning_report`` with the counts of duplicates removed and rows remaining.
    """
    out_dir = out_dir or scratch_dir(spark, "cleaned")
    cleaned = materialize(
        cleaning.clean(read_table(spark, data_dir, RAW_METADATA), pattern)
    )
    features = materialize(cleaning.featurize(cleaned, as_of))
    run_concurrently(
        spark,
        lambda: write_csv(features, f"{out_dir}/cleaned_metadata.csv"),
        lambda: write_table(
            cleaning.count_repeats(cleaned), out_dir, "cleaning_report"
        ),
    )
    return features
