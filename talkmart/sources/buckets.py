"""Parquet datasets that are bucketed and sorted by their first column.

A join on the bucket column shuffles only the other side, and a filter on a few values benefits from
bucket pruning. Spark only reads bucketing metadata from its catalog, so a dataset is temporarily
registered there for each read or write. The bucket count is stored in the dataset's directory,
which other readers can still read as plain Parquet.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from talkmart.sources import files

# Minimum bucket count per table. This setting affects parallelism, never results.
MIN_BUCKETS_SETTING = "spark.talkmart.leastBuckets"
_DEFAULT_MIN_BUCKETS = 8

# Each bucket is read by one task, so the bucket count doubles when buckets would exceed this size.
_BUCKET_BYTES = 128 * 1024 * 1024

_BUCKET_COUNT_FILE = "_buckets"


def choose_bucket_count(
    spark: SparkSession, size_bytes: int, current_count: int | None = None
) -> int:
    """Choose a bucket count for the table size. The count rarely changes and never decreases."""
    min_buckets = int(spark.conf.get(MIN_BUCKETS_SETTING, str(_DEFAULT_MIN_BUCKETS)))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = max(min_buckets, current_count or 1)
    while num_buckets * _BUCKET_BYTES < size_bytes and 2 * num_buckets <= max_buckets:
        num_buckets *= 2
    return num_buckets


def read_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return a dataset's bucket count, or None if it is not bucketed."""
    lines = files.read_lines(spark, f"{path}/{_BUCKET_COUNT_FILE}")
    return int(lines[0]) if lines else None


def aligned(df: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition to one partition per bucket, with no shuffle if already partitioned that way."""
    return df.repartition(num_buckets, df.columns[0])


def write_parquet(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write a bucketed dataset, failing if the path already exists.

    Each task writes one sorted file per bucket in its partition, so call :func:`aligned` first.
    """
    spark, key = df.sparkSession, df.columns[0]
    if files.exists(spark, path):
        raise FileExistsError(path)
    writer = df.write.bucketBy(num_buckets, key).sortBy(key)
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=files.qualify_path(spark, path))
    files.write_bytes(
        spark, f"{path}/{_BUCKET_COUNT_FILE}", f"{num_buckets}\n".encode()
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file or directory with a DDL schema, using its bucketing if present."""
    num_buckets = read_bucket_count(spark, path)
    if num_buckets is None:
        return spark.read.schema(schema).parquet(path)
    key = schema.split()[0]
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema}) USING parquet LOCATION '{location}'
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"""
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Dropping it does not delete its files or invalidate plans that read them.
    """
    table_name = f"talkmart_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
