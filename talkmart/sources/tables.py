"""Read and write Parquet tables stored as ``<folder>/<name>.parquet``.

A versioned directory, such as a warehouse, is read the same way: each table resolves to the latest
version that contains it. That version can carry unchanged data forward without copying it: entire
partitions, or the base snapshot of a table for which it stores only the changed rows. It lists
those paths, relative to the versioned directory, in the ``<name>.kept`` manifest.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import groupby
from posixpath import dirname

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from talkmart.schemas import STOP_WORDS, Table
from talkmart.session import run_concurrently
from talkmart.sources import buckets, files
from talkmart.sources.versions import committed_versions

log = logging.getLogger(__name__)

# A table below this size has few row groups, and each row group is scanned by a single task.
_SMALL_TABLE_BYTES = 64 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024


def table_path(folder: str, name: str) -> str:
    """Return a table's path in ``folder``. It may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, table: Table) -> bool:
    """Return whether the table exists in ``folder``, even if it is empty."""
    return (
        _find_table_location(spark, _list_search_paths(spark, folder), table)
        is not None
    )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return read_tables(spark, folder, table)[0]


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, in the given order and all as of the same version."""
    search_paths = _list_search_paths(spark, folder)
    locations = [_find_table_location(spark, search_paths, table) for table in tables]
    if None in locations:
        raise FileNotFoundError(
            f"{folder} has no table {tables[locations.index(None)].name}."
        )
    return [
        _scan(spark, location, table)
        for location, table in zip(locations, tables, strict=True)
    ]


def list_current_parts(spark: SparkSession, folder: str, table: Table) -> list[str]:
    """List the paths a table is read from: its partitions, or any changes and its base snapshot."""
    location = _find_table_location(spark, _list_search_paths(spark, folder), table)
    return (
        list_version_parts(spark, location, table)
        + _list_carried_parts(spark, location, table)
        if location
        else []
    )


def list_version_parts(
    spark: SparkSession, version_dir: str, table: Table
) -> list[str]:
    """List paths like :func:`list_current_parts`, but only those stored in the given version."""
    path = table_path(version_dir, table.name)
    if table.partition_by:
        return [f"{path}/{name}" for name in files.list_dir(spark, path) if "=" in name]
    return [path] if files.exists(spark, path) else []


def carry_forward_parts(
    spark: SparkSession, version_dir: str, table: Table, paths: Sequence[str]
) -> None:
    """Reference parts of earlier versions in the table's manifest for an uncommitted version."""
    manifest = "".join(
        f"{path.removeprefix(f'{dirname(version_dir)}/')}\n" for path in paths
    )
    files.write_bytes(spark, f"{version_dir}/{table.name}.kept", manifest.encode())


def read_repartitioned(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table whose rows are expensive to process, such as text, across all cores.

    A small table is repartitioned by its first column. A large one already has enough splits and
    is not shuffled.
    """
    df = read_table(spark, folder, table)
    size_bytes = files.input_bytes(df, stop_above=_SMALL_TABLE_BYTES)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    if size_bytes > _SMALL_TABLE_BYTES or num_partitions <= len(df.inputFiles()):
        return df
    return df.repartition(num_partitions, table.columns[0])


def read_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stop words in ``folder``, falling back to Spark's English list."""
    if has_table(spark, folder, STOP_WORDS):
        return read_table(spark, folder, STOP_WORDS)
    default_words = StopWordsRemover.loadDefaultStopWords("english")
    return literal_table(spark, STOP_WORDS, [(word,) for word in default_words])


def write_table(
    rows: DataFrame, folder: str, table: Table | str, bucket_count: int | None = None
) -> DataFrame:
    """Write a declared table, or any DataFrame under a table name, and return the stored copy.

    Fails if the table already exists, since jobs never overwrite data.
    """
    if isinstance(table, str):
        table = Table.of(table, dict(rows.dtypes))
    path = table_path(folder, table.name)
    projected = rows.selectExpr(*(f"`{name}`" for name in table.columns))
    if bucket_count:
        buckets.write_parquet(projected, path, bucket_count)
    else:
        projected.write.partitionBy(*table.partition_by).parquet(path)
    log.info("Wrote %s", path)
    return _scan(rows.sparkSession, folder, table)


def write_changes(
    rows: DataFrame, version_dir: str, table: Table, parts: Sequence[str]
) -> None:
    """Upsert rows into a bucketed table, given its ``parts`` from :func:`list_current_parts`.

    The first column is the key. Earlier changes are included in the write, so readers never merge
    more than one change set.
    """
    *change_paths, snapshot_path = parts
    carry_forward_parts(rows.sparkSession, version_dir, table, [snapshot_path])
    bucket_count = buckets.read_bucket_count(rows.sparkSession, snapshot_path)
    changes = buckets.aligned(_apply_changes(rows, change_paths, table), bucket_count)
    write_table(changes, version_dir, table, bucket_count)


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[Table | str, DataFrame]
) -> list[DataFrame]:
    """Write several tables concurrently and return the stored copies in the same order."""
    writes = [partial(write_table, df, folder, table) for table, df in tables.items()]
    return run_concurrently(spark, *writes)


def literal_table(
    spark: SparkSession, table: Table, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a DataFrame from a few Python tuples, such as model parameters.

    The data is passed through Arrow so that executors do not have to start Python workers.
    """
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(table.columns)
    }
    return spark.createDataFrame(pa.table(columns), table.schema)


def _list_search_paths(spark: SparkSession, folder: str) -> list[str]:
    return [
        *(version.path for version in reversed(committed_versions(spark, folder))),
        folder,
    ]


def _find_table_location(
    spark: SparkSession, search_paths: Sequence[str], table: Table
) -> str | None:
    return next(
        (p for p in search_paths if files.exists(spark, table_path(p, table.name))),
        None,
    )


def _list_carried_parts(spark: SparkSession, location: str, table: Table) -> list[str]:
    lines = files.read_lines(spark, f"{location}/{table.name}.kept")
    return [f"{dirname(location)}/{line}" for line in sorted(lines)]


def _apply_changes(rows: DataFrame, paths: Sequence[str], table: Table) -> DataFrame:
    for path in paths:
        existing = buckets.read_parquet(rows.sparkSession, path, table.schema)
        rows = existing.join(rows, table.columns[0], "left_anti").unionByName(rows)
    return rows


def _scan(spark: SparkSession, location: str, table: Table) -> DataFrame:
    df = buckets.read_parquet(spark, table_path(location, table.name), table.schema)
    carried_parts = _list_carried_parts(spark, location, table)
    if not table.partition_by:
        return _apply_changes(df, carried_parts, table)
    for base_path, paths in groupby(carried_parts, dirname):
        reader = spark.read.schema(table.schema).option("basePath", base_path)
        df = df.unionByName(reader.parquet(*paths))
    # Restore the declared column order, since Spark moves partition columns to the end.
    return df.selectExpr(*table.columns)
