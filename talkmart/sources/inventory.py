"""Storage inventory: list all files written by the jobs and classify which are still needed.

Tasks list every file, including hidden and partially written ones. The listing is checked against
the committed versions and the parts that the current tables reference. Each file belongs to one
*part*, a directory that is retained or deleted as a unit, and each part has one of the states
below. In a warehouse, a part is a table or a partition. For a stream table, a model or the
dashboard, it is an entire version.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from posixpath import basename
from typing import Self

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.schemas import STAR_SCHEMA, Table
from talkmart.session import run_concurrently
from talkmart.sources import files, versions
from talkmart.sources.scratch import materialize
from talkmart.sources.tables import list_current_parts, literal_table
from talkmart.sources.versions import (
    COMMIT_MARKERS_DIR,
    NAME_PATTERN,
    CHECKPOINT_DIR,
    Version,
)

CURRENT = "current"  # referenced by a current table
SUPERSEDED = "superseded"  # committed, but no longer referenced by any table
ABANDONED = "abandoned"  # left behind by an interrupted write or task
UNFINISHED = "unfinished"  # uncommitted: either abandoned or still being written
RECORD = "record"  # commit markers, checkpoints, and the rejects and reports of committed versions
FOREIGN = "foreign"  # not created by a versioned write

RECLAIMABLE_STATES = (SUPERSEDED, ABANDONED, UNFINISHED)

_ENTRIES = Table("entries", ("entry string",))
_PARTS = Table("parts", ("part string",))


def list_files(
    spark: SparkSession, folder: str, skipped: Collection[str] = ()
) -> DataFrame:
    """List files recursively with their relative ``path``, ``bytes`` and, for Parquet, ``rows``.

    Tasks list through Arrow because Spark's file sources ignore names that start with an underscore
    or a dot, which is where an interrupted write leaves its data. Top-level entries named in
    ``skipped`` are excluded.
    """
    uri = files.to_uri(spark, folder)

    # Both functions are nested so that they are pickled by value.
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pyarrow.fs.FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["entry"].to_pylist()):
            infos = [fs.get_file_info(f"{base}/{name}")]
            if not infos[0].is_file:
                selector = pyarrow.fs.FileSelector(
                    infos[0].path, allow_not_found=True, recursive=True
                )
                infos = [info for info in fs.get_file_info(selector) if info.is_file]
            paths = pa.array(
                [info.path.removeprefix(f"{base}/") for info in infos], pa.string()
            )
            sizes = pa.array([info.size for info in infos], pa.int64())
            yield pa.record_batch({"path": paths, "bytes": sizes})

    @F.arrow_udf("bigint")
    def count_parquet_rows(paths: pa.Array) -> pa.Array:
        fs, base = pyarrow.fs.FileSystem.from_uri(uri)

        def read_row_count(path: str) -> int | None:
            if not path.endswith(".parquet"):
                return None
            try:
                return pq.read_metadata(f"{base}/{path}", filesystem=fs).num_rows
            except (pa.ArrowInvalid, FileNotFoundError):
                return None

        return pa.array(map(read_row_count, paths.to_pylist()), pa.int64())

    num_partitions = spark.sparkContext.defaultParallelism
    names = [(name,) for name in files.list_dir(spark, folder) if name not in skipped]
    entries = literal_table(spark, _ENTRIES, names)
    files_df = entries.repartition(num_partitions, "entry").mapInArrow(
        walk, "path string, bytes bigint"
    )
    return files_df.repartition(num_partitions, "path").withColumn(
        "rows", count_parquet_rows("path")
    )


def build_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Return each part's ``path``, ``table_name``, ``state``, ``files``, ``bytes`` and ``rows``.

    If ``root`` is not versioned itself, like the streams or models directory, each of its versioned
    subdirectories is classified independently.

    Files are listed before the commit state is read, so a version committed in between is treated
    as committed, and one started in between does not appear at all.
    """
    root = root.rstrip("/")
    names = files.list_dir(spark, root)
    candidates = [] if COMMIT_MARKERS_DIR in names else names
    versioned_dirs = [
        name
        for name in candidates
        if files.exists(spark, f"{root}/{name}/{COMMIT_MARKERS_DIR}")
    ]
    inventories = run_concurrently(
        spark,
        partial(_build_folder_inventory, spark, root, versioned_dirs),
        *(
            partial(_build_folder_inventory, spark, f"{root}/{name}")
            for name in versioned_dirs
        ),
    )
    return reduce(DataFrame.union, inventories)


@dataclass(frozen=True)
class _CommitState:
    """A directory's committed versions and the parts in use.

    No job will write to a version numbered ``settled`` or lower.
    """

    steps: Sequence[Version]
    in_use: Sequence[str]
    settled: int
    is_by_version: bool

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> Self:
        committed = versions.committed_versions(spark, root)
        parts = [
            path
            for table in STAR_SCHEMA
            for path in list_current_parts(spark, root, table)
        ]
        latest_number = max((v.number for v in committed), default=0)
        labels = {v.label for v in committed}
        if {x for x in labels if not x.startswith(versions.MERGED_FROM)} == {
            versions.CHANGES
        }:
            # On restart, the latest batch is read again and its compaction may still be pending.
            retained = {
                *versions.exclude_compacted(committed),
                *(v for v in committed if v.number == latest_number),
            }
            last_finalized = latest_number - 1
        elif labels in ({versions.MODEL}, {versions.DASHBOARD}):
            retained, last_finalized = {committed[-1]}, latest_number
        else:
            return cls(committed, parts, latest_number, is_by_version=False)
        # Warehouse versions can have any label, including these, so retain their tables too.
        referenced_dirs = (
            part.removeprefix(f"{root}/").partition("/")[0] for part in parts
        )
        in_use = {f"{root}/{name}" for name in referenced_dirs} | {
            version.path for version in retained
        }
        return cls(committed, sorted(in_use), last_finalized, is_by_version=True)


def _build_folder_inventory(
    spark: SparkSession, root: str, skipped: Collection[str] = ()
) -> DataFrame:
    files_df = materialize(list_files(spark, root, skipped))
    commit_state = _CommitState.read(spark, root)

    def build_flag_lookup(
        table: Table, paths: Sequence[str], flag_name: str
    ) -> DataFrame:
        paths_df = literal_table(
            spark, table, [(path.removeprefix(f"{root}/"),) for path in paths]
        )
        return paths_df.withColumn(flag_name, F.lit(True))

    version_number = F.regexp_extract("entry", NAME_PATTERN, 1).try_cast("bigint")
    is_uncommitted = F.col("is_complete").isNull()
    state = (
        F.when(F.col("entry").isin(COMMIT_MARKERS_DIR, CHECKPOINT_DIR), RECORD)
        .when(F.col("is_in_use"), CURRENT)
        .when(version_number.isNull(), FOREIGN)
        .when(
            is_uncommitted,
            F.when(version_number <= commit_state.settled, ABANDONED).otherwise(
                UNFINISHED
            ),
        )
        .when(F.col("part").endswith("/_temporary"), ABANDONED)
        .when(F.col("part").isNotNull(), SUPERSEDED)
        .otherwise(RECORD)
    )
    is_whole_entry = F.col("part").isNull() | (
        is_uncommitted & F.col("is_in_use").isNull()
    )
    path = F.when(is_whole_entry, F.col("entry")).otherwise(F.col("part"))
    if commit_state.is_by_version:
        part = _top_level_entry()
        table_name = F.lit(basename(root))
    else:
        part = _warehouse_part()
        table_name = F.regexp_extract("part", r"(\w+)\.parquet", 1)
    return (
        files_df.groupBy(_top_level_entry().alias("entry"), part.alias("part"))
        .agg(
            F.count("*").alias("files"),
            *(F.sum(name).alias(name) for name in ("bytes", "rows")),
        )
        .join(
            build_flag_lookup(
                _ENTRIES, [v.path for v in commit_state.steps], "is_complete"
            ),
            "entry",
            "left",
        )
        .join(
            build_flag_lookup(_PARTS, commit_state.in_use, "is_in_use"), "part", "left"
        )
        .groupBy(
            F.concat(F.lit(f"{root}/"), path).alias("path"),
            F.when(~is_whole_entry, table_name).alias("table_name"),
            state.alias("state"),
        )
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("files", "bytes", "rows")
            )
        )
    )


def _top_level_entry() -> Column:
    return F.substring_index("path", "/", 1)


def _warehouse_part() -> Column:
    """Extract the table or partition directory from ``path``; null for files outside table data."""
    unpartitioned = "|".join(
        table.name for table in STAR_SCHEMA if not table.partition_by
    )
    partitioned = "|".join(table.name for table in STAR_SCHEMA if table.partition_by)
    dir_patterns = (
        r"\w+\.parquet/_temporary",
        rf"(?:{unpartitioned})\.parquet",
        rf"(?:{partitioned})\.parquet/\w+=[^/]+",
    )
    return F.regexp_substr(
        "path", F.lit(rf"^(?:[^/]+/)?(?:{'|'.join(dir_patterns)})(?=/|$)")
    )
