"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from talkmart.sources import buckets, files

# Paths that the innermost scratch_scope deletes on exit.
_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "scoped_copies", default=None
)


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that every executor can access."""
    return f"{_shared_root(spark)}/talkmart/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, bucket_count: int | None = None) -> DataFrame:
    """Compute a DataFrame once, write it to shared storage and return the stored copy.

    Unlike a cache, the copy survives executor loss, supports column pruning, and gives Spark an
    accurate size for choosing a join strategy. It is deleted when the enclosing
    :func:`scratch_scope` exits or, outside of one, when the application does. If ``bucket_count``
    is set, the copy is bucketed by its first column.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, "step")
    if (scoped_paths := _scoped_scratch_paths.get()) is not None:
        scoped_paths.append(path)
    if bucket_count:
        buckets.write_parquet(buckets.aligned(rows, bucket_count), path, bucket_count)
        materialized = buckets.read_parquet(spark, path, rows.schema.toDDL())
    else:
        rows.write.parquet(path)
        materialized = spark.read.schema(rows.schema).parquet(path)
    files.delete_at_exit(spark, path)
    return materialized


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that :func:`materialize` wrote within the block."""
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scoped_paths:
            files.delete(spark, path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="talkmart-"))
    return sc.getCheckpointDir()
