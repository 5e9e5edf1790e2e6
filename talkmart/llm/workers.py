"""Utilities for Python workers: package distribution and shared storage access."""

import io
import zipfile
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

import talkmart
from talkmart.sources import files
from talkmart.sources.scratch import scratch_dir

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make talkmart importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(talkmart.__file__).parent
    # If the package was imported from an archive, Spark has already distributed it.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{scratch_dir(spark, 'code')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        files.delete_at_exit(spark, path)
        sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_output_stream(path, compression=None)


def publish_file(uri: str, content: bytes) -> None:
    """Write a file atomically, unless an earlier attempt has already written it."""
    file_system, path = fs.FileSystem.from_uri(uri)
    if file_system.get_file_info(path).is_file:
        return
    temp_path = f"{path}.{uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. On a mounted file system it is memory-mapped."""
    file_system, path = fs.FileSystem.from_uri(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)
