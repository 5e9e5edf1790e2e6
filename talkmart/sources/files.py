"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def input_bytes(df: DataFrame, stop_above: int) -> int:
    """Sum a DataFrame's input file sizes, stopping once the total exceeds ``stop_above``."""
    total_bytes = 0
    for uri in df.inputFiles():
        file_system, hadoop_path = _resolve(df.sparkSession, unquote(uri))
        total_bytes += file_system.getFileStatus(hadoop_path).getLen()
        if total_bytes > stop_above:
            break
    return total_bytes


def source_bytes(df: DataFrame) -> int | None:
    """Return the total input size from Spark's plan statistics, or None if it is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    # Spark reports Long.MaxValue for a source of unknown size, such as a database.
    return total_bytes if total_bytes < 2**63 - 1 else None


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Return the lines of a small text file, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode().splitlines()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its URI (see :func:`to_uri`), failing if the path exists."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return to_uri(spark, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI that tasks can open through Arrow."""
    file_system, hadoop_path = _resolve(spark, path)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if the path already exists."""
    write_bytes(spark, path, b"")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this application."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this application for deletion when the application exits."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.deleteOnExit(hadoop_path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
