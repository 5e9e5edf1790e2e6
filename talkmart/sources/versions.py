"""Immutable, numbered version directories for the warehouse, the models and the stream tables.

Parquet files cannot be updated, and overwriting a directory loses data if the job is interrupted.
Each change is therefore written to a new directory, which becomes visible only once its commit
marker exists. Output from an interrupted job has no marker and is never read. Assumes a single
writer at a time.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from talkmart.sources import files

COMMIT_MARKERS_DIR = "_committed"
CHECKPOINT_DIR = "_checkpoint"

# A version with one of these labels supersedes all earlier versions.
MODEL, DASHBOARD = "model", "dashboard"

# Stream versions are incremental. A compacted version replaces all versions from the number in its
# label through its own number, and sorts after them.
CHANGES, MERGED_FROM = "changes", "merged-from-"

# Version directory prefix: the version number, then a unique ID for the write attempt.
NAME_PATTERN = r"^(\d{8,})_[0-9a-f]{12}_"


@dataclass(frozen=True, order=True)
class Version:
    """A committed version directory."""

    number: int
    label: str
    path: str


def committed_versions(spark: SparkSession, root: str) -> list[Version]:
    """List the committed versions under ``root``, oldest first."""
    versions = []
    for name in files.list_dir(spark, f"{root}/{COMMIT_MARKERS_DIR}"):
        number, _attempt, label = name.split("_", 2)
        versions.append(Version(int(number), label, f"{root.rstrip('/')}/{name}"))
    return sorted(versions)


def latest_version(spark: SparkSession, root: str) -> Version:
    """Return the latest committed version under ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"Nothing has been saved in {root}.")
    return versions[-1]


def exclude_compacted(versions: Sequence[Version]) -> list[Version]:
    """Return the stream versions that have not been replaced by compaction, oldest first."""
    active = []
    for version in versions:
        if version.label.startswith(MERGED_FROM):
            start_number = int(version.label.removeprefix(MERGED_FROM))
            active = [earlier for earlier in active if earlier.number < start_number]
        active.append(version)
    return active


@contextmanager
def new_version(
    spark: SparkSession, root: str, label: str, number: int | None = None
) -> Iterator[str]:
    """Yield a new version directory to write to, and commit it if the block succeeds."""
    if number is None:
        number = (
            max(
                (version.number for version in committed_versions(spark, root)),
                default=0,
            )
            + 1
        )
    name = f"{number:08d}_{uuid4().hex[:12]}_{label}"
    yield f"{root.rstrip('/')}/{name}"
    files.touch(spark, f"{root}/{COMMIT_MARKERS_DIR}/{name}")
