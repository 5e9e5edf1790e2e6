"""Test scratch directories, versioning and overwrite protection."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from talkmart.session import run_concurrently
from talkmart.sources import files
from talkmart.sources.scratch import materialize, scratch_dir, scratch_scope
from talkmart.sources.tables import write_table
from talkmart.sources.versions import committed_versions, latest_version, new_version


def fake_cluster_session(settings: dict) -> SimpleNamespace:
    """Return a cluster session stub with only the attributes that ``scratch_dir`` uses."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_dir_is_unique_and_under_shared_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = scratch_dir(session, "step")
    second = scratch_dir(session, "step")
    assert first.startswith("hdfs:///shared/talkmart/step-")
    assert first != second


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_dir(fake_cluster_session({}), "step")


def test_scratch_scope_deletes_only_files_materialized_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(outer_df))
    assert all(files.exists(spark, path) for path in outer_df.inputFiles())
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())


def test_existing_table_is_not_overwritten(spark, tmp_path):
    stored = write_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(5), str(tmp_path), "numbers")
    assert stored.count() == 3


def test_uncommitted_versions_are_ignored(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        latest_version(spark, root)
    with new_version(spark, root, "first_try") as committed_path:
        Path(committed_path).mkdir()
    with pytest.raises(InterruptedError), new_version(
        spark, root, "stopped"
    ) as uncommitted_path:
        Path(uncommitted_path).mkdir()
        raise InterruptedError

    [version] = committed_versions(spark, root)
    assert (version.number, version.label, version.path) == (
        1,
        "first_try",
        committed_path,
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
