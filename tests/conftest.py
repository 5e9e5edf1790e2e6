"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from talkmart.operators.classification.vocabulary import BROADCAST_BYTES_SETTING
from talkmart.operators.relational.skew import HOT_KEY_ROWS_SETTING
from talkmart.session import create_session
from tests import awkward_data
from tests.builders import write_folder
from tests.settings import temporary_settings

# Force large-data code paths on small tables, in a time zone with a half-hour offset and DST.
_LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "8",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        "talkmart tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasts and partition coalescing, and set the hot-key threshold to eight rows."""
    with temporary_settings(spark, _LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample of about 600 videos with typical data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a 10x larger sample, to test approximations that are exact on small data."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the handwritten edge-case tables."""
    return write_folder(tmp_path_factory.mktemp("awkward"), awkward_data.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing an empty copy of every table."""
    return write_folder(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_data.TABLES, ())
    )
