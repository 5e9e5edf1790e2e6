"""Test the inventory of current and obsolete data in warehouse, stream and model storage."""

import shutil
from pathlib import Path

import pytest

from talkmart.operators.clustering.model import STARTER_MODEL
from talkmart.plans import lifecycle, models
from talkmart.schemas import DEPLOYS, FACTS, VIDEOS
from talkmart.sources import inventory
from tests.builders import body, frame


def get_part_states(spark, root: Path) -> set[tuple]:
    """Return each non-``record`` part's name (from its step label), state and row count."""
    parts = (
        lifecycle.storage_inventory(spark, f"{root}/")
        .filter("state != 'record'")
        .collect()
    )
    names = (str(Path(part.path).relative_to(root)).split("_", 2)[-1] for part in parts)
    return {
        (name, part.state, part.rows) for name, part in zip(names, parts, strict=True)
    }


def test_inventory_is_empty_for_missing_warehouse(spark, tmp_path):
    assert lifecycle.storage_inventory(spark, str(tmp_path / "absent")).isEmpty()


def get_version_states(spark, root: Path) -> set[tuple]:
    """Return the number, label and state of each version at or below ``root``."""
    parts = (
        lifecycle.storage_inventory(spark, str(root))
        .filter("state != 'record'")
        .collect()
    )
    names = (Path(part.path).name.split("_", 2) for part in parts)
    return {
        (int(name[0]), name[2], part.state)
        for name, part in zip(names, parts, strict=True)
    }


def test_only_latest_model_version_is_current(spark, tmp_path):
    for _ in range(2):
        STARTER_MODEL.save(spark, models.popularity_root(str(tmp_path)))
    expected = {(1, "model", inventory.SUPERSEDED), (2, "model", inventory.CURRENT)}
    assert get_version_states(spark, tmp_path) == expected
