"""Builders for test rows and tables. All test data is synthetic."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from talkmart.schemas import FACTS, VIDEOS, Table
from talkmart.sources.tables import literal_table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def vid(name: object) -> str:
    """Return a valid video ID that starts with ``name``."""
    return str(name).ljust(11, "_")


def december(day: int, **offset: float) -> datetime:
    """Return midnight UTC on a December 2025 day, plus ``offset``. Day 32 is the default run time."""
    return datetime(2025, 11, 30, tzinfo=UTC) + timedelta(days=day, **offset)


def video(name: object, **overrides: object) -> tuple:
    """Build a row for the video table."""
    defaults = (
        vid(name),
        f"On {name}",
        datetime(2020, 5, 17, 12),
        "talk",
        "PT10M",
        None,
        None,
    )
    return _build_row(VIDEOS, defaults, overrides)


def fact(
    fact_id: int, name: object, deploy_id: int, views: int = 100, **overrides: object
) -> tuple:
    """Build a fact row. By default, its date matches :func:`video` and likes are 10% of views."""
    defaults = (
        fact_id,
        3790,
        vid(name),
        29,
        deploy_id,
        views,
        views // 10,
        1,
        None,
        0,
        0,
    )
    return _build_row(FACTS, defaults, overrides)


def body(**overrides: object) -> str:
    """Build a JSON API response body with one item. Fields set to ``...`` are omitted."""
    sections = {
        "snippet": {
            "title": "A title",
            "description": "hope and joy",
            "publishedAt": "2021-03-04T05:06:07Z",
            "categoryId": "29",
            "tags": ["one", "two"],
        },
        "contentDetails": {"duration": "PT5M"},
        "statistics": {"viewCount": "1000", "likeCount": "20", "commentCount": "3"},
    }
    item = {
        section: {
            k: overrides.get(k, v)
            for k, v in fields.items()
            if overrides.get(k) is not ...
        }
        for section, fields in sections.items()
    }
    return json.dumps({"kind": "videoList", "items": [item]})


def frame(spark: SparkSession, schema: Table | str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame using a table's schema or a DDL string such as ``"a int, b string"``."""
    table = (
        schema
        if isinstance(schema, Table)
        else Table("rows", tuple(schema.split(", ")))
    )
    return literal_table(spark, table, rows)


def write_file(path: Path, table: Table, rows: Sequence[tuple]) -> None:
    """Write rows to one Parquet file atomically, so a running stream never sees a partial file."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.types.items()}
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(path)


def write_folder(data_dir: Path, tables: Mapping[Table, Sequence[tuple]]) -> str:
    """Write each table as Parquet and return the directory path for use as a job's ``data_dir``."""
    for table, rows in tables.items():
        write_file(data_dir / f"{table.name}.parquet", table, rows)
    return str(data_dir)


def _build_row(table: Table, defaults: tuple, overrides: Mapping[str, object]) -> tuple:
    assert set(overrides) <= set(table.columns)
    return tuple((dict(zip(table.columns, defaults, strict=True)) | overrides).values())
