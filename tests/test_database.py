"""Publishing to and reading from an embedded database."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from talkmart.schemas import CATEGORIES, DEPLOYS, FACTS, VIDEOS, Table
from talkmart.sources.database import SETTINGS_PREFIX, Database, Partitioning
from talkmart.sources.tables import read_table
from tests import awkward_data
from tests.builders import frame, write_folder
from tests.comparison import assert_rows
from tests.settings import temporary_settings

USER_TABLES_QUERY = (
    "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') AS listed"
)
DIGEST_TABLE_COUNT = 4


@pytest.fixture
def database(spark):
    """An empty embedded database that the session's settings name."""
    url = Database.from_settings(spark).options["url"]
    settings = {f"{SETTINGS_PREFIX}url": url, f"{SETTINGS_PREFIX}numPartitions": "4"}
    with temporary_settings(spark, settings):
        yield Database.from_settings(spark)


def write_test_warehouse(folder, videos, facts) -> str:
    return write_folder(
        folder, {VIDEOS: videos, FACTS: facts, DEPLOYS: [], CATEGORIES: []}
    )


def test_a_table_or_query_is_read_whole_and_evenly_however_its_keys_are_spread(
    spark, database
):
    table = Table("powers", ("number bigint", "name string"))
    rows = [(None, "none"), *((2**power, f"2^{power}") for power in range(59))]
    names = Table("quoted", ("name string",))
    quoted = [(f"it's {n}",) for n in range(20)]
    database.publish(
        {table: frame(spark, table, rows), names: frame(spark, names, quoted)}
    )

    assert_rows(database.read(table), rows)
    assert_rows(database.read(names), quoted)
    sizes = database.read(table).groupBy(F.spark_partition_id()).count().collect()
    assert sorted(size for _, size in sizes) == [14, 15, 15, 16]
    query = '(SELECT * FROM powers WHERE "number" > 2) AS large'
    assert_rows(database.read(table, query), rows[3:])


def test_rows_that_a_repeated_task_doubled_are_sent_again(spark, database, monkeypatch):
    append, appends = Database._append, []

    def double_the_first_append(self, table, rows, **options):
        if not rows.isEmpty():
            appends.append(table)
            rows = rows.union(rows) if len(appends) == 1 else rows
        append(self, table, rows, **options)

    monkeypatch.setattr(Database, "_append", double_the_first_append)
    database.publish({CATEGORIES: frame(spark, CATEGORIES, awkward_data.CATEGORIES)})
    assert len(appends) == 2
    assert_rows(database.read(CATEGORIES), awkward_data.CATEGORIES)


def test_only_the_piece_of_a_repeated_task_is_sent_again(spark, database, monkeypatch):
    append, sent = Database._append, []

    def double_one_piece(self, table, rows, **options):
        if not rows.isEmpty():
            sent.append(rows.select("staged_piece").distinct().count())
            rows = (
                rows.union(rows.filter("staged_piece = 2")) if len(sent) == 1 else rows
            )
        append(self, table, rows, **options)

    monkeypatch.setattr(Database, "_append", double_one_piece)
    rows = [(n, "name") for n in range(50)]
    database.publish({CATEGORIES: frame(spark, CATEGORIES, rows)})
    assert sent == [4, 1]
    assert_rows(database.read(CATEGORIES), rows)


def test_a_read_takes_two_planning_statements_or_with_bounds_none(
    spark, database, monkeypatch
):
    rows = [(None, "none"), *((n, "name") for n in range(-10, 110))]
    database.publish({CATEGORIES: frame(spark, CATEGORIES, rows)})
    statements = []
    for method in (Database.count, Database._literals):

        def noted(self, text, method=method):
            statements.append(text)
            return method(self, text)

        monkeypatch.setattr(Database, method.__name__, noted)

    strided = database.read(
        CATEGORIES, partitioning=Partitioning("category_id", 0, 100)
    )
    assert_rows(strided, rows)
    assert_rows(
        strided.groupBy(F.spark_partition_id()).count(), enumerate([36, 25, 25, 35])
    )
    assert statements == []
    assert_rows(database.read(CATEGORIES), rows)
    assert len(statements) == 2


def test_options_are_not_shown(spark):
    # The password is made up for this test.
    assert "made-up" not in repr(Database(spark, {"password": "made-up"}))
