"""Bulk transfer to and from a relational database over JDBC.

Session settings named ``spark.talkmart.jdbc.<option>`` are forwarded to Spark's JDBC source:
``url``, ``user``, ``password``, ``numPartitions`` (connections per table) and so on. Without a
``url``, a local session gets a new embedded Derby database, which opens no port and is only
accessible in-process.

Tasks write only to staging tables. Target tables are updated with standard SQL in one transaction,
so a failure at any point leaves their existing rows intact. A table's key is its first column.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from itertools import pairwise
from typing import Self
from urllib.parse import urlparse
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.schemas import Table
from talkmart.session import run_concurrently
from talkmart.sources import files
from talkmart.sources.scratch import scratch_dir

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.talkmart.jdbc."
_DEFAULT_OPTIONS = {"numPartitions": "16", "batchsize": "10000", "fetchsize": "10000"}

# The column that holds a change record's operation type, and its possible values.
ACTION = "action"
INSERTED, UPDATED, DELETED = ACTIONS = ("inserted", "updated", "deleted")

# A key range's identifier, lower bound and upper bound.
RANGE_COLUMNS = ("range_key", "low_key", "high_key")

# Some databases cannot index or compare unbounded text columns.
MAX_KEY_LENGTH = 255
_TEXT_KEY_TYPE = f"VARCHAR({MAX_KEY_LENGTH})"

# Extra staging table column: the partition ID of the task that wrote the row.
_CHUNK_COLUMN = "staged_piece"
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Partitioning:
    """JDBC read partitioning in equal strides over a numeric, date or timestamp column.

    Rows with null or out-of-bounds values are still read.
    """

    column: str
    lower: int | date
    upper: int | date


@dataclass(frozen=True)
class Database:
    """A database client configured with Spark JDBC source options."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self:
        """Create a client from the session settings, defaulting to a new embedded database."""
        session_options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        embedded_options = (
            {} if "url" in session_options else _embedded_database_options(spark)
        )
        return cls(spark, _DEFAULT_OPTIONS | embedded_options | session_options)

    def count(self, source: str) -> int:
        """Return the row count of a table or a ``(query) alias`` subquery."""
        return int(
            self._load(query=f"SELECT COUNT(*) AS total FROM {source}").first()[0]
        )

    def total(self, table: Table, column: str) -> int:
        """Return the sum of an integer column."""
        query = f"SELECT SUM({self._quoted(column)}) AS total FROM {table.name}"
        return int(self._load(query=query).first()[0] or 0)

    def read(
        self,
        table: Table,
        source: str | None = None,
        column_aliases: Mapping[str, str] | None = None,
        partitioning: Partitioning | None = None,
    ) -> DataFrame:
        """Read a table over parallel connections. Requires only read access.

        ``source`` is an alternative table or ``(query) alias`` subquery with the same columns,
        matched case-insensitively by name or through ``column_aliases``. By default, a count query
        and a key scan split the rows into equal partitions. Passing ``partitioning`` skips both.
        """
        source = source or table.name
        source_columns = {
            name.lower(): name for name in self._load(dbtable=source).columns
        }
        column_map = {}
        for column in table.columns:
            alias = (column_aliases or {}).get(column, column)
            column_map[column] = source_columns.get(column) or source_columns.get(
                alias.lower()
            )
            if column_map[column] is None:
                raise ValueError(f"{source} has no column {column}.")

        schema = ", ".join(
            f"`{column_map[column]}` {dtype}" for column, dtype in table.types.items()
        )
        if partitioning:
            rows = self._load(
                dbtable=source,
                customSchema=schema,
                partitionColumn=column_map[partitioning.column],
                lowerBound=str(partitioning.lower),
                upperBound=str(partitioning.upper),
            )
        else:
            rows = self.spark.read.jdbc(
                self.options["url"],
                source,
                predicates=self._even_ranges(source, column_map[table.columns[0]]),
                properties={**self.options, "customSchema": schema},
            )
        return rows.select(*column_map.values()).toDF(*table.columns)

    @contextmanager
    def reading_ranges(self, table: Table, ranges_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows whose key is between a range's ``low_key`` and ``high_key``, inclusive.

        The DataFrame is only valid inside the context. ``found_in`` holds the matching range's
        ``range_key``. The ranges are staged, so their number is unlimited, and each connection
        looks up one chunk of them in the table's index.
        """
        key, key_type = next(iter(table.types.items()))
        ranges_table = Table.of("ranges", dict.fromkeys(RANGE_COLUMNS, key_type))
        table_key, range_key, low, high, chunk_column = map(
            self._quoted, (key, *RANGE_COLUMNS, _CHUNK_COLUMN)
        )
        result_table = _with_chunk_column(
            replace(table, fields=(*table.fields, f"found_in {key_type}"))
        )
        partitioning = Partitioning(
            _CHUNK_COLUMN, 0, int(self.options["numPartitions"])
        )
        with self.staged({ranges_table: ranges_df}) as [staging_table]:
            source = f"""(SELECT t.*, r.{range_key} AS found_in, r.{chunk_column} FROM {staging_table.name} r
                JOIN {table.name} t ON t.{table_key} >= r.{low} AND t.{table_key} <= r.{high}) ranged"""
            yield self.read(result_table, source, partitioning=partitioning).drop(
                _CHUNK_COLUMN
            )

    def create_if_absent(self, table: Table) -> None:
        """Create an empty table with an index on its key, unless the table already exists."""
        if self._exists(table.name):
            return
        key = table.columns[0]
        string_columns = (
            name for name, dtype in table.types.items() if dtype == "string"
        )
        key_fields = [
            f"{name} {_TEXT_KEY_TYPE}"
            for name in string_columns
            if name in (key, *RANGE_COLUMNS)
        ]
        type_options = (
            {"createTableColumnTypes": ", ".join(key_fields)} if key_fields else {}
        )
        null_exprs = (
            f"cast(NULL AS {dtype}) AS {name}" for name, dtype in table.types.items()
        )
        self._append(table, self.spark.range(0).selectExpr(*null_exprs), **type_options)
        self._commit(
            [f"CREATE INDEX {table.name}_key ON {table.name} ({self._quoted(key)})"]
        )

    def publish(self, tables: Mapping[Table, DataFrame]) -> None:
        """Atomically overwrite the given tables, creating any that do not exist."""
        with self.staged(tables) as staging_tables:
            statements = []
            for table, staging_table in zip(tables, staging_tables, strict=True):
                self.create_if_absent(table)
                columns = ", ".join(map(self._quoted, table.columns))
                statements += [
                    f"DELETE FROM {table.name}",
                    f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging_table.name}",
                ]
            self._commit(statements)

    def apply(self, changes: Mapping[Table, DataFrame]) -> None:
        """Atomically insert, update and delete by key, according to each row's ``ACTION``."""
        encoded_changes = {
            replace(table, fields=(*table.fields, f"{ACTION} int")): rows.replace(
                {action: str(code) for code, action in enumerate(ACTIONS)},
                subset=ACTION,
            )
            for table, rows in changes.items()
        }
        with self.staged(encoded_changes) as staging_tables:
            self._commit(map(self._merge_statement, changes, staging_tables))

    @contextmanager
    def staged(self, tables: Mapping[Table, DataFrame]) -> Iterator[list[Table]]:
        """Load the DataFrames into uniquely named staging tables, which are dropped on exit."""
        staging_tables = [
            replace(table, name=f"staged_{uuid4().hex[:16]}") for table in tables
        ]
        with ExitStack() as cleanup:
            for staging_table in staging_tables:
                self.create_if_absent(_with_chunk_column(staging_table))
                cleanup.callback(self._commit, [f"DROP TABLE {staging_table.name}"])
            load_args = zip(staging_tables, tables.values(), strict=True)
            run_concurrently(
                self.spark, *(partial(self._fill, *args) for args in load_args)
            )
            yield staging_tables

    def _fill(self, table: Table, rows: DataFrame) -> None:
        # Each task inserts one chunk in one transaction. If its executor is lost just after the
        # commit, Spark retries the task and duplicates its rows. Per-chunk row counts detect this.
        num_chunks = int(self.options["numPartitions"])
        rows = rows.withColumn(
            _CHUNK_COLUMN, F.pmod(F.hash(table.columns[0]), num_chunks)
        )
        expected_counts = set(map(tuple, rows.groupBy(_CHUNK_COLUMN).count().collect()))
        chunk_column = self._quoted(_CHUNK_COLUMN)
        count_query = f"SELECT {chunk_column}, COUNT(*) AS total FROM {table.name} GROUP BY {chunk_column}"
        for _ in range(_MAX_ATTEMPTS):
            self._append(
                _with_chunk_column(table),
                rows.repartitionById(num_chunks, _CHUNK_COLUMN),
            )
            actual_counts = set(map(tuple, self._load(query=count_query).collect()))
            if not (
                failed_chunks := sorted(
                    {chunk for chunk, _ in expected_counts ^ actual_counts}
                )
            ):
                return
            log.warning("The pieces %s of %s are sent again", failed_chunks, table.name)
            self._commit(
                f"DELETE FROM {table.name} WHERE {chunk_column} = {chunk}"
                for chunk in failed_chunks
            )
            rows = rows.filter(F.col(_CHUNK_COLUMN).isin(failed_chunks))
        raise RuntimeError(
            f"{table.name} did not arrive intact in {_MAX_ATTEMPTS} attempts."
        )

    def _append(self, table: Table, rows: DataFrame, **options: str) -> None:
        typed_df = rows.selectExpr(
            *(f"cast({name} AS {dtype})" for name, dtype in table.types.items())
        )
        writer = typed_df.write.format("jdbc").options(**self.options, **options)
        writer.save(mode="append", dbtable=table.name)

    def _merge_statement(self, table: Table, staging_table: Table) -> str:
        key, *value_columns = columns = [self._quoted(name) for name in table.columns]
        merge_condition = f"t.{key} = c.{key}"
        if table.types[table.columns[0]] == "string":
            # Standard SQL ignores trailing spaces in string comparisons.
            merge_condition += f" AND LENGTH(t.{key}) = LENGTH(c.{key})"

        def has_action(action: str) -> str:
            return f"c.{self._quoted(ACTION)} = {ACTIONS.index(action)}"

        return f"""
            MERGE INTO {table.name} t USING {staging_table.name} c ON {merge_condition}
            WHEN MATCHED AND {has_action(DELETED)} THEN DELETE
            WHEN MATCHED AND {has_action(UPDATED)}
                THEN UPDATE SET {", ".join(f"{name} = c.{name}" for name in value_columns)}
            WHEN NOT MATCHED AND {has_action(INSERTED)}
                THEN INSERT ({", ".join(columns)}) VALUES (c.{", c.".join(columns)})"""

    def _even_ranges(self, source: str, column: str) -> list[str]:
        """Build predicates that split the rows into equal partitions for any key distribution.

        The database computes the boundaries, so they follow its collation and the key column does
        not have to be transferred.
        """
        key = self._quoted(column)
        row_count = self.count(source)
        num_partitions = int(self.options["numPartitions"])
        positions = ", ".join(
            str(row_count * i // num_partitions + 1) for i in range(1, num_partitions)
        )
        sorted_query = (
            f"SELECT {key} AS cut FROM {source} WHERE {key} IS NOT NULL ORDER BY 1"
        )
        # If ROW_NUMBER ignores the subquery's order, partitions are skewed but still cover all rows.
        numbered_query = (
            f"SELECT cut, ROW_NUMBER() OVER () AS place FROM ({sorted_query}) in_order"
        )
        query = f"SELECT cut FROM ({numbered_query}) numbered WHERE place IN ({positions}) ORDER BY cut"
        boundaries = (
            list(dict.fromkeys(self._literals(query)))
            if row_count and positions
            else []
        )
        if not boundaries:
            return ["1 = 1"]
        first, last = boundaries[0], boundaries[-1]
        inner_predicates = (
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
        )
        return [
            f"({key} < {first} OR {key} IS NULL)",
            *inner_predicates,
            f"{key} >= {last}",
        ]

    def _literals(self, query: str) -> Iterator[str]:
        """Yield the values of a small single-column result as dialect-specific SQL literals."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            while result_set.next():
                yield self._dialect().compileValue(result_set.getObject(1))

    def _exists(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            identifier = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
            )
            return metadata.getTables(
                None, connection.getSchema(), identifier, None
            ).next()

    def _commit(self, statements: Iterable[str]) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a connection the way Spark tasks do, and roll back uncommitted work on exit."""
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.options["url"],
            "unused",
            jvm.PythonUtils.toScalaMap(dict(self.options)),
        )
        with closing(
            self._dialect().createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    def _quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _load(self, **options: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self.options).load(**options)


def _with_chunk_column(table: Table) -> Table:
    return replace(table, fields=(*table.fields, f"{_CHUNK_COLUMN} int"))


def _embedded_database_options(spark: SparkSession) -> dict[str, str]:
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            f"Set {SETTINGS_PREFIX}url: executors cannot share an embedded database."
        )
    database_dir = urlparse(scratch_dir(spark, "database")).path
    files.create_folder(spark, f"file://{database_dir}")
    # By default, Derby writes its log to the working directory.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{database_dir}/derby.log"
    )
    return {
        "url": f"jdbc:derby:{database_dir}/warehouse;create=true",
        "numPartitions": "4",
    }
