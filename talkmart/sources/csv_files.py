"""CSV I/O in the spreadsheet and pandas dialect: a header, doubled quotes and multiline fields.

Multiline CSV files are not splittable in Spark, so each file is read by one task. For a single
large file, use :mod:`talkmart.sources.large_csv`.
"""

import re
from collections.abc import Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talkmart.schemas import Table
from talkmart.sources import files

# Spark's default escape character is a backslash. An explicit line separator preserves line
# breaks inside fields; with auto-detection, Spark normalizes them.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Keeps each file small enough for a single task to read.
_RECORDS_PER_FILE = 500_000

# Strings that pandas parses as missing values.
NULL_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A cast alone would also accept Java number formats, such as "1d" and "Infinity".
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def write_csv(df: DataFrame, directory: str) -> None:
    """Write UTF-8 CSV files with headers to a new directory.

    Nulls and empty strings are indistinguishable in the output.
    """
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE)
    writer.csv(
        directory,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, directory: str, schema: StructType | str
) -> DataFrame:
    """Read :func:`write_csv` output, failing on malformed records. Only empty fields are null."""
    return spark.read.options(**_CSV_OPTIONS).csv(directory, schema, mode="FAILFAST")


def read_csv_permissive(spark: SparkSession, directory: str, table: Table) -> DataFrame:
    """Read external CSV files with LF or CRLF line endings, tolerating malformed records.

    ``NULL_VALUES`` and numeric fields that do not parse as their type become null. Besides the
    table's columns, each row has ``file_name`` and ``malformed``, which holds the raw record if it
    has the wrong number of fields and is null otherwise.
    """
    string_schema = ", ".join(
        f"{name} string" for name in [*table.columns, "malformed"]
    )
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        directory,
        string_schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="malformed",
    )
    # With CRLF, the last field keeps a trailing CR and a blank line parses as a CR-only record.
    last_column = table.columns[-1]
    is_blank_line = F.col("malformed").rlike(r"^[\r\n]*$").eqNullSafe(True)
    return (
        raw_df.withColumn(last_column, F.regexp_replace(last_column, r"\r\z", ""))
        .select(
            _percent_decode(F.col("_metadata.file_name")).alias("file_name"),
            *(
                cast_field(F.col(name), dtype).alias(name)
                for name, dtype in table.types.items()
            ),
            "malformed",
        )
        .where(~is_blank_line)
    )


def read_header(spark: SparkSession, directory: str) -> list[str]:
    """Return the header shared by the directory's files, or an empty list if there are no files."""
    if not files.list_dir(spark, directory):
        return []
    # Read the header as a data row, since Spark renames empty and duplicate column names.
    header = spark.read.options(**_CSV_OPTIONS).csv(directory, header=False).first()
    return [(name or "").removesuffix("\r") for name in header or ()]


def infer_column_types(spark: SparkSession, directory: str) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) for each column in the header.

    Scans all records. Unlike Spark's schema inference, this treats ``NULL_VALUES`` as valid for any
    type. Non-alphanumeric characters in names become underscores, and conflicting names get a suffix.
    """
    names = sanitize_column_names(
        read_header(spark, directory), taken=("file_name", "malformed")
    )
    if not names:
        return {}
    string_table = Table.of("records", dict.fromkeys(names, "string"))
    return infer_narrowest_types(
        read_csv_permissive(spark, directory, string_table), names
    )


def sanitize_column_names(header: Sequence[str], taken: Sequence[str]) -> list[str]:
    """Return unique column names that need no quoting and do not collide with ``taken``."""
    names: list[str] = []
    for name in header:
        name = re.sub(r"\W|^(?=\d)|^$", "_", name.strip(), flags=re.ASCII)
        while name.lower() in (*taken, *map(str.lower, names)):
            name += "_"
        names.append(name)
    return names


def infer_narrowest_types(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest types of one or more string columns, ignoring ``malformed`` records."""

    def is_castable(name: str, dtype: str) -> Column:
        return F.count(cast_field(F.col(name), dtype)) == F.count(name)

    type_exprs = [
        F.when(is_castable(name, "bigint"), "bigint").when(
            is_castable(name, "double"), "double"
        )
        for name in names
    ]
    types = df.where(F.col("malformed").isNull()).agg(*type_exprs).first()
    return {name: dtype or "string" for name, dtype in zip(names, types, strict=True)}


def land_files(files_df: DataFrame, directory: str) -> None:
    """Write each row's ``content`` to a file in a new directory, named by :func:`landed_name`.

    Spark's writers cannot set file names, so tasks write through Arrow. Each file is written to a
    temporary path and then moved into place, and task retries are idempotent.
    """
    spark = files_df.sparkSession
    uri = files.create_folder(spark, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(*batch.to_pydict().values(), strict=True):
                temp_path = f"{path}/.{uuid4().hex}"
                with file_system.open_output_stream(temp_path) as file:
                    file.write(content.encode())
                file_system.move(temp_path, f"{path}/{name}")
            yield pa.record_batch({"files": [batch.num_rows]})

    output_df = files_df.select(
        landed_name(F.col("file_name")).alias("name"), "content"
    )
    output_df.mapInArrow(write_partition, "files long").count()


def landed_name(file_name: Column) -> Column:
    """Return the hashed file name used by :func:`land_files`.

    File names are untrusted input. Hashing ensures that a name cannot be too long, allow path
    traversal, or be mistaken for that of a hidden or compressed file.
    """
    return F.concat(F.sha2(file_name, 256), F.lit(".csv"))


def restore_file_names(records_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Replace each record's hashed ``file_name`` with the original name from ``files_df``."""
    lookup_df = files_df.select(
        "file_name", landed_name(F.col("file_name")).alias("landed_name")
    )
    landed_df = records_df.withColumnRenamed("file_name", "landed_name")
    return landed_df.join(lookup_df, "landed_name").select(*records_df.columns)


def cast_field(text: Column, dtype: str) -> Column:
    """Cast a string field to ``dtype``. ``NULL_VALUES`` and unparseable numbers become null."""
    if dtype in ("int", "bigint", "double"):
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(dtype))
    return F.when(~text.isin(*NULL_VALUES), text.try_cast(dtype))


def _percent_decode(text: Column) -> Column:
    # url_decode would read a plus sign as a space.
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
