"""CSV import and export jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.operators.exploration.profiling import summarize_columns
from talkmart.schemas import (
    LABELLED_TRANSCRIPTS,
    METADATA_FILES,
    METADATA_RECORDS,
    RAW_METADATA,
    VIDEOS,
    Table,
)
from talkmart.sources import csv_files, large_csv
from talkmart.sources.scratch import materialize, scratch_dir
from talkmart.sources.tables import read_table, table_path, write_tables

_IMPORTABLE = {table.name: table for table in (RAW_METADATA, LABELLED_TRANSCRIPTS)}


def read_metadata_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Import CSV exports of video metadata into the typed table ``metadata_records``.

    Reads from ``csv_dir`` if given. Otherwise, the files stored in ``metadata_csv_files`` are
    landed in ``out_dir`` and read from there. Records with the wrong number of fields are
    quarantined in ``malformed_metadata_records``.
    """
    out_dir = out_dir or scratch_dir(spark, "csv-import")
    if csv_dir is None:
        file_contents = read_table(spark, data_dir, METADATA_FILES)
        landed = csv_files.read_csv_permissive(
            spark, _write_landing_files(file_contents, out_dir), METADATA_RECORDS
        )
        records = csv_files.restore_file_names(landed, file_contents)
    else:
        records = csv_files.read_csv_permissive(spark, csv_dir, METADATA_RECORDS)
    target_table = Table(
        METADATA_RECORDS.name, ("file_name string", *METADATA_RECORDS.fields)
    )
    return _store_records(records, out_dir, target_table)


def import_csv_inferred(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Import CSV files into ``imported`` with an inferred schema, and return a column summary.

    Input files are located as in ``read_metadata_csv``. Column names come from the header, and
    types are inferred from all values. Duplicate names and invalid identifiers are sanitized, with
    the original name preserved under ``header`` in the column metadata. Records with the wrong
    number of fields are quarantined in ``malformed_imported``.
    """
    out_dir = out_dir or scratch_dir(spark, "csv-import")
    csv_dir = csv_dir or _write_landing_files(
        read_table(spark, data_dir, METADATA_FILES), out_dir
    )
    table = Table.of("imported", csv_files.infer_column_types(spark, csv_dir))
    if not table.columns:
        return summarize_columns(spark.range(0).drop("id"))
    name_pairs = zip(table.columns, csv_files.read_header(spark, csv_dir), strict=True)
    records = csv_files.read_csv_permissive(spark, csv_dir, table).select(
        "file_name",
        *(
            F.col(name).alias(name, metadata={"header": raw_name})
            for name, raw_name in name_pairs
        ),
        "malformed",
    )
    _store_records(records, out_dir, table)
    imported = spark.read.parquet(table_path(out_dir, table.name))
    header = F.lit([field.metadata["header"] for field in imported.schema])
    return summarize_columns(imported).withColumn(
        "column_name", header[F.col("position") - 1]
    )


def import_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = RAW_METADATA.name,
) -> DataFrame:
    """Import the CSV files in ``data_dir`` into a table for downstream jobs.

    The files must share the same header. Each record gets a ``row_id`` that preserves its order
    within its file. For ``raw_metadata`` and ``labelled_transcripts``, the declared columns are
    selected by name. For any other ``table``, all columns are imported with inferred types.
    """
    inferred_types = csv_files.infer_column_types(spark, data_dir)
    target_table = _IMPORTABLE.get(table) or Table.of(
        table, {"row_id": "bigint"} | inferred_types
    )
    missing_columns = [
        name for name in target_table.columns if name not in ("row_id", *inferred_types)
    ]
    if missing_columns:
        raise ValueError(
            f"The files in {data_dir} lack the columns {', '.join(missing_columns)}."
        )
    source_table = Table.of(
        table, {name: target_table.types.get(name, "string") for name in inferred_types}
    )
    records = csv_files.read_csv_permissive(spark, data_dir, source_table)
    records_with_ids = records.withColumn("row_id", F.monotonically_increasing_id())
    return _store_records(
        records_with_ids, out_dir or scratch_dir(spark, "csv-import"), target_table
    )


def import_large_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = LABELLED_TRANSCRIPTS.name,
) -> DataFrame:
    """Import the single large CSV file at ``data_dir`` into a table, reading it in parallel.

    For ``labelled_transcripts`` and ``raw_metadata``, the header must list the declared columns.
    For any other ``table``, all columns are imported with inferred types. ``record_number`` holds
    each row's position in the file. Records with the wrong number of fields are quarantined in
    ``malformed_<table>``.
    """
    if table in _IMPORTABLE:
        records = large_csv.read_large_csv(spark, data_dir, _IMPORTABLE[table])
    else:
        records = large_csv.read_large_csv_inferred(spark, data_dir)
    target_table = Table.of(table, dict(records.drop("malformed").dtypes))
    out_dir = out_dir or scratch_dir(spark, "csv-import")
    return _write_valid_and_rejected(records, out_dir, target_table, "record_number")


def export_videos_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all videos and their transcripts to CSV, then read back and return the export."""
    export_dir = f"{out_dir or scratch_dir(spark, 'csv-export')}/videos.csv"
    csv_files.write_csv(read_table(spark, data_dir, VIDEOS), export_dir)
    return csv_files.read_csv(spark, export_dir, VIDEOS.schema)


def _write_landing_files(file_contents: DataFrame, out_dir: str) -> str:
    landing_dir = f"{out_dir}/landed"
    csv_files.land_files(file_contents, landing_dir)
    return landing_dir


def _store_records(records: DataFrame, out_dir: str, table: Table) -> DataFrame:
    """Parse the CSV once, write valid records to ``table`` and quarantine malformed ones."""
    return _write_valid_and_rejected(materialize(records), out_dir, table, "file_name")


def _write_valid_and_rejected(
    records: DataFrame, out_dir: str, table: Table, lineage_column: str
) -> DataFrame:
    is_valid = F.col("malformed").isNull()
    tables = {
        table: records.filter(is_valid),
        f"malformed_{table.name}": records.filter(~is_valid).select(
            lineage_column, "malformed"
        ),
    }
    return write_tables(records.sparkSession, out_dir, tables)[0]
