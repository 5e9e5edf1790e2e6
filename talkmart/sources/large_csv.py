"""Parallel reader for a single large CSV file with multiline records.

A line feed ends a record only if an even number of quotes precedes it. The first pass counts the
quotes in each split, and the running sum shows whether a split starts inside a quoted field. The
second pass joins each split's lines into records. Only the few records that cross a boundary are
shuffled for reassembly.

Requires RFC 4180 quoting: a quote may only enclose a field or appear doubled within one.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.schemas import Table
from talkmart.sources.csv_files import (
    sanitize_column_names,
    infer_narrowest_types,
    cast_field,
)
from talkmart.sources.scratch import materialize
from talkmart.sources.tables import literal_table

_EARLIER_RECORDS = Table("earlier_records", ("split bigint", "earlier bigint"))
_PIECES = "split bigint, batch bigint, place bigint, is_whole boolean, text string"

# Matches a field and its trailing comma. from_csv is unsuitable because it ends a record at U+FFFF.
_FIELD = r'\G((?:"[^"]*+")++|[^",]*+),'


def read_large_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read one UTF-8 CSV file with LF or CRLF line endings, adding a ``record_number`` column.

    Numbering starts at 0 after the header and skips blank lines. The table's columns are selected
    by header name and cast as in ``read_csv_permissive``. As in that reader, ``malformed`` holds
    the raw text of a record whose field count differs from the header's, and is null for a valid
    record. Raises ``ValueError`` if the file ends inside a quoted field.
    """
    header, records = _read_header_and_records(spark, path)
    names = header or table.columns
    if missing_columns := [name for name in table.columns if name not in names]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}.")
    column_indices = {name: names.index(name) for name in table.columns}
    return _cast_columns(
        _select_fields(records, column_indices, len(names)), table.types
    )


def read_large_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a file like :func:`read_large_csv`, but infer the schema.

    Columns are named and typed as in ``infer_column_types``, with the original name stored under
    the ``header`` metadata key. An empty file has no data columns.
    """
    header, records = _read_header_and_records(spark, path)
    names = sanitize_column_names(header, taken=("record_number", "malformed"))
    df = _select_fields(
        records, {name: index for index, name in enumerate(names)}, len(names)
    )
    string_df = _cast_columns(df, dict.fromkeys(names, "string"))
    columns_with_metadata = (
        F.col(name).alias(name, metadata={"header": original_name})
        for name, original_name in zip(names, header, strict=True)
    )
    types = infer_narrowest_types(string_df, names) if names else {}
    return _cast_columns(df, types).select(
        "record_number", *columns_with_metadata, "malformed"
    )


def _read_header_and_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Return the header names and the data records from :func:`_assemble_records`.

    The header is empty only for an empty file.
    """
    lines = spark.read.text(path, lineSep="\n")
    if len(lines.inputFiles()) > 1:
        raise ValueError(f"{path} is more than one file.")
    lines = lines.selectExpr("_metadata.file_block_start AS split", "value AS line")
    with _fixed_split_size(spark):
        quote_count = F.octet_length("line") - F.octet_length(
            F.replace("line", F.lit('"'))
        )
        quotes_per_split = dict(
            lines.groupBy("split").agg(F.sum(quote_count)).collect()
        )
        if sum(quotes_per_split.values()) % 2:
            raise ValueError(
                f"{path} ends inside quotes: it is cut off, or has a stray quote."
            )
        joined = _joined_lines(lines, _compute_split_offsets(quotes_per_split))
        pieces = materialize(_split_fields(joined, F.col("is_whole")))

    record_offsets = _compute_split_offsets(
        dict(pieces.groupBy("split").max("place").collect())
    )
    numbered = pieces.join(
        literal_table(spark, _EARLIER_RECORDS, list(record_offsets.items())), "split"
    ).withColumn("record_number", F.col("earlier") + F.col("place") - 2)

    header = _assemble_records(numbered.filter("place <= 1 AND record_number < 0"))
    [names] = header.select(F.transform("fields", _unquote)).first() or [[]]
    if names is None:
        raise ValueError(f"The header of {path} has a quote in the wrong place.")
    return names, _assemble_records(numbered.filter("record_number >= 0"))


def _select_fields(
    records: DataFrame, column_indices: Mapping[str, int], field_count: int
) -> DataFrame:
    """Select fields by index as strings; records without ``field_count`` fields are malformed."""
    is_valid = F.array_size("fields").eqNullSafe(field_count)
    fields = {
        name: _unquote(F.col("fields")[index]) for name, index in column_indices.items()
    }
    return records.select(
        "record_number",
        *(F.when(is_valid, field).alias(name) for name, field in fields.items()),
        F.when(~is_valid, F.coalesce("text", F.array_join("fields", ","))).alias(
            "malformed"
        ),
    )


def _cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return rows.withColumns(
        {name: cast_field(F.col(name), dtype) for name, dtype in types.items()}
    )


@contextmanager
def _fixed_split_size(spark: SparkSession) -> Iterator[None]:
    """Pin the split size: its default depends on the core count, which can vary between passes."""
    conf_key = "spark.sql.files.minPartitionNum"
    is_set = spark.conf.get(conf_key, None) is not None
    if not is_set:
        spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if not is_set:
            spark.conf.unset(conf_key)


def _compute_split_offsets(counts: Mapping[int, int]) -> dict[int, int]:
    splits = sorted(counts)
    return dict(
        zip(splits, accumulate(map(counts.get, splits), initial=0), strict=False)
    )


def _joined_lines(lines: DataFrame, quotes_before: Mapping[int, int]) -> DataFrame:
    """Join lines into records, or into fragments where a record crosses a split or batch boundary.

    ``place`` is the running count of records started in the split, including the current one.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quote_counts = dict(quotes_before)
        record_counts = dict.fromkeys(quotes_before, 0)
        for batch_index, batch in enumerate(batches):
            for split in batch["split"].unique().to_pylist():
                split_lines = batch["line"].filter(pc.equal(batch["split"], split))
                cumulative_quotes = np.cumsum(
                    np.append(quote_counts[split], pc.count_substring(split_lines, '"'))
                )
                is_boundary = cumulative_quotes % 2 == 0
                offsets = np.union1d(np.flatnonzero(is_boundary), [0, len(split_lines)])
                texts = pc.binary_join(
                    pa.ListArray.from_arrays(offsets, split_lines), "\n"
                )
                is_start = is_boundary[offsets[:-1]]
                is_end = is_boundary[offsets[1:]]
                is_blank = is_start & np.asarray(
                    pc.is_in(texts, pa.array(["", "\r"], texts.type))
                )
                positions = record_counts[split] + np.cumsum(is_start & ~is_blank)
                quote_counts[split], record_counts[split] = (
                    cumulative_quotes[-1],
                    positions[-1],
                )
                constants = (
                    np.full(len(texts), value) for value in (split, batch_index)
                )
                columns = [*constants, positions, is_start & is_end, texts]
                names = ["split", "batch", "place", "is_whole", "text"]
                yield pa.record_batch(columns, names).filter(~is_blank)

    return lines.mapInArrow(join_lines, _PIECES)


def _split_fields(rows: DataFrame, is_complete: Column) -> DataFrame:
    """Replace a complete record's ``text`` with still-quoted ``fields`` if its quoting is valid."""
    text = F.col("text")
    without_cr = F.when(
        is_complete & text.endswith("\r"), F.left(text, F.length(text) - 1)
    )
    parsed_fields = F.when(
        is_complete, F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD))
    )
    is_fully_parsed = F.octet_length(F.array_join("fields", ",")) == F.octet_length(
        text
    )
    return (
        rows.withColumn("text", without_cr.otherwise(text))
        .withColumn("fields", parsed_fields)
        .withColumn("fields", F.when(is_fully_parsed, F.col("fields")))
        .withColumn("text", F.when(F.isnull("fields"), text))
    )


def _assemble_records(pieces: DataFrame) -> DataFrame:
    """Merge fragments into one row per ``record_number``, parsed by :func:`_split_fields`."""
    sorted_texts = F.sort_array(F.collect_list(F.struct("split", "batch", "text")))[
        "text"
    ]
    grouped_fragments = pieces.filter("NOT is_whole").groupBy("record_number")
    reassembled = _split_fields(
        grouped_fragments.agg(F.array_join(sorted_texts, "\n").alias("text")),
        F.lit(True),
    )
    return pieces.filter("is_whole").select(*reassembled.columns).union(reassembled)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
