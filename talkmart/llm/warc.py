"""Archive pages as WARC records in seekable Zstandard bundles.

Tasks write the bundles directly to shared storage. A bundle groups its records into independent
frames and ends with a seek table. The archive's index maps each record id to a bundle, a frame
and an offset in that frame, so reading one record decompresses only one frame.

Each task attempt writes its own bundles, and only those of the attempt that Spark commits are
indexed. Orphaned files from a lost executor are never read.

A payload is the page's ``html`` in UTF-8, or empty if that is null. Payloads are deduplicated: each
is stored in the response record of the smallest ``page_id`` that has it (nulls last). Every other
row, including duplicate rows, gets a revisit record. Whitespace, control and non-ASCII characters
in URLs are percent-encoded, and an empty URL is read back as null.
"""

from collections.abc import Iterator
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from talkmart.functions.times import as_utc
from talkmart.llm import warc_records
from talkmart.llm.expressions import null_to_empty
from talkmart.llm.seekable_zstd import FrameReader, FrameWriter
from talkmart.llm.workers import create_file, open_file, ship_package
from talkmart.operators.relational.skew import lookup_join
from talkmart.schemas import Table
from talkmart.sources import files
from talkmart.sources.scratch import materialize, scratch_scope
from talkmart.sources.tables import read_table, write_table

# Uncompressed frame size limit. A larger record gets its own frame.
FRAME_BYTES = 256 << 10
# Compressed size at which a task rolls over to a new bundle.
BUNDLE_BYTES = 1 << 30

INDEX = Table(
    "index",
    ("record_id string", "page_id bigint", "bundle string", "frame int", "offset int"),
)

# Number of consecutive frames assigned to the same read task.
_FRAMES_PER_READ = 64
# These limit how many index entries and pages a task holds in memory as Python objects.
_MAX_BUNDLE_RECORDS = 200_000
_ROWS_PER_CHUNK = 256


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write one record per page to a new shared directory and return the archive's index.

    ``captured_at`` is the WARC-Date of all records. A naive datetime is treated as UTC.
    """
    spark = pages.sparkSession
    ship_package(spark)
    uri = files.create_folder(spark, path)
    schema = _arrow_schema(INDEX.schema)
    date = f"{as_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}"

    def write_bundle(rows: Iterator[dict]) -> pa.RecordBatch:
        name, entries = f"{uuid4().hex}.warc.zst", []
        with create_file(f"{uri}/{name}") as stream:
            writer = FrameWriter(stream, frame_bytes)
            for page in rows:
                location = writer.append(warc_records.format_record(page, date))
                record_id = warc_records.record_id(
                    page["page_id"], page["variant"], page["copy"]
                )
                entries.append((record_id, page["page_id"], name, *location))
                if stream.tell() >= bundle_bytes or len(entries) >= _MAX_BUNDLE_RECORDS:
                    break
            writer.finish()
        return pa.record_batch(list(zip(*entries, strict=True)), schema=schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        for first_row in rows:
            yield write_bundle(chain([first_row], rows))

    with scratch_scope(spark):
        return write_table(
            _deduplicate_payloads(pages).mapInArrow(write_partition, INDEX.schema),
            path,
            INDEX,
        )


def read_archive(
    spark: SparkSession, path: str, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records into a DataFrame with the schema ``warc_records.SCHEMA``.

    A revisit has a null ``payload`` but keeps the payload's size and digest, and ``refers_to`` is
    the page id of its response. If given, ``lookup_keys`` has a ``record_id`` or ``page_id``
    column, and only the frames of matching records are read. A corrupt bundle raises an error.
    """
    ship_package(spark)
    uri = files.to_uri(spark, path)
    schema = _arrow_schema(warc_records.SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, frames in groupby(_iter_rows(batches), itemgetter("bundle")):
            with open_file(f"{uri}/{bundle}") as file:
                reader = FrameReader(file)
                for frame in frames:
                    data = reader.frame(frame["frame"])
                    records = [
                        warc_records.parse_record(data, offset)
                        for offset in frame["offsets"]
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    index = read_table(spark, path, INDEX)
    if lookup_keys is not None:
        index = index.join(lookup_keys, lookup_keys.columns, "left_semi")
    # The index is tiny compared with the data it points to, so AQE must not size the partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.withColumn("stretch", F.floor(F.col("frame") / _FRAMES_PER_READ))
        .repartition(num_partitions, "bundle", "stretch")
        .groupBy("bundle", "stretch", "frame")
        .agg(F.collect_list("offset").alias("offsets"))
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(read_partition, warc_records.SCHEMA)
    )


def _deduplicate_payloads(pages: DataFrame) -> DataFrame:
    """Return each page with either its ``payload`` or a reference to the ``original`` page."""
    payload = null_to_empty(F.col("html")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).cast("bigint").alias("payload_bytes"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        # SHA-1 collisions can be crafted, so use SHA-256 as the deduplication key.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    ).withColumn("variant", F.xxhash64("url", "content"))
    sort_key = F.struct(
        F.col("page_id").isNull().alias("unnamed"), "page_id", "variant"
    )

    # Spark keeps one row per payload in each task before the shuffle, however many duplicates exist.
    payload_rank = F.row_number().over(Window.partitionBy("content").orderBy(sort_key))
    responses = hashed_pages.withColumn("copy", payload_rank).where("copy = 1")

    headers = materialize(hashed_pages.drop("payload"))
    originals = (
        headers.groupBy("content")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    copy_number = F.row_number().over(
        Window.partitionBy("page_id", "variant").orderBy("url")
    )
    revisits = (
        lookup_join(headers, originals, ["content"], spread_by=["page_id", "variant"])
        .withColumn("copy", copy_number)
        .where((F.col("copy") > 1) | (F.col("original") != sort_key))
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch[start : start + _ROWS_PER_CHUNK].to_pylist()


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
