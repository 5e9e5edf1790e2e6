"""Test WARC bundle round trips and compatibility with a standard Zstandard reader."""

import base64
import hashlib
import re
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from talkmart.defaults import AS_OF
from talkmart.llm import queries, warc
from tests.comparison import assert_rows
from tests.llm import corpus

LONG_TEXT = corpus.generate_text(0, 200_000)
# Payload that mimics a WARC record boundary.
FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def make_pages_df(spark, rows):
    pages = corpus.frame(spark, "page_id bigint, url string, html string", rows)
    return pages.selectExpr("*", "0 AS payload", "0 AS copy", "0 AS original")


def compute_digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture
def archive(spark, tmp_path) -> Path:
    """Write 100 distinct pages to one bundle with small frames and return the archive path."""
    rows = [
        (n, f"http://example.com/{n}", corpus.generate_text(n, 50)) for n in range(100)
    ]
    warc.write_archive(
        make_pages_df(spark, rows),
        str(tmp_path / "an archive"),
        AS_OF,
        frame_bytes=4000,
    )
    return tmp_path / "an archive"


def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, as_if_large, tmp_path
):
    rows = [
        (1, "http://example.com/é \r\nX: y", FAKE_WARC_HEADER),
        (3, None, None),
        (2, "", ""),
        (4, "u", LONG_TEXT),
        (4, "u", LONG_TEXT),
        (None, "u", "popular"),
        *((page_id, "u", "popular") for page_id in range(10, 50)),
    ]
    out_dir = str(tmp_path / "archive")
    index = warc.write_archive(
        make_pages_df(spark, rows), out_dir, AS_OF, 2000, bundle_bytes=500
    )
    assert index.select("record_id").distinct().count() == len(rows)

    def make_record(page_id, url, html, refers_to=None):
        kind, payload = (
            ("response", html.encode()) if refers_to is None else ("revisit", None)
        )
        return (
            kind,
            page_id,
            url,
            refers_to,
            len(html.encode()),
            compute_digest(html),
            payload,
        )

    expected = [
        make_record(1, "http://example.com/%C3%A9%20%0D%0AX:%20y", FAKE_WARC_HEADER),
        make_record(3, None, "", refers_to=2),
        make_record(2, None, ""),
        make_record(4, "u", LONG_TEXT),
        make_record(4, "u", LONG_TEXT, refers_to=4),
        make_record(10, "u", "popular"),
        *(
            make_record(page_id, "u", "popular", refers_to=10)
            for page_id in (None, *range(11, 50))
        ),
    ]
    assert_rows(warc.read_archive(spark, out_dir).drop("record_id"), expected)


def test_bundle_decompresses_to_valid_warc_with_standard_reader(archive):
    [bundle] = archive.glob("*.warc.zst")
    rest = decompressed = (
        zstandard.ZstdDecompressor().stream_reader(bundle.read_bytes()).read()
    )
    record_count = 0
    while rest:
        header, rest = rest.split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2026-01-01T00:00:00Z" in header
        )
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert (
            rest.startswith(b"HTTP/1.1 200")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        rest = rest[length + 4 :]
        record_count = record_count + 1
    assert record_count == 100

    frame_count, _, magic = struct.unpack("<IBI", bundle.read_bytes()[-9:])
    seek_table = list(
        struct.iter_unpack("<II", bundle.read_bytes()[-9 - 8 * frame_count : -9])
    )
    assert magic == 0x8F92EAB1 and frame_count > 10
    assert sum(decompressed_size for _, decompressed_size in seek_table) == len(
        decompressed
    )


def test_lookup_skips_unrelated_frames_and_full_scan_detects_corruption(spark, archive):
    [bundle] = archive.glob("*.warc.zst")
    # Corrupt the first frame and simulate an orphaned bundle left by a failed task.
    bundle.write_bytes(
        bundle.read_bytes()[:100] + bytes(20) + bundle.read_bytes()[120:]
    )
    (archive / "abandoned.warc.zst").write_bytes(b"half a frame")
    ids_df = (
        spark.read.parquet(f"{archive}/index.parquet")
        .filter("frame = 5")
        .select("record_id")
    )

    records = warc.read_archive(spark, str(archive), ids_df).collect()
    assert len(records) == ids_df.count() > 0
    assert all(
        row.payload.decode() == corpus.generate_text(row.page_id, 50) for row in records
    )
    with pytest.raises(PythonException, match="ZstdError"):
        warc.read_archive(spark, str(archive)).collect()


def test_empty_table_round_trips(spark, tmp_path):
    warc.write_archive(make_pages_df(spark, []), str(tmp_path / "archive"), AS_OF)
    assert warc.read_archive(spark, str(tmp_path / "archive")).collect() == []


def test_archived_pages_matches_reference_on_sample_pages(spark, sample_dir):
    pages = sorted(corpus.read_stored_rows(sample_dir, "pages", "page_id", "html"))
    first_id_by_html, expected = {}, []
    for page_id, html in pages:
        first_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(html.encode()), compute_digest(html), *type_and_ref)
        )
    assert_rows(queries.archived_pages(spark, sample_dir).drop("record_id"), expected)
