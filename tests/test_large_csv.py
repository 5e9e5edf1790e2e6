"""Test reading a single CSV file in many input splits against Python's ``csv`` reader."""

import csv
import io
import random

import pytest

from talkmart.plans import exchange
from talkmart.schemas import LABELLED_TRANSCRIPTS
from talkmart.sources import large_csv
from talkmart.sources.csv_files import NULL_VALUES
from talkmart.sources.tables import table_path
from tests.comparison import assert_rows
from tests.settings import temporary_settings


@pytest.mark.parametrize(("line_end", "split_bytes"), [("\n", 211), ("\r\n", 1009)])
def test_matches_csv_reader_regardless_of_split_boundaries(
    spark, tmp_path, monkeypatch, line_end, split_bytes
):
    rng = random.Random(split_bytes)
    fragments = [
        *'"",\n\n\r \\#\0é🙂\ufeff\uffff\u2028',
        "NA",
        '\n7,"like a record",1\n',
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(600)]
    texts[300:302] = ["a line\n" * 600, "x" * 3000]
    content = io.StringIO()
    content.write(f"\ufefflabel,note,transcript,row_id{line_end}")
    for n, text in enumerate(texts):
        quoting = csv.QUOTE_ALL if n % 5 == 0 or "\r" in text else csv.QUOTE_MINIMAL
        writer = csv.writer(content, lineterminator=line_end, quoting=quoting)
        writer.writerow([n % 2 or None, texts[-n], text, 3 * n])
        content.write(line_end * (n % 50 == 0))
    csv_text = content.getvalue().removesuffix(line_end)
    (tmp_path / "one.csv").write_bytes(csv_text.encode())

    _, *records = filter(None, csv.reader(io.StringIO(csv_text, newline="")))
    expected = [
        (
            n,
            int(row_id),
            None if text in NULL_VALUES else text,
            int(label) if label else None,
        )
        for n, (label, _, text, row_id) in enumerate(records)
    ]
    splits = []
    original_join = large_csv._joined_lines
    monkeypatch.setattr(
        large_csv,
        "_joined_lines",
        lambda lines, counts: splits.extend(counts.values())
        or original_join(lines, counts),
    )
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with temporary_settings(spark, small_split_settings):
        records = large_csv.read_large_csv(
            spark, str(tmp_path / "one.csv"), LABELLED_TRANSCRIPTS
        )
    assert_rows(records, [(*row, None) for row in expected])
    assert len(expected) == len(texts)
    assert len(splits) > 20 and {quote_count % 2 for quote_count in splits} == {0, 1}


def test_malformed_records_are_quarantined_with_record_numbers(spark, tmp_path):
    # Synthetic records with too few fields, too many fields and misplaced quotes.
    lines = [
        "row_id,transcript,label",
        "1,a",
        "2,b,x",
        '3,"c\nd",0,0',
        '4,e,1,"f"g',
        '5,h"i",1',
    ]
    (tmp_path / "one.csv").write_text("\n".join(lines))
    imported = exchange.import_large_csv(
        spark, str(tmp_path / "one.csv"), str(tmp_path)
    )
    assert_rows(imported, [(1, 2, "b", None)])
    malformed = spark.read.parquet(
        table_path(str(tmp_path), "malformed_labelled_transcripts")
    )
    assert_rows(malformed, [(n, lines[n + 1]) for n in (0, 2, 3, 4)])


def test_undeclared_schema_is_inferred_from_all_splits(spark, tmp_path):
    header = ["id", "ID", "", "record_number", "text", "fields"]
    rows = [(n, n, "NA", n, f'line {n}\n"quoted"', n) for n in range(200)]
    with open(tmp_path / "one.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [header, *rows, ("short",), (200, 0.5, 7, "x", "", 1)]
        )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        exchange.import_large_csv(
            spark, str(tmp_path / "one.csv"), str(tmp_path), "notes"
        )

    stored = spark.read.parquet(table_path(str(tmp_path), "notes"))
    assert [field.metadata["header"] for field in stored.schema[1:]] == header
    types = ["bigint", "bigint", "double", "bigint", "string", "string", "bigint"]
    assert [dtype for _, dtype in stored.dtypes] == types
    expected = [(n, n, float(n), None, str(n), text, n) for n, *_, text, _ in rows]
    assert_rows(stored, [*expected, (201, 200, 0.5, 7, "x", None, 1)])
    assert_rows(
        spark.read.parquet(table_path(str(tmp_path), "malformed_notes")),
        [(200, "short")],
    )


@pytest.mark.parametrize("table", [LABELLED_TRANSCRIPTS.name, "notes"])
@pytest.mark.parametrize("content", ["", "row_id,transcript,label\n"])
def test_empty_or_header_only_file_returns_no_rows(spark, tmp_path, content, table):
    (tmp_path / "one.csv").write_text(content)
    assert exchange.import_large_csv(
        spark, str(tmp_path / "one.csv"), table=table
    ).isEmpty()


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('row_id,transcript,label\n1,"cut\noff', "ends inside quotes"),
        ("row_id\n1", "lacks"),
    ],
)
def test_rejects_file_with_unclosed_quote_or_missing_columns(
    spark, tmp_path, content, complaint
):
    (tmp_path / "one.csv").write_text(content)
    with pytest.raises(ValueError, match=complaint):
        exchange.import_large_csv(spark, str(tmp_path / "one.csv"))
