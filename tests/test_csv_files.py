"""Test CSV import against Python's csv module and verify lossless export round trips."""

import csv
import io
import re
from itertools import product
from pathlib import Path

import pytest

from talkmart.plans import exchange, exploration
from talkmart.schemas import (
    LABELLED_TRANSCRIPTS,
    METADATA_FILES,
    METADATA_RECORDS,
    VIDEOS,
)
from talkmart.sources import csv_files
from talkmart.sources.tables import read_table, table_path
from tests import awkward_data
from tests.builders import frame, write_folder
from tests.comparison import assert_rows, collect_sorted

_TYPE_PARSERS = {
    "bigint": (int, r"-?\d+"),
    "double": (float, r"-?[\d.e]+"),
    "string": (str, r"(?s).*"),
}


def typed(text: str, data_type: str):
    convert, pattern = _TYPE_PARSERS[data_type]
    is_valid = text not in csv_files.NULL_VALUES and re.fullmatch(pattern, text)
    return convert(text) if is_valid else None


def parse_csv_records(content: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(content, newline="")) if record]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_import_matches_stdlib_csv_parser(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    valid, malformed = [], []
    for name, content in read_table(spark, data_dir, METADATA_FILES).collect():
        for record in parse_csv_records(content)[1:]:
            if len(record) == len(METADATA_RECORDS.fields):
                valid.append(
                    (name, *map(typed, record, METADATA_RECORDS.types.values()))
                )
            else:
                malformed.append((name,))

    out_dir = str(tmp_path / "with space")
    assert_rows(exchange.read_metadata_csv(spark, data_dir, out_dir), valid)
    quarantine = spark.read.parquet(table_path(out_dir, "malformed_metadata_records"))
    assert_rows(quarantine.select("file_name"), malformed)


def test_import_handles_arbitrary_file_names(spark, tmp_path):
    names = ["講" * 80 + ".csv", "../up.csv", "_hidden.csv.gz", ""]
    content = f"{awkward_data.CSV_HEADER}\nT,NA,1,2,3,4,,PT1M,5\n"
    data_dir = write_folder(
        tmp_path, {METADATA_FILES: [(name, content) for name in names]}
    )
    assert_rows(
        exchange.read_metadata_csv(spark, data_dir).select("file_name"), zip(names)
    )


def test_schema_is_inferred_across_all_files(spark, tmp_path):
    header = "id,Score %,word,huge,file_name\r\n"
    contents = [
        ("a.csv", f'{header}+7,1,1,1,x\r\n7,NA,2,2,"X "\r\ncut,off\r\n'),
        ("b.csv", f"{header}-2,1e0,two,{2**63},\r\n"),
        ("c.csv", header),
    ]
    data_dir = write_folder(tmp_path, {METADATA_FILES: contents})
    expected = [
        (1, "id", "bigint", 3, 0, 2, 12.0),
        (2, "Score %", "double", 2, 1, 1, 2.0),
        (3, "word", "string", 3, 0, 3, None),
        (4, "huge", "double", 3, 0, 3, 2.0**63),
        (5, "file_name", "string", 2, 1, 2, None),
    ]
    assert_rows(
        exchange.import_csv_inferred(spark, data_dir, f"{tmp_path}/out"), expected
    )
    assert (
        spark.read.parquet(table_path(f"{tmp_path}/out", "malformed_imported")).count()
        == 1
    )


def test_import_handles_arbitrary_column_names(spark, tmp_path):
    names = [
        "null",
        "from",
        "2024",
        "a.b",
        "a b",
        "größe",
        "current_date",
        "position",
        "text",
    ]
    content = f"{','.join(names)}\n{','.join('123456789')}\n"
    data_dir = write_folder(
        tmp_path, {METADATA_FILES: [("a.csv", content), ("empty.csv", "")]}
    )
    profile = exchange.import_csv_inferred(spark, data_dir).select(
        "total", "column_name"
    )
    assert_rows(profile, enumerate(names, start=1))


def test_inferred_column_profile_on_sample_and_empty_input(
    spark, sample_dir, empty_dir
):
    file_rows = read_table(spark, sample_dir, METADATA_FILES).collect()
    contents = [parse_csv_records(row.content) for row in file_rows]
    header = contents[0][0]
    valid = [
        record
        for records in contents
        for record in records[1:]
        if len(record) == len(header)
    ]
    expected = []
    for position, (name, *texts) in enumerate(
        zip(header, *valid, strict=True), start=1
    ):
        texts = [text for text in texts if text not in csv_files.NULL_VALUES]
        data_type = next(
            dtype
            for dtype in _TYPE_PARSERS
            if None not in [typed(t, dtype) for t in texts]
        )
        values = [typed(text, data_type) for text in texts]
        total = None if data_type == "string" else sum(values)
        counts = (len(values), len(valid) - len(values), len(set(values)))
        expected.append((position, name, data_type, *counts, total))
    assert_rows(exchange.import_csv_inferred(spark, sample_dir), expected)
    assert exchange.import_csv_inferred(spark, empty_dir).isEmpty()


def test_import_from_csv_directory(spark, tmp_path):
    (tmp_path / "a+b c.csv").write_text(
        f"{awkward_data.CSV_HEADER}\nT,NA,1,2,3,4,,PT1M,5\n"
    )
    imported = exchange.read_metadata_csv(spark, "unused", csv_dir=str(tmp_path))
    assert_rows(imported, [("a+b c.csv", "T", None, 1, 2.0, 3.0, 4.0, None, "PT1M", 5)])


@pytest.fixture
def ratings_csv(tmp_path):
    lines = [
        "label,Rated by,score,transcript",
        '1,Ann,1,"so\ngood"',
        "NA,7,2.5,42",
        "0,cut off",
    ]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "rated.csv").write_bytes("\r\n".join(lines).encode())
    return str(tmp_path / "csv")


def test_declared_schema_resolves_columns_by_name(spark, ratings_csv, tmp_path):
    exchange.import_csv(spark, ratings_csv, str(tmp_path), LABELLED_TRANSCRIPTS.name)
    imported = read_table(spark, str(tmp_path), LABELLED_TRANSCRIPTS)
    assert_rows(imported, [(0, "so\ngood", 1), (1, "42", None)])
    with pytest.raises(ValueError, match="lack the columns title, tags"):
        exchange.import_csv(spark, ratings_csv, table="raw_metadata")


def test_schema_inference_ignores_missing_values(spark, ratings_csv):
    imported = exchange.import_csv(spark, ratings_csv, table="ratings")
    expected = (
        "row_id:bigint,label:bigint,Rated_by:string,score:double,transcript:string"
    )
    assert imported.schema.simpleString() == f"struct<{expected}>"
    assert_rows(imported, [(0, 1, "Ann", 1.0, "so\ngood"), (1, None, "7", 2.5, "42")])


def test_special_character_combinations_round_trip(spark, tmp_path):
    characters = ['"', ",", "\\", "\n", "\r", " ", "#", "a", "\0", "\ufeff"]
    texts = [
        "".join(chars) for n in (1, 2, 3, 4) for chars in product(characters, repeat=n)
    ]
    df = frame(spark, "first string, last string", [(text, text) for text in texts])
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert_rows(
        csv_files.read_csv(spark, str(tmp_path / "out"), df.schema), collect_sorted(df)
    )


def test_export_is_readable_by_stdlib_csv_parser(spark, awkward_dir, tmp_path):
    exchange.export_videos_csv(spark, awkward_dir, str(tmp_path))
    titles = {}
    for file in Path(tmp_path, "videos.csv").glob("part-*"):
        header, *records = parse_csv_records(file.read_bytes().decode())
        assert header == VIDEOS.columns
        titles |= {record[0]: record[1] for record in records}
    assert titles == {
        video_id: title or "" for video_id, title, *_ in awkward_data.VIDEOS
    }


def test_clean_and_featurize_writes_csv_and_duplicate_report(
    spark, awkward_dir, tmp_path
):
    cleaned = exploration.clean_and_featurize(spark, awkward_dir, str(tmp_path))
    written = csv_files.read_csv(
        spark, f"{tmp_path}/cleaned_metadata.csv", cleaned.schema
    )
    assert_rows(written, collect_sorted(cleaned))
    report = spark.read.parquet(table_path(str(tmp_path), "cleaning_report"))
    assert_rows(report, [(24, cleaned.count())])


def test_import_preserves_original_header_names(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "odd.csv").write_bytes(b"id,ID,,x y\r\n1,a,2.5,\r\n")
    report = exchange.import_csv_inferred(
        spark, "unused", str(tmp_path), str(tmp_path / "csv")
    )
    expected = [(1, "id", 1), (2, "ID", 1), (3, "", 1), (4, "x y", 0)]
    assert_rows(report.select("position", "column_name", "non_nulls"), expected)
    written = spark.read.parquet(table_path(str(tmp_path), "imported"))
    assert [field.metadata["header"] for field in written.schema] == [
        "id",
        "ID",
        "",
        "x y",
    ]
