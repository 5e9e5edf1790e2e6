"""Fuzz the parsers against Python's standard library using seeded random input.

The malformed JSON, timestamps and CSV records are synthetic.
"""

import csv
import io
import json
import random
from datetime import datetime

from talkmart.functions.times import parse_strict_time
from talkmart.operators.ingest import responses
from talkmart.schemas import RESPONSES, Table
from talkmart.sources.csv_files import read_csv_permissive
from tests.builders import body, december, frame, vid
from tests.comparison import assert_rows


def mutate_text(text: str, alphabet: str, count: int) -> list[str]:
    """Return distinct variants of ``text`` with up to three characters deleted, added or replaced."""
    rng, variants = random.Random(0), set()
    while len(variants) < count:
        variant = text
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(variant) + 1)
            inserted = rng.choice(alphabet) * rng.randint(0, 1)
            variant = variant[:pos] + inserted + variant[pos + rng.randint(0, 1) :]
        variants.add(variant)
    return sorted(variants)


def reference_outcome(text: str) -> str:
    try:
        document = json.loads(text)
    except ValueError:
        return responses.UNREADABLE
    items = document.get("items") if isinstance(document, dict) else None
    return responses.SUCCESS if isinstance(items, list) and items else responses.EMPTY


def test_success_outcome_requires_valid_json_with_items(spark):
    values = [
        "null",
        "1",
        '"x"',
        "[]",
        "[1]",
        "[null]",
        "[[]]",
        "{}",
        "[{}]",
        "[{}, 2]",
    ]
    templates = [
        "@",
        '{"items": @}',
        '{"items": [{"snippet": @}]}',
        '{"items": [{"snippet": {"tags": @}, "statistics": @}]}',
        '{"items": [{}, @]}',
        '{"items": [{}], "more": 1, "more": @}',
    ]
    texts = [template.replace("@", value) for template in templates for value in values]
    texts += mutate_text(body(), '{}[]",:\\ \n0a', 5000)

    rows = [(n, vid("any"), december(1), 200, text) for n, text in enumerate(texts)]
    parsed = responses.parse_responses(frame(spark, RESPONSES, rows))
    assert_rows(
        parsed.select("body", "outcome"),
        [(text, reference_outcome(text)) for text in texts],
    )


def test_parse_strict_time_accepts_only_values_that_round_trip(spark):
    def parse_with_stdlib(text: str) -> datetime | None:
        try:
            timestamp = datetime.fromisoformat(text).replace(tzinfo=None)
        except ValueError:
            return None
        return (
            timestamp if f"{timestamp.isoformat(timespec='seconds')}Z" == text else None
        )

    texts = mutate_text("2024-02-29T23:50:50Z", "01234569-:TZ. \n٣", 5000)
    df = frame(spark, "text string", [(text,) for text in texts])
    assert_rows(
        df.select("text", parse_strict_time("text")),
        [(t, parse_with_stdlib(t)) for t in texts],
    )


def test_correctly_quoted_csv_fields_round_trip(spark, tmp_path):
    rng = random.Random(0)
    fragments = ['"', ",", "\\", "\n", "\r\n", " ", "\t", "#", "'", "x", "é"]

    def generate_field() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 4)))

    records = [
        [generate_field() for _ in range(rng.choice([2, 3, 3, 3, 4]))]
        for _ in range(5000)
    ]
    content = io.StringIO(newline="")
    for record in [["a", "b", "c"], *records]:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = rng.choice(["\n", "\r\n"])
        csv.writer(content, quoting=quoting, lineterminator=line_end).writerow(record)
    (tmp_path / "random.csv").write_bytes(content.getvalue().encode())

    table = Table("records", ("a string", "b string", "c string"))
    actual = read_csv_permissive(spark, str(tmp_path), table).collect()
    assert [None if row.malformed else [row.a, row.b, row.c] for row in actual] == [
        [text or None for text in record] if len(record) == 3 else None
        for record in records
    ]
