"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.schemas import Table
from talkmart.sources.tables import literal_table

# Names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "copy",
        "edited",
        "matches",
        "words",
        "score",
        "fingerprint",
        "id",
        "hash",
    ),
    *("row", "origin", "rank", "weight", "count", "phrase", "a.b", "c`d"),
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most two partitions."""
    return literal_table(
        spark, Table("rows", tuple(schema.split(", "))), list(rows)
    ).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, with extra columns to test name collisions."""
    docs = frame(spark, "doc_id bigint, text string", rows)
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("the caller's"))
    )


def assert_extra_columns_preserved(docs: DataFrame) -> None:
    """Assert that the columns match :func:`documents` and the extra columns are unchanged."""
    assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert {
        value for row in docs.drop("doc_id", "text").collect() for value in row
    } == {"the caller's"}


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))


def block(texts: Iterable[str]) -> pa.Array:
    """Convert texts to the Arrow array format that workers receive."""
    return pa.array(list(texts), pa.large_string())


def generate_text(seed: int, num_words: int) -> str:
    """Generate a single line of synthetic sentences."""
    rng = random.Random(seed)
    syllables = "ta ko mi ren sul va dor ith pe lan os gre".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice([""] * 12 + [",", "."])
        for _ in range(num_words)
    ]
    return " ".join(words).capitalize().rstrip(",.") + "."


def alphanumeric_words(text: str | None) -> list[str]:
    """Tokenize into runs of letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
    )


def whitespace_separated_words(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


# Nulls, empty and very long texts, unusual characters, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = (
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n"),
    (9004, "One"),
    (9005, "ÉCOLE école \u212aİ 漢字 🙂🙂 a\x00b\x1fc\u00a0d\u2028e"),
    (9006, generate_text(1, 40)),
    (9006, generate_text(1, 40)),
    (9006, generate_text(2, 40)),
    (None, generate_text(3, 40)),
    (None, None),
    (-(2**62), "\n".join(generate_text(seed, 100) for seed in range(10, 1510))),
    (2**62, "x" * 100_000),
)
