"""Tests for paragraph sketches, using Python set differences as the reference."""

import re

import xxhash
from pyspark.sql import functions as F

from talkmart.llm import paragraph_sketches as sketches
from tests.comparison import assert_rows
from tests.llm import corpus


def make_paragraphs(start: int, end: int) -> str:
    return "\n".join(f"Paragraph {number}." for number in range(start, end))


def digests(text: str | None) -> set[int]:
    paragraphs = {line.strip(" \t\v\f") for line in re.split("[\r\n]", text or "")} - {
        ""
    }
    return {
        int.from_bytes(xxhash.xxh64_digest(para, 42), signed=True)
        for para in paragraphs
    }


def make_sketches_df(spark, pairs):
    pairs_df = corpus.frame(spark, "pair int, old string, new string", pairs)
    return pairs_df.withColumns(
        {name: sketches.sketch(F.col(name)) for name in ("old", "new")}
    )


def test_compare_recovers_differences_of_any_size(spark):
    texts = [
        *(
            (make_paragraphs(0, 50), make_paragraphs(shift, 50 + shift))
            for shift in range(60)
        ),
        (make_paragraphs(0, 20_000), make_paragraphs(15_000, 21_000)),
        *((text, corpus.generate_text(1, 40)) for _, text in corpus.EDGE_CASE_ROWS),
        (None, " \n"),
        ("a\r\n\r\n  b\na", "b\na"),
    ]
    pairs = [(pair_id, *pair) for pair_id, pair in enumerate(texts)]
    change = sketches.compare(F.col("old"), F.col("new")).alias("change")
    expected = []
    for pair_id, old, new in pairs:
        old, new = digests(old), digests(new)
        jaccard_similarity = len(old & new) / len(old | new) if old | new else 1.0
        expected.append(
            (pair_id, sorted(old - new), sorted(new - old), jaccard_similarity)
        )
    assert_rows(
        make_sketches_df(spark, pairs)
        .select("pair", change)
        .select("pair", "change.*"),
        expected,
    )


def test_compare_fingerprints_recovers_small_differences_at_any_text_length(spark):
    pairs = [
        (0, make_paragraphs(0, 5000), make_paragraphs(2, 5001)),
        (1, make_paragraphs(0, 5000), make_paragraphs(100, 5100)),
        (2, None, ""),
        # The two added paragraphs happen to collide in all three cells.
        (3, make_paragraphs(0, 5000), make_paragraphs(0, 5002)),
    ]
    old = F.col("old.fingerprint")
    new = F.col("new.fingerprint")
    diffs_df = make_sketches_df(spark, pairs).select(
        "pair", old, new, sketches.compare_fingerprints(old, new)
    )
    small_diff, large_diff, empty, collision = sorted(diffs_df.collect())
    assert small_diff[3].removed == sorted(digests(make_paragraphs(0, 2)))
    assert small_diff[3].added == sorted(digests(make_paragraphs(5000, 5001)))
    assert large_diff[3] is None and collision[3] is None
    assert small_diff[1] == large_diff[1] != large_diff[2]
    assert empty[1] == empty[2] == "0" * len(small_diff[1])


def test_empty_table(spark):
    assert make_sketches_df(spark, []).collect() == []
