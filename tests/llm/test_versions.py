"""Test line diffs between text versions against a set-based Python reference."""

import re

import pytest

from talkmart.llm import queries, versions
from tests.comparison import assert_rows
from tests.llm import corpus


def reference_diffs(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    lines = [
        {line.strip() for line in re.split("[\r\n]", t or "")} - {""}
        for _, t in sorted_rows
    ]
    for (doc_id, _), a, b in zip(
        sorted_rows, lines, [*lines[1:], *lines[:1]], strict=True
    ):
        yield doc_id, len(a & b) / len(a | b) if a | b else 1.0, len(a - b), len(b - a)


def test_changes_to_next_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = corpus.read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(queries.changes_to_next(spark, sample_dir), reference_diffs(rows))


@pytest.mark.parametrize(
    "rows", [(), [(5, "alone\nhere")], corpus.EDGE_CASE_ROWS], ids=len
)
def test_compare_versions_handles_edge_cases(spark, rows):
    pairs = versions.with_next_text(corpus.documents(spark, rows))
    diffs = versions.compare_versions(pairs, ["next_text"]).select(
        "doc_id", "next_text.*"
    )
    diff_stats = diffs.selectExpr("doc_id", "likeness", "size(removed)", "size(added)")
    assert_rows(diff_stats, reference_diffs(rows))
