"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import hashlib
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import Row

from talkmart.llm import benchmark_windows, decontamination, queries
from tests.comparison import assert_rows
from tests.llm import corpus

LONG_ITEM = corpus.generate_text(50, 30)
ITEMS = [
    (10, LONG_ITEM),
    (9, LONG_ITEM),
    (2, "Größe, zählt!"),
    (2, "one"),
    (None, "an item without id"),
    (3, None),
    (4, "?!"),
    (5, "la " * 12),
]
ROWS = [
    (1, f"🙂 Before. {LONG_ITEM.upper().replace(' ', ' - ')} After."),
    (2, " ".join(LONG_ITEM.split()[:9])),
    (3, " ".join(LONG_ITEM.split()[9:18])),
    (4, "größe zählt, GRÖßE ZÄHLT, one größe zählt"),
    (5, "This is an item without ID."),
    (6, "la " * 25),
    *corpus.EDGE_CASE_ROWS,
]


def make_benchmark_df(spark, items):
    return corpus.frame(spark, "item_id bigint, text string", items)


def reference_contamination(rows, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = corpus.alphanumeric_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_window[tuple(words[start : start + 10])].add(item_id)
    window_sizes = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words = corpus.alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in window_sizes:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_window.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(map(str, matched_ids))


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 300])
def test_matches_reference_regardless_of_index_size_limit(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr(benchmark_windows, "HASHES_PER_SCAN", 15)
    result = decontamination.find_contamination(
        corpus.documents(spark, ROWS),
        make_benchmark_df(spark, ITEMS),
        index_bytes=index_bytes,
    )
    assert_rows(result.drop("spans"), reference_contamination(ROWS, ITEMS))


def test_large_benchmark_uses_single_scan_without_materializing_text(
    spark, monkeypatch
):
    items = [
        (n, " ".join(f"{n:012d}w{position:09d}" for position in range(50)))
        for n in range(8000)
    ]
    assert sum(len(text) for _, text in items) > 2 * decontamination.INDEX_BYTES
    rows = [*ROWS[:8], (70, f"It says {items[7000][1][:400]} and {items[9][1]}")]
    materialize_spy = Mock(wraps=benchmark_windows.materialize)
    monkeypatch.setattr(benchmark_windows, "materialize", materialize_spy)
    docs = corpus.documents(spark, rows)
    benchmark = make_benchmark_df(spark, items)
    result = decontamination.find_contamination(docs, benchmark)
    assert_rows(result.drop("spans"), reference_contamination(rows, items))
    materialized_columns = [
        name for call in materialize_spy.call_args_list for name in call.args[0].columns
    ]
    assert (materialized_columns.count("hits"), materialized_columns.count("text")) == (
        1,
        0,
    )


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = corpus.read_stored_rows(sample_dir, "documents", "doc_id", "text")
    items = corpus.read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, ids in reference_contamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.benchmark_contamination(spark, sample_dir).drop("spans"), expected
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(benchmark_windows, "_HASH_MULTIPLIER", np.uint64(0))
    items = [Row(item_id="1", text="a b c"), Row(item_id="2", text="c b a")]
    index = decontamination._WindowIndex.of(items, window_words=3)
    matched_ids = index.scan(corpus.block(["a c b", "x c b a"])).field("item_ids")
    assert matched_ids.to_pylist() == [[], ["2"]]


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 0])
def test_removes_contaminated_documents_or_spans(spark, index_bytes):
    docs = corpus.documents(spark, ROWS[:8])
    benchmark = make_benchmark_df(spark, ITEMS)
    filtered_docs = decontamination.decontaminate(
        docs, benchmark, index_bytes=index_bytes
    )
    corpus.assert_extra_columns_preserved(filtered_docs)
    assert_rows(filtered_docs.select("doc_id", "text"), [*ROWS[1:3], *ROWS[6:8]])

    redacted_docs = decontamination.decontaminate(
        docs, benchmark, remove="spans", index_bytes=index_bytes
    )
    corpus.assert_extra_columns_preserved(redacted_docs)
    expected_redacted = [
        (1, "🙂 Before. . After."),
        (4, ", GRÖßE ZÄHLT,  "),
        (5, "This is ."),
        (6, " "),
    ]
    assert_rows(
        redacted_docs.select("doc_id", "text"),
        [*expected_redacted, *ROWS[1:3], *ROWS[6:8]],
    )


def test_empty_tables(spark):
    docs = corpus.documents(spark, ROWS[:2])
    benchmark = make_benchmark_df(spark, ITEMS)
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == 2
    assert decontamination.find_contamination(docs.limit(0), benchmark).collect() == []
    assert (
        decontamination.decontaminate(docs.limit(0), benchmark, index_bytes=0).collect()
        == []
    )
