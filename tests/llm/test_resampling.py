"""Tests for importance resampling against a brute-force Python reference implementation."""

import hashlib
import math
import random
import zlib
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from talkmart.llm import queries, quickselect, resampling
from talkmart.llm.resampling import ImportanceModel
from tests.comparison import assert_rows
from tests.llm import corpus

TARGET = [(1, corpus.generate_text(7, 300)), (2, None), (3, "Größe zählt")]
ROWS = [
    *((n, corpus.generate_text(n, 10 + n)) for n in range(40)),
    *[(77, corpus.generate_text(7, 60))] * 3,
    (78, " ".join("é" * size for size in range(20, 45))),
    *corpus.EDGE_CASE_ROWS,
]


def hash_ngrams(text):
    words = corpus.alphanumeric_words(text)
    ngrams = (words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_scores(rows, target, percent=5):
    source_counts, target_counts = (
        Counter(b for _, text in docs for b in hash_ngrams(text))
        for docs in (rows, target)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = [
        (target_counts[b] + 1) * source_total / ((source_counts[b] + 1) * target_total)
        for b in range(10_000)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    scored = []
    for doc_id, text in rows:
        features = hash_ngrams(text)
        log_weight = sum(log_ratios[bucket] for bucket in features)
        seed = f"42:{'' if doc_id is None else doc_id}"
        seed_hash = int(hashlib.sha256(seed.encode()).hexdigest()[:8], 16)
        score = log_weight + math.floor(
            -1000 * math.log(-math.log((seed_hash + 0.5) / 2**32))
        )
        num_words = len(corpus.alphanumeric_words(text))
        scored.append([doc_id, num_words, len(features), log_weight, score, None])
    eligible = [row for row in scored if row[1] >= 20]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[5] = rank
    return scored


@pytest.mark.parametrize("percent", [0, 5, 60, 100])
def test_sampling_matches_reference_on_edge_case_rows(spark, percent):
    docs_df = corpus.documents(spark, ROWS)
    model = ImportanceModel.fit(docs_df, corpus.documents(spark, TARGET))
    ranked_df = resampling.draw(docs_df, model, Fraction(percent, 100))
    assert_rows(ranked_df, reference_scores(ROWS, TARGET, percent))


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = corpus.read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = reference_scores(
        rows, corpus.read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    )
    reordered = [(doc_id, *rest, num_words) for doc_id, num_words, *rest in expected]
    assert_rows(queries.benchmark_like_sample(spark, sample_dir), reordered)


def test_score_ties_are_broken_by_smallest_doc_id(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_gumbel_noise", lambda seed: F.lit(0))
    docs_df = corpus.documents(spark, [(n, "same") for n in (None, 5, -3, 8, 0, 2)])
    ranked_df = resampling.draw(
        docs_df, ImportanceModel.fit(docs_df, docs_df), Fraction(1, 2), min_words=1
    )
    assert_rows(
        ranked_df.filter("rank > 0").select("doc_id", "rank"), [(-3, 1), (0, 2), (2, 3)]
    )


def test_resample_preserves_columns_and_duplicate_rows(spark, as_if_large):
    rows = [*ROWS[:40], *[(77, corpus.generate_text(7, 60))] * 10, (None, None)]
    docs_df = corpus.documents(spark, rows)
    target_df = corpus.documents(spark, TARGET)
    sampled_df = resampling.resample(docs_df, target_df, Fraction(80, 100))
    corpus.assert_extra_columns_preserved(sampled_df)
    expected_ids = {row[0] for row in reference_scores(rows, TARGET, 80) if row[-1]}
    assert 77 in expected_ids
    assert_rows(
        sampled_df.select("doc_id", "text"),
        [row for row in rows if row[0] in expected_ids],
    )


def test_empty_tables(spark):
    docs_df = corpus.documents(spark, ROWS[:40])
    empty_df = corpus.documents(spark, [])
    ranked_df = resampling.draw(docs_df, ImportanceModel.fit(docs_df, empty_df))
    assert_rows(ranked_df, reference_scores(ROWS[:40], []))
    assert resampling.resample(empty_df, docs_df).collect() == []


def test_quickselect_matches_full_sort(spark):
    rng = random.Random(0)
    keys = [
        (rng.choice([-(2**63), 0, 0, 2**63 - 1]), rng.randrange(60)) for _ in range(300)
    ]
    keys_df = corpus.frame(spark, "a bigint, b bigint", keys)
    sort_key = F.array("a", "b")
    for k in (1, 137, 300):
        assert (
            quickselect.kth_smallest(keys_df, sort_key, k, pivots=4)
            == sorted(keys)[k - 1]
        )
    for df, k in ((keys_df, 301), (keys_df.limit(0), 1)):
        with pytest.raises(ValueError, match="no key at place"):
            quickselect.kth_smallest(df, sort_key, k)
