"""Tests for the CRF against brute-force enumeration and the classifier on held-out documents."""

import string
import zlib
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from talkmart.llm import quality, queries
from talkmart.llm.crf import ChainCrf
from talkmart.llm.quality import QualityModel
from tests.comparison import assert_rows
from tests.llm import corpus


def good(seed: int, lines: int = 3) -> str:
    return "\n".join(
        corpus.generate_text(seed * 100 + line, 30 + line) for line in range(lines)
    )


def bad(seed: int, lines: int = 3) -> str:
    """Generate deliberately corrupted text."""
    return good(seed, lines).replace(" ", "### ")


@pytest.fixture(scope="module")
def training(spark):
    docs_df = corpus.documents(
        spark, [(n, (good if n % 2 else bad)(n)) for n in range(80)]
    )
    labels = [
        *((n, n % 2) for n in range(80)),
        (0, 1),
        (2, None),
        (4, 7),
        (None, 1),
        (999, 0),
    ]
    return docs_df, corpus.frame(spark, "doc_id bigint, quality int", labels)


@pytest.fixture(scope="module")
def model(training) -> QualityModel:
    return QualityModel.fit(*training)


def enumerate_labellings(
    crf: ChainCrf, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all possible labellings of a sequence and their probabilities."""
    labels = np.array(list(product((0, 1), repeat=len(features))))
    scores = labels @ features @ crf.weights + crf.transitions[
        labels[:, :-1], labels[:, 1:]
    ].sum(1)
    return labels, np.exp(scores) / np.exp(scores).sum()


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(18, 3))
    offsets = np.array([0, 1, 1, 8, 10, 18])
    sequences = [
        enumerate_labellings(crf, features[a:b]) for a, b in pairwise(offsets) if b > a
    ]
    expected = np.concatenate([probs @ labels for labels, probs in sequences])
    assert crf.marginals(features, offsets) == pytest.approx(expected)


def test_crf_fit_recovers_true_parameters():
    rng = np.random.default_rng(1)
    true_crf = ChainCrf(np.array([1.5, -1.0]), np.array([[0.8, -0.8], [-0.8, 0.8]]))
    features = rng.normal(size=(8000, 2))
    offsets = np.arange(0, 8001, 4)
    sequences = [
        enumerate_labellings(true_crf, features[a:b]) for a, b in pairwise(offsets)
    ]
    labels = np.concatenate(
        [rng.choice(labels, p=probs) for labels, probs in sequences]
    )
    fitted_crf = ChainCrf.fit(features, labels, offsets, l2=1.0)
    assert fitted_crf.weights == pytest.approx(true_crf.weights, abs=0.12)
    assert fitted_crf.transitions == pytest.approx(true_crf.transitions, abs=0.12)


def test_per_class_recall_is_high_on_held_out_documents(spark, sample_dir):
    labels = dict(corpus.read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95


def test_mixed_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    text = f"{good(500, 6)}\n\n{bad(501, 2)}"
    scored_df = corpus.documents(spark, [(1, text)]).select(
        model.score(F.col("text")), model.label_lines(F.col("text"))
    )
    score, lines = scored_df.first()
    assert [(line, round(p_good)) for line, p_good in lines] == [
        *((line, 1) for line in range(6)),
        *((line, 0) for line in (7, 8)),
    ]
    lengths = [len(line) for line in text.split("\n") if line]
    assert score == pytest.approx(
        np.average([line.p_good for line in lines], weights=lengths)
    )


def reference_features(line: str, previous_lines: list[str]) -> list[float]:
    charsets = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
    ]
    counts = [
        sum(map(line.count, charset)) for charset in (*charsets, ".,;:'\"()-", "!?")
    ]
    counts.append(sum(not character.isascii() for character in line))
    words = line.encode().split()
    return [
        *np.sqrt(np.array([*counts, len(line) - sum(counts)]) / len(line)),
        np.log(len(line)),
        np.log(np.mean([len(word) for word in words])),
        np.mean([len(word) <= 3 for word in words]),
        sum(word == next_word for word, next_word in pairwise(words)) / len(words),
        len(set(words)) / len(words),
        words[-1][-1] in b".!?\"'",
        line in previous_lines,
    ]


def reference_score(model: QualityModel, text: str) -> float:
    """Compute the expected score from per-line features by summing over all labellings."""
    lines = [line for line in text.split("\n") if line.encode().split()]
    features = [reference_features(line, lines[:n]) for n, line in enumerate(lines)]
    padded = np.pad((features - model.means) / model.deviations, ((1, 1), (0, 0)))
    inputs = np.column_stack(
        (np.ones(len(lines)), padded[1:-1], padded[:-2], padded[2:])
    )
    labels, probs = enumerate_labellings(model.crf, inputs)
    return np.average(probs @ labels, weights=[len(line) for line in lines])


def test_scores_match_reference(spark, model):
    # Small random weights make every feature contribute without saturating the probabilities.
    weights = np.random.default_rng(2).normal(scale=0.02, size=len(model.crf.weights))
    random_model = replace(model, crf=ChainCrf(weights, model.crf.transitions))
    texts = [
        f"{good(7)}\n \n{bad(7, 2)}",
        "la la 42!\r\n\nla la 42!\r\n$",
        corpus.EDGE_CASE_ROWS[4][1],
    ]
    scores_df = corpus.documents(spark, enumerate(texts)).select(
        "doc_id", random_model.score(F.col("text"))
    )
    assert_rows(
        scores_df,
        [(n, reference_score(random_model, text)) for n, text in enumerate(texts)],
    )


def test_scoring_and_filtering_handle_edge_case_rows(spark, model):
    docs_df = corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    scores = docs_df.select("text", model.score(F.col("text"))).collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert [score for text, score in scores if not (text or "").strip()] == [0] * 4
    filtered_df = quality.filter_by_score(docs_df, model)
    corpus.assert_extra_columns_preserved(filtered_df)
    assert [row.doc_id for row in filtered_df.collect()].count(9006) == 3
    assert quality.filter_by_score(docs_df.limit(0), model).collect() == []


def test_model_fit_without_labels_rejects_only_empty_documents(spark, training):
    docs_df = corpus.documents(spark, [(1, bad(1)), (2, None)])
    model = QualityModel.fit(docs_df, training[1].limit(0))
    assert_rows(
        docs_df.select("doc_id", model.score(F.col("text"))), [(1, 1.0), (2, 0.0)]
    )


@pytest.mark.parametrize(
    ("max_docs", "max_lines", "taken"), [(10, 1000, 10), (1000, 20, 6)]
)
def test_training_sample_respects_size_limits(training, max_docs, max_lines, taken):
    features, sizes, _labels = quality._sample_training_data(
        *training, max_docs, max_lines
    )
    assert sizes.tolist() == [3] * taken
    assert len(features) == 3 * taken
