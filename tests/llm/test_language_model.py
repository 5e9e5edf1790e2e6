"""Tests for the sharded trie language model against a dictionary-based Kneser-Ney reference."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from talkmart.llm import (
    elias_fano,
    language_model,
    ngram_arrays,
    ngram_trie,
    parcels,
    queries,
    varints,
)
from talkmart.llm.language_model import LanguageModel
from tests.comparison import assert_rows
from tests.llm import corpus

# Words never contain spaces, so these special tokens cannot collide with them.
START, END, RARE = " start", " end", " rare"


class ReferenceModel:
    """Reference implementation without shards or tries. ``rounded`` enables quantization."""

    def __init__(self, texts, min_count: int = 2, rounded: bool = True) -> None:
        self.counts = Counter(token for text in texts for token in self.tokens(text))
        self.total = self.counts.total() + len(self.counts) + 1
        self.least_count = min_count
        self.rounded = rounded
        self.masses = Counter({RARE: 1})
        for token in {*self.counts, END}:
            self.masses[self.class_of(token)] += self.counts[token] + 1
        self.followers = defaultdict(Counter)
        trigrams = Counter(trigram for text in texts for trigram in self.trigrams(text))
        for (first, second, third), count in trigrams.items():
            self.followers[first, second][third] = count
            self.followers[second,][third] += 1
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }

    def tokens(self, text: str | None) -> list[str]:
        return [*corpus.whitespace_separated_words(text), END]

    def class_of(self, token: str) -> str:
        in_vocabulary = self.counts[token] >= self.least_count
        return token if in_vocabulary or token == END else RARE

    def trigrams(self, text: str | None):
        classes = [START, START, *map(self.class_of, self.tokens(text))]
        return zip(classes, classes[1:], classes[2:], strict=False)

    def log(self, probability: float) -> float:
        log_prob = math.log10(probability)
        return round(16 * log_prob) / 16 if self.rounded else log_prob

    def predict(self, context: tuple, token: str) -> float:
        if not context:
            return self.log(self.masses[token] / self.total)
        lower_order_log_prob = self.predict(context[1:], token)
        if context not in self.totals:
            return lower_order_log_prob
        counts = self.followers[context]
        total = self.totals[context]
        backoff = 0.75 * len(counts) / total
        if token not in counts:
            return self.log(backoff) + lower_order_log_prob
        return self.log(
            (counts[token] - 0.75) / total + backoff * 10**lower_order_log_prob
        )

    def row(self, text: str | None) -> tuple[int, int, float, float]:
        counts = [self.counts[token] for token in self.tokens(text)]
        rare = [token for token in self.tokens(text) if self.class_of(token) == RARE]
        score = sum(self.predict((a, b), c) for a, b, c in self.trigrams(text))
        score += sum(
            math.log10((self.counts[token] + 1) / self.masses[RARE]) for token in rare
        )
        unigram_score = sum(math.log10((count + 1) / self.total) for count in counts)
        return len(counts), sum(map(bool, counts)), unigram_score, float(score)


def zipf_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(1, 200)]
    weights = [rank**-1.5 for rank in range(1, 200)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(60))) for _ in range(count)
    ]


@pytest.mark.parametrize("largest", [0, 5, 1000, 2**45])
@pytest.mark.parametrize("size", [0, 1, 8, 500])
def test_elias_fano_supports_random_access_and_successor_search(size, largest):
    rng = np.random.default_rng(size)
    values = np.sort((largest * rng.random(size) ** 6).astype(np.int64))
    encoded = elias_fano.encode(values)
    sequence = elias_fano.EliasFano(np.frombuffer(encoded, np.uint8))
    assert sequence[np.arange(size)].tolist() == values.tolist()
    targets = np.concatenate(
        (values, values + 1, rng.integers(0, 2 * largest + 2, 100))
    )
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )
    assert len(encoded) <= 32 + size * (3 + math.log2(largest / max(size, 1) + 1)) / 8


def test_pack_and_unpack_round_trip_int64_values():
    columns = [[], [0, 0], [1, 255, 256], [-1, 2**63 - 1, -(2**63)]]
    packed = parcels.pack(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in parcels.unpack(packed)] == columns


def test_varint_lists_round_trip_including_slices():
    values = np.array([0, 127, 128, 16383, 16384, 2**63 - 1, 5])
    encoded = varints.encode(values, np.array([0, 0, 2, 6, 7]))
    assert [len(payload) for payload in encoded.to_pylist()] == [0, 2, 2 + 2 + 3 + 9, 1]
    assert [part.tolist() for part in varints.decode(encoded)] == [
        values.tolist(),
        [0, 0, 2, 6, 7],
    ]
    assert [part.tolist() for part in varints.decode(encoded[2:3])] == [
        values[2:6].tolist(),
        [0, 4],
    ]
    assert [part.tolist() for part in varints.decode(encoded[:1])] == [[], [0, 0]]


@pytest.mark.parametrize(
    "shards", [1, 512, 513, 40_000, 512**2, 512**2 + 1, 512**3, 10**9]
)
def test_shuffle_stages_do_not_exceed_max_fan_out(shards):
    spans = parcels.spans(shards)
    assert spans[-1] == 1
    assert all(
        math.ceil(parent / child) <= 512 for parent, child in pairwise([shards, *spans])
    )
    assert all(parent % child == 0 for parent, child in pairwise(spans))


def test_cost_aggregation_flushes_partial_sums_when_buffer_is_full(monkeypatch):
    monkeypatch.setattr(language_model, "_BATCH_NGRAMS", 2)
    monkeypatch.setattr(language_model, "_HELD_SUMS", 3)
    responses = [
        language_model._serialize_rows(np.arange(n, n + 2), np.full(2, n))
        for n in range(5)
    ]
    batches = list(language_model._aggregate_costs(0, iter(responses)))
    rows, costs = (
        np.hstack([batch[name] for batch in batches]) for name in ("row", "cost")
    )
    assert len(batches) == 3
    assert np.bincount(rows, costs).tolist() == [0, 1, 3, 5, 7, 4]


def test_smoothed_probabilities_sum_to_one_per_context():
    model = ReferenceModel(zipf_texts(0, 100), rounded=False)
    for context in [
        (START, START),
        ("w1", "w1"),
        (RARE, "w2"),
        ("unseen", "w1"),
        ("a", "b"),
    ]:
        total = sum(10 ** model.predict(context, token) for token in model.masses)
        assert total == pytest.approx(1)


def test_scores_edge_case_rows_with_many_shards_and_small_head(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr("talkmart.llm.language_model._MERGE_FAN_IN", 2)
    train_rows = [
        *enumerate(zipf_texts(0, 150)),
        *corpus.EDGE_CASE_ROWS[:10],
        corpus.EDGE_CASE_ROWS[-1],
    ]
    model_dir = str(tmp_path / "model")
    LanguageModel.train(
        corpus.documents(spark, train_rows), model_dir, 20, shard_tokens=400
    )

    rows = [*enumerate(zipf_texts(1, 50)), *corpus.EDGE_CASE_ROWS]
    scores_df = LanguageModel.load(spark, model_dir).score(
        corpus.documents(spark, rows)
    )
    reference = ReferenceModel([text for _, text in train_rows])
    assert_rows(
        scores_df.drop("perplexity"),
        [(doc_id, *reference.row(text)) for doc_id, text in rows],
    )
    assert len(list(tmp_path.glob("model/3-grams*"))) > len(
        list(tmp_path.glob("model/2-grams*"))
    )


def test_multi_stage_shuffle_and_head_size_limit_do_not_affect_scores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    monkeypatch.setattr(language_model, "_shuffle_partitions", lambda _rows: 5)
    monkeypatch.setattr("talkmart.llm.lexicon.MAX_HEAD_BYTES", 120)
    rows = [
        *enumerate(zipf_texts(2, 150)),
        *corpus.EDGE_CASE_ROWS[:10],
        (None, "w1 w2 w1"),
    ]
    model, scores_df = LanguageModel.train_and_score(
        corpus.documents(spark, rows).withColumns(
            {"row": F.lit(1), "is_training": F.lit(2)}
        ),
        F.col("doc_id") % 3 != 0,
        str(tmp_path / "model"),
        shard_tokens=300,
    )
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    )
    assert_rows(
        scores_df.drop("perplexity"),
        [(doc_id, *reference.row(text)) for doc_id, text in rows],
    )
    lexicon = model.shards.lexicon.value
    assert lexicon.spellings.to_pylist() == [b"w1", b"w2"]
    assert len(parcels.spans(lexicon.shards)) > 2


def test_train_and_score_reads_each_document_twice(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = corpus.documents(spark, enumerate(zipf_texts(3, 30))).select(
        "doc_id", "text"
    )
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    _model, scores_df = LanguageModel.train_and_score(
        docs_df, F.lit(True), str(tmp_path / "model")
    )
    assert len(scores_df.collect()) == 30
    assert rows_read.value == 2 * 30


@pytest.mark.parametrize("head_size", [0, 1])
def test_tail_word_order_affects_scores(spark, tmp_path, head_size):
    train_texts = ["the the the the once", *["red green blue"] * 2]
    docs_df = corpus.documents(spark, [(None, text) for text in train_texts])
    model = LanguageModel.train(docs_df, str(tmp_path / "model"), head_size)
    rows = list(
        enumerate(["red green blue", "blue red green", "the once new red the the the"])
    )
    scores_df = model.score(corpus.documents(spark, rows)).drop("perplexity")
    reference = ReferenceModel(train_texts)
    assert reference.row(rows[0][1])[-1] > reference.row(rows[1][1])[-1]
    assert_rows(scores_df, [(doc_id, *reference.row(text)) for doc_id, text in rows])


def test_long_words_have_distinct_ngrams_in_head_and_tail(spark, tmp_path):
    # These URLs are synthetic test data.
    url_a, url_b = (f"https://example.org/{'long/' * 8}{n}" for n in (1, 2))
    train_texts = [*[f"{url_a} {'漢字' * 6} {url_b}"] * 2, f"{url_a} {url_a}once"]
    docs_df = corpus.documents(spark, enumerate(train_texts))
    model = LanguageModel.train(docs_df, str(tmp_path / "model"), 1)
    rows = list(enumerate([*train_texts, f"{url_b} {'漢字' * 6} {url_a} {url_a}never"]))
    scores_df = model.score(corpus.documents(spark, rows)).drop("perplexity")
    assert_rows(
        scores_df,
        [(doc_id, *ReferenceModel(train_texts).row(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize("factor", [2**18, 2**26, 2**36])
def test_large_token_ids_do_not_affect_ngram_counts_or_lookups(factor):
    stored_ids, query_ids = np.random.default_rng(0).integers(0, 20, (2, 3, 3000))

    def build_and_query_trie(scale: int) -> list[list]:
        ngrams, counts = ngram_arrays.count_ngrams(
            ngram_arrays.stack_ngrams(*stored_ids * scale)
        )
        expected = sorted(Counter(map(tuple, stored_ids.T * scale)).items())
        assert list(zip(map(tuple, ngrams.T), counts, strict=True)) == expected
        trie = ngram_trie.NgramTrie(
            ngram_trie.build(ngrams, counts, np.full(len(counts), 20))
        )
        return [
            part.tolist()
            for part in trie.look_up(ngram_arrays.stack_ngrams(*query_ids * scale))
        ]

    assert build_and_query_trie(factor) == build_and_query_trie(1)


def test_empty_tables(spark, tmp_path):
    model = LanguageModel.train(corpus.documents(spark, []), str(tmp_path / "model"))
    assert model.score(corpus.documents(spark, [])).collect() == []
    assert_rows(
        model.score(corpus.documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = corpus.read_stored_rows(sample_dir, "documents", "doc_id", "text")
    held_out_ids = {doc_id for doc_id, _ in rows if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids]
    )
    num_train_tokens = reference.counts.total()
    expected = [
        (
            doc_id,
            doc_id in held_out_ids,
            num_tokens,
            num_known,
            num_train_tokens,
            unigram_score,
            score,
        )
        for doc_id, text in rows
        for num_tokens, num_known, unigram_score, score in [reference.row(text)]
    ]
    assert_rows(
        queries.language_model_scores(spark, sample_dir).drop("perplexity"), expected
    )
