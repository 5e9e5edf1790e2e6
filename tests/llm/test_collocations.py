"""Tests for collocation mining against a brute-force Python reference implementation."""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from talkmart.llm import collocations, phrase_candidates, phrase_tries, queries
from talkmart.llm.arrays import sizes_to_offsets
from talkmart.llm.clauses import Clauses, EncodedTexts, encode, select_language_and_text
from talkmart.llm.double_array import DoubleArray
from tests.comparison import assert_rows
from tests.llm import corpus

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_rows():
    rng = random.Random(0)
    words = [
        "a",
        "B",
        "c",
        "É",
        "é",
        "x\0y",
        "en",
        "new york",
        "of the old new town hall",
        "la la",
    ]
    separators = [" "] * 12 + ["\t", "  ", ", ", ".", "\r\n", "\v", "\u00a0"]
    for _ in range(120):
        text = "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(30))
        )
        yield rng.choice(["en", "en", "de", None, "und", ""]), text
    yield from ((None, text) for _, text in corpus.EDGE_CASE_ROWS[:10])
    yield from [("long", f"{'x' * 100_000} y " + "la " * 50_000)] * 6


def count_ngrams(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER_CASE)
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            ngrams = (
                words[i : i + n] for n in range(1, 6) for i in range(len(words) - n + 1)
            )
            counts["und" if lang is None else lang].update(ngrams)
    return counts


def reference_collocations(rows, min_count, top_k, subsumption_percent=100):
    for lang, counts in count_ngrams(rows).items():
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            words: freq
            for words, freq in counts.items()
            if len(words) > 1 and freq >= min_count
        }
        subsumed = {
            longer[i : i + size]
            for longer, freq in candidates.items()
            for size in range(2, len(longer))
            for i in range(len(longer) - size + 1)
            if 100 * freq >= subsumption_percent * counts[longer[i : i + size]]
        }
        scored = []
        for words in candidates.keys() - subsumed:
            freq, split_counts = counts[words], [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            scores = [
                1000 * freq * total_words // (left * right)
                for left, right in split_counts
            ]
            scored.append(
                (
                    " ".join(words),
                    freq,
                    *split_counts[scores.index(min(scores))],
                    total_words,
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        )


def documents(spark, rows):
    docs = corpus.frame(spark, "lang string, text string", rows)
    return docs.withColumns(dict.fromkeys(corpus.CONFLICTING_COLUMN_NAMES, docs.lang))


@pytest.mark.parametrize(
    ("percent", "top", "trie_bytes"),
    [(100, 2000, phrase_tries.TRIE_BYTES), (60, 7, 400_000)],
)
def test_edge_cases_match_reference(spark, as_if_large, percent, top, trie_bytes):
    rows = list(generate_rows())
    result = collocations.find_collocations(
        documents(spark, rows), 5, 5, percent, trie_bytes
    )
    assert_rows(
        collocations.get_top_k_per_language(result, top),
        reference_collocations(rows, 5, top, percent),
    )


@pytest.mark.parametrize("head_size", [0, 4])
def test_counts_words_outside_head_vocabulary(spark, head_size):
    rows = list(generate_rows())[:130]
    docs = documents(spark, rows)
    result = collocations.find_collocations(
        docs, 5, trie_bytes=8_000, head_size=head_size
    )
    assert_rows(
        collocations.get_top_k_per_language(result),
        reference_collocations(rows, 5, 2000),
    )


def test_scans_input_twice_regardless_of_trie_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = corpus.frame(spark, "lang string, text string", [("en", "a b c. b c")] * 3)
    result = collocations.find_collocations(
        docs.mapInArrow(count_rows, docs.schema), 3, 3, 100, 200
    )
    assert_rows(result.select("phrase", "a"), [("a b c", 3), ("b c", 6)])
    assert rows_read.value == 2 * 3


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = corpus.read_stored_rows(sample_dir, "documents", "lang", "text")
    expected = list(reference_collocations(rows, 100, 2000))
    assert expected
    assert_rows(queries.top_collocations(spark, sample_dir), expected)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "too few words")]])
def test_returns_no_rows_without_frequent_words(spark, rows):
    result = collocations.get_top_k_per_language(
        collocations.find_collocations(documents(spark, rows))
    )
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert result.collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**15 + 1
    left = 3 * 10**15 + 7
    right = 10**15 + 3
    total_words = 9 * 10**16 + 11
    counts = [("en", "x y", freq), ("en", "x", left), ("en", "y", right)]
    phrase_counts = corpus.frame(
        spark, "lang string, phrase string, count bigint", counts
    )
    totals = corpus.frame(spark, "lang string, n bigint", [("en", total_words)])
    expected = (
        "en",
        "x y",
        freq,
        left,
        right,
        total_words,
        1000 * freq * total_words // (left * right),
    )
    assert_rows(collocations.score_phrases(phrase_counts, totals), [expected])


def test_trie_resolves_candidate_hash_collisions(spark):
    vocabulary = pa.array([f"w{n}" for n in range(60_000)])
    key_bits = phrase_candidates._compute_word_key_bits(
        phrase_candidates._hash_strings(vocabulary)
    ).tolist()
    colliding_bits = Counter(key_bits).most_common(1)[0][0]
    word_a, word_b = (
        f"w{n}" for n, bits in enumerate(key_bits) if bits == colliding_bits
    )
    docs = documents(spark, [("en", f"a {word_a}. a {word_a}. a {word_b}. {word_b}")])
    texts = select_language_and_text(docs)
    word_counts = phrase_candidates.count_words(texts, 2)
    candidates = phrase_candidates.generate_candidates(
        EncodedTexts.of(texts, word_counts), word_counts, 2, 2
    )
    assert candidates.filter("phrase LIKE 'a %'").count() == 2
    result = collocations.find_collocations(docs, min_count=2, longest=2)
    assert_rows(result.select("phrase", "a"), [(f"a {word_a}", 2)])


def test_splitting_oversized_tries_preserves_counts():
    rows = [(lang or "und", text) for lang, text in generate_rows()][:120]
    counts = count_ngrams(rows)
    expected = {
        (lang, " ".join(words)): n
        for lang in counts
        for words, n in counts[lang].items()
    }
    phrases = pa.table(list(zip(*expected, strict=True)), ["lang", "phrase"])
    langs, texts = zip(*rows, strict=True)
    head_vocab = pa.array(["", "la", "new", "unused"], pa.large_binary())
    encoded = encode(pa.array(texts, pa.large_string()), head_vocab)
    batches = pa.table(
        [langs, *encoded.flatten()], ["lang", "codes", "others"]
    ).to_batches(50)
    actual = {}
    for trie, indexed_phrases in phrase_tries._build_size_limited_tries(
        phrases, 20_000
    ):
        assert trie.nbytes <= 20_000 and len(indexed_phrases) < len(phrases)
        totals = trie.count(Clauses.in_blocks(iter(batches)), head_vocab)
        actual |= {
            (r["lang"], r["phrase"]): totals[r["number"]]
            for r in indexed_phrases.to_pylist()
        }
    assert actual == expected


@pytest.mark.parametrize("alphabet", [1, 3, 200])
def test_double_array_accepts_exactly_its_key_prefixes(alphabet):
    rng = random.Random(alphabet)
    keys = [
        tuple(rng.choices(range(alphabet), k=rng.randint(1, 5))) for _ in range(300)
    ]
    trie, terminal_states = DoubleArray.build(
        np.concatenate(keys), sizes_to_offsets([len(key) for key in keys])
    )
    state_by_prefix, stack = {}, [((), 0)]
    while stack:
        prefix, state = stack.pop()
        state_by_prefix[prefix] = state
        symbols, states = trie.advance(
            np.full(alphabet + 9, state), np.arange(alphabet + 9)
        )
        stack += [((*prefix, int(c)), s) for c, s in zip(symbols, states, strict=True)]
    assert state_by_prefix.keys() == {key[:size] for key in keys for size in range(6)}
    assert [state_by_prefix[key] for key in keys] == terminal_states.tolist()
