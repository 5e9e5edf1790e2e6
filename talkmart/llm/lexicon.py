"""Language model vocabulary: exact counts for all words, and ids and shards for repeated words.

Ids are assigned by descending count. The most frequent words (the head) are stored in the lexicon.
The rest (the tail) stay in a table, so the vocabulary size is unbounded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmart.llm.arrays import to_list_array, sizes_to_offsets
from talkmart.llm.ngram_arrays import stack_ngrams
from talkmart.llm.text_blocks import NON_WHITESPACE, Words, iter_blocks
from talkmart.operators.relational.ranking import with_rank

# Reserved ids that precede the word ids: start-of-text context, end of text, and any rare word.
START, END, RARE = range(3)

# Words that occur once get no id. They are used to model where unknown words occur.
MIN_WORD_COUNT = 2

# Each block is matched against the whole lexicon, so use larger blocks to amortize that cost.
BLOCK_BYTES = 4 << 20

# Longer words are replaced by a digest to bound the size of each broadcast lexicon entry.
_MAX_WORD_BYTES = 32
_DIGEST_BYTES = 16
# Word bytes, offset, count, first shard and number of shards.
_BYTES_PER_HEAD_WORD = _MAX_WORD_BYTES + 8 + 8 + 4 + 4

# Hard limit on the head's size. Words that do not fit go to the tail regardless of frequency.
MAX_HEAD_BYTES = 256 << 20

# The last word of a shared shard may overflow it, so each word is limited to this shard fraction.
_MAX_SHARED_SHARD_FRACTION = 0.25


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct UTF-8 ``word`` with its ``count``. The empty word marks end of text.

    A long word is encoded as a space, which no other word contains, followed by its digest.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _rows, texts in iter_blocks(batch["text"], BLOCK_BYTES):
                words, counts = (
                    _tokenize_words(texts).spellings().value_counts().flatten()
                )
                yield pa.record_batch(
                    {"word": _build_word_keys(words).cast(pa.binary()), "count": counts}
                )
                yield pa.record_batch({"word": [b""], "count": [len(texts)]})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def compute_min_head_count(words: DataFrame, head_size: int, shard_tokens: int) -> int:
    """Return the minimum count for a head word, such that at most ``head_size`` words qualify.

    Words that need dedicated shards also qualify, as far as ``MAX_HEAD_BYTES`` allows. Only the
    distinct counts are collected to the driver; ``n`` tokens have at most ``sqrt(2 n)`` of them.
    """
    histogram = _build_count_histogram(
        _select_vocabulary_words(words, MIN_WORD_COUNT)
    ).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    counts = histogram["count"].to_numpy()
    cumulative_words = np.cumsum(histogram["words"].to_numpy())

    def find_threshold(max_words: int) -> int:
        return (
            int(counts[cumulative_words > max_words].max(initial=MIN_WORD_COUNT - 1))
            + 1
        )

    dedicated_shard_threshold = int(shard_tokens * _MAX_SHARED_SHARD_FRACTION) + 1
    target_threshold = min(find_threshold(head_size), dedicated_shard_threshold)
    return max(target_threshold, find_threshold(MAX_HEAD_BYTES // _BYTES_PER_HEAD_WORD))


def select_rare_words(words: DataFrame) -> DataFrame:
    """Return the words that the model maps to ``RARE``."""
    return words.filter(F.col("count") < MIN_WORD_COUNT)


def build_trigrams(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one trigram per token, ordered as (previous token, the one before it, token)."""
    prev_ids = np.roll(ids, 1)
    prev_ids[offsets[:-1]] = START
    prev2_ids = np.roll(prev_ids, 1)
    prev2_ids[offsets[:-1]] = START
    return stack_ngrams(prev_ids, prev2_ids, ids)


@dataclass(frozen=True)
class Tokens:
    """A block of texts encoded as ids, each text terminated by ``END``.

    ``RARE`` is a placeholder for any word outside the head until that word is looked up.
    """

    ids: np.ndarray
    offsets: np.ndarray
    other_words: pa.ListArray  # per text, the words replaced by RARE


@dataclass(frozen=True)
class Lexicon:
    """The head words, plus each id's add-one probability and shard assignment as a context word.

    A shard serves a range of consecutive word ids. A very frequent word gets one or more dedicated
    shards, partitioned by the preceding word. These share the bigrams of the first one, their home
    shard. Tail words are distributed round-robin across additional shards.
    """

    spellings: pa.Array  # in id order, starting at RARE + 1
    tokens: int
    smoothed_tokens: (
        int  # tokens, plus one per distinct token and one for the unknown word
    )
    smoothed_counts: np.ndarray
    first_shards: np.ndarray
    shard_counts: np.ndarray
    tail_counts: np.ndarray  # distinct counts, descending
    tail_offsets: np.ndarray  # id offsets of the words with each of those counts
    tail_shards: range

    @classmethod
    def of(cls, words: DataFrame, head_count: int, shard_tokens: int) -> Self:
        """Build a lexicon from :func:`count_tokens` output; head words reach ``head_count``."""
        totals = words.selectExpr(
            "sum(count)", "count(*)", "sum(if(length(word) = 0, count, 0))"
        )
        n_tokens, n_distinct, n_texts = (total or 0 for total in totals.first())
        head_words = _select_vocabulary_words(words, head_count).toArrow()
        head_words = head_words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        counts = head_words["count"].to_numpy()
        tail_histogram = sorted(
            _build_count_histogram(_select_tail_words(words, head_count)).collect(),
            reverse=True,
        )
        tail_counts, tail_sizes = np.array(tail_histogram, np.int64).reshape(-1, 2).T
        tail_tokens = int(tail_counts @ tail_sizes)

        rare_tokens = n_tokens - n_texts - counts.sum() - tail_tokens
        n_rare_words = n_distinct - len(counts) - tail_sizes.sum() - (n_texts > 0)
        context_counts = np.concatenate(([n_texts, 0, rare_tokens], counts))
        is_hot = context_counts > shard_tokens * _MAX_SHARED_SHARD_FRACTION
        shard_counts = np.where(is_hot, -(-context_counts // shard_tokens), 1)
        first_shards = (
            sizes_to_offsets(np.where(is_hot, 0, context_counts))[:-1] // shard_tokens
        )
        first_shards[is_hot] = (
            first_shards[-1] + 1 + sizes_to_offsets(shard_counts[is_hot])[:-1]
        )
        head_shards = int((first_shards + shard_counts).max())
        return cls(
            spellings=head_words["word"].combine_chunks().cast(pa.large_binary()),
            tokens=n_tokens,
            smoothed_tokens=n_tokens + n_distinct + 1,
            smoothed_counts=np.concatenate(
                ([0, n_texts, rare_tokens + n_rare_words], counts)
            )
            + 1,
            first_shards=first_shards.astype(np.int32),
            shard_counts=shard_counts.astype(np.int32),
            tail_counts=tail_counts,
            tail_offsets=len(context_counts) + sizes_to_offsets(tail_sizes),
            tail_shards=range(
                head_shards, head_shards + math.ceil(tail_tokens / shard_tokens)
            ),
        )

    @property
    def shards(self) -> int:
        """The total number of shards."""
        return self.tail_shards.stop

    def number_tail(self, words: DataFrame, head_count: int) -> DataFrame:
        """Assign each tail word its ``word_id``. ``words`` must be this lexicon's source table."""
        sort_keys = [F.desc("count"), "word"]
        return with_rank(
            _select_tail_words(words, head_count),
            sort_keys,
            "word_id",
            int(self.tail_offsets[0]),
        )

    def home_of(self, shard: int) -> int:
        """Return the home shard, which stores the bigrams used by ``shard``."""
        if shard >= self.tail_shards.start:
            return shard
        return int(self.first_shards.max(where=self.first_shards <= shard, initial=0))

    def tokenize(self, texts: pa.LargeStringArray) -> Tokens:
        """Tokenize the texts and map head words to their ids."""
        words = _tokenize_words(texts)
        encoded = words.spellings().dictionary_encode()
        keys = _build_word_keys(encoded.dictionary)
        indices = pc.index_in(self.spellings, keys)
        id_by_index = np.full(len(keys), RARE)
        id_by_index[indices.drop_null().to_numpy()] = (
            np.flatnonzero(indices.is_valid()) + RARE + 1
        )
        ids = id_by_index.take(encoded.indices.to_numpy())
        rare_idx = np.flatnonzero(ids == RARE)
        other_words = keys.take(encoded.indices.take(rare_idx)).cast(pa.binary())
        return Tokens(
            ids=np.insert(ids, words.offsets[1:], END),
            offsets=words.offsets + np.arange(len(texts) + 1),
            other_words=to_list_array(
                np.searchsorted(rare_idx, words.offsets), other_words
            ),
        )

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities. ``RARE`` covers all rare words and the unknown word."""
        counts = self.smoothed_counts.take(ids, mode="clip")
        in_tail = ids >= self.tail_offsets[0]
        indices = np.searchsorted(self.tail_offsets, ids[in_tail], "right") - 1
        counts[in_tail] = self.tail_counts[indices] + 1
        return counts / self.smoothed_tokens

    def shards_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's shard. Trigrams with the same context share a shard."""
        prev_ids, prev2_ids, _ = trigrams
        shards = self.first_shards.take(prev_ids, mode="clip").astype(np.int64)
        shards += prev2_ids % self.shard_counts.take(prev_ids, mode="clip")
        in_tail = prev_ids >= self.tail_offsets[0]
        shards[in_tail] = self.tail_shards.start + prev_ids[in_tail] % len(
            self.tail_shards
        )
        return shards


def _tokenize_words(texts: pa.LargeStringArray) -> Words:
    return Words.of(pc.ascii_lower(texts), NON_WHITESPACE)


def _build_word_keys(words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    is_long = pc.greater(pc.binary_length(words), _MAX_WORD_BYTES)
    long_words = words.filter(is_long).to_pylist()
    digests = [
        b" " + blake2b(word, digest_size=_DIGEST_BYTES).digest() for word in long_words
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
        if digests
        else words
    )


def _select_vocabulary_words(words: DataFrame, min_count: int) -> DataFrame:
    return words.filter((F.col("count") >= min_count) & (F.length("word") > 0))


def _select_tail_words(words: DataFrame, head_count: int) -> DataFrame:
    return _select_vocabulary_words(words, MIN_WORD_COUNT).filter(
        F.col("count") < head_count
    )


def _build_count_histogram(words: DataFrame) -> DataFrame:
    return words.groupBy("count").agg(F.count("*").alias("words"))
