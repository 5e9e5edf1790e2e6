"""Generate frequent-phrase candidates for a corpus using Apriori with hash-based support counts.

An n-word phrase can be frequent only if both of its (n-1)-word subphrases are. Joining all such
pairs would produce too many candidates, so each level is also pruned by hash counts, following
Park, Chen and Yu (1995): each pass counts *keys* at the positions where both subphrases may be
frequent. A key combines a hash of the phrase's prefix (the *tag*) with a hash of its last word.
Frequent keys are then joined to all previous-level candidates and words with matching hashes.

Hash collisions can only inflate a count or add a candidate, so there are no false negatives. Phrase
strings are built only for candidates. Exact counts are computed in
:mod:`talkmart.llm.phrase_tries`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmart.llm.arrays import batch_by_size, owners
from talkmart.llm.clauses import Clauses, EncodedTexts, tokenize_words
from talkmart.llm.text_blocks import iter_blocks, range_hashes, utf8_bytes
from talkmart.sources.scratch import materialize

# Number of low bits in a 63-bit key that hold the last word's hash. The high bits hold the tag.
_WORD_BITS = 27

# Approximate filter bits per tag. The filter is capped at 32 MB, beyond which false positives rise.
_FILTER_BITS_PER_TAG = 32
_MAX_FILTER_BITS = 28

# Number of words or keys a task pre-aggregates before emitting partial counts.
_BUFFER_SIZE = 1 << 21

# The multipliers of the SplitMix64 generator.
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def count_words(texts_df: DataFrame, min_count: int) -> DataFrame:
    """Return the ``count`` of each frequent ``word`` per ``lang``, summing the rest under null."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for rows, block in iter_blocks(batch["text"]):
                words = tokenize_words(block)
                columns = [
                    batch["lang"][rows].take(owners(words.offsets)),
                    words.spellings(),
                ]
                yield pa.table([c.cast(pa.binary()) for c in columns], ["lang", "word"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in batch_by_size(tokenize_batches(batches), _BUFFER_SIZE):
            grouped = pa.concat_tables(tables).group_by(
                ["lang", "word"], use_threads=False
            )
            yield from grouped.aggregate([([], "count_all")]).to_batches()
        # The worker is reused for later passes, which allocate outside Arrow's memory pool.
        pa.default_memory_pool().release_unused()

    partial_counts_df = texts_df.mapInArrow(
        count_partition, "lang binary, word binary, count_all bigint"
    )
    counts_df = partial_counts_df.groupBy("lang", "word").agg(
        F.sum("count_all").alias("count")
    )
    frequent_word = F.when(
        F.col("count") >= min_count, F.col("word").cast("string")
    ).alias("word")
    by_word = counts_df.groupBy(
        F.col("lang").cast("string").alias("lang"), frequent_word
    )
    return by_word.agg(F.sum("count").alias("count"))


def generate_candidates(
    texts: EncodedTexts, word_counts_df: DataFrame, min_count: int, max_length: int
) -> DataFrame:
    """Return the ``lang`` and ``phrase`` of every candidate with 1 to ``max_length`` words.

    ``word_counts_df`` is the materialized result of :func:`count_words`. Each additional phrase
    length takes one pass.
    """

    @F.arrow_udf("bigint")
    def compute_unigram_key(lang: pa.Array, word: pa.Array) -> pa.Array:
        return pa.array(
            _compute_tags(_hash_strings(lang))
            | _compute_word_key_bits(_hash_strings(word))
        )

    @F.arrow_udf("bigint")
    def compute_tag(key: pa.Array) -> pa.Array:
        return pa.array(_compute_tags(key.to_numpy()))

    word_bits = F.col("key").bitwiseAND((1 << _WORD_BITS) - 1)
    frequent_words_df = word_counts_df.filter(F.col("word").isNotNull())
    frequent_words_df = materialize(
        frequent_words_df.withColumn("key", compute_unigram_key("lang", "word"))
    )
    last_words_df = frequent_words_df.select(
        "lang", word_bits.alias("word_part"), "word"
    )
    unigrams_df = frequent_words_df.select(
        "lang", F.col("word").alias("phrase"), compute_tag("key")
    )
    levels = [materialize(unigrams_df.toDF("lang", "phrase", "tag"))]

    while len(levels) < max_length and (num_candidates := levels[-1].count()):
        tag_filter = word_counts_df.sparkSession.sparkContext.broadcast(
            _TagFilter.of(levels[-1], num_candidates)
        )
        keys_df = _find_frequent_keys(
            texts, len(levels) + 1, tag_filter, min_count
        ).select(
            (F.col("key") - word_bits).alias("tag"),
            word_bits.alias("word_part"),
            compute_tag("key").alias("own_tag"),
        )
        joined_df = keys_df.join(levels[-1], "tag").join(
            last_words_df, ["lang", "word_part"]
        )
        candidates_df = joined_df.selectExpr(
            "lang", "concat(phrase, ' ', word) AS phrase", "own_tag AS tag"
        )
        levels.append(materialize(candidates_df))
        tag_filter.destroy()
    return reduce(DataFrame.union, levels).drop("tag")


@dataclass(frozen=True)
class _TagFilter:
    """A bitset for approximate membership tests, indexed by the leading ``bits`` of each tag."""

    bits: int
    cells: np.ndarray

    @classmethod
    def of(cls, tags_df: DataFrame, num_tags: int) -> Self:
        bits = min((num_tags * _FILTER_BITS_PER_TAG).bit_length(), _MAX_FILTER_BITS)
        slots_df = tags_df.selectExpr(f"shiftright(tag, {63 - bits}) AS slot")
        bitmask = F.expr("bit_or(shiftleft(1L, int(slot % 64)))")
        indices, values = (
            slots_df.groupBy(F.expr("int(slot div 64)")).agg(bitmask).toArrow().columns
        )
        cells = np.zeros(1 << (bits - 6), np.int64)
        cells[indices.to_numpy()] = values.to_numpy()
        return cls(bits, cells)

    def may_hold(self, tags: np.ndarray) -> np.ndarray:
        slots = tags >> (63 - self.bits)
        return (self.cells.take(slots >> 6) >> (slots & 63) & 1).astype(bool)


def _find_frequent_keys(
    texts: EncodedTexts, length: int, tag_filter: Broadcast[_TagFilter], min_count: int
) -> DataFrame:
    head = texts.head

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head_word_bits = _compute_word_key_bits(_hash_strings(head.value))
        block_keys = (
            _compute_phrase_keys(block, head_word_bits, length, tag_filter.value)
            for block in Clauses.in_blocks(batches)
        )
        for arrays in batch_by_size(block_keys, _BUFFER_SIZE):
            keys, counts = np.unique(np.concatenate(arrays), return_counts=True)
            yield pa.record_batch({"key": keys, "count": counts})

    counts_df = (
        texts.rows.mapInArrow(count_partition, "key bigint, count bigint")
        .groupBy("key")
        .sum("count")
    )
    return counts_df.filter(F.col("sum(count)") >= min_count)


def _compute_phrase_keys(
    block: Clauses, head_word_bits: np.ndarray, length: int, tag_filter: _TagFilter
) -> np.ndarray:
    """Return a key per phrase occurrence of this length whose two subphrases pass the filter."""
    num_words = len(block.numbers)
    if num_words < length:
        return np.empty(0, np.int64)
    word_bits = block.per_word(
        head_word_bits, _compute_word_key_bits(_hash_strings(block.others))
    )
    tags = _compute_tags(_hash_strings(block.languages))[block.language_of]
    is_within_clause = np.ones(num_words - length + 1, bool)
    for offset in range(length - 1):
        tags = _compute_tags(tags[: num_words - offset] | word_bits[offset:])
        is_within_clause &= block.continues[offset + 1 :][: len(is_within_clause)]
    passes_filter = tag_filter.may_hold(tags)
    return (tags[:-1] | word_bits[length - 1 :])[
        is_within_clause & passes_filter[:-1] & passes_filter[1:]
    ]


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(pa.concat_arrays([strings]).cast(pa.large_binary()))
    return range_hashes(data, offsets[:-1], offsets[1:])


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Return a well-mixed 63-bit hash of each value."""
    values = values.view(np.uint64)
    values = (values ^ values >> 30) * np.uint64(_MIX_1)
    values = (values ^ values >> 27) * np.uint64(_MIX_2)
    return (values >> 1).view(np.int64)


def _compute_tags(values: np.ndarray) -> np.ndarray:
    return _mix_bits(values) >> _WORD_BITS << _WORD_BITS


def _compute_word_key_bits(hashes: np.ndarray) -> np.ndarray:
    return _mix_bits(hashes) >> (63 - _WORD_BITS)
