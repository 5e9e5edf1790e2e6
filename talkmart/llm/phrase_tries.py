"""Exact phrase counting over a corpus using broadcast double-array tries.

Each trie is built on an executor from one lexicographic range of the phrases. For each trie, a
single scan of the encoded texts starts a traversal at every word that begins one of its phrases,
advances all traversals in lockstep, and counts the accepting states reached. Few ranges share a
first word, so extra tries add little traversal work. Only per-task count arrays are shuffled.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmart.llm.arrays import batch_by_size, sizes_to_offsets
from talkmart.llm.clauses import Clauses, EncodedTexts
from talkmart.llm.double_array import DoubleArray
from talkmart.operators.relational.ranking import with_rank
from talkmart.sources.scratch import materialize

# Memory limit per trie, enough for one to two million phrases. A single-phrase trie may exceed it.
TRIE_BYTES = 96 << 20

# Estimated trie overhead per phrase, excluding its text. Only used for the initial sharding.
_BYTES_PER_PHRASE = 48

# Each task's count array is shuffled as compressed chunks of this size, then summed per chunk.
_COUNTS_PER_ROW = 1 << 16

_TRIE_SCHEMA = "trie string, number bigint, lang string, phrase string, content binary"


def count_phrases(
    texts: EncodedTexts, phrases: DataFrame, max_trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for each phrase found, including overlaps.

    ``phrases`` must be a materialized table of distinct ``lang`` and ``phrase`` pairs, where each
    phrase consists of lowercase words separated by single spaces.
    """

    def build_shard_tries(shard: pa.Table) -> pa.Table:
        tables = []
        for i, (trie, phrase_table) in enumerate(
            _build_size_limited_tries(shard.sort_by("place"), max_trie_bytes)
        ):
            trie_table = pa.table({"content": [zstandard.compress(pickle.dumps(trie))]})
            rows = pa.concat_tables(
                [phrase_table, trie_table], promote_options="default"
            )
            trie_id = pa.repeat(f"{shard['shard'][0]}.{i}", len(rows))
            tables.append(rows.add_column(0, "trie", trie_id))
        return pa.concat_tables(tables)

    estimated_bytes = F.octet_length("phrase") + _BYTES_PER_PHRASE
    num_phrases, total_bytes = phrases.agg(F.count("*"), F.sum(estimated_bytes)).first()
    if total_bytes is None:
        return phrases.select("lang", "phrase", F.lit(0).cast("bigint").alias("count"))
    phrases_per_shard = math.ceil(num_phrases / math.ceil(total_bytes / max_trie_bytes))
    ranked_df = with_rank(
        phrases.select("lang", "phrase"), ["lang", "phrase"], "place", 0
    )
    shards = ranked_df.withColumn(
        "shard", F.expr(f"place DIV {phrases_per_shard}")
    ).groupBy("shard")
    index_df = materialize(shards.applyInArrow(build_shard_tries, _TRIE_SCHEMA))

    tries_df = index_df.filter(F.col("content").isNotNull())
    count_dfs = []
    for [trie_id] in tries_df.select("trie").collect():
        content = tries_df.filter(F.col("trie") == trie_id).first().content
        count_dfs.append(
            _count_with_trie(texts, bytes(content)).withColumn("trie", F.lit(trie_id))
        )
    phrase_counts_df = reduce(DataFrame.union, count_dfs).join(
        index_df, ["trie", "number"]
    )
    return phrase_counts_df.select("lang", "phrase", "count")


@dataclass(frozen=True)
class PhraseTrie:
    """A trie keyed by language, then by words. Accepting states are numbered in state order.

    Each word id is encoded as two symbols, which keeps the alphabet small and the arrays dense.
    """

    languages: pa.Array
    vocabulary: pa.Array
    is_first_word: (
        np.ndarray
    )  # indexed by word id, with an extra slot for unknown words
    symbol_bits: int
    paths: DoubleArray
    is_accepting: np.ndarray

    @classmethod
    def build(cls, langs: pa.Array, phrases: pa.Array) -> tuple[Self, np.ndarray]:
        """Return a trie of one or more phrases and each phrase's accepting state number."""
        tokenized = pc.split_pattern(phrases.cast(pa.large_binary()), " ")
        languages, language_ids = _encode_by_frequency(langs.cast(pa.large_binary()))
        vocabulary, word_ids = _encode_by_frequency(tokenized.flatten())
        lengths = tokenized.value_lengths().to_numpy()
        ids = np.insert(word_ids, sizes_to_offsets(lengths)[:-1], language_ids)

        symbol_bits = (int(ids.max()).bit_length() + 1) // 2
        symbols = np.stack(np.divmod(ids, 1 << symbol_bits), axis=1).ravel()
        paths, end_states = DoubleArray.build(
            symbols, 2 * sizes_to_offsets(lengths + 1)
        )
        is_accepting = np.zeros(len(paths.base), bool)
        is_accepting[end_states] = True
        is_first_word = np.zeros(len(vocabulary) + 1, bool)
        is_first_word[word_ids[sizes_to_offsets(lengths)[:-1]]] = True
        trie = cls(
            languages, vocabulary, is_first_word, symbol_bits, paths, is_accepting
        )
        return trie, np.cumsum(is_accepting)[end_states] - 1

    @property
    def nbytes(self) -> int:
        """Memory usage of the trie in bytes."""
        arrays = (self.languages, self.vocabulary, self.paths.base, self.paths.check)
        return sum(
            array.nbytes for array in (*arrays, self.is_first_word, self.is_accepting)
        )

    def count(self, blocks: Iterable[Clauses], head_vocab: pa.Array) -> np.ndarray:
        """Count the matches per accepting state in texts encoded with ``head_vocab``."""
        head_ids = _lookup_ids(self.vocabulary, head_vocab)
        tail_ids = np.flatnonzero(pc.invert(pc.is_in(self.vocabulary, head_vocab)))
        tail_words = self.vocabulary.take(tail_ids)
        tail_ids = np.append(tail_ids, len(self.vocabulary))

        def match_block(block: Clauses) -> np.ndarray:
            block_tail_ids = tail_ids.take(_lookup_ids(tail_words, block.others))
            return self._walk(block, block.per_word(head_ids, block_tail_ids))

        phrase_ids = np.cumsum(self.is_accepting, dtype=np.int32) - 1
        totals = np.zeros(phrase_ids[-1] + 1, np.int64)
        for states in batch_by_size(map(match_block, blocks), len(totals)):
            totals += np.bincount(
                phrase_ids.take(np.concatenate(states)), minlength=len(totals)
            )
        return totals

    def _walk(self, block: Clauses, word_ids: np.ndarray) -> np.ndarray:
        """Traverse the trie from each candidate word and return all accepting states reached."""
        language_ids = _lookup_ids(self.languages, block.languages)
        roots = np.zeros(len(language_ids), np.int32)
        known_languages, language_states = self._advance(roots, language_ids)
        roots[known_languages] = language_states

        positions = np.flatnonzero(self.is_first_word.take(word_ids))
        states = roots.take(block.language_of.take(positions))
        accepted = [np.empty(0, np.int32)]
        is_active = states > 0
        while is_active.any():
            positions = positions.compress(is_active)
            states = states.compress(is_active)
            matched, states = self._advance(states, word_ids.take(positions))
            accepted.append(states.compress(self.is_accepting.take(states)))
            positions = positions.take(matched) + 1
            is_active = block.continues.take(positions)
        return np.concatenate(accepted)

    def _advance(
        self, states: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        high_matches, states = self.paths.advance(states, ids >> self.symbol_bits)
        low_matches, states = self.paths.advance(
            states, ids[high_matches] & ((1 << self.symbol_bits) - 1)
        )
        return high_matches[low_matches], states


def _build_size_limited_tries(
    phrases: pa.Table, max_trie_bytes: int
) -> Iterator[tuple[PhraseTrie, pa.Table]]:
    """Yield tries with their numbered phrases, recursively halving any over the size limit."""
    langs, phrase_texts = (
        pa.concat_arrays(phrases[name].chunks) for name in ("lang", "phrase")
    )
    trie, phrase_ids = PhraseTrie.build(langs, phrase_texts)
    if trie.nbytes <= max_trie_bytes or len(phrases) == 1:
        yield trie, pa.table(
            {"number": phrase_ids, "lang": langs, "phrase": phrase_texts}
        )
    else:
        del trie
        yield from _build_size_limited_tries(
            phrases[: len(phrases) // 2], max_trie_bytes
        )
        yield from _build_size_limited_tries(
            phrases[len(phrases) // 2 :], max_trie_bytes
        )


def _count_with_trie(texts: EncodedTexts, serialized_trie: bytes) -> DataFrame:
    trie_broadcast = texts.rows.sparkSession.sparkContext.broadcast(serialized_trie)
    head_broadcast = texts.head

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = pickle.loads(zstandard.decompress(trie_broadcast.value))
        totals = trie.count(Clauses.in_blocks(batches), head_broadcast.value)
        for offset in range(0, len(totals), _COUNTS_PER_ROW):
            if (chunk := totals[offset : offset + _COUNTS_PER_ROW]).any():
                yield pa.record_batch(
                    {"first": [offset], "counts": [zstandard.compress(chunk)]}
                )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for offset, chunk_rows in groupby(rows, itemgetter("first")):
            decompressed = (zstandard.decompress(row["counts"]) for row in chunk_rows)
            totals = sum(np.frombuffer(chunk, np.int64) for chunk in decompressed)
            nonzero = np.flatnonzero(totals)
            yield pa.record_batch(
                {"number": offset + nonzero, "count": totals[nonzero]}
            )

    chunks_df = texts.rows.mapInArrow(count_partition, "first bigint, counts binary")
    sorted_chunks_df = chunks_df.repartition("first").sortWithinPartitions("first")
    counts_df = materialize(
        sorted_chunks_df.mapInArrow(merge_counts, "number bigint, count bigint")
    )
    trie_broadcast.destroy()
    return counts_df


def _encode_by_frequency(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary and encoded ids. Frequent words get low ids to keep siblings close."""
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    order = np.argsort(-np.bincount(codes), kind="stable")
    return encoded.dictionary.take(order), np.argsort(order)[codes]


def _lookup_ids(dictionary: pa.Array, values: pa.Array) -> np.ndarray:
    """Look up each value's id. Unknown values get a sentinel id that matches no trie path."""
    return pc.index_in(values, dictionary).fill_null(len(dictionary)).to_numpy()
