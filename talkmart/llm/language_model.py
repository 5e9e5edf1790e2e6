"""Text scoring with a trigram language model using interpolated Kneser-Ney smoothing.

Texts are split on whitespace and ASCII-lowercased, and each gets one end-of-text token, so a null
or empty text has one token. Unigram probabilities use add-one smoothing over exact counts. At
higher orders, singleton and unseen words share a rare-word class, within which each keeps its own
count. No n-grams are pruned.

The model grows with the corpus, so it is split into shards of bounded size, each a pair of
Elias-Fano tries on shared storage. Texts are encoded as word ids once, and all later stages reuse
them. Only the head of the vocabulary is broadcast for encoding; other words get their ids by a
join. For scoring, trigrams are shuffled to their shards, and each task memory-maps one shard at a
time. Scores do not depend on head size, sharding or partitioning.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.llm import ngram_trie, parcels, varints
from talkmart.llm.arrays import to_struct_array, sizes_to_offsets, find_run_offsets
from talkmart.llm.lexicon import (
    BLOCK_BYTES,
    RARE,
    Lexicon,
    count_tokens,
    compute_min_head_count,
    build_trigrams,
    select_rare_words,
)
from talkmart.llm.ngram_arrays import (
    stack_ngrams,
    count_ngrams,
    argsort_and_group_ngrams,
)
from talkmart.llm.ngram_trie import COSTS_PER_DECADE, NgramTrie
from talkmart.llm.text_blocks import map_blocks
from talkmart.llm.workers import open_file, publish_file, ship_package
from talkmart.operators.relational.skew import lookup_join
from talkmart.schemas import Table
from talkmart.sources import files
from talkmart.sources.scratch import materialize, scratch_scope
from talkmart.sources.tables import literal_table, read_tables, write_table

# Number of most frequent words to broadcast. Affects how work is distributed, never the results.
HEAD_SIZE = 1_000_000

# Training tokens per shard. A task needs about 100 bytes per token.
SHARD_TOKENS = 2_000_000

_WORDS = Table("words", ("word binary", "count bigint"))
_TAIL = Table("tail", ("word binary", "count bigint", "word_id bigint"))
_LAYOUT = Table("layout", ("head_count bigint", "shard_tokens bigint"))

_LEAST_SHARD_TOKENS = 100_000
# Number of n-grams a task deserializes before merging or scoring them.
_BATCH_NGRAMS = 500_000
# Number of partial sums a task buffers before flushing them to Spark for final aggregation.
_HELD_SUMS = 2_000_000
# Bigrams of a word that spans many shards are pre-merged in groups of this many shards.
_MERGE_FAN_IN = 256

_HEAD_ENCODING = (
    "struct<n_tokens:bigint, n_known:bigint, log_counts:double,"
    " ids:binary, other_words:array<binary>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A persisted model: ``words`` holds all word counts and ``tail`` the ids of tail words."""

    words: DataFrame
    tail: DataFrame
    shards: "_Shards"

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        head_size: int = HEAD_SIZE,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Train on all texts, including duplicates, and save the model to a new shared folder.

        A model trained on an empty corpus scores every text as 0.
        """
        with scratch_scope(docs.sparkSession):
            model, layout = cls._without_tries(docs, folder, head_size, shard_tokens)
            model._finish(model._encoded(docs.select("text")), folder, layout)
        return model

    @classmethod
    def train_and_score(
        cls,
        docs: DataFrame,
        is_training: Column,
        folder: str,
        head_size: int = HEAD_SIZE,
        shard_tokens: int = SHARD_TOKENS,
    ) -> tuple[Self, DataFrame]:
        """Train on rows where ``is_training`` is true; return the model and scores for all rows.

        Equivalent to :meth:`train` followed by :meth:`score`, but encodes the texts only once.
        """
        model, layout = cls._without_tries(
            docs.filter(is_training), folder, head_size, shard_tokens
        )
        rows = model._encoded(
            docs.select("doc_id", is_training.alias("is_training"), "text")
        )
        model._finish(rows.filter("is_training"), folder, layout)
        return model, model._scores(rows)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model saved by :meth:`train`."""
        words, tail, layout = read_tables(spark, folder, _WORDS, _TAIL, _LAYOUT)
        lexicon = spark.sparkContext.broadcast(Lexicon.of(words, *layout.first()))
        return cls(words, tail, _Shards(files.to_uri(spark, folder), lexicon))

    @property
    def training_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.shards.lexicon.value.tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability of each document's text as ``score``.

        The other columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``unigram_score`` (from the unigram model alone) and ``perplexity``. Each row is scored
        independently on its full text, even if its id is null or duplicated.
        """
        return self._scores(self._encoded(docs.select("doc_id", "text")))

    @classmethod
    def _without_tries(
        cls, docs: DataFrame, folder: str, head_size: int, shard_tokens: int
    ) -> tuple[Self, DataFrame]:
        """Write the vocabulary and return the partial model and its layout for :meth:`_finish`."""
        spark = docs.sparkSession
        ship_package(spark)
        uri = files.create_folder(spark, folder)
        words = write_table(count_tokens(docs), folder, _WORDS)
        n_tokens = words.agg(F.sum("count")).first()[0] or 0
        per_core = max(
            n_tokens // spark.sparkContext.defaultParallelism, _LEAST_SHARD_TOKENS
        )
        shard_tokens = min(shard_tokens, per_core)
        head_count = compute_min_head_count(words, head_size, shard_tokens)

        lexicon = spark.sparkContext.broadcast(
            Lexicon.of(words, head_count, shard_tokens)
        )
        with scratch_scope(spark):
            tail = write_table(
                lexicon.value.number_tail(words, head_count), folder, _TAIL
            )
        layout = literal_table(spark, _LAYOUT, [(head_count, shard_tokens)])
        return cls(words, tail, _Shards(uri, lexicon)), layout

    def _finish(self, rows: DataFrame, folder: str, layout: DataFrame) -> None:
        with scratch_scope(rows.sparkSession):
            _build_tries(rows, self.shards)
        # Write the layout last so that a partially trained model cannot be loaded.
        write_table(layout, folder, _LAYOUT)

    def _encoded(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with word ids and aggregated counts, and add a unique ``row`` id.

        The result is materialized so that every consumer sees the same row ids.
        """
        keep_cols = [name for name in docs.columns if name != "text"]
        head = map_blocks(
            F.col("text"), self.shards.encode_head_words, _HEAD_ENCODING, BLOCK_BYTES
        )
        lookup = self.tail.unionByName(
            select_rare_words(self.words), allowMissingColumns=True
        )
        log_class_count = math.log10(self.shards.lexicon.value.smoothed_counts[RARE])
        n_rare = F.col("n_other") - F.zeroifnull("n_tail")

        caller_context = copy_context()
        with scratch_scope(docs.sparkSession):
            rows = docs.select(*keep_cols, head.alias("head")).select(
                *keep_cols, "head.*"
            )
            rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
            with_counts = rows.withColumn("n_other", F.size("other_words"))
            encoded = with_counts.join(
                _lookup_words(rows, lookup).hint("merge"), "row", "left"
            ).select(
                *keep_cols,
                "row",
                "ids",
                F.coalesce("tail_ids", F.array()).alias("tail_ids"),
                "n_tokens",
                (F.col("n_known") + F.zeroifnull("n_other_known")).alias("n_known"),
                (F.col("log_counts") + F.zeroifnull("other_log_counts")).alias(
                    "log_counts"
                ),
                (F.zeroifnull("rare_log_counts") - n_rare * log_class_count).alias(
                    "in_class"
                ),
            )
            return caller_context.run(materialize, encoded)

    def _scores(self, rows: DataFrame) -> DataFrame:
        log_tokens = math.log10(self.shards.lexicon.value.smoothed_tokens)
        scores = rows.join(_costs(rows, self.shards).hint("merge"), "row").select(
            "doc_id",
            "n_tokens",
            "n_known",
            (F.col("log_counts") - F.col("n_tokens") * log_tokens).alias(
                "unigram_score"
            ),
            (F.col("in_class") - F.col("cost") / COSTS_PER_DECADE).alias("score"),
        )
        return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _lookup_words(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Join ``other_words`` to the word table and aggregate the matched ids and counts per row."""
    occurrences = rows.select("row", F.posexplode("other_words").alias("nth", "word"))
    matched = lookup_join(occurrences, words.hint("merge"), ["word"], ["row", "nth"])
    agg_exprs = (
        "collect_list(if(word_id IS NULL, NULL, struct(nth, word_id))) AS tail_ids",
        "count(word_id) AS n_tail",
        "count(*) AS n_other_known",
        "sum(log10(count + 1)) AS other_log_counts",
        "sum(if(word_id IS NULL, log10(count + 1), 0)) AS rare_log_counts",
    )
    # The join spreads a row's words across all tasks, so map-side aggregation would save nothing.
    return matched.repartition("row").groupBy("row").agg(*map(F.expr, agg_exprs))


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_by_address(
    messages: DataFrame, n_addresses: float = math.inf
) -> DataFrame:
    """Assign addresses to partitions round-robin, which is more balanced than hashing them."""
    n_partitions = min(n_addresses, _shuffle_partitions(messages))
    return messages.repartitionById(
        n_partitions, F.expr(f"int(shard % {n_partitions})")
    )


def _route_to_shards(
    rows: DataFrame, send: Callable, forward: Callable, n_shards: int
) -> DataFrame:
    """Build messages from encoded rows with ``send`` and route each to a single shard."""
    word_ids = rows.select("row", "n_tokens", "ids", "tail_ids")
    return parcels.route_messages(
        lambda span: word_ids.mapInArrow(partial(send, span=span), parcels.SCHEMA),
        forward,
        n_shards,
    )


def _costs(rows: DataFrame, shards: "_Shards") -> DataFrame:
    """Return the total trigram ``cost`` of each encoded ``row``."""
    buckets = _shuffle_partitions(rows)
    requests = _route_to_shards(
        rows, shards.request_costs, shards.forward_requests, shards.lexicon.value.shards
    )

    def build_replies(span: int) -> DataFrame:
        # Any task can serve any shard, so Spark is free to split a skewed shard's requests.
        handler = partial(shards.answer_requests, buckets=buckets, span=span)
        return parcels.map_shards(
            requests.hint("rebalance", "shard"), handler, parcels.SCHEMA
        )

    replies = parcels.route_messages(
        build_replies, partial(_forward_replies, buckets=buckets), buckets
    )
    sums = parcels.map_shards(
        _repartition_by_address(replies), _aggregate_costs, "row bigint, cost bigint"
    )
    return sums.groupBy("row").agg(F.sum("cost").alias("cost"))


def _build_tries(rows: DataFrame, shards: "_Shards") -> None:
    """Count trigrams, then write the bigram tries followed by the trigram tries that use them."""
    spark = rows.sparkSession
    lexicon = shards.lexicon.value
    empty_payload = F.lit(
        _serialize_counts(*count_ngrams(np.empty((3, 0), np.int64)))
    ).alias("parcel")
    all_shards = spark.range(lexicon.shards, numPartitions=1).select(
        "id", empty_payload
    )
    partial_counts = _route_to_shards(
        rows, shards.count_trigrams, shards.forward_counts, lexicon.shards
    )
    merged = materialize(
        parcels.map_shards(
            _repartition_by_address(partial_counts.union(all_shards), lexicon.shards),
            shards.merge_trigrams,
            "shard bigint, home bigint, trigrams binary, bigrams binary",
        )
    )

    def merge_bigrams(home: int, payloads: Iterator[bytes]) -> Iterator[dict]:
        yield {"shard": [home], "parcel": [_serialize_counts(*_merge_counts(payloads))]}

    bigrams = merged.selectExpr(
        "home AS shard", "bigrams AS parcel", f"shard DIV {_MERGE_FAN_IN} AS group"
    )
    if lexicon.shard_counts.max() > _MERGE_FAN_IN:
        grouped = bigrams.repartition("shard", "group")
        bigrams = parcels.map_shards(grouped, merge_bigrams, parcels.SCHEMA)
    trigrams = merged.selectExpr("shard", "trigrams AS parcel")
    for counts, write in (
        (bigrams.repartition("shard"), shards.write_bigram_trie),
        (trigrams, shards.write_trigram_trie),
    ):
        parcels.map_shards(counts, write, "shard bigint").write.format("noop").mode(
            "append"
        ).save()


@dataclass(frozen=True)
class _Shards:
    """Sharded tries stored in a folder, with the executor-side steps that build and query them."""

    uri: str
    lexicon: Broadcast[Lexicon]

    def count_trigrams(
        self, batches: Iterator[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        for _rows, trigrams in _iter_trigram_blocks(batches):
            yield self._addressed_counts(*count_ngrams(trigrams), span)

    def forward_counts(
        self, _address: int, payloads: Iterator[bytes], span: int
    ) -> Iterator[pa.RecordBatch]:
        for trigrams, counts in _batch_messages(map(_deserialize_counts, payloads)):
            yield self._addressed_counts(*_sum_by_key(trigrams, counts), span)

    def merge_trigrams(self, shard: int, payloads: Iterator[bytes]) -> Iterator[dict]:
        """Merge a shard's trigram counts and derive its bigram continuation counts."""
        trigrams, counts = _merge_counts(payloads)
        yield {
            "shard": [shard],
            "home": [self.lexicon.value.home_of(shard)],
            "trigrams": [_serialize_counts(trigrams, counts)],
            "bigrams": [
                _serialize_counts(*count_ngrams(_trigrams_to_bigrams(trigrams)))
            ],
        }

    def write_bigram_trie(self, home: int, payloads: Iterator[bytes]) -> Iterator[dict]:
        bigrams, counts = _merge_counts(payloads)
        trie = ngram_trie.build(bigrams, counts, self._unigram_costs(bigrams))
        publish_file(self._location(home, order=2), trie)
        yield {"shard": [home]}

    def write_trigram_trie(
        self, shard: int, payloads: Iterator[bytes]
    ) -> Iterator[dict]:
        [(trigrams, counts)] = map(_deserialize_counts, payloads)
        trie = ngram_trie.build(trigrams, counts, self._bigram_costs(shard, trigrams))
        publish_file(self._location(shard, order=3), trie)
        yield {"shard": [shard]}

    def encode_head_words(self, texts: pa.Array) -> pa.StructArray:
        lexicon = self.lexicon.value
        tokens = lexicon.tokenize(texts)
        is_non_head = tokens.ids == RARE
        starts = tokens.offsets[:-1]
        counts = np.where(is_non_head, 1, lexicon.smoothed_counts.take(tokens.ids))
        return to_struct_array(
            n_tokens=np.diff(tokens.offsets),
            n_known=np.add.reduceat(counts > 1, starts, dtype=np.int64),
            log_counts=np.add.reduceat(np.log10(counts), starts),
            ids=varints.encode(tokens.ids, tokens.offsets),
            other_words=tokens.other_words,
        )

    def request_costs(
        self, batches: Iterator[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        for rows, trigrams in _iter_trigram_blocks(batches):
            yield self._addressed_requests(rows, trigrams, span)

    def forward_requests(
        self, _address: int, payloads: Iterator[bytes], span: int
    ) -> Iterator[pa.RecordBatch]:
        for rows, sizes, *words in _batch_messages(map(_deserialize_rows, payloads)):
            yield self._addressed_requests(
                np.repeat(rows, sizes), stack_ngrams(*words), span
            )

    def answer_requests(
        self, shard: int, payloads: Iterator[bytes], buckets: int, span: int
    ) -> Iterator[pa.RecordBatch]:
        """Sum each row's trigram costs in this shard and address the reply to the row's bucket."""
        trie = self._open(shard, order=3)
        for rows, sizes, *words in _batch_messages(map(_deserialize_rows, payloads)):
            costs = _compute_backoff_costs(
                trie, stack_ngrams(*words), partial(self._bigram_costs, shard)
            )
            sums = np.add.reduceat(costs, sizes_to_offsets(sizes)[:-1])
            yield _build_reply_messages(rows, sums, buckets, span)

    def _addressed_counts(
        self, trigrams: np.ndarray, counts: np.ndarray, span: int
    ) -> pa.RecordBatch:
        return parcels.build_shard_messages(
            self.lexicon.value.shards_of(trigrams) // span,
            lambda indices: _serialize_counts(
                trigrams.take(indices, axis=1), counts[indices]
            ),
        )

    def _addressed_requests(
        self, rows: np.ndarray, trigrams: np.ndarray, span: int
    ) -> pa.RecordBatch:
        def serialize(indices: np.ndarray) -> bytes:
            shard_trigrams = trigrams.take(indices, axis=1)
            row_ids = rows.take(indices)
            runs = find_run_offsets(row_ids)
            return _serialize_rows(row_ids[runs[:-1]], np.diff(runs), *shard_trigrams)

        return parcels.build_shard_messages(
            self.lexicon.value.shards_of(trigrams) // span, serialize
        )

    def _unigram_costs(self, ngrams: np.ndarray) -> np.ndarray:
        return ngram_trie.quantize_probabilities(
            self.lexicon.value.probabilities(ngrams[-1])
        )

    def _bigram_costs(self, shard: int, trigrams: np.ndarray) -> np.ndarray:
        trie = self._open(self.lexicon.value.home_of(shard), order=2)
        return _compute_backoff_costs(
            trie, _trigrams_to_bigrams(trigrams), self._unigram_costs
        )

    def _location(self, shard: int, order: int) -> str:
        return f"{self.uri}/{order}-grams-{shard:07d}.trie"

    def _open(self, shard: int, order: int) -> NgramTrie:
        with open_file(self._location(shard, order)) as file:
            return NgramTrie(memoryview(file.read_buffer()))


def _iter_trigram_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of ``(row ids, trigrams)`` from encoded rows, with one row id per trigram."""
    for batch in batches:
        starts = sizes_to_offsets(batch["n_tokens"].to_numpy())[:-1]
        for start, end in pairwise(find_run_offsets(starts // _BATCH_NGRAMS).tolist()):
            block = batch[start:end]
            ids, offsets = varints.decode(block["ids"])

            rare_idx = np.flatnonzero(ids == RARE)
            n_tail = block["tail_ids"].value_lengths().to_numpy()
            nth, word_ids = (
                field.to_numpy() for field in block["tail_ids"].flatten().flatten()
            )
            ids[
                rare_idx[
                    np.repeat(np.searchsorted(rare_idx, offsets[:-1]), n_tail) + nth
                ]
            ] = word_ids
            yield np.repeat(block["row"].to_numpy(), np.diff(offsets)), build_trigrams(
                ids, offsets
            )


def _trigrams_to_bigrams(trigrams: np.ndarray) -> np.ndarray:
    return trigrams[::2]


def _compute_backoff_costs(
    trie: NgramTrie,
    ngrams: np.ndarray,
    lower_order_costs: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    all_costs = np.empty(ngrams.shape[1], np.int64)
    for start in range(0, len(all_costs), _BATCH_NGRAMS):
        batch = ngrams[:, start : start + _BATCH_NGRAMS]
        order, runs = argsort_and_group_ngrams(batch)
        distinct = batch.take(order.take(runs[:-1]), axis=1)
        costs, missing = trie.look_up(distinct)
        costs[missing] += lower_order_costs(distinct.compress(missing, axis=1))
        all_costs[start + order] = np.repeat(costs, np.diff(runs))
    return all_costs


def _serialize_rows(rows: np.ndarray, *columns: np.ndarray) -> bytes:
    """Serialize row ids and columns. The ids are mostly consecutive, so they are delta-encoded."""
    return parcels.pack(rows[:1], np.diff(rows), *columns)


def _deserialize_rows(parcel: bytes) -> list[np.ndarray]:
    first_row_id, deltas, *columns = parcels.unpack(parcel)
    return [first_row_id + sizes_to_offsets(deltas), *columns]


def _build_reply_messages(
    rows: np.ndarray, costs: np.ndarray, buckets: int, span: int
) -> pa.RecordBatch:
    [rows], costs = _sum_by_key(rows[None], costs)
    # A row id is a partition id followed by a 33-bit record index. Co-locate adjacent rows.
    addresses = ((rows >> 33) + (rows >> 6)) % buckets
    return parcels.build_shard_messages(
        addresses // span,
        lambda indices: _serialize_rows(rows[indices], costs[indices]),
    )


def _forward_replies(
    _address: int, replies: Iterator[bytes], buckets: int, span: int
) -> Iterator[pa.RecordBatch]:
    for rows, costs in _batch_messages(map(_deserialize_rows, replies)):
        yield _build_reply_messages(rows, costs, buckets, span)


def _aggregate_costs(_bucket: int, replies: Iterator[bytes]) -> Iterator[dict]:
    """Sum the shard replies by row. A very large bucket may emit several partial sums per row."""
    sums = np.empty((2, 0), np.int64)
    for batch in _batch_messages(map(_deserialize_rows, replies)):
        if sums.shape[1] >= _HELD_SUMS:
            yield {"row": sums[0], "cost": sums[1]}
            sums = sums[:, :0]
        combined = np.hstack((sums, batch))
        sums = np.vstack(_sum_by_key(combined[:1], combined[1]))
    yield {"row": sums[0], "cost": sums[1]}


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct columns of ``keys`` and the sum of the values for each."""
    order, runs = argsort_and_group_ngrams(keys, kind="stable")
    return keys.take(order.take(runs[:-1]), axis=1), np.add.reduceat(
        values[order], runs[:-1]
    )


def _batch_messages(messages: Iterable[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive messages into batches. The last column has one value per n-gram."""
    buffer, size = [], 0
    for columns in chain(messages, [None]):
        if buffer and (columns is None or size >= _BATCH_NGRAMS):
            batch = [np.hstack(parts) for parts in zip(*buffer, strict=True)]
            buffer, size = [], 0
            yield batch
        if columns is not None:
            buffer.append(columns)
            size += len(columns[-1])


def _serialize_counts(ngrams: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted n-grams and their counts, delta-encoding the contexts.

    Deltas of the second context word restart whenever the first one changes.
    """
    deltas = np.diff(ngrams[:-1], prepend=0)
    deltas[1:] = np.where(deltas[0] == 0, deltas[1:], ngrams[1:-1])
    return parcels.pack(*deltas, ngrams[-1], counts)


def _deserialize_counts(parcel: bytes) -> list[np.ndarray]:
    first_deltas, *second_deltas, words, counts = parcels.unpack(parcel)
    contexts = [np.cumsum(first_deltas)]
    for deltas in second_deltas:
        runs = find_run_offsets(contexts[0])
        prefix_sums = sizes_to_offsets(deltas)
        contexts.append(
            prefix_sums[1:] - np.repeat(prefix_sums[runs[:-1]], np.diff(runs))
        )
    return [stack_ngrams(*contexts, words), counts]


def _merge_counts(payloads: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Merge one or more payloads into sorted, distinct n-grams with their total counts."""
    messages = map(_deserialize_counts, payloads)
    ngrams, counts = next(messages)
    for batch_ngrams, batch_counts in _batch_messages(messages):
        ngrams, counts = _sum_by_key(
            np.hstack((ngrams, batch_ngrams)), np.append(counts, batch_counts)
        )
    return ngrams, counts
