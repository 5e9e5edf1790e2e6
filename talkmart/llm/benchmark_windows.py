"""Extract benchmark word windows (n-grams) and match them when too large to broadcast as text.

Only the windows' 8-byte hashes are broadcast. A scan finds the few candidate positions with a
matching hash, and a join to the windows table on the window text removes false positives.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    owners,
    ranges,
)
from talkmart.llm.expressions import document_key
from talkmart.llm.text_blocks import (
    ALPHANUMERIC,
    Words,
    iter_blocks,
    code_point_starts,
    map_blocks,
    range_hashes,
)
from talkmart.llm.workers import ship_package
from talkmart.operators.relational.skew import lookup_join
from talkmart.sources.scratch import materialize

# Maximum hashes per broadcast: 128 MB, for about 100 MB of benchmark text. More need extra scans.
HASHES_PER_SCAN = 1 << 24

_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SPAN = "struct<start:int, end:int>"
_HIT = f"struct<window:binary, word_span:{_SPAN}, span:{_SPAN}>"


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into ASCII-lowercased alphanumeric words for matching."""
    return Words.of(pc.ascii_lower(texts), ALPHANUMERIC)


def get_item_windows(
    words: Words, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's start word index, length and item index for a block of items."""
    word_counts = np.diff(words.offsets)
    window_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window_words + 1, 1), 0
    )
    items = owners(sizes_to_offsets(window_counts))
    return (
        ranges(words.offsets[:-1], window_counts),
        np.minimum(word_counts, window_words)[items],
        items,
    )


def rolling_hashes(codes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length up to ``longest`` with the hashes of all windows of that length."""
    codes = codes.astype(np.uint64)
    hashes = np.zeros(len(codes) + 1, np.uint64)
    for length in range(1, min(longest, len(codes)) + 1):
        hashes = (hashes[:-1] + codes[length - 1 :]) * _HASH_MULTIPLIER
        yield length, hashes


def row_key() -> Column:
    """Return the join key that identifies a document in the results of :func:`search`."""
    return document_key().cast("string")


def search(
    docs: DataFrame, items: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Find benchmark windows in documents and return two materialized DataFrames.

    Both omit the text and have :func:`row_key` as ``key``. The first has every row's ``doc_id`` and
    ``n_words``. The second has ``word_spans``, ``spans`` and ``item_ids`` for each matched key.
    """
    ship_package(docs.sparkSession)
    windows = materialize(_build_benchmark_windows(items, window_words))
    window_count, lengths = windows.agg(F.count("*"), F.collect_set("length")).first()
    num_scans = max(math.ceil(window_count / HASHES_PER_SCAN), 1)
    scan_results = []
    for bucket in range(num_scans):
        hashes = (
            windows.filter(F.pmod(F.xxhash64("hash"), num_scans) == bucket)
            .select("hash")
            .distinct()
        )
        scan_results.append(
            _scan_documents(docs, np.sort(hashes.toArrow()["hash"].to_numpy()), lengths)
        )

    hits = reduce(DataFrame.union, scan_results).select("key", F.inline("hits"))
    verified = lookup_join(
        hits, windows.select("window", "item_ids"), ["window"], ["key"]
    )
    matches = verified.groupBy("key").agg(
        F.collect_set("word_span").alias("word_spans"),
        F.collect_set("span").alias("spans"),
        F.flatten(F.collect_set("item_ids")).alias("item_ids"),
    )
    return scan_results[0].drop("hits"), materialize(matches)


def _build_benchmark_windows(items: DataFrame, window_words: int) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_blocks(batch["text"]):
                words = tokenize_words(texts)
                starts, lengths, item_indices = get_item_windows(words, window_words)
                hashes = np.zeros(len(starts), np.int64)
                for length, window_hashes in _hash_windows(words, window_words):
                    hashes[lengths == length] = window_hashes[starts[lengths == length]]
                ids = batch["item_id"][rows].take(item_indices)
                window_texts = _join_window_words(words, starts, lengths)
                names = ["item_id", "window", "length", "hash"]
                yield pa.record_batch([ids, window_texts, lengths, hashes], names)

    windows = items.mapInArrow(
        extract_windows, "item_id string, window binary, length bigint, hash bigint"
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return windows.groupBy("window", "length", "hash").agg(item_ids)


def _scan_documents(
    docs: DataFrame, sorted_hashes: np.ndarray, lengths: Sequence[int]
) -> DataFrame:
    hashes_bc = docs.sparkSession.sparkContext.broadcast(sorted_hashes)

    def scan_block(texts: pa.Array) -> pa.StructArray:
        words = tokenize_words(texts)
        text_indices = owners(words.offsets)
        hit_spans = [np.empty((2, 0), np.int64)]
        for length, hashes in _hash_windows(
            words, max(lengths) if len(hashes_bc.value) else 0
        ):
            if length in lengths:
                nearest = hashes_bc.value.take(
                    np.searchsorted(hashes_bc.value, hashes), mode="clip"
                )
                in_same_text = text_indices[: len(hashes)] == text_indices[length - 1 :]
                hit_spans.append(
                    np.flatnonzero((nearest == hashes) & in_same_text) + [[0], [length]]
                )
        starts, ends = np.unique(np.concatenate(hit_spans, axis=1), axis=1)

        def to_relative_span(
            origin: np.ndarray, start: np.ndarray, end: np.ndarray
        ) -> pa.StructArray:
            return to_struct_array(
                start=np.int32(start - origin), end=np.int32(end - origin)
            )

        byte_offsets = (
            words.text_offsets[text_indices[starts]],
            words.starts[starts],
            words.ends[ends - 1],
        )
        hits = to_struct_array(
            window=_join_window_words(words, starts, ends - starts),
            word_span=to_relative_span(
                words.offsets[text_indices[starts]], starts, ends
            ),
            span=to_relative_span(
                *np.searchsorted(code_point_starts(words.data), byte_offsets)
            ),
        )
        hits_per_text = to_list_array(np.searchsorted(starts, words.offsets), hits)
        return to_struct_array(n_words=np.diff(words.offsets), hits=hits_per_text)

    scan_result = map_blocks(
        F.col("text"), scan_block, f"struct<n_words:bigint, hits:array<{_HIT}>>"
    )
    scanned = docs.select("doc_id", row_key().alias("key"), scan_result.alias("found"))
    materialized = materialize(scanned.select("doc_id", "key", "found.*"))
    hashes_bc.destroy()
    return materialized


def _hash_windows(words: Words, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    codes = range_hashes(words.data, words.starts, words.ends)
    return (
        (length, hashes.view(np.int64))
        for length, hashes in rolling_hashes(codes, longest)
    )


def _join_window_words(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    word_bytes = words.spellings().take(ranges(starts, lengths)).cast(pa.binary())
    return pc.binary_join(to_list_array(sizes_to_offsets(lengths), word_bytes), b" ")
