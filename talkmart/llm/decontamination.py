"""Detect and remove benchmark contamination in training documents.

Texts are ASCII-lowercased and compared as words: runs of letters, digits and non-ASCII characters.
The hashes of the benchmark's word windows (n-grams) are broadcast, each document's windows are
looked up in them, and every hit is verified word by word. This does not shuffle the documents, and
they are never copied. A small benchmark's words are broadcast with its hashes, so hits are verified
during the scan. Large benchmarks are handled by :mod:`talkmart.llm.benchmark_windows`.

A benchmark has the columns ``item_id`` and ``text``. An item shorter than the window size forms a
single shorter window, and an item without words matches nothing. Items that share an ID are
reported once. An item with a null ID produces hits but is omitted from ``item_ids``.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from talkmart.llm import benchmark_windows
from talkmart.llm.arrays import to_list_array, to_struct_array, sizes_to_offsets, ranges
from talkmart.llm.benchmark_windows import (
    get_item_windows,
    rolling_hashes,
    row_key,
    tokenize_words,
)
from talkmart.llm.expressions import (
    merge_spans,
    replace_spans,
    get_unused_column_name,
    with_text,
)
from talkmart.llm.text_blocks import Words, code_point_starts, map_blocks
from talkmart.operators.relational.skew import broadcast_if_small

WINDOW_WORDS = 10

# Maximum benchmark text size for the broadcast word index, which is about 15 times larger.
INDEX_BYTES = 4 << 20

_FILTER_BITS = 22
_SPANS_SCHEMA = "array<struct<start:int, end:int>>"
_MATCHES_SCHEMA = f"struct<n_words:bigint, word_spans:{_SPANS_SCHEMA}, spans:{_SPANS_SCHEMA}, item_ids:array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Report each document's overlap with the benchmark.

    Output columns are ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window),
    ``item_ids`` (sorted strings) and ``spans`` (code points, end exclusive). A null or empty text
    has no words. Each row is matched independently on its full text. Other columns are dropped.
    """
    items = _select_benchmark_items(benchmark)
    if (matches := _build_matches_column(items, window_words, index_bytes)) is not None:
        annotated = docs.select("doc_id", matches.alias("matches")).select(
            "doc_id", "matches.*"
        )
    else:
        rows, matched = benchmark_windows.search(docs, items, window_words)
        array_cols = {name: F.coalesce(name, F.array()) for name in matched.columns[1:]}
        annotated = rows.join(broadcast_if_small(matched), "key", "left").withColumns(
            array_cols
        )
    n_hit = F.aggregate(
        merge_spans(F.col("word_spans")),
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return annotated.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.sort_array(F.array_distinct("item_ids")).alias("item_ids"),
        merge_spans(F.col("spans")).alias("spans"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Remove the contaminated documents, or only their matching spans.

    Clean documents and those with null or empty text are unchanged. Duplicate rows are treated
    identically, and other columns pass through unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"Remove 'documents' or 'spans', not {remove!r}.")
    items = _select_benchmark_items(benchmark)
    spans_col = get_unused_column_name(docs, "matches")
    key_col = get_unused_column_name(docs, "key")
    if (matches := _build_matches_column(items, window_words, index_bytes)) is not None:
        annotated = docs.withColumn(spans_col, matches["spans"])
    else:
        _, matched = benchmark_windows.search(docs, items, window_words)
        hits = broadcast_if_small(
            matched.select("key", "spans").toDF(key_col, spans_col)
        )
        annotated = (
            docs.withColumn(key_col, row_key())
            .join(hits, key_col, "left")
            .drop(key_col)
        )
    spans = F.coalesce(spans_col, F.array())
    if remove == "documents":
        return annotated.filter(F.size(spans) == 0).drop(spans_col)
    return with_text(annotated, replace_spans(F.col("text"), spans, "")).drop(spans_col)


def _select_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.filter("text IS NOT NULL").select(
        F.col("item_id").cast("string"), "text"
    )


def _build_matches_column(
    items: DataFrame, window_words: int, index_bytes: int
) -> Column | None:
    """Build a column of verified matches in ``text``, or None if items exceed ``index_bytes``."""
    total_bytes = F.zeroifnull(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1)
    )
    if items.agg(total_bytes).first()[0] > index_bytes:
        return None
    sc = items.sparkSession.sparkContext
    index = sc.broadcast(_WindowIndex.of(items.collect(), window_words))
    return map_blocks(
        F.col("text"), lambda texts: index.value.scan(texts), _MATCHES_SCHEMA
    )


def _get_filter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


@dataclass(frozen=True)
class _WindowIndex:
    """An index of deduplicated benchmark windows, sorted by hash."""

    vocabulary: pa.Array
    hash_filter: np.ndarray  # Prefilter marking which hash prefixes are present
    hashes: np.ndarray
    windows: np.ndarray  # One zero-padded row of 1-based word IDs per window
    lengths: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray  # Each window's indices into item_ids
    item_ids: list[str | None]

    @classmethod
    def of(cls, rows: Sequence[Row], window_words: int) -> Self:
        texts = pa.array([row.text for row in rows], pa.large_string())
        words = tokenize_words(texts)
        encoded = words.spellings().dictionary_encode()
        word_ids = encoded.indices.to_numpy() + 1

        starts, lengths, items = get_item_windows(words, window_words)
        windows = np.zeros((len(starts), window_words), np.int32)
        hashes = np.zeros(len(starts), np.uint64)
        for length, ngram_hashes in rolling_hashes(word_ids, window_words):
            is_active = lengths >= length
            windows[is_active, length - 1] = word_ids[starts[is_active] + length - 1]
            hashes[is_active] = ngram_hashes[starts[is_active]]

        order = np.lexsort((*windows.T, hashes))
        group_starts = np.flatnonzero(
            np.diff(windows[order], axis=0, prepend=0).any(axis=1)
        )
        unique_indices = order[group_starts]
        hash_filter = np.zeros(1 << _FILTER_BITS, bool)
        hash_filter[_get_filter_indices(hashes)] = True
        return cls(
            vocabulary=encoded.dictionary,
            hash_filter=hash_filter,
            hashes=hashes[unique_indices],
            windows=windows[unique_indices],
            lengths=lengths[unique_indices],
            item_offsets=np.append(group_starts, len(order)),
            items=items[order],
            item_ids=[row.item_id for row in rows],
        )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the benchmark matches for each text."""
        words = tokenize_words(texts)
        starts, windows = self._occurrences(words)
        ends = starts + self.lengths[windows]
        docs = np.searchsorted(words.offsets, starts, "right") - 1
        within_text = ends <= words.offsets[docs + 1]
        return to_struct_array(
            n_words=np.diff(words.offsets),
            **_merge_windows_into_spans(
                words, docs[within_text], starts[within_text], ends[within_text]
            ),
            item_ids=self._item_ids(
                len(texts), docs[within_text], windows[within_text]
            ),
        )

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and window index of each verified hit, sorted by start."""
        word_ids = (
            pc.index_in(words.spellings(), self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        hits = [np.empty((2, 0), np.int64)]
        for length, hashes in rolling_hashes(word_ids, self.windows.shape[1]):
            if length not in self.lengths:
                continue
            starts = np.flatnonzero(self.hash_filter[_get_filter_indices(hashes)])
            first_match = np.searchsorted(self.hashes, hashes[starts])
            match_counts = (
                np.searchsorted(self.hashes, hashes[starts], "right") - first_match
            )
            starts = np.repeat(starts, match_counts)
            windows = ranges(first_match, match_counts)
            verified = self.lengths[windows] == length
            for position in range(length):
                verified &= (
                    word_ids[starts + position] == self.windows[windows, position]
                )
            hits.append(np.stack((starts[verified], windows[verified])))
        starts, windows = np.concatenate(hits, axis=1)
        order = np.argsort(starts)
        return starts[order], windows[order]

    def _item_ids(
        self, num_docs: int, docs: np.ndarray, windows: np.ndarray
    ) -> pa.ListArray:
        ids_by_doc = defaultdict(set)
        offsets = sizes_to_offsets(np.bincount(docs, minlength=num_docs))
        for doc in np.unique(docs).tolist():
            doc_windows = np.unique(windows[offsets[doc] : offsets[doc + 1]])
            starts = self.item_offsets[doc_windows]
            ends = self.item_offsets[doc_windows + 1]
            items = np.unique(self.items[ranges(starts, ends - starts)])
            ids_by_doc[doc] = {self.item_ids[item] for item in items.tolist()} - {None}
        return pa.array(
            [list(ids_by_doc[doc]) for doc in range(num_docs)], pa.list_(pa.string())
        )


def _merge_windows_into_spans(
    words: Words, docs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.ListArray]:
    """Merge overlapping windows and return each text's spans as word and code point offsets."""
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    boundaries = np.flatnonzero(is_new_span)
    docs = docs[boundaries]
    starts = starts[boundaries]
    ends = np.maximum.reduceat(ends, boundaries)
    offsets = np.searchsorted(docs, np.arange(len(words.offsets)))

    def to_relative_spans(
        origin: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> pa.ListArray:
        start = (start - origin).astype(np.int32)
        end = (end - origin).astype(np.int32)
        return to_list_array(offsets, to_struct_array(start=start, end=end))

    byte_offsets = (
        words.text_offsets[docs],
        words.starts[starts],
        words.ends[ends - 1],
    )
    return {
        "word_spans": to_relative_spans(words.offsets[docs], starts, ends),
        "spans": to_relative_spans(
            *np.searchsorted(code_point_starts(words.data), byte_offsets)
        ),
    }
