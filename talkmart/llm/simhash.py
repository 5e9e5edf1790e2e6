"""Near-duplicate document detection with SimHash (Charikar, 2002).

Text is split into words on whitespace, with A-Z lowercased. Each shingle of consecutive words,
including duplicates, is hashed with XXH64, and a fingerprint bit is set if it is set in more than
half of the hashes. A text shorter than the shingle size is treated as one shingle. Null texts and
texts without words have fingerprint 0, so they are all duplicates of each other.

Documents are linked if their fingerprints are within a maximum Hamming distance, and each connected
component is a group. Identical fingerprints are deduplicated first, so the number of exact
duplicates does not matter.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from talkmart.llm.anchors import find_hamming_edges
from talkmart.llm.arrays import sizes_to_offsets, ranges
from talkmart.llm.components import find_connected_components
from talkmart.llm.expressions import document_key, get_unused_column_name
from talkmart.llm.text_blocks import NON_WHITESPACE, Words, map_blocks
from talkmart.operators.relational.skew import lookup_join
from talkmart.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a signed integer."""
    return map_blocks(
        text, lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )


def find_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    The component id is the smallest ``doc_id`` in the group, and is null only if all of them are.
    """
    fingerprints, groups = _group_by_fingerprint(docs, shingle_words, max_distance)
    joined = lookup_join(fingerprints, groups, ["fingerprint"], spread_by=["key"])
    return joined.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group, breaking ties by the smallest text hash."""
    _fingerprints, groups = _group_by_fingerprint(docs, shingle_words, max_distance)
    key_col = get_unused_column_name(docs, "key")
    rank_col = get_unused_column_name(docs, "copy")
    canonical_keys = groups.filter("leads").select(F.col("first").alias(key_col))
    # Duplicate rows are dropped before the shuffle. The window and the join share that shuffle
    # only if the key already has the materialized key's type, in which every field is nullable.
    return (
        docs.withColumn(
            key_col, document_key().cast(canonical_keys.schema[key_col].dataType)
        )
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
        )
        .filter(F.col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``key`` and ``fingerprint``, and each fingerprint's group.

    A group is identified by its smallest key, ``first``. ``leads`` is true for the fingerprint of
    the document with that key.
    """
    simhash = fingerprint(F.col("text"), shingle_words)
    fingerprints = materialize(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    roots = find_connected_components(
        find_hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    components = materialize(
        distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).select("fingerprint", "key", F.coalesce("root", "fingerprint").alias("root"))
    )
    canonical_keys = components.groupBy("root").agg(F.min("key").alias("first"))
    groups = lookup_join(
        components, canonical_keys, ["root"], spread_by=["fingerprint"]
    )
    return fingerprints, groups.selectExpr(
        "fingerprint", "first", "key = first AS leads"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, counts = _shingle_hashes(
        Words.of(pc.ascii_lower(texts), NON_WHITESPACE), shingle_words
    )
    non_empty_rows = np.flatnonzero(counts)
    starts = sizes_to_offsets(counts)[non_empty_rows]
    thresholds = counts[non_empty_rows] // 2
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        is_set = np.add.reduceat(hashes >> bit & 1, starts) > thresholds
        fingerprints[non_empty_rows] |= is_set.astype(np.int64) << bit
    return pa.array(fingerprints)


def _shingle_hashes(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count of each text."""
    # Normalize to exactly one space after each word, so every shingle is a contiguous byte slice.
    data = words.data.copy()
    keep_mask = NON_WHITESPACE.take(words.data)
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    normalized = data[keep_mask].tobytes()
    offsets = sizes_to_offsets(words.ends - words.starts + 1)

    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    starts = ranges(words.offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    slices = map(slice, memoryview(offsets[starts]), memoryview(offsets[ends] - 1))
    hashes = map(xxh64_intdigest, map(normalized.__getitem__, slices), repeat(_SEED))
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64), shingle_counts
