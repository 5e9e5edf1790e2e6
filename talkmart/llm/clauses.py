"""Tokenization and encoding for phrase mining. Phrases never cross punctuation or line breaks.

Mining takes many passes, and tokenization and string matching would dominate the cost of each.
Both are therefore done once: frequent words (the head vocabulary) are stored as integer IDs, and
only out-of-vocabulary (OOV) words are stored verbatim.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmart.llm import varints
from talkmart.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    find_run_offsets,
)
from talkmart.llm.text_blocks import Words, map_blocks
from talkmart.llm.workers import ship_package
from talkmart.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"

# Limits on the word count and bytes per word of the broadcast head vocabulary: 20 MB in total.
# Neither limit affects results.
HEAD_SIZE = 500_000
_MAX_HEAD_WORD_LENGTH = 32

# The ID shared by all OOV words. The head vocabulary holds an empty placeholder at this index.
_OTHER = 0

# Each text block is matched against the whole vocabulary, so larger blocks amortize that cost.
_TEXT_BLOCK_BYTES = 2 << 20
_CODE_BLOCK_BYTES = 128 << 10

_IS_CLAUSE_DELIMITER = np.array([byte in b".,;:!?\n\v\f\r" for byte in range(256)])
_IS_WORD_BYTE = ~_IS_CLAUSE_DELIMITER & np.array(
    [byte not in b" \t" for byte in range(256)]
)


def select_language_and_text(docs: DataFrame) -> DataFrame:
    """Select ``lang`` and ``text`` as strings, replacing null languages with ``und``."""
    ship_package(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    return docs.select(lang.alias("lang"), F.col("text").cast("string"))


def tokenize_words(texts: pa.LargeStringArray) -> Words:
    """Lowercase ASCII letters and split a block of texts into words."""
    return Words.of(pc.ascii_lower(texts), _IS_WORD_BYTE)


def encode(
    texts: pa.LargeStringArray, vocabulary: pa.LargeBinaryArray
) -> pa.StructArray:
    """Encode each text as a struct of word ``codes`` and ``others``, its OOV words.

    A word's code is twice its ID, plus one if it is in the same clause as the previous word.
    """
    words = tokenize_words(texts)
    continues_clause = np.ones(len(words) + 1, bool)
    clause_ends = np.flatnonzero(_IS_CLAUSE_DELIMITER.take(words.data))
    continues_clause[0] = continues_clause[
        np.searchsorted(words.starts, clause_ends)
    ] = False

    encoded = words.spellings().dictionary_encode()
    dictionary_indices = pc.index_in(vocabulary, encoded.dictionary)
    ids = np.full(len(encoded.dictionary), _OTHER)
    ids[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
        dictionary_indices.is_valid()
    )
    ids = ids.take(encoded.indices.to_numpy())
    oov_indices = np.flatnonzero(ids == _OTHER)
    oov_words = encoded.dictionary.take(encoded.indices.take(oov_indices)).cast(
        pa.binary()
    )
    return to_struct_array(
        codes=varints.encode(ids << 1 | continues_clause[:-1], words.offsets),
        others=to_list_array(np.searchsorted(oov_indices, words.offsets), oov_words),
    )


@dataclass(frozen=True)
class EncodedTexts:
    """Materialized ``rows`` of ``lang`` and :func:`encode` output, with their head vocabulary."""

    rows: DataFrame
    head: Broadcast[pa.LargeBinaryArray]

    @classmethod
    def of(
        cls, texts: DataFrame, word_counts: DataFrame, head_size: int = HEAD_SIZE
    ) -> Self:
        """Encode the output of :func:`select_language_and_text` using the most frequent words.

        ``word_counts`` is a materialized DataFrame with ``word`` and ``count`` columns.
        """
        head = texts.sparkSession.sparkContext.broadcast(
            _build_head_vocabulary(word_counts, head_size)
        )
        encoded = map_blocks(
            F.col("text"),
            lambda block: encode(block, head.value),
            "struct<codes:binary, others:array<binary>>",
            _TEXT_BLOCK_BYTES,
        )
        rows = texts.select("lang", encoded.alias("coded")).select("lang", "coded.*")
        return cls(materialize(rows), head)


@dataclass(frozen=True)
class Clauses:
    """Word IDs, languages and clause boundaries decoded from a block of encoded texts."""

    numbers: np.ndarray
    others: pa.LargeBinaryArray
    languages: pa.LargeBinaryArray
    language_of: np.ndarray  # Each word's index into languages
    continues: (
        np.ndarray
    )  # Whether each word continues the previous word's clause; False sentinel

    @classmethod
    def in_blocks(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Self]:
        """Decode a partition of :class:`EncodedTexts` rows in blocks of bounded size."""
        for batch in batches:
            starts = sizes_to_offsets(pc.binary_length(batch["codes"]).to_numpy())[:-1]
            for start, end in pairwise(
                find_run_offsets(starts // _CODE_BLOCK_BYTES).tolist()
            ):
                block = batch[start:end]
                codes, offsets = varints.decode(block["codes"])
                languages = block["lang"].dictionary_encode()
                yield cls(
                    numbers=codes >> 1,
                    others=pa.concat_arrays([block["others"].flatten()]).cast(
                        pa.large_binary()
                    ),
                    languages=languages.dictionary.cast(pa.large_binary()),
                    language_of=np.repeat(
                        languages.indices.to_numpy(), np.diff(offsets)
                    ),
                    continues=np.append((codes & 1).astype(bool), False),
                )

    def per_word(self, head_values: np.ndarray, oov_values: np.ndarray) -> np.ndarray:
        """Look up each word in ``head_values`` by ID, filling OOV words from ``oov_values``."""
        values = head_values.take(self.numbers)
        values[self.numbers == _OTHER] = oov_values
        return values


def _build_head_vocabulary(
    word_counts: DataFrame, head_size: int
) -> pa.LargeBinaryArray:
    """Build the head vocabulary, assigning the smallest IDs to the most frequent words.

    The histogram is safe to collect: ``n`` tokens have at most ``sqrt(2 n)`` distinct word counts.
    """
    short_words = word_counts.filter(F.octet_length("word") <= _MAX_HEAD_WORD_LENGTH)
    totals = short_words.groupBy("word").agg(F.sum("count").alias("total"))
    histogram = (
        totals.groupBy("total").count().toArrow().sort_by([("total", "descending")])
    )
    excluded = histogram["total"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > head_size
    ]
    head = totals.filter(F.col("total") > int(excluded.max(initial=0))).toArrow()
    sorted_words = head.sort_by([("total", "descending"), ("word", "ascending")])[
        "word"
    ]
    vocabulary = sorted_words.combine_chunks().cast(pa.large_binary())
    return pa.concat_arrays([pa.array([b""], pa.large_binary()), vocabulary])
