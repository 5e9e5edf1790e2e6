"""Vocabulary fitting and binary bag-of-words encoding.

The vocabulary is a table because it grows with the corpus. If it fits in memory, each document is
encoded row-wise as a sparse vector. Otherwise, the document-term matrix is represented in long
format as (document, term) rows. It is never converted to a dense matrix.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from talkmart.functions.text import terms
from talkmart.operators.relational.ranking import with_rank
from talkmart.operators.relational.skew import broadcast_if_small, lookup_join
from talkmart.sources.scratch import materialize

MIN_DOCUMENTS = 188

# Broadcast threshold for a term table's estimated in-memory size.
BROADCAST_BYTES_SETTING = "spark.talkmart.vocabularyBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

# Per-row overhead in a broadcast hash table, excluding the term (stored as both key and value).
_ROW_OVERHEAD_BYTES = 96


@dataclass(frozen=True)
class DocumentFrequencyLimits:
    """Minimum and maximum document frequency for vocabulary terms.

    The minimum is capped at ``small_corpus_share`` of the corpus size, so that a small corpus
    still yields a vocabulary.
    """

    min_documents: int = MIN_DOCUMENTS
    small_corpus_share: Fraction = Fraction("0.25")
    max_share: Fraction = Fraction("0.95")

    def admit(self, doc_freq: Column, corpus_size: int) -> Column:
        """Check whether ``doc_freq`` is within the limits for ``corpus_size`` documents."""
        min_doc_freq = min(
            self.min_documents, math.ceil(self.small_corpus_share * corpus_size)
        )
        return doc_freq.between(
            max(min_doc_freq, 1), math.floor(self.max_share * corpus_size)
        )


DEFAULT_LIMITS = DocumentFrequencyLimits()


def distinct_terms(documents: DataFrame, text_col: str) -> Column:
    """Tokenize a text column into distinct terms, or return it as is if already tokenized."""
    return (
        F.col(text_col)
        if isinstance(documents.schema[text_col].dataType, ArrayType)
        else terms(text_col)
    )


def explode_terms(documents: DataFrame, text_col: str, *keep_cols: str) -> DataFrame:
    """Explode to one row per document and distinct ``term``, retaining ``keep_cols``."""
    return documents.select(
        *keep_cols, F.explode(distinct_terms(documents, text_col)).alias("term")
    )


def remove_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``term`` is a stop word."""
    return df.join(
        broadcast_if_small(stop_words), F.col("term") == F.col("word"), "left_anti"
    )


def fit_vocabulary(
    documents: DataFrame,
    text_col: str,
    stop_words: DataFrame,
    limits: DocumentFrequencyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return terms within ``limits`` and their ``documents`` counts, excluding stop words."""
    counts = (
        explode_terms(documents, text_col)
        .groupBy("term")
        .agg(F.count("*").alias("documents"))
    )
    filtered = counts.filter(limits.admit(F.col("documents"), documents.count()))
    return remove_stop_words(filtered, stop_words)


def with_term_index(vocabulary: DataFrame) -> DataFrame:
    """Add ``term_index``, the term's zero-based matrix column index in code point order."""
    return with_rank(vocabulary, ["term"], "term_index")


def fits_in_memory(term_table: DataFrame) -> bool:
    """Check whether a materialized term table is small enough to broadcast."""
    max_bytes = term_table.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    estimated_bytes = F.zeroifnull(
        F.sum(2 * F.octet_length("term") + _ROW_OVERHEAD_BYTES)
    )
    return term_table.agg(estimated_bytes).first()[0] <= int(max_bytes)


class TermEncoder:
    """Encodes term arrays as MLlib sparse vectors using an in-memory vocabulary."""

    def __init__(self, vocabulary: Sequence[str]) -> None:
        # MLlib requires at least one term. The empty string is a placeholder that never matches.
        self._vectorizer = CountVectorizerModel.from_vocabulary(
            list(vocabulary) or [""],
            inputCol="_terms",
            outputCol="_vector",
            binary=True,
        )

    def with_vectors(
        self, documents: DataFrame, term_array: Column, output_col: str
    ) -> DataFrame:
        """Add a binary vector with a 1 at the index of each vocabulary term in ``term_array``."""
        tokenized = documents.withColumn("_terms", F.coalesce(term_array, F.array()))
        return (
            self._vectorizer.transform(tokenized)
            .drop("_terms")
            .withColumnRenamed("_vector", output_col)
        )


def join_terms(
    doc_terms: DataFrame,
    term_table: DataFrame,
    document_keys: Sequence[str],
    how: str = "inner",
    on: Sequence[str] = ("term",),
) -> DataFrame:
    """Join (document, term) rows to a materialized term table.

    The (document, term) rows are the largest dataset, so the term table is broadcast if its
    estimated size allows. Otherwise, a shuffle join is used, with frequent terms salted.
    """
    if fits_in_memory(term_table):
        return doc_terms.join(F.broadcast(term_table), list(on), how)
    return lookup_join(doc_terms, term_table, on, document_keys, how)


def bag_of_words(
    documents: DataFrame, text_col: str, key_col: str, vocabulary: DataFrame
) -> DataFrame:
    """Return one row per document and matching term from an indexed vocabulary."""
    joined = join_terms(
        explode_terms(documents, text_col, key_col),
        vocabulary.drop("documents"),
        [key_col],
    )
    return joined.select(key_col, "term", "term_index")


def term_indexes(
    documents: DataFrame, text_col: str, key_col: str, vocabulary: DataFrame
) -> DataFrame:
    """Return one row per document with ``key_col`` and its ``term_indexes`` in ascending order."""
    if fits_in_memory(vocabulary):
        sorted_vocabulary = (
            vocabulary.select("term", "term_index").toArrow().sort_by("term_index")
        )
        encoder = TermEncoder(sorted_vocabulary["term"].to_pylist())
        encoded = encoder.with_vectors(
            documents, distinct_terms(documents, text_col), "_presence"
        )
        indices = F.unwrap_udt("_presence")["indices"].cast("array<bigint>")
        return encoded.select(key_col, indices.alias("term_indexes"))
    doc_terms = documents.select(
        key_col, F.explode_outer(distinct_terms(documents, text_col)).alias("term")
    )
    joined = join_terms(
        doc_terms, vocabulary.select("term", "term_index"), [key_col], "left"
    )
    return joined.groupBy(key_col).agg(
        F.sort_array(F.collect_list("term_index")).alias("term_indexes")
    )


def threshold_sweep(
    documents: DataFrame,
    text_col: str,
    key_col: str,
    stop_words: DataFrame,
    thresholds: Sequence[int],
) -> DataFrame:
    """Count terms, matrix entries and uncovered documents for each minimum document frequency.

    All thresholds are evaluated in the same two passes over the texts.
    """
    loosest_limits = DocumentFrequencyLimits(
        min_documents=min(thresholds), small_corpus_share=Fraction(1)
    )
    vocabulary = materialize(
        fit_vocabulary(documents, text_col, stop_words, loosest_limits)
    )

    # A document is covered as long as its most common term remains in the vocabulary.
    doc_terms = documents.select(
        key_col, F.explode_outer(terms(text_col)).alias("term")
    )
    coverage = (
        join_terms(doc_terms, vocabulary, [key_col], "left")
        .groupBy(key_col)
        .agg(F.zeroifnull(F.max("documents")).alias("covered_up_to"))
        .drop(key_col)
    )
    metrics = [
        F.expr(
            f"""named_struct(
                'min_documents', {threshold:d},
                'vocabulary_size', count_if(documents >= {threshold:d}),
                'entries', zeroifnull(sum(documents) FILTER (WHERE documents >= {threshold:d})),
                'uncovered_rows', count_if(covered_up_to < greatest({threshold:d}, 1)))"""
        )
        for threshold in thresholds
    ]
    return (
        vocabulary.unionByName(coverage, allowMissingColumns=True)
        .agg(F.array(*metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
    )
