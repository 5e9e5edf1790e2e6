"""Importance resampling to select documents that resemble a target corpus.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A
text's features are its word n-grams (n = 1 to 3), hashed into buckets. A bucket's gain is the log
ratio of its smoothed relative frequency in the target to that in the source, and a document's
weight is the sum of its features' gains. Adding Gumbel noise and taking the top scores yields a
weighted sample without replacement.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Gains and noise are
fixed-point integers (thousandths), so scores do not depend on summation order. The texts are
scanned twice and never shuffled; only the sampled documents' numeric columns are sorted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.defaults import SEED
from talkmart.llm import quickselect
from talkmart.llm.arrays import to_struct_array, sizes_to_offsets
from talkmart.llm.expressions import document_key
from talkmart.llm.ngram_checksums import compute_ngram_checksums
from talkmart.llm.text_blocks import ALPHANUMERIC, Words, iter_blocks, map_blocks
from talkmart.llm.workers import ship_package
from talkmart.operators.relational.ranking import with_rank
from talkmart.operators.relational.skew import lookup_join
from talkmart.session import run_concurrently
from talkmart.sources.scratch import materialize

BUCKETS = 10_000
LONGEST_RUN = 3
SHARE = Fraction(5, 100)
MIN_WORDS = 20

# Capped because the full gains array is sent to every task, at eight bytes per bucket.
_MAX_BUCKETS = 1 << 22
_SCALE = 1000


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket gains (log ratios) for hashed n-grams of up to ``longest_run`` words."""

    gains: np.ndarray
    longest_run: int = LONGEST_RUN

    @classmethod
    def fit(
        cls,
        source: DataFrame,
        target: DataFrame,
        buckets: int = BUCKETS,
        max_ngram_size: int = LONGEST_RUN,
    ) -> Self:
        """Fit on the n-gram counts of both ``text`` columns. Empty input is treated as uniform."""
        if not 0 < buckets <= _MAX_BUCKETS:
            raise ValueError(
                f"There can be 1 to {_MAX_BUCKETS} buckets, not {buckets}."
            )
        ship_package(source.sparkSession)
        source_counts, target_counts = run_concurrently(
            source.sparkSession,
            lambda: _bucket_counts(source, buckets, max_ngram_size) + 1,
            lambda: _bucket_counts(target, buckets, max_ngram_size) + 1,
        )
        ratios = (target_counts * float(source_counts.sum())) / (
            source_counts * float(target_counts.sum())
        )
        gains = [math.floor(_SCALE * math.log(ratio)) for ratio in ratios.tolist()]
        return cls(np.array(gains, np.int64), max_ngram_size)

    def weigh(self, text: Column) -> Column:
        """Return a text's ``n_words``, ``n_features`` and ``weight``; all 0 if null or empty."""

        def compute_block_weights(texts: pa.Array) -> pa.StructArray:
            words = _tokenize(texts)
            feature_counts, gains = np.zeros((2, len(words)), np.int64)
            for hashes, is_valid in compute_ngram_checksums(words, self.longest_run):
                feature_counts += is_valid
                gains += self.gains.take(hashes % len(self.gains)) * is_valid
            return to_struct_array(
                n_words=np.diff(words.offsets),
                n_features=np.diff(sizes_to_offsets(feature_counts)[words.offsets]),
                weight=np.diff(sizes_to_offsets(gains)[words.offsets]),
            )

        result_type = "struct<n_words:bigint, n_features:bigint, weight:bigint>"
        return map_blocks(text, compute_block_weights, result_type)


def draw(
    docs: DataFrame,
    model: ImportanceModel,
    fraction: Fraction = SHARE,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Score every document and rank those selected for the sample.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` per row.
    Among rows with at least ``min_words`` words, the top ``fraction`` by score (rounded down) is
    ranked from 1. All other rows, including null and empty texts, have a null rank. Ties are broken
    by ascending id, nulls last. Duplicate rows get equal scores and consecutive ranks, so the
    sample may include only some of them. A null id gets the same noise as an empty id. Texts are
    never truncated, other columns are dropped, and an empty input returns no rows.
    """
    return _sample_documents(docs, model, fraction, min_words, seed).drop("key")


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: Fraction = SHARE,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the documents that :func:`draw` samples for ``target``, with all columns unchanged.

    Unlike in :func:`draw`, all duplicates of a row are kept if any one of them is sampled.
    """
    ranked_df = _sample_documents(
        docs, ImportanceModel.fit(docs, target), fraction, min_words, seed
    )
    sampled_keys_df = (
        ranked_df.filter(F.col("rank").isNotNull())
        .select(F.col("key").cast("string"))
        .distinct()
    )
    keyed_df = docs.select(
        document_key().cast("string").alias("key"),
        F.spark_partition_id().alias("origin"),
        F.struct("*").alias("row"),
    )
    return lookup_join(keyed_df, sampled_keys_df, ["key"], spread_by=["origin"]).select(
        "row.*"
    )


def _sample_documents(
    docs: DataFrame,
    model: ImportanceModel,
    fraction: Fraction,
    min_words: int,
    seed: int,
) -> DataFrame:
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share to draw lies between 0 and 1, not at {fraction}.")
    weighted_df = docs.select(
        "doc_id",
        document_key().alias("key"),
        model.weigh(F.col("text")).alias("weighed"),
    ).select("doc_id", "key", "weighed.*")
    score = F.col("weight") + _gumbel_noise(seed)
    scored_df = materialize(
        weighted_df.withColumns(
            {"score": score, "serial": F.monotonically_increasing_id()}
        )
    )

    sort_cols = [
        -F.col("score"),
        F.col("doc_id").isNull(),
        F.zeroifnull("doc_id"),
        F.col("key.text_hash"),
        F.col("serial"),
    ]
    sort_key = F.array(*(col.cast("bigint") for col in sort_cols))
    is_eligible = F.col("n_words") >= min_words
    unranked_df = scored_df.withColumn("rank", F.lit(None).cast("bigint"))
    k = math.floor(fraction * scored_df.filter(is_eligible).count())
    if k == 0:
        return unranked_df.drop("serial")
    cutoff_key = quickselect.kth_smallest(scored_df.filter(is_eligible), sort_key, k)
    is_sampled = is_eligible & (sort_key <= quickselect.key_literal(cutoff_key))
    sampled_df = with_rank(scored_df.filter(is_sampled), sort_cols, "rank", first=1)
    return unranked_df.filter(~is_sampled).unionByName(sampled_df).drop("serial")


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from only the seed and ``doc_id``, so task retries are deterministic."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_SCALE * F.ln(-F.ln(uniform)))


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), ALPHANUMERIC)


def _bucket_counts(rows: DataFrame, buckets: int, max_ngram_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for _rows, texts in (
            block for batch in batches for block in iter_blocks(batch["text"])
        ):
            for hashes, is_valid in compute_ngram_checksums(
                _tokenize(texts), max_ngram_size
            ):
                counts += np.bincount(hashes[is_valid] % buckets, minlength=buckets)
        bucket_ids = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": bucket_ids, "features": counts[bucket_ids]})

    texts_df = rows.select(F.col("text").cast("string"))
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "bucket bigint, features bigint"
    )
    bucket_ids, feature_counts = (
        partial_counts_df.groupBy("bucket").sum("features").toArrow().columns
    )
    totals = np.zeros(buckets, np.int64)
    totals[bucket_ids.to_numpy()] = feature_counts.to_numpy()
    return totals
