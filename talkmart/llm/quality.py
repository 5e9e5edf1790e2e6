"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

A line's label depends on its own features and on the features and labels of adjacent lines. A
document's score is the expected fraction of its characters that are in good lines. Blank lines are
ignored, and a null, empty or blank text scores 0. The score depends only on the text.

The model is fitted on a bounded sample of labelled documents. Scoring requires no shuffle.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkmart.llm.arrays import to_list_array, to_struct_array, sizes_to_offsets, owners
from talkmart.llm.crf import ChainCrf
from talkmart.llm.line_features import FEATURES, Lines
from talkmart.llm.text_blocks import map_blocks
from talkmart.sources.scratch import materialize, scratch_scope

# Minimum score for a document to be classified as good.
THRESHOLD = 0.7

# Training sample limits. At about 500 bytes per line, they cap memory usage during fitting.
MAX_TRAINING_DOCS = 5_000
MAX_TRAINING_LINES = 200_000

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class QualityModel:
    """Feature standardization parameters and a CRF. Without a CRF, every line is labelled good."""

    means: np.ndarray
    deviations: np.ndarray
    crf: ChainCrf | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_docs: int = MAX_TRAINING_DOCS,
        max_lines: int = MAX_TRAINING_LINES,
    ) -> Self:
        """Fit the model on documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

        Each line inherits its document's label. Whole documents are sampled in order of their
        hashed ids. Other labels and null ids are ignored, and conflicting labels resolve to 0.
        With no training data, the model rejects only texts that have no non-blank lines.
        """
        features, line_counts, doc_labels = _sample_training_data(
            docs, labels, max_docs, max_lines
        )
        if not len(features):
            return cls(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), None)
        means = features.mean(axis=0)
        deviations = np.maximum(features.std(axis=0), 0.05)
        # Labels are constant within a document. Concatenate documents in pairs so the CRF sees
        # good/bad transitions and does not learn to assign one label to a whole document.
        offsets = np.append(sizes_to_offsets(line_counts)[:-1:2], len(features))
        inputs = _add_neighbour_features((features - means) / deviations, offsets)
        crf = ChainCrf.fit(
            inputs, np.repeat(doc_labels, line_counts), offsets, _L2_PENALTY
        )
        return cls(means, deviations, crf)

    def score(self, text: Column) -> Column:
        """Return the quality score of a text, from 0 to 1."""

        def score_block(texts: pa.Array) -> pa.Array:
            lines = Lines.of(texts)
            doc_indices = owners(lines.offsets)
            good_chars = np.bincount(
                doc_indices, self._p_good(lines) * lines.lengths, len(texts)
            )
            total_chars = np.bincount(doc_indices, lines.lengths, len(texts))
            # Round off floating-point noise, which depends on a text's position in its block.
            return pa.array(np.round(good_chars / np.maximum(total_chars, 1), 9))

        return map_blocks(text, score_block, "double")

    def label_lines(self, text: Column) -> Column:
        """Return each non-blank line's zero-based line number and probability of being good."""

        def label_block(texts: pa.Array) -> pa.Array:
            lines = Lines.of(texts)
            labels = to_struct_array(
                line=lines.numbers, p_good=np.round(self._p_good(lines), 9)
            )
            return to_list_array(lines.offsets, labels)

        return map_blocks(
            text, label_block, "array<struct<line:bigint, p_good:double>>"
        )

    def _p_good(self, lines: Lines) -> np.ndarray:
        if self.crf is None:
            return np.ones(len(lines.features))
        inputs = _add_neighbour_features(
            (lines.features - self.means) / self.deviations, lines.offsets
        )
        return self.crf.marginals(inputs, lines.offsets)


def filter_by_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, preserving duplicates and all columns."""
    return docs.filter(model.score(F.col("text")) >= threshold)


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add a bias term and the adjacent lines' features, zero-padded at sequence boundaries."""
    sequence_ids = owners(offsets)
    same_sequence = (sequence_ids[1:] == sequence_ids[:-1])[:, None]
    prev_features = np.zeros_like(features)
    next_features = np.zeros_like(features)
    prev_features[1:], next_features[:-1] = (
        features[:-1] * same_sequence,
        features[1:] * same_sequence,
    )
    return np.column_stack(
        (np.ones(len(features)), features, prev_features, next_features)
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_lines: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample labelled documents and return their line features, line counts and labels."""

    def extract_flat_features(texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        return to_list_array(lines.offsets * len(FEATURES), lines.features.ravel())

    sampled_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.xxhash64("doc_id").alias("draw"),
        )
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy("draw")
        .limit(max_docs)
    )
    with scratch_scope(docs.sparkSession):
        sample_df = materialize(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels_df), "doc_id")
            .groupBy("draw", "label")
            .agg(F.min("text").alias("text"))
            .withColumn("lines", F.regexp_count("text", F.lit("\n")) + 1)
        )
        cumulative_lines = F.sum("lines").over(Window.orderBy("draw"))
        within_limit_df = (
            sample_df.filter(F.col("lines") <= max_lines)
            .select("draw", cumulative_lines.alias("lines_so_far"))
            .filter(F.col("lines_so_far") <= max_lines)
        )
        features = map_blocks(
            F.col("text"), extract_flat_features, "array<double>"
        ).alias("features")
        training_df = sample_df.join(F.broadcast(within_limit_df), "draw").select(
            "draw", "label", features
        )
        table = training_df.toArrow().sort_by("draw")
    return (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES)),
        pc.list_value_length(table["features"]).to_numpy() // len(FEATURES),
        table["label"].to_numpy(),
    )
