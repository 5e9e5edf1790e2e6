"""Binary multinomial Naive Bayes on term presence features.

A class's score is its log prior plus ``ln((c + 1) / (C + V))`` for each vocabulary term in the
text, where ``c`` is the term's document frequency within the class, ``C`` is the sum of ``c`` over
the vocabulary, and ``V`` is the vocabulary size. MLlib's classifier is not used because it also
smooths the priors and requires the vocabulary to fit in local memory.

Fitting takes two aggregations. Scoring is a row-wise dot product of the sparse term vector and the
weights, falling back to a join only when the vocabulary does not fit in memory.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.operators.classification.vocabulary import (
    DEFAULT_LIMITS,
    TermEncoder,
    DocumentFrequencyLimits,
    fits_in_memory,
    join_terms,
    explode_terms,
    distinct_terms,
    remove_stop_words,
)
from talkmart.schemas import Table
from talkmart.sources.scratch import materialize
from talkmart.sources.tables import literal_table, read_table, write_tables
from talkmart.sources.versions import MODEL, latest_version, new_version

LABELS = (0, 1)

PRIORS = Table("priors", ("label int", "documents bigint", "log_prior double"))
WEIGHTS = Table(
    "weights",
    (
        "term string",
        "documents_0 bigint",
        "documents_1 bigint",
        "log_weight_0 double",
        "log_weight_1 double",
    ),
)

# Treat scores within this tolerance as tied, so summation order cannot decide between equal scores.
_TIE_TOLERANCE = 1e-9


def training_rows(labelled: DataFrame) -> DataFrame:
    """Return the rows with a non-null transcript and a label of 0 or 1."""
    return labelled.filter(
        F.col("transcript").isNotNull() & F.col("label").isin(*LABELS)
    )


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: training row counts per label and the vocabulary's ``WEIGHTS`` table."""

    class_sizes: tuple[int, int]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        stop_words: DataFrame,
        limits: DocumentFrequencyLimits = DEFAULT_LIMITS,
    ) -> Self:
        """Fit the vocabulary and weights on :func:`training_rows`, tokenizing each text once."""
        label_counts = [
            F.count_if(F.col("label") == n).alias(f"documents_{n}") for n in LABELS
        ]
        class_sizes = tuple(train_df.agg(*label_counts).first())
        counts = (
            explode_terms(train_df, "transcript", "label")
            .groupBy("term")
            .agg(*label_counts)
        )
        filtered = counts.filter(limits.admit(document_frequency(), sum(class_sizes)))
        return cls.from_counts(
            class_sizes, materialize(remove_stop_words(filtered, stop_words))
        )

    @classmethod
    def from_counts(cls, class_sizes: tuple[int, int], vocabulary: DataFrame) -> Self:
        """Build a model from a vocabulary with ``documents_0`` and ``documents_1`` counts."""
        log_weights = {}
        for label in LABELS:
            smoothed = f"documents_{label} + 1"
            total = vocabulary.selectExpr(f"sum({smoothed})").scalar()
            log_weights[f"log_weight_{label}"] = F.ln(F.expr(smoothed) / total)
        return cls(class_sizes, vocabulary.withColumns(log_weights))

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Self:
        """Load the latest model version under ``root``."""
        model_dir = latest_version(spark, root).path
        priors = sorted(read_table(spark, model_dir, PRIORS).collect())
        return cls(
            tuple(row.documents for row in priors),
            read_table(spark, model_dir, WEIGHTS),
        )

    def save(self, spark: SparkSession, root: str) -> None:
        """Save the model as a new version, keeping previous versions."""
        priors = list(zip(LABELS, self.class_sizes, self.log_priors, strict=True))
        tables = {PRIORS: literal_table(spark, PRIORS, priors), WEIGHTS: self.weights}
        with new_version(spark, root, MODEL) as model_dir:
            write_tables(spark, model_dir, tables)

    @property
    def log_priors(self) -> list[float]:
        """The log prior of each label, or ``-inf`` for a label with no training rows."""
        total = sum(self.class_sizes)
        return [
            math.log(size / total) if size else -math.inf for size in self.class_sizes
        ]

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds of class 1 versus class 0."""
        return self.log_priors[1] - self.log_priors[0] if any(self.class_sizes) else 0.0

    def term_log_odds(self) -> DataFrame:
        """Return each term's contribution to the ``log_odds`` of class 1."""
        return self.weights.selectExpr(
            "term", "log_weight_1 - log_weight_0 AS log_odds"
        )

    def parameters(self) -> DataFrame:
        """Return the document count, log weight and log prior per term and observed label."""
        label_structs = [
            F.struct(
                F.lit(label).alias("label"),
                F.col(f"documents_{label}").alias("documents"),
                F.col(f"log_weight_{label}").alias("log_weight"),
                F.lit(self.log_priors[label]).alias("log_prior"),
            )
            for label in LABELS
        ]
        params = self.weights.select("term", F.inline(F.array(*label_structs)))
        return params.filter(F.col("log_prior") > -math.inf)

    def predict(
        self, documents: DataFrame, text_col: str, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``key_cols``, ``known_terms``, ``p_positive`` and ``predicted`` per document.

        ``key_cols`` must uniquely identify a document and may include narrow passthrough columns.
        """
        if self.scores_in_row:
            return self.predict_in_row(
                documents, distinct_terms(documents, text_col), key_cols
            )
        return self.predict_terms(
            document_terms(documents, text_col, key_cols), key_cols
        )

    @cached_property
    def scores_in_row(self) -> bool:
        """Whether the vocabulary is small enough for :meth:`predict_in_row`."""
        return fits_in_memory(self.weights)

    def predict_in_row(
        self, documents: DataFrame, term_array: Column, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`predict`, but score each row's ``term_array`` without a shuffle."""
        encoder, product = self._encoder_and_product
        weighted = product.transform(
            encoder.with_vectors(documents, term_array, product.getInputCol())
        )
        term_weights = F.unwrap_udt(product.getOutputCol())["values"]
        total = F.aggregate(term_weights, F.lit(0.0), lambda acc, x: acc + x)
        known_terms = F.size(term_weights).cast("bigint").alias("known_terms")
        log_odds = (total + self.prior_log_odds).alias("log_odds")
        return _to_predictions(
            weighted.select(*keep_cols, known_terms, log_odds), keep_cols
        )

    def predict_terms(self, doc_terms: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Like :meth:`predict`, but score distinct rows from :func:`document_terms`."""
        weighted = join_terms(doc_terms, self.term_log_odds(), key_cols, "left")
        return predict_from_weights(weighted, key_cols, F.lit(self.prior_log_odds))

    @cached_property
    def _encoder_and_product(self) -> tuple[TermEncoder, ElementwiseProduct]:
        terms, log_odds = (
            self.term_log_odds().toArrow().sort_by("term").to_pydict().values()
        )
        scaling = Vectors.dense(log_odds or [0.0])
        product = ElementwiseProduct(
            scalingVec=scaling, inputCol="_presence", outputCol="_odds"
        )
        return TermEncoder(terms), product


def document_frequency() -> Column:
    """Return a term's training document frequency across both labels."""
    return F.expr("documents_0 + documents_1")


def document_terms(
    documents: DataFrame, text_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Explode to one row per document and term. Documents without terms get one null-term row."""
    return documents.select(
        *key_cols, F.explode_outer(distinct_terms(documents, text_col)).alias("term")
    )


def predict_from_weights(
    weighted: DataFrame, key_cols: Sequence[str], prior_log_odds: Column
) -> DataFrame:
    """Classify each document by summing the prior and its terms' log odds. Ties go to class 0."""
    log_odds = (prior_log_odds + F.zeroifnull(F.sum("log_odds"))).alias("log_odds")
    scores = weighted.groupBy(*key_cols).agg(
        F.count("log_odds").alias("known_terms"), log_odds
    )
    return _to_predictions(scores, key_cols)


def _to_predictions(scores: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return scores.selectExpr(
        *key_cols,
        "known_terms",
        "1 / (1 + exp(-log_odds)) AS p_positive",
        f"int(log_odds > {_TIE_TOLERANCE}) AS predicted",
    )
