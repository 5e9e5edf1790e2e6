"""Train/test splitting, classification metrics and cross-validation."""

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmart.defaults import SEED
from talkmart.operators.classification.naive_bayes import (
    LABELS,
    NaiveBayes,
    document_frequency,
    predict_from_weights,
    document_terms,
)
from talkmart.operators.classification.vocabulary import (
    DEFAULT_LIMITS,
    DocumentFrequencyLimits,
    join_terms,
    explode_terms,
    remove_stop_words,
)
from talkmart.operators.relational.ranking import with_rank
from talkmart.sources.scratch import materialize

TEST_FRACTION = Fraction("0.2")


def with_test_flag(
    df: DataFrame, key_col: str, fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for exactly ``fraction`` of the rows, rounded up.

    The test rows are those with the lowest hashes of the unique integer ``key_col``, so unlike
    ``randomSplit``, the split does not depend on partitioning. Only the keys are sorted to find
    the cutoff.
    """
    sort_key = F.array(F.xxhash64(key_col, F.lit(seed)), key_col)
    ranked = with_rank(
        df.select(sort_key.alias("ticket")), ["ticket"], "place", first=1
    )
    cutoff_row = ranked.filter(
        F.col("place") == math.ceil(fraction * ranked.count())
    ).first()
    cutoff = F.array(*map(F.lit, cutoff_row.ticket if cutoff_row else ()))
    return df.withColumn("is_test", sort_key <= cutoff)


def confusion_matrix(
    df: DataFrame, actual_col: str, predicted_col: str, classes: Sequence
) -> DataFrame:
    """Return the row ``count`` for every (actual, predicted) class pair, including zeros."""
    cells = [
        F.struct(
            F.lit(actual).alias(actual_col),
            F.lit(predicted).alias(predicted_col),
            F.count_if(
                (F.col(actual_col) == actual) & (F.col(predicted_col) == predicted)
            ).alias("count"),
        )
        for actual in classes
        for predicted in classes
    ]
    return df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def classification_metrics(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute TP, FP, FN, TN, accuracy, precision and recall from ``predicted`` and ``label``.

    The positive class is 1. A metric with a zero denominator is 0.
    """
    counts = df.groupBy(*group_cols).agg(
        F.expr("count_if(label = 1 AND predicted = 1) AS tp"),
        F.expr("count_if(label = 0 AND predicted = 1) AS fp"),
        F.expr("count_if(label = 1 AND predicted = 0) AS fn"),
        F.expr("count_if(label = 0 AND predicted = 0) AS tn"),
    )
    return counts.selectExpr(
        "*",
        "zeroifnull(try_divide(tp + tn, tp + fp + fn + tn)) AS accuracy",
        "zeroifnull(try_divide(tp, tp + fp)) AS precision",
        "zeroifnull(try_divide(tp, tp + fn)) AS recall",
    )


def cross_validate(
    train_df: DataFrame,
    stop_words: DataFrame,
    num_folds: int,
    limits: DocumentFrequencyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run k-fold cross-validation, assigning rows to folds by ``row_id``.

    Each fold is evaluated with a vocabulary and model fitted on the other folds. Counts are
    additive, so one pass over the texts trains all the models and a second pass evaluates them.
    """
    df = train_df.withColumn("fold", F.pmod("row_id", F.lit(num_folds)).cast("int"))
    class_counts = df.groupBy("fold", "label").count().collect()
    sizes = Counter({(fold, label): size for fold, label, size in class_counts})

    train_count_exprs = [
        F.expr(
            f"count_if(fold != {fold} AND label = {label}) AS without_{fold}_{label}"
        )
        for fold in range(num_folds)
        for label in LABELS
    ]
    counts = (
        explode_terms(df, "transcript", "fold", "label")
        .groupBy("term")
        .agg(*train_count_exprs)
    )
    counts = materialize(remove_stop_words(counts, stop_words))

    def fit_excluding_fold(fold: int) -> NaiveBayes:
        train_folds = [other for other in range(num_folds) if other != fold]
        class_sizes = tuple(
            sum(sizes[other, label] for other in train_folds) for label in LABELS
        )
        train_counts = counts.selectExpr(
            "term", *(f"without_{fold}_{n} AS documents_{n}" for n in LABELS)
        )
        vocabulary_counts = train_counts.filter(
            limits.admit(document_frequency(), sum(class_sizes))
        )
        return NaiveBayes.from_counts(class_sizes, vocabulary_counts)

    models = [fit_excluding_fold(fold) for fold in range(num_folds)]
    fold_log_odds = [
        m.term_log_odds().withColumn("fold", F.lit(fold))
        for fold, m in enumerate(models)
    ]
    log_odds = materialize(reduce(DataFrame.union, fold_log_odds))

    keys = ["row_id", "fold", "label"]
    weighted_terms = join_terms(
        document_terms(df, "transcript", keys),
        log_odds,
        keys,
        "left",
        on=["fold", "term"],
    )
    priors = F.lit([model.prior_log_odds for model in models])
    metrics = classification_metrics(
        predict_from_weights(weighted_terms, keys, F.get(priors, "fold")), ["fold"]
    )

    vocabulary_sizes = log_odds.groupBy("fold").agg(
        F.count("*").alias("vocabulary_size")
    )
    return (
        metrics.join(vocabulary_sizes, "fold", "left")
        .fillna({"vocabulary_size": 0})
        .select("fold", "vocabulary_size", *metrics.columns[1:])
    )
