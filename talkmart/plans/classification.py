"""Training, evaluation and inference jobs for the sentiment classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.defaults import SEED
from talkmart.functions.labels import SENTIMENT_LABELS
from talkmart.functions.text import terms
from talkmart.operators.classification import evaluation, ratings, vocabulary
from talkmart.operators.classification.naive_bayes import (
    LABELS,
    NaiveBayes,
    training_rows,
)
from talkmart.operators.classification.ratings import (
    MIN_CONFIDENCE,
    has_text,
    predicted_rating,
)
from talkmart.operators.classification.vocabulary import (
    MIN_DOCUMENTS,
    DocumentFrequencyLimits,
)
from talkmart.operators.ingest.responses import latest_successes, parse_responses
from talkmart.plans.models import (
    fit_sentiment_model,
    load_or_train_sentiment_model,
    sentiment_root,
)
from talkmart.schemas import COMMENTS, LABELLED_TRANSCRIPTS, RESPONSES, VIDEOS
from talkmart.session import run_concurrently
from talkmart.sources.scratch import materialize, scratch_dir
from talkmart.sources.tables import (
    read_repartitioned,
    read_stop_words,
    read_table,
    write_table,
    write_tables,
)


def train_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    min_documents: int = MIN_DOCUMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Train, evaluate and save the classifier using an 80/20 split of the labelled transcripts.

    Writes the test set's ``confusion_matrix`` and a ``training_report`` with sizes, accuracy,
    precision and recall. Returns every labelled row with ``is_test`` and its prediction.
    """
    out_dir = out_dir or scratch_dir(spark, "sentiment-training")
    # Splitting, fitting and evaluation all reuse the tokenized rows, so the text is read once.
    tokenized = _read_training_rows(spark, data_dir).withColumn(
        "transcript", terms("transcript")
    )
    dataset = evaluation.with_test_flag(materialize(tokenized), "row_id", seed=seed)
    model = NaiveBayes.fit(
        dataset.filter("NOT is_test"),
        read_stop_words(spark, data_dir),
        DocumentFrequencyLimits(min_documents),
    )
    keys = ["row_id", "label", "is_test"]
    predictions, _ = run_concurrently(
        spark,
        lambda: materialize(
            model.predict(dataset, "transcript", keys).select(*keys, "predicted")
        ),
        lambda: model.save(spark, sentiment_root(model_dir or out_dir)),
    )

    test_predictions = predictions.filter("is_test")
    report = evaluation.classification_metrics(test_predictions).select(
        F.lit(sum(model.class_sizes)).cast("bigint").alias("training_rows"),
        F.expr("tp + fp + fn + tn AS test_rows"),
        model.weights.agg(F.count("*")).scalar().alias("vocabulary_size"),
        "*",
    )
    confusion = evaluation.confusion_matrix(
        test_predictions, "label", "predicted", LABELS
    )
    write_tables(
        spark, out_dir, {"training_report": report, "confusion_matrix": confusion}
    )
    return predictions


def sentiment_cross_validation(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Run k-fold cross-validation on the labelled transcripts and return metrics per fold."""
    stop_words = read_stop_words(spark, data_dir)
    return evaluation.cross_validate(
        _read_training_rows(spark, data_dir),
        stop_words,
        folds,
        DocumentFrequencyLimits(min_documents),
    )


def sentiment_model_weights(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on all labelled transcripts, save the model and return its reloaded parameters."""
    model_root = sentiment_root(model_dir or scratch_dir(spark, "models"))
    fit_sentiment_model(spark, data_dir).save(spark, model_root)
    return NaiveBayes.load(spark, model_root).parameters()


def sentiment_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Build and write the classifier's vocabulary, with term indexes and document frequencies."""
    vocab = _build_indexed_vocabulary(spark, data_dir, min_documents)
    return write_table(vocab, out_dir or scratch_dir(spark, "vocabulary"), "vocabulary")


def bag_of_words(
    spark: SparkSession, data_dir: str, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Encode transcripts as a sparse document-term matrix, one row per video and matched term."""
    vocab = _build_indexed_vocabulary(spark, data_dir, min_documents)
    videos = read_repartitioned(spark, data_dir, VIDEOS)
    return vocabulary.bag_of_words(videos, "transcript", "video_id", vocab)


def transcript_vectors(
    spark: SparkSession, data_dir: str, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return one sparse binary bag-of-words vector per video, as input for other models.

    ``term_indexes`` lists the nonzero indexes, in ascending order and separated by spaces.
    """
    vocab = _build_indexed_vocabulary(spark, data_dir, min_documents)
    videos = read_repartitioned(spark, data_dir, VIDEOS)
    return vocabulary.term_indexes(videos, "transcript", "video_id", vocab).selectExpr(
        "video_id",
        "bigint(size(term_indexes)) AS known_terms",
        "array_join(cast(term_indexes AS array<string>), ' ') AS term_indexes",
    )


def vocabulary_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (5, 50, 188, 200, 1000),
) -> DataFrame:
    """Compare vocabularies across values of ``min_documents`` to tune it for a corpus."""
    stop_words = read_stop_words(spark, data_dir)
    return vocabulary.threshold_sweep(
        _read_training_rows(spark, data_dir),
        "transcript",
        "row_id",
        stop_words,
        thresholds,
    )


def score_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the videos that have a transcript but no rating, and write the video table.

    Skips the write if no video needs a rating. Returns each video's rating and whether it is new.
    """
    out_dir = out_dir or scratch_dir(spark, "sentiment")
    model = load_or_train_sentiment_model(spark, data_dir, model_dir or out_dir)
    existing = updated = read_table(spark, data_dir, VIDEOS)
    if not existing.filter(ratings.needs_rating()).isEmpty():
        videos = read_repartitioned(spark, data_dir, VIDEOS)
        updated = write_table(ratings.with_ratings(videos, model), out_dir, VIDEOS)
    prior_status = existing.selectExpr(
        "video_id", "sentiment_rating IS NULL AS was_unrated"
    )
    is_newly_rated = F.col("was_unrated") & F.col("sentiment_rating").isNotNull()
    return updated.join(prior_status, "video_id").select(
        "video_id", "sentiment_rating", is_newly_rated.alias("newly_rated")
    )


def sentiment_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcript's positive-class probability, for reviewing uncertain predictions."""
    return _predict_transcripts(spark, data_dir).select(
        "video_id", "known_terms", "p_positive", predicted_rating().alias("predicted")
    )


def sentiment_with_neutral(
    spark: SparkSession, data_dir: str, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Classify each transcript as Positive or Negative, or as Neutral when confidence is low."""
    rating = ratings.three_way_rating(min_confidence).alias("sentiment")
    return _predict_transcripts(spark, data_dir).select(
        "video_id", "known_terms", "p_positive", rating
    )


def sentiment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of stored ratings against a retrained classifier's predictions."""
    is_rated = F.col("sentiment_rating").isin(*SENTIMENT_LABELS)
    rated_videos = read_repartitioned(spark, data_dir, VIDEOS).filter(
        is_rated & has_text()
    )
    predictions = (
        fit_sentiment_model(spark, data_dir)
        .predict(rated_videos, "transcript", ["video_id", "sentiment_rating"])
        .select(
            F.col("sentiment_rating").alias("stored"),
            predicted_rating().alias("predicted"),
        )
    )
    matrix = evaluation.confusion_matrix(
        predictions, "stored", "predicted", SENTIMENT_LABELS
    )
    return matrix.withColumnRenamed("count", "videos")


def description_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each video by its latest fetched description, which also works without captions."""
    parsed = parse_responses(read_repartitioned(spark, data_dir, RESPONSES))
    descriptions = latest_successes(parsed, "description").filter(
        has_text("description")
    )
    return (
        fit_sentiment_model(spark, data_dir)
        .predict(descriptions, "description", ["video_id"])
        .select("video_id", "known_terms", predicted_rating().alias("sentiment_rating"))
    )


def comment_sentiment(
    spark: SparkSession, data_dir: str, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Classify viewer ``comments`` and aggregate their sentiment per video."""
    model = fit_sentiment_model(spark, data_dir)
    return ratings.aggregate_comment_sentiment(
        read_table(spark, data_dir, COMMENTS), model, min_confidence
    )


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(read_repartitioned(spark, data_dir, LABELLED_TRANSCRIPTS))


def _build_indexed_vocabulary(
    spark: SparkSession, data_dir: str, min_documents: int
) -> DataFrame:
    vocab = vocabulary.fit_vocabulary(
        _read_training_rows(spark, data_dir),
        "transcript",
        read_stop_words(spark, data_dir),
        DocumentFrequencyLimits(min_documents),
    )
    return vocabulary.with_term_index(vocab).select("term", "term_index", "documents")


def _predict_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    videos = read_repartitioned(spark, data_dir, VIDEOS).filter(has_text())
    return fit_sentiment_model(spark, data_dir).predict(
        videos, "transcript", ["video_id"]
    )
