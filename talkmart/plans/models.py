"""Model storage paths and loaders, with fallbacks for when no model has been saved yet."""

import logging

from pyspark.sql import SparkSession

from talkmart.operators.classification.naive_bayes import NaiveBayes, training_rows
from talkmart.operators.clustering.model import STARTER_MODEL, PopularityModel
from talkmart.schemas import LABELLED_TRANSCRIPTS
from talkmart.sources.tables import read_repartitioned, read_stop_words
from talkmart.sources.versions import committed_versions

log = logging.getLogger(__name__)


def popularity_root(model_dir: str) -> str:
    """Return the root directory for popularity model versions."""
    return f"{model_dir}/popularity"


def sentiment_root(model_dir: str) -> str:
    """Return the root directory for sentiment model versions."""
    return f"{model_dir}/sentiment"


def fit_sentiment_model(spark: SparkSession, data_dir: str) -> NaiveBayes:
    """Train a classifier on all valid labelled transcripts."""
    training_df = training_rows(
        read_repartitioned(spark, data_dir, LABELLED_TRANSCRIPTS)
    )
    return NaiveBayes.fit(training_df, read_stop_words(spark, data_dir))


def load_or_create_popularity_model(
    spark: SparkSession, model_dir: str
) -> PopularityModel:
    """Load the popularity model, saving the starter model first if none exists."""
    root = popularity_root(model_dir)
    if not committed_versions(spark, root):
        log.warning("%s has no model, so the built-in starter model is used", root)
        STARTER_MODEL.save(spark, root)
    return PopularityModel.load(spark, root)


def load_or_train_sentiment_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> NaiveBayes:
    """Load the sentiment model, training and saving one first if none exists."""
    root = sentiment_root(model_dir)
    if not committed_versions(spark, root):
        log.warning("%s has no model, so one is trained from %s", root, data_dir)
        fit_sentiment_model(spark, data_dir).save(spark, root)
    return NaiveBayes.load(spark, root)
