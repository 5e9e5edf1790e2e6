"""Popularity and sentiment labels stored in the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

POPULAR = "Popular"
NOT_POPULAR = "Not Popular"
POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"
UNRATED = "unrated"

# Label names for class 0 and class 1 of each model.
POPULARITY_LABELS = (NOT_POPULAR, POPULAR)
SENTIMENT_LABELS = (NEGATIVE, POSITIVE)


def get_label_name(label: Column, names: Sequence[str]) -> Column:
    """Map a class index to its label name. A null index (an unscored row) returns null."""
    return F.get(F.lit(list(names)), label)


def normalize_rating(rating: Column) -> Column:
    """Return the rating if it is one of the two sentiment labels, otherwise ``unrated``."""
    return F.when(rating.isin(*SENTIMENT_LABELS), rating).otherwise(UNRATED)


def rating_counts(rating: Column) -> list[Column]:
    """Return aggregate expressions for the ``positive`` and ``negative`` rating counts."""
    return [
        F.count_if(rating == POSITIVE).alias("positive"),
        F.count_if(rating == NEGATIVE).alias("negative"),
    ]


def positive_share() -> Column:
    """Return the positive fraction from :func:`rating_counts`, or null if both counts are 0."""
    return F.try_divide("positive", F.col("positive") + F.col("negative"))
