"""Tests for word clouds, profiles and streams, checked against hand-calculated results."""

import math
from datetime import datetime

import pytest

from talkmart import schemas
from talkmart.plans import classification, dashboard, diagnostics, exploration
from talkmart.streaming import listings
from tests.builders import body, december, fact, vid, video, write_folder
from tests.comparison import assert_rows
from tests.test_worked_examples import LABELLED

A, B, C, D = map(vid, "abcd")

VIDEOS = [
    video(
        A,
        tags="Art, art ,sun",
        sentiment_rating="Positive",
        transcript="The JOY, joy: été a",
    ),
    video(B, tags="art", sentiment_rating="Positive", transcript="fear ete été"),
    video(C, tags="sun,", sentiment_rating="Negative", transcript=""),
    video(
        D,
        published_date=datetime(2025, 12, 31, 1),
        sentiment_rating="good",
        transcript="joy",
    ),
]
FACTS = [
    fact(1, A, 1, total_likes=10, popularity_score="Popular"),
    fact(2, B, 1, total_likes=21, popularity_score="Popular"),
    fact(3, C, 1),
    fact(4, D, 1),
    fact(5, D, 2, total_likes=50, category_id=7, popularity_score="Not Popular"),
]
EXPORT = [
    *(
        (n, "Same", "UniTED", 10, 1.0, 0.0, 2.0, "2020-01-01", "PT1M", 1)
        for n in (1, 2)
    ),
    (3, "N/A", "ted", 20, math.nan, None, None, "NA", "", 1),
    (4, "null", None, 60, None, None, None, "NULL", " ", None),
]
RECENT = "2025-01-01T00:00:00Z"
OLD = "2011-01-01T00:00:00Z"
RESPONSE_ROWS = [
    *[(1, A, december(1), 200, body(publishedAt=RECENT, description="fear"))] * 2,
    (
        2,
        A,
        december(1, minutes=59),
        200,
        body(viewCount="x", categoryId="", description="Joy?"),
    ),
    (3, B, december(1, minutes=30), 403, None),
    (4, B, december(1, hours=1), 200, '{"items": []}'),
    (5, B, december(1, hours=1), None, None),
    (6, B, december(2), 200, body(publishedAt=OLD, description="the fear of it")),
]
LISTING_ROWS = [
    (A, december(1)),
    *[(B, december(1))] * 2,
    (C, december(2)),
    ("short", december(1)),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job on the test tables."""
    tables = {
        schemas.VIDEOS: VIDEOS,
        schemas.FACTS: FACTS,
        schemas.RAW_METADATA: EXPORT,
        schemas.RESPONSES: RESPONSE_ROWS,
        schemas.LISTINGS: LISTING_ROWS,
        schemas.LABELLED_TRANSCRIPTS: LABELLED,
        schemas.STOP_WORDS: [("the",)],
    }
    data_dir = write_folder(tmp_path_factory.mktemp("worked"), tables)
    return lambda job, **options: job(spark, data_dir, **options)


def test_word_clouds_and_topics(run):
    positive_rows = [
        ("Positive", "été", 1, 2),
        ("Positive", "ete", 2, 1),
        ("Positive", "fear", 3, 1),
    ]
    unrated_row = ("unrated", "joy", 1, 1)
    assert_rows(
        run(dashboard.transcript_word_cloud, k=3), [*positive_rows, unrated_row]
    )
    by_category = [*((29, *row) for row in positive_rows), (7, *unrated_row)]
    assert_rows(run(dashboard.category_word_cloud, k=3), by_category)
    topics = [(29, "art", 1, 2, 1.0), (29, "sun", 2, 2, 0.5), (7, "talk", 1, 1, None)]
    assert_rows(run(dashboard.topics_per_category), topics)


def test_column_profile_distinguishes_nulls_from_sentinel_values(run):
    expected = [
        ("title", "string", 4, 4, 0, 1),
        ("tags", "string", 4, 3, 1, 1),
        ("views", "bigint", 4, 4, 0, 0),
        *(
            (name, "double", 4, 2, 2, 2)
            for name in ("likes", "dislikes", "comment_count")
        ),
        *((name, "string", 4, 4, 0, 1) for name in ("published_at", "duration")),
        ("category_id", "bigint", 4, 3, 1, 1),
    ]
    assert_rows(run(exploration.profile_columns), expected)


def test_summary_statistics_and_cleaning_funnel(run):
    constant_cols = {
        "likes": (2, 1),
        "dislikes": (2, 0),
        "comment_count": (2, 2),
        "category_id": (3, 1),
    }
    expected = [
        (name, n, value, 0, *[value] * 5) for name, (n, value) in constant_cols.items()
    ]
    expected.append(("views", 4, 25, math.sqrt(1700 / 3), 10, 10, 15, 30, 60))
    assert_rows(run(exploration.describe_numeric), expected)
    funnel = [
        (1, "tag_filter", 4, 1, 3),
        (2, "incomplete", 3, 1, 2),
        (3, "duplicates", 2, 1, 1),
    ]
    assert_rows(run(exploration.cleaning_funnel), funnel)


def test_histograms_use_same_bins_across_clusters(run):
    # The two Popular videos are 2054 days old; the Not Popular video counts as 1 day old.
    expected = [
        ("likes_to_views", "Popular", 0, 0.1, 0.02, 1),
        ("likes_to_views", "Popular", 5, 0.2, 0.02, 1),
        ("likes_to_views", "Not Popular", 19, 0.48, 0.02, 1),
        ("title_length", "Popular", 0, 14, 0, 2),
        ("title_length", "Not Popular", 0, 14, 0, 1),
        ("days_since_published", "Popular", 19, 1951.35, 102.65, 2),
        ("days_since_published", "Not Popular", 0, 1, 102.65, 1),
        ("published_year", "Popular", 0, 2020, 0.25, 2),
        ("published_year", "Not Popular", 19, 2024.75, 0.25, 1),
    ]
    assert_rows(run(diagnostics.cluster_histograms), expected)


def test_transcript_and_description_sentiment(run):
    # The positive class probability is 0.75 for "joy" and 0.44 for "fear".
    counts = {"Positive": 1, "Negative": 0}
    confusion_matrix = [
        (stored, predicted, counts[stored]) for stored in counts for predicted in counts
    ]
    assert_rows(run(classification.sentiment_confusion), confusion_matrix)
    description_ratings = [(A, 1, "Positive"), (B, 1, "Negative")]
    assert_rows(run(classification.description_sentiment), description_ratings)
    vectors = [(A, 1, "1"), (B, 1, "0"), (C, 0, ""), (D, 1, "1")]
    assert_rows(run(classification.transcript_vectors), vectors)
