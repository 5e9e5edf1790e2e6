"""Tests for reports on a small catalogue, checked against hand-calculated results."""

from datetime import datetime

import pytest

from talkmart import schemas
from talkmart.plans import (
    classification,
    dashboard,
    diagnostics,
    landing,
    reports,
    snapshots,
)
from talkmart.sources.tables import read_table, table_path
from talkmart.streaming import comments
from tests.builders import december, fact, vid, video, write_folder
from tests.comparison import assert_rows

A, B, C, D, E = (vid(name) for name in "aBcde")

# 100, 365 and 3653 days before the run time.
RECENT = datetime(2025, 9, 23)
NEW_YEAR = datetime(2024, 12, 31, 12)
OLD = datetime(2016, 1, 1)
TITLES = {A: "Sun | Ann | Expo", B: "Sea |ANN| Fair", C: "Sky | Bo | Expo", D: None}


def talk(
    video_id: str,
    published: datetime | None,
    tags: str | None,
    duration: str,
    rating: str | None,
):
    metadata = {
        "title": TITLES.get(video_id, "Soil | ann "),
        "tags": tags,
        "duration": duration,
    }
    return video(
        video_id, published_date=published, sentiment_rating=rating, **metadata
    )


VIDEOS = [
    talk(A, RECENT, "Art, art ,tech", "PT9M59S", "Positive"),
    talk(B, NEW_YEAR, "art", "PT1M", "Negative"),
    talk(C, OLD, ",tech", "PT20M", "Positive"),
    talk(D, None, None, "N/A", None),
    talk(E, RECENT, "art", "P1M", "positive"),
]
DEPLOYS = [(1, december(20)), (2, december(21)), (3, december(27)), (5, december(22))]
FACTS = [
    fact(1, A, 1, 100),
    fact(2, A, 3, 900),
    # Inserted later in the same load, so it takes precedence despite its lower view count.
    fact(3, A, 3, 500, popularity_score="Popular"),
    fact(4, B, 2, 730, total_likes=50, popularity_score="Popular"),
    fact(5, C, 1, 3653, total_likes=1),
    # The latest fact for this video, with zero views and a null date key.
    fact(6, C, 2, 0, date_id=None, category_id=77, popularity_score="Not Popular"),
    fact(7, D, 3, 7, category_id=None, date_id=1, popularity_score="Old"),
    fact(8, "orphan", 9, 2118),
]
LABELLED = [
    *((row_id, "the joy", 1) for row_id in (0, 5, 1, 6)),
    (11, "joy", 0),
    (10, "fear", 0),
    (16, "fear", 0),
    (15, "fear", 1),
    (2, None, 1),
]
SEGMENTS = [
    (A, "en", 0, "Hi", december(1)),
    (A, "en", 0, "hi", december(2)),
    (A, "en", 3, None, december(1)),
    (A, "en", 3, "", december(1)),
    *[(A, "EN", 5, "same", december(1))] * 2,
]
COMMENTS = [
    *[(1, A, "Joy!", december(1))] * 2,
    (2, B, "fear", december(31)),
    (3, A, "???", december(31)),
    (4, D, "joy", december(0)),
    (5, A, "", december(1)),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job on the test catalogue."""
    tables = {
        schemas.VIDEOS: VIDEOS,
        schemas.FACTS: FACTS,
        schemas.DEPLOYS: DEPLOYS,
        schemas.CATEGORIES: [(29, "Activism")],
        schemas.LABELLED_TRANSCRIPTS: LABELLED,
        schemas.STOP_WORDS: [("the",)],
        schemas.SEGMENTS: SEGMENTS,
        schemas.COMMENTS: COMMENTS,
    }
    data_dir = write_folder(tmp_path_factory.mktemp("worked"), tables)
    return lambda job, **options: job(spark, data_dir, **options)


def test_rankings_break_ties_by_code_point_and_skip_undated_facts(spark, run, tmp_path):
    def build_ranked_rows(*entries):
        published_dates = {row[0]: row[2] for row in VIDEOS}
        return [
            (rank, v, TITLES[v], value, published_dates[v])
            for rank, (v, value) in enumerate(entries, 1)
        ]

    top_liked = build_ranked_rows((B, 50), (A, 50), (C, 1), (D, 0))
    top_viewed = build_ranked_rows((C, 3653), (B, 730), (A, 500), (D, 7))
    assert_rows(run(reports.top_liked), top_liked)
    assert_rows(run(reports.top_viewed, k=2), top_viewed[:2])

    expected = [
        *(("top_liked", row[1], row[3]) for row in top_liked),
        *(("top_viewed", row[1], row[3]) for row in top_viewed),
        ("average_views", "all", 1001),
        *(("uploads_per_week", week, 1) for week in ("2024-W1", "2016-W53", "unknown")),
        ("uploads_per_week", "2025-W39", 2),
        ("average_duration", "all", 619),
    ]
    assert_rows(run(reports.analytics_report, out_dir=str(tmp_path)), expected)
    assert_rows(spark.read.parquet(table_path(str(tmp_path), "top_liked")), top_liked)
    assert_rows(spark.read.parquet(table_path(str(tmp_path), "top_viewed")), top_viewed)


def test_top_videos_per_category(run):
    expected = [
        (29, "likes", 1, "Activism", B, TITLES[B], 50),
        (29, "views", 1, "Activism", B, TITLES[B], 730),
        *((77, measure, 1, None, C, TITLES[C], 0) for measure in ("likes", "views")),
    ]
    assert_rows(run(reports.top_videos_per_category, k=1), expected)


def test_growth_between_snapshots(run):
    nulls = (None,) * 4
    weekly_rows = [(B, 2, 730, 50), (C, 2, 0, 0), (D, 3, 7, 0)]
    expected = [
        (A, 3, 500, 50, 1, 400, 40, 4.0),
        *((*row, *nulls) for row in weekly_rows),
    ]
    assert_rows(run(snapshots.weekly_growth), expected)

    first_snapshots = [(1, A, 20), (4, B, 21), (5, C, 20), (7, D, 27)]
    expected = [
        *(
            (fact_id, video_id, december(day), *nulls, None)
            for fact_id, video_id, day in first_snapshots
        ),
        (2, A, december(27), 100, 10, 800, 80, 7 * 86400),
        (3, A, december(27), 900, 90, -400, -40, 0),
        (6, C, december(21), 3653, 1, -3653, -1, 86400),
    ]
    assert_rows(run(snapshots.lagged_counters), expected)


def test_deploy_summary(run):
    expected = [
        (1, december(20), 2, 2, 2, 0, False, False),
        (2, december(21), 2, 2, 1, 1, False, False),
        (3, december(27), 3, 2, 1, 0, False, True),
        (5, december(22), 0, 0, 0, 0, True, False),
    ]
    assert_rows(run(snapshots.deploy_summary), expected)


def test_star_schema_export(spark, run, tmp_path):
    run(snapshots.snapshot_star_export, out_dir=str(tmp_path))
    wide_df = spark.read.parquet(table_path(str(tmp_path), "wide_snapshots"))
    assert_rows(wide_df.select("video_statistics_id"), zip([1, 2, 3, 4, 5, 7]))
    dimensions = [
        (4, B, TITLES[B], NEW_YEAR, 2020, 5, 17, 29, "Activism", 2, december(21)),
        (7, D, None, None, 2010, 1, 1, None, None, 3, december(27)),
    ]
    measures = [(730, 50, 1, "Popular", "Negative"), (7, 0, 1, "Old", None)]
    expected = [left + right for left, right in zip(dimensions, measures, strict=True)]
    assert_rows(wide_df.filter("video_statistics_id IN (4, 7)"), expected)


def test_popularity_speaker_and_event_trends(run):
    expected = [
        (29, 2025, "Activism", 1, 500, 50, 1, 1.0),
        (29, 2024, "Activism", 1, 730, 50, 1, 1.0),
        (77, 2016, None, 1, 0, 0, 1, 0.0),
        (None, None, None, 1, 7, 0, 1, 0.0),
    ]
    assert_rows(run(dashboard.popularity_trend), expected)
    prior_years = [(2024, 1, 730, 50, 0, 1), (2016, 1, 0, 0, 1, 0)]
    speakers = [
        ("ann", 2025, 2, 500, 50, 1, 0),
        ("ann", *prior_years[0]),
        ("bo", *prior_years[1]),
    ]
    assert_rows(run(dashboard.speaker_trend), speakers)
    events = [
        ("expo", 2025, 1, 500, 50, 1, 0),
        ("fair", *prior_years[0]),
        ("expo", *prior_years[1]),
    ]
    assert_rows(run(dashboard.event_trend), events)


def test_topic_trend_and_resonance(run):
    expected = [
        (2025, "art", 1, 1, 500, 730),
        (2025, "tech", 2, 1, 500, 0),
        (2024, "art", 1, 1, 730, 0),
        (2016, "tech", 1, 1, 0, 0),
    ]
    assert_rows(run(dashboard.topic_trend), expected)
    resonance_df = run(dashboard.topic_resonance, min_rated=2)
    assert_rows(resonance_df, [("tech", 1, 2, 2, 1.0), ("art", 2, 2, 1, 0.5)])


def test_cube_counts_each_video_in_eight_grouping_sets(run):
    cube_df = run(dashboard.dashboard_cube)
    assert cube_df.groupBy().sum("videos").first()[0] == 4 * 8
    expected = [
        ("all", "all", "all", 4, 1237, 100, 4, 2),
        ("all", "all", "Positive", 2, 500, 50, 2, 1),
        ("29", "all", "all", 2, 1230, 100, 2, 2),
    ]
    assert_rows(cube_df.filter("videos > 1"), expected)
    assert ("unknown", "unknown", "unrated", 1, 7, 0, 1, 0) in cube_df.collect()


def test_traction_by_talk_type(run):
    expected = [
        (29, "short", 2, 3.5, 100 / 1230, 2 / 1230),
        (77, "long", 1, 0.0, None, None),
    ]
    assert_rows(run(dashboard.traction_by_talk_type), expected)


def test_caption_coverage(run):
    expected = [
        (A, "en", 4, 2, 2, 1, 1, december(2)),
        (A, "EN", 2, 1, 0, 0, 0, december(1)),
    ]
    assert_rows(run(landing.caption_coverage), expected)


def test_cluster_profile_and_pair_density(run):
    mean_ratio = (50 / 500 + 50 / 730) / 2
    profile = [("Popular", 1, 2, 1.0, mean_ratio, 15.0, 232.5, 2024.5, 615.0)]
    assert_rows(run(diagnostics.cluster_profile), profile)
    density_df = run(diagnostics.cluster_pair_density).filter(
        "feature_y = 'days_since_published'"
    )
    expected = [
        (
            feature,
            "days_since_published",
            "Popular",
            bin_x,
            19 - bin_x,
            1,
            centroid_x,
            232.5,
        )
        for feature, centroid_x in (
            ("likes_to_views", mean_ratio),
            ("title_length", 15.0),
        )
        for bin_x in (0, 19)
    ]
    assert_rows(density_df, expected)


def test_cross_validation_and_vocabulary_threshold_sweep(run):
    # Trained on fold 1, the model rates "joy" positive and "fear" negative. Fold 0 is mostly
    # positive, so its class prior outweighs the likelihood of "fear": 3/4 * 2/5 vs. 1/4 * 2/3.
    expected = [(0, 2, 2, 0, 1, 1, 0.75, 1.0, 2 / 3), (1, 2, 2, 2, 0, 0, 0.5, 0.5, 1.0)]
    assert_rows(run(classification.sentiment_cross_validation), expected)
    sweep_df = run(classification.vocabulary_threshold_sweep, thresholds=(3, 5, 6))
    assert_rows(sweep_df, [(3, 2, 8, 0), (5, 1, 5, 3), (6, 0, 0, 8)])


def test_streaming_comment_sentiment(run):
    # The positive class probability is 0.75 for "joy" and 0.44 for "fear".
    expected = [
        (29, december(1).date(), 1, 0, 2, 1 / 3),
        (None, december(-29).date(), 1, 0, 0, 1.0),
    ]
    assert_rows(run(comments.stream_audience_mood), expected)
