"""Edge-case test tables. All data is synthetic, including the malformed JSON and CSV.

The video ``hot`` is a skewed key with at least a third of the facts, API calls, listings and
caption segments.
"""

from datetime import datetime
from itertools import cycle, islice
from math import nan

from talkmart import schemas
from tests.builders import body, december, fact, vid, video

CATEGORIES = [(23, "Comedy"), (27, "Education"), (29, "Causes"), (34, "Comedy")]

# Deploys 24 and 26 fall exactly on the retention and ageing cutoffs. 27 and 28 share a timestamp,
# 19 is out of order, and 40 has no facts.
DEPLOYS = [
    (15, december(15)),
    (17, december(17, seconds=0.75)),
    (19, december(23, hours=5)),
    (22, december(22)),
    (23, december(24, microseconds=-1)),
    (24, december(24)),
    (26, december(26)),
    (27, december(26, microseconds=1)),
    (28, december(26, microseconds=1)),
    (30, december(30, minutes=25)),
    (40, december(2)),
]

VIDEOS = [
    video(
        "hot",
        title="Live | Ann Lee | Forum",
        tags="Live, live ,, TALK",
        transcript="hope joy",
    ),
    video(
        "plain",
        title="Plain|  ANN LEE ",
        sentiment_rating="Positive",
        transcript="fear loss",
    ),
    video("same", sentiment_rating="Negative", transcript="same text", title="A title"),
    video("nulls", title=None, published_date=None, tags=None, duration=None),
    video("empty", title="", tags="", duration="", transcript="", sentiment_rating=""),
    video("blank", title=" a | | b ", tags=" , ", duration="N/A", transcript=" "),
    video(
        "old", published_date=datetime(2009, 12, 31, 23, 59, 59, 999999), duration="P1M"
    ),
    video(
        "first",
        published_date=datetime(2010, 1, 1),
        duration="P1W",
        transcript="unknown words",
    ),
    video("today", published_date=datetime(2025, 12, 31, 23), duration="PT19M59.5S"),
    video("future", published_date=datetime(2026, 1, 1, 0, 0, 0, 1), duration="PT20M"),
    video(
        "week",
        published_date=datetime(2024, 12, 30),
        duration="PT5M\n",
        transcript="HOPE",
    ),
    video("summer", published_date=datetime(2024, 3, 10, 2, 30), duration="P0D"),
    video(
        "Case",
        title='"Quoted", \\ and\r\nbroken\r',
        transcript='""',
        sentiment_rating="x" * 51,
    ),
    video(
        "case",
        title="🌍" * 256,
        tags="Été, été, 🌍, ～",
        duration="PT" + "0" * 20 + "1S",
    ),
    video(
        "short",
        video_id="short",
        transcript="Ça déçoit: l'ÉTÉ x_y 未来 42\nloss",
        title="NA",
    ),
    *(
        video(
            f"talk{n}",
            title=f"{'Word ' * n}| Speaker {n % 3} | Event {n % 2}",
            published_date=datetime(2011 + n, 1 + n % 12, 28),
            tags=f"talk, topic {n % 2}, rare {n}",
            sentiment_rating=("Positive", "Negative", "Positive", "positive")[n % 4],
            transcript=("great hope", "fear and loss", "hope fear", None)[n % 4],
        )
        for n in range(14)
    ),
]

_LABELS = ("Popular", "Not Popular", "Popular", None, "popular")
_DEPLOY_IDS = [deploy_id for deploy_id, _ in DEPLOYS[:-1]]

FACTS = [
    *(
        fact(
            10**12 - 7 * n,
            "hot",
            deploy_id,
            3_000_000_000 + n * n,
            popularity_score="Popular",
        )
        for n, deploy_id in enumerate(islice(cycle(_DEPLOY_IDS), 45))
    ),
    fact(-5, "plain", 15, 50, previous_week_views=7, previous_week_likes=3),
    fact(2, "plain", 30, 0, previous_week_views=9, previous_week_likes=9),
    fact(1, "plain", 30, 70, popularity_score="Popular"),
    fact(17, "plain", 98, 60),
    fact(18, "plain", 99, 65),
    fact(19, "hot", 99, 5),
    fact(3, "same", 23, 10),
    fact(4, "same", 26, 20, date_id=None),
    fact(5, "same", 27, 15, date_id=5845, category_id=99),
    fact(
        6,
        "nulls",
        30,
        2**53 + 1,
        date_id=1,
        category_id=None,
        popularity_score="Popular",
    ),
    fact(7, "orphan", 30, 10**10, popularity_score="Popular"),
    fact(8, "old", 16, 30, date_id=0),
    fact(9, "future", 99, 0),
    fact(10, "future", 22, 0, date_id=5844),
    fact(11, "future", 30, 40, popularity_score="Not Popular"),
    fact(12, "today", 30, 500, popularity_score="Not Popular", previous_week_views=4),
    fact(13, "Case", 24, 500, category_id=23),
    fact(14, "case", 24, 500, category_id=34),
    fact(15, "empty", 19, 500, popularity_score="Not Popular"),
    fact(16, "summer", 28, 500, popularity_score="Popular"),
    *(
        fact(
            100 * deploy_id + n,
            f"talk{n}",
            deploy_id,
            deploy_id * (n % 6),
            total_likes=n,
            category_id=(27, 29)[n % 2],
            popularity_score=_LABELS[n % 5],
        )
        for n in range(14)
        for deploy_id in (17, 22, 24, 30)[: 1 + n % 4]
    ),
]

# Latest response body for each of these videos.
_BODIES = {
    "plain": body(
        title="  Edited ", tags=[" a", "b,c", ""], viewCount="0", likeCount=...
    ),
    "same": body(publishedAt="2020-05-17T12:00:00Z", tags=["talk"], duration="PT10M"),
    "new": body(
        tags=..., duration=..., categoryId=..., viewCount="4000000000", description=""
    ),
    "jsonnull": body(
        tags=None, duration=None, categoryId=None, viewCount=None, description=None
    ),
    "numbers": body(
        viewCount="1.5", likeCount="hidden", commentCount="9" * 20, categoryId=""
    ),
    "unquoted": body(viewCount=12, likeCount=-3, commentCount=1.5, tags="no list"),
    "untitled": body(title=...),
    "nulls": body(publishedAt="2021-02-30T00:00:00Z"),
    "first": body(publishedAt="2021-03-04T05:06:07.5Z", categoryId="99"),
    "old": body(publishedAt="2021-03-04T05:06:07+01:00"),
    "today": body(title="🌍" * 256, description="fear loss"),
    "longest": body(title="🌍" * 255, duration="P" * 20),
    "blank": body(duration="P" * 21),
    "hour24": body(publishedAt="2021-03-04T24:00:00Z"),
    "early": body(publishedAt="2009-12-31T23:59:59Z"),
    "late": body(publishedAt="2026-01-01T00:00:00Z", categoryId="99"),
    "nextyear": body(publishedAt="2026-01-01T00:00:00Z"),
    "category": body(categoryId="99"),
    "twoitems": body()[:-2] + ', {"snippet": {"title": "Second"}}, "no item"]}',
    "bare": '\n {"items": [{}], "more": {"items": []}} ',
    "noitems": '{"items": []}',
    "object": '{"items": {"snippet": {"title": "Not in a list"}}}',
    "cut": body()[:-1],
    "trailing": body() + " and more",
    "nocomma": body().replace('", "description"', '" "description"'),
    "quotes": body().replace('"', "'"),
    "list": f"[{body()}]",
    "html": "<html>Back soon</html>",
    "nothing": "",
    "nobody": None,
}

RESPONSES = [
    (1, vid("plain"), december(29), 200, body(title="Superseded")),
    (2, vid("nulls"), december(29, hours=1), 200, body(title="Sound but superseded")),
    (3, vid("unlisted"), december(29, hours=1), 200, body()),
    (4, "short", december(29, hours=2), 200, body()),
    (5, vid("cached"), december(29, hours=2), 304, body()),
    (6, vid("refused"), december(30, microseconds=-1), 403, '{"error": {}}'),
    (7, vid("refused"), december(30), 429, None),
    (7, vid("refused"), december(30), 429, None),
    *(
        (100 + n, vid(name), december(30, minutes=20 * n), 200, text)
        for n, (name, text) in enumerate(_BODIES.items())
    ),
    (200, vid("plain"), december(31), None, None),
    (201, vid("new"), december(31, hours=1), 500, body(title="Not a success")),
    *(
        (
            2**40 + n,
            vid("hot"),
            december(29, hours=3 * n),
            status,
            body(viewCount=str(n * 37 % 11)),
        )
        for n, status in enumerate([200] * 10 + [403] * 11 + [200] * 3)
        for _ in range(2)
    ),
]

LISTINGS = [
    *((vid(name), december(30)) for name in _BODIES),
    *(
        (vid(name), december(29))
        for name in ("plain", "nulls", "cached", "refused", "refused")
    ),
    *(
        (name, december(31))
        for name in ("short", "", vid("new") + ".mp4", "🌍" * 11, " " * 11)
    ),
    *((vid("hot"), december(29, hours=3 * n)) for n in range(24)),
]

SEGMENTS = [
    (vid("same"), "en", 5, "text", december(29)),
    (vid("same"), "en", 0, "same", december(30)),
    (vid("same"), "en", 0, "fear loss", december(29)),
    (vid("same"), "en", 0, None, december(31)),
    (vid("plain"), "en", 2**40, " great\nhope ", december(29)),
    (vid("plain"), "en", -1, "～", december(29)),
    (vid("plain"), "en", -1, "🌍", december(29)),
    (vid("plain"), "en", 3, "", december(29)),
    (vid("new"), "en-GB", 0, "colour", december(29)),
    (vid("new"), "EN", 0, "shout", december(29)),
    (vid("new"), "en", 0, None, december(29)),
    (vid("numbers"), "en", 0, "fear", december(29)),
    (vid("jsonnull"), "en", 0, "", december(29)),
    (vid("jsonnull"), "en", 1, "", december(29)),
    *(
        (vid("hot"), "en", 700 * (n % 10), f"{word} {n}", december(n % 4))
        for n, word in enumerate(islice(cycle(["hope", "fear", "loss"]), 40))
    ),
    (vid("numbers"), "en", 0, "", december(30)),
]

_TIMES = (
    "2021-03-04T05:06:07Z",
    "2024-12-30",
    "2025-12-31 23:00:00",
    "2026-01-01T00:00:00.000001+09:00",
    "2024-03-10T02:30:00.123456789-05:00",
    "2020-02-29T00:00:00Z",
    "2021-02-29T00:00:00Z",
    "2021-03-04T23:59:60Z",
    "2021-03-04T05:06:07Z\n",
    " 2021-03-04",
    "2021-3-4",
    "2021-03-04Z",
    "2021-03-04T05:06",
    "0000-01-01",
    "unknown",
)
_DURATIONS = (
    "PT1H2M3S",
    "PT45S",
    "PT2H",
    "PT1.5S",
    "P1DT2H",
    "P1W",
    "PT",
    "P",
    "pt5m",
    "-PT5M",
)
_VALID_ROW = ("A talk", "Curated", 100, 10.0, 1.0, 2.0, _TIMES[0], "PT5M", 10)

RAW_METADATA = [
    *((1000 - n, *_VALID_ROW) for n in range(25)),
    *(
        (
            n,
            f"Talk {n}",
            f"UNITED {n % 4}",
            n * n,
            n / 2,
            0.0,
            float(n % 2),
            timestamp,
            "PT9M",
            2,
        )
        for n, timestamp in enumerate(_TIMES)
    ),
    *(
        (
            100 + n,
            "🌍" * (n + 1),
            "ted " + "🌍～Za"[n % 4],
            7,
            3.0,
            1.0,
            1.0,
            _TIMES[5],
            duration,
            1,
        )
        for n, duration in enumerate(_DURATIONS)
    ),
    *(
        (
            200 + 10 * col_idx + n,
            *_VALID_ROW[:col_idx],
            missing_value,
            *_VALID_ROW[col_idx + 1 :],
        )
        for col_idx, valid_value in enumerate(_VALID_ROW)
        for n, missing_value in enumerate(
            {
                str: (None, "", "NA", "N/A", "null", "NULL", " "),
                float: (None, nan, nan),
            }.get(type(valid_value), (None, None))
        )
    ),
    (-3, "Off topic", "te d", 2**40, 1e12, 0.0, 0.0, _TIMES[1], "PT1M", 99),
]

CSV_HEADER = ",".join(schemas.METADATA_RECORDS.columns)

METADATA_FILES = [
    (
        "plain.csv",
        f'{CSV_HEADER}\n" a, ""b""\nc\\",NA,1,2.5,1e3,-0.5,"N/A", PT1M ,7\n\n',
    ),
    (
        "windows.csv",
        f'{CSV_HEADER}\r\n"x\r\ny",t,1,2,3,4,d,e,5\r\n\r\n#x,"",1.0,many,,nan,d,e,"6"\r\n',
    ),
    (
        "mixed.csv",
        f"{CSV_HEADER}\r\na,b,1,2,3,4,c,d,5\na,b,1,2,3,4,c,d,5\r\né🌍,b,1,1d,3,4,c,d,",
    ),
    (
        "_ragged +%20/..:.gz",
        f"{CSV_HEADER}\nfew,1\na,b,1,2,3,4,c,d,5,\n,,,,,,,,\n   \n",
    ),
    (".header", f"{CSV_HEADER}\n"),
    ("again.csv", f"\n{CSV_HEADER}\n{CSV_HEADER}\n"),
    ("", ""),
]

_TEXTS = (
    ("talk great great hope", 1),
    ("Talk: GREAT joy, the end", 1),
    ("talk hope fear l'été", 1),
    ("talk fear loss 未来", 0),
    ("talk loss-fear and the été", 0),
    ("talk great loss x_y 42", 0),
    ("talk hope joy", 1),
)

LABELLED_TRANSCRIPTS = [
    *((3 * n - 10, *example) for n, example in enumerate(_TEXTS * 4)),
    (1000, "", 1),
    (1001, None, 0),
    (1002, "fear fear", None),
    (1003, "fear fear", -1),
]

COMMENTS = [
    (1, vid("hot"), "Great, such hope and joy!", december(1)),
    (1, vid("hot"), "Great, such hope and joy!", december(1)),
    (2, vid("hot"), "only fear and loss", december(1, microseconds=-1)),
    (3, vid("hot"), "first", december(31)),
    (4, vid("plain"), "🌍", december(-3000)),
    (5, vid("same"), None, december(2)),
    (6, vid("same"), "", december(2)),
    (-(2**40), vid("unknown"), "hope", december(2)),
    (2**40, vid("HOT"), "fear and loss", december(2)),
]

TABLES = {
    schemas.CATEGORIES: CATEGORIES,
    schemas.DEPLOYS: DEPLOYS,
    schemas.VIDEOS: VIDEOS,
    schemas.FACTS: FACTS,
    schemas.RESPONSES: RESPONSES,
    schemas.LISTINGS: LISTINGS,
    schemas.SEGMENTS: SEGMENTS,
    schemas.RAW_METADATA: RAW_METADATA,
    schemas.METADATA_FILES: METADATA_FILES,
    schemas.LABELLED_TRANSCRIPTS: LABELLED_TRANSCRIPTS,
    schemas.COMMENTS: COMMENTS,
    schemas.STOP_WORDS: [("and",), ("the",)],
}
