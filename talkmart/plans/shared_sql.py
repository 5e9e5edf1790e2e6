"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules define each job's expected output for its default arguments, favouring clarity over
scalability. Tests run the queries against views named after the tables. No job uses them.
"""

NOW = "TIMESTAMP '2026-01-01 00:00:00'"
RUN_TIME = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"


def elapsed_days_sql(start: str, end: str = NOW) -> str:
    """Build SQL for the number of 24-hour periods between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400000000)::BIGINT"


def age_in_days_sql(start: str, end: str = NOW) -> str:
    """Build SQL like :func:`elapsed_days_sql`, but with a result of 0 replaced by 1."""
    return f"if({elapsed_days_sql(start, end)} = 0, 1, {elapsed_days_sql(start, end)})"


def day_number(timestamp: str) -> str:
    """Build SQL for a timestamp's date dimension key."""
    return f"({timestamp}::DATE - DATE '2010-01-01' + 1)"


def strict_time(text: str) -> str:
    """Build SQL to parse a yyyy-MM-ddTHH:mm:ssZ string as a timestamp."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001'
        THEN TRY_CAST(left({text}, 19) AS TIMESTAMP) END"""


def loose_time(text: str) -> str:
    """Build SQL to parse a timestamp with optional time, fraction and zone, ignoring the zone."""
    regex = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?"
    return rf"""CASE WHEN regexp_full_match({text}, '{regex}') AND {text} >= '0001'
        THEN TRY_CAST(left({text}, 19) || left(regexp_extract({text}, '\.\d+'), 7) AS TIMESTAMP)
        END"""


def _duration_seconds_sql(text: str, seconds_per_unit: dict[str, int]) -> str:
    return " + ".join(
        f"coalesce(TRY_CAST(regexp_extract({text}, '([0-9.]+){unit}', 1) AS DOUBLE), 0) * {seconds}"
        for unit, seconds in seconds_per_unit.items()
    )


ISO_SECONDS = rf"""CASE
    WHEN regexp_full_match(duration, 'P(\d+W)?(\d+D)?(T(\d+H)?(\d+M)?(\d+(\.\d+)?S)?)?')
        AND duration NOT IN ('P', 'PT')
    THEN {_duration_seconds_sql("duration", {"W": 7 * 86400, "D": 86400, "H": 3600, "M": 60, "S": 1})} END"""

CLOCK_SECONDS = rf"""CASE
    WHEN coalesce(duration, '') = '' THEN 0
    WHEN regexp_full_match(duration, 'PT(\d+H)?(\d+M)?(\d+S)?') AND duration != 'PT'
    THEN TRY_CAST({_duration_seconds_sql("duration", {"H": 3600, "M": 60, "S": 1})} AS BIGINT) END"""


def terms(text: str) -> str:
    """Build SQL to tokenize a string into one row per distinct term, including stop words."""
    return rf"unnest(list_distinct(regexp_extract_all(lower({text}), '[\pL\pN_][\pL\pN_]+')))"


def popularity_label_sql(ratio: str, title_length: str, days: str, year: str) -> str:
    """Build SQL for the label that the starter model predicts from four unscaled features."""
    scaled = (
        f"({ratio} - 0.02) / 0.01",
        f"({title_length} - 60) / 20",
        f"({days} - 2400) / 1600",
        f"({year} - 2019) / 4.5",
    )

    def squared_distance(*centroid: float) -> str:
        return " + ".join(
            f"pow({x} - ({c}), 2)" for x, c in zip(scaled, centroid, strict=True)
        )

    return f"""CASE {squared_distance(0.4, 0.2, -0.7, 0.7)} < {squared_distance(-0.5, -0.2, 1, -1)}
        WHEN true THEN 'Popular' WHEN false THEN 'Not Popular' END"""


TOPICS = """unnest(list_distinct(
    [lower(trim(tag, ' ')) FOR tag IN string_split(tags, ',') IF trim(tag, ' ') != '']))"""

SENTIMENT = (
    "if(sentiment_rating IN ('Positive', 'Negative'), sentiment_rating, 'unrated')"
)

IS_LATEST = """row_number() OVER (
    PARTITION BY video_id ORDER BY deploy_id DESC, video_statistics_id DESC) = 1"""

LATEST_FACTS_CTE = (
    f"latest_facts AS (SELECT * FROM video_statistics_fact QUALIFY {IS_LATEST})"
)

CURRENT_VIDEOS_CTE = f"""{LATEST_FACTS_CTE},
current_videos AS (SELECT * FROM latest_facts JOIN video_dim USING (video_id))"""

FACTS_WITH_DEPLOY_TS_CTE = (
    "timed AS (SELECT * FROM video_statistics_fact JOIN deploy_dim USING (deploy_id))"
)

FEATURES = f"""total_likes / nullif(total_views, 0) AS likes_to_views,
    length(title)::INT AS title_length,
    {age_in_days_sql("published_date")} AS days_since_published,
    year(published_date)::INT AS published_year"""


def _json_bigint_sql(path: str) -> str:
    text = f"(item ->> '{path}')"
    return rf"if(regexp_full_match({text}, '\s*[+-]?\d+\s*'), TRY_CAST({text} AS BIGINT), NULL)"


# calls: deduplicated API calls with is_success. successes: successful calls with their first item.
SUCCESSFUL_RESPONSES_CTE = f"""calls AS (
    SELECT *, coalesce(status_code = 200 AND json_array_length(document, '$.items') > 0, false)
        AS is_success
    FROM (SELECT DISTINCT *, if(json_valid(body), body, '{{}}') AS document FROM api_responses)
),
successes AS (
    SELECT video_id, fetch_seq, fetched_at,
        item ->> '$.snippet.title' AS title,
        item ->> '$.snippet.description' AS description,
        coalesce(item ->> '$.snippet.publishedAt', 'N/A') AS published_at,
        {strict_time("published_at")} AS published_date,
        {_json_bigint_sql("$.snippet.categoryId")} AS category_id,
        coalesce(array_to_string(item ->> '$.snippet.tags[*]', ', '), '') AS tags,
        coalesce(item ->> '$.contentDetails.duration', 'N/A') AS duration,
        {_json_bigint_sql("$.statistics.viewCount")} AS views,
        {_json_bigint_sql("$.statistics.likeCount")} AS likes,
        {_json_bigint_sql("$.statistics.commentCount")} AS comments,
        CASE WHEN title IS NULL THEN 'no_title'
            WHEN published_date IS NULL THEN 'bad_date'
            WHEN length(title) > 255 THEN 'long_title'
            WHEN length(duration) > 20 THEN 'long_duration' END AS defect
    FROM (SELECT *, document -> '$.items[0]' AS item FROM calls WHERE is_success)
)"""

LATEST_SUCCESSFUL_RESPONSES_CTE = f"""{SUCCESSFUL_RESPONSES_CTE},
last_successes AS (
    SELECT * FROM successes QUALIFY fetch_seq = max(fetch_seq) OVER (PARTITION BY video_id)
)"""

FETCHED_VIDEOS_CTE = f"""{LATEST_SUCCESSFUL_RESPONSES_CTE},
fetched AS (
    SELECT * FROM last_successes
    WHERE length(video_id) = 11 AND video_id IN (SELECT video_id FROM id_manifest)
)"""

TRANSCRIPTS_CTE = """transcripts AS (
    SELECT video_id, count(*) AS segments, string_agg(text, ' ' ORDER BY pos) AS transcript,
        max(fetched_at) AS last_fetched_at
    FROM (
        SELECT * FROM transcript_segments WHERE lang = 'en' AND text IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY video_id, pos ORDER BY fetched_at DESC, text DESC) = 1
    )
    GROUP BY video_id
)"""

VALID_LABELLED_ROWS = "SELECT * FROM labelled_transcripts WHERE transcript IS NOT NULL AND label IN (0, 1)"


def vocabulary(training_query: str = VALID_LABELLED_ROWS) -> str:
    """Build the ``training``, ``training_terms`` and ``vocabulary`` CTEs from a training query."""
    return f"""training AS ({training_query}),
training_terms AS (
    SELECT * FROM (SELECT row_id, label, {terms("transcript")} AS term FROM training)
    WHERE term NOT IN (SELECT word FROM stop_words)
),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS documents
    FROM training_terms GROUP BY term
    HAVING count(*) BETWEEN (SELECT least(188, count(*) / 4) FROM training)
        AND (SELECT 0.95 * count(*) FROM training)
)"""


def classifier_ctes(training_query: str = VALID_LABELLED_ROWS) -> str:
    """Build the :func:`vocabulary` CTEs plus ``priors`` and ``weights``."""
    return f"""{vocabulary(training_query)},
priors AS (
    SELECT label, ln(count(*) / (SELECT count(*) FROM training)) AS log_prior
    FROM training GROUP BY label
),
weights AS (
    SELECT term, label, count(row_id) AS documents,
        ln((count(row_id) + 1) / sum(count(row_id) + 1) OVER (PARTITION BY label)) AS log_weight
    FROM (SELECT term, unnest([0, 1]) AS label FROM vocabulary)
    LEFT JOIN training_terms USING (term, label)
    GROUP BY term, label
)"""


def prediction_ctes(texts_query: str, training_query: str = VALID_LABELLED_ROWS) -> str:
    """Extend :func:`classifier_ctes` with ``predictions`` for a query of ``id`` and ``text``."""

    def score_sql(label: int) -> str:
        return f"""coalesce((SELECT log_prior FROM priors WHERE label = {label}), -1e300)
            + coalesce(sum(log_weight) FILTER (label = {label}), 0)"""

    return f"""{classifier_ctes(training_query)},
texts (id, text) AS ({texts_query}),
scores AS (
    SELECT id, count(DISTINCT weights.term) AS known_terms, ({score_sql(1)}) - ({score_sql(0)}) AS lead
    FROM texts
    LEFT JOIN (SELECT id, {terms("text")} AS term FROM texts) USING (id)
    LEFT JOIN weights USING (term)
    GROUP BY id
),
predictions AS (SELECT *, if(lead > 1e-9, 'Positive', 'Negative') AS rating FROM scores)"""
