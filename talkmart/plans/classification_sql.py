"""DuckDB reference queries for :mod:`talkmart.plans.classification`."""

from talkmart.plans.shared_sql import (
    LATEST_SUCCESSFUL_RESPONSES_CTE,
    VALID_LABELLED_ROWS,
    classifier_ctes,
    prediction_ctes,
    terms,
    vocabulary,
)

_RATED_VIDEOS = prediction_ctes(
    "SELECT video_id, transcript FROM video_dim WHERE transcript != ''"
)
_P_POSITIVE = "1 / (1 + exp(least(-lead, 700)))"
THREE_WAY_RATING = "if(known_terms = 0 OR abs(lead) < ln(7 / 3), 'Neutral', rating)"

SENTIMENT_VOCABULARY = f"WITH {vocabulary()} SELECT * FROM vocabulary"

BAG_OF_WORDS = f"""
WITH {vocabulary()}
SELECT video_id, term, term_index
FROM (SELECT video_id, {terms("transcript")} AS term FROM video_dim) JOIN vocabulary USING (term)
"""

TRANSCRIPT_VECTORS = f"""
SELECT video_id, count(term) AS known_terms,
    coalesce(string_agg(term_index, ' ' ORDER BY term_index), '') AS term_indexes
FROM video_dim LEFT JOIN ({BAG_OF_WORDS}) USING (video_id)
GROUP BY video_id
"""

VOCABULARY_THRESHOLD_SWEEP = f"""
WITH {vocabulary()},
pairs AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS documents FROM training_terms
    QUALIFY documents <= (SELECT 0.95 * count(*) FROM training)
)
SELECT min_documents, count(DISTINCT term) AS vocabulary_size, count(term) AS entries,
    (SELECT count(*) FROM training) - count(DISTINCT row_id) AS uncovered_rows
FROM (VALUES (5), (50), (188), (200), (1000)) AS thresholds (min_documents)
LEFT JOIN pairs ON documents >= min_documents
GROUP BY min_documents
"""

SENTIMENT_MODEL_WEIGHTS = (
    f"WITH {classifier_ctes()} SELECT * FROM weights JOIN priors USING (label)"
)

SENTIMENT_PROBABILITIES = f"""
WITH {_RATED_VIDEOS}
SELECT id AS video_id, known_terms, {_P_POSITIVE} AS p_positive, rating AS predicted
FROM predictions
"""

SENTIMENT_WITH_NEUTRAL = f"""
WITH {_RATED_VIDEOS}
SELECT id AS video_id, known_terms, {_P_POSITIVE} AS p_positive, {THREE_WAY_RATING} AS sentiment
FROM predictions
"""

SCORE_SENTIMENT = f"""
WITH {_RATED_VIDEOS}
SELECT video_id, coalesce(stored.sentiment_rating, rating) AS sentiment_rating,
    stored.sentiment_rating IS NULL AND rating IS NOT NULL AS newly_rated
FROM video_dim AS stored LEFT JOIN predictions ON id = video_id
"""

SENTIMENT_CONFUSION = f"""
WITH {_RATED_VIDEOS}
SELECT stored, predicted, (
    SELECT count(*) FROM video_dim JOIN predictions ON id = video_id
    WHERE sentiment_rating = stored AND rating = predicted
) AS videos
FROM (VALUES ('Positive', 'Positive'), ('Positive', 'Negative'), ('Negative', 'Positive'),
    ('Negative', 'Negative')) AS cells (stored, predicted)
"""

DESCRIPTION_SENTIMENT = f"""
WITH {LATEST_SUCCESSFUL_RESPONSES_CTE},
{prediction_ctes("SELECT video_id, description FROM last_successes WHERE description != ''")}
SELECT id AS video_id, known_terms, rating AS sentiment_rating FROM predictions
"""

_DISTINCT_COMMENTS = """SELECT struct_pack(video_id, comment_id), max(text) FROM comments
    WHERE text != '' GROUP BY 1"""

COMMENT_SENTIMENT = f"""
WITH {prediction_ctes(_DISTINCT_COMMENTS)}
SELECT id.video_id, count(*) FILTER (sentiment = 'Positive') AS positive,
    count(*) FILTER (sentiment = 'Negative') AS negative,
    count(*) FILTER (sentiment = 'Neutral') AS neutral,
    positive / nullif(positive + negative, 0) AS positive_share
FROM (SELECT id, {THREE_WAY_RATING} AS sentiment FROM predictions)
GROUP BY 1
"""


def _fold_evaluation_sql(fold: int) -> str:
    is_held_out = f"(row_id % 5 + 5) % 5 = {fold}"
    test_set_sql = (
        f"SELECT row_id, transcript FROM ({VALID_LABELLED_ROWS}) WHERE {is_held_out}"
    )
    return f"""(
WITH {prediction_ctes(test_set_sql, f"{VALID_LABELLED_ROWS} AND NOT {is_held_out}")}
SELECT {fold} AS fold, (SELECT count(*) FROM vocabulary) AS vocabulary_size,
    count(*) FILTER (label = 1 AND rating = 'Positive') AS tp,
    count(*) FILTER (label = 0 AND rating = 'Positive') AS fp,
    count(*) FILTER (label = 1 AND rating = 'Negative') AS fn,
    count(*) FILTER (label = 0 AND rating = 'Negative') AS tn,
    (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall
FROM predictions JOIN labelled_transcripts ON id = row_id
HAVING count(*) > 0
)"""


SENTIMENT_CROSS_VALIDATION = " UNION ALL ".join(map(_fold_evaluation_sql, range(5)))
