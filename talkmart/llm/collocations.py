"""Collocation mining: find frequent phrases whose parts co-occur far more often than by chance.

Texts are ASCII-lowercased, split into clauses at ``.,;:!?`` and line breaks, and split into words
at spaces and tabs. All counts are per ``lang``. A phrase that occurs ``a`` times among ``n`` words
can be split into a prefix that occurs ``l`` times and a suffix that occurs ``r`` times. Its score
is the minimum of ``1000 * a * n / (l * r)``, rounded down, over all split points.

:mod:`talkmart.llm.phrase_candidates` generates the candidate phrases, and
:mod:`talkmart.llm.phrase_tries` counts them. Texts are tokenized twice: to count words and to
encode them as IDs. The encoded texts are scanned once per phrase length and once per trie, and are
never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmart.llm import phrase_candidates
from talkmart.llm.clauses import HEAD_SIZE, EncodedTexts, select_language_and_text
from talkmart.llm.phrase_tries import TRIE_BYTES, count_phrases
from talkmart.operators.relational.sequences import with_partitioned_running_sums
from talkmart.operators.relational.skew import is_small, lookup_join
from talkmart.sources.scratch import materialize

MIN_COUNT = 100
MAX_PHRASE_WORDS = 5
ABSORBED_PERCENT = 100
TOP_K = 2000

# Counts up to 10^17 multiply exactly in this type, whereas 64 bits overflow at a few billion words.
_COUNT_TYPE = "decimal(17, 0)"


def find_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    longest: int = MAX_PHRASE_WORDS,
    absorbed_percent: int = ABSORBED_PERCENT,
    trie_bytes: int = TRIE_BYTES,
    head_size: int = HEAD_SIZE,
) -> DataFrame:
    """Find and score phrases of two to ``longest`` words that occur at least ``min_count`` times.

    Output columns are ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Ties between
    split points go to the earliest. A phrase is dropped if a longer frequent phrase containing it
    accounts for at least ``absorbed_percent`` of its occurrences. ``trie_bytes`` and ``head_size``
    limit broadcast sizes and do not affect results.

    A null language becomes ``und``, and a null or empty text has no words. Texts are never
    truncated, and rows are not deduplicated. IDs and other columns are not read. Empty input
    produces an empty result.
    """
    texts = select_language_and_text(docs)
    word_counts = materialize(phrase_candidates.count_words(texts, min_count))
    encoded = EncodedTexts.of(texts, word_counts, head_size)
    candidates = phrase_candidates.generate_candidates(
        encoded, word_counts, min_count, longest
    )
    phrase_counts = count_phrases(encoded, candidates, trie_bytes)
    frequent_phrases = materialize(phrase_counts.filter(F.col("count") >= min_count))
    language_totals = materialize(
        word_counts.groupBy("lang").agg(F.sum("count").alias("n"))
    )
    return score_phrases(frequent_phrases, language_totals, absorbed_percent)


def score_phrases(
    frequent_phrases: DataFrame,
    totals: DataFrame,
    absorbed_percent: int = ABSORBED_PERCENT,
) -> DataFrame:
    """Score phrases from materialized counts, with the same output as :func:`find_collocations`.

    ``frequent_phrases`` has ``lang``, ``phrase`` and ``count`` columns, and must include every
    subphrase of each phrase. ``totals`` holds the total word count ``n`` for each language.
    """
    words = F.split("phrase", " ")
    splits = frequent_phrases.filter(F.size(words) > 1).select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.size(words).alias("length"),
        F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"),
    )
    prefix_and_suffix = F.expr(
        "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - length))"
    )
    parts = splits.select("*", F.posexplode(prefix_and_suffix).alias("side", "part"))
    part_counts = frequent_phrases.withColumnRenamed("phrase", "part")
    joined = materialize(
        lookup_join(parts, part_counts, ["lang", "part"], spread_by=["phrase"])
    )

    # Any longer phrase containing a phrase also contains a one-word extension of it that is at
    # least as frequent, so checking prefixes and suffixes finds every absorbed phrase.
    is_absorbed = (
        F.col("a").cast(_COUNT_TYPE) * 100
        >= F.col("count").cast(_COUNT_TYPE) * absorbed_percent
    )
    absorbed_phrases = (
        joined.filter(is_absorbed).selectExpr("lang", "part AS phrase").distinct()
    )
    ordered_counts = F.sort_array(F.collect_list(F.struct("cut", "side", "count")))[
        "count"
    ]
    collocations = (
        joined.join(absorbed_phrases, ["lang", "phrase"], "left_anti")
        .groupBy("lang", "phrase", "a")
        .agg(ordered_counts.alias("parts"))
    )
    if is_small(totals):
        collocations = collocations.join(F.broadcast(totals), "lang")
    else:
        collocations = lookup_join(collocations, totals, ["lang"], spread_by=["phrase"])

    def to_decimal(count_expr: str) -> str:
        return f"cast({count_expr} AS {_COUNT_TYPE})"

    min_score_split = f"""array_min(transform(sequence(0, size(parts) - 2, 2), at -> struct(
        1000 * {to_decimal("a")} * {to_decimal("n")} div ({to_decimal("parts[at]")} * {to_decimal("parts[at + 1]")})
            AS score,
        at, parts[at] AS l, parts[at + 1] AS r)))"""
    return collocations.withColumn("cut", F.expr(min_score_split)).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def get_top_k_per_language(collocations: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Return the ``top_k`` phrases per language, with a 1-based ``rank``.

    Phrases are ordered by descending score, then descending count, then phrase text. Each language
    is sorted and ranked across parallel partitions, regardless of its size.
    """
    with_sort_keys = collocations.selectExpr(
        "*", "-score AS weakness", "-a AS rarity", "1 AS one"
    )
    numbered = with_partitioned_running_sums(
        with_sort_keys, ["lang"], ["weakness", "rarity", "phrase"], ["one"]
    )
    ranked = numbered.withColumnRenamed("running_one", "rank").filter(
        F.col("rank") <= top_k
    )
    return ranked.select("lang", "rank", *collocations.columns[1:])
