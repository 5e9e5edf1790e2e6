"""Licence notice detection using diagonal voting.

Texts are ASCII-lowercased and tokenized into words: runs of letters, digits and non-ASCII
characters. The hashes of a document's word k-grams are joined to those of the templates. Each hit
votes for a diagonal: its document position minus its template position. A verbatim copy puts all
its votes on one diagonal, while insertions and deletions shift later votes to a nearby one.
Diagonals are therefore merged into bands, with gaps as large as the minimum score allows. A band
with enough votes is verified by word-level alignment against the template, and may contain any
number of notices.

Only built-in Spark functions are used. The texts are read once, and only the hits and their context
words are shuffled.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkmart.llm.expressions import document_key, let, null_to_empty
from talkmart.llm.license_templates import TEMPLATES, Template
from talkmart.sources.scratch import materialize

# Words per k-gram. A template with fewer words becomes a single, shorter k-gram.
GRAM_WORDS = 3
# Minimum fraction of aligned words in a span or its template, whichever is longer.
MIN_SCORE = 0.7
# Label confidence when a licence is only mentioned by name. Any verified notice scores higher.
MENTION_SCORE = 0.5

# Broadcast the templates up to this total text length, at about 20 bytes per character.
_BROADCAST_CHARACTERS = 1 << 20
_CANDIDATE = ("key", "template", "label", "exact", "length", "size")
_WORD = r"[0-9a-z\x80-\x{10FFFF}]+"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = GRAM_WORDS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and ``spans`` (empty if it has no notice).

    A span has a ``start`` and an exclusive ``end`` as zero-based word offsets, its ``template``
    index in ``templates``, that template's ``label``, and a ``score`` of at most 1. Spans are
    sorted by these fields. When spans of the same template overlap, the highest-scoring one is
    kept, with ties going to the earliest; only an exact template's spans may overlap. A null or
    empty text has no words. Each row is scanned independently on its full text, even if its id is
    null or duplicated. Other columns are dropped.
    """
    ngrams = _build_template_ngrams(docs.sparkSession, templates, gram_words)
    sizes = sorted(row.size for row in ngrams.select("size").distinct().collect())
    unigrams = _build_template_ngrams(docs.sparkSession, templates, 1)
    tokenized = docs.select(
        document_key().alias("key"), _tokenize_words(F.col("text")).alias("words")
    )
    if sum(len(template.text) for template in templates) <= _BROADCAST_CHARACTERS:
        ngrams, unigrams = F.broadcast(ngrams), F.broadcast(unigrams)
        ngram_hits = _find_hits_with_end_markers(
            tokenized, ngrams, sizes or [gram_words]
        )
    else:
        # Drop and rejoin the words, or the shuffle would copy them once per word position.
        ngram_hits = _find_hits_with_end_markers(tokenized, ngrams, sizes).drop("words")
        ngram_hits = ngram_hits.join(tokenized.dropDuplicates(["key"]), "key")
    ngram_hits = materialize(_add_context_words(ngram_hits, min_score))

    threshold = F.when(F.col("exact"), 1.0).otherwise(min_score)
    unigram_hits = _find_unigram_hits(
        ngram_hits.filter("NOT exact"), unigrams, min_score
    )
    hits = ngram_hits.filter("exact").unionByName(
        unigram_hits, allowMissingColumns=True
    )
    runs = _find_diagonal_runs(_group_diagonals_into_bands(hits, threshold), threshold)
    span = F.struct("start", "end", "template", "label", "score")
    spans = (
        _resolve_overlapping_spans(_verify_spans(runs, threshold))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    return (
        ngram_hits.filter("template IS NULL")
        .select("key", F.col("place").cast("bigint").alias("n_words"))
        .join(spans, "key", "left")
        .select("key.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"))
    )


def rank_labels(spans: Column, templates: Sequence[Template] = TEMPLATES) -> Column:
    """Return the ``label`` and ``score`` of each licence in a document's spans, highest first.

    A notice contributes its own score and an exact phrase contributes ``MENTION_SCORE``, so a
    licence text ranks its own label above those it only mentions. Ties go to the label with more
    spans.
    """
    is_exact = F.lit([template.exact for template in templates]).cast("array<boolean>")

    def build_sort_key(label: Column) -> Column:
        scores = F.transform(
            F.filter(spans, lambda span: span["label"] == label),
            lambda span: F.when(is_exact[span["template"]], MENTION_SCORE).otherwise(
                span["score"]
            ),
        )
        negated_score = (-F.array_max(scores)).alias("doubt")
        return F.struct(negated_score, -F.size(scores), label.alias("label"))

    return F.transform(
        F.sort_array(F.transform(F.array_distinct(spans["label"]), build_sort_key)),
        lambda entry: F.struct(
            entry["label"].alias("label"), (-entry["doubt"]).alias("score")
        ),
    )


def _tokenize_words(text: Column) -> Column:
    lowered = F.translate(null_to_empty(text), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD), 0)


def _build_sliding_windows(rows: DataFrame, longest: int) -> DataFrame:
    """Explode ``words`` into a row per position (``place``) with a null-padded window (``ahead``).

    The last position is one past the last word, so a text without words still produces a row.
    """
    suffixes = (F.slice("words", n + 1, F.size("words")) for n in range(1, longest))
    shifted = enumerate((F.array_append("words", None), *suffixes))
    windows = F.arrays_zip(*(words.alias(f"word_{n}") for n, words in shifted))
    exploded = F.posexplode(windows).alias("place", "ahead")
    return rows.select("*", exploded)


def _get_ngram_columns(size: int) -> list[Column]:
    return [F.col("ahead")[f"word_{n}"] for n in range(size)]


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    literals = (F.struct(*map(F.lit, (t.label, t.exact, t.text))) for t in templates)
    template_array = F.array(*literals).cast(
        "array<struct<label:string, exact:boolean, text:string>>"
    )
    tokenized = (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(template_array).alias("template", "own"))
        .select(
            "template",
            "own.label",
            "own.exact",
            _tokenize_words(F.col("own.text")).alias("words"),
        )
        .withColumn("length", F.size("words"))
        .withColumn("size", F.least("length", F.lit(gram_words)))
    )
    # Both xxhash64 and concat_ws skip the nulls that pad a short template.
    return (
        _build_sliding_windows(tokenized, gram_words)
        .filter("size > 0 AND place + size <= length")
        .withColumn("hash", F.xxhash64(*_get_ngram_columns(gram_words)))
        .withColumn("gram", F.concat_ws(" ", *_get_ngram_columns(gram_words)))
        .withColumn("word_before", F.get("words", F.col("place") - 1))
        .withColumnRenamed("place", "template_place")
        .drop("words", "ahead")
    )


def _find_hits_with_end_markers(
    tokenized: DataFrame, ngrams: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Find the position pairs at which a document and a template share a k-gram.

    Each document also gets an end marker: a row with a null template whose ``place`` is the
    document's word count.
    """
    hashes = F.posexplode(
        F.array(*(F.xxhash64(*_get_ngram_columns(size)) for size in sizes))
    )
    ngram_text = F.array_join(
        F.slice(F.array(*_get_ngram_columns(max(sizes))), 1, F.col("size")), " "
    )
    return (
        _build_sliding_windows(tokenized, max(sizes))
        .select("*", hashes.alias("nth_size", "own_hash"))
        .join(
            ngrams,
            (F.col("own_hash") == F.col("hash")) & (ngram_text == F.col("gram")),
            "left",
        )
        .filter("template IS NOT NULL OR (nth_size = 0 AND ahead.word_0 IS NULL)")
        .drop("ahead", "nth_size", "own_hash", "hash", "gram")
    )


def _add_context_words(hits: DataFrame, min_score: float) -> DataFrame:
    """Replace ``words`` with ``around``, the context that a notice containing the hit could span.

    Only the first of consecutive hits carries context. Hits of an exact template need none.
    """
    margin = F.ceil(F.col("length") * (1 / min_score - 1)).cast("int")
    start = F.greatest(F.col("place") - F.col("template_place") - margin, F.lit(0))
    words = F.slice("words", start + 1, F.col("length") + 2 * margin)
    follows_hit = F.expr("(get(words, place - 1) = word_before) IS TRUE")
    context = F.struct(start.alias("first"), words.alias("words"))
    with_context = hits.withColumn(
        "around", F.when(~F.col("exact") & ~follows_hit, context)
    )
    return with_context.drop("words", "word_before")


def _group_diagonals_into_bands(hits: DataFrame, threshold: Column) -> DataFrame:
    """Return each ``diagonal`` with its ``votes``, its ``band`` and the band's ``n_votes``."""
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    diagonals = hits.groupBy(*_CANDIDATE, diagonal).agg(
        F.sort_array(F.collect_set("template_place")).alias("votes"),
        F.first("around", ignorenulls=True).alias("around"),
    )
    # Start a new band at a gap where even a full copy with that many insertions scores too low.
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    length = F.col("length")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    band_votes = F.sum(F.size("votes")).over(
        Window.partitionBy("key", "template", "band")
    )
    return (
        diagonals.withColumn("opens_band", length / (length + gap) < threshold)
        .withColumn("band", F.count_if("opens_band").over(window))
        .withColumn("n_votes", band_votes)
    )


def _find_unigram_hits(
    hits: DataFrame, unigrams: DataFrame, min_score: float
) -> DataFrame:
    """Find single-word matches between each candidate band's context and its template."""
    # Each word missing from a notice loses it up to k votes, where k is the k-gram size.
    length, size = F.col("length"), F.col("size")
    min_votes = length - size + 1 - size * F.ceil(length * (1 - min_score))
    candidates = _group_diagonals_into_bands(hits, F.lit(min_score)).filter(
        F.col("n_votes") >= min_votes
    )
    words = F.posexplode("around.words").alias("offset", "gram")
    return (
        candidates.select("key", "template", "around.first", words)
        .join(unigrams, ["template", "gram"])
        .selectExpr(*_CANDIDATE, "first + offset AS place", "template_place")
    )


def _find_diagonal_runs(diagonals: DataFrame, threshold: Column) -> DataFrame:
    """Find each ``run`` of consecutive hits on a diagonal, in bands with enough votes to match."""
    runs = """zip_with(
        filter(votes, (at, i) -> NOT get(votes, i - 1) <=> at - 1),
        filter(votes, (at, i) -> NOT get(votes, i + 1) <=> at + 1),
        (first, last) -> struct(
            diagonal + first AS start,
            diagonal + last + size AS end,
            last + size AS template_end,
            last + size - first AS words))"""
    candidates = diagonals.filter(
        F.col("n_votes") * F.col("size") / F.col("length") >= threshold
    )
    return candidates.select(*_CANDIDATE, "band", F.explode(F.expr(runs)).alias("run"))


def _verify_spans(runs: DataFrame, threshold: Column) -> DataFrame:
    """Chain runs into spans and return all whose alignment score reaches the threshold."""
    length, first_run = F.col("length"), F.col("run")

    def extend_chains(chains: Column, run: Column) -> Column:
        """Append the best chain ending at ``run``, so a spurious run cannot break other chains."""

        def count_aligned_words(chain: Column) -> Column:
            deltas = (run[name] - chain[name] for name in ("end", "template_end"))
            gain = F.least(run["words"], *deltas)
            return F.when(gain > 0, chain["words"] + gain)

        def append_if_viable(n_aligned: Column) -> Column:
            can_reach_threshold = (
                n_aligned + length - run["template_end"]
            ) / length >= threshold
            extended = F.array_append(chains, run.withField("words", n_aligned))
            return F.when(can_reach_threshold, extended).otherwise(chains)

        return let(
            F.array_max(F.transform(chains, count_aligned_words)), append_if_viable
        )

    # Scale the sort key so that one unit is the longest span that can reach the threshold.
    band_window = Window.partitionBy("key", "template", "band")
    lookahead = band_window.orderBy(first_run["end"] * threshold / length).rangeBetween(
        0, 1
    )
    return (
        runs.withColumn("later", F.collect_list("run").over(lookahead))
        .filter(
            (first_run["words"] + length - first_run["template_end"]) / length
            >= threshold
        )
        .withColumn(
            "chain", F.explode(F.aggregate("later", F.array(first_run), extend_chains))
        )
        .withColumns({"start": first_run["start"], "end": F.col("chain.end")})
        .withColumn("score", F.expr("chain.words / greatest(length, end - start)"))
        .filter(F.col("score") >= threshold)
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Resolve overlaps within each band by keeping the highest-scoring spans."""
    window = Window.partitionBy("key", "template", "band").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    ranked = F.struct((-F.col("score")).alias("rank"), "start", "end", "score")

    def append_if_disjoint(selected: Column, span: Column) -> Column:
        overlaps = F.exists(
            selected,
            lambda other: (other["start"] < span["end"])
            & (span["start"] < other["end"]),
        )
        return F.when(overlaps, selected).otherwise(F.array_append(selected, span))

    return (
        spans.withColumn("opens_group", F.col("start") >= prev_max_end)
        .withColumn("group", F.count_if("opens_group").over(window))
        .groupBy("key", "template", "label", "band", "group")
        .agg(F.sort_array(F.collect_list(ranked)).alias("ranked"))
        .withColumn(
            "kept", F.aggregate("ranked", F.slice("ranked", 1, 1), append_if_disjoint)
        )
        .select("key", "template", "label", F.inline("kept"))
    )
