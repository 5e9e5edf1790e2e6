"""Queries that apply each corpus operator to the full tables in a data directory.

Most queries return one row per document or page. Large results are also reported as SHA-256
digests, so two runs or two tools can be compared without transferring the corpus.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.defaults import AS_OF
from talkmart.llm import (
    bpe,
    collocations,
    decontamination,
    html_text,
    license_scan,
    paragraph_sketches,
    personal_data,
    quality,
    resampling,
    secret_scan,
    simhash,
    versions,
    warc,
)
from talkmart.llm.language_model import LanguageModel
from talkmart.llm.license_templates import KEY_PHRASES, TEMPLATES
from talkmart.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from talkmart.sources.scratch import scratch_dir
from talkmart.sources.tables import read_repartitioned, read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Number of folds per model. One fold is held out from training for unbiased evaluation.
QUALITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
_HELD_OUT_FOLD = 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the words in each document that are covered by a benchmark 10-gram."""
    docs = read_repartitioned(spark, data_dir, DOCUMENTS)
    benchmark = read_table(spark, data_dir, BENCHMARK)
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _hash_string_array(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _join_with_commas(
            F.transform("spans", lambda span: _concat_fields(span, "start", "end"))
        ).alias("spans"),
    )


def paragraph_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document so that a later crawl can detect which paragraphs changed."""
    fingerprint = paragraph_sketches.sketch(F.col("text"))["fingerprint"].alias(
        "fingerprint"
    )
    return read_repartitioned(spark, data_dir, DOCUMENTS).select("doc_id", fingerprint)


def changes_to_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each document's paragraphs against the next document by id, treated as a revision."""
    pairs_df = versions.with_next_text(read_table(spark, data_dir, DOCUMENTS))
    return versions.compare_versions(pairs_df, ["next_text"]).selectExpr(
        "doc_id",
        "next_text.likeness",
        "size(next_text.removed) AS paragraphs_removed",
        "size(next_text.added) AS paragraphs_added",
    )


def token_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_repartitioned(spark, data_dir, DOCUMENTS)
    return tokenize(docs, ranks_path).drop("token_ids")


def tokenize(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and return the columns of :func:`token_digests` plus ``token_ids``.

    ``ranks_path`` defaults to ``RANKS_FILE`` in the ``$TOKENIZER_DIR`` directory.
    """
    ranks_path = ranks_path or str(Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return bpe.encode_and_decode(docs, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _hash_string_array(F.col("token_ids").cast("array<string>")).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, with line breaks, and its character count."""
    texts_df = html_text.extract_text(read_repartitioned(spark, data_dir, PAGES))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from 0 to 1 and whether it meets the threshold."""
    model = fit_quality_model(spark, data_dir)
    scored_df = read_repartitioned(spark, data_dir, DOCUMENTS).select(
        "doc_id",
        _is_holdout(QUALITY_FOLDS).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality model on the labelled documents, excluding the holdout fold."""
    labels = read_table(spark, data_dir, LABELS).filter(~_is_holdout(QUALITY_FOLDS))
    return quality.QualityModel.fit(read_table(spark, data_dir, DOCUMENTS), labels)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with match counts per pattern rule.

    A pattern's span covers the full match, so an assignment's span includes the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    pattern_kinds = [rule.kind for rule in secret_scan.RULES]
    docs = read_repartitioned(spark, data_dir, DOCUMENTS)
    secrets = secret_scan.find_secrets(F.col("text"), whole_matches=True)
    return docs.select("doc_id", secrets.alias("secrets")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        _hash_string_array(_format_spans(filter_by_kind(*pattern_kinds))).alias(
            "base_sha256"
        ),
        _join_with_commas(_format_spans(F.col("secrets"))).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_groups(read_repartitioned(spark, data_dir, DOCUMENTS))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained without the holdout.

    ``base_score`` is the log10 probability under a unigram model with add-one smoothing. The model
    is saved to ``model_dir``.
    """
    docs = read_repartitioned(spark, data_dir, DOCUMENTS)
    is_holdout = _is_holdout(LANGUAGE_MODEL_FOLDS)
    output_dir = model_dir or scratch_dir(spark, "ngrams")
    model, scores_df = LanguageModel.train_and_score(docs, ~is_holdout, output_dir)
    return scores_df.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.training_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC to ``archive_dir``, then read back and list the records."""
    archive_dir = archive_dir or scratch_dir(spark, "warc")
    warc.write_archive(
        read_table(spark, data_dir, PAGES), archive_dir, captured_at=AS_OF
    )
    return warc.read_archive(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and top label. Base columns cover key phrases only."""

    def format_labels(spans_col: str) -> Column:
        return _join_with_commas(
            F.sort_array(F.array_distinct(F.col(spans_col)["label"]))
        )

    key_phrase_ids = [TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
    findings_df = license_scan.find_licenses(
        read_repartitioned(spark, data_dir, DOCUMENTS)
    )
    base_spans = F.filter("spans", lambda span: span["template"].isin(key_phrase_ids))
    top_label = F.get(license_scan.rank_labels(F.col("spans")), 0)
    return findings_df.withColumns({"base": base_spans, "likeliest": top_label}).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.zeroifnull("likeliest.score").alias("score"),
        F.col("likeliest.label").alias("likeliest_label"),
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark, and its rank if sampled.

    Samples 5% of the documents that have at least 20 words.
    """
    docs = read_repartitioned(spark, data_dir, DOCUMENTS)
    model = resampling.ImportanceModel.fit(docs, read_table(spark, data_dir, BENCHMARK))
    ranked_df = resampling.draw(docs, model)
    return ranked_df.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII as ``kind:start:end``, with unobfuscated match counts per kind."""
    spans = personal_data.find_personal_data(F.col("text")).alias("found")
    findings_df = read_repartitioned(spark, data_dir, DOCUMENTS).select("doc_id", spans)

    def count_by_kind(kind: str) -> Column:
        return F.size(F.filter("plain", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return findings_df.withColumn(
        "plain", F.filter("found", lambda span: ~span["disguised"])
    ).select(
        "doc_id",
        *(count_by_kind(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        _hash_string_array(_format_spans(F.col("plain"))).alias("base_sha256"),
        _join_with_commas(_format_spans(F.col("found"))).alias("spans"),
        (F.size("found") - F.size("plain")).cast("bigint").alias("n_disguised"),
    )


def top_collocations(
    spark: SparkSession,
    data_dir: str,
    min_count: int = collocations.MIN_COUNT,
    top: int = collocations.TOP_K,
) -> DataFrame:
    """Return the top two- to five-word collocations per language, with their counts."""
    collocations_df = collocations.find_collocations(
        read_repartitioned(spark, data_dir, DOCUMENTS), min_count
    )
    return collocations.get_top_k_per_language(collocations_df, top)


def _is_holdout(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        _HELD_OUT_FOLD
    )


def _concat_fields(struct: Column, *names: str) -> Column:
    return F.concat_ws(":", *(struct[name] for name in names))


def _format_spans(spans: Column) -> Column:
    return F.transform(spans, lambda span: _concat_fields(span, "kind", "start", "end"))


def _join_with_commas(strings: Column) -> Column:
    return F.array_join(strings, ",")


def _hash_string_array(strings: Column) -> Column:
    return F.sha2(_join_with_commas(strings), 256)
