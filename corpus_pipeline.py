"""Convert raw documents to token ids for training: filter, deduplicate, clean and tokenize.

Each stage takes the session, the previous stage's output and the input table directory. All stages
except the last preserve the input schema, including extra columns. Each stage's output is written
as Parquet to shared storage, so losing an executor only recomputes part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from talkmart.llm import decontamination, quality, queries, secret_scan, simhash
from talkmart.llm.tables import BENCHMARK, DOCUMENTS
from talkmart.sources import files
from talkmart.sources.scratch import scratch_dir, scratch_scope
from talkmart.sources.tables import read_repartitioned, read_table
from talkmart.sources.versions import committed_versions, new_version


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Null and blank texts are dropped. Texts are scored without truncation, and duplicate rows get
    the same result. Extra columns of any name pass through, and empty input gives empty output.
    """
    return quality.filter_by_score(docs, queries.fit_quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each SimHash group.

    Duplicate rows form one group, as do all null and blank texts. Texts are hashed without
    truncation. Extra columns of any name pass through, and empty input gives empty output.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark in ``sf_dir``.

    Null and blank texts are kept. Texts are scanned without truncation, and duplicate rows get the
    same result. Extra columns of any name pass through, and empty input gives empty output.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, BENCHMARK))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``, keeping all rows, including duplicates.

    Null texts stay null, and texts are scanned without truncation. Extra columns of any name pass
    through, and empty input gives empty output.
    """
    return secret_scan.redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and audit digests for every row, including duplicates.

    Null and empty texts have no tokens, and texts are encoded without truncation. Extra columns are
    dropped, and empty input gives empty output.
    """
    return queries.tokenize(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    A stage's temporary tables are deleted when it finishes, and its output is deleted once the next
    stage's is written, so at most two copies of the corpus are stored at a time. If ``work_dir`` is
    set, all outputs are kept there and an interrupted run resumes after the last completed stage.
    Use a separate ``work_dir`` for each corpus.
    """
    root = work_dir or scratch_dir(spark, "pipeline")
    completed_stages = {
        version.label: version.path for version in committed_versions(spark, root)
    }
    docs = read_repartitioned(spark, sf_dir, DOCUMENTS)
    previous_dir = None
    for name, stage in STAGES:
        if (stage_dir := completed_stages.get(name)) is None:
            with new_version(spark, root, name) as stage_dir, scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_dir)
        if not work_dir:
            files.delete_at_exit(spark, root)
            if previous_dir:
                files.delete(spark, previous_dir)
        docs = spark.read.parquet(stage_dir)
        previous_dir = stage_dir
    return docs
