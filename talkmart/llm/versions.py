"""Compare each document with other versions of its text using paragraph sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkmart.llm.expressions import null_to_empty
from talkmart.llm.paragraph_sketches import compare, sketch

_MIN_ID = -(2**63)


def compare_versions(
    docs: DataFrame,
    version_cols: Sequence[str],
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols``, the ``fingerprint`` of ``text``, and a diff for each version.

    ``version_cols`` names additional text columns. Each becomes a struct of its ``fingerprint``,
    its similarity to ``text`` (``likeness``), and the digests of the ``removed`` and ``added``
    paragraphs. Null text is treated as empty. Each row is compared in full and independently,
    without a shuffle.
    """
    passthrough = F.struct(*passthrough_cols).alias("kept")
    sketch_cols = [f"sketch_{i}" for i in range(len(version_cols))]
    sketches = docs.select(
        passthrough, *(sketch(F.col(name)) for name in ("text", *version_cols))
    )
    changes = F.transform(
        F.array(*sketch_cols), lambda other: compare(F.col("own"), other)
    )
    compared = sketches.toDF("kept", "own", *sketch_cols).withColumn("changes", changes)
    version_diffs = (
        F.struct(
            F.col(sketch_cols[i])["fingerprint"].alias("fingerprint"),
            *(
                F.col("changes")[i][field].alias(field)
                for field in ("likeness", "removed", "added")
            ),
        ).alias(name)
        for i, name in enumerate(version_cols)
    )
    return compared.select("kept.*", "own.fingerprint", *version_diffs)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the next document by id, wrapping around at the end.

    The ids are range-partitioned, and each range's first document is replicated to the previous
    range, so the texts are shuffled once and no single task receives them all. Null text is treated
    as empty, null ids sort first, and ties on id are broken by text. Other columns are dropped.
    """
    docs = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(_MIN_ID)).alias("place"),
        null_to_empty(F.col("text")).alias("text"),
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = (
        docs.select("place")
        .repartitionByRange(num_partitions, "place")
        .groupBy(F.spark_partition_id())
    )
    starts = sorted(start for _, start in ranges.min("place").collect()) or [_MIN_ID]

    is_range_start = F.col("place") == F.lit(starts)[F.col("range")]
    replica_flags = F.when(is_range_start, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    window = Window.partitionBy("range").orderBy("lent", "place", "text")
    return (
        docs.withColumn("range", _find_range_index(F.col("place"), starts))
        .withColumn("lent", F.explode(replica_flags))
        .withColumn(
            "range", F.pmod(F.col("range") - F.col("lent").cast("int"), len(starts))
        )
        .repartitionById(len(starts), "range")
        .withColumn("next_text", F.lead("text").over(window))
        .filter("NOT lent")
        .select("doc_id", "text", "next_text")
    )


def _find_range_index(sort_key: Column, starts: list[int]) -> Column:
    """Return the index of the last range start that is at most ``sort_key``, by binary search."""
    steps = [1 << power for power in reversed(range(len(starts).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        next_index = F.least(index + step, F.lit(len(starts) - 1))
        return F.when(F.lit(starts)[next_index] <= sort_key, next_index).otherwise(
            index
        )

    return F.aggregate(F.lit(steps), F.lit(0), advance)
