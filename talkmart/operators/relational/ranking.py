"""Latest row per key, top-k and global ranking, without sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkmart.sources.scratch import materialize

PARTITION_ID = "_slice"
POSITION_IN_PARTITION = "_place_in_slice"

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the greatest ``order_by`` (columns or SQL expressions) for each key.

    Columns in ``max_cols`` instead take their maximum non-null value across the key's rows.
    Partial aggregation means each task shuffles only one row per key.
    """
    value_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *max_cols)
    ]
    latest = F.expr(f"max(struct({', '.join([*order_by, *value_cols])})) AS _latest")
    max_aggs = [F.max(name).alias(name) for name in max_cols]
    columns = [
        name if name in (*keys, *max_cols) else f"_latest.{name}" for name in df.columns
    ]
    return df.groupBy(*keys).agg(latest, *max_aggs).selectExpr(*columns)


def top_k(df: DataFrame, metric: str, tie_breaker: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the highest non-null ``metric``, with a 1-based ``position``."""
    # Each task keeps its local top k, and only the final k rows are aggregated for numbering.
    top_rows = (
        df.filter(F.col(metric).isNotNull())
        .orderBy(F.desc(metric), tie_breaker)
        .limit(k)
    )
    entry = F.struct(-F.col(metric), tie_breaker, F.struct("*").alias("row"))
    sorted_df = top_rows.agg(F.sort_array(F.collect_list(entry))["row"].alias("rows"))
    return sorted_df.select(F.posexplode("rows")).selectExpr(
        "col.*", "pos + 1 AS position"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    Spark also applies the limit map-side, so each task shuffles at most ``k`` rows per group.
    This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1,000).
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding ``PARTITION_ID`` and ``POSITION_IN_PARTITION``.

    Partitions are roughly equal in size. Spark resamples their boundaries on each evaluation, so
    the result is materialized to give every consumer the same partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return materialize(
        sorted_df.withColumns(
            {PARTITION_ID: F.spark_partition_id(), POSITION_IN_PARTITION: position}
        )
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 0
) -> DataFrame:
    """Add a consecutive global row number starting at ``first``. ``order_by`` must have no ties.

    Partitions are numbered in parallel; only their row counts are collected to the driver.
    """
    partitioned = range_partition(df, order_by)
    sizes = dict(partitioned.groupBy(PARTITION_ID).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=first
    )
    rank = F.expr(
        f"array({', '.join(map(str, offsets))})[{PARTITION_ID}] + {POSITION_IN_PARTITION}"
    )
    return partitioned.withColumn(output_col, rank).drop(
        PARTITION_ID, POSITION_IN_PARTITION
    )
