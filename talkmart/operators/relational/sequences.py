"""Per-key lag and running sums, including for keys with too many rows for one task.

Hot keys are range-partitioned. Window functions run within each partition, and a summary with one
row per key and partition carries state forward from the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkmart.operators.relational.ranking import PARTITION_ID, range_partition
from talkmart.operators.relational.skew import null_safe_join, apply_with_skew_handling


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null if none.

    ``order_by`` must have no ties within a key. Only hot keys incur range partitioning.
    """
    values = F.struct(*columns)

    def add_lag(subset: DataFrame, *extra_keys: str) -> DataFrame:
        window = Window.partitionBy(*keys, *extra_keys).orderBy(*order_by)
        return subset.withColumn("previous", F.lag(values).over(window))

    def add_partitioned_lag(subset: DataFrame) -> DataFrame:
        partitioned = range_partition(subset, [*keys, *order_by])
        last_values = F.max_by(values, F.struct(*order_by))
        boundaries = partitioned.groupBy(*keys, PARTITION_ID).agg(
            F.lag(last_values)
            .over(Window.partitionBy(*keys).orderBy(PARTITION_ID))
            .alias("_carried")
        )
        return null_safe_join(
            add_lag(partitioned, PARTITION_ID), boundaries, [*keys, PARTITION_ID]
        ).select(*subset.columns, F.coalesce("previous", "_carried").alias("previous"))

    return apply_with_skew_handling(
        df, keys, whole=add_lag, in_pieces=add_partitioned_lag
    )


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``running_<column>``: the cumulative sum per key, including the current row.

    ``order_by`` must have no ties within a key, and ``columns`` must contain no nulls. Only hot
    keys incur range partitioning.
    """
    return apply_with_skew_handling(
        df,
        keys,
        whole=lambda subset: subset.withColumns(
            _running_sum_columns(keys, order_by, columns)
        ),
        in_pieces=lambda subset: with_partitioned_running_sums(
            subset, keys, order_by, columns
        ).drop(*(f"total_{name}" for name in columns)),
    )


def with_partitioned_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Like :func:`with_running_sums`, but treat all keys as hot and also add ``total_<column>``."""
    partitioned = range_partition(df, [*keys, *order_by])
    key_window = Window.partitionBy(*keys)
    running_sums = _running_sum_columns([*keys, PARTITION_ID], order_by, columns)
    agg_exprs = []
    for name in columns:
        subtotal = F.sum(name)
        agg_exprs += [
            (F.sum(subtotal).over(key_window.orderBy(PARTITION_ID)) - subtotal).alias(
                f"_before_{name}"
            ),
            F.sum(subtotal).over(key_window).alias(f"total_{name}"),
        ]
        running_sums[f"running_{name}"] += F.col(f"_before_{name}")

    offsets = partitioned.groupBy(*keys, PARTITION_ID).agg(*agg_exprs)
    return (
        null_safe_join(partitioned, offsets, [*keys, PARTITION_ID])
        .withColumns(running_sums)
        .select(*df.columns, *running_sums, *(f"total_{name}" for name in columns))
    )


def _running_sum_columns(
    partition_by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {f"running_{name}": F.sum(name).over(cumulative_window) for name in columns}
