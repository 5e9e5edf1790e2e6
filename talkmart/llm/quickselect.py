"""Distributed quickselect: find a table's k-th smallest key without sorting or shuffling its rows.

Each pass samples random pivots from the remaining candidate keys and counts exactly how many keys
fall below, at and above each pivot. Only the bucket containing the k-th key is kept. That is about
1/30 of the candidates, so 100 billion keys take roughly eight passes.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_PIVOTS = 63


def key_literal(key: Sequence[int]) -> Column:
    """Convert a key to an array literal. Arrays compare lexicographically, like composite keys."""
    return F.expr(_key_to_sql(key))


def kth_smallest(
    df: DataFrame, key: Column, k: int, pivots: int = NUM_PIVOTS
) -> tuple[int, ...]:
    """Return the k-th smallest key (1-based) in a materialized table.

    ``key`` must be an array of non-null bigints. Duplicate keys are counted separately.
    """
    keys_df = df.select(key.alias("key"))
    key_col = F.col("key")
    above_lower_bound = below_upper_bound = F.lit(True)
    for iteration in count():
        candidates_df = keys_df.filter(above_lower_bound & below_upper_bound)
        sampled_rows = candidates_df.orderBy(
            F.xxhash64(F.lit(iteration), key_col)
        ).take(pivots)
        sorted_pivots = sorted({tuple(row.key) for row in sampled_rows})
        bucket_sizes = sorted(
            candidates_df.groupBy(_pivot_bucket(key_col, sorted_pivots))
            .count()
            .collect()
        )
        if not 0 < k <= sum(size for _, size in bucket_sizes):
            raise ValueError(f"The table has no key at place {k}.")
        for bucket, size in bucket_sizes:
            if k <= size:
                break
            k -= size
        pivot_index, is_pivot = divmod(bucket, 2)
        if is_pivot:
            return sorted_pivots[pivot_index]
        if pivot_index > 0:
            above_lower_bound = key_col > key_literal(sorted_pivots[pivot_index - 1])
        if pivot_index < len(sorted_pivots):
            below_upper_bound = key_col < key_literal(sorted_pivots[pivot_index])


def _pivot_bucket(key: Column, pivots: Sequence[Sequence[int]]) -> Column:
    """Return the key's bucket: 0 below the first pivot, 1 at it, 2 between the first two, etc."""
    pivot_array = F.expr(f"array({', '.join(map(_key_to_sql, pivots))})").cast(
        "array<array<bigint>>"
    )
    num_smaller = F.size(F.filter(pivot_array, lambda pivot: pivot < key))
    return 2 * num_smaller + F.array_contains(pivot_array, key).cast("int")


def _key_to_sql(key: Sequence[int]) -> str:
    return f"array({', '.join(f'{value:d}L' for value in key)})"
