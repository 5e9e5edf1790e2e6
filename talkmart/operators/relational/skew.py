"""Hot key detection, and skew-aware joins and aggregations.

A single live stream can account for a third of a table. Adaptive query execution (AQE) splits such
a key only for some plan shapes (not when a join side comes directly from an aggregation), so these
joins salt it explicitly.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.sources import files

# Minimum row count for a key to be hot. This affects partitioning only, never results.
HOT_KEY_ROWS_SETTING = "spark.talkmart.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key at the threshold, giving about 10% sampling error.
_PROBE_HITS = 100

# Maximum number of hot keys to split, raised to the shuffle partition count if that is higher.
# Any remaining key then has fewer rows than an average partition.
_HEAVIEST_KEYS = 500

# Approximate cap on the total number of salt buckets across all hot keys.
_MAX_PIECES = 50_000

# Maximum source size for broadcasting a dimension table.
_SMALL_TABLE_BYTES = 4 * 1024 * 1024


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, which may contain nulls."""
    return F.xxhash64(*keys)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the :func:`key_hash` of each hot key to its number of salt buckets.

    Row counts are estimated from a small sample of the key columns.
    """
    conf = rows.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _PROBE_HITS / threshold)
    key_counts = (
        rows.select(key_hash(keys).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
        .filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(max(_HEAVIEST_KEYS, int(conf.get("spark.sql.shuffle.partitions"))))
        .collect()
    )
    bucket_size = max(
        threshold * fraction / 2, sum(count for _, count in key_counts) / _MAX_PIECES
    )
    return {key: math.ceil(count / bucket_size) for key, count in key_counts}


def apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    whole: Callable[[DataFrame], DataFrame],
    in_pieces: Callable[[DataFrame], DataFrame],
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Apply equivalent per-key transformations to regular and hot keys, and union the results.

    ``whole`` handles regular keys and may process all of a key's rows in one task, which is
    cheaper. ``in_pieces`` handles hot keys and is not called if there are none.

    Pass the result of :func:`find_hot_keys` as ``hot`` if ``rows`` is too expensive to sample.
    """
    if hot is None:
        hot = find_hot_keys(rows, keys)
    if not hot:
        return whole(rows)
    is_hot = key_hash(keys).isin(*hot)
    return whole(rows.filter(~is_hot)).unionByName(in_pieces(rows.filter(is_hot)))


def is_small(rows: DataFrame) -> bool:
    """Return whether the plan's total source size is known to be small enough to broadcast."""
    size = files.source_bytes(rows)
    return size is not None and size <= _SMALL_TABLE_BYTES


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's sources are known to be small.

    This avoids a skewed shuffle when joining on a low-cardinality key such as category. Larger
    tables and those of unknown size, such as database tables, fall back to a shuffle join with
    AQE skew handling.
    """
    return F.broadcast(dimension) if is_small(dimension) else dimension


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key; ``how`` is ``inner`` or ``left``.

    Hot keys are salted with a hash of the ``spread_by`` columns, which should vary within a key.
    Only the lookup rows of hot keys are replicated, once per salt bucket. Unlike a random salt,
    the hash assigns a row to the same bucket when a task is retried.

    Pass the result of :func:`find_hot_keys` as ``hot`` if ``rows`` is too expensive to sample.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is 'inner' or 'left', not {how!r}.")
    if hot is None:
        hot = find_hot_keys(rows, keys)
    if not hot:
        return rows.join(lookup, list(keys), how)

    buckets_by_key = F.map_from_arrays(
        F.lit(list(hot)).cast("array<bigint>"), F.lit(list(hot.values()))
    )
    # Map lookups are linear scans, so check set membership first to skip them for regular keys.
    num_buckets = F.when(
        key_hash(keys).isin(*hot), buckets_by_key[key_hash(keys)]
    ).otherwise(1)
    # Both sides must agree on which keys are hot, and the hash depends on the data type.
    key_casts = {key: F.col(key).try_cast(rows.schema[key].dataType) for key in keys}
    replicated = lookup.withColumns(key_casts).withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted = rows.withColumn("_piece", F.pmod(F.hash(*spread_by), num_buckets))
    return salted.join(replicated, [*keys, "_piece"], how).drop("_piece")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions).drop(
        *aliases.values()
    )
