"""Feature distribution drift between two datasets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.operators.relational.sequences import with_partitioned_running_sums


def compare_distributions(
    datasets: Mapping[str, DataFrame], features: Sequence[str]
) -> DataFrame:
    """Compare two datasets, returning one row per ``feature``.

    Each row has ``<side>_rows``, ``<side>_mean`` and ``<side>_std`` (population standard deviation)
    for each key of ``datasets``. ``max_gap`` is the Kolmogorov-Smirnov statistic: the largest
    difference between the empirical CDFs. It is computed exactly from cumulative counts over a
    distributed sort of the distinct values, and is null if either dataset is empty.

    Both datasets must be materialized and contain no nulls.
    """
    cols = [F.col(name).cast("double") for name in features]
    left, right = (
        df.select(F.lit(side).alias("side"), *cols) for side, df in datasets.items()
    )
    combined = left.union(right)

    def build_stats(feature: str) -> Column:
        agg_funcs = {"rows": F.count, "mean": F.avg, "std": F.stddev_pop}
        stat_cols = (
            agg_func(F.when(F.col("side") == side, F.col(feature))).alias(
                f"{side}_{name}"
            )
            for name, agg_func in agg_funcs.items()
            for side in datasets
        )
        return F.struct(F.lit(feature).alias("feature"), *stat_cols)

    counts = (
        combined.unpivot("side", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in datasets))
    )
    cdfs = [F.try_divide(f"running_{side}", f"total_{side}") for side in datasets]
    ks_stats = (
        with_partitioned_running_sums(counts, ["feature"], ["value"], list(datasets))
        .groupBy("feature")
        .agg(F.max(F.abs(cdfs[0] - cdfs[1])).alias("max_gap"))
    )
    stats = combined.agg(F.array(*map(build_stats, features)).alias("all")).select(
        F.inline("all")
    )
    return stats.join(ks_stats, "feature", "left")
