"""Data profiling: table shape, missing values and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from talkmart.functions.missing import is_missing, number_or_null
from talkmart.operators.relational.quantiles import exact_quantiles, value_counts
from talkmart.schemas import Table
from talkmart.sources.tables import literal_table

# Placeholder strings that the profile counts as missing values.
PROFILE_MARKERS = ("", "NA", "null")

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def preview(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """Return the first ``n`` rows. DataFrames are unordered, so ``order_by`` must be unique."""
    return df.orderBy(order_by).limit(n)


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with column and row counts, and the first column's range if integer-typed."""
    name, data_type = df.dtypes[0]
    key = F.col(name) if data_type in ("int", "bigint") else F.lit(None)
    return df.agg(
        F.lit(len(df.columns)).alias("column_count"),
        F.count("*").alias("row_count"),
        F.min(key.cast("bigint")).alias("min_key"),
        F.max(key.cast("bigint")).alias("max_key"),
    )


def profile_columns(
    df: DataFrame, markers: Sequence[str] = PROFILE_MARKERS
) -> DataFrame:
    """Return each column's type and missing value counts, computed in a single scan.

    ``nulls`` counts nulls and NaNs; ``missing_markers`` counts those plus values in ``markers``.
    """
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count_if(is_missing(name, data_type)).alias("nulls"),
            F.count_if(is_missing(name, data_type, markers)).alias("missing_markers"),
        )
        for name, data_type in df.dtypes
    ]
    return (
        df.agg(F.count("*").alias("row_count"), F.array(*profiles).alias("profiles"))
        .select("row_count", F.inline("profiles"))
        .withColumn("non_nulls", F.col("row_count") - F.col("nulls"))
        .select(
            "column_name",
            "data_type",
            "row_count",
            "non_nulls",
            "nulls",
            "missing_markers",
        )
    )


def unpivot_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into (``column_name``, ``value``) rows, converting NaN to null."""
    numeric_df = df.select(
        *(number_or_null(F.col(name)).alias(name) for name in columns)
    )
    return numeric_df.unpivot([], list(columns), "column_name", "value")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, range and exact quartiles."""
    counts = value_counts(unpivot_numeric(df, columns), ["column_name"])
    quartiles = exact_quantiles(counts, ["column_name"], _QUARTILES)

    def build_stats(name: str) -> Column:
        value = number_or_null(F.col(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std_dev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    stats = df.select(F.inline(F.array(*map(build_stats, columns))))
    return stats.join(quartiles, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean",
        "std_dev",
        "min_value",
        *_QUARTILES,
        "max_value",
    )


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, name, type, non-null/null/distinct counts and sum.

    The distinct count is exact. All columns share one scan and one shuffle.
    """
    entries_type = "array<struct<position: int, text: string, number: double>>"
    entries = []
    for position, column in enumerate(df.schema, start=1):
        is_numeric = isinstance(column.dataType, NumericType)
        # Adding 0 normalizes -0.0 to 0.0.
        value = F.col(column.name) + 0 if is_numeric else F.col(column.name)
        numeric_value = value if is_numeric else F.lit(None)
        fields = (F.lit(position), value.cast("string"), numeric_value.cast("double"))
        entries.append(
            F.struct(*(field.alias(f"_{i}") for i, field in enumerate(fields)))
        )
    counts = (
        df.select(F.inline(F.array(*entries).cast(entries_type)))
        .groupBy("position")
        .agg(
            F.count("text").alias("non_nulls"),
            F.count_if(F.col("text").isNull()).alias("nulls"),
            F.count_distinct("text").alias("distinct_values"),
            F.sum("number").alias("total"),
        )
    )
    metadata_table = Table(
        "columns", ("position int", "column_name string", "data_type string")
    )
    metadata_rows = [
        (position, *column) for position, column in enumerate(df.dtypes, start=1)
    ]
    metadata_df = literal_table(df.sparkSession, metadata_table, metadata_rows)
    return metadata_df.join(counts, "position", "left").fillna(0, counts.columns[1:-1])
