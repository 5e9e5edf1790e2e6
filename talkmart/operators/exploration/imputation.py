"""Mean, median and mode imputation for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.functions.missing import number_or_null
from talkmart.operators.exploration.profiling import unpivot_numeric
from talkmart.operators.relational.quantiles import exact_quantiles, value_counts

STRATEGIES = ("mean", "median", "mode")


def fill_values(
    rows: DataFrame, columns: Sequence[str], strategy: str
) -> dict[str, float | None]:
    """Return each column's mean, exact median or smallest mode; ``None`` if it has no values."""
    values = unpivot_numeric(rows, columns)
    group_keys = ["column_name"]
    if strategy == "mean":
        stats = values.groupBy(group_keys).agg(F.avg("value"))
    elif strategy == "median":
        stats = exact_quantiles(
            value_counts(values, group_keys), group_keys, {"median": 0.5}
        )
    elif strategy == "mode":
        most_frequent = F.min_by("value", F.struct(-F.col("occurrences"), "value"))
        stats = value_counts(values, group_keys).groupBy(group_keys).agg(most_frequent)
    else:
        raise ValueError(f"The strategy must be one of {STRATEGIES}, not {strategy!r}.")
    return dict.fromkeys(columns) | dict(stats.collect())


def fill_missing(col_name: str, value: float | None) -> Column:
    """Cast the column to double and replace null and NaN with ``value``."""
    return F.coalesce(number_or_null(F.col(col_name)), F.lit(value))


def impute(rows: DataFrame, columns: Sequence[str], strategy: str) -> DataFrame:
    """Replace nulls and NaNs in ``columns`` using the given imputation strategy."""
    values = fill_values(rows, columns, strategy)
    return rows.withColumns(
        {name: fill_missing(name, values[name]) for name in columns}
    )
