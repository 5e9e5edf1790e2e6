"""Feature standardization, so that no feature dominates distances because of its scale."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.schemas import Table
from talkmart.sources.tables import literal_table, read_table

SCALER = Table(
    "scaler", ("position int", "feature string", "mean double", "scale double")
)


def scaled_name(feature: str) -> str:
    """Return the name of a feature's standardized column."""
    return f"z_{feature}"


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and scales for z-score standardization."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Compute each feature's mean and population standard deviation, ignoring nulls.

        MLlib's scaler uses the sample standard deviation instead. Constant features are scaled to
        exactly 0. They are detected by their range, as rounding can leave a tiny nonzero deviation.
        """
        statistics = df.selectExpr(
            *(
                f"if(min({name}) < max({name}), array(avg({name}), stddev_pop({name})),"
                f" array(zeroifnull(min({name})), 1D))"
                for name in features
            )
        ).first()
        means, scales = zip(*statistics, strict=True)
        return cls(tuple(features), means, scales)

    @classmethod
    def read(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a scaler from the ``SCALER`` table in ``model_dir``."""
        rows = sorted(read_table(spark, model_dir, SCALER).collect())
        _, features, means, scales = zip(*rows, strict=True)
        return cls(features, means, scales)

    @property
    def scaled_features(self) -> list[str]:
        """The names of the columns that :meth:`transform` adds."""
        return [scaled_name(name) for name in self.features]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a standardized column for each feature, preserving nulls."""
        return df.withColumns(
            {
                scaled_name(name): (F.col(name) - mean) / scale
                for name, mean, scale in zip(
                    self.features, self.means, self.scales, strict=True
                )
            }
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the scaler's parameters as a DataFrame with the ``SCALER`` schema."""
        rows = zip(
            range(len(self.features)),
            self.features,
            self.means,
            self.scales,
            strict=True,
        )
        return literal_table(spark, SCALER, list(rows))
