"""The date dimension."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.functions.times import date_parts
from talkmart.schemas import DATES
from talkmart.sources.tables import has_table, read_table


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range from ``first_day`` to ``last_day``, with ids starting at 1.

    The ids are consecutive, so jobs convert between dates and ids arithmetically instead of
    joining the dimension table.
    """

    first_day: date = date(2010, 1, 1)
    last_day: date = date(2025, 12, 31)

    @classmethod
    def from_table(cls, dates: DataFrame) -> Self:
        """Infer the calendar from a date dimension table, or return the default if it is empty."""
        date_col = F.make_date("year", "month", "day")
        first_day, last_day = dates.agg(F.min(date_col), F.max(date_col)).first()
        return cls(first_day, last_day) if first_day else cls()

    @classmethod
    def stored_in(cls, spark: SparkSession, data_dir: str) -> Self:
        """Load the calendar from ``date_dim`` in ``data_dir``, or return the default if missing."""
        if has_table(spark, data_dir, DATES):
            return cls.from_table(read_table(spark, data_dir, DATES))
        return cls()

    @property
    def days(self) -> int:
        """The number of days, which is also the maximum date id."""
        return (self.last_day - self.first_day).days + 1

    def table(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension table: ``date_id``, ``year``, ``month`` and ``day``."""
        ids = spark.range(1, self.days + 1, numPartitions=1).toDF("date_id")
        return ids.select("date_id", *date_parts(self.day_of("date_id")))

    def contains(self, date_id_col: str) -> Column:
        """Check whether the id in ``date_id_col`` is within the calendar range."""
        return F.col(date_id_col).between(1, self.days)

    def day_of(self, date_id_col: str) -> Column:
        """Convert the id in ``date_id_col`` to a date."""
        return F.date_add(F.lit(self.first_day), F.col(date_id_col).cast("int") - 1)

    def day_number(self, timestamp: Column | str) -> Column:
        """Convert a timestamp to a day number (``first_day`` is 1), without a bounds check."""
        return F.datediff(timestamp, F.lit(self.first_day)).cast("bigint") + 1

    def date_id(self, timestamp: Column | str) -> Column:
        """Convert a timestamp to its date id, or null if it is outside the calendar range."""
        day_number = self.day_number(timestamp)
        return F.when(day_number.between(1, self.days), day_number)


DEFAULT_CALENDAR = Calendar()
