"""Column expressions for view, like and comment counters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_counter(text: Column) -> Column:
    """Parse a string as ``bigint``; return null if empty, fractional, out of range or invalid."""
    return text.try_cast("bigint")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator)


def rounded_mean(counter: Column) -> Column:
    """Aggregate a ``bigint`` column to its mean, rounded half to even to an integer.

    Uses integer arithmetic because summed view counts can easily exceed 2^53, beyond which a double
    lacks the precision to round correctly.
    """
    total = F.sum(counter.cast("decimal(20, 0)"))
    count = F.nullifzero(F.count(counter))
    remainder = F.pmod(total, count)
    floor = ((total - remainder) / count).cast("bigint")
    rounds_up = 2 * remainder + F.pmod(floor, F.lit(2)) > count
    return floor + rounds_up.cast("bigint")
