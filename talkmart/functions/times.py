"""Helpers for publication timestamps, video ages and date parts.

Instants, such as load times, use ``timestamp``. Wall-clock times, such as publication times, use
``timestamp_ntz``. When the two are combined, ``timestamp_ntz`` values are interpreted as UTC.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"

# Group 1 is the timestamp without its zone. \z, unlike $, does not match before a trailing newline.
_STRICT_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN}T{_TIME_PATTERN})Z\z"
_LENIENT_TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN}(?:\z|[T ]{_TIME_PATTERN}(?:\.\d+)?)){_TIMEZONE_PATTERN}?\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_microseconds(span: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return span // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a ``timestamp`` literal."""
    return F.lit(as_utc(dt))


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime converted to UTC."""
    return F.lit(as_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def utc_wall_clock(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(to_microseconds(timedelta(hours=1))))
    )


def parse_strict_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ``, the only format that loads accept, as ``timestamp_ntz``."""
    return F.regexp_extract(text, _STRICT_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )


def parse_loose_time(text: Column | str) -> Column:
    """Parse a date with optional time and fractional seconds, ignoring any time zone suffix."""
    return F.regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods between ``timestamp_ntz`` values, rounding down (-1 hour gives -1)."""
    elapsed = end - start
    truncated = F.extract(F.lit("DAY"), elapsed)
    return truncated - (elapsed < F.make_dt_interval(truncated)).cast("bigint")


def days_since_published(published: Column, now: Column) -> Column:
    """Return a video's age in whole days. The first day counts as 1; future dates are negative."""
    days = elapsed_days(published, now)
    return F.when(days == 0, 1).otherwise(days)


def date_parts(timestamp: Column | str, prefix: str = "") -> list[Column]:
    """Extract ``year``, ``month`` and ``day`` columns, prepending ``prefix`` to each name."""
    return [
        F.year(timestamp).alias(f"{prefix}year"),
        F.month(timestamp).alias(f"{prefix}month"),
        F.dayofmonth(timestamp).alias(f"{prefix}day"),
    ]
