"""Column expressions for extracting terms, topics and title fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \w is ASCII only, so use Unicode classes to match accented and non-Latin words.
# Repeating the class is faster in Java's regex engine than the equivalent {2,}.
_TERM_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_]+"

# Matches one comma-separated value, excluding leading and trailing spaces.
_TOPIC_PATTERN = r"[^, ](?:[^,]*[^, ])?"


def terms(text: Column | str) -> Column:
    """Extract distinct lowercase words of two or more letters, digits or underscores."""
    return _extract_distinct_matches(text, _TERM_PATTERN)


def topics(tags: Column | str) -> Column:
    """Extract distinct, trimmed, lowercase tags from a comma-separated string."""
    return _extract_distinct_matches(tags, _TOPIC_PATTERN)


def join_tags(tags: Column | str) -> Column:
    """Join a tag array into a comma-separated string for storage; empty if there are no tags."""
    return F.coalesce(F.array_join(tags, ", "), F.lit(""))


def contains_pattern(text: Column, pattern: str) -> Column:
    """Check for a case-insensitive regex match anywhere in the text. Null returns false."""
    return F.coalesce(text.rlike(f"(?iu){pattern}"), F.lit(False))


def extract_title_field(title: Column | str, position: int) -> Column:
    """Extract a trimmed, lowercase field from a ``talk | speaker | event`` title.

    ``position`` is 1-based. Returns null if the field is missing or empty.
    """
    field = F.split_part(title, F.lit("|"), F.lit(position))
    return F.nullif(F.lower(F.trim(field)), F.lit(""))


def _extract_distinct_matches(text: Column | str, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(pattern), 0))
