"""Detect and redact secrets in text using regex rules and Shannon entropy.

Three regex rules match values assigned to credential-like names, cloud access keys and long hex
strings. Their matches are always reported. In addition, every long run of a character class is a
candidate, and is reported if the entropy of any sliding window reaches the class's threshold.
Windows that overlap an allow-list match, such as a word in a URL path, are ignored.

Everything is a row-level Spark expression, with no shuffle and no Python UDF.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.llm.expressions import (
    index_range,
    let,
    null_to_empty,
    replace_spans,
    prefix_scan,
    with_text,
)

PLACEHOLDER = "[REDACTED]"

# Sliding window size in characters, which is also the minimum candidate length.
WINDOW = 20
# The largest count that Spark's char function can encode.
_MAX_WINDOW = 255


@dataclass(frozen=True)
class Rule:
    """A regex rule that reports ``group`` as a secret if it has at least ``min_length`` characters.

    The group must extend to the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and its entropy threshold, in bits per character.

    A match of a ``fallback`` class is dropped if an earlier class reports the same span.
    """

    kind: str
    alphabet: str
    min_entropy: float
    fallback: bool = False


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)

# A random window has an entropy of about 3.35 bits for hex, 4.05 for base64, and 3.8 for
# single-case alphanumerics, which include base32.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 3.0),
    CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 3.8),
    CharacterClass("entropy_lower", ascii_lowercase + digits, 3.4, fallback=True),
    CharacterClass("entropy_upper", ascii_uppercase + digits, 3.4, fallback=True),
)

# Separators split a candidate into segments. A segment is an identifier if it consists of words,
# acronyms and short numbers. A lowercase segment is gibberish instead if it has three embedded
# numbers, three rare letters, a vowelless word of four or more letters, or six consonants in a row.
_SEGMENT_START = "(?<![A-Za-z0-9])"
_SEGMENT_END = "(?![A-Za-z0-9])"
_REAL_WORD = "(?=.{0,3}[aeiouyAEIOU])[A-Za-z][a-z]{3}"
_SHORT_WORDS = "As|At|By|Id|If|In|Is|No|Of|Ok|On|Or|Py|To|Up"
_NAME_PART = f"[A-Za-z][a-z]{{2,}}+|[A-Z]{{2,6}}(?![a-z])|{_SHORT_WORDS}|[0-9]{{1,8}}+"
_GIBBERISH_PATTERN = (
    rf"(?=[a-z0-9]++{_SEGMENT_END})(?:[a-z]*+(?:[0-9]++[a-z]++){{3}}|(?:[^jqz\W_]*+[jqz]){{3}}"
    r"|[a-z0-9]*?(?:(?<![a-z])[^aeiouy\d\W_]{4,}+(?![a-z])|[^aeiouy\d\W_]{6}))"
)

# Patterns for substrings of a candidate that are known false positives.
ALLOW_LIST = (
    # Numbers, and single-case words or identifiers.
    r"^(?:[0-9+/_-]++|[a-z+/_-]++|[A-Z+/_-]++)$",
    # UUIDs.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Subresource Integrity (SRI) hashes.
    r"^sha(?:1|256|384|512)-.*+",
    # Segments that contain a placeholder or sequential characters.
    f"{_SEGMENT_START}(?i:[a-z0-9]*?(?:example|placeholder|changeme|abcdefgh|12345678)[a-z0-9]*+)",
    # Segments that are an uppercase word, or an identifier with at least one real word.
    f"{_SEGMENT_START}(?:[A-Z]{{7,}}+|(?=[A-Za-z0-9]*?{_REAL_WORD})(?!{_GIBBERISH_PATTERN})"
    f"(?:[a-z]{{1,2}}(?![a-z]))?+(?:{_NAME_PART})++){_SEGMENT_END}",
)


def find_secrets(
    text: Column, allow_list: Sequence[str] = ALLOW_LIST, whole_matches: bool = False
) -> Column:
    """Return the secrets in a text as structs of ``kind``, ``start`` and exclusive ``end``.

    Offsets are zero-based and count code points. Spans of different kinds may overlap. They are
    sorted by start, then by kind in the order declared above. Null text yields an empty array. For
    an assignment, the span covers only the value, which is the part to redact. With
    ``whole_matches`` it starts at the name instead.
    """

    def scan(non_null_text: Column) -> Column:
        by_kind = {
            rule.kind: _find_by_rule(non_null_text, rule, whole_matches)
            for rule in RULES
        }
        by_kind |= {
            c.kind: _find_by_entropy(non_null_text, c, allow_list)
            for c in CHARACTER_CLASSES
        }
        ranked = (
            _with_rank(spans, rank) for rank, spans in enumerate(by_kind.values())
        )
        return F.transform(
            let(F.sort_array(F.concat(*ranked)), _deduplicate_spans),
            lambda span: F.struct(
                F.lit(list(by_kind))[span["rank"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )

    return let(null_to_empty(text), scan)


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each secret with ``placeholder`` and update ``n_chars``.

    All rows are kept, including duplicates. Texts without secrets, null texts and all other columns
    are unchanged.
    """
    text = F.col("text")
    return with_text(
        docs, replace_spans(text, find_secrets(text, allow_list), placeholder)
    )


def peak_entropy(candidate: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Return the maximum sliding-window entropy (bits per character) of a string over ``alphabet``.

    A window's entropy is ``log2(window) - weight / window``, where the weight is the sum of
    ``c * log2(c)`` over its character counts. Each step changes two counts, so the weight is
    updated incrementally from those terms. The result is null for a string shorter than the window.
    """
    if not 0 < window <= _MAX_WINDOW:
        raise ValueError(f"A window has 1 to {_MAX_WINDOW} characters, not {window}.")
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 2))]
    weight_deltas = F.lit(
        [terms[count + 1] - terms[count] for count in range(window + 1)]
    )

    def make_state(counts: Column, weight: Column, min_weight: Column) -> Column:
        return F.struct(
            counts.alias("counts"), weight.alias("weight"), min_weight.alias("least")
        )

    def slide_window(state: Column, symbols: Column, index: Column) -> Column:
        incoming = symbols[index]
        outgoing = symbols[index - window]
        is_full = index >= window
        remaining = _get_count(state["counts"], outgoing) - 1

        def add_incoming(counts: Column) -> Column:
            count = _get_count(counts, incoming)
            removed_weight = F.when(is_full, weight_deltas[remaining]).otherwise(0.0)
            weight = state["weight"] - removed_weight + weight_deltas[count]
            min_weight = F.when(index >= window - 1, F.least(state["least"], weight))
            return make_state(
                _set_count(counts, incoming, count + 1), weight, min_weight
            )

        counts_after_removal = F.when(
            is_full, _set_count(state["counts"], outgoing, remaining)
        )
        return let(counts_after_removal.otherwise(state["counts"]), add_incoming)

    def scan(symbols: Column) -> Column:
        return F.aggregate(
            index_range(F.size(symbols)),
            make_state(
                F.lit("\0" * len(alphabet)), F.lit(0.0), F.lit(None).cast("double")
            ),
            lambda state, index: slide_window(state, symbols, index),
            lambda state: F.round(math.log2(window) - state["least"] / window, 9),
        )

    characters = F.split(candidate, "")
    return let(
        F.transform(characters, lambda char: F.position(char, F.lit(alphabet))), scan
    )


# Counts are stored as the code points of a string, indexed by position in the alphabet. Updating
# one takes a single string copy, whereas an array would need a lambda call per element.
def _get_count(counts: Column, symbol: Column) -> Column:
    return F.ascii(F.substring(counts, symbol, 1))


def _set_count(counts: Column, symbol: Column, count: Column) -> Column:
    return F.overlay(counts, F.char(count), symbol, F.lit(1))


def _find_by_rule(text: Column, rule: Rule, whole_matches: bool) -> Column:
    matches = _find_matches(text, rule.pattern, rule.group, whole_matches)
    return F.filter(matches, lambda match: F.length(match["value"]) >= rule.min_length)


def _find_by_entropy(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list)

    def has_high_entropy(part: Column) -> Column:
        return peak_entropy(part, char_class.alphabet) >= char_class.min_entropy

    def is_secret(match: Column) -> Column:
        parts = (
            F.split(match["value"], allow_regex)
            if allow_regex
            else F.array(match["value"])
        )
        return F.exists(
            F.filter(parts, lambda part: F.length(part) >= WINDOW), has_high_entropy
        )

    escaped_chars = "".join(
        char if char.isalnum() else f"\\{char}" for char in char_class.alphabet
    )
    return F.filter(_find_matches(text, f"[{escaped_chars}]{{{WINDOW},}}+"), is_secret)


def _find_matches(
    text: Column, pattern: str, group: int = 0, whole_matches: bool = False
) -> Column:
    """Return a group's ``value``, ``start`` and ``end`` for each leftmost, non-overlapping match.

    With ``whole_matches``, ``start`` is the start of the match rather than of the group.

    Spark does not return match offsets, so they are derived from the lengths of the matches and of
    the gaps between them. Texts without a match, the common case, are scanned only once.
    """

    def make_span(capture: Column, end: Column) -> Column:
        start = end - F.length(capture["match" if whole_matches else "value"])
        return F.struct(
            capture["value"].alias("value"), start.alias("start"), end.alias("end")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        captures = F.zip_with(
            matches,
            F.regexp_extract_all(text, F.lit(pattern), group) if group else matches,
            lambda match, value: F.struct(match.alias("match"), value.alias("value")),
        )
        spans = F.zip_with(
            captures, prefix_scan(lengths, lambda acc, x: acc + x), make_span
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _with_rank(spans: Column, rank: int) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            F.lit(rank).alias("rank"),
            span["end"].alias("end"),
        ),
    )


def _deduplicate_spans(spans: Column) -> Column:
    """Drop fallback-class spans already reported by an earlier class. ``spans`` must be sorted."""
    fallback_ranks = [
        rank for rank, c in enumerate(CHARACTER_CLASSES, len(RULES)) if c.fallback
    ]

    def is_duplicate(span: Column, index: Column) -> Column:
        def is_same_entropy_span(other: Column) -> Column:
            same_offsets = other["start"].eqNullSafe(span["start"]) & (
                other["end"] == span["end"]
            )
            return same_offsets & (other["rank"] >= len(RULES))

        preceding = F.array(
            *(F.get(spans, index - n) for n in range(1, len(CHARACTER_CLASSES)))
        )
        return span["rank"].isin(fallback_ranks) & F.exists(
            preceding, is_same_entropy_span
        )

    return F.filter(spans, lambda span, index: ~is_duplicate(span, index))
