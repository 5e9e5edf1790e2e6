"""Detect plain and obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned as is, then again after :mod:`talkmart.llm.deobfuscation` has normalized
homoglyphs, spelled-out digits and obfuscated at signs and dots. Matches found only by the second
scan are mapped back to source offsets, so redaction removes exactly the obfuscated span. Each scan
is linear in the text length, and no shuffle is required.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.llm.arrays import to_list_array, to_struct_array, sizes_to_offsets, owners
from talkmart.llm.deobfuscation import normalise
from talkmart.llm.expressions import replace_spans, get_unused_column_name, with_text
from talkmart.llm.text_blocks import map_blocks

KINDS = ("email", "ip", "card", "phone")
PLACEHOLDER = "[PERSONAL]"

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]){11,}+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOP_LEVEL_DOMAIN_PATTERN = re.compile(r"\.[A-Za-z]{2,}\Z")

# Digit sum of each doubled digit, used in the Luhn checksum.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_SPANS_SCHEMA = (
    "array<struct<kind:string, start:int, end:int, value:string, disguised:boolean>>"
)


class Finding(NamedTuple):
    """A detected identifier. ``kind`` is an index into ``KINDS``."""

    start: int
    kind: int
    end: int
    value: str
    disguised: bool = False


def find_personal_data(text: Column) -> Column:
    """Return PII spans as structs of ``kind``, ``start``, ``end``, ``value`` and ``disguised``.

    Offsets are zero-based code points with exclusive ends, and ``value`` is the deobfuscated
    identifier. Spans may overlap and are sorted by start, then ``KINDS`` order, then end. Texts are
    scanned in full regardless of length. A null or empty text yields no spans.
    """
    return map_blocks(F.make_valid_utf8(text), _search_block, _SPANS_SCHEMA)


def redact_personal_data(
    docs_df: DataFrame, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each identifier with ``placeholder`` and update ``n_chars``.

    All rows are kept, including duplicates. Overlapping spans are replaced once. Texts without PII,
    null texts and other columns are unchanged. Empty input produces empty output.
    """
    matches_col = get_unused_column_name(docs_df, "matches")
    text = F.col("text")
    matches_df = docs_df.withColumn(matches_col, find_personal_data(text))
    return with_text(
        matches_df, replace_spans(text, F.col(matches_col), placeholder)
    ).drop(matches_col)


def search(text: str) -> list[Finding]:
    """Return the plain and obfuscated identifiers in a text, in sorted order."""
    findings = {finding[:3]: finding for finding in _find_identifiers(text)}
    normalized = normalise(text)
    # Require a TLD: "5 @ 3.50" is a price, but looks like an email once its spaces are removed.
    deobfuscated = [
        finding
        for finding in _find_identifiers(normalized.text)
        if KINDS[finding.kind] != "email"
        or _TOP_LEVEL_DOMAIN_PATTERN.search(finding.value)
    ]
    spans = np.array(
        [(finding.start, finding.end) for finding in deobfuscated], np.int64
    ).reshape(-1, 2)
    starts, ends = (offsets.tolist() for offsets in normalized.to_source(*spans.T))
    for finding, start, end in zip(deobfuscated, starts, ends, strict=True):
        findings.setdefault(
            (start, finding.kind, end),
            Finding(start, finding.kind, end, finding.value, True),
        )
    return sorted(findings.values())


def _search_block(texts: pa.Array) -> pa.ListArray:
    # Identifiers never span a newline, even if obfuscated, so the block is scanned as one string.
    strings = texts.to_pylist()
    text_offsets = sizes_to_offsets([len(text) + 1 for text in strings])
    findings = search("\n".join(strings))
    starts = np.array([finding.start for finding in findings], np.int64)
    finding_offsets = np.searchsorted(starts, text_offsets)
    text_starts = text_offsets[owners(finding_offsets)]
    spans = to_struct_array(
        kind=pa.array([KINDS[finding.kind] for finding in findings], pa.string()),
        start=(starts - text_starts).astype(np.int32),
        end=([finding.end for finding in findings] - text_starts).astype(np.int32),
        value=pa.array([finding.value for finding in findings], pa.string()),
        disguised=pa.array([finding.disguised for finding in findings], pa.bool_()),
    )
    return to_list_array(finding_offsets, spans)


def _find_identifiers(text: str) -> Iterator[Finding]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation."""
    for start, end in _find_email_spans(text):
        yield Finding(start, KINDS.index("email"), end, text[start:end])
    detectors = {
        "ip": (_IP_PATTERN, _is_ip),
        "card": (_CARD_PATTERN, _is_card),
        "phone": (_PHONE_PATTERN, _is_phone),
    }
    for kind, (pattern, is_valid) in detectors.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Finding(match.start(), KINDS.index(kind), match.end(), match[0])


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    # Scanning backward from each domain takes linear time. A regex for the full address would retry
    # at every position in a long word.
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else start + 1


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    reversed_digits = _extract_digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        _LUHN_DOUBLED_DIGITS[digit] for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and checksum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
