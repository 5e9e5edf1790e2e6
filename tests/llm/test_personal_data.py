"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from talkmart.llm import personal_data, queries
from talkmart.llm.personal_data import KINDS
from tests.comparison import assert_rows
from tests.llm import corpus

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
DIGIT_NAMES = "zero one two three four five six seven eight nine".split()

OBFUSCATED_PII_CASES = {
    "ann [at] mail (dot) example {DOT} org": ("email", "ann@mail.example.org"),
    "ann dot lee at example dot org": ("email", "ann.lee@example.org"),
    "ann AT example.org": ("email", "ann@example.org"),
    "ann_at_example_dot_org": ("email", "ann@example.org"),
    "ann @ example . org": ("email", "ann@example.org"),
    "ann&#64;example&#46;org": ("email", "ann@example.org"),
    "аnn＠еx\u200b\u00adample。𝐨rg": ("email", "ann@example.org"),
    "192[.]0[.]2[.]17": ("ip", "192.0.2.17"),
    "one nine two dot zero dot two dot one": ("ip", "192.0.2.1"),
    "٤١١١ １１１１\u00a01111–1111": ("card", "4111 1111 1111-1111"),
    "four triple one 1l11 1111 1111": ("card", "4111 1111 1111 1111"),
    "plus one 202 dash 555 dash oh one double oh": ("phone", "+1 202-555-0100"),
    "&#97;&#x6E;&#110;&commat;example&period;or&#103;": ("email", "ann@example.org"),
    "%61nn%40exam&shy;ple%2Eor%67": ("email", "ann@example.org"),
    "a n n . l e e @ e x a m p l e . o r g": ("email", "ann.lee@example.org"),
    "\u0336".join("ann@example.org ").strip(): ("email", "ann@example.org"),
    "❶9\ufe0f\u20e3➁.0.2.7\ufe0f\u20e3": ("ip", "192.0.2.7"),
    "one ninety-two dot zero dot two dot seventeen": ("ip", "192.0.2.17"),
    "two hundred and three dot oh dot one hundred thirteen dot sixty": (
        "ip",
        "203.0.113.60",
    ),
    "%2B1%20202&nbsp;555&ndash;0100": ("phone", "+1 202 555-0100"),
    "plus one eight hundred five five five oh one forty two": ("phone", "+18005550142"),
    "+49 drei null fünf fünf fünf null eins": ("phone", "+49 3055501"),
}
NON_PII_TEXTS = (
    "Look at example.org at this point in time. VISIT US AT EXAMPLE.ORG",
    "We met at the dot com party, bought 5 @ 3.50 and follow @ann.lee",
    "One plus one is two, un, dos, tres; привет и ΚΑΛΗΜΕΡΑ",
    "411111111111111 one day, 256.1.1.1 and +1 555",
    "ann [at]\nexample.org",
    "ann&#10;&#64;example.org, ann%40%0Aexample.org and &#1114112; &#xD800; &nothing;",
    "41111111111111 eleven days, or twenty-one, two hundred and six or ten to twelve",
    "a b c d e f g, x @ y . z and 20%30%50%",
)


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
    )
    return (
        kind == "email"
        or (kind == "ip" and max(map(int, value.split("."))) <= 255)
        or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
        or (kind == "phone" and 9 <= len(digits) <= 15)
    )


def reference_spans(text):
    matches = (
        (n, m) for n, pattern in enumerate(PATTERNS) for m in re.finditer(pattern, text)
    )
    return sorted(
        (m.start(), n, m.end()) for n, m in matches if is_valid(KINDS[n], m[0])
    )


def test_unobfuscated_spans_match_reference_regexes_on_random_texts():
    rng = random.Random(0)
    fragments = [
        *"@@...-- +(_a1209\né",
        "b.c",
        "1.2",
        "4111",
        "0000 ",
        "+1 555",
        " at ",
        " dot ",
    ]
    num_spans = 0
    for _ in range(20_000):
        text = "".join(rng.choices(rng.sample(fragments, 7), k=rng.randrange(30)))
        spans = [
            match[:3] for match in personal_data.search(text) if not match.disguised
        ]
        assert spans == reference_spans(text), text
        num_spans += len(spans)
    assert num_spans > 1000


@pytest.mark.parametrize("disguise", OBFUSCATED_PII_CASES)
def test_obfuscated_pii_maps_to_original_offsets(disguise):
    prefix = "🙂 one two [dot]\u200b said: "
    [match] = personal_data.search(f"{prefix}{disguise}, they [at] said")
    assert (KINDS[match.kind], match.value) == OBFUSCATED_PII_CASES[disguise]
    assert (match.start, match.end, match.disguised) == (
        len(prefix),
        len(prefix + disguise),
        True,
    )


def test_detects_randomly_obfuscated_pii_at_exact_offsets():
    rng = random.Random(1)
    values = [
        "ann.lee@mail.example.org",
        "203.0.113.9",
        "4111 1111 1111 1111",
        "+1 202 555 0100",
    ]
    variants = {
        "@": [" [at] ", "(AT)", "＠"],
        ".": [" dot ", "[.]", "。"],
        "+": ["plus ", "＋"],
    }
    variants |= {"a": ["а", "ａ"], "e": ["е", "e\u200d"]}

    def obfuscate(value):
        if rng.random() < 0.5:
            value = re.sub(
                "[0-9]+", lambda m: " ".join(DIGIT_NAMES[int(d)] for d in m[0]), value
            )
        return "".join(rng.choice([ch, *variants.get(ch, ())]) for ch in value).rstrip(
            "\u200d"
        )

    for _ in range(500):
        text, expected = "", []
        for kind in rng.choices(range(4), k=4):
            text += f"{corpus.generate_text(len(text), 3)}; "
            start, text = len(text), text + obfuscate(values[kind])
            expected.append((start, kind, len(text)))
            text += "; "
        # An unobfuscated substring of an address may itself be a valid address.
        expected = sorted({*expected, *reference_spans(text)})
        assert [match[:3] for match in personal_data.search(text)] == expected, text


def test_detects_every_valid_ip_octet_spelled_out_in_words():
    teens = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen"
    tens = "twenty thirty forty fifty sixty seventy eighty ninety".split()
    names = [*DIGIT_NAMES, *teens.split()]
    names += [
        f"{ten}-{unit}".removesuffix("-zero") for ten in tens for unit in DIGIT_NAMES
    ]
    hundreds = [
        f"{first} hundred and {rest}" for first in DIGIT_NAMES[1:3] for rest in names
    ]
    names += [name.removesuffix(" and zero") for name in hundreds]
    for octet, name in enumerate(names):
        text = " dot ".join([name] * 4)
        actual = [
            (match.start, match.end, match.value)
            for match in personal_data.search(text)
        ]
        assert actual == [(0, len(text), ".".join([str(octet)] * 4))] * (octet <= 255)


def test_adjacent_lines_do_not_affect_findings():
    texts = [*OBFUSCATED_PII_CASES, *NON_PII_TEXTS]
    expected = []
    offset = 0
    for text in texts:
        for match in personal_data.search(text):
            expected.append(
                match._replace(start=offset + match.start, end=offset + match.end)
            )
        offset += len(text) + 1
    assert personal_data.search("\n".join(texts)) == expected


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_non_pii_text_has_no_false_positives(text):
    assert personal_data.search(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        *(
            "a",
            "1",
            "1.",
            "1 ",
            "a@",
            "@a.b",
            "+1",
            "+1 (",
            " ",
            " at ",
            "one ",
            "[",
            "1l",
            "a.",
        ),
        *("a @ ", "&#49;", "&#1", "%31", "1\u20e3", "\u20e3", "two hundred and "),
    ],
)
def test_search_runs_in_linear_time_on_repetitive_text(unit):
    start_time = time.process_time()
    personal_data.search(unit * 100_000 + ".1.1.1")
    assert time.process_time() - start_time < 5


def test_redaction_handles_edge_case_rows(spark):
    rows = [(1, "🙂 ann [at] example.org, +1 202.555.0.100!"), (2, "a@b."), (3, "c")]
    rows += corpus.EDGE_CASE_ROWS
    redacted_df = personal_data.redact_personal_data(corpus.documents(spark, rows))
    corpus.assert_extra_columns_preserved(redacted_df)
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [(1, "🙂 [PERSONAL], [PERSONAL]!"), *rows[1:]],
    )
    assert (
        personal_data.redact_personal_data(corpus.documents(spark, [])).collect() == []
    )


def test_spans_with_same_start_offset_are_ordered_by_kind(spark):
    docs_df = corpus.documents(spark, [(1, None), (2, "é 1.2.3.4@example.org")])
    spans_df = docs_df.select(
        "doc_id", F.inline(personal_data.find_personal_data(F.col("text")))
    )
    assert [tuple(row) for row in spans_df.collect()] == [
        (2, "email", 2, 21, "1.2.3.4@example.org", False),
        (2, "ip", 2, 9, "1.2.3.4", False),
    ]


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = []
    for doc_id, text in corpus.read_stored_rows(
        sample_dir, "documents", "doc_id", "text"
    ):
        spans = reference_spans(text or "")
        counts = [sum(kind == n for _, kind, _ in spans) for n in range(4)]
        serialized = ",".join(
            f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert all(any(row[n] for row in expected) for n in range(1, 5))
    assert_rows(queries.personal_data_findings(spark, sample_dir), expected)
