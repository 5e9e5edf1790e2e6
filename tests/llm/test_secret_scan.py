"""Test secret scanning against Python regex and brute-force entropy references.

All credentials in this module are fake.
"""

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from talkmart.llm import queries, secret_scan
from tests.comparison import assert_rows
from tests.llm import corpus

RANDOM_KEY = "q7Zp2XwL9vKd4RtB8nYc1HsM6fGj3AeU"
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}


def reference_pattern_spans(text: str | None, whole_matches: bool = False) -> list[str]:
    spans = [
        (match.start(0 if whole_matches else group), rank, match.end(group), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def entropy(window: str) -> float:
    return -sum(
        count / 20 * math.log2(count / 20) for count in Counter(window).values()
    )


def reference_entropy_spans(text: str) -> list[str]:
    """Return high-entropy spans by scoring every window that overlaps no allow-list match."""
    allow_pattern = "|".join(secret_scan.ALLOW_LIST).replace(
        r"\p{XDigit}", "[0-9a-fA-F]"
    )
    spans = []
    for rank, char_class in enumerate(secret_scan.CHARACTER_CLASSES):
        for match in re.finditer(f"[{re.escape(char_class.alphabet)}]{{20,}}", text):
            masked = re.sub(allow_pattern, "?", match[0])
            windows = (masked[i : i + 20] for i in range(len(masked) - 19))
            peak = max(
                (entropy(window) for window in windows if "?" not in window), default=0
            )
            is_duplicate = char_class.fallback and any(
                match.span() == span[::2] for span in spans
            )
            if round(peak, 9) >= char_class.min_entropy and not is_duplicate:
                spans.append((match.start(), rank, match.end(), char_class.kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def found_in(spark, texts, **options) -> list[list[str]]:
    docs = corpus.documents(spark, enumerate(texts))
    rows = docs.select(
        "doc_id", secret_scan.find_secrets(F.col("text"), **options)
    ).collect()
    return [[":".join(map(str, span)) for span in spans] for _, spans in sorted(rows)]


def test_pattern_spans_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    parts = (
        "token= Secret\": API_key=' paſſword= AKIA ABCDEFG 0123abcd 🙂 é = . \n".split(
            " "
        )
    )
    texts = ["".join(rng.choices([*parts, " "], k=40)) for _ in range(400)]
    texts += [text for _, text in corpus.EDGE_CASE_ROWS]
    texts += ["token=secret = abcdefghijklmnop", "é 0123456789abcdef " * 20_000]
    actual = [
        [span for span in spans if "entropy" not in span]
        for spans in found_in(spark, texts)
    ]
    assert {span.split(":")[0] for spans in actual for span in spans} == set(PATTERNS)
    assert actual == [reference_pattern_spans(text) for text in texts]


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdefgh"[: 1 + n % 8], k=19 + n)) for n in range(80)]
    peaks = corpus.documents(spark, enumerate(texts)).select(
        "doc_id", secret_scan.peak_entropy(F.col("text"), "abcdefgh")
    )
    expected = [
        max((entropy(text[i : i + 20]) for i in range(len(text) - 19)), default=None)
        for text in texts
    ]
    assert [peak for _, peak in sorted(peaks.collect())] == pytest.approx(
        expected, abs=1e-8
    )


def test_peak_entropy_supports_windows_up_to_255(spark):
    docs = corpus.documents(spark, enumerate(["a" * 600, "a" * 300 + "abc" * 100]))
    peaks = docs.select(
        "doc_id", secret_scan.peak_entropy(F.col("text"), "abc", window=255)
    )
    assert [peak for _, peak in sorted(peaks.collect())] == pytest.approx(
        [0, math.log2(3)]
    )
    with pytest.raises(ValueError, match="255"):
        secret_scan.peak_entropy(F.col("text"), "abc", window=256)


def test_detects_high_entropy_strings_unless_allow_listed(spark):
    non_secrets = [
        "TheQuickBrownFoxJumpsOverLazyDogs2024",
        "com/blog/2021/why-jumping-zebras-vex-a-fox",
        "3f2b8c1e-9a7d-4e65-b0c4-1d5e8f7a2b93",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    secrets = [
        f"é {RANDOM_KEY}.",
        "9F86D081884C7D659A2FEAA0",
        f"{'z' * 50_000}{RANDOM_KEY}",
    ]
    assert found_in(spark, [*secrets, "Ab1" * 20, *non_secrets]) == [
        ["entropy_base64:2:34"],
        ["entropy_hex:0:24"],
        ["entropy_base64:0:50032"],
        *[[]] * 6,
    ]
    assert all(found_in(spark, [*non_secrets[:2], *non_secrets[3:]], allow_list=()))


def test_ignores_urls_and_identifiers_but_detects_embedded_keys(spark):
    non_secrets = [
        "https://example.org/OpenMathLib/OpenBLAS/",
        "https://code.test/team/JSON-RPC/blob/main/CONTRIBUTING.md",
        "new XMLHttpRequestUpload; iOSDeviceQueryById64Flag",
    ]
    secrets = [f"{RANDOM_KEY}/example", f"https://hooks.test/services/{RANDOM_KEY}"]
    expected = [[], [], [], ["entropy_base64:0:40"], ["entropy_base64:14:60"]]
    assert found_in(spark, non_secrets + secrets) == expected


def test_entropy_spans_match_reference(spark):
    rng = random.Random(3)
    alphabets = [
        ascii_letters + digits,
        ascii_lowercase + digits,
        ascii_uppercase + digits,
    ]
    alphabets.append("0123456789ABCDEF")

    def generate_fragment() -> str:
        noise = "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(30)))
        return rng.choice(
            [noise, noise, "example", "parseXMLDocument", "sha256", *"//-_+ é"]
        )

    texts = ["".join(generate_fragment() for _ in range(12)) for _ in range(500)]
    texts += ["Word" * 50_000, "a1/" * 50_000, "word" * 50_000 + "1X"]
    actual = [
        [span for span in spans if "entropy" in span]
        for spans in found_in(spark, texts)
    ]
    assert len({span.split(":")[0] for spans in actual for span in spans}) == 4
    assert actual == [reference_entropy_spans(text) for text in texts]


@pytest.mark.parametrize(
    "alphabet", [ascii_lowercase + digits, ascii_uppercase + "234567"]
)
def test_detects_single_case_keys_without_duplicate_spans(spark, alphabet):
    rng = random.Random(2)
    actual = found_in(spark, ["".join(rng.choices(alphabet, k=24)) for _ in range(500)])
    assert (
        sum(len(spans) == 1 and spans[0].endswith(":0:24") for spans in actual) >= 480
    )


def test_redacts_single_case_keys_but_not_names(spark):
    # These keys are fake.
    keys = ["k3x9k2m7q3x8w2m5z7q1", "K3X6K2M7Q3X4W2M5Z7QB", "xkq7zaw3mpv9tkx2qzam"]
    names = [
        "internationalization2024",
        "windows10professional64bit",
        "strengthsandweights2024",
    ]
    docs = corpus.documents(spark, enumerate([*keys, *names]))
    redacted = secret_scan.redact_secrets(docs, "#").select("doc_id", "text")
    assert_rows(redacted, list(enumerate([*"###", *names])))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    text = f'🙂 token = "ab{"0f" * 10}.tail" and {RANDOM_KEY}\ufeff end'
    docs = corpus.documents(spark, [(1, text), (2, RANDOM_KEY), *corpus.EDGE_CASE_ROWS])
    redacted = secret_scan.redact_secrets(docs, "#")
    corpus.assert_extra_columns_preserved(redacted)
    expected = [(1, '🙂 token = "#" and #\ufeff end'), (2, "#"), *corpus.EDGE_CASE_ROWS]
    assert_rows(redacted.select("doc_id", "text"), expected)
    assert secret_scan.redact_secrets(docs.limit(0)).collect() == []


def test_secret_findings_includes_variable_name_in_assignment_span(spark, tmp_path):
    # These credentials are fake.
    cases = [
        ('🙂 Token = "aaaaaaaaaaaaaaaa"', 1, 0, 1, "assign:2:27,hex:11:27"),
        ("api_key:AKIAXXXXXXXXXXXXXX", 1, 1, 0, "assign:0:26,access:8:26"),
        ("password = xxxxxxxxxxx passwd=xxxxxxxxxxxx", 1, 0, 0, "assign:23:42"),
        ("000000000000000apikey=xxxxxxxxxxxx", 1, 0, 1, "hex:0:16,assign:15:34"),
        (None, 0, 0, 0, ""),
    ]
    docs = corpus.documents(spark, enumerate(text for text, *_ in cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, *counts, spans) in enumerate(cases)
    ]
    assert_rows(queries.secret_findings(spark, str(tmp_path)), expected)


def test_secret_findings_matches_reference_on_sample_corpus(spark, sample_dir):
    texts = dict(corpus.read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    rows = queries.secret_findings(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = reference_pattern_spans(texts[row.doc_id], whole_matches=True)
        kind_counts = Counter(span.split(":")[0] for span in spans)
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            kind_counts[kind] for kind in PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(",")) and bool(spans) == bool(
            row.spans
        )
