"""Tests for HTML-to-text rendering, using synthetic pages with hand-written expected output."""

import html
import itertools
import random
import re
import textwrap

import pytest

from talkmart.llm import html_text, queries
from tests.comparison import assert_rows
from tests.llm import corpus

LAYOUT_CASES = {
    "<h1>Title</h1><p>One  two\n<b>th</b>ree</p><div>a</div><div>b</div>": (
        "Title\n\nOne two three\n\na\nb"
    ),
    "a<br>b<br><br>c</br>d": "a\nb\n\nc\nd",
    "<b>a<p>mis</b>nested</p>c": "a\n\nmisnested\n\nc",
    "<p>a<br></p><p>b": "a\n\nb",
    "a &amp; b&nbsp;&#x1F642; &copy &unknown; 1 < 2": "a & b\u00a0🙂 © &unknown; 1 < 2",
    "x<pre>\n a\n\n  b</pre>y": "x\n\n a\n\n  b\n\ny",
    "<blockquote>a<br>b</blockquote><dl><dt>c<dd>d<dt>e</dl>": "  a\n  b\n\nc\n  d\ne",
    "<span style='display: block'>a</span>b <div style='display:inline'>c</div>": "a\nb c",
    "<ul><li>a<li>b<br>c<ul><li>d</ul><li><li><p>e</ul>": "* a\n* b\n  c\n  * d\n\n* e",
    "<ol start=9><li>a<li>b<ol><li>c</ol><li value=3>d<li>e": "9. a\n10. b\n    1. c\n3. d\n4. e",
    "<table><caption>Cap<tr><th>Name<th>N<tr><td>x<td>100</table>z": "Cap\nName  N\nx     100\n\nz",
    "<table><td>漢字<td>1<tr><td>a<br>bcd<td>2": "漢字  1\na     2\nbcd",
    "<table><tr><td rowspan=2>a<td colspan=2>wide one<td>z<tr><td>b<td>c<td>d": (
        "a  wide one  z\n   b  c      d"
    ),
    "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table><td>f": (
        "a  b   c  f\n   dd  e"
    ),
    "<table>stray<tr><td></td><td>b</div><tr><td>c<td>d": "stray\n   b\nc  d",
    "<ol reversed><li>a<li hidden>x<li>b</ol><ol reversed start=1><li>c<li>d": (
        "2. a\n1. b\n\n1. c\n0. d"
    ),
    "<ol type=A start=26><li>a<li>b<li type=i>c<li type=I value=1994>d<li value=0>e": (
        "Z. a\nAA. b\nxxviii. c\nMCMXCIV. d\n0. e"
    ),
    "<button>Ok</button><button>Cancel</button>": "Ok Cancel",
    "<ul><li><pre>a\n\n b</pre>": "* a\n\n   b",
}

VISIBILITY_CASES = {
    "<!DOCTYPE html><head><title>t</title><style>p{}</style><body>a": "a",
    '<script>var t = "</p>";</SCRIPT >a<!-- <p>b -->c<!-->d<!-- never closed': "acd",
    "<p hidden>a<p>b": "b",
    "<ul><li style='DISPLAY:none !important'>a<b>b<li>c</ul>": "* c",
    "<div style='visibility:hidden'>a<i style='visibility:visible'>b</i></div>c": "b\nc",
    "<template><p>a</p></template><noscript>b</noscript><dialog>c</dialog>d": "d",
    "<img hidden alt=x>a<svg><defs/><title>t</title><text>b</text></svg>": "ab",
    "<a title='x > y' href=\"z\">a</a></i>b<a href='never closed": "ab",
    "<nav>a</nav><footer aria-hidden=true>b</footer>": "a\nb",
    "<p>a</p><svg><defs><style/></defs></svg><p>visible</p>": "a\n\nvisible",
    "<svg><title/></svg><script>x</script><p hidden>y</p><p>a": "a",
    "<svg><style><![CDATA[ a > b <c ]]></style><text><![CDATA[1<2]]></text></svg>": "1<2",
    "<svg><foreignObject><style>p::after{content:'<p>'}</style>a</foreignObject><defs><p>b": (
        "a\n\nb"
    ),
    "<metadata>a</metadata> <desc>b</desc><svg><desc>x</desc><metadata>y</metadata></svg>": "a b",
    "<math><mi>x</mi><annotation>TeX</annotation></math>": "x",
    "<script/>x</script>a": "a",
    "<html><body hidden><p>a": "",
    "<head hidden><body style='visibility:hidden'><p style='visibility:visible'>b": "b",
    "<details>x<summary>a</summary><p>y</details><details open><summary>b</summary>c": "a\nb\nc",
}


@pytest.mark.parametrize(
    ("page", "text"), [*LAYOUT_CASES.items(), *VISIBILITY_CASES.items()]
)
def test_renders_expected_text(page, text):
    assert html_text.render(page) == text


@pytest.mark.parametrize(
    "unit", ["<b>x ", "<div>x", "<ul><li>x", "<table><td>x", "<td>x", "x<="]
)
def test_very_deep_or_wide_pages_preserve_all_text(unit):
    assert html_text.render("<table><tr>" + unit * 5000).count("x") == 5000


def test_unclosed_formatting_tags_do_not_affect_layout_or_visibility():
    page = "<font>" * 1000 + "<div hidden><p>a</p></div><ul><li><b>b</b></ul>"
    assert html_text.render(page) == "* b"


@pytest.mark.parametrize(
    "wrapper", ["<div>", "<section style='display:block'>", "<x-item>"]
)
def test_nesting_depth_does_not_affect_layout_or_visibility(wrapper):
    for page, text in (LAYOUT_CASES | VISIBILITY_CASES).items():
        assert html_text.render(wrapper * 1500 + page) == text


def test_hidden_element_with_deep_nesting_ends_at_matching_end_tag():
    assert (
        html_text.render("<div hidden>" + "<div>" * 1500 + "</div>" * 1500 + "a</div>b")
        == "b"
    )


@pytest.mark.parametrize("unit", ["<ul><li>", "<table><td>", "<form>"])
def test_deeply_nested_lists_and_tables_preserve_numbering_and_visibility(unit):
    page = "<table>" + unit * 1500 + "<div hidden><p>a</p></div><ol><li>b<li>c"
    assert html_text.render(page).replace("*", "").split() == ["1.", "b", "2.", "c"]


def test_table_columns_align_at_any_size_unless_padding_is_capped():
    page = f"<table><td>{'w' * 500}<td>a<tr><td>x<td>b"
    assert [len(line) for line in html_text.render(page).split("\n")] == [503, 503]
    assert html_text.render(page, max_padding=10).endswith(f"\nx{' ' * 10}b")
    wide_text = html_text.render(
        f"<table>{'<td>long' * 300}<td>a<tr>{'<td>x' * 300}<td>b"
    )
    assert [len(line) for line in wide_text.split("\n")] == [1801, 1801]
    nested_page = "<blockquote>" * 200 + "<table><td>" * 200 + "a<td>b<tr><td>cc<td>d"
    assert html_text.render(nested_page) == f"{' ' * 400}a   b\n{' ' * 400}cc  d"


def random_content(
    rng: random.Random, depth: int, in_list: bool = False
) -> tuple[str, list]:
    """Generate well-formed markup and its expected flow of text and margins, built bottom-up."""
    markup, flow = "", []
    for _ in range(rng.randint(1, 3)):
        kinds = ["word", "hidden", "div", "blockquote", "ol", "table"]
        kind = rng.choice(kinds if depth else kinds[:2])
        word = "w" * rng.choice([1, 3, 130])
        if kind == "word":
            markup = f"{markup}<b>{word}</b>"
            flow = [*flow, word]
        elif kind == "hidden":
            hidden = [
                "<svg><title/><desc>x</desc></svg>",
                "<i hidden>x</i>",
                "<style><p></style>",
            ]
            markup += rng.choice(hidden)
        elif kind == "div":
            inner, subflow = random_content(rng, depth - 1, in_list)
            markup = f"{markup}<div>{inner}</div>"
            flow = [*flow, 1, *subflow, 1]
        elif kind == "blockquote":
            inner, subflow = random_content(rng, depth - 1, in_list)
            markup += f"<blockquote>{inner}</blockquote>"
            flow += [2, indent_with_marker(render_flow(subflow), "  "), 2]
        elif kind == "ol":
            items = [random_content(rng, depth - 1, True) for _ in range(2)]
            markup += f"<ol>{''.join(f'<li>({inner})' for inner, _ in items)}</ol>"
            texts = (render_flow(["(", *subflow, ")"]) for _, subflow in items)
            text = "\n".join(
                indent_with_marker(text, f"{n}. ")
                for n, text in enumerate(texts, start=1)
            )
            flow += [2 - in_list, text, 2 - in_list]
        else:
            rows = [
                [random_content(rng, depth - 1) for _ in range(2)] for _ in range(2)
            ]
            cells = "".join(
                f"<tr><td>{left}<td>{right}" for (left, _), (right, _) in rows
            )
            markup += f"<table>{cells}</table>"
            flow += [
                2,
                render_table(
                    [[render_flow(subflow) for _, subflow in row] for row in rows]
                ),
                2,
            ]
    return markup, flow


def render_flow(flow: list) -> str:
    runs = itertools.groupby(filter(None, flow), type)
    parts = ("".join(run) if kind is str else "\n" * max(run) for kind, run in runs)
    return "".join(parts).strip("\n")


def indent_with_marker(text: str, marker: str) -> str:
    return text and marker + textwrap.indent(text, " " * len(marker))[len(marker) :]


def render_table(rows: list[list[str]]) -> str:
    cell_lines = [
        [list(filter(None, cell.split("\n"))) for cell in row] for row in rows
    ]
    pairs = [
        pair for row in cell_lines for pair in itertools.zip_longest(*row, fillvalue="")
    ]
    width = max((len(left) for left, _ in pairs), default=0)
    return "\n".join(f"{left.ljust(width)}  {right}".rstrip() for left, right in pairs)


def test_random_pages_match_recursive_reference_layout():
    rng = random.Random(0)
    for _ in range(1500):
        markup, flow = random_content(rng, depth=3)
        assert html_text.render(markup) == render_flow(flow), markup


def test_malformed_html_preserves_all_words():
    rng = random.Random(0)
    tags = "a b p div li ul ol table tr td th tbody caption form pre h1 dd br select option".split()
    for _ in range(2000):
        parts = [
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}> w{n} " for n in range(30)
        ]
        words = re.findall(r"w\d+", html_text.render("".join(parts)))
        assert sorted(words) == sorted(f"w{n}" for n in range(30))


def test_extract_text_handles_edge_case_rows(spark):
    long_text = corpus.generate_text(0, 200_000)
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>a"),
        *[(3, "u", f"<p>{long_text}")] * 2,
    ]
    pages_df = corpus.frame(spark, "page_id bigint, url string, html string", rows)
    texts_df = html_text.extract_text(pages_df.selectExpr("*", "0 AS text"))
    assert_rows(
        texts_df,
        [(1, "u", ""), (2, None, ""), (None, "u", "a"), *[(3, "u", long_text)] * 2],
    )
    assert html_text.extract_text(pages_df.limit(0)).collect() == []


def test_page_texts_query_extracts_exactly_the_visible_words(spark, sample_dir):
    texts = {
        row.page_id: row.text for row in queries.page_texts(spark, sample_dir).collect()
    }
    pages = corpus.read_stored_rows(sample_dir, "pages", "page_id", "html")
    assert len(texts) == len(pages)
    for page_id, page in pages:
        body = page.split("<body>")[1].replace("<li>", " * ")
        assert (
            texts[page_id].split()
            == html.unescape(re.sub("<[^>]*>", " ", body)).split()
        )
