"""Convert HTML pages to plain text, preserving their layout.

All visible text is emitted, including navigation and footers. Block elements start a new line,
paragraphs and headings are separated by a blank line, list items get markers and indentation, and
table cells are aligned in columns regardless of their width or count. Lines are not wrapped.
"""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmart.llm import html_tree
from talkmart.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    PREFORMATTED_TAGS,
    ROW_GROUP_TAGS,
    Element,
)
from talkmart.llm.text_blocks import map_blocks

# Number of newlines required before and after each element.
_MARGINS = {
    **dict.fromkeys(
        BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}, 1
    ),
    **dict.fromkeys(HEADING_TAGS | LIST_TAGS, 2),
    **dict.fromkeys(("blockquote", "dl", "figure", "hr", "p", "pre", "table"), 2),
}
_INDENTED_TAGS = ("blockquote", "dd")
_BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item", "table", "table-row")
_SPACE_SEPARATED_TAGS = ("button", "select")
_BULLET = "* "
_COLUMN_GAP = 2
# The HTML standard clamps colspan to this value.
_MAX_COLSPAN = 1000

# Roman numeral templates for the digits 0 to 9; i, v and x are substituted per decimal place.
_ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]+")
_LINE_START_PATTERN = re.compile(r"\n(?!\n)")
_BLANK_LINES_PATTERN = re.compile(r"\n\n+")
_NUMBER_PATTERN = re.compile(r"\s*([+-]?[0-9]{1,9})")


def extract_text(pages: DataFrame, max_padding: int | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the rendered ``text`` of each page.

    Pages with null or empty ``html``, or no visible content, yield an empty string. There is no
    limit on page length or nesting depth. Rows are not deduplicated, and other columns are dropped.

    One very wide cell pads every row of its table, so the text can be far longer than the HTML. To
    prevent this, set ``max_padding``, the maximum number of spaces per gap or indentation.
    """

    def render_block(block: pa.Array) -> pa.Array:
        return pa.array(
            [render(html, max_padding) for html in block.to_pylist()], pa.string()
        )

    text = map_blocks(F.make_valid_utf8("html"), render_block, "string")
    return pages.select("page_id", "url", text.alias("text"))


def render(html: str, max_padding: int | None = None) -> str:
    """Render the visible content of one HTML page as plain text."""
    buffer = _TextBuffer(math.inf if max_padding is None else max_padding)
    stack = [_render_element(html_tree.parse(html), buffer, verbatim=False)]
    while stack:
        if child_renderer := next(stack[-1], None):
            stack.append(child_renderer)
        else:
            stack.pop()
    return "".join(buffer.parts)


@dataclass
class _ListNumbering:
    """Numbering state of an open ordered list."""

    upcoming: int
    step: int
    style: str


class _TextBuffer:
    """Output buffer that defers newlines and spaces until more text is written."""

    def __init__(self, max_padding: float) -> None:
        self.max_padding = max_padding
        self.parts: list[str] = []
        self.line_ends = 0
        self.space = False
        self.indents: list[str] = (
            []
        )  # a list marker is written once, then rendered as spaces
        self.written_indents = 0
        self.lists: list[_ListNumbering | None] = (
            []
        )  # stack of open lists; None means unordered

    def margin(self, newline_count: int) -> None:
        self.line_ends = max(self.line_ends, newline_count)

    def write_flowing(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _WHITESPACE_PATTERN.sub(" ", text)
        self.space |= text.startswith(" ")
        if words := text.strip(" "):
            self._put(words)
            self.space = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        self.line_ends += len(text) - len(text.lstrip("\n"))
        if lines := text.strip("\n"):
            if self.indents:
                lines = _LINE_START_PATTERN.sub(
                    f"\n{self._blanks_for(self.indents)}", lines
                )
            self._put(lines)
            self.line_ends = len(text) - len(text.rstrip("\n"))

    def _put(self, text: str) -> None:
        if self.line_ends or not self.parts:
            padding = self._blanks_for(self.indents[: self.written_indents])
            self.parts.append("\n" * self.line_ends if self.parts else "")
            self.parts += [padding, *self.indents[self.written_indents :]]
            self.written_indents = len(self.indents)
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.line_ends, self.space = 0, False

    def _blanks_for(self, indents: list[str]) -> str:
        return " " * min(sum(map(len, indents)), self.max_padding)


def _render_element(
    element: Element, buffer: _TextBuffer, verbatim: bool
) -> Iterator[Iterator]:
    """Render an element. To avoid recursion, yield child generators for the caller to exhaust."""
    tag, children = element.tag, element.children
    if tag == "br":
        buffer.line_ends += 1
        return
    if white_space := element.style.get("white-space"):
        verbatim = white_space.startswith("pre")
    elif tag in PREFORMATTED_TAGS:
        verbatim = True
        if children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]
    if tag == "details" and "open" not in element.attributes:
        children = _get_children_by_tag(element, "summary")[:1]

    margin = _get_margin(element, in_list=bool(buffer.lists))
    indent = (
        _get_list_marker(element, buffer.lists)
        if tag == "li"
        else "  " * (tag in _INDENTED_TAGS)
    )
    buffer.margin(margin)
    buffer.space |= tag in _SPACE_SEPARATED_TAGS
    if indent:
        buffer.indents.append(indent)
    if tag in LIST_TAGS:
        buffer.lists.append(_get_list_numbering(element) if tag == "ol" else None)
    rows = []
    if tag == "table":
        rows, children = _split_table_content(element)
    for child in children:
        if isinstance(child, Element):
            yield _render_element(child, buffer, verbatim)
        elif verbatim:
            buffer.write_verbatim(child)
        else:
            buffer.write_flowing(child)
    if rows:
        yield _render_rows(rows, buffer)
    if tag in LIST_TAGS:
        buffer.lists.pop()
    if indent:
        buffer.indents.pop()
        buffer.written_indents = min(buffer.written_indents, len(buffer.indents))
    buffer.margin(margin)
    buffer.space |= tag in _SPACE_SEPARATED_TAGS


def _get_children_by_tag(element: Element, tag: str) -> list[Element]:
    return [
        child
        for child in element.children
        if isinstance(child, Element) and child.tag == tag
    ]


def _get_margin(element: Element, in_list: bool) -> int:
    display = element.style.get("display", "")
    if display.startswith("inline") and element.tag != "li":
        return 0
    if in_list and element.tag in LIST_TAGS:
        return 1
    return _MARGINS.get(element.tag, int(display in _BLOCK_DISPLAYS))


def _get_list_numbering(element: Element) -> _ListNumbering:
    step = -1 if "reversed" in element.attributes else 1
    start = _parse_int_attribute(
        element, "start", 1 if step > 0 else len(_get_children_by_tag(element, "li"))
    )
    return _ListNumbering(start, step, element.attributes.get("type", "1"))


def _get_list_marker(item: Element, lists: list[_ListNumbering | None]) -> str:
    if not lists or lists[-1] is None:
        return _BULLET
    numbering = lists[-1]
    number = _parse_int_attribute(item, "value", numbering.upcoming)
    numbering.upcoming = number + numbering.step
    style = item.attributes.get("type", numbering.style)
    numeral = _format_numeral(number, style.lower())
    return f"{numeral.upper() if style.isupper() else numeral}. "


def _format_numeral(number: int, style: str) -> str:
    if style == "a" and number > 0:
        quotient, remainder = divmod(number - 1, 26)
        return (_format_numeral(quotient, style) if quotient else "") + chr(
            ord("a") + remainder
        )
    if style == "i" and 0 < number < 4000:
        places = zip(f"{number:04d}", ("mmm", "cdm", "xlc", "ivx"), strict=True)
        return "".join(
            _ROMAN_DIGITS[int(digit)].translate(str.maketrans("ivx", symbols))
            for digit, symbols in places
        )
    return str(number)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


@dataclass(frozen=True)
class _Cell:
    columns: range
    text: str


def _split_table_content(
    table: Element,
) -> tuple[list[list[Element]], list[Element | str]]:
    """Split a table into rows of cells and other content, which is rendered above the table."""
    rows, other_content = [[]], []
    stack = [(iter(table.children), rows[0])]
    while stack:
        children, cells = stack[-1]
        child = next(children, None)
        tag = child.tag if isinstance(child, Element) else None
        if child is None:
            stack.pop()
        elif tag in CELL_TAGS:
            cells.append(child)
        elif tag in ROW_GROUP_TAGS or tag in ("tr", "form"):
            rows.append([])
            stack.append((iter(child.children), rows[-1]))
        else:
            other_content.append(child)
    return [row for row in rows if row], other_content


def _render_rows(rows: list[list[Element]], buffer: _TextBuffer) -> Iterator[Iterator]:
    """Render table rows, skipping columns occupied by an earlier cell's rowspan or colspan."""
    occupied_until: dict[int, int] = {}
    grid = []
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for cell in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            colspan = min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN
            )
            cell_buffer = _TextBuffer(buffer.max_padding)
            yield _render_element(cell, cell_buffer, verbatim=False)
            text = _BLANK_LINES_PATTERN.sub("\n", "".join(cell_buffer.parts))
            cells.append(_Cell(range(column, column + colspan), text))
            if (rowspan := _parse_int_attribute(cell, "rowspan", 1)) > 1:
                occupied_until |= dict.fromkeys(cells[-1].columns, row_index + rowspan)
            column += colspan
        grid.append(cells)
    offsets = _compute_column_offsets(grid)
    for cells in grid:
        buffer.margin(1)
        buffer.write_verbatim(_format_row(cells, offsets, buffer.max_padding))


def _compute_column_offsets(grid: list[list[_Cell]]) -> dict[int, int]:
    """Compute the horizontal offset of each column in which a cell starts."""
    cells = [cell for row in grid for cell in row]
    starts = {cell.columns.start for cell in cells}
    last_start = max(starts)
    spans_by_end = defaultdict(list)
    for cell in cells:
        if cell.columns.stop <= last_start:
            width = max(map(_display_width, cell.text.split("\n")))
            spans_by_end[cell.columns.stop].append(
                (cell.columns.start, width + _COLUMN_GAP)
            )
    offsets, offset = {}, 0
    for column in sorted(starts.union(spans_by_end)):
        right_edges = (offsets[start] + width for start, width in spans_by_end[column])
        offset = offsets[column] = max([offset, *right_edges])
    return offsets


def _format_row(cells: list[_Cell], offsets: dict[int, int], max_padding: float) -> str:
    if len(cells) == 1 and offsets[cells[0].columns.start] == 0:
        return cells[0].text
    lines = defaultdict(list)
    widths = defaultdict(int)
    for cell in cells:
        for line_index, text in enumerate(cell.text.split("\n") if cell.text else ()):
            gap = min(offsets[cell.columns.start] - widths[line_index], max_padding)
            padding = max(gap, _COLUMN_GAP if lines[line_index] else 0)
            lines[line_index].append(" " * padding + text)
            widths[line_index] += padding + _display_width(text)
    return "\n".join(map("".join, lines.values()))


def _display_width(text: str) -> int:
    """Return the number of columns ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("W", "F")) for char in base_chars
    )
