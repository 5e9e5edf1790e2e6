"""Parse HTML into a tree of visible content, repairing malformed markup much as a browser does.

Omitted tags are implied: a block element closes an open paragraph, a list item or cell closes the
previous one, and a cell outside a row is wrapped in one. Unmatched end tags are ignored. Content
that a browser would hide is excluded from the tree. Style sheets and scripts are not evaluated.
"""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape


def _parse_tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the parsing and rendering sections of the HTML standard.
HEADING_TAGS = _parse_tag_set("h1 h2 h3 h4 h5 h6")
CELL_TAGS = _parse_tag_set("td th")
ROW_GROUP_TAGS = _parse_tag_set("thead tbody tfoot")
LIST_TAGS = _parse_tag_set("dir menu ol ul")
PREFORMATTED_TAGS = _parse_tag_set("listing plaintext pre textarea xmp")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _parse_tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li listing main nav p plaintext pre search "
        "section summary table xmp"
    )
)
_VOID_TAGS = _parse_tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _parse_tag_set(
    "iframe noembed noframes noscript plaintext script style textarea title xmp"
)
_HIDDEN_TAGS = _parse_tag_set(
    "audio canvas datalist iframe noembed noframes noscript rp script style template title video"
)
_FORMATTING_TAGS = _parse_tag_set(
    "a b big code em font i nobr s small span strike strong tt u"
)
# Foreign content (MathML and SVG): roots, hidden tags, HTML integration points and breakout tags.
_FOREIGN_TAGS = _parse_tag_set("math svg")
_HIDDEN_FOREIGN_TAGS = _parse_tag_set(
    "annotation annotation-xml clippath defs desc marker mask metadata pattern symbol"
)
_INTEGRATION_POINTS = _parse_tag_set("desc foreignobject mi mn mo ms mtext title")
_FOREIGN_BREAKOUT_TAGS = HEADING_TAGS | _parse_tag_set(
    "b big blockquote br center code dd div dl dt em embed hr i img li listing menu meta nobr ol "
    "p pre ruby s small span strike strong sub sup table tt u ul var"
)
# All valid head content is already hidden, so these three tags add no element to the tree.
_DOCUMENT_STRUCTURE_TAGS = _parse_tag_set("html head body")

# Scope boundaries: the search for an open element stops at these tags.
_TABLE_SCOPE = _parse_tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELL_TAGS | _parse_tag_set("button caption object")
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _parse_tag_set("caption colgroup tr")

# Maps a start tag to the tags it implicitly closes and the scope to search for them.
_IMPLIED_END_TAGS = {
    "a": (_parse_tag_set("a"), _INLINE_SCOPE),
    "li": (_parse_tag_set("li"), _SCOPE | LIST_TAGS),
    "option": (_parse_tag_set("option"), _INLINE_SCOPE),
    "optgroup": (_parse_tag_set("optgroup option"), _INLINE_SCOPE),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (_parse_tag_set("dd dt"), _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), (_parse_tag_set("rp rt"), _INLINE_SCOPE)),
    **dict.fromkeys(
        CELL_TAGS, (_TABLE_PART_TAGS - ROW_GROUP_TAGS - {"tr"}, _TABLE_SCOPE)
    ),
    **dict.fromkeys(ROW_GROUP_TAGS, (_TABLE_PART_TAGS, _TABLE_SCOPE)),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_CDATA_PATTERN = re.compile(r"<!\[CDATA\[(.*?)(?:]]>|\Z)", re.DOTALL)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)"
)
# No code point has this many digits, and Python raises an error when parsing very long integers.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML tree node. ``style`` holds the inline CSS declarations that affect text rendering."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    shows_text: bool = True
    is_foreign: bool = False
    children: list["Element | str"] = field(default_factory=list)


class _OpenElementStack:
    """Stack of open elements. The cost per tag is independent of depth, so depth is not limited."""

    def __init__(self, root: Element) -> None:
        self.innermost = root
        self._opened = 0
        # Elements get a sequence number when opened. Blocks have a separate stack because they
        # can stay open after an enclosing inline element closes.
        self._blocks = [(0, root)]
        self._inline = [(0, root)]
        self._numbers: dict[str, list[int]] = {}

    @property
    def in_foreign_content(self) -> bool:
        return (
            self.innermost.is_foreign and self.innermost.tag not in _INTEGRATION_POINTS
        )

    def open(self, element: Element) -> None:
        self._opened += 1
        (self._blocks if element.tag in BLOCK_TAGS else self._inline).append(
            (self._opened, element)
        )
        self._numbers.setdefault(element.tag, []).append(self._opened)
        self.innermost = element

    def find(self, tags: Collection[str]) -> tuple[int, str]:
        """Return the sequence number and tag of the innermost match, or ``(0, "")`` if none."""
        found = 0, ""
        for tag in tags:
            if (seq_nums := self._numbers.get(tag)) and seq_nums[-1] > found[0]:
                found = seq_nums[-1], tag
        return found

    def close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        """Close the innermost matching element within ``scope`` and return whether one was found.

        Its descendants are closed too, except that blocks inside a formatting element stay open.
        """
        seq_num, tag = self.find(tags)
        if not seq_num or (tag != self.innermost.tag and self.find(scope)[0] > seq_num):
            return False
        for stack in (
            (self._inline,) if tag in _FORMATTING_TAGS else (self._inline, self._blocks)
        ):
            while stack[-1][0] >= seq_num:
                self._numbers[stack.pop()[1].tag].pop()
        block, inline = self._blocks[-1], self._inline[-1]
        self.innermost = block[1] if block[0] > inline[0] else inline[1]
        return True


def parse(html: str) -> Element:
    """Parse HTML into a tree of visible elements and text and return its root. Accepts any string."""
    root = Element("body")
    stack = _OpenElementStack(root)
    for kind, value, attributes in _tokens(html, stack):
        if kind == "text":
            if stack.innermost.shows_text:
                stack.innermost.children.append(value)
        elif value in _DOCUMENT_STRUCTURE_TAGS:
            if kind == "start" and value != "head" and not stack.find(("template",))[0]:
                _set_attributes(root, attributes)
        elif kind == "start" or value == "br":
            _handle_start_tag(stack, value, attributes)
        else:
            _handle_end_tag(stack, value)
    return root if _is_displayed(root) else Element("body")


def _tokens(html: str, stack: _OpenElementStack) -> Iterator[tuple[str, str, str]]:
    """Yield text and tag tokens. What counts as text depends on the currently open elements."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    html = _OVERLONG_REFERENCE_PATTERN.sub("\ufffd", html)
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield "text", unescape(html[position : match.start()]), ""
        position = match.end()
        if not match["tag"]:
            if stack.in_foreign_content and (
                cdata := _CDATA_PATTERN.match(html, match.start())
            ):
                position = cdata.end()
                yield "text", cdata[1], ""
            continue
        tag = match["tag"].lower()
        yield "end" if match["end"] else "start", tag, match["attributes"]
        if (
            tag in _RAW_TEXT_TAGS
            and tag == stack.innermost.tag
            and not stack.innermost.is_foreign
        ):
            end_tag = re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE).search(
                html, position
            )
            content = html[position : end_tag.start() if end_tag else None]
            position += len(content)
            yield "text", unescape(content) if tag == "textarea" else content, ""
    yield "text", unescape(html[position:]), ""


def _handle_start_tag(stack: _OpenElementStack, tag: str, raw_attributes: str) -> None:
    while stack.in_foreign_content and tag in _FOREIGN_BREAKOUT_TAGS:
        stack.close((stack.innermost.tag,), ())
    is_foreign = tag in _FOREIGN_TAGS or stack.in_foreign_content
    if not is_foreign:
        _insert_implied_tags(stack, tag)

    element = Element(tag, shows_text=stack.innermost.shows_text, is_foreign=is_foreign)
    _set_attributes(element, raw_attributes)
    if _is_displayed(element):
        if tag in _FORMATTING_TAGS and not element.style:
            # Formatting has no effect in plain text, so attach the children directly to the parent.
            element.children = stack.innermost.children
        else:
            stack.innermost.children.append(element)
    if tag not in _VOID_TAGS and not (is_foreign and raw_attributes.endswith("/")):
        stack.open(element)


def _insert_implied_tags(stack: _OpenElementStack, tag: str) -> None:
    if tag in _IMPLIED_END_TAGS:
        while stack.close(*_IMPLIED_END_TAGS[tag]):
            pass
    if tag in BLOCK_TAGS:
        stack.close(("p",), _SCOPE)
    if tag in HEADING_TAGS and stack.innermost.tag in HEADING_TAGS:
        stack.close(HEADING_TAGS, _SCOPE)
    if tag in CELL_TAGS and (
        stack.innermost.tag == "table" or stack.innermost.tag in ROW_GROUP_TAGS
    ):
        _handle_start_tag(stack, "tr", "")


def _set_attributes(element: Element, raw_attributes: str) -> None:
    for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes):
        element.attributes.setdefault(name.lower(), "".join(values))
    if "style" in element.attributes:
        element.style = dict(
            _CSS_DECLARATION_PATTERN.findall(element.attributes["style"].lower())
        )
        if element.style.get("visibility") in ("visible", "hidden", "collapse"):
            element.shows_text = element.style["visibility"] == "visible"


def _handle_end_tag(stack: _OpenElementStack, tag: str) -> None:
    scope = _TABLE_SCOPE if tag == "table" or tag in _TABLE_PART_TAGS else _SCOPE
    if (
        not stack.close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), scope)
        and tag == "p"
    ):
        stack.innermost.children.append(Element("p"))


def _is_displayed(element: Element) -> bool:
    return not (
        element.tag in _HIDDEN_TAGS
        or (element.is_foreign and element.tag in _HIDDEN_FOREIGN_TAGS)
        or "hidden" in element.attributes
        or element.style.get("display") == "none"
        or (element.tag == "dialog" and "open" not in element.attributes)
    )
