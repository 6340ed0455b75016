"""Parse HTML, including malformed markup, into text blocks with their tag paths."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from transferlens.llm.html_marks import ADVERT_WORDS, marks_of

# HTML tags grouped by their role in text layout.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# If a block's link density exceeds this threshold, an "a" element is appended to its tag path.
LINK_DENSITY_THRESHOLD = 0.8

# Every alternative also matches at end of input, so unterminated markup is scanned once, not once per "<".
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element that contains text blocks.

    ``names`` holds its class, id and role. ``path`` is the ID of the sequence of tags and names from the
    root to this element. Path IDs are assigned in order of first appearance in the page.
    """

    parent: "Element | None"
    tag: str
    names: str = ""
    hidden: bool = False
    path: int = 0


@dataclass(slots=True)
class Block:
    """A text block. ``prose`` is the number of non-link characters in ``text``, or its full length for a heading."""

    element: Element
    text: str
    prose: int


def parse_blocks(page: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements, starting with a synthetic root, and its visible text blocks, in document order."""
    parser = _BlockParser()
    position = 0
    while match := _MARKUP.search(page, position):
        parser.add_text(page[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag in RAW_TEXT_TAGS:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_TEXT_ENDS[tag].search(page, position).end()
            )
        else:
            parser.open(tag, attributes)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser:
    """Tracks open elements and collects text blocks.

    Visible inline elements are excluded from tag paths because they do not end a block. Inline ads are
    treated as hidden, and custom elements with a boilerplate marker are treated as blocks.
    """

    def __init__(self):
        self.current = Element(None, "")
        self.elements = [self.current]
        self.blocks: list[Block] = []
        self.numbers: dict[tuple[int, str, str], int] = {}
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.link_chars = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        if text and not self.current.hidden:
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
            self.parts.append(text)
            self.link_chars += len(text.strip()) if self.in_link else 0

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                element = self.current
                while element.hidden:
                    element = element.parent
                link_chars = (
                    0
                    if element.tag in HEADING_TAGS
                    else min(self.link_chars, len(text))
                )
                if link_chars > LINK_DENSITY_THRESHOLD * len(text):
                    element = self._child(element, "a", "", False)
                self.blocks.append(Block(element, text, len(text) - link_chars))
            self.parts, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while self.current.tag == "p" or self.current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        if tag in VOID_TAGS or (tag in NON_PROSE_TAGS and attributes.endswith("/")):
            return
        names, hidden = _parse_attributes(attributes) if attributes else ("", False)
        markers = frozenset() if tag in BLOCK_TAGS else marks_of(tag, names)
        is_custom_block = "-" in tag and bool(markers)
        if is_custom_block:
            self.end_block()
        hidden = (
            hidden
            or self.current.hidden
            or tag in NON_PROSE_TAGS
            or bool(markers & ADVERT_WORDS)
        )
        if hidden or is_custom_block or tag in BLOCK_TAGS:
            self._enter(tag, names, hidden)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS or (self.open_tags[tag] and not self.current.hidden):
            self.end_block()
        if tag == "a":
            self.in_link = False
        if self.open_tags[tag]:
            while self._leave() != tag:
                pass

    def _enter(self, tag: str, names: str, hidden: bool) -> None:
        self.current = self._child(self.current, tag, names, hidden)
        self.open_tags[tag] += 1

    def _child(self, parent: Element, tag: str, names: str, hidden: bool) -> Element:
        path_id = self.numbers.setdefault(
            (parent.path, tag, names), len(self.numbers) + 1
        )
        self.elements.append(Element(parent, tag, names, hidden, path_id))
        return self.elements[-1]

    def _leave(self) -> str:
        tag, self.current = self.current.tag, self.current.parent
        self.open_tags[tag] -= 1
        self.in_link = self.in_link and tag not in BLOCK_TAGS
        return tag


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id, role and single-word ARIA label as one string, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    hidden_by_style = _INVISIBLE_STYLE.search(values.get("style", "")) is not None
    hidden = (
        hidden_by_style or "hidden" in values or values.get("aria-hidden") == "true"
    )
    label = values.get("aria-label", "")
    role = values.get("role", "").lower()
    names = (
        values.get("class"),
        values.get("id"),
        role and f"role:{role}",
        label.isalpha() and label,
    )
    return " ".join(filter(None, names)), hidden
