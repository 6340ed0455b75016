"""Analyze page structure to remove boilerplate blocks and locate the article."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from transferlens.llm.html_blocks import HEADING_TAGS, Block, Element
from transferlens.llm.html_marks import (
    APPENDIX_HEADING,
    NOTICE_PHRASE,
    landmark_of,
    marks_of,
)

# If no article is marked, use the smallest element that contains the title and at least this fraction of the text.
TITLED_SECTION_RATIO = 0.3

# A marked article with less than this fraction of the surrounding text is treated as a teaser.
TEASER_RATIO = 0.2

# Marked articles with at least this fraction of the longest article's text are also kept, e.g. posts on a blog.
PEER_RATIO = 0.5

# An unmarked menu has at least this many links, and headings make up less than this fraction of its text.
MIN_MENU_LINKS = 3
MAX_MENU_PROSE_RATIO = 0.3

MAX_NOTICE_LENGTH = 300


@dataclass(frozen=True)
class Layout:
    """Candidate content ``blocks``, the elements ``inside`` the article, and whether it is explicitly marked."""

    blocks: list[Block]
    inside: set[Element]
    is_marked: bool


def detect_layout(elements: list[Element], blocks: list[Block]) -> Layout:
    boilerplate = _Outline(elements, blocks).surroundings()
    outline = _Outline(
        [element for element in elements if element not in boilerplate],
        [block for block in blocks if block.element not in boilerplate],
    )
    if articles := outline.marked_articles():
        article_elements = outline.within(articles)
        return Layout(
            outline.blocks,
            article_elements | _find_preceding_title(outline.blocks, article_elements),
            True,
        )
    return Layout(
        _remove_notices(outline.blocks), outline.within({outline.titled_part()}), False
    )


class _Outline:
    """A page's elements, parents first, with aggregates over the blocks and elements in each subtree."""

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self.elements = elements
        self.blocks = blocks
        self.root = elements[0]
        self.landmarks = {
            element: kind
            for element in elements
            if (kind := landmark_of(element.tag, element.names))
        }

    @cached_property
    def text(self) -> dict[Element, int]:
        return self._totals(
            (block.element, _body_text_length(block)) for block in self.blocks
        )

    @cached_property
    def titles(self) -> dict[Element, int]:
        return self._totals(
            (block.element, 1) for block in self.blocks if block.element.tag == "h1"
        )

    @cached_property
    def articles(self) -> dict[Element, int]:
        return self._totals(
            (element, kind == "article") for element, kind in self.landmarks.items()
        )

    @cached_property
    def landmark_around(self) -> dict[Element, Element | None]:
        nearest_landmark = {}
        for element in self.elements:
            nearest_landmark[element] = (
                element
                if element in self.landmarks
                else nearest_landmark.get(element.parent)
            )
        return nearest_landmark

    def surroundings(self) -> set[Element]:
        """Return boilerplate elements (menus, ads, forms, comments, etc.) and their descendants."""
        boilerplate = self._marked_elements() | self._menus() | self._appendices()
        for element in self.elements:
            if element.parent in boilerplate:
                boilerplate.add(element)
        return boilerplate

    def marked_articles(self) -> set[Element]:
        """Return the landmarks with the most text, excluding nested landmarks. Titled articles take priority."""
        text_lengths, titled = Counter(), set()
        for block in self.blocks:
            if landmark := self.landmark_around[block.element]:
                text_lengths[landmark] += _body_text_length(block)
                if block.element.tag == "h1":
                    titled.add(landmark)
        candidates = [
            section
            for section in titled
            if self.landmarks[section] == "article" and text_lengths[section]
        ] or list(+text_lengths)
        max_length = max((text_lengths[section] for section in candidates), default=0)
        selected = {
            section
            for section in candidates
            if text_lengths[section] >= PEER_RATIO * max_length
        }
        unmarked_length = self.text[self.root] - text_lengths.total()
        are_teasers = (
            self.titles[self.root]
            and not selected & titled
            and max_length < TEASER_RATIO * unmarked_length
        )
        return set() if are_teasers else selected

    def titled_part(self) -> Element:
        """Return the smallest element with all titles and enough of the text, or the root if there is no title."""
        titled = (
            element
            for element in reversed(self.elements)
            if self.titles[element] == self.titles[self.root] > 0
        )
        return next(
            (
                section
                for section in titled
                if self.text[section] >= TITLED_SECTION_RATIO * self.text[self.root]
            ),
            self.root,
        )

    def within(self, sections: set[Element]) -> set[Element]:
        """Return ``sections`` and their descendants, excluding small nested articles (comments or teasers)."""
        section_by_element = {}
        for element in self.elements:
            if section := (
                element
                if element in sections
                else section_by_element.get(element.parent)
            ):
                if self.landmarks.get(element) != "article" or self._belongs(
                    element, section
                ):
                    section_by_element[element] = section
        return set(section_by_element)

    def _belongs(self, nested: Element, section: Element) -> bool:
        min_ratio = (
            PEER_RATIO if self.landmarks.get(section) == "article" else TEASER_RATIO
        )
        return (
            self.text[nested] >= min_ratio * self.text[section]
            or self.titles[nested] == self.titles[section] > 0
        )

    def _marked_elements(self) -> set[Element]:
        """Return elements with boilerplate markers.

        Some pages wrap all content in a form or a class like "sidebar-left", so markers on such wrappers are ignored.
        """
        main_counts = self._totals(
            (element, kind == "main") for element, kind in self.landmarks.items()
        )

        def wraps_article(element: Element, markers: frozenset[str]) -> bool:
            text_ratio = self.text[element] / max(self.text[self.root], 1)
            if main_counts[element] or (
                element.tag == "form" and text_ratio > 0.9 and self.text[element] > 500
            ):
                return True
            if self.titles[element]:
                return self.landmarks.get(element) == "article" or (
                    text_ratio > 0.5 and element.tag != "header"
                )
            return (
                markers == {"sidebar"}
                and self.articles[element] == self.articles[self.root] == 1
                and text_ratio > 0.9
            )

        boilerplate = set()
        for element in self.elements:
            markers = marks_of(element.tag, element.names)
            if "header" in markers and self._heads_article(element):
                markers = markers - {"header"}
            if markers and not wraps_article(element, markers):
                boilerplate.add(element)
        return boilerplate

    def _heads_article(self, header: Element) -> bool:
        """Return whether ``header`` is in an article, or contains all titles of a main landmark with no article."""
        landmark = self.landmark_around[header]
        if not landmark or self.landmarks[landmark] == "article":
            return bool(landmark)
        return (
            self.titles[header] == self.titles[landmark] > 0
            and not self.articles[landmark]
        )

    def _menus(self) -> set[Element]:
        """Return elements that contain only several links and, optionally, a short heading."""
        link_counts = self._totals(
            (block.element, block.element.tag == "a") for block in self.blocks
        )
        prose_budget = self._totals(
            (block.element, MAX_MENU_PROSE_RATIO * len(block.text) - block.prose)
            for block in self.blocks
        )
        return {
            element
            for element in self.elements[1:]
            if link_counts[element] >= MIN_MENU_LINKS
            and prose_budget[element] > 0
            and not self.text[element]
            if not (self.titles[element] and self.landmark_around[element])
        }

    def _appendices(self) -> set[Element]:
        """Return headings like "3 comments" and their following siblings, stopping at a previously seen tag path."""
        headings = {
            block.element
            for block in self.blocks[1:]
            if block.element.tag in HEADING_TAGS
            and block.element.tag != "h1"
            and APPENDIX_HEADING.fullmatch(block.text)
        }
        appendix_elements = set()
        open_appendices = {}
        max_path_id = 0
        for element in self.elements if headings else ():
            max_path_id = max(max_path_id, element.path)
            if element in headings:
                open_appendices[element.parent] = element, max_path_id
            elif element.parent in open_appendices:
                heading, last_known_path_id = open_appendices[element.parent]
                if element.path > last_known_path_id:
                    appendix_elements |= {heading, element}
                else:
                    del open_appendices[element.parent]
        return appendix_elements

    def _totals(self, values: Iterable[tuple[Element, float]]) -> dict[Element, float]:
        """Sum ``values`` over each element's subtree, including the element itself."""
        totals = dict.fromkeys(self.elements, 0)
        for element, value in values:
            totals[element] += value
        for element in self.elements[:0:-1]:
            totals[element.parent] += totals[element]
        return totals


def _body_text_length(block: Block) -> int:
    return (
        0
        if block.element.tag == "a" or block.element.tag in HEADING_TAGS
        else block.prose
    )


def _find_preceding_title(
    blocks: list[Block], article_elements: set[Element]
) -> set[Element]:
    """Return the title immediately before the article, unless the article starts with its own heading."""
    first_idx = next(
        idx for idx, block in enumerate(blocks) if block.element in article_elements
    )
    if (
        first_idx
        and blocks[first_idx - 1].element.tag == "h1"
        and blocks[first_idx].element.tag not in HEADING_TAGS
    ):
        return {blocks[first_idx - 1].element}
    return set()


def _remove_notices(blocks: list[Block]) -> list[Block]:
    """Drop blocks whose tag path contains only copyright or cookie notices."""
    content_path_ids = {
        block.element.path
        for block in blocks
        if len(block.text) > MAX_NOTICE_LENGTH
        or block.element.tag in HEADING_TAGS
        or not NOTICE_PHRASE.search(block.text)
    }
    return [block for block in blocks if block.element.path in content_path_ids]
