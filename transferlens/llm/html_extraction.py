"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a few root-to-leaf tag paths with a lot of text and punctuation, while the
paths of menus and notices have little (Wu et al., "Web News Extraction via Path Ratios", 2013).
Four metrics are computed per path, smoothed across related paths, combined into a score and thresholded.
"""

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from transferlens.llm.batches import with_computed_columns
from transferlens.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from transferlens.llm.html_layout import Layout, detect_layout

# A path is selected if its score is at least this fraction of the page's highest score.
SCORE_THRESHOLD = 0.3

# Smoothing weight between paths in the same container, and the decay applied per ancestor level.
SIBLING_WEIGHT = 0.7
OUTWARD_WEIGHT = 0.3

# Boost titles, which are often just outside the element that contains the paragraphs.
TITLE_BONUS = 2.0

# Weight applied to text outside the detected article region.
OUTSIDE_ARTICLE_WEIGHT = 0.02

# Generic container tags, and tags that are as common in notices and teasers as in articles.
GROUPING_TAGS = frozenset("article body center div form main section".split())
PLAIN_TAGS = frozenset("a center div p".split()) | HEADING_TAGS - {"h1"}

PUNCTUATION = ".,;:!?。，、；：！？،؟।"


def extract_main_text(
    pages: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Add ``text``, the article extracted from the full page in ``html``, and ``n_chars``, its code point count.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated
    by a blank line. A null or empty page, or one without an article, yields an empty string. Malformed
    markup is parsed on a best-effort basis. Pages are processed independently, without a shuffle.
    Existing ``text`` and ``n_chars`` columns are overwritten, and all other columns are preserved.
    """
    extracted_df = with_computed_columns(
        pages, ["html"], "text string", partial(_extract_batch, threshold)
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(page: str, threshold: float = SCORE_THRESHOLD) -> str:
    elements, blocks = parse_blocks(page)
    layout = detect_layout(elements, blocks)
    paths, path_by_element = _build_tag_paths(elements, layout)
    for block in layout.blocks:
        path_by_element[block.element].add(block)
    scores = {
        path: path.score(metrics)
        for path, metrics in _smooth_path_metrics(paths).items()
    }
    min_score = threshold * max(scores.values(), default=0)
    return "\n\n".join(
        block.text
        for block in layout.blocks
        if 0 < scores[path_by_element[block.element]] >= min_score
    )


def _extract_batch(threshold: float, pages: pa.Array) -> list[list[str]]:
    return [[main_text(page or "", threshold) for page in pages.to_pylist()]]


@dataclass(eq=False, slots=True)
class _TagPath:
    """A tag path from the root, with aggregate counts for the blocks at its end.

    ``article`` is set if the path belongs to an explicitly marked article.
    """

    parent: "_TagPath | None"
    tag: str
    names: str
    is_inside: bool
    article: "_TagPath | None" = None
    blocks: int = 0
    chars: int = 0
    prose: int = 0
    marks: int = 0

    def add(self, block: Block) -> None:
        self.blocks += 1
        self.chars += len(block.text)
        self.prose += block.prose
        self.marks += sum(map(block.text.count, PUNCTUATION))

    def measures(self) -> tuple[float, ...]:
        """Return total and per-block text and punctuation counts. Each block end counts as a punctuation mark."""
        punctuation = (self.marks + self.blocks) * self.prose / self.chars
        return (
            self.prose,
            self.prose / self.blocks,
            punctuation,
            punctuation / self.blocks,
        )

    def score(self, metrics: tuple[float, ...]) -> float:
        """Return the geometric mean of ``metrics``, penalized for high link density or being outside the article."""
        weight = 1.0 if self.is_inside else OUTSIDE_ARTICLE_WEIGHT
        return math.prod(metrics) ** 0.25 * weight * min(2 * self.prose / self.chars, 1)


def _build_tag_paths(
    elements: list[Element], layout: Layout
) -> tuple[list[_TagPath], dict[Element, _TagPath]]:
    """Return all tag paths, parents first, and a mapping from element to path.

    Identical paths inside and outside the article are tracked separately.
    """
    paths, path_by_element = {}, {}
    for element in elements:
        is_inside = element in layout.inside
        if not (path := paths.get((element.path, is_inside))):
            parent = path_by_element.get(element.parent)
            path = paths[element.path, is_inside] = _TagPath(
                parent, element.tag, element.names, is_inside
            )
        path_by_element[element] = path
    if layout.is_marked:
        article_paths = [path for path in paths.values() if path.is_inside]
        for path in article_paths:
            path.article = article_paths[0]
    return list(paths.values()), path_by_element


def _boxes(paths: list[_TagPath]) -> dict[_TagPath, _TagPath]:
    """Map each path inside a box to its innermost enclosing box, parents first.

    A box is a ``div`` of plain paragraphs in a marked article. Titles, lists, tables, quotes, figures and code
    belong to the article itself. Boxes that differ only by numbered names, such as "block-7", are merged.
    """
    article_paths = [path for path in paths if path.article]
    with_text = set()
    with_paragraphs = set()
    structured = set()
    for path in reversed(article_paths):
        if path.prose or path in with_text:
            with_text.add(path.parent)
            if path in structured or path.tag not in PLAIN_TAGS:
                structured |= {path, path.parent}
            if path in with_paragraphs or (path.prose and path.tag not in HEADING_TAGS):
                with_paragraphs |= {path, path.parent}
    box_by_path = {}
    canonical_by_key = {}
    canonical_by_path = {}
    embedded = set()
    for path in article_paths:
        names = tuple(
            name for name in path.names.split() if not any(map(str.isdigit, name))
        )
        canonical_by_path[path] = canonical_by_key.setdefault(
            (canonical_by_path.get(path.parent), path.tag, names), path
        )
        if path.parent not in canonical_by_path:
            continue
        if path.parent in embedded or path.tag not in GROUPING_TAGS:
            embedded.add(path)
        if path in with_paragraphs and path not in structured and path not in embedded:
            box_by_path[path] = canonical_by_path[path]
        elif path.parent in box_by_path:
            box_by_path[path] = box_by_path[path.parent]
    return box_by_path


def _smooth_path_metrics(paths: list[_TagPath]) -> dict[_TagPath, tuple]:
    """Boost each path's metrics toward those of related paths, so headings and lists are kept with their body text.

    A box inherits too little from the enclosing article to reach the threshold, so its own metrics decide
    whether it is selected.
    """
    metrics = {path: path.measures() for path in paths if path.blocks}
    zeros = (0.0,) * 4
    neighbor_metrics = dict.fromkeys(paths, zeros)

    def weighted_max(values: tuple, candidates: tuple, weight: float) -> tuple:
        return tuple(map(max, values, [weight * value for value in candidates]))

    for path, values in metrics.items():
        container = path.article or path.parent or path
        neighbor_metrics[container] = weighted_max(
            neighbor_metrics[container], values, SIBLING_WEIGHT
        )
    for path in reversed(paths[1:]):
        if any(neighbor_metrics[path]):
            neighbor_metrics[path.parent] = weighted_max(
                neighbor_metrics[path.parent], neighbor_metrics[path], OUTWARD_WEIGHT
            )
    for path in paths[1:]:
        neighbor_metrics[path] = tuple(
            map(max, neighbor_metrics[path], neighbor_metrics[path.parent])
        )
    boxes = _boxes(paths)
    box_metrics = {
        box: weighted_max(zeros, neighbor_metrics[box.article], OUTWARD_WEIGHT)
        for box in boxes.values()
    }
    for path, box in reversed(boxes.items()):
        box_metrics[box] = weighted_max(
            box_metrics[box], metrics.get(path, zeros), SIBLING_WEIGHT
        )
        if parent_box := boxes.get(path.parent):
            box_metrics[parent_box] = weighted_max(
                box_metrics[parent_box], box_metrics[box], 1.0
            )
    for path, values in metrics.items():
        weight = TITLE_BONUS if path.tag == "h1" and not path.article else 1.0
        metrics[path] = weighted_max(
            values,
            (
                box_metrics[boxes[path]]
                if path in boxes
                else neighbor_metrics[path.article or path]
            ),
            weight,
        )
    return metrics
