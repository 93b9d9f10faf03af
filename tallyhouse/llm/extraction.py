"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. An element's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that appear to continue its content.
"""

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.batches import apply_in_slices
from tallyhouse.llm.html_tree import HEADING_TAGS, Element, Page

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer header menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment comments consent cookie cookies copyright disqus foot footer gdpr masthead
    menu modal nav navbar navigation newsletter notice pager pagination paywall popup promo
    recommended related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar trending widget""".split()
)
# Keywords that indicate content, and prefixes of purely descriptive classes such as has-sidebar.
_CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
_DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "category-", "tag-")

_PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
    "table",
    "figure",
}
_LANDMARK_TAGS = ("article", "main")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2


class _Block(NamedTuple):
    element: Element
    text: str
    link_chars: int


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``: the article from the full ``html_col``, one line per block, in document order.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden elements
    and reader comments are removed; the article's own headings are kept. HTML entities are decoded
    and whitespace within a block is collapsed to single spaces. ``<br>`` ends a block.

    Null or empty markup, or a page without an article, yields an empty string. If containers tie,
    the earlier one is selected. Duplicate rows are preserved; empty input gives empty output.
    """
    return pages.withColumn(
        "text", apply_in_slices(_extract_batch, col(html_col), pa.string())
    )


def main_text(markup: str) -> str:
    """Extract the main text of a single page. See ``extract_main_text`` for details."""
    page = Page(markup)
    blocks = list(_blocks(page, _find_boilerplate(page)))
    if not blocks:
        return ""
    scores = _ContentScores(page, blocks)
    selected = scores.best_with_siblings()
    for element in page.elements:
        if element.parent in selected and not scores.is_menu(element):
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.element in selected)


def _extract_batch(markups: pa.Array) -> pa.Array:
    return pa.array(
        [main_text(markup or "") for markup in markups.to_pylist()], pa.string()
    )


class _ContentScores:
    """Content scores for a page's containers, with text and link totals for every subtree."""

    def __init__(self, page: Page, blocks: list[_Block]) -> None:
        self._elements = page.elements
        self._blocks = _sum_subtrees(page, ((block.element, 1) for block in blocks))
        self._chars = _sum_subtrees(
            page, ((block.element, len(block.text)) for block in blocks)
        )
        self._link_chars = _sum_subtrees(
            page, ((block.element, block.link_chars) for block in blocks)
        )
        self._links = _sum_subtrees(
            page, ((node, 1) for node in page.elements if node.tag == "a")
        )
        self._titles = _sum_subtrees(
            page, ((node, 1) for node in page.elements if node.tag == "h1")
        )
        self._points: Counter[Element] = Counter()
        for element, text, _ in blocks:
            comma_count = sum(map(text.count, ",，、"))
            block_score = min(len(text) / 25, 1) + min(len(text) / 100, 3) + comma_count
            is_paragraph = self._blocks[element] == 1 and not _get_content_bonus(
                element
            )
            container = element.parent if is_paragraph and element.parent else element
            for ancestor, weight in zip(
                _iter_self_and_ancestors(container), _ANCESTOR_SCORE_WEIGHTS
            ):
                self._points[ancestor] += weight * block_score

    def score(self, element: Element) -> float:
        return (self._points[element] + _get_content_bonus(element)) * (
            1 - self.link_density(element)
        )

    def link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)

    def is_menu(self, element: Element) -> bool:
        """Return whether the element is a list or container with several links and little else."""
        is_container = element.tag in ("ul", "ol", "div", "section")
        return (
            is_container
            and self._links[element] >= 3
            and self.link_density(element) > 0.7
        )

    def best_with_siblings(self) -> set[Element]:
        best = max(self._contenders(), key=self.score)
        best = next(
            (node for node in _iter_self_and_ancestors(best) if node.tag == "article"),
            best,
        )
        while (
            best.tag not in _LANDMARK_TAGS
            and best.parent
            and self._is_part_of_parent(best)
        ):
            best = best.parent
        siblings = (
            node
            for node in self._elements
            if node.parent is best.parent and self._chars[node]
        )
        return {best, *(node for node in siblings if self._continues(best, node))}

    def _contenders(self) -> list[Element]:
        """Return the scored containers within ``main`` or a titled article, falling back to all."""
        in_landmark = set()
        for element in self._elements:
            is_titled_article = element.tag == "article" and self._titles[element]
            if (
                is_titled_article
                or element.tag == "main"
                or element.parent in in_landmark
            ):
                in_landmark.add(element)
        scored = [element for element in self._elements if element in self._points]
        return [element for element in scored if element in in_landmark] or scored

    def _is_part_of_parent(self, element: Element) -> bool:
        is_inner_block = element.tag in _PARAGRAPH_TAGS or element.tag in (
            "li",
            "dd",
            "tr",
            "tbody",
        )
        return is_inner_block or self._chars[element] == self._chars[element.parent]

    def _continues(self, best: Element, sibling: Element) -> bool:
        if self.link_density(sibling) > 0.5:
            return False
        if best.tag in _LANDMARK_TAGS:
            is_similar = sibling.tag == best.tag
            return (
                sibling.tag == "h1"
                or is_similar
                and self._is_rival(best, sibling, least=0)
            )
        same_class = sibling.attributes.get("class") == best.attributes.get("class")
        is_identifiable = best.tag == "section" or "class" in best.attributes
        is_similar = sibling.tag == best.tag and same_class and is_identifiable
        return (
            is_similar
            or sibling.tag in _PARAGRAPH_TAGS
            or self._is_rival(best, sibling, least=10)
        )

    def _is_rival(self, best: Element, sibling: Element, least: float) -> bool:
        sibling_score = self._points[sibling] * (1 - self.link_density(sibling))
        return sibling_score >= max(least, _SIBLING_SCORE_RATIO * self._points[best])


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate, along with their descendants."""
    boilerplate = set()
    in_article = set()
    in_article_header = set()
    in_code = set()
    wrappers = _find_content_wrappers(page)
    for element in page.elements:
        tag, parent = element.tag, element.parent
        if parent in in_article or tag in _LANDMARK_TAGS:
            in_article.add(element)
        if parent in in_code or tag in ("pre", "code"):
            in_code.add(element)
        if parent in boilerplate and not (
            parent in in_article_header and tag in HEADING_TAGS
        ):
            boilerplate.add(element)
            if parent in in_article_header:
                in_article_header.add(element)
            continue
        # In a code block, a class such as "comment" is only used for syntax highlighting.
        tokens = (
            set()
            if element in in_code and tag == "span"
            else _tokenize_class_and_id(element)
        )
        is_header = tag == "header" or "header" in tokens and tag not in HEADING_TAGS
        likely_boilerplate = (
            is_header or tag == "form" or not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
        )
        if (
            tag in _BOILERPLATE_TAGS
            or _is_hidden_or_aside(element)
            or likely_boilerplate
            and element not in wrappers
        ):
            boilerplate.add(element)
            if is_header and (
                element in in_article or not _CONTENT_KEYWORDS.isdisjoint(tokens)
            ):
                in_article_header.add(element)
    return boilerplate


def _find_content_wrappers(page: Page) -> set[Element]:
    """Return elements that wrap the main content and most of the text, regardless of class or id.

    Marked boilerplate, such as comments, is not counted next to a ``main`` or a titled article.
    """
    wrappers = {element for element in page.elements if element.tag in ("html", "body")}
    first_by_tag = {element.tag: element for element in reversed(page.elements)}
    landmark = (
        first_by_tag.get("main")
        or first_by_tag.get("h1")
        or first_by_tag.get("article")
    )
    ancestors, excluded = set(_iter_self_and_ancestors(landmark)), set()
    if not any(map(_has_boilerplate_marker, ancestors)):
        return wrappers
    if landmark.tag == "article":
        # An article without a title may be a reader's comment.
        ancestors = {
            node
            for node in ancestors
            if _tokenize_class_and_id(node).isdisjoint(("comment", "comments"))
        }
    elif any(node.tag in _LANDMARK_TAGS for node in ancestors):
        for element in page.elements:
            if (
                element.parent in excluded
                or element not in ancestors
                and _has_boilerplate_marker(element)
            ):
                excluded.add(element)
    runs = (run for block in page.blocks for run in block if run[0] not in excluded)
    char_counts = _sum_subtrees(
        page, ((element, len(text.strip())) for element, text in runs)
    )
    return wrappers | {
        node
        for node in ancestors
        if 2 * char_counts[node] > char_counts[page.elements[0]]
    }


def _has_boilerplate_marker(element: Element) -> bool:
    """Return whether the element's tag, class or id marks it as boilerplate."""
    tokens = _tokenize_class_and_id(element)
    has_keyword = "header" in tokens or not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
    return has_keyword or element.tag == "form" or element.tag in _BOILERPLATE_TAGS


def _is_hidden_or_aside(element: Element) -> bool:
    """Return whether the element is hidden by its attributes or has a boilerplate ARIA role."""
    attributes = element.attributes
    style = attributes.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
    is_aria_hidden = attributes.get("aria-hidden") == "true"
    return is_hidden or is_aria_hidden or attributes.get("role") in _BOILERPLATE_ROLES


def _blocks(page: Page, boilerplate: set[Element]) -> Iterator[_Block]:
    in_link = set()
    for element in page.elements:
        if (
            element.parent in in_link
            or element.tag == "a"
            and "href" in element.attributes
        ):
            in_link.add(element)
    for block in page.blocks:
        runs = [
            (element, text) for element, text in block if element not in boilerplate
        ]
        if text := " ".join("".join(text for _, text in runs).split()):
            link_chars = sum(
                len(text.strip()) for element, text in runs if element in in_link
            )
            yield _Block(runs[0][0].block, text, min(link_chars, len(text)))


def _get_content_bonus(element: Element) -> float:
    if element.tag == "article" or element.attributes.get("itemprop") == "articleBody":
        return 2 * _CONTENT_BONUS
    has_content_marker = element.tag == "main" or not _CONTENT_KEYWORDS.isdisjoint(
        _tokenize_class_and_id(element)
    )
    return (
        _CONTENT_BONUS
        if has_content_marker and element.tag not in _PARAGRAPH_TAGS
        else 0
    )


def _tokenize_class_and_id(element: Element) -> set[str]:
    """Return lowercase class and id tokens, skipping heading ids as they only repeat the text."""
    if not element.attributes:
        return set()
    element_id = (
        "" if element.block.tag in HEADING_TAGS else element.attributes.get("id", "")
    )
    names = f"{element.attributes.get('class', '')} {element_id}".split()
    relevant_names = " ".join(
        name for name in names if not name.startswith(_DESCRIPTIVE_PREFIXES)
    )
    return set(map(str.lower, _NAME_TOKEN_PATTERN.findall(relevant_names)))


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _sum_subtrees(
    page: Page, values: Iterator[tuple[Element, int]]
) -> Counter[Element]:
    """Sum the values over each element's subtree, including the element itself."""
    totals = Counter(dict.fromkeys(page.elements, 0))
    for element, value in values:
        totals[element] += value
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return totals
