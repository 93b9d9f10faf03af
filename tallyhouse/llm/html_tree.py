"""A lenient HTML parser that builds elements and text blocks in linear time at any depth."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements end a text block, void elements have no content, and raw text is not markup.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in (
        "script",
        "style",
        "textarea",
        "title",
        "iframe",
        "noscript",
        "noframes",
    )
}
# Elements implicitly closed by a start tag, innermost first. Every block tag also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": [{"li"}],
    **dict.fromkeys(["dd", "dt"], [{"dd", "dt"}]),
    **dict.fromkeys(["td", "th"], [{"td", "th"}]),
    "tr": [{"td", "th"}, {"tr"}],
    **dict.fromkeys([*HEADING_TAGS, "p"], [HEADING_TAGS]),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
        | (?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?
        | [!?/][^>]*>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element. ``block`` is the nearest block-level element, which may be itself."""

    __slots__ = ("tag", "attributes", "parent", "block")

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: "Element | None"
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block


class Page:
    """A parsed HTML page.

    ``elements`` is in document order, starting with an unnamed root. Each entry in ``blocks`` is a
    list of (element, text) runs.
    """

    def __init__(self, markup: str) -> None:
        self._current = Element("", {}, None)
        self._open: dict[str, list[Element]] = defaultdict(list)
        self.elements = [self._current]
        self.blocks: list[list[tuple[Element, str]]] = [[]]
        for text, match in _tokenize(markup):
            if text:
                self.blocks[-1].append((self._current, _decode_entities(text)))
            if match and match["slash"]:
                self._end(match["tag"].lower())
            elif match:
                self._start(match["tag"].lower(), match["rest"])

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            for tags_to_close in ({"p"}, *_IMPLIED_END_TAGS.get(tag, ())):
                if self._current.block.tag in tags_to_close:
                    self._close(self._current.block)
        elif tag == "a":
            self._end(tag)
        self._break_at(tag)
        if (
            tag not in _VOID_TAGS
            and not raw_attrs.endswith((" /", '"/', "'/"))
            and raw_attrs != "/"
        ):
            attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            self._current = Element(tag, attributes, self._current)
            self._open[tag].append(self._current)
            self.elements.append(self._current)

    def _end(self, tag: str) -> None:
        """Handle an end tag, ignoring unmatched tags and inline tags that cross blocks."""
        self._break_at(tag)
        open_elements = self._open[tag]
        if open_elements and (
            tag in _BLOCK_TAGS or open_elements[-1].block is self._current.block
        ):
            self._close(open_elements[-1])

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent

    def _break_at(self, tag: str) -> None:
        if self.blocks[-1] and (tag in _BLOCK_TAGS or tag == "br"):
            self.blocks.append([])


def _tokenize(markup: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield (text, next tag match or None) pairs, skipping comments and raw text elements."""
    position = 0
    while match := _MARKUP_PATTERN.search(markup, position):
        text = markup[position : match.start()]
        position = match.end()
        raw_end_pattern = _RAW_TEXT_END_PATTERNS.get((match["tag"] or "").lower())
        if raw_end_pattern and not match["slash"] and not match["rest"].endswith("/"):
            position = raw_end_pattern.search(markup, position).end()
        yield text, match if match["tag"] and not raw_end_pattern else None
    yield markup[position:], None


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("�", text))
        if "&" in text
        else text
    )
