"""Parse an HTML page into block elements and text blocks, with hints derived from its markup.

Any string can be parsed in linear time. Unclosed elements are closed with their parent, unmatched
end tags are ignored, and elements nested deeper than `MAX_DEPTH` only act as block boundaries.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

MAX_DEPTH = 96

# Block-level tags, split into text structure and page layout.
TEXT_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre "
    "summary table tbody td tfoot th thead tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav "
    "section".split()
)
# Tags, roles and words in class names or ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "dialog footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)

_BLOCK_TAGS = TEXT_TAGS | LAYOUT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}"
    r"(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHARREF = re.compile(r"&#(\d{9,});?")


class Style(NamedTuple):
    """Element properties parsed from a start tag.

    `label` combines the tag with its classes, id and role. `furniture` flags boilerplate.
    """

    tag: str
    label: str
    hidden: bool
    furniture: bool
    main: bool


@dataclass(slots=True)
class Element:
    """A block element. Parents precede their children, and element 0 is the page root."""

    style: Style
    parent: int
    depth: int
    prose: int = 0
    has_title: bool = False
    furniture: bool = False
    in_article: bool = False


class Block(NamedTuple):
    """The text between two block boundaries. `linked` counts the characters inside links."""

    element: int
    text: str
    linked: int


class Layout:
    """The parsed `elements` and `blocks` of a page, in document order."""

    def __init__(self, html: str):
        self.elements = [Element(_parse_style("body", ""), 0, 0)]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag name, enclosing block element index, is hidden, is in a link).
        self._open = [("", 0, False, False)]
        self._open_count: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._after_break = 0, False

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            *(parts[offset::5] for offset in range(2, 6))
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        for element in reversed(self.elements[1:]):
            self.elements[element.parent].prose += element.prose
            self.elements[element.parent].has_title |= element.has_title

    def lineage(self, element_idx: int) -> list[int]:
        """Return the indices of an element and its ancestors, ending at the root."""
        path = [element_idx]
        while path[-1]:
            path.append(self.elements[path[-1]].parent)
        return path

    def apply_markup_hints(self) -> None:
        """Flag elements as article content or boilerplate based on the markup.

        Boilerplate is anything marked up as such or located outside the declared article.
        """
        elements = self.elements
        # Article wrappers are not boilerplate, even if they are forms or named `with-sidebar`.
        wrappers = {
            ancestor
            for idx, element in enumerate(elements)
            if element.style.main and (element.has_title or element.style.tag == "main")
            for ancestor in self.lineage(idx)
        }
        candidates = []
        for idx, element in enumerate(elements[1:], 1):
            style = element.style
            parent = elements[element.parent]
            has_most_text = (
                2 * element.prose > elements[0].prose and style.tag != "header"
            )
            exempt = (
                idx in wrappers
                or element.has_title
                and (has_most_text or parent.in_article)
            )
            element.furniture = parent.furniture or (style.furniture and not exempt)
            element.in_article = parent.in_article or style.main
            if style.main and not element.furniture:
                candidates.append(idx)

        articles = self._choose_articles(candidates)
        for idx, element in enumerate(elements):
            element.in_article = idx in articles or elements[element.parent].in_article
            element.furniture |= bool(articles) and not element.in_article

    def _choose_articles(self, candidates: list[int]) -> set[int]:
        """Select the top-ranked article candidate and its matching siblings, ignoring teasers."""
        elements = self.elements
        content_blocks = [
            block for block in self.blocks if not elements[block.element].furniture
        ]
        prose = sum(len(block.text) - block.linked for block in content_blocks)

        def rank_key(idx: int) -> tuple:
            element = elements[idx]
            return element.has_title, element.style.tag == "article", element.prose

        def sibling_key(idx: int) -> tuple:
            return elements[idx].parent, elements[idx].style, elements[idx].has_title

        eligible = [
            i
            for i in candidates
            if elements[i].has_title or 3 * elements[i].prose >= prose
        ]
        best = max(eligible, key=rank_key, default=None)
        return {
            idx for idx in candidates if best and sibling_key(idx) == sibling_key(best)
        }

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag == "hr" or (tag == "br" and self._after_break):
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
                self._after_break = True
            return
        if tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            return
        if is_block := tag in _BLOCK_TAGS:
            self._end_block()
            self._end_implied(tag)
        _, element_idx, hidden, in_link = self._open[-1]
        if is_block or "hidden" in attributes or "none" in attributes:
            style = _parse_style(tag, attributes)
            hidden |= style.hidden
            if (
                is_block
                and not hidden
                and (depth := self.elements[element_idx].depth) < MAX_DEPTH
            ):
                self.elements.append(
                    Element(style, element_idx, depth + 1, has_title=tag == "h1")
                )
                element_idx = len(self.elements) - 1
        in_link |= tag == "a" and "href" in attributes.lower()
        self._open.append((tag, element_idx, hidden or tag in _NON_TEXT_TAGS, in_link))
        self._open_count[tag] += 1

    def _end_implied(self, tag: str) -> None:
        if self._open_count["p"]:
            self._end("p")
        while (
            current := self.elements[self._open[-1][1]].style.tag
        ) in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(current)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_count[tag]:
            innermost = self._open[-1][0]
            if innermost in _BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._open_count[innermost] -= 1
            if innermost == tag:
                break

    def _add_text(self, text: str) -> None:
        _, _, hidden, in_link = self._open[-1]
        if not hidden:
            if "&" in text:
                text = unescape(_OVERSIZED_CHARREF.sub(_shorten_charref, text))
            self._pieces.append(text)
            self._linked += len(text) * in_link
            self._after_break = self._after_break and text.isspace()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element_idx = self._open[-1][1]
            element = self.elements[element_idx]
            link_chars = (
                0 if element.style.tag == "h1" else min(self._linked, len(text))
            )
            element.prose += len(text) - link_chars
            self.blocks.append(Block(element_idx, text, link_chars))
        self._pieces, self._linked, self._after_break = [], 0, False


def _shorten_charref(reference: re.Match) -> str:
    """Shorten a numeric character reference to stay within Python's int parsing digit limit."""
    return f"&#{reference[1].lstrip('0')[:9] or 0};"


@lru_cache(maxsize=4096)
def _parse_style(tag: str, attributes: str) -> Style:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = sorted(
        name for key in ("class", "id", "role") for name in values.get(key, "").split()
    )
    words = [word.lower() for name in names for word in _NAME_WORD.findall(name)]
    return Style(
        tag,
        label=".".join([tag, *words]),
        hidden="hidden" in values or bool(_INVISIBLE.search(values.get("style", ""))),
        furniture=tag in BOILERPLATE_TAGS
        or not BOILERPLATE_WORDS.isdisjoint(words)
        or ("header" in words and tag in LAYOUT_TAGS),
        main=tag in ("article", "main") or values.get("role") == "main",
    )
