"""Parse HTML pages into trees of block elements and text nodes."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np

(
    TEXT,
    PAGE,
    BOX,
    PARAGRAPH,
    HEADLINE,
    HEADING,
    LIST,
    TABLE,
    ARTICLE,
    MAIN,
    HEADER,
    FURNITURE,
) = range(12)
# HTML block elements grouped by role. All other elements are treated as inline.
BLOCK_TAGS = {
    BOX: "center details div fieldset figure hgroup section",
    PARAGRAPH: "address blockquote figcaption p pre summary",
    HEADLINE: "h1",
    HEADING: "h2 h3 h4 h5 h6 legend",
    LIST: "dd dl dt li ol ul",
    TABLE: "caption table tbody td tfoot th thead tr",
    ARTICLE: "article",
    MAIN: "main",
    HEADER: "header",
    FURNITURE: "aside dialog footer form menu nav search",
}
TAG_KINDS = {tag: kind for kind, tags in BLOCK_TAGS.items() for tag in tags.split()}
# Elements with no readable text, and void elements, which have no content.
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements implicitly closed by each start tag. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Attribute tokens that indicate main content, a header or other boilerplate.
HINT_WORDS = {
    "content": set("article body content entry main post prose story text".split()),
    "header": set("head header masthead top topbar".split()),
    "furniture": set(
        """ad ads adsense advert advertisement advertising adverts alert aside banner bottom breadcrumb breadcrumbs
        byline comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion
        feedback foot footer gdpr legal login menu modal nav navbar navigation newsletter notice pager pagination popup
        promo rail recommended related replies reply respond responses search share sharing side sidebar signup social
        sponsor sponsored subscribe toolbar widget widgets""".split()
    ),
}
HINT_BITS = {
    word: 1 << bit for bit, words in enumerate(HINT_WORDS.values()) for word in words
}
BOILERPLATE_HINT = HINT_BITS["ad"]
# Hints specific enough to match as substrings, as in "commentlist" or "mainnav".
BOILERPLATE_PATTERN = re.compile(
    "advert|banner|comment(?!ar)|cookie|footer|menu|^nav|nav$|related|sidebar|widget"
)
HINT_ATTRIBUTES = {"aria-label", "class", "id", "itemprop", "role"}
ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight significant digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _parse_attributes(attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return the hint bitmask for an element's attribute tokens and whether the element is hidden."""
    hints, is_hidden = 0, False
    for name, value in attributes:
        if name in HINT_ATTRIBUTES:
            for word in map(str.lower, ATTRIBUTE_WORD_PATTERN.findall(value or "")):
                hints |= (
                    BOILERPLATE_HINT
                    if BOILERPLATE_PATTERN.search(word)
                    else HINT_BITS.get(word, 0)
                )
        elif name == "hidden" or (
            name == "style" and HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            is_hidden = True
    return hints, is_hidden


class _PageParser(HTMLParser):
    """Append one page's nodes to the given lists in document order, tolerating unmatched and missing end tags."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        super().__init__()
        self._nodes, self._texts = nodes, texts
        self._open: list[tuple[str, int | None]] = [("", len(nodes))]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._inline_tags = 0
        self._link: tuple[str, int] | None = None
        self._add_node(PAGE)

    def read(self, html: str) -> None:
        """Parse a whole page. ``close()`` is not called because it would emit a truncated tag as text."""
        self.feed(LONG_CHAR_REF_PATTERN.sub(r"&#\1", html) + " ")
        self._end_text()
        while self._open:
            self._close_element()

    def _is_read(self) -> bool:
        return self._open[-1][1] is not None

    def _add_node(
        self,
        kind: int,
        hints: int = 0,
        text: str = "",
        link_chars: int = 0,
        n_tags: int = 1,
    ) -> int:
        n_punctuation = sum(map(text.count, ".,;!?。")) if text else 0
        end = len(self._nodes) + 1
        parent = self._open[-1][1]
        self._nodes.append(
            [end, parent, kind, hints, len(text), link_chars, n_punctuation, n_tags]
        )
        self._texts.append(text)
        return len(self._nodes) - 1

    def _end_text(self) -> None:
        if self._pieces and self._is_read():
            if text := " ".join("".join(self._pieces).split()):
                self._add_node(
                    TEXT, 0, text, min(self._link_chars, len(text)), self._inline_tags
                )
            self._pieces, self._link_chars, self._inline_tags = [], 0, 0

    def _close_element(self) -> str:
        self._end_text()
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        if node is not None:
            self._nodes[node][0] = len(self._nodes)
        if self._link and self._link[1] > len(self._open):
            self._link = None
        return tag

    def _open_element(self, tag: str, node: int | None) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The inherited method fails on an unknown keyword."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        if tag in TAG_KINDS:
            while self._open[-1][0] in ("p", *IMPLIED_END_TAGS.get(tag, "").split()):
                self._close_element()
            self._end_text()
        hints, is_hidden = _parse_attributes(attrs)
        if is_hidden or tag in IGNORED_TAGS or not self._is_read():
            self._open_element(tag, None)
        elif tag in TAG_KINDS:
            self._open_element(tag, self._add_node(TAG_KINDS[tag], hints))
        else:
            self._inline_tags += 1
            if not self._link and (tag == "a" or hints & BOILERPLATE_HINT):
                self._link = tag, len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_element() != tag:
                continue
        elif self._link and self._link[0] == tag:
            self._link = None
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if self._is_read():
            self._pieces.append(data)
            self._link_chars += len(data) if self._link else 0


class DomForest:
    """DOM nodes of multiple pages in document order. Node i's subtree spans the indices ``[i, ends[i])``.

    ``amounts`` holds each node's own counts of characters, link characters, punctuation marks and tags.
    """

    def __init__(self, pages: Iterable[str]):
        nodes, self.texts = [], []
        for html in pages:
            _PageParser(nodes, self.texts).read(html)
        self.ends, self.parents, self.kinds, hints, *self.amounts = np.array(nodes).T
        self.hinted = {
            name: hints >> bit & 1 == 1 for bit, name in enumerate(HINT_WORDS)
        }
        self.roots = np.flatnonzero(self.kinds == PAGE)
        self.pages = np.repeat(self.roots, self.ends[self.roots] - self.roots)
        self.is_furniture = (self.kinds == FURNITURE) | self.hinted["furniture"]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def in_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's children."""
        return np.bincount(self.parents, values * (self.kinds != PAGE), len(values))

    def earlier(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node in its page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.pages]

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the most probable mask of nodes to keep, given that dropping a node drops its descendants."""
        gains = log_odds.tolist()
        parents = self.parents.tolist()
        for node in reversed(range(len(gains))):
            if gains[node] > 0:
                gains[parents[node]] += gains[node]
        return self.above((np.array(gains) <= 0) & (self.kinds != PAGE)) == 0
