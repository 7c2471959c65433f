"""Split an HTML page into text blocks, each with its DOM path and a zone inferred from the markup."""

import re
from collections import defaultdict
from enum import IntEnum
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Block-level elements, which end a text block, and void elements, which have no content.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Container elements that divide a page into areas, and the number of enclosing areas tracked per block.
AREA_TAGS = frozenset("body div section td".split())
AREA_DEPTH = 6
# Elements other than <p> with optional end tags, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th tr",
    "th": "td th tr",
    "tr": "tr",
}

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav object select svg".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
# Class names with these prefixes (e.g. "has-sidebar") are modifiers and do not identify the element's role.
QUALIFIERS = frozenset("category has no tag with".split())

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<(?:[!?]|/(?![a-z]))[^>]*+>?"
    r"|<(script|style|title|textarea|noscript|iframe|template)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*+>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# No valid code point has eight digits, and Python refuses to parse integers with thousands of digits.
_OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Zone(IntEnum):
    """Markup-based text classification, ordered from least to most likely to be article content."""

    FURNITURE = 0
    FORM = 1
    ARTICLE_HEADER = 2
    UNMARKED = 3
    MAIN = 4
    ARTICLE = 5


class Block(NamedTuple):
    """A text block. `path` is its DOM path hash; `areas` holds the path hashes of its enclosing areas, innermost first.

    `area_chars` is the running count of characters directly in the innermost area, up to and including this block.
    """

    text: str
    path: int
    zone: int
    areas: tuple[int, ...]
    area_chars: int


class _Element(NamedTuple):
    tag: str
    path: int
    zone: Zone
    areas: tuple[int, ...]
    area_depth: int
    block_depth: int


def extract_text_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks in document order, with HTML entities decoded and whitespace collapsed.

    Scripts, styles and comments are skipped. Unclosed and unmatched tags are handled roughly as in a browser.
    """
    parser, pos = _ParserState(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > pos:
            parser.add_text(html[pos : match.start()])
        pos = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.blocks


class _ParserState:
    """Tracks the stack of open elements and the text buffered since the last block boundary."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, Zone.UNMARKED, (0,), 0, 0)]
        self._area_chars = {0: 0}
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._linked = 0

    @property
    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def add_text(self, text: str) -> None:
        """Append text to the current block, skipping inline boilerplate such as buttons."""
        if self._open[-1].zone >= self._block.zone:
            self._texts.append(unescape(_OVERLONG_NUMBER.sub(r"&#\1", text)))
            if self._depths["a"]:
                self._linked += len(self._texts[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._texts.append(" ")
        elif tag in BLOCK_TAGS:
            self.end_block()
            while (
                self._block.tag == "p"
                or tag in IMPLICITLY_CLOSED_BY.get(self._block.tag, "").split()
            ):
                self._close_from(self._block.block_depth)
        if tag in VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        parent, depth = self._open[-1], len(self._open)
        block_depth = depth if tag in BLOCK_TAGS else parent.block_depth
        path_segment, zone = _describe(tag, attributes, parent.zone)
        path = crc32(path_segment, parent.path)
        areas = parent.areas
        area_depth = parent.area_depth
        if tag in AREA_TAGS:
            areas, area_depth, self._area_chars[depth] = (
                (path, *areas[: AREA_DEPTH - 1]),
                depth,
                0,
            )
        self._open.append(_Element(tag, path, zone, areas, area_depth, block_depth))
        self._depths[tag].append(depth)

    def close(self, tag: str) -> None:
        depths = self._depths[tag]
        if tag in BLOCK_TAGS:
            self.end_block()
        if depths and (tag in BLOCK_TAGS or depths[-1] > self._open[-1].block_depth):
            self._close_from(depths[-1])

    def end_block(self) -> None:
        """Flush the buffered text as a block.

        Outside an article, a block with high link density is treated as a menu. Only unmarked body text needs areas.
        """
        if text := " ".join("".join(self._texts).split()):
            block = self._block
            is_menu = block.zone < Zone.ARTICLE and 3 * self._linked > 2 * len(text)
            zone = Zone.FURNITURE if is_menu else block.zone
            areas = block.areas if zone == Zone.UNMARKED and block.tag != "h1" else ()
            self._area_chars[block.area_depth] += len(text) if areas else 0
            self.blocks.append(
                Block(text, block.path, zone, areas, self._area_chars[block.area_depth])
            )
        self._texts, self._linked = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _describe(tag: str, attributes: str, parent_zone: Zone) -> tuple[bytes, Zone]:
    """Return an element's DOM path segment (its tag plus the words in its class, id and role) and its zone."""
    attr_map = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = (
        " ".join(attr_map.get(name, "") for name in ("class", "id", "role")).split()
        if attr_map
        else ()
    )
    split_names = (re.split(r"[^a-z]+", name) for name in names)
    words = [
        word for parts in split_names if parts[0] not in QUALIFIERS for word in parts
    ]
    return ".".join([tag, *words]).encode(errors="replace"), _classify_zone(
        tag, attr_map, words, parent_zone
    )


def _classify_zone(
    tag: str, attributes: dict[str, str], words: list[str], parent_zone: Zone
) -> Zone:
    """Return an element's zone. In an article header, only headings are content. A form may wrap a whole article."""
    if tag in ("html", "body"):
        return parent_zone
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, Zone.MAIN)
    is_hidden = "hidden" in attributes or _INVISIBLE.search(attributes.get("style", ""))
    if (
        parent_zone == Zone.FURNITURE
        or is_hidden
        or tag in BOILERPLATE_TAGS
        or BOILERPLATE_WORDS.intersection(words)
    ):
        return Zone.FURNITURE
    if tag == "form":
        return Zone.FORM
    if tag in HEADING_TAGS:
        return Zone.ARTICLE if parent_zone == Zone.ARTICLE_HEADER else parent_zone
    if tag == "header" or "header" in words:
        return {Zone.UNMARKED: Zone.FURNITURE, Zone.ARTICLE: Zone.ARTICLE_HEADER}.get(
            parent_zone, parent_zone
        )
    return (
        Zone.ARTICLE
        if tag == "article" or attributes.get("itemprop") == "articlebody"
        else parent_zone
    )
