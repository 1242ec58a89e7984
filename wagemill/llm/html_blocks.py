"""Parse HTML into visible text blocks, each linked to its enclosing element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

# HTML tags grouped by their role in text layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary th".split()
)
CONTAINER_TAGS = frozenset("article center div main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
GROUPING_TAGS = frozenset(
    "blockquote details dl fieldset figure hgroup ol table tr ul".split()
)
CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | GROUPING_TAGS

# Keywords in a class, id or role that identify boilerplate and article content, respectively.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion disqus foot footer gdpr masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination paywall popup promo recommended related replies reply
    respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
ARTICLE_KEYWORDS = frozenset(
    "article articlebody body content entry main post story text".split()
)

# A class containing one of these keywords describes the layout or topic, not the element itself.
_MODIFIER_KEYWORDS = frozenset("category has layout no tag with without".split())

# Each entry is (start tags, tags they implicitly close, scope boundary tags). An open element is
# not closed if a boundary tag has been opened inside it.
_IMPLIED_END_TAGS = {
    start_tag: (frozenset(closed_tags.split()), frozenset(boundary_tags.split()))
    for start_tags, closed_tags, boundary_tags in [
        ("li", "li", "menu ol ul"),
        ("dd dt", "dd dt", "dl"),
        ("td th", "td th", "table"),
        ("tr", "tr", "table"),
        ("a", "a", "td"),
    ]
    for start_tag in start_tags.split()
}

# Deeper elements are treated as siblings, which bounds the cost of scanning the open-element stack.
_MAX_DEPTH = 200

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    rf"""(?P<text>[^<]++|<(?![a-z!?/]))
    |<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    |<[^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_ID_RE = re.compile(r"[-_]\d{3,}")
# Truncate long numeric character references: eight digits already exceed any code point, and
# Python raises an error when parsing an integer with thousands of digits.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``path`` hashes the tags and classes from the root, ignoring numeric ids.

    A ``div`` or ``td`` without a class is identified by its position among such siblings instead.
    ``is_furniture`` marks boilerplate, such as navigation, ads and comments.
    """

    tag: str
    parent: Element | None
    path: int
    has_class: bool = False
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False
    in_link: bool = False
    is_hidden: bool = False


class TextBlock(NamedTuple):
    """Whitespace-normalised text, its enclosing block element, and its link density."""

    text: str
    element: Element
    link_share: float


def parse_blocks(html: str) -> list[TextBlock]:
    """Return the visible text blocks in document order. Malformed markup is tolerated."""
    parser = _BlockParser()
    for text, _, slash, tag, attributes in _TOKEN_RE.findall(html):
        if text:
            parser.add(text)
        elif tag and slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self._open = [Element("body", None, 0)]
        self._pieces: list[str] = []
        self._linked = 0
        self._plain_children: Counter[Element] = Counter()

    def add(self, text: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)))
            self._linked += self._open[-1].in_link and len(self._pieces[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag == "hr":
            self.end_block()
            self._close_nearest({"p", *HEADING_TAGS}, BLOCK_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.add(" ")
        is_self_closing = (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and attributes.endswith(('"/', "'/", " /"))
        )
        if not (
            is_self_closing or attributes == "/" or tag in ("html", "head", "body")
        ):
            del self._open[_MAX_DEPTH:]
            self._open.append(self._child(tag, attributes))

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close_nearest({tag}, ())

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                TextBlock(text, self._holder(), self._linked / len(text))
            )
        self._pieces, self._linked = [], 0

    def _holder(self) -> Element:
        innermost = self._open[-1]
        return (
            innermost if innermost.tag in BLOCK_TAGS else innermost.parent or innermost
        )

    def _child(self, tag: str, attributes: str) -> Element:
        parent = self._open[-1]
        block_parent = self._holder()
        classes, keywords, is_hidden = _parse_attributes(attributes)
        is_hidden = is_hidden or parent.is_hidden or tag in CONTROL_TAGS
        in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
        is_boilerplate = not keywords.isdisjoint(BOILERPLATE_KEYWORDS) and tag != "main"
        if tag not in BLOCK_TAGS:
            return Element(
                tag,
                block_parent,
                0,
                in_link=in_link,
                is_hidden=is_hidden or is_boilerplate,
            )
        # A header inside an article contains the title, so it does not count as boilerplate.
        is_header = (
            tag == "header"
            or "header" in keywords
            and keywords.isdisjoint(ARTICLE_KEYWORDS)
        )
        is_boilerplate |= (
            not block_parent.in_article if is_header else tag in BOILERPLATE_TAGS
        )
        is_article = tag in ("article", "main") or not keywords.isdisjoint(
            ARTICLE_KEYWORDS
        )
        in_article = block_parent.in_article or tag == "article"
        path_segment = f"{tag}.{classes}"
        if tag in ("div", "td") and not classes:
            self._plain_children[block_parent] += 1
            path_segment = f"{tag}:{self._plain_children[block_parent]}"
        path = xxhash.xxh64_intdigest(path_segment.encode(), block_parent.path) >> 1
        flags = (
            bool(classes),
            is_boilerplate,
            is_article,
            in_article,
            in_link,
            is_hidden,
        )
        return Element(tag, block_parent, path, *flags)

    def _close_nearest(
        self, tags: set[str], boundary_tags: frozenset[str] | tuple
    ) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                if any(element.tag in BLOCK_TAGS for element in self._open[depth:]):
                    self.end_block()
                del self._open[depth:]
                return
            if self._open[depth].tag in boundary_tags:
                return


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's normalised classes and id, its keywords, and whether it is hidden."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    roles = f"{attrs.get('role', '')} {attrs.get('itemprop', '')}".lower().split()
    classes, keywords = set(), set(roles)
    for name in names:
        parts = [part.lower() for part in _NAME_WORD_RE.findall(name)]
        if _MODIFIER_KEYWORDS.isdisjoint(parts):
            keywords.update(parts)
            classes.add(_NUMERIC_ID_RE.sub("", name).lower())
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    )
    return " ".join(sorted(classes)), frozenset(keywords), is_hidden
