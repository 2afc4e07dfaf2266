"""Parse a web page into text blocks annotated with features from the surrounding markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by layout role.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark math nobr "
    "noscript picture q rb rp rt ruby s samp script select small source span strike strong style sub sup svg time tt "
    "u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/ID keywords that identify boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disclaimer foot footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_MAIN_KEYWORDS = frozenset("content main".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())
_ATTRIBUTE_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Zone(IntEnum):
    """Page region type inferred from the markup.

    ``FURNITURE`` is boilerplate. ``FRAME`` is a header or form, treated as boilerplate unless it contains content.
    """

    FURNITURE = 0
    FRAME = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    """Text between block-level tags. ``parent`` identifies the element containing the block and its siblings."""

    text: str
    link_share: float
    heading: bool
    zone: Zone
    parent: int


class _Element(NamedTuple):
    tag: str
    number: int
    parent: int
    zone: Zone
    outer_zone: Zone
    hidden: bool = False
    heading: bool = False
    link: bool = False


def extract_blocks(html: str) -> list[Block]:
    """Return visible text blocks in document order, with character references decoded and whitespace collapsed.

    Unclosed tags are tolerated. An element with both content and boilerplate keywords, such as
    ``content-sidebar-wrap``, is treated as boilerplate if the page marks its content elsewhere. Otherwise it is
    classified as ``Zone.FRAME`` and may contain the article.
    """
    blocks = _parse_blocks(html, Zone.FURNITURE)
    if (
        all(block.zone <= Zone.UNMARKED for block in blocks)
        and "article" in html.lower()
    ):
        return _parse_blocks(html, Zone.FRAME)
    return blocks


def _parse_blocks(html: str, mixed_zone: Zone) -> list[Block]:
    parser = _BlockParser(mixed_zone)
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self, mixed_zone: Zone):
        super().__init__()
        self.blocks: list[Block] = []
        self._mixed_zone = mixed_zone
        self._open = [_Element("", 0, 0, Zone.UNMARKED, Zone.UNMARKED)]
        self._open_tags = Counter()
        self._elements = 0
        self._parts: list[str] = []
        self._holder: _Element | None = None
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_inline = tag in _INLINE_TAGS or self._open_tags["math"] > 0
        if not is_inline and not self._in_hidden_inline():
            self.end_block()
            if self._open_tags["p"]:
                self._close("p")
            if tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._close(self._open[-1].tag)
        if tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs}, is_inline)

    def handle_endtag(self, tag: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and not self._open_tags["math"]
            and not self._in_hidden_inline()
        ):
            self.end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.hidden:
            return
        self._parts.append(data)
        if not data.isspace():
            self._holder = self._holder or element
            self._link_chars += len(data.strip()) if element.link else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        container = self._holder
        if container and (text := " ".join("".join(self._parts).split())):
            link_density = min(1.0, self._link_chars / len(text))
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    container.heading,
                    container.zone,
                    container.parent,
                )
            )
        self._parts, self._holder, self._link_chars = [], None, 0

    def _in_hidden_inline(self) -> bool:
        """Return whether the parser is in a hidden inline element (e.g. an icon or control).

        Tags nested in such an element must not split the surrounding text block.
        """
        return self._open[-1].hidden and any(
            self._open_tags[tag] for tag in ("svg", "select", "button", "noscript")
        )

    def _push(self, tag: str, attrs: dict[str, str], is_inline: bool) -> None:
        parent = self._open[-1]
        hidden_by_attrs = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        is_hidden = parent.hidden or tag in _NON_TEXT_TAGS or hidden_by_attrs
        in_link = parent.link or (tag == "a" and "href" in attrs)
        if is_inline:
            element = parent._replace(tag=tag, hidden=is_hidden, link=in_link)
        else:
            self._elements += 1
            outer_zone = parent.outer_zone if parent.zone == Zone.FRAME else parent.zone
            in_heading = parent.heading or tag in _HEADING_TAGS
            zone = _classify_zone(tag, attrs, parent, self._mixed_zone)
            element = _Element(
                tag,
                self._elements,
                parent.number,
                zone,
                outer_zone,
                is_hidden,
                in_heading,
                in_link,
            )
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while True:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def _classify_zone(
    tag: str, attrs: dict[str, str], parent: _Element, mixed_zone: Zone
) -> Zone:
    role = attrs.get("role", "").lower()
    if "main" in (tag, role):
        return max(Zone.MAIN, parent.zone)
    if (
        parent.zone == Zone.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
    ):
        return Zone.FURNITURE
    tokens = (
        _tokenize_attributes(attrs)
        if attrs and tag not in ("html", "body")
        else frozenset()
    )
    if tokens & _BOILERPLATE_KEYWORDS:
        return mixed_zone if tokens & _MAIN_KEYWORDS else Zone.FURNITURE
    if tag in ("header", "form") or "header" in tokens:
        return Zone.FRAME
    is_headline = (
        tag == "h1" and parent.zone == Zone.FRAME and parent.outer_zone == Zone.ARTICLE
    )
    if (
        "article" in (tag, role)
        or attrs.get("itemprop") == "articleBody"
        or is_headline
    ):
        return Zone.ARTICLE
    if parent.zone != Zone.FRAME and tokens & _ARTICLE_KEYWORDS:
        return Zone.ARTICLE
    return (
        max(Zone.MAIN, parent.zone)
        if parent.zone != Zone.FRAME and tokens & _MAIN_KEYWORDS
        else parent.zone
    )


def _tokenize_attributes(attrs: dict[str, str]) -> frozenset[str]:
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    token_sets = (
        {token.lower() for token in _ATTRIBUTE_TOKEN.findall(name)} for name in names
    )
    return frozenset().union(
        *(tokens for tokens in token_sets if not tokens & _MODIFIER_KEYWORDS)
    )
