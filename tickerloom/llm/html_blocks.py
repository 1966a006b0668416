"""Parse a page into text blocks annotated from its markup, in one linear scan that tolerates malformed HTML."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Standard HTML elements, grouped by how they affect text extraction.
NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr audio b bdi bdo big button canvas cite code data del dfn em font i img input ins kbd label mark math mi mn"
    " mo mrow msub msup nobr picture q rp rt ruby s samp select small source span strike strong sub sup svg time track"
    " tt u var video wbr".split()
)
AUTO_CLOSING_TAGS = set("dd dt li option p td th tr".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# Elements, roles and class or id words that mark the boilerplate around an article.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav select svg video".split()
)
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog foot footer menu modal nav navbar navigation newsletter notice popup"
    " promo related replies reply share side sidebar social sponsor sponsored subscribe widget".split()
)
# Boilerplate words that also end names of ordinary content, like market-share, and words that only describe layout.
AMBIGUOUS_WORDS = {"foot", "related", "share", "side", "social"}
LAYOUT_WORDS = set(
    "area article articles bar block body bottom box button buttons container content inline inner item label left"
    " links list main outer panel post posts right section signup site slot stories text thread top unit wrap"
    " wrapper".split()
)
HEADER_WORDS = {"header", "masthead", "topbar"}
# Names with one of these prefixes, like has-sidebar or tag-social, don't describe the element itself.
QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}

MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
       | <(?P<unshown>{"|".join(NON_RENDERED_TAGS)})(?=[\s/>]).*?(?:</(?P=unshown)\s*>|\Z)
       | <(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
       | <[!?][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

ARTICLE = "article"
MAIN = "main"
HEADING = "heading"
HEADER = "header"
FURNITURE = "furniture"
OTHER = "other"
# An element with an ambiguous name like share-price or side-effects. An inline one is kept as part of its sentence, but
# is boilerplate on its own. Any other is boilerplate unless it is inside the article with mostly unique, unlinked text.
POSSIBLE_BOILERPLATE = "doubtful"


@dataclass
class Block:
    """A paragraph, heading, cell or line, with its text, its link text length and the tags that precede it."""

    text: str
    linked: int
    tags: list[str]


@dataclass
class Region:
    """An element spanning the blocks from ``start`` (inclusive) to ``end`` (exclusive)."""

    name: str
    kind: str
    start: int
    end: int = 0


def _tokenize_element_names(tag_name: str, attrs: dict[str, str]) -> list[list[str]]:
    """Tokenize each class, id and role that describes an element. Heading ids only repeat the text, so are skipped."""
    keys = ("class", "role") if tag_name in HEADING_TAGS else ("class", "id", "role")
    names = (
        " ".join(NAME_WORD_PATTERN.findall(name)).lower().split()
        for key in keys
        for name in attrs.get(key, "").split()
    )
    return [words for words in names if words and words[0] not in QUALIFIERS]


def _is_boilerplate_name(words: list[str]) -> bool:
    """Check whether a name, ignoring layout words, has only boilerplate words or ends in an unambiguous one."""
    keywords = [word for word in words if word not in LAYOUT_WORDS]
    return bool(keywords) and (
        BOILERPLATE_WORDS.issuperset(keywords)
        or keywords[-1] in BOILERPLATE_WORDS - AMBIGUOUS_WORDS
    )


def _classify_element(name: str, attributes: str, in_code: bool) -> str:
    names = [[name]] if name == HEADER else []
    if attributes and name not in ("html", "body"):
        attrs = {
            key.lower(): value for key, value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        if "hidden" in attrs or HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
            return FURNITURE
        if attrs.get("role", "").strip("\"'").lower() == MAIN:
            return MAIN
        # In code blocks, classes such as "comment" are only for syntax highlighting.
        names += [] if in_code else _tokenize_element_names(name, attrs)
    words = set().union(*names)
    if name in BOILERPLATE_TAGS:
        return FURNITURE
    if words & BOILERPLATE_WORDS:
        is_boilerplate = (
            BOILERPLATE_WORDS.issuperset
            if name in INLINE_TAGS
            else _is_boilerplate_name
        )
        return FURNITURE if any(map(is_boilerplate, names)) else POSSIBLE_BOILERPLATE
    if name in (ARTICLE, MAIN):
        return name
    return HEADING if name == "h1" else HEADER if words & HEADER_WORDS else OTHER


@dataclass
class Page:
    """A page's blocks in document order, and the elements that contain at least one block."""

    blocks: list[Block] = field(default_factory=list)
    regions: list[Region] = field(default_factory=list)


class _PageParser:
    def __init__(self) -> None:
        self.page = Page()
        self._open: list[Region] = []
        self._depths: Counter[str] = Counter()
        self._mutes = 0
        self._doubts = 0
        self._has_own_text = False
        self._pieces: list[str] = []
        self._linked = 0
        self._tags: list[str] = []

    def text(self, source: str) -> None:
        if source and not self._mutes:
            self._pieces.append(unescape(source))
            self._has_own_text |= not self._doubts and not self._pieces[-1].isspace()
            if self._depths["a"]:
                self._linked += len(self._pieces[-1].strip())

    def tag(self, name: str, attributes: str, is_closing: bool) -> None:
        if name not in INLINE_TAGS:
            self._end_block()
        self._tags.append(f"</{name}>" if is_closing else f"<{name}>")
        if (is_closing or self._ends_sibling(name)) and self._depths[name]:
            while self._close() != name:
                pass
        if (
            not is_closing
            and name not in VOID_TAGS
            and not (name == "svg" and attributes.endswith("/"))
        ):
            in_code = name in INLINE_TAGS and bool(
                self._depths["pre"] or self._depths["code"]
            )
            self._open.append(
                Region(
                    name,
                    _classify_element(name, attributes, in_code),
                    len(self.page.blocks),
                )
            )
            self._count(self._open[-1], 1)

    def finish(self) -> Page:
        self._end_block()
        while self._open:
            self._close()
        return self.page

    def _ends_sibling(self, name: str) -> bool:
        return name in ("a", "p") or (
            name in AUTO_CLOSING_TAGS
            and bool(self._open)
            and self._open[-1].name == name
        )

    def _count(self, region: Region, delta: int) -> None:
        self._depths[region.name] += delta
        self._mutes += delta * (region.kind == FURNITURE and region.name in INLINE_TAGS)
        self._doubts += delta * (
            region.kind == POSSIBLE_BOILERPLATE and region.name in INLINE_TAGS
        )

    def _close(self) -> str:
        region = self._open.pop()
        self._count(region, -1)
        region.end = len(self.page.blocks)
        if region.end > region.start and region.name not in INLINE_TAGS:
            self.page.regions.append(region)
        return region.name

    def _end_block(self) -> None:
        if self._pieces:
            if self._has_own_text and (text := " ".join("".join(self._pieces).split())):
                self.page.blocks.append(
                    Block(text, min(self._linked, len(text)), self._tags)
                )
                self._tags = []
            self._pieces, self._linked, self._has_own_text = [], 0, False


def parse_page(html: str) -> Page:
    """Parse HTML into its visible text blocks, decoding character references and collapsing whitespace."""
    parser, position = _PageParser(), 0
    # Python's int conversion rejects thousands of digits, and no valid code point has more than seven.
    html = re.sub(r"&#0*+\d{8,};?", "�", re.sub(r"&#0+(?=\d)", "&#", html))
    for match in MARKUP_PATTERN.finditer(html):
        parser.text(html[position : match.start()])
        position = match.end()
        if match["name"]:
            parser.tag(
                match["name"].lower(), match["attributes"], bool(match["closes"])
            )
    parser.text(html[position:])
    return parser.finish()
