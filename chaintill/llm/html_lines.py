"""Extract lines of text from HTML with the standard library's event-driven parser.

A line is the text between two block-level tags, so minified and pretty-printed pages produce the
same lines. No DOM tree is built: only open elements and those the lines reference are retained.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BLOCK_TAGS = HEADING_TAGS.union(
    _CONTAINER_TAGS,
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer"
    " header hr html legend li menu nav ol p pre summary table th tr ul".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# The open elements that each start tag implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Boilerplate markers: tags, ARIA roles, and keywords in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related replies reply share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes and ids that describe topic or state rather than role, e.g. `tag-social`, `has-comments`.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S*"
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_FEED_CHUNK_SIZE = 1 << 16


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, its flags, and its line range from `first_line` to `end_line` (exclusive)."""

    tag: str
    names: str = ""
    parent: "Element | None" = None
    depth: int = 0
    first_line: int = 0
    end_line: int = 0
    furniture: bool = False
    unseen: bool = False
    in_link: bool = False
    # The nearest enclosing block, container and article, which may be the element itself.
    block: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None


@dataclass(slots=True)
class Line:
    """A block's text, the length of its link text, and the tag count since the previous line."""

    text: str
    linked: int
    tags: int
    block: Element


class PageParser(HTMLParser):
    """Parses a whole page into text `lines` and boilerplate elements (`furniture`)."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[Line] = []
        self.furniture: list[Element] = []
        root = Element("body")
        root.block = root.container = root
        self._open = [root]
        self._open_by_tag = defaultdict(list)
        self._parts, self._linked, self._tags = [], 0, 0
        # HTMLParser raises on `<![` and overlong character references, which browsers treat as a
        # comment and an invalid character respectively.
        html = _OVERLONG_CHAR_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<! [")
        )
        for start in range(0, len(html), _FEED_CHUNK_SIZE):
            self.feed(html[start : start + _FEED_CHUNK_SIZE])
        self.close()
        self._close(root)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
            while (
                block := self._open[-1].block
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID_TAGS:
            self._begin(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if candidates := self._open_by_tag.get(tag):
            inside_block = candidates[-1].depth > self._open[-1].block.depth
            if (
                inside_block
                or tag in _BLOCK_TAGS
                or candidates[-1].unseen
                or tag == "a"
            ):
                self._close(candidates[-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._open[-1].in_link:
                self._linked += len(" ".join(data.split()))

    def _begin(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        class_names = attributes.get("class", "")
        element = Element(tag, class_names, parent, len(self._open), len(self.lines))
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        element.article = element if tag == "article" else parent.article
        # In code blocks, classes such as `comment` are only used for syntax highlighting.
        element.furniture = not self._inside("pre", "code") and _is_boilerplate(
            tag, attributes, in_article=self._inside("article", "main")
        )
        element.unseen = (
            parent.unseen
            or tag in _IGNORED_TAGS
            or (element.furniture and tag in ("span", "a", "ins"))
            or (bool(attributes) and _is_hidden(attributes))
        )
        if element.furniture:
            self.furniture.append(element)
        self._open.append(element)
        self._open_by_tag[tag].append(element)

    def _inside(self, *tags: str) -> bool:
        return any(map(self._open_by_tag.get, tags))

    def _close(self, element: Element) -> None:
        """Close an element and all of its open descendants."""
        if element.depth <= self._open[-1].block.depth:
            self._end_line()
        while len(self._open) > element.depth:
            closed = self._open.pop()
            closed.end_line = len(self.lines)
            if closed.depth:
                self._open_by_tag[closed.tag].pop()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._linked, self._tags, self._open[-1].block)
            )
            self._tags = 0
        self._parts, self._linked = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_style = _HIDDEN_STYLE.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_style)
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes:
        # A heading's id is often generated from its text, so it doesn't indicate its role.
        attr_keys = ("class",) if tag in HEADING_TAGS else ("class", "id")
        names = _DESCRIPTIVE_NAME.sub(
            "", " ".join(attributes.get(key, "") for key in attr_keys)
        )
        markers |= {
            word.lower() for word in _NAME_PARTS.findall(names)
        } & _BOILERPLATE_KEYWORDS
        markers |= {attributes.get("role")} & _BOILERPLATE_ROLES
    # A header inside an article contains its title, so it doesn't count as boilerplate.
    return bool(markers - {"header"} if in_article else markers)
