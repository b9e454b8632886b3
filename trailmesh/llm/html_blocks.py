"""Parse a web page into text blocks and their tag paths. Malformed markup is tolerated."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# HTML elements grouped by role.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption hgroup".split()
)
CONTAINER_TAGS = frozenset(
    "article main section div center details summary address fieldset header form".split()
)
BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
CONTROL_TAGS = frozenset(
    "button select label svg canvas template object video audio".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pager pagination toolbar topbar
    masthead footer foot contentinfo copyright legal sidebar side aside complementary widget related recommended
    cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login search
    share sharing social comment comments reply replies discussion""".split()
)
# Class names with these prefixes, such as "has-sidebar", describe the layout rather than the element itself.
MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*>?)""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class TagPath:
    """A sequence of block tags and their classes from the root. Structurally equivalent elements share a path."""

    parent: TagPath | None
    tag: str
    classes: str = ""
    depth: int = 0
    in_article: bool = False
    in_main: bool = False
    furniture: bool = False
    elements: int = 0
    children: dict[tuple, TagPath] = field(default_factory=dict)


class Block(NamedTuple):
    path: TagPath
    text: str
    link_chars: int


def parse_blocks(page: str) -> tuple[list[Block], list[TagPath]]:
    """Return the non-empty blocks in document order, and all tag paths with parents before their children."""
    parser, position = _BlockParser(), 0
    while match := MARKUP_PATTERN.search(page, position):
        if match.start() > position:
            parser.text(page[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag not in RAW_TEXT_TAGS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
    parser.text(page[position:])
    parser.end_block()
    return parser.blocks, parser.paths


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's classes without numeric suffixes, and flags for whether it is boilerplate or hidden."""
    if not attributes:
        return "", False, False
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    words = (
        word
        for name in names
        if not name.startswith(MODIFIER_PREFIXES)
        for word in NAME_TOKEN_PATTERN.findall(name)
    )
    has_boilerplate_name = any(
        word.lower().rstrip("0123456789") in BOILERPLATE_KEYWORDS for word in words
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return (
        re.sub(r"[-_]\d+", "", values.get("class", "")),
        has_boilerplate_name,
        bool(is_hidden),
    )


class _BlockParser:
    """Tracks open block elements. Inline elements matter only if they are links or hide their text."""

    def __init__(self) -> None:
        self.paths = [TagPath(None, "body")]
        self.path = self.paths[0]
        self.blocks: list[Block] = []
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False
        # The inline element whose text is being skipped: (tag, nesting depth, enclosing block's path).
        self.hiding: tuple[str, int, TagPath] | None = None

    def text(self, raw: str) -> None:
        if not self.hiding:
            text = (
                html.unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self.pieces.append(text)
            self.link_chars += len(" ".join(text.split())) if self.in_link else 0

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(Block(self.path, text, self.link_chars))
            self.pieces, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                self.path.tag == "p"
                or self.path.tag in HEADING_TAGS
                or self.path.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            self._enter(tag, attributes)
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in VOID_TAGS or tag in ("html", "body") or attributes.endswith("/"):
            return
        elif self.hiding:
            self._nest(tag, 1)
        elif tag in CONTROL_TAGS or _parse_attributes(attributes)[2]:
            self.hiding = (tag, 1, self.path)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.open_tags[tag]:
                while self._leave() != tag:
                    pass
        elif tag == "a":
            self.in_link = False
        elif self.hiding:
            self._nest(tag, -1)

    def _nest(self, tag: str, delta: int) -> None:
        hidden_tag, depth, path = self.hiding
        if tag == hidden_tag:
            self.hiding = (hidden_tag, depth + delta, path) if depth + delta else None

    def _enter(self, tag: str, attributes: str) -> None:
        parent = self.path
        classes, has_boilerplate_name, is_hidden = _parse_attributes(attributes)
        in_article = parent.in_article or tag == "article"
        in_main = parent.in_main or tag == "main"
        is_boilerplate = (
            is_hidden
            or (has_boilerplate_name and tag not in HEADING_TAGS)
            or tag in BOILERPLATE_TAGS
            or tag == "form"
        )
        # Following the HTML standard, treat a nested article as a comment on the outer one.
        is_boilerplate = is_boilerplate or (parent.in_article and tag == "article")
        if not (in_article or in_main):
            is_boilerplate = (
                is_boilerplate
                or tag == "header"
                or classes in ("header", "site-header")
            )
        # Outer layout containers without classes can only be distinguished by position.
        key_by_position = tag == "article" or (
            tag in ("div", "td") and parent.depth <= 3 and not (classes or in_article)
        )
        key = (
            tag,
            classes,
            is_boilerplate,
            len(parent.children) if key_by_position else None,
        )
        if key not in parent.children:
            parent.children[key] = TagPath(
                parent,
                tag,
                classes,
                parent.depth + 1,
                in_article,
                in_main,
                is_boilerplate,
            )
            self.paths.append(parent.children[key])
        self.path = parent.children[key]
        self.path.elements += 1
        self.open_tags[tag] += 1

    def _leave(self) -> str:
        closed_path, self.path = self.path, self.path.parent
        self.open_tags[closed_path.tag] -= 1
        self.in_link = False
        if self.hiding and self.hiding[2] is closed_path:
            self.hiding = None
        return closed_path.tag
