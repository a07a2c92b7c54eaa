"""Lenient parser that turns malformed HTML into a well-formed tree of block elements and text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TEXT = "#text"

_MAX_DEPTH = 100

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LAYOUT_TAGS = frozenset("div section table tbody tr td center".split())
_BLOCK_TAGS = (
    HEADINGS
    | _LAYOUT_TAGS
    | frozenset(
        "address article aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form header "
        "hgroup legend li main menu nav ol p pre summary tfoot th thead ul".split()
    )
)
_BREAK_TAGS = frozenset("br hr html head body".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
} | {cell: {"td", "th", "tr"} for cell in ("td", "th")}

# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_TAGS = frozenset("article main".split())
# Class names such as "has-sidebar" and "tag-social" describe the page or its topic, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """The text between two block tags. ``linked`` is the number of characters inside links."""

    text: str
    linked: int
    name: str = TEXT


@dataclass(slots=True)
class Element:
    """An element in the parsed HTML tree.

    ``name`` is the key used to align pages: the tag plus the words in its class, id and role. Layout tags are generic,
    so their names also include the tag of their first child. ``mark`` is 'furniture' (boilerplate) or 'content' when
    the markup indicates it. ``chars`` is the subtree's total text length, and ``has_title`` is true if the subtree
    contains an ``h1``.
    """

    tag: str
    name: str
    mark: str = ""
    chars: int = 0
    has_title: bool = False
    children: list[Element | Block] = field(default_factory=list)


def parse(html: str | None) -> Element:
    """Parse HTML into a tree, dropping scripts, styles, the title and comments, and flattening inline markup to text.

    Missing end tags are inferred and unmatched ones are ignored. Elements nested more than 100 levels deep are merged
    into their ancestor.
    """
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html or "")
    builder.add_text(parts[0].lstrip("\ufeff"))
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


@dataclass(slots=True)
class _OpenElement:
    """An unclosed element on the parser stack, with the text buffered since its last block."""

    tag: str
    element: Element
    texts: list[str]
    linked: int = 0


class _TreeBuilder:
    def __init__(self) -> None:
        self._stack = [_OpenElement("", Element("body", "body"), [])]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._in_link = False

    def add_text(self, text: str) -> None:
        top = self._stack[-1]
        top.texts.append(
            unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
            if "&" in text
            else text
        )
        if self._in_link:
            top.linked += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        top = self._stack[-1]
        if tag in _BLOCK_TAGS:
            while (
                top.tag == "p"
                or tag in _IMPLICITLY_CLOSED_BY.get(top.tag, ())
                or top.tag in HEADINGS
                and tag not in _LAYOUT_TAGS
            ):
                self._pop()
                top = self._stack[-1]
            self._end_block()
            self._push(tag, *_classify_element(tag, attributes))
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith("/")
            and not self._open_tags["pre"]
        ):
            name, mark = _classify_element(tag, attributes)
            if mark == "furniture" or self._open_tags[tag]:
                self._push(tag, name, mark)

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p" or tag in _BREAK_TAGS:
            self._end_block()
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False

    def finish(self) -> Element:
        while len(self._stack) > 1:
            self._pop()
        self._end_block()
        root = self._stack[0].element
        _unmark_content_containers(root, root.chars, in_article=False)
        return root

    def _push(self, tag: str, name: str, mark: str) -> None:
        element = parent = self._stack[-1].element
        if len(self._stack) <= _MAX_DEPTH or mark == "furniture" != parent.mark:
            parent.children.append(element := Element(tag, name, mark))
        self._stack.append(_OpenElement(tag, element, []))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        self._end_block()
        closed = self._stack.pop()
        self._open_tags[closed.tag] -= 1
        element = closed.element
        parent = self._stack[-1].element
        if element is not parent:
            element.has_title |= element.tag == "h1"
            parent.has_title |= element.has_title
            parent.chars += element.chars
            if element.tag in _LAYOUT_TAGS and element.children:
                element.name += f":{getattr(element.children[0], 'tag', 'text')}"
        return closed.tag

    def _end_block(self) -> None:
        top = self._stack[-1]
        if top.texts:
            if text := " ".join("".join(top.texts).split()):
                top.element.children.append(Block(text, min(top.linked, len(text))))
                top.element.chars += len(text)
            top.texts, top.linked = [], 0


def _unmark_content_containers(
    element: Element, page_chars: int, in_article: bool
) -> None:
    """Clear the boilerplate mark from elements that hold the title and are part of the main content.

    This applies to an article's own header and to containers, such as a form, that hold most of the page's text.
    """
    in_article |= element.tag == "article"
    for child in element.children:
        if isinstance(child, Element) and child.has_title:
            is_page_container = 2 * child.chars > page_chars and child.tag not in (
                "header",
                "footer",
                "nav",
                "aside",
            )
            if child.mark == "furniture" and (
                is_page_container or in_article and child.tag == "header"
            ):
                child.mark = ""
            _unmark_content_containers(child, page_chars, in_article)


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's ``(name, mark)``. Digits in class, id and role are dropped as usually page-specific."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    words = sorted(
        {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", labels)}
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
        and tag not in HEADINGS
    ):
        mark = "furniture"
    elif (
        tag in _CONTENT_TAGS
        or attrs.get("role") in _CONTENT_TAGS
        or attrs.get("itemprop") == "articleBody"
    ):
        mark = "content"
    else:
        mark = ""
    return ".".join([tag, *words, *["hidden"] * bool(is_hidden)]), mark
