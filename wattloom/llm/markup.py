"""A lenient HTML parser that extracts a page's block elements and text blocks.

Runs in time linear in the page size, regardless of unclosed tags or nesting depth.
"""

import re
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

_IN_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_IN_TAG}(?<!/)>
            (?P<content>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
        | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_IN_TAG})>?
        | !(?=--).*?(?:-->|\Z)
        | [!?][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_TERMINATED_REFERENCE = re.compile(r"&#?\w+;")
_HUGE_REFERENCE = re.compile(r"&#\d{100,};?")

# Elements that start a new text block under the HTML standard's default rendering.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Controls and embedded media, whose contents are not part of the body text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Inline elements, which unlike ``body`` or a custom element never wrap a whole page.
_INLINE_TAGS = frozenset(
    "a b cite em font i ins label small span strong sub sup time".split()
)
# Open elements that each start tag implicitly closes. Other block tags close only a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "tbody": {"p", "td", "th", "tr", "thead", "tbody"},
}


class Element(NamedTuple):
    """A block element. ``parent`` is the index of the enclosing element; the root has index 0."""

    tag: str
    attributes: Mapping[str, str]
    parent: int


class Block(NamedTuple):
    """A text block with its element index, link text length and count of elements opened so far."""

    text: str
    element: int
    link_chars: int
    elements_before: int


@dataclass
class Page:
    """A parsed page, with elements and blocks in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", {}, -1)])
    blocks: list[Block] = field(default_factory=list)
    title: str | None = None
    links: list[str] = field(default_factory=list)
    metas: list[Mapping[str, str]] = field(default_factory=list)


def _decode_entities(text: str) -> str:
    return (
        unescape(_HUGE_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _plain(text: str) -> str:
    return " ".join(_decode_entities(text).split())


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse attributes, decoding only entities that end in ``;`` so ``?a=1&copy=2`` is kept."""
    attributes = {}
    for name, *values in _ATTRIBUTE.findall(raw_attrs):
        value = _TERMINATED_REFERENCE.sub(
            lambda match: _decode_entities(match[0]), "".join(values)
        )
        attributes.setdefault(name.lower(), value)
    return attributes


class _PageParser:
    def __init__(self, should_skip: Callable[[Mapping[str, str]], bool]):
        self.page = Page()
        self._silences = should_skip
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        # Tag, nesting depth and enclosing block element of the inline element being skipped.
        self._silent_tag = None
        self._silent_depth = 0
        self._silent_within = 0

    def text(self, fragment: str) -> None:
        if not self._silent_depth:
            self._pieces.append(fragment)
            self._link_chars += len(fragment) if self._in_link else 0

    def end_block(self) -> None:
        if self._pieces:
            if text := _plain("".join(self._pieces)):
                link_chars = min(self._link_chars, len(text))
                num_elements = len(self.page.elements)
                self.page.blocks.append(
                    Block(text, self._open[-1], link_chars, num_elements)
                )
            self._pieces, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        index = self._open.pop()
        if index == self._silent_within:
            self._silent_depth = 0
        tag = self.page.elements[index].tag
        self._open_tags[tag] -= 1
        return tag

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        attributes = _parse_attributes(raw_attrs) if raw_attrs else {}
        elements = self.page.elements
        if tag in _BLOCK_TAGS:
            self.end_block()
            while elements[self._open[-1]].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_innermost()
            elements.append(Element(tag, attributes, self._open[-1]))
            self._open.append(len(elements) - 1)
            self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag == "meta":
            self.page.metas.append(attributes)
        elif tag not in _VOID_TAGS:
            self._start_inline(tag, attributes, raw_attrs.endswith("/"))

    def _start_inline(
        self, tag: str, attributes: Mapping[str, str], is_self_closing: bool
    ) -> None:
        if tag == "a" and "href" in attributes:
            self.page.links.append(attributes["href"])
            self._in_link = True
        if is_self_closing:
            return
        if self._silent_depth:
            self._silent_depth += tag == self._silent_tag
        elif tag in _SKIPPED_TAGS or (
            tag in _INLINE_TAGS and self._silences(attributes)
        ):
            self._silent_tag, self._silent_depth, self._silent_within = (
                tag,
                1,
                self._open[-1],
            )

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._in_link = False
            while self._open_tags[tag] and self._close_innermost() != tag:
                continue
        elif tag == "a":
            self._in_link = False
        if self._silent_depth and tag == self._silent_tag:
            self._silent_depth -= 1


def parse_page(
    html: str,
    should_skip: Callable[[Mapping[str, str]], bool] = lambda attributes: False,
) -> Page:
    """Parse a page into blocks, decoding entities and collapsing whitespace.

    Scripts, styles, comments and controls are skipped, as are inline elements whose attributes
    satisfy ``should_skip``.
    """
    parser = _PageParser(should_skip)
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        raw_tag, content, slash, tag, raw_attrs = match.groups()
        if slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), raw_attrs)
        elif raw_tag and raw_tag.lower() == "title" and parser.page.title is None:
            parser.page.title = _plain(content)
    parser.text(html[position:])
    parser.end_block()
    return parser.page
