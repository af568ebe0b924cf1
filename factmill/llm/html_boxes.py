"""Parse possibly malformed HTML into text blocks and their enclosing boxes in linear time."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from itertools import zip_longest
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?![\w-])[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
# Class names that describe page state or topic rather than an element's purpose.
_STATE_CLASS = re.compile(
    r"(?:has|is|no|with|tag|category)[-_].*|active|current|odd|even|first|last"
)
# Eight digits already exceed the Unicode range, and Python rejects integers with thousands of them.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")

# Tags grouped by layout behavior.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = set(
    "div article main section td center form header footer nav aside dialog".split()
)
LISTS = {"ul", "ol", "dl", "menu"}
_BLOCK_TAGS = (
    HEADINGS
    | CONTAINERS
    | LISTS
    | set(
        "p pre li dt dd blockquote address figure figcaption table caption tr th details summary "
        "fieldset hgroup".split()
    )
)
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "svg canvas object video audio template button select label legend rp".split()
)
# Open elements that a start tag implicitly closes. Any block tag closes a paragraph or heading.
_PARAGRAPHS = HEADINGS | {"p"}
_IMPLIED_END_TAGS = {
    "li": _PARAGRAPHS | {"li"},
    **dict.fromkeys(["dt", "dd"], _PARAGRAPHS | {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], _PARAGRAPHS | {"td", "th"}),
    "tr": _PARAGRAPHS | {"td", "th", "tr"},
}
# Class, id and role tokens that identify ads, which are dropped even in the middle of a sentence.
AD_MARKERS = set(
    "ad ads adsbygoogle advert adverts advertisement sponsor sponsored promo".split()
)


@dataclass(eq=False)
class Box:
    """A block-level element spanning the text blocks from ``first`` to ``stop`` (exclusive)."""

    tag: str
    # The element's classes, id and roles, and their lowercase tokens.
    names: tuple[str, ...]
    words: set[str]
    parent: Box | None
    first: int
    stop: int = 0


class Block(NamedTuple):
    """A text block with its innermost enclosing box and its number of link-text characters."""

    text: str
    box: Box
    linked: int


def parse_boxes(html: str) -> tuple[list[Box], list[Block]]:
    """Return a page's boxes and visible text blocks in document order. The first box is the root.

    Character references are decoded and whitespace is collapsed to single spaces. One ``<br>``
    counts as whitespace, and two in a row end a block. Unclosed elements are closed with their
    parent, and unmatched end tags are ignored.
    """
    parser = _BoxParser()
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    for text, slash, tag, raw_attrs in zip_longest(
        *(parts[offset::5] for offset in (0, 2, 3, 4))
    ):
        if text:
            parser.text(text)
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), raw_attrs)
    parser.end("")
    return parser.boxes, parser.blocks


class _BoxParser:
    def __init__(self) -> None:
        self.boxes = [Box("body", (), set(), None, 0)]
        self.blocks = []
        # Stack of open elements as (tag, innermost box, is_link, is_hidden).
        self._open = [("", self.boxes[0], False, False)]
        self._depths = defaultdict(list, {"": [0]})
        self._pieces = []
        self._linked = 0
        self._after_break = False

    def text(self, text: str) -> None:
        _, _, is_link, is_hidden = self._open[-1]
        if not is_hidden:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            self._pieces.append(text)
            self._linked += is_link and len(" ".join(text.split()))
            self._after_break &= text.isspace()

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._start_box(tag, raw_attrs)
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not raw_attrs.endswith("/")
        ):
            self._start_inline(tag, raw_attrs)

    def end(self, tag: str) -> None:
        if tag == "p":
            self._end_block()
        if self._depths[tag]:
            for _ in range(len(self._open) - self._depths[tag][-1]):
                open_tag, box, _, _ = self._open[-1]
                if open_tag in _BLOCK_TAGS or not open_tag:
                    self._end_block()
                    box.stop = len(self.blocks)
                self._depths[self._open.pop()[0]].pop()

    def _start_box(self, tag: str, raw_attrs: str) -> None:
        while self._open[-1][1].tag in _IMPLIED_END_TAGS.get(tag, _PARAGRAPHS):
            self.end(self._open[-1][1].tag)
        self._end_block()
        attrs = _parse_attributes(raw_attrs)
        self.boxes.append(Box(tag, *_names(attrs), self._open[-1][1], len(self.blocks)))
        self._push(tag, self.boxes[-1], False, _is_invisible(attrs))

    def _start_inline(self, tag: str, raw_attrs: str) -> None:
        attrs, (_, box, _, in_hidden) = _parse_attributes(raw_attrs), self._open[-1]
        is_hidden = in_hidden or tag in _NON_TEXT_TAGS or _is_invisible(attrs)
        is_hidden = is_hidden or attrs.get("aria-hidden") == "true"
        is_hidden = is_hidden or not AD_MARKERS.isdisjoint(_names(attrs)[1])
        # Formatting-only tags are not tracked, so misnesting them is harmless.
        if is_hidden or tag == "a":
            self._push(tag, box, "href" in attrs, is_hidden)

    def _push(self, tag: str, box: Box, is_link: bool, is_hidden: bool) -> None:
        _, _, in_link, in_hidden = self._open[-1]
        self._depths[tag].append(len(self._open))
        self._open.append((tag, box, in_link or is_link, in_hidden or is_hidden))

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._open[-1][1], self._linked))
            self._pieces, self._linked = [], 0


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }


def _is_invisible(attrs: dict[str, str]) -> bool:
    return (
        "hidden" in attrs
        or "style" in attrs
        and bool(_INVISIBLE.search(attrs["style"]))
    )


def _names(attrs: dict[str, str]) -> tuple[tuple[str, ...], set[str]]:
    attr_values = [
        attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
    ]
    if not attr_values:
        return (), set()
    names = sorted(
        {
            name
            for name in " ".join(attr_values).split()
            if not _STATE_CLASS.fullmatch(name)
        }
    )
    tokens = _NAME_WORD.findall(" ".join(names))
    return tuple(names), {token.lower().rstrip("0123456789") for token in tokens}
