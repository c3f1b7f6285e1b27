"""A lenient HTML parser that builds a flattened element tree in linear time, even on malformed input."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|noframes|iframe"

# Start tag -> (tags it implicitly closes, scope tags). An open scope tag inside an element keeps that element open.
_AUTO_CLOSE_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<({_NON_RENDERED_TAGS})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<[!?/][^>]*>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element whose content is `parts[start:end]` of its page."""

    tag: str
    attributes: dict[str, str]
    parent: int
    start: int
    end: int = 0
    own_chars: int = 0


class Page:
    """A parsed page: `elements` in document order (body first) and text `parts`, with None at block boundaries."""

    def __init__(self, source: str):
        self.elements = [Element("body", {}, -1, 0)]
        self.parts: list[str | None] = []
        self._open = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        position = 0
        for markup in _MARKUP_PATTERN.finditer(source):
            self._text(source[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "body").lower()
            if tag in _IMPLIED_TAGS:
                continue
            if markup["end"]:
                self._close_from(self._depth((tag,)))
            else:
                self._start(tag, markup["attributes"])
            if tag in BLOCK_TAGS or tag == "br":
                self.parts.append(None)
        self._text(source[position:])
        self._close_from(1)
        self.elements[0].end = len(self.parts)

    def _text(self, text: str) -> None:
        if "&#" in text:
            text = _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)
        if text:
            self.parts.append(html.unescape(text))
            self.elements[self._open[-1]].own_chars += len(self.parts[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close_from(self._depth(("p",)))
        tags_to_close, scope_tags = _AUTO_CLOSE_RULES.get(tag, ((), ()))
        if tags_to_close and self._depth(tags_to_close) > self._depth(scope_tags):
            self._close_from(self._depth(tags_to_close))
        parsed_attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        self.elements.append(
            Element(tag, parsed_attrs, self._open[-1], len(self.parts), len(self.parts))
        )
        if tag not in _VOID_TAGS and not (
            tag in ("svg", "math") and attributes.endswith("/")
        ):
            self._depths[tag].append(len(self._open))
            self._open.append(len(self.elements) - 1)

    def _depth(self, tags: tuple[str, ...]) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if there is none."""
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            element = self.elements[self._open.pop()]
            self._depths[element.tag].pop()
            element.end = len(self.parts)
            if element.tag in BLOCK_TAGS:
                self.parts.append(None)
