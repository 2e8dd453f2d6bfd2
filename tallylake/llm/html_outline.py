"""A lenient HTML parser that produces text runs and the block elements that span them."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_digest

# Match a comment, an element whose content is not page text, a tag or a declaration. Any of these may be truncated.
ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(?P<raw>script|style|title(?!\s*+/>)|textarea|noscript|noframes|iframe)(?=[\s/>]){ATTRIBUTES_PATTERN}
        .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES_PATTERN})>?
    |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Standard HTML tags: void elements have no content, and inline elements do not break a line of text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label link mark meta nobr picture "
    "q rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)

# The innermost open blocks that each start tag implicitly closes. Any block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

BLOCK_BREAK = None


def remove_whitespace(runs: Iterable[str]) -> bytes:
    """Concatenate text runs into bytes for hashing, with whitespace removed."""
    return "".join(runs).encode().translate(None, b" \t\n\f\r")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element that spans the text runs from ``start`` to ``end``.

    ``digest`` hashes the tag name, text and nested blocks. It excludes attributes and inline markup,
    which often vary between pages that share a template.
    """

    tag: str
    attributes: str
    parent: "Element | None"
    start: int
    end: int = 0
    digest: bytes = b""
    content: list[str] = field(default_factory=list)


class Outline:
    """A page's text ``runs``, with ``BLOCK_BREAK`` between blocks, and its ``elements`` in document order."""

    def __init__(self, html: str):
        self.runs: list[str | None] = []
        self.elements = [Element("", "", None, 0)]
        self._open, self._blocks, self._open_tags = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )
        html = html.removeprefix("\N{BYTE ORDER MARK}")
        position = 0
        for markup in MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.group("closing", "tag", "attributes")
            if tag:
                self._add_tag(tag.lower(), attributes, bool(closing))
        self._add_text(html[position:])
        self._close(self.elements[0])

    def _add_text(self, text: str) -> None:
        if text:
            self.runs.append(unescape(text))
            self._blocks[-1].content.append(self.runs[-1])

    def _add_tag(self, tag: str, attributes: str, is_closing: bool) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self._add_text(" ")
            elif tag not in INLINE_TAGS:
                self.runs.append(BLOCK_BREAK)
        elif not is_closing:
            self._start(tag, attributes)
        elif self._open_tags[tag]:
            # A misnested formatting end tag must not close blocks opened after its start tag.
            if (
                tag not in INLINE_TAGS
                or self._open[-1].tag in INLINE_TAGS
                or tag in ("a", "button", "select", "svg")
            ):
                self._close(
                    next(
                        element
                        for element in reversed(self._open)
                        if element.tag == tag
                    )
                )
        elif tag == "p":
            self.runs.append(BLOCK_BREAK)

    def _start(self, tag: str, attributes: str) -> None:
        is_block = not (
            tag in INLINE_TAGS or self._open_tags["svg"] or self._open_tags["select"]
        )
        if is_block:
            while self._blocks[-1].tag == "p" or self._blocks[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._blocks[-1])
            self.runs.append(BLOCK_BREAK)
        element = Element(tag, attributes, self._open[-1], len(self.runs))
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._blocks.append(element)
        if attributes.endswith("/") and self._open_tags["svg"]:
            self._close(element)

    def _close(self, outermost: Element) -> None:
        """Close an open element and all of its open descendants."""
        element = None
        while element is not outermost:
            element = self._open.pop()
            element.end = len(self.runs)
            self._open_tags[element.tag] -= 1
            if element is self._blocks[-1]:
                self._blocks.pop()
                if normalized_content := remove_whitespace(element.content):
                    element.digest = xxh3_64_digest(
                        element.tag.encode() + b" " + normalized_content
                    )
                element.content.clear()
                if self._blocks:
                    self._blocks[-1].content.append(element.digest.hex())
                    self.runs.append(BLOCK_BREAK)
