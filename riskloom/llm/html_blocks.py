"""The text blocks of an HTML page, each with the names of the elements around it."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

#: Elements that end a run of text; all others, such as links and emphasis, stand within one.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe label legend li main menu nav noscript ol
    optgroup option p pre search section select summary table tbody td template textarea tfoot th thead title tr ul""".split()
)
#: Elements that end when one of these begins right inside them.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option", "optgroup"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
}

# Possessive parts never try again, so broken markup takes no longer than any other.
_markup = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)                                                # a comment
        |(/?)([a-zA-Z][^\s/>]*+)(?:((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>     # a tag
                                  |([^>]*+)(?:>|\Z))                       # a tag with an open quote, or cut off
        |[!?/][^>]*+(?:>|\Z))                                              # a declaration or stray end""",
    re.DOTALL | re.VERBOSE,
)
_marks = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_word = re.compile(r"[a-z]+")
_raw_text = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("script", "style")}


@dataclass
class Block:
    """Text with single spaces, the element names and words of classes, ids and roles around it, and its share of links."""

    text: str
    names: frozenset[str]
    linked: float


class _Reader:
    """Collects runs of text while elements begin and end."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self._count = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False

    def end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append(Block(text, self._open[-1][1], min(1.0, self._linked / len(text))))
        self._parts, self._linked = [], 0

    def _leave(self) -> None:
        self._count[self._open.pop()[0]] -= 1

    def begin(self, tag: str, marks: str) -> None:
        if tag not in BLOCK_TAGS:
            if tag == "br":
                self._parts.append(" ")
            self._in_link = self._in_link or tag == "a"
            return
        self.end_block()
        if tag == "hr":
            return
        while self._open[-1][0] == "p" or tag in ENDED_BY.get(self._open[-1][0], ()):
            self._leave()
        names = {tag}
        for value in _marks.findall(marks):
            names.update(_word.findall(value.lower()))
        around = self._open[-1][1]
        self._open.append((tag, around if names <= around else around | names))
        self._count[tag] += 1

    def end(self, tag: str) -> None:
        if tag not in BLOCK_TAGS:
            self._in_link = self._in_link and tag != "a"
            return
        self.end_block()
        self._in_link = False
        if self._count[tag]:
            while self._open[-1][0] != tag:
                self._leave()
            self._leave()

    def text(self, text: str) -> None:
        self._parts.append(unescape(text))
        self._linked += self._in_link * len(text.strip())


def read_blocks(html: str | None) -> list[Block]:
    """All text blocks in page order, without scripts, styles and comments in the markup.

    Character references are decoded and white space becomes one space.
    Unclosed and stray tags are fine.
    """
    html, reader, at = html or "", _Reader(), 0
    while found := _markup.search(html, at):
        if found.start() > at:
            reader.text(html[at : found.start()])
        at = found.end()
        ends, tag, marks, rest = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if ends:
            reader.end(tag)
        elif tag in _raw_text:
            close = _raw_text[tag].search(html, at)
            at = close.start() if close else len(html)
        else:
            reader.begin(tag, marks or rest or "")
    reader.text(html[at:])
    reader.end_block()
    return reader.blocks
