"""The main text of web pages, by tag-path ratios.

The text of a page is grouped by the path of tags that leads to it. A path whose
texts are long and rich in punctuation holds prose; a path of many short, bare
texts holds links or notices. Both ratios are smoothed over the page, fused and
held against their spread. The article is the container that holds most of the
prose, with all its blocks. A class name such as ``comments`` lowers the score
of a path, so that its texts must pass by themselves.

The time to read a page grows with its length, also if its tags are never closed.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import ship_package

_TOKEN = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|!--|[!?/])")
_STOP = re.compile(r"""[>"']""")
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
_MARKS = re.compile(r"[.,;:!?。、！？，；：…]")

#: Elements whose content is never read as markup.
_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes", "noscript"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that are not part of an article.
_OUTSIDE = _RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "template", "svg", "dialog", "object", "canvas", "audio", "video"}
_OUTSIDE_ROLES = {"banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"}
#: Words in a class or id that name something beside an article.
_BESIDE = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Words that may stand next to those; any other word makes a name say something else, as in ``share-capital``.
_NEUTRAL = {
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "group", "icons", "inner", "item", "items", "left", "links",
    "list", "main", "page", "panel", "post", "posts", "reader", "right", "section", "site", "slot", "text", "thread", "top", "user", "wrap", "wrapper",
}
#: What is left of the score of a path that such a name marks.
MARKED_SHARE = 0.05
#: A container is entered if it holds at least this share of the prose around it.
MOST = 0.8
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that an opening tag closes if it stands directly in them.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}



@dataclass
class _Element:
    name: str
    left_out: bool
    marked: bool
    #: Whether an article or main element is open.
    whole: bool
    path: int
    container: int
    heading: bool
    #: Where the open paragraph of this container stands among the open elements, or -1.
    paragraph: int


@dataclass
class _Block:
    text: str
    path: int
    container: int
    marked: bool
    heading: bool


class _Page:
    """The blocks of text of a page, with the tag path and the container of each."""

    def __init__(self, page: str):
        self.page = page
        self.last = {mark: page.rfind(mark) for mark in ">\"'"}
        self.quotes = True
        self.blocks: list[_Block] = []
        self.paths: dict[tuple[int, str, bool], int] = {}
        #: The container around each container, and whether it is an article.
        self.around, self.articles = [0], [False]
        self.open = [_Element("", False, False, False, 0, 0, False, -1)]
        self.counts: dict[str, int] = {}
        self.held: list[str] = []
        self.place: _Element | None = None
        self._read()

    def _tag_end(self, at: int) -> int:
        """Where the tag that stands open at ``at`` ends, or -1; a ``>`` in quotes does not end it."""
        start = at
        while self.quotes and at <= self.last[">"]:
            stop = _STOP.search(self.page, at)
            if stop[0] == ">":
                return stop.start()
            at = stop.end()
            if at <= self.last[stop[0]]:
                at = self.page.index(stop[0], at) + 1
        if start > self.last[">"]:
            return -1
        # Quotes that swallow the rest of the page are read as letters from here on.
        self.quotes = False
        return self.page.index(">", start)

    def _close_block(self) -> None:
        if self.place:
            text = " ".join(html.unescape("".join(self.held)).split())
            if text:
                self.blocks.append(_Block(text, self.place.path, self.place.container, self.place.marked, self.place.heading))
        self.held.clear()
        self.place = None

    def _close(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.counts[element.name] -= 1
        del self.open[depth:]

    def _enter(self, name: str, attributes: str) -> None:
        above = self.open[-1]
        values = [(key.lower(), value.lower()) for key, value in _NAMED.findall(attributes)] if "=" in attributes else []
        left_out = above.left_out or name in _OUTSIDE or name == "header" and not above.whole
        left_out |= any(key == "role" and value.strip("\"'") in _OUTSIDE_ROLES for key, value in values)
        names = [set(_WORD.findall(one)) for key, value in values if key != "role" for one in value.split()]
        marked = above.marked or name not in ("html", "body", "main", "article") and any(own & _BESIDE and own <= _BESIDE | _NEUTRAL for own in names)
        path, container, heading = above.path, above.container, above.heading or name in _HEADINGS
        if name not in _INLINE:
            path = self.paths.setdefault((path, name, marked), len(self.paths) + 1)
        if name in _CONTAINERS:
            self.around.append(container)
            self.articles.append(name == "article")
            container = len(self.around) - 1
        paragraph = len(self.open) if name == "p" else -1 if name in _CONTAINERS else above.paragraph
        self.open.append(_Element(name, left_out, marked, above.whole or name in ("article", "main"), path, container, heading, paragraph))
        self.counts[name] = self.counts.get(name, 0) + 1

    def _take(self, text: str) -> None:
        if text and not self.open[-1].left_out:
            if not self.place and not text.isspace():
                self.place = self.open[-1]
            self.held.append(text)

    def _read(self) -> None:
        page, at = self.page, 0
        while at < len(page):
            token = _TOKEN.search(page, at)
            self._take(page[at : token.start() if token else len(page)])
            if not token:
                break
            if token[0] == "<!--":
                end = page.find("-->", token.end())
                at = end + 3 if end >= 0 else len(page)
                continue
            end = self._tag_end(token.end()) if token[2] else page.find(">", token.end()) if token.end() <= self.last[">"] else -1
            if end < 0:
                self._take(page[token.start() :])
                break
            at, name = end + 1, (token[2] or "").lower()
            if name == "br":
                self._take(" ")
            elif name:
                self._tag(name, bool(token[1]), page[token.end() : end])
                if name in _RAW and not token[1]:
                    closing = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
                    at = closing.end() if closing else len(page)
        self._close_block()

    def _tag(self, name: str, closing: bool, attributes: str) -> None:
        if name not in _INLINE:
            self._close_block()
        if closing:
            if self.counts.get(name):
                depth = len(self.open) - 1
                while self.open[depth].name != name:
                    depth -= 1
                self._close(depth)
        elif name not in _VOID:
            if name not in _INLINE:
                if self.open[-1].paragraph > 0:
                    self._close(self.open[-1].paragraph)
                while self.open[-1].name in _CLOSED_BY.get(name, ()):
                    self._close(len(self.open) - 1)
            if name not in _RAW and not (attributes.endswith("/") and name in ("svg", "path")):
                self._enter(name, attributes)


def path_scores(blocks: list[_Block]) -> np.ndarray:
    """How much the texts of each block's path look like prose: mean length and punctuation, smoothed over the page and multiplied."""
    path = np.array([b.path for b in blocks])
    count = np.bincount(path)
    size = np.bincount(path, [len(b.text) for b in blocks]) / np.maximum(count, 1)
    marks = (np.bincount(path, [len(_MARKS.findall(b.text)) for b in blocks]) + 1) / np.maximum(count, 1)
    ratio = np.stack([size[path], marks[path]], axis=1)
    window = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    window /= window.sum()
    near = np.pad(ratio, ((2, 2), (0, 0)), mode="edge")
    smooth = sum(w * near[i : i + len(ratio)] for i, w in enumerate(window))
    return np.sqrt(ratio * smooth).prod(axis=1) * np.where([b.marked for b in blocks], MARKED_SHARE, 1.0)


def _summed(values: np.ndarray, around: list[int]) -> np.ndarray:
    """For each container, the sum over itself and all containers inside; those inside have greater numbers."""
    total = values.astype(float).tolist()
    for i in range(len(total) - 1, 0, -1):
        total[around[i]] += total[i]
    return np.array(total)


def main_text(page: str | None) -> str:
    """The blocks of the article of a page, one to a line; empty if there is none."""
    found = _Page(page or "")
    blocks, around = found.blocks, found.around
    if not blocks:
        return ""
    score = path_scores(blocks)
    passed = score >= min(score.std(), score.max())
    container, n = np.array([b.container for b in blocks]), len(around)
    prose = _summed(np.bincount(container, passed * [len(b.text) for b in blocks], n), around)
    chosen = 0
    for i in range(1, n):
        if around[i] == chosen and not found.articles[chosen] and prose[i] >= MOST * prose[chosen]:
            chosen = i
    # A title often stands just outside the container of the text.
    others = _summed(np.bincount(container, [not b.heading for b in blocks], n), around)
    while chosen and others[around[chosen]] == others[chosen]:
        chosen = around[chosen]
    inside = [i == chosen for i in range(n)]
    for i in range(1, n):
        inside[i] |= inside[around[i]]
    return "\n".join(b.text for b, good in zip(blocks, passed) if inside[b.container] and (good or not b.marked))


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(page: Column) -> Column:
    """The main text of an HTML page: blocks in page order, joined by line feeds.

    Character references are decoded and white space within a block becomes one
    space. Null and empty pages, and pages without text, give an empty string.
    """
    ship_package(SparkSession.getActiveSession())
    return F.coalesce(F.pandas_udf(_main_texts, "string")(page), F.lit(""))
