"""The main text of web pages, by how much text stands between their tags.

A streaming parser cuts the page into blocks, each in a region of the page. Main text has many
characters outside links per tag: that ratio, smoothed over neighbouring blocks, is compared with a
threshold from the page's own spread, and each region with a block above it is kept whole, short
paragraphs included. Elements that HTML defines as no part of the text (menus, footers, forms)
never count, and where ``article`` or ``main`` holds such a region, those outside are left out.
Class names only help to find what may stand inside an article, like adverts and reader comments.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from videorank.llm.frames import add_columns

ASIDE = frozenset("""head title script style noscript template iframe object svg canvas nav header footer aside form
    button select textarea dialog menu""".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Words in classes, ids and roles of elements that are no part of the article.
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices
    pagination popup promo promoted promotion related replies respond search share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split())
#: Words that may stand beside those without changing what the element is.
FILLER_WORDS = frozenset("""area bar block bottom box buttons container content form global group holder inner item left links list
    panel right section site slot thread top unit wrap wrapper""".split())
HEADINGS = {f"h{level}": level for level in range(1, 7)}
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4
    h5 h6 hr html li main ol p pre section summary table tbody tfoot thead tr ul""".split())
REGIONS = frozenset("article body div main section td".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)


# Why text is left out, weakest reason first: it stands in an article's own header (whose headings count),
# in an element with such a name, or in one with such a tag.
KEPT, OWN_HEADER, BY_NAME, BY_TAG = range(4)


@lru_cache(10_000)
def _named_aside(names: str) -> bool:
    """Whether one of the names consists of aside words, filler words and numbers, with an aside word among them."""
    for name in names.split():
        words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_a-zA-Z]+", name)}
        if words & ASIDE_WORDS and words <= ASIDE_WORDS | FILLER_WORDS:
            return True
    return False


class _Block(NamedTuple):
    text: str
    ratio: float  # characters outside links per tag
    region: int
    in_article: bool
    heading: int  # 1 to 6, or 0


class _Blocks(HTMLParser):
    """Collects the blocks of a page.

    With ``by_name`` elements are dropped by class, id and role too, but never the page's first
    article, whatever it is called and stands in.
    """

    def __init__(self, by_name: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.by_name, self.article = by_name, False
        self.open: list[tuple[str, int, int]] = []  # tag, and what held before it: dropped, region
        self.depth: Counter[str] = Counter()  # open elements by tag
        self.dropped, self.region, self.regions = KEPT, 0, 0
        self.blocks: list[_Block] = []
        self.text: list[str] = []
        self.tags = self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close("head")
        if tag in BLOCKS:
            self._end_block()
            if any(name == "p" for name, _, _ in self.open[-4:]) and tag not in ("body", "html"):
                self._close("p")
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        inside = self._in_article()
        reason = self._reason(tag, attrs, inside)
        if reason and not self.dropped:
            self._end_block()
        self.open.append((tag, self.dropped, self.region))
        self.depth[tag] += 1
        self.dropped = max(self.dropped, reason)
        if tag in HEADINGS and self.dropped == OWN_HEADER:
            self.dropped = KEPT
        if tag in ("article", "main") and not self.article and self.dropped < BY_TAG:
            self.article, self.dropped = True, KEPT
        if tag in ("article", "main") or tag in REGIONS and not inside:
            self.regions += 1
            self.region = self.regions

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._end_block(HEADINGS.get(tag, 0))
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.text.append(data)
            if self.depth["a"]:
                self.linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _in_article(self) -> bool:
        return self.depth["article"] + self.depth["main"] > 0

    def _reason(self, tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> int:
        if tag in ASIDE:
            return OWN_HEADER if tag == "header" and inside else BY_TAG
        if not self.by_name or not attrs or tag in ("html", "body", "main"):
            return KEPT
        names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        return BY_NAME if names and _named_aside(names) else KEPT

    def _close(self, tag: str) -> None:
        if not self.depth[tag]:
            return
        dropped, closed = self.dropped, ""
        while closed != tag:
            closed, before, region = self.open.pop()
            self.depth[closed] -= 1
        if bool(dropped) != bool(before):
            self._end_block()
        self.dropped, self.region = before, region

    def _end_block(self, heading: int = 0) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            ratio = max(len(text) - self.linked, 0) / max(self.tags, 1)
            self.blocks.append(_Block(text, ratio, self.region, self._in_article(), heading))
        self.text, self.tags, self.linked = [], 0, 0


def _choose(blocks: list[_Block]) -> list[bool]:
    """Which blocks are main text: the regions whose smoothed ratio reaches the threshold, and their titles."""
    ratio = np.array([block.ratio for block in blocks])
    weight = np.convolve(np.ones(len(ratio)), SMOOTHING, "full")[2:-2]
    smooth = np.convolve(ratio, SMOOTHING, "full")[2:-2] / weight
    own = ratio >= min(1, ratio.max())  # a list of links doesn't become text by standing next to some
    dense = [blocks[i] for i in np.flatnonzero((smooth >= min(smooth.std(), smooth.max())) & own).tolist()]
    if not dense:
        return [True] * len(blocks)
    articles = {block.region for block in dense if block.in_article}
    regions = articles or {block.region for block in dense}
    chosen = [block.region in regions for block in blocks]
    for i in range(len(blocks) - 2, -1, -1):  # a title may stand in an element of its own, before the text
        if blocks[i].heading and chosen[i + 1] and not 0 < blocks[i + 1].heading <= blocks[i].heading:
            chosen[i] = True
    return chosen


def main_text(html: str | None) -> str:
    """The article's blocks in page order, parted by an empty line; empty if there are none.

    Character references are decoded, and white space inside a block becomes one space.
    """
    if not html:
        return ""
    for by_name in (True, False):  # a page whose whole text stands in elements dropped by name is read without the names
        page = _Blocks(by_name)
        page.feed(html)
        page.close()
        if page.blocks:
            return "\n\n".join(block.text for block, main in zip(page.blocks, _choose(page.blocks)) if main)
    return ""


def extract_text(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the :func:`main_text` of each page.

    Null, empty and broken pages give the text that can be read, or an empty one. Repeated rows
    stay; a column named ``text`` is replaced.
    """
    return add_columns(pages, html_col, "text string", lambda pages: [[main_text(html) for html in pages]])
