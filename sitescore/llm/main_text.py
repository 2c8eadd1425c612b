"""Main text of web pages by the ratio of text to tags.

The standard library's parser streams through the page; its events cut the
text into lines at block elements. A line's ratio is its text length over its
number of tags. Ratios are smoothed along the page with a Gaussian, so a short
paragraph gains from its neighbours and a lone long menu entry loses. Lines
over a threshold, a share of the ratios' deviation, mark content; the article
or main block around them, or else the region (section, division, cell) they
lie in, is kept with everything nested in it, in page order. What no reader
takes for the article, such as menus, footers, adverts, forms and comments, is
told by its element or class and never counts, but for the headings in an
article's own header. A class or a form doesn't tell if the element holds the
page's main block or longest article, or most of the text of a page without
either: then it is the layout around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm.tables import read_table

SMOOTHING_LINES = 2.0
THRESHOLD = 0.5

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_REGIONS = frozenset("article body div main section td".split())
_NEVER = frozenset(
    "aside button canvas datalist dialog footer head header iframe input menu nav noscript object script select style"
    " svg template textarea title".split()
)
#: What may stand in a page's head; anything else begins the body, with or without an end tag.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Their end tags close whatever was left open inside.
_CLOSING = _REGIONS | frozenset("aside footer form header nav".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SIDE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu"
    r"|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social"
    r"|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
_SIDE_ROLES = frozenset("banner complementary contentinfo dialog form menu navigation search".split())


class _Lines(HTMLParser):
    """Pieces of text by line, with the line's number of tags and the region that it lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._lines: list[tuple[list[tuple[str, int]], int, int]] = []
        self._text: list[tuple[str, int]] = []  # with the innermost element whose name tells it aside
        self._tags = 0
        # element, region, whether it is left out (a string if headings inside are not), named aside, article
        self._open: list[tuple[str, int, bool | str, int, int]] = []
        #: Of each region, the one around it, and the one that is kept if a line of this is content.
        self.around, self.block = [0], [0]
        self.bodies = {0}
        self._outer, self._chars = [0], [0]  # of elements named aside: the next one around it, letters inside
        self._articles: list[tuple[int, int]] = [(0, 0)]  # letters of each article, and what named aside it lies in
        self._mains: list[int] = []

    def _end_line(self) -> None:
        if any(not text.isspace() for text, _ in self._text):
            self._lines.append((self._text, self._tags, self._open[-1][1] if self._open else 0))
            self._tags = 0
        self._text = []

    def _chain(self, aside: int) -> set[int]:
        chain = set()
        while aside:
            chain.add(aside)
            aside = self._outer[aside]
        return chain

    def lines(self) -> list[tuple[str, int, int]]:
        """Text, number of tags and region of every line, without what is named aside."""
        layout = set().union(*map(self._chain, self._mains))
        longest = max(self._articles)
        if longest[0]:
            layout |= self._chain(longest[1])
        elif not self._mains:
            for i in range(len(self._chars) - 1, 0, -1):
                self._chars[self._outer[i]] += self._chars[i]
            layout = {i for i, n in enumerate(self._chars) if 2 * n > self._chars[0]}
        aside = [False]
        for i in range(1, len(self._outer)):
            aside.append(i not in layout or aside[self._outer[i]])
        lines, tags = [], 0
        for pieces, n, region in self._lines:
            text, tags = " ".join("".join(t for t, i in pieces if not aside[i]).split()), tags + n
            if text:
                lines.append((text, tags, region))
                tags = 0
        return lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open and self._open[-1][0] == "head" and tag not in _IN_HEAD:
            self._open.pop()
        _, region, left_out, aside, article = self._open[-1] if self._open else ("", 0, False, 0, 0)
        if tag in _BLOCKS:
            self._end_line()
            if tag == "p" and self._open and any(x[0] == "p" for x in self._open):
                self._close("p")
        self._tags += 1
        if tag == "br":
            self._text.append((" ", aside))
        if tag in _VOID:
            return
        if left_out == "heading" and tag in _HEADINGS:
            left_out = False
        elif not left_out:
            named = dict(attrs)
            side = tag == "form" or bool(_SIDE.search(f"{named.get('class') or ''} {named.get('id') or ''}"))
            left_out = tag in _NEVER or (named.get("role") or "").lower() in _SIDE_ROLES
            if tag == "main" and not left_out:
                self._mains.append(aside)
            elif tag == "article" and not side and not article:
                article = len(self._articles)
                self._articles.append((0, aside))
            elif tag == "header" and article:
                left_out = "heading"
            elif side and tag not in ("html", "body", "article"):
                self._outer.append(aside)
                self._chars.append(0)
                aside = len(self._outer) - 1
        if tag in _REGIONS:
            inner = len(self.around)
            self.around.append(region)
            if tag == "body":
                self.bodies.add(inner)
            in_block = tag not in ("article", "main") and any(x[0] in ("article", "main") for x in self._open)
            self.block.append(self.block[region] if in_block else inner)
            region = inner
        self._open.append((tag, region, left_out, aside, article))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_line()
        self._tags += 1
        self._close(tag)

    def _close(self, tag: str) -> None:
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                return
            if tag not in _CLOSING and self._open[i][0] in _REGIONS:
                return  # a stray end tag doesn't close what lies around it

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][0] == "head" and not data.isspace():
            self._open.pop()
        _, _, left_out, aside, article = self._open[-1] if self._open else ("", 0, False, 0, 0)
        if not left_out:
            self._text.append((data, aside))
            letters = len(data) - data.count(" ")
            self._chars[aside] += letters
            if article:
                self._articles[article] = (self._articles[article][0] + letters, self._articles[article][1])

    def close(self) -> None:
        super().close()
        self._end_line()


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if the page has no text."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = parser.lines()
    if not lines:
        return ""
    ratio = np.array([len(text) / max(1, tags) for text, tags, _ in lines])
    reach = int(3 * SMOOTHING_LINES)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING_LINES) ** 2)
    weight = np.convolve(np.ones(len(ratio)), kernel)[reach:-reach]
    smooth = np.convolve(ratio, kernel)[reach:-reach] / weight
    content = smooth >= min(THRESHOLD * ratio.std(), smooth.max())
    chosen = {parser.block[region] for (_, _, region), is_content in zip(lines, content) if is_content}
    kept = [0 in chosen]
    for region, around in enumerate(parser.around[1:], 1):
        # the body holds everything, so its own lines say nothing about what is nested in it
        kept.append(region in chosen or around not in parser.bodies and kept[around])
    return "\n".join(text for text, _, region in lines if kept[region])


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [main_text(html) for html in frame["html"]]
        yield frame[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    pages needs ``page_id``, ``url`` and ``html``. Returns one row per input
    row: ``page_id``, ``url``, ``text`` and ``n_chars``, its number of code
    points. A page that is null or empty, or has nothing but menus and the
    like, has an empty text.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInPandas(_extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
