"""The main text of web pages, by the ratio of text to tags.

A page is read as a stream of parser events and becomes a list of blocks, each with its text, its number of tags and
the elements around it. A block's ratio is its text length over its tags; blocks inside menus, adverts and the like
have none. The ratios, smoothed by a Gaussian, rise over the article. Neighbouring blocks above a threshold form
clusters, which together are the region. An ``article`` or ``main`` element that holds most of the largest cluster is
taken as the article, else the element around the whole region, which brings in its short paragraphs and lists too.
Lists of links and copyright lines beside the article belong to the page around it, even if nothing names them so.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Standard deviation of the smoothing, in blocks, and the threshold as a share of the mean smoothed ratio.
SMOOTHING = 1.5
THRESHOLD = 0.5
#: An element holds most of a cluster when it has this share of its text, and is filled when the region is this share of the element's text.
FILLED_SHARE = 0.7
#: So many links in a row before any other text are a menu.
MENU_LINKS = 3
COPYRIGHT = re.compile(r"(©|\(c\)|copyright\b)", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold the article's text.
BOILERPLATE = frozenset(
    "head title script style noscript template svg iframe object canvas nav header footer aside menu form button select textarea dialog".split()
)
#: Words that name, as an element's class, id or role, what is not the article. Such a name holds nothing but these words and
#: those of ``PLACES``: an element of class ``site-footer`` is a footer, one of class ``no-sidebar`` is no sidebar.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu
    breadcrumb breadcrumbs header footer sidebar aside related recommended share sharing social comment comments reply
    replies discussion disqus cookie cookies consent notice notices alert newsletter subscribe subscription signup login
    popup modal overlay search pagination pager copyright complementary contentinfo""".split()
)
PLACES = frozenset(
    """area bar block bottom box col column container content element entry form global group holder icon icons inner item items left
    link links list main middle page pane panel placeholder post posts primary right row secondary section site slot stories text
    thread top unit widget widgets wrap wrapper zone""".split()
)
#: Those whose elements never hold the page's article, not even in an ``article`` element.
OTHER_ARTICLES = frozenset("ad ads advert promo sponsored related recommended comment comments reply replies teaser".split())
#: A title is text, also where it links to its own page.
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Elements that can be the article, those that are meant for it first.
MEANT = frozenset(("article", "main"))
CONTAINERS = MEANT | frozenset("body section div td".split())
#: Start tags that end an open paragraph, and those that end an open element of their own kind.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
ENDS_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class Blocks(HTMLParser):
    """Collects a page's blocks as ``(text, tags, inside boilerplate, nothing but links)``, and the range of blocks in each container."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool, bool]] = []
        self.ranges: dict[int, tuple[int, int | None]] = {}
        self.meant: set[int] = set()
        self._open: list[tuple[str, int, int]] = []
        self._count: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._number = 0
        self._in_link = self._plain = False

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed, so they are not counted."""
        return j

    def finish_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append((text, self._tags, bool(self._open and self._open[-1][2]), not self._plain))
            self._tags = 0
        self._parts = []
        self._in_link = self._plain = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.finish_block()
        if tag in ENDS_PARAGRAPH and self._count["p"]:
            self._close(("p",))
        elif tag in ENDS_ITSELF:
            self._close(ENDS_ITSELF[tag], until=("ul", "ol", "dl", "table", "select"))
        self._tags += 1
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs) and not any(self._count[h] for h in HEADINGS)
        if tag == "br":
            self._parts.append(" ")
        if tag in VOID:
            return
        self._number += 1
        around = self._open[-1][2] if self._open else 0
        if tag in MEANT:
            self.meant.add(self._number)
        if tag in CONTAINERS:
            self.ranges[self._number] = len(self.blocks), None
        self._open.append((tag, self._number, self._boilerplate(tag, attrs, around)))
        self._count[tag] += 1

    def _boilerplate(self, tag: str, attrs: list[tuple[str, str | None]], around: int) -> int:
        """0 if the element may hold the article, 2 if it is boilerplate by its kind and 1 if only by its name.

        A wrapper named after a sidebar may still hold the article, so an ``article`` or ``main`` inside one counts;
        inside comments or adverts it does not.
        """
        if around == 2 or tag in BOILERPLATE and not (tag == "header" and any(self._count[t] for t in MEANT)):
            return 2
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        words = set()
        for name in named.split():
            parts = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
            if parts <= BOILERPLATE_WORDS | OTHER_ARTICLES | PLACES:
                words |= parts
        if tag in ("html", "body"):
            return 0
        if words & OTHER_ARTICLES:
            return 2
        if tag in MEANT:
            return 0
        return 1 if around or words & BOILERPLATE_WORDS or any(name == "hidden" for name, _ in attrs) else 0

    def _close(self, tags: tuple[str, ...], until: tuple[str, ...] = ()) -> None:
        """Closes the innermost open element of these kinds and all inside it, unless one of ``until`` lies between."""
        if not any(self._count[t] for t in tags):
            return
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] in until:
                return
            if self._open[k][0] in tags:
                for tag, number, _ in self._open[k:]:
                    self._count[tag] -= 1
                    if number in self.ranges:
                        self.ranges[number] = self.ranges[number][0], len(self.blocks)
                del self._open[k:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish_block()
        self._tags += 1
        if tag == "a":
            self._in_link = False
        self._close((tag,))

    def handle_data(self, data: str) -> None:
        self._parts.append(data)
        # Signs between links, such as bars and dots, are no text of their own.
        self._plain = self._plain or not self._in_link and bool(re.search(r"\w", data))


def without_menus(around: np.ndarray, first: int, end: int) -> tuple[int, int]:
    """The range of blocks without a menu at its start and a page's last lines at its end.

    ``around`` is 0 for text, 1 for a block of links and 2 for a copyright line. Links at the end may be the article's
    own, so they go only together with a copyright line.
    """
    text = np.flatnonzero(around[first:end] == 0)
    if not len(text):
        return first, end
    last = first + text[-1] + 1
    return first + (text[0] if text[0] >= MENU_LINKS else 0), last if (around[last:end] == 2).any() else end


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; white space inside a block becomes one space. Empty if there is none."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish_block()
    blocks = parser.blocks
    ratio = np.array([0.0 if skip else len(text) / (tags + 1) for text, tags, skip, _ in blocks])
    if not ratio.any():
        return ""
    around = np.array([2 if COPYRIGHT.match(text) else int(links) for text, *_, links in blocks])
    if (ratio * (around == 0)).any():
        ratio *= around == 0
    reach = np.arange(-int(3 * SMOOTHING), int(3 * SMOOTHING) + 1)
    kernel = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    smooth = np.convolve(np.pad(ratio, len(reach) // 2), kernel / kernel.sum(), "valid")
    high = (smooth >= THRESHOLD * smooth.mean()) & (ratio > 0)
    if not high.any():
        high = ratio > 0

    skipped = np.array([skip for *_, skip, _ in blocks])
    runs = np.cumsum(~high & ~skipped)
    lengths = np.array([len(text) for text, *_ in blocks]) * high
    largest = (runs == np.argmax(np.bincount(runs, lengths))) & high
    # Text in the largest cluster, in the region and in all, up to each block; an element holds the difference at its ends.
    sizes = np.array([len(text) for text, *_ in blocks])
    sums = np.concatenate([np.zeros((3, 1), np.int64), np.cumsum([sizes * largest, sizes * high, sizes * ~skipped], axis=1)], axis=1)
    ranges = {element: (first, len(blocks) if end is None else end) for element, (first, end) in parser.ranges.items()}
    text_in = {element: sums[:, end] - sums[:, first] for element, (first, end) in ranges.items()}
    article = max((element for element in parser.meant if text_in[element][0] >= FILLED_SHARE * sums[0, -1]), default=None)
    if article is None:
        enclosing = [element for element, (_, held, _) in text_in.items() if held == sums[1, -1]]
        filled = [element for element in enclosing if text_in[element][1] >= FILLED_SHARE * text_in[element][2]]
        article = min(filled, default=None) or max(enclosing, default=None)
        # Elements further inside, as long as they leave out nothing but links and copyright lines.
        own = np.concatenate([[0], np.cumsum((around == 0) & ~skipped)])
        texts = {element: own[ranges[element][1]] - own[ranges[element][0]] for element in enclosing}
        article = max((element for element in enclosing if texts[element] == texts[article]), default=None)
        first, end = without_menus(np.where(skipped, 1, around), *ranges.get(article, (0, len(blocks))))
    else:
        first, end = ranges[article]
    return "\n".join(text for text, _, skip, _ in blocks[first:end] if not skip)


def extracted_pages(pages: DataFrame, *, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with its HTML column replaced by ``text_col``, the main text of the whole page.

    Null, empty and text-less pages give an empty text. An input column named like ``text_col`` is dropped.
    """
    others = [c for c in pages.columns if c not in (html_col, text_col)]
    given = pages.select(*others, F.col(html_col).cast("string").alias(text_col))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(len(others), text_col, pa.array([main_text(h.as_py()) for h in batch.column(len(others))], pa.string()))

    return given.mapInArrow(run, given.schema)
