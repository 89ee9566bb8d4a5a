"""Main-text extraction from web pages by text-to-tag ratio.

The standard library's streaming parser turns a page into lines, one per block element.
Each line's ratio of text to tags is smoothed over its neighbours with a Gaussian kernel,
and the smoothed ratios are split into two clusters; the high one is dense text. Menus,
headers, footers, notices, adverts, forms and comment sections are left out by their element
or their class, id or role. Comment sections always go. Forms and other names are judged once
the page is read: one that marks most of the dense text wraps the content and hides nothing. If an article or main element
holds most of the dense text that is left, it is the content, short lines included;
otherwise everything that is left is.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shipwise.llm.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
    "samp small span strike strong sub sup time tt u var wbr".split())
HIDDEN = frozenset(
    "aside audio button canvas datalist dialog footer head iframe menu nav noscript object "
    "script select style svg template textarea title video".split())
NOTICE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|"
    r"disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|"
    r"related|replies|respond|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|"
    r"widget)(?:$|[\s_-])", re.IGNORECASE)
ROLES = frozenset("banner complementary contentinfo dialog form navigation search".split())
CLOSED_BY_BLOCK = frozenset("p li dt dd tr td th option".split())
#: Blocks of text; a class such as "notice" on them is a matter of style.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd figure figcaption td th".split())
ADVERT = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?)(?:$|[\s_-])", re.IGNORECASE)
#: A class or id that names reader comments as a whole.
COMMENTS = re.compile(
    r"(?:(?:article|post|reader|user)s?[_-]?)?(?:comments?|replies|respond|disqus)"
    r"(?:[_-]?(?:area|block|body|box|container|content|form|items?|list|section|text|thread|wrap(?:per)?|\d+))*",
    re.IGNORECASE)


#: An article with a smaller share of the dense text is a teaser beside the content.
LEAST_ARTICLE = 0.25


class PageLines(HTMLParser):
    """Collects a page's lines as pieces of text, each with its region.

    Regions are articles, main elements and all elements with ``marks``: what may make them
    a notice. They are numbered in order of their start.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []
        self.times_open: Counter[str] = Counter()
        self.comments: set[int] = set()
        self.region, self.hidden = 0, 0
        self.parents, self.tags_of = [0], [""]
        self.marks: list[frozenset[str]] = [frozenset()]
        self.pieces: list[tuple[int, str]] = []
        self.tags = 0
        self.blocks: list[tuple[int, list[tuple[int, str]], int]] = []

    def end_line(self) -> None:
        if self.pieces:
            self.blocks.append((self.region, self.pieces, self.tags))
            self.pieces, self.tags = [], 0

    def lines(self, left_out: set[int]) -> list[tuple[int, str, int]]:
        """(region, text, tags) of each line with text outside the regions ``left_out``."""
        out, tags = [], 0
        for region, pieces, count in self.blocks:
            tags += count
            text = " ".join("".join([data for at, data in pieces if at not in left_out]).split())
            if text:
                out.append((region, text, tags))
                tags = 0
        return out

    def marks_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """Class and id names that tell of a notice; other marks count for this element only."""
        if tag in ("html", "body", "article", "main"):
            return set()
        own = f"<{len(self.parents)}>"
        marks = {own} if tag == "form" else set()
        names = ADVERT if tag in TEXT_BLOCKS else NOTICE
        for name, value in attrs:
            if name in ("class", "id") and value and tag not in INLINE and names.search(value):
                marks.update(word for word in value.split() if names.search(word))
            if name == "hidden" or name == "role" and value in ROLES:
                marks.add(own)
        return marks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
            if self.open and self.open[-1][0] == tag and tag in CLOSED_BY_BLOCK:
                self.close_element(len(self.open) - 1)
        if tag in VOID:
            return
        self.open.append((tag, self.region, self.hidden))
        self.times_open[tag] += 1
        if self.hidden or tag in HIDDEN or (
                tag == "header" and not self.times_open["article"] and not self.times_open["main"]):
            self.hidden += 1
            return
        marks = self.marks_of(tag, attrs)
        comments = tag not in INLINE and tag not in ("html", "body", "main") and any(
            COMMENTS.fullmatch(word) for name, value in attrs if name in ("class", "id") and value
            for word in value.split())
        if comments:
            self.comments.add(len(self.parents))
        if marks or comments or tag in ("article", "main"):
            self.parents.append(self.region)
            self.tags_of.append(tag)
            self.marks.append(frozenset(marks))
            self.region = len(self.parents) - 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if not self.times_open[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.close_element(at)
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def close_element(self, at: int) -> None:
        _, self.region, self.hidden = self.open[at]
        self.times_open.subtract(tag for tag, *_ in self.open[at:])
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append((self.region, data))

    def last_inside(self) -> list[int]:
        """The last region within each region; those between are within it too."""
        out = list(range(len(self.parents)))
        for region in range(len(out) - 1, 0, -1):
            out[self.parents[region]] = max(out[self.parents[region]], out[region])
        return out

    def within(self, outer: set[int]) -> set[int]:
        """The regions of ``outer`` and all inside them."""
        out = set(outer)
        for region in range(1, len(self.parents)):
            if self.parents[region] in out:
                out.add(region)
        return out


def smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing whose weights sum to one at the edges too."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total = np.convolve(values, kernel)[reach:reach + len(values)]
    return total / np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]


def split_point(values: np.ndarray) -> float:
    """Threshold between the two clusters of ``values`` (two means, from the extremes)."""
    low, high = float(values.min()), float(values.max())
    while True:
        cut = (low + high) / 2
        below = values[values < cut]
        if not len(below) or len(below) == len(values):
            return cut
        means = float(below.mean()), float(values[values >= cut].mean())
        if means == (low, high):
            return cut
        low, high = means


def dense_text(page: PageLines, lines: list[tuple[int, str, int]]) -> list[int]:
    """Characters of dense text in each region, with all inside it."""
    lengths = np.array([len(text) for _, text, _ in lines], float)
    ratios = smoothed(lengths / np.maximum([tags for *_, tags in lines], 1))
    out = [0] * len(page.parents)
    for (region, text, _), high in zip(lines, ratios >= split_point(ratios)):
        if high:
            out[region] += len(text)
    for region in range(len(out) - 1, 0, -1):
        out[page.parents[region]] += out[region]
    return out


def notices(page: PageLines, lines: list[tuple[int, str, int]]) -> set[int]:
    """Regions to leave out: those with marks, none of which covers most of the content.

    The content is the longest article, else the main element, else the page.
    """
    dense, last = dense_text(page, lines), page.last_inside()
    article = max((r for r, tag in enumerate(page.tags_of) if tag and dense[r] >= LEAST_ARTICLE * dense[0]
                   and tag in ("article", "main")),
                  key=lambda r: (page.tags_of[r] == "article", dense[r], r), default=0)
    covered: dict[str, int] = defaultdict(int)
    upto: dict[str, int] = {}
    for region, marks in enumerate(page.marks):
        inside = dense[region] if article <= region <= last[article] else (
            dense[article] if region < article <= last[region] else 0)
        for mark in marks:
            if region > upto.get(mark, 0):  # not inside another region with this mark
                covered[mark] += inside
                upto[mark] = last[region]
    return page.within({region for region, marks in enumerate(page.marks)
                        if marks and all(covered[mark] <= dense[article] / 2 for mark in marks)})


def main_text(html: str | None) -> str:
    """The page's content blocks, one per line; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    left_out = page.within(page.comments)
    lines = page.lines(left_out)
    if lines and any(page.marks):
        lines = page.lines(left_out | notices(page, lines))
    if not lines:
        return ""
    dense, last = dense_text(page, lines), page.last_inside()
    best = max((r for r, tag in enumerate(page.tags_of) if tag in ("article", "main")),
               key=lambda r: (dense[r], r), default=0)
    if best and dense[best] >= dense[0] / 2:
        lines = [line for line in lines if best <= line[0] <= last[best]]
    return "\n".join(text for _, text, _ in lines)


def extract_text(pages: DataFrame, keys: list[str], html: str = "html") -> DataFrame:
    """One row per page: the ``keys`` columns, ``text`` and ``n_chars`` (its code points).

    NULL and empty pages give an empty text. Other columns are left out.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(keys))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keys)], pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], [*keys, "text", "n_chars"])

    types = [f"`{key}` {pages.schema[key].dataType.simpleString()}" for key in keys]
    return pages.select(*keys, html).mapInArrow(
        extract, ", ".join([*types, "text string", "n_chars long"]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_text(read_table(spark, root, "pages"), ["page_id", "url"])
