"""The main text of web pages.

The standard library's parser streams a page's tags and text, which become lines: one for
each block of text.  A line's ratio is its characters outside links over its tags.  The
ratios are smoothed with a Gaussian over neighbouring lines and cut into a low and a high
cluster; the high lines show which regions of the page hold its text, and these are taken
whole.  Menus, notices, forms and the like, known by their elements or class names, are no lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.tasks import map_batches, slices

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th
thead title tr ul""".split())

#: Elements without a content, and so without an end.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose text is never a page's own.
UNREAD = frozenset("""aside button canvas datalist dialog footer head iframe menu nav noscript object script search select style
svg template textarea title""".split())

#: First or last words of class names, ids and roles of what surrounds a text.
SURROUNDINGS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies discussion disqus footer gdpr menu modal nav navbar navigation newsletter notice notices overlay pager pagination
popup promo promoted promotion related replies reply respond responses search share sharing sidebar skip social sponsor sponsored subscribe
toolbar widget widgets""".split())

#: Words that turn a class name into a statement about the page, as in 'no-sidebar' or 'comments-open'.
STATEMENTS = frozenset("closed has hidden no off on open with without".split())

#: Elements whose text belongs together whatever their inner structure.
WHOLE = frozenset(("article", "main"))

#: Elements that no article lies in; one that begins there shows that their end is missing.
OUTSIDE = frozenset(("footer", "header", "menu", "nav"))

#: Elements that are no region of their own but parts of the text around them.
PARTS = frozenset("""address blockquote caption center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol p pre summary
table tbody td tfoot th thead tr ul""".split())

#: Standard deviation of the smoothing, in lines.
SPREAD = 1.0

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def surrounds(attributes: list[tuple[str, str | None]]) -> bool:
    """Whether an element's class, id or role says that it is a menu, an advert, a comment or the like."""
    for key, value in attributes:
        if value and key in ("class", "id", "role"):
            for name in value.split():
                parts = [x.lower() for x in _NAME_PARTS.findall(name)]
                if parts and not STATEMENTS & {parts[0], parts[-1]} and SURROUNDINGS & {parts[0], parts[-1]}:
                    return True
    return False


@dataclass
class Line:
    """A block of text: its region, whether an article or main element holds it, whether a form does,
    its pieces, tags and characters in links."""

    region: int
    whole: bool
    form: bool
    pieces: list[str] = field(default_factory=list)
    tags: int = 1
    linked: int = 0


class LineParser(HTMLParser):
    """Collects a page's lines.  Elements left open end with the element around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open: list[tuple[str, int, bool, bool, bool]] = []  # name, region, in a whole, in a form, unread
        self._inner: tuple[int, bool, bool, bool] = (0, False, False, False)
        self._regions, self._links, self._line = 0, 0, None

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._links += 1
        if tag == "br" and self._line:
            self._line.pieces.append(" ")
        if self._line:
            self._line.tags += 1
        if tag in EMPTY:
            if tag == "hr":
                self._line = None
            return
        if tag in WHOLE and self._inner[3]:
            self._end_outside()
        region, whole, form, unread = self._inner
        known = tag in BLOCKS or tag in UNREAD
        if known:
            self._line = None
        unread = unread or tag in UNREAD or (tag == "header" and not whole) or (tag not in ("html", "body", "main") and surrounds(attributes))
        if not known and unread == self._inner[3]:
            return  # text in line goes on
        if not whole and tag in BLOCKS and tag not in PARTS:
            self._regions += 1
            region = self._regions
        self._open.append((tag, *self._inner))
        self._inner = region, whole or tag in WHOLE, form or tag == "form", unread

    def _end_outside(self) -> None:
        """End the element that keeps the text from being read, if it can't hold an article."""
        states = [x[4] for x in self._open[1:]] + [self._inner[3]]
        i = states.index(True)
        if self._open[i][0] in OUTSIDE:
            self._inner = self._open[i][1:]
            del self._open[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = max(0, self._links - 1)
        if self._line:
            self._line.tags += 1
        if tag in BLOCKS:
            self._line = None
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                self._inner = self._open[i][1:]
                del self._open[i:]
                self._links = self._links if tag not in BLOCKS else 0
                break
            if self._open[i][0] in BLOCKS and tag not in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        region, whole, form, unread = self._inner
        if unread:
            return
        if not self._line:
            if data.isspace():
                return
            self._line = Line(region, whole, form)
            self.lines.append(self._line)
        self._line.pieces.append(data)
        if self._links:
            self._line.linked += len(data.strip())


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Gaussian means over neighbouring lines; beyond the first and last line there are none."""
    near = np.arange(-3, 4)
    weights = np.exp(-(near / SPREAD) ** 2 / 2)
    total = lambda x: np.convolve(np.r_[np.zeros(3), x, np.zeros(3)], weights, "valid")
    return total(ratios) / total(np.ones(len(ratios)))


def threshold(values: np.ndarray) -> float:
    """The middle between the means of a low and a high cluster."""
    cut = (values.min() + values.max()) / 2
    for _ in range(20):
        high = values >= cut
        if high.all():
            return cut
        before, cut = cut, (values[high].mean() + values[~high].mean()) / 2
        if cut == before:
            break
    return min(cut, values.max())


def main_text(html: str) -> str:
    """A page's main text: its blocks in order, white space as single spaces; empty if it has none."""
    parser = LineParser()
    parser.feed(html)
    parser.close()
    lines = [(line, " ".join("".join(line.pieces).split())) for line in parser.lines]
    lines = [x for x in lines if x[1]]
    lines = [x for x in lines if not x[0].form] or lines
    lines = [x for x in lines if x[0].whole] or lines
    if not lines:
        return ""
    values = smoothed(np.array([max(0, len(text) - line.linked) / line.tags for line, text in lines]))
    chosen = {lines[i][0].region for i in np.flatnonzero(values >= threshold(values))}
    kept = [line.region in chosen for line, _ in lines]
    return " ".join(text for (_, text), keep in zip(lines, kept) if keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Every page's page_id, url, text and n_chars (code points).  A null or empty html has an
    empty text; repeated rows stay."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "html")):
            texts = [main_text(html) for html in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    return map_batches(rows, extract, "page_id bigint, url string, text string, n_chars bigint")
