"""The main text of web pages, found by how much text their lines hold per tag.

The standard library's parser reads a page as a stream of events.  Each block element,
and each line break between blocks, starts a new line; a line knows its text, the tags
inside it, how much of it is links, and the elements around it.  The ratio of text to
tags is smoothed over neighbouring lines by a Gaussian, and lines above a threshold set by
the page's own spread are its content.  The region is the smallest element that holds
most of the content; it is returned whole, so short paragraphs between long ones stay.

Lines that are never an article's own text are set aside by what the page says about
them: elements such as ``nav`` or ``form``, roles, and words in class names and ids.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Width of the Gaussian, in lines.
SMOOTHING = 1.0
#: A line is content if its smoothed ratio exceeds this part of the page's standard deviation.
THRESHOLD = 0.5
#: The region holds at least this part of the content's text.
COVERAGE = 0.8

UNSEEN = frozenset("script style noscript template head title svg math iframe object canvas select textarea button datalist audio video".split())
ASIDE = frozenset("nav footer aside form dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | ASIDE | frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure header hgroup hr html li"
    " main ol p pre search section summary table tbody td tfoot th thead tr ul caption legend option".split()
)
#: A start tag of the first kind ends an open element of the second, as browsers do.
IMPLIED_ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar toolbar dialog alertdialog alert tablist".split()
)
#: Words of class names and ids that mark what is not the article.
MARKS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager masthead topbar toolbar header footer"
    " sidebar aside rail widget widgets related recommended recommendations teaser teasers trending share sharing social"
    " ad ads adv advert adverts advertisement advertisements advertising adsense banner sponsor sponsored promo promotion"
    " cookie cookies consent gdpr notice notices notification alert popup modal overlay paywall newsletter subscribe"
    " subscription signup login search form comment comments commentlist disqus discussion respond reply replies reviews"
    " copyright disclaimer skip hidden".split()
)
#: With one of these, a class name speaks of the page's layout: "with-sidebar", "no-comments".
LAYOUT = frozenset("has with without no is js wrapper container layout page".split())
PARAGRAPHS = HEADINGS | {"p"}
LISTS = frozenset({"ul", "ol", "dl", "table"})
TEXT_ONLY = PARAGRAPHS | {"li", "td", "pre", "blockquote"}
_TAG_START = re.compile("<[a-zA-Z/!?]")
#: "post-header" and the like hold an article's title.
ARTICLE = frozenset("article post entry story content".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    aside: bool = False

    def __post_init__(self) -> None:
        above = self.parent
        self.depth: int = above.depth + 1 if above else 0
        self.heading: bool = self.tag in HEADINGS or bool(above and above.heading)
        #: The page part's or article's own header around this element.
        self.header: Element | None = self if self.tag == "header" else above.header if above else None
        self.in_article: bool = self.tag in ("article", "main") or bool(above and above.in_article)


@dataclass(eq=False)
class Line:
    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    tags: int = 0
    text: str = ""

    def finish(self) -> str:
        self.text = " ".join("".join(self.parts).split())
        return self.text


def _marked(attributes: list[tuple[str, str | None]]) -> bool:
    """Whether an element's own attributes say that it is not the article."""
    for name, value in attributes:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "role" and (value or "").strip().lower() in ROLES:
            return True
        if name in ("class", "id"):
            for label in (value or "").split():
                words = {w.lower() for w in _WORD.findall(label)}
                found = words & MARKS
                if found and not words & LAYOUT and not (found == {"header"} and words & ARTICLE):
                    return True
    return False


class _Lines(HTMLParser):
    """Collects a page's lines from the parser's events."""

    def __init__(self, marks: bool):
        super().__init__(convert_charrefs=True)
        self.marks = marks
        self.element = Element("")
        self.elements = [self.element]
        self.open: Counter[str] = Counter()
        self.lines: list[Line] = [Line(self.element)]
        self.unseen: list[str] = []
        self.links = 0

    def _new_line(self) -> None:
        if self.lines[-1].parts:
            self.lines.append(Line(self.element))
        else:
            self.lines[-1].element = self.element

    def _end(self, tags: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` lies around it."""
        if not any(self.open[tag] for tag in tags):
            return
        ended = self.element
        while ended.tag not in tags:
            if ended.tag in within:
                return
            ended = ended.parent
        while self.element is not ended.parent:
            self.open[self.element.tag] -= 1
            self.element = self.element.parent
        self.links = 0
        self._new_line()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            if tag == self.unseen[-1] and tag not in VOID:
                self.unseen.append(tag)
            return
        if tag in UNSEEN:
            self.unseen.append(tag)
            return
        self.lines[-1].tags += 1
        if tag == "br":
            self.lines[-1].parts.append("\n")
        elif tag == "a":
            self.links = 1
        elif tag in BLOCKS:
            self._end(PARAGRAPHS, BLOCKS - PARAGRAPHS)
            if tag in IMPLIED_ENDS:
                self._end(IMPLIED_ENDS[tag], LISTS)
            if tag in VOID:
                self._new_line()
                return
            above = self.element
            aside = above.aside or tag in ASIDE or tag == "header"
            if tag in HEADINGS and above.header:
                # An article's own header holds its title beside dates and names.
                aside = above.header.parent.aside or not above.in_article
            if self.marks and tag not in ("html", "body", "main"):
                aside = aside or _marked(attributes)
            self.element = Element(tag, above, aside)
            self.elements.append(self.element)
            self.open[tag] += 1
            self._new_line()

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        # Only void elements end themselves; for others browsers ignore the slash.
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.pop()
            return
        self.lines[-1].tags += 1
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self._end({tag})

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.lines[-1].parts.append(data)
            self.lines[-1].linked += self.links * len(data.strip())


def _closed(html: str) -> str:
    """The page without what its end cuts off: a last tag, and comments that never end.

    The parser would look for their ends again and again, which takes very long on bad pages.
    """
    end = html.rfind("-->") + 1
    html = html[:end] + html[end:].replace("<!--", "<!---->")
    end = html.rfind(">") + 1
    cut = _TAG_START.search(html, end)
    return html[: cut.start()] if cut else html


def page_lines(html: str, marks: bool = True) -> tuple[list[Line], list[Element]]:
    """Lines with visible text that could be the article's, and all elements, in page order."""
    parser = _Lines(marks)
    parser.feed(_closed(html))
    parser.close()
    lines = [line for line in parser.lines if not line.element.aside and line.finish()]
    return lines, parser.elements


def content_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines have a high ratio of text to tags, after smoothing over neighbours."""
    ratio = lengths / np.maximum(tags, 1)
    reach = int(np.ceil(3 * SMOOTHING))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    # At the page's ends the kernel counts only the lines that exist.
    smooth = np.convolve(ratio, kernel)[reach:-reach] / np.convolve(np.ones(len(ratio)), kernel)[reach:-reach]
    return smooth >= min(THRESHOLD * ratio.std(), smooth.max())


def _region(lines: list[Line], elements: list[Element], weights: np.ndarray) -> Element:
    """The deepest element that holds most of the lines' weight, or the article around it."""
    held = dict.fromkeys(elements, 0)
    for line, weight in zip(lines, weights):
        held[line.element] += int(weight)
    for element in reversed(elements[1:]):
        held[element.parent] += held[element]
    enough = COVERAGE * held[elements[0]]
    best = max((e for e in elements if held[e] >= enough), key=lambda e: e.depth)
    around = best
    while around.parent and around.tag != "article":
        around = around.parent
    if around.parent:
        return around
    while best.tag in TEXT_ONLY:
        best = best.parent
    return best


def main_text(html: str) -> str:
    """A page's article, its blocks joined by single spaces; empty if it has none."""
    # A page whose class names set everything aside is read without them.
    lines, elements = page_lines(html)
    if not lines:
        lines, elements = page_lines(html, marks=False)
    if not lines:
        return ""
    lengths = np.array([len(line.text) for line in lines])
    linked = np.array([line.linked for line in lines])
    content = content_lines(np.maximum(lengths - linked, 0), np.array([line.tags for line in lines]))
    prose = content & (2 * linked <= lengths)
    content = prose if prose.any() else content
    region = _region(lines, elements, lengths * content)
    inside = {region}
    for element in elements:
        if element.parent in inside:
            inside.add(element)
    kept = [(line, c) for line, c in zip(lines, content) if line.element in inside]
    if region.tag not in ("article", "main"):
        # Nothing marks where the article ends, so its first and last lines are content or its title.
        while not kept[-1][1]:
            kept.pop()
        first = next(i for i, (_, c) in enumerate(kept) if c)
        while first and kept[first - 1][0].element.heading:
            first -= 1
        kept = kept[first:]
    return " ".join(line.text for line, _ in kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("page_id"),
                batch.column("url"),
                pa.array(texts, pa.string()),
                pa.array([len(t) for t in texts], pa.int64()),
            ],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page's ``html``, with ``page_id``, ``url`` and ``n_chars``.

    Character references are decoded and white space inside a block becomes one space.
    A null or empty page, or one without an article, has an empty text.  Markup that
    is cut off or never closed is read as a browser would.  Each row has its own result,
    repeated rows too; other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
