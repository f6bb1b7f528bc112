"""The main text of web pages: the article without what surrounds it.

Each page streams through the standard library's HTML parser. Its events cut the
page into lines of running text, and tell which elements hold no article text:
menus, footers, forms and the like, by tag, role, or the words of class and id.
For the lines left, the ratio of text to tags is smoothed with a Gaussian along
the page; lines above its standard deviation are content. The element that holds
nearly all of that content is the article, and all its lines count, short ones too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fidelis.llm.words import slices
from fidelis.sources.tables import read_table

CHUNK = 1 << 20  # characters given to the parser at a time
KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)  # Gaussian of width 1 over five lines
MOST = 0.8  # share of the content that an element must hold to be entered

# Elements that end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
CONTAINERS = frozenset(("html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "center", "form"))
# Elements that a new one of the same kind closes.
SELF_CLOSING = frozenset(("p", "li", "dt", "dd", "tr", "td", "th", "option"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements without article text.
DROPPED = frozenset(
    "aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg template"
    " textarea title".split()
)
# Words of a class or id that mark the same kinds of elements.
MARKS = frozenset(
    "ad ads adsense advert advertisement banner breadcrumb breadcrumbs consent cookie cookies disclaimer footer gdpr header login"
    " masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promotion recommended"
    " related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_MARKS = frozenset(("comment", "comments", "commentlist", "disqus", "replies", "respond"))
ROLES = frozenset(("alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "menu", "navigation", "search"))
MARK = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An open or closed element; ``content`` counts the characters of content lines in it."""

    __slots__ = ("tag", "parent", "dropped", "comments", "content", "lines")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, comments: bool = False):
        self.tag, self.parent, self.dropped, self.comments = tag, parent, dropped, comments
        self.content = self.lines = 0

    def chain(self) -> Iterator[Element]:
        at = self
        while at is not None:
            yield at
            at = at.parent


class PageLines(HTMLParser):
    """Cuts a page into lines: (text, tags, characters inside links, element)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", None)]
        self.lines: list[tuple[str, int, int, Element]] = []
        self.text: list[str] = []
        self.tags = self.linked = self.links = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, max(self.tags, 1), self.linked, self.open[-1]))
        self.text, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            top = self.open[-1].tag
            if top == "p" or (top == tag and tag in SELF_CLOSING):
                self.open.pop()
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links += 1
        self.tags += 1
        if tag in VOID:
            return
        dropped, comments = tag in DROPPED, False
        if attrs:
            given = dict(attrs)
            words = {w.lower() for w in MARK.findall(f"{given.get('class') or ''} {given.get('id') or ''}")}
            comments = not words.isdisjoint(COMMENT_MARKS)
            hidden = "hidden" in given or given.get("role") in ROLES or not words.isdisjoint(MARKS)
            dropped |= comments or (hidden and tag not in ("html", "body", "main", "article"))
        if tag in ("article", "main") and not dropped:
            # What holds the article is no menu or form, whatever its name; comments may hold articles of their own.
            above = list(self.open[-1].chain())
            if not any(e.comments for e in above):
                for e in above:
                    e.dropped = False
        if tag in BLOCKS or dropped:
            self.open.append(Element(tag, self.open[-1], dropped, comments))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "a":
            self.links = max(self.links - 1, 0)
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.end_line()
                del self.open[depth:]
                break
            if tag not in BLOCKS and self.open[depth].tag in BLOCKS:
                break  # a stray end tag closes no block around it

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.links:
            self.linked += len(data)

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # as browsers do; the default stops at unknown ones


def _is_boilerplate(line: tuple[str, int, int, Element]) -> bool:
    tags = [e for e in line[3].chain() if e.dropped]
    if not tags:
        return False
    # The headings in an article's own header belong to it.
    inside = {e.tag for e in line[3].chain()}
    return not (inside & HEADINGS and "article" in inside and all(e.tag == "header" for e in tags))


def main_text(html: str | None) -> str:
    """The article's blocks, joined by empty lines; empty for a page without text."""
    page = PageLines()
    for at in range(0, len(html or ""), CHUNK):
        page.feed(html[at : at + CHUNK])
    page.close()
    page.end_line()
    lines = [x for x in page.lines if not _is_boilerplate(x)]
    if not lines:
        return ""
    sizes = np.array([len(x[0]) for x in lines], float)
    ratios = (sizes - np.minimum([x[2] for x in lines], sizes)) / [x[1] for x in lines]
    smooth = np.convolve(ratios, KERNEL, "full")[2:-2] / np.convolve(np.ones(len(lines)), KERNEL, "full")[2:-2]
    elements: dict[int, Element] = {}
    for line, size, is_content in zip(lines, sizes, smooth >= smooth.std()):
        for e in line[3].chain():
            e.lines += 1
            if is_content:
                e.content += size
            elements[id(e)] = e

    # From the whole page down, as long as one element inside holds nearly all the content.
    inner: dict[int, Element] = {}
    for e in elements.values():
        if e.parent is not None and e.tag in CONTAINERS and e.lines > 1 or e.tag == "article":
            outer = e.parent
            while outer.parent is not None and outer.tag not in CONTAINERS:
                outer = outer.parent
            if id(outer) not in inner or inner[id(outer)].content < e.content:
                inner[id(outer)] = e
    region = page.open[0]
    while region.tag != "article" and id(region) in inner and inner[id(region)].content >= MOST * region.content:
        region = inner[id(region)]

    kept, before = [], True
    for text, _, linked, element in lines:
        chain = list(element.chain())
        if region in chain:
            before = False
            if region.tag == "article" or linked < len(text):  # outside of articles, mere links are menus
                kept.append(text)
        elif before and any(e.tag == "h1" for e in chain):
            kept.append(text)  # the title may stand above the article
    return "\n\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            texts = [main_text(h) for h in part["html"].to_pylist()]
            columns = [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``text``, the main text of each page, and its length in characters.

    ``pages`` has page_id (long), url and html; other columns are ignored. Every row gives one row, repeated ones
    too. A null or empty page, or one without an article, has an empty text. Character references are decoded,
    white space within a block becomes one space, and blocks are joined by an empty line. Pages are parsed one
    at a time, so memory follows the longest page.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page of the pages table."""
    return extract_pages(read_table(spark, base_dir, "pages"))
