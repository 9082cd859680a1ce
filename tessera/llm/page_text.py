"""Main text of web pages: page parts told by their markup, and lines shared with the nearest page of the host."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .url_rules import address_parts

ARTICLE = {"article", "main"}
# Elements that never hold main text, and those that don't outside an article.
LEFT_OUT = {
    "head", "script", "style", "noscript", "template", "svg", "iframe", "object", "nav", "aside", "footer", "form",
    "button", "select", "textarea", "menu", "dialog",
}
PAGE_PARTS = {"header"}
# Names that mark such a part as a whole, and words that may stand beside them: "site-footer", but not "has-sidebar" or "share-price".
LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement banner sponsored promo sidebar menu nav navbar breadcrumb breadcrumbs footer cookie cookies consent"
    " notice popup modal newsletter subscribe comment comments replies respond social share related".split()
)
BESIDE_NAMES = set("site page main top bottom left right primary secondary global area bar box list section block container wrapper wrap widget links buttons".split())
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "ol", "p", "pre", "section", "summary", "table", "td", "th", "tr", "ul",
}
# Elements that may lack an end tag: the start tags that end them, and the elements around them whose end does.
ROWS = {"tr", "tbody", "thead", "tfoot"}
OPEN_ENDED = {
    "p": (BLOCKS | {"nav", "aside", "footer", "form", "menu", "dialog"}, BLOCKS | LEFT_OUT),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"} | ROWS, {"table"}),
    "th": ({"td", "th"} | ROWS, {"table"}),
    "tr": (ROWS, {"table"}),
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def names_left_out_part(names: str) -> bool:
    """Whether one of several class names, an id or a role stands for a part without main text."""
    words = [set(re.split("[_-]+", name)) for name in names.lower().split()]
    return any(found & LEFT_OUT_NAMES and found <= LEFT_OUT_NAMES | BESIDE_NAMES for found in words)


class Line(NamedTuple):
    text: str
    in_article: bool


class PageLines(HTMLParser):
    """Collects the text blocks of a page that its markup doesn't mark as something else than main text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.articles = 0
        self.skipped: list[str] = []
        self.by_name = False
        self.found_article = False

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append(Line(text, self.articles > 0))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped and self.by_name and tag in ARTICLE and not self.found_article:
            self.skipped = []  # What holds the article is no part to leave out, whatever its name.
        if self.skipped:
            enders, around = OPEN_ENDED.get(self.skipped[0], ((), ()))
            if len(self.skipped) > 1 or tag not in enders:
                if tag == self.skipped[0] or tag in around:
                    self.skipped.append(tag)
                return
            self.skipped = []
        names = [value for key, value in attrs if value and key in ("class", "id", "role")]
        outside = tag in PAGE_PARTS and not self.articles
        named = tag not in ARTICLE | VOID | {"html", "body"} and any(map(names_left_out_part, names))
        if tag in LEFT_OUT or outside or named:
            self.end_block()
            self.skipped, self.by_name = [tag], named and tag not in LEFT_OUT
        elif tag in BLOCKS:
            self.end_block()
            self.articles += tag in ARTICLE
            self.found_article |= tag in ARTICLE
        elif tag == "br":
            self.parts.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
                return
            if len(self.skipped) > 1 or tag not in OPEN_ENDED.get(self.skipped[0], ((), ()))[1]:
                return
            self.skipped = []
        if tag in BLOCKS:
            self.end_block()
            self.articles = max(0, self.articles - (tag in ARTICLE))

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)


def page_lines(html: str | None) -> list[Line]:
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.lines


def shared_lines(ours: list[str], theirs: list[str]) -> set[int]:
    """Places in ``ours`` of a longest common subsequence of two lists of lines.

    Each bit of ``row`` stands for one of their lines; it is zero where the
    common subsequence of the lines so far grows. One number is kept for each
    of our lines and read back from the end.
    """
    places: dict[str, int] = {}
    for i, line in enumerate(theirs):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(theirs)) - 1
    rows = [full]
    for line in ours:
        hits = rows[-1] & places.get(line, 0)
        rows.append((rows[-1] + hits | rows[-1] - hits) & full)
    common, at, bit = set(), len(ours), len(theirs) - 1
    while at and bit >= 0:
        if rows[at] >> bit & 1:
            bit -= 1
        elif not rows[at - 1] >> bit & 1:
            at -= 1
        else:
            at, bit = at - 1, bit - 1
            common.add(at)
    return common


def main_text(lines: list[Line], nearest: list[Line]) -> str:
    """The lines without those that the nearest page shares.

    Lines inside a marked article stay even if they are shared: two articles
    may quote the same passage.
    """
    shared = shared_lines([line.text for line in lines], [line.text for line in nearest])
    return "\n".join(line.text for i, line in enumerate(lines) if line.in_article or i not in shared)


class Page(NamedTuple):
    page_id: int
    url: str
    host: str
    path: str
    lines: list[Line]


def nearest_page(page: Page, *others: Page | None) -> list[Line]:
    """Lines of the neighbour of the same host whose path has the longest beginning in common with the page's.

    The neighbours have other lines than the page: a copy can't tell what is its own.
    """
    near = [other for other in others if other and other.host == page.host]
    return max(near, key=lambda other: len(commonprefix([page.path, other.path]))).lines if near else []


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Pages are ordered by host and path, so that the nearest page is a
    neighbour, and a host of any size can spread over many tasks. Neighbours
    with the same lines count as one page, so copies of a page all keep what
    is theirs. A task holds the lines of three different pages at a time. Null
    and empty pages have an empty text; repeated rows each get their result.
    """
    host, path, _ = address_parts(F.col("url"))
    rows = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
    ordered = rows.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[Page | None]:
        for batch in batches:
            for page_id, url, html, host, path in zip(*batch.columns):
                yield Page(page_id.as_py(), url.as_py(), host.as_py(), path.as_py(), page_lines(html.as_py()))
        yield None

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        before: Page | None = None
        copies: list[Page] = []
        for after in parsed(batches):
            if copies and after and (after.host, after.lines) == (copies[0].host, copies[0].lines):
                copies.append(after._replace(lines=copies[0].lines))
                continue
            for page in copies:
                text = main_text(page.lines, nearest_page(page, before, after))
                yield page.page_id, page.url, text, len(text)
            before, copies = copies[-1] if copies else None, [after] if after else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])
        waiting: list[tuple] = []
        size = 0
        for row in texts(batches):
            waiting.append(row)
            size += row[3]
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in waiting], schema)
                waiting, size = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in waiting], schema)

    return ordered.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, sf_dir, "pages"))
