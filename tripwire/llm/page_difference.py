"""Main text of web pages by differencing each page with its nearest neighbour on the host.

Pages whose urls are next to each other usually come from one template.  Aligning their text lines by longest common
subsequence shows the template: what both have goes.  A page's article element is exempt, as copies of an article
share it, and an exact check by markup then drops menus, adverts and the like that differ from page to page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.url_cascade import url_parts

#: MARKED is around by class words only, outside any article element: an article can still stand in it.
ARTICLE, PLAIN, AROUND, MARKED = "article", "plain", "around", "marked"
#: Elements whose content is never text of the page.
UNSEEN = "script|style|noscript|template|title|textarea|svg|select|iframe|object"
#: Elements that hold something other than the article, wherever they stand.
AROUND_ELEMENTS = {"nav", "footer", "aside", "form", "head", "dialog", "button", "menu"}
#: Names in class, id or role that say the same,
AROUND_WORDS = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies
    disqus footer header menu nav navbar navigation newsletter notice popup promo related replies respond search share sharing
    sidebar social sponsored subscribe toolbar widget""".split())
#: also beside these: site-header is one, but entry-header or share-of-market is not.
BESIDE_WORDS = set("""area bar block bottom box button buttons consent container content form global group icons inner item items left
    links list main mobile outer page panel posts primary region right secondary section site slot top unit wrap wrapper""".split())
#: Elements that can hold others and so have to be matched with their ends.
HOLDERS = AROUND_ELEMENTS | {"article", "main", "header", "section", "div", "ul", "ol", "dl", "table", "figure", "blockquote", "body", "html"}
#: Elements that end a line of text, besides the holders.
BREAKS = {"p", "li", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "td", "th", "caption", "figcaption", "pre", "hr",
          "address", "details", "summary", "fieldset", "legend", "option"}

MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<({UNSEEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[/a-z][^>]*\Z|([^<]+|<)""", re.I | re.S)
NAMED = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")


class Line(NamedTuple):
    text: str
    place: str


def _named_around(attributes: str) -> bool:
    names = " ".join(m.strip("\"'") for m in NAMED.findall(attributes)).lower().split()
    parts = [{part for part in re.split(r"[\W\d_]+", name) if part} for name in names]
    return any(own & AROUND_WORDS and own <= AROUND_WORDS | BESIDE_WORDS for own in parts)


def _place(tag: str, named_around: bool, outer: str, in_article: bool) -> str:
    """Where the text in an element stands, given where the element does."""
    if outer == AROUND or tag in AROUND_ELEMENTS:
        return AROUND
    if tag in ("article", "main"):
        return ARTICLE
    if tag in ("body", "html"):
        return outer
    if tag == "header":
        return outer if outer == ARTICLE else AROUND
    if named_around:
        return AROUND if in_article else MARKED
    return outer


def text_lines(html: str) -> list[Line]:
    """Lines of text that a page shows, each with its place; white space is single, references are decoded.

    An article inside containers that class words mark as around it, such as teasers or a whole layout named after
    its sidebar, is one only if no other article of the page has fewer such containers.
    """
    lines: list[Line] = []
    marks: list[int] = []
    open_elements: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    around = False  # whether the element that began the line is named as around the article

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(Line(text, AROUND if around else open_elements[-1][1] if open_elements else PLAIN))
            marks.append(sum(named for _, place, named in open_elements if place == MARKED))

    for match in MARKUP.finditer(html):
        _, end, tag, attributes, text = match.groups()
        if text is not None:
            parts.append(text)
            continue
        tag = (tag or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag in BREAKS:
            end_line()
            around = not end and _named_around(attributes)
        elif tag in HOLDERS:
            end_line()
            around = False
            if not end:
                outer = open_elements[-1][1] if open_elements else PLAIN
                named = _named_around(attributes)
                in_article = any(name == "article" for name, *_ in open_elements)
                open_elements.append((tag, _place(tag, named, outer, in_article), named))
            elif tag in (name for name, *_ in open_elements):
                while open_elements.pop()[0] != tag:
                    pass
    end_line()
    fewest = min((n for line, n in zip(lines, marks) if line.place == ARTICLE), default=0)
    return [Line(line.text, AROUND) if line.place == ARTICLE and n > fewest else line for line, n in zip(lines, marks)]


def _prefix_lengths(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Length of the longest common subsequence of ``a`` with each prefix of ``b``, 64 or more columns at a time."""
    places: dict[int, int] = {}
    for k, item in enumerate(b):
        places[item] = places.get(item, 0) | 1 << k
    every = (1 << len(b)) - 1
    row = every  # a zero where the length grows
    for item in a:
        matched = row & places.get(item, 0)
        row = ((row + matched) | (row - matched)) & every
    lengths = [0]
    for bit in bin(row | 1 << len(b))[:2:-1]:
        lengths.append(lengths[-1] + (bit == "0"))
    return lengths


def common_lines(a: Sequence[int], b: Sequence[int]) -> set[int]:
    """Places in ``a`` of a longest common subsequence, in memory that grows with the two lengths only."""
    found: set[int] = set()
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.add(a0)
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.add(a1)
        if a0 == a1 or b0 == b1:
            continue
        if a1 - a0 == 1:
            if a[a0] in b[b0:b1]:
                found.add(a0)
            continue
        middle = (a0 + a1) // 2
        before = _prefix_lengths(a[a0:middle], b[b0:b1])
        after = _prefix_lengths(a[middle:a1][::-1], b[b0:b1][::-1])[::-1]
        cut = b0 + max(range(len(before)), key=lambda k: before[k] + after[k])
        todo += [(a0, middle, b0, cut), (middle, a1, cut, b1)]
    return found


def main_text(lines: Sequence[Line], neighbour: Sequence[Line] | None) -> str:
    """The article of a page, given the page next to it on the host, if there is one."""
    shared: set[int] = set()
    if neighbour:
        numbers: dict[str, int] = {}
        number = lambda own: [numbers.setdefault(line.text, len(numbers)) for line in own]
        shared = common_lines(number(lines), number(neighbour))
    left = [line for k, line in enumerate(lines) if line.place == ARTICLE or k not in shared]
    # The check by markup.  Pages without an article element keep all that is theirs alone, and a page that
    # is its neighbour's copy keeps what both have.
    for kept in ([x for x in left if x.place == ARTICLE], [x for x in left if x.place == PLAIN],
                 [x for x in lines if x.place == PLAIN]):
        if kept:
            return "\n".join(line.text for line in kept)
    return ""


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    lines: list[Line]


def _common_prefix(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages come in order of host and path, so a page's nearest neighbour is the one before or after it."""
    before = page = None
    done: list[tuple] = []

    def finish(page: _Page, *beside: _Page | None) -> None:
        near = [other for other in beside if other and other.host == page.host]
        nearest = max(near, key=lambda other: _common_prefix(other.path, page.path), default=None)
        done.append((page.page_id, page.url, main_text(page.lines, nearest and nearest.lines)))

    def ready() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays(
            [pa.array([row[k] for row in done], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))],
            names=["page_id", "url", "text"])
        done.clear()
        return batch

    for batch in batches:
        for page_id, url, host, path, html in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            after = _Page(page_id, url, host, path, text_lines(html or ""))
            if page:
                finish(page, before, after)
            before, page = page, after
        yield ready()
    if page:
        finish(page, before)
    yield ready()


def extract_articles(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text) of each page: its article, one line a block; empty where there is none.

    Null pages are empty.  Pages with a null or malformed url count as one host.  A page that is alone on its host, or
    in its stretch of the sorted pages, is judged by its markup.  Repeated rows stay.
    """
    parts = url_parts(F.col(url))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), parts["host"].alias("host"),
                        parts["path"].alias("path"), F.col(html).alias("html"))
    order = ["host", "path", "page_id"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _extract, "page_id long, url string, text string")
