"""Main text of web pages, by structure and by comparison with sibling pages.

A site's pages come from templates, so text that two neighbouring pages share belongs to
the template. Pages are put in order of host and URL path, each is paired with the nearer
of its two neighbours, their lines are aligned by longest common subsequence, and shared
lines are deleted. Pages that mark their article up (``article`` or ``main``) say
themselves what their text is: there the lines inside it are the text, even if a copy of
the article stands next to it, and all others are template.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postrade.llm.words import slices

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)>"""
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements that start and end a line of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Blocks that hold other blocks; the rest of the page stays readable if one isn't closed.
CONTAINERS = set("article aside dialog div fieldset footer form header main menu nav ol section select table ul".split())
TEMPLATE_ELEMENTS = set("aside button dialog footer form menu nav select".split())
ARTICLE_ELEMENTS = {"article", "main"}
# Words in the class, id or role of an element that make it no part of the article.
TEMPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo "
    "promoted related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "widget".split()
)
COMMENT_NAMES = set("comment comments disqus replies reply respond".split())
# Names of wrappers that say what a page has, not what the element is.
_LAYOUT = re.compile(r"(?<![\w-])(?:(?:has|with|without|no)[-_][\w-]+|comments?[-_](?:open|closed)(?![\w-]))")
# A neighbour that shares more than this part of a page's lines may be an edited copy of it,
# so one with less in common is preferred.
MAX_SHARED = 0.9


@dataclass(frozen=True)
class Line:
    text: str
    in_article: bool


def page_lines(html: str) -> list[Line]:
    """Lines of text in page order, without those in elements that are template by their
    tag or name. White space in a line is one space; empty lines are left out.

    A form or a named element may wrap the whole page. If every article lies in such
    elements, those around the outermost articles don't count, unless the page has more
    text outside them.
    """
    lines, wrappers = _lines(html, 0)
    if wrappers:
        inner = [line for line in _lines(html, wrappers)[0] if line.in_article]
        if sum(len(line.text) for line in inner) > sum(len(line.text) for line in lines):
            return inner
    return lines


def _lines(html: str, wrappers: int) -> tuple[list[Line], int]:
    """The lines, where articles in just so many template elements are free of them, and
    the smallest number of such elements around an article."""
    lines: list[Line] = []
    held: list[str] = []
    # Open containers: tag, number of template elements around their text, whether they are
    # in an article, whether they are in a part that never wraps a page's article.
    open_: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    around: list[int] = []
    at = 0

    def end_line() -> None:
        if held and (text := " ".join(unescape("".join(held)).split())):
            lines.append(Line(text, open_[-1][2]))
        held.clear()

    for tag in _TAG.finditer(html):
        if tag.start() > at and not open_[-1][1]:
            held.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            held.append(" ")
        if name not in BLOCKS and name not in TEMPLATE_ELEMENTS:
            continue
        end_line()
        if name not in CONTAINERS:
            continue
        if tag[2]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == name), None)
            if depth is not None:
                del open_[depth:]
        else:
            _, marks, article, apart = open_[-1]
            names = {w for n in _NAMES.findall(tag[4]) for w in re.split(r"[^a-z]+", _LAYOUT.sub(" ", n.lower()))} if tag[4] else set()
            element = name in TEMPLATE_ELEMENTS or name == "header" and not article
            template = element or bool(names & TEMPLATE_NAMES)
            apart = apart or element and name != "form" or bool(names & COMMENT_NAMES)
            if name in ARTICLE_ELEMENTS and not (article or apart or template):
                around.append(marks)
                marks = 0 if marks == wrappers else marks
            open_.append((name, marks + template, article or name in ARTICLE_ELEMENTS, apart))
    if at < len(html) and not open_[-1][1]:
        held.append(html[at:])
    end_line()
    return lines, min(around, default=0)


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    places: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    # The longest rising run of places in b, with the place in a each came from.
    ends: list[int] = []
    last: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            node = (i, last[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                last.append(node)
            else:
                ends[k], last[k] = j, node
    found, node = set(), last[-1] if last else None
    while node:
        found.add(node[0])
        node = node[1]
    return found


def main_text(lines: list[Line], neighbours: list[list[Line]]) -> str:
    """The lines that are the page's own, joined by blank lines. ``neighbours`` come
    nearest first. The page is compared with the first that differs in a fair part of its
    lines, else with the one that leaves most; a neighbour that leaves none is a copy."""
    if any(line.in_article for line in lines):
        return "\n\n".join(line.text for line in lines if line.in_article)
    texts = [line.text for line in lines]
    own: list[str] = []
    for neighbour in neighbours:
        shared = shared_lines(texts, [line.text for line in neighbour])
        own = max(own, [t for i, t in enumerate(texts) if i not in shared], key=len)
        if len(shared) <= MAX_SHARED * len(texts):
            break
    return "\n\n".join(own or texts)


def _common_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages come in order of host and path; each waits for the next page of other content.
    Of copies in a row only the ids and URLs are held."""
    before = page = None
    rows: list[tuple] = []

    def finish(after: tuple | None) -> None:
        copies, host, path, lines = page
        near = [p for p in (before, after) if p is not None and p[1] == host and host is not None]
        near.sort(key=lambda p: -_common_start(p[2], path))
        text = main_text(lines, [p[3] for p in near])
        rows.extend((*copy, text) for copy in copies)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        ids, urls, texts = zip(*rows)
        columns = [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    for batch in slices(batches, "html"):
        for page_id, url, host, path, html in zip(*(c.to_pylist() for c in batch.columns)):
            following = ([(page_id, url)], host, path, page_lines(html or ""))
            if page is not None and host is not None and page[1] == host and page[3] == following[3]:
                page[0].append((page_id, url))
                continue
            if page is not None:
                finish(following)
            before, page = page, following
        if rows:
            yield batch_of(rows)
            rows.clear()
    if page is not None:
        finish(None)
        yield batch_of(rows)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages``.

    Reads ``page_id``, ``url`` and ``html``. The text's blocks are joined by blank lines;
    it is empty for null or empty html and for pages that are all template. A page
    without a usable URL, or alone on its host, is judged by its structure only. Pages at
    either end of a task's range have one neighbour to be compared with, not two. Hosts
    are dealt to tasks by ranges of paths, so a large one is spread over many.
    """
    address = F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]+)([^?#]*)", 1)
    path = F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]+)([^?#]*)", 2)
    placed = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.lower(F.when(address != "", address)).alias("host"),
        F.coalesce(F.regexp_replace(path, r"(/|/index)?(\.html?)?$", ""), F.lit("")).alias("path"),
        "html",
    )
    ordered = placed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInArrow(_extracted, "page_id long, url string, text string")
