"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page as events.  Block elements end a
line; each line has a ratio of text to tags.  Ratios are smoothed along the
page, and lines above a threshold taken from the page's own ratios are
content.  The smallest element that holds all of the content is the article, and
all its lines belong to it, also short ones, save those of elements that surround
articles.  Such an element counts as surroundings only while the content lies elsewhere.
Where no tag marks the article, parts without content that mostly consist of links are menus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.context import read_table, ship_package

#: Elements whose text is never read.
EXCLUDED = frozenset("title script style noscript template iframe object svg button select textarea".split())
#: Elements of links, which never hold an article, and others that mostly surround one.
LINKS = frozenset("nav menu".split())
AROUND = LINKS | frozenset("footer aside form dialog".split())
#: Elements that can hold an article or a part of the page around it.
CONTAINERS = frozenset("html body main article section div header table tbody tr td blockquote details".split())
#: Elements that end a line.
BLOCKS = AROUND | CONTAINERS | frozenset(
    "address caption center dd dir dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol optgroup option p pre search summary"
    " tfoot th thead ul".split()
)
#: Elements that stand within a line, whatever their class; others that are no blocks do so too if no class marks them.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that may lack an end tag: the next one of the same kind ends them.
UNCLOSED = frozenset("li dt dd tr td th option".split())
#: Class names, ids and roles that mark what surrounds an article.
SURROUNDING = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies respond share"
    " sharing sidebar signup social sponsored subscribe toolbar widget".split()
)
#: Links that make a menu.
MENU_LINKS = 3
SPREAD = 1.0
KERNEL = [math.exp(-(d * d) / (2 * SPREAD * SPREAD)) for d in range(-3, 4)]


class LineParser(HTMLParser):
    """Turns a page into lines (text, number of tags, element) and the tree of its elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        #: Of each element its parent, its tag, whether it may surround an article, and whether it is or lies in one.
        self.parents, self.tags_of, self.around, self.marked = [-1], [""], [False], [False]
        #: Of each element the links and the length of linked text that it holds directly.
        self.links, self.linked = [0], [0]
        self.in_link = False
        self.open = [0]
        self.excluded: list[str] = []
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1]))
            self.tags = 0
        self.text.clear()

    def surrounds(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        inside = self.marked[self.open[-1]]
        if tag in AROUND or tag == "header" and not inside:
            return True
        if tag in ("html", "body", "main") or tag == "article" and not inside:
            return False
        return any(name == "hidden" or name in ("class", "id", "role") and not SURROUNDING.isdisjoint((value or "").lower().split()) for name, value in attrs)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if self.excluded:
            if tag == self.excluded[0] or tag in ("article", "main"):
                self.excluded.append(tag)
            return
        if tag in EXCLUDED:
            self.excluded.append(tag)
            return
        if tag in INLINE or tag not in BLOCKS and (tag in VOID or not self.surrounds(tag, attrs)):
            if tag == "br":
                self.text.append(" ")
            if tag == "a":
                self.in_link = True
                self.links[self.open[-1]] += 1
            return
        self.end_line()
        if tag in VOID:
            return
        above = self.tags_of[self.open[-1]]
        if above == "p" or above == tag and tag in UNCLOSED:
            self.open.pop()
        parent = self.open[-1]
        self.around.append(self.surrounds(tag, attrs))
        self.marked.append(self.marked[parent] or tag in ("article", "main"))
        self.parents.append(parent)
        self.tags_of.append(tag)
        self.links.append(0)
        self.linked.append(0)
        self.open.append(len(self.parents) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if not self.excluded:
            if tag == "br":
                self.text.append(" ")
            elif tag in BLOCKS:
                self.end_line()

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.excluded:
            if tag in self.excluded:
                while self.excluded.pop() != tag:
                    pass
                return
            if tag not in ("body", "html") and not (tag in ("article", "main") and self.marked[self.open[-1]]):
                return
            self.excluded.clear()  # the excluded element was never closed
        if tag == "a" or tag in BLOCKS:
            self.in_link = False
        if tag in INLINE:
            return
        depth = next((d for d in range(len(self.open) - 1, 0, -1) if self.tags_of[self.open[d]] == tag), None)
        if depth or tag in BLOCKS:
            self.end_line()
        if depth:
            del self.open[depth:]

    def handle_data(self, data: str) -> None:
        if not self.excluded:
            self.text.append(data)
            if self.in_link:
                self.linked[self.open[-1]] += len(data.strip())


def content_lines(lines: list[tuple[str, int, int]], tags_of: list[str]) -> list[bool]:
    """Which lines are content by their smoothed ratio of text to tags.

    Smoothing also lifts short lines beside content; of these only headings count.
    """
    ratios = [len(text) / max(tags, 1) for text, tags, _ in lines]
    smooth = []
    for i in range(len(ratios)):
        near = [(w, ratios[i + d]) for d, w in zip(range(-3, 4), KERNEL, strict=True) if 0 <= i + d < len(ratios)]
        smooth.append(sum(w * r for w, r in near) / sum(w for w, _ in near))
    mean = sum(smooth) / len(smooth)
    deviation = math.sqrt(sum((s - mean) ** 2 for s in smooth) / len(smooth))
    threshold = min(deviation, max(smooth))
    return [s >= threshold and (r >= threshold or tags_of[line[2]] in HEADINGS) for s, r, line in zip(smooth, ratios, lines, strict=True)]


def surroundings(parser: LineParser, content: list[bool]) -> list[bool]:
    """Which elements are, or lie in, what surrounds the article.

    An element that holds most of the page's content is none of them, unless the
    page marks an article elsewhere, as a page with long comments does.
    """
    weight, marked, size = ([0] * len(parser.parents) for _ in range(3))
    links, linked = parser.links.copy(), parser.linked.copy()
    for (text, _, element), counts in zip(parser.lines, content, strict=True):
        weight[element] += len(text) * counts
        marked[element] += len(text) * parser.marked[element]
        size[element] += len(text)
    for e in range(len(weight) - 1, 0, -1):  # a child always has a larger number than its parent
        for counts in (weight, marked, size, links, linked):
            counts[parser.parents[e]] += counts[e]
    out = [False] * len(weight)
    for e in range(1, len(weight)):
        tag = parser.tags_of[e]
        holds_article = tag not in LINKS and 2 * weight[e] > weight[0] and (tag == "form" or marked[e] == marked[0])
        menu = not parser.marked[e] and not weight[e] and links[e] >= MENU_LINKS and 2 * linked[e] > size[e]
        out[e] = out[parser.parents[e]] or menu or parser.around[e] and not holds_article
    return out


def smallest_container(parser: LineParser, elements: set[int]) -> int:
    """The smallest container of all ``elements``; an <article> or <main> around them counts as a whole."""
    left = set(elements)
    while len(left) > 1:
        last = max(left)
        left.remove(last)
        left.add(parser.parents[last])
    found = left.pop()
    while found and (parser.marked[parser.parents[found]] or parser.tags_of[found] not in CONTAINERS and not parser.around[found]):
        found = parser.parents[found]
    return found


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    if not html:
        return ""
    parser = LineParser()
    parser.feed(html)
    # A tag or comment that the page breaks off in is no text.
    parser.rawdata = re.split(r"<[!/?a-zA-Z]", parser.rawdata, maxsplit=1)[0]
    parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    content = content_lines(parser.lines, parser.tags_of)
    out = surroundings(parser, content)
    lines = [(text, element, counts) for (text, _, element), counts in zip(parser.lines, content, strict=True) if not out[element]]
    found = any(counts for _, _, counts in lines)
    held = [(len(text), element) for text, element, counts in lines if counts or not found]
    # Where the page marks an article that holds most of the content, the rest surrounds it.
    marked = [(size, element) for size, element in held if parser.marked[element]]
    if 2 * sum(size for size, _ in marked) > sum(size for size, _ in held):
        held = marked
    article = smallest_container(parser, {element for _, element in held} or {0})
    inside = [False] * len(out)
    inside[article] = True
    for e in range(article + 1, len(inside)):
        inside[e] = inside[parser.parents[e]]
    return "\n".join(text for text, element, _ in lines if inside[element])


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    A null or empty page, or one without an article, has an empty text.  Pages are
    parsed whole and row by row, without a shuffle, so repeated rows have equal results and an
    empty table stays empty; existing columns named ``text`` or ``n_chars`` are replaced.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    return pages.withColumn("text", extract(html)).withColumn("n_chars", F.length("text").cast("long"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")
