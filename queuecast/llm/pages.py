"""The main text of web pages, cut out of their boilerplate at least cost.

A page becomes a row of text blocks in a graph.  What the page's own markup says
about a block, and a classifier of its text, give the cost of calling it content or
boilerplate; these costs are the capacities to source and sink.  Neighbouring blocks,
and blocks under one parent, are tied by further edges, as they mostly belong
together.  A maximum flow finds the labelling of least total cost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.stages import Scratch
from queuecast.sources import tables

#: Pages that the classifier learns from, about; drawn by a hash of the page.
TRAINING_PAGES = 2000

#: Elements within a line of text; any other one ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
                   "strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without text to read.
UNREAD = frozenset("audio button canvas datalist head iframe noscript object script select style svg template textarea title video".split())
#: An open element of these kinds ends where one of the same kind begins.
REPEATED = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
                           "section table ul".split())

BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
#: Words in an element's class, id or role that say it isn't part of the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertisements advertising adverts alert aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer discussion disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promotion promotions recommended related replies reply respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription teaser toolbar widget widgets".split())
ARTICLE_NAMES = frozenset("article entry post story".split())
CONTENT_NAMES = ARTICLE_NAMES | {"content", "main"}

#: Costs are log-odds in hundredths.  Markup outweighs the classifier and all edges of a block together.
MARKED, HINTED, MOST_TEXT = 600, 300, 400
NEXT, SIBLING = 100, 100

#: Classifier used where no page marks both its article and its boilerplate: long text with few links is content.
UNTRAINED = (-4.0, 1.0, -4.0, 0.5, 1.0)


@dataclass(slots=True)
class Element:
    tag: str
    block: int  # number of the innermost element around that isn't inline, itself included
    parent: int  # and of the one around that
    mark: int  # cost that the markup gives to text inside: an article's is positive
    unread: bool


@dataclass(slots=True)
class Block:
    parent: int
    mark: int
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class BlockReader(HTMLParser):
    """Collects the text blocks of one page, with the element each stands in and what the markup says about it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open, self.count, self.is_open = [Element("", 0, 0, 0, False)], 0, Counter()
        self.block: Block | None = None
        self.feed(html)
        self.close()
        for block in self.blocks:
            block.text = " ".join("".join(block.pieces).split())
        self.blocks = [x for x in self.blocks if x.text]

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]], outer: int) -> int:
        """Boilerplate stays so, but for a form that spans the page and for anything around the page's main element."""
        given = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        names = set() if tag in ("html", "body") else {
            x.lower() for x in re.findall("[A-Z]?[a-z]+|[A-Z]+", re.sub(r"\b(has|no|with|without)[-_]\w+", "", given))}
        hidden = any(name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value or "") for name, value in attrs)
        header = (tag == "header" or "header" in names) and outer <= 0 and not names & ARTICLE_NAMES
        if hidden or header or tag in BOILERPLATE_TAGS - {"form"} or names & BOILERPLATE_NAMES:
            return -MARKED
        if tag == "article" and outer > -MARKED:
            return MARKED
        if tag == "form":
            return min(outer, 1 - MARKED) if outer <= 0 else -MARKED
        if tag == "main":
            return HINTED
        if names & CONTENT_NAMES and tag not in INLINE and outer > -MARKED:
            return max(outer, HINTED)
        return outer

    def _close(self, tags: tuple[str, ...], within: frozenset[str] | None = None) -> None:
        """Closes the innermost open element of ``tags`` and all in it, unless something outside ``within`` stands between."""
        if not any(self.is_open[x] for x in tags):
            return
        at = len(self.open) - 1
        while self.open[at].tag not in tags:
            if within is not None and self.open[at].tag not in within:
                return
            at -= 1
        for element in self.open[at:]:
            self.is_open[element.tag] -= 1
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.block = None
        if tag in ENDS_PARAGRAPH:
            self._close(("p",), INLINE)
        if tag in REPEATED:
            self._close(REPEATED[tag], INLINE | {"p"})
        if tag == "br":
            self.handle_data("\n")
        if tag not in VOID:
            outer = self.open[-1]
            self.count += 1
            place = (outer.block, outer.parent) if tag in INLINE else (self.count, outer.block)
            mark = self._mark(tag, attrs, outer.mark) if attrs or tag not in INLINE else outer.mark
            self.open.append(Element(tag, *place, mark, outer.unread or tag in UNREAD))
            self.is_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an element, except in drawings, whose text isn't read

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block = None
        self._close((tag,), INLINE if tag in INLINE else None)

    def handle_data(self, data: str) -> None:
        inner = self.open[-1]
        if inner.unread:
            return
        if self.block is None or self.block.mark != inner.mark:
            self.block = Block(inner.parent, inner.mark)
            self.blocks.append(self.block)
        self.block.pieces.append(data)
        if self.is_open["a"]:
            self.block.linked += len(data.strip())


def text_features(block: Block) -> list[float]:
    size, ends = len(block.text), sum(map(block.text.count, ".!?。"))
    return [1.0, np.log1p(size), min(1.0, block.linked / size), min(ends, 5.0), float(block.text[-1] in ".!?。:\"”»")]


def source_side(costs: list[int], edges: Iterable[tuple[int, int, int]]) -> set[int]:
    """Nodes on the source's side of a least cut.

    A node with a positive cost has that capacity from the source, one with a
    negative cost has it to the sink; an edge ``(a, b, capacity)`` carries both
    ways.  Flow is sent along all shortest ways at once until none is left.
    """
    left, free = list(costs), [{} for _ in costs]
    for a, b, capacity in edges:
        free[a][b] = free[b][a] = free[a].get(b, 0) + capacity
    while True:
        starts = [i for i, x in enumerate(left) if x > 0]
        depth, reached = dict.fromkeys(starts, 0), list(starts)
        for i in reached:
            for j, capacity in free[i].items():
                if capacity and j not in depth:
                    depth[j] = depth[i] + 1
                    reached.append(j)
        if all(left[i] >= 0 for i in reached):
            return set(reached)
        untried = {i: [j for j in free[i] if depth.get(j) == depth[i] + 1] for i in reached}
        for start in starts:
            way = [start]
            while way and left[start]:
                i = way[-1]
                if left[i] < 0:
                    flow = min(left[start], -left[i], *(free[a][b] for a, b in pairwise(way)))
                    for a, b in pairwise(way):
                        free[a][b] -= flow
                        free[b][a] += flow
                    left[start] -= flow
                    left[i] += flow
                    way = [start]
                elif untried[i] and free[i][untried[i][-1]]:
                    way.append(untried[i][-1])
                elif untried[i]:
                    untried[i].pop()
                else:
                    way.pop()
                    if way:
                        untried[way[-1]].pop()


def main_text(html: str | None, weights: Iterable[float] = UNTRAINED) -> str:
    """The article of one page: its blocks in order, joined by spaces."""
    blocks = BlockReader(html or "").blocks
    if not blocks:
        return ""
    marks = np.array([x.mark for x in blocks])
    scores = np.clip(100 * (np.array([text_features(x) for x in blocks]) @ np.array(list(weights))), -MOST_TEXT, MOST_TEXT)
    outside = HINTED * bool((marks == MARKED).any())  # a page that marks its article says that the rest is none
    costs = np.where(abs(marks) >= MARKED - 1, marks, marks + scores - outside).astype(int).tolist()
    last: dict[int, int] = {}
    edges = [(i - 1, i, NEXT) for i in range(1, len(blocks))]
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    content = source_side(costs, edges)
    return " ".join(x.text for i, x in enumerate(blocks) if i in content)


def train(pages: DataFrame, html: str = "html", most: int = TRAINING_PAGES) -> list[float]:
    """Weights of :func:`text_features`, learned from blocks whose markup says what they are.

    About ``most`` pages are read for it.
    """
    def marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [x for page in batch.column(0) for x in BlockReader(page.as_py()).blocks if abs(x.mark) == MARKED]
            yield pa.RecordBatch.from_arrays([pa.array([float(x.mark > 0) for x in blocks], pa.float64()),
                                              pa.array([text_features(x)[1:] for x in blocks], pa.list_(pa.float64()))], ["label", "given"])

    rows = pages.select(F.col(html).alias("html")).where("html is not null")
    share = most / max(rows.count(), most)
    drawn = rows.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < share * (1 << 20))
    blocks = Scratch(pages.sparkSession, "page-blocks").store(drawn.mapInArrow(marked, "label double, given array<double>"))
    if blocks.select("label").distinct().count() < 2:
        return list(UNTRAINED)
    model = LogisticRegression(regParam=0.01).fit(blocks.select("label", array_to_vector("given").alias("features")))
    return [float(model.intercept), *map(float, model.coefficients)]


def extract_text(pages: DataFrame, weights: Iterable[float] = UNTRAINED, html: str = "html", out: str = "text") -> DataFrame:
    """Adds the main text of every page, replacing a column called ``out``.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    left out; headings and captions of the article stay.  Character references
    are decoded and white space within a block becomes one space.  A null or
    broken page gives what can be read of it, an empty text at least.
    """
    weights = tuple(weights)

    @F.arrow_udf("string")
    def text(values: pa.Array) -> pa.Array:
        return pa.array((main_text(x.as_py(), weights) for x in values), pa.string())

    return pages.withColumn(out, text(F.col(html)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = tables.read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, train(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
