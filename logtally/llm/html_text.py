"""Main text of web pages by minimum cut.

A page is a row of text blocks.  A trained classifier says what it costs to call a block
boilerplate or content; neighbouring blocks that lie close together in the page's tree
pay for different labels.  The cheapest labelling of the whole page is a minimum cut,
found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import row_blocks, text_or_empty

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("script style title noscript template textarea select button svg math iframe object".split())
PHRASES = frozenset(("button", "select"))  # cannot hold a part of the page
MAIN = frozenset(("article", "main"))
SIDE = frozenset(("nav", "footer", "aside", "form", "menu", "dialog"))
# Elements that a new element of the given kind ends where their end tag was left out.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|login|menu|nav\w*|newsletter|notice|popup|"
    r"promo\w*|related|replies|reply|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
ADVERT = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*)(?:$|[\s_-])", re.I)
SMOOTHNESS = 0.5


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    tag: str
    depth: int  # elements around the block
    shared: int  # those that are also around the block before it
    main: bool
    side: bool


@dataclass(slots=True)
class _Element:
    tag: str
    around: _Element | None
    main: bool  # it or an element around it is an article or the like
    side: bool  # it is boilerplate by its own tag or name
    in_side: bool = False
    in_first: bool = False  # inside the first article


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[_Element] = []  # block elements
        self.elements: list[_Element] = []  # all of them, outer ones first
        self.holders: list[_Element | None] = []  # the innermost element around each block
        self.lowest = self.linked = 0
        self.in_link = False
        self.unseen: list[str] = []  # an element that is not shown, and those open inside it
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            holder = self.open[-1] if self.open else None
            tag, main = (holder.tag, holder.main) if holder else ("", False)
            self.blocks.append(Block(text, self.linked, tag, len(self.open), self.lowest, main, False))
            self.holders.append(holder)
            self.lowest = len(self.open)
        self.parts, self.linked = [], 0

    def _leave(self, depth: int) -> None:
        del self.open[depth:]
        self.lowest = min(self.lowest, depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        if self.unseen and self.unseen[0] in PHRASES and (tag in MAIN or tag in SIDE or tag in PHRASES):
            self.unseen = []  # its end tag was left out
        if self.unseen:
            self.unseen += [tag] * (tag not in VOID)
        elif tag in UNSEEN or (tag in INLINE and tag not in VOID and ADVERT.search(named)):
            self.unseen = [tag]
        elif tag in INLINE or tag in VOID:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.parts.append(" ")
            self.in_link = self.in_link or tag == "a"
        else:
            self.end_block()
            while self.open and self.open[-1].tag in {"p"} | IMPLIED_END.get(tag, set()):
                self._leave(len(self.open) - 1)
            around = self.open[-1] if self.open else None
            main = around is not None and around.main
            # the names of a whole page or article tell what it has, not what it is; an article in another is a comment or the like
            whole = tag in ("html", "body", "main") or (tag == "article" and not any(e.tag == "article" for e in self.open))
            side = tag in SIDE or (tag == "header" and not main) or (not whole and bool(SIDE_NAME.search(named)))
            self.open.append(_Element(tag, around, main or tag in MAIN, side))
            self.elements.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in self.unseen:
            while self.unseen.pop() != tag:
                pass
            return
        if self.unseen and not any(e.tag == tag for e in self.open):
            return
        self.unseen = []  # it ends with the element around it
        if tag in INLINE or tag in VOID:
            self.in_link = self.in_link and tag != "a"
        else:
            self.end_block()
            self.in_link = False
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag == tag), None)
            if at is not None:
                self._leave(at)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) if self.in_link else 0

    def _spread(self) -> None:
        for e in self.elements:
            e.in_side = e.side or (e.around is not None and e.around.in_side)

    def mark_sides(self) -> None:
        """Tell which blocks lie in boilerplate.  Elements around the first article are none,
        unless more text lies outside all boilerplate: then it is a teaser beside that text."""
        self._spread()
        first = next((e for e in self.elements if e.tag in MAIN), None)
        if first and first.in_side:
            for e in self.elements:
                e.in_first = e is first or (e.around is not None and e.around.in_first)
            placed = list(zip(self.blocks, self.holders, strict=True))
            inside = sum(len(b.text) for b, e in placed if e and e.in_first)
            if inside > sum(len(b.text) for b, e in placed if not (e and e.in_side)):
                around = first.around
                while around:
                    around.side, around = False, around.around
                self._spread()
        for block, holder in zip(self.blocks, self.holders, strict=True):
            block.side = holder is not None and holder.in_side


def page_blocks(html: str) -> list[Block]:
    """The visible text blocks of a page, in order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    parser.mark_sides()
    return parser.blocks


def features(block: Block) -> list[float]:
    n = len(block.text)
    return [
        float(np.log1p(n)),
        min(1.0, block.linked / n),
        float(block.text[-1] in ".!?…:;\"'”»"),
        float(block.tag == "li"),
        float(block.main and not block.side),
        float(block.side),
    ]


PLACE = 2  # the last features tell where in the page a block lies


def minimum_cut(gain: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut.

    ``gain`` is each node's capacity from the source less that to the sink (what both
    share is cut in any case), ``links`` are two-way edges with their capacity.
    """
    n = len(gain)
    source, sink = n, n + 1
    edges: list[list[int]] = [[] for _ in range(n + 2)]
    to: list[int] = []
    room: list[float] = []

    def connect(a: int, b: int, there: float, back: float) -> None:
        edges[a].append(len(to))
        edges[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, g in enumerate(gain):
        connect(*((source, i, g) if g > 0 else (i, sink, -g)), 0.0)
    for a, b, capacity in links:
        connect(a, b, capacity, capacity)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in edges[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        following = [0] * (n + 2)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, at = [], source
            elif following[at] < len(edges[at]):
                e = edges[at][following[at]]
                if room[e] > 1e-9 and level[to[e]] == level[at] + 1:
                    path.append(e)
                    at = to[e]
                else:
                    following[at] += 1
            elif path:
                at = to[path.pop() ^ 1]
                following[at] += 1
            else:
                break


@dataclass
class BlockClassifier:
    weights: list[float]
    bias: float

    def main_text(self, html: str) -> str:
        """The content blocks of a page, joined by empty lines."""
        blocks = page_blocks(html)
        if not blocks:
            return ""
        # log odds of content: the difference of both labels' costs
        gain = (np.array([features(b) for b in blocks]) @ np.array(self.weights) + self.bias).tolist()
        links = [
            (i, i + 1, SMOOTHNESS * (b.shared + 1) / (max(a.depth, b.depth) + 1))
            for i, (a, b) in enumerate(zip(blocks[:-1], blocks[1:], strict=True))
        ]
        return "\n\n".join(b.text for b, content in zip(blocks, minimum_cut(gain, links), strict=True) if content)


def fit(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", max_pages: int = 2_000) -> BlockClassifier:
    """Learn what content blocks look like from at most ``max_pages`` pages, those with the
    smallest hashed ids.

    Pages that mark their article and their navigation, footers and the like label their
    own blocks.  Each such block is shown twice, once without its place in the page, so
    that the text's own features count on pages without such marks.  If no page has both
    kinds of blocks, place alone decides.
    """
    chosen = pages.select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(max_pages)
    given = pages.select(F.col(id_col).alias("id"), text_or_empty(html_col).alias("html")).join(F.broadcast(chosen), "id").select("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "html"):
            rows, labels = [], []
            for html in batch.column("html").to_pylist():
                for block in page_blocks(html):
                    if block.main or block.side:
                        seen = features(block)
                        rows += [seen, [*seen[:-PLACE], *[0.0] * PLACE]]
                        labels += [float(not block.side)] * 2
            yield pa.record_batch([pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.float64())], names=["x", "label"])

    blocks = given.mapInArrow(run, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label").cache()
    try:
        if blocks.select("label").distinct().count() < 2:
            return BlockClassifier([0.0] * 4 + [4.0, -8.0], 0.0)
        model = LogisticRegression(regParam=1e-4, maxIter=30).fit(blocks)
        return BlockClassifier(model.coefficients.toArray().tolist(), float(model.intercept))
    finally:
        blocks.unpersist()


def extract_text(pages: DataFrame, model: BlockClassifier, id_col: str = "page_id", html_col: str = "html", carry: tuple[str, ...] = ()) -> DataFrame:
    """The id, the columns named in ``carry`` and ``text``, each page's main text.

    White space inside a block becomes one space; blocks follow each other with an empty
    line between them.  A null or empty page, or one without content, has an empty text.
    One row per input row; other columns are ignored, whatever their names.
    """
    given = pages.select(F.col(id_col).alias("id"), text_or_empty(html_col).alias("html"), *carry)
    kept = given.drop("html").schema.fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "html"):
            texts = [model.main_text(html) for html in batch.column("html").to_pylist()]
            names = [f.name for f in kept]
            yield pa.record_batch([*(batch.column(n) for n in names), pa.array(texts, pa.string())], names=[*names, "main_text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return given.mapInArrow(run, f"{fields}, main_text string").withColumnsRenamed({"id": id_col, "main_text": "text"})
