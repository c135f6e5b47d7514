"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text at its block-level tags. A small classifier looks at the tags
and names around a block, its length and its share of links, and gives odds that it is
content. These become capacities from the source (content) and to the sink (boilerplate);
neighbouring blocks, and blocks under one parent, are joined by edges that make it costly to
label them differently. The maximum flow then finds the cheapest labelling of the page.

Character references are decoded, white space inside a block becomes one space, and the
content blocks are joined in page order by a newline.

Defined results: a NULL or empty page, or one without content, has an empty text; broken or
unclosed markup is read as browsers do in simple cases, never rejected; each row gets a row
of its own, also when it repeats a ``page_id``; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tags that don't interrupt a line of text; every other tag starts a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags whose text isn't part of the page's prose.
SILENT = frozenset("head script style noscript template svg math form button select textarea iframe object canvas "
                   "audio video".split())
# An open element of these tags ends when another of them starts.
SELF_ENDING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
               "th": ("td", "th"), "option": ("option",)}

CONTENT_TAGS = frozenset({"article", "main"})
OUTER_TAGS = frozenset({"nav", "footer", "aside", "menu", "dialog"})
# Words in class, id and role attributes.
CONTENT_NAMES = frozenset("article content entry main post story text".split())
OUTER_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice overlay popup promo promoted related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# A name with one of these words tells what an element has or lacks, not what it is: has-sidebar, no-comments.
ABOUT_PARTS = frozenset("has have no not with without hide hidden show".split())

NEIGHBOUR, SIBLING = 0.6, 0.4  # what it costs to label two joined blocks differently


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    parent: int  # number of the element that holds the block
    inside: bool  # in an element that marks content
    outer: bool  # in an element that marks boilerplate


class BlockParser(HTMLParser):
    """Collects the text blocks of a page with what their elements say about them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Open elements: tag, number, marks content, marks boilerplate, tag that silences it, link.
        self.open: list[tuple[str, int, bool, bool, str, bool]] = [("", 0, False, False, "", False)]
        self.found_main = False
        self.count = 0
        self.pieces: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            _, number, inside, outer, _, _ = next(e for e in reversed(self.open) if e[0] not in INLINE)
            self.blocks.append(Block(text, self.linked, number, inside, outer))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
            closes = SELF_ENDING.get(tag)
            if closes:
                self._close(closes)
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        _, _, inside, outer, silent, link = self.open[-1]
        names: set[str] = set()
        for name in (name for key, value in attrs if key in ("class", "id", "role") and value for name in value.split()):
            words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
            names |= words if not words & ABOUT_PARTS else set()
        body = tag in ("html", "body")
        marks_outer = not body and (tag in OUTER_TAGS or tag == "header" and not inside or bool(names & OUTER_NAMES))
        if tag in CONTENT_TAGS and not marks_outer and not self.found_main:
            # The page's first article stands for itself, whatever wraps it: an unclosed menu, a form around the page.
            self.found_main, outer, silent = True, False, silent if silent != "form" else ""
        self.count += 1
        self.open.append((tag, self.count, inside or tag in CONTENT_TAGS or not body and bool(names & CONTENT_NAMES),
                          outer or marks_outer, silent or (tag if tag in SILENT else ""), link or tag == "a"))

    def _close(self, tags: tuple[str, ...]) -> None:
        """End the innermost open element of these tags, unless a list or table lies between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in ("ul", "ol", "dl", "table", "div", "article", "section", "body"):
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        *_, silent, link = self.open[-1]
        if not silent:
            self.pieces.append(data)
            if link:
                self.linked += len(data)

    def finish(self) -> list[Block]:
        self.close()
        self._end_block()
        return self.blocks


def content_odds(block: Block, marked: bool) -> float:
    """Logarithmic odds that a block is content; on pages that mark none as such, short paragraphs count too."""
    words = block.text.count(" ") + 1
    odds = min(words, 40) / 20 + (-1.2 if marked else 0.8) - 4 * min(1.0, block.linked / len(block.text))
    return odds + 6 * block.inside - 14 * block.outer


def block_edges(blocks: list[Block]) -> list[dict[int, float]]:
    """For each block, the blocks it is joined to: its neighbours, and the next ones under its parent."""
    edges: list[dict[int, float]] = [{} for _ in blocks]
    last_under: dict[int, int] = {}
    for i, block in enumerate(blocks):
        for other, cost in ((i - 1 if i else None, NEIGHBOUR), (last_under.get(block.parent), SIBLING)):
            if other is not None:
                edges[i][other] = edges[other][i] = edges[i].get(other, 0.0) + cost
        last_under[block.parent] = i
    return edges


def cut_content(blocks: list[Block]) -> list[bool]:
    """Which blocks lie on the content side of a minimum cut."""
    marked = any(block.inside and not block.outer for block in blocks)
    return minimum_cut([content_odds(block, marked) for block in blocks], block_edges(blocks))


def minimum_cut(odds: list[float], edges: list[dict[int, float]]) -> list[bool]:
    """The cheapest labelling, given what each node gains by being content and what unlike neighbours cost.

    A node whose odds outweigh all its edges is on its side in every minimum cut, and then pulls its
    neighbours there. Only the groups of nodes that this leaves open need a maximum flow, so long pages take
    time in proportion to their length.
    """
    odds, tied = list(odds), [sum(costs.values()) for costs in edges]
    label: list[bool | None] = [None] * len(odds)
    waiting = deque(range(len(odds)))
    while waiting:
        at = waiting.popleft()
        if label[at] is None and abs(odds[at]) > tied[at] + 1e-9:
            label[at] = odds[at] > 0
            for to, cost in edges[at].items():
                if label[to] is None:
                    odds[to] += cost if label[at] else -cost
                    tied[to] -= cost
                    waiting.append(to)
    for start in range(len(odds)):
        if label[start] is None:
            group, label[start] = [start], False
            for at in group:
                for to in edges[at]:
                    if label[to] is None:
                        label[to] = False
                        group.append(to)
            for at in _content_side(group, odds, edges):
                label[at] = True
    return label


def _content_side(group: list[int], odds: list[float], edges: list[dict[int, float]]) -> list[int]:
    """The nodes of an open group that a maximum flow leaves on the side of its source."""
    source, sink = -1, -2
    inside = set(group)
    room: dict[int, dict[int, float]] = {at: {to: cost for to, cost in edges[at].items() if to in inside} for at in group}
    room[source], room[sink] = {}, {}
    for at in group:
        room[source][at], room[at][source] = max(odds[at], 0.0), 0.0
        room[at][sink], room[sink][at] = max(-odds[at], 0.0), 0.0
    while True:
        came = {source: source}
        waiting = deque([source])
        while waiting and sink not in came:
            at = waiting.popleft()
            for to, left in room[at].items():
                if left > 1e-9 and to not in came:
                    came[to] = at
                    waiting.append(to)
        if sink not in came:
            return [at for at in group if at in came]
        path = [sink]
        while path[-1] != source:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path, strict=False))
        flow = min(room[a][b] for a, b in steps)
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(html: str) -> str:
    """The main text of one page."""
    parser = BlockParser()
    parser.feed(html)
    blocks = parser.finish()
    return "\n".join(block.text for block, content in zip(blocks, cut_content(blocks), strict=True) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each page with ``html``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
