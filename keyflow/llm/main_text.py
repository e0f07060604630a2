"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks, the stretches of text between block elements.  A
small linear classifier looks at each block's surroundings, links and wording
and says how costly it would be to call it content or boilerplate.  These costs
are the capacities of edges to two terminals.  Edges between neighbouring
blocks, stronger the closer they stand in the document tree, make it costly to
label them differently.  The minimum cut is the labelling of least total cost.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

# Attributes of a tag up to its end; only after "=" does a quote hold a ">".  Like browsers do, a tag that is never closed
# takes the rest of the page, so every character is looked at once however broken the markup is.
_ATTRIBUTES = r"""(?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+"""
# Comments, elements whose content isn't text, tags, declarations; what lies between is text.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|title|svg|annotation|iframe|object|canvas)(?=[\s/>])"
    + _ATTRIBUTES + r"(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)(" + _ATTRIBUTES + r")(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)

# Elements that don't end a block, and those that have no content.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter q "
                   "ruby rp rt s samp small span strike strong sub sup time tt u var wbr "
                   "math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
                   "munderover semantics".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open one of the same kind.
SAME = frozenset("p li dt dd option tr td th".split())

# Classifier weights for an element around a block, by its name ...
ELEMENT_COST = {"nav": -9.0, "footer": -9.0, "aside": -9.0, "header": -6.0, "form": -9.0, "button": -9.0, "menu": -9.0,
                "dialog": -9.0, "head": -9.0, "address": -2.0, "article": 5.0, "main": 3.0, "p": 1.0, "blockquote": 1.0, "pre": 1.0}
# An element with this share of a page's text or more is the page's frame: a form or a class there says nothing about blocks.
FRAME_SHARE = 0.9
# Elements nested deeper than this count as part of the one around them, as in browsers.
DEPTH = 512
BOILERPLATE_ELEMENTS = frozenset("nav footer aside header button menu dialog head".split())
# ... and by words of its class, id or role.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices alert popup modal overlay nav navbar navigation menu menubar breadcrumb breadcrumbs sidebar side widget "
    "footer foot header masthead toolbar share sharing social related recommended newsletter subscribe subscription signup "
    "login search comment comments reply replies respondents disqus copyright legal disclaimer pagination pager tags "
    "complementary contentinfo".split())
CONTENT_NAMES = frozenset("article content main post entry story body text".split())
BOILERPLATE_COST, CONTENT_COST = -8.0, 2.0
# Cost of separating neighbours in the same element, and the factor for each step between them in the tree.
SMOOTHNESS, FADE = 2.0, 0.6


@dataclass
class Block:
    """A stretch of text: its words, how many characters are links, and its elements from the root."""

    text: str
    linked: float
    path: tuple[int, ...]
    prior: float


@dataclass
class _Open:
    name: str
    number: int
    best: float


def _element_prior(name: str, attributes: str) -> float:
    prior = ELEMENT_COST.get(name, 0.0)
    if attributes:
        words = {w for m in _NAMES.finditer(attributes) for w in re.findall(r"[a-z]+", "".join(filter(None, m.groups())).lower())}
        if words & BOILERPLATE_NAMES or _HIDDEN.search(attributes):
            prior += BOILERPLATE_COST
        elif words & CONTENT_NAMES:
            prior += CONTENT_COST
    return prior


def blocks(page: str | None) -> list[Block]:
    """Blocks of a page in order, with character references decoded and white space made one space."""
    page = page or ""
    found: list[Block] = []
    stack = [_Open("", 0, 0.0)]
    costs: dict[int, tuple[float, bool]] = {}  # of elements that speak for boilerplate, and whether they may be a frame
    held: dict[int, int] = {}  # characters of text in those elements
    around: list[list[int]] = []  # such elements around each block
    parts: list[str] = []
    links, in_link, number, at = 0, 0, 0, 0

    def end_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            top = stack[-1]
            path = tuple(o.number for o in stack if o.name not in INLINE)
            found.append(Block(text, links / max(1, sum(map(len, parts))), path, top.best))
            around.append([o.number for o in stack if o.number in costs])
            for element in around[-1]:
                held[element] = held.get(element, 0) + len(text)
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text:
            parts.append(text)
            links += len(text) * (in_link > 0)

    for m in _MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
            in_link = 0
        elif name == "br":
            parts.append(" ")
        if name == "a":
            in_link = not m[2]
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name:
                    del stack[depth:]
                    break
                if name in INLINE and stack[depth].name not in INLINE:
                    break  # a stray end of an inline element closes no block
        elif name not in EMPTY and not m[4].endswith("/"):
            if name in SAME:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].name == name:
                        del stack[depth:]
                        break
                    if stack[depth].name not in INLINE:
                        break
            number += 1
            prior = _element_prior(name, m[4])
            if name == "header" and any(o.name == "article" for o in stack):
                prior -= ELEMENT_COST[name]  # it holds the article's headline
            if prior < 0:
                costs[number] = prior, name not in BOILERPLATE_ELEMENTS
            if len(stack) < DEPTH:
                stack.append(_Open(name, number, max(stack[-1].best, prior, 0.0)))
    add(page[at:])
    end_block()
    # Boilerplate around or inside content adds up; content cues count once.
    frame = FRAME_SHARE * sum(len(block.text) for block in found)
    for block, elements in zip(found, around):
        block.prior += sum(costs[e][0] for e in elements if not (costs[e][1] and held[e] >= frame))
    return found


def content_cost(block: Block) -> float:
    """Cost of calling a block boilerplate less that of calling it content."""
    words = block.text.count(" ") + 1
    sentence = block.text[-1] in ".!?:;\"')»”…"
    return block.prior + min(words, 40) / 10 - 4.0 * block.linked + (0.5 if sentence else -0.5) - 0.5


@dataclass
class _Graph:
    """Blocks with terminal capacities (above zero: content) and edges to others."""

    terminal: list[float]
    edges: list[dict[int, float]] = field(default_factory=list)

    def settle(self) -> list[bool]:
        """Label of each block under the minimum cut; on a tie a block is content."""
        label: list[bool | None] = [None] * len(self.terminal)
        # A terminal that outweighs all of a block's edges decides it; its edges then push its neighbours.
        ready = deque(range(len(label)))
        while ready:
            i = ready.popleft()
            if label[i] is None and abs(self.terminal[i]) >= sum(self.edges[i].values()):
                label[i] = self.terminal[i] >= 0
                for j, capacity in self.edges[i].items():
                    self.terminal[j] += capacity if label[i] else -capacity
                    del self.edges[j][i]
                    ready.append(j)
        # What is left falls into groups without edges between them, each with a cut of its own.
        for i in range(len(label)):
            if label[i] is None:
                group, queue = {i}, [i]
                while queue:
                    new = self.edges[queue.pop()].keys() - group
                    group |= new
                    queue += new
                content = self._cut(sorted(group))
                for j in group:
                    label[j] = j in content
        return label

    def _cut(self, open_: list[int]) -> set[int]:
        """Maximum flow through the given blocks; those the source still reaches are content."""
        source, sink = -1, -2
        room: dict[int, dict[int, float]] = {i: dict(self.edges[i]) for i in open_}
        room[source], room[sink] = {}, {}
        for i in open_:
            room[source][i], room[i][source] = max(0.0, self.terminal[i]), 0.0
            room[i][sink], room[sink][i] = max(0.0, -self.terminal[i]), 0.0
        while True:
            came, queue = {source: source}, deque([source])
            while queue and sink not in came:
                i = queue.popleft()
                for j, capacity in room[i].items():
                    if capacity > 1e-9 and j not in came:
                        came[j] = i
                        queue.append(j)
            if sink not in came:
                return came.keys() - {source}
            path, j = [], sink
            while j != source:
                path.append((came[j], j))
                j = came[j]
            flow = min(room[i][j] for i, j in path)
            for i, j in path:
                room[i][j] -= flow
                room[j][i] += flow


def label_blocks(found: list[Block]) -> list[bool]:
    """True for each block that the minimum cut leaves on the side of content."""
    graph = _Graph([content_cost(b) for b in found], [{} for _ in found])

    def tie(i: int, j: int) -> None:
        one, two = found[i].path, found[j].path
        shared = next((k for k, (a, b) in enumerate(zip(one, two)) if a != b), min(len(one), len(two)))
        steps = max(0, len(one) + len(two) - 2 * shared - 2)
        weight = SMOOTHNESS * FADE**steps
        graph.edges[i][j] = graph.edges[j][i] = graph.edges[i].get(j, 0.0) + weight

    last: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(found):
        if i:
            tie(i - 1, i)
        parent = block.path[:-1]
        if last.get(parent, i - 1) != i - 1:  # the last block of the same element, past what stands between
            tie(last[parent], i)
        last[parent] = i
    return graph.settle()


def main_text(page: str | None) -> str:
    """Text of a page's article, a line for each block; empty if there is none."""
    found = blocks(page)
    return "\n".join(block.text for block, content in zip(found, label_blocks(found)) if content)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page; a null or empty page has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return (pages.select(pages["page_id"].cast("long"), "url", "html")
            .mapInArrow(run, "page_id long, url string, text string"))
