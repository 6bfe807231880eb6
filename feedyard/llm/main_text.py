"""The main text of web pages, found by a minimum cut between content and boilerplate.

A page is cut into blocks at every tag that starts a new line. A linear classifier
scores each block by the elements around it, the words of their class and id, its
length and the share of it that is linked. The score becomes the capacity between the
block and one of two terminals, content or boilerplate. Neighbouring blocks are tied to
each other, the more the closer they are in the page's tree, and every block is tied
to its parent element and that to its own parent. The cheapest cut of this graph gives
each block its label: short paragraphs stay with the article around them, and a long
advertisement goes with the rest of its box.

Character references are decoded, white space inside a block becomes one space, and
content blocks are joined in page order by one space. NULL and empty pages have an
empty text, as have pages without content; broken markup is read as browsers do, as
far as open and closing tags go.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements whose text is never shown as part of a page's text.
HIDDEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "math", "canvas", "audio",
          "video", "button", "select", "textarea", "datalist"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that run on inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
# Elements that end an open one of the second set, up to one of the third.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}

# Classifier weights, in tenths: above 0 for content, below for boilerplate.
ELEMENTS = {
    "article": 50, "main": 40, "nav": -90, "footer": -90, "aside": -90, "menu": -90, "dialog": -90, "form": -70, "header": -60,
    "h1": 20, "h2": 10, "h3": 10, "p": 10, "blockquote": 10, "pre": 10,
}
CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "copyright", "discussion", "disqus", "footer", "gdpr", "header", "login", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "promotion",
    "recommended", "related", "replies", "reply", "responses", "search", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
CONTENT_WORD, BOILERPLATE_WORD = 30, -90
# Some sites wrap whole pages in a form: weaker marks than NEVER end where one of these elements begins.
# The header of such an element holds its title and is part of it.
BODIES, NEVER = {"article", "main"}, -80
UNKNOWN, EACH_WORD, MOST_WORDS, LINKED = -8, 2, 30, -25
NEIGHBOURS, PARENT = 12, 4


class Block(NamedTuple):
    text: str
    score: int
    parent: int
    depth: int


class Open(NamedTuple):
    """An open element with the strongest evidence for either label from it and those around it."""

    tag: str
    number: int
    depth: int
    content: int
    boilerplate: int
    hidden: bool


def evidence(tag: str, attributes: list[tuple[str, str | None]]) -> tuple[int, int]:
    """What an element says for content (0 or more) and for boilerplate (0 or less)."""
    marks = [ELEMENTS.get(tag, 0)]
    if attributes and tag not in ("html", "body"):
        named = " ".join(re.sub(r"([a-z])([A-Z])", r"\1 \2", value) for name, value in attributes if name in ("class", "id", "role") and value)
        words = set(re.findall(r"[a-z]+", named.lower()))
        marks += [CONTENT_WORD] * bool(words & CONTENT_WORDS) + [BOILERPLATE_WORD] * bool(words & BOILERPLATE_WORDS)
    return max(0, *marks), min(0, *marks)


class Page(HTMLParser):
    """Reads a page into ``blocks`` and the parent of every element, ``parents``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parents = [0]
        self.stack = [Open("", 0, 0, 0, 0, False)]
        self.opened: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = self.size = 0
        self.feed(html)
        self.close()
        self.end_block()

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed, so lines aren't counted."""
        return j

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            at = next(e for e in reversed(self.stack) if e.tag not in INLINE)
            score = UNKNOWN + at.content + at.boilerplate + min(EACH_WORD * len(words), MOST_WORDS) + LINKED * self.linked // self.size
            self.blocks.append(Block(" ".join(words), score, at.number, at.depth))
        self.text, self.linked, self.size = [], 0, 0

    def pop(self, tags: set[str]) -> None:
        while self.stack[-1].tag not in tags:
            self.opened[self.stack.pop().tag] -= 1
        self.opened[self.stack.pop().tag] -= 1

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if self.opened["p"] and tag != "br":
                self.pop({"p"})
        if tag in VOID:
            return
        if tag in ENDS:
            closed, limits = ENDS[tag]
            nearest = next((e.tag for e in reversed(self.stack) if e.tag in closed or e.tag in limits), None)
            if nearest in closed:
                self.pop(closed)
        above = self.stack[-1]
        content, boilerplate = evidence(tag, attributes)
        around = above.boilerplate
        if tag in BODIES and around > NEVER:
            around = 0
        elif tag == "header" and above.content >= ELEMENTS["main"]:
            boilerplate = 0
        self.stack.append(Open(
            tag, len(self.parents), above.depth + 1, max(above.content, content), min(around, boilerplate), above.hidden or tag in HIDDEN))
        self.parents.append(above.number)
        self.opened[tag] += 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.opened[tag]:
            self.pop({tag})

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].hidden:
            self.text.append(data)
            self.size += len(data)
            self.linked += len(data) * (self.opened["a"] > 0)


def least_cut(scores: list[int], edges: dict[tuple[int, int], int]) -> list[bool]:
    """For nodes tied to a terminal by ``scores`` and to each other by ``edges``: whether each is on the side of those above 0."""
    excess = list(scores)
    ties: list[dict[int, int]] = [{} for _ in scores]
    for (a, b), capacity in edges.items():
        ties[a][b] = ties[a].get(b, 0) + capacity
        ties[b][a] = ties[b].get(a, 0) + capacity

    # A node that outweighs all its ties keeps its own side, and so pulls its neighbours like a terminal.
    side: list[bool | None] = [None] * len(scores)
    clear = deque(range(len(scores)))
    while clear:
        a = clear.popleft()
        if side[a] is None and abs(excess[a]) > sum(ties[a].values()):
            side[a] = excess[a] > 0
            for b, capacity in ties[a].items():
                del ties[b][a]
                excess[b] += capacity if side[a] else -capacity
                clear.append(b)
            ties[a] = {}

    # The rest exchange flow along shortest paths. What a node without a path reaches is cut off for good.
    for start in range(len(scores)):
        while side[start] is None and excess[start] > 0:
            before, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, capacity in ties[a].items():
                    if capacity > 0 and b not in before:
                        before[b] = a
                        queue.append(b)
                        if excess[b] < 0:
                            end = b
                            break
            if end is None:
                for a in before:
                    side[a] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(before[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(excess[start], -excess[end], *(ties[a][b] for a, b in steps))
            for a, b in steps:
                ties[a][b] -= flow
                ties[b][a] += flow
            excess[start] -= flow
            excess[end] += flow
    return [bool(s) for s in side]


def main_text(html: str | None) -> str:
    """The content blocks of one page."""
    page = Page(html or "")
    blocks, count = page.blocks, len(page.blocks)
    edges: Counter[tuple[int, int]] = Counter()
    for i, (a, b) in enumerate(zip(blocks, blocks[1:])):
        steps = 0 if a.parent == b.parent else 1 if page.parents[a.parent] == page.parents[b.parent] else 2 + abs(a.depth - b.depth)
        edges[i, i + 1] = NEIGHBOURS // (1 + steps)
    # Elements that hold blocks join the graph after the blocks, with no label of their own to prefer.
    nodes: dict[int, int] = {}
    for i, block in enumerate(blocks):
        below, at = i, block.parent
        while at and at not in nodes:
            nodes[at] = count + len(nodes)
            edges[below, nodes[at]] = PARENT
            below, at = nodes[at], page.parents[at]
        if at:
            edges[below, nodes[at]] = PARENT
    kept = least_cut([b.score for b in blocks] + [0] * len(nodes), edges)
    return " ".join(b.text for b, keep in zip(blocks, kept) if keep)


@F.pandas_udf(StringType())
def main_texts(pages: pd.Series) -> pd.Series:
    """:func:`main_text` of a column of pages."""
    return pages.map(main_text)
