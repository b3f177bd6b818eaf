"""The main text of web pages, chosen by gradient-boosted trees over the nodes of the page.

A page becomes a tree of its block elements.  Each node is described by the text, links and markup
below it, the words in its tag and attributes, its depth and its place among its siblings.  Boosted trees
give each node's odds of holding main text.  Decoding works from the root down: a node counts only if
its parent does, and a subtree is taken when its nodes' odds add up in its favour, so a paragraph is never
kept inside a dropped sidebar, nor a region kept for nothing.

There are no labelled pages to learn from, so pages with an ``article`` or ``main`` element label
themselves.  Each is also learned in other layouts: the elements are renamed as other sites name them,
and side matter made of the page's own sentences is added, so names and text alone do not decide.  Where a
table has no such page, a small set of example pages takes their place.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from emberstar.llm.storing import stored

#: Pages to learn from, at most.
SAMPLE = 240
TREES, DEPTH = 10, 4

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = set("script style noscript template head title svg iframe object select textarea button".split())
#: Elements that a new block inside the same parent ends.
ENDS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: Words in tags and attributes that name main text, and those that name matter around it.
MAIN_WORDS = "article body blog content entry main post story text"
SIDE_WORDS = ("ad ads advert aside banner bar bottom breadcrumb comment comments consent cookie copyright disqus footer form head "
              "header links masthead menu meta modal nav navbar navigation newsletter notice pager popup privacy promo related replies "
              "reply respond share sidebar signup social sponsor subscribe tags toolbar top widget")
MAIN, SIDE = set(MAIN_WORDS.split()), set(SIDE_WORDS.split())

START = re.compile(r"<!--|<[!?]|<(/?)([A-Za-z][^\s/>]*+)")
QUOTED_END = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+")


class Tag(NamedTuple):
    """A tag's place in the page; a comment or declaration has no name."""

    start: int
    end: int
    closes: bool = False
    name: str = ""
    attributes: str = ""


class Tags:
    """Finds the tags of a page in time proportional to its length, whatever it holds.

    A tag ends at the next ``>`` outside quotes.  Once quotes turn out not to close, they are no longer
    heeded in the rest of the page, and without a further ``>`` the rest is text.
    """

    def __init__(self, page: str):
        self.page, self.quotes, self.last = page, True, page.rfind(">")

    def after(self, at: int) -> Tag | None:
        page = self.page
        m = START.search(page, at)
        if m and m[0] != "<!--" and m.end() > self.last:
            # Nothing but a comment that is never closed can follow.
            start = page.find("<!--", m.start())
            return None if start < 0 else Tag(start, len(page))
        if m is None:
            return None
        if m[0] == "<!--":
            end = page.find("-->", m.end())
            return Tag(m.start(), len(page) if end < 0 else end + 3)
        end = QUOTED_END.match(page, m.end()) if m[2] and self.quotes else None
        if m[2] and not end:
            self.quotes = False
        upto = end.end() if end else page.index(">", m.end()) + 1
        return Tag(m.start(), upto, bool(m[1]), (m[2] or "").lower(), page[m.end() : upto - 1])

    def content_end(self, tag: Tag) -> int:
        """Where a script or style ends: its content is no markup."""
        end = re.compile(rf"</{tag.name}\s*+>", re.I).search(self.page, tag.end)
        return end.end() if end else len(self.page)


class Node:
    """A block element: its tag, the words that name it, its parent's place, and text between child blocks."""

    __slots__ = ("tag", "attributes", "words", "parent", "depth", "place", "children", "texts", "chars", "linked", "tags", "stops")

    def __init__(self, tag: str, attributes: str, parent: int, depth: int, place: int):
        self.tag, self.attributes, self.parent, self.depth, self.place = tag, attributes, parent, depth, place
        self.words = {tag} | {w.lower() for n in NAMES.finditer(attributes) for w in WORD.findall(n[1] or n[2] or n[3] or "")}
        self.children = self.chars = self.linked = self.tags = self.stops = 0
        self.texts: list[tuple[int, str]] = []


def closed_elements(page: str) -> dict[int, int]:
    """The end of each hidden element by its start, for those that are closed."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    tags, at = Tags(page), 0
    while tag := tags.after(at):
        at = tag.end
        if tag.name in ("script", "style") and not tag.closes:
            at = tags.content_end(tag)
        elif tag.name == "svg" and tag.attributes.endswith("/"):
            ends[tag.start] = tag.end
        elif tag.name in HIDDEN and not tag.closes:
            opened.setdefault(tag.name, []).append(tag.start)
        elif opened.get(tag.name):
            ends[opened[tag.name].pop()] = tag.end
    return ends


def nodes_of(page: str) -> list[Node]:
    """The page's block elements in document order, the root first. Unclosed and stray tags are tolerated."""
    nodes = [Node("html", "", -1, 0, 0)]
    opened, links, at, order = [0], 0, 0, 0
    within: Counter[str] = Counter()
    closed: dict[int, int] | None = None
    tags = Tags(page)

    def text(upto: int) -> None:
        nonlocal order
        if upto > at:
            piece, node = html.unescape(page[at:upto]), nodes[opened[-1]]
            n = len(piece) - piece.count(" ")
            node.texts.append((order, piece))
            node.chars += n
            node.linked += n * bool(links)
            node.stops += piece.count(".") + piece.count(",")
            order += 1

    while tag := tags.after(at):
        text(tag.start)
        at, name = tag.end, tag.name
        if not name or name in ("html", "body") and not tag.closes:
            continue
        if name in HIDDEN and not tag.closes:
            if name in ("script", "style"):
                at = tags.content_end(tag)
            else:
                # An element that is never closed hides nothing but its tag.
                closed = closed_elements(page) if closed is None else closed
                at = closed.get(tag.start, at)
        elif name in INLINE:
            links = max(0, links + (-1 if tag.closes else 1)) if name == "a" else links
            nodes[opened[-1]].tags += 1
        elif name in VOID:
            nodes[opened[-1]].texts.append((order, " "))
            order += 1
        elif tag.closes:
            if within[name]:
                links = 0
                while within[name]:
                    last = nodes[opened.pop()].tag
                    within[last] -= 1
                    if last == name:
                        break
        else:
            if len(opened) > 1 and nodes[opened[-1]].tag in ENDS.get(name, "p").split():
                within[nodes[opened.pop()].tag] -= 1
            links = 0
            parent = nodes[opened[-1]]
            nodes.append(Node(name, tag.attributes, opened[-1], parent.depth + 1, parent.children))
            parent.children += 1
            within[name] += 1
            opened.append(len(nodes) - 1)
    text(len(page))
    return nodes


FEATURES = ("main_words", "side_words", "main_above", "side_above", "depth", "place", "children", "siblings", "chars", "share",
            "link_density", "tag_density", "stop_density", "own_share", "alike", "is_paragraph", "is_heading", "is_list")


def features(nodes: list[Node]) -> np.ndarray:
    """A row for each node, in the order of :data:`FEATURES`."""
    n = len(nodes)
    below = np.array([(x.chars, x.linked, x.tags + 1, x.stops) for x in nodes], float)
    own = below[:, 0].copy()
    for i in range(n - 1, 0, -1):
        below[nodes[i].parent] += below[i]
    out = np.zeros((n, len(FEATURES)), np.float32)
    same: dict[tuple[int, str], int] = {}
    for x in nodes:
        same[x.parent, x.tag] = same.get((x.parent, x.tag), 0) + 1
    total = max(1.0, below[0, 0])
    for i, x in enumerate(nodes):
        up = out[x.parent] if i else None
        main, side = len(x.words & MAIN), len(x.words & SIDE)
        siblings = nodes[x.parent].children if i else 1
        chars, linked, tags, stops = below[i]
        size = max(1.0, chars)
        out[i] = (
            main, side, 0 if up is None else max(up[0], up[2]), 0 if up is None else max(up[1], up[3]), x.depth, x.place / siblings,
            x.children, siblings, np.log1p(chars), chars / total, linked / size, tags / size, stops / size, own[i] / size,
            same[x.parent, x.tag] / siblings, x.tag == "p", x.tag[0] == "h" and x.tag[1:].isdigit(), x.tag in ("ul", "ol", "li"))
    return out


def chosen(nodes: list[Node], odds: np.ndarray) -> str:
    """Text of the nodes whose subtrees' log-odds add up in their favour, from the root down."""
    gain = odds.astype(float).copy()
    for i in range(len(nodes) - 1, 0, -1):
        gain[nodes[i].parent] += max(0.0, gain[i])
    kept = np.zeros(len(nodes), bool)
    blocks: list[tuple[int, int, str]] = []
    for i, x in enumerate(nodes):
        kept[i] = gain[i] > 0 and (i == 0 or kept[x.parent])
        if kept[i]:
            blocks += [(order, i, piece) for order, piece in x.texts]
    blocks.sort()
    joined, last = [], -1
    for _, i, piece in blocks:
        # Inline markup joins what it separates; a new block does not.
        joined += [piece] if i == last else [" ", piece]
        last = i
    return " ".join("".join(joined).split())


class Tree(NamedTuple):
    """A binary tree in arrays: inner nodes test ``feature <= bound``, leaves point to themselves."""

    feature: np.ndarray
    bound: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), int)
        for _ in range(DEPTH):
            at = np.where(rows[np.arange(len(rows)), self.feature[at]] <= self.bound[at], self.left[at], self.right[at])
        return self.value[at]


def tree_of(text: str, weight: float) -> Tree:
    """Read a tree from Spark's description of it, which lists nodes depth first."""
    lines = iter(re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)|(Else)", text))
    rows: list[list[float]] = []

    def read() -> int:
        feature, bound, value, other = next(lines)
        while other:
            feature, bound, value, other = next(lines)
        i = len(rows)
        rows.append([0, 0, i, i, float(value or 0) * weight])
        if feature:
            rows[i][:2] = int(feature), float(bound)
            rows[i][2] = read()
            rows[i][3] = read()
        return i

    read()
    f, b, left, right, v = (np.array(c) for c in zip(*rows, strict=True))
    return Tree(f.astype(int), b.astype(np.float32), left.astype(int), right.astype(int), v.astype(float))


#: How sites name the article, menu and footer of a page.
LAYOUTS = [
    {"article": "article", "nav": "nav", "footer": "footer"},
    {"article": 'div class="post-content"', "nav": 'div id="menu"', "footer": 'div class="footer"'},
    {"article": 'div id="main"', "nav": 'div class="navbar"', "footer": 'div id="bottom"'},
    {"article": 'section class="story"', "nav": 'div role="navigation"', "footer": "section"},
    {"article": "div", "nav": "header", "footer": 'div class="copyright"'},
]
#: Side matter that a layout may add before, inside or after the main text.
ADDED = [
    '<aside class="sidebar" data-side>{}</aside>',
    '<div class="comments" data-side><p>{}</p><p>{}</p></div>',
    "<form data-side><label>{}</label></form>",
    '<div class="cookie-notice" data-side><p>{}</p></div>',
    '<section id="comments" data-side><div>{}</div></section>',
    "<header data-side><h2>{}</h2></header>",
    '<div class="related" data-side><ul><li><a>{}</a></li><li><a>{}</a></li></ul></div>',
    '<div class="newsletter" data-side><p>{}</p></div>',
]
#: Sentences, menu entries and closing lines of the example pages.
SENTENCES = [
    "The council agreed on Monday to repair the old bridge before winter.", "Nobody was hurt.",
    "Most of the work, she said, had been done by volunteers from the nearby villages.", "Prices rose again, though more slowly.",
    "When the rain stopped, the players came back and finished the match in front of a small crowd.", "It took three years.",
    "Mix the flour with the butter, add a little water, and leave the dough to rest for an hour.", "The reasons are simple.",
    "Researchers compared the samples with those from earlier decades, and found fewer species in nearly every lake.",
    "He wrote the first chapters on the train, in a notebook that he kept until his death.",
]
MENU = ["Home", "News", "About us", "Contact", "Sport", "Archive", "Shop", "Help"]
CLOSING = ["All rights reserved.", "Terms of use, privacy and cookies.", "Made with care. Contact the editors for corrections.", "Back to top"]
HOME = re.compile(r"<article\b[^>]*>(.*)</article\s*>", re.S | re.I)


def example_pages() -> list[str]:
    """Pages of different lengths with an article, a menu and a footer."""
    pages = []
    for k in range(60):
        said = [" ".join(SENTENCES[(7 * k + 3 * i + j * j) % len(SENTENCES)] for j in range(1 + (k + i) % 5)) for i in range(1 + k % 7)]
        menu = "".join(f"<li><a>{MENU[(k + i) % len(MENU)]}</a></li>" for i in range(2 + k % 5))
        menu = f"<ul>{menu}</ul>" if k % 2 else re.sub("</?li>", " ", menu)
        text = "".join(f"<p>{p}</p>" for p in said)
        closing = " ".join(CLOSING[(k + i) % len(CLOSING)] for i in range(1 + k % 3))
        pages.append(f"<nav>{menu}</nav><article><h1>{SENTENCES[k % 10][:30]}</h1>{text}</article><footer>{closing}</footer>")
    return pages


def in_layout(page: str, layout: dict[str, str], added: list[str]) -> str:
    """The page with its elements renamed, and side matter before, at the end of and after its article."""
    before, inside, after = added
    page = re.sub(r"<article\b", lambda m: before + m[0], page, count=1)
    page = re.sub(r"</article\s*>", lambda m: inside + m[0] + after, page, count=1)
    for element, name in layout.items():
        mark = " data-main" if element == "article" else ""
        page = re.sub(rf"<{element}\b[^>]*>", f"<{name}{mark}>", page)
        page = re.sub(rf"</{element}\s*>", f"</{name.split()[0]}>", page)
    return page


def examples(page: str, every: bool = False) -> Iterator[tuple[list[float], float]]:
    """Features and label of each node of a page with an article or main element, in its own and in another or every layout."""
    home = HOME.search(page)
    if not home:
        page = re.sub(r"<(/?)main\b", r"<\1article", page, flags=re.I)
        home = HOME.search(page)
    if not home:
        return
    seed = crc32(page.encode())
    sentences = re.findall(r"[^.<>]{20,200}\.", home[1])[:50] or ["More."]
    added = [ADDED[(seed // 5 + 3 * k) % len(ADDED)].format(sentences[k % len(sentences)], sentences[-1]) for k in range(3)]
    others = LAYOUTS if every else [LAYOUTS[seed % len(LAYOUTS)]]
    for text in (in_layout(page, LAYOUTS[0], ["", "", ""]), *(in_layout(page, layout, added) for layout in others)):
        nodes = nodes_of(text)
        inside = [False] * len(nodes)
        holds = [False] * len(nodes)
        for i, x in enumerate(nodes):
            inside[i] = "data-main" in x.attributes or i > 0 and inside[x.parent] and "data-side" not in x.attributes
        for i in range(len(nodes) - 1, -1, -1):
            holds[i] = holds[i] or inside[i]
            if holds[i] and i:
                holds[nodes[i].parent] = True
        yield from zip(features(nodes).tolist(), map(float, holds), strict=True)


def learn(pages: DataFrame, size: int = SAMPLE) -> list[Tree]:
    """Fit the trees on at most ``size`` of the ``pages (html)`` that have an article or main element, chosen by a hash."""

    @F.pandas_udf("array<struct<values:array<float>,label:double>>")
    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"values": v, "label": y} for v, y in examples(t)] for t in texts])

    chosen_pages = pages.where(F.col("html").rlike(r"(?i)<(article|main)\b")).orderBy(F.xxhash64("html")).limit(size)
    rows = stored(chosen_pages.select(F.explode(labelled("html")).alias("e")).select("e.values", "e.label"), "page-nodes")
    if rows.select("label").distinct().count() < 2:
        made = [(values, label) for page in example_pages() for values, label in examples(page, every=True)]
        rows = stored(pages.sparkSession.createDataFrame(made, "values array<float>, label double"), "example-nodes")
    sample = rows.select(array_to_vector("values").alias("features"), "label").coalesce(2)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, maxBins=32).fit(sample)
    return [tree_of(t.toDebugString, w) for t, w in zip(model.trees, model.treeWeights, strict=True)]


def with_main_text(pages: DataFrame, trees: list[Tree], name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html``, its white space collapsed.

    Null and empty pages, and pages without main text, give an empty text.  Without trees
    everything visible is main text.
    """

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out: list[str] = []
            for i in range(0, len(texts), 200):
                parsed = [nodes_of(t or "") for t in texts.iloc[i : i + 200]]
                rows = np.concatenate([features(p) for p in parsed])
                odds = sum((t.predict(rows) for t in trees), np.zeros(len(rows))) if trees else np.ones(len(rows))
                ends = np.cumsum([len(p) for p in parsed])
                out += [chosen(p, odds[end - len(p) : end]) for p, end in zip(parsed, ends, strict=True)]
            yield pd.Series(out, dtype=str)

    return pages.withColumn(name, text(F.col("html")))
