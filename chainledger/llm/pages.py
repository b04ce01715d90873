"""Main text of web pages by a tree-structured graphical model over their elements.

Every element is content or not.  Potentials of the single elements come from
their tag, their class and id names and the shape of their text; potentials of
parent and child tie neighbours together.  Sum-product messages passed up and
down the tree give each element's probability of being content.  The weights
are fitted on labelled pages by the gradient of the exact likelihood.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.llm.batches import map_columns
from chainledger.llm.labelled_pages import MARK, labelled_pages

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("head title script style noscript template svg iframe object canvas audio video math select option textarea button".split())
#: Elements that can stand in a head; any other one ends it, as ``</head>`` may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr img".split())
#: An open element of the first kind ends where one of the second kind starts.
ENDS = {"p": frozenset("p div ul ol dl table h1 h2 h3 h4 h5 h6 article aside section header footer nav form blockquote pre hr main figure address fieldset".split()),
        "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr", "tbody", "tfoot"]),
        "td": frozenset(["td", "th", "tr", "tbody"]), "th": frozenset(["td", "th", "tr", "tbody"])}
#: Elements that such an implied end doesn't reach beyond.
WALLS = frozenset("body div article section main aside table ul ol dl td th blockquote form nav header footer".split())

TAGS = ("html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th blockquote pre figure figcaption "
        "nav header footer aside form fieldset a b span em strong i address details").split()
#: What names of classes, ids and roles say about an element, by parts of the names.
NAMES = {
    "menu": "nav menu breadcrumb pagination pager toc tabs skip toolbar",
    "edge": "header footer masthead banner topbar bottom copyright colophon contentinfo legal",
    "side": "sidebar aside widget related recommend popular trending complementary more-",
    "advert": "ad ads advert advertisement sponsor promo banner-ad dfp outbrain taboola affiliate",
    "notice": "cookie consent notice gdpr alert modal popup overlay paywall disclaimer",
    "form": "form subscribe newsletter signup login search share social",
    "comments": "comment comments reply replies respond disqus discussion feedback reviews",
    "content": "content article post entry story body main text prose",
}
#: Those of them that speak against content.
OTHER = frozenset(k for k, name in enumerate(NAMES) if name != "content")
SHORT = 4
FEATURES = 1 + len(TAGS) + 1 + len(NAMES) + 17
#: Kinds of parent and child: plain, the child sets itself apart, inline child.
RELATIONS = 3


class Tree(HTMLParser):
    """Elements of one page in document order, and its pieces of text with their blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names = ["html"], [-1], [""]
        self.open, self.block, self.hidden = [0], 0, 0
        self.count: Counter[str] = Counter()  # open elements by tag, so that nothing is looked for in vain
        self.pieces: list[tuple[int, int, str]] = []

    def _end_head(self) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[k]] == "head":
                self._close(k)
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.tags[self.open[-1]] == "head" and tag not in IN_HEAD and tag not in ("html", "head"):
            self._end_head()
        if tag not in INLINE:
            self.block += 1
        if tag in VOID or tag == "html":
            return
        ended = any(self.count[name] and tag in tags for name, tags in ENDS.items())
        for k in range(len(self.open) - 1, 0, -1) if ended else ():
            name = self.tags[self.open[k]]
            if tag in ENDS.get(name, ()):
                self._close(k)
                break
            if name in WALLS:
                break
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.names.append(" ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower())
        self.open.append(len(self.tags) - 1)
        self.count[tag] += 1
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't end an element in HTML

    def _close(self, k: int) -> None:
        self.hidden -= sum(self.tags[n] in HIDDEN for n in self.open[k:])
        self.count.subtract(self.tags[n] for n in self.open[k:])
        del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        for k in range(len(self.open) - 1, 0, -1) if self.count[tag] else ():
            if self.tags[self.open[k]] == tag:
                self._close(k)
                return
            if tag in INLINE and self.tags[self.open[k]] in WALLS:
                return

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] == "head" and data.strip():
            self._end_head()
        if not self.hidden:
            at = self.open[-1]
            if self.tags[at] == "body" and data.strip():  # text between a body's elements is a paragraph of its own
                self.tags.append("p")
                self.parents.append(at)
                self.names.append("")
                at = len(self.tags) - 1
            self.pieces.append((at, self.block, data))


def parse(html: str) -> Tree:
    tree = Tree()
    tree.feed(html)
    tree.close()
    return tree


@lru_cache(100_000)
def _named(names: str) -> tuple[int, ...]:
    """Which of ``NAMES`` an element's names fall under."""
    parts = set(re.split(r"[^a-z]+", names))
    return tuple(k for k, signs in enumerate(NAMES.values()) if any(
        s in parts or len(s) > 4 and s in names for s in signs.split()))


class Forest:
    """The trees of many pages as arrays, with the features of their elements."""

    def __init__(self, trees: list[Tree]):
        self.starts = np.cumsum([0] + [len(t.tags) for t in trees])
        n = self.starts[-1]
        self.parents = np.concatenate([np.where(np.array(t.parents) < 0, -1, np.array(t.parents) + s) for t, s in zip(trees, self.starts)])
        number = {t: k + 1 for k, t in enumerate(TAGS)}
        tags = [tag for t in trees for tag in t.tags]
        names = [_named(x) if x else () for t in trees for x in t.names]
        self.depth = np.zeros(n, np.int64)
        own = np.zeros((n, 4))  # characters, words, characters in links, ends of sentences
        for t, s in zip(trees, self.starts):
            for k in range(1, len(t.tags)):
                self.depth[s + k] = self.depth[s + t.parents[k]] + 1
            for k, _, text in t.pieces:
                if size := len(text.strip()):
                    own[s + k] += (size, text.count(" ") + 1, size if t.tags[k] == "a" else 0, text.count(". ") + text.rstrip().endswith((".", "!", "?")))
        direct = own[:, 0] - own[:, 2]
        self.levels = [np.flatnonzero(self.depth == d) for d in range(self.depth.max() + 1)] if n else []
        for level in reversed(self.levels[1:]):  # what an element holds, with its children
            np.add.at(own, self.parents[level], own[level])
        # Not inside anything that its tag or its names set apart from an article.
        free = np.array([t not in ("nav", "header", "footer", "aside", "form") and OTHER.isdisjoint(f) for t, f in zip(tags, names)], bool)
        for level in self.levels[1:]:
            free[level] &= free[self.parents[level]]
        x = np.zeros((n, FEATURES), np.float32)
        x[:, 0] = 1
        x[np.arange(n), [number.get(t, len(TAGS) + 1) for t in tags]] = 1
        at = len(TAGS) + 2
        for k, found in enumerate(names):
            for f in found:
                x[k, at + f] = 1
        at += len(NAMES)
        size, links = own[:, 0], own[:, 2] / np.maximum(own[:, 0], 1)
        plain = size - own[:, 2]  # characters outside links, and the element's share of the page's
        share = plain / np.maximum(np.repeat(plain[self.starts[:-1]], np.diff(self.starts)), 1)
        for k, f in enumerate((size == 0, (size > 0) & (own[:, 1] <= SHORT), size > 100, size > 400, links > 0.3, links > 0.8,
                               own[:, 3] > 0, own[:, 3] > 3, self.depth > 4, share > 0.15, share > 0.4, share > 0.7, share > 0.95,
                               free & (plain > 0), free & (share > 0.4), direct > 20, free & (direct > 20))):
            x[:, at + k] = f
        self.x = x
        apart = np.array([t in ("nav", "header", "footer", "aside", "form", "article", "main", "section") for t in tags]) | np.array([bool(f) for f in names])
        self.relation = np.where(apart, 1, np.where([t in INLINE for t in tags], 2, 0))


def marginals(forest: Forest, unary: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(state) of each element and P(parent's state, state) of each parent and child, by sum-product."""
    n = len(forest.parents)
    own = np.stack([np.zeros(n), forest.x @ unary], 1)
    potential = np.exp(pairs)[forest.relation]  # element, parent's state, own state
    up = own.copy()  # log of what is known from below, itself included
    message = np.zeros((n, 2))
    for level in reversed(forest.levels[1:]):
        top = up[level].max(1, keepdims=True)
        message[level] = np.log(np.einsum("nps,ns->np", potential[level], np.exp(up[level] - top))) + top
        np.add.at(up, forest.parents[level], message[level])
    belief = up.copy()
    joint = np.zeros((n, 2, 2))
    for level in forest.levels[1:]:
        above = belief[forest.parents[level]] - message[level]  # what the parent knows without this child
        both = potential[level] * np.exp(above - above.max(1, keepdims=True))[:, :, None] * np.exp(
            up[level] - up[level].max(1, keepdims=True))[:, None, :]
        joint[level] = both / both.sum((1, 2), keepdims=True)
        belief[level] = np.log(np.maximum(joint[level].sum(1), 1e-300))
    belief = np.exp(belief - belief.max(1, keepdims=True))
    return belief / belief.sum(1, keepdims=True), joint


def fit(pages: list[str], rounds: int = 250) -> tuple[np.ndarray, np.ndarray]:
    """Weights from labelled pages, in which the elements that are content carry the attribute ``MARK``."""
    trees = [parse(p) for p in pages]
    labels = np.concatenate([[MARK in x.split() for x in t.names] for t in trees]).astype(int)
    for t in trees:
        t.names = [" ".join(w for w in x.split() if w != MARK) for x in t.names]
    forest = Forest(trees)
    child = np.flatnonzero(forest.parents >= 0)
    unary, pairs = np.zeros(FEATURES), np.zeros((RELATIONS, 2, 2))
    seen = np.zeros_like(pairs)
    np.add.at(seen, (forest.relation[child], labels[forest.parents[child]], labels[child]), 1)
    sums = [np.full_like(unary, 1e-6), np.full_like(pairs, 1e-6)]
    for _ in range(rounds):
        single, joint = marginals(forest, unary, pairs)
        expected = np.zeros_like(pairs)
        np.add.at(expected, forest.relation[child], joint[child])
        slopes = forest.x.T @ (labels - single[:, 1]) - 0.5 * unary, seen - expected - 0.5 * pairs
        for weights, slope, total in zip((unary, pairs), slopes, sums):
            total += slope ** 2
            weights += 0.5 * slope / np.sqrt(total)
    return unary, pairs


def main_texts(pages: list[str], weights: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """The content of each page: blocks in page order, white space made one space."""
    trees = [parse(p) for p in pages]
    forest = Forest(trees)
    content = marginals(forest, *weights)[0][:, 1] > 0.5
    out = []
    for tree, start in zip(trees, forest.starts):
        blocks: dict[int, list[str]] = {}
        for k, block, text in tree.pieces:
            if content[start + k]:
                blocks.setdefault(block, []).append(text)
        out.append(" ".join(t for b in blocks.values() if (t := " ".join("".join(b).split()))))
    return out


def extract(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row ``(page_id, url, html)``.

    ``labelled`` are pages to fit the model on; by default the library's own.
    A page that is null, empty or without content has an empty text.
    """
    weights = fit(labelled or labelled_pages())

    def run(ids: list, urls: list, pages: list) -> dict:
        texts: list[str] = []
        for k in range(0, len(pages), 200):
            texts += main_texts([p or "" for p in pages[k:k + 200]], weights)
        return {"page_id": ids, "url": urls, "text": texts, "n_chars": [len(t) for t in texts]}

    return map_columns(pages.select(F.col("page_id").cast("long"), "url", "html"), run,
                       "page_id long, url string, text string, n_chars long")
