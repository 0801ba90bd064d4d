"""Extract the main text of web pages.

Each page is a tree of blocks (``page_tree``) in which every node is main text or not.
A node's own features and the potential between parent and child give the probability
of all labels of a page together.  Messages passed up and then down the tree (the
sum-product algorithm) turn it into each node's marginal; runs of text at 0.5 or more
stay.

The weights are learned from pages that label themselves: those whose markup names one
article.  They are learned twice from each page, as it is and with most names hidden, so
that the model also reads pages made of bare ``div`` elements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import page_tree

#: Pages to learn from, and the longest of them in characters.
LABELLED_PAGES = 200
LABELLED_CHARS = 1 << 16
STEPS = 100
#: HTML characters whose nodes are labelled together.
GROUP_CHARS = 4 << 20

#: Weights before any page is seen: what holds for most pages.  Learning moves away from
#: them only as far as the labelled pages call for.
PRIOR = {
    "always": 0.0,
    "in page furniture": -5.0,
    "in an article": 3.0,
    "mostly links": -3.0,
    "over 80 characters outside links": 1.0,
    "a sentence mark at the end": 0.5,
    "half of the page's text": 2.0,
    "form controls": -1.5,
    "a heading": 0.5,
}
#: The potential of a child's label (column) by its parent's (row).
PAIRS = np.array([[1.0, -1.5], [-0.5, 1.0]])
SENTENCE_ENDS = tuple(".!?…。！？:;\"”»'’)")


class Nodes:
    """The nodes of several pages, in page order, as arrays."""

    def __init__(self, pages: list[page_tree.PageTree]):
        sizes = np.array([len(p.parent) for p in pages], np.int64)
        self.page = np.repeat(np.arange(len(pages)), sizes)
        start = np.repeat(np.cumsum(sizes) - sizes, sizes)
        parent = np.concatenate([np.array(p.parent, np.int64) for p in pages])
        self.parent = np.where(parent < 0, -1, parent + start)
        self.text = [text for p in pages for text in p.text]
        self.is_text = np.array([text is not None for text in self.text])
        depth = [0] * len(parent)
        for node, above in enumerate(self.parent.tolist()):
            depth[node] = depth[above] + 1 if above >= 0 else 0
        by_depth = np.argsort(depth, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(depth))[:-1])

        self.chars = self.summed(np.array([len(text or "") for text in self.text], np.float64))
        self.linked = self.summed(np.array([n for p in pages for n in p.linked], np.float64))
        self.controls = self.summed(np.array([n for p in pages for n in p.controls], np.float64))
        self.heading = np.array([h for p in pages for h in p.heading])
        whole = self.chars[np.flatnonzero(self.parent < 0)][self.page]
        self.most = self.chars * 2 >= np.maximum(whole, 1)
        words = [w for p in pages for w in p.words]
        remarks = np.array([bool(w & page_tree.REMARKS) for w in words])
        # A wrapper of most of the page, titles included, may be named after what stands beside the text.
        wrapper = self.most & (self.summed(self.heading.astype(np.float64)) > 0)
        self.furniture = np.array([bool(w & page_tree.FURNITURE) for w in words]) & ~wrapper | remarks
        self.article = np.array([bool(w & page_tree.ARTICLE) for w in words])
        # The header of an article holds its title.
        header = np.array([w == {"header"} for w in words])
        self.furniture &= ~(header & self.inherited(self.article))

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Values added up over each node and all below it."""
        values = values.copy()
        for level in self.levels[:0:-1]:
            np.add.at(values, self.parent[level], values[level])
        return values

    def inherited(self, marks: np.ndarray) -> np.ndarray:
        """Whether a node or one above it is marked."""
        marks = marks.copy()
        for level in self.levels[1:]:
            marks[level] |= marks[self.parent[level]]
        return marks

    def features(self, named: np.ndarray | None = None) -> np.ndarray:
        """A row of 0 and 1 for each node, in the order of PRIOR.  Only ``named`` nodes show their names."""
        named = np.ones(len(self.parent), bool) if named is None else named
        furniture = self.inherited(self.furniture & named)
        ends = np.array([text is not None and text.endswith(SENTENCE_ENDS) for text in self.text])
        columns = [
            np.ones(len(ends)),
            furniture,
            self.inherited(self.article & named) & ~furniture,
            self.linked * 2 > self.chars,
            self.chars - self.linked > 80,
            ends,
            self.most,
            self.controls > 0,
            self.heading,
        ]
        return np.stack(columns, 1).astype(np.float64)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def marginals(nodes: Nodes, scores: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each node is main text, and the expected count of each
    pair of labels of a parent and its child, by one pass up the trees and one down."""
    belief = np.stack([np.zeros(len(scores)), scores], 1)
    up = np.zeros_like(belief)
    for level in nodes.levels[:0:-1]:
        up[level] = _log_sum(pairs[None] + belief[level][:, None, :], 2)
        np.add.at(belief, nodes.parent[level], up[level])
    expected = np.zeros((2, 2))
    for level in nodes.levels[1:]:
        above = belief[nodes.parent[level]] - up[level]
        joint = above[:, :, None] + pairs[None] + belief[level][:, None, :]
        joint -= _log_sum(joint.reshape(len(level), 4), 1)[:, None, None]
        expected += np.exp(joint).sum(0)
        belief[level] = _log_sum(joint, 1)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), expected


def own_labels(nodes: Nodes) -> np.ndarray:
    """Labels that the markup itself gives: runs of text in an article but not in page
    furniture are main text, and so is an element if half of its text is."""
    main = nodes.inherited(nodes.article) & ~nodes.inherited(nodes.furniture) & nodes.is_text
    return nodes.summed(np.where(main, nodes.chars, 0)) * 2 > nodes.chars


def fit(pages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and label pairs: the most probable ones for these pages,
    each with its names and with three of four hidden, starting from the prior."""
    prior = np.array(list(PRIOR.values()))
    weights, pairs = prior.copy(), PAIRS.copy()
    if not pages:
        return weights, pairs
    nodes = Nodes([page_tree.PageTree(html) for html in pages])
    truth = own_labels(nodes)
    below = np.flatnonzero(nodes.parent >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[nodes.parent[below]].astype(int), truth[below].astype(int)), 1)
    hidden = np.random.default_rng(0).random(len(truth)) < 0.25
    views = [nodes.features(), nodes.features(hidden)]
    for step in range(STEPS):
        rate = 2.0 / (1 + step / 20)
        change, pair_change = (prior - weights) * 0.01, (PAIRS - pairs) * 0.01
        for x in views:
            chance, expected = marginals(nodes, x @ weights, pairs)
            change += x.T @ (truth - chance) / len(truth)
            pair_change += (seen - expected) / len(truth)
        weights, pairs = weights + rate * change, pairs + rate * pair_change
    return weights, pairs


def learned(pages: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weights fitted on LABELLED_PAGES different pages that name one article: those
    with the least hashes of their text, found first so that no other page is sent."""
    articles = F.size(F.split(F.lower("html"), "<article[ >]")) == 2
    labelled = pages.where((F.length("html") <= LABELLED_CHARS) & articles).select("html", F.xxhash64("html").alias("hash"))
    least = [row["hash"] for row in labelled.select("hash").distinct().orderBy("hash").limit(LABELLED_PAGES).collect()]
    chosen = labelled.where(F.col("hash").isin(least)).groupBy("hash").agg(F.min("html").alias("html"))
    return fit([row["html"] for row in chosen.orderBy("hash").collect()])


def main_texts(pages: list[str], weights: np.ndarray, pairs: np.ndarray) -> list[str]:
    nodes = Nodes([page_tree.PageTree(html) for html in pages])
    chance, _ = marginals(nodes, nodes.features() @ weights, pairs)
    kept = [[] for _ in pages]
    for node in np.flatnonzero(nodes.is_text & (chance >= 0.5)):
        kept[nodes.page[node]].append(nodes.text[node])
    return ["\n".join(runs) for runs in kept]


def with_main_text(pages: DataFrame, weights: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """``page_id, url, text, n_chars`` for each page: its main text, blocks joined by line
    ends, and its length in code points.

    A null or empty page has the text ''.  Each row counts, also if its page_id is null or
    repeats.  Other columns are ignored.  Markup may be broken: what a browser would still
    show is read.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            html = batch.pop("html").fillna("").tolist()
            start, texts = 0, []
            while start < len(html):
                end, size = start + 1, len(html[start])
                while end < len(html) and size + len(html[end]) <= GROUP_CHARS:
                    size += len(html[end])
                    end += 1
                texts += main_texts(html[start:end], weights, pairs)
                start = end
            yield batch.assign(text=texts, n_chars=[len(text) for text in texts])

    kinds = dict(pages.select("page_id", "url").dtypes)
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return with_main_text(pages, *learned(pages))
