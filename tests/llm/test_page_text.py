"""Main text of pages made up for these tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from lexigraph.llm import page_text, page_tree


def prose(word: str) -> str:
    return " ".join([f"{word.capitalize()} goes on and on."] * 6)


def labelled(i: int) -> str:
    return (
        f"<html><head><title>t</title></head><body><nav><ul><li><a href=x>Page {i}</a></ul></nav><div class=ad>{prose('buy')[: 20 + i]}</div>"
        f"<article><h1>Title {i}</h1><p><b>Start {i}.<br><p>{prose('text') * (1 + i % 3)}</article><footer>&copy; {i}</footer>"
    )


@pytest.fixture(scope="module")
def model():
    return page_text.fit([labelled(i) for i in range(60)])


PAGES = {
    "": "",
    "only text": "only text",
    f"<article><h1>A &amp; B</h1><p>one\n two<br>three &#233;<p>{prose('more')}</article><p><a href=x>elsewhere</a>": f"A & B\none two three é\n{prose('more')}",
    # Names on div elements, with an advert and a form inside the text.
    f"<div class='cookie-notice'><p>{prose('cookies')}</div><div id=content><h2>T</h2><p>{prose('one')}</p><form>Mail <input></form><div class=ad>{prose('buy')}</div><p>End</p></div><ul class=menu><li><a href=x>m</a></ul>": f"T\n{prose('one')}\nEnd",
    # Readers' comments inside the article, after a title in its header.
    f"<header><h1>Site</h1></header><main><article><header><h1>T</h1></header><p>{prose('one')}<blockquote>quoted</blockquote><section id=comments><p>{prose('nice')}</section></article><aside>{prose('side')}</aside></main>": f"T\n{prose('one')}\nquoted",
    # No names at all.
    f"<div><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></div><div><div><h1>T</h1><p>{prose('one')}<p>{prose('two')}</div></div>": f"T\n{prose('one')}\n{prose('two')}",
    f"<script>var a='</p>'</script><style>p</style><!-- <p>no --><article><p>{prose('x')}</p></article><script>unclosed": prose("x"),
}


@pytest.mark.parametrize("html", list(PAGES))
def test_main_text(model, html):
    assert page_text.main_texts([html], *model) == [PAGES[html]]


def test_held_out_pages_keep_exactly_their_article(model):
    texts = page_text.main_texts([labelled(i) for i in range(100, 160)], *model)
    assert texts == [f"Title {i}\nStart {i}.\n{' '.join((prose('text') * (1 + i % 3)).split())}" for i in range(100, 160)]


def test_marginals_equal_sums_over_all_labellings():
    nodes = page_text.Nodes([page_tree.PageTree("<div><p>a<p>b</div><ul><li>c</ul>"), page_tree.PageTree("<p>d")])
    draw = np.random.default_rng(0)
    scores, pairs = draw.normal(size=len(nodes.parent)), draw.normal(size=(2, 2))
    below = np.flatnonzero(nodes.parent >= 0)
    total, marked, joint = 0.0, np.zeros(len(scores)), np.zeros((2, 2))
    for labels in itertools.product([0, 1], repeat=len(scores)):
        y = np.array(labels)
        weight = np.exp(y @ scores + pairs[y[nodes.parent[below]], y[below]].sum())
        total += weight
        marked += weight * y
        np.add.at(joint, (y[nodes.parent[below]], y[below]), weight)
    chance, expected = page_text.marginals(nodes, scores, pairs)
    assert np.allclose(chance, marked / total)
    assert np.allclose(expected, joint / total)


def test_table_with_odd_rows(spark, model):
    rows = [(1, "u", labelled(3), "clash"), (1, "u", labelled(3), None), (None, None, None, None), (2, "v", "", None), (3, "w", "<div>" * 5000 + "deep", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = page_text.with_main_text(pages, *model).collect()
    assert [(r["page_id"], r["n_chars"]) for r in got][2:] == [(None, 0), (2, 0), (3, 4)]
    assert got[0] == got[1]
    assert got[0]["n_chars"] == len(got[0]["text"])
    assert page_text.with_main_text(pages.where("page_id = 9"), *page_text.learned(pages.where("page_id = 9"))).isEmpty()
