"""Manifest, page, answer and relation-line rules on small hand-built rows."""

from __future__ import annotations

import pytest

from lexigraph.functions import html as H
from lexigraph.operators import answers as A
from lexigraph.operators import extract as X
from lexigraph.operators import manifest as M
from lexigraph.operators import triples as T

BASE = "https://example.org"


def test_seed_entities_follow_the_site_rules(spark):
    rows = [
        (1, "wiki", "/wiki/Interest_rate", "Interest_rate"),
        (2, "wiki", "/wiki/Price%E2%80%93earnings_ratio", "Price–earnings_ratio"),
        (3, "wiki", "/wiki/Valuation_(finance)", "Valuation_(finance)"),
        (4, "wiki", "/wiki/C++", "C++"),
        (5, "wiki", "/wiki/100%", "100%"),
        (6, "wiki", "/wiki/Bond/", ""),
        (7, "wiki", "/wiki/Bond?x=1#top", "Bond?x=1#top"),
        (8, "wiki", "/wiki/Owner&apos;s_equity", "Owner&apos;s_equity"),
        (9, "investopedia", "/terms/r/retirement-planning.asp", "retirement-planning"),
        (10, "investopedia", "/terms/b/bond.aspx", "bondx"),
        (11, "wiki", "/wiki/%C3%A9t%C3%A9%FF ", "été�"),
    ]
    manifest = spark.createDataFrame(
        [(n, s, BASE + u) for n, s, u, _ in rows]
        + [(20, "Wiki", BASE + "/wiki/X"), (21, "other", BASE + "/x"), (22, None, BASE + "/y"),
           (23, "﻿wiki", BASE + "/z"), (24, "wiki", None), (25, "wiki ", BASE + "/w")],
        "line_no bigint, source string, url string",
    )
    got = {r["line_no"]: r for r in M.seed_entities(manifest).collect()}
    assert set(got) == {n for n, *_ in rows}
    for n, _, _, entity in rows:
        assert got[n]["entity"] == entity, n
    assert got[8]["fetch_url"] == BASE + "/wiki/Owner%27s_equity"
    assert got[11]["fetch_url"] == BASE + "/wiki/%C3%A9t%C3%A9%FF"


def test_manifest_validate_reasons_and_duplicates(spark):
    manifest = spark.createDataFrame(
        [(1, "wiki", "u1"), (2, None, "u2"), (3, "wiki", None), (4, "Wiki", "u4"), (5, "", "u5"),
         (6, "wiki", "u1"), (7, "investopedia", "u1"), (8, "wiki", "u1")],
        "line_no bigint, source string, url string",
    )
    got = {r["line_no"]: (r["status"], r["reason"], r["duplicate_of"]) for r in M.manifest_validate(manifest).collect()}
    assert got == {
        1: ("wiki", None, None),
        2: ("rejected", "null_source", None),
        3: ("rejected", "null_url", None),
        4: ("rejected", "unknown_source", None),
        5: ("rejected", "unknown_source", None),
        6: ("wiki", None, 1),
        7: ("investopedia", None, None),
        8: ("wiki", None, 1),
    }


WIKI_PAGES = [
    (1, '<div class="x mw-parser-output"><p>A bond\npays <b>interest</b>.</p><div><p> Nested. </p></div><p></p></div><p>Outside</p>',
     "A bondpays interest.\nNested.\n\n", []),
    (2, '<div class="mw-parser-output"></div><div class="mw-parser-output"><p>Second</p></div>', "", []),
    (3, "<ul><li>Bond</li>\n<li>Stock</li></ul><ul><li>Cash</li></ul>", "", ["BondStock"]),
    (4, "<ul><li>Debt<ul><li>Loans</li></ul></li></ul>", "", ["DebtLoans", "Loans"]),
    (5, "<ul><li>abcd</li></ul><ul><li>abcde</li></ul><ul><li>abcdefghijklmn</li></ul><ul><li>abcdefghijklmno</li></ul>",
     "", ["abcde", "abcdefghijklmn"]),
]


@pytest.mark.parametrize("fetch_id,html,content,related", WIKI_PAGES)
def test_wiki_rules_in_python(fetch_id, html, content, related):
    f = H.page_features(html)
    paras = f["wiki_paragraphs"] or []
    assert "".join(p + "\n" for p in paras) == content
    assert [t for t in f["list_texts"] if 5 <= len(t) <= 14] == related


def test_wiki_rules_in_spark_and_length_stats(spark):
    pages = spark.createDataFrame([(i, h) for i, h, _, _ in WIKI_PAGES], "fetch_id bigint, html string")
    feats = X.page_features(pages)
    got = {
        r["fetch_id"]: (r["content"], r["related"])
        for r in feats.select("fetch_id", X.wiki_content_expr().alias("content"),
                              X.related_entities_expr().alias("related")).collect()
    }
    assert got == {i: (c, rel) for i, _, c, rel in WIKI_PAGES}
    records = feats.select(
        "fetch_id", X.wiki_content_expr().alias("text")
    ).withColumn("source", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("wiki"))
    stats = X.wiki_content_length_stats(records).first()
    assert (stats["n"], stats["total_chars"], stats["mean_chars"]) == (5, 30, 6.0)


REFERENCE_PAGES = [
    (1, "<title> Bonds </title><article><h1>Bond</h1><p>A <b>fixed</b> loan &amp; more.</p></article>",
     "Bonds", "BondAfixedloan & more.", "article"),
    (2, "<article></article><p>Ignored</p>", "", "", "article"),
    (3, '<div class="main content"> Body </div><p>Ignored</p>', "", "Body", "div"),
    (4, "<p> One </p><p>Two <i>b</i></p>", "", "One Twob", "paragraphs"),
    (5, "<span>Nothing</span>", "", "", "none"),
    (6, "<p>a<script>var s='</p>';</script>b<!-- c --><p>d<style>p{}</style>", "", "ab d", "paragraphs"),
]


def test_reference_site_rules(spark):
    pages = spark.createDataFrame([(i, h) for i, h, *_ in REFERENCE_PAGES], "fetch_id bigint, html string")
    feats = X.page_features(pages)
    choice = X.article_choice_expr()
    from pyspark.sql import functions as F

    got = {
        r["fetch_id"]: (r["title"], r["article"], r["rule"])
        for r in feats.select(
            "fetch_id", F.coalesce("title", F.lit("")).alias("title"), choice["text"].alias("article"),
            choice["rule"].alias("rule")
        ).collect()
    }
    assert got == {i: (t, a, r) for i, _, t, a, r in REFERENCE_PAGES}


ANSWERS = [
    (1, "Summary:\nBonds are loans.\n\nPairs:\n1. (a)-[r]->(b)\n2. (c)-[r]->(d)", "Bonds are loans.",
     ["1. (a)-[r]->(b)", "2. (c)-[r]->(d)"], True),
    (2, "Summary: on one line\n\nPairs:\n(a)-[r]->(b)", "", ["(a)-[r]->(b)"], True),
    (3, "Summary:\nS\n\n(a)-[r]->(b)\n(c)-[r]->(d)", "S", ["(c)-[r]->(d)"], True),
    (4, "Summary:\nS\n\nPairs:\n\n(a)-[r]->(b)", "S", [], True),
    (5, "Summary:\nOnly text.", "Only text.", [], False),
    (6, "", "", [], False),
    (7, "Summary:\r\nS\r\n\r\nPairs:\r\n(a)-[r]->(b)", "S\r\n\r\nPairs:\r\n(a)-[r]->(b)", [], False),
]


def _answers(spark, rows):
    # Answers below are made up for the test.
    return spark.createDataFrame(
        [(i, 100 + i, a) for i, a, *_ in rows] + [(8, 108, None), (1, 101, rows[0][1])],
        "answer_id bigint, fetch_id bigint, answer string",
    )


def test_answer_summaries_lines_and_triage(spark):
    df = _answers(spark, ANSWERS)
    summaries = {r["answer_id"]: r["summary"] for r in A.answer_summaries(df).collect()}
    assert summaries == {i: s for i, _, s, _, _ in ANSWERS}
    lines = {}
    for r in A.answer_relation_lines(df).orderBy("answer_id", "line_no").collect():
        lines.setdefault(r["answer_id"], []).append(r["line"])
    assert lines == {i: ls for i, _, _, ls, _ in ANSWERS if ls}
    triage = {r["answer_id"]: (r["ok"], r["reason"]) for r in A.answer_triage(df).collect()}
    assert triage[1] == (True, None)
    assert triage[5] == (False, "no_relation_block")
    assert triage[6] == (False, "no_relation_block")
    assert triage[8] == (False, "call_failed")
    assert len(triage) == 8


LINE_CASES = [
    ("(bond)-[pays]->(coupon)", ("bond", "pays", "coupon"), ("bond", "pays", "coupon")),
    ("12. (bond)-[pays]->(coupon)", ("bond", "pays", "coupon"), ("bond", "pays", "coupon")),
    ("- (stock)-[pays]->(dividend)", ("stock", "pays", "dividend"), ("stock", "pays", "dividend")),
    ("(bank)-[sets]->(short-term_rate)", ("bank", "sets", "short-term_rate"), ("bank", "sets", "short-term_rate")),
    ("(401k)-[is_a]->(plan)", ("401k", "is_a", "plan"), ("401k", "is_a", "plan")),
    ("(risk-free_rate)-[affects]->(price)", ("risk", "free_rate)", "price"), ("risk-free_rate", "affects", "price")),
    ("(fund)-[co-owns]->(asset)", ("fund", "co", "asset"), ("fund", "co-owns", "asset")),
    ("(a) - [r] -> (b)", ("a) ", " [r] ", " (b"), ("a", "r", "b")),
    ("(a)-[:R]->(b)", ("a", ":R", "b"), ("a", "R", "b")),
    ("(a)-[r]->(b).", ("a", "r", "b)."), ("a", "r", "b")),
    ("1) (a)-[r]->(b)", (" (a", "r", "b"), ("a", "r", "b")),
    ("* (a)-[r]->(b)", ("* (a", "r", "b"), ("a", "r", "b")),
    ("(value_(book))-[uses]->(cost)", ("value_(book", "uses", "cost"), ("value_(book)", "uses", "cost")),
    ("401k-[is_a]->plan", ("k", "is_a", "plan"), None),
    ("(a)-->(b)", ("a", "", "b"), None),
    ("(a)-[r]->(b)-[s]->(c)", None, None),
    ("(a)<-[r]-(b)", None, None),
    ("(a)->(b)", None, None),
    ("١٢. (x)-[r]->(y)", ("x", "r", "y"), ("x", "r", "y")),
]


def test_literal_and_clean_parsers(spark):
    lines = spark.createDataFrame(
        [(1, 1, i + 1, line) for i, (line, _, _) in enumerate(LINE_CASES)] + [(1, 1, 100, "")],
        "answer_id bigint, fetch_id bigint, line_no int, line string",
    )
    clean = T.relation_lines_clean(lines)
    literal = {r["line_no"]: (r["src"], r["relation"], r["dst"]) for r in T.triples_literal(clean).collect()}
    strict = {r["line_no"]: (r["src"], r["relation"], r["dst"]) for r in T.triples_clean(clean).collect()}
    rejects = {r["line_no"]: r["reason"] for r in T.triple_rejects(clean).collect()}
    for i, (line, lit, cln) in enumerate(LINE_CASES, start=1):
        assert literal.get(i) == lit, line
        assert strict.get(i) == cln, line
        assert (i in rejects) == (lit is None), line
    assert rejects[16] == "many_arrows"
    assert rejects[17] == "no_arrow"
    assert rejects[18] == "no_relation"
    assert 100 not in rejects and 100 not in literal


def test_triple_text_modes(spark):
    df = spark.createDataFrame(
        [("profit", "part_of", "income"), ("cost of debt", "sets", "Offer"), ("ooff", "Of", "OF")],
        "src string, relation string, dst string",
    )
    literal = [r[0] for r in df.select(T.triple_text("literal")).collect()]
    clean = [r[0] for r in df.select(T.triple_text("clean")).collect()]
    assert literal == ["prit part_ income", "cost  debt sets Offer", "of Of OF"]
    assert clean == ["profit part_of income", "cost debt sets Offer", "ooff Of OF"]


def test_copies_of_one_fetch_are_parsed_once(spark):
    from lexigraph.operators import crawl as C

    # One fetch stored 300 times over several input partitions, one stored
    # once, and one row without a body.
    hot = "<title>Hot</title><article>Kept</article>"
    rows = [(7, hot)] * 300 + [(8, "<p>Cold</p>"), (9, None)]
    pages = spark.createDataFrame(rows, "fetch_id bigint, html string").repartition(6)
    feats = X.page_features(pages).select("fetch_id", "title", "article").collect()
    assert sorted(tuple(r) for r in feats) == [(7, "Hot", "Kept"), (8, None, None)]
    wanted = spark.createDataFrame([(7,), (7,), (9,), (10,)], "fetch_id bigint")
    got = sorted(tuple(r) for r in C.bodies(pages, wanted).collect())
    assert got == [(7, hot)]
