"""Retraction, taxonomy, missing facts, glossary, new addresses and long articles on rows made up for these tests."""

from __future__ import annotations

import datetime
import random

from lexigraph.functions.links import page_links, resolved
from lexigraph.functions.passages import passages
from lexigraph.operators.discovery import crawl_list, discover_urls
from lexigraph.operators.glossary import concept_facts
from lexigraph.operators.inference import standin_answers
from lexigraph.operators.passages import answered_passages, cut_passages, passage_triples
from lexigraph.operators.retraction import edge_sources, retracted_edges
from lexigraph.operators.taxonomy import taxonomy
from lexigraph.plans import documents as document_jobs
from lexigraph.plans import graph as graph_jobs
from lexigraph.plans import records as record_jobs
from lexigraph.sinks.graph_store import GraphStore
from lexigraph.sources.manifest import read_manifest_csv
from lexigraph.sources.tables import SCHEMAS

EDGES = "src string, relation string, dst string"


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2026, 1, n)


def fetched(spark, rows):
    """Stored fetches from (fetch_id, url, day, status, html)."""
    return spark.createDataFrame([(i, url, day(d), status, "text/html", 5, html, None) for i, url, d, status, html in rows], SCHEMAS["fetched_pages"])


def test_facts_of_gone_pages_are_dropped(spark):
    pages = fetched(spark, [
        (1, "gone", 1, 200, "x"), (2, "gone", 2, 404, None), (3, "gone", 3, None, None), (2, "gone", 2, 404, None),
        (4, "back", 1, 410, None), (5, "back", 2, 503, None), (6, "live", 1, 200, "x"),
    ])
    stated = {"only gone": [1], "also live": [1, 6], "stored": [1], "untraced": [1, 99], "back": [4]}
    triples = spark.createDataFrame([(f, s, "r", "o") for s, ids in stated.items() for f in ids * 2], f"fetch_id long, {EDGES}")
    stored = spark.createDataFrame([("stored", "r", "o"), ("unstated", "r", "o")], EDGES)
    got = {r["src"]: tuple(r[3:]) for r in retracted_edges(stored, edge_sources(triples, pages)).collect()}
    assert got == {
        "only gone": (0, 1, False), "also live": (1, 1, True), "stored": (0, 1, True), "untraced": (0, 1, True),
        "back": (1, 0, True), "unstated": (0, 0, True),
    }


def test_retraction_writes_the_graph_that_is_left(spark, sf, tmp_path):
    checked = graph_jobs.retract_gone_pages(spark, sf, str(tmp_path))
    counts = {r["kept"]: r["count"] for r in checked.groupBy("kept").count().collect()}
    edges, retracted = (spark.read.parquet(str(tmp_path / name)) for name in ("edges", "retracted"))
    assert edges.count() == counts[True]
    assert retracted.select("src", "relation", "dst").distinct().count() == counts.get(False, 0)
    assert retracted.where("url is null").isEmpty()


def closure(links: set) -> set:
    reach = set(links)
    while more := {(a, d) for a, b in reach for c, d in links if b == c} - reach:
        reach |= more
    return reach


def test_taxonomy_keeps_reach_and_nothing_more(spark):
    draw = random.Random(5)
    for n_links in (0, 12, 20):
        links = {(f"c{draw.randrange(14)}", f"c{draw.randrange(14)}") for _ in range(n_links)}
        edges = spark.createDataFrame([(a, r, b) for a, b in links for r in ("is_a", "has")] + [("x", "has", "y")], EDGES)
        levels, groups = taxonomy(edges)
        group = dict(map(tuple, groups.collect()))
        reach = closure(links)
        assert group == {v: min([v, *(w for w in group if (v, w) in reach and (w, v) in reach)]) for pair in links for v in pair}
        rows = levels.collect()
        steps = {(r["child"], r["parent"]) for r in rows}
        expected = {(group[a], group[b]) for a, b in reach if group[a] != group[b]}
        assert closure(steps) == expected
        assert all(closure(steps - {step}) != expected for step in steps)
        for r in rows:
            assert r["edges"] == sum((group[a], group[b]) == (r["child"], r["parent"]) for a, b in links)
            assert (r["child_size"], r["parent_size"]) == tuple(list(group.values()).count(r[end]) for end in ("child", "parent"))


def test_rules_and_concept_groups_are_stored(spark, sf, tmp_path):
    found = graph_jobs.missing_fact_candidates(spark, sf, str(tmp_path / "rules"))
    rules = spark.read.parquet(str(tmp_path / "rules"))
    assert rules.where("support < 10 or confidence > 1 or support > pairs").isEmpty()
    assert found.agg({"score": "max"}).first()[0] == rules.agg({"confidence": "max"}).first()[0]
    graph_jobs.concept_taxonomy(spark, sf, str(tmp_path / "groups"))
    assert spark.read.parquet(str(tmp_path / "groups")).where("`group` > id").isEmpty()


def test_glossary_facts_count_an_edge_once(spark):
    stored = spark.createDataFrame([("Bond", "is", "bond "), ("a", "r", "BOND")], EDGES)
    triples = spark.createDataFrame([(f, f"s{i:02}", "r", "b-o-n-d") for i in range(12) for f in range(i)], f"fetch_id long, {EDGES}")
    entry = {r["concept_key"]: r for r in concept_facts(stored, triples).collect()}["bond"]
    assert entry["n_facts"] == 13
    assert [(f["src"], f["documents"]) for f in entry["facts"]] == [(f"s{i:02}", i) for i in range(11, 1, -1)]


def test_links_resolve_by_the_standard():
    """Examples of RFC 3986, section 5.4, over http; fragments are left out."""
    cases = {
        "g": "b/c/g", "./g": "b/c/g", "g/": "b/c/g/", "/g": "g", "?y": "b/c/d;p?y", "g?y": "b/c/g?y", "#s": "b/c/d;p?q", "g#s": "b/c/g",
        ";x": "b/c/;x", "": "b/c/d;p?q", ".": "b/c/", "./": "b/c/", "..": "b/", "../": "b/", "../g": "b/g", "../..": "", "../../../g": "g",
        "/./g": "g", "/../g": "g", "g.": "b/c/g.", "..g": "b/c/..g", "./g/.": "b/c/g/", "g/../h": "b/c/h", "g;x=1/../y": "b/c/y", "g?y/../x": "b/c/g?y/../x",
    }
    for link, expected in cases.items():
        assert resolved(link, "http://a/b/c/d;p?q") == f"http://a/{expected}", link
    assert resolved("//g", "http://a/b") == "http://g"
    assert resolved("HTTPS://G/x/../y?", "http://a/b") == "HTTPS://G/y?"
    assert [resolved(link, "http://a/b") for link in ("mailto:x@y", "http:g", "http:///x", "javascript:void(0)")] == [None] * 4
    assert resolved("g", "no address") is None


def test_only_links_of_anchors_are_read():
    html = '<base href="http://b/"><A HREF=" x?a=1&amp;b=2 ">1</A><a href=x?a=1&b=2>2<!-- <a href=c> --><script>"<a href=s>"</script><link href=l><a>n</a><![odd[ x><a href=y>'
    assert page_links(html, "http://h/") == ["http://h/x?a=1&b=2", "http://h/y"]


def test_new_addresses(spark, tmp_path):
    manifest = spark.createDataFrame([(1, "wiki", " HTTP://W.org/listed#top "), (2, "other", "http://w.org/it&apos;s"), (3, None, None)], SCHEMAS["url_manifest"])
    links = '<a href="/new">n</a><a href="/listed">l</a><a href="/it%27s">i</a><a href="/failed">f</a><a href="http://x.org/">x</a>'
    crawl = fetched(spark, [(1, "http://w.org/a", 1, 200, links + '<a href="/old">o</a>'), (2, "http://w.org/a", 2, 200, links), (3, "http://w.org/failed", 1, 500, None)])
    pages = spark.createDataFrame([(1, "http://w.org/b#1", links), (2, "http://W.org/b", links), (3, "http://v.org:80/", '<a href="HTTP://W.ORG/new#x">n</a>'), (4, None, links), (5, "http://v.org/e", None)], SCHEMAS["pages"])
    found = discover_urls(manifest, crawl, pages)
    assert sorted(map(tuple, found.collect())) == [("http://w.org/new", 3, 2), ("http://x.org/", 2, 1)]
    assert sorted(map(tuple, crawl_list(found, manifest).collect())) == [("", "http://x.org/"), ("wiki", "http://w.org/new")]


def test_listed_addresses_are_no_longer_new(spark, sf, tmp_path):
    found = record_jobs.discover_new_urls(spark, sf, str(tmp_path / "list"))
    listed = read_manifest_csv(spark, str(tmp_path / "list"))
    assert listed.count() == found.count() == found.select("url").distinct().count() > 0
    assert listed.select("url").exceptAll(found.select("url")).isEmpty()


def test_passages_end_at_natural_places():
    assert passages("", 4) == [""]
    assert passages("abcd", 4) == ["abcd"]
    assert passages("a\nb\ncd e fghijk", 4) == ["a\nb\n", "cd ", "e ", "fghi", "jk"]
    draw = random.Random(1)
    for _ in range(200):
        text = "".join(draw.choices("ab \n 😀", k=draw.randrange(60)))
        pieces = passages(text, 7)
        assert "".join(pieces) == text and all(0 < len(p) <= 7 for p in pieces[bool(not text):])


def test_only_passages_without_an_answer_are_asked(spark, tmp_path):
    sentence = "Markets with bonds. "
    docs = spark.createDataFrame([(1, sentence * 1500), (2, "Prices from shops"), (3, None)], "fetch_id long, text string")
    pieces = cut_passages(docs)
    asked = []

    def ask(pending, keys):
        asked.append(sorted(map(tuple, pending.select(*keys).collect())))
        return standin_answers(pending, keys=keys)

    path = str(tmp_path / "answers")
    answered_passages(pieces.where("passage <> 2"), ask, path)
    triples = passage_triples(answered_passages(pieces, ask, path))
    assert asked == [[(1, 1), (1, 3), (2, 1), (3, 1)], [(1, 2)]]
    assert sorted(map(tuple, triples.collect())) == [(1, "Markets", "with", "bonds", 3, 1), (2, "Prices", "from", "shops", 1, 1)]


def test_short_articles_give_the_triples_of_their_whole_text(spark, sf):
    got = document_jobs.long_article_triples(spark, sf)
    corpus = document_jobs.corpus(spark, sf).where("length(text) <= 12000").select("fetch_id", "text").cache()
    whole = passage_triples(standin_answers(corpus.selectExpr("*", "1L as passage"), keys=["fetch_id", "passage"]))
    short = got.join(corpus.select("fetch_id"), "fetch_id", "left_semi")
    assert short.exceptAll(whole).isEmpty() and whole.exceptAll(short).isEmpty() and not whole.isEmpty()


def test_store_without_spark_marks_keeps_its_rows(spark, tmp_path):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    name = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    settings.set(name, "false")
    try:
        none = spark.createDataFrame([], "name string, loaded_at timestamp"), spark.createDataFrame([], f"{EDGES}, loaded_at timestamp")
        for triple in (("a", "r", "b"), ("c", "r", "d")):
            GraphStore(spark, str(tmp_path / "store")).initialize(*none).upsert(spark.createDataFrame([triple], EDGES))
    finally:
        settings.unset(name)
    assert GraphStore(spark, str(tmp_path / "store")).edges().count() == 2
