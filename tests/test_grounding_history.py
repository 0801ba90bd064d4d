"""Mentions, grounding, entity merging, fact periods and export on rows made up for these tests."""

from __future__ import annotations

import datetime
import random
import re
from collections import Counter
from lexigraph.functions.spreading import spread
from lexigraph.operators import graph, grounding, history
from lexigraph.plans import documents as document_jobs
from lexigraph.plans import graph as graph_jobs
from lexigraph.sinks.graph_export import export_graph, read_exported_edges


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


NAMES = ["Benchmark_Rate", "benchmark rate", "rate", "rate rate", "", "-", "Über-Zins", "the", "a b c d e f g", "corporate"]


def test_mentions_match_plain_search(spark):
    draw = random.Random(2)
    pieces = ["benchmark", "Rate", "corporate", "über", "zins", "the", "a b c d e f g", "x", "_", "-", ".\n"]
    texts = [" ".join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(60)] + ["rate-Rate_rate", "", "the"]
    texts += ["the rate"] * 100
    found = Counter()
    for i, text in enumerate(texts):
        have = words(text)
        for name in {tuple(words(n)) for n in NAMES} - {()}:
            places = sum(tuple(have[at : at + len(name)]) == name for at in range(len(have)))
            if places:
                found[i, " ".join(name)] = places
    docs = spark.createDataFrame(list(enumerate(texts)), "fetch_id long, text string")
    vertices = spark.createDataFrame([(n,) for n in NAMES], "id string")
    got = {(r["fetch_id"], r["concept"]): r["mentions"] for r in grounding.concept_mentions(docs, vertices).collect()}
    assert got == found
    assert grounding.concept_mentions(docs, vertices.where("id = '-'")).isEmpty()
    triples = spark.createDataFrame([(100, "RATE", "x", "elsewhere")], "fetch_id long, src string, relation string, dst string")
    stated = [(r["fetch_id"], r["concept"]) for r in grounding.stated_mentions(docs, vertices, triples).where("stated").collect()]
    assert stated == [(100, "rate")]


def test_grounding_needs_whole_words(spark):
    docs = spark.createDataFrame([(1, "Corporate tax: the benchmark rate"), (2, "")], "fetch_id long, text string")
    rows = [(1, "Benchmark_Rate", "tax"), (1, "rate tax", "porate"), (1, "", "THE"), (2, "tax", "tax"), (3, "tax", "tax"), (1, "Benchmark_Rate", "tax")]
    triples = spark.createDataFrame([(f, n, s, "r", d) for n, (f, s, d) in enumerate(rows)], "fetch_id long, line_no int, src string, relation string, dst string")
    got = sorted(map(tuple, grounding.ground_triples(triples, docs).collect()), key=lambda r: r[1])
    assert [r[5:] for r in got] == [(True, True), (False, False), (False, True), (False, False), (None, None), (True, True)]
    assert [(r[0], r[2], r[4]) for r in got] == rows


def test_ungrounded_triples_have_their_own_table(spark, sf, tmp_path):
    checked = document_jobs.triple_grounding(spark, sf, str(tmp_path / "aside"))
    assert checked.columns == ["fetch_id", "line_no", "src", "relation", "dst", "subject_in_text", "object_in_text"]
    aside = spark.read.parquet(str(tmp_path / "aside"))
    expected = [r for r in checked.collect() if r["subject_in_text"] is False or r["object_in_text"] is False]
    assert sorted(map(tuple, aside.collect())) == sorted(map(tuple, expected))


def test_mentions_over_the_stored_pages(spark, sf):
    got = document_jobs.entity_mentions_in_text(spark, sf)
    assert got.columns == ["fetch_id", "concept", "mentions", "stated"]
    assert got.where("stated").count() > 0
    assert got.count() == got.select("fetch_id", "concept").distinct().count()


def test_spread_joins_give_the_rows_of_plain_joins_evenly(spark):
    many = spark.range(20000).selectExpr("if(id % 10 < 9, 'hot', cast(id as string)) as k", "id")
    one = spark.createDataFrame([("hot", 1), ("7", 2), ("9", 3), (None, 4)], "k string, v int")
    left, right = spread(many, one, ["k"], ["id"])
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected = many.join(one, "k", how)
        got = left.join(right, ["k", "salt"], how).select(expected.columns)
        assert got.exceptAll(expected).isEmpty()
        assert got.count() == expected.count()
    sizes = [r["count"] for r in left.groupBy("k", "salt").count().collect()]
    assert max(sizes) < 2 * 20000 / 8


def test_periods_of_facts(spark):
    day = lambda n: datetime.datetime(2026, 1, n)
    answer = lambda *triples: "Summary:\ntext\n\nRelations:\n" + "\n".join(f"({s})-[r]->({d})" for s, d in triples)
    fetches = [
        (1, "u", day(1)), (2, "u", day(5)), (3, "u", day(9)), (4, "u", day(12)),  # stated, dropped, returns, unanswered
        (5, "v", day(2)), (6, "v", day(5)), (6, "v", day(5)),  # overlaps with u, then ends
        (7, "w", day(20)), (8, "w", day(20)),  # replaced at once
        (9, "x", day(5)), (10, "x", day(7)),  # touches what u and v stated
    ]
    answers = {1: answer(("a", "b")), 2: answer(("c", "d")), 3: answer(("a", "b"), ("a", "b")), 5: answer(("a", "b")), 6: answer(("e", "f")), 7: answer(("g", "h")), 8: answer(("i", "j")), 9: answer(("a", "b")), 10: answer(("k", "l"))}
    pages = spark.createDataFrame([(*f, 200, None, 5, "<p>") for f in fetches], "fetch_id long, url string, fetched_at timestamp, status int, error string, elapsed_ms int, html string")
    stored = spark.createDataFrame([(f, f, "m", day(25), a) for f, a in answers.items()] + [(99, 4, "m", day(26), "no block")], "answer_id long, fetch_id long, model string, answered_at timestamp, answer string")
    got = {(r["src"], r["valid_from"]): (r["valid_to"], r["urls"]) for r in history.edge_history(pages, stored).collect()}
    assert got == {
        ("a", day(1)): (day(7), 3), ("a", day(9)): (None, 1), ("c", day(5)): (day(9), 1), ("e", day(5)): (None, 1),
        ("i", day(20)): (None, 1), ("k", day(7)): (None, 1),
    }


def test_merging_variants_twice_changes_nothing(spark, sf, tmp_path):
    merged = graph_jobs.merge_entity_variants(spark, sf, str(tmp_path / "names"))
    edges = merged.select(*graph.EDGE_KEY)
    assert merged.agg({"merged_edges": "sum"}).first()[0] == graph_jobs.merged_edges(spark, sf).count()
    again = graph.merge_variants(edges, graph.entity_names(graph.graph_vertices(None, edges), edges))
    assert again.where("merged_edges <> 1").isEmpty()
    assert again.select(*graph.EDGE_KEY).exceptAll(edges).isEmpty()
    names = spark.read.parquet(str(tmp_path / "names"))
    assert names.count() == graph_jobs.merged_graph(spark, sf)[0].count()


def test_export_returns_every_string(spark, tmp_path):
    names = ["", " ", "a", "A", "a ", '"', '""', 'say "no", twice', "back\\slash", '\\"', "line\nbreak", "cr\r\nlf", "\r", "é", "é", ",", "#", "null", "'", "\t"]
    edges = [(s, r, d) for s, r, d in zip(names, names[3:] + names[:3], names[1:] + names[:1], strict=True)]
    vertices = spark.createDataFrame([(n,) for n in [*names, "unlinked"]], "id string")
    export_graph(vertices, spark.createDataFrame(edges, "src string, relation string, dst string"), str(tmp_path / "out"))
    got = read_exported_edges(spark, str(tmp_path / "out")).collect()
    assert sorted((r["src"], r["relation"], r["dst"]) for r in got) == sorted(edges)
    ids = {(r["start_id"], r["src"]) for r in got} | {(r["end_id"], r["dst"]) for r in got}
    assert len(ids) == len(names) == len({i for i, _ in ids})
