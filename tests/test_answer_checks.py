"""Mentions per month, summary coverage, model drift, opposite relations and
per-host median latency, on hand-built rows checked against values worked out by hand
or by a brute-force computation."""

from __future__ import annotations

import datetime

from lexigraph.operators import graph as G
from lexigraph.operators import triples as T
from lexigraph.operators.answers import current_answers
from lexigraph.sources.tables import SCHEMAS

UTC = datetime.timezone.utc


def _answers(spark, rows):
    full = [
        (aid, fid, "m", 0.8, datetime.datetime(*ts, tzinfo=UTC), text, None if text else "boom", "stop", 10)
        for aid, fid, ts, text in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["model_answers"])


# Made-up model answers for the test.
ANSWERS = [
    (1, 10, (2026, 1, 5), "Summary:\nThe Benchmark Rate moves bond yield.\n\nRelations:\n"
                          "1. (benchmark_rate)-[affects]->(bond_yield)\n2. (benchmark_rate)-[affects]->(bond_yield)"),
    (2, 11, (2026, 1, 31, 23, 59), "Summary:\nNothing named here.\n\nRelations:\n1. (benchmark_rate)-[sets]->(spread)"),
    (3, 12, (2026, 2, 1), "Summary:\nOnly a summary, no relation block."),
    (4, 13, (2026, 2, 2), None),
    (5, 10, (2025, 12, 1), "Summary:\nOlder answer.\n\nRelations:\n1. (old)-[affects]->(older)"),
]


def test_mentions_count_documents_per_entity_and_month(spark):
    cur = current_answers(_answers(spark, ANSWERS))
    got = {(r.id, r.month, r.documents) for r in T.entity_mentions_by_month(cur).collect()}
    jan = datetime.date(2026, 1, 1)
    assert got == {("benchmark_rate", jan, 2), ("bond_yield", jan, 1), ("spread", jan, 1)}


def test_summary_coverage_reads_underscores_as_spaces(spark):
    cur = current_answers(_answers(spark, ANSWERS))
    got = {r.fetch_id: (r.entities, r.covered, r.coverage) for r in T.summary_entity_coverage(cur).collect()}
    assert got[10] == (2, 2, 1.0)
    assert got[11] == (2, 0, 0.0)
    assert got[12] == (0, 0, None)
    assert 13 not in got


# Made-up answers from three models (one with no model name) about two pages.
REL = "Summary:\nS.\n\nRelations:\n"
DRIFT_ANSWERS = [
    # Page 20: model a is current; b's latest call failed, so its earlier
    # answer counts; c (no name) answered with no relation block.
    (1, 20, "a", (2026, 3, 3), REL + "1. (x)-[up]->(y)\n2. (x)-[up]->(y)\n3. (y)-[down]->(z)\n4. (p)-[up]->(q)"),
    (2, 20, "b", (2026, 3, 1), REL + "1. (x)-[up]->(y)\n2. (y)-[up]->(z)\n3. (p)-[up]->(q)"),
    (3, 20, "b", (2026, 3, 2), None),
    (4, 20, None, (2026, 2, 1), "Summary:\nNo relations."),
    (4, 20, None, (2026, 2, 1), "Summary:\nNo relations."),
    # Page 21: one model only, so no comparison; page 22: the current answer
    # has no edges.
    (5, 21, "a", (2026, 3, 1), REL + "1. (x)-[up]->(y)"),
    (6, 21, "a", (2026, 3, 2), REL + "1. (x)-[up]->(z)"),
    (7, 22, "b", (2026, 3, 2), "Summary:\nEmpty."),
    (8, 22, "a", (2026, 3, 1), REL + "1. (x)-[up]->(y)"),
]


def test_drift_counts_shared_distinct_edges_against_each_other_model(spark):
    full = [
        (aid, fid, model, 0.8, datetime.datetime(*ts, tzinfo=UTC), text, None if text else "boom", "stop", 10)
        for aid, fid, model, ts, text in DRIFT_ANSWERS
    ]
    answers = spark.createDataFrame(full, SCHEMAS["model_answers"])
    got = {
        (r.fetch_id, r.other_model): (r.answer_id, r.model, r.other_answer_id, r.edges, r.other_edges, r.shared,
                                      r.agreement)
        for r in T.answer_drift_by_model(answers).collect()
    }
    assert got == {
        (20, "b"): (1, "a", 2, 3, 3, 2, 2 / 3),
        (20, None): (1, "a", 4, 3, 0, 0, 0.0),
        (22, "a"): (7, "b", 8, 0, 1, 0, None),
    }


def test_conflicts_need_both_opposites_on_the_same_ordered_pair(spark):
    edges = spark.createDataFrame(
        [
            ("a", "increases", "b"),
            ("a", "reduces", "b"),
            ("b", "reduces", "a"),
            ("c", "increases", "c"),
            ("c", "reduces", "c"),
            ("d", "increases", "e"),
            ("d", "affects", "e"),
        ],
        "src string, relation string, dst string",
    )
    got = sorted(tuple(r) for r in G.relation_conflicts(edges).collect())
    assert got == [("a", "b", "increases", "reduces"), ("c", "c", "increases", "reduces")]


def test_host_median_is_the_lower_median_of_each_host(spark):
    import random
    import statistics

    from lexigraph.operators.crawl import fetch_health_by_host
    from lexigraph.sources.tables import SCHEMAS

    rng = random.Random(7)
    hosts = {"https://a.example/x": 7, "https://b.example/y": 8, "no-scheme-url": 3, "https://c.example/z": 1}
    rows, fid = [], 0
    when = datetime.datetime(2026, 1, 1, tzinfo=UTC)
    expected = {}
    for url, n in hosts.items():
        values = [rng.choice([5, 5, 9, 12, 40, 41, 300]) for _ in range(n)]
        for v in values:
            fid += 1
            rows.append((fid, url, when, 200, "text/html", v, "<p>x</p>", None))
        host = url.split("://")[1].split("/")[0] if "://" in url else None
        expected[host] = statistics.median_low(values)
    rows.append(rows[0])  # a stored copy of one fetch must not count twice
    pages = spark.createDataFrame(rows, SCHEMAS["fetched_pages"])
    got = {r.host: r.median_elapsed_ms for r in fetch_health_by_host(pages).collect()}
    assert got == expected


def test_document_sources_equal_the_parsed_corpus(spark, data_root):
    """Every usable routed line yields exactly one record, so the site and
    entity of each document are known without parsing its page."""
    import os

    from lexigraph.operators import extract as X
    from lexigraph.sources.tables import read_table

    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        manifest, pages = read_table(spark, base, "url_manifest"), read_table(spark, base, "fetched_pages")
        parsed = X.document_corpus(X.crawl_to_records(manifest, pages)).select("fetch_id", "source", "entity", "n_lines")
        direct = X.document_sources(X.record_keys(manifest, pages))
        assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, direct.collect()))
