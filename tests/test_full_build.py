"""The whole build when many lines list the same page.

The pages and addresses are made up for these tests."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from lexigraph.functions.text import first_words, py_words
from lexigraph.plans.build import build_graph
from lexigraph.plans.topics import fit_topics
from lexigraph.sources.tables import SCHEMAS

AT = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
PAGE = "<title>{0}</title><div class='mw-parser-output'><p>{0} from Loans. Rates are Prices</p></div><article>{0} with Taxes</article>"


def test_a_page_that_many_lines_list_is_asked_about_once(spark, tmp_path):
    often, once = "https://site.test/wiki/Bonds", "https://site.test/wiki/Funds"
    listed = [(i, "wiki", often) for i in range(40)] + [(40, "investopedia", often), (41, "wiki", once)]
    pages = [(i, url, AT, 200, "text/html", 1, PAGE.format(url[-5:]), None) for i, url in enumerate([often, once])]
    tables = [
        spark.createDataFrame(rows, SCHEMAS[name])
        for name, rows in (("url_manifest", listed), ("fetched_pages", pages), ("kg_entities", [("Loans", AT)]), ("kg_relations", [("Bonds", "from", "Loans", AT)]))
    ]
    out = str(tmp_path / "build")
    edges = build_graph(*tables, out, topics=2)
    assert sorted(map(tuple, edges.collect())) == [
        ("Bonds", "from", "Loans", False), ("Bonds", "with", "Taxes", True), ("Funds", "from", "Loans", True), ("Rates", "are", "Prices", True)
    ]
    answers = spark.read.parquet(f"{out}/answers").select("fetch_id", "source")
    assert sorted(map(tuple, answers.collect())) == [(0, "investopedia"), (0, "wiki"), (1, "wiki")]
    assert sorted(r.line_no for r in spark.read.json(f"{out}/records").collect()) == list(range(42))
    # Topics count a statement once for each line.
    stated = spark.read.csv(f"{out}/topics/assignments", header=True).groupBy("relations").count()
    assert dict(map(tuple, stated.collect())) == {"Bonds from Loans": 40, "Rates are Prices": 41, "Bonds with Taxes": 1, "Funds from Loans": 1}


def test_first_words_are_those_of_the_whole_text(spark):
    texts = ["", " \n ", " a　b ", "a b c", "a b c ", "a  b\tc d", " a b c d e", "word" * 9_999 + " b c d"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for found in rows.select(first_words("text", 3).alias("first"), F.slice(py_words("text"), 1, 3).alias("expected")).collect():
        assert found.first == found.expected


def test_topics_of_counted_rows_are_those_of_repeated_rows(spark):
    texts = [(i, 1 + i * i % 7, f"word{i % 3} bond{i % 5} rate") for i in range(30)]
    counted = spark.createDataFrame(texts, "row int, n int, relations string")
    repeated = counted.select("row", F.explode(F.sequence(F.lit(1), "n")).alias("copy"), "relations")
    found, expected = fit_topics(counted, 3, ["row", "n"], copies="n"), fit_topics(repeated, 3, ["row", "copy"])

    def clusters(fit):
        return {(r.row, r.cluster_id) for r in fit["assigned"].collect()}

    def centroids(fit):
        return {(r.cluster_id, r.term): round(r.weight, 9) for r in fit["centroids"].collect()}

    assert clusters(found) == clusters(expected)
    assert centroids(found) == centroids(expected)
