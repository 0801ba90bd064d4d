"""Readers, writers, live-call operators and streams: round trips,
stand-in fetchers and backends, and stop-and-resume runs."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lexigraph.operators import fetch as FE
from lexigraph.operators import inference as I
from lexigraph.operators import triples as T
from lexigraph.operators.answers import answer_relation_lines
from lexigraph.sinks import files
from lexigraph.sinks.graph_store import GraphStore
from lexigraph.sources.manifest import read_manifest_csv
from lexigraph.sources.tables import SCHEMAS, read_table, stream_table
from lexigraph.streaming import jobs as S


def test_manifest_csv_with_and_without_bom_and_crlf(spark, tmp_path):
    body = ["source,URL", "wiki,https://x.test/wiki/A", "investopedia,https://y.test/terms/b.asp",
            ' wiki ,"https://x.test/wiki/C,D"', ",https://x.test/e", "wiki,"]
    plain = tmp_path / "plain.csv"
    plain.write_text("\n".join(body) + "\n", encoding="utf-8")
    bom = tmp_path / "bom.csv"
    bom.write_bytes(("﻿" + "\r\n".join(body) + "\r\n").encode("utf-8"))
    a = sorted(tuple(r) for r in read_manifest_csv(spark, str(plain)).collect())
    b = sorted(tuple(r) for r in read_manifest_csv(spark, str(bom)).collect())
    assert a == b
    assert a[0] == (2, "wiki", "https://x.test/wiki/A")
    assert a[2] == (4, " wiki ", "https://x.test/wiki/C,D")
    assert a[3] == (5, None, "https://x.test/e")
    assert a[4] == (6, "wiki", None)


def test_records_jsonl_round_trip(spark, tmp_path):
    records = spark.createDataFrame(
        [(1, "wiki", "Été", "u1", 10, None, "Prêt\n", ["abcde"], None),
         (2, "investopedia", "bond", "u2", 11, "Bonds & Co", "", None, "none"),
         (3, "wiki", "x", "u3", 12, None, "", [], None)],
        "line_no bigint, source string, entity string, url string, fetch_id bigint, title string, text string, "
        "related_entities array<string>, extracted_from string",
    )
    out = str(tmp_path / "records")
    files.write_records_jsonl(records, out)
    wiki_files = [f for f in os.listdir(os.path.join(out, "source=wiki")) if f.endswith(".json")]
    raw = "".join(open(os.path.join(out, "source=wiki", f), encoding="utf-8").read() for f in wiki_files)
    assert "Été" in raw and "\\u" not in raw and '"title"' not in raw
    back = sorted(tuple(r) for r in files.read_records_jsonl(spark, out).collect())
    assert back == [
        ("investopedia", 2, "bond", "Bonds & Co", "", None),
        ("wiki", 1, "Été", None, "Prêt\n", ["abcde"]),
        ("wiki", 3, "x", None, "", []),
    ]


def test_csv_values_survive_untrimmed(spark, tmp_path):
    rows = [(0, ' leading and trailing '), (0, 'quote " and, comma'), (1, "été"), (1, ""), (2, "cr\rinside")]
    df = spark.createDataFrame(rows, "cluster_id int, relations string")
    out = str(tmp_path / "a")
    files.write_csv(df.coalesce(1), out)
    back = files.read_csv_in_order(spark, out, "cluster_id int, relations string").orderBy("position").collect()
    assert [(r.cluster_id, r.relations) for r in back] == rows
    assert [r.position for r in back] == [1, 2, 3, 4, 5]


def test_page_fetch_with_a_stand_in_fetcher(spark):
    def fake_fetch(url, timeout):
        # Responses are made up for the test.
        if url.endswith("/ok"):
            return 200, "text/html", "<p>hi</p>", None
        if url.endswith("/missing"):
            return 404, "text/html", "nope", "HTTP Error 404"
        return None, None, None, "TimeoutError: timed out"

    seeds = spark.createDataFrame(
        [(1, "https://a.test/ok"), (2, "https://a.test/missing"), (3, "https://b.test/slow")], "line_no bigint, fetch_url string"
    )
    got = {r.line_no: r for r in FE.page_fetch(seeds, fetcher=fake_fetch, delay=0.0, host_slots=2).collect()}
    assert len(got) == 3
    assert got[1].status == 200 and got[1].error is None and got[1].html == "<p>hi</p>"
    assert got[2].status == 404 and got[2].error
    assert got[3].status is None and got[3].error.startswith("TimeoutError")


def test_model_calls_keep_failures_per_row(spark):
    def factory():
        def call(messages):
            # A made-up model for the test: fails on one document.
            text = messages[-1]["content"]
            if text.endswith("boom"):
                raise RuntimeError("rate limited")
            return "  Summary:\nok\n\nPairs:\n(a)-[r]->(b)  "

        return call

    corpus = spark.createDataFrame([(1, "bond text"), (2, "boom")], "fetch_id bigint, text string")
    prompts = I.prompt_messages(corpus)
    msgs = {r.fetch_id: r.messages for r in prompts.collect()}
    assert msgs[1][0].role == "system" and msgs[1][1].content.endswith("bond text")
    assert msgs[1][1].content[: -len("bond text")] == msgs[2][1].content[: -len("boom")]
    got = {r.fetch_id: (r.answer, r.error) for r in I.complete(prompts, factory).collect()}
    assert got[1] == ("Summary:\nok\n\nPairs:\n(a)-[r]->(b)", None)
    assert got[2][0] is None and "rate limited" in got[2][1]


def test_standin_answers(spark):
    corpus = spark.createDataFrame(
        [(1, "The bank rate is higher than money from deposit funds for example"), (2, "  "), (3, None),
         (4, " ".join(f"w{i}" for i in range(200)))],
        "fetch_id bigint, text string",
    )
    got = {r.fetch_id: (r.answer, r.n_pairs) for r in I.standin_answers(corpus).collect()}
    assert got[1] == (
        "Summary:\nThe bank rate is higher than money from deposit funds for example\n\nPairs:\n"
        "1. (rate)-[is]->(higher)\n2. (money)-[from]->(deposit)\n3. (funds)-[for]->(example)",
        3,
    )
    assert got[2] == ("Summary:\n", 0)
    assert got[3] == ("Summary:\n", 0)
    assert got[4][0] == "Summary:\n" + " ".join(f"w{i}" for i in range(128))


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _split_table(src, name, folder, parts):
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = folder / f"{name}-{i:04d}.parquet"
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def test_answer_stream_resumes_without_loss_or_repeats(spark, sf, tmp_path):
    landing = tmp_path / "landing"
    staged = _split_table(f"{sf}/model_answers.parquet", "model_answers", tmp_path / "staged", 3)
    landing.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for part in staged:
        os.rename(part, landing / part.name)
        stream = stream_table(spark, str(landing), "model_answers", max_files_per_trigger=1)
        S.stream_answer_triples(stream.select(*[c.split()[0] for c in SCHEMAS["model_answers"].split(", ")]), out, ck)
    got = S.read_batches(spark, f"{out}/triples", S.TRIPLE_SCHEMA)
    expected = T.triples_literal(T.relation_lines_clean(answer_relation_lines(read_table(spark, sf, "model_answers"))))
    assert _bag(got) == _bag(expected)
    assert len(S.read_batches(spark, f"{out}/triples").select("answer_id").distinct().collect()) > 0


def test_graph_stream_matches_batch_load(spark, sf, tmp_path):
    relations = read_table(spark, sf, "kg_relations")
    store = GraphStore(spark, str(tmp_path / "g")).initialize(read_table(spark, sf, "kg_entities"), relations)
    stream = stream_table(spark, sf, "model_answers")
    S.stream_graph_upsert(stream, store, str(tmp_path / "ck"))
    S.stream_graph_upsert(stream_table(spark, sf, "model_answers"), store, str(tmp_path / "ck"))
    triples = T.triples_literal(T.relation_lines_clean(answer_relation_lines(read_table(spark, sf, "model_answers"))))
    expected = relations.select("src", "relation", "dst").unionByName(triples.select("src", "relation", "dst")).distinct()
    edges = store.edges().select("src", "relation", "dst")
    assert _bag(edges) == _bag(expected)


def test_windowed_fetch_health_matches_batch(spark, sf, tmp_path):
    out, ck = str(tmp_path / "w"), str(tmp_path / "ck")
    S.stream_windowed(S.fetch_status_windows(stream_table(spark, sf, "fetched_pages")), out, ck)
    got = S.read_latest_batch(spark, out)
    batch = S.fetch_status_windows(read_table(spark, sf, "fetched_pages"))
    assert _bag(got) == _bag(batch)
    assert got.agg(F.sum("attempts")).first()[0] == read_table(spark, sf, "fetched_pages").select("fetch_id").distinct().count()
