"""Building from a url list with stand-ins for web and model, made up for these tests."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from lexigraph.operators.fetch import page_fetch
from lexigraph.plans.build import build_from_list
from lexigraph.sources.tables import read_table


def test_hosts_are_fetched_side_by_side_each_at_its_own_pace(spark):
    urls = [(h * 10 + i, f"https://host{h}.test/{i}") for h in range(20) for i in range(3)]
    seeds = spark.createDataFrame(urls, "line_no long, fetch_url string")
    start = time.monotonic()
    rows = page_fetch(seeds, lambda url, timeout: (200, "text/html", url, None), delay=0.5).collect()
    assert sorted(r["html"] for r in rows) == sorted(u for _, u in urls)
    times = {}
    for r in rows:
        times.setdefault(r["fetch_url"].split("/")[2], []).append(r["fetched_at"].timestamp())
    for asked in times.values():
        asked.sort()
        assert all(b - a >= 0.49 for a, b in zip(asked, asked[1:]))
    assert time.monotonic() - start < 20 * 3 * 0.5


def fetcher(url, timeout):
    return (503, None, None, "busy") if "bad" in url else (200, "text/html", '<div class="mw-parser-output"><p>Bond from Issuer</p></div>', None)


def ask(documents):
    answer = F.concat(F.lit("Summary:\n"), "text", F.lit("\n\nPairs:\n(bond)-[from]->(issuer)"))
    return documents.select("fetch_id", answer.alias("answer"))


def test_a_rerun_asks_only_for_what_is_missing(spark, sf, tmp_path):
    lines = ["source,url", "wiki,https://a.test/wiki/Bond", "wiki,https://a.test/wiki/Bond", "wiki,https://b.test/bad", "other,https://c.test/x", "wiki,  ", ""]
    (tmp_path / "list.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    stored = [read_table(spark, sf, name).limit(0) for name in ("fetched_pages", "model_answers", "kg_entities", "kg_relations")]

    def run():
        rows = build_from_list(str(tmp_path / "list.csv"), str(tmp_path / "out"), *stored, ask=ask, model="made up", fetcher=fetcher, delay=0.0).collect()
        edges = spark.read.parquet(str(tmp_path / "out" / "graph" / "edges")).drop("loaded_at").collect()
        return {r["fetch_url"]: tuple(r)[1:] for r in rows}, [tuple(e) for e in edges]

    good, bad = "https://a.test/wiki/Bond", "https://b.test/bad"
    assert run() == ({good: (True, True, True, 1), bad: (True, False, False, 0)}, [("bond", "from", "issuer")])
    assert run() == ({good: (False, True, False, 1), bad: (True, False, False, 0)}, [("bond", "from", "issuer")])
