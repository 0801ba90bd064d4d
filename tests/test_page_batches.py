"""Long texts must not pile up in a task, nor names in large tables.

The pages are made up for these tests."""

from __future__ import annotations

import os

import pyarrow as pa

from lexigraph.functions import html as H
from lexigraph.operators import extract as X
from lexigraph.sinks.files import write_table
from lexigraph.sources.tables import read_table


def test_features_leave_before_a_whole_batch_is_read():
    page = "<title>T</title><article>" + "word " * 100_000 + "</article>"
    batch = pa.RecordBatch.from_pydict({"fetch_id": list(range(40)), "html": [page] * 40})
    found = list(H.feature_batches(["title", "article"])([batch]))
    assert max(b.nbytes for b in found) < 3 * H.HELD_CHARS
    assert pa.Table.from_batches(found).column("fetch_id").to_pylist() == list(range(40))


def test_copied_and_unnamed_fetches_are_read_once(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, None), (4, "d"), (None, "e"), (None, "e")]
    pages = spark.createDataFrame(rows, "fetch_id long, html string")
    found = X.distinct_bodies(pages).collect()
    assert sorted(tuple(r) for r in found if r[0]) == [(1, "a"), (2, "b"), (4, "d")]
    assert len(found) == 4


def test_documents_are_chosen_without_aggregating_texts(spark, data_root):
    tables = [read_table(spark, os.path.join(data_root, "sf0.001"), t) for t in ("url_manifest", "fetched_pages")]
    documents = X.crawled_documents(*tables)
    plan = documents._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "text" in line]
    expected = X.document_corpus(X.crawl_to_records(*tables))
    assert sorted(map(repr, documents.collect())) == sorted(map(repr, expected.select(*documents.columns).collect()))
