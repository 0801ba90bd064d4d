"""Nested page markup, streams over tables stored as folders, long chains of links."""

from __future__ import annotations

from lexigraph.functions import html
from lexigraph.operators import graph
from lexigraph.sinks.graph_store import GraphStore
from lexigraph.sources.tables import SCHEMAS, stream_table


def texts(element) -> str:
    return element if isinstance(element, str) else "".join(map(texts, element.children))


def tree(markup: str):
    parsers = [c for c in vars(html).values() if isinstance(c, type) and hasattr(c, "_close_paragraph")]
    parser = parsers[0]()
    parser.feed(markup)
    return parser.root.children


def test_a_block_goes_on_after_a_nested_paragraph():
    (outer,) = tree("<div><p>One<div><p>Two</p></div><p>Three</p></div>")
    assert [texts(c) for c in outer.children] == ["One", "Two", "Three"]
    (items,) = tree("<ul><li><p>Debt<ul><li><p>Loans</p></li></ul></li></ul>")
    assert texts(items) == "DebtLoans"


def test_a_table_folder_is_streamed(spark, tmp_path):
    rows = [("a", None), ("b", None), ("c", None)]
    spark.createDataFrame(rows, SCHEMAS["kg_entities"]).repartition(3).write.parquet(str(tmp_path / "kg_entities.parquet"))
    query = stream_table(spark, str(tmp_path), "kg_entities").writeStream.format("memory").queryName("streamed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r.name for r in spark.table("streamed").collect()) == ["a", "b", "c"]


def test_a_chain_is_one_component(spark):
    vertices = spark.createDataFrame([(f"{i:03}",) for i in range(150)], "id string")
    edges = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(149)], "src string, dst string")
    assert {(r.component, r["size"]) for r in graph.connected_components(vertices, edges).collect()} == {("000", 150)}


def test_an_unfinished_store_is_completed(spark, tmp_path):
    entities = spark.createDataFrame([("a", None)], SCHEMAS["kg_entities"])
    relations = spark.createDataFrame([("a", "is_a", "a", None)], SCHEMAS["kg_relations"])
    store = GraphStore(spark, str(tmp_path / "store"))
    entities.write.parquet(store.vertices_path)
    store.initialize(entities.limit(0), relations)
    assert store.vertices().count() == 1 and store.edges().count() == 1
