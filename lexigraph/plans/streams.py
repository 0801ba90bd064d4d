"""Run the streaming jobs over a folder of stored tables until it is drained.

Each run gets new output and checkpoint folders under the session's
checkpoint root.  Pointing a stream at a folder that keeps receiving files,
with the same checkpoint, continues where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.session import work_path
from lexigraph.sinks.graph_store import GraphStore
from lexigraph.sources.tables import read_table, stream_table
from lexigraph.streaming import jobs as S


def stream_page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "stream_page_records")
    S.stream_page_records(stream_table(spark, base_dir, "fetched_pages"), f"{root}/out", f"{root}/checkpoint")
    return S.read_batches(spark, f"{root}/out/records", S.PAGE_RECORD_SCHEMA)


def stream_answer_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "stream_answer_triples")
    S.stream_answer_triples(stream_table(spark, base_dir, "model_answers"), f"{root}/out", f"{root}/checkpoint")
    return S.read_batches(spark, f"{root}/out/triples", S.TRIPLE_SCHEMA)


def stream_graph_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "stream_graph_upsert")
    relations = read_table(spark, base_dir, "kg_relations")
    store = GraphStore(spark, f"{root}/graph").initialize(read_table(spark, base_dir, "kg_entities"), relations)
    S.stream_graph_upsert(stream_table(spark, base_dir, "model_answers"), store, f"{root}/checkpoint")
    before = relations.select("src", "relation", "dst", F.lit(False).alias("is_new"))
    out = store.edges().join(before, ["src", "relation", "dst"], "left")
    return out.select("src", "relation", "dst", F.coalesce("is_new", F.lit(True)).alias("is_new"))


def stream_fetch_status_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "stream_fetch_status")
    agg = S.fetch_status_windows(stream_table(spark, base_dir, "fetched_pages"))
    S.stream_windowed(agg, f"{root}/out", f"{root}/checkpoint")
    return S.read_latest_batch(spark, f"{root}/out")


def stream_model_health_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "stream_model_health")
    agg = S.model_health_windows(stream_table(spark, base_dir, "model_answers"))
    S.stream_windowed(agg, f"{root}/out", f"{root}/checkpoint")
    return S.read_latest_batch(spark, f"{root}/out")
