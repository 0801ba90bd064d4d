"""Structured Streaming versions of the crawl, answer and graph jobs.

Sources are streams of rows as they are stored (for instance a folder where
the crawler and the model client drop Parquet files).  Every job

* drops rows stored twice with ``dropDuplicates`` on the row id, whose state
  is kept in the checkpoint; no watermark is set, because rows arriving days
  late must still count;
* writes each micro-batch through ``foreachBatch`` into a folder named by the
  batch id, overwriting it, so a batch replayed after a failure replaces its
  own output and nothing is lost or repeated;
* records progress in ``checkpoint`` and resumes from it after a stop.

Windowed monitors keep one aggregate row per (hour, key) in state and write
the complete result table each batch; the latest batch folder is the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.text import url_host
from lexigraph.operators import answers as A
from lexigraph.operators import extract as X
from lexigraph.operators import triples as T
from lexigraph.operators.crawl import usable_expr
from lexigraph.sinks.graph_store import EDGE_KEY, GraphStore


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _run(stream: DataFrame, process, checkpoint: str, output_mode: str = "append", available_now: bool = True):
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batch outputs under ``root`` as one table (batch id dropped)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id long")
    return reader.parquet(root).drop("batch_id")


def read_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The complete result written by the latest batch under ``root``."""
    df = spark.read.parquet(root)
    latest = df.select(F.max("batch_id")).scalar()
    return df.filter(F.col("batch_id") == latest).drop("batch_id")


# ---------------------------------------------------------------- page records

PAGE_RECORD_SCHEMA = (
    "fetch_id bigint, url string, fetched_at timestamp, title string, content string, "
    "article string, extracted_from string"
)


def page_records_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records of usable fetches, fetches set aside) for one batch."""
    usable = batch.filter(F.coalesce(usable_expr(), F.lit(False)))
    feats = X.page_features(usable.select("fetch_id", "html"))
    choice = X.article_choice_expr()
    records = usable.select("fetch_id", "url", "fetched_at").join(feats, "fetch_id").select(
        "fetch_id",
        "url",
        "fetched_at",
        F.coalesce("title", F.lit("")).alias("title"),
        X.wiki_content_expr().alias("content"),
        choice["text"].alias("article"),
        choice["rule"].alias("extracted_from"),
    )
    set_aside = batch.filter(~F.coalesce(usable_expr(), F.lit(False))).select(
        "fetch_id", "url", "fetched_at", "status", "error"
    )
    return records, set_aside


def stream_page_records(fetches: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Extract title and text from each fetched page once, as rows arrive.

    Writes ``out_dir/records`` and ``out_dir/unusable`` (non-200 or empty
    fetches, with status and error).
    """
    deduped = fetches.dropDuplicates(["fetch_id"])

    def process(batch: DataFrame, batch_id: int):
        batch = batch.persist()
        records, set_aside = page_records_batch(batch)
        records.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/records", batch_id))
        set_aside.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/unusable", batch_id))
        batch.unpersist()

    return _run(deduped, process, checkpoint, available_now=available_now)


# ---------------------------------------------------------------- answer triples

TRIPLE_SCHEMA = "answer_id bigint, fetch_id bigint, line_no int, src string, relation string, dst string"


def answer_triples_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(triples, rejected lines) of every answer in one batch."""
    lines = A.explode_relation_lines(batch.filter(F.col("answer").isNotNull()), ["answer_id", "fetch_id"])
    parsed = T.parse_lines(lines)
    triples = parsed.filter(F.col("reason").isNull()).select(
        "answer_id", "fetch_id", "line_no", "src", "relation", "dst"
    )
    rejects = parsed.filter(F.col("reason").isNotNull() & (F.col("reason") != "empty")).select(
        "answer_id", "fetch_id", "line_no", "line", "reason"
    )
    return triples, rejects


def stream_answer_triples(answers: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Parse every stored answer into triples once, as answers arrive.

    Writes ``out_dir/triples`` and the quarantined ``out_dir/rejects``.
    """
    deduped = answers.dropDuplicates(["answer_id"])

    def process(batch: DataFrame, batch_id: int):
        batch = batch.persist()
        triples, rejects = answer_triples_batch(batch)
        triples.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/triples", batch_id))
        rejects.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/rejects", batch_id))
        batch.unpersist()

    return _run(deduped, process, checkpoint, available_now=available_now)


def stream_graph_upsert(answers: DataFrame, store: GraphStore, checkpoint: str, available_now: bool = True):
    """Merge the triples of arriving answers into the graph store.

    Each batch adds its missing vertices, then its missing edges; replaying
    a batch adds nothing, and batch boundaries do not change the final store.
    """
    deduped = answers.dropDuplicates(["answer_id"])

    def process(batch: DataFrame, batch_id: int):
        triples, _ = answer_triples_batch(batch)
        store.upsert(triples.select(*EDGE_KEY))

    return _run(deduped, process, checkpoint, available_now=available_now)


# ---------------------------------------------------------------- windowed monitors

def fetch_status_windows(fetches: DataFrame) -> DataFrame:
    """Hourly (UTC) crawl health per host, one row per window and host."""
    df = fetches.dropDuplicates(["fetch_id"]).select(
        F.window("fetched_at", "1 hour").start.alias("window_start"),
        url_host("url").alias("host"),
        F.coalesce(usable_expr(), F.lit(False)).cast("int").alias("u"),
        F.col("status").isNull().cast("int").alias("nr"),
        (F.coalesce(F.col("status"), F.lit(0)) == 429).cast("int").alias("th"),
    )
    return df.groupBy("window_start", "host").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("u").cast("bigint").alias("usable"),
        F.sum("nr").cast("bigint").alias("no_response"),
        F.sum("th").cast("bigint").alias("throttled"),
    )


def model_health_windows(answers: DataFrame) -> DataFrame:
    """Hourly (UTC) model call health per model."""
    df = A.with_blocks(answers.dropDuplicates(["answer_id"])).select(
        F.window("answered_at", "1 hour").start.alias("window_start"),
        "model",
        F.col("answer").isNull().cast("int").alias("f"),
        (~F.col("ok")).cast("int").alias("n"),
    )
    return df.groupBy("window_start", "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("f").cast("bigint").alias("failed"),
        F.sum("n").cast("bigint").alias("not_ok"),
    )


def stream_windowed(aggregated: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Write the complete windowed result after every batch; late rows update
    their own window."""

    def process(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    return _run(aggregated, process, checkpoint, output_mode="complete", available_now=available_now)
