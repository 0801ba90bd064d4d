"""Turn stored documents into packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the stored tables, and returns a table.  Stages are joined by written
tables, so that a lost executor costs at most one stage.  All but the last return
the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import decontamination, jaccard_join, line_dedup, packing, toxicity
from lexigraph.llm.repeats import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that the toxicity tagger rejects."""
    scored = toxicity.score(docs, toxicity.learned(spark, base_dir))
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut runs of lines that stand earlier; a document with nothing left goes."""
    cut = line_dedup.remove_repeated_lines(docs)
    changed = F.col("n_removed") > 0
    left = cut.where(~changed | (F.col("n_removed") < F.col("n_lines")))
    size = F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", size).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    copies = jaccard_join.near_copies(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents in which a passage of a benchmark item occurs."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return decontamination.without_items(docs, items).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
