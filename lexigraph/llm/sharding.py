"""Deal documents into shards through a fixed number of virtual slots.

A document's slot follows from its id alone.  A small stored table says which shard
holds each slot; it has versions.  Rebalancing adds up the bytes of each slot and
writes a new version in which as few slots as needed have moved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.session import work_path

SLOTS = 4096
SHARDS = 24
#: Bytes that a document takes in a shard besides its text.
ROW_BYTES = 8


def slot_of(slots: int = SLOTS):
    """The slot column; rows without doc_id go by their text."""
    return F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(slots)).cast("int")


def rebalanced(shard_of: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """A slot-to-shard map with near equal sums of ``sizes``.

    Over and over, the fullest and the emptiest shard exchange the slot, or the two
    slots, that bring them closest together, until that helps no more."""
    shard_of = shard_of.copy()
    loads = np.bincount(shard_of, sizes, minlength=shards)
    while True:
        full, light = int(loads.argmax()), int(loads.argmin())
        gap = loads[full] - loads[light]
        give, take = np.flatnonzero(shard_of == full), np.append(np.flatnonzero(shard_of == light), -1)
        moved = sizes[give][:, None] - np.append(sizes[take[:-1]], 0)[None, :]
        off = np.where((moved > 0) & (moved < gap), np.abs(moved - gap / 2), np.inf)
        if not off.size or not np.isfinite(off.min()) or gap <= loads.mean() * 1e-4:
            return shard_of
        a, b = np.unravel_index(off.argmin(), off.shape)
        shard_of[give[a]] = light
        if take[b] >= 0:
            shard_of[take[b]] = full
        loads[full] -= moved[a, b]
        loads[light] += moved[a, b]


def write_map(spark: SparkSession, path: str, version: int, shard_of: np.ndarray) -> None:
    """Store one version of the map, a row for each slot."""
    rows = [(slot, int(shard)) for slot, shard in enumerate(shard_of)]
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> np.ndarray:
    rows = spark.read.parquet(f"{path}/version={version}").orderBy("virtual_slot").collect()
    return np.array([r.shard for r in rows], np.int64)


def shard_by_size(docs: DataFrame, map_path: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Place every document: ``doc_id, size, text_crc32, shard, slot, virtual_slot``.

    ``size`` is the UTF-8 length of the text plus ROW_BYTES; null texts count as
    empty.  ``slot`` is the document's place in its shard, from 0 without gaps, in an
    order that ids and texts decide.  Sizes of shards are near equal; one document
    is never cut.  Version 1 of the map at ``map_path`` deals slots in turn, version 2
    follows the bytes of this table.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), slot_of(slots).alias("virtual_slot"))
    write_map(spark, map_path, 1, np.arange(slots) % shards)
    sizes, counts = np.zeros(slots), np.zeros(slots, np.int64)
    for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        sizes[r.virtual_slot], counts[r.virtual_slot] = r.size, r.n
    write_map(spark, map_path, 2, rebalanced(read_map(spark, map_path, 1), sizes, shards))

    shard_of = read_map(spark, map_path, 2)
    order = np.argsort(shard_of, kind="stable")
    before = np.cumsum(counts[order]) - counts[order]
    first = before[np.searchsorted(shard_of[order], shard_of[order])]
    starts = [(int(slot), int(shard_of[slot]), int(at)) for slot, at in zip(order, before - first, strict=True)]
    placed = spark.createDataFrame(starts, "virtual_slot int, shard int, start long")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("within", within).join(F.broadcast(placed), "virtual_slot").select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot"), "virtual_slot")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of each document, of 24 shards of near equal bytes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return shard_by_size(docs, work_path(spark, "slot_map")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
