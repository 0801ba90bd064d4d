"""Find runs of units (words or bytes) that occur in more than one document.

Positions are dealt out by the hash of the run that starts there.  They travel
as packed arrays, one row for each batch of documents and bucket of hashes, so
a position costs about ten bytes of shuffle.  Each batch first settles what it
can settle alone: of a run that many of its documents share it sends a single
entry.  A passage in a third of all documents therefore costs its bucket one
entry for each batch, not one for each document.  What a batch has settled goes
to a bucket that the batch's first document names, so that it spreads evenly.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import hashing
from lexigraph.session import checkpoint_root, work_path

#: Text whose positions one bucket should hold.
BUCKET_BYTES = 4 << 20
ENTRY_SCHEMA = "bucket int, entries binary, settled binary"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it again."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    release_shuffles(spark)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now.

    It does so once the JVM has collected their plans.  The second collection
    takes what the clean-up after the first one has let go.  A job of many steps
    then needs the disk of its largest step, not that of all of them."""
    collect = spark.sparkContext._jvm.System.gc
    collect()
    time.sleep(0.5)
    collect()


def bucket_bits(docs: DataFrame) -> int:
    """How many leading hash bits name a bucket, by the size of all texts."""
    checkpoint_root(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(24, max(1, math.ceil(math.log2(max(2 * least, size / BUCKET_BYTES)))))


def groups(key: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal (key, check) side by side, and each group's first place."""
    order = np.argsort(key, kind="stable")
    k, c = key[order], check[order]
    if np.any((k[1:] == k[:-1]) & (c[1:] != c[:-1])):
        order = np.lexsort((check, key))
        k, c = key[order], check[order]
    new = np.ones(len(k), bool)
    new[1:] = (k[1:] != k[:-1]) | (c[1:] != c[:-1])
    return order, np.flatnonzero(new)


def settle(key, check, doc, pos, indexed, shared, later_only: bool):
    """Which entries are repeats, and which entries still speak for their run.

    With ``later_only`` an entry is a repeat if a smaller document has the run.
    Otherwise every entry of a run in two documents is one, if any of them is
    indexed.  ``shared`` marks entries already known to stand in a run of two
    documents.  Returns the order, the repeats and the entries to pass on with
    their flags, all in that order.
    """
    order, first = groups(key, check)
    doc, indexed, shared = doc[order], indexed[order], shared[order]
    sizes = np.diff(np.append(first, len(key)))
    least = np.repeat(np.minimum.reduceat(doc, first), sizes)
    if later_only:
        repeat = doc > least
        return order, repeat & ~shared, ~repeat, indexed, shared
    several = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
    several = np.repeat(several | np.logical_or.reduceat(shared, first), sizes)
    any_indexed = np.repeat(np.logical_or.reduceat(indexed, first), sizes)
    speaks = ~several
    speaks[first] = True
    return order, several & any_indexed & ~shared, speaks, any_indexed, several & any_indexed


def pack(key, check, doc, pos, flags, width: int) -> bytes:
    head = np.array([len(key)], np.int64).tobytes()
    return head + hashing.planes(key, width) + hashing.planes(check) + hashing.planes(doc) + hashing.planes(pos * 4 + flags)


def unpack(blobs: list[bytes], width: int):
    parts = []
    for blob in blobs:
        n, at, columns = int(np.frombuffer(blob, np.int64, 1)[0]), 8, []
        for kind, keep in ((np.uint64, width), (np.uint32, 4), (np.int64, 8), (np.int64, 8)):
            columns.append(hashing.unplanes(blob[at : at + n * keep], kind, keep))
            at += n * keep
        parts.append(columns)
    key, check, doc, pos = (np.concatenate(x) for x in zip(*parts, strict=True))
    return key, check, doc, pos >> 2, pos & 3


def by_document(doc: np.ndarray, pos: np.ndarray) -> pa.RecordBatch:
    """One row for each document with the list of its positions."""
    order = np.argsort(doc, kind="stable")
    doc, pos = doc[order], pos[order]
    first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else np.zeros(0, np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(doc)), pa.int32()), pa.array(pos, pa.int32()))
    return pa.RecordBatch.from_arrays([pa.array(doc[first], pa.int64()), lists], ["doc_id", "positions"])


def repeats(docs: DataFrame, runs: Callable, bits: int, later_only: bool, exact: bool) -> DataFrame:
    """Positions of runs that several documents share: ``doc_id, positions``.

    ``docs`` has doc_id (never null), text (never null) and any list columns
    that ``runs`` needs.  ``runs(doc_ids, data, offsets, lists)`` gives
    for a chunk of documents the arrays key, check, document index, position
    and whether the entry is indexed.  ``exact`` compares 88 bits beyond
    the bucket; otherwise 40, enough to propose candidates.
    """
    width = 7 if exact else 5

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, ids, data, offsets in hashing.chunks(batch.column(0), batch.column(1)):
                lists = [c.slice(lo, hi - lo) for c in batch.columns[2:]]
                key, check, owner, pos, indexed = runs(data, offsets, lists)
                if not len(key):
                    continue
                doc = ids[owner]
                order, repeat, speaks, indexed, shared = settle(key, check, doc, pos, indexed, np.zeros(len(key), bool), later_only)
                done = np.sort(order[repeat])
                settled = hashing.planes(doc[done]) + hashing.planes(pos[done])
                key, check, doc, pos = key[order], check[order], doc[order], pos[order]
                bucket = (key >> np.uint64(64 - bits)).astype(np.int32)
                key = (key << np.uint64(bits)) >> np.uint64(64 - 8 * width)
                flags = indexed + 2 * shared
                edges = np.searchsorted(bucket, np.arange((1 << bits) + 1)) if bits < 12 else None
                present = np.unique(bucket) if edges is None else np.flatnonzero(np.diff(edges))
                rows = [[], [], []]
                if len(done):
                    spread = int(hashing.mix(ids[:1].astype(np.uint64))[0]) >> (64 - bits)
                    rows = [[(1 << bits) + spread], [None], [settled]]
                for b in present:
                    a, z = (np.searchsorted(bucket, b), np.searchsorted(bucket, b, "right")) if edges is None else edges[b : b + 2]
                    s = speaks[a:z]
                    rows[0].append(b)
                    rows[1].append(pack(key[a:z][s], check[a:z][s], doc[a:z][s], pos[a:z][s], flags[a:z][s], width))
                    rows[2].append(None)
                yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int32()), pa.array(rows[1], pa.binary()), pa.array(rows[2], pa.binary())], ["bucket", "entries", "settled"])

    def meet(table: pa.Table) -> pa.Table:
        docs_out, pos_out = [], []
        if entries := table.column("entries").drop_null().to_pylist():
            key, check, doc, pos, flags = unpack(entries, width)
            order, repeat, _, _, _ = settle(key, check, doc, pos, flags & 1 > 0, flags & 2 > 0, later_only)
            docs_out, pos_out = [doc[order][repeat]], [pos[order][repeat]]
        for blob in table.column("settled").drop_null().to_pylist():
            docs_out.append(hashing.unplanes(blob[: len(blob) // 2], np.int64))
            pos_out.append(hashing.unplanes(blob[len(blob) // 2 :], np.int64))
        return pa.Table.from_batches([by_document(np.concatenate(docs_out), np.concatenate(pos_out))])

    return docs.mapInArrow(deal, ENTRY_SCHEMA).groupBy("bucket").applyInArrow(meet, "doc_id long, positions array<int>")


def gathered(found: DataFrame) -> DataFrame:
    """All positions of a document in one list."""
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("positions")).alias("positions"))


def list_values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and the row that each belongs to."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in ``[start, start + length)`` of any start."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0
