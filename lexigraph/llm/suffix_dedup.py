"""Remove byte strings that an earlier document already has.

Strings are compared by hashes, in three rounds from few positions to many.  Round
one hashes half the length, at positions chosen by the text itself (the least hash
of each stretch), so that equal strings choose equal positions and none is missed.
A position whose hash no other document has drops out.  Round two hashes longer runs,
from one surviving position to the end of a later one; a run that an earlier
document has settles all strings inside it.  Round three hashes the full length at
every position near a surviving one that is not settled yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import hashing, repeats

STRING_BYTES = 50
#: Chosen positions that a long run spans.
RUN_STEPS = 4
#: Passes of the last round, which moves the most positions; each needs its share of disk.
LAST_PASSES = 2


def _sliding(values: np.ndarray, width: int, better) -> np.ndarray:
    """``better`` (minimum or maximum) over each ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = better(values[: len(values) - step], values[step:])
        done += step
    return values


def _owners(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _chosen(half: int, length: int):
    """Round one: hashes of ``half`` bytes at the least hash of each full-length string."""
    width = length - half + 1

    def runs(data, offsets, lists):
        none = np.zeros(0, np.int64)
        if len(data) < length:
            return none.astype(np.uint64), none.astype(np.uint32), none, none, none > 0
        at = np.arange(len(data) - half + 1)
        rank = hashing.span_hashes(hashing.BYTE_VALUES[data], at, at + half)
        order = (rank >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        least = _sliding(order, width, np.minimum)
        inside = np.zeros(len(least), bool)
        for a, z in zip(offsets[:-1], offsets[1:], strict=True):
            inside[a : max(a, z - length + 1)] = True
        least[~inside] = 0
        pad = np.zeros(width - 1, np.uint32)
        at = np.flatnonzero(_sliding(np.concatenate([pad, least, pad]), width, np.maximum) == order)
        owner = np.searchsorted(offsets, at, "right") - 1
        return rank[at], np.zeros(len(at), np.uint32), owner, at - offsets[owner], np.ones(len(at), bool)

    return runs


def _exact(data, starts, ends):
    values = hashing.BYTE_VALUES[data]
    check = (hashing.span_hashes(values, starts, ends, seed=1) >> np.uint64(32)).astype(np.uint32)
    return hashing.span_hashes(values, starts, ends), check


def _long_runs(live: pa.ListArray, offsets: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and end (in the chunk) of each run over RUN_STEPS live positions."""
    owner, pos = repeats.list_values(live)
    at = np.sort(offsets[owner] + pos)
    owner = np.searchsorted(offsets, at, "right") - 1
    first = hashing.windows(owner, RUN_STEPS + 1)
    return owner[first], at[first], at[first + RUN_STEPS] + half if len(first) else at[first]


def _joined(half: int, length: int):
    """Round two: runs from one live position to the end of a later one."""

    def runs(data, offsets, lists):
        owner, start, end = _long_runs(lists[0], offsets, half)
        full = end - start >= length
        owner, start, end = owner[full], start[full], end[full]
        return *_exact(data, start, end), owner, start - offsets[owner], np.ones(len(start), bool)

    return runs


def _settled_runs(live: pa.ListArray, settled: pa.ListArray, offsets: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the runs of round two that an earlier document has."""
    _, start, end = _long_runs(live, offsets, half)
    row, pos = repeats.list_values(settled)
    found = np.isin(start, offsets[row] + pos)
    return start[found], end[found]


def _marked(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def _strings(half: int, length: int, share: int):
    """Round three: full-length hashes of the positions that are not settled yet,
    of which each pass takes the hashes of one share."""

    def runs(data, offsets, lists):
        row, pos = repeats.list_values(lists[0])
        near = _marked(np.maximum(offsets[row] + pos - (length - half), offsets[row]), offsets[row] + pos + 1, len(data))
        start, end = _settled_runs(*lists, offsets, half)
        at = np.flatnonzero(near & ~_marked(start, end - length + 1, len(data)))
        owner = np.searchsorted(offsets, at, "right") - 1
        whole = at + length <= offsets[owner + 1]
        at, owner = at[whole], owner[whole]
        key, check = _exact(data, at, at + length)
        own = key % np.uint64(LAST_PASSES) == share
        key, check, at, owner = key[own], check[own], at[own], owner[own]
        return key, check, owner, at - offsets[owner], np.ones(len(at), bool)

    return runs


def _lists(parts: dict[str, DataFrame]) -> DataFrame:
    """One row for each document with a list column for each part."""
    union = None
    for name, part in parts.items():
        part = part.select("doc_id", F.lit(name).alias("part"), "positions")
        union = part if union is None else union.unionAll(part)
    return union.groupBy("doc_id").agg(*(F.flatten(F.collect_list(F.when(F.col("part") == name, F.col("positions")))).alias(name) for name in parts))


def remove_repeated_strings(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Each document without the bytes of strings that an earlier one has.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``; ``kept`` is binary,
    because a cut may fall inside a character.  A byte goes if a string of
    ``length`` bytes around it also starts in a document with a smaller doc_id;
    strings are judged on the input and never cross documents.  Null texts count
    as empty.  Shorter texts stay whole.  Of equal texts the one with the least
    doc_id stays.  A row without doc_id stays whole.  Other columns are ignored.
    """
    half = length // 2
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = texts.where("doc_id is not null")
    bits = repeats.bucket_bits(known)
    live = repeats.stored(repeats.repeats(known, _chosen(half, length), bits, later_only=False, exact=False), "live_positions")
    runs = repeats.stored(repeats.repeats(known.join(_lists({"live": live}), "doc_id"), _joined(half, length), bits, later_only=True, exact=True), "long_runs")
    rest = known.join(_lists({"live": live, "runs": runs}), "doc_id")
    passes = [repeats.stored(repeats.repeats(rest, _strings(half, length, k), bits, later_only=True, exact=True), "strings") for k in range(LAST_PASSES)]
    strings = reduce(DataFrame.unionAll, passes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, _, data, offsets in hashing.chunks(pa.nulls(len(batch), pa.int64()).fill_null(0), batch.column(1)):
                live_at, run_at, string_at = (c.slice(lo, hi - lo) for c in batch.columns[2:])
                start, end = _settled_runs(live_at, run_at, offsets, half)
                row, pos = repeats.list_values(string_at)
                at = offsets[row] + pos
                gone = _marked(np.concatenate([start, at]), np.concatenate([end, at + length]), len(data))
                count = np.concatenate([[0], np.cumsum(gone)])
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edge = offsets[:-1][offsets[:-1] < offsets[1:]]
                begins[edge] = gone[edge]
                spans = np.concatenate([[0], np.cumsum(begins)])
                kept = pa.Array.from_buffers(pa.binary(), hi - lo, [None, pa.py_buffer((offsets - count[offsets]).astype(np.int32)), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), *(pa.array(np.diff(x), pa.int64()) for x in (offsets, count[offsets], spans[offsets])), kept],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    marks = _lists({"live": live, "runs": runs, "strings": strings})
    return texts.join(marks, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def string_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes each document loses to earlier ones, and a digest of the rest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
