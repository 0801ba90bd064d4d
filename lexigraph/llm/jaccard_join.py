"""Link documents whose sets of word n-grams are nearly equal.

Each set is ordered rarest n-gram first.  Two sets that are similar enough share
an n-gram among the first few of each (the prefix), so documents are joined on
prefix n-grams.  A pair goes on only if its lengths, the places of the shared
n-gram and a comparison of the rest of both sets still allow the similarity.
Each pair that is left is verified once on the whole sets.

Equal sets are one class with the least doc_id for all.  In a large group of near
copies not every pair is made: first each document meets the most typical one of
each n-gram's list; after that only documents that are not yet connected meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import hashing, repeats
from lexigraph.llm.components import components

SHINGLE_WORDS = 5
PERCENT = 80
#: Counters of n-gram frequency; n-grams that share one are as rare as their sum.
COUNTER_BITS = 22
COUNTER_PARTS = 64
#: How many tables of counts one task adds up.
FAN_IN = 64


def _sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Document index and hash of every distinct n-gram, in that order."""
    data = hashing.LOWER[data]
    starts, ends, owner = hashing.word_spans(data, offsets, hashing.SPACED)
    values = hashing.span_hashes(hashing.BYTE_VALUES[data], starts, ends)
    at = hashing.windows(owner, words)
    sizes = np.bincount(owner, minlength=len(offsets) - 1)
    first = np.cumsum(sizes) - sizes
    short = np.flatnonzero((sizes > 0) & (sizes < words))
    grams = np.concatenate([hashing.span_hashes(values, at, at + words), hashing.span_hashes(values, first[short], first[short] + sizes[short])])
    owner = np.concatenate([owner[at], short])
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], grams[new]


def _sketches(owner: np.ndarray, grams: np.ndarray, count: int) -> np.ndarray:
    """128 parities for each set: in how many of 128 parts it has an odd number of
    n-grams.  Two sets differ in at least as many n-grams as in parities."""
    odd = np.bincount(owner * 128 + (grams & np.uint64(127)).astype(np.int64), minlength=count * 128) & 1
    return np.packbits(odd.astype(np.uint8).reshape(count, 128), axis=1).view(np.int64)


def _digests(owner: np.ndarray, grams: np.ndarray, count: int) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(hashing.mix(grams + np.uint64(7)))]).astype(np.uint64)
    edges = np.searchsorted(owner, np.arange(count + 1))
    return (total[edges[1:]] - total[edges[:-1]]).view(np.int64)


def _described(docs: DataFrame, words: int) -> DataFrame:
    """A row for each document (doc_id, size, digest, sketch), and rows that hold a
    part of the n-gram counts of one task."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "size", "digest", "sketch", "part", "source", "counts"]
        counts = np.zeros(1 << COUNTER_BITS, np.int32)
        for batch in batches:
            for lo, hi, _, data, offsets in hashing.chunks(pa.array(np.arange(len(batch))), batch.column(1)):
                owner, grams = _sets(data, offsets, words)
                np.add.at(counts, (grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
                n = hi - lo
                columns = [np.bincount(owner, minlength=n), _digests(owner, grams, n), _sketches(owner, grams, n)[:, 0]]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, n), *map(pa.array, columns), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
        none = pa.nulls(1, pa.int64())
        source = pa.array([TaskContext.get().partitionId()], pa.int32())
        for part, held in enumerate(np.split(counts, COUNTER_PARTS)):
            yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array([part], pa.int32()), source, pa.array([held.tobytes()], pa.binary())], names)

    return docs.mapInArrow(describe, "doc_id long, size long, digest long, sketch long, part int, source int, counts binary")


def _frequencies(described: DataFrame) -> np.ndarray:
    """How frequent the n-grams of each counter are, in steps of an eighth of a power of
    two: one byte for each.  Counts of all tasks are added up FAN_IN at a time."""

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << COUNTER_BITS) // COUNTER_PARTS, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.int32)
        total = np.minimum(total, np.iinfo(np.int32).max).astype(np.int32)
        return table.slice(0, 1).set_column(2, "counts", pa.array([total.tobytes()], pa.binary()))

    def add_all(table: pa.Table) -> pa.Table:
        # Here and not in a step of its own, which would need a second Python process for each task.
        total = add(table)
        steps = np.round(8 * np.log2(np.frombuffer(total["counts"][0].as_buffer(), np.int32) + 1.0)).astype(np.uint8)
        return total.set_column(2, "counts", pa.array([steps.tobytes()], pa.binary()))

    parts = described.where("part is not null").select("part", "source", "counts")
    sources = (parts.agg(F.max("source")).first()[0] or 0) + 1
    while True:
        sources = -(-sources // FAN_IN)
        parts = parts.withColumn("source", F.floor(F.col("source") / FAN_IN).cast("int"))
        parts = parts.groupBy("part", "source").applyInArrow(add_all if sources == 1 else add, "part int, source int, counts binary")
        if sources == 1:
            break
    found = dict(parts.select("part", "counts").collect())
    empty = bytes((1 << COUNTER_BITS) // COUNTER_PARTS)
    return np.frombuffer(b"".join(found.get(p, empty) for p in range(COUNTER_PARTS)), np.uint8)


_POSTING = [("gram", np.uint64), ("digest", np.int64), ("doc", np.int64), ("size", np.int32), ("place", np.int32), ("left", np.int64), ("right", np.int64)]


def _distinct_lists(columns: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Postings by n-gram with one document (the least) for each equal set, and
    which of them share their n-gram with another."""
    order = np.lexsort((columns["doc"], columns["size"], columns["digest"], columns["gram"]))
    columns = {k: v[order] for k, v in columns.items()}
    gram, digest, size = columns["gram"], columns["digest"], columns["size"]
    keep = np.ones(len(gram), bool)
    keep[1:] = (gram[1:] != gram[:-1]) | (digest[1:] != digest[:-1]) | (size[1:] != size[:-1])
    columns = {k: v[keep] for k, v in columns.items()}
    same = columns["gram"][1:] == columns["gram"][:-1]
    return columns, np.append(same, False) | np.append(False, same)


def _postings(docs: DataFrame, counts: Broadcast, words: int, percent: int) -> DataFrame:
    """Prefix n-grams that several different sets have: n-gram, document, size of its
    set, place of the n-gram in it, and its sketch."""
    bits = repeats.bucket_bits(docs)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = counts.value
        for batch in batches:
            for _, _, ids, data, offsets in hashing.chunks(batch.column(0), batch.column(1)):
                owner, grams = _sets(data, offsets, words)
                n = len(ids)
                size, sketch, digest = np.bincount(owner, minlength=n), _sketches(owner, grams, n), _digests(owner, grams, n)
                order = np.lexsort((grams, rare[(grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)], owner))
                grams, place = grams[order], np.arange(len(grams)) - (np.cumsum(size) - size)[owner]
                prefix = place <= size[owner] - -(-percent * size[owner] // 100)
                owner = owner[prefix]
                columns = [grams[prefix], digest[owner], ids[owner], size[owner], place[prefix], sketch[owner, 0], sketch[owner, 1]]
                columns, _ = _distinct_lists({k: v.astype(t) for (k, t), v in zip(_POSTING, columns, strict=True)})
                bucket = (columns["gram"] >> np.uint64(64 - bits)).astype(np.int64)
                present = np.unique(bucket)
                lo, hi = np.searchsorted(bucket, present), np.searchsorted(bucket, present, "right")
                blobs = [b"".join(hashing.planes(v[a:z]) for v in columns.values()) for a, z in zip(lo, hi, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), pa.array(hi - lo, pa.int64()), pa.array(blobs, pa.binary())], ["bucket", "entries", "blob"])

    def meet(table: pa.Table) -> pa.Table:
        parts = {name: [] for name, _ in _POSTING}
        for n, blob in zip(table.column("entries").to_pylist(), table.column("blob").to_pylist(), strict=True):
            at = 0
            for name, kind in _POSTING:
                size = n * np.dtype(kind).itemsize
                parts[name].append(hashing.unplanes(blob[at : at + size], kind))
                at += size
        columns, shared = _distinct_lists({k: np.concatenate(v) for k, v in parts.items()})
        columns["gram"] = columns["gram"].view(np.int64)
        return pa.table({k: v[shared] for k, v in columns.items() if k != "digest"})

    return docs.mapInArrow(deal, "bucket int, entries long, blob binary").groupBy("bucket").applyInArrow(
        meet, "gram long, doc long, size int, place int, left long, right long"
    )


def _possible(percent: int):
    """Whether two postings x and y of one n-gram still allow the similarity."""
    both = F.col("x.size") + F.col("y.size")
    least = F.ceil(both * percent / (100 + percent) - 1e-9)
    differing = F.bit_count(F.col("x.left").bitwiseXOR(F.col("y.left"))) + F.bit_count(F.col("x.right").bitwiseXOR(F.col("y.right")))
    return (
        (F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent)
        & (F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) >= least)
        & (differing <= both - 2 * least)
    )


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, _, data, offsets in hashing.chunks(pa.array(np.arange(len(batch))), batch.column(1)):
                owner, grams = _sets(data, offsets, words)
                edges = np.searchsorted(owner, np.arange(hi - lo + 1))
                blobs = [grams[a:z].tobytes() for a, z in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(blobs, pa.binary())], ["doc_id", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    grams = repeats.stored(docs.join(named, "doc_id").mapInArrow(sets, "doc_id long, grams binary"), "gram_sets")
    x, y = (grams.select(F.col("doc_id").alias(c), F.col("grams").alias(f"of_{c}")) for c in "ab")
    return repeats.stored(pairs.join(x, "a").join(y, "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long"), "links")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The size of each document's n-gram set and its group: ``doc_id, n_shingles,
    component_id``, the least doc_id that links reach.

    Two documents link if ``100 * |intersection| >= percent * |union|`` of their sets
    of ``words``-word n-grams.  Words stand between ASCII white space, with A-Z
    lowered.  A text of fewer words has their whole sequence as its only n-gram.
    Null, empty and blank texts have no n-gram and link with nothing.  A row
    without doc_id gets no component.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    known = docs.where("doc_id is not null")
    described = repeats.stored(_described(docs, words), "described_sets")
    counts = docs.sparkSession.sparkContext.broadcast(_frequencies(described))
    postings = repeats.stored(_postings(known, counts, words, percent), "postings")
    counts.destroy()

    members = ("place", "doc", "size", "left", "right")
    typical = postings.groupBy("gram").agg(F.min(F.struct(*members)).alias("m")).select("gram", "m.*")
    typical = repeats.stored(typical, "typical_sets")
    met = postings.alias("x").join(typical.alias("y"), F.expr("x.gram = y.gram and x.doc <> y.doc") & _possible(percent))
    met = repeats.stored(_distinct_pairs(met), "typical_pairs")
    links = _verified(met, known, words, percent)

    groups = components(links)
    listed = postings.join(groups, postings.doc == groups.node, "left").withColumn("component", F.coalesce("component", "doc")).drop("node")
    listed = repeats.stored(listed, "grouped_postings")
    # Where an n-gram's list spans groups, all outside its largest group meet the whole list.
    largest = listed.groupBy("gram", "component").count().groupBy("gram").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
    largest = repeats.stored(largest.where("groups > 1").drop("groups"), "largest_groups")
    split = repeats.stored(listed.join(largest, "gram"), "split_lists")
    others = split.where("component <> largest").alias("x")
    apart = F.expr("x.gram = y.gram and x.component <> y.component and (y.component = y.largest or x.doc < y.doc)")
    rest = _distinct_pairs(others.join(split.alias("y"), apart & _possible(percent))).join(met, ["a", "b"], "left_anti")
    links = links.unionAll(_verified(repeats.stored(rest, "other_pairs"), known, words, percent))

    groups = components(links)
    sets = described.where("part is null")
    equal = sets.where("size > 0").groupBy("size", "digest", "sketch").agg(F.min("doc_id").alias("first"))
    return (
        sets.join(equal, ["size", "digest", "sketch"], "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id")).alias("component_id"))
    )


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word n-grams."""
    return near_copies(spark.read.parquet(f"{base_dir}/documents.parquet"), words=3, percent=90)
