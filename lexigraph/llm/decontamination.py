"""Find benchmark items in documents by Wu-Manber multi-pattern search.

The alphabet is words, each as a 64-bit hash.  A pattern is a window of an
item's words.  A shift table over word pairs says how far a cursor may jump
without missing a pattern; where it may not jump, the pair and the pattern's
hash select the test strings of one bucket, and comparing word by word confirms
an occurrence.  Each document is cut into stretches whose cursors step together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import hashing

WINDOW_WORDS = 10
#: Item text that one pass over the documents searches for.
BLOCK_BYTES = 8 << 20
STRETCH_WORDS = 512


def _folded_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = hashing.LOWER[data]
    starts, ends, owner = hashing.word_spans(data, offsets, hashing.FOLDED)
    return hashing.span_hashes(hashing.BYTE_VALUES[data], starts, ends), owner


class PatternSet:
    """Search tables for all patterns of one length."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int):
        self.length, self.pair = length, min(2, length)
        self.bits = max(12, math.ceil(math.log2(4 * length * len(starts))))
        patterns = words[starts[:, None] + np.arange(length)]
        self.shift = np.full(1 << self.bits, length - self.pair + 1, np.int64)
        for end in range(self.pair - 1, length):
            slot = self.slots(patterns[:, end - self.pair + 1], patterns[:, end])
            np.minimum.at(self.shift, slot, length - 1 - end)
        bucket = self.buckets(patterns)
        order = np.argsort(bucket, kind="stable")
        self.bucket, self.patterns, self.items = bucket[order], patterns[order], items[order]

    @classmethod
    def of(cls, tables: dict) -> PatternSet:
        """A set from the ``vars`` of another, which any Python process can read."""
        made = cls.__new__(cls)
        vars(made).update(tables)
        return made

    def slots(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        both = last if self.pair == 1 else before * np.uint64(3) + last
        return (hashing.mix(both) >> np.uint64(64 - self.bits)).astype(np.int64)

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        whole = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            whole = hashing.mix(whole * np.uint64(hashing.MULTIPLIER) + column)
        slot = self.slots(rows[:, -self.pair], rows[:, -1]).astype(np.uint64)
        return (slot << np.uint64(64 - self.bits)) | (whole >> np.uint64(self.bits))

    def search(self, words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences, and the item of each."""
        length = self.length
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.zeros(0, np.int64)
        last = np.append(first[1:], len(owner))
        counts = np.maximum(0, -(-(last - first - length + 1) // STRETCH_WORDS))
        document = np.repeat(np.arange(len(first)), counts)
        step = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = first[document] + length - 1 + step * STRETCH_WORDS
        end = np.minimum(at + STRETCH_WORDS, last[document])
        stops = []
        while len(at):
            shift = self.shift[self.slots(words[at - self.pair + 1], words[at])]
            stops.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            more = at < end
            at, end = at[more], end[more]
        at = np.concatenate([*stops, np.zeros(0, np.int64)]) - length + 1
        rows = words[at[:, None] + np.arange(length)]
        wanted = self.buckets(rows)
        lo, hi = np.searchsorted(self.bucket, wanted, "left"), np.searchsorted(self.bucket, wanted, "right")
        candidate = np.repeat(np.arange(len(at)), hi - lo)
        test = np.arange(len(candidate)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + lo[candidate]
        same = (rows[candidate] == self.patterns[test]).all(axis=1)
        return at[candidate[same]], self.items[test[same]]


def pattern_sets(texts: pa.Array, length: int) -> list[PatternSet]:
    """Windows of ``length`` words of each text; a shorter text is one window."""
    words, owners, shift = [], [], 0
    for lo, _, _, data, offsets in hashing.chunks(pa.array(np.arange(len(texts))), texts):
        w, o = _folded_words(data, offsets)
        words.append(w)
        owners.append(o + lo)
    if not sum(map(len, words)):
        return []
    words, owner = np.concatenate(words), np.concatenate(owners)
    sizes = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(sizes) - sizes
    sets = []
    for size in range(1, length + 1):
        if size == length:
            starts = hashing.windows(owner, length)
        else:
            starts = first[sizes == size]
        if len(starts):
            sets.append(PatternSet(words, starts, owner[starts], size))
    return sets


def find_items(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Which words of each document stand in an occurrence of an item's window.

    Returns ``doc_id, n_words, hit_words, item_ids``: the hit words' positions
    and the distinct items found.  ``items`` has item_id and text.  Words are
    runs of letters, digits and non-ASCII characters, with A-Z lowered.  An item
    of fewer words than ``length`` is one window; an item without words, or a null
    text, is never found and has no hits.  An item without an id marks words but
    is not listed.  Rows equal in doc_id and text give one row.  Items are searched
    for in blocks of bounded size, one pass over the documents for each.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    items = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    passes = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        texts = own.column("text").combine_chunks() if len(own) else pa.array([], pa.string())
        names = np.array(own.column("item_id").to_pylist(), object)
        tables = spark.sparkContext.broadcast(([vars(p) for p in pattern_sets(texts, length)], names))

        def search(batches: Iterator[pa.RecordBatch], tables=tables) -> Iterator[pa.RecordBatch]:
            sets, names = [PatternSet.of(t) for t in tables.value[0]], tables.value[1]
            for batch in batches:
                for lo, hi, _, data, offsets in hashing.chunks(pa.array(np.arange(len(batch))), batch.column(1)):
                    words, owner = _folded_words(data, offsets)
                    sizes = np.bincount(owner, minlength=hi - lo)
                    first = np.cumsum(sizes) - sizes
                    change, pairs = np.zeros(len(words) + 1, np.int64), [np.zeros((0, 2), np.int64)]
                    for patterns in sets:
                        at, item = patterns.search(words, owner)
                        np.add.at(change, at, 1)
                        np.add.at(change, at + patterns.length, -1)
                        pairs.append(np.stack([owner[at], item], axis=1))
                    hit = np.flatnonzero(np.cumsum(change[:-1]))
                    edges = np.searchsorted(hit, np.append(first, len(words)))
                    found = [[] for _ in range(hi - lo)]
                    for document, item in np.unique(np.concatenate(pairs), axis=0).tolist():
                        if names[item] is not None:
                            found[document].append(names[item])
                    hits = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(hit - first[owner[hit]], pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo), pa.array(sizes, pa.int64()), hits, pa.array(found, pa.list_(pa.string()))],
                        ["doc_id", "digest", "n_words", "hit_words", "item_ids"],
                    )

        schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest long, n_words long, hit_words array<int>, item_ids array<string>"
        passes.append(docs.withColumn("digest", F.xxhash64("text")).mapInArrow(search, schema))
    return (
        reduce(DataFrame.unionAll, passes)
        .groupBy("doc_id", "digest", "n_words")
        .agg(*(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hit_words", "item_ids")))
        .drop("digest")
    )


def without_items(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """The documents in which no item window occurs, with all their columns.
    Rows without doc_id are judged by their text like all others."""
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    keyed = docs.select(text_key.alias("doc_id"), "text")
    leaked = find_items(keyed, items, length).where(F.size("hit_words") > 0).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, text_key == F.col("_leaked"), "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs, items = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_items(docs, items).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
