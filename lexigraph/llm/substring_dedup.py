"""Remove passages that an earlier document already has, word for word.

Anchors are fixed blocks: every document is cut into non-overlapping blocks of
half the passage length, which are indexed by hash.  Each rolling window of
that many words probes the index.  A passage of full length holds at least one
whole block wherever it starts, so no passage is missed.  Around each hit the
windows of full length are compared by a 96-bit hash, which extends the hit to
the maximal repeat: neighbouring windows that match merge into one removed run.
Only the least document of a run keeps it, so no pairs are made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import hashing, repeats

PASSAGE_WORDS = 50


def _words(data, offsets):
    starts, ends, owner = hashing.word_spans(data, offsets, hashing.SPACED)
    return hashing.span_hashes(hashing.BYTE_VALUES[data], starts, ends), owner, np.searchsorted(owner, np.arange(len(offsets)))


def _probes(block: int):
    def runs(data, offsets, lists):
        words, owner, first = _words(data, offsets)
        at = hashing.windows(owner, block)
        pos = at - first[owner[at]]
        return hashing.span_hashes(words, at, at + block), np.zeros(len(at), np.uint32), owner[at], pos, pos % block == 0

    return runs


def _passages(block: int, length: int):
    def runs(data, offsets, lists):
        words, owner, first = _words(data, offsets)
        row, hit = repeats.list_values(lists[0])
        near = repeats.covered(np.maximum(first[row] + hit - (length - block), first[row]), length - block + 1, len(words))
        at = hashing.windows(owner, length)
        at = at[near[at]]
        check = (hashing.span_hashes(words, at, at + length, seed=1) >> np.uint64(32)).astype(np.uint32)
        return hashing.span_hashes(words, at, at + length), check, owner[at], at - first[owner[at]], np.ones(len(at), bool)

    return runs


def repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id, positions``: where a passage of ``length`` words starts that also
    starts in a document with a smaller doc_id.  Documents without one are absent."""
    block = (length + 1) // 2
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    bits = repeats.bucket_bits(docs)
    hits = repeats.stored(repeats.repeats(docs, _probes(block), bits, later_only=False, exact=False), "block_hits")
    near = docs.join(repeats.gathered(hits), "doc_id")
    return repeats.stored(repeats.repeats(near, _passages(block, length), bits, later_only=True, exact=True), "passages")


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Each document without the words of passages that an earlier one has.

    Returns ``doc_id, n_words, n_removed, kept``; ``kept`` are the words left,
    joined by one space.  Words stand between ASCII white space.  Null and empty
    texts have no words.  Texts under ``length`` words stay whole.  Of equal
    texts the one with the least doc_id stays.  Passages are judged on the
    input, not on what is left.  A row without doc_id keeps all its words.
    Other columns of ``docs`` are ignored.
    """
    found = repeats.gathered(repeated_passages(docs, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words_in, removed, kept = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2), strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                words_in.append(len(words))
                if starts.is_valid:
                    gone = repeats.covered(starts.values.to_numpy(), length, len(words))
                    words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                removed.append(words_in[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words_in, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return docs.select("doc_id", "text").join(found, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def passage_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of the rest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
