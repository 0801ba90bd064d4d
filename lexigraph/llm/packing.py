"""Pack tokenised documents into training sequences by the sum-of-squares rule.

A document opens a new sequence only if it fits into no open one.  Among those it goes
where the squared counts of open sequences for each number of free places become
smallest.  This keeps a mix of gaps open, so that later
documents find a place that they fill.  Documents are dealt into groups of bounded
size that are packed side by side; a group leaves a few sequences unfilled.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import repeats

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces that one task packs.
GROUP_PIECES = 50_000
#: How the vocabulary's byte-level BPE cuts text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    bytes stand for themselves, the others for code points from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Encoder:
    """Token ids of a byte-level BPE given as a ``tokenizers`` JSON file.

    Ordinary text goes through tiktoken, which gives the same ids several times
    faster; text that spells a special token goes through tokenizers."""

    def __init__(self, definition: str):
        import tiktoken

        spec, letters = json.loads(definition), _byte_letters()
        self.definition, self.slow = definition, None
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> list[int]:
        if not any(s in text for s in self.special):
            return self.fast.encode_ordinary(text)
        if self.slow is None:
            from tokenizers import Tokenizer

            self.slow = Tokenizer.from_str(self.definition)
        return self.slow.encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise each document, end it with END_ID and cut it where it is too long.

    Returns ``doc_id, piece, start, length, ids_crc32``.  Pieces after the first
    are full; the first takes the rest.  Null and empty texts give one piece with
    END_ID alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            rows = [[], [], [], [], []]
            for k, text in enumerate(batch.column(1)):
                ids = np.array([*encoder(text.as_py() or ""), END_ID], "<u4")
                first = len(ids) % length or length
                for piece, end in enumerate(range(first, len(ids) + 1, length)):
                    start = max(0, end - length) if piece else 0
                    for column, value in zip(rows, (k, piece, start, end - start, zlib.crc32(ids[start:end])), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[0], pa.int64())), pa.array(rows[1], pa.int32()), *(pa.array(r, pa.int64()) for r in rows[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each item, longest items first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_with = np.zeros(capacity + 1, np.int64)  # sequences with so many free places
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        # Filling gap g takes one sequence from g and adds one to g - size.
        change = 2 * (open_with[: capacity - size + 1] - open_with[size:]) + 2
        change[0] -= 2 * open_with[0] + 1
        change[open_with[size:] == 0] = np.iinfo(np.int64).max
        gap = int(change.argmin()) + size
        if open_with[gap]:
            at = members[gap].pop()
            open_with[gap] -= 1
        else:
            at, gap = count, capacity
            count += 1
        sequence[item], offset[item] = at, capacity - gap
        if gap > size:
            open_with[gap - size] += 1
            members[gap - size].append(at)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Offsets of a sequence have no gaps.  Equal lengths are served in any order.
    An empty table gives an empty result.
    """
    pieces = repeats.stored(pieces, "pieces")
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))

    def fill(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sequence, offset = sum_of_squares(table.column("length").to_numpy(), capacity)
        sequence += key[0].as_py() << 32
        return table.drop_columns("pack_group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(fill, f"{columns}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
