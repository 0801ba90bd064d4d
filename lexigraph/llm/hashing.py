"""Numpy kernels over Arrow text columns: words, and hashes of runs of units.

All functions work on many documents at once.  ``data`` is the concatenated
UTF-8 of the documents, ``offsets`` their borders in it.  Both word rules used
here can be read off single bytes, because every byte of a non-ASCII character
is 128 or more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

#: Words of letters, digits and non-ASCII characters, after A-Z became a-z.
FOLDED = np.zeros(256, bool)
FOLDED[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Words between white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

MULTIPLIER = 0x9E3779B97F4A7C15


class Scratch(dict):
    """A cache that stays behind when a function that uses it is sent to other processes."""

    def __reduce__(self):
        return Scratch, ()


_POWERS = Scratch()


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse mod 2^64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", MULTIPLIER), ("down", pow(MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span; equal runs agree."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values + np.uint64(seed)) * up[:-1] if seed else values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + np.uint64(seed))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def chunks(ids: pa.Array, texts: pa.Array):
    """Cut a batch into ``(ids, data, offsets)`` of about CHUNK_BYTES each.

    A longer document is a chunk of its own: no text is ever cut."""
    if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type):
        kind = np.int64
    else:
        kind = np.int32
    _, borders, body = texts.buffers()
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(borders, kind)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    ids = ids.to_numpy(zero_copy_only=False)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + CHUNK_BYTES, "right")) - 1)
        yield lo, hi, ids[lo:hi], data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def word_spans(data: np.ndarray, offsets: np.ndarray, rule: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document index of every word; words end with their document."""
    inside = rule[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = inside[first]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def windows(owner: np.ndarray, length: int) -> np.ndarray:
    """Starts of all runs of ``length`` units that lie in one document."""
    if len(owner) < length:
        return np.zeros(0, np.int64)
    return np.flatnonzero(owner[length - 1 :] == owner[: len(owner) - length + 1])


def planes(values: np.ndarray, keep: int = 8) -> bytes:
    """Bytes of the values, all first bytes first, so that shuffle compression
    removes the high bytes of small numbers.  ``keep``: low bytes to keep."""
    return values.view(np.uint8).reshape(len(values), values.itemsize)[:, :keep].T.tobytes()


def unplanes(blob: bytes, kind, keep: int = 8) -> np.ndarray:
    size = np.dtype(kind).itemsize
    keep = min(keep, size)
    n = len(blob) // keep
    out = np.zeros((n, size), np.uint8)
    out[:, :keep] = np.frombuffer(blob, np.uint8).reshape(keep, n).T
    return out.reshape(-1).view(kind)
