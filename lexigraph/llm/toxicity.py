"""Tag toxic spans with a linear-chain conditional random field and score documents.

Only whole documents are labelled, so word labels are derived first: a feature (a
word or its beginning) marks toxicity if its documents are labelled toxic more
often than chance allows over all features tried.  In a toxic document the words
with a marker are toxic; in other documents none is.  The field is trained on these
labels.  Forward-backward marginals then give each word's probability of
being toxic, and a logistic curve turns a document's marginals into its score.

The field is fitted on a bounded sample of labelled documents (SAMPLE_DOCUMENTS of
each label, of at most SAMPLE_CHARACTERS each).  Scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import hashing

SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARACTERS = 20_000
THRESHOLD = 0.3
#: Words of one chain; a longer document is several chains.
CHAIN_WORDS = 64
#: Beginnings of a word that are features besides the word itself, in bytes.
BEGINNINGS = (4, 5, 6, 7)
TABLE_BITS = 22
TRAINING_STEPS = 80


def _features(data: np.ndarray, offsets: np.ndarray):
    """Spans and document index of all words, and a row of feature hashes for each kind."""
    folded = hashing.LOWER[data]
    starts, ends, owner = hashing.word_spans(folded, offsets, hashing.FOLDED)
    values = hashing.BYTE_VALUES[folded]
    kinds = [hashing.span_hashes(values, starts, ends)]
    kinds += [hashing.span_hashes(values, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in BEGINNINGS]
    return starts, ends, owner, np.stack(kinds)


def _chains(owner: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each chain."""
    sizes = np.bincount(owner, minlength=documents)
    pieces = -(-sizes // CHAIN_WORDS)
    document = np.repeat(np.arange(documents), pieces)
    step = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * CHAIN_WORDS
    return (np.cumsum(sizes) - sizes)[document] + step, np.minimum(CHAIN_WORDS, sizes[document] - step)


def marginals(emission: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and the expected number of each move.

    ``emission`` (chains x words) is the score of the toxic label against the clean
    one, ``moves`` the 2 x 2 scores from one word's label to the next.
    """
    chains, width = emission.shape
    weight, move = np.exp(np.clip(emission, -30, 30)), np.exp(moves)
    live = np.arange(width) < lengths[:, None]
    ahead, back = np.empty((width, chains, 2)), np.ones((width, chains, 2))
    state = np.stack([np.ones(chains), weight[:, 0]], axis=1)
    ahead[0] = state / state.sum(axis=1, keepdims=True)
    for t in range(1, width):
        state = ahead[t - 1] @ move
        state[:, 1] *= weight[:, t]
        ahead[t] = state / state.sum(axis=1, keepdims=True)
    counts = np.zeros((2, 2))
    for t in range(width - 1, 0, -1):
        after = back[t].copy()
        after[:, 1] *= weight[:, t]
        on = live[:, t]
        pair = ahead[t - 1][on][:, :, None] * move * after[on][:, None, :]
        counts += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        before = after @ move.T
        back[t - 1] = np.where(on[:, None], before / before.sum(axis=1, keepdims=True), 1.0)
    both = ahead * back
    return np.where(live, (both[:, :, 1] / both.sum(axis=2)).T, 0.0), counts


class SpanTagger:
    """A trained field: markers with their weights, a bias, moves and a score curve."""

    def __init__(self, markers: np.ndarray, weights: np.ndarray, bias: float, moves: np.ndarray, curve: np.ndarray):
        self.markers, self.weights, self.bias, self.moves, self.curve = markers, weights, bias, moves, curve
        self.table = np.zeros(1 << TABLE_BITS, np.int32)
        self.table[(markers >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = np.arange(1, len(markers) + 1)
        alone = np.arange(1, CHAIN_WORDS + 1)
        self.plain, _ = marginals(np.full((CHAIN_WORDS, CHAIN_WORDS), bias), alone, moves)

    def known(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words with a marker, and which."""
        found = self.table[(kinds >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] - 1
        kind, word = np.nonzero(found >= 0)
        marker = found[kind, word]
        same = self.markers[marker] == kinds[kind, word]
        return word[same], marker[same]

    def tag(self, kinds: np.ndarray, owner: np.ndarray, documents: int) -> np.ndarray:
        """Probability of each word.  Chains without a marker differ by length only."""
        word, marker = self.known(kinds)
        extra = np.bincount(word, self.weights[marker], minlength=len(owner))
        first, lengths = _chains(owner, documents)
        chain = np.repeat(np.arange(len(first)), lengths)
        place = np.arange(len(owner)) - first[chain]
        out = self.plain[lengths[chain] - 1, place]
        marked = np.unique(chain[word])
        if len(marked):
            at = first[marked][:, None] + np.arange(CHAIN_WORDS)
            live = np.arange(CHAIN_WORDS) < lengths[marked][:, None]
            p, _ = marginals(np.where(live, extra[np.minimum(at, len(owner) - 1)], 0) + self.bias, lengths[marked], self.moves)
            out[at[live]] = p[live]
        return out

    def evidence(self, p: np.ndarray, owner: np.ndarray, documents: int) -> np.ndarray:
        """For each document a constant, the log odds of its most toxic word and
        those of any toxic word at all."""
        p = np.clip(p, 1e-9, 1 - 1e-9)
        most = np.full(documents, 1e-9)
        np.maximum.at(most, owner, p)
        none = np.bincount(owner, -np.log1p(-p), minlength=documents) + 1e-9
        return np.stack([np.ones(documents), np.log(most / (1 - most)), np.log(np.expm1(np.minimum(none, 30)))], axis=1)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.curve, -30, 30)))


def _markers(kinds: np.ndarray, owner: np.ndarray, toxic: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Features whose documents are toxic too often to be chance (Chernoff's bound,
    over all features), and which of them mean toxic: nine in ten of their
    documents are, at the true share of toxic documents."""
    found, base = [], toxic.mean()
    for kind in kinds:  # one after another, for the driver's memory
        order = np.argsort(kind, kind="stable")
        feature, document = kind[order], owner[order]
        new = np.ones(len(feature), bool)
        new[1:] = (feature[1:] != feature[:-1]) | (document[1:] != document[:-1])
        feature, document = feature[new], document[new]
        at = np.flatnonzero(np.append(True, feature[1:] != feature[:-1]))
        found.append((feature[at], np.diff(np.append(at, len(feature))), np.add.reduceat(toxic[document].astype(float), at)))
    feature, n, bad = (np.concatenate(x) for x in zip(*found, strict=True))
    own = np.clip(bad / n, 1e-12, 1 - 1e-12)
    surprise = n * (own * np.log(own / base) + (1 - own) * np.log((1 - own) / (1 - base)))
    sure = (own > base) & (surprise > np.log(len(feature)) + 2)
    clean = (n - bad) * (1 - share) / (1 - base)
    bad = bad * share / base
    return feature[sure], (bad > 9 * clean)[sure]


def _unlike(words: np.ndarray, owner: np.ndarray, documents: int) -> np.ndarray:
    """Which documents to learn from: of near copies, which share the least hash of
    their word triples, only the first.  Else the words of a much copied toxic text
    would all look toxic."""
    keep = np.ones(documents, bool)
    at = hashing.windows(owner, 3)
    if len(at):
        triples, owner = hashing.span_hashes(words, at, at + 3), owner[at]
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        for seed in range(1, 5):
            least = np.minimum.reduceat(hashing.mix(triples + np.uint64(seed)), first)
            again = np.ones(len(first), bool)
            again[np.unique(least, return_index=True)[1]] = False
            keep[owner[first][again]] = False
    return keep


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, slightly shrunk."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * beta
        beta += np.linalg.solve((x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + 0.1 * np.eye(len(beta)), slope)
    return beta


def fit(texts: pa.Array, toxic: np.ndarray, toxic_share: float) -> SpanTagger:
    """Train on labelled texts.  ``toxic_share``: how common toxic documents really are.
    Without both labels, or without any marker, all documents get ``toxic_share``."""
    share = min(max(toxic_share, 1e-6), 1 - 1e-6)
    nothing = SpanTagger(np.zeros(0, np.uint64), np.zeros(0), -12.0, np.zeros((2, 2)), np.array([np.log(share / (1 - share)), 0, 0]))
    if len(np.unique(toxic)) < 2:
        return nothing
    parts = [(lo, *_features(data, offsets)[2:]) for lo, _, _, data, offsets in hashing.chunks(pa.array(np.arange(len(texts))), texts)]
    owner, kinds = np.concatenate([lo + o for lo, o, _ in parts]), np.concatenate([k for _, _, k in parts], axis=1)
    if not len(owner):
        return nothing
    keep = _unlike(kinds[0], owner, len(texts))
    own, toxic, count = keep[owner], toxic[keep], int(keep.sum())
    owner, kinds = (np.cumsum(keep) - 1)[owner[own]], kinds[:, own]
    if not len(owner) or len(np.unique(toxic)) < 2:
        return nothing
    markers, means_toxic = _markers(kinds, owner, toxic, share)
    if not means_toxic.any():
        return nothing
    slot = markers >> np.uint64(64 - TABLE_BITS)
    _, own = np.unique(slot, return_index=True)
    markers, means_toxic = markers[own], means_toxic[own]
    tagger = SpanTagger(markers, np.zeros(len(markers)), -8.0, np.zeros((2, 2)), np.zeros(3))
    word, marker = tagger.known(kinds)
    label = np.zeros(len(owner), bool)
    label[word[means_toxic[marker]]] = True
    label &= toxic[owner] > 0

    first, lengths = _chains(owner, count)
    chain = np.repeat(np.arange(len(first)), lengths)
    used = np.unique(chain[word])
    row = np.full(len(first), -1)
    row[used] = np.arange(len(used))
    flat = row[chain] * CHAIN_WORDS + np.arange(len(owner)) - first[chain]
    word_at, lengths = flat[word], lengths[used]
    live = np.arange(CHAIN_WORDS) < lengths[:, None]
    gold = np.zeros(live.shape)
    gold.ravel()[flat[label]] = 1
    now, then = gold[:, 1:].astype(int), gold[:, :-1].astype(int)
    gold_moves = np.bincount((then * 2 + now)[live[:, 1:]], minlength=4).reshape(2, 2)

    theta, speed = np.concatenate([[tagger.bias], np.zeros(4), np.zeros(len(markers))]), np.full(5 + len(markers), 1e-6)
    for _ in range(TRAINING_STEPS):
        emission = np.bincount(word_at, theta[5:][marker], minlength=live.size).reshape(live.shape) + theta[0]
        p, moves = marginals(emission, lengths, theta[1:5].reshape(2, 2))
        wrong = gold - p
        slope = np.concatenate([[wrong[live].sum()], (gold_moves - moves).ravel(), np.bincount(marker, wrong.ravel()[word_at], minlength=len(markers))]) - 0.05 * theta
        speed += slope**2
        theta += 0.7 * slope / np.sqrt(speed)
    tagger = SpanTagger(markers, theta[5:], theta[0], theta[1:5].reshape(2, 2), np.zeros(3))
    evidence = tagger.evidence(tagger.tag(kinds, owner, count), owner, count)
    weight = np.where(toxic > 0, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    return SpanTagger(markers, theta[5:], theta[0], theta[1:5].reshape(2, 2), _logistic(evidence, toxic.astype(float), weight))


def train(docs: DataFrame, labels: DataFrame) -> SpanTagger:
    """Fit on a bounded sample of the labelled documents; rows without text, id or
    label are left out.  ``labels`` has doc_id and toxic."""
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("_toxic"))
    share = labels.agg(F.avg("_toxic")).first()[0] or 0.0
    samples = [labels.where(F.col("_toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS) for k in (0, 1)]
    chosen = F.broadcast(samples[0].unionAll(samples[1]))
    texts = docs.where(F.length("text") <= SAMPLE_CHARACTERS).select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id").select("text", "_toxic").toArrow().combine_chunks()
    if not len(texts):
        return fit(pa.array([], pa.string()), np.zeros(0), share)
    return fit(texts.column("text").chunk(0), texts.column("_toxic").to_numpy(), share)


def score(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans``, the places of words more likely
    toxic than not, in characters, to every column of ``docs``.

    Null and empty texts have no span and the score of a text without any sign.
    Columns of these names are replaced.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    parts = docs.sparkSession.sparkContext.broadcast((tagger.markers, tagger.weights, tagger.bias, tagger.moves, tagger.curve))
    names = docs.columns
    place = [c.lower() for c in names].index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SpanTagger(*parts.value)
        for batch in batches:
            texts = batch.column(place).fill_null("")
            for lo, hi, _, data, offsets in hashing.chunks(pa.array(np.arange(len(batch))), texts):
                starts, ends, owner, kinds = _features(data, offsets)
                p = own.tag(kinds, owner, hi - lo)
                scores = own.score(own.evidence(p, owner, hi - lo))
                bad = np.flatnonzero(p >= 0.5)
                new = np.ones(len(bad), bool)
                new[1:] = (bad[1:] != bad[:-1] + 1) | (owner[bad[1:]] != owner[bad[:-1]])
                begin, end = bad[new], bad[np.append(new[1:], True)] if len(bad) else bad
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                base = characters[offsets[owner[begin]]]
                spans = pa.StructArray.from_arrays([pa.array(characters[x] - base, pa.int32()) for x in (starts[begin], ends[end])], ["start", "end"])
                edges = np.searchsorted(owner[begin], np.arange(hi - lo + 1))
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), spans)
                yield pa.RecordBatch.from_arrays([*(c.slice(lo, hi - lo) for c in batch.columns), pa.array(scores), lists], [*names, "toxicity", "toxic_spans"])

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(apply, f"{columns}toxicity double, toxic_spans array<struct<start:int,end:int>>")


#: A quarter of the documents, by id, is never learned from.
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)"


def learned(spark: SparkSession, base_dir: str) -> SpanTagger:
    """A tagger for the stored documents, trained on those not held out."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    return train(docs, labels.where(f"not {HELD_OUT}"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each document is, and where."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return score(docs, learned(spark, base_dir)).select(
        "doc_id",
        F.expr(HELD_OUT).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )
