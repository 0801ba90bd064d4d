"""Cluster vectors around centroids, with few exact distances.

The distance of every vector to fixed pivots, the first centroids, is measured once and
stored.  For two pivots p and q, Ptolemy's inequality bounds the distance of a vector x to a
centroid c from below:

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

In the first round the bound is the distance itself.  Later it rules out centroids that
are far from a vector next to the spread of its cluster, so it saves much on vectors in
tight clusters and little on scattered ones.  What it leaves is compared exactly, in
integers.  Vectors never move between tasks: a task sends one sum for each cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.repeats import stored

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
#: Components are held within +-LIMIT, so that a squared distance fits into 64 bits.
LIMIT = 1 << 26
#: Bounds are lowered by this share of their terms, far more than floats lose by rounding.
SLACK = 1e-12
VECTOR_BATCH = 8192


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, values``: vectors of DIMENSIONS finite numbers, scaled to integers."""
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    near = lambda x: F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x * SCALE))
    kept = vectors.where((F.size("embedding") == DIMENSIONS) & finite)
    return kept.select(F.col("vec_id").cast("long"), F.transform(numbers, lambda x: F.floor(near(x)).cast("int")).alias("values"))


def _matrix(values: pa.Array, width: int = DIMENSIONS) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), width)


def _lengths(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distances of every row of x to every row of y, as floats."""
    return np.stack([np.sqrt(np.square((x - row).astype(np.float64)).sum(1)) for row in y], 1)


def pivoted(whole: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``whole`` with the distances of each vector to the pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _lengths(_matrix(batch.column(1)).astype(np.int64), pivots) if len(batch) else np.zeros((0, len(pivots)))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(far.ravel()), len(pivots)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "values", "far"])

    return whole.mapInArrow(measure, "vec_id long, values array<int>, far array<double>")


def bounds(far: np.ndarray, centroid_far: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Lower bounds of the distances of vectors (rows) to centroids (columns), by the pairs
    of neighbouring pivots.

    ``far`` and ``centroid_far`` hold distances to the pivots, ``apart`` those between
    each pivot and the next.  Equal pivots bound nothing."""
    least = np.zeros((len(far), len(centroid_far)))
    for p, between in enumerate(apart):
        if between > 0:
            x, y = np.outer(far[:, p], centroid_far[:, p + 1]), np.outer(far[:, p + 1], centroid_far[:, p])
            np.maximum(least, (np.abs(x - y) - SLACK * (x + y)) / between, out=least)
    return least * (1 - SLACK)


def nearest(x: np.ndarray, far: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smaller number) and the squared distance."""
    apart = np.sqrt(np.square((pivots[1:] - pivots[:-1]).astype(np.float64)).sum(1))
    least = bounds(far, _lengths(centroids, pivots), apart)
    first = least.argmin(1)
    best = np.square(x - centroids[first]).sum(1)
    near = first.copy()
    open_ = np.square(least) <= best[:, None] * (1 + SLACK)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, c] & (first != c))
        exact = np.square(x[rows] - centroid).sum(1)
        better = (exact < best[rows]) | ((exact == best[rows]) & (c < near[rows]))
        best[rows[better]], near[rows[better]] = exact[better], c
    return near, best


def _assigned(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray, emit: Callable, schema: str) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), VECTOR_BATCH):
                part = batch.slice(start, VECTOR_BATCH)
                x = _matrix(part.column(1)).astype(np.int64)
                near, distance = nearest(x, _matrix(part.column(2), len(pivots)), centroids, pivots)
                yield emit(part.column(0), x, near, distance)

    return vectors.mapInArrow(assign, schema)


def _moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; empty ones stay."""

    def sums(_, x, near, distance) -> pa.RecordBatch:
        found = np.unique(near)
        totals = [x[near == c].sum(0) for c in found]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(np.bincount(near)[found], pa.int64()), pa.array(totals, pa.list_(pa.int64()))], ["cluster", "n", "totals"])

    parts = _assigned(vectors, centroids, pivots, sums, "cluster int, n long, totals array<long>")
    totals = parts.select("cluster", "n", F.posexplode("totals").alias("at", "total")).groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    centroids = centroids.copy()
    for row in totals.collect():  # one row for each cluster and dimension
        centroids[row["cluster"], row["at"]] = row["total"] // row["n"]
    return centroids


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` (squared) for every vector, and the final centroids.

    The first centroids are the vectors with the least SHA-256 of ``1:<vec_id>``.  If there
    are fewer vectors than ``clusters``, each is one.  Vectors that are null, of another
    length or not finite in every component are left out.  Scaled components beyond
    +-LIMIT count as LIMIT.  Each row counts, also if its vec_id repeats; rows without one
    are first centroids only if nothing else is left.  Other columns are ignored.
    """
    whole = whole_vectors(vectors)
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(digest.asc_nulls_last(), "values").limit(clusters).collect()
    if not first:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, DIMENSIONS), np.int64)
    centroids = pivots = np.array([row["values"] for row in first], np.int64)
    measured = stored(pivoted(whole, pivots), "pivot_distances")
    for _ in range(rounds):
        centroids = _moved(measured, centroids, pivots)

    def rows(ids, _, near, distance) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, pa.array(near, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    return stored(_assigned(measured, centroids, pivots, rows, "vec_id long, cluster int, distance long"), "clusters"), centroids


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored embedding with its cluster, and how tight that cluster is.

    Columns: vec_id, cluster, distance, cluster_inertia and inertia (distances summed over
    the cluster and over all) and centroid_sha256 (of the centroid's components)."""
    assigned, centroids = cluster(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    digests = [(c, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for c, row in enumerate(centroids.tolist())]
    inertia = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = [(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in digests]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
