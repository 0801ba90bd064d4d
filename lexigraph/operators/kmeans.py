"""k-means over sparse vectors kept as tables.

Vectors are rows ``(vector, term, weight)`` and centroids rows ``(term, c0, c1, ...)``
with one column for each cluster.  A step is a join on terms, a sum for each vector, and
a sum for each term, so neither the vocabulary nor a centroid has to fit into one
process.  Only k numbers for each cluster reach the session's own process.  The first
centroids come from k-means on a part of limited size, so few steps are needed.

Equal vectors are one vector with a count, so a text that a third of all rows have costs
as much as a rare one.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions import clustering
from lexigraph.functions.clustering import CLOSER
from lexigraph.session import cut_lineage, ship_by_value

#: Weights in the part of the vectors that the first centroids are fitted on.
START_WEIGHTS = 1 << 20
#: Vectors in that part for each cluster, at least.
START_VECTORS = 100


def _start(weights: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``vector, cluster`` for a part of the vectors, all of them if they are few: k-means in
    one task on a part of limited size.  All vectors take part in the steps after it, which
    are few because they start close to their end.  The part depends on the vectors alone."""
    share = max(START_WEIGHTS / max(1, weights.count()), START_VECTORS * k / max(1, vectors.count()))
    chance = (F.pmod(F.xxhash64("vector", F.lit("seed")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = F.pmod(F.xxhash64("vector", F.lit("part")), F.lit(1 << 52)) < int(min(1.0, share) * (1 << 52))
    entries = weights.where(drawn).groupBy("vector").agg(F.collect_list(F.struct(F.xxhash64("term").alias("term"), "weight")).alias("entries"))
    part = vectors.where(drawn).join(entries, "vector", "left").select("vector", "n", (-F.log(chance)).alias("wait"), "entries", F.lit(0).alias("part"))
    ship_by_value(clustering)
    return part.groupBy("part").applyInArrow(clustering.start_clusters(k), "vector string, cluster int")


def kmeans(weights: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``vector, cluster`` for every vector, with exactly k clusters in use.

    ``vectors`` has the columns vector and n (its count); ``weights`` has unit length for
    each vector, or no rows for the zero vector.  k is lowered to the number of vectors.
    Steps go on until no vector changes its cluster; each lowers the sum of squared
    distances, so they end.  A cluster that empties starts again from the vector that is
    farthest from its centroid.
    """
    weights = cut_lineage(weights.select("vector", "term", "weight"), by=["vector"])
    length = weights.groupBy("vector").agg(F.sum(F.col("weight") * F.col("weight")).alias("length"))
    vectors = cut_lineage(vectors.join(length, "vector", "left").select("vector", "n", F.coalesce("length", F.lit(0.0)).alias("length")), by=["vector"])
    assigned = cut_lineage(vectors.join(_start(weights, vectors, k), "vector", "left").withColumn("cluster", F.coalesce("cluster", F.lit(-1))))
    sizes = [row["size"] for row in assigned.where("cluster >= 0").groupBy("cluster").agg(F.sum("n").alias("size")).orderBy("cluster").collect()]
    k, restart = len(sizes), {}
    names = [f"c{j}" for j in range(k)]
    while True:
        # Centroids: the mean of each cluster, or the vector that a cluster restarts from.
        tagged = weights.join(assigned.select("vector", "n", "cluster"), "vector")
        shares = []
        for j in range(k):
            restarted = F.when(F.col("vector") == restart.get(j), F.col("weight"))
            share = restarted if j in restart else F.when(F.col("cluster") == j, F.col("weight") * F.col("n") / sizes[j])
            shares.append(F.coalesce(F.sum(share), F.lit(0.0)).alias(names[j]))
        centroids = tagged.groupBy("term").agg(*shares)
        centroids = centroids.persist(StorageLevel.MEMORY_AND_DISK)
        norms = centroids.agg(*(F.sum(F.col(c) * F.col(c)).alias(c) for c in names)).first()
        norms = [norms[c] or 0.0 for c in names]

        dots = weights.join(centroids, "term").groupBy("vector").agg(*(F.sum(F.col("weight") * F.col(c)).alias(c) for c in names))
        gaps = [F.col("length") + norm - 2 * F.coalesce(c, F.lit(0.0)) for c, norm in zip(names, norms, strict=True)]
        nearest = F.array_min(F.array(*(F.struct(gap.alias("gap"), F.lit(j).alias("cluster")) for j, gap in enumerate(gaps))))
        own = reduce(lambda rest, j: F.when(F.col("cluster") == j, gaps[j]).otherwise(rest), range(k), F.lit(float("inf")))
        moved = assigned.join(dots, "vector", "left").select("vector", "n", "length", "cluster", nearest.alias("near"), own.alias("own"))
        moves = F.col("near.gap") < F.col("own") - CLOSER
        after = cut_lineage(moved.select("vector", "n", "length", F.when(moves, F.col("near.cluster")).otherwise(F.col("cluster")).alias("cluster"), F.least("own", "near.gap").alias("gap"), moves.alias("moves")))
        found = {row["cluster"]: row for row in after.groupBy("cluster").agg(F.sum("n").alias("size"), F.count_if("moves").alias("moves"), F.max(F.struct("gap", "vector")).alias("far")).collect()}
        centroids.unpersist()
        assigned = after.select("vector", "n", "length", "cluster")
        sizes = [found[j]["size"] if j in found else 0 for j in range(k)]
        far = sorted((row["far"] for row in found.values()), reverse=True)
        restart = {j: far.pop(0)["vector"] for j in range(k) if j not in found}
        if not restart and not sum(row["moves"] for row in found.values()):
            return assigned.select("vector", "cluster")
