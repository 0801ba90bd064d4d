"""Clustering against plain loops over all distances."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from lexigraph.llm import centroid_clustering as clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def invented(groups: int, scatter: float) -> list[tuple]:
    """Vectors made up for this test around a few middles, with odd ones between them."""
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(groups, 64))
    rows = [(i, (middles[i % groups] + scatter * draw.normal(size=64)).astype(np.float32).tolist()) for i in range(300)]
    good = rows[0][1]
    odd = [None, [], good[:63], [*good, 1.0], [*good[:63], None], [*good[:63], float("nan")], [*good[:63], float("inf")], good, good, [0.0] * 64]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)] + [(5, good)]


def plain(rows: list[tuple]) -> tuple[list, np.ndarray]:
    kept = [(i, v) for i, v in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()]
    x = np.array([[int(np.floor(64 * float(np.float32(c)))) for c in v] for _, v in kept])
    order = sorted(range(len(kept)), key=lambda k: (hashlib.sha256(f"1:{kept[k][0]}".encode()).hexdigest(), x[k].tolist()))
    centroids = x[order[:16]].copy()

    def assign():
        distances = np.square(x[:, None] - centroids[None]).sum(2)
        return distances.argmin(1), distances.min(1)

    for _ in range(3):
        near, _ = assign()
        for c in range(len(centroids)):
            if (near == c).any():
                centroids[c] = x[near == c].sum(0) // (near == c).sum()
    near, distance = assign()
    return sorted(zip([i for i, _ in kept], near.tolist(), distance.tolist(), strict=True)), centroids


@pytest.mark.parametrize(("groups", "scatter"), [(20, 0.1), (4, 1.0)])
def test_clusters_match_plain_loops(spark, groups, scatter):
    rows = invented(groups, scatter)
    expected, centroids = plain(rows)
    table = spark.createDataFrame([(*r, "clash", None) for r in rows], SCHEMA).repartition(3)
    assigned, found = clustering.cluster(table)
    assert sorted(map(tuple, assigned.collect())) == expected
    assert (found == centroids).all()


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(None, [1.0] * 64), (2, [3e38] * 64)], "vec_id long, embedding array<float>")
    assert sorted((r["distance"] for r in clustering.cluster(one)[0].collect())) == [0, 0]
    assert clustering.cluster(one.where("vec_id = 3"))[0].isEmpty()


def test_bounds_hold_and_rule_out_far_centroids():
    draw = np.random.default_rng(1)
    pivots = draw.integers(-500, 500, (6, 64))
    x, centroids = np.repeat(pivots, 20, 0) + draw.integers(-20, 20, (120, 64)), pivots + 5
    apart = np.sqrt(np.square(pivots[1:] - pivots[:-1]).sum(1))
    bound = clustering.bounds(clustering._lengths(x, pivots), clustering._lengths(centroids, pivots), apart)
    exact = clustering._lengths(x, centroids)
    assert (bound <= exact).all()
    assert (bound > exact.min(1)[:, None]).mean() > 0.8
