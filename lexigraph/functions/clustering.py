"""k-means on vectors that fit into one process.  Runs inside Python workers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A vector changes its cluster only if that brings it closer by more than this.
CLOSER = 1e-9


def _seeds(dots, length: np.ndarray, n: np.ndarray, wait: np.ndarray, k: int) -> list[int]:
    """k different vectors, each drawn with a chance that grows with its squared distance to
    those drawn before (k-means++)."""
    seeds, gap = [], np.full(len(n), 2.0)
    while len(seeds) < k and (gap > CLOSER).any():
        seeds.append(int(np.argmin(np.where(gap > CLOSER, wait / (n * np.maximum(gap, CLOSER)), np.inf))))
        gap = np.minimum(gap, length + length[seeds[-1]] - 2 * dots(seeds[-1]))
        gap[seeds[-1]] = 0
    return seeds


def start_clusters(k: int):
    """A function from a table (vector, n, wait, entries) to ``vector, cluster``: clusters
    0 to k - 1, or fewer if there are fewer vectors, none of them empty.

    ``entries`` are the terms and weights of a vector, ``n`` is its count, and ``wait`` an
    exponential draw that decides on the first centroids."""

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("vector").combine_chunks()
        n, wait = (table[c].to_numpy().astype(float) for c in ("n", "wait"))
        rows = np.arange(len(n))
        owner = np.repeat(rows, pc.fill_null(pc.list_value_length(table["entries"]), 0).to_numpy())
        entries = pa.chunked_array([pc.list_flatten(c) for c in table["entries"].chunks]).combine_chunks()
        weight = pc.struct_field(entries, "weight").to_numpy(zero_copy_only=False)
        terms, term = np.unique(pc.struct_field(entries, "term").to_numpy(zero_copy_only=False), return_inverse=True)
        length = np.bincount(owner, weight * weight, len(n))

        def one(row: int) -> np.ndarray:
            at = slice(*np.searchsorted(owner, [row, row + 1]))
            return np.bincount(term[at], weight[at], len(terms))

        def dots(center: np.ndarray) -> np.ndarray:
            return np.bincount(owner, weight * center[term], len(n))

        seeds = _seeds(lambda row: dots(one(row)), length, n, wait, k)
        cluster, restart = np.full(len(n), -1), dict(enumerate(seeds))
        while True:
            sizes = np.bincount(cluster[cluster >= 0], n[cluster >= 0], len(seeds))
            gaps = np.empty((len(n), len(seeds)))
            for j in range(len(seeds)):
                inside = cluster[owner] == j
                center = one(restart[j]) if j in restart else np.bincount(term[inside], (weight * n[owner])[inside], len(terms)) / sizes[j]
                gaps[:, j] = length + center @ center - 2 * dots(center)
            near = gaps.argmin(1)
            own = np.where(cluster < 0, np.inf, gaps[rows, cluster])
            moves = gaps[rows, near] < own - CLOSER
            cluster, gap = np.where(moves, near, cluster), np.minimum(own, gaps[rows, near])
            # A cluster that empties starts again from a vector far from its centroid.
            far = iter(sorted((max((gap[i], i) for i in np.flatnonzero(cluster == j)) for j in np.unique(cluster)), reverse=True))
            restart = {j: next(far)[1] for j in range(len(seeds)) if j not in cluster}
            if not restart and not moves.any():
                return pa.table({"vector": table["vector"], "cluster": pa.array(cluster, pa.int32())})

    return fit
