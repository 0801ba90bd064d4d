"""Graph queries and topic features on small graphs and texts, checked
against hand-derived values and brute-force Python versions."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from lexigraph.operators import graph as G
from lexigraph.operators import kmeans
from lexigraph.operators import topics as K
from lexigraph.session import cut_lineage
from lexigraph.sinks.graph_store import GraphStore

LOADS = [("a", "r", "b"), ("a", "r", "b"), ("a", "s", "b"), ("b", "r", "c"), ("c", "r", "a"), ("c", "r", "c"), ("A", "r", "b")]


@pytest.fixture()
def small_graph(spark):
    triples = spark.createDataFrame([(1, s, r, d) for s, r, d in LOADS], "fetch_id bigint, src string, relation string, dst string")
    edges = G.graph_edges(None, triples)
    vertices = G.graph_vertices(None, edges)
    return vertices, edges


def test_size_degree_match_paths_reach(spark, small_graph):
    vertices, edges = small_graph
    assert sorted(r.id for r in vertices.collect()) == ["A", "a", "b", "c"]
    assert edges.count() == 6
    deg = {r.id: (r.in_degree, r.out_degree) for r in G.entity_degree(vertices, edges).collect()}
    assert deg == {"A": (0, 1), "a": (1, 2), "b": (3, 1), "c": (2, 2)}
    assert sorted(tuple(r) for r in G.edge_match(edges, src="a").collect()) == [("a", "r", "b"), ("a", "s", "b")]
    paths = sorted(tuple(r) for r in G.relation_paths(edges, ["r", "r"]).collect())
    assert paths == [("A", "b", "c"), ("a", "b", "c"), ("b", "c", "a"), ("b", "c", "c"), ("c", "a", "b"), ("c", "c", "a")]
    seeds = spark.createDataFrame([("a",), ("zz",)], "seed string")
    reach = {(r.seed, r.id): r.hops for r in G.entity_neighborhood(edges, seeds, 3).collect()}
    assert reach == {("a", "a"): 0, ("a", "b"): 1, ("a", "c"): 2, ("zz", "zz"): 0}


def test_graph_store_upsert_is_idempotent(spark, tmp_path):
    entities = spark.createDataFrame([("a", None), ("b", None)], "name string, loaded_at timestamp")
    relations = spark.createDataFrame([("a", "r", "b", None)], "src string, relation string, dst string, loaded_at timestamp")
    store = GraphStore(spark, str(tmp_path / "g")).initialize(entities, relations)
    batch = spark.createDataFrame([(s, r, d) for s, r, d in LOADS], "src string, relation string, dst string")
    store.upsert(batch)
    assert (store.vertices().count(), store.edges().count()) == (4, 6)
    more = spark.createDataFrame([("a", "r", "b"), ("c", "r", "d")], "src string, relation string, dst string")
    store.upsert(more)
    store.upsert(more)
    assert (store.vertices().count(), store.edges().count()) == (5, 7)
    ends = store.edges().select(F.explode(F.array("src", "dst")).alias("name")).distinct()
    assert ends.join(store.vertices(), "name", "left_anti").count() == 0


def _random_graph(n_vertices, n_edges, seed):
    rng = random.Random(seed)
    names = [f"v{i:03d}" for i in range(n_vertices)]
    edges = {(rng.choice(names), rng.choice(["is_a", "r"]), rng.choice(names)) for _ in range(n_edges)}
    return names, sorted(edges)


def _components(names, edges):
    parent = {v: v for v in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, _, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for v in names:
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    names, edges = _random_graph(60, 45, seed)
    v = spark.createDataFrame([(n,) for n in names], "id string")
    e = spark.createDataFrame(edges, "src string, relation string, dst string")
    got = {r.id: (r.component, r.size) for r in G.connected_components(v, e).collect()}
    assert got == _components(names, edges)


@pytest.mark.parametrize("split_edges", [1_000_000, 1, 2])
def test_pagerank_matches_power_iteration(spark, split_edges):
    """Also with every source's links spread over salts (split_edges 1 or 2)."""
    names, edges = _random_graph(40, 90, 3)
    v = spark.createDataFrame([(n,) for n in names], "id string")
    e = spark.createDataFrame(edges, "src string, relation string, dst string")
    got = {r.id: r.rank for r in G.pagerank(v, e, split_edges=split_edges).collect()}
    links = {(s, d) for s, _, d in edges if s != d}
    out = collections.Counter(s for s, _ in links)
    n, d = len(names), 0.85
    rank = {x: 1.0 / n for x in names}
    for _ in range(500):
        dangling = sum(rank[x] for x in names if out[x] == 0)
        new = {x: (1 - d) / n + d * dangling / n for x in names}
        for s, t in links:
            new[t] += d * rank[s] / out[s]
        rank = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for x in names:
        assert got[x] == pytest.approx(rank[x], abs=1e-9)


def test_ancestors_match_breadth_first_search(spark):
    names, edges = _random_graph(30, 50, 4)
    e = spark.createDataFrame(edges, "src string, relation string, dst string")
    got = {(r.id, r.ancestor): r.distance for r in G.concept_ancestors(e).collect()}
    nxt = collections.defaultdict(set)
    for s, r, d in edges:
        if r == "is_a":
            nxt[s].add(d)
    expected = {}
    for start in names:
        frontier, dist, seen = {start}, 0, set()
        while frontier:
            dist += 1
            frontier = {d for x in frontier for d in nxt[x]} - seen
            for d in frontier:
                expected[(start, d)] = dist
            seen |= frontier
    assert got == expected


def test_tfidf_weights_and_terms(spark):
    rows = spark.createDataFrame(
        [(1, 1, "bond pays coupon"), (2, 1, "stock pays dividend"), (3, 1, "bond pays bond")],
        "fetch_id bigint, line_no int, relations string",
    )
    w = {(r.fetch_id, r.term): round(r.weight, 6) for r in K.tfidf_weights(rows, ["fetch_id", "line_no"]).collect()}
    assert w[(1, "bond")] == 0.547832 and w[(1, "coupon")] == 0.720333 and w[(1, "pays")] == 0.425441
    assert w[(2, "dividend")] == 0.652491 and w[(2, "pays")] == 0.385372 and w[(2, "stock")] == 0.652491
    assert w[(3, "bond")] == 0.932192 and w[(3, "pays")] == 0.361965
    vocab = [r.term for r in K.term_vocabulary(K.term_counts(rows, ["fetch_id", "line_no"])).orderBy("term_id").collect()]
    assert vocab == ["bond", "coupon", "dividend", "pays", "stock"]
    odd = spark.createDataFrame([(9, 1, "medium__exchange p/e été 401k"), (9, 2, "a r b")], "fetch_id bigint, line_no int, relations string")
    terms = sorted(r.term for r in K.term_counts(odd, ["fetch_id", "line_no"]).collect())
    assert terms == ["401k", "medium__exchange", "été"]


def test_kmeans_lowers_k_and_finds_planted_topics(spark):
    keys = ["fetch_id", "line_no"]
    few = spark.createDataFrame([(1, 1, "bond pays coupon"), (2, 1, "stock pays dividend"), (3, 1, "bond pays bond"), (4, 1, "a r b")],
                                "fetch_id bigint, line_no int, relations string")
    got = K.kmeans_assign(few, keys, k=10)
    assert got.select("cluster_id").distinct().count() == 4
    topics = ["alpha beta", "gamma delta", "epsilon zeta", "eta theta", "iota kappa",
              "lambda mu", "nu xi", "omicron pi", "rho sigma", "tau upsilon"]
    planted = spark.createDataFrame(
        [(t * 100 + j, 1, text) for t, text in enumerate(topics) for j in range(20)],
        "fetch_id bigint, line_no int, relations string",
    )
    assigned = K.kmeans_assign(planted, keys, k=10).withColumn("topic", (F.col("fetch_id") / 100).cast("int"))
    sizes = sorted(r["count"] for r in assigned.groupBy("cluster_id").count().collect())
    assert sizes == [20] * 10
    assert assigned.groupBy("topic").agg(F.count_distinct("cluster_id").alias("n")).filter("n > 1").count() == 0


def test_fixed_centroid_assignment_is_nearest(spark):
    keys = ["fetch_id", "line_no"]
    texts = ["bond pays coupon", "stock pays dividend", "bond pays bond", "a r b", "rate sets bond", "fund owns stock"]
    rows = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], "fetch_id bigint, line_no int, relations string")
    weights = K.tfidf_weights(rows, keys)
    grouped = rows.withColumn("g", F.pmod("fetch_id", F.lit(3)))
    centroids = K.mean_centroids(weights, grouped, keys, "g")
    got = {r.fetch_id: r.cluster_id for r in K.assign_nearest(weights, rows, keys, centroids).collect()}
    w = collections.defaultdict(dict)
    for r in weights.collect():
        w[r.fetch_id][r.term] = r.weight
    c = collections.defaultdict(dict)
    for r in centroids.collect():
        c[r.cluster_id][r.term] = r.weight
    for i in range(len(texts)):
        dist = {k: round(sum((w[i].get(t, 0) - c[k].get(t, 0)) ** 2 for t in set(w[i]) | set(c[k])), 9) for k in c}
        best = min(sorted(dist), key=lambda k: dist[k])
        assert got[i] == best
    assert math.isclose(sum(x * x for x in w[0].values()), 1.0)


def test_topics_are_a_local_optimum_with_all_clusters_in_use(spark):
    """Rows made up for this test: repeated texts, texts that differ only in length, and none."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(12)]
    texts = [" ".join(draw.choices(words[i % 4 * 3 : i % 4 * 3 + 5], k=4)) for i in range(60)]
    texts += ["w1 w2", "w1 w2 w1 w2", "", "?", None] + ["w3 w3 w4"] * 40
    rows = spark.createDataFrame(list(enumerate(texts)), "fetch_id long, relations string")
    weights = {}
    for r in K.tfidf_weights(rows, ["fetch_id"]).collect():
        weights.setdefault(r["fetch_id"], {})[r["term"]] = r["weight"]
    cluster = {r["fetch_id"]: r["cluster_id"] for r in K.kmeans_assign(rows, ["fetch_id"], k=8).collect()}
    assert set(cluster) == set(range(len(texts)))
    assert set(cluster.values()) == set(range(8))
    x = np.array([[weights.get(i, {}).get(w, 0.0) for w in words] for i in range(len(texts))])
    of = np.array([cluster[i] for i in range(len(texts))])
    centroids = np.array([x[of == c].mean(0) for c in range(8)])
    gaps = np.square(x[:, None] - centroids[None]).sum(2)
    assert (gaps[np.arange(len(of)), of] <= gaps.min(1) + 1e-6).all()
    assert cluster[60] == cluster[61]


@pytest.mark.parametrize("start_weights", [1 << 20, 400])
def test_topics_settle_in_few_steps_over_all_rows(spark, monkeypatch, start_weights):
    """Texts made up for this test, from words without clear topics."""
    draw = random.Random(7)
    rows = spark.createDataFrame([(i, " ".join(f"w{int(draw.random() ** 2 * 40)}" for _ in range(8))) for i in range(900)], "fetch_id long, relations string")
    steps = []
    monkeypatch.setattr(kmeans, "START_WEIGHTS", start_weights)
    monkeypatch.setattr(kmeans, "START_VECTORS", 40)
    monkeypatch.setattr(kmeans, "cut_lineage", lambda df, by=None: steps.append(by) or cut_lineage(df, by))
    cluster = {r["fetch_id"]: r["cluster_id"] for r in K.kmeans_assign(rows, ["fetch_id"], k=6).collect()}
    if start_weights > 400:
        assert len(steps) <= 4
    weights = K.tfidf_weights(rows, ["fetch_id"]).toPandas()
    x = weights.pivot(index="fetch_id", columns="term", values="weight").fillna(0.0).to_numpy()
    of = np.array([cluster[i] for i in range(900)])
    gaps = np.square(x[:, None] - np.array([x[of == c].mean(0) for c in range(6)])[None]).sum(2)
    assert (gaps[np.arange(900), of] <= gaps.min(1) + 1e-6).all()
