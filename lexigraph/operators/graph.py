"""The knowledge graph as two tables, and queries over them.

``vertices(id)`` and ``edges(src, relation, dst)``: a vertex is identified by
its exact name (case, spaces, punctuation and Unicode form all matter) and an
edge is a distinct directed triple.  Self-loops, reverse edges and several
relations on one pair all stay; edges carry no weight.

Every query is a set of joins and keyed aggregates.  Iterative ones (reach,
components, PageRank, ancestors) run one round of joins per step from a
driver loop that only reads a count, and cut lineage with reliable
checkpoints so a lost executor never replays the whole history.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.spreading import spread
from lexigraph.functions.text import WHITESPACE_CLASS
from lexigraph.session import cut_lineage

EDGE_KEY = ["src", "relation", "dst"]


# ---------------------------------------------------------------- building

def edges_from_triples(triples: DataFrame) -> DataFrame:
    """Distinct edges with ``mentions`` (triples) and ``documents`` stating it."""
    return triples.groupBy(*EDGE_KEY).agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("fetch_id").alias("documents")
    )


def vertices_from_triples(triples: DataFrame) -> DataFrame:
    """Distinct subject or object names with ``mentions`` (triple ends)."""
    ends = triples.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("mentions"))


def graph_edges(stored_relations: DataFrame | None, triples: DataFrame | None) -> DataFrame:
    """Distinct (src, relation, dst) over the stored edges and new triples."""
    parts = [df.select(*EDGE_KEY) for df in (stored_relations, triples) if df is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def graph_vertices(stored_entities: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Distinct names: stored vertices plus every edge end."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    if stored_entities is not None:
        ends = stored_entities.select(F.col("name").alias("id")).unionByName(ends)
    return ends.distinct()


# ---------------------------------------------------------------- local queries

def entity_degree(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """In- and out-degree of every vertex as distinct edges (0 when none)."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    )
    deg = ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.i").cast("bigint").alias("in_degree"), F.sum("e.o").cast("bigint").alias("out_degree")
    )
    out = vertices.select("id").join(deg, "id", "left")
    return out.select(
        "id",
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
    )


def edge_match(edges: DataFrame, src: str | None = None, relation: str | None = None, dst: str | None = None) -> DataFrame:
    """Edges with any of their three parts fixed (exact comparison)."""
    cond = F.lit(True)
    for name, value in (("src", src), ("relation", relation), ("dst", dst)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return edges.filter(cond).select(*EDGE_KEY)


def relation_paths(edges: DataFrame, relations: list[str]) -> DataFrame:
    """Chains ``n0 -> n1 -> ... -> nk`` whose i-th step carries ``relations[i]``.

    A path never uses one edge twice, so a self-loop alone gives no path
    ``x, x, x``; repeated vertices are otherwise allowed.  Columns are ``a``,
    ``b``, ``c``, ... for the vertices.
    """
    names = [chr(ord("a") + i) for i in range(len(relations) + 1)]
    steps = [
        edges.filter(F.col("relation") == F.lit(r)).select(
            F.col("src").alias(names[i]), F.col("dst").alias(names[i + 1]), F.lit(r).alias(f"_r{i}")
        )
        for i, r in enumerate(relations)
    ]
    path = steps[0]
    for i, step in enumerate(steps[1:], start=1):
        path = path.join(step, names[i])
        for j in range(i):
            same = (
                (F.col(names[j]) == F.col(names[i]))
                & (F.col(names[j + 1]) == F.col(names[i + 1]))
                & (F.col(f"_r{j}") == F.col(f"_r{i}"))
            )
            path = path.filter(~same)
    return path.select(*names)


def reciprocal_relations(edges: DataFrame) -> DataFrame:
    """Pairs ``a < b`` with edges both ways; ``n_ab``/``n_ba`` count them."""
    pairs = edges.filter(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    ab = pairs.filter(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("n_ab")
    )
    ba = pairs.filter(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("n").alias("n_ba")
    )
    return ab.join(ba, ["a", "b"])


# Relation types with opposite effects, as (relation_a, relation_b): one
# ordered pair of entities stated with both contradicts itself.
OPPOSITE_RELATIONS = [("increases", "reduces")]


def relation_conflicts(edges: DataFrame, opposites=OPPOSITE_RELATIONS) -> DataFrame:
    """Ordered entity pairs (src, dst) stated with both relations of an
    opposite pair: candidates for review before the graph is trusted.

    Only edges carrying a listed relation take part, so one (src, dst) key
    holds at most one row per listed relation on each side of the join; the
    list itself is a parameter of a few rows and is broadcast.
    """
    pairs = edges.sparkSession.createDataFrame(list(opposites), "relation_a string, relation_b string")
    a = edges.select("src", "dst", F.col("relation").alias("relation_a")).join(
        F.broadcast(pairs.select("relation_a").distinct()), "relation_a", "left_semi"
    )
    b = edges.select("src", "dst", F.col("relation").alias("relation_b")).join(
        F.broadcast(pairs.select("relation_b").distinct()), "relation_b", "left_semi"
    )
    both = a.join(b, ["src", "dst"]).join(F.broadcast(pairs), ["relation_a", "relation_b"], "left_semi")
    return both.select("src", "dst", "relation_a", "relation_b")


def variant_key(name: str = "id"):
    """Names are variants of one another if this is equal: the lowercased name with runs
    of white space, '_' and '-' made one '_' and outer '_' removed."""
    return F.btrim(F.regexp_replace(F.lower(name), f"[{WHITESPACE_CLASS}_\\-]+", "_"), F.lit("_"))


def entity_case_variants(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices that share their variant key with another vertex."""
    keyed = vertices.select(F.col("id").alias("name"), variant_key().alias("variant_key"))
    shared = keyed.groupBy("variant_key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    candidates = keyed.join(shared.select("variant_key"), "variant_key")
    touches = edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("name"))
    counts = touches.groupBy("name").agg(F.count(F.lit(1)).alias("edges"))
    out = candidates.join(counts, "name", "left")
    return out.select("variant_key", "name", F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"))


def entity_names(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, entity`` for every vertex: the name of the entity that its variants form.

    That is the variant with most edge ends, ties to the smallest name by code point.
    """
    degrees = entity_degree(vertices, edges)
    keyed = degrees.select("id", variant_key().alias("key"), (F.col("in_degree") + F.col("out_degree")).alias("degree"))
    named = keyed.groupBy("key").agg(F.min(F.struct(-F.col("degree"), "id"))["id"].alias("entity"))
    keyed, named = spread(keyed, named, ["key"], ["id"])
    return keyed.join(named, ["key", "salt"]).select("id", "entity")


def merge_variants(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct edges between entities, with ``merged_edges``: how many became each.

    ``names`` maps vertices to entities (``entity_names``).  Only renamed vertices are
    looked up; relations and self-loops stay.
    """
    renamed = cut_lineage(names.where("id <> entity"))
    for end, others in (("src", ["relation", "dst"]), ("dst", ["relation", "src"])):
        edges, found = spread(edges.select(*EDGE_KEY), renamed.select(F.col("id").alias(end), "entity"), [end], others)
        edges = edges.join(found, [end, "salt"], "left").withColumn(end, F.coalesce("entity", end))
    return edges.groupBy(*EDGE_KEY).agg(F.count(F.lit(1)).alias("merged_edges"))


def top_connected(edges: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` edge ends with most distinct edges (ties by id), ranked."""
    deg = entity_degree(graph_vertices(None, edges), edges).withColumn(
        "degree", F.col("in_degree") + F.col("out_degree")
    )
    top = deg.orderBy(F.desc("degree"), F.asc("id")).limit(n)
    from pyspark.sql import Window

    # At most n rows remain, so one ordered window over them is cheap.
    w = Window.orderBy(F.desc("degree"), F.asc("id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "degree", "in_degree", "out_degree"
    )


def graph_sql(spark: SparkSession, vertices: DataFrame, edges: DataFrame, query: str, params: dict | None = None) -> DataFrame:
    """Run a caller's parameterised SQL over ``{vertices}`` and ``{edges}``.

    The tables are referenced with braces in the query text and named
    parameters with ``:name``, e.g.
    ``SELECT dst FROM {edges} WHERE src = :src``.
    """
    return spark.sql(query, args=params or {}, vertices=vertices, edges=edges)


# ---------------------------------------------------------------- iterative queries

def entity_neighborhood(edges: DataFrame, seeds: DataFrame, max_hops: int = 3, direction: str = "out") -> DataFrame:
    """Entities reachable from each seed within ``max_hops``, least hop count.

    ``seeds`` has one column ``seed``.  Each hop joins the frontier with the
    edges, de-duplicates it and removes already-visited entities, so hubs do
    not multiply work across hops.  ``direction`` is 'out', 'in' or 'both'.
    """
    links = edges.select("src", "dst")
    if direction == "in":
        links = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    elif direction == "both":
        links = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    elif direction != "out":
        raise ValueError("direction must be 'out', 'in' or 'both'")
    links = links.distinct()
    visited = seeds.select("seed", F.col("seed").alias("id"), F.lit(0).alias("hops")).distinct()
    frontier = visited.select("seed", "id")
    for hop in range(1, max_hops + 1):
        step = frontier.join(links, frontier["id"] == links["src"]).select("seed", F.col("dst").alias("id")).distinct()
        new = step.join(visited.select("seed", "id"), ["seed", "id"], "left_anti")
        new = cut_lineage(new)
        if new.isEmpty():
            break
        visited = visited.unionByName(new.withColumn("hops", F.lit(hop)))
        frontier = new
    return visited.select("seed", "id", F.col("hops").cast("int").alias("hops"))


def concept_ancestors(edges: DataFrame, relation: str = "is_a") -> DataFrame:
    """Every (id, ancestor) joined by a chain of ``relation`` edges, with the
    least chain length; a vertex on a cycle is its own ancestor.

    Breadth-first from every vertex at once: round k joins the pairs first
    reached in round k - 1 with the links and keeps the pairs not reached
    before.  Each round's new pairs are checkpointed once and kept as their
    own piece; the visited set is the union of the pieces, read with a fixed
    number of tasks, so no round rewrites what earlier rounds found.
    """
    spark = edges.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = cut_lineage(edges.filter(F.col("relation") == F.lit(relation)).select("src", "dst").distinct())
    frontier = cut_lineage(links.select(F.col("src").alias("id"), F.col("dst").alias("ancestor")))
    pieces = [frontier.withColumn("distance", F.lit(1))]
    distance = 1
    while True:
        distance += 1
        step = (
            frontier.join(links, frontier["ancestor"] == links["src"])
            .select("id", F.col("dst").alias("ancestor"))
            .distinct()
        )
        seen = _union_all([p.select("id", "ancestor") for p in pieces]).coalesce(tasks)
        new = cut_lineage(step.join(seen, ["id", "ancestor"], "left_anti"))
        if new.isEmpty():
            break
        pieces.append(new.withColumn("distance", F.lit(distance)))
        frontier = new
    known = _union_all(pieces).coalesce(tasks)
    return known.select("id", "ancestor", F.col("distance").cast("int").alias("distance"))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components, labelled by their smallest vertex name.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    each component into a star around its minimum in O(log^2 n) rounds; every
    round is one aggregate and one join.  Columns: id, component, size.
    """
    pairs = edges.filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    ).distinct()
    pairs = cut_lineage(pairs)

    def neighbours(p: DataFrame) -> DataFrame:
        return p.select("u", "v").unionByName(p.select(F.col("v").alias("u"), F.col("u").alias("v")))

    def large_star(p: DataFrame) -> DataFrame:
        nb = neighbours(p)
        m = nb.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        out = nb.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
        return out.select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")).filter("u != v").distinct()

    def small_star(p: DataFrame) -> DataFrame:
        # p holds u < v; for each v its smaller neighbours are the u's.
        m = p.groupBy("v").agg(F.min("u").alias("m"))
        linked = p.join(m, "v").select(F.col("u").alias("x"), F.col("m").alias("y"))
        own = m.select(F.col("v").alias("x"), F.col("m").alias("y"))
        out = linked.unionByName(own)
        return out.select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")).filter("u != v").distinct()

    def signature(p: DataFrame):
        h = F.xxhash64("u", "v")
        return p.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.pmod(h, F.lit(2147483647)))).first()

    current = pairs
    last = signature(current)
    while True:
        current = cut_lineage(small_star(cut_lineage(large_star(current))))
        sig = signature(current)
        if sig == last:
            break
        last = sig
    # Converged: every non-minimum vertex v is paired with its component's minimum u.
    labels = current.select(F.col("v").alias("id"), F.col("u").alias("component"))
    roots = current.select(F.col("u").alias("id"), F.col("u").alias("component"))
    labels = labels.unionByName(roots).distinct()
    out = vertices.select("id").join(labels, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
    out = cut_lineage(out)
    sizes = out.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return out.join(sizes, "component").select("id", "component", F.col("size").cast("bigint").alias("size"))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             checkpoint_every: int = 5, split_edges: int = 1_000_000) -> DataFrame:
    """PageRank over the distinct (src, dst) links with ``src != dst``.

    rank(v) = (1 - d) / N + d * (sum of rank(u) / out(u) over links u -> v +
    dangling mass / N).  Power iteration until the L1 change is below ``tol``.
    Each iteration is one join and one aggregate; its ranks are cached, a
    reliable checkpoint is cut every ``checkpoint_every`` iterations, and the
    one action per iteration returns both the change and the next dangling mass.

    The weighted links are partitioned once and never shuffled again: per
    iteration only the ranks (one row per vertex) and the map-side-combined
    contributions move.  A source with more than ``split_edges`` links would
    make one task carry all of them on every iteration, so the links are keyed
    by (src, salt), each source spread over ``ceil(out / split_edges)`` salts
    (one for most), and each iteration copies a vertex's rank to its salts (at most N + links / split_edges rows).
    """
    from pyspark import StorageLevel

    links = edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    deg = cut_lineage(
        vertices.select("id").distinct().join(outdeg.withColumnRenamed("src", "id"), "id", "left")
        .select("id", F.coalesce("out", F.lit(0)).alias("out")),
        by=["id"],
    )
    stats = deg.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("out") == 0, 1)).alias("sinks")
    ).first()
    n = stats["n"]
    if n == 0:
        return deg.select("id", F.lit(0.0).alias("rank"))

    def salts(out):
        return F.greatest(F.lit(1), F.ceil(out / F.lit(split_edges))).cast("int")

    weighted = links.join(outdeg, "src").select(
        "src",
        F.pmod(F.xxhash64("dst"), salts(F.col("out"))).cast("int").alias("salt"),
        "dst",
        (F.lit(1.0) / F.col("out")).alias("w"),
    )
    routes = cut_lineage(weighted, by=["src", "salt"])

    ranks = deg.select(
        "id", (F.col("out") > 0).alias("has_out"), salts(F.col("out")).alias("salts"), F.lit(1.0 / n).alias("rank")
    )
    dangling = (stats["sinks"] or 0) / n
    previous = None
    for i in itertools.count(1):
        copies = ranks.select(
            F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"), "rank"
        )
        flows = routes.join(copies, ["src", "salt"])
        contrib = flows.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        value = F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))
        new = ranks.join(contrib, "id", "left").select(
            "id", "has_out", "salts", value.alias("rank"), F.abs(value - F.col("rank")).alias("change")
        )
        if i % checkpoint_every == 0:
            new = cut_lineage(new)
        else:
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
        check = new.agg(
            F.sum("change").alias("delta"), F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")
        ).first()
        if previous is not None:
            previous.unpersist()
        previous = new
        ranks = new.drop("change")
        dangling = check["dangling"] or 0.0
        if check["delta"] is None or check["delta"] < tol:
            break
    return ranks.select("id", "rank")
