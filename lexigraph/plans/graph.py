"""Jobs over the knowledge graph: the stored graph merged with the edges
parsed from the current model answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import graph as G
from lexigraph.operators.history import edge_history
from lexigraph.operators.missing_facts import learn_missing_facts
from lexigraph.operators.retraction import edge_sources, retracted_edges
from lexigraph.operators.taxonomy import taxonomy
from lexigraph.operators.triples import answers_to_triples as triples_from_answers
from lexigraph.plans.answers import BLOCKS, CURRENT_TRIPLES_CTE
from lexigraph.session import cut_lineage, work_path
from lexigraph.sinks.graph_export import export_graph, read_exported_edges
from lexigraph.sources.tables import read_table


def new_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    return triples_from_answers(read_table(spark, base_dir, "model_answers"))


def merged_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct edges of the stored graph and of the current answers' triples."""
    return G.graph_edges(read_table(spark, base_dir, "kg_relations"), new_triples(spark, base_dir))


def merged_graph(spark: SparkSession, base_dir: str):
    """Vertices and edges of the merged graph; the edges are materialised once
    because every query over both tables reads them twice."""
    edges = cut_lineage(merged_edges(spark, base_dir))
    vertices = G.graph_vertices(read_table(spark, base_dir, "kg_entities"), edges)
    return vertices, edges


def graph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities named by the parsed triples, with their mention counts."""
    return G.vertices_from_triples(new_triples(spark, base_dir))


def graph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct edges named by the parsed triples, with mentions and documents."""
    return G.edges_from_triples(new_triples(spark, base_dir))


def top_connected_concepts(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Which concepts are most connected in the corpus: the ``n`` entities with
    the most distinct relations parsed from the current answers."""
    edges = G.graph_edges(None, new_triples(spark, base_dir))
    return G.top_connected(edges, n)


def entity_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices, edges = merged_graph(spark, base_dir)
    return G.entity_degree(vertices, edges)


def edge_match(spark: SparkSession, base_dir: str, src: str = "benchmark_rate") -> DataFrame:
    return G.edge_match(merged_edges(spark, base_dir), src=src)


def relation_paths(spark: SparkSession, base_dir: str, relations=("affects", "affects")) -> DataFrame:
    return G.relation_paths(merged_edges(spark, base_dir), list(relations))


def entity_neighborhood(spark: SparkSession, base_dir: str, seeds=("benchmark_rate", "rendement_réel"),
                        max_hops: int = 3) -> DataFrame:
    seed_df = spark.createDataFrame([(s,) for s in seeds], "seed string")
    return G.entity_neighborhood(merged_edges(spark, base_dir), seed_df, max_hops=max_hops)


def reciprocal_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.reciprocal_relations(merged_edges(spark, base_dir))


def relation_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity pairs stated in the merged graph with two opposite relations."""
    return G.relation_conflicts(merged_edges(spark, base_dir))


def entity_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices, edges = merged_graph(spark, base_dir)
    return G.entity_case_variants(vertices, edges)


def merge_entity_variants(spark: SparkSession, base_dir: str, names_path: str | None = None) -> DataFrame:
    """The merged graph with one vertex per concept; the stored graph stays as it is.

    Also writes the entity's name for every vertex, unlinked ones included, to
    ``names_path`` (a new folder), so that other tables can follow.
    """
    vertices, edges = merged_graph(spark, base_dir)
    names_path = names_path or work_path(spark, "entity_names")
    G.entity_names(vertices, edges).write.parquet(names_path)
    return G.merge_variants(edges, spark.read.schema("id string, entity string").parquet(names_path))


def graph_database_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the merged graph as node and edge files for bulk import into a property-graph
    database; returns the edges as read back from them."""
    path = path or work_path(spark, "graph_export")
    export_graph(*merged_graph(spark, base_dir), path)
    return read_exported_edges(spark, path)


def graph_edge_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The periods in which some page's latest answered version stated each fact."""
    return edge_history(read_table(spark, base_dir, "fetched_pages"), read_table(spark, base_dir, "model_answers"))


def retract_gone_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The graph's edges with the pages that state them, and whether they stay.

    Edges that only pages now gone from the web have stated are dropped.  Writes the graph
    that is left to ``out_dir/edges`` and ``out_dir/vertices``, and the dropped edges with
    their urls to ``out_dir/retracted``; the stored graph stays as it is.
    """
    out_dir = out_dir or work_path(spark, "retraction")
    sources = cut_lineage(edge_sources(new_triples(spark, base_dir), read_table(spark, base_dir, "fetched_pages")))
    checked = cut_lineage(retracted_edges(read_table(spark, base_dir, "kg_relations"), sources))
    edges = checked.where("kept").select(*G.EDGE_KEY)
    edges.write.parquet(f"{out_dir}/edges")
    G.graph_vertices(read_table(spark, base_dir, "kg_entities"), edges).write.parquet(f"{out_dir}/vertices")
    dropped = sources.join(checked.where("not kept"), G.EDGE_KEY, "left_semi")
    dropped.select(*G.EDGE_KEY, "url").write.parquet(f"{out_dir}/retracted")
    return checked


def missing_fact_candidates(spark: SparkSession, base_dir: str, rules_path: str | None = None) -> DataFrame:
    """The 1,000 likeliest facts that the graph lacks, for review; the rules that propose
    them are written to ``rules_path``."""
    found, rules = learn_missing_facts(merged_edges(spark, base_dir))
    rules.write.parquet(rules_path or work_path(spark, "chain_rules"))
    return found


def concept_taxonomy(spark: SparkSession, base_dir: str, groups_path: str | None = None) -> DataFrame:
    """The graph's 'is_a' statements as a hierarchy without cycles and shortcuts; every
    concept's group is written to ``groups_path``."""
    levels, groups = taxonomy(cut_lineage(merged_edges(spark, base_dir)))
    groups.write.parquet(groups_path or work_path(spark, "concept_groups"))
    return levels


def graph_connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices, edges = merged_graph(spark, base_dir)
    return G.connected_components(vertices, edges)


def entity_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices, edges = merged_graph(spark, base_dir)
    return G.pagerank(vertices, edges)


def concept_ancestors(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.concept_ancestors(merged_edges(spark, base_dir))


# A sample parameterised query over the merged graph: the relation types
# leaving one entity, with their edge counts.
SAMPLE_GRAPH_QUERY = (
    "SELECT e.relation, count(*) AS edges, count(DISTINCT e.dst) AS targets "
    "FROM {edges} e WHERE e.src = :src GROUP BY e.relation"
)


def graph_sql(spark: SparkSession, base_dir: str, query: str = SAMPLE_GRAPH_QUERY,
              params: dict | None = None) -> DataFrame:
    """Run a parameterised SQL query over the merged graph's tables."""
    vertices, edges = merged_graph(spark, base_dir)
    return G.graph_sql(spark, vertices, edges, query, params if params is not None else {"src": "benchmark_rate"})


# ---------------------------------------------------------------- sketches

def approx_distinct_entities(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimates of distinct vertices, edges and relation types.

    One aggregation pass over the raw names and triples, with no exact
    distinct: each estimate has relative standard deviation ``rsd``.
    """
    rel = read_table(spark, base_dir, "kg_relations").select("src", "relation", "dst")
    t = new_triples(spark, base_dir).select("src", "relation", "dst")
    edges = rel.unionByName(t)
    names = read_table(spark, base_dir, "kg_entities").select(
        F.col("name").alias("vertex"), F.lit(None).cast("bigint").alias("edge"), F.lit(None).cast("string").alias("relation")
    )
    from_edges = edges.select(
        F.explode(F.array(F.col("src"), F.col("dst"), F.lit(None).cast("string"))).alias("vertex"),
        F.xxhash64("src", "relation", "dst").alias("edge"),
        "relation",
    )
    both = names.unionByName(from_edges)
    return both.agg(
        F.approx_count_distinct("vertex", rsd).cast("double").alias("vertices"),
        F.approx_count_distinct("edge", rsd).cast("double").alias("edges"),
        F.approx_count_distinct("relation", rsd).cast("double").alias("relations"),
    )


def hub_entities(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Vertices whose degree is at least ``share`` of all edge ends.

    Degrees are counted with map-side combining, so a hub's edges are summed
    in every task before one row per hub crosses the shuffle.
    """
    edges = merged_edges(spark, base_dir)
    total_ends = edges.select((F.count(F.lit(1)) * 2).cast("double")).scalar()
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    deg = ends.groupBy("id").agg(F.count(F.lit(1)).cast("double").alias("est_degree"))
    return deg.filter(F.col("est_degree") >= F.lit(share) * total_ends)


def approx_degree_quantiles(spark: SparkSession, base_dir: str, quantiles=(0.5, 0.9, 0.99, 0.999),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of vertex degree (rank error 1/accuracy)."""
    vertices, edges = merged_graph(spark, base_dir)
    deg = G.entity_degree(vertices, edges).select((F.col("in_degree") + F.col("out_degree")).alias("degree"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    v = deg.agg(F.percentile_approx("degree", qs, accuracy).alias("v"))
    exploded = v.select(F.posexplode("v").alias("i", "degree"))
    return exploded.select(F.element_at(qs, F.col("i") + 1).alias("q"), F.col("degree").cast("bigint"))


# ---------------------------------------------------------------- loads

def load_triples_into_store(spark: SparkSession, triples: DataFrame, entities: DataFrame, relations: DataFrame,
                            store_path: str):
    """Merge triples into the graph store at ``store_path`` (created from the
    given stored graph when missing): vertices first, then edges."""
    from lexigraph.sinks.graph_store import GraphStore

    store = GraphStore(spark, store_path).initialize(entities, relations)
    store.upsert(triples)
    return store


def load_knowledge_graph(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the current answers' triples into the stored graph; return the
    edge set after the merge, flagged ``is_new`` when absent from the
    previously stored edges."""
    from lexigraph.session import work_path

    relations = read_table(spark, base_dir, "kg_relations")
    entities = read_table(spark, base_dir, "kg_entities")
    store = load_triples_into_store(
        spark, new_triples(spark, base_dir), entities, relations, store_path or work_path(spark, "graph_store")
    )
    before = relations.select("src", "relation", "dst", F.lit(False).alias("is_new"))
    out = store.edges().join(before, ["src", "relation", "dst"], "left")
    return out.select("src", "relation", "dst", F.coalesce("is_new", F.lit(True)).alias("is_new"), "loaded_at")


def load_knowledge_graph_entities(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the entities named by current-answer triples into the stored
    vertex set; return all vertices, flagged ``is_new`` when not stored before."""
    from lexigraph.session import work_path
    from lexigraph.sinks.graph_store import GraphStore

    entities = read_table(spark, base_dir, "kg_entities")
    path = store_path or work_path(spark, "graph_store")
    store = GraphStore(spark, path).initialize(entities, read_table(spark, base_dir, "kg_relations"))
    triples = new_triples(spark, base_dir)
    store.missing_vertices(triples).select("name", F.current_timestamp().alias("loaded_at")).write.mode(
        "append"
    ).parquet(store.vertices_path)
    before = entities.select("name", F.lit(False).alias("is_new"))
    out = store.vertices().join(before, "name", "left")
    return out.select("name", F.coalesce("is_new", F.lit(True)).alias("is_new"), "loaded_at")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables that state what the jobs return.

MERGED_GRAPH_CTE = f"""{CURRENT_TRIPLES_CTE},
edges AS (SELECT DISTINCT src, relation, dst FROM (
  SELECT src, relation, dst FROM kg_relations UNION ALL SELECT src, relation, dst FROM t)),
vertices AS (SELECT name AS id FROM kg_entities UNION SELECT src FROM edges UNION SELECT dst FROM edges)"""

GRAPH_VERTICES_SQL = f"""WITH {CURRENT_TRIPLES_CTE}
SELECT id, count(*) AS mentions FROM (SELECT src AS id FROM t UNION ALL SELECT dst FROM t) GROUP BY id"""

GRAPH_EDGES_SQL = f"""WITH {CURRENT_TRIPLES_CTE}
SELECT src, relation, dst, count(*) AS mentions, count(DISTINCT fetch_id) AS documents FROM t GROUP BY src, relation, dst"""

TOP_CONNECTED_CONCEPTS_SQL = f"""WITH {CURRENT_TRIPLES_CTE},
e AS (SELECT DISTINCT src, relation, dst FROM t),
d AS (SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree FROM (
  SELECT dst AS id, 1 AS i, 0 AS o FROM e UNION ALL SELECT src, 0, 1 FROM e) GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY in_degree + out_degree DESC, id) AS INTEGER) AS rank, id,
  in_degree + out_degree AS degree, in_degree, out_degree
FROM d ORDER BY in_degree + out_degree DESC, id LIMIT 20"""

ENTITY_DEGREE_SQL = f"""WITH {MERGED_GRAPH_CTE}
SELECT v.id, (SELECT count(*) FROM edges WHERE dst = v.id) AS in_degree,
  (SELECT count(*) FROM edges WHERE src = v.id) AS out_degree
FROM vertices v"""

EDGE_MATCH_SQL = f"""WITH {MERGED_GRAPH_CTE}
SELECT src, relation, dst FROM edges WHERE src = 'benchmark_rate'"""

RELATION_PATHS_SQL = f"""WITH {MERGED_GRAPH_CTE}
SELECT e1.src AS a, e1.dst AS b, e2.dst AS c
FROM edges e1 JOIN edges e2 ON e1.dst = e2.src
WHERE e1.relation = 'affects' AND e2.relation = 'affects' AND NOT (e1.src = e2.src AND e1.dst = e2.dst)"""

RECIPROCAL_RELATIONS_SQL = f"""WITH {MERGED_GRAPH_CTE},
p AS (SELECT src, dst, count(*) AS n FROM edges WHERE src <> dst GROUP BY src, dst)
SELECT x.src AS a, x.dst AS b, x.n AS n_ab, y.n AS n_ba
FROM p x JOIN p y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst"""

ENTITY_NEIGHBORHOOD_SQL = f"""WITH RECURSIVE {MERGED_GRAPH_CTE},
seeds AS (SELECT unnest(['benchmark_rate', 'rendement_réel']) AS seed),
reach(seed, id, hops) AS (
  SELECT seed, seed, 0 FROM seeds
  UNION
  SELECT r.seed, e.dst, r.hops + 1 FROM reach r JOIN edges e ON e.src = r.id WHERE r.hops < 3)
SELECT seed, id, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY seed, id"""

VARIANT_KEY = "trim(regexp_replace(lower(id), '[\\x{9}\\x{A}\\x{B}\\x{C}\\x{D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}_\\-]+', '_', 'g'), '_')"

ENTITY_CASE_VARIANTS_SQL = f"""WITH {MERGED_GRAPH_CTE},
k AS (SELECT id AS name, {VARIANT_KEY} AS variant_key FROM vertices),
shared AS (SELECT variant_key FROM k GROUP BY variant_key HAVING count(*) > 1)
SELECT k.variant_key, k.name, (SELECT count(*) FROM edges WHERE src = k.name OR dst = k.name) AS edges
FROM k JOIN shared USING (variant_key)"""

# Breadth-first over 'is_a' links: a pair enters once, at its first (least)
# distance; the keyed recursive table remembers every pair already reached.
CONCEPT_ANCESTORS_SQL = f"""WITH RECURSIVE {MERGED_GRAPH_CTE},
links AS (SELECT DISTINCT src, dst FROM edges WHERE relation = 'is_a'),
anc(id, ancestor, distance) USING KEY (id, ancestor) AS (
  SELECT src, dst, 1 FROM links
  UNION
  SELECT a.id, l.dst, min(a.distance + 1)
  FROM anc a JOIN links l ON a.ancestor = l.src
  WHERE NOT EXISTS (SELECT 1 FROM recurring.anc r WHERE r.id = a.id AND r.ancestor = l.dst)
  GROUP BY a.id, l.dst)
SELECT id, ancestor, CAST(distance AS INTEGER) AS distance FROM anc"""

CONCEPT_TAXONOMY_SQL = f"""WITH {MERGED_GRAPH_CTE},
ancestors AS ({CONCEPT_ANCESTORS_SQL}),
links AS (SELECT DISTINCT src, dst FROM edges WHERE relation = 'is_a'),
ends AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
groups AS (SELECT ends.id, least(ends.id, coalesce(min(b.id), ends.id)) AS name
  FROM ends LEFT JOIN ancestors a ON a.id = ends.id LEFT JOIN ancestors b ON b.id = a.ancestor AND b.ancestor = a.id GROUP BY ends.id),
sizes AS (SELECT name, count(*) AS size FROM groups GROUP BY name),
steps AS (SELECT c.name AS child, p.name AS parent, count(*) AS edges
  FROM links JOIN groups c ON c.id = src JOIN groups p ON p.id = dst WHERE c.name <> p.name GROUP BY ALL)
SELECT child, parent, cs.size AS child_size, ps.size AS parent_size, edges
FROM steps JOIN sizes cs ON cs.name = child JOIN sizes ps ON ps.name = parent
WHERE NOT EXISTS (SELECT 1 FROM ancestors x JOIN ancestors y ON x.ancestor = y.id JOIN groups g ON g.id = y.id
  WHERE x.id = child AND y.ancestor = parent AND g.name NOT IN (child, parent))"""

RETRACT_GONE_PAGES_SQL = f"""WITH {MERGED_GRAPH_CTE},
answered AS (SELECT url, status, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rk
  FROM fetched_pages WHERE status IS NOT NULL),
fetches AS (SELECT DISTINCT fetch_id, url, url IN (SELECT url FROM answered WHERE rk = 1 AND status IN (404, 410)) AS gone FROM fetched_pages),
sources AS (SELECT src, relation, dst, url, coalesce(gone, false) AS gone FROM t LEFT JOIN fetches USING (fetch_id))
SELECT e.src, e.relation, e.dst, count(DISTINCT url) FILTER (WHERE NOT gone) AS live_urls, count(DISTINCT url) FILTER (WHERE gone) AS gone_urls,
  coalesce(bool_or(NOT gone), false) OR EXISTS (
    SELECT 1 FROM kg_relations k WHERE k.src = e.src AND k.relation = e.relation AND k.dst = e.dst) AS kept
FROM edges e LEFT JOIN sources USING (src, relation, dst) GROUP BY e.src, e.relation, e.dst"""

MISSING_FACT_CANDIDATES_SQL = f"""WITH {MERGED_GRAPH_CTE},
pairs AS (SELECT DISTINCT x.relation AS r1, y.relation AS r2, x.src, y.dst FROM edges x JOIN edges y ON x.dst = y.src
  WHERE x.src <> x.dst AND y.src <> y.dst AND x.src <> y.dst),
totals AS (SELECT r1, r2, count(*) AS n FROM pairs GROUP BY ALL),
rules AS (SELECT r1, r2, relation, count(*) / n AS confidence
  FROM pairs JOIN edges USING (src, dst) JOIN totals USING (r1, r2) GROUP BY r1, r2, relation, n HAVING count(*) >= 10),
proposed AS (SELECT src, relation, dst, max(confidence) AS score, count(*) AS rules
  FROM pairs JOIN rules USING (r1, r2) ANTI JOIN edges USING (src, relation, dst) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY score DESC, src, relation, dst) AS INTEGER) AS rank, src, relation, dst, score, rules
FROM proposed ORDER BY rank LIMIT 1000"""

# Minimum-label propagation over undirected links: each round passes the
# labels that changed to their neighbours and keeps only improvements.
GRAPH_CONNECTED_COMPONENTS_SQL = f"""WITH RECURSIVE {MERGED_GRAPH_CTE},
und AS (SELECT src AS u, dst AS v FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
lab(id, component) USING KEY (id) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT n.v, min(l.component)
  FROM lab l JOIN und n ON n.u = l.id JOIN recurring.lab c ON c.id = n.v
  GROUP BY n.v HAVING min(l.component) < min(c.component))
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM lab"""

MERGE_ENTITY_VARIANTS_SQL = f"""WITH {MERGED_GRAPH_CTE},
ends AS (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges),
degrees AS (SELECT v.id, count(ends.id) AS degree FROM vertices v LEFT JOIN ends ON ends.id = v.id GROUP BY v.id),
names AS (SELECT id, first_value(id) OVER (PARTITION BY {VARIANT_KEY} ORDER BY degree DESC, id) AS entity FROM degrees)
SELECT s.entity AS src, relation, d.entity AS dst, count(*) AS merged_edges
FROM edges JOIN names s ON s.id = edges.src JOIN names d ON d.id = edges.dst GROUP BY ALL"""

GRAPH_EDGE_HISTORY_SQL = f"""WITH {CURRENT_TRIPLES_CTE},
fetches AS (SELECT DISTINCT fetch_id, url, fetched_at FROM fetched_pages),
ok AS (SELECT fetch_id FROM cur WHERE len({BLOCKS}) >= 2),
versions AS (
    SELECT fetch_id, url, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS valid_to
    FROM fetches JOIN ok USING (fetch_id)),
periods AS (
    SELECT DISTINCT src, relation, dst, url, valid_from, coalesce(valid_to, '9999-12-31') AS valid_to
    FROM t JOIN versions USING (fetch_id) WHERE valid_to IS NULL OR valid_to > valid_from),
marked AS (
    SELECT *, coalesce(valid_from > max(valid_to) OVER (PARTITION BY src, relation, dst ORDER BY valid_from, valid_to DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS new FROM periods),
numbered AS (
    SELECT *, count_if(new) OVER (PARTITION BY src, relation, dst ORDER BY valid_from, valid_to DESC ROWS UNBOUNDED PRECEDING) AS period FROM marked)
SELECT src, relation, dst, min(valid_from) AS valid_from, nullif(max(valid_to), '9999-12-31') AS valid_to, count(DISTINCT url) AS urls
FROM numbered GROUP BY src, relation, dst, period"""

RELATION_CONFLICTS_SQL = f"""WITH {MERGED_GRAPH_CTE}
SELECT a.src, a.dst, a.relation AS relation_a, b.relation AS relation_b
FROM edges a JOIN edges b ON a.src = b.src AND a.dst = b.dst
WHERE a.relation = 'increases' AND b.relation = 'reduces'"""
