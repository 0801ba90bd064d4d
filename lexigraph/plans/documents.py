"""Jobs that join extracted documents with model answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import answers as A
from lexigraph.operators import extract as X
from lexigraph.operators import graph as G
from lexigraph.operators import inference as I
from lexigraph.operators import triples as T
from lexigraph.operators.crawl import crawl_replay, distinct_fetches
from lexigraph.operators.glossary import concept_facts, concept_pages, glossary
from lexigraph.operators.grounding import ground_triples, stated_mentions
from lexigraph.operators.manifest import seed_entities
from lexigraph.operators.passages import answered_passages, cut_passages, passage_triples
from lexigraph.plans.records import document_corpus
from lexigraph.plans.records import records as records_job
from lexigraph.session import cut_lineage, work_path
from lexigraph.sinks import files
from lexigraph.sources.tables import read_table


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return document_corpus(spark, base_dir)


def sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """(fetch_id, source, entity) of every corpus document, without parsing pages."""
    keys = X.record_keys(read_table(spark, base_dir, "url_manifest"), read_table(spark, base_dir, "fetched_pages"))
    return X.document_sources(keys)


def prompt_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two chat messages sent to the model for each document."""
    return I.prompt_messages(corpus(spark, base_dir))


def store_answers(answers: DataFrame, path: str) -> DataFrame:
    """Write answers keyed by document and read them back: later steps reuse
    the stored answers, never a recomputation."""
    answers.write.mode("overwrite").parquet(path)
    return answers.sparkSession.read.parquet(path)


def model_answers_standin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer each document with the deterministic stand-in model; stored."""
    answers = I.standin_answers(corpus(spark, base_dir))
    return store_answers(answers, work_path(spark, "standin_answers"))


def enriched_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record whose current answer has a relation block, with the
    answer's summary; written as JSON Lines."""
    recs = records_job(spark, base_dir)
    cur = A.current_answers(read_table(spark, base_dir, "model_answers"))
    accepted = cur.filter(F.size(A.answer_blocks("answer")) >= 2).select(
        "fetch_id", "answer_id", A.summary_expr("answer").alias("summary")
    )
    out = recs.join(accepted, "fetch_id").select(
        "line_no", "source", "entity", "title", "text", "answer_id", "summary"
    )
    path = work_path(spark, "enriched_documents")
    files.write_json_lines(out, path)
    return spark.read.schema(
        "line_no bigint, source string, entity string, title string, text string, answer_id bigint, summary string"
    ).json(path)


def resume_pending_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with a usable page but no successful stored answer, with the
    failed calls stored for them and the latest error."""
    docs = sources(spark, base_dir).select("fetch_id")
    answers = A.distinct_answers(read_table(spark, base_dir, "model_answers"))
    success = F.col("answer").isNotNull() & F.col("error").isNull()
    per_doc = answers.groupBy("fetch_id").agg(
        F.count_if(success).alias("ok_calls"),
        F.count_if(~success).alias("failed_calls"),
        F.max(F.when(~success, F.struct("answered_at", "answer_id", "error"))).alias("last"),
    )
    joined = docs.join(per_doc, "fetch_id", "left").filter(F.coalesce(F.col("ok_calls"), F.lit(0)) == 0)
    return joined.select(
        "fetch_id",
        F.coalesce(F.col("failed_calls"), F.lit(0)).cast("bigint").alias("failed_calls"),
        F.col("last.error").alias("last_error"),
    )


def triple_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parsed triple with the page, site and model call it came from."""
    cur = A.current_answers(read_table(spark, base_dir, "model_answers"))
    lines = T.parse_lines(T.relation_lines_of(cur)).filter(F.col("reason").isNull())
    pages = distinct_fetches(read_table(spark, base_dir, "fetched_pages")).select("fetch_id", "url", "fetched_at")
    docs = sources(spark, base_dir).select("fetch_id", "source", "entity")
    out = lines.join(pages, "fetch_id", "left").join(docs, "fetch_id", "left")
    return out.select(
        "fetch_id", "line_no", "src", "relation", "dst", "url", "fetched_at", "source", "entity", "model", "answered_at"
    )


def source_concept_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities named in answers about pages of both sites, with document
    counts per site."""
    triples = T.answers_to_triples(read_table(spark, base_dir, "model_answers"))
    docs = sources(spark, base_dir).select("fetch_id", "source")
    named = triples.select("fetch_id", F.explode(F.array("src", "dst")).alias("id")).join(docs, "fetch_id")
    counts = named.groupBy("id").agg(
        F.count_distinct(F.when(F.col("source") == "wiki", F.col("fetch_id"))).alias("wiki_documents"),
        F.count_distinct(F.when(F.col("source") == "investopedia", F.col("fetch_id"))).alias("investopedia_documents"),
    )
    return counts.filter((F.col("wiki_documents") > 0) & (F.col("investopedia_documents") > 0))


def entity_mentions_in_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which known concepts each page's text names, and whether its answer states them too."""
    triples = cut_lineage(T.answers_to_triples(read_table(spark, base_dir, "model_answers")))
    edges = G.graph_edges(read_table(spark, base_dir, "kg_relations"), triples)
    vertices = G.graph_vertices(read_table(spark, base_dir, "kg_entities"), edges)
    texts = cut_lineage(corpus(spark, base_dir).select("fetch_id", "text"))
    return stated_mentions(texts, vertices, triples)


def triple_grounding(spark: SparkSession, base_dir: str, ungrounded_path: str | None = None) -> DataFrame:
    """Every parsed triple, with whether its page's text names its subject and object.

    Triples with an end missing from the text, likely inventions of the model, are also
    written to ``ungrounded_path`` (a new folder).
    """
    triples = T.answers_to_triples(read_table(spark, base_dir, "model_answers")).drop("answer_id")
    checked = cut_lineage(ground_triples(triples, corpus(spark, base_dir)))
    checked.where("not (subject_in_text and object_in_text)").write.parquet(ungrounded_path or work_path(spark, "ungrounded_triples"))
    return checked


def long_article_triples(spark: SparkSession, base_dir: str, answers_path: str | None = None, ask=I.standin_answers) -> DataFrame:
    """Triples of all articles, also of those too long for one call of the model.

    The model is asked about passages that fit; their answers are stored at
    ``answers_path`` first, and a rerun asks only about passages without one.  ``ask``
    takes passages and their key columns; by default the stand-in model answers.
    """
    passages = cut_lineage(cut_passages(corpus(spark, base_dir)))
    return passage_triples(answered_passages(passages, ask, answers_path or work_path(spark, "passage_answers")))


def concept_glossary(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each concept with a page of its own, its latest summary and the facts about it
    that most documents state."""
    current = cut_lineage(A.current_answers(read_table(spark, base_dir, "model_answers")))
    replay = crawl_replay(seed_entities(read_table(spark, base_dir, "url_manifest")), read_table(spark, base_dir, "fetched_pages"), with_html=False)
    facts = concept_facts(read_table(spark, base_dir, "kg_relations"), T.triples_of(current))
    return glossary(concept_pages(replay, current), facts)


def relation_type_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each site rule feeds into the graph: per site of the source page
    and relation type, the triples and distinct documents stating it.

    Triples of documents outside the corpus are left out.  Both counts
    combine map-side, so a dominant relation type is no hot spot.
    """
    triples = T.answers_to_triples(read_table(spark, base_dir, "model_answers"))
    docs = sources(spark, base_dir).select("fetch_id", "source")
    return triples.join(docs, "fetch_id").groupBy("source", "relation").agg(
        F.count(F.lit(1)).alias("triples"), F.count_distinct("fetch_id").alias("documents")
    )


def entity_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which concepts the latest answers introduced: per entity named by a
    current answer, the earliest ``answered_at`` of such an answer, the
    documents naming it, and whether the stored vertex set already held it."""
    cur = A.current_answers(read_table(spark, base_dir, "model_answers"))
    named = T.triples_of(cur).select("fetch_id", F.explode(F.array("src", "dst")).alias("id")).distinct()
    seen = named.join(cur.select("fetch_id", "answered_at"), "fetch_id").groupBy("id").agg(
        F.min("answered_at").alias("first_answered_at"), F.count(F.lit(1)).alias("documents")
    )
    stored = read_table(spark, base_dir, "kg_entities").select(F.col("name").alias("id")).distinct()
    flagged = stored.select("id", F.lit(True).alias("in_store"))
    out = seen.join(flagged, "id", "left")
    return out.select("id", "first_answered_at", "documents", F.coalesce("in_store", F.lit(False)).alias("in_store"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables that state what the jobs return.

def _reference_sql():
    from lexigraph.plans.answers import BLOCKS, CURRENT_TRIPLES_CTE, LF
    from lexigraph.plans.graph import MERGED_GRAPH_CTE
    from lexigraph.plans.records import CRAWL_REPLAY_SQL

    docs = f"""docs AS (SELECT fetch_id, arg_min(source, line_no) AS source, arg_min(entity, line_no) AS entity
  FROM ({CRAWL_REPLAY_SQL}) rp WHERE usable GROUP BY fetch_id)"""
    provenance = f"""WITH {CURRENT_TRIPLES_CTE}, {docs},
p AS (SELECT DISTINCT fetch_id, url, fetched_at FROM fetched_pages)
SELECT t.fetch_id, t.line_no, t.src, t.relation, t.dst, p.url, p.fetched_at, d.source, d.entity,
  cur.model, cur.answered_at
FROM t JOIN cur ON cur.fetch_id = t.fetch_id LEFT JOIN p ON p.fetch_id = t.fetch_id
LEFT JOIN docs d ON d.fetch_id = t.fetch_id"""
    overlap = f"""WITH {CURRENT_TRIPLES_CTE}, {docs},
named AS (SELECT fetch_id, src AS id FROM t UNION ALL SELECT fetch_id, dst FROM t),
j AS (SELECT named.id, named.fetch_id, d.source FROM named JOIN docs d ON d.fetch_id = named.fetch_id),
c AS (SELECT id, count(DISTINCT fetch_id) FILTER (WHERE source = 'wiki') AS wiki_documents,
        count(DISTINCT fetch_id) FILTER (WHERE source = 'investopedia') AS investopedia_documents
      FROM j GROUP BY id)
SELECT id, wiki_documents, investopedia_documents FROM c WHERE wiki_documents > 0 AND investopedia_documents > 0"""
    pending = f"""WITH {docs},
failed AS (SELECT * FROM model_answers WHERE NOT (answer IS NOT NULL AND error IS NULL)),
per AS (SELECT fetch_id, count(DISTINCT answer_id) AS failed_calls FROM failed GROUP BY fetch_id),
last AS (SELECT fetch_id, error AS last_error FROM (
  SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY answered_at DESC, answer_id DESC) AS rk FROM failed)
  WHERE rk = 1),
ok AS (SELECT DISTINCT fetch_id FROM model_answers WHERE answer IS NOT NULL AND error IS NULL)
SELECT d.fetch_id, coalesce(per.failed_calls, 0) AS failed_calls, last.last_error
FROM docs d LEFT JOIN per ON per.fetch_id = d.fetch_id LEFT JOIN last ON last.fetch_id = d.fetch_id
WHERE d.fetch_id NOT IN (SELECT fetch_id FROM ok)"""
    by_site = f"""WITH {CURRENT_TRIPLES_CTE}, {docs}
SELECT d.source, t.relation, count(*) AS triples, count(DISTINCT t.fetch_id) AS documents
FROM t JOIN docs d ON d.fetch_id = t.fetch_id GROUP BY d.source, t.relation"""
    first_seen = f"""WITH {CURRENT_TRIPLES_CTE},
named AS (SELECT DISTINCT fetch_id, id FROM (SELECT fetch_id, src AS id FROM t UNION ALL SELECT fetch_id, dst FROM t))
SELECT named.id, min(cur.answered_at) AS first_answered_at, count(*) AS documents,
  named.id IN (SELECT name FROM kg_entities) AS in_store
FROM named JOIN cur ON cur.fetch_id = named.fetch_id GROUP BY named.id"""
    key = r"regexp_replace(lower({}), '[^\p{{L}}\p{{N}}]+', '', 'g')".format
    glossary_sql = f"""WITH {MERGED_GRAPH_CTE},
records AS (SELECT rp.*, {key("regexp_replace(entity, '[?#].*', '', 's')")} AS concept_key,
    array_to_string(list_slice(string_split(({BLOCKS})[1], {LF}), 2, 2147483647), {LF}) AS summary
  FROM ({CRAWL_REPLAY_SQL}) rp JOIN cur USING (fetch_id) WHERE usable AND len({BLOCKS}) >= 2),
latest AS (SELECT concept_key, entity, summary,
    row_number() OVER (PARTITION BY concept_key ORDER BY fetched_at DESC, fetch_id DESC, line_no) AS rk
  FROM records WHERE concept_key <> ''),
counts AS (SELECT concept_key, count(DISTINCT fetch_id) AS pages FROM records GROUP BY concept_key),
counted AS (SELECT edges.*, coalesce(documents, 0) AS documents FROM edges LEFT JOIN (
    SELECT src, relation, dst, count(DISTINCT fetch_id) AS documents FROM t GROUP BY ALL) USING (src, relation, dst)),
ends AS (SELECT {key("src")} AS concept_key, * FROM counted UNION SELECT {key("dst")}, * FROM counted),
facts AS (SELECT concept_key, count(*) AS n_facts,
    list({{'src': src, 'relation': relation, 'dst': dst, 'documents': documents}} ORDER BY documents DESC, src, relation, dst)[1:10] AS facts
  FROM ends GROUP BY concept_key)
SELECT concept_key, entity, summary, pages, coalesce(n_facts, 0) AS n_facts, coalesce(facts, []) AS facts
FROM latest JOIN counts USING (concept_key) LEFT JOIN facts USING (concept_key) WHERE rk = 1"""
    return provenance, overlap, pending, by_site, first_seen, glossary_sql


(TRIPLE_PROVENANCE_SQL, SOURCE_CONCEPT_OVERLAP_SQL, RESUME_PENDING_ANSWERS_SQL, RELATION_TYPE_BY_SITE_SQL,
 ENTITY_FIRST_SEEN_SQL, CONCEPT_GLOSSARY_SQL) = _reference_sql()
