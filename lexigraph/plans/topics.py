"""Topic jobs over the text of every parsed triple."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import topics as K
from lexigraph.operators import triples as T
from lexigraph.operators.answers import current_answers
from lexigraph.plans.answers import CURRENT_TRIPLES_CTE
from lexigraph.plans.records import document_corpus
from lexigraph.session import cut_lineage, work_path
from lexigraph.sinks import files
from lexigraph.sources.tables import read_table

KEYS = ["fetch_id", "line_no"]
FIXED_GROUPS = 10


def triple_text_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text row per triple of the current answers (a bag), materialised
    once because every topic step reads it."""
    triples = T.answers_to_triples(read_table(spark, base_dir, "model_answers"))
    return cut_lineage(T.triple_texts(triples))


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.term_counts(triple_text_rows(spark, base_dir), KEYS)


def term_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.term_vocabulary(K.term_counts(triple_text_rows(spark, base_dir), KEYS))


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.tfidf_weights(triple_text_rows(spark, base_dir), KEYS)


# ---------------------------------------------------------------- fixed centroids

def _fixed(spark: SparkSession, base_dir: str):
    """Rows, their weights, and ten fixed centroids: the mean vector of the
    rows in each group ``fetch_id mod 10``."""
    rows = triple_text_rows(spark, base_dir)
    weights = cut_lineage(K.tfidf_weights(rows, KEYS))
    grouped = rows.withColumn("_g", F.pmod(F.col("fetch_id"), F.lit(FIXED_GROUPS)))
    centroids = cut_lineage(K.mean_centroids(weights, grouped, KEYS, "_g"))
    return rows, weights, centroids


def cluster_assign_fixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every triple text with its nearest fixed centroid."""
    rows, weights, centroids = _fixed(spark, base_dir)
    return K.assign_nearest(weights, rows, KEYS, centroids).select(*KEYS, "relations", "cluster_id")


def cluster_top_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The heaviest term of each fixed centroid."""
    _, _, centroids = _fixed(spark, base_dir)
    return K.top_terms(centroids, 1)


def cluster_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed-centroid assignments in report order, numbered."""
    return K.cluster_report(cluster_assign_fixed(spark, base_dir))


def write_cluster_csvs(keywords: DataFrame, report: DataFrame, out_dir: str) -> None:
    """Keywords (cluster_id, rank, term) and the sorted assignments
    (cluster_id, relations) as two headed CSV outputs at separate paths."""
    files.write_csv(keywords.select("cluster_id", "rank", "term").orderBy("cluster_id", "rank"), f"{out_dir}/keywords")
    files.write_csv(report.orderBy("position").select("cluster_id", "relations"), f"{out_dir}/assignments")


def cluster_csv_sinks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write both cluster CSVs and read the assignments back in line order."""
    rows, weights, centroids = _fixed(spark, base_dir)
    assigned = K.assign_nearest(weights, rows, KEYS, centroids)
    report = cut_lineage(K.cluster_report(assigned))
    out = work_path(spark, "cluster_csv")
    write_cluster_csvs(K.top_terms(centroids, 1), report, out)
    back = files.read_csv_in_order(spark, f"{out}/assignments", "cluster_id int, relations string")
    return back.select(F.col("position").cast("bigint"), "cluster_id", "relations")


# ---------------------------------------------------------------- k-means

def fit_topics(rows: DataFrame, k: int = 10, keys=KEYS, copies: str | None = None) -> dict:
    """Fit k-means on the rows' TF-IDF vectors.

    Returns the rows with ``cluster_id``, the centroids in table form (each
    the mean of its rows' vectors), the cluster keywords and the weights.
    ``copies`` names the key column that counts the equal rows each one stands for.
    """
    keys = list(keys)
    weights = cut_lineage(K.tfidf_weights(rows, keys, copies=copies))
    assigned = cut_lineage(K.kmeans_assign(rows, keys, k=k, copies=copies))
    centroids = cut_lineage(K.mean_centroids(weights, assigned, keys, "cluster_id", copies))
    keywords = K.top_terms(centroids, 1)
    return {"assigned": assigned, "centroids": centroids, "keywords": keywords, "weights": weights}


def relation_topic_clusters(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten topics over all triple texts, each row labelled with its topic's
    keyword; writes the keyword and assignment CSVs."""
    rows = triple_text_rows(spark, base_dir)
    fit = fit_topics(rows, k)
    keywords = cut_lineage(fit["keywords"])
    out = fit["assigned"].join(keywords.select("cluster_id", F.col("term").alias("keyword")), "cluster_id", "left")
    out = cut_lineage(out.select(*KEYS, "relations", "cluster_id", "keyword"))
    write_cluster_csvs(keywords, K.cluster_report(out), work_path(spark, "relation_topic_clusters"))
    return out


def topic_cluster_sizes(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each topic's keyword, size and number of distinct texts."""
    rows = triple_text_rows(spark, base_dir)
    fit = fit_topics(rows, k)
    sizes = fit["assigned"].groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.count_distinct("relations").alias("distinct_texts")
    )
    kw = fit["keywords"].select("cluster_id", F.col("term").alias("keyword"))
    return sizes.join(kw, "cluster_id", "left").select("cluster_id", "keyword", "size", "distinct_texts")


def document_topics(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Topics of the crawled articles themselves, by their whole texts: each document with
    its cluster and that cluster's heaviest term (null if no text of it has a term)."""
    corpus = document_corpus(spark, base_dir).select("fetch_id", "source", "entity", F.col("text").alias("relations"))
    fit = fit_topics(cut_lineage(corpus), k, keys=["fetch_id"])
    heaviest = fit["keywords"].where("weight > 0").select("cluster_id", F.col("term").alias("keyword"))
    return fit["assigned"].join(heaviest, "cluster_id", "left").select("fetch_id", "source", "entity", "cluster_id", "keyword")


def kmeans_centroids(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Centroid weights per (cluster, term), with each cluster's size."""
    rows = triple_text_rows(spark, base_dir)
    fit = fit_topics(rows, k)
    sizes = fit["assigned"].groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return fit["centroids"].filter(F.col("weight") != 0).join(sizes, "cluster_id").select(
        "cluster_id", "term", "weight", "size"
    )


# Answers stored before this instant train the topics; later ones are new.
TRAINING_CUTOFF = datetime.datetime(2026, 4, 1, tzinfo=datetime.timezone.utc)


def assign_new_triples_to_topics(spark: SparkSession, base_dir: str, k: int = 10,
                                 cutoff: datetime.datetime = TRAINING_CUTOFF) -> DataFrame:
    """Assign triples of newly answered documents to topics learned from the
    earlier ones, without refitting.

    New rows are weighted with the training rows' n and document
    frequencies; terms unseen in training are ignored.
    """
    cur = current_answers(read_table(spark, base_dir, "model_answers"))
    lines = T.parse_lines(T.relation_lines_of(cur)).filter(F.col("reason").isNull())
    texts = cut_lineage(lines.select(*KEYS, T.triple_text().alias("relations"), "answered_at"))
    is_training = F.col("answered_at") < F.lit(cutoff)
    train = texts.filter(is_training).drop("answered_at")
    new = texts.filter(~is_training).drop("answered_at")
    fit = fit_topics(train, k)
    counts_train = K.term_counts(train, KEYS)
    n_train = train.select(F.count(F.lit(1))).scalar()
    idf = K.idf_table(counts_train, n_train)
    new_weights = K.tfidf_from_counts(K.term_counts(new, KEYS), KEYS, idf)
    assigned = K.assign_nearest(new_weights, new, KEYS, fit["centroids"])
    return assigned.select(*KEYS, "relations", "cluster_id")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables that state what the jobs return.

TEXTS_CTE = f"""{CURRENT_TRIPLES_CTE},
texts AS (SELECT fetch_id, line_no, replace(concat_ws(' ', src, relation, dst), 'of', '') AS relations FROM t),
tokens AS (SELECT fetch_id, line_no, unnest(regexp_extract_all(lower(relations), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term
           FROM texts),
tc AS (SELECT fetch_id, line_no, term, CAST(count(*) AS INTEGER) AS tf FROM tokens GROUP BY fetch_id, line_no, term),
df AS (SELECT term, count(*) AS df FROM tc GROUP BY term),
raw AS (SELECT tc.fetch_id, tc.line_no, tc.term,
          tc.tf * (ln((1 + (SELECT count(*) FROM texts)) / (1 + df.df)) + 1) AS raw FROM tc JOIN df USING (term)),
w AS (SELECT fetch_id, line_no, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY fetch_id, line_no)) AS weight
      FROM raw)"""

TERM_COUNTS_SQL = f"""WITH {TEXTS_CTE}
SELECT fetch_id, line_no, term, tf FROM tc"""

TERM_VOCABULARY_SQL = f"""WITH {TEXTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, term FROM (SELECT DISTINCT term FROM tc)"""

TFIDF_WEIGHTS_SQL = f"""WITH {TEXTS_CTE}
SELECT fetch_id, line_no, term, weight FROM w"""

FIXED_CENTROIDS_CTE = f"""{TEXTS_CTE},
g AS (SELECT fetch_id, line_no, relations, CAST(fetch_id % 10 AS INTEGER) AS cluster_id FROM texts),
gn AS (SELECT cluster_id, count(*) AS n FROM g GROUP BY cluster_id),
cen AS (SELECT g.cluster_id, w.term, sum(w.weight) / any_value(gn.n) AS weight
        FROM w JOIN g USING (fetch_id, line_no) JOIN gn USING (cluster_id) GROUP BY g.cluster_id, w.term),
cn AS (SELECT cluster_id, sum(weight * weight) AS c2 FROM cen GROUP BY cluster_id),
x2 AS (SELECT fetch_id, line_no, sum(weight * weight) AS x2 FROM w GROUP BY fetch_id, line_no),
dots AS (SELECT w.fetch_id, w.line_no, cen.cluster_id, sum(w.weight * cen.weight) AS dot
         FROM w JOIN cen USING (term) GROUP BY w.fetch_id, w.line_no, cen.cluster_id),
dist AS (SELECT g.fetch_id, g.line_no, g.relations, cn.cluster_id,
           round(coalesce(x2.x2, 0) - 2 * coalesce(dots.dot, 0) + cn.c2, 9) AS d
         FROM g CROSS JOIN cn
         LEFT JOIN x2 ON x2.fetch_id = g.fetch_id AND x2.line_no = g.line_no
         LEFT JOIN dots ON dots.fetch_id = g.fetch_id AND dots.line_no = g.line_no AND dots.cluster_id = cn.cluster_id),
assigned AS (SELECT fetch_id, line_no, relations, cluster_id FROM (
  SELECT *, row_number() OVER (PARTITION BY fetch_id, line_no ORDER BY d, cluster_id) AS rk FROM dist) WHERE rk = 1)"""

CLUSTER_ASSIGN_FIXED_SQL = f"""WITH {FIXED_CENTROIDS_CTE}
SELECT fetch_id, line_no, relations, cluster_id FROM assigned"""

CLUSTER_TOP_TERMS_SQL = f"""WITH {FIXED_CENTROIDS_CTE}
SELECT cluster_id, CAST(rk AS INTEGER) AS rank, term, weight FROM (
  SELECT cluster_id, term, round(weight, 9) AS weight,
    row_number() OVER (PARTITION BY cluster_id ORDER BY round(weight, 9) DESC, term DESC) AS rk FROM cen)
WHERE rk = 1"""

CLUSTER_REPORT_SQL = f"""WITH {FIXED_CENTROIDS_CTE}
SELECT row_number() OVER (ORDER BY cluster_id, relations, fetch_id, line_no) AS position, cluster_id, relations
FROM assigned"""
