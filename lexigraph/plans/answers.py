"""Jobs over stored model answers: splitting, triage, triples and counts.

Each job reads the stored tables from ``base_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import answers as A
from lexigraph.operators import triples as T
from lexigraph.session import cut_lineage, work_path
from lexigraph.sinks.files import write_table
from lexigraph.sources.tables import read_table


def _answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_answers")


def _clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.relation_lines_clean(A.answer_relation_lines(_answers(spark, base_dir)))


def answer_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable-or-not for every stored answer, with a reason."""
    return A.answer_triage(_answers(spark, base_dir))


def answer_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.answer_summaries(_answers(spark, base_dir))


def answer_relation_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.answer_relation_lines(_answers(spark, base_dir))


def current_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.current_answers(_answers(spark, base_dir))


def summary_length_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.summary_length_check(_answers(spark, base_dir))


def answer_health_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.answer_health_by_model(_answers(spark, base_dir))


def relation_lines_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean_lines(spark, base_dir).select("answer_id", "fetch_id", "line_no", "line")


def triples_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.triples_literal(_clean_lines(spark, base_dir))


def triples_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.triples_clean(_clean_lines(spark, base_dir))


def triple_rejects(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Relation lines that are no triple, with the reason, kept in a table of their own."""
    return write_table(T.triple_rejects(_clean_lines(spark, base_dir)), rejects_path or work_path(spark, "triple_rejects"))


def answers_to_triples(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Triples of each document's current answer.

    Writes them to ``out_dir/triples``, answers without a relation block to
    ``out_dir/unusable_answers`` and relation lines that are no triple to
    ``out_dir/rejected_lines``, with the reason."""
    out_dir = out_dir or work_path(spark, "answers_to_triples")
    current = cut_lineage(A.current_answers(_answers(spark, base_dir)))
    A.with_blocks(current).where("not ok").select("fetch_id", "answer_id", "answer", "n_blocks").write.parquet(f"{out_dir}/unusable_answers")
    parsed = cut_lineage(T.parse_lines(T.relation_lines_of(current)))
    rejected = parsed.where("reason is not null and reason <> 'empty'")
    rejected.select("fetch_id", "answer_id", "line_no", "line", "reason").write.parquet(f"{out_dir}/rejected_lines")
    triples = parsed.where("reason is null").select("fetch_id", "answer_id", "line_no", "src", "relation", "dst")
    return write_table(triples, f"{out_dir}/triples")


def triple_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.triple_texts(T.answers_to_triples(_answers(spark, base_dir)))


def extraction_yield_per_document(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.extraction_yield_per_document(_answers(spark, base_dir))


def entity_mentions_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How attention to each concept moves: per entity and month of the
    answer, the documents whose current answer names it."""
    return T.entity_mentions_by_month(A.current_answers(_answers(spark, base_dir)))


def summary_entity_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current answer, the share of its triples' entities that its own
    summary mentions: a check on extraction faithfulness."""
    return T.summary_entity_coverage(A.current_answers(_answers(spark, base_dir)))


def answer_drift_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document answered by several models, how many of the current
    answer's distinct edges each other model's latest answer also states:
    a comparison of models on the same pages."""
    return T.answer_drift_by_model(_answers(spark, base_dir))


def relation_type_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each relation type is stated: triples, distinct edges, documents."""
    t = T.answers_to_triples(_answers(spark, base_dir))
    return t.groupBy("relation").agg(
        F.count(F.lit(1)).alias("triples"),
        F.count_distinct("src", "dst").alias("edges"),
        F.count_distinct("fetch_id").alias("documents"),
    )


def concept_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity: documents naming it, and its counts as subject and object."""
    t = T.answers_to_triples(_answers(spark, base_dir))
    ends = t.select(
        "fetch_id",
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("s"), F.lit(0).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("s"), F.lit(1).alias("o")),
            )
        ).alias("e"),
    )
    return ends.groupBy(F.col("e.id").alias("id")).agg(
        F.count_distinct("fetch_id").alias("documents"),
        F.sum("e.s").cast("bigint").alias("as_subject"),
        F.sum("e.o").cast("bigint").alias("as_object"),
    )


def concept_cooccurrence(spark: SparkSession, base_dir: str, min_documents: int = 2) -> DataFrame:
    """Entity pairs named together by at least ``min_documents`` documents.

    Pairs are formed inside one document's entity set, whose size is bounded
    by the length of one model answer.  Entities named by fewer than
    ``min_documents`` documents cannot be in a result pair and are dropped
    before pairing; the self-join is on ``fetch_id``, so both sides share one
    partitioning.
    """
    t = T.answers_to_triples(_answers(spark, base_dir))
    incidence = t.select("fetch_id", F.explode(F.array("src", "dst")).alias("id")).distinct()
    frequent = incidence.groupBy("id").agg(F.count(F.lit(1)).alias("df")).filter(F.col("df") >= min_documents)
    kept = incidence.join(frequent.select("id"), "id", "left_semi")
    left = kept.select("fetch_id", F.col("id").alias("a"))
    right = kept.select("fetch_id", F.col("id").alias("b"))
    pairs = left.join(right, "fetch_id").filter(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents")).filter(
        F.col("documents") >= min_documents
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables (as views under their own names)
# that state what the jobs above return; tests compare the two.

LF = "chr(10)"
BLOCKS = f"string_split(answer, {LF} || {LF})"

DISTINCT_ANSWERS_CTE = "a AS (SELECT DISTINCT * FROM model_answers)"

CURRENT_ANSWERS_CTE = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY answered_at DESC, answer_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM model_answers) WHERE answer IS NOT NULL)
  WHERE rn = 1)"""


def relation_lines_cte(source: str, keys: str) -> str:
    """``lines``: the relation lines of the answers in CTE ``source``."""
    return f"""blk AS (SELECT {keys}, {BLOCKS} AS blocks FROM {source} WHERE answer IS NOT NULL),
lst AS (SELECT {keys}, list_slice(string_split(blocks[2], {LF}), 2, 2147483647) AS ls FROM blk WHERE len(blocks) >= 2),
lines AS (SELECT {keys}, CAST(generate_subscripts(ls, 1) AS INTEGER) AS line_no, unnest(ls) AS line FROM lst)"""


def parsed_lines_cte(keys: str) -> str:
    """``parsed``: lines cleaned and split by the literal rule, with a reason."""
    return f"""cleaned AS (
  SELECT {keys}, line_no, line = '' AS empty, regexp_replace(line, '^[\\p{{Nd}}\\-. ]+', '') AS line FROM lines),
sp AS (SELECT *, string_split(line, '->') AS parts, string_split(string_split(line, '->')[1], '-') AS lp FROM cleaned),
parsed AS (
  SELECT {keys}, line_no, line,
    CASE WHEN empty THEN 'empty' WHEN len(parts) < 2 THEN 'no_arrow' WHEN len(parts) > 2 THEN 'many_arrows'
         WHEN len(lp) < 2 THEN 'no_relation' END AS reason,
    trim(lp[1], '()') AS src, trim(lp[2], '[]') AS relation, trim(parts[2], '()') AS dst
  FROM sp)"""


ANSWER_TRIAGE_SQL = f"""WITH {DISTINCT_ANSWERS_CTE},
n AS (SELECT answer_id, fetch_id, answer, CAST(coalesce(len({BLOCKS}), 0) AS INTEGER) AS n_blocks FROM a)
SELECT answer_id, fetch_id, n_blocks >= 2 AS ok,
  CASE WHEN n_blocks >= 2 THEN NULL WHEN answer IS NULL THEN 'call_failed' ELSE 'no_relation_block' END AS reason,
  n_blocks
FROM n"""

ANSWER_SUMMARIES_SQL = f"""WITH {DISTINCT_ANSWERS_CTE}
SELECT answer_id, fetch_id,
  array_to_string(list_slice(string_split(({BLOCKS})[1], {LF}), 2, 2147483647), {LF}) AS summary
FROM a WHERE answer IS NOT NULL"""

ANSWER_RELATION_LINES_SQL = f"""WITH {DISTINCT_ANSWERS_CTE},
{relation_lines_cte("a", "answer_id, fetch_id")}
SELECT answer_id, fetch_id, line_no, line FROM lines"""

RELATION_LINES_CLEAN_SQL = f"""WITH {DISTINCT_ANSWERS_CTE},
{relation_lines_cte("a", "answer_id, fetch_id")}
SELECT answer_id, fetch_id, line_no, regexp_replace(line, '^[\\p{{Nd}}\\-. ]+', '') AS line
FROM lines WHERE line <> ''"""

TRIPLES_LITERAL_SQL = f"""WITH {DISTINCT_ANSWERS_CTE},
{relation_lines_cte("a", "answer_id, fetch_id")},
{parsed_lines_cte("answer_id, fetch_id")}
SELECT answer_id, fetch_id, line_no, src, relation, dst FROM parsed WHERE reason IS NULL"""

TRIPLE_REJECTS_SQL = f"""WITH {DISTINCT_ANSWERS_CTE},
{relation_lines_cte("a", "answer_id, fetch_id")},
{parsed_lines_cte("answer_id, fetch_id")}
SELECT answer_id, fetch_id, line_no, line, reason FROM parsed WHERE reason IS NOT NULL AND reason <> 'empty'"""

STRICT_TRIPLE_PATTERN = r"^[^(]*\((.+)\)\s*-\s*\[:?([^\]]+)\]\s*->\s*\((.+)\)[\s.,;]*$"

TRIPLES_CLEAN_SQL = f"""WITH {DISTINCT_ANSWERS_CTE},
{relation_lines_cte("a", "answer_id, fetch_id")},
c AS (SELECT answer_id, fetch_id, line_no, regexp_replace(line, '^[\\p{{Nd}}\\-. ]+', '') AS line
      FROM lines WHERE line <> '')
SELECT answer_id, fetch_id, line_no,
  regexp_extract(line, '{STRICT_TRIPLE_PATTERN}', 1) AS src,
  regexp_extract(line, '{STRICT_TRIPLE_PATTERN}', 2) AS relation,
  regexp_extract(line, '{STRICT_TRIPLE_PATTERN}', 3) AS dst
FROM c WHERE len(string_split(line, '->')) = 2 AND regexp_matches(line, '{STRICT_TRIPLE_PATTERN}')"""

CURRENT_ANSWERS_SQL = f"""WITH {CURRENT_ANSWERS_CTE},
calls AS (SELECT fetch_id, count(DISTINCT answer_id) AS calls FROM model_answers GROUP BY fetch_id)
SELECT fetch_id, answer_id, model, answered_at, answer, calls FROM cur JOIN calls USING (fetch_id)"""

# ``t``: the triples of the current answers, the base of most graph queries.
CURRENT_TRIPLES_CTE = f"""{CURRENT_ANSWERS_CTE},
{relation_lines_cte("cur", "fetch_id, answer_id")},
{parsed_lines_cte("fetch_id, answer_id")},
t AS (SELECT fetch_id, answer_id, line_no, src, relation, dst FROM parsed WHERE reason IS NULL)"""

ANSWERS_TO_TRIPLES_SQL = f"""WITH {CURRENT_TRIPLES_CTE}
SELECT fetch_id, answer_id, line_no, src, relation, dst FROM t"""

TRIPLE_TEXTS_SQL = f"""WITH {CURRENT_TRIPLES_CTE}
SELECT fetch_id, line_no, replace(concat_ws(' ', src, relation, dst), 'of', '') AS relations FROM t"""

EXTRACTION_YIELD_SQL = f"""WITH {CURRENT_ANSWERS_CTE},
{relation_lines_cte("cur", "fetch_id, answer_id")},
{parsed_lines_cte("fetch_id, answer_id")},
counts AS (SELECT fetch_id, count(*) AS lines, count(*) FILTER (WHERE reason = 'empty') AS empty_lines,
  count(*) FILTER (WHERE reason IS NULL) AS triples,
  count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'empty') AS rejected
  FROM parsed GROUP BY fetch_id)
SELECT fetch_id, answer_id, len({BLOCKS}) >= 2 AS ok,
  CAST(coalesce(lines, 0) AS INTEGER) AS lines, CAST(coalesce(empty_lines, 0) AS INTEGER) AS empty_lines,
  CAST(coalesce(triples, 0) AS INTEGER) AS triples, CAST(coalesce(rejected, 0) AS INTEGER) AS rejected
FROM cur LEFT JOIN counts USING (fetch_id)"""

# Unicode white space as an RE2 class (the characters of str.isspace).
WHITESPACE_RE2 = (
    r"\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

SUMMARY_LENGTH_CHECK_SQL = f"""WITH s AS ({ANSWER_SUMMARIES_SQL})
SELECT answer_id, fetch_id, CAST(len(regexp_extract_all(summary, '[^{WHITESPACE_RE2}]+')) AS INTEGER) AS words,
  len(regexp_extract_all(summary, '[^{WHITESPACE_RE2}]+')) > 128 AS over_limit, summary = '' AS empty
FROM s"""

ANSWER_HEALTH_BY_MODEL_SQL = f"""WITH {DISTINCT_ANSWERS_CTE}
SELECT model, count(*) AS calls, count(*) FILTER (WHERE answer IS NULL) AS failed,
  count(*) FILTER (WHERE answer = '') AS empty, count(*) FILTER (WHERE finish_reason = 'length') AS truncated,
  count(*) FILTER (WHERE len({BLOCKS}) >= 2) AS usable, count(DISTINCT fetch_id) AS documents,
  CAST(coalesce(sum(completion_tokens), 0) AS BIGINT) AS tokens
FROM a GROUP BY model"""

RELATION_TYPE_FREQUENCY_SQL = f"""WITH {CURRENT_TRIPLES_CTE}
SELECT relation, count(*) AS triples, count(DISTINCT (src, dst)) AS edges, count(DISTINCT fetch_id) AS documents
FROM t GROUP BY relation"""

CONCEPT_DOCUMENT_FREQUENCY_SQL = f"""WITH {CURRENT_TRIPLES_CTE},
ends AS (SELECT fetch_id, src AS id, 1 AS s, 0 AS o FROM t UNION ALL SELECT fetch_id, dst, 0, 1 FROM t)
SELECT id, count(DISTINCT fetch_id) AS documents, CAST(sum(s) AS BIGINT) AS as_subject, CAST(sum(o) AS BIGINT) AS as_object
FROM ends GROUP BY id"""

CONCEPT_COOCCURRENCE_SQL = f"""WITH {CURRENT_TRIPLES_CTE},
inc AS (SELECT DISTINCT fetch_id, src AS id FROM t UNION SELECT DISTINCT fetch_id, dst FROM t)
SELECT x.id AS a, y.id AS b, count(*) AS documents
FROM inc x JOIN inc y ON x.fetch_id = y.fetch_id AND x.id < y.id
GROUP BY x.id, y.id HAVING count(*) >= 2"""

# ``named``: distinct (document, entity) pairs of the current triples.
NAMED_ENTITIES_CTE = f"""{CURRENT_TRIPLES_CTE},
named AS (SELECT DISTINCT fetch_id, id FROM (SELECT fetch_id, src AS id FROM t UNION ALL SELECT fetch_id, dst FROM t))"""

ENTITY_MENTIONS_BY_MONTH_SQL = f"""WITH {NAMED_ENTITIES_CTE}
SELECT named.id, CAST(date_trunc('month', cur.answered_at) AS DATE) AS month, count(*) AS documents
FROM named JOIN cur USING (fetch_id) GROUP BY named.id, CAST(date_trunc('month', cur.answered_at) AS DATE)"""

SUMMARY_ENTITY_COVERAGE_SQL = f"""WITH {NAMED_ENTITIES_CTE},
d AS (SELECT fetch_id, answer_id,
  lower(array_to_string(list_slice(string_split(({BLOCKS})[1], {LF}), 2, 2147483647), {LF})) AS summary FROM cur),
c AS (SELECT named.fetch_id, count(*) AS entities,
  count(*) FILTER (WHERE instr(d.summary, lower(replace(named.id, '_', ' '))) > 0) AS covered
  FROM named JOIN d USING (fetch_id) GROUP BY named.fetch_id)
SELECT d.fetch_id, d.answer_id, CAST(coalesce(entities, 0) AS INTEGER) AS entities,
  CAST(coalesce(covered, 0) AS INTEGER) AS covered,
  CASE WHEN coalesce(entities, 0) = 0 THEN NULL ELSE coalesce(covered, 0) / entities END AS coverage
FROM d LEFT JOIN c USING (fetch_id)"""

# ``latest``: each (document, model)'s latest non-null answer; ``cur``: the
# latest of those per document, which is the document's current answer.
ANSWER_DRIFT_BY_MODEL_SQL = f"""WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, model ORDER BY answered_at DESC, answer_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM model_answers) WHERE answer IS NOT NULL)
  WHERE rn = 1),
cur AS (
  SELECT fetch_id, answer_id, model FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY answered_at DESC, answer_id DESC) AS rn FROM latest)
  WHERE rn = 1),
{relation_lines_cte("latest", "fetch_id, answer_id")},
{parsed_lines_cte("fetch_id, answer_id")},
e AS (SELECT DISTINCT fetch_id, answer_id, src, relation, dst FROM parsed WHERE reason IS NULL),
n AS (SELECT fetch_id, answer_id, count(*) AS n FROM e GROUP BY fetch_id, answer_id),
o AS (SELECT cur.fetch_id, cur.answer_id, cur.model, l.answer_id AS other_answer_id, l.model AS other_model
  FROM cur JOIN latest l ON l.fetch_id = cur.fetch_id AND l.answer_id <> cur.answer_id),
s AS (SELECT o.fetch_id, o.other_answer_id, count(*) AS shared
  FROM o JOIN e x ON x.fetch_id = o.fetch_id AND x.answer_id = o.answer_id
  JOIN e y ON y.fetch_id = o.fetch_id AND y.answer_id = o.other_answer_id
    AND x.src = y.src AND x.relation = y.relation AND x.dst = y.dst
  GROUP BY o.fetch_id, o.other_answer_id)
SELECT o.fetch_id, o.answer_id, o.model, o.other_answer_id, o.other_model,
  CAST(coalesce(a.n, 0) AS INTEGER) AS edges, CAST(coalesce(b.n, 0) AS INTEGER) AS other_edges,
  CAST(coalesce(s.shared, 0) AS INTEGER) AS shared,
  CASE WHEN coalesce(a.n, 0) = 0 THEN NULL ELSE coalesce(s.shared, 0) / a.n END AS agreement
FROM o LEFT JOIN n a ON a.fetch_id = o.fetch_id AND a.answer_id = o.answer_id
LEFT JOIN n b ON b.fetch_id = o.fetch_id AND b.answer_id = o.other_answer_id
LEFT JOIN s ON s.fetch_id = o.fetch_id AND s.other_answer_id = o.other_answer_id"""
