"""Relation lines to subject-relation-object triples.

Two parsers are offered.  ``literal`` keeps the loose rule the job has always
used, garbling included: exactly one ``->``, the left side split at every
``-``.  ``clean`` is strict: one ``->`` and a whole-line pattern that keeps
hyphens inside names and tolerates spacing, bullets and trailing punctuation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.text import py_split
from lexigraph.operators.answers import current_answers, explode_relation_lines, latest_answer_per_model

# Leading list numbering and bullets: Unicode decimal digits, '-', '.', space.
NUMBERING = r"^[\p{Nd}\-. ]+"

# The strict triple pattern; (?s) and \z make Java match a whole line the way
# Python's fullmatch does.
CLEAN_PATTERN = r"(?s)^[^(]*\((.+)\)\s*-\s*\[:?([^\]]+)\]\s*->\s*\((.+)\)[\s.,;]*\z"


def relation_lines_clean(lines: DataFrame) -> DataFrame:
    """Drop lines equal to '' and remove leading numbering from the rest."""
    return lines.filter(F.col("line") != "").withColumn("line", F.regexp_replace("line", NUMBERING, ""))


def parse_literal(clean_lines: DataFrame) -> DataFrame:
    """Add ``src``, ``relation``, ``dst`` and ``reason`` (null when parsed).

    ``reason`` is ``no_arrow``, ``many_arrows`` or ``no_relation`` (one arrow
    but no '-' on its left).
    """
    parts = py_split(F.col("line"), "->")
    left = py_split(F.get(parts, 0), "-")
    n_parts = F.size(parts)
    reason = (
        F.when(n_parts < 2, F.lit("no_arrow"))
        .when(n_parts > 2, F.lit("many_arrows"))
        .when(F.size(left) < 2, F.lit("no_relation"))
    )
    ok = reason.isNull()
    return clean_lines.select(
        "*",
        F.when(ok, F.btrim(F.get(left, 0), F.lit("()"))).alias("src"),
        F.when(ok, F.btrim(F.get(left, 1), F.lit("[]"))).alias("relation"),
        F.when(ok, F.btrim(F.get(parts, 1), F.lit("()"))).alias("dst"),
        reason.alias("reason"),
    )


def triples_literal(clean_lines: DataFrame, keys=("answer_id", "fetch_id", "line_no")) -> DataFrame:
    parsed = parse_literal(clean_lines)
    return parsed.filter(F.col("reason").isNull()).select(*keys, "src", "relation", "dst")


def triple_rejects(clean_lines: DataFrame, keys=("answer_id", "fetch_id", "line_no")) -> DataFrame:
    parsed = parse_literal(clean_lines)
    return parsed.filter(F.col("reason").isNotNull()).select(*keys, "line", "reason")


def triples_clean(clean_lines: DataFrame, keys=("answer_id", "fetch_id", "line_no")) -> DataFrame:
    """Strict parse; lines that do not match as a whole are left out."""
    one_arrow = F.size(py_split(F.col("line"), "->")) == 2
    matched = F.col("line").rlike(CLEAN_PATTERN)
    df = clean_lines.filter(one_arrow & matched)
    return df.select(
        *keys,
        F.regexp_extract("line", CLEAN_PATTERN, 1).alias("src"),
        F.regexp_extract("line", CLEAN_PATTERN, 2).alias("relation"),
        F.regexp_extract("line", CLEAN_PATTERN, 3).alias("dst"),
    )


def triple_text(mode: str = "literal"):
    """The text of a triple for topic features.

    ``literal`` joins the parts with spaces and deletes every lowercase 'of',
    also inside words ('profit' becomes 'prit').  ``clean`` drops only the
    space-delimited word 'of'.
    """
    joined = F.concat_ws(" ", "src", "relation", "dst")
    if mode == "literal":
        return F.replace(joined, F.lit("of"), F.lit(""))
    if mode == "clean":
        words = F.filter(F.split(joined, " ", -1), lambda w: w != "of")
        return F.array_join(F.filter(words, lambda w: w != ""), " ")
    raise ValueError(f"unknown mode {mode!r}")


def triple_texts(triples: DataFrame, keys=("fetch_id", "line_no"), mode: str = "literal") -> DataFrame:
    return triples.select(*keys, triple_text(mode).alias("relations"))


def relation_lines_of(current: DataFrame) -> DataFrame:
    """Relation lines of the given (current) answers, with answer details."""
    return explode_relation_lines(current, ["fetch_id", "answer_id", "model", "answered_at"])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Clean and parse relation lines.

    Lines equal to '' get ``reason`` 'empty'; the rest are triples (``reason``
    null) or literal-parser rejects with their reason.
    """
    empty = F.col("line") == ""
    cleaned = lines.withColumn("empty", empty).withColumn("line", F.regexp_replace("line", NUMBERING, ""))
    parsed = parse_literal(cleaned)
    return parsed.withColumn("reason", F.when(F.col("empty"), F.lit("empty")).otherwise(F.col("reason")))


def triples_of(current: DataFrame) -> DataFrame:
    parsed = parse_lines(relation_lines_of(current))
    return parsed.filter(F.col("reason").isNull()).select(
        "fetch_id", "answer_id", "line_no", "src", "relation", "dst"
    )


def answers_to_triples(model_answers: DataFrame) -> DataFrame:
    """Triples parsed from each document's current answer: a bag, so the same
    triple from two lines or two documents appears twice."""
    return triples_of(current_answers(model_answers))


def extraction_yield_per_document(model_answers: DataFrame) -> DataFrame:
    """Per document: relation lines of its current answer, and how many were
    empty, became triples or were rejected (lines = empty + triples + rejected)."""
    cur = current_answers(model_answers)
    n_blocks = F.size(py_split(F.col("answer"), "\n\n"))
    docs = cur.select("fetch_id", "answer_id", (n_blocks >= 2).alias("ok"))
    parsed = parse_lines(relation_lines_of(cur))
    counts = parsed.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason") == "empty").alias("empty_lines"),
        F.count_if(F.col("reason").isNull()).alias("triples"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "empty")).alias("rejected"),
    )
    out = docs.join(counts, "fetch_id", "left")
    return out.select(
        "fetch_id",
        "answer_id",
        "ok",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("lines", "empty_lines", "triples", "rejected")],
    )


def entity_mentions_by_month(current: DataFrame) -> DataFrame:
    """Per entity and calendar month of ``answered_at`` (UTC),
    the documents whose current answer names it as subject or object.

    A document is counted once per entity however many of its triples name
    it: the (document, entity) pairs are made distinct first, so a hub named
    on a third of all lines still reaches the count as partial sums.
    """
    months = current.select("fetch_id", F.trunc(F.to_utc_timestamp("answered_at", F.current_timezone()), "month").alias("month"))
    named = triples_of(current).select("fetch_id", F.explode(F.array("src", "dst")).alias("id")).distinct()
    return named.join(months, "fetch_id").groupBy("id", "month").agg(F.count(F.lit(1)).alias("documents"))


def summary_entity_coverage(current: DataFrame) -> DataFrame:
    """Per current answer, how many of its triples' distinct entities its own
    summary mentions: a check that the relations restate the summary.

    An entity is mentioned when its name, lowercased and with '_' read as a
    space, occurs in the lowercased summary.  ``coverage`` is ``covered /
    entities``, null for an answer without triples.
    """
    from lexigraph.operators.answers import summary_expr

    docs = current.select("fetch_id", "answer_id", F.lower(summary_expr("answer")).alias("summary"))
    named = triples_of(current).select("fetch_id", F.explode(F.array("src", "dst")).alias("id")).distinct()
    hits = named.join(docs.select("fetch_id", "summary"), "fetch_id").select(
        "fetch_id", (F.instr("summary", F.lower(F.replace("id", F.lit("_"), F.lit(" ")))) > 0).alias("hit")
    )
    counts = hits.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("entities"), F.count_if("hit").alias("covered")
    )
    out = docs.join(counts, "fetch_id", "left").select(
        "fetch_id",
        "answer_id",
        F.coalesce("entities", F.lit(0)).cast("int").alias("entities"),
        F.coalesce("covered", F.lit(0)).cast("int").alias("covered"),
    )
    return out.withColumn("coverage", F.try_divide(F.col("covered").cast("double"), F.col("entities")))


def answer_drift_by_model(model_answers: DataFrame) -> DataFrame:
    """Per document answered by more than one model: for each other model,
    how many distinct edges (src, relation, dst) of the current answer that
    model's latest answer also states.

    One row per (document, other model).  ``edges`` and ``other_edges`` count
    the distinct edges of the current answer and of the other model's latest
    answer; ``shared`` those in both; ``agreement`` is ``shared / edges``,
    null when the current answer has no edges.

    Edges are compared by a join on (document, edge), so a document with
    very many edges spreads over many tasks, and each edge key holds at most
    one row per model.  No pairs of answers beyond (current, other) are
    formed.
    """
    latest = latest_answer_per_model(model_answers)
    newest = latest.groupBy("fetch_id").agg(F.max(F.struct("answered_at", "answer_id", "model")).alias("c"))
    cur = newest.select("fetch_id", F.col("c.answer_id").alias("answer_id"), F.col("c.model").alias("model"))
    others = latest.select(
        "fetch_id", F.col("answer_id").alias("other_answer_id"), F.col("model").alias("other_model")
    ).join(cur, "fetch_id").filter(F.col("other_answer_id") != F.col("answer_id"))

    edges = triples_of(latest).select("fetch_id", "answer_id", "src", "relation", "dst").distinct()
    sizes = edges.groupBy("fetch_id", "answer_id").agg(F.count(F.lit(1)).alias("n"))
    cur_edges = edges.join(cur.select("fetch_id", "answer_id"), ["fetch_id", "answer_id"], "left_semi").drop("answer_id")
    other_edges = edges.join(
        others.select("fetch_id", F.col("other_answer_id").alias("answer_id")), ["fetch_id", "answer_id"], "left_semi"
    ).withColumnRenamed("answer_id", "other_answer_id")
    shared = cur_edges.join(other_edges, ["fetch_id", "src", "relation", "dst"]).groupBy(
        "fetch_id", "other_answer_id"
    ).agg(F.count(F.lit(1)).alias("shared"))
    out = (
        others.join(sizes.withColumnRenamed("n", "edges"), ["fetch_id", "answer_id"], "left")
        .join(sizes.select("fetch_id", F.col("answer_id").alias("other_answer_id"), F.col("n").alias("other_edges")),
              ["fetch_id", "other_answer_id"], "left")
        .join(shared, ["fetch_id", "other_answer_id"], "left")
    )
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("edges", "other_edges", "shared")]
    out = out.select("fetch_id", "answer_id", "model", "other_answer_id", "other_model", *counts)
    return out.withColumn("agreement", F.try_divide(F.col("shared").cast("double"), F.col("edges")))
