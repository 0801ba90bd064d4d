"""Operators over stored model answers.

An answer is meant to hold a summary block and a relation block separated by
a blank line.  Blocks are the pieces of the answer split on the exact
two-character sequence LF LF; a block's first line is a heading and is
dropped.  Everything here is a column expression or a keyed aggregate, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.text import py_split, py_words

BLOCK_SEP = "\n\n"
LINE_SEP = "\n"


def distinct_answers(model_answers: DataFrame) -> DataFrame:
    """One row per ``answer_id``; rows stored twice are identical copies."""
    return model_answers.dropDuplicates(["answer_id"])


def answer_blocks(answer="answer"):
    return py_split(F.col(answer) if isinstance(answer, str) else answer, BLOCK_SEP)


def with_blocks(answers: DataFrame) -> DataFrame:
    """Add ``n_blocks`` (0 for a failed call) and ``ok`` (two or more blocks)."""
    blocks = answer_blocks("answer")
    n_blocks = F.when(F.col("answer").isNull(), F.lit(0)).otherwise(F.size(blocks))
    return answers.withColumn("n_blocks", n_blocks.cast("int")).withColumn("ok", F.col("n_blocks") >= 2)


def answer_triage(model_answers: DataFrame) -> DataFrame:
    """Mark each answer usable for relation extraction (``ok``) or give a
    reason: ``call_failed`` for a null answer, else ``no_relation_block``."""
    df = with_blocks(distinct_answers(model_answers))
    reason = (
        F.when(F.col("ok"), F.lit(None).cast("string"))
        .when(F.col("answer").isNull(), F.lit("call_failed"))
        .otherwise(F.lit("no_relation_block"))
    )
    return df.select("answer_id", "fetch_id", "ok", reason.alias("reason"), "n_blocks")


def summary_expr(answer="answer"):
    """Lines of the first block after its heading line, joined by LF."""
    lines = py_split(F.get(answer_blocks(answer), 0), LINE_SEP)
    return F.array_join(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), LINE_SEP)


def answer_summaries(model_answers: DataFrame) -> DataFrame:
    """The summary of every stored answer (the word limit is not enforced)."""
    df = distinct_answers(model_answers).filter(F.col("answer").isNotNull())
    return df.select("answer_id", "fetch_id", summary_expr("answer").alias("summary"))


def relation_line_array(answer="answer"):
    """Lines of the second block after its heading; empty with no second block."""
    blocks = answer_blocks(answer)
    lines = py_split(F.get(blocks, 1), LINE_SEP)
    return F.when(
        F.size(blocks) >= 2, F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1)))
    ).otherwise(F.array().cast("array<string>"))


def explode_relation_lines(answers: DataFrame, keep: list[str]) -> DataFrame:
    """One row per relation line: ``keep`` columns, ``line_no`` (1-based), ``line``."""
    exploded = answers.select(*keep, F.posexplode(relation_line_array("answer")).alias("pos", "line"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def answer_relation_lines(model_answers: DataFrame) -> DataFrame:
    """Flatten the relation block of every stored answer into numbered lines."""
    df = distinct_answers(model_answers).filter(F.col("answer").isNotNull())
    return explode_relation_lines(df, ["answer_id", "fetch_id"])


def current_answers(model_answers: DataFrame) -> DataFrame:
    """Each document's current answer: the latest stored non-null answer by
    ``answered_at``, ties to the greater ``answer_id``.

    ``calls`` counts the document's distinct calls, failed ones included.

    Two keyed aggregates, both combined map-side: first one row per stored
    call (``fetch_id``, ``answer_id``), which collapses copies and spreads a
    document with very many calls over many tasks; then the latest call per
    document, where each task sends at most one candidate per document.  The
    result is hash-partitioned by ``fetch_id`` for the joins that follow.
    """
    pick = F.when(
        F.col("answer").isNotNull(),
        F.struct("answered_at", "answer_id", "model", "answer"),
    )
    per_call = model_answers.groupBy("fetch_id", "answer_id").agg(F.max(pick).alias("cur"))
    agg = per_call.groupBy("fetch_id").agg(F.max("cur").alias("cur"), F.count(F.lit(1)).alias("calls"))
    return agg.filter(F.col("cur").isNotNull()).select(
        "fetch_id",
        F.col("cur.answer_id").alias("answer_id"),
        F.col("cur.model").alias("model"),
        F.col("cur.answered_at").alias("answered_at"),
        F.col("cur.answer").alias("answer"),
        "calls",
    )


def latest_answer_per_model(model_answers: DataFrame) -> DataFrame:
    """Each (document, model)'s latest stored non-null answer by
    ``answered_at``, ties to the greater ``answer_id``.

    Built like ``current_answers``: one row per stored call first, then one
    per (document, model), both aggregates combined map-side.  The current
    answer of a document is the latest of these rows.
    """
    pick = F.when(F.col("answer").isNotNull(), F.struct("answered_at", "answer_id", "answer"))
    per_call = model_answers.groupBy("fetch_id", "model", "answer_id").agg(F.max(pick).alias("cur"))
    agg = per_call.groupBy("fetch_id", "model").agg(F.max("cur").alias("cur"))
    return agg.filter(F.col("cur").isNotNull()).select(
        "fetch_id",
        F.col("cur.answer_id").alias("answer_id"),
        "model",
        F.col("cur.answered_at").alias("answered_at"),
        F.col("cur.answer").alias("answer"),
    )


def summary_length_check(model_answers: DataFrame, limit: int = 128) -> DataFrame:
    """Check each summary against the requested word limit."""
    s = answer_summaries(model_answers)
    words = F.size(py_words("summary"))
    return s.select(
        "answer_id",
        "fetch_id",
        words.cast("int").alias("words"),
        (words > limit).alias("over_limit"),
        (F.col("summary") == "").alias("empty"),
    )


def answer_health_by_model(model_answers: DataFrame) -> DataFrame:
    """Per model: calls, failures, empty and truncated answers, answers usable
    for relations, documents and completion tokens."""
    df = with_blocks(distinct_answers(model_answers))
    return df.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("answer").isNull()).alias("failed"),
        F.count_if(F.col("answer") == "").alias("empty"),
        F.count_if(F.col("finish_reason") == "length").alias("truncated"),
        F.count_if(F.col("ok")).alias("usable"),
        F.count_distinct("fetch_id").alias("documents"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("bigint").alias("tokens"),
    )
