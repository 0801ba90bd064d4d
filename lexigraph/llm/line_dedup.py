"""Remove runs of lines that stand earlier in the corpus.

A run repeats if it has RUN_LINES lines, or fewer that hold LONG_WORDS words
together, so that a passage counts however it is broken into lines.  A text of fewer
lines also repeats as a whole.  All such windows are grouped by hashes of their lines.
Before that, windows whose least line hash no other window has are left out, since
equal windows share it.  Neighbouring windows that repeat merge into one run.  The
first place of a run keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.repeats import stored

RUN_LINES = 3
#: Words from which fewer lines are a run too.
LONG_WORDS = 50
_BLANK = (1 << 63) - 1


def _hash(line: Column) -> Column:
    bare = F.btrim(line, F.lit(" \t\r"))
    return F.when(bare == "", F.lit(_BLANK)).otherwise(F.xxhash64(bare))


def _words(line: Column) -> Column:
    return F.size(F.array_remove(F.split(line, r"[\x20\x09-\x0D]+"), ""))


def _windows(docs: DataFrame, run: int) -> DataFrame:
    """Each window that may repeat: its start, lines, fingerprint and two hashes."""
    lines = F.split("text", "\n")
    hashed = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", F.transform(lines, _hash).alias("lines"), F.transform(lines, _words).alias("words"))

    def window(at: Column, length: Column, own: Column, *kind: Column) -> Column:
        return F.struct(at.alias("start"), length.alias("length"), F.array_min(own).alias("fingerprint"), F.xxhash64(own, *kind).alias("key"), F.hash(own, *kind).alias("check"))

    def windows(length: int) -> Column:
        starts = F.slice(F.sequence(F.lit(1), F.size("lines")), 1, F.greatest(F.size("lines") - length + 1, F.lit(0)))
        if length < run:
            starts = F.filter(starts, lambda at: sum(F.get("words", at - 1 + k) for k in range(length)) >= LONG_WORDS)
        return F.transform(starts, lambda at: window(at, F.lit(length), F.slice("lines", at, length)))

    whole = F.array(window(F.lit(1), F.size("lines"), F.col("lines"), F.lit("whole text")))
    short = F.filter(whole, lambda _: F.size("lines") < run)
    return hashed.select("doc_id", F.inline(F.concat(short, *(windows(k) for k in range(1, run + 1))))).where(F.col("fingerprint") != _BLANK)


def remove_repeated_lines(docs: DataFrame, run: int = RUN_LINES) -> DataFrame:
    """``docs`` with ``text`` freed of repeated runs, and ``n_lines, n_removed``.

    A line goes if a window around it already started in a document with a smaller
    doc_id, or earlier in the same one.  Windows have ``run`` lines, or fewer with
    LONG_WORDS words together; a text of fewer lines is also compared as a whole with
    other such texts.  Lines are compared without blanks at their ends; windows of
    blank lines alone never repeat.  Windows are judged on the input.  Null and empty
    texts and rows without doc_id stay as they are.  Columns named n_lines or n_removed
    are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    windows = stored(_windows(docs, run), "line_windows")
    repeated = stored(windows.groupBy("fingerprint").count().where("count > 1").drop("count"), "fingerprints")
    near = windows.join(repeated, "fingerprint", "left_semi")
    first = near.groupBy("key", "check").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").drop("n"), "first_windows")
    later = near.join(first, ["key", "check"]).where(F.struct("doc_id", "start") > F.col("first"))
    later = later.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list(F.expr("sequence(start, start + length - 1)")))).alias("_gone"))

    lines = F.split("text", "\n")
    kept = F.when(F.col("_gone").isNotNull(), F.filter(lines, lambda line, at: ~F.array_contains("_gone", at + 1)))
    joined = docs.join(later, "doc_id", "left").withColumn("_kept", kept)
    size = F.coalesce(F.size(lines), F.lit(0)).cast("long")
    return joined.select(
        *(F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")).alias(c) if c.lower() == "text" else F.col(f"`{c}`") for c in docs.columns),
        F.when(F.col("text").isNull(), 0).otherwise(size).alias("n_lines"),
        F.when(F.col("_kept").isNull(), 0).otherwise(size - F.size("_kept")).cast("long").alias("n_removed"),
    )


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses to earlier places, and a digest of the rest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
