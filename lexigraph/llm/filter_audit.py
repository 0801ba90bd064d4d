"""Find out what each quality filter of a corpus does beside the others.

Filters are usually measured one by one, but what a filter removes depends on the
filters that ran before it.  Each document is reduced to the set of filters that it
fails, such as ``ACE``.  A corpus has at most 32 such sets for each part, and every
count, for every order of the filters, follows from their sizes.

The filter for copies needs the rest of the corpus.  A document fails it if the table
of repeated texts holds its text with a smaller doc_id: a left-semi join on a hash, the
text itself and the doc_id.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.spreading import spread

#: Each filter's letter, and what its name in a report would be.
FILTERS = {
    "A": "under 200 words",
    "B": "under half of the words distinct",
    "C": "over 2 % capitals A to Z",
    "D": "a character of #$%&*|",
    "E": "text of an earlier document",
}
ORDERS = ["".join(order) for order in itertools.permutations(FILTERS)]


def _own_failures() -> Column:
    """Letters of the filters A to D that a row's ``text`` fails."""
    spaced = F.translate("text", "\t\n\x0b\x0c\r", "     ")
    words = F.array_remove(F.split(spaced, " "), "")
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 2 < F.size(words),
        "C": capitals * 100 > F.length("text") * 2,
        "D": F.length(F.translate("text", "#$%&*|", "")) < F.length("text"),
    }
    return F.concat(*(F.when(failed, letter).otherwise("") for letter, failed in fails.items()))


def copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` of each document whose text also has a smaller doc_id."""
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    texts = hashed.groupBy("hash", "text").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = texts.where("first < last").select("hash", F.col("text").alias("same"), "first")
    later, earlier = spread(hashed, repeated, ["hash"], ["doc_id"])
    later, earlier = later.alias("later"), earlier.alias("earlier")
    same = "later.hash = earlier.hash and later.salt = earlier.salt and later.text = earlier.same and earlier.first < later.doc_id"
    return later.join(earlier, F.expr(same), "left_semi").select("doc_id")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed`` for each document: its source and the letters of the
    filters that it fails, in order.

    Null texts are empty and fail A.  A null source is the part ''.  Rows without a
    doc_id are left out.  Rows that share one count as one document: of the greatest
    source among them, failing what any of them fails.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    own = docs.select("doc_id", "part", _own_failures().alias("letters"))
    ids = own.unionAll(copies(docs).select("doc_id", F.lit(None).alias("part"), F.lit("E").alias("letters")))
    failed = F.concat(*(F.when(F.bool_or(F.col("letters").contains(letter)), letter).otherwise("") for letter in FILTERS))
    return ids.groupBy("doc_id").agg(F.max("part").alias("part"), failed.alias("failed"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every part, every order of the five filters and every step.

    Columns: part, filter_order, step, and as counts of documents kept (after the step),
    removed (by it), redundant (fail its filter, but were removed before), unique_fails
    (fail its filter only), good_lost and toxic_lost (removed by it, labelled so), and
    shapley (removed by its filter, over all orders).  See ``failed_filters`` for nulls.
    ``labels`` has doc_id, quality and toxic; of several rows of one doc_id, any that
    is 1 counts.  Without documents there are no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    sets = failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "failed")
    sets = sets.agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    steps = sets.withColumn("filter_order", F.explode(F.lit(ORDERS))).withColumn("step", F.explode(F.lit([1, 2, 3, 4, 5])))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    before = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    steps = steps.withColumn("fails", F.contains("failed", letter))
    steps = steps.withColumn("gone", F.exists(F.split(before, ""), lambda c: (c != "") & F.contains("failed", c)))
    falls = F.col("fails") & ~F.col("gone")

    def total(counted: Column, of: Column = F.col("n")) -> Column:
        return F.sum(F.when(counted, of).otherwise(0))

    # A document that fails n filters is removed by each of them in one order out of n.
    orders = F.lit(len(ORDERS)) / F.length("failed")
    return steps.groupBy("part", "filter_order", F.col("step").cast("int").alias("step")).agg(
        total(~F.col("fails") & ~F.col("gone")).alias("kept"),
        total(falls).alias("removed"),
        total(F.col("fails") & F.col("gone")).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"),
        total(falls, F.col("good")).alias("good_lost"),
        total(falls, F.col("toxic")).alias("toxic_lost"),
        total(F.col("fails"), (F.col("n") * orders).cast("long")).alias("shapley"),
    )


def filter_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How five quality filters interact on the stored documents."""
    tables = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    return filter_interactions(*tables)
