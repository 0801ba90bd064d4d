"""Fingerprint documents by consistent weighted sampling.

A document is a bag of words, weighted by their counts.  For each of SAMPLES random
draws, every word gets a value from two gamma variables and a uniform one that
depend on the word alone, and from its weight; the least value of the document is
its sample.  Two documents have the same sample with a probability equal to the
generalised Jaccard similarity of their bags (sum of lesser over sum of greater
weights), so the share of equal samples estimates it.

The draws are tabulated for WORD_CLASSES classes of words by hash, a table of fixed
size.  Two different words share a class once in WORD_CLASSES pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.llm.repeats import bucket_bits, stored

SAMPLES = 32
#: Samples that one row computes.  Java compiles only short methods,
#: so the code that Spark generates for a row must stay short.
ROW_SAMPLES = 4
WORD_CLASSES = 1 << 16
#: The class of texts without words.
NO_WORD = WORD_CLASSES
#: Ids of one stretch of neighbouring documents, as a power of two.
STRETCH_BITS = 10


def _uniform(seed: Column) -> Column:
    bits = F.xxhash64("class", seed).bitwiseAND(F.lit((1 << 52) - 1))
    return (bits + 0.5) / float(1 << 52)


def _draws(spark: SparkSession, samples: int) -> DataFrame:
    """For each class, one array ``draws`` with three numbers for each sample:
    gamma(2, 1), the log of another gamma(2, 1), and uniform."""
    seed = lambda k, i: k * 5 + i
    sample = lambda k: F.array(
        -F.log(_uniform(seed(k, 0)) * _uniform(seed(k, 1))),
        F.log(-F.log(_uniform(seed(k, 2)) * _uniform(seed(k, 3)))),
        _uniform(seed(k, 4)),
    )
    classes = spark.range(WORD_CLASSES + 1).select(F.col("id").cast("int").alias("class"))
    draws = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(samples - 1)), sample))
    return classes.select("class", draws.cast("array<float>").alias("draws"))


def _signatures(texts: DataFrame, keys: list[str], samples: int) -> DataFrame:
    """``signature`` (an array of sample values) of each row's ``text``, in parts."""
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    words = F.when(F.size(words) > 0, words).otherwise(F.array(F.lit("")))
    of_word = F.when(F.col("word") == "", NO_WORD).otherwise(F.pmod(F.xxhash64("word"), F.lit(WORD_CLASSES))).cast("int")
    bags = texts.select(*keys, F.explode(words).alias("word")).groupBy(*keys, of_word.alias("class")).count()
    drawn = bags.select(*keys, "class", F.log("count").alias("weight")).join(F.broadcast(_draws(texts.sparkSession, samples)), "class")
    drawn = drawn.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(samples // ROW_SAMPLES - 1))))
    least = []
    for k in range(ROW_SAMPLES):
        r, c, b = (F.get("draws", (F.col("part") * ROW_SAMPLES + k) * 3 + i) for i in range(3))
        least.append(F.min(c - r * (F.floor(F.col("weight") / r + b) - b + 1)).alias(f"s{k}"))
    return drawn.groupBy(*keys, "part").agg(*least).select(*keys, "part", F.array(*(F.col(f"s{k}") for k in range(ROW_SAMPLES))).alias("signature"))


def likeness(x: Column, y: Column) -> Column:
    """The share of equal samples of two signatures."""
    return F.aggregate(F.zip_with(x, y, lambda a, b: (a == b).cast("double")), F.lit(0.0), lambda total, same: total + same) / F.size(x)


def _printed(signature: Column) -> Column:
    """Four hexadecimal digits for each sample."""
    return F.array_join(F.transform(signature, lambda s: F.right(F.lower(F.hex(F.xxhash64(s))), F.lit(4))), "")


def with_next(docs: DataFrame) -> DataFrame:
    """Stretches of neighbouring documents, each ending with a guest: the first of the next.

    Columns ``stretch, guest, doc_id, text``.  After the last document comes the first.
    Stretches hold at most 2^STRETCH_BITS ids, so no task sees more in order."""
    docs = docs.select(F.shiftright("doc_id", STRETCH_BITS).alias("stretch"), F.lit(False).alias("guest"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.where("doc_id is not null")
    heads = docs.groupBy("stretch").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("stretch")
    follows = F.coalesce(F.lead("first").over(order), F.first("first").over(order))
    guests = stored(heads.select(F.col("stretch").alias("host"), follows.alias("doc_id")), "guests")
    guests = docs.drop("stretch").join(guests, "doc_id").select(F.col("host").alias("stretch"), F.lit(True).alias("guest"), "doc_id", "text")
    return docs.unionAll(guests)


def fingerprint_edits(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprint each document and an edited copy, whose last quarter is replaced by the
    start of the next document by doc_id.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``: the last two compare the document's fingerprint with
    those of the edited copy and the next document.  Null texts count as empty; texts
    without words are all alike.  doc_id is an integer and unique; rows without one
    are left out.  Other columns are ignored.
    """
    order = Window.partitionBy("stretch").orderBy("guest", "doc_id")
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.left("text", size - quarter), F.left(F.col("next"), quarter))
    # What follows is keyed by stretch and stays where this one shuffle put it.
    tasks = 1 << bucket_bits(docs)
    texts = with_next(docs).repartition(tasks, "stretch").withColumn("next", F.coalesce(F.lead("text").over(order), F.lit("")))
    texts = texts.select("stretch", "guest", "doc_id", "text", F.when(~F.col("guest"), edited).alias("edited"))
    both = texts.select("stretch", "guest", "doc_id", F.posexplode(F.array("text", "edited")).alias("version", "text")).where("text is not null")
    signed = _signatures(both, ["stretch", "guest", "doc_id", "version"], samples)

    def whole(version: int) -> Column:
        parts = range(samples // ROW_SAMPLES)
        return F.concat(*(F.max(F.when((F.col("version") == version) & (F.col("part") == p), F.col("signature"))) for p in parts))

    pairs = signed.groupBy("stretch", "guest", "doc_id").agg(whole(0).alias("own"), whole(1).alias("changed"))
    pairs = stored(pairs.withColumn("following", F.lead("own").over(order)).where("not guest"), "signatures")
    facts = texts.where("not guest").select("doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    return facts.join(pairs, "doc_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        _printed(F.col("own")).alias("fingerprint"),
        _printed(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they tell edits from other texts."""
    return fingerprint_edits(spark.read.parquet(f"{base_dir}/documents.parquet"))
