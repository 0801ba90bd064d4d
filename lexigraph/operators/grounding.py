"""Tie the graph back to the pages: which concepts a text names, and which triples it bears out.

Names and texts are compared as sequences of words, so case and the kind of separator
don't matter: ``Benchmark_Rate`` is found in "the benchmark rate", and ``rate`` is not
found in "corporate".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.spreading import spread
from lexigraph.functions.text import col_


def name_words(text) -> Column:
    """The words of a string: runs of Unicode letters and numbers, lowercased."""
    return F.regexp_extract_all(F.lower(col_(text)), F.lit(r"[\p{L}\p{N}]+"), 0)


def concepts(vertices: DataFrame) -> DataFrame:
    """``concept, n_words`` for each distinct word sequence of the vertex names (column id)."""
    named = vertices.select(name_words("id").alias("words")).where(F.size("words") > 0)
    return named.select(F.array_join("words", " ").alias("concept"), F.size("words").alias("n_words")).distinct()


def concept_mentions(documents: DataFrame, vertices: DataFrame) -> DataFrame:
    """``fetch_id, concept, mentions``: how often each text names each concept.

    Every place counts where a concept's words stand one after another, also within or
    across other finds.  From each place of a text, only word sequences of lengths that
    concepts have are looked up.  A concept that most pages name is dealt over several
    tasks.  ``documents`` has one row for each fetch_id, with its text.
    """
    known = concepts(vertices)
    lengths = sorted(row["n_words"] for row in known.select("n_words").distinct().collect())
    if not lengths:
        return documents.select("fetch_id", F.lit("").alias("concept"), F.lit(0).cast("long").alias("mentions")).limit(0)
    texts = documents.select("fetch_id", name_words("text").alias("words"))
    from_place = lambda at: F.transform(F.filter(F.lit(lengths), lambda n: n <= F.size("words") - at), lambda n: F.array_join(F.slice("words", at + 1, n), " "))
    sequences = F.flatten(F.transform("words", lambda _, at: from_place(at)))
    found = texts.select("fetch_id", F.explode(sequences).alias("concept"))
    found, known = spread(found, known.select("concept"), ["concept"], ["fetch_id"])
    return found.join(known, ["concept", "salt"]).groupBy("fetch_id", "concept").agg(F.count("*").alias("mentions"))


def stated_mentions(documents: DataFrame, vertices: DataFrame, triples: DataFrame) -> DataFrame:
    """``concept_mentions`` with ``stated``: whether a triple of that page names the concept too."""
    ends = triples.select("fetch_id", F.explode(F.array("src", "dst")).alias("name"))
    stated = ends.select("fetch_id", F.array_join(name_words("name"), " ").alias("concept"), F.lit(True).alias("stated")).distinct()
    out = concept_mentions(documents, vertices).join(stated, ["fetch_id", "concept"], "left")
    return out.select("fetch_id", "concept", "mentions", F.coalesce("stated", F.lit(False)).alias("stated"))


def ground_triples(triples: DataFrame, documents: DataFrame) -> DataFrame:
    """Triples with ``subject_in_text`` and ``object_in_text``: whether the page names each end.

    An end without words is in no text.  Both are null if ``documents`` lacks the
    fetch_id.  The triples of a page meet its text once, as one list.
    """
    padded = lambda text: F.concat(F.lit(" "), F.array_join(name_words(text), " "), F.lit(" "))
    columns = [c for c in triples.columns if c != "fetch_id"]
    lists = triples.groupBy("fetch_id").agg(F.collect_list(F.struct(*columns)).alias("triples"))
    texts = documents.select("fetch_id", padded("text").alias("words"))

    def within(end: Column) -> Column:
        return F.when(F.col("words").isNotNull(), (F.size(name_words(end)) > 0) & F.contains("words", padded(end)))

    checked = F.transform("triples", lambda t: F.struct(*(t[c].alias(c) for c in columns), within(t["src"]).alias("subject_in_text"), within(t["dst"]).alias("object_in_text")))
    return lists.join(texts, "fetch_id", "left").select("fetch_id", F.inline(checked))
