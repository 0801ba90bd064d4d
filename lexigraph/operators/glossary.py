"""A glossary: each concept's own page in short, with its best attested facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.operators.answers import summary_expr, with_blocks
from lexigraph.operators.graph import EDGE_KEY

#: Facts that an entry shows.
SHOWN_FACTS = 10
FACT = "struct<src:string,relation:string,dst:string,documents:bigint>"


def concept_key(name) -> Column:
    """A name's letters and numbers in lower case; spellings of one concept share them."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", "")


def concept_pages(replay: DataFrame, current: DataFrame) -> DataFrame:
    """``concept_key, entity, summary, pages``: the latest summary of each concept with a page
    of its own, and how many fetches of such pages have one.

    ``replay`` are routed manifest lines with their fetch, ``current`` the documents'
    current answers; those without a relation block don't count.
    """
    accepted = with_blocks(current).where("ok").select("fetch_id", summary_expr("answer").alias("summary"))
    records = replay.where("usable").select("line_no", "entity", "fetch_id", "fetched_at").join(accepted, "fetch_id")
    keyed = records.withColumn("concept_key", concept_key(F.regexp_replace("entity", "(?s)[?#].*", ""))).where("concept_key <> ''")
    latest = F.max(F.struct("fetched_at", "fetch_id", -F.col("line_no"), "entity", "summary")).alias("latest")
    entries = keyed.groupBy("concept_key").agg(latest, F.count_distinct("fetch_id").alias("pages"))
    return entries.select("concept_key", "latest.entity", "latest.summary", "pages")


def concept_facts(stored_relations: DataFrame, triples: DataFrame, n: int = SHOWN_FACTS) -> DataFrame:
    """``concept_key, n_facts, facts``: how many edges each concept has, and the ``n`` that
    most documents state, ties by the names' code points."""
    stored = stored_relations.select(*EDGE_KEY, F.lit(None).cast("long").alias("fetch_id"))
    edges = stored.unionByName(triples.select(*EDGE_KEY, "fetch_id")).groupBy(*EDGE_KEY).agg(F.count_distinct("fetch_id").alias("documents"))
    ends = F.array_distinct(F.array(concept_key("src"), concept_key("dst")))
    facts = edges.select(F.explode(ends).alias("concept_key"), *EDGE_KEY, "documents")
    # Each task passes on only its own n best facts of a concept.
    rank = F.row_number().over(Window.partitionBy("concept_key").orderBy(F.desc("documents"), *EDGE_KEY))
    best = facts.withColumn("rank", rank).where(F.col("rank") <= n)
    ranked = F.sort_array(F.collect_list(F.struct("rank", F.struct(*EDGE_KEY, "documents").alias("fact"))))
    shown = best.groupBy("concept_key").agg(F.transform(ranked, lambda r: r["fact"]).alias("facts"))
    return facts.groupBy("concept_key").agg(F.count("*").alias("n_facts")).join(shown, "concept_key")


def glossary(pages: DataFrame, facts: DataFrame) -> DataFrame:
    """Entries of all concepts with a page; those without facts get an empty list."""
    entries = pages.join(facts, "concept_key", "left")
    none = F.array().cast(f"array<{FACT}>")
    return entries.select("concept_key", "entity", "summary", "pages", F.coalesce("n_facts", F.lit(0)).cast("long").alias("n_facts"), F.coalesce("facts", none).alias("facts"))
