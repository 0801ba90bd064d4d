"""Extraction jobs over stored pages, and the per-site records built from them.

A page is parsed once, in one ``mapInArrow`` pass that yields the features a job needs
(title, wiki paragraphs, list texts, article candidates).  The choices
between candidates, the length filter and the joins to manifest lines are
column expressions afterwards.  Pages are de-duplicated by ``fetch_id``
before the Python stage so a page stored twice is parsed once; the
de-duplication combines map-side, so even a page copied very many times
sends one copy per map task to the shuffle.  Only the two columns the parser
needs cross into Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions import html as html_rules
from lexigraph.operators.crawl import bodies, crawl_replay, distinct_bodies
from lexigraph.operators.manifest import WIKI, seed_entities
from lexigraph.session import cut_lineage, python_stage_partitions, ship_by_value

# Related entity names are list texts of this many code points, inclusive.
RELATED_MIN_CHARS = 5
RELATED_MAX_CHARS = 14


def page_features(pages: DataFrame, names=tuple(html_rules.FEATURES)) -> DataFrame:
    """Parse each distinct page (``fetch_id``, ``html``) into the named features."""
    return _parsed(distinct_bodies(pages), names)


def _parsed(pages: DataFrame, names=tuple(html_rules.FEATURES)) -> DataFrame:
    ship_by_value(html_rules)
    n = python_stage_partitions(pages.sparkSession)
    return pages.repartition(n, "fetch_id").mapInArrow(html_rules.feature_batches(names), html_rules.feature_schema(names))


def wiki_content_expr():
    """Each paragraph's line text followed by a newline, all concatenated."""
    paras = F.coalesce(F.col("wiki_paragraphs"), F.array().cast("array<string>"))
    return F.array_join(F.transform(paras, lambda p: F.concat(p, F.lit("\n"))), "")


def related_entities_expr(min_chars: int = RELATED_MIN_CHARS, max_chars: int = RELATED_MAX_CHARS):
    return F.filter(F.col("list_texts"), lambda t: F.length(t).between(min_chars, max_chars))


def article_choice_expr():
    """(article, extracted_from) by the fallback order: first ``<article>``,
    else first ``div.content``, else all paragraphs joined by a space, else ''."""
    return (
        F.when(F.col("article").isNotNull(), F.struct(F.col("article").alias("text"), F.lit("article").alias("rule")))
        .when(F.col("div_content").isNotNull(), F.struct(F.col("div_content").alias("text"), F.lit("div").alias("rule")))
        .when(
            F.size("paragraphs") > 0,
            F.struct(F.array_join("paragraphs", " ").alias("text"), F.lit("paragraphs").alias("rule")),
        )
        .otherwise(F.struct(F.lit("").alias("text"), F.lit("none").alias("rule")))
    )


def wiki_paragraph_content(fetched_pages: DataFrame) -> DataFrame:
    feats = page_features(fetched_pages, ["wiki_paragraphs"])
    content = wiki_content_expr()
    return feats.select("fetch_id", content.alias("content"), F.length(content).cast("int").alias("n_chars"))


def page_list_texts(fetched_pages: DataFrame) -> DataFrame:
    feats = page_features(fetched_pages, ["list_texts"])
    exploded = feats.select("fetch_id", F.posexplode("list_texts").alias("pos", "list_text"))
    return exploded.select("fetch_id", (F.col("pos") + 1).cast("int").alias("list_no"), "list_text")


def wiki_related_entities(fetched_pages: DataFrame) -> DataFrame:
    feats = page_features(fetched_pages, ["list_texts"])
    return feats.select("fetch_id", related_entities_expr().alias("related_entities"))


def page_titles(fetched_pages: DataFrame) -> DataFrame:
    feats = page_features(fetched_pages, ["title"])
    return feats.select("fetch_id", F.coalesce("title", F.lit("")).alias("title"))


def article_texts(fetched_pages: DataFrame) -> DataFrame:
    feats = page_features(fetched_pages, ["article", "div_content", "paragraphs"])
    choice = article_choice_expr()
    return feats.select("fetch_id", choice["text"].alias("article"), choice["rule"].alias("extracted_from"))


RECORD_COLUMNS = [
    "line_no", "source", "entity", "url", "fetch_id", "title", "text", "related_entities", "extracted_from",
]


def records_from_replay(replay: DataFrame, fetched_pages: DataFrame | None = None) -> DataFrame:
    """One record per replayed line with a usable fetch, by its site's rules.

    Wiki records hold the paragraph content and related entities; reference
    site records hold the title and article text with the rule that produced
    it.  Each page is parsed once however many lines share it.  Without an
    ``html`` column in ``replay``, bodies of the usable fetches are read from
    ``fetched_pages``.
    """
    usable = replay.filter(F.col("usable"))
    if "html" in replay.columns:
        pages = distinct_bodies(usable.select("fetch_id", "html"))
        usable = usable.drop("html")
    else:
        pages = bodies(fetched_pages, usable)
    return site_records(usable, site_texts(pages))


def site_texts(pages: DataFrame) -> DataFrame:
    """What the rules of both sites find on each page (``fetch_id``, ``html``)."""
    return _parsed(pages).select(
        "fetch_id",
        F.coalesce("title", F.lit("")).alias("title"),
        wiki_content_expr().alias("content"),
        related_entities_expr().alias("related_entities"),
        article_choice_expr().alias("choice"),
    )


def site_records(lines: DataFrame, texts: DataFrame, on=("fetch_id",)) -> DataFrame:
    """``lines`` (with ``fetch_id`` and ``source``) with the fields that their site's rules
    take from ``site_texts``."""
    # The lines are held and the texts stream past them: a merge join would sort the texts.
    joined = lines.hint("shuffle_hash").join(texts, list(on))
    wiki = F.col("source") == WIKI
    return joined.select(
        *lines.columns,
        F.when(~wiki, F.col("title")).alias("title"),
        F.when(wiki, F.col("content")).otherwise(F.col("choice.text")).alias("text"),
        F.when(wiki, F.col("related_entities")).alias("related_entities"),
        F.when(~wiki, F.col("choice.rule")).alias("extracted_from"),
    )


def crawl_to_records(manifest: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Route manifest lines, replay the stored crawl and extract one record
    per line with a usable fetch.

    The replay (one small row per manifest line, no bodies) is materialised
    once: it feeds both the records and the choice of bodies to read, and
    building it scans the crawl log, page-body column included.
    """
    replay = cut_lineage(crawl_replay(seed_entities(manifest), fetched_pages, with_html=False))
    return records_from_replay(replay, fetched_pages).select(*RECORD_COLUMNS)


def crawled_documents(manifest: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """``document_corpus`` of the records of ``crawl_to_records``.

    Each fetch's first line is chosen before pages are parsed, so no text is aggregated."""
    replay = crawl_replay(seed_entities(manifest), fetched_pages, with_html=False)
    first = F.min(F.struct("line_no", "source", "entity")).alias("r")
    lines = replay.filter(F.col("usable")).groupBy("fetch_id").agg(first, F.count(F.lit(1)).alias("n_lines"))
    lines = cut_lineage(lines.select("fetch_id", "r.source", "r.entity", F.lit(True).alias("usable"), "n_lines"))
    return records_from_replay(lines, fetched_pages).select(
        "fetch_id", "source", "entity", "title", "text", "related_entities", "extracted_from", "n_lines"
    )


def record_keys(manifest: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """The keys of the records of ``crawl_to_records`` without parsing a page:
    every routed line with a usable fetch gets exactly one record, so jobs
    that need only a record's line, site, entity or fetch skip the HTML stage
    and never read a page body beyond its null check."""
    replay = crawl_replay(seed_entities(manifest), fetched_pages, with_html=False)
    return replay.filter(F.col("usable")).select("line_no", "source", "entity", "url", "fetch_id")


def document_sources(keys: DataFrame) -> DataFrame:
    """Per distinct fetch of ``record_keys``: the site and entity of its first
    line, as in ``document_corpus``, and ``n_lines``."""
    first = F.min(F.struct("line_no", "source", "entity"))
    agg = keys.groupBy("fetch_id").agg(first.alias("r"), F.count(F.lit(1)).alias("n_lines"))
    return agg.select("fetch_id", "r.source", "r.entity", F.col("n_lines").cast("bigint"))


def unusable_lines(manifest: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Routed lines set aside because their replayed fetch is not usable."""
    replay = crawl_replay(seed_entities(manifest), fetched_pages, with_html=False)
    return replay.filter(~F.col("usable")).select("line_no", "source", "entity", "fetch_url", "fetch_id", "status", "error")


def document_corpus(records: DataFrame) -> DataFrame:
    """One document per distinct fetch: the fields of its first record (by
    line number) and ``n_lines``, the records sharing it."""
    first = F.min(
        F.struct("line_no", "source", "entity", "title", "text", "related_entities", "extracted_from")
    )
    agg = records.groupBy("fetch_id").agg(first.alias("r"), F.count(F.lit(1)).alias("n_lines"))
    return agg.select(
        "fetch_id",
        *[F.col(f"r.{c}").alias(c) for c in ("source", "entity", "title", "text", "related_entities", "extracted_from")],
        F.col("n_lines").cast("bigint"),
    )


def wiki_content_length_stats(records: DataFrame) -> DataFrame:
    """Count, total and mean content length of wiki records (one per line)."""
    wiki = records.filter(F.col("source") == WIKI)
    return wiki.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("bigint").alias("total_chars"),
        F.avg(F.length("text")).cast("double").alias("mean_chars"),
    )


def content_length_quantiles(records: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate text length quantiles per site (rank error 1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = records.groupBy("source").agg(
        F.percentile_approx(F.length("text"), qs, accuracy).alias("v")
    )
    exploded = agg.select("source", F.posexplode("v").alias("i", "chars"))
    return exploded.select("source", F.element_at(qs, F.col("i") + 1).alias("q"), F.col("chars").cast("bigint"))
