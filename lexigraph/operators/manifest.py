"""Routing manifest lines to site rules and naming their entities.

A line is routed when its ``source`` is exactly one of the site labels
(case-sensitive and untrimmed) and its URL is not null.  The entity name is
the last path segment of the URL as listed; the URL to fetch is the listed URL
with ``&apos;`` written ``%27``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.text import last_path_segment, percent_decode, py_strip

# Site labels routed to an extraction rule.
WIKI = "wiki"
INVESTOPEDIA = "investopedia"
SITES = (WIKI, INVESTOPEDIA)

# Suffix removed from reference-site entity names.
ASP_SUFFIX = ".asp"


def is_routed():
    return F.col("source").isin(*SITES) & F.col("url").isNotNull()


def entity_expr(source="source", url="url"):
    """Entity name: last path segment (query and fragment kept), every
    ``.asp`` removed for reference-site lines, stripped, percent-decoded."""
    segment = last_path_segment(F.col(url))
    segment = F.when(F.col(source) == INVESTOPEDIA, F.replace(segment, F.lit(ASP_SUFFIX), F.lit(""))).otherwise(segment)
    return percent_decode(py_strip(segment))


def fetch_url_expr(url="url"):
    """The address to request: ``&apos;`` written ``%27``, then stripped."""
    return py_strip(F.replace(F.col(url), F.lit("&apos;"), F.lit("%27")))


def seed_entities(manifest: DataFrame) -> DataFrame:
    """Routed lines with their entity name and fetch URL; repeats stay."""
    routed = manifest.filter(is_routed())
    return routed.select("line_no", "source", "url", entity_expr().alias("entity"), fetch_url_expr().alias("fetch_url"))


def manifest_validate(manifest: DataFrame) -> DataFrame:
    """A status for every line: its site, or 'rejected' with the first reason
    that applies (null_source, null_url, unknown_source).  ``duplicate_of``
    is the first earlier routed line with the same (source, url)."""
    reason = (
        F.when(F.col("source").isNull(), F.lit("null_source"))
        .when(F.col("url").isNull(), F.lit("null_url"))
        .when(~F.col("source").isin(*SITES), F.lit("unknown_source"))
    )
    status = F.when(reason.isNull(), F.col("source")).otherwise(F.lit("rejected"))
    checked = manifest.select("line_no", "source", "url", status.alias("status"), reason.alias("reason"))
    routed = checked.filter(F.col("reason").isNull())
    first = routed.groupBy("source", "url").agg(F.min("line_no").alias("first_line"))
    dup = routed.join(first, ["source", "url"]).filter(F.col("line_no") > F.col("first_line")).select(
        "line_no", F.col("first_line").alias("duplicate_of")
    )
    out = checked.join(dup, "line_no", "left")
    return out.select("line_no", "status", "reason", F.col("duplicate_of").cast("bigint"))


def manifest_preview(manifest: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` routed lines of each site, by line number.

    A ``row_number() <= n`` filter is planned as a per-partition group limit
    before the shuffle, so each task sends at most ``n`` rows per site.
    """
    seeds = seed_entities(manifest)
    w = Window.partitionBy("source").orderBy("line_no")
    ranked = seeds.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("source", "line_no", "url", "entity", "rank")
