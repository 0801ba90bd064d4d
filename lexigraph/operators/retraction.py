"""Taking back facts whose pages are gone from the web."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.graph import EDGE_KEY

#: Responses that say that a page no longer exists.
GONE_STATUS = (404, 410)


def gone_urls(fetched_pages: DataFrame) -> DataFrame:
    """Urls whose latest response says that the page is gone; requests without a response
    say nothing."""
    latest = F.max(F.struct("fetched_at", "fetch_id", "status"))["status"].alias("status")
    return fetched_pages.where("status is not null").groupBy("url").agg(latest).where(F.col("status").isin(*GONE_STATUS)).select("url")


def edge_sources(triples: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """``src, relation, dst, url, gone``: which urls state an edge.

    A triple whose fetch is not stored gives a row without url."""
    gone = gone_urls(fetched_pages).withColumn("gone", F.lit(True))
    fetches = fetched_pages.select("fetch_id", "url").distinct().join(gone, "url", "left")
    stated = triples.select("fetch_id", *EDGE_KEY).distinct().join(fetches, "fetch_id", "left")
    return stated.select(*EDGE_KEY, "url", F.coalesce("gone", F.lit(False)).alias("gone")).distinct()


def retracted_edges(stored_relations: DataFrame, sources: DataFrame) -> DataFrame:
    """Every edge with ``live_urls`` and ``gone_urls``, the pages that state it, and ``kept``.

    An edge is dropped if it was not stored before and only pages that are gone state it."""
    live = F.count_if(F.col("url").isNotNull() & ~F.col("gone")).alias("live_urls")
    stated = sources.groupBy(*EDGE_KEY).agg(live, F.count_if("gone").alias("gone_urls"), F.bool_or(~F.col("gone")).alias("kept"))
    none = F.lit(0).cast("long")
    stored = stored_relations.select(*EDGE_KEY, none.alias("live_urls"), none.alias("gone_urls"), F.lit(True).alias("kept"))
    totals = [F.sum(name).alias(name) for name in ("live_urls", "gone_urls")]
    return stored.unionByName(stated).groupBy(*EDGE_KEY).agg(*totals, F.bool_or("kept").alias("kept"))
