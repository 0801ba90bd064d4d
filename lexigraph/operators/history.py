"""When each fact was current.

Every answered fetch of a page is a version of it, which holds until the next one.  A
fact is current while some page's version states it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.ordering import with_next
from lexigraph.operators.answers import current_answers, with_blocks
from lexigraph.operators.crawl import fetch_log
from lexigraph.operators.graph import EDGE_KEY
from lexigraph.operators.triples import triples_of

#: Periods of one fact are first joined within this many groups of urls.
URL_GROUPS = 64


def page_versions(fetched_pages: DataFrame, current: DataFrame) -> DataFrame:
    """``fetch_id, url, valid_from, valid_to``: when each answered version of a page held.

    ``current`` are the documents' current answers; those without a relation block, and
    fetches without an answer, are no versions.  ``valid_to`` is null for a page's last
    version.  Versions that another of the same moment replaces are left out.
    """
    answered = with_blocks(current).where("ok").select("fetch_id")
    fetches = fetch_log(fetched_pages).select("fetch_id", "url", "fetched_at").join(answered, "fetch_id", "left_semi")
    # One url may have a large share of all fetches, so no task gets all of a url.
    following = with_next(fetches, "url", ["fetched_at", "fetch_id"], "fetched_at", "valid_to")
    held = following.withColumnRenamed("fetched_at", "valid_from")
    return held.where("valid_to is null or valid_to > valid_from").select("fetch_id", "url", "valid_from", "valid_to")


def joined_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """``periods`` (valid_from, valid_to; null: no end) with ``start``: the beginning of the
    joined period that each belongs to, where those that overlap or touch are one."""
    order = Window.partitionBy(*keys).orderBy("valid_from", F.col("valid_to").desc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    endless = F.coalesce(F.bool_or(F.col("valid_to").isNull()).over(before), F.lit(False))
    new = ~endless & F.coalesce(F.col("valid_from") > F.max("valid_to").over(before), F.lit(True))
    begun = periods.withColumn("start", F.when(new, F.col("valid_from")))
    return begun.withColumn("start", F.last("start", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))


def edge_history(fetched_pages: DataFrame, model_answers: DataFrame) -> DataFrame:
    """One row per edge and period in which pages stated it without a break.

    Columns: src, relation, dst, valid_from, valid_to (null if still stated) and urls,
    the pages that stated it within the period.  Periods are joined within groups of
    urls first, so a fact of very many pages is not joined by one task.
    """
    current = current_answers(model_answers)
    stated = triples_of(current).select("fetch_id", *EDGE_KEY).distinct().join(page_versions(fetched_pages, current), "fetch_id")
    stated = stated.withColumn("url_group", F.pmod(F.xxhash64("url"), F.lit(URL_GROUPS)))
    ends = F.when(F.bool_and(F.col("valid_to").isNotNull()), F.max("valid_to")).alias("valid_to")

    grouped = joined_periods(stated, [*EDGE_KEY, "url_group"]).withColumnRenamed("start", "group_start")
    parts = grouped.groupBy(*EDGE_KEY, "url_group", F.col("group_start").alias("valid_from")).agg(ends)
    whole = joined_periods(parts, EDGE_KEY)
    periods = whole.groupBy(*EDGE_KEY, "start").agg(ends)

    begun = whole.select(*EDGE_KEY, "url_group", F.col("valid_from").alias("group_start"), "start")
    pages = grouped.select(*EDGE_KEY, "url_group", "group_start", "url").distinct().join(begun, [*EDGE_KEY, "url_group", "group_start"])
    urls = pages.select(*EDGE_KEY, "start", "url").distinct().groupBy(*EDGE_KEY, "start").agg(F.count("*").alias("urls"))
    return periods.join(urls, [*EDGE_KEY, "start"]).select(*EDGE_KEY, F.col("start").alias("valid_from"), "valid_to", "urls")
