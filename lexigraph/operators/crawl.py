"""The crawl log: replaying stored fetches instead of requesting pages again.

The log holds one row per fetch attempt, recrawls included, and a few rows
stored twice.  Each URL is reduced to one summary row by a keyed aggregate
that combines map-side, so a URL recrawled millions of times costs one row
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.text import url_host
from lexigraph.session import work_path
from lexigraph.sinks.files import write_table


def usable_expr():
    """A fetch is usable when it returned status 200 with a body."""
    return (F.col("status") == 200) & F.col("html").isNotNull()


def distinct_fetches(fetched_pages: DataFrame) -> DataFrame:
    """One row per ``fetch_id``; rows stored twice are identical copies."""
    return fetched_pages.dropDuplicates(["fetch_id"])


def fetch_log(fetched_pages: DataFrame) -> DataFrame:
    """The crawl log without bodies, one row per fetch, with ``usable``.

    Bodies are dropped before the de-duplicating shuffle, so only a few
    bytes per fetch cross the network.
    """
    narrow = fetched_pages.select(
        "fetch_id", "url", "fetched_at", "status", "error", "elapsed_ms",
        F.coalesce(usable_expr(), F.lit(False)).alias("usable"),
    )
    return narrow.dropDuplicates(["fetch_id"])


def distinct_bodies(fetched_pages: DataFrame) -> DataFrame:
    """``(fetch_id, html)`` once for each fetch with a body.

    An aggregate sorts the bodies it gets, so only fetches stored more than once pass
    through it.  It combines map-side: a fetch stored very many times sends one body per
    map task, not every copy, to the task owning its id.
    """
    counts = fetched_pages.groupBy(F.col("fetch_id").alias("repeated")).count().where("count > 1").select("repeated")
    # Stored, so that its size is known when the joins are planned.
    repeated = write_table(counts, work_path(fetched_pages.sparkSession, "repeated_fetches"))
    stored = fetched_pages.where("html is not null").select("fetch_id", "html")
    once = stored.join(repeated, F.expr("fetch_id <=> repeated"), "left_anti")
    return once.unionAll(stored.join(repeated, F.expr("fetch_id <=> repeated"), "left_semi").dropDuplicates(["fetch_id"]))


def bodies(fetched_pages: DataFrame, fetch_ids: DataFrame) -> DataFrame:
    """``(fetch_id, html)`` for the given fetch ids with a body, one row each."""
    wanted = write_table(fetch_ids.select("fetch_id").distinct(), work_path(fetched_pages.sparkSession, "wanted_fetches"))
    return distinct_bodies(fetched_pages).join(wanted, "fetch_id", "left_semi")


def url_summary(fetched_pages: DataFrame) -> DataFrame:
    """Per URL: the chosen fetch (latest usable, else latest of any kind; ties
    to the greater fetch id), the latest attempt, and attempt counts."""
    chosen = F.max(F.struct("usable", "fetched_at", "fetch_id", "status", "error"))
    latest = F.max(F.struct("fetched_at", "fetch_id", "status", "error"))
    return fetch_log(fetched_pages).groupBy("url").agg(
        chosen.alias("chosen"),
        latest.alias("latest"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("usable")).alias("failures"),
    )


def latest_page_per_url(fetched_pages: DataFrame) -> DataFrame:
    """One current snapshot per URL with a usable fetch, with attempt counts."""
    s = url_summary(fetched_pages).filter(F.col("chosen.usable")).select(
        "url",
        F.col("chosen.fetch_id").alias("fetch_id"),
        F.col("chosen.fetched_at").alias("fetched_at"),
        F.col("attempts").cast("bigint").alias("attempts"),
        F.col("failures").cast("bigint").alias("failures"),
    )
    out = s.join(bodies(fetched_pages, s), "fetch_id", "left")
    return out.select("url", "fetch_id", "fetched_at", "html", "attempts", "failures")


def crawl_replay(seeds: DataFrame, fetched_pages: DataFrame, with_html: bool = True) -> DataFrame:
    """Pair every routed line with its stored fetch (null when never fetched).

    The choice is made on the body-less log; bodies are joined afterwards for
    the chosen fetches only.
    """
    s = url_summary(fetched_pages).select(F.col("url").alias("fetch_url"), "chosen")
    joined = seeds.join(s, "fetch_url", "left").select(
        "line_no",
        "source",
        "entity",
        "fetch_url",
        F.col("chosen.fetch_id").alias("fetch_id"),
        F.col("chosen.fetched_at").alias("fetched_at"),
        F.col("chosen.status").alias("status"),
        F.col("chosen.error").alias("error"),
        F.coalesce(F.col("chosen.usable"), F.lit(False)).alias("usable"),
        "url",
    )
    if not with_html:
        return joined
    withbody = joined.join(bodies(fetched_pages, joined.filter(F.col("fetch_id").isNotNull())), "fetch_id", "left")
    return withbody.select(
        "line_no", "source", "entity", "fetch_url", "fetch_id", "fetched_at", "status", "html", "error", "usable", "url"
    )


def resume_pending_fetches(seeds: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Routed lines whose URL has no usable stored fetch: what to fetch next."""
    s = url_summary(fetched_pages).select(
        F.col("url").alias("fetch_url"), F.col("chosen.usable").alias("has_usable"), "latest", "attempts"
    )
    joined = seeds.join(s, "fetch_url", "left").filter(~F.coalesce(F.col("has_usable"), F.lit(False)))
    return joined.select(
        "line_no",
        "source",
        "url",
        "fetch_url",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("latest.status").alias("last_status"),
        F.col("latest.error").alias("last_error"),
    )


def fetch_health_by_host(fetched_pages: DataFrame) -> DataFrame:
    """Crawl outcomes and lower-median latency per host.

    A crawl of few hosts puts a large share of all fetches under one key, so
    every figure combines map-side.  The exact lower median (the smallest
    latency whose running count reaches half the host's fetches) comes from
    a histogram: counts per (host, latency) combine map-side, and the running
    sum runs over distinct latencies only, never over one host's rows.
    """
    from pyspark.sql import Window

    df = fetch_log(fetched_pages).select(url_host("url").alias("host"), "status", "usable", "elapsed_ms")
    st = F.col("status")
    counts = df.groupBy("host").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("usable")).alias("usable"),
        F.count_if(st.between(300, 399)).alias("redirects"),
        F.count_if(st.between(400, 499)).alias("client_errors"),
        F.count_if(st.between(500, 599)).alias("server_errors"),
        F.count_if(st.isNull()).alias("no_response"),
    )
    hist = df.filter(F.col("elapsed_ms").isNotNull()).groupBy("host", "elapsed_ms").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("host").orderBy("elapsed_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        F.col("host").alias("h"),
        "elapsed_ms",
        F.sum("n").over(running).alias("running"),
        F.sum("n").over(Window.partitionBy("host")).alias("total"),
    )
    median = ranked.groupBy("h").agg(
        F.min(F.when(F.col("running") * 2 >= F.col("total"), F.col("elapsed_ms"))).alias("median_elapsed_ms")
    )
    out = counts.join(median, counts["host"].eqNullSafe(median["h"]), "left")
    return out.select(
        "host", "attempts", "usable", "redirects", "client_errors", "server_errors", "no_response",
        F.col("median_elapsed_ms").cast("int").alias("median_elapsed_ms"),
    )
